"""JSON files holding an array of objects, flattened into columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from comptoir.functions.text import decode_utf8


def flatten_columns(schema: StructType, prefix: str = "", path: str = "") -> list[Column]:
    """Columns that flatten nested structs into ``parent_child`` names.

    Lists (arrays) stay whole, as JSON text.
    """
    out = []
    for f in schema.fields:
        ref = f"{path}.`{f.name}`" if path else f"`{f.name}`"
        name = f"{prefix}_{f.name}" if prefix else f.name
        if isinstance(f.dataType, StructType):
            out.extend(flatten_columns(f.dataType, name, ref))
        elif f.dataType.typeName() == "array":
            out.append(F.to_json(F.col(ref)).alias(name))
        else:
            out.append(F.col(ref).alias(name))
    return out


def scan_json_array(files: DataFrame, element_schema: str, keep: tuple[str, ...] = ("path", "recu_le")) -> DataFrame:
    """One flattened row per element of the JSON array in each landed file."""
    parsed = files.select(
        *keep,
        F.explode(F.from_json(decode_utf8(F.col("contenu")), f"array<{element_schema}>")).alias("__e"),
    )
    schema = parsed.schema["__e"].dataType
    return parsed.select(*keep, *flatten_columns(schema, "", "__e"))
