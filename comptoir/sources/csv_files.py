"""Delimited text files with a header row, kept as text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.text import decode_text, file_name
from comptoir.sources.landed import explode_lines


def sanitize_name(name: str) -> str:
    """A column name safe for any store.

    Every character outside ``[A-Za-z0-9_]`` becomes ``_``, outer ``_`` are
    stripped and an empty result becomes ``col``: ``Remise (%)`` gives
    ``Remise``, ``_id`` gives ``id``.
    """
    cleaned = re.sub(r"[^A-Za-z0-9_]", "_", name).strip("_")
    return cleaned or "col"


def sanitize_columns(names: Sequence[str]) -> list[str]:
    """Sanitised names; two source names that collide are an error."""
    out = [sanitize_name(n) for n in names]
    seen = set()
    for n in out:
        if n in seen:
            raise ValueError(f"columns collide after sanitising: {n}")
        seen.add(n)
    return out


def scan_delimited(
    files: DataFrame,
    sep: str = ",",
    encoding: str = "UTF-8",
    header: Sequence[str] | None = None,
    lineage: str = "name",
) -> DataFrame:
    """Parse landed delimited files with a header line into all-text rows.

    A field that starts with a double quote runs to its closing quote, line
    breaks and separators included, and a doubled quote inside it is one
    quote.  Every file's own header says where its columns are; a column that
    a file lacks is empty there.  Empty fields are empty strings, not NULL,
    and blank lines are left out.  ``header`` names the columns to return;
    without it they are those of all files (distinct header lines are few and
    are read up front).  ``_source_file`` is the file name
    (``lineage="name"``) or the whole path (``lineage="path"``);
    ``_ingested_at`` is the arrival time.
    """
    quoted = '"(?:[^"]++|"")*+"'
    record = rf"(?:(?<=^|[{re.escape(sep)}\n]){quoted}|[^\n])++"
    field = rf"{re.escape(sep)}({quoted}(?={re.escape(sep)}|$)|[^{re.escape(sep)}]*)"

    def fields(line: Column) -> Column:
        return F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(field), 1)

    def bare(value: Column) -> Column:
        inner = F.replace(F.substring(value, F.lit(2), F.length(value) - 2), F.lit('""'), F.lit('"'))
        return F.when((F.length(value) > 1) & value.startswith('"') & value.endswith('"'), inner).otherwise(value)

    records = files.withColumn("__lines", F.regexp_extract_all(decode_text(F.col("contenu"), encoding), F.lit(record), 0))
    records = records.withColumn("__hdr", F.regexp_replace(F.get("__lines", F.lit(0)), "\r$", ""))
    if header is None:
        seen = records.select(fields(F.col("__hdr")).alias("h")).where("h is not null").distinct().collect()
        header = list(dict.fromkeys(name.strip('"') for row in seen for name in row["h"]))
    clean = F.transform(fields(F.col("__hdr")), lambda h: F.btrim(F.regexp_replace(h, "[^A-Za-z0-9_]", "_"), F.lit("_")))
    lines = explode_lines(records.withColumn("__names", F.transform(clean, lambda n: F.when(n == "", "col").otherwise(n))))
    lines = lines.withColumn("__line", F.regexp_replace("__line", "\r$", "")).where((F.col("__pos") > 0) & (F.col("__line") != ""))
    found = lines.withColumn("__fields", fields(F.col("__line")))

    def column(name: str) -> Column:
        place = (F.array_position("__names", F.lit(name)) - 1).cast("int")
        return F.coalesce(bare(F.get("__fields", F.when(place >= 0, place))), F.lit("")).alias(name)

    return found.select(
        *[column(name) for name in sanitize_columns(header)],
        (file_name(F.col("path")) if lineage == "name" else F.col("path")).alias("_source_file"),
        F.col("recu_le").alias("_ingested_at"),
    )
