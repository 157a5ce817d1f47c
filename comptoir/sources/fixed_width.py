"""Fixed-width files: cut each line into fields by width."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.text import file_name
from comptoir.sources.landed import explode_lines, file_lines

# Layout of an order line: field name and width, in line order.
ORDER_LINE_SPEC = [
    ("CLICOD", 8),
    ("CMDNUM", 10),
    ("CMDDAT", 8),
    ("ARTCOD", 6),
    ("QTECMD", 5),
    ("PRIXUN", 10),
    ("MTTHT", 12),
    ("STCMD", 6),
]

# Layout of a customer line.
CUSTOMER_LINE_SPEC = [("CLICOD", 8), ("CLINOM", 30), ("CLIVIL", 20), ("CLICP", 5)]


def _strip(c):
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def cut_fields(lines: DataFrame, spec: Sequence[tuple[str, int]], line_col: str = "__line") -> list:
    """Column expressions cutting ``line_col`` by ``spec``, each stripped."""
    cols, start = [], 1
    for name, width in spec:
        cols.append(_strip(F.substring(F.col(line_col), start, width)).alias(name))
        start += width
    return cols


def scan_fixed_width(
    files: DataFrame,
    spec: Sequence[tuple[str, int]],
    encoding: str = "cp1252",
    line_sep: str = r"\r\n",
) -> tuple[DataFrame, DataFrame]:
    """Cut landed fixed-width files into text rows with lineage.

    Returns ``(rows, rejected)``.  A file any of whose lines has a length
    other than the layout's total width lands no row and is listed in
    ``rejected`` with its first bad line number.  Lineage: ``_source_file``
    is the file name, ``_ingested_at`` the arrival time.
    """
    width = sum(w for _, w in spec)
    lined = file_lines(files, encoding, line_sep)
    bad = F.filter(F.col("__lines"), lambda x: F.length(x) != width)
    lined = lined.withColumn("__valid", F.size(bad) == 0)
    rejected = lined.where(~F.col("__valid")).select(
        "path",
        F.col("recu_le").alias("_ingested_at"),
        F.array_position(F.transform("__lines", lambda x: F.length(x) != width), True).alias("ligne"),
        F.lit(width).alias("largeur_attendue"),
    )
    rows = explode_lines(lined.where(F.col("__valid")))
    rows = rows.select(
        *cut_fields(rows, spec),
        file_name(F.col("path")).alias("_source_file"),
        F.col("recu_le").alias("_ingested_at"),
    )
    return rows, rejected
