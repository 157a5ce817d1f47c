"""Helpers over the landed-files table: one row per file with its bytes.

A landed file is a row ``(path, flux, recu_le, taille, contenu)``.  Files
are bounded in size, so splitting a file into lines inside its own task
keeps the work parallel across files without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.text import decode_text


def drop_final_empty(parts: Column) -> Column:
    """An array of lines without its last element when that one is empty.

    ``parts`` should be a column reference: it is used several times.
    """
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def file_lines(files: DataFrame, encoding: str = "UTF-8", line_sep: str = r"\r?\n") -> DataFrame:
    """Add ``__lines``: the decoded lines of each file's ``contenu``.

    The file is decoded and split once into a column, then the final empty
    line (after the last line break) is dropped.
    """
    split = files.withColumn("__all", F.split(decode_text(F.col("contenu"), encoding), line_sep))
    return split.withColumn("__lines", drop_final_empty(F.col("__all"))).drop("__all")


def explode_lines(files: DataFrame) -> DataFrame:
    """One row per line with its 0-based position ``__pos`` and text ``__line``."""
    return files.select("*", F.posexplode("__lines").alias("__pos", "__line")).drop("__lines")


def keep_latest_file(df: DataFrame, file_col: str = "_source_file") -> DataFrame:
    """Rows of the greatest file name only: the latest of several full exports.

    The greatest name is a scalar subquery, so the filter runs in the same
    scan as the rows without a join.
    """
    latest = df.select(F.max(file_col)).scalar()
    return df.where(F.col(file_col) == latest)
