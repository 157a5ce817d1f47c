"""Duplicate flags and keep-one-per-group de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def flag_shared_key(df: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """Flag every row whose key occurs on more than one row.

    NULL keys form one group.  The group sizes are computed by an aggregate
    (combined map-side, so a hot key costs one row per partition) and joined
    back on the null-safe key; the join side is one row per distinct key.
    """
    alias = {k: f"__k{i}" for i, k in enumerate(keys)}
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    sizes = sizes.select(*[F.col(k).alias(alias[k]) for k in keys], "__n")
    cond = None
    for k in keys:
        part = df[k].eqNullSafe(sizes[alias[k]])
        cond = part if cond is None else cond & part
    return (
        df.join(sizes, cond, "left")
        .withColumn(flag, F.col("__n") > 1)
        .drop("__n", *alias.values())
    )


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key (NULLs equal): the first under ``order``.

    ``order`` must be a total order inside a group, so the kept row is the
    same on every run.  Spark applies a partial top-1 before the shuffle, so
    a group of many copies is reduced map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")
