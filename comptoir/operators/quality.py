"""Data-quality checks that return violations or measurements as rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_counts(checks: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """NULL counts of declared not-null columns, one aggregate per table.

    ``checks`` holds ``(table_name, frame, columns)``; the result has one row
    per column with ``nulls`` and ``passe``.
    """
    parts = []
    for table, df, cols in checks:
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
        stacked = agg.select(
            F.stack(
                F.lit(len(cols)),
                *[x for i, c in enumerate(cols) for x in (F.lit(c), F.col(f"__n{i}"))],
            ).alias("column_name", "nulls")
        )
        parts.append(stacked.select(F.lit(table).alias("table_name"), "column_name", "nulls"))
    return _union(parts).withColumn("passe", F.col("nulls") == 0)


def duplicate_values(checks: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Non-NULL values seen more than once in declared unique columns."""
    parts = []
    for table, df, col in checks:
        g = df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("valeur")).agg(
            F.count(F.lit(1)).alias("occurrences")
        )
        parts.append(
            g.where(F.col("occurrences") > 1).select(
                F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "valeur", "occurrences"
            )
        )
    return _union(parts)


def unaccepted_values(checks: Sequence[tuple[str, DataFrame, str, Sequence[str]]]) -> DataFrame:
    """Non-NULL values outside an accepted set, with their counts."""
    parts = []
    for table, df, col, accepted in checks:
        bad = df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(accepted)))
        g = bad.groupBy(F.col(col).cast("string").alias("valeur")).agg(F.count(F.lit(1)).alias("lignes"))
        parts.append(g.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "valeur", "lignes"))
    return _union(parts)


def orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-NULL child keys without a parent row."""
    p = parent.select(F.col(parent_key).alias("__p")).where(F.col("__p").isNotNull()).distinct()
    c = child.where(F.col(child_key).isNotNull())
    return c.join(p, c[child_key] == p["__p"], "left_anti")


def freshness(
    sources: Sequence[tuple[str, DataFrame, str, float, float]],
    as_of: str,
) -> DataFrame:
    """Age of the newest load of each source against warn/error limits (days).

    ``sources`` holds ``(name, frame, load_time_column, warn_days, error_days)``.
    An empty source is ``error`` with NULL age.
    """
    parts = []
    ts = F.lit(as_of).cast("timestamp")
    for name, df, col, warn, err in sources:
        newest = df.agg(F.max(col).alias("dernier_chargement"))
        age = (F.unix_micros(ts) - F.unix_micros(F.col("dernier_chargement"))) / F.lit(3_600_000_000.0)
        parts.append(
            newest.select(
                F.lit(name).alias("source"),
                "dernier_chargement",
                age.cast("double").alias("age_heures"),
            ).withColumn(
                "statut",
                F.when(F.col("age_heures").isNull(), "error")
                .when(F.col("age_heures") > err * 24, "error")
                .when(F.col("age_heures") > warn * 24, "warn")
                .otherwise("pass"),
            )
        )
    return _union(parts)


def ratio_pct(flagged, total, scale: int) -> F.Column:
    """``round(100 × flagged / total, scale)``, NULL for an empty total."""
    return F.when(total > 0, F.round(F.lit(100) * flagged.cast("decimal(20,0)") / total, scale)).cast(
        f"decimal(9,{scale})"
    )
