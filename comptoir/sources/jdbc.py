"""Operational databases read over JDBC in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_in_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    properties: dict | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read ``table`` with one query per range of the numeric ``column``.

    Without ``bounds`` the minimum and maximum are read first (one small
    query).  Filters and column selections on the result are pushed into
    the range queries by Spark's JDBC source.
    """
    props = dict(properties or {})
    if bounds is None:
        probe = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
        row = spark.read.jdbc(url, probe, properties=props).first()
        if row is None or row["lo"] is None:
            return spark.read.jdbc(url, table, properties=props).limit(0)
        bounds = (int(row["lo"]), int(row["hi"]))
    lo, hi = bounds
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, num_partitions),
        properties=props,
    )
