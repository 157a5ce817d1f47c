"""Access to the raw input tables of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Reads raw tables stored as ``<base>/<name>.parquet``.

    Each table is read once per instance, so a job that touches a table from
    several models shares one scan in its plan.
    """

    def __init__(self, spark: SparkSession, base: str):
        from comptoir.session import apply_settings

        apply_settings(spark)
        self.spark = spark
        self.base = base.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def put(self, name: str, rows: DataFrame) -> None:
        """Let every model read ``rows`` in place of a raw table."""
        self._frames[name] = rows

    def landed(self, flux: str) -> DataFrame:
        """Landed files of one feed; the filter reaches the Parquet scan."""
        from pyspark.sql import functions as F

        return self["fichiers_entrants"].filter(F.col("flux") == flux)
