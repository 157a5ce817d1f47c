"""Shared helpers for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def table_stream(
    spark: SparkSession,
    folder: str,
    name_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream over the Parquet files of ``folder`` matching ``name_glob``.

    A match may also be a folder of part files, as Spark writes a table.  The
    schema is taken from the files present now (metadata only).
    """
    path = matching(folder, name_glob)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def matching(folder: str, name_glob: str) -> str:
    """The path pattern of the files and tables in ``folder`` that match.

    The braces make a plain name a pattern too, since a stream takes a path
    without one for a folder.
    """
    return f"{folder.rstrip('/')}/{{{name_glob}}}"


def run_until_caught_up(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch=<id>``; a replay overwrites it."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows written by ``write_batch`` under ``path`` (empty if none)."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).drop("batch")
