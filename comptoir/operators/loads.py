"""Loads into stored tables: replace, append once, change feeds, cursors."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.text import file_name
from comptoir.operators.commits import StoredTable
from comptoir.session import new_store


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    Later steps start from files, so a lost executor costs a re-read and not
    a recomputation, and every reader sees the same rows.
    """
    path = new_store(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def land_raw(df: DataFrame, source_file: Column | str, ingested_at: Column | str) -> DataFrame:
    """Raw landing shape: every column as text (NULL kept), plus lineage.

    Integers print in plain decimal and dates as ``yyyy-MM-dd``.
    """
    src = F.lit(source_file) if isinstance(source_file, str) else source_file
    ts = F.lit(ingested_at).cast("timestamp") if isinstance(ingested_at, str) else ingested_at
    return df.select(
        *[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns],
        src.alias("_source_file"),
        ts.alias("_ingested_at"),
    )


def load_replace(table: StoredTable, df: DataFrame) -> int:
    """Replace the stored table with ``df`` atomically; return its row count.

    An empty ``df`` leaves the previous rows in place and returns 0.
    """
    if df.isEmpty():
        return 0
    table.write(df)
    return table.read().count()


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` has no row (a load that left a table empty)."""
    if df.isEmpty():
        raise ValueError(f"{what}: no row")
    return df


class Manifest:
    """Files already landed, keyed by target table and file name."""

    SCHEMA = "table_cible string, source_file string, charge_le timestamp"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        p = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(p):
            return self.spark.createDataFrame([], self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)

    def record(self, target: str, landed: DataFrame, file_col: str = "_source_file") -> DataFrame:
        """Add the files of ``landed``; returns exactly the entries added."""
        now = F.lit(datetime.now(timezone.utc))
        entries = landed.select(
            F.lit(target).alias("table_cible"),
            F.col(file_col).alias("source_file"),
        ).distinct().withColumn("charge_le", now)
        entries.write.mode("append").parquet(self.path)
        return self.read().where((F.col("table_cible") == target) & (F.col("charge_le") == now))


def append_once(
    spark: SparkSession,
    target_path: str,
    manifest: Manifest,
    target: str,
    rows: DataFrame,
    file_col: str = "_source_file",
) -> DataFrame:
    """Append ``rows`` of files not yet in the manifest; return the new rows.

    The raw table is partitioned by file, and partitions are overwritten
    dynamically, so a retry after a crash between the data and the manifest
    write replaces that file's rows instead of doubling them.  Files that
    bring no row are not recorded.  Repeated lines inside a file stay.
    """
    done = manifest.read().where(F.col("table_cible") == target).select(
        F.col("source_file").alias("__done")
    )
    new = rows.join(done, rows[file_col] == done["__done"], "left_anti")
    staged = new.cache()
    if staged.isEmpty():
        staged.unpersist()
        return new.limit(0)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(file_col)
        .parquet(target_path)
    )
    added = manifest.record(target, staged, file_col)
    staged.unpersist()
    return spark.read.parquet(target_path).join(
        added.select(F.col("source_file").alias(file_col)), file_col, "left_semi"
    )


def landed_files(files: DataFrame) -> DataFrame:
    """Add ``_source_file`` (file name after the last ``/``) to landed files."""
    return files.withColumn("_source_file", file_name(F.col("path")))


def last_change_per_key(
    changes: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """The change with the greatest ``order`` per key, with ``columns``.

    An aggregate (``max_by``), combined map-side, so a key with very many
    changes is reduced before the shuffle.
    """
    value = F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(c) for c in order]))
    return changes.groupBy(key).agg(value.alias("__w")).select(key, "__w.*")


def cursor_value(stored: DataFrame | None, column: str, default) -> Column:
    """``coalesce(max(column), default)`` over the stored table, as a scalar."""
    if stored is None:
        return F.lit(default)
    return F.coalesce(stored.select(F.max(column)).scalar(), F.lit(default))


def contract_differences(df: DataFrame, table: str, contract: Sequence[tuple[str, str]]) -> DataFrame:
    """Differences between ``df``'s columns and a declared contract.

    One row per missing column (``trouve`` NULL), extra column (``attendu``
    NULL) or type mismatch; names compare in lower case, order is ignored.
    """
    spark = df.sparkSession
    found = {f.name.lower(): f.dataType.simpleString() for f in df.schema.fields}
    wanted = {n.lower(): t for n, t in contract}
    rows = []
    for name in sorted(set(found) | set(wanted)):
        a, t = wanted.get(name), found.get(name)
        if a != t:
            rows.append((table, name, a, t))
    return spark.createDataFrame(rows, "table_name string, column_name string, attendu string, trouve string")


def enforce_contract(df: DataFrame, table: str, contract: Sequence[tuple[str, str]]) -> DataFrame:
    """Stop a write when the frame does not match its contract."""
    diffs = contract_differences(df, table, contract).collect()
    if diffs:
        raise ValueError(f"{table} does not match its contract: {diffs}")
    return df


def refuse_schema_change(stored: DataFrame, table: str, contract: Sequence[tuple[str, str]]) -> None:
    """Stop an incremental load when the stored table no longer matches."""
    diffs = contract_differences(stored, table, contract).collect()
    if diffs:
        raise ValueError(f"stored {table} changed schema: {diffs}")
