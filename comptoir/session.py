"""Session settings and shared storage for stateful jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI casts, UTC session time, and adaptive
# execution so joins re-plan at run time and skewed partitions are split.  Rows
# take far more memory than their compressed files; without the factor, Spark
# takes large tables for small ones and gathers them on the driver to broadcast.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.fileCompressionFactor": "20",
}


def build_session(master: str | None = None, app_name: str = "comptoir", **conf) -> SparkSession:
    """Create or fetch a session carrying the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the settings that can change on a live session."""
    for key, value in RECOMMENDED_CONF.items():
        if key == "spark.sql.adaptive.skewJoin.enabled" or key.startswith("spark.sql."):
            spark.conf.set(key, value)


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stateful jobs (incremental facts, histories, manifests, stream state)
    keep their tables under it, so every executor of a cluster sees them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; stateful jobs need a shared folder"
            )
        # A single-machine session may keep its state in a private folder.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="comptoir-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_store(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared storage root for one run of a job."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
