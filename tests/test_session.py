"""Settings that opening tables brings to a session."""

from pyspark.sql import functions as F

from comptoir.tables import Tables


def test_rows_that_compress_well_are_not_broadcast(spark, tmp_path):
    # Some 30 MB of rows, in a file far below the 10 MB that Spark broadcasts.
    spark.range(200_000).select("id", F.repeat(F.hex("id"), 30).alias("label")).coalesce(1).write.parquet(f"{tmp_path}/labels.parquet")
    assert sum(f.stat().st_size for f in (tmp_path / "labels.parquet").iterdir()) < 8 << 20
    labels = Tables(spark, str(tmp_path))["labels"]
    plan = spark.range(10**9).join(labels, "id")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
