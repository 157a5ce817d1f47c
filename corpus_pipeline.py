"""Turn stored documents into a sharded training corpus, stage by stage.

Each stage takes ``(spark, docs, base)`` and returns the documents that the
next one reads; ``base`` holds the tables with ratings and test items.  All
columns of the documents are passed on, whatever their names.  A NULL text is
an empty one, and an empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.decontamination import find_leaks
from comptoir.llm.near_dedup import near_duplicates
from comptoir.llm.quality_classifier import grade_texts, train_grades
from comptoir.llm.queries import grade_of_labels
from comptoir.llm.sharding import shard_rows
from comptoir.llm.source_mixing import mix_sources
from comptoir.llm.text import whole_row
from comptoir.operators.loads import keep


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop toxic and poor documents."""
    ratings = grade_of_labels(spark.read.parquet(f"{base}/labels.parquet"))
    graded = grade_texts(docs.select("doc_id", "text", whole_row(docs).alias("document")), train_grades(docs, ratings, levels=3))
    return graded.where(F.get("tails", F.lit(1)) >= 0.5).select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    copies = near_duplicates(docs, width=5, percent=80).where("doc_id <> component_id").select("doc_id").distinct()
    # Copies grow with the documents, so they are merged in at any size.
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or edited."""
    leaks = find_leaks(docs, spark.read.parquet(f"{base}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out documents until sources meet their weights."""
    given = docs.select("doc_id", "text", "source", whole_row(docs).alias("document"))
    mixed = mix_sources(given, weights=(1, 2, 3), share=1.0, most=3)
    return mixed.select(F.explode(F.expr("array_repeat(document, cast(rounds as int))")).alias("document")).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Place the documents in 16 shards that readers can skip by metadata."""
    return shard_rows(docs, ["source", "lang", "n_chars"], ["doc_id"], shards=16)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the stored documents, each written before the next."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
