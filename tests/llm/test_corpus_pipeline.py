"""Stages of the corpus pipeline and clashing column names, on made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from comptoir.llm.sharding import shard_rows
from comptoir.llm.source_mixing import mix_sources
from comptoir.llm.url_filter import judge_urls

CLASH = ("of", "whole", "below", "total", "part", "ahead", "blocked", "judged_url", "size", "target", "rounds", "tails", "row", "spot", "value", "again")


def _text(seed, n=80):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, _text(k), "en", f"https://a-long-common-beginning/{k % 8}", 500) for k in range(64)]
    rows += [(100, _text(1), "en", "s", 500), (101, _text(2) + " one more", "en", "s", 500), (102, None, None, None, None), (103, "", "fr", "s", 0)]
    rows += [(104, _text(200, 40) + " " + _text("leak", 30), "en", "s", 9)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").select("*", *[F.lit("mine").alias(c) for c in CLASH])


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, _text("leak", 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _mine(df):
    return {tuple(r) for r in df.select(*CLASH).distinct().collect()} == {("mine",) * len(CLASH)}


def test_operators_keep_columns_of_any_name(spark, docs):
    free = [c for c in CLASH if c not in ("size", "target", "rounds")]
    assert {tuple(r) for r in mix_sources(docs).select(*free).distinct().collect()} == {("mine",) * len(free)}
    assert _mine(shard_rows(docs, ["source", "lang"], ["doc_id"]))
    urls = docs.withColumn("url", F.concat(F.lit("http://x.net/"), "doc_id"))
    assert _mine(judge_urls(urls, {"net/1": "block", "x.net/": "allow"}))


def test_sources_with_a_long_common_beginning_lie_in_different_ranges(docs):
    got = shard_rows(docs.where("doc_id < 64"), ["source"], ["doc_id"], shards=8).groupBy("shard").agg(F.countDistinct("source").alias("n"), F.count("*").alias("rows")).collect()
    assert [(r.n, r.rows) for r in got] == [(1, 8)] * 8


def test_stages_pass_on_what_they_keep(spark, docs, base):
    once = corpus_pipeline.keep_one_of_each(spark, docs, base)
    assert {r.doc_id for r in once.collect()} == {r.doc_id for r in docs.collect()} - {100, 101}
    clean = corpus_pipeline.drop_leaks(spark, docs, base)
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in docs.collect()} - {104}
    mixed = corpus_pipeline.mix(spark, docs, base)
    assert mixed.columns == docs.columns == once.columns == clean.columns
    assert _mine(mixed) and mixed.exceptAll(docs.union(docs).union(docs)).isEmpty()
    sharded = corpus_pipeline.shard(spark, docs, base)
    assert sharded.select(*docs.columns).exceptAll(docs).isEmpty() and sharded.count() == docs.count()


def test_grading_keeps_good_documents(spark, base):
    words = {0: "spam junk win cash", 1: "river stone garden letter"}
    text = lambda k: " ".join(random.Random(k).choices(words[k % 2].split(), k=30))
    docs = spark.createDataFrame([(k, text(k), "mine") for k in range(300)], "doc_id long, text string, tails string")
    docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"), F.lit(0).alias("toxic")).where("doc_id < 200").write.mode("overwrite").parquet(f"{base}/labels.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, base).collect()
    assert {r.doc_id for r in kept} == set(range(1, 300, 2)) and {r.tails for r in kept} == {"mine"}
