"""Jobs over the stored text tables; each takes ``(spark, base)``.

The operators keep their own general interfaces; these functions name the
table, the production parameters and the reported columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.decontamination import find_leaks
from comptoir.llm.language_model import score_texts
from comptoir.llm.license_scan import scan_licences
from comptoir.llm.line_dedup import drop_shared_lines
from comptoir.llm.near_dedup import near_duplicates
from comptoir.llm.quality_classifier import grade_texts, train_grades
from comptoir.llm.quality_rules import judge_quality
from comptoir.llm.repeated_text import drop_repeated_text
from comptoir.llm.sharding import shard_rows
from comptoir.llm.source_audit import audit_sources
from comptoir.llm.source_mixing import mix_sources
from comptoir.llm.url_filter import judge_urls
from comptoir.llm.whitening import whitened_rows


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Group of every document; the smallest ``doc_id`` of a group is kept."""
    found = near_duplicates(_table(spark, base, "documents"), width=3, percent=85)
    return found.select("*", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def shared_line_removal(spark: SparkSession, base: str) -> DataFrame:
    """Line counts and a digest of each text without lines of 10 documents."""
    out = drop_shared_lines(_table(spark, base, "documents").select("doc_id", "text"), min_docs=10)
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 takes of each document."""
    out = mix_sources(_table(spark, base, "documents"), weights=(1, 2, 3), share=1.0, most=3)
    return out.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("rounds")).alias("taken"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard and slot of every document, in Hilbert order of its metadata."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, base, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    out = shard_rows(docs, ["source", "lang", "size"], ["text_crc32", "doc_id"], shards=16)
    return out.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def junk_pages(pages: DataFrame, most: float = 0.05) -> DataFrame:
    """``url`` and ``label``: 1 where over ``most`` of a page's text is symbols.

    Scripts, styles and tags are no text.  Pages without any have no label.
    """
    text = F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>|\s+", "")
    share = F.regexp_count("text", F.lit(r"[#*$%|]")) / F.length("text")
    return pages.select("url", text.alias("text")).where("text <> ''").select("url", (share > most).cast("double").alias("label"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page by its URL; the model learns which URLs hold junk."""
    pages = _table(spark, base, "pages")
    return judge_urls(pages.select("page_id", "url"), URL_RULES, junk_pages(pages)).select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Text counts and the adaptive quality verdict of every document."""
    out = judge_quality(_table(spark, base, "documents"))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def language_scores(spark: SparkSession, base: str) -> DataFrame:
    """log10 probability of every document; a tenth of them is held out."""
    held = "crc32(cast(coalesce(cast(doc_id as string), '') as binary)) % 10 = 0"
    out = score_texts(_table(spark, base, "documents"), learn=f"not ({held})")
    return out.select("doc_id", F.expr(held).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def grade_of_labels(labels: DataFrame) -> DataFrame:
    """Ratings from labels: 0 toxic, 1 poor, 2 good."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade")).where("grade is not null")


def quality_grades(spark: SparkSession, base: str) -> DataFrame:
    """Expected grade of every document; likely good ones are kept."""
    docs = _table(spark, base, "documents")
    model = train_grades(docs, grade_of_labels(_table(spark, base, "labels")), levels=3)
    graded = grade_texts(docs.select("doc_id", "text"), model)
    good = F.get("tails", F.lit(1))
    return graded.select("doc_id", "expected_grade", F.get("tails", F.lit(0)).alias("p_not_toxic"), good.alias("p_good"), (good >= 0.5).alias("kept"))


def licence_notices(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices found in the documents."""
    return scan_licences(_table(spark, base, "documents"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited."""
    return find_leaks(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return audit_sources(_table(spark, base, "documents"), min_docs=3, top=200)


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """First eight whitened components of every embedding."""
    out = whitened_rows(_table(spark, base, "embeddings"), "embedding", top=8)
    # A deviation that 64 bits cannot hold is NULL.
    return out.select("vec_id", "component", "n", F.expr("try_cast(deviation as bigint)").alias("deviation"), "whitened", "explained", "identity_error")


def repeated_text_removal(spark: SparkSession, base: str) -> DataFrame:
    """Byte counts and a digest of each text without strings seen earlier."""
    out = drop_repeated_text(_table(spark, base, "documents"), length=100)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return out.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
