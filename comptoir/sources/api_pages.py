"""Paged API responses landed as one JSON page per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.text import decode_utf8

# Envelope of a statistics page: paging fields around a list of results.
STATS_PAGE_SCHEMA = (
    "page int, par_page int, total int, a_page_suivante boolean, "
    "resultats array<struct<campagne_id:bigint,nom:string,envoyes:bigint,ouverts:bigint,"
    "clics:bigint,desabonnements:bigint,taux_ouverture:string,taux_clic:string>>"
)


def parse_pages(files: DataFrame, schema: str = STATS_PAGE_SCHEMA) -> DataFrame:
    """One row per landed page: fetch folder ``lot``, path, arrival and body."""
    return files.select(
        F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("lot"),
        "path",
        "recu_le",
        F.from_json(decode_utf8(F.col("contenu")), schema).alias("p"),
    ).select("lot", "path", "recu_le", "p.*")


def fetch_status(pages: DataFrame) -> DataFrame:
    """Per fetch: its stop page, completeness, missing pages and pages kept.

    Pages with an equal number count once (the smallest path wins).  The
    fetch runs from page 1 to the first page without a next page; a fetch
    without that stop page, or missing a page before it, is incomplete.
    """
    w = Window.partitionBy("lot", "page").orderBy("path")
    uniq = pages.where(F.col("page").isNotNull()).withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")
    per = uniq.groupBy("lot").agg(
        F.min(F.when(~F.col("a_page_suivante"), F.col("page"))).alias("derniere_page"),
        F.collect_set("page").alias("__pages"),
        F.max("page").alias("__maxp"),
        F.max("recu_le").alias("recu_le"),
    )
    upto = F.coalesce(F.col("derniere_page"), F.col("__maxp"))
    missing = F.array_except(F.sequence(F.lit(1), F.greatest(upto, F.lit(1))), F.col("__pages"))
    return per.select(
        "lot",
        "derniere_page",
        "recu_le",
        missing.alias("pages_manquantes"),
        (F.col("derniere_page").isNotNull() & (F.size(missing) == 0)).alias("complet"),
    ), uniq


def assemble_fetches(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of complete fetches, and the status of every fetch, from files."""
    return assemble_pages(parse_pages(files))


def assemble_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of complete fetches, and the status of every fetch.

    Returns ``(rows, status)``; ``rows`` holds one row per result of the
    pages up to the stop page of each complete fetch, with ``lot``,
    ``page`` and the fetch's arrival ``recu_le``.
    """
    status, uniq = fetch_status(pages)
    ok = status.where("complet").select("lot", "derniere_page", F.col("recu_le").alias("__fetch_at"))
    kept = uniq.join(ok, "lot").where(F.col("page") <= F.col("derniere_page"))
    rows = kept.select("lot", "page", F.col("__fetch_at").alias("recu_le"), F.explode("resultats").alias("r")).select(
        "lot", "page", "recu_le", "r.*"
    )
    return rows, status
