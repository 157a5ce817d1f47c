"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.operators.loads import keep


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours point at the smallest node around it."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))


def _towards_parent(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours point at the smallest of these."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(a, b)`` links in; one row per linked node out: ``a`` and its root.

    The root is the smallest node of the component and has no row itself.
    Links of a node to itself or with a NULL end are ignored.  Every round
    is a few joins over the remaining links; a node with very many links is
    reduced by aggregates and never gathered in one group.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = keep(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(30)"))).first()
        if state == before or not state[0]:
            return links
        links, before = keep(_towards_parent(_towards_smallest(links)), "links"), state
