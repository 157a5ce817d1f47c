"""Export a segment of ids in bounded batches, as JSON bodies."""

from __future__ import annotations

import json
import sys

from collections.abc import Callable, Iterable

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Functions of this module run in Python workers; ship them by value so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def segment_batches(segment: DataFrame, name: str, id_col: str, batch_size: int) -> DataFrame:
    """Split a segment into bodies ``{nom, contacts}`` of at most ``batch_size`` ids.

    Ids are numbered in id order within hash buckets sized so that each
    bucket holds about one batch, then cut into batches of the given size.
    Returns one row per batch: ``lot``, ``taille`` and the JSON ``corps``.
    """
    n = segment.select(F.count(F.lit(1))).first()[0]
    buckets = max(1, -(-n // batch_size))
    ids = segment.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
    ids = ids.withColumn("__b", F.pmod(F.xxhash64("id"), F.lit(buckets)))
    from pyspark.sql import Window

    w = Window.partitionBy("__b").orderBy("id")
    ids = ids.withColumn("__k", F.floor((F.row_number().over(w) - 1) / batch_size))
    grouped = ids.groupBy("__b", "__k").agg(F.sort_array(F.collect_list("id")).alias("contacts"))
    return grouped.select(
        F.concat_ws("-", F.col("__b").cast("string"), F.col("__k").cast("string")).alias("lot"),
        F.size("contacts").alias("taille"),
        F.to_json(F.struct(F.lit(name).alias("nom"), F.col("contacts"))).alias("corps"),
    )


def count_contacts(body: str) -> int:
    """Answer of a local receiver: the number of contacts in ``body``."""
    return len(json.loads(body)["contacts"])


def send_batches(batches: DataFrame, send: Callable[[str], int]) -> DataFrame:
    """Send each body with ``send`` (which returns the acknowledged size).

    Sending runs on the executors, one partition at a time; the result
    holds the acknowledged size per batch so it can be checked.
    """
    def run(frames: Iterable) -> Iterable:
        for pdf in frames:
            out = pdf[["lot", "taille"]].copy()
            out["acquitte"] = [int(send(body)) for body in pdf["corps"]]
            yield out

    return batches.select("lot", "taille", "corps").mapInPandas(run, "lot string, taille int, acquitte int")


def drop_batches(batches: DataFrame, outbox: str) -> DataFrame:
    """Leave the bodies as JSON lines in ``outbox``, where the mail tool reads.

    The acknowledged size of a batch is the number of contacts found in the
    body as it arrived there.
    """
    batches.write.json(outbox)
    arrived = batches.sparkSession.read.schema(batches.schema).json(outbox)
    contacts = F.from_json("corps", "nom string, contacts array<bigint>")["contacts"]
    return arrived.select("lot", "taille", F.size(contacts).alias("acquitte"))


def check_acknowledged(acks: DataFrame, expected: int) -> bool:
    """True when every batch was acknowledged whole and the sizes add up."""
    r = acks.agg(F.sum("acquitte").alias("a"), F.count_if(F.col("acquitte") != F.col("taille")).alias("bad")).first()
    return (r["a"] or 0) == expected and r["bad"] == 0
