"""Near-duplicate groups by MinHash with tensored table keys.

Table keys are pairs: ``side`` keys of one small hash collection combined
with ``side`` keys of another give ``side * side`` tables for the price of
``2 * side`` keys.  Texts that share a table key are candidates and every
link is confirmed on the full word-run sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.words import GOLDEN, WordHashes, mix, shingles
from comptoir.operators.components import connected_components
from comptoir.operators.loads import keep

SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"
# Largest comparison block: documents, and word runs summed over them.
BLOCK_DOCS, BLOCK_RUNS = 256, 1 << 18


def _half_keys(runs: np.ndarray, side: int, rows: int) -> np.ndarray:
    """``2 * side`` keys, each of ``rows`` minimum hashes of the set."""
    odd = mix(np.arange(1, 2 * side * rows + 1, dtype=np.uint64) * GOLDEN) | np.uint64(1)
    least = np.full(len(odd), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(runs), 8192):
        least = np.minimum(least, (runs[None, start : start + 8192] * odd[:, None]).min(axis=1))
    keys = np.zeros(2 * side, np.uint64)
    for column in least.reshape(2 * side, rows).T:
        keys = mix(keys * GOLDEN + column)
    return keys


def signatures(docs: DataFrame, width: int, side: int, rows: int) -> DataFrame:
    """Per document: size and fingerprint of its set, and its half keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordHashes()
        schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("keys", pa.list_(pa.int64()))])
        for batch in batches:
            sizes, prints, keys = [], [], []
            for text in batch.column(1):
                found = shingles(memo.of((text.as_py() or b"").lower().split()), width)
                sizes.append(len(found))
                prints.append((found.sum(dtype=np.uint64), mix(found * GOLDEN).sum(dtype=np.uint64)))
                keys.append(_half_keys(found, side, rows).view(np.int64) if len(found) else [])
            prints = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]), pa.array(keys, pa.list_(pa.int64()))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, SIGNATURE)


def _around(distinct: DataFrame, side: int) -> DataFrame:
    """Documents around each centre, from shared table keys.

    A table key's centre is the member that shares the most keys overall,
    which for edited copies is the text they stem from.  Documents that share
    a table key are so around the same centre.
    """
    tables = distinct.select(
        "doc_id", "n_shingles",
        F.explode(F.expr(f"flatten(transform(slice(keys, 1, {side}), a -> transform(slice(keys, {side + 1}, {side}), b -> xxhash64(a, b))))")).alias("key"),
    )
    shared = tables.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    members = keep(tables.join(shared, "key"), "table-keys")
    weight = members.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    members = members.join(weight, "doc_id")
    centres = members.groupBy("key").agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("minus"))).alias("top")).select("key", (-F.col("top.minus")).alias("centre"))
    return keep(members.join(centres, "key").where("doc_id <> centre").select("centre", "doc_id", "n_shingles").distinct(), "around")


def _sizes(around: DataFrame) -> DataFrame:
    """Number of comparison blocks for the documents around each centre."""
    return around.groupBy("centre").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / F.greatest(F.lit(BLOCK_RUNS), 4 * F.max("n_shingles")))).alias("blocks")
    )


def _spread(around: DataFrame, sizes: DataFrame) -> DataFrame:
    return around.join(sizes, "centre").select("centre", F.expr("pmod(xxhash64(doc_id, centre), blocks)").alias("block"), "doc_id")


def _each(sizes: DataFrame, name: str) -> DataFrame:
    return sizes.select("centre", F.explode(F.expr("sequence(0L, blocks - 1)")).alias(name))


def _blocks(around: DataFrame) -> DataFrame:
    """Blocks ``(centre, block, doc_id)`` of bounded size, each with its centre."""
    sizes = _sizes(around)
    return _spread(around, sizes).union(_each(sizes, "block").select("centre", "block", F.col("centre").alias("doc_id")))


def _unmet(around: DataFrame, roots: DataFrame) -> DataFrame | None:
    """Further blocks for pairs that were in different blocks of one centre.

    Documents that are linked already need not meet.  So the largest linked
    set around a centre is left as it is, and every other document there
    meets all blocks.
    """
    sizes = keep(_sizes(around).where("blocks > 1"), "large-centres")
    if sizes.isEmpty():
        return None
    linked = around.join(sizes.select("centre"), "centre").join(roots.withColumnRenamed("a", "doc_id"), "doc_id", "left")
    linked = keep(linked.select("centre", "doc_id", "n_shingles", F.coalesce("b", "doc_id").alias("root")), "linked")
    largest = linked.groupBy("centre", "root").agg(F.count("*").alias("n")).groupBy("centre").agg(F.max_by("root", F.struct("n", "root")).alias("largest"))
    apart = keep(linked.join(largest, "centre").where("root <> largest").select("centre", "doc_id", "n_shingles"), "apart")
    parts = _sizes(apart)
    both = F.expr("shiftleft(block, 32) + part").alias("block")
    met = _spread(linked, sizes).join(_each(parts, "part"), "centre").select("centre", both, "doc_id")
    meeting = _spread(apart, parts).withColumnRenamed("block", "part").join(_each(sizes, "block"), "centre").select("centre", both, "doc_id")
    return met.union(meeting).distinct()


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of the pairs that meet the similarity, from full sets."""
    sizes = np.array([len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = (np.cumsum(times > 1) - 1)[column]
    row, common = row[times[column] > 1], common[times[column] > 1]
    order = np.argsort(common, kind="stable")
    row, common = row[order], common[order]
    both = np.zeros((len(sets), len(sets)))
    for start in range(0, int(common[-1]) + 1 if len(common) else 0, 4096):
        part = slice(*np.searchsorted(common, (start, start + 4096)))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[row[part], common[part] - start] = 1
        both += holds @ holds.T
    return 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)


def _confirm(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that tie together what is similar within each block."""

    def links(ids: list[int], texts: list[bytes], memo: WordHashes) -> Iterator[tuple[int, int]]:
        if len(ids) < 2:
            return
        near = _linked([shingles(memo.of(x.lower().split()), width) for x in texts], percent)
        ids, free = np.array(ids), np.ones(len(ids), bool)
        for first in range(len(ids)):
            reached = free & (np.arange(len(ids)) == first)
            free &= ~reached
            while reached.any():
                reached = free & near[reached].any(axis=0)
                free &= ~reached
                yield from ((int(ids[first]), int(x)) for x in ids[reached])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, at, ids, texts, found = WordHashes(), None, [], [], []
        for batch in batches:
            for centre, block, doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (centre, block) != at:
                    found += links(ids, texts, memo)
                    at, ids, texts = (centre, block), [], []
                ids.append(doc)
                texts.append(text)
            yield pa.RecordBatch.from_pydict({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})
            found = []
        found = [*links(ids, texts, memo)]
        yield pa.RecordBatch.from_pydict({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

    return members.repartition("centre", "block").sortWithinPartitions("centre", "block").select("centre", "block", "doc_id", "text").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, side: int = 7, rows: int = 2) -> DataFrame:
    """Group documents whose word-run sets overlap by ``percent`` or more.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns one
    row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` reachable over links.  Equal sets are one class and
    are compared once.  A text that is NULL or holds no word has size 0 and
    its own component; a NULL ``doc_id`` has component NULL.  Rows that repeat
    a ``doc_id`` are one document.  An empty table gives an empty result.

    With the default keys a pair at similarity 0.85 is missed as a candidate
    about once in 4,000 times, and rarer above.  All candidates are compared
    but those that other links tie together already.
    """
    signed = keep(signatures(docs, width, side, rows), "signatures")
    classes = keep(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "set_a", "set_b").agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys")),
        "classes",
    )
    around = _around(classes, side)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).where("text is not null")
    # Only texts that have a candidate are compared.  They are cut out once for
    # both rounds, and merged in at any size since they grow with the documents.
    compared = around.select("doc_id").union(around.select("centre")).distinct()
    texts = keep(texts.join(compared.hint("merge"), "doc_id", "left_semi"), "candidate-texts")
    links = lambda blocks: _confirm(texts.join(blocks.hint("merge"), "doc_id"), width, percent)
    roots = connected_components(links(_blocks(around)))
    if (unmet := _unmet(around, roots)) is not None:
        roots = connected_components(roots.select("a", "b").union(links(unmet)))
    found = classes.join(roots, classes["doc_id"] == roots["a"], "left").select("n_shingles", "set_a", "set_b", F.coalesce("b", "doc_id").alias("component_id"))
    return signed.join(found, ["n_shingles", "set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )
