"""Remove long strings that occur earlier in the corpus.

Every string of ``length`` bytes has an anchor: of the short byte runs in it,
the one with the smallest hash.  Equal strings have equal anchors, so only
texts around a repeated anchor can hold a repeated string.  Neighbouring
strings with one anchor form a piece.  Equal pieces are found by their hashes;
where different pieces have the same anchor, their strings are put in suffix
order, in which equal strings are neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from comptoir.llm.suffix_sort import Powers, PrefixHashes, same_bytes, sort_suffixes
from comptoir.llm.words import GOLDEN, mix
from comptoir.operators.loads import keep

# Bytes hashed at a time, and pieces sorted at a time.
PART, BLOCK = 1 << 20, 4096
NEW, COPY, EDGE = 0, 1, 2
# Anchors have this share of a string's length.  Shorter ones recur by chance,
# and in a large corpus nearly every text would have to be sorted.
SHARE = 0.3
PIECE = "gram long, piece long, id long, tie int, start long, strings int, lead int, known int"


def _pieces_of(text: np.ndarray, sizes: np.ndarray, length: int, powers: Powers) -> tuple[np.ndarray, ...]:
    """Pieces of texts that follow each other in ``text``.

    Returns their anchor hash, own hash, start, number of strings, and the
    distance from the start to the anchor.
    """
    hashes, size = PrefixHashes(text, powers), max(1, int(SHARE * length))
    grams = mix(hashes.of(np.arange(len(text) - size + 1), size))
    # The place in the low bits settles ties: the first of equal runs wins.
    low = np.uint64(PART - 1)
    least, width, wanted = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1, length - size + 1
    while 2 * width <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[: len(least) - (wanted - width)], least[wanted - width :])
    room = np.maximum(sizes - length + 1, 0)
    ends = np.cumsum(sizes)
    start = np.repeat(ends - sizes - np.cumsum(room) + room, room) + np.arange(room.sum())
    if not len(start):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    anchor = (least[start] & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(start) != 1)]))
    strings = np.diff(np.concatenate([first, [len(start)]]))
    start, anchor = start[first], anchor[first]
    return grams[anchor], mix(hashes.of(start, strings + length - 1) + strings.astype(np.uint64) * GOLDEN), start, strings, anchor - start


def _cut(docs: DataFrame, length: int) -> DataFrame:
    """All pieces of all texts.

    What a batch shows by itself is noted in ``known``: a copy of an earlier
    piece, or one more piece around an anchor that has two already.  These
    need not meet the other batches, so a passage that most documents share
    brings only few rows per batch to one place.
    """

    def parts(ids, ties, texts) -> Iterator[tuple[np.ndarray, list[tuple]]]:
        """Texts joined to at most ``PART`` bytes; longer ones overlap."""
        joined, rows, size = [], [], 0
        for doc, tie, text in zip(ids, ties, texts, strict=True):
            for begin in range(0, max(1, len(text) - length + 1), PART // 2):
                some = text[begin : begin + PART // 2 + length - 1]
                if size + len(some) > PART:
                    yield np.frombuffer(b"".join(joined), np.uint8), rows
                    joined, rows, size = [], [], 0
                if len(some) >= length:
                    joined.append(some)
                    rows.append((doc, tie, begin - size, len(some)))
                    size += len(some)
        if rows:
            yield np.frombuffer(b"".join(joined), np.uint8), rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers(PART)
        for batch in batches:
            found = []
            for text, rows in parts(*(c.to_pylist() for c in batch.columns)):
                doc, tie, shift, sizes = np.array(rows, np.int64).T
                gram, piece, start, strings, lead = _pieces_of(text, sizes, length, powers)
                own = np.searchsorted(np.cumsum(sizes), start, side="right")
                found.append([gram.view(np.int64), piece.view(np.int64), doc[own], tie[own], start + shift[own], strings, lead])
            if not found:
                continue
            gram, piece, doc, tie, start, strings, lead = (np.concatenate(c) for c in zip(*found, strict=True))
            order = np.lexsort((start, tie, doc, piece, gram))
            gram, piece, doc, tie, start, strings, lead = (c[order] for c in (gram, piece, doc, tie, start, strings, lead))
            differs = lambda *columns: np.concatenate([[True], np.any([np.diff(c) != 0 for c in columns], axis=0)])
            other_gram, other_piece, other_place = differs(gram), differs(gram, piece), differs(gram, piece, doc, tie, start)
            nth = np.cumsum(other_piece)
            nth -= np.maximum.accumulate(np.where(other_gram, nth, 0))
            known = np.where(~other_piece, COPY, np.where(nth >= 2, EDGE, NEW))
            # A repeated row is the same place again.
            once = lambda which: [c[other_place & which] for c in (gram, piece, doc, tie, start, strings, lead, known)]
            open_, sure = once(known != COPY), once(known == COPY)
            # Of copies only the bytes they cover matter, so neighbours are joined.
            order = np.lexsort((sure[4], sure[3], sure[2]))
            doc, tie, start, strings = (c[order] for c in sure[2:6])
            if len(order):
                begins = np.flatnonzero(differs(doc, tie, start - np.cumsum(strings) + strings))
                none = np.zeros(len(begins), np.int64)
                sure = [none, none, doc[begins], tie[begins], start[begins], np.add.reduceat(strings, begins), none, none + COPY]
            columns = [np.concatenate(pair) for pair in zip(open_, sure, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32()), strict=True)],
                names=["gram", "piece", "id", "tie", "start", "strings", "lead", "known"],
            )

    return docs.mapInArrow(run, PIECE)


def _sort_edges(edges: DataFrame, length: int) -> DataFrame:
    """Repeated strings among pieces that share an anchor but differ.

    Returns ranges ``(id, tie, start, end)``.  An anchor with more than
    ``BLOCK`` pieces is sorted in several blocks; the strings that are first
    in such a block come back with their hashes ``a`` and ``b``, by which the
    blocks are merged.
    """

    def repeated(rows: list[dict]) -> Iterator[tuple]:
        sizes = np.array([len(r["bytes"]) for r in rows])
        text = np.frombuffer(b"".join(r["bytes"] for r in rows), np.uint8)
        hashes = PrefixHashes(text, Powers(len(text)))
        strings = np.array([r["strings"] for r in rows])
        piece = np.repeat(np.arange(len(rows)), strings)
        nth = np.arange(len(piece)) - np.repeat(np.cumsum(strings) - strings, strings)
        start = (np.cumsum(sizes) - sizes)[piece] + nth
        # Equal strings have their anchor at the same distance.
        anchor = np.cumsum([0] + [(a["gram"], a["block"]) != (b["gram"], b["block"]) for a, b in zip(rows, rows[1:], strict=False)])
        group = anchor[piece] * 2 * length + np.array([r["lead"] for r in rows])[piece] - nth + length
        # Strings whose hash occurs once have no equal and need no place.
        once = mix(hashes.of(start, length) + group.astype(np.uint64) * GOLDEN)
        order = np.argsort(once)
        twice = np.flatnonzero(once[order[1:]] == once[order[:-1]])
        some = np.unique(order[np.concatenate([twice, twice + 1])])
        order = some[sort_suffixes(hashes, start[some], group[some], length)]
        a, b = order[:-1], order[1:]
        near = np.flatnonzero((group[a] == group[b]) & (hashes.of(start[a], length) == hashes.of(start[b], length)))
        near = near[same_bytes(text, start[a[near]], start[b[near]], length)]
        again = np.zeros(len(piece), bool)
        again[b[near]] = True
        # Neighbouring repeated strings of a piece are one range.
        again = again.astype(int) * (piece + 1)
        edge = np.flatnonzero(np.diff(again, prepend=0, append=0))
        for low, high in zip(edge, edge[1:], strict=False):
            if again[low]:
                row = rows[piece[low]]
                yield row["id"], row["tie"], row["start"] + int(nth[low]), row["start"] + int(nth[high - 1]) + length, None, None
        for k in np.flatnonzero((again == 0) & np.array([r["blocks"] > 1 for r in rows])[piece]):
            row, one = rows[piece[k]], hashes.of(start[k : k + 1], length)
            at = row["start"] + int(nth[k])
            yield row["id"], row["tie"], at, at + length, int(one.view(np.int64)[0]), row["gram"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0

        def done() -> pa.RecordBatch:
            found = list(zip(*repeated(rows), strict=True)) if rows else [()] * 6
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(found or [()] * 6, types, strict=True)], names=["id", "tie", "start", "end", "a", "b"])

        for batch in batches:
            for row in batch.to_pylist():
                at = row["gram"], row["block"]
                if rows and at != (rows[-1]["gram"], rows[-1]["block"]) and size > PART // 4:
                    yield done()
                    rows, size = [], 0
                if not rows or (*at, row["id"], row["tie"], row["start"]) != tuple(rows[-1][c] for c in ("gram", "block", "id", "tie", "start")):
                    rows.append(row)
                    size += len(row["bytes"])
        yield done()

    dealt = edges.repartition("gram", "block").sortWithinPartitions("gram", "block", "id", "tie", "start")
    return dealt.select("gram", "block", "blocks", "id", "tie", "start", "strings", "lead", "bytes").mapInArrow(run, "id long, tie int, start long, end long, a long, b long")


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """Ranges of bytes ``(id, tie, start, end)`` that occur earlier as well."""
    # Rows that are decided in their batch are spread over all tasks.
    pieces = _cut(texts, length).withColumn("deal", F.expr(f"if(known = {NEW}, gram, id)"))
    same, around = Window.partitionBy("deal", "piece", "known").orderBy("id", "tie", "start"), Window.partitionBy("deal")
    judged = pieces.withColumn("nth", F.rank().over(same)).withColumn("several", F.min("piece").over(around) != F.max("piece").over(around))
    copy = (F.col("known") == COPY) | (F.col("nth") > 1)
    judged = judged.withColumn("copy", copy).where(F.col("copy") | (F.col("known") == EDGE) | F.col("several"))
    judged = keep(judged.select("gram", "id", "tie", "start", "strings", "lead", "copy"), "repeated-pieces")
    copies = judged.where("copy").select("id", "tie", "start", (F.col("start") + F.col("strings") + length - 1).alias("end"))
    edges = judged.where("not copy")
    blocks = edges.groupBy("gram").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    edges = edges.join(blocks, "gram", "left").na.fill(1, ["blocks"]).withColumn("block", F.expr("pmod(xxhash64(id, tie, start), blocks)"))
    # Pieces grow with the documents, so they are merged with the texts at any size.
    edges = texts.join(edges.hint("merge"), ["id", "tie"]).withColumn("bytes", F.expr(f"substring(text, int(start) + 1, strings + {length - 1})"))
    sorted_ = keep(_sort_edges(edges, length), "repeated-strings")
    merged = Window.partitionBy("a", "b").orderBy("id", "tie", "start")
    late = sorted_.where("a is not null").withColumn("nth", F.rank().over(merged)).where("nth > 1")
    return copies.union(sorted_.where("a is null").select("id", "tie", "start", "end")).union(late.select("id", "tie", "start", "end"))


def drop_repeated_text(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove each byte of a ``length``-byte string that also starts earlier.

    Earlier is a smaller ``doc_id``, or the same document and an earlier
    start; strings may overlap and are judged on the texts as given.  Reads
    ``doc_id`` and ``text`` (other columns are ignored) and returns per row
    ``doc_id``, ``n_bytes``, ``spans`` (removed ranges as ``start, end``) and
    ``kept`` (what is left, as bytes, since a range may begin inside a
    letter).  A NULL text is empty; a NULL ``doc_id`` comes before all others.
    Repeated rows are one document.  Different texts under one ``doc_id`` come
    in the order of a hash of theirs.  An empty table gives an empty result.
    """
    first = F.lit(-(1 << 63)).cast("long")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), first).alias("id"), F.hash("text").alias("tie"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    ranges = repeated_ranges(texts.where(F.octet_length("text") >= length), length)
    ranges = ranges.groupBy("id", "tie").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                text, spans, kept, at = row["text"], [], [], 0
                for found in row["ranges"] or []:
                    if spans and found["start"] <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], found["end"])
                    else:
                        spans.append(dict(found))
                for span in spans:
                    kept.append(text[at : span["start"]])
                    at = span["end"]
                out.append({"doc_id": None if row["id"] == -(1 << 63) else row["id"], "n_bytes": len(text), "spans": spans, "kept": b"".join([*kept, text[at:]])})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    found = texts.join(ranges.hint("merge"), ["id", "tie"], "left").select("id", "text", "ranges")
    return found.mapInArrow(run, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
