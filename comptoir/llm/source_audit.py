"""Which words set the sources of a language apart from each other.

The terms that enough documents of a language hold become its vocabulary,
kept as minimal transducers over runs of sorted terms.  The texts are counted
again through these transducers, so rare words never leave their task, and
terms are known by their place in byte order from then on.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from comptoir.llm.transducer import Transducer
from comptoir.operators.loads import keep

# Letters stay, A-Z in lower case; every other ASCII byte parts words.  All
# bytes of letters beyond ASCII are 128 or more.
LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
# Shares are whole parts of a billion, so that sums and ties are exact.
PARTS = 1_000_000_000
# Terms of one transducer, and terms that tasks hold at a time.
RUN, HELD = 1 << 16, 1 << 24


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text in order."""
    return (text or b"").translate(LETTERS).split()


def _vocabulary(docs: DataFrame, min_docs: int) -> DataFrame:
    """``(lang, term)`` found in at least ``min_docs`` documents of the language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = defaultdict(Counter)
            for lang, _, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                seen[lang].update(set(terms_of(text)))
            for lang, docs_of in seen.items():
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(docs_of), "term": pa.array(docs_of, pa.binary()), "docs": pa.array(docs_of.values(), pa.int64())})

    found = docs.mapInArrow(run, "lang string, term binary, docs long")
    return found.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).select("lang", "term")


class Vocabulary:
    """The stored terms of every language as transducers over sorted runs."""

    def __init__(self, terms: DataFrame):
        self.machines = keep(_transducers(terms), "transducers")
        self.runs, before = [], Counter()
        for lang, first, size in sorted(self.machines.select("lang", "first", "terms").collect()):
            self.runs.append((lang, bytes(first), before[lang], size))
            before[lang] += size

    def portions(self) -> Iterator[dict[str, list[tuple[bytes, int, int, bytes]]]]:
        """Runs by language, about ``HELD`` terms at a time.

        A run is ``(first term, terms before it in its language, its number
        of terms, transducer)``.  So tasks and the driver hold a bounded part
        of a vocabulary of any size, and texts are read once per part.
        """
        end = np.cumsum([size for *_, size in self.runs])
        for _, part in groupby(zip(self.runs, end, strict=True), key=lambda run: (run[1] - 1) // HELD):
            part = [run for run, _ in part]
            low, high = (F.struct(F.lit(run[0]), F.lit(run[1])) for run in (part[0], part[-1]))
            found = self.machines.where(F.struct("lang", "first").between(low, high)).collect()
            machine, runs = {(r.lang, bytes(r.first)): bytes(r.machine) for r in found}, defaultdict(list)
            for lang, first, offset, size in part:
                runs[lang].append((first, offset, size, machine[lang, first]))
            yield dict(runs)


def _transducers(terms: DataFrame) -> DataFrame:
    """Minimal transducers over runs of at most ``RUN`` sorted terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((lang, term) for b in batches for lang, term in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for lang, own in groupby(rows, key=lambda row: row[0]):
            while some := [term for _, term in islice(own, RUN)]:
                machine = cloudpickle.dumps(Transducer(some))
                yield pa.RecordBatch.from_pydict({"lang": [lang], "first": pa.array(some[:1], pa.binary()), "terms": pa.array([len(some)], pa.int64()), "machine": pa.array([machine], pa.binary())})

    ordered = terms.repartitionByRange("lang", "term").sortWithinPartitions("lang", "term")
    return ordered.mapInArrow(run, "lang string, first binary, terms long, machine binary")


def _recount(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Occurrences ``(lang, source, place, n)`` of the terms in the texts."""

    def through(runs) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(runs)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            opened = {}
            for batch in batches:
                counts = defaultdict(lambda: defaultdict(Counter))
                for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    counts[lang][source].update(terms_of(text))
                for lang, sources in counts.items():
                    own = shared.value.get(lang, [])
                    if lang not in opened:
                        opened[lang] = [cloudpickle.loads(blob) for *_, blob in own]
                    words, place = sorted(set().union(*sources.values())), {}
                    bounds = [bisect_left(words, first) for first, *_ in own] + [len(words)]
                    for (_, offset, *_), machine, low, high in zip(own, opened[lang], bounds, bounds[1:], strict=False):
                        found = machine.places(words[low:high])
                        place.update((words[low + k], int(found[k]) + offset) for k in np.flatnonzero(found >= 0))
                    for source, seen in sources.items():
                        kept = [(place[word], n) for word, n in seen.items() if word in place]
                        at, n = np.array(kept, np.int64).reshape(-1, 2).T
                        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(n), pa.string()), "source": pa.array([source] * len(n), pa.string()), "place": at, "n": n})

        return docs.mapInArrow(run, "lang string, source string, place long, n long")

    parts = [through(runs) for runs in vocabulary.portions()]
    if not parts:
        return docs.selectExpr("lang", "source", "0L as place", "0L as n").where("false")
    return reduce(DataFrame.union, parts).groupBy("lang", "source", "place").agg(F.sum("n").alias("n"))


def _named(found: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Put the term of each ``place`` in ``item``."""

    def through(runs) -> DataFrame:
        shared = found.sparkSession.sparkContext.broadcast(runs)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            opened = {}
            for batch in batches:
                named = []
                for row in batch.to_pylist():
                    own = shared.value.get(row["lang"], [])
                    k = bisect_right([offset for _, offset, *_ in own], row["place"]) - 1
                    if k >= 0 and row["place"] < own[k][1] + own[k][2]:
                        if (row["lang"], k) not in opened:
                            opened[row["lang"], k] = cloudpickle.loads(own[k][3])
                        named.append(row | {"item": opened[row["lang"], k].term(row["place"] - own[k][1]).decode()})
                yield pa.RecordBatch.from_pylist(named, schema=batch.schema.append(pa.field("item", pa.string())))

        return found.mapInArrow(run, "lang string, source string, place long, value long, rank int, item string")

    parts = [through(runs) for runs in vocabulary.portions()]
    return reduce(DataFrame.union, parts) if parts else found.withColumn("item", F.lit(""))


def _share(n: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in whole parts of a billion, exact at any size."""
    return F.expr(f"1 + (cast({n} + 1 as decimal(20,0)) * cast({PARTS} as decimal(10,0))) div cast({total} + {terms} as decimal(20,0))")


def _typical_terms(counts: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """Terms that a source holds more often than its language does."""
    whole = counts.groupBy("lang", "place").agg(F.sum("n").alias("all_n"))
    shares = counts.join(whole, ["lang", "place"]).join(groups, ["lang", "source"]).select("lang", "source", "place", _share("n", "total", "terms").alias("p"), _share("all_n", "all_total", "terms").alias("q"))
    valued = shares.where("p > q").selectExpr("lang", "source", "place", "((p - q) * (p - q)) div q as value")
    # Places are in byte order of the terms, so they also settle ties.
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "place")
    return valued.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _divergences(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Distance of every source from each other one of its language.

    Terms are dealt in blocks; a task adds up one block for all pairs of
    sources at a time, from a table of ``sources * width`` counts.
    """
    widths = groups.groupBy("lang").agg(F.expr("greatest(64, (1 << 20) div count(*))").alias("width"))
    sized = groups.join(widths, "lang")
    # Every block has one row per source, also of those without its terms.
    heads = sized.select("lang", F.explode(F.expr("sequence(0L, greatest(terms - 1, 0) div width)")).alias("block"), "source", F.lit(-1).cast("long").alias("place"), "total", "terms", "width")
    cells = counts.join(widths, "lang").select("lang", F.expr("place div width").alias("block"), "source", F.expr("place % width").alias("place"), F.col("n").alias("total"), F.lit(0).cast("long").alias("terms"), "width")

    def distances(heads: list[dict], cells: list[dict], block: int) -> Iterator[pa.RecordBatch]:
        names = [h["source"] for h in heads]
        at, terms, width = {s: k for k, s in enumerate(names)}, heads[0]["terms"], heads[0]["width"]
        n = np.ones((len(names), max(0, min(width, terms - block * width))), np.int64)
        for cell in cells:
            n[at[cell["source"]], cell["place"]] += cell["total"]
        whole = np.array([[max(1, h["total"] + terms)] for h in heads])
        # In two steps, so that no product leaves 64 bits.
        first, rest = np.divmod(n * 31_250, whole)
        p = 1 + first * 32_000 + rest * 32_000 // whole
        for k, source in enumerate(names):
            value = ((p[k] - p) ** 2 // p).sum(axis=1)
            others = [j for j in range(len(names)) if j != k]
            yield pa.RecordBatch.from_pydict({"lang": pa.array([heads[0]["lang"]] * len(others), pa.string()), "source": pa.array([source] * len(others), pa.string()), "item": pa.array([names[j] for j in others], pa.string()), "value": value[others]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (_, block), own in groupby(rows, key=lambda row: (row["lang"], row["block"])):
            own = list(own)
            yield from distances([r for r in own if r["place"] < 0], [r for r in own if r["place"] >= 0], block)

    dealt = heads.union(cells).repartition("lang", "block").sortWithinPartitions("lang", "block")
    added = dealt.mapInArrow(run, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return added.withColumn("rank", F.row_number().over(order))


def audit_sources(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """Compare the word use of sources within each language.

    Reads ``text``, ``lang`` and ``source``; other columns are ignored and a
    NULL counts as an empty string.  Returns ``lang, source, part, item,
    value, rank``: part ``pair`` gives the divergence from every other source
    of the language, part ``term`` the ``top`` terms that the source holds
    more often than its language.  Equal values rank in byte order.  A
    language in which no term occurs in ``min_docs`` documents has only pairs,
    of value 0.  Each row is a document, repeated rows included.  An empty
    table gives an empty result.
    """
    text = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], F.col("text").cast("binary"))
    terms = keep(_vocabulary(text, min_docs), "vocabulary")
    vocabulary = Vocabulary(terms)
    counts = keep(_recount(text, vocabulary), "term-counts")
    own = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = text.select("lang", "source").distinct().join(own, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0, ["total", "terms"])
    groups = keep(groups.withColumn("all_total", F.sum("total").over(Window.partitionBy("lang"))), "sources")
    typical = _named(keep(_typical_terms(counts, groups, top).select("lang", "source", "place", "value", "rank"), "typical-terms"), vocabulary)
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    return _divergences(counts, groups).select(*columns("pair")).union(typical.select(*columns("term")))
