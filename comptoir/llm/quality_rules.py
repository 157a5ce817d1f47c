"""Quality rules whose limits follow the data of each language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from comptoir.llm.words import WordHashes, ngrams
from comptoir.operators.loads import keep

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines", "n_twice"]
BLANK_BYTES, SYMBOL_BYTES = b" \t\n\x0b\x0c\r", b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
FOLLOWING = bytes(range(128, 192))
WINDOW = 5

# Per document: a measure to judge, and the least spread it is taken to have,
# so that a group in which nearly all documents agree tolerates small ones.
MEASURES = {
    "symbols": ("n_symbols / greatest(word_chars, 1)", 0.005),
    "word_length": ("word_chars / greatest(n_words, 1)", 0.3),
    "capitals": ("n_capitals / greatest(word_chars, 1)", 0.02),
    "repeats": ("n_repeat_words / greatest(n_words, 1)", 0.012),
    "lines": ("n_dup_lines / greatest(n_lines, 1)", 0.04),
    "stutter": ("n_twice / greatest(n_words, 1)", 0.005),
}
# Sketch bins are a tenth wide, so quantiles are right to within 5 percent.
BASE = 1.1


def _repeated_words(hashes: np.ndarray) -> int:
    """Words inside a run of ``WINDOW`` words that the text has twice or more."""
    runs = ngrams(hashes, WINDOW)
    if len(runs) < 2:
        return 0
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    inside = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + WINDOW, -1)
    return int((np.cumsum(inside) > 0).sum())


def _counts(text: bytes, memo: WordHashes) -> tuple[int, ...]:
    words = text.split()
    hashes = memo.of(words)
    lines = [x for x in text.split(b"\n") if x.strip(BLANK_BYTES)]
    without = lambda drop: len(text) - len(text.translate(None, drop))
    return (
        len(words),
        len(text) - without(BLANK_BYTES + FOLLOWING),
        without(SYMBOL_BYTES),
        len(lines) - len(set(lines)),
        _repeated_words(hashes),
        without(CAPITALS),
        len(lines),
        int(np.count_nonzero(hashes[1:] == hashes[:-1])),
    )


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of each whole text."""
    names = ["doc_id", "lang", "source"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordHashes()
        for batch in batches:
            rows = np.array([_counts(x.as_py() or b"", memo) for x in batch.column(3)], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *(pa.array(c) for c in rows.T)], names=[*names, *COUNTS])

    given = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), F.col("text").cast("binary"))
    return given.mapInArrow(run, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def sketches(measured: DataFrame) -> DataFrame:
    """Quantile sketches: rows per group, measure and logarithmic bin.

    Sketches merge by adding their counts.  ``level`` 0 is one sketch per
    language and source, 1 per language, and 2 over everything.
    """
    bins = [F.struct(F.lit(m).alias("measure"), F.when(F.col(m) > 0, F.ceil(F.log(BASE, F.col(m)))).alias("bin")) for m in MEASURES]
    own = measured.select("lang", "source", F.explode(F.array(*bins)).alias("b")).groupBy("lang", "source", "b.measure", "b.bin").agg(F.count("*").alias("n"))
    own = keep(own.withColumn("level", F.lit(0)), "sketches")
    none = F.lit(None).cast("string")
    by_lang = own.groupBy("lang", none.alias("source"), "measure", "bin").agg(F.sum("n").alias("n"), F.lit(1).alias("level"))
    merged = own.groupBy(none.alias("lang"), none.alias("source"), "measure", "bin").agg(F.sum("n").alias("n"), F.lit(2).alias("level"))
    return own.unionByName(by_lang).unionByName(merged)


def limits(sketched: DataFrame, width: float, least: int) -> DataFrame:
    """One row per language and source with the highest value of each measure.

    The limit lies ``width`` spreads above the upper quartile, a spread being
    the distance from the median to that quartile.  The limit of a group's
    language counts as much as ``least`` documents of the group, and that of
    everything as much as ``least`` of the language, so small groups lean on
    larger ones and no limit jumps when a group grows.
    """
    group = ["level", "lang", "source", "measure"]
    upto = F.sum("n").over(Window.partitionBy(*group).orderBy(F.col("bin").asc_nulls_first()))
    size = F.sum("n").over(Window.partitionBy(*group))
    value = F.coalesce(2 * F.pow(F.lit(BASE), "bin") / (BASE + 1), F.lit(0.0))
    at = lambda q: F.min(F.when(F.col("upto") >= q * F.col("size"), F.col("value")))
    quartiles = sketched.withColumns({"upto": upto, "size": size, "value": value}).groupBy(*group).agg(at(0.5).alias("median"), at(0.75).alias("upper"), F.max("size").alias("size"))
    slack = F.coalesce(*[F.when(F.col("measure") == m, F.lit(s)) for m, (_, s) in MEASURES.items()])
    found = quartiles.withColumn("limit", F.col("upper") + width * F.greatest(F.col("upper") - F.col("median"), slack))
    found = keep(found.groupBy("level", "lang", "source").agg(F.max("size").alias("size"), *[F.max(F.when(F.col("measure") == m, F.col("limit"))).alias(f"max_{m}") for m in MEASURES]), "limits")
    tops = [f"max_{m}" for m in MEASURES]
    levels = [found.where(F.col("level") == k).select(F.struct("size", *tops).alias(f"at{k}"), F.col("lang").alias(f"lang{k}"), F.col("source").alias(f"source{k}")) for k in range(3)]
    every = levels[0].join(levels[1], F.col("lang0").eqNullSafe(F.col("lang1"))).join(F.broadcast(levels[2]))
    lean = lambda own, top, other: (F.col(f"{own}.size") * F.col(f"{own}.{top}") + least * other) / (F.col(f"{own}.size") + least)
    blended = [lean("at0", t, lean("at1", t, F.col(f"at2.{t}"))).alias(t) for t in tops]
    return every.select(F.col("lang0").alias("of_lang"), F.col("source0").alias("of_source"), *blended)


def judge_quality(docs: DataFrame, width: float = 12.0, least: int = 200) -> DataFrame:
    """Counts of every text, and whether it passes the quality rules.

    Takes ``doc_id``, ``lang``, ``source`` and ``text`` (other columns are
    ignored); returns one row per row with the counts, ``base_failed`` (fewer
    than 10 words, or over a fifth of them in repeated runs) and ``kept``.
    Texts that pass the base rule are dropped when a measure lies above the
    limit of their language and source; those limits come from quantile
    sketches of all documents and not from fixed cut-offs.  A NULL text has no
    words and fails; NULL is a language or source of its own.  An empty table
    gives an empty result.
    """
    counted = keep(text_counts(docs), "text-counts")
    measured = counted.withColumns({m: F.expr(e) for m, (e, _) in MEASURES.items()})
    tops = limits(sketches(measured), width, least)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    high = F.greatest(*[F.col(m) > F.col(f"max_{m}") for m in MEASURES])
    return measured.join(tops, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & ~high).alias("kept")
    )
