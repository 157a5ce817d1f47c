"""Drop lines that many documents share, with levelled sorted runs of lines.

Line hashes and their document counts live in sorted runs.  A batch leaves
out lines already known to be shared (a merge anti-join) and adds the rest as
a run of its own; runs of one level are merged into the next as they pile up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.llm.text import BLANKS, lower_ascii
from comptoir.operators.loads import keep


def line_hash(line: Column) -> Column:
    """Hash of a line without outer blanks and case; NULL for an empty one."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(bare != "", F.xxhash64(lower_ascii(bare)))


class LineRuns:
    """Document counts of line hashes over batches, as levels of sorted runs."""

    def __init__(self, min_docs: int, fan: int = 2):
        self.min_docs, self.fan = min_docs, fan
        self.levels: list[list[DataFrame]] = []
        self.shared: list[DataFrame] = []

    @staticmethod
    def _sorted(counts: DataFrame) -> DataFrame:
        return keep(counts.repartitionByRange("line").sortWithinPartitions("line"), "line-run")

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy("line").agg(F.sum("docs").alias("docs"))

    def add(self, batch: DataFrame) -> None:
        """Take in ``(line, docs)``, one row per line hash of a batch."""
        for known in self.shared:
            batch = batch.join(known, "line", "left_anti")
        self._put(0, self._sorted(batch))

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fan:
            merged = self._sorted(self._merged(self.levels[level]))
            self.levels[level] = []
            self.shared.append(merged.where(F.col("docs") >= self.min_docs).select("line"))
            self._put(level + 1, merged.where(F.col("docs") < self.min_docs))

    def shared_lines(self) -> DataFrame:
        """Hashes found in at least ``min_docs`` documents of all batches."""
        open_runs = [run for level in self.levels for run in level]
        late = self._merged(open_runs).where(F.col("docs") >= self.min_docs).select("line")
        return reduce(DataFrame.union, self.shared, late).distinct()


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4) -> DataFrame:
    """Remove every line whose key occurs in ``min_docs`` documents or more.

    A key is the line without blanks at its ends and with A-Z lower-cased;
    lines with an empty key stay.  All columns of ``docs`` are returned with
    the remaining lines in ``text``, plus ``n_lines`` (before) and
    ``n_dropped``.  Each row counts as a document, repeated rows included.  A
    NULL or empty text is one empty line, and its ``text`` becomes empty.

    Line keys are compared by 64-bit hashes.
    """
    row = F.xxhash64(F.col("doc_id"), F.col("text"))
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    held = docs.select(row.alias("row"), F.monotonically_increasing_id().alias("copy"), F.explode(F.array_compact(F.array_distinct(F.transform(lines, line_hash)))).alias("line"))
    held = keep(held.withColumn("batch", F.expr(f"pmod(row, {batches})")), "lines")
    counts = keep(held.groupBy("batch", "line").agg(F.count("*").alias("docs")), "line-counts")
    runs = LineRuns(min_docs)
    for batch in range(batches):
        runs.add(counts.where(F.col("batch") == batch).select("line", "docs"))
    shared = keep(runs.shared_lines(), "shared-lines")
    drops = held.join(shared, "line").groupBy("row").agg(F.collect_set("line").alias("drop"))
    found = docs.select(*[F.col(f"`{c}`").alias(f"in_{c}") for c in docs.columns], row.alias("row"), lines.alias("lines")).join(drops, "row", "left")
    stay = F.when(F.col("drop").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.coalesce(F.array_contains("drop", line_hash(line)), F.lit(False)))
    )
    found = found.withColumn("stay", stay)
    kept = [(F.array_join("stay", "\n") if c == "text" else F.col(f"`in_{c}`")).alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return found.select(*kept, F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size("stay")).cast("long").alias("n_dropped"))
