"""Type-2 history (slowly changing dimension) from snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.operators.commits import TableSet
from comptoir.operators.loads import keep


def _same(checks: Sequence[str], prefix: str) -> Column:
    cond = None
    for c in checks:
        part = F.col(c).eqNullSafe(F.col(f"{prefix}.{c}"))
        cond = part if cond is None else cond & part
    return cond


def versions_from_observations(
    observations: DataFrame,
    key: str,
    run: str,
    checks: Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    order: str | None = None,
) -> DataFrame:
    """Back-fill a type-2 history from many snapshots in one pass.

    ``observations`` holds one row per (key, run) where the key was present,
    with its checked values.  A version opens where the key first appears or
    a checked value differs (null-safely) from its previous observation, and
    closes where the next version of the key opens.  Keys missing from a run
    are simply not observed, so they stay open.
    """
    w = Window.partitionBy(key).orderBy(order or run)
    starts = observations.withColumn("__prev", F.lag(F.struct(*checks)).over(w)).where(
        F.col("__prev").isNull() | ~_same(checks, "__prev")
    )
    return starts.select(
        key,
        *checks,
        F.col(run).alias(valid_from),
        F.lead(run).over(w).alias(valid_to),
    )


def scd2_merge(
    history: DataFrame | None,
    snapshot: DataFrame,
    key: str,
    checks: Sequence[str],
    run_time: Column,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Apply one snapshot run to a stored history; returns the new history.

    New keys open a version; a changed checked value closes the open version
    at ``run_time`` and opens another; unchanged and vanished keys add
    nothing.  Rerunning the same snapshot therefore adds no version.
    """
    snap = snapshot.select(key, *checks)
    opened = snap.select(key, *checks, run_time.alias(valid_from), F.lit(None).cast(run_time_type(snapshot, run_time)).alias(valid_to))
    if history is None:
        return opened
    open_v = history.where(F.col(valid_to).isNull()).select(key, F.struct(*checks).alias("__o"))
    cmp = snap.join(open_v, key, "left")
    new_or_changed = cmp.where(F.col("__o").isNull() | ~_same(checks, "__o")).select(key, *checks)
    changed_keys = cmp.where(F.col("__o").isNotNull() & ~_same(checks, "__o")).select(
        F.col(key).alias("__ck")
    )
    closed = history.join(
        changed_keys, (history[key] == changed_keys["__ck"]) & history[valid_to].isNull(), "left"
    ).withColumn(
        valid_to, F.when(F.col("__ck").isNotNull(), run_time).otherwise(F.col(valid_to))
    ).drop("__ck")
    added = new_or_changed.select(key, *checks, run_time.alias(valid_from), F.lit(None).cast(closed.schema[valid_to].dataType).alias(valid_to))
    return closed.unionByName(added)


class StoredHistory:
    """A type-2 history in two tables: closed versions and open ones.

    Closed versions are only ever added to, so no load can lose what its
    source no longer holds.  The open table has one row per key.  Both change
    in one commit, together with the position up to which runs were applied.
    """

    def __init__(self, tables: TableSet, key: str, checks: Sequence[str], valid_from: str = "valid_from", valid_to: str = "valid_to"):
        self.tables, self.key, self.checks = tables, key, list(checks)
        self.valid_from, self.valid_to = valid_from, valid_to

    @property
    def position(self) -> str | None:
        """The last run applied, or None."""
        return self.tables.note("position")

    def read(self) -> DataFrame | None:
        """All versions, or None before the first load."""
        closed, open_ = self.tables.read("closed"), self.tables.read("open")
        return open_ if closed is None else closed.unionByName(open_)

    def apply(self, observations: DataFrame, run: str, order: str, position: str | None) -> None:
        """Apply runs that follow those applied before, any number at once.

        ``observations`` has one row per key and run in which the key was
        present: the checked values, the time or place ``run`` from which they
        hold, and ``order``, by which runs follow each other.  Unchanged and
        missing keys keep their open version.
        """
        later = observations.select(self.key, *self.checks, run, F.struct(F.lit(1).alias("later"), F.col(order).alias("run")).alias("__order"))
        open_ = self.tables.read("open")
        if open_ is not None:
            first = F.struct(F.lit(0).alias("later"), F.lit(None).cast(observations.schema[order].dataType).alias("run"))
            known = open_.join(later.select(self.key).distinct(), self.key, "left_semi")
            later = later.unionByName(known.select(self.key, *self.checks, F.col(self.valid_from).alias(run), first.alias("__order")))
        found = keep(versions_from_observations(later, self.key, run, self.checks, self.valid_from, self.valid_to, "__order"), "versions")
        new = found if open_ is None else found.join(open_.select(self.key, self.valid_from), [self.key, self.valid_from], "left_anti")
        with self.tables.load() as load:
            load.note("position", position)
            if open_ is None or not new.isEmpty():
                current = found.where(F.col(self.valid_to).isNull())
                load.add("closed", found.where(F.col(self.valid_to).isNotNull()))
                load.replace("open", current if open_ is None else open_.join(current.select(self.key), self.key, "left_anti").unionByName(current))


def run_time_type(df: DataFrame, run_time: Column) -> str:
    """The SQL type name of ``run_time`` evaluated against ``df``."""
    return df.select(run_time.alias("__t")).schema["__t"].dataType.simpleString()
