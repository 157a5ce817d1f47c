"""Reference flags and the two best-match joins (fuzzy name, nearest date)."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.similarity import trigram_codes

# Names of either side that are compared at a time.
BLOCK = 1 << 15
# Bits that tell which candidates hold which trigrams, and words summed at a time.
MOST_BITS, WORDS = 1 << 31, 1 << 14

# Functions that run inside tasks travel with the task, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def flag_known(
    df: DataFrame,
    key: str,
    reference: DataFrame,
    reference_key: str,
    flag: str,
    null_is_known: bool = False,
) -> DataFrame:
    """Flag rows whose ``key`` exists in ``reference`` without dropping orphans.

    The reference side is reduced to distinct keys first, so a repeated
    parent key never multiplies child rows.  A NULL key is unknown, or known
    when ``null_is_known`` (an anonymous visitor, for instance).
    """
    known = (
        reference.select(F.col(reference_key).alias("__ref"))
        .where(F.col("__ref").isNotNull())
        .distinct()
        .withColumn("__hit", F.lit(True))
    )
    joined = df.join(known, df[key] == known["__ref"], "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    if null_is_known:
        hit = hit | df[key].isNull()
    return joined.withColumn(flag, hit).drop("__ref", "__hit")


def _summed(held: np.ndarray, table: np.ndarray) -> list[np.ndarray]:
    """Sums of the bits of several rows of ``held``, for each line of ``table``.

    The sums come as rows of binary digits, the lowest first.  Rows are used
    again, since new memory would cost more than the sums.
    """
    digits: list[list[np.ndarray]] = [[]]
    both, spare = np.empty((len(table), held.shape[1]), np.uint64), []

    def carry(k: int) -> None:
        while len(digits[k]) == 3:
            a, b, c = digits[k]
            np.bitwise_and(a, b, out=both)
            a ^= b
            np.bitwise_and(a, c, out=b)
            a ^= c
            b |= both
            spare.append(c)
            digits[k] = [a]
            k += 1
            if k == len(digits):
                digits.append([])
            digits[k].append(b)

    for column in table.T:
        row = spare.pop() if spare else np.empty_like(both)
        digits[0].append(np.take(held, column, axis=0, out=row, mode="clip"))
        carry(0)
    for k, left in enumerate(digits):
        if len(left) == 2:
            left.append(np.zeros_like(both))
            carry(k)
    return [row for (row,) in digits]


def _closest(names: pa.Table, candidates: pa.Table) -> pa.Table:
    """For each name of one block, its best candidates in another block.

    Each trigram has a row of bits that tells which candidates hold it.  The
    sum of a name's rows is what it shares with every candidate, so 64
    candidates are counted at a time.  Of candidates with equally many
    trigrams, only the first that shares the most can be the best.
    """
    candidates = candidates.take(pc.sort_indices(candidates, [("__b", "ascending"), ("__r", "ascending")]))
    size, codes = candidates["__b"].to_numpy(), pc.list_flatten(candidates["__g"]).to_numpy()
    grams, gram = np.unique(codes, return_inverse=True)
    if len(grams) * len(size) > MOST_BITS and len(size) > 64:
        half = len(size) // 2
        return pa.concat_tables([_closest(names, candidates[:half]), _closest(names, candidates[half:])])
    # Candidates of one size begin at a new word of 64 bits.
    sizes, begin, many = np.unique(size, return_index=True, return_counts=True)
    words = -(-many // 64)
    first, group = np.cumsum(words) - words, np.repeat(np.arange(len(sizes)), words)
    bit = np.repeat(np.arange(len(size)) + np.repeat(64 * first - begin, many), size)
    held = np.zeros((len(grams) + 1, len(group)), np.uint64)
    np.bitwise_or.at(held, (gram, bit // 64), np.uint64(1) << (bit % 64).astype(np.uint64))

    own, wanted = names["__a"].to_numpy(), pc.list_flatten(names["__g"]).to_numpy()
    place = np.searchsorted(grams, wanted)
    known = np.isin(wanted, grams)
    count = np.bincount(np.repeat(np.arange(len(own)), own)[known], minlength=len(own))
    place, start = place[known], np.cumsum(count) - count
    order = np.argsort(count, kind="stable")
    order = order[count[order] > 0]
    rows, places, scores = [], [], []
    step = max(1, WORDS // max(1, len(group)))
    for some in (order[k : k + step] for k in range(0, len(order), step)):
        # Names with fewer trigrams than others are filled up with an empty row.
        nth = np.arange(count[some[-1]])
        inside = nth < count[some, None]
        table = np.full(inside.shape, len(grams))
        table[inside] = place[(start[some, None] + nth)[inside]]
        most, left = np.zeros((len(some), len(sizes)), np.int64), ~np.zeros((len(some), len(group)), np.uint64)
        having = np.empty_like(left)
        for digit in reversed(_summed(held, table)):
            np.bitwise_and(left, digit, out=having)
            none = np.bitwise_or.reduceat(having, first, axis=1) == 0
            most = 2 * most + ~none
            # Where no candidate of a size has the digit, all of them stay.
            np.take(-none.astype(np.uint64), group, axis=1, out=having, mode="clip")
            having |= digit
            left &= having
        score = most / (own[some, None] + sizes - most)
        for name, k in zip(*np.nonzero(score == score.max(axis=1, keepdims=True)), strict=True):
            bits = left[name, first[k] : first[k] + words[k]]
            word = int((bits != 0).argmax())
            low = int(bits[word])
            rows.append(some[name])
            places.append(begin[k] + 64 * word + (low & -low).bit_length() - 1)
            scores.append(score[name, k])
    return pa.table({
        "__l": names["__l"].take(pa.array(rows, pa.int64())),
        "__r": candidates["__r"].take(pa.array(places, pa.int64())),
        "__score": pa.array(scores, pa.float64()),
    })


def fuzzy_best_match(
    left: DataFrame,
    left_name: str,
    candidates: DataFrame,
    candidate_name: str,
    candidate_tiebreak: Sequence[str],
    payload: Sequence[str],
    score: str = "score",
) -> DataFrame:
    """For each distinct ``left_name``, its most trigram-similar candidate.

    Returns one row per distinct non-NULL left name with ``score`` (the best
    similarity, even when low; 0 when no candidate shares a trigram; NULL
    when there are no candidates) and the ``payload`` columns of the winning
    candidate.  Ties go to the lowest candidate name, then the lowest
    ``candidate_tiebreak`` values.

    Only distinct names are compared.  Names and candidates are dealt into
    blocks of about ``BLOCK``, and every pair of blocks is one group of rows.
    In it, a name counts what it shares with 64 candidates at a time.  So no
    pair of names becomes a row, a group's memory is bounded, and the result
    is exact.
    """
    cand = candidates.where(F.col(candidate_name).isNotNull())
    best_row = F.min_by(
        F.struct(*[F.col(c) for c in payload]),
        F.struct(*[F.col(c) for c in candidate_tiebreak]),
    )
    cand = cand.groupBy(F.col(candidate_name).alias("__r")).agg(best_row.alias("__p"))
    names = left.select(F.col(left_name).alias("__l")).where(F.col("__l").isNotNull()).distinct()

    def blocks(rows: DataFrame) -> Column:
        return rows.select(F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK), F.lit(1))).scalar()

    def dealt(rows: DataFrame, name: str, size: str, own: str, other: str, others: DataFrame) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        rows = rows.select(name, trigram_codes(F.col(name)).alias("__g"), F.pmod(F.xxhash64(name), blocks(rows)).alias(own))
        return rows.select(name, "__g", F.size("__g").alias(size), own, F.explode(F.sequence(F.lit(0).cast("long"), blocks(others) - 1)).alias(other))

    # Pairs of blocks are few bytes but much work, so adaptive execution must
    # not put them together into few tasks.
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    some, others = dealt(names, "__l", "__a", "__i", "__j", cand), dealt(cand, "__r", "__b", "__j", "__i", names)
    some, others = (rows.repartition(tasks, "__i", "__j").groupBy("__i", "__j") for rows in (some, others))
    found = some.cogroup(others)
    best = found.applyInArrow(_closest, "__l string, __r string, __score double").groupBy("__l").agg(
        F.min_by(F.struct("__score", "__r"), F.struct(-F.col("__score"), F.col("__r"))).alias("__b")
    )

    # Names sharing no trigram with any candidate score 0 against all of
    # them; the tie-break then picks the lowest candidate name.
    lowest = cand.select(F.min("__r")).scalar()
    result = names.join(best, "__l", "left").select(
        F.col("__l").alias(left_name),
        F.coalesce("__b.__r", lowest).alias("__r"),
        F.coalesce("__b.__score", F.lit(0.0)).alias("__score"),
    )
    result = result.withColumn(score, F.when(F.col("__r").isNotNull(), F.col("__score")))
    return result.join(cand, "__r", "left").select(
        left_name, score, *[F.col(f"__p.{c}").alias(c) for c in payload]
    )


def nearest_match(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[tuple[str, str]],
    left_date: str,
    right_date: str,
    right_id: str,
    payload: Sequence[str] = (),
    gap: str = "gap",
) -> DataFrame:
    """Attach to each left row the right row with equal keys nearest in date.

    ``keys`` are ``(left_col, right_col)`` pairs compared with equality.
    The nearest date wins in either direction, with no limit; ties go to the
    lowest ``right_id``; right rows without a date rank last, and a left row
    without a date takes the lowest id of its key.  Left rows without a
    candidate keep NULL match columns.

    No pair of rows is formed: right rows are reduced to one per (key, date)
    (its lowest id), left (key, date) values are merged into the same
    timeline per key, and the nearest entry at or before and at or after
    each left date are found with running ``last(ignorenulls)`` windows.
    The work per key is linear, so a key shared by very many rows on both
    sides costs a sort, not a product.  Results are joined back on the
    distinct (keys, date), so repeated left rows need no row id.

    Adds ``gap`` (absolute days), ``right_id``, ``right_date``, ``payload``
    and the boolean ``__matched``.
    """
    lk = [lc for lc, _ in keys]
    kc = [f"__k{i}" for i in range(len(keys))]
    extra = [c for c in payload if c not in (right_date, right_id)]
    entry = F.struct(
        F.col("__d").alias("d"), F.col("__id").alias("id"), *[F.col(f"__p_{c}").alias(c) for c in extra]
    )
    r = right.select(
        *[F.col(rc).alias(kc[i]) for i, (_, rc) in enumerate(keys)],
        F.col(right_date).alias("__d"),
        F.col(right_id).alias("__id"),
        *[F.col(c).alias(f"__p_{c}") for c in extra],
    )
    for c in kc:
        r = r.where(F.col(c).isNotNull())
    # Lowest id per (key, date), and per key among all rows and undated rows.
    per_date = r.groupBy(*kc, "__d").agg(F.min_by(entry, F.col("__id")).alias("__e"))
    per_key = per_date.groupBy(*kc).agg(
        F.min_by(F.col("__e"), F.col("__e.id")).alias("__any"),
        F.min_by(F.when(F.col("__d").isNull(), F.col("__e")), F.when(F.col("__d").isNull(), F.col("__e.id"))).alias("__undated"),
    )
    probe = left.select(*[F.col(lc).alias(kc[i]) for i, lc in enumerate(lk)], F.col(left_date).alias("__d"))
    for c in kc:
        probe = probe.where(F.col(c).isNotNull())
    probe = probe.distinct()

    dated_entries = per_date.where(F.col("__d").isNotNull()).select(*kc, "__d", F.lit(0).alias("__kind"), "__e")
    dated_probes = probe.where(F.col("__d").isNotNull()).select(
        *kc, "__d", F.lit(1).alias("__kind"), F.lit(None).cast(per_date.schema["__e"].dataType).alias("__e")
    )
    timeline = dated_entries.unionByName(dated_probes)
    before = Window.partitionBy(*kc).orderBy("__d", "__kind").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*kc).orderBy(F.col("__d").desc(), "__kind").rowsBetween(Window.unboundedPreceding, 0)
    near = timeline.select(
        *kc,
        "__d",
        "__kind",
        F.last("__e", ignorenulls=True).over(before).alias("__prev"),
        F.last("__e", ignorenulls=True).over(after).alias("__next"),
    ).where(F.col("__kind") == 1)
    gp = F.datediff(F.col("__d"), F.col("__prev.d"))
    gn = F.datediff(F.col("__next.d"), F.col("__d"))
    chosen = (
        F.when(F.col("__prev").isNull(), F.col("__next"))
        .when(F.col("__next").isNull(), F.col("__prev"))
        .when(gp < gn, F.col("__prev"))
        .when(gn < gp, F.col("__next"))
        .when(F.col("__prev.id") <= F.col("__next.id"), F.col("__prev"))
        .otherwise(F.col("__next"))
    )
    dated = near.select(*kc, "__d", chosen.alias("__c"))
    undated = probe.where(F.col("__d").isNull()).select(*kc, "__d")
    best = dated.unionByName(undated.withColumn("__c", F.lit(None).cast(dated.schema["__c"].dataType)))
    best = best.join(per_key, kc, "left").select(
        *kc,
        "__d",
        F.when(F.col("__d").isNull(), F.col("__any")).otherwise(F.coalesce(F.col("__c"), F.col("__undated"))).alias("__b"),
    ).where(F.col("__b").isNotNull())
    best = best.select(
        *[F.col(c).alias(f"__m_{lk[i]}") for i, c in enumerate(kc)],
        F.col("__d").alias("__m_d"),
        F.abs(F.datediff(F.col("__d"), F.col("__b.d"))).alias(gap),
        F.col("__b.id").alias(right_id),
        F.col("__b.d").alias(right_date),
        *[F.col(f"__b.{c}").alias(c) for c in extra],
        F.lit(True).alias("__matched"),
    )
    cond = left[left_date].eqNullSafe(best["__m_d"])
    for c in lk:
        cond = cond & (left[c] == best[f"__m_{c}"])
    out = left.join(best, cond, "left").drop("__m_d", *[f"__m_{c}" for c in lk])
    return out.withColumn("__matched", F.coalesce(F.col("__matched"), F.lit(False)))
