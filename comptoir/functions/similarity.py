"""Trigram similarity of names, as array expressions on the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trigrams(c: Column) -> Column:
    """The set of 3-character windows of a string, as a distinct array.

    The string is lower-cased and split into maximal runs of letters and
    digits; each run is padded with two spaces before and one after, and
    every window of three characters of each padded run is taken.
    """
    words = F.regexp_extract_all(F.lower(c), F.lit(r"[\p{L}\p{N}]+"), 0)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    windows = F.transform(
        padded,
        lambda p: F.transform(
            F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3)
        ),
    )
    return F.coalesce(F.array_distinct(F.flatten(windows)), F.array().cast("array<string>"))


def trigram_codes(c: Column) -> Column:
    """The trigrams of a string as numbers, 21 bits a character."""
    code = lambda g: sum((F.ascii(F.substring(g, k, 1)).cast("long") * (1 << 21 * (3 - k)) for k in (2, 3)), F.ascii(g).cast("long") * (1 << 42))
    return F.transform(trigrams(c), code)


def similarity(a: Column, b: Column) -> Column:
    """Shared trigrams over trigrams in the union; 0 when either set is empty.

    This is the row-wise form, used to check the join-based matcher.
    """
    ta, tb = trigrams(a), trigrams(b)
    shared = F.size(F.array_intersect(ta, tb))
    union = F.size(F.array_union(ta, tb))
    return F.when((F.size(ta) == 0) | (F.size(tb) == 0), F.lit(0.0)).otherwise(shared / union)
