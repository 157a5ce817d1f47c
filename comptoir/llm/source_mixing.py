"""Mix sources to target weights with histograms of hash buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from comptoir.llm.text import whole_row, word_count
from comptoir.operators.loads import keep

# Bits of the hash that each refinement looks at, and how often it refines.
BITS, LEVELS = 12, 3


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """Words each source should give, from its size and its weight.

    ``sizes`` has one row per source.  Sources in code-point order, NULL last,
    take the weights in turn.  They share ``share`` of all words by weight; a
    target stops at ``most`` times its source, and what it leaves goes to the
    others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    filled = Window.orderBy("fill", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum(most * F.col("source_size")).over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    out = sizes.withColumn("weight", turn).withColumn("fill", most * F.col("source_size") / F.col("weight")).withColumn("level", level)
    water = F.first(F.when(F.col("fill") > F.col("level"), F.col("level")), ignorenulls=True).over(filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return out.withColumn("water", water).select(
        "source", "source_size",
        F.least(most * F.col("source_size").cast("double"), F.coalesce(F.col("weight") * F.col("water"), most * F.col("source_size").cast("double"))).alias("target"),
    )


def _thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the ``below`` at which the words of lower ``spot`` meet ``left``.

    A histogram of words by hash bucket finds the bucket in which the budget
    ends, and only that bucket is split further.  ``left`` is less than the
    source holds, so every source with words has such a bucket.
    """
    inside, edge = sized, budgets
    for level in range(1, LEVELS + 1):
        bucket = F.shiftright("spot", BITS * (LEVELS - level)).alias("bucket")
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        steps = inside.groupBy("source", bucket).agg(F.sum("size").alias("words")).withColumn("upto", upto)
        over = steps.join(edge.select(F.col("source").alias("of"), "left"), F.col("source").eqNullSafe(F.col("of"))).where("upto > left")
        rest = F.struct("bucket", (F.col("left") - F.col("upto") + F.col("words")).alias("left"), "words")
        edge = keep(over.groupBy("source").agg(F.min_by(rest, "bucket").alias("at")).select("source", "at.*"), "mix-edges")
        if level < LEVELS:
            at = edge.select(F.col("source").alias("of"), F.col("bucket").alias("edge"))
            inside = sized.join(at, F.col("source").eqNullSafe(F.col("of")) & (bucket == F.col("edge"))).select("source", "size", "spot")
    # The last bucket is one document as a rule; it is taken if that ends nearer.
    return edge.select("source", (F.col("bucket") + (2 * F.col("left") >= F.col("words")).cast("int")).alias("below"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), share: float = 1.0, most: int = 3) -> DataFrame:
    """How often each document goes into a mix with target source weights.

    Takes ``doc_id``, ``source`` and ``text`` and returns all columns plus
    ``size`` in words, ``source_size``, ``target`` and ``rounds``, the number
    of times the mix takes the document (0 to ``most``); columns of these
    names are replaced.  Nothing is sorted or drawn at random: a document's
    hash decides, so reruns agree and a larger budget only adds documents.
    Each source ends within one document of its target.  A NULL or blank text
    has size 0; NULL is a source of its own; equal rows are taken or left
    together.  An empty table gives an empty result.
    """
    docs = docs.drop("size", "source_size", "target", "rounds")
    spot = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - BITS * LEVELS)
    size = word_count(F.col("text"))
    sized = keep(docs.select("source", size.alias("size"), spot.alias("spot")), "mix-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = keep(targets.withColumn("rounds", rounds).withColumn("left", F.col("target") - F.col("rounds") * F.col("source_size")), "mix-targets")
    below = _thresholds(sized, plan.select("source", "left")).withColumnRenamed("source", "of")
    plan = keep(plan.join(below, F.col("source").eqNullSafe(F.col("of")), "left").select(F.col("source").alias("of"), "source_size", "target", F.col("rounds").alias("whole"), "below"), "mix-plan")
    once_more = F.coalesce(F.col("spot") < F.col("below"), F.lit(False)).cast("long")
    given = docs.select(whole_row(docs).alias("row"), "source", size.alias("size"), spot.alias("spot"))
    return given.join(plan, F.col("source").eqNullSafe(F.col("of"))).select("row.*", "size", "source_size", "target", (F.col("whole") + once_more).alias("rounds"))
