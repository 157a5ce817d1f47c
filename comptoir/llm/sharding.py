"""Order rows along a Hilbert curve over metadata and cut the order in shards.

Rows that are alike in several columns at once end up in the same few files,
so readers that filter on any of these columns can skip the other files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from comptoir.llm.text import whole_row
from comptoir.operators.loads import keep


def _cuts(df: DataFrame, name: str, ranges: int) -> list:
    """Values that cut the column in ``ranges`` with about as many rows each."""
    value = F.col(f"`{name}`")
    if df.schema[name].dataType.typeName() not in ("string", "char", "varchar"):
        parts = [k / ranges for k in range(1, ranges)]
        return sorted(set(df.agg(F.percentile_approx(value.cast("double"), parts)).first()[0] or []))
    # Distinct texts are counted and put in order, whole; rows before each
    # one are added up within its partition and over the partitions.
    counts = df.where(value.isNotNull()).groupBy(value.alias("value")).agg(F.count("*").alias("n"))
    counts = keep(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()), "text-counts")
    parts = counts.groupBy("part").agg(F.sum("n").alias("rows")).withColumn("ahead", F.sum("rows").over(Window.orderBy("part")) - F.col("rows"))
    parts = parts.select("part", "ahead", F.sum("rows").over(Window.partitionBy()).alias("total"))
    before = F.col("ahead") + F.sum("n").over(Window.partitionBy("part").orderBy("value")) - F.col("n")
    cell = counts.join(F.broadcast(parts), "part").select("value", (before * ranges / F.col("total")).cast("int").alias("cell"))
    return [r["value"] for r in cell.groupBy("cell").agg(F.min("value").alias("value")).where("cell > 0").orderBy("value").collect()]


def _range_of(df: DataFrame, name: str, cuts: Sequence) -> Column:
    """Number of cut points passed by the value; 0 for NULL."""
    if not cuts:
        return F.lit(0)
    value, points = F.col(f"`{name}`"), F.array(*[F.lit(x) for x in cuts])
    passed = (lambda cut: cut <= value) if isinstance(cuts[0], str) else (lambda cut: cut < value.cast("double"))
    return F.size(F.filter(points, passed))


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a cell with ``bits``-bit coordinates.

    Works on the coordinates bit by bit from the top: each step mirrors or
    swaps the lower bits of the first axis with another one, which turns the
    sub-cube so that neighbouring sub-curves join.  A Gray code then orders
    the corners.
    """
    n = len(cells)
    steps = F.array(*[F.struct(F.lit(i).alias("axis"), F.lit(1 << b).alias("bit")) for b in range(bits - 1, 0, -1) for i in range(n)])

    def turn(x: Column, step: Column) -> Column:
        first, other, low = F.get(x, F.lit(0)), F.get(x, step["axis"]), step["bit"] - 1
        is_set = other.bitwiseAND(step["bit"]) != 0
        swap = first.bitwiseXOR(other).bitwiseAND(low)
        return F.transform(x, lambda v, i: F.when(is_set, F.when(i == 0, v.bitwiseXOR(low)).otherwise(v)).otherwise(F.when((i == 0) | (i == step["axis"]), v.bitwiseXOR(swap)).otherwise(v)))

    turned = F.aggregate(steps, F.array(*[c.cast("int") for c in cells]), turn)
    # Gray code along the axes: each coordinate is combined with those before it.
    gray = F.transform(F.sequence(F.lit(1), F.lit(n)), lambda k: F.aggregate(F.slice(turned, F.lit(1), k), F.lit(0), lambda a, v: a.bitwiseXOR(v)))
    marks = F.array(*[F.lit(1 << b) for b in range(bits - 1, 0, -1)])
    flip = lambda x: F.aggregate(marks, F.lit(0), lambda a, m: F.when(F.get(x, F.lit(n - 1)).bitwiseAND(m) != 0, a.bitwiseXOR(m - 1)).otherwise(a))
    places = F.array(*[F.struct(F.lit(i).alias("axis"), F.lit(1 << b).alias("bit")) for b in range(bits - 1, -1, -1) for i in range(n)])
    join = lambda x, t: F.aggregate(places, F.lit(0).cast("long"), lambda a, p: a * 2 + (F.get(x, p["axis"]).bitwiseXOR(t).bitwiseAND(p["bit"]) != 0).cast("long"))
    one = F.transform(F.array(gray), lambda x: F.struct(x.alias("x"), flip(x).alias("t")))
    return F.get(F.transform(one, lambda s: join(s["x"], s["t"])), F.lit(0))


def shard_rows(df: DataFrame, columns: Sequence[str], ties: Sequence[str], shards: int = 16, bits: int = 4) -> DataFrame:
    """Add ``curve``, ``shard`` and ``slot`` to every row.

    Each of ``columns`` is cut in ``2 ** bits`` ranges that hold about as many
    rows each (NULL first), ``curve`` is the Hilbert index of these ranges,
    and rows in order of ``curve``, then ``ties``, fill the shards one by one.
    Shard sizes differ by one row at most; ``slot`` counts from 0 without
    gaps.  Rows equal in ``curve`` and ``ties`` come in any order.  Columns
    that already bear one of the three names are replaced.  An empty table
    gives an empty result.
    """
    df = df.drop("curve", "shard", "slot")
    cells = [_range_of(df, c, _cuts(df, c, 1 << bits)) for c in columns]
    order = ["curve", *[F.col("row")[c] for c in ties]]
    spot = F.monotonically_increasing_id()
    given = df.select(whole_row(df).alias("row"), hilbert_index(cells, bits).alias("curve"))
    placed = keep(given.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("slot", spot), "shard-order")
    # The id holds the partition above bit 33 and the row's place in it below.
    part = F.shiftright("slot", 33)
    counts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    ahead = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    starts = counts.select("part", ahead.alias("ahead"), total.alias("total"))
    rank = F.col("ahead") + F.col("slot").bitwiseAND(F.lit((1 << 33) - 1))
    ranked = placed.join(F.broadcast(starts), part == F.col("part")).withColumn("slot", rank)
    shard = F.expr(f"slot * {shards} div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", shard).withColumn("slot", F.col("slot") - first).select("row.*", "curve", F.col("shard").cast("int").alias("shard"), "slot")
