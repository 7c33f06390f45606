"""Cut a corpus into shards of equal weight that are compact in their metadata.

A k-d tree: a node of several shards is cut along the dimension in which its
rows spread widest, at the weighted quantile that gives each side its number
of shards, until every leaf weighs the target.  Each quantile is found by a
distributed histogram that is refined inside the bin holding the cut; the
driver sees one row for each node.

Rows are ordered by dimension, then by a tie column, then by a hash of the
id, so rows that agree in all dimensions and in the tie column stay together
unless a cut falls among them.  Null dimensions and weights count as zero.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.session import checkpoint_table

_STEP_BITS, _STEPS = 12, 5          # 60-bit sort keys, refined 12 bits at a time
_DIM_BITS, _TIE_BITS, _ID_BITS = 24, 16, 20
_EVEN = 0.0005                      # a cut is exact to this share of a shard, or to one row
SLOT_BUCKETS = 1024


def _sort_key(value: Column, low: Column, high: Column) -> Column:
    """Order-preserving 60-bit key of a value inside [low, high], ties split by tie and id."""
    width = F.when(high > low, high - low).otherwise(F.lit(1.0))
    part = F.least(F.greatest((value - low) / width, F.lit(0.0)), F.lit(1.0))
    scaled = F.floor(part * ((1 << _DIM_BITS) - 1)).cast("long")
    return F.shiftleft(scaled, _TIE_BITS + _ID_BITS) + F.col("tie") * (1 << _ID_BITS) + F.col("spread")


class _Tree:
    """Cuts found so far; node 1 is the root, node n has children 2n and 2n + 1."""

    def __init__(self, shards: int):
        self.shards = {1: shards}
        self.cuts: dict[int, tuple[int, float, float, int]] = {}   # dimension, low, high, key of the cut

    def node(self, n_dims: int, depth: int) -> Column:
        """The node of a row after ``depth`` cuts."""
        if not self.cuts:
            return F.lit(1)
        top = max(self.cuts) + 1
        known = [self.cuts.get(n, (0, 0.0, 1.0, -1)) for n in range(1, top)]
        dim, low, high, cut = (F.array(*map(F.lit, column)) for column in zip(*known, strict=True))

        def descend(node: Column, _: Column) -> Column:
            at = F.when(node < top, node).otherwise(F.lit(1))
            value = F.element_at("dims", F.element_at(dim, at) + 1)
            key = _sort_key(value, F.element_at(low, at), F.element_at(high, at))
            side = F.when(key >= F.element_at(cut, at), 1).otherwise(0)
            return F.when((node < top) & (F.element_at(cut, at) >= 0), 2 * node + side).otherwise(node)

        return F.aggregate(F.array_repeat(F.lit(0), depth), F.lit(1), descend)


def _cut(rows: DataFrame, tree: _Tree, depth: int, n_dims: int, spans: list[tuple[float, float]]) -> bool:
    """Cut every node of this depth that holds more than one shard."""
    open_nodes = {n: k for n, k in tree.shards.items() if k > 1 and n not in tree.cuts}
    if not open_nodes:
        return False
    placed = rows.withColumn("node", tree.node(n_dims, depth)).where(F.col("node").isin(*open_nodes))
    edges = [f(F.element_at("dims", d + 1)).alias(f"{f.__name__}{d}") for d in range(n_dims) for f in (F.min, F.max)]
    boxes = {r["node"]: r for r in placed.groupBy("node").agg(F.sum("weight").alias("weight"), *edges).collect()}
    chosen = {}
    for n, k in open_nodes.items():
        left = k // 2
        tree.shards[2 * n], tree.shards[2 * n + 1] = left, k - left
        if n not in boxes:
            tree.cuts[n] = (0, 0.0, 1.0, 0)
            continue
        box = boxes[n]
        widths = [(box[f"max{d}"] - box[f"min{d}"]) / ((high - low) or 1.0) for d, (low, high) in enumerate(spans)]
        d = max(range(n_dims), key=widths.__getitem__)
        chosen[n] = (d, box[f"min{d}"], box[f"max{d}"], box["weight"] * left / k)
    if not chosen:
        return True

    def pick(i: int) -> Column:
        pairs = [x for n, c in chosen.items() for x in (F.lit(n), F.lit(c[i]))]
        return F.element_at(F.create_map(*pairs), F.col("node"))

    keyed = placed.where(F.col("node").isin(*chosen)).select(
        "node", "weight", _sort_key(F.element_at("dims", pick(0) + 1), pick(1), pick(2)).alias("key"))
    total, shards = sum(box["weight"] for box in boxes.values()), sum(tree.shards[n] for n in boxes)
    searched, begin, rest = {*chosen}, dict.fromkeys(chosen, 0), {n: c[3] for n, c in chosen.items()}
    for step in range(_STEPS):
        shift = _STEP_BITS * (_STEPS - 1 - step)
        inside = F.lit(False)
        for n in searched:
            inside = inside | ((F.col("node") == n) & (F.shiftright("key", shift + _STEP_BITS) == begin[n] >> (shift + _STEP_BITS)))
        bins = (keyed.where(inside).groupBy("node", F.shiftright("key", shift).alias("bin"))
                .agg(F.sum("weight").alias("weight"), F.count("*").alias("rows")))
        upto = F.sum("weight").over(Window.partitionBy("node").orderBy("bin"))
        target = F.element_at(F.create_map(*[x for n in searched for x in (F.lit(n), F.lit(float(rest[n])))]), F.col("node"))
        crossing = (bins.withColumn("upto", upto).where(F.col("upto") >= target * (1 - 1e-12))
                    .groupBy("node").agg(F.min(F.struct("bin", "upto", "weight", "rows")).alias("b")).select("node", "b.*"))
        for r in crossing.collect():
            n = r["node"]
            begin[n] = r["bin"] << shift
            rest[n] -= r["upto"] - r["weight"]
            if r["rows"] == 1 or r["weight"] <= _EVEN * total / shards or not shift:
                searched.discard(n)
                begin[n] += (1 << shift) if 2 * rest[n] > r["weight"] else 0
        if not searched:
            break
    for n, (d, low, high, _) in chosen.items():
        tree.cuts[n] = (d, low, high, begin[n])
    return True


def kd_shards(rows: DataFrame, dimensions: list[Column], weight: Column, tie: Column, id: Column,
              shards: int | None = None, target_weight: float | None = None) -> DataFrame:
    """``rows`` with the column ``shard`` (from 0), cut by the given dimensions.

    Give the number of shards, or the weight a shard should reach.  ``tie`` is
    a non-negative integer below 2**32.  Only narrow columns are stored for
    the search of the cuts.
    """
    spark: SparkSession = rows.sparkSession
    number = lambda c: F.coalesce(c.cast("double"), F.lit(0.0))
    place = {
        "dims": F.array(*map(number, dimensions)),
        "weight": number(weight),
        "tie": F.shiftright(F.coalesce(tie.cast("long"), F.lit(0)), 32 - _TIE_BITS),
        "spread": F.shiftrightunsigned(F.xxhash64(id), 64 - _ID_BITS),
    }
    kept = [c for c in rows.columns if c != "shard"]
    stored = checkpoint_table(rows.select(F.struct(*kept).alias("row"), *[c.alias(k) for k, c in place.items()]), spark, "kd-rows")
    n_dims = len(dimensions)
    ends = [f(F.element_at("dims", d + 1)) for d in range(n_dims) for f in (F.min, F.max)]
    total, *ends = stored.agg(F.sum("weight"), *ends).first()
    if shards is None:
        shards = max(1, math.ceil((total or 0) / target_weight))
    if total is None:
        return rows.select(*kept, F.lit(0).alias("shard")).where(F.lit(False))
    tree, depth = _Tree(shards), 0
    spans = list(zip(ends[::2], ends[1::2], strict=True))
    narrow = stored.drop("row")
    while _cut(narrow, tree, depth, n_dims, spans):
        depth += 1
    leaves = sorted((n for n in tree.shards if n not in tree.cuts), key=lambda n: (n << (depth - n.bit_length() + 1), n))
    number_of = F.create_map(*[x for i, n in enumerate(leaves) for x in (F.lit(n), F.lit(i))])
    return stored.select("row.*", F.element_at(number_of, tree.node(n_dims, depth)).alias("shard"))


def with_slots(rows: DataFrame, id: str) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in the column ``slot``.

    Rows are ranked inside buckets of a hash of the id, and each bucket starts
    where the one before ended; the table of starts has at most
    ``SLOT_BUCKETS`` rows for each shard.
    """
    rows = rows.withColumn("__bucket", F.pmod(F.xxhash64(id), F.lit(SLOT_BUCKETS)).cast("int"))
    order = Window.partitionBy("shard").orderBy("__bucket")
    starts = (rows.groupBy("shard", "__bucket").count()
              .select("shard", "__bucket", (F.sum("count").over(order) - F.col("count")).alias("__start")))
    rank = F.row_number().over(Window.partitionBy("shard", "__bucket").orderBy(id))
    return (rows.join(F.broadcast(starts), ["shard", "__bucket"])
            .withColumn("slot", (F.col("__start") + rank - 1).cast("long")).drop("__bucket", "__start"))
