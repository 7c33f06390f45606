"""Join documents whose word n-grams have a Jaccard similarity over a threshold.

Equal texts form one class, and only one text of each class is compared.

1. Every text gets MinHash values.  Texts that agree in a band of values meet
   in a bucket; buckets with the same members are kept once.
2. In a bucket, pairs are compared some values at a time.  From a uniform
   prior, the posterior probability that a pair reaches the threshold follows
   from the values that agree so far; pairs below ``tolerance`` are dropped.
   A spanning forest of the remaining pairs gives candidate groups.
3. In a candidate group, pairs that survive the same pruning are verified
   exactly on their sets of n-grams.  Links are counted, not written out.

Large buckets and groups are cut into blocks, and each pair of blocks is one
unit of work, so that no group has to fit into one task and no list of all
pairs is ever made.

Texts are compared by words (runs without ASCII white space) as they are.  A
text with fewer words than ``n`` has one n-gram, all of it.  Texts without
words, null included, have no links and are a class of their own each.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.llm.groups import components, map_groups
from bidlens.llm.rows import map_rows
from bidlens.llm.shingles import shingle_set, word_hashes
from bidlens.session import checkpoint_table

BANDS, BAND_ROWS = 25, 5
VALUES = BANDS * BAND_ROWS
STEP = 25
BLOCK_TEXTS, BLOCK_GRAMS = 400, 2_000_000
_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(1, 1 << 32, VALUES, np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, VALUES, np.uint64).astype(np.uint32)


def minhash(grams: np.ndarray) -> np.ndarray:
    """``VALUES`` MinHash values of a non-empty set of hashed n-grams."""
    least = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 4096):
        part = short[start:start + 4096] * _FACTORS[:, None] + _SHIFTS[:, None]
        part ^= part >> np.uint32(15)
        part *= np.uint32(0x85EBCA6B)
        least = np.minimum(least, part.min(1))
    return least


def fewest_matches(threshold: float, tolerance: float) -> list[int]:
    """For ``STEP``, ``2 * STEP``, ... compared values: the fewest matches that keep a pair.

    With a uniform prior and m matches among n values, the probability that
    the similarity reaches t is that of at most m successes in n + 1 trials of
    chance t.
    """
    out = []
    for n in range(STEP, VALUES + 1, STEP):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def surviving_pairs(a: np.ndarray, b: np.ndarray, needed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of ``a`` and ``b`` that no step of the comparison drops."""
    i, j = np.divmod(np.arange(len(a) * len(b)), len(b))
    if a is b:
        upper = i < j
        i, j = i[upper], j[upper]
    matches = np.zeros(len(i), np.int32)
    for k, least in enumerate(needed):
        columns = slice(k * STEP, (k + 1) * STEP)
        matches = matches + (a[i, columns] == b[j, columns]).sum(1)
        keep = matches >= least
        i, j, matches = i[keep], j[keep], matches[keep]
    return i, j


def forest(n: int, i: np.ndarray, j: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect what all given edges connect, at most ``n - 1``."""
    parent = list(range(n))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    out = []
    for x, y in zip(i.tolist(), j.tolist(), strict=True):
        p, q = root(x), root(y)
        if p != q:
            parent[p] = q
            out.append((x, y))
    return out


def _blocks(df: DataFrame, node: str, count: str) -> DataFrame:
    """Repeat each row for every pair of blocks that holds it; adds ``i``, ``j`` and ``side``."""
    own = F.pmod(F.xxhash64(F.lit(7), F.col(node)), F.col(count)).cast("int")
    with_block = df.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), (F.col(count) - 1).cast("int"))))
    return (with_block.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
            .withColumn("side", (F.col("own") > F.col("other")).cast("int")).drop("own", "other"))


def _matrix(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def _pairs_of_blocks(table: pa.Table, needed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Surviving pairs of a unit of work, as row numbers of the table."""
    values = _matrix(table["signature"], "<u2")
    if table["i"][0].as_py() == table["j"][0].as_py():
        return surviving_pairs(values, values, needed)
    side = table["side"].to_numpy()
    left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    i, j = surviving_pairs(values[left], values[right], needed)
    return left[i], right[j]


def _text_key(text: str):
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))


def similar_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """Per row of ``docs``: the id, ``class_id``, ``n_copies`` and ``n_links``.

    ``class_id`` is the least id among the documents connected by links,
    ``n_copies`` the number of rows with an equal text and ``n_links`` the
    number of other documents whose similarity reaches the threshold, copies
    included.

    Settings: ``n`` words in an n-gram (5), the ``threshold`` (0.8) and the
    ``tolerance`` of pruning (0.0001).
    """
    return _classes(docs, id, text, **settings).drop("node")


def _classes(docs: DataFrame, id: str, text: str, n: int = 5, threshold: float = 0.8, tolerance: float = 1e-4) -> DataFrame:
    """The rows of :func:`similar_documents` with the digest of the text, ``node``."""
    spark = docs.sparkSession
    id_type = docs.schema[id].dataType.simpleString()
    needed = fewest_matches(threshold, tolerance)
    keyed = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), _text_key(text).alias("node"))

    def sketch():
        def row(i, t, node):
            grams = shingle_set(word_hashes(t), n)
            if not len(grams):
                return [(i, node, 0, None)]
            return [(i, node, len(grams), minhash(grams).astype("<u2").tobytes())]
        return row

    sketches = checkpoint_table(map_rows(
        keyed, sketch, f"id {id_type}, node binary, grams long, signature binary"), spark, "sketches")
    classes = sketches.where("grams > 0").groupBy("node").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    # one row for each text: that of its least id, once if the id is repeated
    texts = checkpoint_table(
        sketches.join(classes.withColumnRenamed("node", "own"), (F.col("node") == F.col("own")) & F.col("id").eqNullSafe(F.col("first")))
        .drop("own", "id").dropDuplicates(["node"]), spark, "texts")

    # a band is a slice of the signature; its number keeps buckets of different bands apart
    bands = F.array(*[F.xxhash64(F.lit(b), F.substring("signature", 2 * BAND_ROWS * b + 1, 2 * BAND_ROWS)) for b in range(BANDS)])
    members = texts.select("node", F.explode(bands).alias("bucket"))
    buckets = (members.groupBy("bucket").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("x"),
                                             F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("y"))
               .where("size > 1").groupBy("size", "x", "y").agg(F.min("bucket").alias("bucket"))
               .select("bucket", F.ceil(F.col("size") / BLOCK_TEXTS).alias("blocks")))
    units = _blocks(members.join(buckets, "bucket"), "node", "blocks").join(texts.select("node", "signature"), "node")

    def connect(table: pa.Table):
        i, j = _pairs_of_blocks(table, needed)
        nodes = table["node"].to_pylist()
        return [(nodes[a], nodes[b]) for a, b in forest(len(nodes), i, j)]

    candidates = components(map_groups(units.select("bucket", "i", "j", "side", "node", "signature"), ["bucket", "i", "j"],
                                       connect, "a binary, b binary"), "a", "b")

    grouped = candidates.join(texts.select("node", "first", "copies", "grams", "signature"), "node")
    sizes = grouped.groupBy("component").agg(F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("grams") / BLOCK_GRAMS)).alias("blocks"))
    wanted = grouped.select(F.col("node").alias("own"), "first")
    sets = map_rows(
        keyed.join(wanted, (F.col("node") == F.col("own")) & F.col("id").eqNullSafe(F.col("first")), "left_semi").select("node", "text"),
        lambda: lambda node, t: [(node, shingle_set(word_hashes(t), n).tobytes())], "node binary, set binary").dropDuplicates(["node"])
    units = _blocks(grouped.join(sets, "node").join(sizes, "component"), "node", "blocks")

    def verify(table: pa.Table):
        i, j = _pairs_of_blocks(table, needed)
        nodes, copies = table["node"].to_pylist(), table["copies"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table["set"].to_pylist()]
        similar = np.zeros(len(i), bool)
        for k, (a, b) in enumerate(zip(i.tolist(), j.tolist(), strict=True)):
            both = np.concatenate([sets[a], sets[b]])
            both.sort(kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            similar[k] = shared >= threshold * (len(both) - shared)
        i, j = i[similar], j[similar]
        links = np.bincount(i, copies[j], len(nodes)) + np.bincount(j, copies[i], len(nodes))
        yield from ((node, None, int(count)) for node, count in zip(nodes, links, strict=True) if count)
        yield from ((nodes[a], nodes[b], 0) for a, b in forest(len(nodes), i, j))

    found = checkpoint_table(map_groups(
        units.select("component", "i", "j", "side", "node", "copies", "signature", "set"), ["component", "i", "j"], verify,
        "node binary, other binary, links long"), spark, "links")
    groups = components(found.where("other is not null"), "node", "other")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = groups.join(links, "node").join(texts.select("node", "first"), "node")
    least = linked.groupBy("component").agg(F.min("first").alias("class_id"))
    result = texts.select("node", "first", "copies").join(linked.join(least, "component").select("node", "class_id", "links"), "node", "left")
    has_words = F.col("grams") > 0
    return (sketches.select("id", "node", "grams").join(result, "node", "left").select(
        F.col("id").alias(id), "node", F.when(has_words, F.coalesce("class_id", "first")).otherwise(F.col("id")).alias("class_id"),
        F.when(has_words, F.col("copies")).otherwise(F.lit(1)).alias("n_copies"),
        F.when(has_words, F.col("copies") - 1 + F.coalesce("links", F.lit(0))).otherwise(F.lit(0)).alias("n_links")))


def drop_similar(docs: DataFrame, id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """``docs`` with one document of each class: the one with the least id.

    Of repeated rows with that id and text, one stays.
    """
    # one key of a type that compares nulls, so that the join and the choice among repeated rows share one shuffle of the texts
    row_key = F.struct(F.col(id).alias("id"), _text_key(text).alias("node"))
    kept = (_classes(docs, id, text, **settings).where(F.col(id).eqNullSafe(F.col("class_id")))
            .select(F.struct(F.col(id).alias("id"), "node").alias("__kept")).distinct())
    first = docs.withColumn("__key", row_key).join(kept, F.col("__key") == F.col("__kept"), "left_semi")
    one = Window.partitionBy("__key").orderBy(F.lit(0))
    return first.withColumn("__row", F.row_number().over(one)).where("__row = 1").drop("__key", "__row")
