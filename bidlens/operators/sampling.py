"""Reproducible sampling and exact-size selection.

Every random choice is a seeded hash of the row's key (see
:mod:`bidlens.functions.hashing`), so results do not depend on partitioning
or file order.

Exact sizes (``round(f * n)`` rows of a stratum) need the k smallest hashes,
which a global sort or an unpartitioned window would compute on one task.
Instead the unit interval is cut into ``buckets`` hash buckets; a histogram
of (stratum, bucket) counts (bounded by strata x buckets, so safe to
broadcast) tells which buckets are wholly in, and only the single boundary
bucket of each stratum is ranked row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bidlens.functions.hashing import unit_hash

DEFAULT_BUCKETS = 1 << 16


def downsample_negatives(df: DataFrame, fraction: float, seed: int = 0,
                         click: str = "click", key: str = "auction_id") -> DataFrame:
    """All rows with ``click >= 1`` plus each other row with probability ``fraction``.

    The draw depends only on the seed and the key.
    """
    u = unit_hash(F.col(key), seed, "negatives")
    return df.filter((F.col(click) >= 1) | (u < F.lit(fraction)))


def _stratum_col(stratum: str | None) -> Column:
    return F.col(stratum) if stratum else F.lit(0)


def select_smallest(df: DataFrame, sizes: DataFrame, key: str, seed: int, salt: str,
                    stratum: str | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Rows whose hash is among the ``k`` smallest of their stratum.

    ``sizes`` has columns ``_s`` (stratum value, or 0 without strata) and
    ``k``.  Returns ``df`` restricted to the chosen rows.  Ties of the hash
    are broken by the key, so the choice is a deterministic function of the
    seed, the salt and the keys.
    """
    h = unit_hash(F.col(key), seed, salt)
    tagged = df.withColumn("_s", _stratum_col(stratum)).withColumn("_h", h) \
               .withColumn("_b", F.floor(F.col("_h") * F.lit(buckets)).cast("int"))
    hist = tagged.groupBy("_s", "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_s").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    hist = (hist.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
            .join(sizes.select("_s", "k"), "_s")
            .withColumn("_need", F.when(F.col("_before") + F.col("_n") <= F.col("k"), F.lit(-1))
                        .when(F.col("_before") < F.col("k"), F.col("k") - F.col("_before"))
                        .otherwise(F.lit(0)))
            .filter(F.col("_need") != 0)
            .select("_s", "_b", "_need"))
    # Bounded: at most (number of strata) x buckets rows.
    chosen = tagged.join(F.broadcast(hist), ["_s", "_b"])
    whole = chosen.filter(F.col("_need") == -1)
    partial = chosen.filter(F.col("_need") > 0)
    w = Window.partitionBy("_s", "_b").orderBy("_h", key)
    partial = partial.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= F.col("_need")).drop("_r")
    return whole.unionByName(partial).drop("_s", "_h", "_b", "_need")


def sample_exact(df: DataFrame, stratum: str, fractions: dict, seed: int = 0,
                 key: str = "auction_id", salt: str = "stratified") -> DataFrame:
    """Exactly ``round(f * n)`` rows (halves to even) of each stratum, without replacement."""
    spark = df.sparkSession
    counts = df.groupBy(F.col(stratum).alias("_s")).agg(F.count(F.lit(1)).alias("n"))
    frac = spark.createDataFrame([(k, float(v)) for k, v in fractions.items()], "_s long, f double")
    frac = frac.withColumn("_s", F.col("_s").cast(df.schema[stratum].dataType))
    sizes = counts.join(F.broadcast(frac), "_s").select(
        "_s", F.bround(F.col("f") * F.col("n"), 0).cast("long").alias("k"))
    return select_smallest(df, sizes, key, seed, salt, stratum=stratum)


def split_train_test(df: DataFrame, test_size: float = 0.3, seed: int = 0,
                     key: str = "auction_id", salt: str = "split") -> DataFrame:
    """Adds ``split``: exactly ``ceil(test_size * n)`` rows are ``test``, the rest ``train``.

    A nested split of the train side must use another ``salt``.
    """
    n = df.agg(F.count(F.lit(1)).alias("n"))
    sizes = n.select(F.lit(0).alias("_s"),
                     F.ceil(F.col("n") * F.lit(test_size) - F.lit(1e-9)).cast("long").alias("k"))
    test_keys = select_smallest(df.select(key), sizes, key, seed, salt).withColumn("_test", F.lit(True))
    return (df.join(test_keys, key, "left")
            .withColumn("split", F.when(F.col("_test"), "test").otherwise("train"))
            .drop("_test"))


def holdout_lowest(df: DataFrame, fraction: float = 0.3, seed: int = 0,
                   key: str = "auction_id", salt: str = "holdout") -> DataFrame:
    """Adds boolean ``held_out``: the ``fraction`` of rows lowest by seeded hash of the key."""
    return split_train_test(df, fraction, seed, key, salt).withColumn(
        "held_out", F.col("split") == "test").drop("split")


def sample_errors(scored: DataFrame, fn: float = 0.1, fp: float = 0.2, seed: int = 1234,
                  key: str = "auction_id", label: str = "label",
                  prediction: str = "prediction") -> DataFrame:
    """A seeded ``fn`` share of false negatives and ``fp`` share of false positives.

    Exactly ``round(share * count)`` of each kind; adds ``error_kind``.
    """
    kind = (F.when((F.col(label) == 1) & (F.col(prediction) == 0), "fn")
            .when((F.col(label) == 0) & (F.col(prediction) == 1), "fp"))
    errors = scored.withColumn("error_kind", kind).filter(F.col("error_kind").isNotNull())
    spark = scored.sparkSession
    counts = errors.groupBy(F.col("error_kind").alias("_s")).agg(F.count(F.lit(1)).alias("n"))
    frac = spark.createDataFrame([("fn", float(fn)), ("fp", float(fp))], "_s string, f double")
    sizes = counts.join(F.broadcast(frac), "_s").select(
        "_s", F.bround(F.col("f") * F.col("n"), 0).cast("long").alias("k"))
    return select_smallest(errors, sizes, key, seed, "errors", stratum="error_kind")


def hash_rank(df: DataFrame, key: str, seed: int, salt: str, stratum: str | None = None,
              buckets: int = DEFAULT_BUCKETS, out: str = "_rank") -> DataFrame:
    """Adds the 0-based rank of each row's seeded hash within its stratum.

    Bucket counts give each hash bucket its offset (a bounded table); rows are
    ranked only within their bucket, so no task holds a whole stratum.
    """
    h = unit_hash(F.col(key), seed, salt)
    tagged = df.withColumn("_s", _stratum_col(stratum)).withColumn("_h", h) \
               .withColumn("_b", F.floor(F.col("_h") * F.lit(buckets)).cast("int"))
    hist = tagged.groupBy("_s", "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_s").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = hist.select("_s", "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    w = Window.partitionBy("_s", "_b").orderBy("_h", key)
    return (tagged.join(F.broadcast(offsets), ["_s", "_b"])
            .withColumn(out, F.col("_off") + F.row_number().over(w) - 1)
            .drop("_s", "_h", "_b", "_off"))


def stratified_folds(df: DataFrame, k: int = 5, seed: int = 0, key: str = "auction_id",
                     label: str = "label", out: str = "fold") -> DataFrame:
    """Adds ``fold`` in 0..k-1 so every label is spread evenly (counts differ by at most 1)."""
    ranked = hash_rank(df, key, seed, "folds", stratum=label)
    return ranked.withColumn(out, (F.col("_rank") % F.lit(k)).cast("int")).drop("_rank")
