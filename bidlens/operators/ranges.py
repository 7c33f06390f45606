"""Running sums and ranks within a key, without gathering a key in one task.

A window over a key sorts all its rows in one task, which fails for a key that
holds a large part of the table.  Here rows are cut into ranges of the key and
its order, so such a key spreads over many tasks.  Sums run within each range; a
key that goes on in the next range starts there with the totals of the ranges
before.  At most one key goes on from each range to the next, so the table of
these totals has fewer rows than there are ranges and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bidlens.session import checkpoint_table


def running_sums(df: DataFrame, key: list[str], order: list[str], sums: dict[str, Column], ranges: int | None = None) -> DataFrame:
    """``df`` with a column for each of ``sums``: the total over the key's rows up to each row in ``order``.

    Null keys are one key.  Rows equal in ``key`` and ``order`` are summed one
    after the other, in any order.  ``ranges`` is the number of tasks to aim for.
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(*([ranges] if ranges else []), *key, *order).withColumn("_range", F.spark_partition_id())
    ranged = checkpoint_table(ranged.withColumns({f"_{name}": value for name, value in sums.items()}), spark, "ranges")
    before = Window.partitionBy(*key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*key, "_range").agg(*[F.sum(f"_{name}").alias(f"_{name}") for name in sums])
    carried = totals.select(F.struct(*key, "_range").alias("_place"), *[F.sum(f"_{name}").over(before).alias(f"_carried_{name}") for name in sums],
                            F.row_number().over(Window.partitionBy(*key).orderBy("_range")).alias("_nth")).where("_nth > 1").drop("_nth")
    so_far = Window.partitionBy(*key, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumns({name: F.sum(f"_{name}").over(so_far) for name in sums})
    joined = summed.join(F.broadcast(carried), F.struct(*key, "_range").eqNullSafe(F.col("_place")), "left")
    return joined.select(*df.columns, *[(F.col(name) + F.coalesce(F.col(f"_carried_{name}"), F.lit(0))).alias(name) for name in sums])


def rank_within(df: DataFrame, key: list[str], order: list[str], out: str = "rank", ranges: int | None = None) -> DataFrame:
    """``df`` with each row's number within its key, from 1, by ``order``."""
    return running_sums(df, key, order, {out: F.lit(1)}, ranges)
