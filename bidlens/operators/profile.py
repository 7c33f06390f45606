"""Exploration profiles of raw tracking calls and of the auctions table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from bidlens.operators.stats import summarise
from bidlens.schema import NUMERIC_LOG_COLUMNS

# Event types counted as tracked by the campaign exploration ('unmute' is
# not in the list, by design of the original whitelist).
TRACKED_EVENT_TYPES = ["sspwin", "win", "mute", "umute", "firstQuartile", "midPoint",
                       "thirdQuartile", "complete", "start", "pause", "slide", "resume",
                       "click", "impression"]


def click_events(logs: DataFrame) -> DataFrame:
    """Rows whose ``event_type`` is exactly ``click``."""
    return logs.filter(F.col("event_type") == "click")


def table_shape(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "columns", F.lit(len(df.columns)).cast("int"))


def missing_media_audit(logs: DataFrame) -> DataFrame:
    """Types of the rows with no media type, leaving out exact ``click`` rows."""
    return (logs.filter(F.col("event_media_type").isNull()
                        & ~F.col("event_type").eqNullSafe(F.lit("click")))
            .groupBy("event_type").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.desc("rows"), F.asc_nulls_last("event_type")))


def value_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-null value of ``column``, most frequent first, ties by value."""
    return (df.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.desc("rows"), "value"))


def top_values(df: DataFrame, column: str, n: int) -> DataFrame:
    """The ``n`` most frequent non-null values, ties by value (a top-k report)."""
    return value_frequencies(df, column).limit(n)


def top_n_share(df: DataFrame, column: str, n: int = 5) -> DataFrame:
    """Share of each of the ``n`` leading values relative to those ``n`` only."""
    top = value_frequencies(df, column).limit(n)
    w = Window.orderBy(F.desc("rows"), "value")
    return (top.withColumn("rank", F.row_number().over(w).cast("int"))
            .withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))
            .select("rank", F.col("value").alias(column), "rows", "share")
            .orderBy("rank"))


def campaign_coverage(logs: DataFrame, n: int = 50, types=TRACKED_EVENT_TYPES) -> DataFrame:
    """Tracked rows, the ``n`` largest campaigns, their shares and joint coverage."""
    tracked = logs.filter(F.col("event_type").isin(list(types)))
    total = tracked.select(F.count(F.lit(1))).scalar()
    top = (tracked.filter(F.col("mediaplan_id").isNotNull()).groupBy("mediaplan_id")
           .agg(F.count(F.lit(1)).alias("rows"))
           .orderBy(F.desc("rows"), "mediaplan_id").limit(n))
    w = Window.orderBy(F.desc("rows"), "mediaplan_id")
    ranked = (top.withColumn("rank", F.row_number().over(w).cast("int"))
              .withColumn("_cov", F.sum("rows").over(Window.partitionBy())))
    return (ranked
            .select("rank", "mediaplan_id", "rows",
                    (F.lit(100.0) * F.col("rows") / total).alias("share_pct"),
                    (F.lit(100.0) * F.col("_cov") / total).alias("top_coverage_pct"))
            .orderBy("rank"))


def app_site_share(clicks: DataFrame, col: str = "event_app_or_site") -> DataFrame:
    """Count and share of exactly ``app`` against exactly ``site``."""
    c = F.col(col)
    g = clicks.agg(F.count_if(c == "app").alias("app"), F.count_if(c == "site").alias("site"))
    tot = F.col("app") + F.col("site")
    return g.select(F.explode(F.array(
        F.struct(F.lit("app").alias("kind"), F.col("app").alias("rows"),
                 F.when(tot > 0, F.col("app") / tot).alias("share")),
        F.struct(F.lit("site").alias("kind"), F.col("site").alias("rows"),
                 F.when(tot > 0, F.col("site") / tot).alias("share")))).alias("r")).select("r.*")


def describe_numeric(df: DataFrame, columns=NUMERIC_LOG_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column, all exact."""
    quartile = lambda i: F.get("quantiles", F.lit(i))
    return summarise(df, list(columns), [0.25, 0.5, 0.75]).select(
        "column", "count", "mean", "std", "min", quartile(0).alias("q25"), quartile(1).alias("q50"),
        quartile(2).alias("q75"), "max")


def profile_cardinality(df: DataFrame, exclude=("auction_id",), limit: int = 40) -> DataFrame:
    """Levels per column (distinct non-null values, plus 1 if a null exists) and its kind.

    ``binary`` for 2 levels; ``categorical`` for 3 to ``limit - 1`` levels or
    any text column; otherwise ``numeric``.  All columns are stacked, with a
    field for each type, and their different values counted in one pass.
    """
    cols = [f for f in df.schema if f.name not in exclude]
    types = list(dict.fromkeys(f.dataType for f in cols))

    def value(field: T.StructField, kind: T.DataType):
        own = F.col(f"`{field.name.replace('`', '``')}`") if field.dataType == kind else F.lit(None).cast(kind)
        return own.alias(f"v{types.index(kind)}")

    names = df.sparkSession.createDataFrame([(f.name, isinstance(f.dataType, T.StringType)) for f in cols], "column string, _text boolean")
    if not cols:
        return names.select("column", F.lit(0).cast("long").alias("levels"), F.lit("numeric").alias("kind"))
    stacked = df.select(F.inline(F.array(*[F.struct(F.lit(f.name).alias("column"), *[value(f, t) for t in types]) for f in cols])))
    levels = stacked.distinct().groupBy("column").agg(F.count(F.lit(1)).alias("levels"))
    out = names.join(levels, "column", "left").withColumn("levels", F.coalesce("levels", F.lit(0)))
    kind = (F.when(F.col("levels") == 2, "binary")
            .when(((F.col("levels") >= 3) & (F.col("levels") <= limit - 1)) | F.col("_text"), "categorical")
            .otherwise("numeric"))
    return out.select("column", "levels", kind.alias("kind"))
