"""Feature transforms fitted on training rows and applied unchanged.

Fitted state (vocabularies, edges, means) is small and bounded by column
cardinality, so it is returned to the driver and applied as literal
expressions or MLlib models; rows never leave the executors.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bidlens.functions.text import size_height, size_width
from bidlens.operators.stats import summarise

POINT_COLUMNS = ["win_price", "win_price_loc", "latitude", "longitude", "hour"]


def dense_point() -> Column:
    """``[win_price, win_price_loc, latitude, longitude, hour of timestamp]``, nulls as 0."""
    parts = [F.col("win_price"), F.col("win_price_loc"), F.col("latitude"), F.col("longitude"),
             F.hour("timestamp").cast("double")]
    return F.array(*[F.coalesce(p.cast("double"), F.lit(0.0)) for p in parts])


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Balanced weights ``n / (2 * rows)`` per label present."""
    g = df.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    n = F.sum("rows").over(Window.partitionBy())
    return g.withColumn("weight", n / (2.0 * F.col("rows"))).orderBy("label")


def with_class_weight(df: DataFrame, label: str = "label", out: str = "weight") -> DataFrame:
    """Adds balanced class weights as a column (a two-row table joined back)."""
    w = class_weights(df, label).select(F.col("label").alias("_l"), F.col("weight").alias(out))
    return df.join(F.broadcast(w), F.col(label).cast("int") == F.col("_l")).drop("_l")


def binarize_flags(df: DataFrame) -> DataFrame:
    """``app_or_site`` exactly ``app`` -> 1; true flags -> 1; anything else, null included, 0."""
    return df.withColumns({
        "app_or_site": F.col("app_or_site").eqNullSafe(F.lit("app")).cast("int"),
        "has_gps": F.col("has_gps").eqNullSafe(F.lit(True)).cast("int"),
        "has_ifa": F.col("has_ifa").eqNullSafe(F.lit(True)).cast("int"),
    })


def split_creative_size(df: DataFrame, col: str = "creative_size") -> DataFrame:
    c = F.col(col)
    return df.withColumn(f"{col}1", size_width(c)).withColumn(f"{col}2", size_height(c))


def standardize(df: DataFrame, cols: list[str]) -> DataFrame:
    """Z-score with the population deviation; constant columns give 0, null stays null."""
    stats = df.select(F.struct(*[F.avg(c).alias(f"m_{c}") for c in cols],
                               *[F.stddev_pop(c).alias(f"s_{c}") for c in cols])).scalar()
    out = df
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        out = out.withColumn(c, F.when(F.col(c).isNull(), None)
                             .when(s == 0, F.lit(0.0)).otherwise((F.col(c) - m) / s))
    return out


def normalize_array(arr: Column) -> Column:
    """Divide an array of doubles by its Euclidean norm; a zero vector stays zero.

    The array and its norm are bound to names first, so that neither is computed again for each value.
    """
    def scaled(values: Column) -> Column:
        norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x))
        return F.transform(F.array(norm), lambda n: F.when(n > 0, F.transform(values, lambda x: x / n)).otherwise(values))[0]

    return F.transform(F.array(arr), scaled)[0]


def normalize_rows(df: DataFrame, col: str = "features") -> DataFrame:
    return df.withColumn(col, normalize_array(F.col(col)))


def quantile_buckets(df: DataFrame, col: str, q: int = 10) -> DataFrame:
    """Right-closed quantile buckets with interpolated, de-duplicated edges.

    Adds ``<col>_bucket`` = 1 + number of distinct inner edges strictly below
    the value, and that interval's ``<col>_lower`` and ``<col>_upper``.
    """
    edges = summarise(df, [col], [i / q for i in range(q + 1)]).first()["quantiles"]
    if not edges or edges[0] is None:
        return df.withColumns({f"{col}_bucket": F.lit(None).cast("int"),
                               f"{col}_lower": F.lit(None).cast("double"),
                               f"{col}_upper": F.lit(None).cast("double")})
    uniq = sorted(set(edges))
    inner = uniq[1:-1]
    x = F.col(col)
    bucket = F.lit(1)
    for e in inner:
        bucket = bucket + (x > F.lit(e)).cast("int")
    bounds = F.array(*[F.lit(float(e)) for e in uniq])
    if len(uniq) == 1:
        bounds = F.array(F.lit(float(uniq[0])), F.lit(float(uniq[0])))
    return (df.withColumn(f"{col}_bucket", F.when(x.isNotNull(), bucket))
            .withColumn(f"{col}_lower", F.get(bounds, F.col(f"{col}_bucket") - 1))
            .withColumn(f"{col}_upper", F.get(bounds, F.col(f"{col}_bucket"))))


def index_strings(df: DataFrame, cols: list[str]) -> DataFrame:
    """Adds ``<col>Index``: 0 for the most frequent value, ties by value; null last.

    An MLlib ``StringIndexer`` (frequency order, ties alphabetical) with
    ``handleInvalid='keep'`` puts null at the number of labels.
    """
    idx = StringIndexer(inputCols=cols, outputCols=[f"{c}Index" for c in cols],
                        stringOrderType="frequencyDesc", handleInvalid="keep")
    model = idx.fit(df)
    out = model.transform(df)
    return out.withColumns({f"{c}Index": F.col(f"{c}Index").cast("int") for c in cols})


def one_hot(df: DataFrame, cols: list[str], out: str = "encoded") -> DataFrame:
    """Concatenated indicators, one slot per level (levels ascending), null all zeros.

    ``StringIndexer(alphabetAsc, keep)`` plus ``OneHotEncoder(dropLast=True)``
    drops only the slot of null and unseen values, never a real level.
    """
    idx_cols = [f"_{c}_idx" for c in cols]
    vec_cols = [f"_{c}_vec" for c in cols]
    idx = StringIndexer(inputCols=cols, outputCols=idx_cols, stringOrderType="alphabetAsc",
                        handleInvalid="keep").fit(df)
    enc = OneHotEncoder(inputCols=idx_cols, outputCols=vec_cols, dropLast=True).fit(idx.transform(df))
    asm = VectorAssembler(inputCols=vec_cols, outputCol="_vec")
    res = asm.transform(enc.transform(idx.transform(df)))
    return res.withColumn(out, vector_to_array("_vec")).drop(*idx_cols, *vec_cols, "_vec")
