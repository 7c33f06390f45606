"""The click-model design matrix.

Features: ``win_price`` (null 0), hour of the logged timestamp (null 0),
``has_gps`` and ``has_ifa`` as 0/1 (null 0), then one indicator per level
of each categorical column, null included, named ``column=value`` (or
``column=null``) and sorted by name.  Levels are fitted once (a distinct
over a few low-cardinality columns, bounded and checked) and applied as a
single projection, so building the matrix never shuffles fact rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["app_or_site", "creative_size", "creative_type", "exchange", "device_type",
               "connection_type", "os"]
NUMERIC = ["win_price", "hour", "has_gps", "has_ifa"]
MAX_LEVELS = 50_000


@dataclass(frozen=True)
class Design:
    """Fitted feature layout: names in vector order, those of numeric features first."""

    names: tuple[str, ...]
    n_numeric: int = len(NUMERIC)

    @property
    def size(self) -> int:
        return len(self.names)


def _quoted(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def _text(column: str) -> Column:
    """A null counts as the text ``null``."""
    return F.coalesce(_quoted(column).cast("string"), F.lit("null"))


def fit_design(df: DataFrame, categorical=CATEGORICAL, numeric=NUMERIC) -> Design:
    """Collect the levels of the categorical columns (bounded) and fix the layout."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), _text(c).alias("v")) for c in categorical
    ])).alias("p")).select("p.c", "p.v").distinct()
    levels = stacked.limit(MAX_LEVELS + 1).collect()
    if len(levels) > MAX_LEVELS:
        raise ValueError("categorical columns have too many levels for indicators")
    return Design((*numeric, *sorted(f"{r['c']}={r['v']}" for r in levels)), len(numeric))


def feature_array(design: Design) -> Column:
    """``array<double>`` of the design's features, in order."""
    numbers = [F.hour("timestamp") if name == "hour" else _quoted(name) for name in design.names[:design.n_numeric]]
    pairs = [name.split("=", 1) for name in design.names[design.n_numeric:]]

    def indicators(column: str, values: list[str]) -> Column:
        own = _text(column)
        return F.transform(F.array(*map(F.lit, values)), lambda value: (own == value).cast("double"))

    # one expression for each column, as thousands of them would take longer to compile than to run
    return F.concat(F.array(*[F.coalesce(x.cast("double"), F.lit(0.0)) for x in numbers]).cast("array<double>"),
                    *[indicators(column, [value for _, value in own]) for column, own in groupby(pairs, itemgetter(0))])


def labelled(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.when(F.col("click") >= 1, 1.0).otherwise(0.0))
