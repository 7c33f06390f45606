"""Cleaning raw tracking calls into the auctions table.

An auction is kept only when it has exactly one ``win`` row.  Its row is that
win, with ``click`` = the number of its ``click`` rows whatever their time.

The plan is built for skewed data: per-auction win and click counts are
computed with a hash aggregate that combines map-side before the shuffle, so
an auction with millions of rows costs one row per map task.  Only win rows,
at full width, are shuffled to meet those counts in an equi-join; a hot
auction id among them can be split by adaptive skew-join handling.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.schema import AUCTION_COLUMNS, CLEANING_DROPS


def normalize_columns(events: DataFrame) -> DataFrame:
    """Drop the legacy ``creative_size`` and remove ``event_`` from every name.

    Raises when stripping the prefix would make two columns share a name.
    """
    df = events.drop("creative_size") if "event_creative_size" in events.columns else events
    renamed = {c: c.replace("event_", "") for c in df.columns if "event_" in c}
    final = [renamed.get(c, c) for c in df.columns]
    lowered = [c.lower() for c in final]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"column names collide after removing 'event_': {final}")
    return df.withColumnsRenamed(renamed) if renamed else df


def keep_wins_and_clicks(df: DataFrame) -> DataFrame:
    """Rows of type exactly ``win`` or ``click`` (case-sensitive) with an auction id."""
    return df.filter(F.col("auction_id").isNotNull() & F.col("type").isin("win", "click"))


def drop_unused_columns(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    keep = set(keep)
    return df.drop(*[c for c in CLEANING_DROPS if c not in keep])


def fill_defaults(df: DataFrame) -> DataFrame:
    """Null device language and connection type become ``unknown``."""
    out = df
    for c in ("device_language", "connection_type"):
        if c in df.columns:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit("unknown")))
    return out


def clamp_click(df: DataFrame, col: str = "click") -> DataFrame:
    """Click counts above 1 become 1; null stays null."""
    c = F.col(col)
    return df.withColumn(col, F.when(c > 1, F.lit(1).cast(df.schema[col].dataType)).otherwise(c))


def auction_counts(df: DataFrame) -> DataFrame:
    """Per auction id: number of ``win`` rows and of ``click`` rows.

    ``df`` has normalized names (``type``).  Partial aggregation combines rows
    of one auction inside each map task before the shuffle.
    """
    return (df.filter(F.col("auction_id").isNotNull())
            .groupBy("auction_id")
            .agg(F.count_if(F.col("type") == "win").alias("_wins"),
                 F.count_if(F.col("type") == "click").alias("click")))


def one_row_per_auction(df: DataFrame) -> DataFrame:
    """Win row plus click count of every auction with exactly one win.

    Auctions with no win, several wins (exact repeats included) or a null id
    vanish.  ``df`` has normalized names and may hold any event types.
    """
    counts = auction_counts(keep_wins_and_clicks(df)).filter(F.col("_wins") == 1).drop("_wins")
    wins = df.filter(F.col("auction_id").isNotNull() & (F.col("type") == "win"))
    return wins.join(counts, "auction_id", "inner")


def clean_events(events: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Raw tracking calls -> the auctions table, one row per kept auction.

    ``keep`` names dropped columns to retain (``app_site_name`` for reports).
    Columns: ``auction_id``, ``click`` (bigint) and the win row's remaining
    columns in file order.
    """
    keep = list(keep)
    df = normalize_columns(events)
    joined = one_row_per_auction(df)
    cols = [c for c in AUCTION_COLUMNS if c in joined.columns or c == "click"]
    extra = [c for c in keep if c in joined.columns and c not in cols]
    out = joined.select(*cols, *extra)
    return fill_defaults(out)


def unique_auctions(df: DataFrame, id_col: str = "auction_id",
                    type_col: str = "event_type") -> DataFrame:
    """Auction ids occurring on exactly one ``win`` row; repeated ids vanish entirely."""
    return (df.filter(F.col(id_col).isNotNull() & (F.col(type_col) == "win"))
            .groupBy(id_col).count().filter("count = 1").select(id_col))


def pivot_event_counts(df: DataFrame, types=("win", "click", "impression", "sspwin"),
                       id_col: str = "auction_id", type_col: str = "event_type") -> DataFrame:
    """Number of rows of each listed type per auction; null where there are none.

    Every auction id gets a row, also when it has only other types.  The list
    of types is passed in, so no job is spent discovering pivot values.
    """
    aggs = [F.count_if(F.col(type_col) == t).alias(t) for t in types]
    out = df.filter(F.col(id_col).isNotNull()).groupBy(id_col).agg(*aggs)
    return out.select(id_col, *[F.when(F.col(t) > 0, F.col(t)).alias(t) for t in types])


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Every copy after the first of fully identical rows (nulls compare equal).

    Rows are grouped on all columns with a count, so each distinct row is one
    aggregate entry whatever its number of copies (map-side combined), and
    ``m - 1`` copies are re-emitted with ``explode(sequence)``.  No group of
    copies is ever buffered in one task.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).filter("_copies > 1")
    return (counted.withColumn("_k", F.explode(F.sequence(F.lit(2), F.col("_copies"))))
            .select(*cols))
