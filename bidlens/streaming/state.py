"""Per-auction merge state shared by the streaming and the incremental jobs.

For every auction id the state keeps the number of ``win`` rows, the number
of ``click`` rows and the win row itself.  States of disjoint row sets merge
by summing counts (the win row is kept from either side; it only matters
when the total is exactly one win), so the result after any split of the
log into batches equals cleaning the whole log at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.operators.clean import fill_defaults, normalize_columns
from bidlens.schema import AUCTION_COLUMNS

WIN_FIELDS = [c for c in AUCTION_COLUMNS if c not in ("auction_id", "click")]


def batch_state(rows: DataFrame) -> DataFrame:
    """Aggregate raw tracking rows into (auction_id, wins, clicks, win)."""
    df = normalize_columns(rows)
    df = df.filter(F.col("auction_id").isNotNull() & F.col("type").isin("win", "click"))
    win_row = F.struct(*[F.col(c) for c in WIN_FIELDS])
    return df.groupBy("auction_id").agg(
        F.count_if(F.col("type") == "win").alias("wins"),
        F.count_if(F.col("type") == "click").alias("clicks"),
        F.max(F.when(F.col("type") == "win", win_row)).alias("win"))


def merge_states(*states: DataFrame) -> DataFrame:
    """Combine states of disjoint row sets (a union and one aggregate)."""
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    return union.groupBy("auction_id").agg(F.sum("wins").alias("wins"), F.sum("clicks").alias("clicks"),
                                           F.max("win").alias("win"))


def auctions_from_state(state: DataFrame) -> DataFrame:
    """The auctions table: auctions with exactly one win and their click count."""
    out = state.filter(F.col("wins") == 1).select(
        "auction_id", F.col("clicks").cast("long").alias("click"),
        *[F.col(f"win.{c}").alias(c) for c in WIN_FIELDS])
    return fill_defaults(out)
