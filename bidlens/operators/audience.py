"""What devices, sites and campaigns have seen before: exposure, shared audiences and click history.

All functions read the raw tracking log.  Values are compared exactly, and exact
repeats of log rows change nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.operators.clean import clean_events
from bidlens.operators.ranges import rank_within, running_sums
from bidlens.session import checkpoint_table

#: What an auction's history is kept by: the name in the result and the log's column.
HISTORY_KEYS = {"device": "hash_ifa", "site": "app_site_name", "campaign": "mediaplan_id"}


def click_rate_by_exposure(log: DataFrame) -> DataFrame:
    """Auctions, clicks and click rate of the first, second, ... time a device is shown a campaign.

    Each auction counts at its earliest impression with a time; equal times are
    ordered by auction id.  An auction is clicked if it has a click at any time.
    """
    shown = log.where((F.col("event_type") == "impression") & F.col("auction_id").isNotNull() & F.col("hash_ifa").isNotNull()
                      & F.col("timestamp").isNotNull())
    shown = shown.groupBy("hash_ifa", "mediaplan_id", "auction_id").agg(F.min("timestamp").alias("time"))
    clicked = log.where(F.col("event_type") == "click").select("auction_id", F.lit(1).alias("clicked")).distinct()
    numbered = rank_within(shown.join(clicked, "auction_id", "left"), ["hash_ifa", "mediaplan_id"], ["time", "auction_id"], "exposure")
    return (numbered.groupBy("exposure").agg(F.count(F.lit(1)).alias("auctions"), F.count("clicked").alias("clicks"))
            .withColumn("click_rate", F.col("clicks") / F.col("auctions")))


def campaign_audience_overlap(log: DataFrame) -> DataFrame:
    """Devices that each pair of campaigns has both reached, against those that either reached.

    Devices with the same set of campaigns are counted before pairs are made, so
    the pairs follow the number of different sets, not of devices.
    """
    reached = (log.where((F.col("event_type") == "impression") & F.col("hash_ifa").isNotNull())
               .select("hash_ifa", "mediaplan_id").distinct())
    audiences = (reached.groupBy("hash_ifa").agg(F.array_sort(F.collect_list("mediaplan_id")).alias("campaigns"))
                 .groupBy("campaigns").agg(F.count(F.lit(1)).alias("devices")))
    first = audiences.select("campaigns", "devices", F.posexplode("campaigns").alias("place", "campaign_a"))
    pairs = first.select("campaign_a", F.explode(F.slice("campaigns", F.col("place") + 2, F.size("campaigns"))).alias("campaign_b"), "devices")
    shared = pairs.groupBy("campaign_a", "campaign_b").agg(F.sum("devices").alias("shared_devices"))
    sizes = first.groupBy("campaign_a").agg(F.sum("devices").alias("devices_a"))
    both = shared.join(sizes, "campaign_a").join(sizes.select(F.col("campaign_a").alias("campaign_b"), F.col("devices_a").alias("devices_b")), "campaign_b")
    return both.select("campaign_a", "campaign_b", "shared_devices", "devices_a", "devices_b",
                       (F.col("shared_devices") / F.least("devices_a", "devices_b")).alias("overlap"))


def click_history(log: DataFrame) -> DataFrame:
    """For every cleaned auction the wins and clicks that its device, site and campaign had before its win.

    A win counts from its time on, once for each auction.  It counts as clicked
    from the time of its first click on, if that is later.  Only what happened
    strictly before counts, so the features hold no later knowledge.  Counts are
    null where the auction's own value or time is null.
    """
    auctions = clean_events(log, keep=HISTORY_KEYS.values()).select("auction_id", F.col("timestamp").alias("time"), *HISTORY_KEYS.values())
    auctions = checkpoint_table(auctions, log.sparkSession, "history-auctions")
    wins = log.where((F.col("event_type") == "win") & F.col("auction_id").isNotNull() & F.col("timestamp").isNotNull())
    first_clicks = (log.where((F.col("event_type") == "click") & F.col("auction_id").isNotNull())
                    .groupBy("auction_id").agg(F.min("timestamp").alias("clicked")).where(F.col("clicked").isNotNull()))

    def counts(name: str, column: str) -> DataFrame:
        own = (wins.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"), "auction_id").agg(F.min("timestamp").alias("won"))
               .join(first_clicks, "auction_id", "left"))
        # an auction asks before anything of the same time counts
        asked = auctions.select(F.col(column).alias("value"), "time", F.lit(0).alias("turn"), "auction_id", F.lit(0).alias("win"), F.lit(0).alias("click"))
        events = own.select("value", F.inline(F.array(
            F.struct(F.col("won").alias("time"), F.lit(1).alias("turn"), F.lit(None).cast("string").alias("auction_id"), F.lit(1).alias("win"), F.lit(0).alias("click")),
            F.struct(F.greatest("won", "clicked").alias("time"), F.lit(1).alias("turn"), F.lit(None).cast("string").alias("auction_id"), F.lit(0).alias("win"),
                     F.col("clicked").isNotNull().cast("int").alias("click"))))).where("win + click > 0")
        summed = running_sums(asked.where("value IS NOT NULL AND time IS NOT NULL").unionByName(events), ["value"], ["time", "turn"],
                              {f"{name}_wins": F.col("win"), f"{name}_clicks": F.col("click")})
        return summed.where(F.col("turn") == 0).select("auction_id", f"{name}_wins", f"{name}_clicks")

    parts = [counts(name, column) for name, column in HISTORY_KEYS.items()]
    return reduce(lambda left, right: left.join(right, "auction_id", "left"), parts, auctions.select("auction_id"))
