"""Declared schemas of the raw tracking log and the tables derived from it."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _B, _TS = T.StringType(), T.DoubleType(), T.BooleanType(), T.TimestampNTZType()

# Raw tracking call, in file column order.
TRACKING_LOG = T.StructType([
    T.StructField("auction_id", _S), T.StructField("event_type", _S),
    T.StructField("event_media_type", _S), T.StructField("event_app_or_site", _S),
    T.StructField("event_creative_size", _S), T.StructField("creative_size", _S),
    T.StructField("creative_type", _S), T.StructField("mediaplan_id", _S),
    T.StructField("timestamp", _TS), T.StructField("schedule_start", _S),
    T.StructField("schedule_end", _S), T.StructField("latitude", _D),
    T.StructField("longitude", _D), T.StructField("device_language", _S),
    T.StructField("connection_type", _S), T.StructField("os", _S),
    T.StructField("os_version", _S), T.StructField("site_or_app_categories", _S),
    T.StructField("exchange", _S), T.StructField("bidder_name", _S),
    T.StructField("device_type", _S), T.StructField("device_make", _S),
    T.StructField("app_site_name", _S), T.StructField("has_gps", _B),
    T.StructField("has_ifa", _B), T.StructField("win_price", _D),
    T.StructField("win_price_loc", _D), T.StructField("date", _S),
    T.StructField("geo_name", _S), T.StructField("city", _S),
    T.StructField("advertiser_id", _S), T.StructField("line_id", _S),
    T.StructField("zip_code", _S), T.StructField("deal_cpm", _D),
    T.StructField("imp_multiplier", _D), T.StructField("hash_ip", _S),
    T.StructField("device_model", _S), T.StructField("hash_ifa", _S),
])

TRACKING_COLUMNS = [f.name for f in TRACKING_LOG.fields]

# Columns the cleaning removes after the ``event_`` prefix is stripped.
CLEANING_DROPS = (
    "type", "media_type", "app_site_name", "date", "geo_name", "city",
    "advertiser_id", "line_id", "zip_code", "deal_cpm", "imp_multiplier",
    "hash_ip", "device_model", "hash_ifa",
)

# Output columns of the auctions table, in order.
AUCTION_COLUMNS = [
    "auction_id", "click", "app_or_site", "creative_size", "creative_type",
    "mediaplan_id", "timestamp", "schedule_start", "schedule_end", "latitude",
    "longitude", "device_language", "connection_type", "os", "os_version",
    "site_or_app_categories", "exchange", "bidder_name", "device_type",
    "device_make", "has_gps", "has_ifa", "win_price", "win_price_loc",
]

NUMERIC_LOG_COLUMNS = ["latitude", "longitude", "win_price", "win_price_loc",
                       "deal_cpm", "imp_multiplier"]
