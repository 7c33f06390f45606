"""Row-local enrichment of auctions: geography, language, local time, spans.

Everything here is a projection over the auctions plus one broadcast lookup
(see :mod:`bidlens.operators.geo`), so the feature and report tables are
built without shuffling auction rows.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.numeric import price_band
from bidlens.functions.text import category_tokens, os_label
from bidlens.functions.timefmt import parse_schedule, weekday_name
from bidlens.functions.tzrules import with_converted_time
from bidlens.operators.geo import locate, with_zone_parts
from bidlens.session import bounded_broadcast

SOURCE_ZONE = "Europe/Paris"


def with_local_time(df: DataFrame, rules_col: str = "zone_rules", ts_col: str = "timestamp",
                    source: str = SOURCE_ZONE) -> DataFrame:
    """Adds ``Timestamp``: the logged wall time shown in the row's zone, to the second.

    ``rules_col`` is the zone's offset history added by the zone lookup.
    """
    return with_converted_time(df, ts_col, rules_col, "Timestamp", source)


def with_date_parts(df: DataFrame, ts_col: str = "Timestamp") -> DataFrame:
    """Second, minute, hour, weekday (Sunday = 1), day of month and month of ``ts_col``."""
    t = F.col(ts_col)
    return df.withColumns({
        f"{ts_col}_second": F.second(t),
        f"{ts_col}_minute": F.minute(t),
        f"{ts_col}_hour": F.hour(t),
        f"{ts_col}_DayOfWeek": F.dayofweek(t),
        f"{ts_col}_DayOfMonth": F.dayofmonth(t),
        f"{ts_col}_Month": F.month(t),
    })


def with_campaign_spans(df: DataFrame, ts_col: str = "Timestamp") -> DataFrame:
    """Calendar days since the campaign start, until its end, and in total.

    Schedules parse only in the exact form ``yyyy-MM-dd HH:mm:ss``; values may
    be negative and a null input gives null.
    """
    start = F.to_date(parse_schedule(F.col("schedule_start")))
    end = F.to_date(parse_schedule(F.col("schedule_end")))
    day = F.to_date(F.col(ts_col))
    return df.withColumns({
        "Days_Since_Campaign_Starts": F.datediff(day, start),
        "Days_Before_Campaign_Ends": F.datediff(end, day),
        "Campaign_Duration": F.datediff(end, start),
    })


def with_language_match(df: DataFrame, device_col: str = "device_language",
                        country_col: str = "first_language") -> DataFrame:
    """``Device_language``, ``Country_language`` and their exact, never-null equality."""
    dev, ctry = F.col(device_col), F.col(country_col)
    return df.withColumns({
        "Device_language": F.coalesce(dev, F.lit("unknown")),
        "Country_language": ctry,
        "Device_lg_Equals_country_lg": F.coalesce(dev == ctry, F.lit(False)),
    })


def with_os_label(df: DataFrame) -> DataFrame:
    return df.withColumn("fullOsInfo", os_label(F.col("os"), F.col("os_version")))


def category_long(df: DataFrame, key: str = "auction_id",
                  col: str = "site_or_app_categories") -> DataFrame:
    """One row per key and distinct non-empty category token."""
    return (df.select(key, F.explode(F.array_distinct(category_tokens(F.col(col)))).alias("token"))
            .filter(F.col("token").isNotNull()))


def category_vocabulary(df: DataFrame, col: str = "site_or_app_categories") -> list[str]:
    """Fitted vocabulary of category tokens (distinct, sorted).

    A distinct over one exploded column returns only the vocabulary (tens of
    values) to the driver.
    """
    rows = (df.select(F.explode(category_tokens(F.col(col))).alias("t"))
            .distinct().orderBy("t").collect())
    return [r["t"] for r in rows]


def category_flag_names(vocabulary: list[str]) -> dict[str, str]:
    """A column name for each token: ``category_`` and the token.

    Column names ignore case, so of tokens that differ only in case all but
    the first get a number.
    """
    seen, names = Counter(), {}
    for token in vocabulary:
        n = seen[token.lower()]
        names[token] = f"category_{token}" + (f"#{n + 1}" if n else "")
        seen[token.lower()] += 1
    return names


def category_flags(df: DataFrame, vocabulary: list[str],
                   col: str = "site_or_app_categories") -> DataFrame:
    """One 0/1 column per vocabulary token; null categories give null flags.

    Applied as a projection with ``array_contains``, not a pivot, so the
    fitted vocabulary is reused on new rows and no shuffle is needed.  The
    tokens are a column of their own first, so that a text is split once and not for each flag.
    """
    split = df.withColumn("_tokens", category_tokens(F.col(col)))
    return split.withColumns({name: F.when(F.col(col).isNotNull(), F.array_contains("_tokens", F.lit(t)).cast("int"))
                              for t, name in category_flag_names(vocabulary).items()}).drop("_tokens")


def locate_auctions(auctions: DataFrame, zones: DataFrame,
                    countries: DataFrame | None = None) -> DataFrame:
    """Auctions with zone, country facts, continent and city columns added."""
    return with_zone_parts(locate(auctions, zones, countries))


def build_features(auctions: DataFrame, zones: DataFrame, countries: DataFrame,
                   vocabulary: list[str] | None = None) -> DataFrame:
    """The feature table: one row per auction.

    Unique auction ids are assumed (the auctions table guarantees it).
    Columns follow the feature layout: base columns, languages and their
    match, geography, local ``Timestamp``, one flag per category token,
    ``fullOsInfo``, local date parts and campaign spans.
    """
    located = locate_auctions(auctions, zones, countries)
    enriched = with_local_time(located)
    enriched = with_language_match(enriched)
    if vocabulary is None:
        vocabulary = category_vocabulary(auctions)
    enriched = category_flags(enriched, vocabulary)
    enriched = with_os_label(enriched)
    enriched = with_date_parts(enriched)
    enriched = with_campaign_spans(enriched)
    flags = [f"`{name.replace('`', '``')}`" for name in category_flag_names(vocabulary).values()]
    base = ["auction_id", "click", "exchange", "app_or_site", "has_gps", "device_type",
            "connection_type", "creative_size", "has_ifa", "win_price", "win_price_loc",
            "bidder_name"]
    tail = ["Device_language", "Country_language", "Device_lg_Equals_country_lg",
            "Continent", "Country_name", "City", "Timestamp", *flags, "fullOsInfo",
            "Timestamp_second", "Timestamp_minute", "Timestamp_hour", "Timestamp_DayOfWeek",
            "Timestamp_DayOfMonth", "Timestamp_Month", "Days_Since_Campaign_Starts",
            "Days_Before_Campaign_Ends", "Campaign_Duration"]
    return enriched.select(*base, *tail)


def build_report_table(auctions: DataFrame, zones: DataFrame, countries: DataFrame,
                       device_types: DataFrame) -> DataFrame:
    """The dashboard's table: one row per won auction with display dimensions.

    ``auctions`` must carry ``app_site_name``.  Click is 0/1; country, local
    hour and French weekday come from the zone lookup; the device type name
    from a bounded broadcast of ``device_types``; the price band's top label
    uses the maximum price rounded half up, a scalar subquery.
    """
    located = locate(auctions, zones, countries)
    local = with_local_time(located)
    dt = bounded_broadcast(device_types.select("device_type", "device_type_name")
                           .dropDuplicates(["device_type"]), 100_000, "device types")
    with_names = local.join(dt, "device_type", "left")
    # A scalar subquery: Catalyst drops it when no report reads the price band.
    top = auctions.select(F.concat(F.lit("30-"), F.round(F.max("win_price"), 0).cast("long").cast("string"))
                          ).scalar()
    return with_names.select(
        "auction_id",
        F.when(F.col("click") >= 1, 1).otherwise(0).alias("click"),
        "Country_name",
        F.col("ISO3").alias("country_code"),
        F.hour("Timestamp").alias("Timestamp_hour"),
        weekday_name(F.col("Timestamp")).alias("day"),
        "os", "device_type_name", "device_make", "app_site_name", "creative_size",
        "win_price",
        price_band(F.col("win_price"), top).alias("win_interval"),
    )
