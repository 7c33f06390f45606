"""Exploration jobs over the raw tracking log and the auctions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators import approx, campaign, lookups, profile, validate
from bidlens.plans.etl import auctions, load_logs
from bidlens.session import new_output_path
from bidlens.sources.tables import TableSet


def missing_media_audit(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_media_audit(load_logs(spark, folder))


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe_numeric(profile.click_events(load_logs(spark, folder)))


def value_frequencies(spark: SparkSession, folder: str, column: str = "creative_type") -> DataFrame:
    return profile.value_frequencies(profile.click_events(load_logs(spark, folder)), column)


def top_creative_type_share(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return profile.top_n_share(profile.click_events(load_logs(spark, folder)), "creative_type", n)


def app_site_share(spark: SparkSession, folder: str) -> DataFrame:
    return profile.app_site_share(profile.click_events(load_logs(spark, folder)))


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    return profile.table_shape(load_logs(spark, folder))


def campaign_coverage_profile(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    return profile.campaign_coverage(load_logs(spark, folder), n)


def profile_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_cardinality(auctions(spark, folder))


def click_event_profile(spark: SparkSession, folder: str) -> DataFrame:
    """All click-event profiles in one long table: ``section``, ``item``, ``metric``, ``value``.

    Sections: media-type gaps, duplicate clicks, numeric summary, creative
    type and media type mixes, and app against site.
    """
    logs = load_logs(spark, folder)
    clicks = profile.click_events(logs)
    parts = []
    gaps = profile.missing_media_audit(logs)
    parts.append(gaps.select(F.lit("missing_media").alias("section"), F.col("event_type").alias("item"),
                             F.lit("rows").alias("metric"), F.col("rows").cast("double").alias("value")))
    from bidlens.operators.clean import duplicate_rows
    dup = duplicate_rows(clicks).agg(F.count(F.lit(1)).alias("n"))
    parts.append(dup.select(F.lit("duplicate_clicks"), F.lit(None).cast("string"), F.lit("rows"),
                            F.col("n").cast("double")))
    summ = profile.describe_numeric(clicks)
    for m in ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]:
        parts.append(summ.select(F.lit("numeric_summary"), F.col("column"), F.lit(m),
                                 F.col(m).cast("double")))
    for col in ["creative_type", "event_media_type"]:
        freq = profile.value_frequencies(clicks, col)
        parts.append(freq.select(F.lit(f"{col}_mix"), F.col("value"), F.lit("rows"),
                                 F.col("rows").cast("double")))
    share = profile.app_site_share(clicks)
    parts.append(share.select(F.lit("app_site"), F.col("kind"), F.lit("share"), F.col("share")))
    parts.append(share.select(F.lit("app_site"), F.col("kind"), F.lit("rows"), F.col("rows").cast("double")))
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def validate_tracking_log(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rule counts; failing rows go to a quarantine table, passing rows to a clean table."""
    logs = load_logs(spark, folder)
    out = output or new_output_path(spark, "validated")
    distinct_checked = validate.distinct_with_rules(logs)
    stored = f"{out}/checked"
    distinct_checked.write.parquet(stored)
    checked = spark.read.parquet(stored)
    quarantine, passing = validate.split_rows(checked, logs.columns)
    quarantine.write.parquet(f"{out}/quarantine")
    passing.write.parquet(f"{out}/passed")
    return validate.rule_counts(checked)


def approx_campaign_reach(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_campaign_reach(load_logs(spark, folder))


def approx_price_deciles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_price_deciles(load_logs(spark, folder))


def campaign_daily_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return campaign.campaign_daily_delivery(load_logs(spark, folder))


def video_completion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return campaign.video_completion_funnel(load_logs(spark, folder))


def campaign_ctr(spark: SparkSession, folder: str) -> DataFrame:
    return campaign.campaign_ctr(auctions(spark, folder))


def click_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    return campaign.click_delay_profile(load_logs(spark, folder))


def parse_lookup_responses(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.parse_lookup_responses(TableSet(spark, folder).api_responses)


def latest_lookup_responses(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.latest_lookup_responses(TableSet(spark, folder).api_responses)
