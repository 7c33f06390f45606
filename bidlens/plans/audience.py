"""Jobs on what devices, sites and campaigns have seen, over all logs of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators import audience
from bidlens.plans.etl import load_logs


def click_rate_by_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """How the click rate changes each further time a device sees the same campaign."""
    return audience.click_rate_by_exposure(load_logs(spark, folder)).orderBy("exposure")


def campaign_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many devices each pair of campaigns has reached in common."""
    return audience.campaign_audience_overlap(load_logs(spark, folder))


def click_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier wins and clicks of each won auction's device, site and campaign."""
    return audience.click_history(load_logs(spark, folder))
