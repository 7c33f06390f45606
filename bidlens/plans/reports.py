"""Dashboard report jobs over the report table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators import reports as R
from bidlens.plans.etl import report_rows
from bidlens.functions.timefmt import day_part
from bidlens.sources.tables import TableSet
from pyspark.sql import functions as F


def total_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return R.total_clicks(report_rows(spark, folder))


def click_share_by_country_hour(spark: SparkSession, folder: str, country: str = "All") -> DataFrame:
    return R.click_share_by_country_hour(report_rows(spark, folder), country)


def wins_by_country(spark: SparkSession, folder: str, country: str = "All") -> DataFrame:
    return R.wins_by_country(report_rows(spark, folder), country)


def os_mix_by_click(spark: SparkSession, folder: str, country: str = "All") -> DataFrame:
    return R.os_mix_by_click(report_rows(spark, folder), country)


def device_mix_by_click(spark: SparkSession, folder: str, country: str = "All") -> DataFrame:
    return R.device_mix_by_click(report_rows(spark, folder), country)


def ctr_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return R.ctr_by_weekday(report_rows(spark, folder))


def ctr_by_country_weekday(spark: SparkSession, folder: str, country: str = "All") -> DataFrame:
    return R.ctr_by_country_weekday(report_rows(spark, folder), country)


def top_device_makes(spark: SparkSession, folder: str, country: str = "All") -> DataFrame:
    return R.top_device_makes(report_rows(spark, folder), country)


def top_sites(spark: SparkSession, folder: str, country: str = "All") -> DataFrame:
    return R.top_sites(report_rows(spark, folder), country)


def clicks_by_creative_size(spark: SparkSession, folder: str, country: str = "All") -> DataFrame:
    return R.clicks_by_creative_size(report_rows(spark, folder), country)


def click_share_by_price_band(spark: SparkSession, folder: str, country: str = "All") -> DataFrame:
    return R.click_share_by_price_band(report_rows(spark, folder), country)


def click_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return R.click_share_by_country(report_rows(spark, folder))


def country_click_map(spark: SparkSession, folder: str) -> DataFrame:
    return R.country_click_map(report_rows(spark, folder), TableSet(spark, folder).countries)


def country_summary_text(spark: SparkSession, folder: str) -> DataFrame:
    """The text that the map shows for each country."""
    return R.country_summary_text(country_click_map(spark, folder))


def day_part_labels(spark: SparkSession, folder: str) -> DataFrame:
    rep = report_rows(spark, folder)
    return rep.select("auction_id", "Timestamp_hour", day_part(F.col("Timestamp_hour")).alias("day_part"))
