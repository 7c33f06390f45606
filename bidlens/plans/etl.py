"""ETL jobs: logs -> auctions -> sample, features, report table, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators import clean, enrich
from bidlens.operators.sampling import downsample_negatives
from bidlens.session import new_output_path
from bidlens.sources.logs import read_typed_csv, scan_log_dir
from bidlens.sources.sinks import export_gzip_csv, write_csv
from bidlens.sources.tables import TableSet

LOG_MARKER = "tracking_log"
NEGATIVE_FRACTION = 0.00212121


def load_logs(spark: SparkSession, folder: str, marker: str = LOG_MARKER) -> DataFrame:
    """Every tracking-log file of ``folder`` whose name contains ``marker``, unioned by name."""
    return scan_log_dir(spark, folder, contains=marker)


def load_raw_logs(spark: SparkSession, folder: str, marker: str = LOG_MARKER, output: str | None = None) -> DataFrame:
    """Store every log of ``folder``, in whatever form it arrived, as one typed table."""
    out = output or new_output_path(spark, "raw-logs")
    load_logs(spark, folder, marker).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def auctions(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    """The auctions table over all log files of ``folder`` (not persisted)."""
    return clean.clean_events(load_logs(spark, folder), keep=keep)


def clean_auction_logs(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Clean all log files together and store the auctions table as Parquet."""
    out = output or new_output_path(spark, "auctions")
    auctions(spark, folder).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def build_training_sample(spark: SparkSession, folder: str, fraction: float = NEGATIVE_FRACTION,
                          seed: int = 0, output: str | None = None,
                          mode: str = "errorifexists") -> DataFrame:
    """Every clicked auction (click clamped to 1) plus a seeded Bernoulli sample of the rest.

    Cleaning runs over all log files together before sampling, so clicks in
    other files are not lost.  The sample is written as CSV with a header;
    an existing output fails unless ``mode='overwrite'``.
    """
    sample = clean.clamp_click(downsample_negatives(auctions(spark, folder), fraction, seed))
    out = output or new_output_path(spark, "training-sample")
    write_csv(sample, out, mode=mode)
    return read_typed_csv(spark, out, sample.schema)


def report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The report table of ``folder`` (not persisted)."""
    t = TableSet(spark, folder)
    return enrich.build_report_table(auctions(spark, folder, keep=("app_site_name",)),
                                     t.zones, t.countries, t.device_types)


def build_report_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Build and store the dashboard's report table."""
    out = output or new_output_path(spark, "report")
    report_rows(spark, folder).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def build_auction_features(spark: SparkSession, folder: str, fraction: float = NEGATIVE_FRACTION,
                           seed: int = 0, output: str | None = None) -> DataFrame:
    """Sample auctions, enrich them into the feature table and store it.

    The category vocabulary is fitted on the sample; flags of auctions with
    null categories stay null.
    """
    t = TableSet(spark, folder)
    sample = clean.clamp_click(downsample_negatives(auctions(spark, folder), fraction, seed))
    feats = enrich.build_features(sample, t.zones, t.countries)
    out = output or new_output_path(spark, "features")
    feats.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def export_full_logs(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge every log file into one gzip CSV with a header; return it read back."""
    logs = load_logs(spark, folder)
    out = output or new_output_path(spark, "full-logs")
    export_gzip_csv(logs, out, files=1)
    return read_typed_csv(spark, out, logs.schema)


# Column-level views of the auctions table -------------------------------------------------


def locate_auctions(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    located = enrich.locate_auctions(auctions(spark, folder), t.zones)
    return located.select("auction_id", "zone_id", "zone_name", "Continent", "Country_name", "City")


def country_language_match(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    located = enrich.locate_auctions(auctions(spark, folder), t.zones, t.countries)
    return enrich.with_language_match(located).select(
        "auction_id", "Device_language", "Country_language", "Device_lg_Equals_country_lg")


def auction_local_time(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    located = enrich.locate_auctions(auctions(spark, folder), t.zones)
    parts = enrich.with_date_parts(enrich.with_local_time(located))
    return parts.select("auction_id", "Timestamp", "Timestamp_second", "Timestamp_minute",
                        "Timestamp_hour", "Timestamp_DayOfWeek", "Timestamp_DayOfMonth",
                        "Timestamp_Month")


def campaign_spans(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    located = enrich.locate_auctions(auctions(spark, folder), t.zones)
    spans = enrich.with_campaign_spans(enrich.with_local_time(located))
    return spans.select("auction_id", "Days_Since_Campaign_Starts", "Days_Before_Campaign_Ends",
                        "Campaign_Duration")


def os_labels(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.with_os_label(auctions(spark, folder)).select("auction_id", "fullOsInfo")


def category_flags(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.category_long(auctions(spark, folder))


def unique_auctions(spark: SparkSession, folder: str) -> DataFrame:
    return clean.unique_auctions(load_logs(spark, folder))


def auction_event_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return clean.pivot_event_counts(load_logs(spark, folder))


def duplicate_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    logs = load_logs(spark, folder)
    return clean.duplicate_rows(logs.filter(F.col("event_type") == "click"))


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` auctions with the smallest ids (a top-k, not a full sort)."""
    return auctions(spark, folder).orderBy("auction_id").limit(n)
