"""Streaming jobs over the tracking log read as a stream.

State lives in Structured Streaming's checkpointed state store, so a
restart resumes without loss or double counting.  No watermark is set: the
rule is that no row is ever dropped for lateness, so per-key state is
kept for the life of the stream (use the RocksDB state store provider for
large state).  Changes leave each micro-batch as upserts keyed by the
group key, written by ``foreachBatch`` into a changelog partitioned by
batch id; rewriting a batch's partition makes a replayed batch idempotent.
The current table is the latest change of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.schema import TRACKING_LOG
from bidlens.session import new_output_path
from bidlens.streaming.state import WIN_FIELDS, auctions_from_state, batch_state


def read_log_stream(spark: SparkSession, folder: str, marker: str = "tracking_log",
                    files_per_trigger: int = 100) -> DataFrame:
    """The Parquet logs of ``folder`` whose name contains ``marker``, files or folders of part files, as a stream."""
    return (spark.readStream.schema(TRACKING_LOG)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(f"{folder}/*{marker}*"))


def _changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))
    return write


def latest_changes(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """Latest change of every key (an aggregate, combined map-side)."""
    value_cols = [c for c in changelog.columns if c not in keys + ["batch_id"]]
    latest = changelog.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def run_auction_label_stream(spark: SparkSession, source: DataFrame, base: str) -> str:
    """Run the per-auction aggregation to the end of the available input.

    Returns the changelog path.  ``base`` holds ``checkpoint/`` and
    ``changes/``; running again with the same base resumes from the
    checkpoint.
    """
    state = batch_state(source)
    changes = f"{base}/changes"
    query = (state.writeStream.outputMode("update")
             .option("checkpointLocation", f"{base}/checkpoint")
             .foreachBatch(_changelog_writer(changes))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return changes


def current_auctions(spark: SparkSession, changes: str) -> DataFrame:
    latest = latest_changes(spark.read.parquet(changes), ["auction_id"])
    return auctions_from_state(latest.select("auction_id", "wins", "clicks", "win"))


def stream_auction_labels(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Maintain the labelled auctions table from the tracking log read as a stream."""
    base = base or new_output_path(spark, "auction-label-stream")
    changes = run_auction_label_stream(spark, read_log_stream(spark, folder), base)
    return current_auctions(spark, changes)


def run_hourly_ctr_stream(spark: SparkSession, source: DataFrame, base: str) -> str:
    counted = (source.filter(F.col("timestamp").isNotNull() & F.col("event_type").isin("win", "click"))
               .groupBy(F.window(F.col("timestamp"), "1 hour").alias("w"))
               .agg(F.count_if(F.col("event_type") == "win").alias("wins"),
                    F.count_if(F.col("event_type") == "click").alias("clicks"))
               .select(F.col("w.start").alias("window_start"), "wins", "clicks"))
    changes = f"{base}/changes"
    query = (counted.writeStream.outputMode("update")
             .option("checkpointLocation", f"{base}/checkpoint")
             .foreachBatch(_changelog_writer(changes))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return changes


def stream_hourly_ctr(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Hourly win and click counts kept current from the streamed log, late rows included."""
    base = base or new_output_path(spark, "hourly-ctr-stream")
    changes = run_hourly_ctr_stream(spark, read_log_stream(spark, folder), base)
    latest = latest_changes(spark.read.parquet(changes), ["window_start"])
    return latest.select(F.col("window_start").cast("timestamp_ntz").alias("window_start"),
                         "wins", "clicks").orderBy("window_start")


__all__ = ["stream_auction_labels", "stream_hourly_ctr", "WIN_FIELDS"]
