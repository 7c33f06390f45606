"""Score won auctions as their wins arrive in the tracking stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.ml.pipeline import ClickPipeline
from bidlens.operators.clean import fill_defaults, normalize_columns


def score_wins(log: DataFrame, pipeline: ClickPipeline, threshold: float = 0.5) -> DataFrame:
    """One row for each auction id with a win: its click probability and class, from the win row alone.

    On a stream the ids seen stay in its state, so an auction is scored at its
    first win, however late, and never again.
    """
    wins = normalize_columns(log).where((F.col("type") == "win") & F.col("auction_id").isNotNull())
    scored = pipeline.score(fill_defaults(wins.dropDuplicates(["auction_id"])))
    return scored.select("auction_id", "score", (F.col("score") >= threshold).cast("int").alias("prediction"))


def run_click_score_stream(source: DataFrame, pipeline: ClickPipeline, base: str) -> str:
    """Score the available input of ``source`` and return the folder of scores.

    ``base`` holds ``checkpoint/`` and ``scores/``; running again with the same
    base reads only new input.  The file sink logs the files of each batch, so
    a batch that is repeated after a failure adds no row.
    """
    query = (score_wins(source, pipeline).writeStream.outputMode("append").format("parquet")
             .option("checkpointLocation", f"{base}/checkpoint").option("path", f"{base}/scores")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return f"{base}/scores"
