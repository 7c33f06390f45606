"""Incremental and streaming maintenance agree with cleaning the whole log."""

from __future__ import annotations

from pyspark.sql import functions as F

from bidlens.plans import etl
from bidlens.session import new_output_path
from bidlens.sources.tables import read_named_table
from bidlens.streaming.upsert import AuctionStore
from tests.oracle import normalize


def test_upsert_matches_full_clean_for_any_split(spark, tiny_folder):
    log = read_named_table(spark, tiny_folder, "tracking_log")
    expected = normalize(etl.auctions(spark, tiny_folder).collect())
    for parts in (1, 3):
        store = AuctionStore(spark, new_output_path(spark, "store-test"))
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in log.columns]), F.lit(parts))
        for i in range(parts):
            assert store.apply(f"b{i}", log.filter(bucket == i))
        assert normalize(store.auctions().collect()) == expected


def test_upsert_skips_replayed_batch_after_restart(spark, tiny_folder):
    log = read_named_table(spark, tiny_folder, "tracking_log")
    path = new_output_path(spark, "store-restart")
    first = AuctionStore(spark, path)
    assert first.apply("only", log)
    reopened = AuctionStore(spark, path)
    assert reopened.applied_batches() == {"only"}
    assert not reopened.apply("only", log)
    assert reopened.latest_version() == 1
    assert normalize(reopened.auctions().collect()) == normalize(etl.auctions(spark, tiny_folder).collect())


def test_late_click_and_second_win_update_the_store(spark, tiny_folder):
    log = read_named_table(spark, tiny_folder, "tracking_log")
    auctions = etl.auctions(spark, tiny_folder)
    one = auctions.filter(F.col("click") == 0).orderBy("auction_id").first()["auction_id"]
    win_row = log.filter((F.col("auction_id") == one) & (F.col("event_type") == "win"))
    store = AuctionStore(spark, new_output_path(spark, "store-late"))
    store.apply("base", log)
    store.apply("late-click", win_row.withColumn("event_type", F.lit("click")))
    assert store.auctions().filter(F.col("auction_id") == one).first()["click"] == 1
    store.apply("second-win", win_row)
    assert store.auctions().filter(F.col("auction_id") == one).count() == 0
