"""Every job with reference SQL returns the same multiset of rows as DuckDB."""

from __future__ import annotations

import pytest

from bidlens.plans import audience, etl, evaluation, exploration, prep, reports
from bidlens.streaming import labels
from bidlens.plans.reference_sql import available, reference_sql
from tests.oracle import assert_same, duck

JOBS = {}
for module in (audience, etl, evaluation, exploration, prep, reports, labels):
    for name in available():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(spark, small_folder, name):
    df = JOBS[name](spark, small_folder)
    rows = df.collect()
    cols, expected = duck(small_folder, reference_sql(name))
    assert_same(rows, expected, df.columns, cols, name)


ODD = ["clean_auction_logs", "build_report_table", "ctr_by_weekday", "unique_auctions",
       "auction_event_pivot", "duplicate_event_rows", "validate_tracking_log",
       "campaign_daily_delivery", "missing_media_audit", "category_flags", "os_labels",
       "campaign_spans", "parse_lookup_responses", "latest_lookup_responses", "price_deciles",
       "click_delay_profile", "numeric_summary", "click_rate_by_exposure", "campaign_audience_overlap", "click_history_features"]
