"""Running sums over spread keys, and audience reports on a log where one device holds a third of the rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from bidlens.operators import audience
from bidlens.operators.ranges import rank_within, running_sums


def test_running_sums_spread_a_large_key_over_ranges(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["hot", "hot", "a", "b", None]), k, rng.randrange(5)) for k in range(3000)]
    df = spark.createDataFrame(rows, "key string, at long, n long").repartition(7)
    expected, totals = {}, Counter()
    for key, at, n in sorted(rows, key=lambda r: r[1]):
        totals[key] += n
        expected[at] = totals[key]
    for ranges in (None, 1, 13):
        summed = running_sums(df, ["key"], ["at"], {"total": F.col("n")}, ranges)
        assert {r["at"]: r["total"] for r in summed.collect()} == expected
    ranks = {r["at"]: r["rank"] for r in rank_within(df, ["key"], [F.desc("at")], ranges=13).collect()}
    assert sorted(ranks[at] for key, at, _ in rows if key == "hot") == list(range(1, 1 + sum(r[0] == "hot" for r in rows)))
    assert running_sums(df.limit(0), ["key"], ["at"], {"total": F.col("n")}).count() == 0


def invented_log(spark, n=4000):
    rng = random.Random(11)
    start = dt.datetime(2026, 11, 1)
    rows = []
    for k in range(n):
        auction = f"a{rng.randrange(n // 3)}" if rng.random() < 0.98 else None
        device = "hot" if rng.random() < 0.34 else rng.choice([None, *(f"d{i}" for i in range(40))])
        time = start + dt.timedelta(seconds=rng.randrange(500)) if rng.random() < 0.97 else None
        rows.append((auction, rng.choice(["impression"] * 6 + ["click", "Click", "win"]), device, f"c{rng.randrange(4)}", time))
    return rows, spark.createDataFrame(rows, "auction_id string, event_type string, hash_ifa string, mediaplan_id string, timestamp timestamp_ntz")


def test_exposure_with_a_hot_device(spark):
    rows, log = invented_log(spark)
    first, clicked = {}, {a for a, kind, *_ in rows if kind == "click"}
    for auction, kind, device, campaign, time in rows:
        if kind == "impression" and None not in (auction, device, time):
            key = device, campaign, auction
            first[key] = min(first.get(key, time), time)
    order = defaultdict(list)
    for (device, campaign, auction), time in first.items():
        order[device, campaign].append((time, auction))
    auctions, clicks = Counter(), Counter()
    for seen in order.values():
        for k, (_, auction) in enumerate(sorted(seen), 1):
            auctions[k] += 1
            clicks[k] += auction in clicked
    result = audience.click_rate_by_exposure(log.union(log)).collect()     # repeats change nothing
    assert {r["exposure"]: (r["auctions"], r["clicks"], r["click_rate"]) for r in result} == {k: (n, clicks[k], clicks[k] / n) for k, n in auctions.items()}


def test_overlap_counts_each_device_once(spark):
    rows, log = invented_log(spark)
    reached = defaultdict(set)
    for _, kind, device, campaign, _ in rows:
        if kind == "impression" and device is not None:
            reached[campaign].add(device)
    expected = {(a, b): (len(reached[a] & reached[b]), len(reached[a]), len(reached[b])) for a in reached for b in reached if a < b and reached[a] & reached[b]}
    result = audience.campaign_audience_overlap(log.union(log)).collect()
    assert {(r[0], r[1]): tuple(r[2:5]) for r in result} == expected and len(result) == len(expected)
    assert all(r["overlap"] == r["shared_devices"] / min(r["devices_a"], r["devices_b"]) for r in result)
