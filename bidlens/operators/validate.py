"""Rule checks on raw tracking calls, with a quarantine of failing rows.

Rows are told apart by a hash; those that share one are compared in full and
kept once with their multiplicity.  Rules are evaluated per distinct row; the
``repeated_row`` rule fails ``m - 1`` of ``m`` copies.  Rows are re-expanded with
``explode(sequence)`` only when written out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.timefmt import parse_schedule
from bidlens.operators.profile import TRACKED_EVENT_TYPES
from bidlens.session import bounded_broadcast, checkpoint_table

_HASHES = 5_000_000     # sent to every executor at most

RULES = ["null_auction_id", "untracked_event_type", "null_timestamp", "bad_schedule",
         "bad_position", "win_without_price", "repeated_row"]


def _row_rules() -> dict:
    lat, lon = F.col("latitude"), F.col("longitude")
    return {
        "null_auction_id": F.col("auction_id").isNull(),
        "untracked_event_type": ~F.coalesce(F.col("event_type").isin(TRACKED_EVENT_TYPES), F.lit(False)),
        "null_timestamp": F.col("timestamp").isNull(),
        "bad_schedule": parse_schedule(F.col("schedule_start")).isNull()
                        | parse_schedule(F.col("schedule_end")).isNull(),
        "bad_position": lat.isNull() | lon.isNull() | (F.abs(lat) > 90) | (F.abs(lon) > 180),
        "win_without_price": F.coalesce((F.col("event_type") == "win") & F.col("win_price").isNull(),
                                        F.lit(False)),
    }


def distinct_with_rules(logs: DataFrame) -> DataFrame:
    """Distinct rows with their multiplicity ``_m`` and one boolean per row rule.

    Only hashes of rows are shuffled, and then the rows that share one, which are compared in full.
    """
    cols = logs.columns
    hashed = logs.withColumn("_hash", F.xxhash64(*cols))
    shared = checkpoint_table(hashed.groupBy("_hash").count().where("count > 1").select("_hash"), logs.sparkSession, "shared-hashes")
    shared = bounded_broadcast(shared, _HASHES)
    once = hashed.join(shared, "_hash", "left_anti").select(*cols, F.lit(1).cast("long").alias("_m"))
    repeated = hashed.join(shared, "_hash", "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    return once.unionByName(repeated).withColumns({f"_rule_{k}": v for k, v in _row_rules().items()})


def rule_counts(checked: DataFrame) -> DataFrame:
    """``failed_rows`` per rule, zero counts included."""
    aggs = [F.sum(F.when(F.col(f"_rule_{k}"), F.col("_m")).otherwise(0)).alias(k) for k in RULES[:-1]]
    aggs.append(F.sum(F.col("_m") - 1).alias("repeated_row"))
    wide = checked.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(k).alias("rule"),
                              F.coalesce(F.col(k), F.lit(0)).cast("long").alias("failed_rows"))
                     for k in RULES])
    return wide.select(F.inline(rows))


def split_rows(checked: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with ``failed_rules``, passing rows unchanged)."""
    row_rules = [F.when(F.col(f"_rule_{k}"), F.lit(k)) for k in RULES[:-1]]
    base = F.filter(F.array(*row_rules), lambda x: x.isNotNull())
    first = checked.withColumn("failed_rules", base)
    repeats = (checked.filter(F.col("_m") > 1)
               .withColumn("_k", F.explode(F.sequence(F.lit(2), F.col("_m"))))
               .withColumn("failed_rules", F.array_append(base, F.lit("repeated_row"))))
    all_rows = first.select(*columns, "failed_rules").unionByName(repeats.select(*columns, "failed_rules"))
    quarantine = all_rows.filter(F.size("failed_rules") > 0)
    passing = all_rows.filter(F.size("failed_rules") == 0).select(*columns)
    return quarantine, passing
