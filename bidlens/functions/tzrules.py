"""Wall-clock conversion between time zones from IANA rules carried as data.

The JVM's bundled time-zone database may lag the IANA releases (zones do
change their rules), so conversions use offset tables built from the newest
IANA data available to Python (the ``tzdata`` package when installed, else
the system database).  A zone's rules are a small sorted array of
``(utc_start_seconds, offset_seconds)``; only a bounded table of zones is
ever built, on the driver, and the lookup itself is a JVM-side array
expression, so no Python runs per row.
"""

from __future__ import annotations

import datetime as dt
import zoneinfo
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# A zone's offset history, one entry per week from FIRST_YEAR: the offset at
# the week's start, the UTC second of a change inside the week (or a far
# future value) and the offset after it.  Lookups are one array index.
RULES_TYPE = T.ArrayType(T.StructType([T.StructField("o0", T.IntegerType()),
                                       T.StructField("s", T.LongType()),
                                       T.StructField("o1", T.IntegerType())]))
FIRST_YEAR, LAST_YEAR = 2000, 2050
WEEK = 7 * 86400
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
ORIGIN = int((dt.datetime(FIRST_YEAR, 1, 1, tzinfo=dt.timezone.utc) - _EPOCH).total_seconds())
N_WEEKS = int((dt.datetime(LAST_YEAR, 1, 1, tzinfo=dt.timezone.utc) - _EPOCH).total_seconds() - ORIGIN) // WEEK
NO_CHANGE = 1 << 62


@lru_cache(maxsize=None)
def _zone(name: str):
    try:
        from importlib import resources
        path = resources.files("tzdata.zoneinfo").joinpath(*name.split("/"))
        with path.open("rb") as fh:
            return zoneinfo.ZoneInfo.from_file(fh, key=name)
    except Exception:
        try:
            return zoneinfo.ZoneInfo(name)
        except Exception:
            return None


def _offset(z, t: int) -> int:
    when = _EPOCH + dt.timedelta(seconds=t)
    return int(when.astimezone(z).utcoffset().total_seconds())


@lru_cache(maxsize=None)
def zone_rules(name: str):
    """Weekly ``[(offset_at_start, change_second, offset_after)]`` of ``name``; None if unknown.

    Zones change their offset at most once in any week.
    """
    z = _zone(name)
    if z is None:
        return None
    out = []
    t = ORIGIN
    o_start = _offset(z, t)
    for _ in range(N_WEEKS):
        o_end = _offset(z, t + WEEK)
        if o_end == o_start:
            out.append((o_start, NO_CHANGE, o_start))
        else:
            lo, hi = t, t + WEEK
            while hi - lo > 1:
                mid = (lo + hi) // 2
                if _offset(z, mid) == o_start:
                    lo = mid
                else:
                    hi = mid
            out.append((o_start, hi, o_end))
        t += WEEK
        o_start = o_end
    return out


@lru_cache(maxsize=None)
def _rules_array(name: str) -> pa.Array:
    """The rules of one zone as an Arrow array of a single list, made once for each zone."""
    return pa.array([zone_rules(name)], to_arrow_type(RULES_TYPE))


def rules_frame(spark: SparkSession, names: list[str]) -> DataFrame:
    """``zone_name`` and ``zone_rules`` of every name, null rules for unknown ones."""
    rules = pa.chunked_array([_rules_array(n) for n in names], to_arrow_type(RULES_TYPE)).combine_chunks()
    return spark.createDataFrame(pa.table({"zone_name": pa.array(names, pa.string()), "zone_rules": rules}))


def _offset_at(rules: Column, utc_seconds: Column) -> Column:
    """Offset in force at ``utc_seconds``: index the week, then compare with its change."""
    week = F.least(F.greatest(F.floor((utc_seconds - F.lit(ORIGIN)) / F.lit(WEEK)), F.lit(0)),
                   F.lit(N_WEEKS - 1)).cast("int")
    entry = F.get(rules, week)
    return F.when(utc_seconds >= entry["s"], entry["o1"]).otherwise(entry["o0"])


def wall_micros(ts: Column) -> Column:
    """Microseconds of a zone-free timestamp since 1970-01-01 00:00 (no session zone)."""
    return F.timestamp_diff("MICROSECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), ts)


def from_wall_micros(us: Column) -> Column:
    return F.timestamp_add("MICROSECOND", us, F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"))


def with_converted_time(df: DataFrame, ts_col: str, target_rules_col: str, out_col: str,
                        source: str = "Europe/Paris", truncate_seconds: bool = True) -> DataFrame:
    """Adds ``out_col``: wall time in the target zone of the instant whose ``source``
    wall time is ``ts_col``.

    Each step is its own column so Catalyst computes every offset lookup
    once instead of inlining repeated sub-expressions.  Ambiguous source
    times resolve through the offset in force just before the wall time;
    null rules or time give null.
    """
    spark = df.sparkSession
    # The source zone's rules as a scalar subquery, not a literal in every row's expression.
    src = rules_frame(spark, [source])
    tgt = F.col(target_rules_col)
    mu = F.lit(1_000_000)
    out = (df.withColumn("_tz_src", src.select("zone_rules").scalar())
             .withColumn("_tz_us", wall_micros(F.col(ts_col)))
             .withColumn("_tz_oa", _offset_at(F.col("_tz_src"), F.floor(F.col("_tz_us") / mu)))
             .withColumn("_tz_utc", F.col("_tz_us") - _offset_at(
                 F.col("_tz_src"), F.floor(F.col("_tz_us") / mu) - F.col("_tz_oa")).cast("long") * mu)
             .withColumn("_tz_loc", F.col("_tz_utc") + _offset_at(
                 tgt, F.floor(F.col("_tz_utc") / mu)).cast("long") * mu))
    loc = F.col("_tz_loc")
    if truncate_seconds:
        loc = F.floor(loc / mu) * mu
    return (out.withColumn(out_col, F.when(tgt.isNotNull(), from_wall_micros(loc)))
            .drop("_tz_us", "_tz_src", "_tz_oa", "_tz_utc", "_tz_loc"))
