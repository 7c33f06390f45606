"""Time expressions: strict schedule parsing, local wall clock, calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names used by the reports, Monday first.
WEEKDAYS_FR = ["Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche"]

SCHEDULE_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def parse_schedule(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` exactly into a zone-free timestamp.

    Anything else (date only, slashes, padding, impossible days or hours,
    empty) is null, never an error.
    """
    ok = text.rlike(SCHEDULE_PATTERN)
    return F.when(ok, text.try_cast("timestamp_ntz"))


def weekday_name(ts: Column) -> Column:
    """French weekday name, Monday = ``Lundi``."""
    idx = F.weekday(ts)  # 0 = Monday
    return F.get(F.array(*[F.lit(d) for d in WEEKDAYS_FR]), idx)


def weekday_order(day: Column) -> Column:
    """Sort key of a French weekday name; unknown names and null sort last."""
    pos = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS_FR]), day)
    return F.when(pos > 0, pos).otherwise(F.lit(99))


def day_part(hour: Column) -> Column:
    """Part of the day: 0-8 ``nuit``, 9-12 ``Matin``, 13-18 ``Aprem``, 19-23 ``Soir``."""
    return (F.when(hour.isNull(), None)
            .when(hour <= 8, "nuit")
            .when(hour <= 12, "Matin")
            .when(hour <= 18, "Aprem")
            .otherwise("Soir"))
