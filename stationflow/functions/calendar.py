"""Calendar features of a timestamp column, as built-in column expressions.

All functions take and return DataFrames (or Columns) so that they compose
into one projection inside whole-stage codegen.  Times are naive UTC.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(ts, zone: str | None = None) -> Column:
    """A naive UTC timestamp as wall-clock time in ``zone`` (unchanged when None)."""
    c = col_of(ts)
    if zone is None:
        return c
    return F.from_utc_timestamp(c.cast("timestamp"), zone).cast("timestamp_ntz")


def hour_start(ts) -> Column:
    """Truncate a naive timestamp to its hour, keeping the naive type."""
    return F.date_trunc("hour", col_of(ts)).cast("timestamp_ntz")


def day_of_week(ts) -> Column:
    """Weekday with Monday 0 .. Sunday 6."""
    return F.weekday(col_of(ts))


def flag(cond: Column) -> Column:
    """A 0/1 integer flag that is 0, never NULL, when ``cond`` is NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def calendar_parts(df: DataFrame, ts: str = "timestamp", zone: str | None = None) -> DataFrame:
    """hour, weekday (Monday 0), day, month, quarter, year, ISO week, weekend flags.

    Times are naive UTC; ``zone`` (e.g. ``America/New_York``) reads them as
    local wall-clock time first.
    """
    t = local_time(ts, zone)
    return df.withColumns({
        "hour_of_day": F.hour(t),
        "day_of_week": day_of_week(t),
        "day_of_month": F.dayofmonth(t),
        "month": F.month(t),
        "quarter": F.quarter(t),
        "year": F.year(t),
        "week_of_year": F.weekofyear(t),
    }).withColumns({
        "is_weekend": flag(F.col("day_of_week") >= 5),
    }).withColumn("is_weekday", 1 - F.col("is_weekend"))


def season(month) -> Column:
    m = col_of(month)
    return (F.when(m.isin(12, 1, 2), "winter")
            .when(m.isin(3, 4, 5), "spring")
            .when(m.isin(6, 7, 8), "summer")
            .otherwise("fall"))


def part_of_day(hour) -> Column:
    h = col_of(hour)
    return (F.when(h.between(6, 11), "morning")
            .when(h.between(12, 17), "afternoon")
            .when(h.between(18, 21), "evening")
            .otherwise("night"))


def day_period_labels(df: DataFrame, ts: str = "timestamp", zone: str | None = None) -> DataFrame:
    """Season, part of day, weekday rush hour and the overlapping day-period flags.

    The day-period ranges are inclusive on both ends, so hours 12 and 18 set
    two flags, and hour 22 is an evening hour while its part of day is night.
    """
    t = local_time(ts, zone)
    h = F.hour(t)
    weekday = day_of_week(t) < 5
    morning = h.between(6, 12)
    afternoon = h.between(12, 18)
    evening = h.between(18, 22)
    return df.withColumns({
        "season": season(F.month(t)),
        "part_of_day": part_of_day(h),
        "is_rush_hour": flag(weekday & (h.between(7, 9) | h.between(17, 20))),
        "is_morning": flag(morning),
        "is_afternoon": flag(afternoon),
        "is_evening": flag(evening),
        "is_night": flag(~(morning | afternoon | evening)),
    })


def cyclic_encoding(df: DataFrame, ts: str = "timestamp", zone: str | None = None) -> DataFrame:
    """Sine and cosine of hour/24, weekday/7 and month/12 (month is 1-based)."""
    two_pi = 2.0 * math.pi
    t = local_time(ts, zone)
    h = F.hour(t).cast("double")
    d = day_of_week(t).cast("double")
    m = F.month(t).cast("double")
    return df.withColumns({
        "hour_sin": F.sin(h * two_pi / 24.0),
        "hour_cos": F.cos(h * two_pi / 24.0),
        "day_sin": F.sin(d * two_pi / 7.0),
        "day_cos": F.cos(d * two_pi / 7.0),
        "month_sin": F.sin(m * two_pi / 12.0),
        "month_cos": F.cos(m * two_pi / 12.0),
    })


# Commute windows of the training features: business 9..17, morning rush
# 7..9, evening rush 17..19, inclusive hours, on every day of the week.
BUSINESS_HOURS = (9, 17)
MORNING_RUSH = (7, 9)
EVENING_RUSH = (17, 19)


def commute_flags(df: DataFrame, ts: str = "timestamp", weekdays_only: bool = False,
                  evening_rush=EVENING_RUSH, zone: str | None = None) -> DataFrame:
    """Business-hour and rush-hour flags; optionally rushes on weekdays only.

    A stricter variant, used by some scoring set-ups, restricts both rushes to
    weekdays and ends the evening rush at 20: ``weekdays_only=True, evening_rush=(17, 20)``.
    """
    t = local_time(ts, zone)
    h = F.hour(t)
    rush_day = day_of_week(t) < 5 if weekdays_only else F.lit(True)
    return df.withColumns({
        "is_business_hours": flag(h.between(*BUSINESS_HOURS)),
        "is_morning_rush": flag(rush_day & h.between(*MORNING_RUSH)),
        "is_evening_rush": flag(rush_day & h.between(*evening_rush)),
    })
