"""Holiday features from a calendar table of ``(date, name)`` rows.

Features are computed once per distinct date and joined back to the facts.
The calendar is aggregated into one sorted array that enters the rows as a
scalar subquery; a calendar holds at most one entry per day, so its size is bounded by
the years it covers (a dozen or so rows a year), not by the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.scalars import attach_scalars

# Holiday names that count as major; observed days carry other names and do not match.
MAJOR_HOLIDAYS = ["New Year's Day", "Independence Day", "Thanksgiving", "Christmas Day",
                  "Memorial Day", "Labor Day"]
DISTANCE_CAP = 365


def holiday_features(dates: DataFrame, holidays: DataFrame, date_col: str = "date",
                     cap: int = DISTANCE_CAP) -> DataFrame:
    """Flags, name and distances to the nearest holidays for each date.

    Distances exclude the day itself and are capped at ``cap`` (also when
    there is no holiday on that side).  ``is_holiday_week`` is set when
    either distance is at most 3.
    """
    cal = holidays.agg(F.sort_array(F.collect_list(F.struct(
        F.col("date").alias("d"), F.col("name").alias("n")))).alias("_cal"))
    d = F.col(date_col)
    same = F.filter("_cal", lambda x: x["d"] == d)
    after = F.transform(F.filter("_cal", lambda x: x["d"] > d), lambda x: F.datediff(x["d"], d))
    before = F.transform(F.filter("_cal", lambda x: x["d"] < d), lambda x: F.datediff(d, x["d"]))

    def listed(day):
        return F.exists("_cal", lambda x: x["d"] == day)

    out = attach_scalars(dates, cal).select(
        d.alias("date"),
        F.when(F.size(same) > 0, 1).otherwise(0).alias("is_holiday"),
        F.try_element_at(same, F.lit(1))["n"].alias("holiday_name"),
        F.when(listed(F.date_add(d, 1)), 1).otherwise(0).alias("is_holiday_eve"),
        F.when(listed(F.date_sub(d, 1)), 1).otherwise(0).alias("is_holiday_after"),
        F.least(F.coalesce(F.array_min(after), F.lit(cap)), F.lit(cap)).alias("days_to_next_holiday"),
        F.least(F.coalesce(F.array_min(before), F.lit(cap)), F.lit(cap)).alias("days_from_last_holiday"),
    )
    return out.select(
        "date", "is_holiday", "holiday_name", "is_holiday_eve", "is_holiday_after",
        F.when(F.col("holiday_name").isin(MAJOR_HOLIDAYS), 1).otherwise(0).alias("is_major_holiday"),
        "days_to_next_holiday", "days_from_last_holiday",
        F.when((F.col("days_to_next_holiday") <= 3) | (F.col("days_from_last_holiday") <= 3), 1)
        .otherwise(0).alias("is_holiday_week"),
    )
