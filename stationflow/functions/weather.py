"""Weather feature expressions: normalisation, categories, flags and scores.

Each feature depends only on the columns of its own row, so all of them are
plain projections that Catalyst fuses into one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.calendar import flag


def clip01(v: Column) -> Column:
    """Clip to 0..1 and keep NULL as NULL (``least(greatest(NULL, 0), 1)`` is 0)."""
    return F.when(v.isNotNull(), F.least(F.greatest(v, F.lit(0.0)), F.lit(1.0)))


def _d(name: str) -> Column:
    return F.col(name).cast("double")


def weather_normalized(df: DataFrame) -> DataFrame:
    """Measures scaled to comparable 0..1 ranges, plus temperature minus feels-like."""
    return df.withColumns({
        "temperature_normalized": clip01((_d("temperature") + 20.0) / 60.0),
        "feels_like_normalized": clip01((_d("feels_like") + 20.0) / 60.0),
        "humidity_normalized": _d("humidity") / 100.0,
        "visibility_normalized": clip01(_d("visibility") / 10000.0),
        "pressure_normalized": clip01((_d("pressure") - 980.0) / 60.0),
        "temp_feels_diff": _d("temperature") - _d("feels_like"),
    })


def right_closed_bins(v: Column, edges, labels, include_lowest: bool = False) -> Column:
    """Label of the bin (edges[i], edges[i+1]] holding v; NULL outside all bins.

    ``None`` as the first or last edge stands for an infinite end.  The lowest
    edge is open, so zero rain, wind or humidity has no category unless
    ``include_lowest`` closes it.
    """
    expr = None
    for i, (lo, hi, label) in enumerate(zip(edges[:-1], edges[1:], labels)):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & ((v >= lo) if include_lowest and i == 0 else (v > lo))
        if hi is not None:
            cond = cond & (v <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


# Category edges and labels; every bin is open on the left, closed on the right.
TEMPERATURE_BINS = ([None, 0, 10, 20, 30, None], ["freezing", "cold", "mild", "warm", "hot"])
HUMIDITY_BINS = ([0, 30, 60, 80, 100], ["low", "medium", "high", "very_high"])
WIND_BINS = ([0, 5, 10, 15, None], ["calm", "breezy", "windy", "strong"])
RAIN_BINS = ([0, 0.1, 2.5, 10, None], ["none", "light", "moderate", "heavy"])


def temp_category(v, include_lowest: bool = False) -> Column:
    return right_closed_bins(_as_double(v), *TEMPERATURE_BINS, include_lowest=include_lowest)


def rain_intensity(v, include_lowest: bool = False) -> Column:
    return right_closed_bins(_as_double(v), *RAIN_BINS, include_lowest=include_lowest)


def _as_double(v) -> Column:
    return (F.col(v) if isinstance(v, str) else v).cast("double")


def weather_categories(df: DataFrame, include_lowest: bool = False) -> DataFrame:
    """Temperature, humidity, wind and rain categories of each row."""
    return df.withColumns({
        "temp_category": temp_category("temperature", include_lowest),
        "humidity_category": right_closed_bins(_d("humidity"), *HUMIDITY_BINS, include_lowest=include_lowest),
        "wind_category": right_closed_bins(_d("wind_speed"), *WIND_BINS, include_lowest=include_lowest),
        "rain_intensity": rain_intensity("precipitation", include_lowest),
    })


def weather_flags(df: DataFrame) -> DataFrame:
    """Threshold flags, condition flags, severity 0..5 and the bad-weather index.

    A NULL measure or condition sets no flag.
    """
    cond = F.lower(F.col("weather_condition"))
    df = df.withColumns({
        "is_comfortable_temp": flag(_d("temperature").between(15, 25)),
        "is_windy": flag(_d("wind_speed") > 10),
        "is_rainy": flag(_d("precipitation") > 0),
        "is_poor_visibility": flag(_d("visibility") < 1000),
        "is_clear": flag(cond == "clear"),
        "is_cloudy": flag(cond.contains("cloud")),
        "is_rain": flag(cond.contains("rain")),
        "is_snow": flag(cond.contains("snow")),
        "is_storm": flag(cond.contains("storm") | cond.contains("thunder")),
    })
    severity = (F.when(F.col("is_storm") == 1, 5).when(F.col("is_snow") == 1, 4)
                .when(F.col("is_rain") == 1, 3).when(F.col("is_cloudy") == 1, 2)
                .when(F.col("is_clear") == 1, 1).otherwise(0))
    return df.withColumns({
        "weather_severity": severity,
        "bad_weather_index": 2 * F.col("is_rainy") + F.col("is_windy")
        + 3 * F.col("is_snow") + (1 - F.col("is_comfortable_temp")),
    })


def comfort_score(df: DataFrame) -> DataFrame:
    """0.5, +0.3 for 15..25 degrees, -0.4 with rain, -0.2 with wind over 10, clipped."""
    score = (F.lit(0.5)
             + F.when(_d("temperature").between(15, 25), 0.3).otherwise(0.0)
             - F.when(_d("precipitation") > 0, 0.4).otherwise(0.0)
             - F.when(_d("wind_speed") > 10, 0.2).otherwise(0.0))
    return df.withColumn("comfort_score", F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)))


# WMO weather codes of the hourly archive and their labels; any other code
# (or NULL) is "Unknown".
WEATHER_CODES = {
    0: "Clear", 1: "Mainly Clear", 2: "Partly Cloudy", 3: "Overcast",
    45: "Foggy", 48: "Foggy",
    51: "Light Drizzle", 53: "Moderate Drizzle", 55: "Dense Drizzle",
    61: "Slight Rain", 63: "Moderate Rain", 65: "Heavy Rain",
    71: "Slight Snow", 73: "Moderate Snow", 75: "Heavy Snow",
    80: "Slight Rain Showers", 81: "Moderate Rain Showers", 82: "Violent Rain Showers",
    95: "Thunderstorm", 96: "Thunderstorm with Hail", 99: "Thunderstorm with Heavy Hail",
}


def decode_weather_code(code) -> Column:
    pairs = []
    for k, v in WEATHER_CODES.items():
        pairs += [F.lit(k), F.lit(v)]
    lookup = F.create_map(*pairs)
    c = F.col(code) if isinstance(code, str) else code
    return F.coalesce(F.try_element_at(lookup, c), F.lit("Unknown"))
