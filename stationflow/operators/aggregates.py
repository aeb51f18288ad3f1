"""Aggregations over status snapshots and stored tables.

Grouped statistics use Spark's two-phase (partial, then final) aggregation,
so a busy station or hour is combined on the map side before the shuffle.
Global statistics produce one row, which enters row expressions as scalar
subqueries (no join with the facts).
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.calendar import day_of_week, hour_start
from stationflow.functions.scalars import attach_scalars


def _availability_stats(value: str):
    v = F.col(value)
    return [
        F.avg(v.cast("double")).alias(f"avg_{value}"),
        F.min(v).alias(f"min_{value}"),
        F.max(v).alias(f"max_{value}"),
        F.stddev_samp(v.cast("double")).alias(f"stddev_{value}"),
        F.count(F.lit(1)).alias("num_observations"),
    ]


def _day(snapshots: DataFrame) -> list[str]:
    """The day that deduplicated snapshots are already partitioned by, so grouping needs no second shuffle."""
    return [c for c in snapshots.columns if c == "_chunk"]


def hourly_demand(snapshots: DataFrame, value: str = "bikes_available") -> DataFrame:
    """Mean, min, max, sample std and count of ``value`` per station and hour."""
    return (snapshots.groupBy("station_id", *_day(snapshots), hour_start("timestamp").alias("hour"))
            .agg(*_availability_stats(value)).drop("_chunk"))


def daily_station_stats(snapshots: DataFrame, value: str = "bikes_available") -> DataFrame:
    """The same five measures per station and calendar date."""
    return (snapshots.groupBy("station_id", *_day(snapshots), F.to_date("timestamp").alias("date"))
            .agg(*_availability_stats(value)).drop("_chunk"))


def weekly_demand_profile(snapshots: DataFrame, value: str = "bikes_available") -> DataFrame:
    """Mean ``value`` per station, weekday (Monday 0) and hour: the weekly heatmap."""
    return (snapshots.groupBy("station_id", day_of_week("timestamp").alias("day_of_week"),
                              F.hour("timestamp").alias("hour_of_day"))
            .agg(F.avg(F.col(value).cast("double")).alias(f"avg_{value}"),
                 F.count(F.lit(1)).alias("num_observations")))


def describe_columns(df: DataFrame, columns, exact: bool = True,
                     accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per column, one row each.

    Exact quartiles interpolate linearly between order statistics; they hold
    a count per distinct value, which stays small for counts such as bikes.
    With ``exact=False`` the quartiles come from a mergeable quantile sketch
    whose rank error is below 1/accuracy of the count.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        if exact:
            q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
        else:
            q = F.percentile_approx(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
        aggs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.count(v).alias("count"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"),
            q.alias("q"),
            F.max(v).alias("max"),
        ).alias(f"s{i}"))
    one = df.agg(*aggs)
    rows = one.select(F.explode(F.array(*[F.col(f"s{i}") for i in range(len(columns))])).alias("s"))
    return rows.select(
        "s.column_name", "s.count", "s.mean", "s.std", "s.min",
        F.col("s.q")[0].alias("p25"), F.col("s.q")[1].alias("p50"), F.col("s.q")[2].alias("p75"),
        "s.max",
    )


def histogram(df: DataFrame, column: str = "bikes_available", bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max; the last bin also holds the maximum.

    Empty bins are returned with count 0.  When all values are equal they
    fall in bin 1.
    """
    v = F.col(column).cast("double")
    values = df.select(v.alias("v")).where(F.col("v").isNotNull())
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).select(
        "lo", "hi", ((F.col("hi") - F.col("lo")) / bins).alias("w"))
    binned = (attach_scalars(values, bounds)
              .select(F.when(F.col("w") == 0, F.lit(1))
                      .otherwise(F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")) + 1,
                                         F.lit(bins))).cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    frame = bounds.select("lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (frame.join(binned, "bin", "left")
            .select("bin",
                    (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def histograms(df: DataFrame, columns, bins: int = 50) -> DataFrame:
    """Equal-width histograms of several columns: ``measure``, ``bin``, its edges and ``count``.

    Edges and bins are computed as ``x * bins / range``, so that a value on an edge
    falls in the bin that begins there.  Without rows there are no bins.
    """
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("v")) for c in columns])).alias("x")).select("x.*").where("v is not null")
    ranges = values.groupBy("measure").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = F.col("hi") - F.col("lo")
    place = F.when(width == 0, 1).otherwise(F.least(F.floor((F.col("v") - F.col("lo")) * bins / F.when(width != 0, width)) + 1, F.lit(bins)))
    counts = values.join(ranges, "measure").groupBy("measure", place.cast("int").alias("bin")).agg(F.count("*").alias("count"))
    frame = ranges.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return frame.join(counts, ["measure", "bin"], "left").select(
        "measure", "bin", (F.col("lo") + (F.col("bin") - 1) * width / bins).alias("lower"), (F.col("lo") + F.col("bin") * width / bins).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def quantile_fences(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """One row with Q1, Q3 (linear interpolation) and the IQR fences."""
    q = df.agg(F.percentile(F.col(column).cast("double"),
                            F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
    return q.select(
        (F.col("q")[0] - k * (F.col("q")[1] - F.col("q")[0])).alias("lower_fence"),
        (F.col("q")[1] + k * (F.col("q")[1] - F.col("q")[0])).alias("upper_fence"),
    )


def iqr_outliers(df: DataFrame, column: str = "bikes_available",
                 keys=("station_id", "timestamp")) -> DataFrame:
    """Rows strictly outside [Q1 - 1.5 IQR, Q3 + 1.5 IQR], with the fences."""
    fences = quantile_fences(df, column)
    v = F.col(column).cast("double")
    return (attach_scalars(df.select(*keys, v.alias("value")).where(F.col("value").isNotNull()), fences)
            .where((F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))))


# Probability grid of the normality check: 0.01, 0.02, ..., 0.99.
PROBABILITY_GRID = [round(i / 100, 2) for i in range(1, 100)]


def normal_quantiles(df: DataFrame, column: str = "bikes_available",
                     grid=PROBABILITY_GRID) -> DataFrame:
    """Observed quantiles against standard normal quantiles on a fixed grid."""
    nd = NormalDist()
    v = F.col(column).cast("double")
    stats = df.agg(
        F.percentile(v, F.array(*[F.lit(p) for p in grid])).alias("obs"),
        F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"))
    theory = F.array(*[F.lit(nd.inv_cdf(p)) for p in grid])
    probs = F.array(*[F.lit(p) for p in grid])
    exploded = stats.select(
        "mean", "std",
        F.posexplode(F.arrays_zip(probs.alias("p"), F.col("obs").alias("observed"),
                                  theory.alias("theoretical"))).alias("i", "z"))
    return exploded.select(
        F.col("z.p").alias("p"), F.col("z.observed").alias("observed"),
        F.col("z.theoretical").alias("theoretical"),
        F.try_divide(F.col("z.observed") - F.col("mean"), F.col("std")).alias("standardized"))


def missing_value_profile(df: DataFrame) -> DataFrame:
    """NULL count and percentage per column, plus ``__all__`` over all cells.

    One aggregate pass over the table; the per-column counts are then
    unpivoted from the single result row.
    """
    cols = df.columns
    n = F.count(F.lit(1))
    one = df.agg(n.alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"m{i}")
                                  for i, c in enumerate(cols)])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing_count"),
                      F.col("_n").alias("cells"))
             for i, c in enumerate(cols)]
    total = sum((F.col(f"m{i}") for i in range(len(cols))), F.lit(0))
    pairs.append(F.struct(F.lit("__all__").alias("column_name"), total.alias("missing_count"),
                          (F.col("_n") * len(cols)).alias("cells")))
    rows = one.select(F.explode(F.array(*pairs)).alias("r"))
    return rows.select(
        "r.column_name", F.col("r.missing_count").cast("bigint").alias("missing_count"),
        F.coalesce(F.try_divide(100.0 * F.col("r.missing_count"), F.col("r.cells")),
                   F.lit(0.0)).alias("missing_pct"))


def table_coverage(df: DataFrame, table_name: str, time_col: str = "timestamp",
                   key: str | None = "station_id") -> DataFrame:
    """Row count, first and last time and the exact number of distinct keys."""
    distinct = F.count_distinct(F.col(key)) if key else F.lit(None).cast("bigint")
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
        distinct.alias("station_count"),
    )


def pearson(x, y):
    """Pearson r as an aggregate; NULL for fewer than two pairs or a constant side."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def correlation_strength(r) -> F.Column:
    return (F.when(F.abs(r) < 0.3, "weak").when(F.abs(r) < 0.7, "moderate")
            .when(r.isNotNull(), "strong"))
