"""Monitoring: prediction accuracy, drift, model health, data freshness and volume.

Reports that compare a period with an ``as_of`` time take it as a parameter;
the default (the newest time in the data) is computed inside the plan as a
scalar subquery, never collected first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.scalars import attach_scalars, from_time, naive_time
from stationflow.operators.modeling import regression_metrics
from stationflow.operators.series import chunked_forward_fill


def _with_as_of(df: DataFrame, as_of, source: DataFrame, col: str, name: str = "_as_of") -> DataFrame:
    if as_of is None:
        end = source.agg(F.max(col).alias(name))
        return attach_scalars(df, end)
    if dict(source.dtypes).get(col) == "date":
        return df.withColumn(name, F.to_date(naive_time(as_of)))
    return df.withColumn(name, naive_time(as_of))


def _last_dates(rows: DataFrame, as_of, days: int) -> DataFrame:
    """Rows of the ``days`` dates up to that of ``as_of`` (default: the newest row's)."""
    if as_of is None:
        first = F.date_sub(F.to_date(F.max("timestamp")), days - 1).cast("timestamp_ntz")
        return from_time(rows, rows.agg(first.alias("first")))
    last = F.to_date(naive_time(as_of))
    return rows.where((F.col("timestamp") >= F.date_sub(last, days - 1).cast("timestamp_ntz"))
                      & (F.col("timestamp") < F.date_add(last, 1).cast("timestamp_ntz")))


def latest_logged_predictions(predictions: DataFrame) -> DataFrame:
    """One prediction per (station, target time, model): the last logged one."""
    w = Window.partitionBy("station_id", "prediction_timestamp", "model_name").orderBy(
        F.col("created_at").desc(), F.col("prediction_id").desc())
    return predictions.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def with_known_actuals(predictions: DataFrame) -> DataFrame:
    """Latest logged predictions whose actual is known (not NULL, not NaN)."""
    p = latest_logged_predictions(predictions)
    return p.where(F.col("actual_demand").isNotNull() & ~F.isnan("actual_demand"))


def logged_regression_metrics(predictions: DataFrame) -> DataFrame:
    """RMSE, MAE, R^2 and MAPE of logged predictions per model."""
    scored = with_known_actuals(predictions)
    return regression_metrics(scored, ("model_name",), label="actual_demand",
                              prediction="predicted_demand").select(
        "model_name", "n", "rmse", "mae", "r2", "mape")


def forecast_skill(predictions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per model and horizon, whether logged forecasts beat repeating the station's last known count.

    The count is known if it was polled before the target time and no later than
    the forecast was logged; forecasts without one are left out.  Forecasts are
    placed in their station's series, just after the newest snapshot they could
    use, and take the count carried forward to them.
    """
    before_target = F.col("created_at") >= F.col("prediction_timestamp")
    scored = with_known_actuals(predictions).select(
        "station_id", F.least("created_at", "prediction_timestamp").alias("_t"), F.when(before_target, 0).otherwise(2).alias("_kind"),
        F.lit(None).cast("int").alias("_known"), "model_name", F.coalesce("prediction_horizon_hours", F.lit(1)).alias("horizon_hours"),
        F.col("actual_demand").cast("double").alias("_actual"), F.col("predicted_demand").cast("double").alias("_predicted"),
        F.col("confidence_interval_lower").cast("double").alias("_lower"), F.col("confidence_interval_upper").cast("double").alias("_upper"))
    counts = snapshots.select("station_id", F.col("timestamp").alias("_t"), F.lit(1).alias("_kind"), F.col("bikes_available").alias("_known"))
    placed = chunked_forward_fill(scored.unionByName(counts, allowMissingColumns=True), ["_known"], "station_id", ["_t", "_kind"])

    def rmse(estimate: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("_actual") - F.col(estimate), 2)))

    held = F.when(F.col("_lower").isNotNull() & F.col("_upper").isNotNull(),
                  F.col("_actual").between(F.col("_lower"), F.col("_upper")).cast("double"))
    out = placed.where((F.col("_kind") != 1) & F.col("_known").isNotNull()).groupBy("model_name", "horizon_hours").agg(
        F.count("*").alias("n"), rmse("_predicted").alias("rmse"), rmse("_known").alias("baseline_rmse"), (100 * F.avg(held)).alias("interval_hit_pct"))
    skill = 1 - F.col("rmse") / F.when(F.col("baseline_rmse") != 0, F.col("baseline_rmse"))
    return out.select("model_name", "horizon_hours", "n", "rmse", "baseline_rmse", skill.alias("skill"), "interval_hit_pct")


def paired_model_comparison(predictions: DataFrame, z: float = 1.96) -> DataFrame:
    """Every two models over the targets that both predicted, and the better one if it is so beyond chance.

    A target's forecasts, one per model, meet in one row, so forecasts are never joined.
    """
    error = F.abs(F.col("actual_demand") - F.col("predicted_demand").cast("double"))
    targets = with_known_actuals(predictions).groupBy("station_id", "prediction_timestamp").agg(
        F.collect_list(F.struct("model_name", error.alias("error"))).alias("_all"))
    pairs = F.flatten(F.transform("_all", lambda a: F.transform(
        F.filter("_all", lambda b: a["model_name"] < b["model_name"]), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    rows = targets.select(F.explode(pairs).alias("p")).select(
        F.col("p.a.model_name").alias("model_a"), F.col("p.b.model_name").alias("model_b"), F.col("p.a.error").alias("_a"), F.col("p.b.error").alias("_b"))
    out = rows.groupBy("model_a", "model_b").agg(
        F.count("*").alias("n"), F.avg("_a").alias("mae_a"), F.avg("_b").alias("mae_b"),
        (F.stddev_samp(F.col("_a") - F.col("_b")) / F.sqrt(F.count("*"))).alias("std_error"))
    clear = F.abs(F.col("mae_a") - F.col("mae_b")) > z * F.col("std_error")
    return out.withColumn("winner", F.when(clear, F.when(F.col("mae_a") < F.col("mae_b"), F.col("model_a")).otherwise(F.col("model_b"))))


def daily_model_accuracy(predictions: DataFrame) -> DataFrame:
    """n, RMSE and MAE per model and date of the predicted time."""
    scored = with_known_actuals(predictions).withColumn("date", F.to_date("prediction_timestamp"))
    err = F.col("actual_demand") - F.col("predicted_demand").cast("double")
    return scored.groupBy("model_name", "date").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"))


def feature_drift(snapshots: DataFrame, columns, as_of=None, days: int = 7, share_threshold: float = 0.5,
                  coefficient: float = 1.358, history: DataFrame | None = None) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov comparison of the last ``days`` with the baseline.

    Exact and distributed: values are unpivoted, counted per (column, value,
    side), and the two empirical distribution functions are cumulative sums
    over the distinct values of each column; D is their largest gap.  A column
    drifts when ``D > coefficient * sqrt((n + m) / (n m))``.  ``history`` may give
    the rows that the snapshots come from, for a cheaper look at the newest time.
    """
    rows = _with_as_of(snapshots, as_of, snapshots if history is None else history, "timestamp")
    current = ((F.col("timestamp") > F.col("_as_of") - F.expr(f"INTERVAL {days} DAYS"))
               & (F.col("timestamp") <= F.col("_as_of")))
    baseline = F.col("timestamp") <= F.col("_as_of") - F.expr(f"INTERVAL {days} DAYS")
    side = F.when(current, F.lit(1)).when(baseline, F.lit(0))
    long = rows.select(side.alias("_side"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("x")).where(F.col("_side").isNotNull() & F.col("x.v").isNotNull()).select(
        "_side", "x.column_name", "x.v")
    counts = long.groupBy("column_name", "v").agg(
        F.count_if(F.col("_side") == 0).alias("_b"), F.count_if(F.col("_side") == 1).alias("_c"))
    w_all = Window.partitionBy("column_name")
    w_cum = w_all.orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    cdf = counts.select(
        "column_name",
        F.sum("_b").over(w_cum).alias("_cb"), F.sum("_c").over(w_cum).alias("_cc"),
        F.sum("_b").over(w_all).alias("n"), F.sum("_c").over(w_all).alias("m"))
    gap = F.abs(F.try_divide(F.col("_cb").cast("double"), F.col("n"))
                - F.try_divide(F.col("_cc").cast("double"), F.col("m")))
    stats = cdf.groupBy("column_name").agg(
        F.max("n").alias("n_baseline"), F.max("m").alias("n_current"), F.max(gap).alias("_d"))
    names = rows.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(stats, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("n_baseline"), F.lit(0)).cast("bigint").alias("n_baseline"),
        F.coalesce(F.col("n_current"), F.lit(0)).cast("bigint").alias("n_current"),
        F.col("_d"))
    both = (F.col("n_baseline") > 0) & (F.col("n_current") > 0)
    thr = coefficient * F.sqrt((F.col("n_baseline") + F.col("n_current")).cast("double")
                               / (F.col("n_baseline") * F.col("n_current")).cast("double"))
    out = out.select(
        "column_name", "n_baseline", "n_current",
        F.when(both, F.col("_d")).alias("d_statistic"),
        F.when(both, thr).alias("threshold"))
    out = out.withColumn("drifted", F.coalesce(F.col("d_statistic") > F.col("threshold"), F.lit(False)))
    w = Window.partitionBy()  # one row per compared column
    share = F.sum(F.col("drifted").cast("double")).over(w) / float(len(columns))
    return out.withColumn("drift_share", share).withColumn(
        "dataset_drift", F.col("drift_share") >= share_threshold)


def performance_degradation(evals: DataFrame, as_of=None, lookback_days: int = 7,
                            rmse_threshold: float = 1.0) -> DataFrame:
    """Mean RMSE per model over ``(as_of - lookback, as_of]``; degraded above the threshold."""
    rows = _with_as_of(evals, as_of, evals, "evaluation_date")
    recent = (F.col("evaluation_date") > F.date_sub(F.col("_as_of"), lookback_days)) \
        & (F.col("evaluation_date") <= F.col("_as_of")) & F.col("rmse").isNotNull()
    out = rows.groupBy("model_name").agg(
        F.count_if(recent).alias("n_evals"),
        F.avg(F.when(recent, F.col("rmse").cast("double"))).alias("mean_rmse"))
    return out.withColumn("degraded", F.coalesce(F.col("mean_rmse") > rmse_threshold, F.lit(False)))


def performance_trend(evals: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Every evaluation of the ``days`` dates up to ``as_of``, metrics as stored."""
    rows = _with_as_of(evals, as_of, evals, "evaluation_date")
    rows = rows.where((F.col("evaluation_date") > F.date_sub(F.col("_as_of"), days)) & (F.col("evaluation_date") <= F.col("_as_of")))
    return rows.select("eval_id", "model_name", "evaluation_date", "model_version",
                       *[F.col(c).cast("double").alias(c) for c in ("rmse", "mae", "mape", "r2_score")])


def model_version_comparison(evals: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Mean metrics and evaluation counts per model and version; best RMSE first."""
    rows = _with_as_of(evals, as_of, evals, "evaluation_date")
    rows = rows.where((F.col("evaluation_date") > F.date_sub(F.col("_as_of"), days))
                      & (F.col("evaluation_date") <= F.col("_as_of")))
    out = rows.groupBy("model_name", "model_version").agg(
        F.avg(F.col("rmse").cast("double")).alias("avg_rmse"),
        F.avg(F.col("mae").cast("double")).alias("avg_mae"),
        F.avg(F.col("mape").cast("double")).alias("avg_mape"),
        F.avg(F.col("r2_score").cast("double")).alias("avg_r2"),
        F.count(F.lit(1)).alias("n_evals"))
    w = Window.orderBy(F.col("avg_rmse").asc_nulls_last(), "model_name", "model_version")
    return out.withColumn("rank", F.row_number().over(w))


def performance_alerts(evals: DataFrame) -> DataFrame:
    """Alerts on each model's latest evaluation: RMSE, R^2 and MAPE thresholds."""
    w = Window.partitionBy("model_name").orderBy(
        F.col("evaluation_date").desc(), F.col("created_at").desc(), F.col("eval_id").desc())
    latest = evals.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    rmse = F.col("rmse").cast("double")
    r2 = F.col("r2_score").cast("double")
    mape = F.col("mape").cast("double")
    alerts = F.array(
        F.struct(F.lit("rmse").alias("metric"), rmse.alias("value"),
                 F.when(rmse > 1.0, "critical").when(rmse > 0.7, "warning").alias("severity")),
        F.struct(F.lit("r2_score").alias("metric"), r2.alias("value"),
                 F.when(r2 < 0.7, "warning").alias("severity")),
        F.struct(F.lit("mape").alias("metric"), mape.alias("value"),
                 F.when(mape > 25, "warning").alias("severity")))
    return (latest.select("model_name", F.explode(alerts).alias("a"))
            .where(F.col("a.severity").isNotNull())
            .select("model_name", "a.metric", "a.value", "a.severity"))


def freshness_level(minutes) -> F.Column:
    return (F.when(minutes < 30, "green").when(minutes < 120, "yellow").otherwise("red"))


def data_freshness(newest: DataFrame, as_of=None) -> DataFrame:
    """Minutes since each table's newest row, graded green (< 30), yellow (< 120) or red.

    ``newest`` holds ``(table_name, newest, _created)`` with the newest
    creation time used for the default ``as_of``.
    """
    if as_of is None:
        end = newest.agg(F.max("_created").alias("_as_of"))
        rows = attach_scalars(newest, end)
    else:
        rows = newest.withColumn("_as_of", naive_time(as_of))
    minutes = (F.unix_micros(F.col("_as_of").cast("timestamp"))
               - F.unix_micros(F.col("newest").cast("timestamp"))) / 60_000_000.0
    return rows.select("table_name", "newest", minutes.alias("minutes_since")).withColumn(
        "level", freshness_level(F.col("minutes_since")))


MISSING_COLUMNS = ["bikes_available", "docks_available", "bikes_disabled", "docks_disabled"]


def daily_missing_rates(status: DataFrame, as_of=None, days: int = 7,
                        warn_pct: float = 5.0) -> DataFrame:
    """Rows and missing counts per day of the last ``days`` dates; warn on the latest day."""
    rows = _last_dates(status, as_of, days)
    any_missing = F.lit(False)
    for c in MISSING_COLUMNS:
        any_missing = any_missing | F.col(c).isNull()
    out = rows.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("bikes_available").isNull()).alias("missing_bikes"),
        F.count_if(F.col("docks_available").isNull()).alias("missing_docks"),
        F.count_if(F.col("bikes_disabled").isNull()).alias("missing_bikes_disabled"),
        F.count_if(F.col("docks_disabled").isNull()).alias("missing_docks_disabled"),
        (100.0 * F.count_if(any_missing) / F.count(F.lit(1))).alias("missing_pct"))
    latest = F.max("date").over(Window.partitionBy())  # at most ``days`` rows
    return out.withColumn("warning", (F.col("date") == latest) & (F.col("missing_pct") > warn_pct))


def daily_volume_drop(status: DataFrame, as_of=None, days: int = 30, recent_days: int = 3,
                      ratio: float = 0.7) -> DataFrame:
    """Rows per day over ``days`` dates; critical when the last days fall under ``ratio`` of the mean."""
    per_day = _last_dates(status, as_of, days).groupBy(F.to_date("timestamp").alias("date")).agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy()  # at most ``days`` rows
    recent_rank = F.row_number().over(Window.orderBy(F.col("date").desc()))
    out = per_day.withColumn("_k", recent_rank).select(
        "date", "n_rows",
        F.avg(F.col("n_rows").cast("double")).over(w).alias("mean_rows"),
        F.min("n_rows").over(w).alias("min_rows"), F.max("n_rows").over(w).alias("max_rows"),
        F.avg(F.when(F.col("_k") <= recent_days, F.col("n_rows").cast("double"))).over(w).alias("_recent"))
    return out.withColumn("critical", F.col("_recent") < ratio * F.col("mean_rows")).drop("_recent")


def station_imbalance_forecast(forecasts: DataFrame, stations: DataFrame, least_bikes: float = 2, most_full: float = 0.9) -> DataFrame:
    """Forecasts against capacity: what each station will need, and its rank among all stations of that hour."""
    p, capacity = F.col("predicted_demand"), F.col("capacity")
    room = most_full * capacity
    need = F.when(~(capacity > 0), "none").when(p < least_bikes, "bikes").when(p > room, "docks").otherwise("none")
    rows = forecasts.join(stations.select("station_id", "capacity"), "station_id").withColumn("need", need).withColumn(
        "shortfall", F.when(F.col("need") == "bikes", least_bikes - p).when(F.col("need") == "docks", p - room).otherwise(0.0))
    worst = Window.partitionBy("horizon_hours").orderBy(F.col("shortfall").desc(), "station_id")  # one row per station
    return rows.select("station_id", "horizon_hours", "target_time", "capacity", "predicted_demand",
                       F.when(capacity > 0, 100 * p / capacity).alias("fill_pct"), "need", "shortfall", F.row_number().over(worst).alias("priority"))


def rebalancing_alerts(latest_status: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Occupancy level now and fill/empty warnings from the next day's forecast."""
    f = forecasts.groupBy("station_id").agg(F.min("predicted_demand").alias("forecast_min"),
                                            F.max("predicted_demand").alias("forecast_max"))
    occ = F.col("occupancy_percentage")
    return latest_status.join(f, "station_id", "left").select(
        "station_id", "occupancy_percentage",
        F.when(occ > 80, "high").when(occ < 20, "low").otherwise("normal").alias("occupancy_level"),
        F.col("forecast_min").cast("double").alias("forecast_min"),
        F.col("forecast_max").cast("double").alias("forecast_max"),
        F.coalesce(F.col("forecast_max") > 0.9 * F.col("capacity"), F.lit(False)).alias("fill_warning"),
        F.coalesce(F.col("forecast_min") < 2, F.lit(False)).alias("empty_warning"))
