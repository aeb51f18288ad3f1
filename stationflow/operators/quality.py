"""Data-quality checks: payload verdicts, per-payload suites, audits and summaries.

Checks of one landed payload are evaluated with array functions on that
payload's row (``filter``/``size`` over its station list), so a suite is a
projection with no shuffle.  Suites return rows of
``(dataset, check, status, n_failed, n_total)``; a warning does not fail a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.scalars import attach_scalars, naive_time
from stationflow.sources.feeds import epoch_seconds, truncate_to_second, weather_payload_is_valid


def _nonempty(arr: Column) -> Column:
    return F.coalesce(F.array_size(arr) > 0, F.lit(False))


def _first_has(arr: Column, fields) -> Column:
    first = F.try_element_at(arr, F.lit(1))
    cond = F.lit(True)
    for f in fields:
        cond = cond & first[f].isNotNull()
    return _nonempty(arr) & F.coalesce(cond, F.lit(False))


INFO_REQUIRED = ["station_id", "name", "lat", "lon", "capacity"]
STATUS_REQUIRED = ["station_id", "num_bikes_available", "num_docks_available"]


def information_payload_verdicts(info_feed: DataFrame) -> DataFrame:
    """Information payloads need a non-empty list whose first element is complete."""
    return info_feed.select(F.lit("station_information").alias("feed"), "file_name",
                            _first_has(F.col("data.stations"), INFO_REQUIRED).alias("is_valid"))


def status_payload_verdicts(status_feed: DataFrame) -> DataFrame:
    """Status payloads need a non-empty list whose first element has id, bikes and docks."""
    return status_feed.select(F.lit("station_status").alias("feed"), "file_name",
                              _first_has(F.col("data.stations"), STATUS_REQUIRED).alias("is_valid"))


def weather_payload_verdicts(weather_feed: DataFrame) -> DataFrame:
    return weather_feed.select(F.lit("weather").alias("feed"), "file_name",
                               F.coalesce(weather_payload_is_valid(), F.lit(False)).alias("is_valid"))


def validate_feed_payloads(info_feed: DataFrame, status_feed: DataFrame,
                           weather_feed: DataFrame) -> DataFrame:
    """A verdict per landed file: does it carry what its parser needs?

    Only the first element of a station list is inspected, and a field is
    present when it is not NULL.
    """
    return (information_payload_verdicts(info_feed)
            .unionByName(status_payload_verdicts(status_feed))
            .unionByName(weather_payload_verdicts(weather_feed)))


def _count(arr: Column, pred) -> Column:
    return F.coalesce(F.array_size(F.filter(arr, pred)), F.lit(0)).cast("bigint")


def _check(name: str, n_failed: Column, n_total: Column, warn_only: bool = False) -> Column:
    bad = "warning" if warn_only else "failed"
    return F.struct(F.lit(name).alias("check"),
                    F.when(n_failed == 0, "passed").otherwise(bad).alias("status"),
                    n_failed.alias("n_failed"), n_total.alias("n_total"))


def _explode_checks(df: DataFrame, checks) -> DataFrame:
    return df.select(F.col("file_name").alias("dataset"), F.explode(F.array(*checks)).alias("c")) \
        .select("dataset", "c.check", "c.status", "c.n_failed", "c.n_total")


def validate_stations(info_feed: DataFrame) -> DataFrame:
    """Six checks per information payload: columns, NULLs, coordinates, capacity, unique ids."""
    s = F.col("data.stations")
    total = F.coalesce(F.array_size(s), F.lit(0)).cast("bigint")
    ids = F.filter(F.transform(s, lambda x: x["station_id"]), lambda i: i.isNotNull())
    dup = (F.coalesce(F.array_size(ids), F.lit(0)) - F.coalesce(F.array_size(F.array_distinct(ids)), F.lit(0))).cast("bigint")
    checks = [
        _check("required_columns", F.lit(0).cast("bigint"), total),
        _check("no_nulls", _count(s, lambda x: x["station_id"].isNull() | x["name"].isNull()
                                  | x["lat"].isNull() | x["lon"].isNull() | x["capacity"].isNull()), total),
        _check("latitude_range", _count(s, lambda x: (x["lat"] < -90) | (x["lat"] > 90)), total),
        _check("longitude_range", _count(s, lambda x: (x["lon"] < -180) | (x["lon"] > 180)), total),
        _check("capacity_positive", _count(s, lambda x: x["capacity"] <= 0), total),
        _check("unique_ids", dup, total),
    ]
    return _explode_checks(info_feed, checks)


def validate_status(status_feed: DataFrame) -> DataFrame:
    """Five checks per status payload; a stale or future time only warns."""
    s = F.col("data.stations")
    total = F.coalesce(F.array_size(s), F.lit(0)).cast("bigint")
    t = F.coalesce(epoch_seconds("last_updated"), truncate_to_second("landed_at"))
    early = F.col("landed_at") - F.expr("INTERVAL 1 HOUR")
    late = F.col("landed_at") + F.expr("INTERVAL 5 MINUTES")
    stale = F.when((t < early) | (t > late), total).otherwise(F.lit(0).cast("bigint"))
    checks = [
        _check("required_columns", F.lit(0).cast("bigint"), total),
        _check("bikes_non_negative", _count(s, lambda x: x["num_bikes_available"] < 0), total),
        _check("docks_non_negative", _count(s, lambda x: x["num_docks_available"] < 0), total),
        _check("station_id_not_null", _count(s, lambda x: x["station_id"].isNull()), total),
        _check("timestamp_recent", stale, total, warn_only=True),
    ]
    return _explode_checks(status_feed, checks)


def payload_index(feed: DataFrame) -> DataFrame:
    """One row per landed station payload: file name, landing time and element count."""
    return feed.select("file_name", "landed_at",
                       F.coalesce(F.array_size("data.stations"), F.lit(0)).cast("bigint").alias("n_elements"))


def reconcile_counts(status_index: DataFrame, info_index: DataFrame) -> DataFrame:
    """Audit status payloads against the latest information payload landed by then.

    Both inputs are payload indexes (:func:`payload_index`).  The latest
    information payload (greatest landing time not after the status file's,
    ties by greatest file name) is found with a backward as-of over the two
    indexes in landing order: one ordered pass over the landed-file index,
    which grows with time, not with the fleet.
    """
    status = status_index.select("file_name", "landed_at", F.lit(1).alias("_kind"),
                                 F.col("n_elements").alias("n_statuses"),
                                 F.lit(None).cast("bigint").alias("_info_n"))
    info = info_index.select("file_name", "landed_at", F.lit(0).alias("_kind"),
                             F.lit(None).cast("bigint").alias("n_statuses"),
                             F.col("n_elements").alias("_info_n"))
    w = (Window.orderBy("landed_at", "_kind", "file_name")
         .rowsBetween(Window.unboundedPreceding, 0))
    both = status.unionByName(info).withColumn("n_stations", F.last("_info_n", ignorenulls=True).over(w))
    out = both.where(F.col("_kind") == 1).select(
        "file_name", F.col("landed_at").alias("check_time"),
        F.coalesce(F.col("n_stations"), F.lit(0)).cast("bigint").alias("n_stations"), "n_statuses")
    return out.withColumn(
        "status",
        F.when((F.col("n_stations") == 0) | (F.col("n_statuses") == 0), "failed")
        .when(F.col("n_stations") != F.col("n_statuses"), "warning").otherwise("passed"))


def reconcile_ingestion(status_feed: DataFrame, info_feed: DataFrame) -> DataFrame:
    """Audit each status payload: zero counts fail, a count unequal to the directory's warns."""
    return reconcile_counts(payload_index(status_feed), payload_index(info_feed))


def validate_weather(weather_feed: DataFrame, low: float = -20, high: float = 45) -> DataFrame:
    """Missing condition fails; a temperature outside ``low..high`` warns."""
    cond = F.try_element_at(F.col("weather"), F.lit(1))["main"]
    missing = cond.isNull() | cond.rlike(r"^\s*$")
    t = F.col("main.temp")
    return weather_feed.select(
        "file_name", F.col("landed_at").alias("check_time"),
        F.when(missing, "failed").when(t.isNotNull() & ((t < low) | (t > high)), "warning")
        .otherwise("passed").alias("status"))


def validation_summary(check_rows: DataFrame) -> DataFrame:
    """Runs in total, passed and failed, warning checks and pass rate per suite.

    ``check_rows`` holds ``(suite, dataset, check, status, ...)``; a run is one
    dataset of a suite and passes when none of its checks failed.
    """
    runs = check_rows.groupBy("suite", "dataset").agg(
        F.count_if(F.col("status") == "failed").alias("_failed"),
        F.count_if(F.col("status") == "warning").alias("_warnings"))
    out = runs.groupBy("suite").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(F.col("_failed") == 0).alias("passed_runs"),
        F.count_if(F.col("_failed") > 0).alias("failed_runs"),
        F.sum("_warnings").cast("bigint").alias("warning_checks"))
    return out.withColumn("pass_rate", F.coalesce(
        F.try_divide(100.0 * F.col("passed_runs"), F.col("total_runs")), F.lit(0.0)))


def quality_log_summary(audit: DataFrame, hours: int = 24, as_of=None) -> DataFrame:
    """Totals and pass rate of audit rows with ``check_time`` in ``(as_of - hours, as_of]``."""
    if as_of is None:
        end = audit.agg(F.max("check_time").alias("_end"))
        rows = attach_scalars(audit, end)
    else:
        rows = audit.withColumn("_end", naive_time(as_of))
    start = F.col("_end") - F.make_dt_interval(hours=F.lit(hours))
    recent = rows.where((F.col("check_time") > start) & (F.col("check_time") <= F.col("_end")))
    one = recent.agg(F.count(F.lit(1)).alias("total_checks"),
                     F.count_if(F.col("status") == "passed").alias("passed"),
                     F.count_if(F.col("status") == "failed").alias("failed"))
    return one.withColumn("pass_rate", F.coalesce(
        F.try_divide(100.0 * F.col("passed"), F.col("total_checks")), F.lit(0.0)))


EXPECTATIONS = ["station_id_not_null", "bikes_not_null", "bikes_in_range", "timestamp_in_range",
                "unique_key"]


def status_expectations(status: DataFrame, as_of=None, earliest: str = "2020-01-01",
                        bikes_range=(0, 100), max_failed_share: float = 0.5) -> DataFrame:
    """Status expectations per ingest day (date of ``created_at``), plus a batch verdict.

    A day fails its verdict when it is empty or more than ``max_failed_share``
    of its rows fail any expectation.
    """
    if as_of is None:
        end = status.agg(F.max("created_at").alias("_as_of"))
        rows = attach_scalars(status, end)
    else:
        rows = status.withColumn("_as_of", naive_time(as_of))
    batch = F.to_date("created_at")
    dup = F.count(F.lit(1)).over(Window.partitionBy(batch, "station_id", "timestamp")) > 1
    lo, hi = bikes_range
    flags = rows.select(
        batch.alias("batch_date"),
        F.col("station_id").isNull().alias("station_id_not_null"),
        F.col("bikes_available").isNull().alias("bikes_not_null"),
        F.coalesce((F.col("bikes_available") < lo) | (F.col("bikes_available") > hi),
                   F.lit(False)).alias("bikes_in_range"),
        F.coalesce((F.col("timestamp") < F.lit(earliest).cast("timestamp_ntz"))
                   | (F.col("timestamp") > F.col("_as_of")), F.lit(False)).alias("timestamp_in_range"),
        dup.alias("unique_key"))
    any_bad = F.lit(False)
    for e in EXPECTATIONS:
        any_bad = any_bad | F.col(e)
    per_day = flags.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("n_total"),
        *[F.count_if(F.col(e)).alias(e) for e in EXPECTATIONS],
        F.count_if(any_bad).alias("batch_verdict"))
    checks = [F.struct(F.lit(e).alias("expectation"), F.col(e).alias("n_failed"))
              for e in EXPECTATIONS + ["batch_verdict"]]
    long = per_day.select("batch_date", "n_total", F.explode(F.array(*checks)).alias("c")).select(
        "batch_date", "c.expectation", "c.n_failed", "n_total")
    verdict_failed = (F.col("n_total") == 0) | (F.col("n_failed") > max_failed_share * F.col("n_total"))
    status_col = (F.when(F.col("expectation") == "batch_verdict",
                         F.when(verdict_failed, "failed").otherwise("passed"))
                  .otherwise(F.when(F.col("n_failed") == 0, "passed").otherwise("failed")))
    return long.select("batch_date", "expectation", status_col.alias("status"),
                       F.col("n_failed").cast("bigint").alias("n_failed"),
                       F.col("n_total").cast("bigint").alias("n_total"))


REQUEST_ERRORS = ["station_id_empty", "temperature_range", "humidity_range", "wind_speed_negative",
                  "precipitation_negative", "visibility_negative", "pressure_range", "horizon_range"]


def request_errors(requests: DataFrame) -> Column:
    """The validation error codes of a forecast request, in a fixed order."""
    w = "weather_data"

    def outside(field, lo, hi):
        v = F.col(f"{w}.{field}")
        return F.coalesce((v < lo) | (v > hi), F.lit(False))

    def negative(field):
        return F.coalesce(F.col(f"{w}.{field}") < 0, F.lit(False))

    conds = [
        F.coalesce(F.col("station_id") == "", F.lit(False)),
        outside("temperature", -50, 60), outside("humidity", 0, 100),
        negative("wind_speed"), negative("precipitation"), negative("visibility"),
        outside("pressure", 800, 1100),
        F.coalesce((F.col("horizon_hours") < 1) | (F.col("horizon_hours") > 168), F.lit(False)),
    ]
    return F.array_compact(F.array(*[F.when(c, F.lit(code)) for c, code in zip(conds, REQUEST_ERRORS)]))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Each request's error codes and whether it is valid."""
    return requests.select("request_id", request_errors(requests).alias("errors")).withColumn(
        "is_valid", F.array_size("errors") == 0)
