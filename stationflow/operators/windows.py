"""Per-station window features: lags, changes, rolling statistics, fills.

"Hours" in the feature names count rows of the series, not clock hours: a
lag of 24 is the value 24 snapshots earlier, whatever the polling gaps.

The ``*_columns`` helpers build window expressions over any partitioning;
the DataFrame-level functions evaluate them per time chunk with a halo of
earlier rows (:mod:`stationflow.operators.series`), so a station holding a
large share of all rows is spread over many tasks.  All features of one call
share one window specification: one exchange and one sort for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.numeric import ieee_divide
from stationflow.operators.series import chunked_forward_fill, chunked_window

DEFAULT_LAGS = (1, 3, 6, 12, 24, 48, 168)
DEFAULT_WINDOWS = (3, 6, 12, 24)
DEFAULT_STATISTICS = ("mean", "std", "min", "max")


def series_window(key="station_id", order=("timestamp",)) -> Window:
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(*order)


def trailing(n: int, key="station_id", order=("timestamp",),
             include_current: bool = True) -> Window:
    """The last ``n`` rows of the series, with or without the current row."""
    w = series_window(key, order)
    return w.rowsBetween(1 - n, 0) if include_current else w.rowsBetween(-n, -1)


def lag_columns(target: str, lags=DEFAULT_LAGS, key="station_id",
                order=("timestamp",), prefix: str | None = None) -> dict[str, Column]:
    """``{prefix}_lag_{n}h``: the target ``n`` rows earlier, NULL at the start."""
    w = series_window(key, order)
    p = prefix or target
    return {f"{p}_lag_{n}h": F.lag(F.col(target), n).over(w) for n in lags}


def lag_features(df: DataFrame, target: str = "bikes_available", lags=DEFAULT_LAGS,
                 key: str = "station_id", order=("timestamp",)) -> DataFrame:
    return chunked_window(df, lambda p, o: lag_columns(target, lags, p, o), max(lags), key, list(order))


def change_features(df: DataFrame, target: str = "bikes_available", periods=(1, 24),
                    key: str = "station_id", order=("timestamp",)) -> DataFrame:
    """Absolute and percent change against ``n`` rows earlier; NULL without a lag.

    The percent change divides by ``lag + 1`` so that a zero stock is defined;
    a stored count of -1 makes the divisor 0 and the change infinite.
    """
    return chunked_window(df, lambda p, o: change_columns(target, periods, p, o), max(periods), key, list(order))


def change_columns(target: str, periods=(1, 24), key="station_id", order=("timestamp",)) -> dict[str, Column]:
    """``{target}_change_{n}h`` and ``{target}_pct_change_{n}h`` window expressions."""
    w = series_window(key, order)
    out = {}
    for n in periods:
        prev = F.lag(F.col(target), n).over(w)
        out[f"{target}_change_{n}h"] = F.col(target) - prev
        out[f"{target}_pct_change_{n}h"] = ieee_divide(
            100.0 * (F.col(target) - prev).cast("double"), prev + 1)
    return out


def rolling_columns(target: str, windows=DEFAULT_WINDOWS, statistics=DEFAULT_STATISTICS,
                    key="station_id", order=("timestamp",), prefix: str | None = None,
                    include_current: bool = True) -> dict[str, Column]:
    """``{prefix}_rolling_{stat}_{n}h`` over the trailing ``n`` rows.

    Partial frames at the start of a series count; NULLs are skipped; the
    sample standard deviation of one value is NULL.
    """
    p = prefix or target
    x = F.col(target)
    makers = {
        "mean": lambda w: F.avg(x.cast("double")).over(w),
        "std": lambda w: F.stddev_samp(x.cast("double")).over(w),
        "min": lambda w: F.min(x).over(w),
        "max": lambda w: F.max(x).over(w),
        "median": lambda w: F.percentile(x, F.lit(0.5)).over(w),
    }
    out = {}
    for n in windows:
        w = trailing(n, key, order, include_current)
        for stat in statistics:
            out[f"{p}_rolling_{stat}_{n}h"] = makers[stat](w)
    return out


def rolling_features(df: DataFrame, target: str = "bikes_available", windows=DEFAULT_WINDOWS,
                     statistics=DEFAULT_STATISTICS, key: str = "station_id",
                     order=("timestamp",), include_current: bool = True) -> DataFrame:
    return chunked_window(
        df, lambda p, o: rolling_columns(target, windows, statistics, p, o, include_current=include_current),
        max(windows), key, list(order))


def rolling_median(df: DataFrame, target: str = "bikes_available", windows=DEFAULT_WINDOWS,
                   key: str = "station_id", order=("timestamp",)) -> DataFrame:
    """Trailing median; an even count takes the mean of the two middle values."""
    return rolling_features(df, target, windows, ("median",), key, order)


def rolling_range_cv(df: DataFrame, target: str = "bikes_available", windows=(3, 24),
                     key: str = "station_id", order=("timestamp",)) -> DataFrame:
    """Range (max - min) and coefficient of variation std / (mean + 1)."""
    return chunked_window(df, lambda p, o: range_cv_columns(target, windows, p, o), max(windows), key,
                          list(order))


def range_cv_columns(target: str, windows=(3, 24), key="station_id", order=("timestamp",)) -> dict[str, Column]:
    """``{target}_rolling_range_{n}h`` and ``{target}_rolling_cv_{n}h`` window expressions."""
    x = F.col(target)
    out = {}
    for n in windows:
        w = trailing(n, key, order)
        std = F.stddev_samp(x.cast("double")).over(w)
        mean = F.avg(x.cast("double")).over(w)
        out[f"{target}_rolling_range_{n}h"] = F.max(x).over(w) - F.min(x).over(w)
        out[f"{target}_rolling_cv_{n}h"] = ieee_divide(std, mean + 1.0)
    return out


def series_features(df: DataFrame, target: str = "bikes_available", lags=DEFAULT_LAGS, changes=(1, 24),
                    rolling=DEFAULT_WINDOWS, statistics=DEFAULT_STATISTICS, range_cv=(3, 24),
                    key: str = "station_id", order=("timestamp",), only: DataFrame | None = None) -> DataFrame:
    """Lags, changes, rolling statistics, range and variation in one chunked window pass, for all rows or those in ``only``."""
    def build(p, o):
        cols = lag_columns(target, lags, p, o) if lags else {}
        if changes:
            cols.update(change_columns(target, changes, p, o))
        if rolling:
            cols.update(rolling_columns(target, rolling, statistics, p, o))
        if range_cv:
            cols.update(range_cv_columns(target, range_cv, p, o))
        return cols

    lookback = max([*(lags or ()), *(changes or ()), *(rolling or ()), *(range_cv or ()), 1])
    return chunked_window(df, build, lookback, key, list(order), only=only)


def history_columns(df: DataFrame) -> list[str]:
    """Columns filled by forward fill: names containing ``lag_`` or ``rolling_``."""
    return [c for c in df.columns if "lag_" in c or "rolling_" in c]


def forward_fill(df: DataFrame, columns=None, key: str = "station_id",
                 order=("timestamp",)) -> DataFrame:
    """Carry the last non-NULL value forward within each station's series."""
    cols = history_columns(df) if columns is None else list(columns)
    return chunked_forward_fill(df, cols, key, list(order))


def latest_per_key(df: DataFrame, key: str = "station_id", order=("timestamp",)) -> DataFrame:
    """The row with the greatest ``order`` per key (a top-1 per group)."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_newest", F.row_number().over(w)).where("_newest = 1").drop("_newest")
