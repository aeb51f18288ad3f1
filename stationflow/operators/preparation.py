"""Training-data preparation: imputation, outliers, chronological split, scaling.

Global statistics (medians, mean and std, scaling parameters) are one-row
aggregates broadcast back to the rows.  The chronological split needs each
row's global rank in time order; instead of a single-partition sort it ranks
rows within each timestamp and adds cumulative offsets computed on the small
table of per-timestamp counts.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.functions.scalars import attach_scalars
from stationflow.operators.windows import forward_fill, history_columns

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def _missing(df: DataFrame, c: str) -> F.Column:
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


# Identifier, time, label and count columns that are never model inputs.
NON_FEATURE_COLUMNS = ("id", "station_id", "timestamp", "feature_version", "bikes_available",
                       "docks_available", "created_at")


def select_features_and_label(df: DataFrame, label: str = "bikes_available",
                              exclude=NON_FEATURE_COLUMNS) -> tuple[DataFrame, list[str]]:
    """Numeric non-identifier columns as features, assembled into a vector, with the label."""
    from pyspark.ml.feature import VectorAssembler
    features = [c for c in numeric_columns(df, set(exclude)) if not c.startswith("_")]
    assembled = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep").transform(df)
    keep = [c for c in ("station_id", "timestamp", "split") if c in df.columns]
    return assembled.select(*keep, F.col(label).cast("double").alias("label"), "features"), features


def drop_incomplete_rows(df: DataFrame, subset) -> DataFrame:
    """Keep rows with no missing value (NULL or NaN) in ``subset``."""
    cond = F.lit(False)
    for c in subset:
        cond = cond | _missing(df, c)
    return df.where(~cond)


def global_medians(df: DataFrame, columns) -> DataFrame:
    """One row of exact medians (mean of the two middle values for an even count)."""
    return df.agg(*[F.percentile(F.col(c).cast("double"), F.lit(0.5)).alias(c) for c in columns])


def impute_missing(df: DataFrame, label: str = "bikes_available", feature_columns=None,
                   key: str = "station_id", order=("timestamp",)) -> DataFrame:
    """Forward-fill history features per station, then global medians; never the label.

    Step 1 fills ``lag_``/``rolling_`` columns from the station's last known
    value; step 2 fills every remaining NULL of a numeric feature with the
    column's median over all rows after step 1; rows without a label are
    dropped last.
    """
    exclude = {label, key, *order}
    features = feature_columns or numeric_columns(df, exclude)
    filled = forward_fill(df, [c for c in history_columns(df) if c in features], key, order)
    med = global_medians(filled, features).select(*[F.col(c).alias(f"_med_{c}") for c in features])
    out = attach_scalars(filled, med).withColumns({
        c: F.coalesce(F.col(c).cast("double"), F.col(f"_med_{c}")).cast(df.schema[c].dataType)
        for c in features})
    out = out.drop(*[f"_med_{c}" for c in features])
    return out.where(F.col(label).isNotNull())


def remove_zscore_outliers(df: DataFrame, target: str = "bikes_available",
                           threshold: float = 3.0) -> DataFrame:
    """Keep rows with ``|x - mean| / std < threshold``; all rows when std is 0 or NULL.

    Rows with a NULL target are dropped.
    """
    stats = df.agg(F.avg(F.col(target).cast("double")).alias("_mean"),
                   F.stddev_samp(F.col(target).cast("double")).alias("_std"))
    z = F.try_divide(F.abs(F.col(target) - F.col("_mean")), F.col("_std"))
    keep = F.col(target).isNotNull() & (
        F.col("_std").isNull() | (F.col("_std") == 0) | (z < threshold))
    return attach_scalars(df, stats).where(keep).drop("_mean", "_std")


def chronological_split(df: DataFrame, train_ratio: float = 0.7, val_ratio: float = 0.15,
                        time_col: str = "timestamp", tie_col: str = "station_id") -> DataFrame:
    """Label rows train/validation/test by global ``(time, tie)`` order.

    With ``n`` rows the first ``floor(n * train_ratio)`` are train and the
    next ``floor(n * val_ratio)`` validation (products in double precision);
    a cut may fall inside one timestamp.

    The global rank is ``offset(timestamp) + rank within timestamp``: the
    offsets come from a cumulative sum over per-timestamp counts (one row per
    distinct time), and the in-timestamp rank partitions by time, so no step
    sorts all rows in one task.
    """
    counts = df.groupBy(time_col).agg(F.count(F.lit(1)).alias("_c"))
    cw = Window.orderBy(time_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(time_col, F.coalesce(F.sum("_c").over(cw), F.lit(0)).alias("_offset"),
                            F.sum("_c").over(Window.partitionBy()).alias("_n"))
    ranked = df.withColumn("_r", F.row_number().over(Window.partitionBy(time_col).orderBy(tie_col)))
    joined = ranked.join(offsets, time_col, "inner")
    pos = F.col("_offset") + F.col("_r") - 1
    n_train = F.floor(F.col("_n").cast("double") * float(train_ratio))
    n_val = F.floor(F.col("_n").cast("double") * float(val_ratio))
    split = (F.when(pos < n_train, "train").when(pos < n_train + n_val, "validation")
             .otherwise("test"))
    return joined.withColumn("split", split).drop("_r", "_offset", "_n")


class _ScalerParams(HasInputCols):
    method = Param(Params._dummy(), "method", "standard, robust or minmax",
                   typeConverter=TypeConverters.toString)
    fitSplit = Param(Params._dummy(), "fitSplit", "split whose rows fit the statistics",
                     typeConverter=TypeConverters.toString)
    splitCol = Param(Params._dummy(), "splitCol", "column naming each row's split",
                     typeConverter=TypeConverters.toString)


class ColumnScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Scales numeric columns in place with statistics of the training split.

    ``standard``: (v - mean) / population std; ``robust``: (v - median) / IQR
    (linear-interpolation quartiles); ``minmax``: (v - min) / (max - min).
    A zero or NULL scale counts as 1.  The fitted model is a pipeline stage,
    so the same scaling is saved with the model and applied at scoring time.
    """

    @keyword_only
    def __init__(self, inputCols=None, method="standard", fitSplit="train", splitCol="split"):
        super().__init__()
        self._setDefault(method="standard", fitSplit="train", splitCol="split")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "ColumnScalerModel":
        cols = self.getInputCols()
        method = self.getOrDefault(self.method)
        rows = df
        split_col = self.getOrDefault(self.splitCol)
        if split_col in df.columns:
            rows = df.where(F.col(split_col) == self.getOrDefault(self.fitSplit))
        aggs = []
        for c in cols:
            v = F.col(c).cast("double")
            if method == "standard":
                aggs += [F.avg(v).alias(f"{c}__center"), F.stddev_pop(v).alias(f"{c}__scale")]
            elif method == "robust":
                q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
                aggs += [q.alias(f"{c}__q")]
            elif method == "minmax":
                aggs += [F.min(v).alias(f"{c}__center"), (F.max(v) - F.min(v)).alias(f"{c}__scale")]
            else:
                raise ValueError(f"unknown scaling method {method!r}")
        row = rows.agg(*aggs).first()
        centers, scales = [], []
        for c in cols:
            if method == "robust":
                q = row[f"{c}__q"]
                center = q[1] if q else None
                scale = (q[2] - q[0]) if q else None
            else:
                center, scale = row[f"{c}__center"], row[f"{c}__scale"]
            centers.append(float(center) if center is not None else 0.0)
            scales.append(float(scale) if scale not in (None, 0) else 1.0)
        model = ColumnScalerModel(inputCols=cols, centers=centers, scales=scales)
        return self._copyValues(model)


class ColumnScalerModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    centers = Param(Params._dummy(), "centers", "per-column centre", typeConverter=TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "per-column scale", typeConverter=TypeConverters.toListFloat)
    method = _ScalerParams.method
    fitSplit = _ScalerParams.fitSplit
    splitCol = _ScalerParams.splitCol

    @keyword_only
    def __init__(self, inputCols=None, centers=None, scales=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        centers = self.getOrDefault(self.centers)
        scales = self.getOrDefault(self.scales)
        return df.withColumns({c: (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
                               for c, m, s in zip(cols, centers, scales)})


def scale_features(df: DataFrame, columns, method: str = "standard") -> tuple[DataFrame, ColumnScalerModel]:
    """Fit a :class:`ColumnScaler` on the train split and apply it to every split."""
    model = ColumnScaler(inputCols=list(columns), method=method).fit(df)
    return model.transform(df), model


def label_encode(df: DataFrame, columns, suffix: str = "_code") -> DataFrame:
    """Each text value replaced by its 0-based rank among the sorted distinct values.

    Values sort by Unicode code point; NULL stays NULL.  The distinct values
    are ranked as their own small table and joined back on the value.
    """
    out = df
    for c in columns:
        codes = (df.select(F.col(c).alias("_v")).where(F.col("_v").isNotNull()).distinct()
                 .withColumn(f"{c}{suffix}", (F.dense_rank().over(Window.orderBy(
                     F.col("_v").cast("binary"))) - 1).cast("int")))
        out = out.join(codes, out[c] == codes["_v"], "left").drop("_v")
    return out
