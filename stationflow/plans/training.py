"""Training: prepare the matrix, fit boosted-tree presets, evaluate, select and record.

The prepared matrix is written once to the shared folder and read back
before fitting: tree learners make many passes, and a written table both
cuts the lineage and survives lost executors (nothing relies on executor-
local caches).
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.scalars import attach_scalars, naive_time
from stationflow.operators import modeling, preparation
from stationflow.plans.features import FEATURE_COLUMNS, HISTORY_FEATURES, WEATHER_FEATURES, \
    load_training_data, store_features, unfilled_core_features

LABEL = "bikes_available"
MIN_FEATURE_ROWS = 100


class NotEnoughData(RuntimeError):
    pass


def split_matrix(core: DataFrame, train_ratio: float = 0.7, val_ratio: float = 0.15) -> DataFrame:
    """Core feature rows with ``label`` and a chronological ``split``."""
    rows = core.withColumn("label", F.col(LABEL).cast("double"))
    return preparation.chronological_split(rows, train_ratio, val_ratio)


#: Partitions of the training rows.  The tree learner samples split candidates per
#: partition, so this number is part of the model; raise it with the data.
FIT_PARTITIONS = 8


#: Raise when training rules change in a way that the values in :func:`recipe` don't show.
TRAINING_VERSION = 2


def recipe() -> str:
    """A short digest of everything but the data that decides what a model is like."""
    parts = (TRAINING_VERSION, FEATURE_COLUMNS, modeling.PRESETS, modeling.SEED, FIT_PARTITIONS)
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:12]


def fit_input(rows: DataFrame, partitions: int = FIT_PARTITIONS) -> DataFrame:
    """Training rows in a layout that depends on the rows and ``partitions`` alone.

    The same rows give the same model on any cluster.
    """
    return rows.repartition(partitions, "station_id", "timestamp").sortWithinPartitions("station_id", "timestamp")


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back (cuts lineage, survives executor loss)."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def train_boosted_trees(spark: SparkSession, core: DataFrame, work_path: str, trees: int = 100,
                        depth: int = 6, rate: float = 0.1, scale: str | None = "standard", partitions: int = FIT_PARTITIONS):
    """Fit one global regressor on the train split; return (model, scored test rows, model path)."""
    matrix = materialize(spark, split_matrix(core), f"{work_path}/matrix")
    train = matrix.where(F.col("split") == "train")
    train = fit_input(train, partitions)
    model = modeling.fit_boosted_trees(train, FEATURE_COLUMNS, trees, depth, rate, "label", scale)
    model_path = modeling.save_model(model, f"{work_path}/model")
    test = matrix.where(F.col("split") == "test")
    scored = model.transform(test)
    return model, scored.select("station_id", "timestamp", "label", "prediction"), model_path


def train_and_select(spark: SparkSession, core: DataFrame, work_path: str, presets=None,
                     as_of=None, days_back: int = 30, threshold: float = 10.0,
                     scale: str = "standard", parallelism: int = 3, partitions: int = FIT_PARTITIONS) -> tuple[DataFrame, dict]:
    """Fit every preset on the train split, evaluate on validation and test, pick the best.

    Rows are the core features of the ``days_back`` days up to ``as_of``
    (default: the newest snapshot).  Fails with :class:`NotEnoughData` below
    100 rows.  Returns the leaderboard and ``{name: model path}``; test
    predictions of every candidate are stored under ``work_path``.
    """
    presets = presets or modeling.PRESETS
    if as_of is None:
        end = core.agg(F.max("timestamp").alias("_end"))
        rows = attach_scalars(core, end)
    else:
        rows = core.withColumn("_end", naive_time(as_of))
    rows = rows.where((F.col("timestamp") >= F.col("_end") - F.make_dt_interval(days=F.lit(days_back)))
                      & (F.col("timestamp") <= F.col("_end"))).drop("_end")
    matrix = materialize(spark, split_matrix(rows), f"{work_path}/matrix")
    n = matrix.count()
    if n < MIN_FEATURE_ROWS:
        raise NotEnoughData(f"{n} feature rows; at least {MIN_FEATURE_ROWS} are needed to train")
    train = fit_input(matrix.where(F.col("split") == "train"), partitions)

    def fit(item):
        name, (trees, depth, rate) = item
        model = modeling.fit_boosted_trees(train, FEATURE_COLUMNS, trees, depth, rate, "label", scale)
        return name, modeling.save_model(model, f"{work_path}/models/{name}"), model

    # Candidates are independent: fit them as concurrent Spark jobs, the way
    # MLlib's tuning estimators parallelise model fits.
    with ThreadPoolExecutor(max_workers=min(parallelism, len(presets))) as pool:
        fitted = list(pool.map(fit, presets.items()))
    scored_parts, paths = [], {}
    for name, path, model in fitted:
        paths[name] = path
        scored = model.transform(matrix.where(F.col("split") != "train")).select(
            F.lit(name).alias("model_name"), "station_id", "timestamp", "split", "label", "prediction")
        scored_parts.append(scored)
    scored = scored_parts[0]
    for p in scored_parts[1:]:
        scored = scored.unionByName(p)
    scored = materialize(spark, scored, f"{work_path}/predictions")
    test = modeling.regression_metrics(scored.where(F.col("split") == "test"), ("model_name",))
    val = modeling.regression_metrics(scored.where(F.col("split") == "validation"), ("model_name",)) \
        .select("model_name", F.col("rmse").alias("val_rmse"))
    order = spark.createDataFrame([(k, i) for i, k in enumerate(presets)], "model_name string, _first int")
    board = modeling.rank_models(test.join(val, "model_name", "left"), order, threshold)
    return board.select("model_name", "val_rmse", "rmse", "mae", "r2", "mape", "is_best", "promoted"), paths


def evaluation_rows(board: DataFrame, evaluation_date, version: str | None = None) -> DataFrame:
    """One model-evaluation log row per candidate, with its real metrics."""
    d = F.lit(evaluation_date).cast("date")
    ver = F.lit(version) if version else F.concat(F.lit("v"), F.date_format(d, "yyyyMMdd"))
    return board.select(
        "model_name", ver.alias("model_version"), d.alias("evaluation_date"),
        *[F.col(c).try_cast("decimal(8,4)").alias(a) for c, a in
          [("rmse", "rmse"), ("mae", "mae"), ("mape", "mape"), ("r2", "r2_score")]],
        F.lit(None).cast("decimal(8,4)").alias("data_drift_score"),
        F.lit(None).cast("decimal(8,4)").alias("prediction_drift_score"),
        F.to_json(F.struct("val_rmse", "is_best", "promoted")).alias("metadata"))


def prepare_training_data(spark: SparkSession, snapshots: DataFrame, weather: DataFrame,
                          work_path: str, scale: str = "standard") -> DataFrame:
    """Load, impute, remove outliers, split, select features and scale.

    The unfilled core features are stored as documents, loaded back with
    their label, imputed (history forward fill, then medians), cleaned of
    label outliers, split chronologically, and scaled with statistics of the
    train split.  An empty input is an error.
    """
    raw = unfilled_core_features(snapshots, weather)
    store_features(spark, raw, f"{work_path}/features", version="raw")
    loaded = load_training_data(spark, f"{work_path}/features", snapshots, version="raw")
    imputed = preparation.impute_missing(loaded, LABEL, WEATHER_FEATURES + HISTORY_FEATURES)
    cleaned = preparation.remove_zscore_outliers(imputed, LABEL)
    split = preparation.chronological_split(cleaned)
    matrix = materialize(spark, split.select("station_id", "timestamp", "split",
                                             F.col(LABEL).cast("double").alias("label"),
                                             *FEATURE_COLUMNS), f"{work_path}/matrix")
    if matrix.limit(1).count() == 0:
        raise NotEnoughData("no feature rows to prepare")
    scaled, _ = preparation.scale_features(matrix, FEATURE_COLUMNS, scale)
    return scaled

