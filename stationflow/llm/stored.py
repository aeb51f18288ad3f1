"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.session import run_dir

#: Documents that pass between Spark and a Python worker at a time.
BATCH_ROWS = 1000


def small_batches(spark: SparkSession) -> None:
    """Keep Arrow batches of whole texts small; Spark's default of 10,000 rows fills hundreds of MB per worker."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder below the session's shared checkpoint folder and read it back."""
    spark = df.sparkSession
    small_batches(spark)
    path = f"{run_dir(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame) -> Column:
    """A whole row as one column, so that columns added beside it can't clash with its own."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns])
