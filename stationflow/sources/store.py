"""Sinks: append-only batch stores, first-write-wins inserts and published snapshots.

Plain Parquet has no MERGE and a folder cannot safely be overwritten while it
is being read, so the library keeps two layouts:

* **Batch stores** (status history, features, audit logs, prediction logs):
  every write lands in its own ``batch=<id>`` sub-folder.  Writes never touch
  earlier batches, a replayed batch overwrites only itself, and the rows of
  one write can be read back exactly.
* **Snapshot tables** (station directory, merged weather, merged prediction
  log): a merge is a pure DataFrame function whose result is written to a
  new ``snapshot=<id>`` folder; a one-line ``_current`` pointer then
  publishes it.  Readers follow the pointer, so they never see a half-written
  table.  A single writer per table is assumed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


def new_batch_id() -> str:
    return f"{time.strftime('%Y%m%d%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_store(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """All batches of a batch store, or None when nothing was written yet."""
    if not path_exists(spark, path):
        return None
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None  # a folder without data files


def append_batch(df: DataFrame, path: str, batch_id: str | None = None,
                 partition_by=None) -> str:
    """Write ``df`` as one batch of the store; rewriting the same batch id replaces it."""
    batch_id = batch_id or new_batch_id()
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch={batch_id}")
    return batch_id


def read_batch(spark: SparkSession, path: str, batch_id: str, schema=None) -> DataFrame:
    """The rows of one batch; with ``schema``, an empty batch reads as an empty table."""
    folder = f"{path}/batch={batch_id}"
    if schema is None:
        return spark.read.parquet(folder)
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def insert_if_absent(spark: SparkSession, rows: DataFrame, path: str, keys,
                     order=None, batch_id: str | None = None, partition_by=None,
                     unique: bool = False) -> DataFrame:
    """First write wins: store only rows whose key is not stored yet.

    Within the new rows the first by ``order`` wins; callers whose rows are
    already one per key pass ``unique=True`` and save that shuffle.  Returns
    the rows that were inserted, read back from their batch.
    """
    keys = list(keys)
    if order is not None:
        from stationflow.sources.tables import first_ingested
        rows = first_ingested(rows, keys, order)
    elif not unique:
        rows = rows.dropDuplicates(keys)
    stored = read_store(spark, path)
    if stored is not None:
        if batch_id is not None and "batch" in stored.columns:
            stored = stored.where(F.col("batch") != F.lit(batch_id))
        rows = rows.join(stored.select(*keys).distinct(), keys, "left_anti")
    batch_id = append_batch(rows, path, batch_id, partition_by)
    return read_batch(spark, path, batch_id, rows.schema)


def conform(df: DataFrame, schema, defaults: dict | None = None) -> DataFrame:
    """Rows shaped to a table's schema: columns cast, omitted columns take their defaults."""
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            value = F.col(f.name).cast(f.dataType)
        else:
            value = F.lit(defaults.get(f.name)).cast(f.dataType)
        cols.append(value.alias(f.name))
    return df.select(*cols)


def append_rows(spark: SparkSession, df: DataFrame, path: str, schema, defaults: dict | None = None,
                batch_id: str | None = None) -> int:
    """Append rows to a batch store after conforming them; returns the number appended."""
    batch_id = append_batch(conform(df, schema, defaults), path, batch_id)
    return read_batch(spark, path, batch_id, schema).count()


def write_snapshot(spark: SparkSession, df: DataFrame, table_path: str) -> str:
    """Write a new snapshot of a table and publish it as the current one."""
    snap = f"{table_path}/snapshot={new_batch_id()}"
    df.write.mode("errorifexists").parquet(snap)
    publish(spark, table_path, snap)
    return snap


def publish(spark: SparkSession, name: str, target: str) -> None:
    """Make ``target``, usually a finished folder, what readers of ``name`` find."""
    (spark.createDataFrame([(target,)], "path string").coalesce(1)
     .write.mode("overwrite").text(f"{name}/_current"))


def published(spark: SparkSession, name: str) -> str | None:
    """What was last published under ``name``, or None."""
    if not path_exists(spark, f"{name}/_current/_SUCCESS"):
        return None
    return spark.read.text(f"{name}/_current").first()[0]


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The published snapshot of a snapshot table."""
    return spark.read.parquet(published(spark, table_path))


def export_csv(df: DataFrame, path: str) -> None:
    """CSV files with one header line; NULL as an empty field, quotes escaped."""
    (df.write.mode("errorifexists").option("header", True)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
     .option("nullValue", "").option("emptyValue", "\"\"")
     .option("escape", "\"").csv(path))


def read_csv_text(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read CSV files back with every column as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (spark.read.schema(schema).option("header", True).option("escape", "\"")
            .option("multiLine", True).csv(path))


def fingerprint(spark: SparkSession, paths) -> str:
    """A short digest of the paths' sizes and modification times (for reuse of derived results)."""
    import hashlib
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        summary = fs.getContentSummary(p)
        status = fs.getFileStatus(p)
        parts.append(f"{path}|{summary.getLength()}|{summary.getFileCount()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]
