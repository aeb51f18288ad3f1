"""Trip records: declared text schema, time parsing and one row per ride.

Trip files are monthly CSVs (often inside ZIP archives).  Every column is read
as text so that ids such as ``1043.10`` keep their trailing zero; times are
parsed afterwards.  ZIP archives cannot be split, so each archive is one
task that streams its CSV members in chunks; archives that cannot be opened
are reported instead of failing the job.
"""

from __future__ import annotations

import io
import zipfile
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRIP_COLUMNS = ["ride_id", "rideable_type", "started_at", "ended_at", "start_station_name",
                "start_station_id", "end_station_name", "end_station_id", "start_lat", "start_lng",
                "end_lat", "end_lng", "member_casual"]
TRIP_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TRIP_COLUMNS])
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSS]"


def parse_trip_time(c) -> F.Column:
    """``YYYY-MM-DD HH:MM:SS`` with an optional fraction (kept to the millisecond)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_timestamp(col, F.lit(TIME_FORMAT)).cast("timestamp_ntz")


def _blank_to_null(c: str) -> F.Column:
    return F.when(F.col(c) != "", F.col(c))


def unique_rides(trips: DataFrame) -> DataFrame:
    """One row per ``ride_id``; repeated rows of a ride are identical copies."""
    return trips.dropDuplicates(["ride_id"])


def normalize_trips(trips: DataFrame) -> DataFrame:
    """Parsed times, ids and names copied exactly (empty text becomes NULL), one row per ride."""
    return parse_trips(unique_rides(trips))


def parse_trips(trips: DataFrame) -> DataFrame:
    """As :func:`normalize_trips`, but with copies of a ride, for results that copies don't change."""
    return trips.select(
        "ride_id", "rideable_type",
        parse_trip_time("started_at").alias("started_at"),
        parse_trip_time("ended_at").alias("ended_at"),
        _blank_to_null("start_station_id").alias("start_station_id"),
        _blank_to_null("start_station_name").alias("start_station_name"),
        _blank_to_null("end_station_id").alias("end_station_id"),
        _blank_to_null("end_station_name").alias("end_station_name"),
        "member_casual")


def read_trip_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read unpacked trip CSV files with every column as text."""
    return (spark.read.schema(TRIP_TEXT_SCHEMA).option("header", True)
            .option("enforceSchema", False).csv(path))


def scan_trip_archives(spark: SparkSession, pattern: str, chunk_rows: int = 200_000) -> DataFrame:
    """Rows of every ``*.csv`` member of every ZIP archive as text, with ``archive`` and ``error``.

    Spark reads the archives, so they may be in any storage it reaches; a path
    without files raises an error.  An archive is one row of at most 2 GB while
    it is read; unpack larger ones and use :func:`read_trip_csv`.  Columns are
    selected by header name: extra ones are ignored, missing ones are NULL.  An
    archive that is not readable gives one row with nothing but these two columns.
    """
    def read(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    archive = zipfile.ZipFile(io.BytesIO(content))
                    bad = archive.testzip()
                    error = bad and f"corrupt member {bad}"
                except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError) as exc:
                    error = f"{type(exc).__name__}: {exc}"
                if error:
                    yield pd.DataFrame([{"archive": path, "error": error}]).reindex(columns=columns).astype(object).replace({float("nan"): None})
                    continue
                for member in archive.namelist():
                    if not member.lower().endswith(".csv") or member.startswith("__MACOSX"):
                        continue
                    with archive.open(member) as fh:
                        for chunk in pd.read_csv(fh, dtype=str, keep_default_na=False, chunksize=chunk_rows):
                            rows = chunk.reindex(columns=TRIP_COLUMNS).astype(object)
                            yield rows.where(rows.notna() & (rows != ""), None).assign(archive=path, error=None)

    columns = [*TRIP_COLUMNS, "archive", "error"]
    files = spark.read.format("binaryFile").load(pattern).select("path", "content")
    return files.mapInPandas(read, ", ".join(f"{c} string" for c in columns))


def read_trip_archives(spark: SparkSession, pattern: str, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Trip rows of the readable archives, and ``archive`` and ``error`` of the others.

    Each archive is read once: its rows are stored below ``out_path`` and read back.
    """
    scanned = scan_trip_archives(spark, pattern)
    scanned.write.parquet(f"{out_path}/rows")
    rows = spark.read.schema(scanned.schema).parquet(f"{out_path}/rows")
    return rows.where("error is null").select(*TRIP_COLUMNS), rows.where("error is not null").select("archive", "error")
