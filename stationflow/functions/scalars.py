"""One-row aggregates used as values in row expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add every column of a one-row aggregate to ``df`` as a scalar subquery.

    All values come from one subquery that returns them as a struct, so the
    aggregate runs once; there is no join with the rows.
    """
    values = one_row.select(F.struct(*one_row.columns).alias("values")).scalar()
    return df.withColumns({c: values[c] for c in one_row.columns})


def from_time(df: DataFrame, start: DataFrame, column: str = "timestamp") -> DataFrame:
    """The rows of ``df`` from the one time in ``start`` on.

    ``start`` is one row with one column: such a subquery reaches the Parquet scan
    as a filter, which a value packed with others doesn't.
    """
    return df.where(F.col(column) >= start.scalar())


def naive_time(value) -> Column:
    """A TIMESTAMP_NTZ literal from text or a naive ``datetime``, read as UTC wall time.

    Going through ISO text keeps the value exact whatever the time zone of
    the Python process or the session.
    """
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("timestamp_ntz")
