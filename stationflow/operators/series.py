"""Skew-proof per-series windows: time chunks with a halo of earlier rows.

A per-station window needs every row of the station in one task.  To keep a
station that holds a large share of all rows from landing in one task, the
series is cut into time chunks (a station-day by default).  Each chunk is
evaluated in its own partition together with a *halo*: copies of the
``lookback`` rows that precede the chunk in the station's series.  Lags and
trailing frames that look back at most ``lookback`` rows are then exact,
and no task holds more than one chunk plus its halo.

Row positions come from per-chunk counts: a small table (one row per
station and chunk) gives each chunk's offset in its series, so every row's
position is ``offset + rank within the chunk``.  A chunk's halo rows come
from the chunks just before it (several, when those are short).

Unbounded look-backs (forward fill) use a different two-level scheme: the
last non-NULL value of each chunk is carried across chunks on the small
table and combined with a fill inside the chunk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _day(order: str) -> Column:
    return F.to_date(F.col(order))


def _week(order: str) -> Column:
    return F.to_date(F.date_trunc("week", F.col(order)))


# Look-backs longer than this many rows use week chunks, so that a chunk's
# halo stays small next to the chunk itself (a day holds ~96 polls).
DAY_CHUNK_MAX_LOOKBACK = 48


def since(start: DataFrame, lookback: int) -> Column:
    """The condition on ``_chunk`` that chunks with rows from the one time in ``start`` on meet."""
    name = start.columns[0]
    return F.col("_chunk") >= start.select(chunk_for(lookback)(name).alias(name)).scalar()


def chunk_for(lookback: int) -> Callable[[str], Column]:
    return _day if lookback <= DAY_CHUNK_MAX_LOOKBACK else _week


def chunk_offsets(df: DataFrame, key: str, lookback: int, only: DataFrame | Column | None = None) -> DataFrame:
    """Per (key, chunk): row count, offset in the series and the later chunks that need its rows.

    A later chunk ``t`` needs this chunk's rows when this chunk ends within
    ``lookback`` rows of ``t``'s start.  ``only`` names the chunks that are
    wanted, by key and ``_chunk`` or by a condition on ``_chunk``; chunks that are
    neither wanted nor needed are left out.
    """
    counts = df.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    wanted = F.lit(True)
    if isinstance(only, Column):
        wanted = only
    elif only is not None:
        counts = counts.join(only.select(key, "_chunk", F.lit(True).alias("_wanted")).distinct(), [key, "_chunk"], "left")
        wanted = F.col("_wanted").isNotNull()
    if only is not None:
        counts, wanted = counts.withColumn("_mine", wanted), F.col("_mine")
    w = Window.partitionBy(key).orderBy("_chunk")
    before = F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.withColumn("_start", before)
    following = F.collect_list(F.struct(F.col("_chunk").alias("c"), F.col("_start").alias("s"), wanted.alias("w"))).over(
        w.rowsBetween(1, max(lookback, 1)))
    end = F.col("_start") + F.col("_n") - 1
    offsets = offsets.withColumn("_targets", F.filter(following, lambda t: t["w"] & (t["s"] - lookback <= end)))
    if only is None:
        return offsets
    return offsets.where(wanted | (F.size("_targets") > 0))


def _orders(order) -> list:
    return [order] if isinstance(order, str) else list(order)


def with_chunk(df: DataFrame, order="timestamp", chunk: Callable[[str], Column] = _day) -> DataFrame:
    """Adds the time chunk ``_chunk``; day chunks already on the rows are reused."""
    if "_chunk" in df.columns and chunk is _day:
        return df
    return df.withColumn("_chunk", chunk(_orders(order)[0]))


def with_positions(df: DataFrame, key: str = "station_id", order="timestamp", lookback: int = 24,
                   chunk: Callable[[str], Column] = _day, only: DataFrame | Column | None = None) -> DataFrame:
    """Adds ``_chunk``, the row's series position ``_g`` and its chunk's offsets and targets."""
    c = with_chunk(df, order, chunk)
    rank = F.row_number().over(Window.partitionBy(key, "_chunk").orderBy(*_orders(order)))
    if only is not None:
        if isinstance(only, DataFrame):
            only = with_chunk(only.drop("_chunk"), order, chunk)
        needed = c.join(chunk_offsets(c, key, lookback, only), [key, "_chunk"])
        return needed.withColumn("_g", F.col("_start") + rank - 1)
    offsets = chunk_offsets(c, key, lookback)
    ranked = c.withColumn("_r", rank)
    return (ranked.join(offsets, [key, "_chunk"], "inner")
            .withColumn("_g", F.col("_start") + F.col("_r") - 1).drop("_r"))


def chunked_window(df: DataFrame, build: Callable[[list, list], dict], lookback: int,
                   key: str = "station_id", order="timestamp",
                   chunk: Callable[[str], Column] | None = None, only: DataFrame | Column | None = None) -> DataFrame:
    """Evaluate window columns per time chunk, exactly, with a ``lookback``-row halo.

    ``build(partition_cols, order_cols)`` returns ``{name: Column}`` built on
    ``Window.partitionBy(*partition_cols).orderBy(*order_cols)``; its frames
    must look back at most ``lookback`` rows (lags up to ``lookback``,
    trailing frames up to ``lookback + 1`` rows) and never forward.
    Chunks are days, or weeks for look-backs over 48 rows.

    ``only`` restricts the work to some chunks and what they look back to: the
    chunks of the keys and times it holds, or those that meet its condition on
    ``_chunk``.  All rows of these chunks are returned.
    """
    chunk = chunk or chunk_for(lookback)
    cols = [c for c in df.columns if c != "_chunk"]
    pos = with_positions(df, key, order, lookback, chunk, only)
    mine = pos if only is None else pos.where("_mine")
    own = mine.select(*cols, "_g", F.col("_chunk").alias("_target"), F.lit(True).alias("_own"))
    tail = pos.where(F.col("_g") >= F.col("_start") + F.col("_n") - lookback)
    halo = (tail.select(*cols, "_g", F.explode("_targets").alias("_t"))
            .where(F.col("_g") >= F.col("_t.s") - lookback)
            .select(*cols, "_g", F.col("_t.c").alias("_target"), F.lit(False).alias("_own")))
    features = build([key, "_target"], ["_g"])
    return (own.unionByName(halo).withColumns(features)
            .where("_own").drop("_g", "_target", "_own"))


def chunked_forward_fill(df: DataFrame, columns, key: str = "station_id", order="timestamp",
                         chunk: Callable[[str], Column] = _day) -> DataFrame:
    """Carry the last non-NULL value forward per series, exact and skew-proof.

    Inside a chunk a running ``last(ignorenulls)`` fills; across chunks the
    last non-NULL value of each chunk is carried forward on the small
    per-chunk table and fills what the chunk itself cannot.
    """
    orders = _orders(order)
    had_chunk = "_chunk" in df.columns
    c = with_chunk(df, order, chunk)
    pos = F.struct(*[F.col(o) for o in orders])
    per_chunk = c.groupBy(key, "_chunk").agg(*[
        F.max_by(F.col(x), F.when(F.col(x).isNotNull(), pos)).alias(f"_lastv_{x}") for x in columns])
    w_prev = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(key, "_chunk", *[
        F.last(F.col(f"_lastv_{x}"), ignorenulls=True).over(w_prev).alias(f"_carry_{x}") for x in columns])
    w_in = Window.partitionBy(key, "_chunk").orderBy(*orders).rowsBetween(Window.unboundedPreceding, 0)
    filled = c.withColumns({x: F.last(F.col(x), ignorenulls=True).over(w_in) for x in columns})
    out = (filled.join(carried, [key, "_chunk"], "left")
           .withColumns({x: F.coalesce(F.col(x), F.col(f"_carry_{x}")) for x in columns})
           .drop(*[f"_carry_{x}" for x in columns]))
    return out if had_chunk else out.drop("_chunk")
