"""Mix sources to token targets by entropy balancing.

Every document gets a rate: how often the mix should take it, between 0 and a
limit.  Among all rates that meet each source's token target, entropy balancing
takes those closest to the documents' base rates in relative entropy, counted
per token.  The solution tilts the odds of every base rate by one factor
``exp(tilt)`` per source, and the tilts solve a convex dual problem: Newton steps
on sums over the documents, all sources at once.

Rates then become whole copies.  Along the documents of a source in order of
size, each document takes as many copies as the running sum of rates passes whole
numbers.  Neighbours have nearly equal sizes, so what one rounds away the next
makes up, and a source's tokens land near its target.  The running sums come
from sums per cell of a source (a narrow range of sizes, dealt over
``CELL_PARTS``), so a source with a third of all documents is never one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.stored import packed, stored

WORD_GAP = r"[ \t\n\x0B\f\r]+"
CELL_PARTS = 32
#: Rates are summed as whole multiples of 1 / UNIT, so reruns round alike.
UNIT = 1 << 30


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; null counts as none."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.lit(0)).otherwise(F.size(F.split(trimmed, WORD_GAP))).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, limit: int) -> DataFrame:
    """Token target of each source: ``source``, ``source_size``, ``target``.

    Sources in code point order, null last, take ``weights`` in turn and divide
    ``share`` times all tokens.  No target exceeds ``limit`` times its source;
    the excess goes to the others by weight.  The sources that stop at the
    limit are those with the lowest size for their weight, so one running sum
    in that order finds them.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    sources = sources.withColumns({"weight": turn, "most": F.col("source_size") * limit})
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("most").over(before), F.lit(0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    sources = sources.withColumn("level", level)
    # The first source that stays below its limit fixes the level for all after it.
    below = F.min(F.when(F.col("level") * F.col("weight") < F.col("most"), F.struct(F.col("most") / F.col("weight"), "level"))).over(everything)
    return sources.select("source", "source_size", F.when(
        below.isNull() | (F.col("most") <= below["level"] * F.col("weight")), F.col("most").cast("double"))
        .otherwise(below["level"] * F.col("weight")).alias("target"))


def balance(groups: DataFrame, limit: int, tolerance: float = 1e-9, most_steps: int = 60) -> DataFrame:
    """The tilt of each source: ``source`` and ``tilt`` (null where the target is the limit or nothing).

    ``groups`` has ``source``, ``target``, ``source_size``, ``base`` (a base rate
    between 0 and ``limit``) and ``tokens``, the tokens with that base rate.
    """
    open_ = (F.col("target") > 0) & (F.col("target") < F.col("source_size") * limit)
    groups = stored(groups.where(open_), "mix_groups")
    tilts = groups.select("source").distinct().withColumn("tilt", F.lit(0.0))
    for _ in range(most_steps):
        rate = tilted(F.col("base"), F.col("tilt"), limit)
        gap = F.sum(F.col("tokens") * rate) - F.first("target")
        slope = F.sum(F.col("tokens") * rate * (1 - rate / limit))
        step = F.greatest(F.lit(-2.0), F.least(F.lit(2.0), gap / slope))
        tilts = stored(_with_source(groups, tilts).groupBy("source").agg(
            (F.first("tilt") - step).alias("tilt"), F.abs(step).alias("step")), "mix_tilts")
        if (tilts.agg(F.max("step")).first()[0] or 0) <= tolerance:
            break
        tilts = tilts.drop("step")
    return tilts.select("source", "tilt")


def tilted(base: Column, tilt: Column, limit: int) -> Column:
    """The base rate with its odds against the limit multiplied by ``exp(tilt)``."""
    return F.lit(float(limit)) / (1 + (F.lit(float(limit)) - base) / base * F.exp(-tilt))


def _with_source(rows: DataFrame, facts: DataFrame, how: str = "inner", also: Sequence[str] = ()) -> DataFrame:
    """Join what is known of each source (and of the columns ``also``); a null source meets a null source."""
    facts = facts.withColumnsRenamed({c: f"its_{c}" for c in ("source", *also)})
    on = F.col("source").eqNullSafe(F.col("its_source"))
    for c in also:
        on &= F.col(c) == F.col(f"its_{c}")
    return rows.join(facts, on, how).drop("its_source", *[f"its_{c}" for c in also])


def _key() -> Column:
    return F.xxhash64("doc_id", "text", "source")


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, limit: int = 2,
                base: Column | None = None) -> DataFrame:
    """How often a mix takes each document, one row per row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns ``doc_id``, ``source``, ``mix_key`` (a hash of the row), ``size`` (words),
    ``source_size``, ``target`` (both of the document's source) and ``copies`` (0 to
    ``limit``).  ``base`` gives documents other base rates than 1, above 0 and below
    ``limit``.  Null texts have no words; a null source is a source like any other.
    Equal rows are interchangeable: together they always take as many copies.
    """
    base = F.lit(1.0) if base is None else F.coalesce(base.cast("double"), F.lit(1.0))
    rows = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _key().alias("mix_key"),
                              base.alias("base")), "mix_sizes")
    targets = stored(source_targets(rows, weights, share, limit), "mix_targets")
    groups = rows.groupBy("source", "base").agg(F.sum("size").alias("tokens"))
    tilts = balance(_with_source(groups, targets), limit)
    rows = _with_source(rows, _with_source(targets, tilts, "left"))
    rate = F.when(F.col("target") <= 0, 0.0).when(F.col("tilt").isNull(), float(limit)).otherwise(tilted(F.col("base"), F.col("tilt"), limit))
    rows = rows.withColumns({
        "units": F.round(rate * UNIT).cast("long"),
        "range": F.floor(F.log2(F.col("size") + 1.0) * 16), "part": F.pmod("mix_key", F.lit(CELL_PARTS))})
    rows = _running(rows, "units", "upto")
    half = UNIT // 2
    rows = stored(rows.withColumn("copies", F.expr(f"(upto + {half}) div {UNIT} - (upto - units + {half}) div {UNIT}")), "mix_copies")
    # What the largest documents leave open is made up by the smallest, one copy each.
    missing = rows.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("missing"))
    rows = _with_source(rows, missing)
    can = (F.col("size") > 0) & F.when(F.col("missing") > 0, F.col("copies") < limit).otherwise(F.col("copies") > 0)
    rows = _running(rows.withColumn("spare", F.when(can, F.col("size")).otherwise(0)), "spare", "upto")
    change = F.when(can & (F.col("upto") <= F.abs("missing")), F.signum("missing")).otherwise(0)
    return rows.select("doc_id", "source", "mix_key", "size", "source_size", "target", (F.col("copies") + change).cast("int").alias("copies"))


def _running(rows: DataFrame, value: str, name: str) -> DataFrame:
    """Running sum of ``value`` along each source by size, from sums per cell and sums within cells."""
    cell = ("source", "range", "part")
    before = Window.partitionBy("source").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy(*cell).agg(F.sum(value).alias("sum")).select(*cell, F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy(*cell).orderBy("size", "mix_key").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn(name, F.sum(value).over(within))
    return _with_source(rows, cells, also=cell[1:]).withColumn(name, F.col(name) + F.col("offset")).drop("offset")


def take_copies(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mix itself: every row of ``docs`` as many times as ``mix_sources(docs)`` takes it.

    Rows equal in id, text and source share their copies as evenly as possible.
    """
    copies = mix.groupBy("mix_key").agg(F.sum("copies").alias("all_copies"), F.count("*").alias("rows")).where("all_copies > 0")
    rows = docs.select(packed(docs).alias("row"), _key().alias("mix_key")).join(copies, "mix_key")
    place = F.row_number().over(Window.partitionBy("mix_key").orderBy(F.xxhash64("row")))
    own = F.floor((F.col("all_copies") + F.col("rows") - place) / F.col("rows")).cast("int")
    return rows.withColumn("own", own).where("own > 0").select("row", F.explode(F.sequence(F.lit(1), "own"))).select("row.*")
