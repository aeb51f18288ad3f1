"""Shards of bounded size by extendible hashing.

Every document has a 64-bit hash.  The directory starts with one bucket for all
documents; a bucket over the byte limit splits in two on the next bit of the
hash, and only such buckets split, until all fit.  Adding documents later
splits the buckets that outgrow the limit and leaves every other shard as it is.

The directory is found from byte sums per hash prefix, ``STEP_BITS`` bits at a
time, so each pass over the documents reads only hashes and lengths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.stored import packed, stored

STEP_BITS = 10
HASH_BITS = 60


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - bits)


def assign_shards(docs: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """Each document's shard: ``doc_id``, ``n_bytes``, ``shard``, ``depth``, ``shard_bytes``.

    ``shard`` is the hash prefix in bits that all its documents share (empty if
    everything fits one shard).  A document that alone exceeds ``max_bytes`` is
    a shard of its own, named by its whole hash.  Rows equal in id and text
    share a hash, which no bit can split: where they exceed the limit together,
    they are cut into numbered parts.  Null texts count as empty.
    """
    return _assigned(docs, max_bytes).drop("hash")


def _row_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _assigned(docs: DataFrame, max_bytes: int) -> DataFrame:
    rows = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        _row_hash().alias("hash")), "shard_sizes")
    fits = F.col("n_bytes") <= max_bytes
    found, pending, start = [], rows.where(fits), 0
    while start < HASH_BITS:
        level = stored(_directory(pending, start, max_bytes), "shard_directory")
        found.append(level)
        start += STEP_BITS
        full = level.where("depth is null").select("cell")
        if full.isEmpty():
            break
        pending = pending.withColumn("cell", _prefix(start)).join(full, "cell", "left_semi").drop("cell")
    placed = rows.withColumns({"depth": F.lit(None).cast("int"), "shard_bytes": F.lit(None).cast("long")})
    for k, level in enumerate(found):
        level = level.where("depth is not null").select("cell", F.col("depth").alias("d"), F.col("bytes").alias("b"))
        placed = (placed.withColumn("cell", F.when(fits & F.col("depth").isNull(), _prefix((k + 1) * STEP_BITS)))
                  .join(level, "cell", "left")
                  .withColumns({"depth": F.coalesce("depth", "d"), "shard_bytes": F.coalesce("shard_bytes", "b")}).drop("cell", "d", "b"))
    bits = F.lpad(F.bin("hash"), 64, "0")
    whole = placed.where("depth is not null").select(
        "hash", "doc_id", "n_bytes", F.substr(bits, F.lit(1), F.col("depth")).alias("shard"), "depth", "shard_bytes")
    # What no bit can split: single long documents, and equal rows that exceed the limit together.
    running = Window.partitionBy("hash").orderBy("n_bytes").rowsBetween(Window.unboundedPreceding, -1)
    rest = placed.where("depth is null").withColumn("part", F.when(
        fits, F.floor(F.count("*").over(running) / F.greatest(F.floor(F.lit(max_bytes) / F.greatest("n_bytes", F.lit(1))), F.lit(1))))
        .otherwise(F.count("*").over(running)))
    rest = rest.select("hash", "doc_id", "n_bytes", F.concat_ws("-", bits, F.col("part").cast("string")).alias("shard"), F.lit(64).alias("depth"),
                       F.sum("n_bytes").over(Window.partitionBy("hash", "part")).alias("shard_bytes"))
    return whole.unionByName(rest)


def _directory(rows: DataFrame, start: int, max_bytes: int) -> DataFrame:
    """For each hash prefix of ``start + STEP_BITS`` bits the first depth at which its bucket fits, or null."""
    cells = rows.groupBy(_prefix(start + STEP_BITS).alias("cell")).agg(F.sum("n_bytes").alias("bytes"))
    levels = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(0), F.lit(STEP_BITS))).alias("up"))
    levels = levels.withColumn("bucket", F.expr("shiftrightunsigned(cell, up)"))
    sizes = levels.withColumn("bytes", F.sum("bytes").over(Window.partitionBy("up", "bucket")))
    depth = F.lit(start + STEP_BITS) - F.col("up")
    fits = F.col("bytes") <= max_bytes
    return sizes.groupBy("cell").agg(F.min(F.when(fits, depth)).cast("int").alias("depth"), F.max(F.when(fits, F.col("bytes"))).alias("bytes"))


def write_shards(docs: DataFrame, path: str, max_bytes: int = 64 << 20) -> DataFrame:
    """Write every row below ``path`` in the folder of its shard, one file a shard; returns the assignment.

    A column ``shard`` of ``docs`` gives way to the folder's.  Rows equal in id and
    text may lie in different shards, each row in one.
    """
    place = F.row_number().over(Window.partitionBy("hash").orderBy("hash")).alias("place")
    shards = stored(_assigned(docs, max_bytes).select("*", place), "shards")
    rows = docs.drop("shard").select(packed(docs.drop("shard")).alias("row"), _row_hash().alias("hash")).select("*", place)
    rows = rows.join(shards.select("hash", "place", "shard"), ["hash", "place"])
    rows.repartition("shard").select("row.*", "shard").write.partitionBy("shard").parquet(path)
    return shards.drop("hash", "place")
