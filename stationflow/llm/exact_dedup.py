"""Exact duplicates among whole texts, whatever the size of a group of copies.

A text whose digest occurs once has no copy, so only texts whose digest repeats
are compared.  Their copies are combined in three steps, each of which groups
by the text itself, so that two texts with one digest are never taken for equal:

1. every task combines the copies it reads, before anything is shuffled;
2. copies meet in salted groups, as many a digest as its number of copies asks for;
3. one winner a salted group is left, and the winners of a text are combined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.stored import stored

#: Copies that meet in one salted group; a digest with more is dealt over several.
GROUP_ROWS = 5000


def sha256(text: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of a text in UTF-8."""
    return F.sha2(text, 256)


def mark_exact_copies(docs: DataFrame, normalise: Callable[[Column], Column] | None = None,
                      digest: Callable[[Column], Column] = sha256, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Which documents have equal texts, and which one of them stays.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``keep_id`` (the largest ``doc_id`` with this text),
    ``group_size`` (rows with this text), ``kept`` and ``digest``.

    ``normalise`` changes a text before it is compared; by default texts are
    compared as they are.  Null counts as the empty text.  A null ``doc_id`` is
    smaller than any other: such a row stays only if no row with its text has an
    id.  Rows that share text and ``doc_id`` stay or go together.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    text = normalise(text) if normalise else text
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn("digest", digest(F.col("text")))

    seen = stored(rows.groupBy("digest").agg(F.count("*").alias("n_rows"), F.max("doc_id").alias("doc_id")), "text_digests")
    single = seen.where("n_rows = 1").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")

    salts = F.ceil(F.col("n_rows") / group_rows).cast("int")
    repeated = seen.where("n_rows > 1").select("digest", salts.alias("salts"))
    copies = stored(rows.join(repeated, "digest").withColumn("salt", F.pmod(F.xxhash64("doc_id"), "salts").cast("int")), "text_copies")
    winners = copies.groupBy("digest", "salt", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"), F.first("salts").alias("salts"))
    groups = winners.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.first("salts").alias("salts"))
    groups = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))).drop("salts")
    grouped = copies.join(groups, ["digest", "salt", "text"]).select("doc_id", "keep_id", "group_size", "digest")
    return single.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
