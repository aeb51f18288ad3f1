"""SimHash fingerprints of documents, and search within a Hamming radius.

Every pair of neighbouring words is a term.  Its 64-bit hash votes on each bit
of the fingerprint, for one or for zero, with the weight of the term; the sign
of the sum decides the bit.  Texts that share most terms differ in few bits.

Votes are counted 21 bits apart, three to a long, so a document costs 22 sums
instead of 64.  A long text is counted in parts that cannot overflow a lane.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.stored import stored

LANE = 21
LANES = 1 | 1 << LANE | 1 << 2 * LANE
#: Terms per part and the largest weight of a term: their product fits a lane.
PART_TERMS = 1 << 16
MOST_WEIGHT = 31
#: Longer words are cut into pieces of eight characters.
LONG_WORD = 24


def likeness(one: Column, other: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(one.bitwiseXOR(other)) / 64


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def simhash(texts: DataFrame, text: str, key: list[str]) -> DataFrame:
    """One row per distinct ``key`` with the ``fingerprint`` (long) of its ``text``.

    The key must determine the text.  A text of one word has that word as its
    term, a null, empty or blank text the empty word.
    """
    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r")), r"[ \t\n\x0B\f\r]+")
    texts = texts.select(*key, words.alias("whole"))
    # A text without blanks is one long word; cut up, an edit changes only some of its terms.
    pieces = F.flatten(F.transform("whole", lambda w: F.when(
        F.length(w) > LONG_WORD, F.regexp_extract_all(w, F.lit("(?s).{1,8}"), F.lit(0))).otherwise(F.array(w))))
    long_word = F.exists("whole", lambda w: F.length(w) > LONG_WORD)
    terms = texts.select(*key, F.when(long_word, pieces).otherwise(F.col("whole")).alias("words")).select(
        *key, "words", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - 2, F.lit(0)))).alias("at"))
    one, other = F.get("words", F.col("at")), F.coalesce(F.get("words", F.col("at") + 1), F.lit(""))
    terms = terms.select(*key, F.floor(F.col("at") / PART_TERMS).alias("part"), F.xxhash64(one, other).alias("hash"),
                         F.greatest(F.least(F.length(one) + F.length(other), F.lit(MOST_WEIGHT)), F.lit(1)).cast("long").alias("weight"))
    lanes = [F.sum(F.shiftrightunsigned("hash", k).bitwiseAND(F.lit(LANES)) * F.col("weight")).alias(f"lane{k}") for k in range(LANE)]
    top = F.sum(F.shiftrightunsigned("hash", 63) * F.col("weight")).alias("lane63")
    parts = terms.groupBy(*key, "part").agg(*lanes, top, F.sum("weight").alias("weight"))
    votes = [F.sum(F.shiftrightunsigned(f"lane{bit % LANE}", bit // LANE * LANE).bitwiseAND(F.lit((1 << LANE) - 1))) for bit in range(63)]
    votes.append(F.sum("lane63"))
    sums = parts.groupBy(*key).agg(F.sum("weight").alias("weight"), *[v.alias(f"bit{k}") for k, v in enumerate(votes)])
    fingerprint = F.lit(0).cast("long")
    for k in range(64):
        value = (1 << k) if k < 63 else -(1 << 63)
        fingerprint = fingerprint.bitwiseOR(F.when(F.col(f"bit{k}") * 2 > F.col("weight"), F.lit(value)).otherwise(F.lit(0)).cast("long"))
    return sums.select(*key, fingerprint.alias("fingerprint"))


def within_radius(queries: DataFrame, table: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """All pairs ``query``, ``fingerprint`` of distinct fingerprints at most ``radius`` bits apart.

    Both tables have ``fingerprint`` (long).  The 64 bits are cut into ``blocks``; a
    pair within the radius agrees in at least ``blocks - radius`` whole blocks.
    For every such choice of blocks there is one table keyed by their bits, so
    equi-joins find every pair, and no other pairs survive the bit count.
    """
    if not 0 <= radius < blocks:
        raise ValueError("radius must be below the number of blocks")
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum((1 << high) - (1 << low) for low, high in chosen)
             for chosen in combinations(list(zip(edges[:-1], edges[1:], strict=True)), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def permuted(rows: DataFrame, name: str) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(k).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("bits"))
                            for k, m in enumerate(signed)])
        return rows.select("fingerprint").distinct().select(F.col("fingerprint").alias(name), F.explode(entries).alias("key"))

    a, b = permuted(queries, "query"), permuted(table, "found")
    near = a.join(b, (a["key"]["table"] == b["key"]["table"]) & (a["key"]["bits"] == b["key"]["bits"])
                  & (F.bit_count(F.col("query").bitwiseXOR(F.col("found"))) <= radius))
    return near.select("query", F.col("found").alias("fingerprint")).distinct()


def with_next(docs: DataFrame, buckets: int) -> DataFrame:
    """``docs`` with ``bucket`` and ``place``, such that the next document by ``doc_id`` is at the next place of the bucket.

    Documents are dealt into ranges of ids.  The first documents of each range
    also stand, marked ``extra``, at the end of the range before it, and those of
    the first range at the end of the last.  Null ids come last.
    """
    points = [k / buckets for k in range(buckets)]
    starts = docs.agg(F.array_sort(F.array_distinct(F.concat(
        F.array(F.min("doc_id")), F.percentile_approx("doc_id", points, 100 * buckets))))).scalar()
    steps = [1 << k for k in reversed(range(buckets.bit_length() + 1))]
    rows = docs.withColumn("starts", starts)
    # Binary search: how many ranges start at or below the id.
    found = F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), lambda at, step: F.when(
        F.get("starts", at + step - 1) <= F.col("doc_id"), at + step).otherwise(at))
    rows = rows.withColumn("bucket", F.when(F.col("doc_id").isNull(), F.size("starts")).otherwise(found))
    first = F.get("starts", F.col("bucket") - 1) == F.col("doc_id")
    before = F.when(F.col("bucket") > 1, F.col("bucket") - 1).otherwise(F.size("starts"))
    own = F.struct(F.col("bucket"), F.lit(False).alias("extra"))
    copies = F.when(first, F.array(own, F.struct(before.alias("bucket"), F.lit(True).alias("extra")))).otherwise(F.array(own))
    rows = rows.withColumn("copy", F.explode(copies)).withColumns({"bucket": F.col("copy.bucket"), "extra": F.col("copy.extra")})
    order = Window.partitionBy("bucket").orderBy("extra", F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return rows.drop("starts", "copy").withColumns({"place": F.row_number().over(order), "next_text": F.lead("text").over(order)})


def compare_edits(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """How well fingerprints recognise an edited text, for every document.

    Takes ``doc_id`` and ``text``.  The edited text has the last quarter of the
    characters replaced by the first as many of the next document (the first
    one follows the last).  Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint`` and ``edited_fingerprint`` (long), and ``near_edited`` and
    ``near_next``, the likeness to the edited text and to the next document.

    Null texts count as empty.  Rows that share a ``doc_id`` follow each other in a
    fixed order; null ids come last.
    """
    buckets = buckets or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(docs, buckets).withColumn("n_chars", F.length("text").cast("long"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.col("n_chars").cast("int") - quarter),
                      F.substr(F.coalesce("next_text", F.lit("")), F.lit(1), quarter))
    rows = rows.withColumn("edited", edited).withColumn("edited_sha256", F.sha2("edited", 256))
    key = ["bucket", "place", "extra", "doc_id", "n_chars", "edited_sha256"]
    versions = rows.select(*key, F.explode(F.array(
        F.struct(F.lit(False).alias("is_edited"), F.col("text")), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))).alias("v"))
    prints = simhash(versions.select(*key, "v.*"), "text", [*key, "is_edited"])
    both = prints.groupBy(*key).agg(F.max(F.when(~F.col("is_edited"), F.col("fingerprint"))).alias("fingerprint"),
                                    F.max(F.when(F.col("is_edited"), F.col("fingerprint"))).alias("edited_fingerprint"))
    following = F.lead("fingerprint").over(Window.partitionBy("bucket").orderBy("place"))
    return both.withColumn("next", F.coalesce(following, "fingerprint")).where(~F.col("extra")).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"))


def count_near(prints: DataFrame, queries: Column, radius: int = 3) -> DataFrame:
    """Adds ``n_near`` to rows where ``queries`` holds: documents within ``radius`` bits, itself included; else null."""
    prints = stored(prints, "fingerprints")
    counts = prints.groupBy("fingerprint").agg(F.count("*").alias("n"))
    pairs = within_radius(prints.where(queries), counts, radius)
    near = pairs.join(counts, "fingerprint").groupBy(F.col("query").alias("fingerprint")).agg(F.sum("n").alias("n_near"))
    return prints.join(near, "fingerprint", "left").withColumn("n_near", F.when(queries, F.col("n_near")))
