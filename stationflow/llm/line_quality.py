"""Quality rules for documents: word statistics, and lines that a host repeats over many documents.

A line that stands in more than a few of a host's documents is boilerplate, however
many documents the host has.  Lines are hashed in normal form, together with
their host, and counted once per document; those above the limit are taken
out, and a document of which too little is left is rejected.  The lines of all
texts meet the frequent ones by hash, and each hash is dealt over ``PARTS``, so a
line that a large host puts everywhere is never one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.stored import stored

BLANKS = " \t\n\x0b\f\r"
GAP = r"[ \t\n\x0B\f\r]+"
RUN = 5
PARTS = 16


def word_statistics(docs: DataFrame) -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` to a table with ``text``.

    ``n_symbols`` counts ``#*$%&|<>``; ``n_dup_lines`` lines with a word that equal an
    earlier line; ``n_repeat_words`` words in runs of five that occur twice or more
    in the text.  Null texts count as empty.  Columns with these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    docs = docs.withColumns({
        "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP)),
        "_lines": F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")})
    docs = docs.withColumn("_hashes", F.transform("_words", lambda word: F.xxhash64(word)))
    starts = F.when(F.size("_words") >= RUN, F.sequence(F.lit(0), F.size("_words") - RUN))
    docs = docs.withColumn("_runs", F.transform(starts, lambda at: F.xxhash64(*[F.get("_hashes", at + k) for k in range(RUN)])))
    repeats = F.size(F.array_distinct("_runs")) < F.size("_runs")
    docs = docs.withColumn("_sorted", F.when(repeats, F.sort_array(
        F.transform("_runs", lambda run, at: F.struct(run.alias("run"), at.alias("at"))))))
    docs = docs.withColumn("_twice", F.transform("_sorted", lambda x, k: F.when(
        (F.get("_sorted", k - 1)["run"] == x["run"]) | (F.get("_sorted", k + 1)["run"] == x["run"]), x["at"])))
    docs = docs.withColumn("_places", F.sort_array(F.array_compact("_twice")))
    covered = F.aggregate(F.transform("_places", lambda at, k: F.least(F.lit(RUN), F.coalesce(F.get("_places", k + 1) - at, F.lit(RUN)))),
                          F.lit(0).cast("long"), lambda total, n: total + n)
    return docs.withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0).cast("long")),
    }).drop("_words", "_lines", "_hashes", "_runs", "_sorted", "_twice", "_places")


def _lines(text: str) -> Column:
    """Hash (with the host), length and number of every line with a word, in lower case and without outer blanks."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line, at: F.struct(
        F.lower(F.btrim(line, F.lit(BLANKS))).alias("line"), at.alias("at")))
    return F.transform(F.filter(lines, lambda x: x["line"] != ""), lambda x: F.struct(
        F.xxhash64("source", x["line"]).alias("hash"), F.length(x["line"]).alias("chars"), x["at"].alias("at")))


def _chars(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0).cast("long"), lambda n, line: n + line["chars"])


def frequent_lines(docs: DataFrame, most_documents: int = 6) -> DataFrame:
    """The lines of every text that more than ``most_documents`` documents of its host (``source``) have.

    Returns ``copy`` (a hash of host and text), ``gone`` (their characters) and
    ``places`` (their numbers in the text, from 0), for texts with such lines.
    Copies of a text are read once and count as many documents as there are.
    """
    texts = docs.select(F.xxhash64("source", "text").alias("copy"), _lines("text").alias("lines"))
    texts = texts.groupBy("copy").agg(F.count("*").alias("documents"), F.first("lines").alias("lines"))
    lines = texts.select("copy", "documents", F.explode("lines").alias("line")).groupBy("copy", F.col("line.hash").alias("hash"))
    lines = stored(lines.agg(F.first("documents").alias("documents"), F.sum("line.chars").alias("chars"),
                             F.collect_list("line.at").alias("places")), "host_lines")
    frequent = lines.groupBy("hash").agg(F.sum("documents").alias("n")).where(F.col("n") > most_documents)
    frequent = frequent.select("hash", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    found = lines.withColumn("part", F.pmod("copy", F.lit(PARTS))).join(frequent, ["hash", "part"])
    return found.groupBy("copy").agg(F.sum("chars").alias("gone"), F.sort_array(F.flatten(F.collect_list("places"))).alias("places"))


def without_lines(text: str = "text", lines: str = "gone_lines") -> Column:
    """A text without the lines of these numbers."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda _, at: ~F.array_contains(lines, at)), "\n")


def judge_documents(docs: DataFrame, least_left: float = 0.3, most_texts: int = 6) -> DataFrame:
    """Adds the word statistics, ``base_failed``, ``gone_lines``, ``left_share`` and ``kept`` to ``docs`` (``doc_id``, ``text``, ``source``).

    ``base_failed``: fewer than ten words, or over 20 % of the words in repeated runs.
    ``gone_lines``: numbers, from 0, of the lines that more than ``most_texts`` of the
    host's documents have; :func:`without_lines` takes them out of the text.
    ``left_share``: share of the lines' characters outside them.
    ``kept``: neither failed nor left with less than ``least_left``.  A null source is
    a host of its own; null texts fail.
    """
    judged = word_statistics(docs).withColumns({"_copy": F.xxhash64("source", "text"), "_chars": _chars(_lines("text"))}).drop("text")
    gone = frequent_lines(docs, most_texts).withColumnsRenamed({"copy": "_copy", "gone": "_gone", "places": "_places"})
    judged = judged.join(gone, "_copy", "left").withColumns({
        "base_failed": (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20),
        "gone_lines": F.coalesce("_places", F.array().cast("array<int>")),
        "left_share": F.when(F.col("_chars") > 0, 1 - F.coalesce("_gone", F.lit(0)) / F.col("_chars")).otherwise(0.0)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("left_share") >= least_left)).drop("_copy", "_chars", "_gone", "_places")
