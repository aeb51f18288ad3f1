"""Allow and block urls by host and path rules.

Every url is expanded into the expressions a rule could be filed under: each
suffix of its host (``a.b.com``, ``b.com``, ``com``) with each leading folder of
its path.  Expressions meet rules in an equi-join on a short prefix of their
SHA-256 digest; the whole digest and the rest of the rule's path are confirmed
after it.  The longest rule that fits decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of the digest that urls and rules are joined on.
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to ``pages`` (a table with ``url``).

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  A
    rule fits its host and every subdomain if the url's path starts with the
    rule's path.  The longest host and path wins; among equally long ones the
    longer host, then ``block``.  Where no rule fits, ``rule`` is null and the
    verdict is ``default``.  Columns of ``pages`` with these four names are replaced.
    Null and malformed urls have an empty host and path, which no rule fits.
    """
    rules = rules.where("host <> ''").select(
        F.col("host").alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict").alias("rule_verdict"))
    rules = rules.withColumn("digest", F.sha2(F.concat("rule_host", F.lit("\n"), F.regexp_extract("rule_path", r"^(?s:.*)/", 0)), 256))
    # No url needs more labels or folders than the deepest rule has.
    deepest = rules.agg(
        F.struct(F.coalesce(F.max(F.size(F.split("rule_host", r"\."))), F.lit(0)).alias("labels"),
                 F.coalesce(F.max(F.size(F.split("rule_path", "/"))), F.lit(1)).alias("folders"))).scalar()
    pages = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    urls = pages.where("host <> ''").select("host", "path").distinct()
    urls = urls.withColumns({"labels": F.split("host", r"\."), "folders": F.split("path", "/"), "deepest": deepest})
    urls = urls.select("host", "path", "folders", "deepest", F.explode(F.transform(
        F.sequence(F.lit(0), F.least(F.size("labels"), F.col("deepest.labels"))),
        lambda k: F.concat_ws(".", F.slice("labels", F.size("labels") - k + 1, k)))).alias("suffix")).where("suffix <> ''")
    expressions = urls.select("host", "path", F.explode(F.transform(
        F.sequence(F.lit(1), F.least(F.size("folders"), F.col("deepest.folders"))),
        lambda k: F.concat("suffix", F.lit("\n"), F.array_join(F.slice("folders", 1, k - 1), "/"),
                           F.when(k > 1, "/").otherwise("")))).alias("expression"))
    expressions = expressions.select("host", "path", F.sha2("expression", 256).alias("url_digest"))
    fits = expressions.join(
        rules, (F.substring("url_digest", 1, PREFIX_DIGITS) == F.substring("digest", 1, PREFIX_DIGITS))
        & (F.col("url_digest") == F.col("digest")) & F.startswith("path", "rule_path"))
    best = fits.groupBy("host", "path").agg(F.max(F.struct(
        F.length(F.concat("rule_host", "rule_path")), F.length("rule_host"), F.col("rule_verdict") == "block",
        F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict"))).alias("best"))
    best = best.select("host", "path", "best.rule", "best.verdict")
    return pages.drop("rule", "verdict").join(best, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
