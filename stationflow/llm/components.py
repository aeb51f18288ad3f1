"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node: ``node`` and ``root``.

    ``links`` has ``a`` and ``b``.  Each step hangs the larger and then the smaller
    neighbours of a node under its smallest one, until only stars are left; the
    number of steps grows with the logarithm of the longest chain.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if state == before:
            return links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
        before = state
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        roots = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        larger = both.join(roots, "node").where("other > node").select(F.col("other").alias("high"), F.col("root").alias("low")).distinct()
        larger = stored(larger, "links")
        roots = larger.groupBy("high").agg(F.min("low").alias("root"))
        hung = larger.join(roots, "high").select(F.explode(F.array(
            F.struct(F.col("high"), F.col("root").alias("low")), F.struct(F.col("low").alias("high"), F.col("root").alias("low")))).alias("link"))
        links = stored(hung.select("link.*").where("high <> low").distinct(), "links")
