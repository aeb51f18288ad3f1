"""From raw documents to token ids for training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the one
before it kept, and is written as Parquet before the next one reads it.  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import near_dedup, piece_encoding, queries, repeated_bytes, source_mixing, toxicity
from stationflow.llm.stored import packed, stored

#: Documents at or above this toxicity are rejected.
MOST_TOXIC = 0.3
#: Documents that share this many percent of their five-word runs are near duplicates.
ALIKE_PERCENT = 80
#: Strings of this many bytes that occur elsewhere are cut out; fifty words of a passage rarely have fewer.
REPEATED_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic words, as learned from the stored labels; without labels, all."""
    scorer = toxicity.train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    if scorer is None:
        return docs
    rows = docs.select("text", packed(docs.drop("text")).alias("others"))
    scored = toxicity.score_words(rows, scorer).where(F.col("score") < MOST_TOXIC)
    return scored.select(*[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.keep_one_each(docs, ALIKE_PERCENT)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without strings that occur elsewhere; those that consist of nothing else go."""
    return repeated_bytes.replace_texts(docs, REPEATED_BYTES)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mixing.take_copies(docs, source_mixing.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's best segmentation into pieces."""
    return piece_encoding.encode_documents(docs, queries.load_pieces()).select("doc_id", "lang", "source", "ids", "scores")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("source mix", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
