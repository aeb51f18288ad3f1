"""Operators that return whole rows, on tables whose columns are named like their own; all rows are made up."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from stationflow.llm import hash_sharding, near_dedup, repeated_bytes, source_mixing, url_rules

OWN_NAMES = ["copy", "copies", "mix_key", "near_copy", "score", "span", "cut_text", "cut_id", "best", "row", "hash", "place", "shard", "left", "own", "n_chars"]
SHARED = " ".join(f"shared{k}" for k in range(60))
TEXTS = [(1, f"{SHARED} one"), (2, f"two {SHARED}"), (3, "short"), (4, None), (5, ""), (None, "nameless text"), (6, "same row"), (6, "same row"),
         (7, "wide " * 250_000)]


@pytest.fixture(scope="module")
def docs(spark):
    schema = "doc_id long, text string, source string, " + ", ".join(f"`{c}` string" for c in OWN_NAMES)
    return spark.createDataFrame([(i, text, "s", *[f"{c} {k}" for c in OWN_NAMES]) for k, (i, text) in enumerate(TEXTS)], schema)


def rows_of(df, without=()):
    return Counter(tuple(v for c, v in r.asDict().items() if c not in without) for r in df.collect())


def test_near_duplicates_keep_rows_as_they_are(docs):
    kept = near_dedup.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert rows_of(kept) <= rows_of(docs) and kept.where("doc_id in (3, 7) or doc_id is null").count() == 3


def test_cut_texts_leave_other_columns_alone(docs):
    cut = repeated_bytes.replace_texts(docs, 200)
    assert cut.columns == docs.columns
    found = {r["doc_id"]: r for r in cut.where("doc_id in (1, 2)").collect()}
    assert (found[1]["text"], found[2]["text"]) == (" one", "two ") and found[1]["n_chars"] == "4"
    assert rows_of(cut.where("doc_id in (1, 2, 3)"), ("text", "n_chars")) == rows_of(docs.where("doc_id in (1, 2, 3)"), ("text", "n_chars"))


def test_mix_takes_rows_that_differ_elsewhere(docs):
    mix = source_mixing.mix_sources(docs, share=2.0)
    taken = source_mixing.take_copies(docs, mix)
    assert taken.columns == docs.columns
    assert rows_of(taken.where("doc_id = 6")) == Counter({row: 2 for row in rows_of(docs.where("doc_id = 6"))})


def test_toxic_documents_go(spark, tmp_path):
    plain = ["river", "stone", "table", "green", "winter", "paper"]
    rows = [(k, " ".join([*(plain[(k * j) % 6] for j in range(1, 9)), "blorgnik" if k % 5 == 0 else "music"]), "own", f"span {k}") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, span string")
    docs.selectExpr("doc_id", "0 as quality", "int(doc_id % 5 = 0) as toxic").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and rows_of(kept) == rows_of(docs.where("doc_id % 5 <> 0"))


def test_every_row_is_written_to_one_shard(spark, docs, tmp_path):
    shards = hash_sharding.write_shards(docs, f"{tmp_path}/shards", 300)
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert rows_of(written.drop("shard")) == rows_of(docs.drop("shard"))
    assert shards.count() == len(TEXTS) and shards.columns == hash_sharding.assign_shards(docs, 300).columns


def test_urls_keep_other_columns(spark):
    pages = spark.createDataFrame([("http://a.com/x", "clash", 3)], "url string, best string, digest int")
    rules = spark.createDataFrame([("com", "/", "block")], "host string, path string, verdict string")
    found = url_rules.judge_urls(pages, rules).first()
    assert (found["best"], found["digest"], found["rule"], found["verdict"]) == ("clash", 3, "com/", "block")
