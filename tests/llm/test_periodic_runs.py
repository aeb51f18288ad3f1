"""Periodic runs against comparing every word with every period; texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from stationflow.llm.periodic_runs import find_runs

SCHEMA = "doc_id long, text string, runs string, n_words string, start int"


def plain_runs(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_text(words, runs):
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def made_up_texts():
    rng = random.Random(3)
    texts = [None, "", " \n\t", "one", "word " * 13, "word\x0b" * 11, "a b " * 6, "Zeile eins\n" * 20, "é ü " * 30]
    for _ in range(250):
        words = [rng.choice("abcdeé"[:rng.choice([1, 2, 3, 6])]) for _ in range(rng.randrange(50))]
        block = [rng.choice("abxy") for _ in range(rng.randrange(1, 15))]
        at = rng.randrange(len(words) + 1)
        texts.append(" ".join(words[:at] + (block * 5)[:rng.randrange(60)] + words[at:]))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts()
    rows = [(k, text, "clash", "clash", 0) for k, text in enumerate(texts)] + [(3, texts[6], "", "", 0), (None, texts[6], "", "", 0)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.mark.parametrize("least", [4, 7, 12])
def test_runs(docs, least):
    texts = {(r["doc_id"], r["text"]) for r in docs.collect()}
    by_row = sorted(((r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["text"]) for r in find_runs(docs, least).collect()), key=str)
    assert len(by_row) == docs.count()
    plain = []
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words, least)
        plain.append((doc_id, len(words), runs, plain_text(words, runs)))
    assert by_row == sorted(plain, key=str)
    assert sum(len(runs) for *_, runs, _ in plain) > 150


def test_very_long_texts(spark):
    rng = random.Random(4)
    block = [str(rng.randrange(10 ** 6)) for _ in range(30_000)]
    rows = [(1, "same " * 300_000), (2, " ".join(["first", *block * 6]))]
    found = {r["doc_id"]: r for r in find_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(x) for x in found[1]["runs"]] == [(0, 300_000, 1)] and found[1]["text"] == "same"
    assert [tuple(x) for x in found[2]["runs"]] == [(1, 180_000, 30_000)] and found[2]["text"] == " ".join(["first", *block])


def test_empty_table(spark):
    assert find_runs(spark.createDataFrame([], SCHEMA)).collect() == []
