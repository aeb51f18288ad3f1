"""Exact copies against grouping in plain Python; texts and ids are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stationflow.llm.exact_dedup import mark_exact_copies

SCHEMA = "doc_id long, text string, digest string, keep_id int, salt string, salts string"
ROWS = ([(k, f"text {k % 7}") for k in range(60)] + [(100 + k, "copied " * 400) for k in range(300)]
        + [(900, None), (901, ""), (902, " "), (903, "É"), (904, "É"), (905, "long " * 250_000), (906, "long " * 250_000),
           (None, "no id"), (None, "no id"), (None, "text 3"), (5, "text 5"), (5, "text 5"), (5, "other")])


def expected(rows, normalise=lambda t: t):
    groups = defaultdict(list)
    for i, text in rows:
        groups[normalise(text or "")].append(i)
    out = Counter()
    for text, ids in groups.items():
        best = max((i for i in ids if i is not None), default=None)
        for i in ids:
            out[i, best, len(ids), i == best, hashlib.sha256(text.encode()).hexdigest()] += 1
    return out


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "clash", 0, "x", "y") for row in ROWS], SCHEMA).repartition(6)


def test_copies_of_whole_texts(docs):
    assert Counter(map(tuple, mark_exact_copies(docs).collect())) == expected(ROWS)


def test_large_groups_are_salted(docs):
    assert Counter(map(tuple, mark_exact_copies(docs, group_rows=7).collect())) == expected(ROWS)


def test_texts_with_one_digest_are_told_apart(docs):
    found = mark_exact_copies(docs, digest=lambda text: F.length(text) % 2, group_rows=50)
    plain = Counter()
    for (*row, _), n in expected(ROWS).items():
        plain[tuple(row)] += n
    assert Counter(tuple(r)[:4] for r in found.collect()) == plain


def test_normalised_texts(docs):
    found = mark_exact_copies(docs, normalise=lambda text: F.regexp_replace(text, r"\d", ""))
    assert Counter(map(tuple, found.collect())) == expected(ROWS, lambda t: "".join(c for c in t if not c.isdigit()))


def test_empty_table(spark):
    assert mark_exact_copies(spark.createDataFrame([], SCHEMA)).collect() == []
