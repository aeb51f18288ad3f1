"""Stretches of words that repeat with a period: ``a b c a b c a b c``.

A run of period ``q`` that is ``m`` words long says that its first ``m - q`` words
occur twice, ``q`` words apart, with different words (or the text's edge) before
and after: they are a maximal pair.  So all runs are found among the maximal
pairs whose distance is at most their length.

Maximal pairs come from the suffixes of a text in sorted order.  Suffixes that
share their first words form intervals, nested like a tree.  The tree is built
from its leaves up, and every interval keeps its positions in order, each with
its left word as its class.  Where two intervals merge, positions of different
classes that become neighbours are maximal pairs.  Only neighbours can give a
smallest period: an occurrence between the two would give a smaller one.

Texts of one batch are sorted together with NumPy; words that start no repeated
sequence long enough for a run are left out before the tree is built.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.word_arrays import RunHashes, find_words, text_slices

RESULT = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


def find_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut to its first period.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``n_words``, ``runs`` (first word counted from 0, words,
    smallest period; by start, then period) and ``text`` (the words that no run
    repeats, joined by one space).

    A run has at least ``min_words`` words (4 or more) and twice its period, and no
    neighbouring word continues it.  Null and empty texts have no words and no runs.
    Whole texts are searched, one text at a time in memory.
    """
    if min_words < 4:
        raise ValueError("min_words must be at least 4")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                yield _search_slice(batch.column("doc_id").slice(part.first, part.rows), part, min_words)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(search, RESULT)


def _search_slice(ids: pa.Array, part, min_words: int) -> pa.RecordBatch:
    words = find_words(part)
    row, start, length, period = _runs(words.hash, words.bounds, min_words)
    first = words.bounds[row] + start
    edges = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(edges, first + period, 1)
    np.add.at(edges, first + length, -1)
    dropped = np.cumsum(edges)[:-1] > 0
    data, texts = part.data.tobytes(), []
    gone = np.concatenate([[0], np.cumsum(dropped)])[words.bounds]
    for k in range(part.rows):
        own = data[part.offsets[k]:part.offsets[k + 1]].split()
        if gone[k + 1] > gone[k]:
            own = [w for w, d in zip(own, dropped[words.bounds[k]:words.bounds[k + 1]].tolist(), strict=True) if not d]
        texts.append(b" ".join(own))
    fields = [pa.array(x.astype(np.int64)) for x in (start, length, period)]
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(part.rows + 1)).astype(np.int32)),
                                    pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    return pa.record_batch([ids, pa.array(np.diff(words.bounds)), runs, pa.array(texts, pa.binary()).cast(pa.string())],
                           ["doc_id", "n_words", "runs", "text"])


def _runs(words: np.ndarray, bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Row, start, length and period of the runs in a slice of texts, by row, start and period."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    least = (min_words + 1) // 2  # a run's repeated part is at least half the run
    again = _repeated_starts(words, row, least)
    chosen = np.isin(row, row[again])
    words, row, again, at = words[chosen], row[chosen], again[chosen], np.flatnonzero(chosen)
    ends = np.searchsorted(row, row, side="right")
    order = _sorted_suffixes(words, row, ends)
    order = order[again[order]]
    shared = _shared_words(RunHashes(words), row, ends, order)
    shared[shared < least] = 0
    edge = np.concatenate([[True], row[1:] != row[:-1]]) if len(row) else np.zeros(0, bool)
    left = np.where(edge, -1, np.unique(np.roll(words, 1), return_inverse=True)[1])
    found = np.array(_neighbour_pairs(order.tolist(), shared.tolist(), left.tolist(), min_words), np.int64).reshape(-1, 3)
    start, length, period = found[np.lexsort((found[:, 2], found[:, 0]))].T
    return row[start], at[start] - bounds[row[start]], length, period


def _repeated_starts(words: np.ndarray, row: np.ndarray, least: int) -> np.ndarray:
    """Positions whose next ``least`` words occur again in the same text."""
    again = np.zeros(len(words), bool)
    first = np.arange(max(0, len(words) - least + 1))
    if len(first):
        first = first[row[first] == row[first + least - 1]]
        keys = RunHashes(words).of(first, first + least) + row[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        by = np.argsort(keys)
        equal = keys[by[1:]] == keys[by[:-1]]
        again[first[by[1:][equal]]] = again[first[by[:-1][equal]]] = True
    return again


def _sorted_suffixes(words: np.ndarray, row: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions in order of their text and suffix, words in any fixed order.

    Prefix doubling: positions that agree in their first words are sorted by the
    order already found for the words after these, twice as many each time.
    """
    order = np.lexsort((words, row))
    if not len(order):
        return order
    rank = np.empty(len(order), np.int64)
    new = np.concatenate([[True], (words[order[1:]] != words[order[:-1]]) | (row[order[1:]] != row[order[:-1]])])
    open_, known = np.arange(len(order)), 1
    while True:
        rank[order[open_]] = np.maximum.accumulate(np.where(new, open_, 0))
        tied = ~new | ~np.concatenate([new[1:], [True]])
        open_ = open_[tied]
        if not len(open_):
            return order
        at = order[open_]
        after = np.where(at + known < ends[at], rank[np.minimum(at + known, len(rank) - 1)] + 1, 0)
        key = rank[at] * (len(rank) + 1) + after
        by = np.argsort(key)
        order[open_], key = at[by], key[by]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        known *= 2


def _shared_words(hashes: RunHashes, row: np.ndarray, ends: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many first words each suffix shares with the one before it in ``order``."""
    shared = np.zeros(len(order), np.int64)
    a, b = order[:-1], order[1:]
    same = np.flatnonzero(row[a] == row[b])
    a, b = a[same], b[same]
    low, high = np.zeros(len(a), np.int64), np.minimum(ends[a] - a, ends[b] - b)
    while len(a) and (low < high).any():
        middle = (low + high + 1) // 2
        equal = hashes.of(a, a + middle) == hashes.of(b, b + middle)
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    shared[same + 1] = low
    return shared


def _neighbour_pairs(order: list[int], shared: list[int], left: list[int], min_words: int) -> list[tuple[int, int, int]]:
    """Runs as (start, length, period), from the tree of intervals of suffixes that share ``shared`` words."""
    found: list[tuple[int, int, int]] = []
    open_: list[tuple[int, list[int]]] = []  # words shared, positions in order; innermost last

    def merge(depth: int, one: list[int], other: list[int]) -> list[int]:
        small, large = (one, other) if len(one) < len(other) else (other, one)
        places = [bisect_left(large, x) for x in small]
        for k, (x, place) in enumerate(zip(small, places, strict=True)):
            if place and (k == 0 or places[k - 1] != place):
                pair(depth, large[place - 1], x)
            if place < len(large) and (k + 1 == len(small) or places[k + 1] != place):
                pair(depth, x, large[place])
        for k, (x, place) in enumerate(zip(small, places, strict=True)):
            large.insert(place + k, x)
        return large

    def pair(depth: int, a: int, b: int) -> None:
        if b - a <= depth and b - a + depth >= min_words and left[a] != left[b]:
            found.append((a, b - a + depth, b - a))

    for k, position in enumerate(order):
        depth = shared[k + 1] if k + 1 < len(order) else 0
        closed = [position]
        while open_ and open_[-1][0] > depth:
            closed = merge(*open_.pop(), closed)
        if open_ and open_[-1][0] == depth:
            open_[-1] = (depth, merge(depth, open_[-1][1], closed))
        elif depth:
            open_.append((depth, closed))
    return found
