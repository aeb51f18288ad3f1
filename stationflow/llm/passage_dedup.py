"""Remove passages of words that already occur in an earlier document.

A window is ``length`` consecutive words of one document.  Every word covered
by a window whose word sequence also occurs in a document with a smaller id is
removed.

Hashing every window of every document would shuffle one row per word.
Instead, shorter anchors are hashed only at word positions that lie in a
difference cover modulo a period: for any two positions there is an offset
below the period at which both lie in the cover, so two equal windows always
share an anchor at the same offset.  Only windows around anchors that occur in
several documents are then hashed whole and compared.

Both comparisons group rows of (hash, document), one per distinct hash of a
document, so a passage that repeats inside a document or over thousands of
documents adds rows in proportion to the documents that hold it, never pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.word_arrays import RunHashes, find_words, text_slices

#: Every difference modulo 31 is the difference of two of these residues.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)


def is_difference_cover(cover: tuple[int, ...], period: int) -> bool:
    return {(a - b) % period for a in cover for b in cover} == set(range(period))


def remove_repeated_passages(docs: DataFrame, length: int = 50, period: int = PERIOD,
                             cover: tuple[int, ...] = COVER) -> DataFrame:
    """Each document with its words that no earlier document's passage covers.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the kept words joined
    by one space), one row per input row.

    Null and empty texts have no words and give an empty text.  Rows that share
    a ``doc_id`` are all compared with smaller ids only.  A null ``doc_id`` is
    neither smaller nor larger than any other, so its text stays whole.
    """
    if not is_difference_cover(cover, period) or period >= length:
        raise ValueError("cover must hold every difference modulo period, and period must be below length")
    search = _Search(length, period, cover)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    key = "hash long, doc_id long"
    anchors = _shared(docs.mapInArrow(search.anchors, key), earlier=False)
    windows = _shared(_with_hashes(docs, anchors).mapInArrow(search.windows, key), earlier=True)
    return _with_hashes(docs, windows).mapInArrow(
        search.cut, "doc_id long, n_words long, n_removed long, text string")


def _shared(rows: DataFrame, earlier: bool) -> DataFrame:
    """Per document, its hashes that other (``earlier``: smaller) documents have too."""
    same = Window.partitionBy("hash")
    rows = rows.withColumn("first", F.min("doc_id").over(same))
    if earlier:
        rows = rows.where("doc_id > first")
    else:
        rows = rows.withColumn("last", F.max("doc_id").over(same)).where("first < last")
    return rows.groupBy("doc_id").agg(F.collect_list("hash").alias("hashes"))


def _with_hashes(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """Left join in both uses, so Spark shuffles the texts once and reads that shuffle again."""
    return docs.join(hashes, "doc_id", "left")


class _Search:
    """The per-batch work: hashes of anchors and windows, and cutting."""

    def __init__(self, length: int, period: int, cover: tuple[int, ...]):
        self.length, self.size = length, length - period + 1
        self.period, self.is_cover = period, np.isin(np.arange(period), cover)

    def _runs(self, words, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of the runs of ``size`` words that lie within one row, and their rows."""
        first = np.arange(max(0, len(words.start) - size + 1))
        row = words.row_of()
        inside = row[first] == row[first + size - 1] if len(first) else np.zeros(0, bool)
        return first[inside], row[first[inside]]

    def _anchors(self, words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first, row = self._runs(words, self.size)
        chosen = self.is_cover[(first - words.bounds[row]) % self.period]
        first, row = first[chosen], row[chosen]
        return first, row, RunHashes(words.hash).of(first, first + self.size)

    def _covered(self, words, known: _Hashes) -> np.ndarray:
        """For each run of ``length`` words whether it holds a shared anchor."""
        first, row, hashes = self._anchors(words)
        hits = np.zeros(len(words.start) + 1, np.int64)
        hits[first[known.hold(row, hashes)] + 1] = 1
        return np.cumsum(hits)

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, part, _ in _parts(batches):
            words = find_words(part)
            _, row, hashes = self._anchors(words)
            yield from _distinct(ids, row, hashes)

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, part, known in _parts(batches):
            if not known.any():
                continue
            words = find_words(part)
            hits = self._covered(words, known)
            first, row = self._runs(words, self.length)
            near = hits[first + self.period] > hits[first]
            first, row = first[near], row[near]
            yield from _distinct(ids, row, RunHashes(words.hash).of(first, first + self.length))

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, part, known in _parts(batches):
            words = find_words(part)
            removed = np.zeros(len(words.start), bool)
            if known.any():
                first, row = self._runs(words, self.length)
                first = first[known.hold(row, RunHashes(words.hash).of(first, first + self.length))]
                edges = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(edges, first, 1)
                np.add.at(edges, first + self.length, -1)
                removed = np.cumsum(edges)[:-1] > 0
            gone = np.concatenate([[0], np.cumsum(removed)])
            n_removed = gone[words.bounds[1:]] - gone[words.bounds[:-1]]
            texts, data = [], part.data.tobytes()
            for k in range(part.rows):
                own = data[part.offsets[k]:part.offsets[k + 1]].split()
                if n_removed[k]:
                    own = compress(own, ~removed[words.bounds[k]:words.bounds[k + 1]])
                texts.append(b" ".join(own))
            yield pa.record_batch([ids, pa.array(np.diff(words.bounds)), pa.array(n_removed),
                                   pa.array(texts, pa.binary()).cast(pa.string())],
                                  ["doc_id", "n_words", "n_removed", "text"])


class _Hashes:
    """The hashes known to be shared, for each row of a slice."""

    def __init__(self, lists: pa.Array | None):
        self._rows = self._keys = np.zeros(0, np.uint64)
        if lists is not None:
            self._keys = np.sort(_keyed(np.repeat(np.arange(len(lists)), _lengths(lists)),
                                        lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)))

    def any(self) -> bool:
        return len(self._keys) > 0

    def hold(self, row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        if not self.any():
            return np.zeros(len(row), bool)
        keys = _keyed(row, hashes)
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return self._keys[at] == keys


def _lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)


def _keyed(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One key for a row and a hash: rows of a slice differ by an odd multiple."""
    return hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        ids, lists = batch.column("doc_id"), None
        if "hashes" in batch.schema.names:
            lists = batch.column("hashes")
        for part in text_slices(batch.column("text")):
            yield (ids.slice(part.first, part.rows), part,
                   _Hashes(None if lists is None else lists.slice(part.first, part.rows)))


def _distinct(ids: pa.Array, row: np.ndarray, hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per document and distinct hash; rows without an id are left out."""
    if not len(row):
        return
    _, first = np.unique(_keyed(row, hashes), return_index=True)
    out = pa.record_batch([pa.array(hashes[first].view(np.int64)), ids.take(pa.array(row[first]))], ["hash", "doc_id"])
    yield out.filter(out.column("doc_id").is_valid())
