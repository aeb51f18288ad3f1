"""Remove long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes that also starts anywhere
else, in another document or the same one, is removed.

Each window of ``length`` bytes has a key: the smallest hash of its short anchors.
Equal windows have equal keys, and neighbouring windows mostly share theirs, so
the windows of a document fall into a few runs of one key each, about one for
every 180 bytes.  Only runs are shuffled:

* Runs equal as a whole (key and content) repeat in all their windows.
* Where one key has runs of different content, as at the edges of a repeated
  passage, or where a run may hold one window twice, the windows themselves are
  hashed and counted, once per distinct run.

All that returns to the documents are hashes of strings known to repeat, so a
passage in thousands of documents costs rows in proportion to its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.stored import packed
from stationflow.llm.word_arrays import TextSlice, byte_hashes, text_slices

ANCHOR = 32


def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """Each document without the bytes of repeated strings.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``copy`` (a hash of the text), ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept`` (binary: the remaining bytes, which may end inside
    a character), one row per input row.

    Null texts count as empty.  Repeated rows are occurrences like any other, so
    a text of ``length`` bytes or more that stands twice vanishes from both rows;
    a null ``doc_id`` changes nothing.
    """
    return _without_repeats(docs, [F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("copy")], length)


def _without_repeats(docs: DataFrame, carried: list[Column], length: int, whole_characters: bool = False) -> DataFrame:
    """``carried`` of each document, then what :func:`remove_repeated_bytes` finds, on request without characters that a cut leaves incomplete."""
    if length <= ANCHOR:
        raise ValueError("length must exceed the anchor")
    search = _Search(length)
    text = F.col("text").cast("string")
    result = docs.select(*carried).schema
    search.carried = list(result.names)
    for name, kind in (("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long"), ("kept", "binary")):
        result = result.add(name, kind)
    docs = docs.select(*carried, F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text)).alias("id"), text.alias("text"))
    runs = docs.select("id", "text").mapInArrow(search.runs, "low long, content long, id long, twice boolean")
    same_key, same_run = Window.partitionBy("low"), Window.partitionBy("low", "content")
    runs = runs.repartition("low").withColumns({
        "n": F.count("*").over(same_run), "first": F.row_number().over(same_run.orderBy("id")) == 1,
        "mixed": (F.min("content").over(same_key) != F.max("content").over(same_key)) | F.max("twice").over(same_key)})
    known = runs.where("n > 1 or mixed").groupBy("id").agg(
        F.collect_set(F.when(F.col("n") > 1, F.col("content"))).alias("whole"),
        F.collect_set(F.when(F.col("mixed") & F.col("first"), F.col("content"))).alias("open"))
    marked = docs.join(known, "id", "left")
    windows = marked.mapInArrow(search.windows, "content long, id long, n long")
    windows = windows.withColumn("total", F.sum("n").over(Window.partitionBy("content"))).where("total > 1")
    windows = windows.groupBy("id").agg(F.collect_list("content").alias("single"))
    cut = (lambda batches: _whole_characters(search.cut(batches))) if whole_characters else search.cut
    return marked.join(windows, "id", "left").mapInArrow(cut, result)


def replace_texts(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with the repeated strings cut out of ``text`` and ``n_chars`` counted anew.

    Characters that a cut leaves incomplete go too.  Documents of which nothing
    is left are dropped, those that were empty before are kept.
    """
    # The other columns travel with the text, so that no text is shuffled a second time.
    carried = [packed(docs.drop("text")).alias("row"), F.col("text").isNull().alias("missing")]
    rows = _without_repeats(docs, carried, length, whole_characters=True).where("n_removed = 0 or length(kept) > 0")
    left = F.when(~F.col("missing"), F.col("kept").cast("string"))
    changed = {"text": left, "n_chars": F.length(left)}
    return rows.select(*[(changed[c] if c in changed else F.col("row")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def _whole_characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches whose texts have lost the bytes that a cut left of a character."""
    for batch in batches:
        kept = [text.decode("utf-8", "ignore").encode() if removed else text
                for text, removed in zip(batch.column("kept").to_pylist(), batch.column("n_removed").to_pylist(), strict=True)]
        yield batch.set_column(batch.schema.get_field_index("kept"), "kept", pa.array(kept, pa.binary()))


@dataclass
class _Runs:
    """Runs of neighbouring windows with one key: first window, end, key and content hash."""

    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    content: np.ndarray


class _Search:
    """The per-batch work: runs, windows, and cutting."""

    def __init__(self, length: int):
        self.length, self.width = length, length - ANCHOR + 1
        #: Columns that pass through :meth:`cut` unchanged.
        self.carried: list[str] = []

    def _find(self, part: TextSlice) -> tuple[_Runs, np.ndarray, object]:
        """The runs of a slice, whether each may hold one window twice, and the slice's hashes."""
        size = len(part.data)
        if size < self.length:
            none = np.zeros(0, np.int64)
            return _Runs(none, none, none.view(np.uint64), none.view(np.uint64)), none.astype(bool), None
        hashes = byte_hashes(part.data)
        anchors = hashes.raw(ANCHOR)
        low = _sliding_min(anchors, self.width)
        inside = np.ones(len(low) + 1, bool)
        inside[-1] = False
        for end in part.offsets[1:-1]:  # windows that would run into the next document
            inside[max(end - self.length + 1, 0):end] = False
        begins = inside.copy()
        begins[1:-1] &= ~inside[:-2] | (low[1:] != low[:-1])
        start = np.flatnonzero(begins)
        stops = np.flatnonzero(begins | ~inside)
        end = stops[np.searchsorted(stops, start, side="right")]
        runs = _Runs(start, end, low[start], hashes.of(start, end + self.length - 1))
        return runs, self._twice(anchors, runs), hashes

    def _twice(self, anchors: np.ndarray, runs: _Runs) -> np.ndarray:
        """Only a run whose key occurs at two places close together can hold equal windows."""
        bound = np.uint64((1 << 64) // self.width * 8)  # all but a few keys lie below
        place = np.flatnonzero(anchors < bound)
        order = np.lexsort((place, anchors[place]))
        place, value = place[order], anchors[place[order]]
        close = (value[1:] == value[:-1]) & (place[1:] - place[:-1] < 2 * self.width)
        return (runs.low >= bound) | np.isin(runs.low, value[1:][close])

    def runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                runs, twice, _ = self._find(part)
                row = np.searchsorted(part.offsets, runs.start, side="right") - 1
                yield pa.record_batch([pa.array(runs.low.view(np.int64)), pa.array(runs.content.view(np.int64)),
                                       batch.column("id").take(pa.array(part.first + row)), pa.array(twice)],
                                      ["low", "content", "id", "twice"])

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                known = _values(batch.column("open"), part)
                if not len(known):
                    continue
                runs, _, hashes = self._find(part)
                chosen = np.isin(runs.content, known)
                first = _ranges(runs.start[chosen], runs.end[chosen])
                row = np.searchsorted(part.offsets, first, side="right") - 1
                content = hashes.of(first, first + self.length)
                order = np.lexsort((content, row))
                content, row = content[order], row[order]
                new = np.flatnonzero(np.append(True, (content[1:] != content[:-1]) | (row[1:] != row[:-1]))) if len(row) else row
                yield pa.record_batch([pa.array(content[new].view(np.int64)), batch.column("id").take(pa.array(part.first + row[new])),
                                       pa.array(np.diff(np.append(new, len(row))))], ["content", "id", "n"])

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                whole, single = _values(batch.column("whole"), part), _values(batch.column("single"), part)
                edges = np.zeros(len(part.data) + 1, np.int64)
                if len(whole) or len(single):
                    runs, _, hashes = self._find(part)
                    repeated = np.isin(runs.content, whole)
                    np.add.at(edges, runs.start[repeated], 1)
                    np.add.at(edges, runs.end[repeated] + self.length - 1, -1)
                    if len(single):
                        first = _ranges(runs.start[~repeated], runs.end[~repeated])
                        first = first[np.isin(hashes.of(first, first + self.length), single)]
                        np.add.at(edges, first, 1)
                        np.add.at(edges, first + self.length, -1)
                gone = np.cumsum(edges)[:-1] > 0
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                starts = part.offsets[:-1][part.offsets[:-1] < len(gone)]
                opens[starts] = gone[starts]
                removed = _per_row(gone, part)
                offsets = part.offsets - np.append(0, np.cumsum(removed))
                kept = pa.Array.from_buffers(pa.binary(), part.rows, [None, pa.py_buffer(offsets.astype(np.int32)),
                                                                      pa.py_buffer(part.data[~gone])])
                rows = batch.slice(part.first, part.rows)
                yield pa.record_batch([*map(rows.column, self.carried), pa.array(np.diff(part.offsets)), pa.array(removed),
                                       pa.array(_per_row(opens, part)), kept], [*self.carried, "n_bytes", "n_removed", "n_spans", "kept"])


def _per_row(flags: np.ndarray, part: TextSlice) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags))[part.offsets])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, from running minima of blocks in both directions."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``[start, end)``, one range after another."""
    sizes = end - start
    return np.arange(sizes.sum()) + np.repeat(start - (np.cumsum(sizes) - sizes), sizes)


def _values(lists: pa.Array, part: TextSlice) -> np.ndarray:
    return np.unique(lists.slice(part.first, part.rows).flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
