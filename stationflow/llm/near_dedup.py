"""Groups of near-duplicate documents from bottom-k sketches.

A document is the set of its distinct runs of five words, each run one 64-bit
hash.  One hash function serves everything: the ``KEPT`` smallest hashes of a set
are its sketch.

* **Inverted lists.** Documents meet in lists keyed by a few retained values in a
  row.  In the sorted hashes of two sets with a Jaccard similarity of 0.85, at
  most 15 % of the places differ, so some stretch of at least five places
  agrees; at 0.8, one of four (``_stretch``).  A passage that thousands of unrelated documents share fills single
  places, rarely several in a row, and so makes no long lists.
* **Neighbours first.** Each list is sorted by the retained values that
  follow the key, which puts the most alike sets side by side, and each set is
  paired with its ``NEIGHBOURS`` successors.  Linked sets share dozens of lists,
  each with another order.  The ``CLOSE`` nearest are compared first; the others
  only if they belong to different groups by then.
* **Parities.** Each set has a few hundred bits, of which every value turns one.
  Neighbours whose bits differ too often can't be alike enough and never become
  a pair; this loses no link.  In a large group of texts that are almost near
  copies, most neighbours end here.
* **Estimate.** The sketch of a pair's union estimates its similarity; pairs far
  below the threshold end here.
* **Exact check.** The remaining pairs are compared on their full sets.
* **Long lists.** Neighbours do not cover lists of more than ``NEIGHBOURS`` + 1 sets.
  If such a list still holds several groups, every set outside its largest group
  is compared with all sets of other groups, by counting shared values in blocks
  of about ``BLOCK`` sets.  Only links leave a block.

Documents with equal sets are one node throughout, so exact copies add nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.components import connected_components
from stationflow.llm.stored import packed, stored
from stationflow.llm.word_arrays import RunHashes, find_words, mix, text_slices

WORDS = 5
KEPT = 96
#: The most values in a key.
RUN = 5
NEIGHBOURS = 6
BLOCK = 1000
#: Pairs up to this far apart are compared first, all others only across groups.
CLOSE = 1
#: How many of the values after its key order a list.
AHEAD = 8
SKETCH = 64
PARITY_BITS = 512
#: Standard deviations of the estimate that a pair may lie below the threshold.
SLACK = 5


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The near-duplicate group of every document.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Two documents are
    linked if their sets of lower-cased (A-Z) five-word runs have a Jaccard
    similarity of at least ``percent`` / 100.  Returns ``doc_id``, ``n_shingles``
    (size of the set), ``component_id`` (the smallest ``doc_id`` reachable over
    links, itself included), ``kept`` (the document is that one), ``copy`` (a hash of
    the text) and ``group`` (the same for all rows of a group).

    A text of one to four words is one run; null, empty and blank texts have
    none and are linked with nothing.  Rows that share a ``doc_id`` are judged
    each by its text.  A null ``doc_id`` is never the smallest of a group.
    """
    text = F.col("text").cast("string")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("copy"), text.alias("text"))
    sets = stored(docs.mapInArrow(_sets, "doc_id long, copy long, n_shingles long, set long"), "shingle_sets")
    keys = docs.mapInArrow(_keys(percent), "key long, next long, set long, n int")
    lists = stored(_lists(keys), "near_lists")
    # The sets in lists grow with the corpus, so they are never broadcast.
    texts = stored(docs.mapInArrow(_sketches, "set long, sketch array<int>, parity array<long>, text string")
                   .join(lists.select("set").distinct().hint("merge"), "set", "left_semi").dropDuplicates(["set"]), "near_texts")
    pairs = stored(_neighbours(lists.join(texts.select("set", "parity"), "set"), percent), "near_pairs")
    long = lists.where(F.col("length") > NEIGHBOURS + 1).select("key", "set")
    groups = stored(connected_components(_linked(pairs.where(F.col("apart") <= CLOSE), texts, percent)), "near_groups")
    # Pairs further apart matter only where they would join two groups.
    rest = pairs.where(F.col("apart") > CLOSE)
    for side in ("a", "b"):
        rest = rest.join(groups.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}")), side, "left")
    rest = rest.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")
    links = groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(_linked(rest, texts, percent))
    groups = stored(connected_components(links), "near_groups")
    links = groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(_across(long, groups, texts, percent))
    groups = connected_components(links).withColumnsRenamed({"node": "set"})
    rows = sets.join(groups, "set", "left").withColumn("root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set")))
    smallest = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return rows.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"),
        "copy", F.coalesce("root", F.xxhash64("doc_id")).alias("group"))


def keep_one_each(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that with the smallest ``doc_id``; rows without words stay."""
    groups = near_duplicates(docs, percent)
    chosen = groups.groupBy("group").agg(F.min_by(F.struct("doc_id", "copy"), F.struct(F.col("doc_id").isNull(), "doc_id", "copy")).alias("row"))
    chosen = chosen.select(F.col("row.doc_id").alias("chosen_id"), F.col("row.copy").alias("chosen_copy"))
    rows = docs.select(packed(docs).alias("row"), "doc_id", F.xxhash64("text").alias("copy"))
    rows = rows.join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen_id")) & (F.col("copy") == F.col("chosen_copy")), "left_semi")
    return rows.dropDuplicates(["doc_id", "copy"]).select("row.*")


def _linked(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are alike enough, looked at only if the estimate allows it."""
    least = percent / 100 - SLACK * (percent / 100 * (1 - percent / 100) / SKETCH) ** 0.5
    likely = _with_both(pairs.select("a", "b"), texts, "sketch").where(_estimate() >= least)
    return _with_both(likely.select("a", "b"), texts, "text").mapInArrow(_confirm(percent), "a long, b long")


def _lists(keys: DataFrame) -> DataFrame:
    """The members of all lists with more than one set, and the ``length`` of the list."""
    members = keys.repartition("key").groupBy("key", "set").agg(F.min("next").alias("next"), F.first("n").alias("n"))
    return members.withColumn("length", F.count("*").over(Window.partitionBy("key"))).where("length > 1")


def _across(members: DataFrame, groups: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between sets of one list (``key``) that belong to different groups."""
    members = members.join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    parts = members.groupBy("key", "root").agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(set))").alias("sets"))
    lists = parts.groupBy("key").agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("n"), F.expr("bit_xor(sets)").alias("sets"))
    # Lists of the same sets are looked at once.
    lists = lists.where("n > main.n").dropDuplicates(["n", "sets"]).select(
        "key", F.col("main.root").alias("main"), F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("rows"), F.ceil(F.col("n") / BLOCK).alias("columns"))
    members = members.join(lists, "key")
    place = F.xxhash64("set")
    some = members.where("root <> main").select("key", "set", "root", F.lit(True).alias("asks"), F.pmod(place, "rows").alias("row"),
                                                F.explode(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1)).alias("column"))
    every = members.select("key", "set", "root", F.lit(False).alias("asks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)).alias("row"),
                           F.pmod(place, "columns").alias("column"))
    blocks = some.unionByName(every).join(texts.select("set", "text"), "set")
    return blocks.groupBy("key", "row", "column").applyInArrow(_compare(percent), "a long, b long").distinct()


def _neighbours(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that stand near each other in a list (at best ``apart`` places) and could reach the threshold by their parities."""
    order = Window.partitionBy("key").orderBy("next", "set")
    near = [F.lead(F.struct("set", "n", "parity", F.lit(k).alias("apart")), k).over(order) for k in range(1, NEIGHBOURS + 1)]
    pairs = lists.select("set", "n", "parity", F.array(*near).alias("near")).where("near[0] is not null")
    # A value that only one of the sets has changes one bit, so at least as many values differ as bits do.
    differ = sum(F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("other.parity")[k])) for k in range(PARITY_BITS // 64))
    pairs = pairs.select("set", "n", "parity", F.explode("near").alias("other")).where(
        F.least("n", "other.n") * 100 >= F.greatest("n", "other.n") * percent).where(
        differ * (100 + percent) <= (F.col("n") + F.col("other.n")) * (100 - percent))
    return pairs.groupBy(F.least("set", "other.set").alias("a"), F.greatest("set", "other.set").alias("b")).agg(
        F.min("other.apart").alias("apart"))


def _with_both(pairs: DataFrame, texts: DataFrame, column: str) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("set").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def _estimate() -> Column:
    """Share of the union's smallest values that both sketches hold."""
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    both = F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union)
    return F.size(both) / F.size(union)


def _shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct run hashes of every text."""
    for part in text_slices(texts):
        words = find_words(part, lower=True)
        runs = RunHashes(words.hash)
        for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            first = np.arange(start, max(end - WORDS + 1, min(start + 1, end)))
            yield np.unique(runs.of(first, np.minimum(first + WORDS, end)))


def _set_id(shingles: np.ndarray) -> int:
    total = np.array([mix(shingles).sum(dtype=np.uint64)], np.uint64)
    return int(mix(total + np.uint64(len(shingles))).view(np.int64)[0])


def _parity(shingles: np.ndarray) -> np.ndarray:
    """Values are dealt over ``PARITY_BITS`` places; a bit tells whether its place has an odd number of them."""
    places = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((places & 1).astype(np.uint8)).view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        facts = [(len(s), _set_id(s)) for s in _shingles(batch.column("text"))]
        sizes, ids = zip(*facts, strict=True) if facts else ((), ())
        yield pa.record_batch([batch.column("doc_id"), batch.column("copy"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())],
                              ["doc_id", "copy", "n_shingles", "set"])


def _stretch(percent: int) -> int:
    """How many values in a row two sets that are alike enough share at least, up to ``RUN``."""
    return max(1, min(RUN, percent // max(100 - percent, 1)))


def _keys(percent: int):
    """The lists that each set stands in."""
    run = _stretch(percent)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, sizes, ids, counts = [], [], [], []
            for shingles in _shingles(batch.column("text")):
                n = len(shingles)
                if n and n * 100 >= (n + 1) * percent:  # smaller sets are equal or not alike
                    # A set that is kept whole is read as a ring.
                    kept = np.resize(shingles, n + run + AHEAD - 1) if n <= KEPT else shingles[:KEPT + AHEAD]
                    first = np.arange(len(kept) - run - AHEAD + 1)
                    follow = np.zeros(len(first), np.uint64)
                    for k in range(AHEAD):  # the last byte of each value that follows
                        follow = follow << np.uint64(8) | kept[first + run + k] & np.uint64(255)
                    parts.append((RunHashes(kept).of(first, first + run), follow))
                    sizes.append(len(first)), ids.append(_set_id(shingles)), counts.append(n)
            if parts:
                key, follow = (np.concatenate(x).view(np.int64) for x in zip(*parts, strict=True))
                yield pa.record_batch([pa.array(key), pa.array(follow), pa.array(np.repeat(np.array(ids, np.int64), sizes)),
                                       pa.array(np.repeat(np.array(counts, np.int32), sizes))], ["key", "next", "set", "n"])
    return keys


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sketches, parities = [], [], []
        for shingles in _shingles(batch.column("text")):
            ids.append(_set_id(shingles))
            sketches.append((shingles[:SKETCH] >> np.uint64(33)).astype(np.int32))
            parities.append(_parity(shingles))
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(sketches, pa.list_(pa.int32())), pa.array(parities, pa.list_(pa.int64())),
                               batch.column("text")], ["set", "sketch", "parity", "text"])


def _confirm(percent: int):
    """Keeps the pairs whose full sets are alike enough."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(_shingles(batch.column("text_a")), _shingles(batch.column("text_b")), strict=True):
                shared = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return confirm


def _compare(percent: int):
    """Links of the sets that ask with the sets of other groups, one for each group."""
    def compare(block: pa.Table) -> pa.Table:
        asks = block.column("asks").to_numpy()
        sets, roots = block.column("set").to_numpy(), block.column("root").to_numpy()
        shingles = list(_shingles(block.column("text").combine_chunks()))
        others = np.flatnonzero(~asks)
        sizes = np.array([len(shingles[k]) for k in others], np.int64)
        values = np.concatenate([np.zeros(0, np.uint64), *[shingles[k] for k in others]])
        order = np.argsort(values, kind="stable")
        values, owners = values[order], np.repeat(np.arange(len(others)), sizes)[order]
        found = []
        for k in np.flatnonzero(asks):
            first, end = np.searchsorted(values, shingles[k]), np.searchsorted(values, shingles[k], "right")
            counts = end - first
            places = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
            shared = np.bincount(owners[places], minlength=len(others))
            linked = others[(100 * shared >= percent * (len(shingles[k]) + sizes - shared)) & (roots[others] != roots[k])]
            _, one_each = np.unique(roots[linked], return_index=True)
            found += [(sets[k], sets[other]) for other in linked[one_each]]
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return compare
