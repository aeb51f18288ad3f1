"""The trie of conversations that begin with the same turns.

A node stands for a sequence of first turns, and for all conversations that begin
with it.  In order of their turns, the conversations of a node follow each other.
So conversations are dealt over shards in that order, cut at splitters:

* a node that no splitter cuts lies in one shard, which finishes it alone;
* the nodes on the way to a splitter, the *skeleton*, reach over several shards.
  Every shard knows the skeleton, and returns its share of each of these nodes;
  the shares are then added up.

A splitter is one conversation's first turns, no more than tell it from its
neighbour, and its id where whole conversations are equal.  There is one splitter
a shard, so the skeleton stays small, and neither a popular opening nor a
conversation with many copies lands in one task.

Turns are compared by 128-bit digests.  A task holds the digests of one batch of
conversations and the unfinished children of the node it is at.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.stored import stored

#: Conversations that are drawn for each splitter.
DRAWN_PER_SHARD = 8
FIRST_ID = -(1 << 63)

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
#: What a shard returns: finished nodes, shares of skeleton nodes, and conversations that end at one.
FINISHED, SHARE, END = 0, 1, 2
SHARD_ROWS = f"kind int, skeleton int, {NODE}"


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shards: int | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the root (no turns) to whole conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may
    name, by ``conv_id``, conversations that have no turns: they belong to the root.

    Returns ``conv_id`` (the smallest of the node's conversations), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes at
    or below the node), ``saved_tokens`` (bytes of text that are stored once instead
    of once per conversation, at or below the node) and ``ends_sha256`` (digest of
    the ids, in order and comma-separated, of conversations that end at the node).

    Turns go by number, null first; turns that share a number keep a fixed order of
    their own.  Null roles and texts count as empty.  Rows without ``conv_id`` and
    columns with other names are ignored.  Without conversations there is no node.
    """
    spark = turns.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths = stored(_paths(turns, conversations), "conversation_paths")
    splitters, skeleton = _splitters(paths, shards)
    shard = F.col("shard")
    dealt = paths.mapInArrow(_dealer(splitters), f"{_ddl(paths)}, shard int").repartitionById(shards, shard)
    rows = stored(dealt.sortWithinPartitions("keys", "conv_id").mapInArrow(_finisher(skeleton), SHARD_ROWS), "conversation_nodes")
    top = spark.createDataFrame(_combine(rows, skeleton), f"skeleton int, {NODE}")
    above = top.select("skeleton", F.col("conv_id").alias("above"))
    finished = rows.where(F.col("kind") == FINISHED).join(above, "skeleton", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above"))
    columns = [c.split()[0] for c in NODE.split(", ")]
    return finished.select(*columns).unionByName(top.select(*columns))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation, the digest and the text's bytes of each turn in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    entry = F.struct("turn", key.alias("key"), F.octet_length(text).alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), entry.alias("entry"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    rows = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    return rows.select("conv_id", F.col("entries.key").alias("keys"), F.col("entries.size").alias("sizes"))


@dataclass
class _Skeleton:
    """The trie of splitters: each node's parent, depth and text bytes; node 0 is the root."""

    parent: list[int | None] = field(default_factory=lambda: [None])
    depth: list[int] = field(default_factory=lambda: [0])
    size: list[int] = field(default_factory=lambda: [0])
    child: dict[tuple[int, bytes], int] = field(default_factory=dict)

    def add(self, keys: list[bytes], sizes: list[int]) -> None:
        node = 0
        for key, size in zip(keys, sizes, strict=True):
            if (node, key) not in self.child:
                self.child[node, key] = len(self.parent)
                self.parent.append(node)
                self.depth.append(self.depth[node] + 1)
                self.size.append(size)
            node = self.child[node, key]


def _splitters(paths: DataFrame, shards: int) -> tuple[list[tuple[list[bytes], int]], _Skeleton]:
    """Where to cut the ordered conversations into shards of about the same size, and the splitters' trie."""
    n, skeleton, splitters = paths.count(), _Skeleton(), []
    share = DRAWN_PER_SHARD * shards / max(n, 1)
    drawn = paths if share >= 1 else paths.sample(share, seed=1)
    drawn = sorted(([bytes(k) for k in r["keys"]], r["conv_id"], r["sizes"]) for r in drawn.collect())
    for at in sorted({len(drawn) * k // shards for k in range(1, shards)} - {0}):
        keys, conv_id, sizes = drawn[at]
        common = len(commonprefix([keys, drawn[at - 1][0]]))
        if common < len(keys):
            keys, conv_id, sizes = keys[:common + 1], FIRST_ID, sizes[:common + 1]
        splitters.append((keys, conv_id))
        skeleton.add(keys, sizes)
    return splitters, skeleton


def _dealer(splitters: list[tuple[list[bytes], int]]):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("keys").to_pylist(), batch.column("conv_id").to_pylist(), strict=True)
            shard = pa.array([bisect_right(splitters, pair) for pair in pairs], pa.int32())
            yield pa.record_batch([*batch.columns, shard], [*batch.schema.names, "shard"])

    return deal


@dataclass(slots=True)
class _Open:
    """A node whose conversations are being read."""

    key: bytes | None
    size: int
    skeleton: int | None
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: object = None
    children: list[tuple] = field(default_factory=list)


def _finisher(skeleton: _Skeleton):
    """Reads one shard's conversations in order and returns its nodes."""
    names = [c.split()[0] for c in SHARD_ROWS.split(", ")]
    kinds = [pa.int32()] * 2 + [pa.int64()] * 7 + [pa.string()]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out = [_Open(None, 0, 0)], []

        def close() -> None:
            node, above = path.pop(), path[-1] if path else None
            if above:
                above.n_convs += node.n_convs
                above.conv_id = node.conv_id if above.conv_id is None else min(above.conv_id, node.conv_id)
            if node.skeleton is not None:
                out.append((SHARE, node.skeleton, node.conv_id, None, None, node.n_convs, node.n_children, node.n_leaves, node.saved, None))
                return
            leaves, saved = node.n_leaves or 1, node.saved + (node.n_convs - 1) * node.size
            above.n_children += 1
            above.n_leaves += leaves
            above.saved += saved
            out.extend((FINISHED, None, *child[:2], node.conv_id, *child[2:]) for child in node.children)
            digest = (node.ends or hashlib.sha256()).hexdigest()
            row = (node.conv_id, len(path), node.n_convs, node.n_children, leaves, saved, digest)
            if above.skeleton is None:
                above.children.append(row)
            else:
                out.append((FINISHED, above.skeleton, *row[:2], None, *row[2:]))

        def add(conv_id: int, keys: list[bytes], sizes: list[int]) -> None:
            common = 0
            while common < min(len(keys), len(path) - 1) and path[common + 1].key == keys[common]:
                common += 1
            while len(path) > common + 1:
                close()
            for key, size in zip(keys[common:], sizes[common:], strict=True):
                above = path[-1].skeleton
                path.append(_Open(key, size, None if above is None else skeleton.child.get((above, key))))
            end = path[-1]
            end.n_convs += 1
            end.conv_id = conv_id if end.conv_id is None else min(end.conv_id, conv_id)
            if end.skeleton is not None:
                out.append((END, end.skeleton, conv_id, *[None] * 7))
            elif end.ends is None:
                end.ends = hashlib.sha256(str(conv_id).encode())
            else:
                end.ends.update(f",{conv_id}".encode())

        def flush() -> pa.RecordBatch:
            columns = zip(*out, strict=True) if out else [[]] * len(names)
            batch = pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names)
            out.clear()
            return batch

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "keys", "sizes")), strict=True):
                add(*row)
            yield flush()
        if path[0].n_convs or len(path) > 1:
            while path:
                close()
            yield flush()

    return finish


def _combine(rows: DataFrame, skeleton: _Skeleton) -> list[tuple]:
    """The skeleton's nodes, from the shares of all shards."""
    shares = rows.where(F.col("kind") == SHARE).groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    found = {r["skeleton"]: r.asDict() for r in shares.collect()}
    ends = rows.where(F.col("kind") == END).select("skeleton", "conv_id").repartition("skeleton").sortWithinPartitions("skeleton", "conv_id")
    digests = {r["skeleton"]: r["digest"] for r in ends.mapInArrow(_digest_ids, "skeleton int, digest string").collect()}
    for node in sorted(found, reverse=True):  # children come after their parents
        own, above = found[node], found.get(skeleton.parent[node])
        own["n_leaves"] = own["n_leaves"] or 1
        own["saved_tokens"] += (own["n_convs"] - 1) * skeleton.size[node]
        if above:
            above["n_children"] += 1
            above["n_leaves"] += own["n_leaves"]
            above["saved_tokens"] += own["saved_tokens"]
    none = hashlib.sha256().hexdigest()
    return [(node, own["conv_id"], skeleton.depth[node], found[skeleton.parent[node]]["conv_id"] if node else None, own["n_convs"],
             own["n_children"], own["n_leaves"], own["saved_tokens"], digests.get(node, none)) for node, own in found.items()]


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, read in order: one pass, nothing kept."""
    node, digest = None, None
    for batch in batches:
        pairs = zip(*(batch.column(c).to_pylist() for c in ("skeleton", "conv_id")), strict=True)
        for key, group in groupby(pairs, key=lambda pair: pair[0]):
            text = ",".join(str(conv_id) for _, conv_id in group).encode()
            if key == node:
                digest.update(b"," + text)
                continue
            if node is not None:
                yield pa.record_batch([pa.array([node], pa.int32()), pa.array([digest.hexdigest()])], ["skeleton", "digest"])
            node, digest = key, hashlib.sha256(text)
    if node is not None:
        yield pa.record_batch([pa.array([node], pa.int32()), pa.array([digest.hexdigest()])], ["skeleton", "digest"])
