"""Encode texts with a SentencePiece vocabulary into their N best segmentations, and decode them.

All ways to cut a text into pieces form a lattice.  A forward Viterbi pass gives
the best score from the start to every position.  A backward search from the end
then expands partial segmentations in order of their own score plus that forward
score; as the forward score is exact, complete segmentations leave the queue
best first (A*).

No piece crosses the start of a word or a line break, so the lattice of a text is
a chain of small lattices, one per word.  The forward pass runs once per distinct
word and also tells what the word's second choice costs.  The N best
segmentations of a whole text differ only in the words where that is least, so
only those are searched.

Texts survive a round trip exactly: characters without a piece, and the sign
that stands for a space inside the vocabulary, are encoded as bytes.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.stored import small_batches

SPACE = "▁"
#: A word with the spaces before it, a line break, or spaces before a line break or the end.
WORDS = re.compile(r"\n| *[^ \n]+| +")
#: Texts are cut into words this many characters at a time.
PART_CHARS = 1 << 20
#: Distinct words that a worker remembers.
MOST_WORDS = 250_000
#: What further segmentations change in the best one.
OTHERS = "array<array<struct<start: int, size: int, ids: array<int>>>>"
#: Documents encoded at a time.
ROWS = 1000


@dataclass(frozen=True)
class Pieces:
    """A vocabulary.

    ``scores`` has score and ids of every piece, and None for what only starts a
    longer one; ``byte_ids`` the ids of the 256 bytes; ``texts`` the text of every id.
    """

    name: str
    scores: dict[str, tuple[float, tuple[int]] | None]
    byte_ids: list[int]
    byte_score: float
    texts: list[bytes]

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a model file.

        Models made by merging pairs store the rank of each merge, not a
        probability; their scores become those of Zipf's law, -log(rank + 2).
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [k for k in range(model.get_piece_size()) if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k))]
        raw = {k: model.get_score(k) for k in plain}
        ranked = all(v == -round(-v) for v in raw.values())
        scores = {model.id_to_piece(k): (-log(2 - v) if ranked else v, (k,)) for k, v in raw.items()}
        scores = {p: s for p, s in scores.items() if SPACE not in p.lstrip(SPACE) and "\n" not in p[1:]}
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        texts = [b""] * model.get_piece_size()
        for piece, (_, (k,)) in scores.items():
            texts[k] = piece.replace(SPACE, " ").encode()
        for b, k in enumerate(byte_ids):
            texts[k] = bytes([b])
        starts = {piece[:k]: None for piece in scores for k in range(1, len(piece))}
        return cls(path, starts | scores, byte_ids, min(s for s, _ in scores.values()) - 1, texts)

    def _lattice(self, word: str) -> tuple[list[float], list[list]]:
        """Best score from the start to every position, and the pieces that end there: start, score, ids."""
        size, known = len(word), self.scores
        best, edges = [0.0] + [-1e300] * size, [[] for _ in range(size + 1)]
        marked = word.replace(SPACE, "\0").replace(" ", SPACE)
        for start in range(size):
            here, alone = best[start], False
            for end in range(start + 1, size + 1):
                found = known.get(marked[start:end], False)
                if found is False:  # no piece starts like this
                    break
                if found:
                    alone = alone or end == start + 1
                    edges[end].append((start, found[0], found[1]))
                    if here + found[0] > best[end]:
                        best[end] = here + found[0]
            if not alone:
                data = word[start].encode()
                score = self.byte_score * len(data)
                edges[start + 1].append((start, score, tuple(self.byte_ids[b] for b in data)))
                best[start + 1] = max(best[start + 1], here + score)
        return best, edges

    def segment(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a word, best first: score and ids."""
        best, edges = self._lattice(word)
        queue, order, done = [(-best[-1], 0, len(word), 0.0, None)], 0, []
        while queue and len(done) < n:
            _, _, at, score, path = heapq.heappop(queue)
            if at == 0:
                ids = []
                while path:
                    ids.extend(path[0])
                    path = path[1]
                done.append((score, tuple(ids)))
                continue
            for start, gain, ids in edges[at]:
                order += 1
                heapq.heappush(queue, (-(best[start] + gain + score), order, start, gain + score, (ids, path)))
        return done

    def first_choice(self, word: str) -> tuple[float, list[int], float]:
        """Score and ids of the best segmentation, and what the second best costs more."""
        size, get, marked = len(word), self.scores.get, word.replace(SPACE, "\0").replace(" ", SPACE)
        first, second, back = [0.0] + [-1e300] * size, [-1e300] * (size + 1), [None] * (size + 1)
        for start in range(size):
            best, other, end = first[start], second[start], start + 1
            found = longer = get(marked[start], False)
            if not found:
                data = word[start].encode()
                found = self.byte_score * len(data), tuple(self.byte_ids[b] for b in data)
            while True:
                if found:
                    gain = found[0]
                    total, before = best + gain, first[end]
                    if total > before:
                        runner_up = other + gain
                        second[end] = before if before > runner_up else runner_up
                        first[end], back[end] = total, (start, found[1])
                    elif total > second[end]:
                        second[end] = total
                end += 1
                if longer is False or end > size:  # no piece starts like this
                    break
                found = longer = get(marked[start:end], False)
        path, at = [], size
        while at:
            at, ids = back[at]
            path.append(ids)
        return first[size], [k for ids in reversed(path) for k in ids], first[size] - second[size] if second[size] > -1e299 else float("inf")


class _Lexicon(dict):
    """Numbers the distinct words of a process and keeps their best segmentation and the cost of the second."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces, self.words = pieces, []
        self.ids, self.ends, self.score, self.gap = array("i"), array("q", [0]), array("d"), array("d")
        self.others: dict[int, list[tuple[float, tuple[int, ...]]]] = {}

    def __missing__(self, word: str) -> int:
        score, ids, gap = self.pieces.first_choice(word)
        self.ids.extend(ids)
        self.ends.append(len(self.ids))
        self.score.append(score)
        self.gap.append(gap)
        self.words.append(word)
        self[word] = number = len(self.words) - 1
        return number

    def choices(self, number: int, n: int) -> list[tuple[float, tuple[int, ...] | None]]:
        """What a word's ``n`` best segmentations add to the best score, and their ids; None for the best one's."""
        known = self.others.get(number)
        if known is None or len(known) < n:
            found = self.pieces.segment(self.words[number], n)
            best = tuple(self.ids[self.ends[number]:self.ends[number + 1]])
            known = [(0.0, None)] + [(score - found[0][0], ids) for score, ids in found if ids != best]
            self.others[number] = known
        return known[:n]


#: Lexicons by vocabulary, kept while a Python worker serves one task after another.
_LEXICONS: dict[str, _Lexicon] = {}


def _lexicon(pieces: Pieces) -> _Lexicon:
    known = _LEXICONS.get(pieces.name)
    if known is None or len(known) > MOST_WORDS:
        known = _LEXICONS[pieces.name] = _Lexicon(pieces)
    return known


def _parts(text: str) -> Iterator[str]:
    """A text in parts that end where a word does."""
    at = 0
    while at < len(text):
        end = text.find(" ", at + PART_CHARS)
        while 0 < end and text[end - 1] == " ":
            end = text.find(" ", end + 1)
        end = end if end > 0 else len(text)
        yield text[at:end]
        at = end


def _words(text: str | None) -> list[str]:
    """The words of a text that starts with one more space."""
    return [word for part in _parts(" " + text) for word in WORDS.findall(part)] if text else []


def _best_segmentations(lexicon: _Lexicon, words: np.ndarray, gaps: np.ndarray, total: float, n: int) -> list[tuple[float, dict]]:
    """The ``n`` best segmentations of a whole text: score, and the ids of each word (by place) that the best one cuts otherwise."""
    open_ = np.flatnonzero(np.isfinite(gaps))
    if len(open_) > n - 1:
        open_ = open_[np.argsort(gaps[open_], kind="stable")[:n - 1]]
    found = [(total, {})]
    for k in open_.tolist():  # no other word's second choice can be among the n best
        choices = lexicon.choices(int(words[k]), n)
        found = heapq.nlargest(n, ((t + more, changed if ids is None else changed | {k: ids}) for t, changed in found for more, ids in choices),
                               key=itemgetter(0))
    return found


def encode_documents(docs: DataFrame, pieces: Pieces, n_best: int = 4) -> DataFrame:
    """Adds the ``n_best`` best segmentations of every text to ``docs``.

    ``ids`` is the best one, ``scores`` has the score of each, descending.  ``others``
    holds the second and later ones as what they change in ``ids``: from ``start``
    (from 0), ``size`` pieces become ``ids``; :func:`segmentations` writes them out.
    A space is put before the text, as before every word.  Null and empty texts
    have no pieces and the one score 0.  Columns with these three names are replaced.
    """
    docs = docs.drop("ids", "scores", "others")
    small_batches(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                lexicon, rows = _lexicon(pieces), batch.slice(first, ROWS)
                numbers = [np.array([lexicon[word] for word in _words(text.as_py())], np.int32) for text in rows.column("text")]
                yield _encoded(rows, lexicon, numbers, n_best)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(encode, f"{schema}, ids array<int>, scores array<double>, others {OTHERS}")


def _encoded(batch: pa.RecordBatch, lexicon: _Lexicon, numbers: list[np.ndarray], n: int) -> pa.RecordBatch:
    pool, ends = np.array(lexicon.ids, np.int32), np.array(lexicon.ends)
    score, gap = np.array(lexicon.score), np.array(lexicon.gap)
    ids, totals, others = [], [], []
    for number in numbers:
        sizes = ends[number + 1] - ends[number]
        starts = np.cumsum(sizes) - sizes
        ids.append(pool[np.arange(sizes.sum()) + np.repeat(ends[number] - starts, sizes)])
        found = _best_segmentations(lexicon, number, gap[number], float(score[number].sum()), n)
        totals.append([total for total, _ in found])
        others.append([[{"start": int(starts[k]), "size": int(sizes[k]), "ids": changed[k]} for k in sorted(changed)] for _, changed in found[1:]])
    kind = pa.list_(pa.list_(pa.struct([("start", pa.int32()), ("size", pa.int32()), ("ids", pa.list_(pa.int32()))])))
    return pa.record_batch([*batch.columns, _lists(ids, pa.int32()), pa.array(totals, pa.list_(pa.float64())), pa.array(others, kind)],
                           [*batch.schema.names, "ids", "scores", "others"])


def segmentations(ids: str = "ids", others: str = "others") -> Column:
    """All segmentations of a text that :func:`encode_documents` found, each with all its ids, best first."""
    def whole(changes: Column) -> Column:
        start = F.aggregate(changes, F.struct(F.array().cast("array<int>").alias("ids"), F.lit(0).alias("at")), lambda done, change: F.struct(
            F.concat(done["ids"], F.slice(ids, done["at"] + 1, change["start"] - done["at"]), change["ids"]).alias("ids"),
            (change["start"] + change["size"]).alias("at")))
        return F.concat(start["ids"], F.slice(ids, start["at"] + 1, F.size(ids)))

    return F.concat(F.array(ids), F.transform(others, whole))


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows) if rows else [], kind))


def decode_documents(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """Adds ``decoded``, the text of ``ids``, and ``others_decode`` to a table of :func:`encode_documents`; null ids give an empty text.

    ``others_decode`` tells whether all further segmentations give that text too.
    """
    encoded = encoded.drop("decoded", "others_decode")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(pieces.texts, pa.binary())
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = batch.slice(first, ROWS)
                lists = rows.column("ids")
                ends = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])
                flat = lists.flatten()
                found = table.take(flat)
                places = np.concatenate([[0], np.cumsum(pc.binary_length(found).to_numpy(zero_copy_only=False), dtype=np.int64)])
                data = b"" if not len(found) else found.buffers()[2].to_pybytes()
                bounds = places[ends]
                texts = [data[start + 1:end] for start, end in zip(bounds[:-1], bounds[1:], strict=True)]
                same = [all(b"".join([pieces.texts[k] for k in change["ids"]]) == data[places[at + change["start"]]:places[at + change["start"] + change["size"]]]
                            for changes in others or [] for change in changes)
                        for at, others in zip(ends.tolist(), rows.column("others").to_pylist())]
                yield pa.record_batch([*rows.columns, pa.array(texts, pa.binary()).cast(pa.string()), pa.array(same, pa.bool_())],
                                      [*rows.schema.names, "decoded", "others_decode"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{schema}, decoded string, others_decode boolean")
