"""Toxicity of documents by a string kernel on their words.

Two words are alike if they share subsequences of three characters, gaps allowed:
each occurrence counts ``DECAY`` to the power of its span.  So an insult with
inserted, doubled or dropped characters (``id-iot``, ``i d i o t``) stays close to
the plain word.  A support vector machine learns from labelled documents which
words mark a toxic one, on Nyström features: similarities to a few hundred
landmark words, whitened by the landmarks' own kernel matrix.

The decision function is linear in a word's subsequences, so the fitted machine
is one table of subsequence weights and every word of every text is scored by
lookups.  A document is as toxic as its most toxic word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.stored import stored
from stationflow.llm.word_arrays import find_words, text_slices

DECAY = 0.7
#: Longest span of a subsequence, in bytes beyond its first.
SPAN = 5
GAPS = [(a, b) for a, b in combinations(range(1, SPAN + 1), 2)]
LANDMARKS = 300
CLASSES = 64
EDGE = 63

# Byte classes: letters, digits read as the letters they stand for, and the bytes of longer characters.
_CLASS = np.zeros(256, np.int32)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
for _digit, _letter in zip(b"013457@$", b"oieastas", strict=True):
    _CLASS[_digit] = _letter - 96
_CLASS[128:192] = 27 + np.arange(64) % 32
_CLASS[192:256] = 59 + np.arange(64) % 4


def _spell(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte classes of words one after another, each between two edges, and where each begins."""
    sizes = end - start + 2
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
    source = np.repeat(start - 1, sizes) + place
    letters = _CLASS[data[np.clip(source, 0, max(len(data) - 1, 0))]]
    letters[bounds[:-1]] = letters[bounds[1:] - 1] = EDGE
    return letters, bounds


def _subsequences(letters: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For every gap pattern: first places, subsequence codes and weight."""
    stop = np.repeat(bounds[1:], np.diff(bounds))
    for second, third in GAPS:
        first = np.flatnonzero(np.arange(len(letters)) + third < stop)
        code = (letters[first] * CLASSES + letters[first + second]) * CLASSES + letters[first + third]
        yield first, code, DECAY ** third


def _scale(sizes: np.ndarray) -> np.ndarray:
    """Length of a word's feature vector, were all its subsequences different."""
    total = np.zeros(len(sizes))
    for _, third in GAPS:
        total += np.maximum(sizes - third, 0) * DECAY ** (2 * third)
    return np.sqrt(np.maximum(total, DECAY ** (2 * SPAN)))


@dataclass(frozen=True)
class WordScorer:
    """Decision function of the machine: a weight per subsequence, and a constant."""

    weights: np.ndarray
    constant: float
    slope: float = 1.0
    centre: float = 0.0

    def of(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        letters, bounds = _spell(data, start, end)
        values = np.zeros(len(letters) + 1)
        for first, code, weight in _subsequences(letters, bounds):
            values[first] += self.weights[code] * weight
        sums = np.add.reduceat(values, bounds[:-1]) if len(start) else np.zeros(0)
        return sums / _scale(np.diff(bounds)) + self.constant


def _features(words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    codes, weights, sizes = [], [], []
    for word in words:
        data = np.frombuffer(word.encode(), np.uint8)
        letters, bounds = _spell(data, np.array([0]), np.array([len(data)]))
        found = [(code, np.full(len(code), weight)) for _, code, weight in _subsequences(letters, bounds)]
        codes.append(np.concatenate([c for c, _ in found]))
        weights.append(np.concatenate([w for _, w in found]))
        sizes.append(bounds[1])
    return codes, weights, _scale(np.array(sizes))


def fit_words(toxic: list[str], clean: list[str], landmarks: int = LANDMARKS, ridge: float = 1e-2) -> WordScorer:
    """Fit the machine on toxic and clean words (squared hinge loss, both classes of equal weight)."""
    chosen = toxic[:landmarks // 2] + clean[:landmarks - min(len(toxic), landmarks // 2)]
    codes, weights, scale = _features(chosen)
    used = np.unique(np.concatenate(codes))  # only subsequences of landmarks count; the last row is for all others
    place = np.full(CLASSES ** 3, len(used), np.int32)
    place[used] = np.arange(len(used))
    table = np.zeros((len(used) + 1, len(chosen)), np.float32)
    for k, (code, weight) in enumerate(zip(codes, weights, strict=True)):
        np.add.at(table[:, k], place[code], weight / scale[k])
    words = toxic + clean
    codes, weights, scale = _features(words)
    likeness = np.stack([weight @ table[place[code]] for code, weight in zip(codes, weights, strict=True)]) / scale[:, None]
    number = {word: k for k, word in enumerate(words)}
    own = likeness[[number[word] for word in chosen]]
    values, vectors = np.linalg.eigh((own + own.T) / 2 + 1e-6 * np.eye(len(chosen)))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-3))
    x = np.hstack([likeness @ whiten, np.ones((len(words), 1))])
    y = np.where(np.arange(len(words)) < len(toxic), 1.0, -1.0)
    cost = np.where(y > 0, 0.5 / max(len(toxic), 1), 0.5 / max(len(clean), 1))
    w, inside = np.zeros(x.shape[1]), np.ones(len(words), bool)
    for _ in range(50):
        part = x[inside] * cost[inside, None]
        w = np.linalg.solve(part.T @ x[inside] + ridge / len(chosen) * np.eye(x.shape[1]), part.T @ y[inside])
        again = y * (x @ w) < 1
        if (again == inside).all():
            break
        inside = again
    return WordScorer((table @ (whiten @ w[:-1])).astype(np.float32)[place], float(w[-1]))


def score_words(docs: DataFrame, scorer: WordScorer | None) -> DataFrame:
    """Adds ``score`` (0 to 1) and ``span`` (the most toxic word) to ``docs``; columns with these names are replaced.

    Single letters in a row are read as one spelled-out word.  Null, empty and
    blank texts get the lowest score, 0, and no span; so do all without a scorer.
    """
    docs = docs.drop("score", "span")
    if scorer is None:
        return docs.withColumns({"score": F.lit(0.0), "span": F.lit(None).cast("string")})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = [], []
            for part in text_slices(batch.column("text")):
                found, span = _most_toxic(part, scorer)
                scores.append(found)
                spans.extend(span)
            values = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.record_batch([*batch.columns, pa.array(values), pa.array(spans, pa.string())],
                                  [*batch.schema.names, "score", "span"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{schema}, score double, span string")


def _most_toxic(part, scorer: WordScorer) -> tuple[np.ndarray, list[str | None]]:
    words = find_words(part, lower=True)
    start, end, row, code = words.start, words.end, words.row_of(), words.hash
    single = end - start == 1
    follows = np.zeros(len(start), bool)
    follows[1:] = single[1:] & single[:-1] & (row[1:] == row[:-1]) & (start[1:] - end[:-1] == 1)
    head = np.flatnonzero(~follows)
    if len(head) < len(start):  # letters in a row become one word
        last = np.append(head[1:], len(start)) - 1
        code = np.where(last > head, ~np.arange(len(head), dtype=np.uint64), code[head])
        start, end, row = start[head], end[last], row[head]
    _, first, which = np.unique(code, return_index=True, return_inverse=True)
    values = scorer.of(part.data, start[first], end[first])[which]
    best, spans = np.full(part.rows, -np.inf), [None] * part.rows
    np.maximum.at(best, row, values)
    text = part.data.tobytes()
    for k in np.flatnonzero(values == best[row]) if len(row) else ():
        spans[row[k]] = text[start[k]:end[k]].decode("utf-8", "replace")
    scores = 1 / (1 + np.exp(-np.clip(scorer.slope * (best - scorer.centre), -700, 700)))
    return np.where(np.isfinite(best), scores, 0.0), spans


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, most_docs: int = 20_000,
                   most_words: int = 4_000) -> WordScorer | None:
    """Learn toxic words from labelled documents; None without labelled documents of both kinds.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); ``usable`` filters its rows.  The
    machine is fitted on a sample of about ``most_docs`` labelled documents and
    ``most_words`` clean words, whatever the size of the corpus.
    """
    labels = labels.where("toxic is not null and doc_id is not null").where(F.lit(True) if usable is None else usable)
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, most_docs / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = stored(docs.select("doc_id", "text").join(chosen, "doc_id"), "toxicity_sample")
    text = F.translate(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    held = sample.select("doc_id", "toxic", F.explode(F.array_distinct(F.split(text, r"[ \t\n\x0B\f\r]+"))).alias("word"))
    held = held.withColumn("word", F.btrim("word", F.lit(".,;:!?\"'()"))).where("length(word) between 3 and 40")
    counts = stored(held.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")), "toxicity_words")
    telling = counts.where("bad >= 2 and good * 50 <= bad")
    # A toxic document's witnesses: the words most toxic documents share with it and clean ones don't.
    of_doc = held.where("toxic = 1").join(telling, "word")
    top = of_doc.groupBy("doc_id").agg(F.max("bad").alias("top"))
    witnesses = of_doc.join(top, "doc_id").where("bad * 2 >= top").groupBy("word").agg(F.count("*").alias("n"))
    toxic = [r.word for r in witnesses.orderBy(F.desc("n"), "word").limit(most_words).collect()]
    plain = counts.where("good > 0 and bad <= good").orderBy(F.xxhash64("word")).limit(most_words)
    clean = [r.word for r in plain.collect()]
    if not toxic or not clean:
        return None
    scorer = fit_words(toxic, clean)
    # Clean documents' worst words are the examples that matter most.
    worst = score_words(sample.where("toxic = 0"), scorer).groupBy("span").agg(F.max("score").alias("score"))
    hard = [r.span.strip(".,;:!?\"'()") for r in worst.where("span is not null").orderBy(F.desc("score"), "span").limit(most_words).collect()]
    clean = list(dict.fromkeys([*hard, *clean]))
    scorer = fit_words(toxic, [w for w in clean if w and w not in set(toxic)])
    return _calibrated(scorer, score_words(sample, scorer).where("span is not null").select("score", "toxic").collect())


def _calibrated(scorer: WordScorer, scored: list) -> WordScorer:
    """Slope and centre that turn margins into probabilities (logistic regression on the sample)."""
    p = np.clip(np.array([r.score for r in scored]), 1e-12, 1 - 1e-12)
    x, y = np.log(p / (1 - p)), np.array([r.toxic for r in scored], float)
    design, w = np.stack([x, np.ones(len(x))], 1), np.array([1.0, 0.0])
    for _ in range(30):
        q = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = (design * (q * (1 - q))[:, None]).T @ design + 1e-3 * len(x) * np.diag([1e-2, 1e-4])
        w = w + np.clip(np.linalg.solve(slope, design.T @ (y - q) - 1e-5 * len(x) * w), -2, 2)
    return WordScorer(scorer.weights, scorer.constant, float(w[0]), float(-w[1] / w[0]))
