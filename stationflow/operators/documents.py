"""Feature documents of any shape, flattened without knowing their keys.

Documents are JSON objects that may nest.  The order of their keys decides which of
two leaves with the same name counts, and numbers, text and nested JSON must stay
apart; Spark's own JSON types keep neither.  So each document is parsed once, in
Arrow batches, by the standard JSON parser.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAF = "array<struct<feature: string, kind: string, number: double, text: string>>"
_LEAF_TYPE = pa.list_(pa.struct([("feature", pa.string()), ("kind", pa.string()), ("number", pa.float64()), ("text", pa.string())]))


class _Pairs(list):
    """The members of a JSON object in document order, repeated keys included."""


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


_DECODER = json.JSONDecoder(object_pairs_hook=_Pairs, parse_int=float, parse_constant=_refuse)


def document_leaves(document: str | None, separator: str = "_") -> list[dict]:
    """The leaves of one JSON object, each name once, the last one counting; nothing for any other text."""
    try:
        members = _DECODER.decode(document or "")
    except ValueError:
        return []
    if not isinstance(members, _Pairs):
        return []
    found, open_ = {}, [("", iter(members))]
    while open_:
        prefix, rest = open_[-1]
        for key, value in rest:
            if isinstance(value, _Pairs):
                open_.append((f"{prefix}{key}{separator}", iter(value)))
                break
            found[prefix + key] = value
        else:
            open_.pop()
    return [_leaf(name, value) for name, value in found.items()]


def _leaf(name: str, value) -> dict:
    kind, number, text = "null", None, None
    if isinstance(value, bool):
        kind, text = "boolean", str(value).lower()
    elif isinstance(value, float):
        kind, number = "number", value
    elif isinstance(value, str):
        kind, text = "string", _whole(value)
    elif isinstance(value, list):
        kind = "array"
    return {"feature": _whole(name), "kind": kind, "number": number, "text": text}


def _whole(text: str) -> str:
    """Text without halves of surrogate pairs, which JSON can escape but no column can hold."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def flatten_feature_documents(documents: DataFrame, column: str = "feature_json", separator: str = "_") -> DataFrame:
    """One row per document and leaf: the document's other columns, ``feature``, ``kind``, ``number`` and ``text``.

    ``feature`` joins the keys from the outside in with ``separator``.  ``kind`` is number,
    string, boolean, null or array; an array is one leaf.  Empty objects have no
    leaf, and text that is no JSON object gives no row.
    """
    kept = [c for c in documents.columns if c != column]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = pa.array([document_leaves(text, separator) for text in batch.column(column).to_pylist()], _LEAF_TYPE)
            yield pa.record_batch([*(batch.column(c) for c in kept), leaves], [*kept, "_leaves"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in documents.select(*kept).dtypes)
    parsed = documents.select(*kept, column).mapInArrow(parse, f"{schema}, _leaves {LEAF}")
    return parsed.select(*kept, F.explode("_leaves").alias("_leaf")).select(*kept, "_leaf.*")


def feature_columns(leaves: DataFrame, keys, names=None) -> DataFrame:
    """Numeric leaves as one row per ``keys`` and one column per feature.

    ``names`` lists the features; by default every name found gets a column, which
    takes a pass over the leaves first.
    """
    numbers = leaves.where(F.col("kind") == "number")
    return numbers.groupBy(*keys).pivot("feature", names).agg(F.first("number"))
