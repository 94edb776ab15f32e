"""What the finders of personal data and secrets share: span columns, the choice of
training rows and the fitting of label scores."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.text import text_blocks

#: Scores of features are kept in this many cells.
CELLS = 1 << 14
SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))


def cell(feature: str) -> int:
    """A stable cell of a feature (Python's own hash may differ between processes)."""
    value = 14695981039346656037
    for byte in feature.encode():
        value = (value ^ byte) * 1099511628211 & 0xFFFFFFFFFFFFFFFF
    return (value ^ value >> 32) % CELLS


def training_texts(documents: DataFrame, id_column: str, text_column: str, rows: int) -> list[str]:
    """The texts of at most ``rows`` documents, chosen by a hash of their id."""
    ids = documents.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id")).orderBy(F.xxhash64("id"), "id").limit(rows)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(ids), "id").where("text is not null")
    return [r["text"] for r in texts.select("text").collect()]


def find_spans(documents: DataFrame, id_column: str, text_column: str, find: Callable[[list[str]], list[list[tuple]]], kinds: tuple[str, ...]) -> DataFrame:
    """``documents``' ids with ``spans`` (kind, start, end, base) by start, then kind as in ``kinds``."""
    rows = documents.select(id_column, text_column)
    place = {kind: i for i, kind in enumerate(kinds)}
    names = ("kind", "start", "end", "base")

    def run(batches):
        for batch, texts in text_blocks(batches, text_column):
            found = [[dict(zip(names, s)) for s in sorted(spans, key=lambda s: (s[1], place[s[0]], s[2]))] for spans in find(texts.to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, SPAN)], names=[id_column, "spans"])

    kind = rows.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_column}` {kind}, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT, base: BOOLEAN>>")


class Covered:
    """Tells whether a span overlaps any of those given."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        spans = sorted(spans)
        self._starts = [start for start, _ in spans]
        self._ends = list(accumulate((end for _, end in spans), max))

    def __call__(self, start: int, end: int) -> bool:
        before = bisect_left(self._starts, end)
        return before > 0 and self._ends[before - 1] > start


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


class FeatureTable:
    """Scores of labels by feature cell, fitted by adaptive gradient steps."""

    def __init__(self, labels: int):
        self.scores, self._pace = np.zeros((CELLS, labels)), np.full((CELLS, labels), 1e-6)

    def rate(self, features: np.ndarray) -> np.ndarray:
        """Label scores of each row of feature cells."""
        return self.scores[features].sum(axis=1)

    def step(self, features: np.ndarray, error: np.ndarray) -> None:
        slope = 0.02 * self.scores
        for column in features.T:
            np.add.at(slope, column, error)
        self._pace += slope**2
        self.scores -= 0.3 * slope / np.sqrt(self._pace)
