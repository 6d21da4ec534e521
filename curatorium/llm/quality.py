"""Ordinal quality model: one weight for each hashed word feature, and ordered grade thresholds.

For a text with score ``s`` the chance of a grade above ``k`` is ``sigmoid(s - threshold[k])``, so
all grades share the weights. The features of a text are the distinct hashes of its words and of
their last three bytes. The model is fitted on a bounded sample of graded texts and then scores
every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import chunks, mix, words

BITS = 18
MAX_ROWS = 12_000
MAX_VALUES = 20_000_000


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of all texts, in text order, and where each text's begin."""
    found = words(texts, lower=True)
    tail = np.zeros(len(found.hash), np.uint64)
    for k in range(1, 4):
        at = found.end - k
        tail = tail << np.uint64(8) | np.where(at >= found.start, found.data[np.maximum(at, 0)], 0).astype(np.uint64)
    both = np.concatenate([found.hash, mix(tail + np.uint64(1))]) >> np.uint64(64 - BITS)
    rows = np.concatenate([found.row, found.row]).astype(np.uint64)
    keys = np.unique(rows << np.uint64(BITS) | both)
    starts = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(BITS))
    return (keys & np.uint64((1 << BITS) - 1)).astype(np.int32), starts


def _summed(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_ordinal(values: np.ndarray, starts: np.ndarray, grades: np.ndarray, n_grades: int,
                steps: int = 80, rate: float = 0.15, sparsity: float = 3e-4) -> OrdinalModel:
    """Maximum likelihood by full-batch adaptive steps; small weights shrink to zero."""
    n, row = len(grades), np.repeat(np.arange(len(grades)), np.diff(starts))
    share = np.array([(grades > k).mean() for k in range(n_grades - 1)]).clip(1e-3, 1 - 1e-3)
    thresholds, weights = np.log((1 - share) / share), np.zeros(1 << BITS)
    thresholds = np.maximum.accumulate(thresholds + np.arange(n_grades - 1) * 1e-3)
    slow, fast = np.zeros(len(weights) + n_grades - 1), np.zeros(len(weights) + n_grades - 1)
    low, high = np.maximum(grades - 1, 0), np.minimum(grades, n_grades - 2)
    for step in range(1, steps + 1):
        score = _summed(weights[values], starts)
        above = np.where(grades > 0, _sigmoid(score - thresholds[low]), 1.0)
        beyond = np.where(grades < n_grades - 1, _sigmoid(score - thresholds[high]), 0.0)
        # d log(above - beyond) / d score = 1 - above - beyond; each threshold takes its own part.
        slope = -(1 - above - beyond) / n
        chance = np.maximum(above - beyond, 1e-9)
        at_low, at_high = above * (1 - above) / chance / n, -beyond * (1 - beyond) / chance / n
        gradient = np.concatenate([np.bincount(values, slope[row], 1 << BITS),
                                   np.bincount(low, at_low, n_grades - 1) + np.bincount(high, at_high, n_grades - 1)])
        slow, fast = 0.9 * slow + 0.1 * gradient, 0.99 * fast + 0.01 * gradient**2
        scale = rate / (np.sqrt(fast / (1 - 0.99**step)) + 1e-5)
        change = scale * slow / (1 - 0.9**step)
        weights = weights - change[:1 << BITS]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - scale[:1 << BITS] * sparsity, 0)
        thresholds = np.maximum.accumulate(thresholds - change[1 << BITS:])
    return OrdinalModel(weights.astype(np.float32), thresholds)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            values, starts = features(part["text"])
            yield pa.RecordBatch.from_arrays([part["grade"], pa.ListArray.from_arrays(starts.astype(np.int32), values)], names=["grade", "features"])


def train(docs: DataFrame, grades: DataFrame, n_grades: int, doc_id: str = "doc_id", text: str = "text",
          max_rows: int = MAX_ROWS, max_values: int = MAX_VALUES) -> OrdinalModel:
    """Fit on texts of ``docs`` with a grade from 0 in ``grades (doc_id, grade)``.

    The sample holds the ``max_rows`` graded ids of smallest hash, and of those as many as have
    ``max_values`` features together; null ids, texts and grades are left out. Without any graded
    text the model gives every text the same score.
    """
    sample = (grades.where("grade IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (docs.where(F.col(text).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
            .join(F.broadcast(sample), "doc_id").select("grade", "text"))
    found, known, held = [], [], 0
    for row in rows.mapInArrow(_features, "grade int, features array<int>").toLocalIterator():
        held += len(row.features)
        if held > max_values:
            break
        found.append(np.array(row.features, np.int32))
        known.append(row.grade)
    if not found:
        return OrdinalModel(np.zeros(1 << BITS, np.float32), np.arange(n_grades - 1) * 1e-3)
    starts = np.concatenate([[0], np.cumsum([len(f) for f in found])])
    return fit_ordinal(np.concatenate(found), starts, np.array(known), n_grades)


def grade(docs: DataFrame, model: OrdinalModel, text: str = "text", cut: float = 0.4) -> DataFrame:
    """``docs`` with ``expected_grade``, ``tail_probability`` (of the best grade) and ``kept``.

    Null and empty texts score 0, as texts without any known word do. Columns of these names are replaced.
    """
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = chunks(pa.RecordBatch.from_arrays([batch], names=["text"]), "text")
            scored = [_summed(model.weights[values], starts) for values, starts in (features(p["text"]) for p in parts)]
            yield pa.array(np.concatenate(scored) if scored else [], pa.float64())

    chances = [1 / (1 + F.exp(F.lit(float(t)) - F.col("_score"))) for t in model.thresholds]
    return (docs.withColumn("_score", score(F.col(text).cast("string")))
            .withColumns({"expected_grade": sum(chances[1:], chances[0]), "tail_probability": chances[-1]})
            .withColumn("kept", F.col("tail_probability") >= cut).drop("_score"))
