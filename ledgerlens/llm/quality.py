"""Document quality by ordinal cumulative-link regression on graded ratings.

Ratings are ordered grades. One set of weights over hashed text features places a
document on a quality scale, and ordered thresholds cut that scale into grades:
P(grade > k) = sigmoid(position - threshold k). The model gives the expected grade
and the probability of reaching any grade, which selection uses.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.workspace import arrow_function, small_side

SLOTS = 1 << 16
MAX_FIT_ROWS = 8_000  # labelled documents the fit uses; it runs in memory
STEPS = 200
PART = 1 << 18  # feature entries a step of the fit works on at a time
FEATURES = pa.struct([("slots", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))])

# A word's shape: its runs of lower-case letters, capitals and digits as one a, A or 0.
_SHAPE = bytes(97 if 97 <= i <= 122 or i > 127 else 65 if 65 <= i <= 90 else 48 if 48 <= i <= 57 else i for i in range(256))
_RUN = re.compile(rb"(.)\1+")


@dataclass(frozen=True)
class QualityModel:
    """Grades in order, weights by slot, and one threshold between neighbouring grades."""

    grades: list[float]
    weights: np.ndarray
    thresholds: np.ndarray


def _features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word shapes, each kind scaled to unit length; nothing for a blank text."""
    text = text or b""
    slots, values = [], []
    for kind, found in ((b"w", text.lower().split()), (b"s", _RUN.sub(rb"\1", text.translate(_SHAPE)).split())):
        counts = Counter(found)
        if counts:
            n = np.fromiter(counts.values(), np.float32, len(counts))
            slots.append(np.fromiter((xxhash.xxh3_64_intdigest(kind + w) % SLOTS for w in counts), np.int32, len(counts)))
            values.append(n / np.sqrt((n * n).sum()))
    if not slots:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    return np.concatenate(slots), np.concatenate(values)


def _extracted(texts: pa.Array) -> pa.Array:
    rows = [_features(t) for t in texts.cast(pa.binary()).to_pylist()]
    return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], FEATURES[0].type), pa.array([r[1] for r in rows], FEATURES[1].type)],
                                      fields=list(FEATURES))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _summed(index: np.ndarray, size: int, weight) -> np.ndarray:
    """Sums of ``weight(part)`` by index, over one part of the entries after the other, to keep temporary arrays small."""
    total = np.zeros(size)
    for at in range(0, len(index), PART):
        part = slice(at, at + PART)
        total += np.bincount(index[part], weight(part), minlength=size)
    return total


def _solve(row: np.ndarray, slot: np.ndarray, value: np.ndarray, grade: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood by Adam over all rows; thresholds stay ordered as a start plus positive steps."""
    share = np.bincount(grade, minlength=levels) / len(grade)
    start = np.log(np.clip(np.cumsum(share)[:-1], 0.01, 0.99) / np.clip(1 - np.cumsum(share)[:-1], 0.01, 0.99))
    gaps = np.log(np.maximum(np.diff(start), 0.1))
    x = np.concatenate([np.zeros(SLOTS), start[:1], gaps])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, STEPS + 1):
        cuts = x[SLOTS] + np.concatenate([[0.0], np.cumsum(np.exp(x[SLOTS + 1:]))])
        place = _summed(row, len(grade), lambda part: value[part] * x[slot[part]])
        upper = np.where(grade < levels - 1, _sigmoid(np.append(cuts, 0)[grade] - place), 1.0)
        lower = np.where(grade > 0, _sigmoid(np.append(cuts, 0)[grade - 1] - place), 0.0)
        p = np.maximum(upper - lower, 1e-9)
        up, down = upper * (1 - upper) / p, lower * (1 - lower) / p  # slopes of the log-likelihood in either threshold
        by_cut = np.bincount(grade, up, minlength=levels)[:-1] - np.bincount(grade, down, minlength=levels)[1:]
        later = np.cumsum(by_cut[::-1])[::-1]
        pull = down - up
        by_weight = _summed(slot, SLOTS, lambda part: pull[row[part]] * value[part])
        gradient = -np.concatenate([by_weight, later[:1], later[1:] * np.exp(x[SLOTS + 1:])]) / len(grade)
        gradient[:SLOTS] += 1e-5 * x[:SLOTS]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        x = x - 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return x[:SLOTS], x[SLOTS] + np.concatenate([[0.0], np.cumsum(np.exp(x[SLOTS + 1:]))])


def fit(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "quality",
        max_fit_rows: int = MAX_FIT_ROWS) -> QualityModel:
    """Fit on at most ``max_fit_rows`` rated documents, chosen by a hash of their id.

    Null grades are left out. With fewer than two grades there is no threshold, and every
    document gets the one grade (0 without any rating).
    """
    rated = ratings.where(F.col(grade_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(grade_col).cast("double").alias("grade"))
    chosen = rated.orderBy(F.xxhash64("_id"), "_id", "grade").limit(max_fit_rows)
    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(small_side(chosen, 24), "_id")
            .select("_id", "grade", arrow_function(_extracted, "slots array<int>, values array<float>")("text").alias("f"))
            .select("_id", "grade", "f.*").toArrow().sort_by([("_id", "ascending"), ("grade", "ascending")]).combine_chunks())
    grades, grade = np.unique(rows["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel([float(g) for g in grades] or [0.0], np.zeros(SLOTS), np.zeros(0))
    lists = rows["slots"].combine_chunks()
    row = np.repeat(np.arange(len(grade), dtype=np.int32), np.diff(lists.offsets.to_numpy()))
    weights, cuts = _solve(row, lists.values.to_numpy(), rows["values"].combine_chunks().values.to_numpy(), grade, len(grades))
    return QualityModel([float(g) for g in grades], weights, cuts)


def rate(docs: DataFrame, model: QualityModel, output: str = "rating", text_col: str = "text") -> DataFrame:
    """Add a struct with ``expected`` grade and ``reaches``, the probability of each grade above the lowest or a better one.

    Blank and null texts have no features and sit at the scale's zero. All columns are
    kept; ``output`` must be a new name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rated(texts: pa.Array) -> pa.Array:
        m = shared.value
        place = np.array([m.weights[s] @ v for s, v in map(_features, texts.cast(pa.binary()).to_pylist())], float)
        reaches = _sigmoid(place[:, None] - m.thresholds[None, :]) if len(place) else np.zeros((0, len(m.thresholds)))
        expected = m.grades[0] + reaches @ np.diff(m.grades)
        return pa.StructArray.from_arrays([pa.array(expected, pa.float64()), pa.array(list(reaches), pa.list_(pa.float64()))],
                                          ["expected", "reaches"])

    return docs.withColumn(output, arrow_function(rated, "expected double, reaches array<double>")(F.col(text_col)))
