"""Toxic passages by maximum-scoring segment search.

Every word has a log-odds score: how much likelier it is in toxic than in other
documents, drawn towards zero by a Dirichlet prior where it is rare. One linear scan
finds all maximal runs of words with a high total. Extreme-value statistics say how
surprising a total is in a harmless text of the same length, and a document's
evidence, summed over its significant passages, is turned into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import words
from ledgerlens.llm.workspace import arrow_function, small_side

SLOTS = 1 << 18  # hashed vocabulary: bounds the score table sent to every executor (2 MB)
PRIOR = 20.0  # pseudo-occurrences of every word, split like all words between the classes
DRIFT = 1.0  # taken off every word's score, so that ordinary words end a passage
STEM = 4  # leading bytes of a word that are scored beside it
BINS = 400  # of document evidence, for the calibration
RESULT = "score double, evidence double, passages array<struct<first:int,last:int,total:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores by slot, the decay of harmless maxima, and the calibration line."""

    scores: np.ndarray
    decay: float
    intercept: float
    slope: float


def _slots(text: bytes | None) -> np.ndarray:
    """Slots of each word (first row) and of its beginning (second row)."""
    found, digest = words(text or b""), xxhash.xxh3_64_intdigest
    return np.array([[digest(w) for w in found], [digest(w[:STEM], 1) for w in found]], np.uint64).astype(np.int64) & (SLOTS - 1)


def _values(text: bytes | None, scores: np.ndarray) -> np.ndarray:
    """A score per word: its own or that of its beginning, which also knows inflected and compound forms."""
    return scores[_slots(text)].max(axis=0) if text else np.zeros(0)


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, total), disjoint, in one scan."""
    positive = np.flatnonzero(scores > 0)
    if not len(positive):
        return []
    total = np.concatenate([[0.0], np.cumsum(scores)])
    kept: list[tuple[float, float, int, int, int]] = []  # total before and after, first, last, nearest earlier passage with a lower total before it
    for i in positive.tolist():
        before, after, first = total[i], total[i + 1], i
        at = len(kept) - 1
        while at >= 0:
            if kept[at][0] >= before:
                at = kept[at][4]
            elif kept[at][1] >= after:
                break
            else:
                before, _, first, _, lower = kept[at]
                del kept[at:]
                at = lower
        kept.append((before, after, first, i, at))
    return [(first, last, after - before) for before, after, first, last, _ in kept]


def _evidence(text: bytes | None, scores: np.ndarray, decay: float) -> tuple[float, list]:
    """Summed surprise of the significant passages, and the passages."""
    values = _values(text, scores)
    found = [(a, b, s) for a, b, s in segments(values) if decay * s > np.log(len(values) * 20)]  # E-value below 0.05
    return sum(decay * s - np.log(len(values)) for _, _, s in found), found


def _word_counts(labelled: DataFrame) -> np.ndarray:
    """Occurrences by class and slot over all labelled texts, summed in each task first."""

    def counted(batches):
        total = np.zeros(2 * SLOTS, np.int64)
        for batch in batches:
            for text, label in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["label"].to_pylist()):
                found = np.unique(_slots(text))  # a word counts once per text
                total[found + label * SLOTS] += 1
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot, pa.int64()), pa.array(total[slot], pa.int64())], ["slot", "n"])

    rows = labelled.mapInArrow(counted, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(2 * SLOTS)
    out[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    return out.reshape(2, SLOTS)


def _decay(scores: np.ndarray, share: np.ndarray) -> float:
    """The rate at which maxima thin out in harmless text: the positive root of E[exp(rate * score)] = 1."""
    low, high = 0.0, 1.0
    if not (scores > 0).any() or share @ scores >= 0:
        return 1.0
    while share @ np.exp(high * scores) < 1 and high < 64:
        low, high = high, high * 2
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if share @ np.exp(middle * scores) < 1 else (low, middle)
    return high


def _calibrated(x: np.ndarray, n: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the evidence, over bins, by Newton steps with a weak prior."""
    beta, design = np.zeros(2), np.stack([np.ones_like(x), x], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (toxic - n * p) - 1e-2 * beta
        hessian = (design * (n * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return float(beta[0]), float(max(beta[1], 0.0))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from all documents with a 0/1 label.

    Null labels are left out. Without labels, or with one class only, every text scores
    the smoothed share of toxic labels.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label")).distinct()
    labelled = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(small_side(known, 16), "_id").select("text", "label")
    counts = _word_counts(labelled)
    sums = counts.sum(axis=1) + 1
    rate = sums / sums.sum()
    odds = np.log((counts[1] + PRIOR * rate[1]) / (counts[0] + PRIOR * rate[0])) - np.log(rate[1] / rate[0])
    scores = odds - DRIFT
    decay = _decay(scores, counts[0] / max(1.0, counts[0].sum()))

    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array([_evidence(t, scores, decay)[0] for t in texts.cast(pa.binary()).to_pylist()], pa.float64())

    place = F.least(F.floor(F.log1p(arrow_function(evidence, "double")("text")) * 50), F.lit(BINS - 1)).alias("bin")
    bins = labelled.select(place, "label").groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")).collect()
    x, n, toxic = (np.array([float(r[i]) for r in bins]) for i in range(3))
    return ToxicityModel(scores, decay, *_calibrated(x / 50, n, toxic))


def score(docs: DataFrame, model: ToxicityModel, output: str = "toxicity", text_col: str = "text") -> DataFrame:
    """Add a struct with the probability that a text is toxic, its evidence and its toxic passages.

    Passages are given by first and last word. Null and empty texts have none and get the
    lowest score. All columns are kept; ``output`` must be a new name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(texts: pa.Array) -> pa.Array:
        m, out = shared.value, []
        for t in texts.cast(pa.binary()).to_pylist():
            evidence, found = _evidence(t, m.scores, m.decay)
            p = 1 / (1 + np.exp(-np.clip(m.intercept + m.slope * np.log1p(evidence), -30, 30)))
            out.append({"score": float(p), "evidence": float(evidence),
                        "passages": [{"first": a, "last": b, "total": float(s)} for a, b, s in found]})
        passage = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("total", pa.float64())])
        return pa.array(out, pa.struct([("score", pa.float64()), ("evidence", pa.float64()), ("passages", pa.list_(passage))]))

    return docs.withColumn(output, arrow_function(scored, RESULT)(F.col(text_col)))
