"""Stratified train/validation/test split with exact class counts, and class weights.

Rows are ordered within their class by a seeded MD5 hash of the row key, so the
choice is pseudo-random yet the same on every run and every partitioning. The
per-class rank is computed in hash-range buckets (the hash is uniform, so the
buckets are even) with small offset tables, never in one global window.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import seeded_hash60
from ledgerlens.functions.ordering import running_totals

SEED = 42
TEST_SIZE = 0.2
VALIDATION_SIZE = 0.15
HASH_BUCKET_BITS = 8


def _share(counts: dict[int, int], take_total: int, total: int) -> dict[int, int]:
    """Split ``take_total`` of ``total`` rows across classes in proportion to size.

    Each class gets floor(n_c * take / total); a row left over goes to the class
    with the larger fractional part, class 1 on a tie.
    """
    base = {c: (n * take_total) // total for c, n in counts.items()}
    left = take_total - sum(base.values())
    if left > 0:
        order = sorted(counts, key=lambda c: (-((counts[c] * take_total) % total), -c))
        for c in order[:left]:
            base[c] += 1
    return base


def split_counts(class_counts: dict[int, int], test_size: float = TEST_SIZE,
                 validation_size: float = VALIDATION_SIZE) -> dict[int, dict[str, int]]:
    """Rows per class in test, validation and train."""
    n = sum(class_counts.values())
    if n == 0:
        return {}
    t = math.ceil(test_size * n)
    trval = _share(class_counts, n - t, n)
    n2 = n - t
    v = math.ceil(validation_size * n2)
    train = _share(trval, n2 - v, n2) if n2 > 0 else {c: 0 for c in trval}
    return {c: {"test": class_counts[c] - trval[c], "validation": trval[c] - train[c], "train": train[c]}
            for c in class_counts}


def stratified_split(df: DataFrame, label: str = "Fraud", key: list[str] | None = None, seed: int = SEED,
                     test_size: float = TEST_SIZE, validation_size: float = VALIDATION_SIZE) -> DataFrame:
    """Add ``split`` ('train', 'validation', 'test') with exact per-class counts."""
    key = key or ["company", "period"]
    h = seeded_hash60(seed, *key)
    keyed = df.withColumn("_h", h)
    counts = {int(r[label]): int(r["n"]) for r in keyed.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()
              if r[label] is not None}
    plan = split_counts(counts, test_size, validation_size)
    bucket = F.shiftright(F.col("_h"), 60 - HASH_BUCKET_BITS).cast("int")
    ranked = running_totals(keyed, bucket, [F.col("_h").asc(), *[F.col(k).asc() for k in key]], {},
                            group=[label])
    test_n = F.element_at(F.create_map(*[x for c, p in plan.items() for x in (F.lit(c), F.lit(p["test"]))]),
                          F.col(label)) if plan else F.lit(0)
    val_n = F.element_at(F.create_map(*[x for c, p in plan.items() for x in (F.lit(c), F.lit(p["validation"]))]),
                         F.col(label)) if plan else F.lit(0)
    pos = F.col("_pos")
    split = F.when(pos <= test_n, F.lit("test")).when(pos <= test_n + val_n, F.lit("validation")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("_h", "_pos")


def class_weights(counts: dict[int, int], mode: str = "auto") -> dict[int, float]:
    """Class 0 weighs 1; class 1 weighs min(n0/n1, 5) ('auto'), 3 ('fixed') or 1 ('none')."""
    out = {}
    for c in counts:
        if c != 1:
            out[c] = 1.0
        elif mode == "auto":
            n0, n1 = counts.get(0, 0), counts.get(1, 0)
            out[c] = min(n0 / n1, 5.0) if n1 else 1.0
        elif mode == "fixed":
            out[c] = 3.0
        elif mode == "none":
            out[c] = 1.0
        else:
            raise ValueError(f"unknown class weight mode: {mode}")
    return out


def class_weight_frame(df: DataFrame, label: str = "Fraud", mode: str = "auto") -> DataFrame:
    """(Fraud, n, weight) per class present."""
    per = df.groupBy(F.col(label).cast("int").alias("Fraud")).agg(F.count(F.lit(1)).alias("n")).where(
        F.col("Fraud").isNotNull())
    counts = {r["Fraud"]: r["n"] for r in per.collect()}
    weights = class_weights(counts, mode)
    wmap = F.create_map(*[x for c, w in weights.items() for x in (F.lit(c), F.lit(float(w)))]) if weights else None
    return per.withColumn("weight", F.element_at(wmap, F.col("Fraud")) if wmap is not None else F.lit(None).cast("double"))


def weight_column(weights: dict[int, float], label: str = "Fraud") -> Column:
    if not weights:
        return F.lit(1.0)
    m = F.create_map(*[x for c, w in weights.items() for x in (F.lit(c), F.lit(float(w)))])
    return F.coalesce(F.element_at(m, F.col(label).cast("int")), F.lit(1.0))
