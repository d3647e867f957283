"""Data-parallel training of the fraud network on Spark.

Rows are hashed into a fixed number of shards, one task each, and the shards are
cached. Every epoch broadcasts the current weights, optimiser moments and
batch-normalisation statistics; each task runs one epoch of mini-batch Adam on its
shard, and one more task averages the updated states weighted by shard size (federated
averaging), so that a single state returns to the driver. The next epoch's job evaluates the merged weights on the
validation rows. The driver applies early stopping (best weights restored) and
learning-rate halving on the validation loss. A fit uses at most about
``max_fit_rows`` labelled rows, which bounds what a task holds; beyond that each class
gives the same share of its rows. Which rows those are, shard membership, row order
and random seeds depend only on row keys, shard number and epoch, so the result does
not depend on how the input was partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import seeded_hash60
from ledgerlens.operators import network as nn

AUC_BINS = 200

EPOCH_SCHEMA = ("kind string, shard int, n long, state binary, loss double, correct long, tp long, fp long, "
                "fn long, hist_pos array<long>, hist_neg array<long>")

@dataclass
class TrainConfig:
    epochs: int = 100
    batch_size: int = 32
    learning_rate: float = 0.001
    patience: int = 15
    lr_patience: int = 5
    lr_factor: float = 0.5
    min_lr: float = 1e-6
    seed: int = 42
    class_weight: str = "auto"    # how much the rare class counts: 'auto', 'fixed' or 'none'
    shards: int = 4               # tasks per epoch, whatever the table's size
    max_fit_rows: int = 200_000   # labelled rows a fit uses; larger tables give a seeded share of each class


@dataclass
class TrainResult:
    params: dict[str, np.ndarray]
    history: list[dict] = field(default_factory=list)
    best_epoch: int = 0


def _metrics_accumulate(p: np.ndarray, y: np.ndarray) -> dict:
    pred = (p > 0.5).astype(int)
    yi = y.astype(int)
    bins = np.minimum((p * AUC_BINS).astype(int), AUC_BINS - 1)
    return {
        "correct": int((pred == yi).sum()),
        "tp": int(((pred == 1) & (yi == 1)).sum()),
        "fp": int(((pred == 1) & (yi == 0)).sum()),
        "fn": int(((pred == 0) & (yi == 1)).sum()),
        "hist_pos": np.bincount(bins[yi == 1], minlength=AUC_BINS).astype(np.int64),
        "hist_neg": np.bincount(bins[yi == 0], minlength=AUC_BINS).astype(np.int64),
    }


def _stack(series: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=float) for v in series.values]) if len(series) else np.zeros((0, 0))


def _train_one_epoch(base: dict, x: np.ndarray, y: np.ndarray, w: np.ndarray, lr: float, epoch: int,
                     shard: int, cfg: TrainConfig) -> tuple[dict, float, dict]:
    """One epoch of mini-batch Adam on a shard, from ``base`` (weights and Adam state).

    Returns the new state, the summed weighted loss and the running metrics.
    """
    params = {k: v.copy() for k, v in base.items() if not k.startswith(("m_", "v_")) and k != "t"}
    opt = nn.Adam(params, {k: v.copy() for k, v in base.items() if k.startswith(("m_", "v_")) or k == "t"})
    rng = np.random.default_rng([cfg.seed, epoch, int(shard)])
    order = rng.permutation(len(y))
    loss_sum = 0.0
    seen = np.empty(len(y))
    for start in range(0, len(order), cfg.batch_size):
        idx = order[start:start + cfg.batch_size]
        loss, p, grads, stats = nn.forward_backward(params, x[idx], y[idx], w[idx], rng)
        opt.step(params, grads, lr)
        nn.update_running_stats(params, stats)
        loss_sum += loss * len(idx)
        seen[idx] = p
    state = dict(params)
    state.update(opt.state)
    return state, loss_sum, _metrics_accumulate(seen, y)


Layout = list[tuple[str, tuple[int, ...]]]


def _to_vector(state: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([v.ravel() for v in state.values()])


def _from_vector(vector: np.ndarray, layout: Layout) -> dict[str, np.ndarray]:
    """The named arrays as views of one vector, which travels and merges faster than dozens of arrays."""
    state, at = {}, 0
    for name, shape in layout:
        size = math.prod(shape)
        state[name] = vector[at:at + size].reshape(shape)
        at += size
    return state


def _weights(state: dict) -> dict:
    return {k: v for k, v in state.items() if not k.startswith(("m_", "v_")) and k != "t"}


def _row(kind: str, shard: int, n: int, state: bytes | None, loss: float, m: dict) -> dict:
    return {"kind": kind, "shard": shard, "n": n, "state": state, "loss": float(loss), "correct": m["correct"],
            "tp": m["tp"], "fp": m["fp"], "fn": m["fn"], "hist_pos": np.asarray(m["hist_pos"]).tolist(),
            "hist_neg": np.asarray(m["hist_neg"]).tolist()}


BLOCK_ROWS = 8_192
BLOCK_SCHEMA = "shard int, split string, x binary, y binary, w binary"


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of a partition, which come in their seeded order, as blocks of numbers, so that no epoch converts them again."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            for (shard, split), block in batch.iloc[at:at + BLOCK_ROWS].groupby(["shard", "split"], sort=True):
                yield pd.DataFrame([{"shard": int(shard), "split": split, "x": _stack(block["features"]).tobytes(),
                                     "y": block["label"].to_numpy(dtype=float).tobytes(), "w": block["weight"].to_numpy(dtype=float).tobytes()}])


def _gathered(batches: Iterator[pd.DataFrame], d: int, splits: tuple[str, ...]) -> dict[tuple[str, int], tuple[np.ndarray, ...]]:
    """The rows of each split and shard as arrays. Blocks are dropped as soon as they are joined."""
    held: dict[tuple[str, int], list[list[bytes]]] = {}
    for batch in batches:
        for shard, split, *block in batch[["shard", "split", "x", "y", "w"]].itertuples(index=False, name=None):
            if split in splits:
                held.setdefault((split, int(shard) if split == "train" else -1), []).append(block)
    out = {}
    for at in sorted(held):
        x, y, w = (np.frombuffer(b"".join(parts), float) for parts in zip(*held.pop(at)))
        out[at] = x.reshape(-1, d), y, w
    return out


def _epoch_task(state_bc, layout: Layout, d: int, lr: float, epoch: int, cfg: TrainConfig, train: bool = True):
    """One job per epoch: first score the incoming (merged) weights on this
    partition's validation rows, then train one epoch on its training rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = _gathered(batches, d, ("train", "validation") if train else ("validation",))
        if not parts:
            return
        base = _from_vector(np.frombuffer(state_bc.value), layout)
        if ("validation", -1) in parts:
            x, y, _ = parts.pop(("validation", -1))
            p = nn.predict(_weights(base), x)
            yield pd.DataFrame([_row("validation", -1, len(y), None, nn.bce(p, y).sum(), _metrics_accumulate(p, y))])
        for (_, shard), (x, y, w) in parts.items():
            state, loss_sum, acc = _train_one_epoch(base, x, y, w, lr, epoch, shard, cfg)
            yield pd.DataFrame([_row("train", shard, len(y), _to_vector(state).tobytes(), loss_sum, acc)])
    return run


class Schedule:
    """Early stopping on the validation loss (best weights kept) and halving of
    the learning rate after a plateau, applied epoch by epoch."""

    def __init__(self, cfg: TrainConfig):
        self.cfg = cfg
        self.lr = cfg.learning_rate
        self.best = float("inf")
        self.best_params = None
        self.wait = 0
        self.lr_best = float("inf")
        self.lr_wait = 0
        self.stop = False

    def update(self, monitor: float, params: dict) -> None:
        if monitor < self.best:
            self.best, self.best_params, self.wait = monitor, params, 0
        else:
            self.wait += 1
        if monitor < self.lr_best - 1e-4:
            self.lr_best, self.lr_wait = monitor, 0
        else:
            self.lr_wait += 1
            if self.lr_wait >= self.cfg.lr_patience:
                self.lr = max(self.lr * self.cfg.lr_factor, self.cfg.min_lr)
                self.lr_wait = 0
        if self.wait >= self.cfg.patience:
            self.stop = True


def histogram_auc(pos: np.ndarray, neg: np.ndarray) -> float | None:
    """Area under the ROC curve traced at the histogram's bin edges (trapezoids)."""
    P, N = pos.sum(), neg.sum()
    if P == 0 or N == 0:
        return None
    tpr = np.concatenate([[0.0], np.cumsum(pos[::-1]) / P])
    fpr = np.concatenate([[0.0], np.cumsum(neg[::-1]) / N])
    return float(np.trapezoid(tpr, fpr))


def _summary(rows: list, prefix: str, weighted_loss: bool) -> dict:
    n = sum(r["n"] for r in rows)
    tp = sum(r["tp"] for r in rows)
    fp = sum(r["fp"] for r in rows)
    fn = sum(r["fn"] for r in rows)
    hp = np.sum([np.asarray(r["hist_pos"]) for r in rows], axis=0)
    hn = np.sum([np.asarray(r["hist_neg"]) for r in rows], axis=0)
    auc = histogram_auc(hp, hn)
    return {
        f"{prefix}loss": sum(r["loss"] for r in rows) / n if n else None,
        f"{prefix}accuracy": sum(r["correct"] for r in rows) / n if n else None,
        f"{prefix}precision": tp / (tp + fp) if tp + fp else 0.0,
        f"{prefix}recall": tp / (tp + fn) if tp + fn else 0.0,
        f"{prefix}auc": auc if auc is not None else 0.0,
    }


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """An epoch's rows without the shards' states, and one with their average weighted by row counts, in shard order."""
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    rows = pd.concat(frames, ignore_index=True)
    trained = rows[rows["kind"] == "train"].sort_values("shard")
    yield rows.assign(state=None)
    if len(trained):
        total = trained["n"].sum()
        state = sum(np.frombuffer(s) * (n / total) for s, n in zip(trained["state"], trained["n"]))
        yield trained.head(1).assign(kind="merged", state=[state.tobytes()])


def prepare_shards(rows: DataFrame, n_rows: int, cfg: TrainConfig, key: list[str]) -> DataFrame:
    """Choose the rows of the fit, give each a shard by key hash and cache them grouped by shard.

    ``n_rows`` is the number of training and validation rows in ``rows``.
    """
    share = min(1.0, cfg.max_fit_rows / max(1, n_rows))
    chosen = rows.where(F.col("split").isin("train", "validation") & (seeded_hash60(cfg.seed + 2, *key) < int(share * 2**60)))
    h = seeded_hash60(cfg.seed, *key)
    keyed = chosen.withColumn("h", h).withColumn("shard", F.pmod(F.col("h"), F.lit(cfg.shards)).cast("int"))
    return keyed.repartitionById(cfg.shards, F.col("shard")).sortWithinPartitions("h").persist()


def train(rows: DataFrame, d: int, cfg: TrainConfig) -> TrainResult:
    """Fit the network on cached shard rows.

    ``rows`` has columns shard, h, split ('train'/'validation'), features
    (scaled, length d), label and weight. The job of epoch e also scores the weights
    merged after epoch e-1 on the validation rows, so each epoch costs one job; a final
    job scores the last weights. Early stopping and the learning-rate plateau rule act
    on those validation losses as they arrive.
    """
    spark = rows.sparkSession
    sc = spark.sparkContext
    params = nn.init_params(d, cfg.seed)
    opt = nn.Adam(params)
    state = dict(params)
    state.update(opt.state)
    layout = [(k, v.shape) for k, v in state.items()]
    merged = _to_vector(state)
    work = rows.select("shard", "h", "split", "features", "label", "weight").mapInPandas(_blocks, BLOCK_SCHEMA).persist()
    sched = Schedule(cfg)
    history: list[dict] = []
    pending: dict | None = None   # epoch entry waiting for its validation figures
    pending_params = None
    epoch = 0
    while True:
        last = sched.stop or epoch >= cfg.epochs
        job_lr = sched.lr
        bc = sc.broadcast(merged.tobytes())
        epoch_rows = work.mapInPandas(_epoch_task(bc, layout, d, job_lr, epoch + 1, cfg, train=not last), EPOCH_SCHEMA)
        results = epoch_rows.repartition(1).mapInPandas(_merged, EPOCH_SCHEMA).toArrow().to_pylist()
        bc.destroy()
        val = [r for r in results if r["kind"] == "validation"]
        trained = [r for r in results if r["kind"] == "train"]
        if pending is not None:
            if val:
                pending.update(_summary(val, "val_", False))
            else:
                pending.update({k: None for k in ("val_loss", "val_accuracy", "val_precision", "val_recall",
                                                  "val_auc")})
            history.append(pending)
            monitor = pending["val_loss"] if pending["val_loss"] is not None else pending["loss"]
            sched.update(monitor, pending_params)
            pending = None
        if last or not trained or sched.stop:
            # An epoch trained beyond the stopping point is dropped.
            break
        epoch += 1
        merged = np.frombuffer(next(r["state"] for r in results if r["kind"] == "merged"))
        state = _from_vector(merged, layout)
        pending_params = _weights(state)
        pending = {"epoch": epoch}
        pending.update(_summary(trained, "", True))
        pending["learning_rate"] = job_lr
    work.unpersist()
    final = sched.best_params if sched.best_params is not None else _weights(state)
    return TrainResult(final, history, 0)
