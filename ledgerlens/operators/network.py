"""The feed-forward fraud classifier as NumPy kernels that run inside Spark tasks.

Architecture: dense layers of 256, 128, 64 and 32 units, each followed by ReLU,
batch normalisation and dropout (0.3, 0.3, 0.2, 0.2), then one sigmoid unit.
Training minimises class-weighted binary cross-entropy with Adam. This module
holds only the per-batch mathematics on arrays; distributing it over shards,
broadcasting weights and merging them is the training job's business.
"""

from __future__ import annotations

import io
import math

import numpy as np

HIDDEN = (256, 128, 64, 32)
DROPOUT = (0.3, 0.3, 0.2, 0.2)
BN_MOMENTUM = 0.99
BN_EPS = 1e-3
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPS = 1e-7
PROB_EPS = 1e-7


def init_params(d: int, seed: int = 42) -> dict[str, np.ndarray]:
    """He-normal (truncated at two standard deviations) weights, zero biases."""
    rng = np.random.default_rng(seed)
    params: dict[str, np.ndarray] = {}
    sizes = (d, *HIDDEN, 1)
    for i in range(len(sizes) - 1):
        fan_in, fan_out = sizes[i], sizes[i + 1]
        std = np.sqrt(2.0 / fan_in)
        w = rng.normal(0.0, std, size=(fan_in, fan_out))
        bad = np.abs(w) > 2 * std
        while bad.any():
            w[bad] = rng.normal(0.0, std, size=bad.sum())
            bad = np.abs(w) > 2 * std
        params[f"W{i}"] = w
        params[f"b{i}"] = np.zeros(fan_out)
        if i < len(HIDDEN):
            params[f"gamma{i}"] = np.ones(fan_out)
            params[f"beta{i}"] = np.zeros(fan_out)
            params[f"rmean{i}"] = np.zeros(fan_out)
            params[f"rvar{i}"] = np.ones(fan_out)
    return params


def trainable(name: str) -> bool:
    return not name.startswith(("rmean", "rvar"))


def sigmoid(z: np.ndarray) -> np.ndarray:
    return np.where(z >= 0, 1.0 / (1.0 + np.exp(-np.abs(z))), np.exp(-np.abs(z)) / (1.0 + np.exp(-np.abs(z))))


def predict(params: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Inference: dropout off, batch normalisation at its running statistics."""
    h = x
    for i in range(len(HIDDEN)):
        a = np.maximum(h @ params[f"W{i}"] + params[f"b{i}"], 0.0)
        scale = params[f"gamma{i}"] / np.sqrt(params[f"rvar{i}"] + BN_EPS)
        h = (a - params[f"rmean{i}"]) * scale + params[f"beta{i}"]
    k = len(HIDDEN)
    return sigmoid(h @ params[f"W{k}"] + params[f"b{k}"])[:, 0]


def _folded(params: dict[str, np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Weights and offsets of each layer in single precision, batch normalisation folded into the next layer."""
    layers, scale, shift = [], np.ones(len(params["W0"])), np.zeros(len(params["W0"]))
    for i in range(len(HIDDEN) + 1):
        w, b = params[f"W{i}"], params[f"b{i}"]
        layers.append(((scale[:, None] * w).astype(np.float32), (shift @ w + b).astype(np.float32)))
        if i < len(HIDDEN):
            scale = params[f"gamma{i}"] / np.sqrt(params[f"rvar{i}"] + BN_EPS)
            shift = params[f"beta{i}"] - params[f"rmean{i}"] * scale
    return layers


def _after_first(layers: list[tuple[np.ndarray, np.ndarray]], h: np.ndarray) -> np.ndarray:
    """Probabilities from the first layer's sums, which are overwritten."""
    np.maximum(h, 0, out=h)
    for w, b in layers[1:-1]:
        h = h @ w
        h += b
        np.maximum(h, 0, out=h)
    w, b = layers[-1]
    return sigmoid((h @ w + b)[:, 0].astype(float))


def single_precision(params: dict[str, np.ndarray]):
    """``predict`` in single precision, for estimates that need very many predictions.

    The rows go through in blocks that stay in the processor's cache.
    """
    layers = _folded(params)

    def run(x: np.ndarray) -> np.ndarray:
        out = np.empty(len(x))
        w, b = layers[0]
        for at in range(0, len(x), 1024):
            out[at:at + 1024] = _after_first(layers, x[at:at + 1024].astype(np.float32, copy=False) @ w + b)
        return out
    return run


def bce(p: np.ndarray, y: np.ndarray) -> np.ndarray:
    p = np.clip(p, PROB_EPS, 1 - PROB_EPS)
    return -(y * np.log(p) + (1 - y) * np.log(1 - p))


def forward_backward(params: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray, w: np.ndarray,
                     rng: np.random.Generator | None, train: bool = True):
    """Loss, predictions and gradients for one batch in training mode.

    Returns (loss, p, grads, batch_stats) where batch_stats holds the batch means
    and variances used to update the running statistics.
    """
    n = x.shape[0]
    cache = []
    h = x
    stats = {}
    for i in range(len(HIDDEN)):
        z = h @ params[f"W{i}"] + params[f"b{i}"]
        a = np.maximum(z, 0.0)
        mu = a.mean(axis=0)
        var = a.var(axis=0)
        inv = 1.0 / np.sqrt(var + BN_EPS)
        xhat = (a - mu) * inv
        out = params[f"gamma{i}"] * xhat + params[f"beta{i}"]
        if train and rng is not None and DROPOUT[i] > 0:
            keep = 1.0 - DROPOUT[i]
            mask = (rng.random(out.shape) < keep) / keep
        else:
            mask = None
        h_next = out * mask if mask is not None else out
        cache.append((h, z, xhat, inv, mask))
        stats[i] = (mu, var)
        h = h_next
    k = len(HIDDEN)
    zo = h @ params[f"W{k}"] + params[f"b{k}"]
    p = sigmoid(zo)[:, 0]
    losses = bce(p, y) * w
    loss = losses.sum() / n
    grads: dict[str, np.ndarray] = {}
    dz = ((p - y) * w / n)[:, None]
    grads[f"W{k}"] = h.T @ dz
    grads[f"b{k}"] = dz.sum(axis=0)
    dh = dz @ params[f"W{k}"].T
    for i in reversed(range(len(HIDDEN))):
        h_in, z, xhat, inv, mask = cache[i]
        dout = dh * mask if mask is not None else dh
        grads[f"gamma{i}"] = (dout * xhat).sum(axis=0)
        grads[f"beta{i}"] = dout.sum(axis=0)
        dxhat = dout * params[f"gamma{i}"]
        da = inv / n * (n * dxhat - dxhat.sum(axis=0) - xhat * (dxhat * xhat).sum(axis=0))
        dzl = da * (z > 0)
        grads[f"W{i}"] = h_in.T @ dzl
        grads[f"b{i}"] = dzl.sum(axis=0)
        if i:
            dh = dzl @ params[f"W{i}"].T
    return loss, p, grads, stats


class Adam:
    """Adam with bias correction, state kept as plain arrays so it can be merged.

    A step changes parameters and state in place: with over 100,000 weights, new arrays would cost more than the sums.
    """

    def __init__(self, params: dict[str, np.ndarray], state: dict[str, np.ndarray] | None = None):
        if state is None:
            state = {f"m_{k}": np.zeros_like(v) for k, v in params.items() if trainable(k)}
            state.update({f"v_{k}": np.zeros_like(v) for k, v in params.items() if trainable(k)})
            state["t"] = np.zeros(1)
        self.state = state
        self._room: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def step(self, params: dict[str, np.ndarray], grads: dict[str, np.ndarray], lr: float) -> None:
        s = self.state
        s["t"] = s["t"] + 1
        t = s["t"][0]
        alpha = lr * np.sqrt(1 - ADAM_BETA2 ** t) / (1 - ADAM_BETA1 ** t)
        for k, g in grads.items():
            m, v = s[f"m_{k}"], s[f"v_{k}"]
            a, b = self._room.setdefault(k, (np.empty_like(g), np.empty_like(g)))
            m *= ADAM_BETA1
            m += np.multiply(g, 1 - ADAM_BETA1, out=a)
            np.multiply(g, 1 - ADAM_BETA2, out=a)
            v *= ADAM_BETA2
            v += np.multiply(a, g, out=a)
            np.sqrt(v, out=a)
            a += ADAM_EPS
            params[k] -= np.divide(np.multiply(m, alpha, out=b), a, out=b)


def update_running_stats(params: dict[str, np.ndarray], stats) -> None:
    for i, (mu, var) in stats.items():
        params[f"rmean{i}"] = BN_MOMENTUM * params[f"rmean{i}"] + (1 - BN_MOMENTUM) * mu
        params[f"rvar{i}"] = BN_MOMENTUM * params[f"rvar{i}"] + (1 - BN_MOMENTUM) * var


def pack(arrays: dict[str, np.ndarray]) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, **arrays)
    return buf.getvalue()


def unpack(data: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(data)) as z:
        return {k: z[k] for k in z.files}


# --- attribution kernels ---------------------------------------------------

def _hidden_forward(params, x):
    """Pre-activations and outputs of every hidden layer in inference mode."""
    zs, hs = [], [x]
    h = x
    for i in range(len(HIDDEN)):
        z = h @ params[f"W{i}"] + params[f"b{i}"]
        a = np.maximum(z, 0.0)
        scale = params[f"gamma{i}"] / np.sqrt(params[f"rvar{i}"] + BN_EPS)
        h = (a - params[f"rmean{i}"]) * scale + params[f"beta{i}"]
        zs.append(z)
        hs.append(h)
    k = len(HIDDEN)
    zo = (h @ params[f"W{k}"] + params[f"b{k}"])[:, 0]
    return zs, hs, zo


def deep_shap(params: dict[str, np.ndarray], x: np.ndarray, background: np.ndarray,
              chunk: int = 128, dtype: type = float) -> np.ndarray:
    """Rescale-rule attributions of each row of x, averaged over the background.

    For every (row, background row) pair the multipliers of each nonlinearity are
    the secant slope (f(z) - f(z0)) / (z - z0) (the derivative where z = z0), and
    linear layers pass multipliers through their weights, so the attributions of
    a pair add up exactly to f(x) - f(x0). Averaging over the background gives
    attributions that add up to f(x) minus the mean background output.

    Background rows are taken one at a time, so that the arrays stay in the processor's
    cache. Where they hold a feature's usual value (its median, often the fill of a missing
    one), the first layer needs only the sum of their multipliers. ``dtype`` is that of the
    multipliers; ``deep_shap_single`` checks what single precision gives.
    """
    k, m = len(HIDDEN), len(background)
    bz, _, bzo = _hidden_forward(params, background)
    scales = [params[f"gamma{i}"] / np.sqrt(params[f"rvar{i}"] + BN_EPS) for i in range(k)]
    back = [np.ascontiguousarray((scales[i][:, None] * params[f"W{i + 1}"]).T, dtype) for i in range(k)]
    usual = np.sort(background, axis=0)[m // 2]
    apart = [np.flatnonzero(row != usual) for row in background]
    moved = [np.ascontiguousarray((params["W0"][at] * (row[at] - usual[at])[:, None]).T, dtype)
             for row, at in zip(background, apart)]
    bz = [z.astype(dtype) for z in bz]
    out = np.empty(x.shape)
    for start in range(0, len(x), chunk):
        xc = x[start:start + chunk]
        xz, _, xzo = _hidden_forward(params, xc)
        xz = [z.astype(dtype) for z in xz]
        active = [np.maximum(z, 0.0) for z in xz]
        sx = sigmoid(xzo)
        phi, total = np.zeros(xc.shape), np.zeros((len(xc), HIDDEN[0]))
        for j in range(m):
            dzo = xzo - bzo[j]
            small = np.abs(dzo) < 1e-9
            g = np.where(small, sx * (1 - sx), (sx - sigmoid(bzo[j])) / np.where(small, 1.0, dzo))[:, None].astype(dtype)
            for i in reversed(range(k)):
                g = g @ back[i]
                dz = xz[i] - bz[i][j]
                slope = active[i] - np.maximum(bz[i][j], 0.0)
                if not dz.all():
                    same = dz == 0
                    slope[same], dz[same] = xz[i][same] > 0, 1.0
                slope /= dz
                g *= slope
            total += g
            phi[:, apart[j]] -= g @ moved[j]
        phi += (total @ params["W0"].T) * (xc - usual)
        out[start:start + chunk] = phi / m
    return out


def deep_shap_single(params: dict[str, np.ndarray], x: np.ndarray, background: np.ndarray, most: float = 1e-7) -> np.ndarray:
    """``deep_shap`` in single precision, in about half the time, for rankings and reports.

    Rows whose attributions miss their known sum by more than ``most`` are done again in double
    precision. What the others miss is shared out by size, so that every row adds up exactly.
    """
    phi = deep_shap(params, x, background, dtype=np.float32)
    gap = predict(params, x) - predict(params, background).mean() - phi.sum(axis=1)
    size = np.abs(phi)
    phi += size * (gap / np.maximum(size.sum(axis=1), np.finfo(float).tiny))[:, None]
    again = ~(np.abs(gap) <= most)
    if again.any():
        phi[again] = deep_shap(params, x[again], background)
    return phi


def coalitions(d: int, n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks of ``n`` sampled coalitions of ``d`` features, or of all when they are no more, with their weights in the fit."""
    rng = np.random.default_rng(seed)
    if (1 << d) - 2 <= n:
        masks = np.array([[(j >> i) & 1 for i in range(d)] for j in range(1, (1 << d) - 1)], dtype=float)
        return masks, np.array([(d - 1) / (math.comb(d, int(k)) * k * (d - k)) for k in masks.sum(axis=1)])
    sizes = np.arange(1, d)
    size_w = (d - 1) / (sizes * (d - sizes))
    size_w = size_w / size_w.sum()
    picks = rng.choice(sizes, size=n, p=size_w)
    masks = np.zeros((n, d))
    for r, s in enumerate(picks):
        masks[r, rng.choice(d, size=s, replace=False)] = 1.0
    return masks, np.ones(n)


def kernel_shap_rows(params: dict[str, np.ndarray], x: np.ndarray, background: np.ndarray, n_coalitions: int, seed: int) -> np.ndarray:
    """``kernel_shap`` of the network for many rows that share one draw of coalitions.

    What the background rows add to the first layer under each coalition is the same
    for all rows, and so is the matrix that solves the least squares.
    """
    d, m = x.shape[1], len(background)
    base = predict(params, background).mean()
    total = predict(params, x) - base
    if d == 1:
        return total[:, None]
    masks, weights = coalitions(d, n_coalitions, seed)
    layers = _folded(params)
    w, b = layers[0]
    mine, rows = masks.astype(np.float32), background.astype(np.float32)
    absent = np.empty((len(masks), m, w.shape[1]), np.float32)
    for j in range(m):
        absent[:, j] = ((1 - mine) * rows[j]) @ w + b
    sw = np.sqrt(weights)[:, None]
    a = (masks[:, :-1] - masks[:, [-1]]) * sw
    solve = np.linalg.pinv(a, rcond=np.finfo(float).eps * max(a.shape))
    step = max(1, 1024 // m)
    phi = np.empty((len(x), d))
    for r, row in enumerate(x):
        present = (mine * row.astype(np.float32)) @ w
        vals = np.empty(len(masks))
        for at in range(0, len(masks), step):
            h = absent[at:at + step] + present[at:at + step, None]
            vals[at:at + step] = _after_first(layers, h.reshape(-1, h.shape[-1])).reshape(-1, m).mean(axis=1)
        phi[r, :-1] = solve @ ((vals - base - masks[:, -1] * total[r]) * sw[:, 0])
        phi[r, -1] = total[r] - phi[r, :-1].sum()
    return phi


def kernel_shap(f, x: np.ndarray, background: np.ndarray, n_coalitions: int, seed: int, quick=None) -> np.ndarray:
    """Kernel SHAP for one row: weighted least squares over sampled coalitions.

    Absent features take background values (the model output is averaged over
    the background). The Shapley kernel weights the coalitions and the fit is
    constrained so the attributions add up to f(x) minus the mean background
    output. With few features every coalition is enumerated. ``quick`` may give a faster
    form of ``f`` for the coalitions, whose sampling error is far above rounding.
    """
    d = x.shape[0]
    quick = quick or f
    base = f(background).mean()
    fx = f(x[None, :])[0]
    if d == 1:
        return np.array([fx - base])
    masks, weights = coalitions(d, n_coalitions, seed)
    m = background.shape[0]
    vals = np.empty(len(masks))
    step = max(1, 8192 // max(m, 1))
    for start in range(0, len(masks), step):
        chunk = masks[start:start + step]
        mixed = np.where(chunk[:, None, :] > 0, x[None, None, :], background[None, :, :])
        vals[start:start + len(chunk)] = quick(mixed.reshape(-1, d)).reshape(len(chunk), m).mean(axis=1)
    # Eliminate the last feature with the additivity constraint and solve.
    y = vals - base
    total = fx - base
    a = masks[:, :-1] - masks[:, [-1]]
    b = y - masks[:, -1] * total
    sw = np.sqrt(weights)[:, None]
    coef, *_ = np.linalg.lstsq(a * sw, b * sw[:, 0], rcond=None)
    phi = np.empty(d)
    phi[:-1] = coef
    phi[-1] = total - coef.sum()
    return phi
