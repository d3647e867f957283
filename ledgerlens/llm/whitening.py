"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

With the centred distinct vectors as rows of X, the bidiagonalisation alternates the
products X v and X' u, each taken where the rows lie and summed over the cluster. Every
new vector is made orthogonal to all earlier ones. The singular values of the small
bidiagonal matrix that results are those of X, so its decomposition yields the principal
components and their deviations without X ever leaving the executors.

The left vectors u have one entry per row. They are not stored: each is X w for a short
vector w, so a task forms the entries it needs from its own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.workspace import Workspace, arrow_function

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 16
LARGEST = 2.0**40  # vectors with a larger scaled entry can't be summed exactly
EXACT = 1e-14  # relative size below which a length is rounding error

_SLICE = 1 << 20  # vector entries a task turns into floating-point numbers at a time
RESULT = "n long, deviation long, whitened array<double>"


@dataclass(frozen=True)
class Whitening:
    """Principal components (columns) of the fitted vectors, with what is needed to apply them."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float


def scaled(vector: str | Column) -> Column:
    """floor(64 c) + 1,000,000 for each entry; null where the vector or an entry is null, not finite or too large."""
    v = F.transform(vector, lambda c: c.cast("double") * SCALE)
    usable = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST)) & (F.size(v) > 0)
    return F.when(usable, F.transform(v, lambda c: F.floor(c) + OFFSET))


def _summed(fitted: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all vectors of what ``part`` makes of a block of them: a few numbers per task, added up by Spark."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = np.asarray(batch["x"].flatten()).reshape(-1, dims)
            step = max(1, _SLICE // dims)
            for at in range(0, len(rows), step):
                more = part(rows[at:at + step])
                total = more if total is None else total + more
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["slot", "value"])

    found = fitted.mapInArrow(partial, f"slot long, value {kind}").groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    return found.sort_by("slot")["value"].to_numpy()


def _orthogonal(v: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``v`` without its share in the columns of ``basis``; the second time removes rounding errors of the first."""
    for _ in range(2):
        v = v - basis @ (basis.T @ v)
    return v


def _bidiagonalised(product: Callable[[np.ndarray, np.ndarray], tuple], dims: int, energy: float, wanted: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvectors and eigenvalues of X'X, largest first.

    ``product(t, W)`` returns X'(X t), (X W)'(X t) and the squared length of X t. The
    process ends once the wanted components have converged and the rest of X is too small
    to hide another as large. Where it meets a closed subspace before that, it starts again
    at right angles to it, so repeated eigenvalues are all found.
    """
    rng = np.random.default_rng(seed)
    right, left, back = (np.zeros((dims, 0)) for _ in range(3))  # v, the w of u = X w, and X'u
    alphas: list[float] = []
    betas: list[float] = []
    small = EXACT * np.sqrt(energy)
    v, beta = rng.normal(size=dims), 0.0
    v /= np.linalg.norm(v)
    while True:
        right = np.column_stack([right, v])
        t = v - beta * left[:, -1] if beta else v
        gram, shared, square = product(t, left)
        alpha = np.sqrt(max(0.0, square - shared @ shared))
        if alpha > small:
            left = np.column_stack([left, (t - left @ shared) / alpha])
            u = (gram - back @ shared) / alpha
        else:
            alpha, u = 0.0, np.zeros(dims)
            left = np.column_stack([left, u])
        back = np.column_stack([back, u])
        alphas.append(alpha)
        bidiagonal = np.diag(alphas) + np.diag(betas, 1)
        p, sizes, q = np.linalg.svd(bidiagonal)
        if len(alphas) == dims:
            break
        v = _orthogonal(u - alpha * v, right)
        beta = float(np.linalg.norm(v))
        if beta <= small:
            beta, v = 0.0, _orthogonal(rng.normal(size=dims), right)
            v = _orthogonal(v / np.linalg.norm(v), right)
        v /= np.linalg.norm(v)
        unexplained = energy - float(np.sum(sizes**2))
        settled = len(sizes) > wanted and np.all(beta * np.abs(p[-1, :wanted]) <= EXACT * sizes[0])
        if unexplained <= EXACT * energy or settled and unexplained < sizes[wanted - 1] ** 2:
            break
        betas.append(beta)
    return right @ q.T, sizes**2


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS, seed: int = 5) -> Whitening | None:
    """Fit on each distinct scaled vector once; None where there is none.

    The vectors of the most frequent length count, the shorter of equally frequent ones.
    Directions without variance have no component.
    """
    ws = Workspace(vectors.sparkSession, "whitening")
    distinct = ws.save(vectors.select(scaled(vector_col).alias("x")).where("x IS NOT NULL").distinct())
    lengths = distinct.groupBy(F.size("x").alias("dims")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "dims").first()
    if lengths is None:
        return None
    dims, n = lengths
    fitted = distinct.where(F.size("x") == dims)
    sums = _summed(fitted, dims, lambda x: x.sum(axis=0), "long")

    def centred(x: np.ndarray) -> np.ndarray:
        return (x * n - sums) / n

    def product(t: np.ndarray, left: np.ndarray) -> tuple:
        def part(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            along = c @ t
            return np.concatenate([along @ c, along @ (c @ left), [along @ along]])

        got = _summed(fitted, dims, part)
        return got[:dims], got[dims:-1], got[-1]

    energy = float(_summed(fitted, dims, lambda x: np.array([np.sum(centred(x) ** 2)]))[0])
    if energy == 0:
        return Whitening(n, sums, np.zeros((dims, 0)), np.zeros(0), 0.0, 0.0)
    found, sizes = _bidiagonalised(product, dims, energy, min(components, dims), seed)
    kept = min(components, int(np.sum(sizes > dims * EXACT * sizes[0])))
    basis, values = found[:, :kept], sizes[:kept] / n

    def moments(x: np.ndarray) -> np.ndarray:
        z = centred(x) @ basis / np.sqrt(values)
        return np.concatenate([z.sum(axis=0), (z.T @ z).reshape(-1)])

    got = _summed(fitted, dims, moments) / n
    covariance = got[kept:].reshape(kept, kept) - np.outer(got[:kept], got[:kept])
    return Whitening(n, sums, basis, values, energy / n, float(np.abs(covariance - np.eye(kept)).max()))


def _deviations(steps: np.ndarray) -> list[int | None]:
    """Exact squared lengths of integer rows; null beyond the range of a long."""
    if len(steps) and float(np.abs(steps).max()) ** 2 * steps.shape[1] < 2**62:
        return (steps * steps).sum(axis=1).tolist()
    return [x if x < 2**63 else None for x in (sum(s * s for s in row) for row in steps.tolist())]


def whiten(vectors: DataFrame, model: Whitening | None, output: str = "whitening", vector_col: str = "embedding") -> DataFrame:
    """Add a struct with ``n``, ``deviation`` and the ``whitened`` coordinates, the largest component first.

    ``deviation`` is n squared times the squared distance from the mean, as an exact
    integer (null where that exceeds a long). The struct is null for vectors that are null, empty, hold null or
    non-finite entries, or have another length than the fitted ones. All columns are kept; ``output`` must be a new name.
    """
    fields = pa.struct([("n", pa.int64()), ("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))])

    def applied(x: pa.Array) -> pa.Array:
        dims = len(model.sums) if model else -1
        rows = x.to_pylist()
        fits = [i for i, r in enumerate(rows) if r is not None and len(r) == dims]
        out: list[dict | None] = [None] * len(rows)
        if fits:
            steps = np.array([rows[i] for i in fits], np.int64) * model.n - model.sums
            z = steps / model.n @ model.components / np.sqrt(model.eigenvalues)
            for i, far, place in zip(fits, _deviations(steps), z.tolist()):
                out[i] = {"n": model.n, "deviation": far, "whitened": place}
        return pa.array(out, fields)

    return vectors.withColumn(output, arrow_function(applied, RESULT)(scaled(vector_col)))
