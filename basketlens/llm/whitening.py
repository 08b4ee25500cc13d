"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The leading eigenvectors of the covariance V are found without forming V. Each
pass over the vectors multiplies V with a thin matrix Q, as the sum of
``Xᵀ(XQ)`` over blocks of centred rows X. A polynomial of V applied to Q by the
Chebyshev recurrence damps the part of the spectrum that isn't wanted; a QR
decomposition and a Rayleigh-Ritz step then give approximate eigenpairs. This
repeats until every wanted pair is certified: ``‖Vq - eq‖`` is at rounding
level. What the driver holds is as large as Q, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import map_texts, stored

#: Entries become whole numbers: floor(SCALE * entry) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Larger entries don't fit that form and count as not finite.
LARGEST = 2.0**50
#: Vectors in a block.
BLOCK_ROWS = 4096
#: Columns of Q beside the wanted ones, Chebyshev steps between two
#: Rayleigh-Ritz steps, and passes after which an error is raised.
GUARDS, DEGREE, MOST_PASSES = 16, 10, 2000
#: Residual, as a part of the largest eigenvalue, at which a pair is certified,
#: and the one that will do when rounding stops further progress.
CERTIFIED, ROUNDING = 1e-14, 1e-11


def vector_blocks(table: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int]:
    """The usable vectors as stored blocks ``ids, x`` (whole numbers as
    64-bit integers, row by row), and their length."""
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < LARGEST)) & (F.size(vector) > 0)  # false for NaN, which counts as largest
    vectors = table.select(F.col(f"`{id_col}`").alias("id"), vector.alias("v")).where(usable)
    lengths = vectors.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    dims = (lengths.first() or [0])[0]

    def blocks(batches):
        for batch in batches:
            x = (np.floor(pc.list_flatten(batch["v"]).to_numpy() * SCALE) + SHIFT).astype(np.int64).reshape(-1, dims)
            for i in range(0, len(x), BLOCK_ROWS):
                part = x[i : i + BLOCK_ROWS]
                ids = batch["id"][i : i + BLOCK_ROWS]
                yield {"ids": pa.ListArray.from_arrays([0, len(part)], ids), "x": pa.array([part.tobytes()])}

    kind = dict(vectors.dtypes)["id"]
    kept = vectors.where(F.size("v") == dims)
    return stored(map_texts(kept, ("id", "v"), blocks, f"ids array<{kind}>, x binary", lists=False)), dims


def summed(blocks: DataFrame, part_of: Callable[[np.ndarray], np.ndarray], dims: int, kind: str = "double") -> np.ndarray:
    """The sum of ``part_of(x)`` over all blocks: added up within each task,
    then entry by entry on the executors."""

    def parts(batches):
        total = 0
        for batch in batches:
            for x in batch["x"]:
                total = total + part_of(np.frombuffer(x, np.int64).reshape(-1, dims))
        if np.ndim(total):
            yield {"values": [total.ravel()]}

    rows = map_texts(blocks, ("x",), parts, f"values array<{kind}>")
    entries = rows.select(F.posexplode("values").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    found = entries.toArrow().sort_by("at")
    return found["value"].to_numpy()


@dataclass(frozen=True)
class Whitening:
    """A fitted transform. ``axes`` has a unit eigenvector a column, by
    falling eigenvalue."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows minus their mean. Whole parts are taken off first, which is
        exact."""
        whole, rest = np.divmod(self.sums, self.rows)
        return (x - whole) - rest / self.rows

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.axes / np.sqrt(self.variances))

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """``sum((rows * x - sums)²)`` of each row, exactly; None if it needs
        more than 64 bits."""
        whole, rest = np.divmod(self.sums, self.rows)
        d = (x - whole) * self.rows - rest
        if np.abs(d).max(initial=0).astype(float) ** 2 * d.shape[1] < 2**62:
            return (d * d).sum(axis=1).tolist()
        exact = (d.astype(object) ** 2).sum(axis=1)
        return [v if v < 2**63 else None for v in exact]


def _least_eigenvalue(times: Callable[[np.ndarray], np.ndarray], dims: int, rng: np.random.Generator, steps: int = 10) -> float:
    """A bound from below for the spectrum, by a few Lanczos steps."""
    q, before, beta = rng.standard_normal((dims, 1)), np.zeros((dims, 1)), 0.0
    q /= np.linalg.norm(q)
    diagonal, beside = [], []
    for _ in range(min(steps, dims)):
        w = times(q) - beta * before
        diagonal.append((q.T @ w).item())
        w -= diagonal[-1] * q
        beta = np.linalg.norm(w)
        beside.append(beta)
        if beta <= 1e-12 * max(map(abs, diagonal)):
            break
        before, q = q, w / beta
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, values[0] - beside[-1] * abs(vectors[-1, 0]))


def leading_eigenpairs(times: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors of
    a symmetric matrix with no negative eigenvalue, given as the function
    ``times`` that multiplies it with a thin matrix."""
    rng = np.random.default_rng(seed)
    width = min(dims, wanted + GUARDS)
    low = 0.0 if width == dims else _least_eigenvalue(times, dims, rng)
    q, passes, last = np.linalg.qr(rng.standard_normal((dims, width)))[0], 0, np.inf
    while True:
        vq = times(q)
        small = q.T @ vq
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        residual = np.linalg.norm(vq[:, :wanted] - q[:, :wanted] * values[:wanted], axis=0).max()
        if residual <= CERTIFIED * values[0] or ROUNDING * values[0] >= residual > last / 2 or width == dims:
            return values[:wanted], q[:, :wanted]
        if passes > MOST_PASSES:
            raise RuntimeError(f"eigenvectors not certified after {passes} passes: residual {residual / values[0]:.1e}")
        last = residual
        # Damp [low, cut]. Growth is bounded, else the first eigenvector would drown the others.
        cut = max(values[-1], low + 1e-9 * values[0])
        middle, half = (cut + low) / 2, (cut - low) / 2
        growth = np.arccosh(np.maximum(1, (values[[0, wanted - 1]] - middle) / half))
        degree = int(np.clip(16 / max(growth[0] - growth[1], 1e-9), 2, DEGREE))
        before, q = q, (vq - middle * q) / half
        for _ in range(degree - 1):
            before, q = q, 2 * (times(q) - middle * q) / half - before
            size = np.linalg.norm(q, axis=0)
            before, q = before / size, q / size
        passes += degree
        q = np.linalg.qr(q)[0]


def fit_whitening(blocks: DataFrame, dims: int, components: int = 32) -> Whitening | None:
    """Fit to all vectors of stored blocks; None without vectors. Directions
    without variance are left out."""
    first = summed(blocks, lambda x: np.append(x.sum(axis=0), len(x)), dims, "long") if dims else []
    if not len(first):
        return None
    rows, sums = int(first[-1]), first[:-1]
    base = Whitening(rows, sums, np.ones(1), np.zeros((dims, 1)), 0.0)

    def times(q: np.ndarray) -> np.ndarray:
        def part(x):
            centred = base.centred(x)
            return centred.T @ (centred @ q)

        return summed(blocks, part, dims).reshape(q.shape) / rows

    trace = summed(blocks, lambda x: (base.centred(x) ** 2).sum(axis=0), dims).sum() / rows
    if not trace:
        return Whitening(rows, sums, np.empty(0), np.empty((dims, 0)), 0.0)
    values, axes = leading_eigenpairs(times, dims, min(components, dims))
    real = values > 1e-12 * trace
    return Whitening(rows, sums, values[real], axes[:, real], trace)


def whiten(table: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every usable vector in ``components`` or fewer uncorrelated directions
    of unit variance: its id, ``whitened`` (array), ``deviation`` (exact
    squared distance from the mean, times the squared number of vectors) and,
    the same in all rows, ``n``, ``explained`` (share of the variance of each
    direction) and ``identity_error`` (largest departure of the whitened
    vectors' covariance from the identity, measured over all of them).

    Left out are vectors that are null or empty, hold entries that are null,
    not finite or beyond 2^50, or differ in length from most. Repeated rows
    count each. With fewer directions of any variance the arrays are shorter:
    a single vector has none. Other columns are ignored.
    """
    blocks, dims = vector_blocks(table, id_col, vector_col)
    model = fit_whitening(blocks, dims, components)
    kind = dict(table.dtypes)[id_col]
    schema = f"{id_col} {kind}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    if model is None:
        return table.sparkSession.createDataFrame([], schema)
    error, size = 0.0, len(model.variances)
    if size:
        products = summed(blocks, lambda x: (z := np.c_[model.whitened(x), np.ones(len(x))]).T @ z, dims).reshape(size + 1, size + 1) / model.rows
        error = float(np.abs(products[:-1, :-1] - np.outer(products[-1, :-1], products[-1, :-1]) - np.eye(size)).max())
    explained = (model.variances / model.total_variance if size else model.variances).tolist()

    def transform(batches):
        for batch in batches:
            for ids, x in zip(batch["ids"], batch["x"], strict=True):
                x = np.frombuffer(x, np.int64).reshape(-1, dims)
                yield {
                    id_col: ids,
                    "n": [model.rows] * len(x),
                    "deviation": model.deviations(x),
                    "whitened": list(model.whitened(x)),
                    "explained": [explained] * len(x),
                    "identity_error": [error] * len(x),
                }

    return map_texts(blocks, ("ids", "x"), transform, schema)
