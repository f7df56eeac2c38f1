"""Whiten embeddings: rotate them onto their principal components and scale each to variance one.

The covariance comes from sums that every task makes of its own rows. Its eigenvectors are found by
spectral divide and conquer: the polar decomposition of the covariance minus a shift, computed by
dynamically weighted Halley steps (QDWH), gives a projector on all components with a greater
variance than the shift. That splits the space in two, and each half is split further. Only matrices
as large as the embedding's dimension squared reach the driver or are sent to tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.vectors import matrix, scaled, usable

COMPONENTS = 32
SCALE, OFFSET = 64, 1_000_000
EPS = np.finfo(float).eps


def polar(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by QR-based QDWH iteration."""
    n = len(a)
    x, low = a / np.linalg.norm(a, 2), EPS
    for _ in range(12):
        g = np.cbrt(4 * (1 - low**2) / low**4)
        alpha = np.sqrt(1 + g) + np.sqrt(8 - 4 * g + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + g))) / 2
        beta = (alpha - 1) ** 2 / 4
        gamma = alpha + beta - 1
        q = np.linalg.qr(np.vstack([np.sqrt(gamma) * x, np.eye(n)]))[0]
        now = beta / gamma * x + (alpha - beta / gamma) / np.sqrt(gamma) * q[:n] @ q[n:].T
        done = np.linalg.norm(now - x) <= 10 * EPS ** (1 / 3) and 1 - low < 10 * EPS
        x, low = now, min(1.0, low * (alpha + beta * low**2) / (1 + gamma * low**2))
        if done:
            break
    return (x + x.T) / 2


def _split(a: np.ndarray, tiny: float) -> tuple[np.ndarray, int] | None:
    """A basis of two invariant subspaces, that of the greater eigenvalues first, and its size.

    None if all eigenvalues are equal to within `tiny`.
    """
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    if spread <= tiny:
        return None
    best = None
    # The mean always separates some eigenvalues; another shift helps if one lies right on it.
    for shift in (0, 0.1, -0.1, 0.3, -0.3):
        projector = (polar(a - (mean + shift * spread) * np.eye(n)) + np.eye(n)) / 2
        size = round(np.trace(projector))
        if not 0 < size < n:
            continue
        start = projector @ np.random.default_rng(0).standard_normal((n, size))
        basis = np.linalg.qr(projector @ np.linalg.qr(start)[0], mode="complete")[0]
        left = np.abs(basis[:, size:].T @ a @ basis[:, :size]).max()
        if best is None or left < best[0]:
            best = left, basis, size
        if left <= tiny:
            break
    return best and best[1:]


def eigen(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    tiny = 4 * len(a) * EPS * np.linalg.norm(a)
    values, vectors, todo = [], [], [np.eye(len(a))]
    while todo:
        basis = todo.pop()
        part = basis.T @ a @ basis
        cut = _split((part + part.T) / 2, tiny) if len(part) > 1 else None
        if cut:
            both, size = cut
            todo += [basis @ both[:, size:], basis @ both[:, :size]]
        else:
            values += list(np.diag(part))
            vectors.append(basis)
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], np.hstack(vectors)[:, order]


def _sums(rows: DataFrame, products: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of `products`, which gives the matrix of a batch of vectors.

    Tasks send one matrix each, and its entries are added up in groups.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = products(matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            i, j = np.indices(total.shape, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (i, j, total.astype(float))],
                                             ["i", "j", "value"])

    cells = rows.select("vector").mapInArrow(run, "i int, j int, value double").groupBy("i", "j").agg(
        F.sum("value").alias("value")).toPandas()
    out = np.zeros((cells.i.max() + 1, cells.j.max() + 1))
    out[cells.i, cells.j] = cells.value
    return out


def _with_ones(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def covariance(rows: DataFrame, change: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance (divisor n) of `change` of the vectors, which centres them nearly."""

    def products(x: np.ndarray) -> np.ndarray:
        y = _with_ones(change(x))
        return y.T @ y

    sums = _sums(rows, products)
    n, mean = sums[-1, -1], sums[-1, :-1] / sums[-1, -1]
    return mean, sums[:-1, :-1] / n - np.outer(mean, mean)


def whiten(rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row for each vec_id and component: vec_id, component, n, deviation, whitened, explained,
    identity_error.

    Entries become whole numbers x = floor(64 * entry) + 1000000. Components are numbered by falling
    variance. `deviation` is the exact sum over dimensions of (n * x - sum of x)**2 as a decimal,
    `explained` a component's share of all variance, and `identity_error` the largest entry by which
    the covariance of the whitened vectors, measured on all of them, differs from the identity.

    Rows without a whole vector are left out (see `vectors.usable`), and components without variance
    are too. Rows that share a vec_id each give their own. Without rows, or if all vectors are equal,
    the result is empty.
    """
    clean = usable(rows.select("vec_id", F.col(vector).alias("vector")), "vector").withColumn(
        "vector", F.transform(scaled(F.col("vector"), SCALE), lambda x: x + OFFSET))
    schema = "vec_id long, whitened array<double>, own double, cross double"
    out = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
           "identity_error double")
    empty = rows.sparkSession.createDataFrame([], out)
    if clean.isEmpty():
        return empty

    total = _sums(clean, lambda x: _with_ones(x).sum(axis=0, keepdims=True))[0]
    n, sums = int(total[-1]), total[:-1].astype(np.int64)
    # Whole numbers next to the mean: differences from them are small and exact.
    centre = np.rint(sums / n)
    mean, spread = covariance(clean, lambda x: x - centre)
    values, axes = eigen(spread)
    kept = min(components, int((values > len(values) * EPS * max(values[0], 0) * 10).sum()))
    if not kept:
        return empty
    scale = axes[:, :kept] / np.sqrt(values[:kept])

    def project(x: np.ndarray) -> np.ndarray:
        return (x - centre - mean) @ scale

    error = float(np.abs(covariance(clean, project)[1] - np.eye(kept)).max())
    left = (sums - n * centre.astype(np.int64)).astype(float)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(1))
                near = x - centre
                flat = pa.array(project(x).ravel())
                ends = pa.array(np.arange(0, len(flat) + 1, kept, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(ends, flat), pa.array((near * near).sum(axis=1)),
                     pa.array(near @ left)], ["vec_id", "whitened", "own", "cross"])

    whole = clean.select(F.col("vec_id").cast("long"), "vector").mapInArrow(run, schema)
    big = "decimal(38,0)"
    count = F.lit(n).cast("decimal(19,0)")
    # (n * near - left)**2 summed over dimensions, multiplied out so that no term is rounded.
    deviation = ((count * count).cast(big) * F.col("own").cast("decimal(19,0)")
                 - (2 * count).cast(big) * F.col("cross").cast(big)
                 + F.lit(str(sum(int(v) ** 2 for v in left))).cast(big)).cast(big)
    shares = F.array(*(F.lit(float(v)) for v in values[:kept] / values.sum()))
    return whole.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
