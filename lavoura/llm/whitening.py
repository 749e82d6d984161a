"""Whitening embeddings: uncorrelated components of unit variance.

Values are put on a grid of integers first, so sums over all vectors are exact and the
same in any order. Executors reduce their vectors to one scatter matrix, centred before
multiplying; its size depends on the dimensions alone. The matrix is factored by Cholesky,
largest remaining variance first, which stops where no variance is left. One-sided Jacobi
then rotates the columns of the triangular factor until they are orthogonal: their squared
norms are the eigenvalues and their directions the components. The covariance is never
multiplied out again, so small eigenvalues keep their digits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lavoura.lineage import stored
from lavoura.shipping import ship_package

# Entries from this size on don't fit the integer grid.
LARGEST = 2.0**40


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Columns whose outer products add up to ``matrix``, largest remaining diagonal first.

    Rows stay in the order of ``matrix``; sorted by pivot, the factor is lower triangular.
    """
    rest = matrix.astype(float).copy()
    least = len(rest) * np.finfo(float).eps * max(0.0, rest.diagonal().max(initial=0.0))
    columns, open_ = [], np.ones(len(rest), bool)
    while open_.any():
        pivot = int(np.where(open_, rest.diagonal(), -np.inf).argmax())
        if rest[pivot, pivot] <= least:
            break
        column = np.where(open_, rest[:, pivot], 0.0) / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        open_[pivot] = False
        columns.append(column)
    return np.array(columns).reshape(-1, len(matrix)).T


def orthogonal_columns(factor: np.ndarray, tolerance: float = 1e-15) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal, by one-sided Jacobi.

    Each step rotates disjoint pairs of columns together, as in a round-robin tournament.
    """
    a = factor.copy()
    r = a.shape[1]
    if r % 2:
        a = np.column_stack([a, np.zeros(len(a))])
    order = np.arange(a.shape[1])
    for _ in range(60):
        worst = 0.0
        for _ in range(len(order) - 1):
            left, right = order[:len(order) // 2], order[len(order) // 2:][::-1]
            x, y = a[:, left], a[:, right]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            size = np.sqrt(xx * yy)
            turn = np.abs(xy) > tolerance * size
            worst = max(worst, np.max(np.abs(xy[turn]) / size[turn], initial=0.0))
            safe = np.where(turn, xy, 1.0)
            zeta = (yy - xx) / (2 * safe)
            t = np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1.0, zeta))
            t = np.where(turn, t, 0.0)
            c = 1 / np.hypot(1.0, t)
            a[:, left], a[:, right] = c * (x - t * y), c * (t * x + y)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if worst < 1e-14:
            break
    return a[:, np.argsort(-(a * a).sum(0), kind="stable")[:r]]


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positive eigenvalues, largest first, and the unit eigenvectors as columns."""
    rotated = orthogonal_columns(pivoted_cholesky(covariance))
    norms = np.sqrt((rotated * rotated).sum(0))
    return norms**2, rotated / norms


def gridded(embedding: str, scale: int, shift: int) -> Column:
    """``floor(scale * entry) + shift`` of every entry; null if any entry is missing or not finite."""
    fits = F.forall(embedding, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < LARGEST))
    return F.when(fits, F.transform(
        embedding, lambda c: F.floor(c.cast("double") * scale).cast("long") + shift))


def summed(vectors: DataFrame, d: int, centre: np.ndarray | None = None) -> np.ndarray:
    """The sum of vectors of length ``d``, or their scatter matrix around ``centre``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for b in batches:
            x = b.column(0).flatten().to_numpy().reshape(-1, d)
            if centre is None:
                total = total + x.sum(0)
            else:
                y = x - centre
                total = total + (y.T @ y).ravel()
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)],
                                             names=["i", "value"])

    kind = "long" if centre is None else "double"
    parts = vectors.select("x").mapInArrow(add, f"i long, value {kind}")
    return np.array([r["value"] for r in
                     parts.groupBy("i").agg(F.sum("value").alias("value")).sort("i").collect()])


def whiten(vectors: DataFrame, *, components: int = 8, scale: int = 1024, shift: int = 100_000,
           id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Project every vector on the first principal components of all, each to unit variance.

    An entry c counts as ``floor(scale * c) + shift``. Returns a row for each vector and
    component: the id, ``component`` (from 1, largest variance first), ``n`` (vectors),
    ``deviation`` (sum over dimensions of (n * x - sum of x)^2, exact, as DECIMAL(38, 0)),
    ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error``
    (largest difference between the covariance of ``whitened`` and the identity).

    Null vectors, vectors with null, NaN, infinite or enormous (2^40 and more) entries, and those
    with another length than most take no part. There are fewer components when the vectors span
    fewer dimensions; no rows, one row or only equal rows have none, so the result is empty. Rows
    with null or repeated ids each take part. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).alias("id"), gridded(vector_column, scale, shift).alias("x")
                          ).where("x is not null").withColumn("d", F.size("x"))
    kind = rows.schema["id"].dataType.simpleString()
    sizes = rows.groupBy("d").count().sort(F.desc("count"), F.desc("d")).first()
    n, d = (sizes["count"], sizes["d"]) if sizes else (0, 0)
    values, axes, total = np.zeros(0), np.zeros((d, 0)), np.zeros(d, np.int64)
    fit = rows.where(F.col("d") == d)
    if d:
        fit = stored(fit, "vectors")
        total = summed(fit, d)
        covariance = summed(fit, d, total / n).reshape(d, d) / n
        values, axes = principal_components(covariance)
        trace = covariance.trace()
    values, axes = values[:components], axes[:, :components]
    k, mean = len(values), total / max(n, 1)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = b.column(1).flatten().to_numpy().reshape(-1, d)
            w = (x - mean) @ axes / np.sqrt(values)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), *(pa.array(w[:, i]) for i in range(k))],
                names=["id", "x", *(f"w{i}" for i in range(k))])

    if not k:
        fit = fit.where("false")
    columns = [f"w{i}" for i in range(k)]
    projected = stored(fit.select("id", "x").mapInArrow(
        project, ", ".join([f"id {kind}", "x array<long>", *(f"{c} double" for c in columns)])),
        "whitened")
    error = 0.0
    if k:
        pairs = [(i, j) for i in range(k) for j in range(i + 1)]
        found = projected.agg(*[F.covar_pop(columns[i], columns[j]).alias(f"c{i}_{j}")
                                for i, j in pairs]).first()
        error = max(abs(found[f"c{i}_{j}"] - (i == j)) for i, j in pairs)
    deviation = F.aggregate(
        F.zip_with("x", F.lit(total.tolist()).cast("array<long>"),
                   lambda x, s: (x * F.lit(n) - s).cast("decimal(19,0)")),
        F.lit(0).cast("decimal(38,0)"), lambda s, y: (s + y * y).cast("decimal(38,0)"))
    each = [F.struct(F.lit(i + 1).alias("component"), F.col(c).alias("whitened"),
                     F.lit(float(values[i] / trace)).alias("explained"))
            for i, c in enumerate(columns)]
    empty = F.array().cast("array<struct<component int, whitened double, explained double>>")
    return projected.select("id", deviation.alias("deviation"),
                            F.explode(F.array(*each) if each else empty).alias("c")).select(
        F.col("id").alias(id_column), "c.component", F.lit(n).cast("long").alias("n"), "deviation",
        "c.whitened", "c.explained", F.lit(float(error)).alias("identity_error"))
