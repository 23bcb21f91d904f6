"""Whitening of vectors: projection on the leading eigenvectors of their covariance, scaled to unit variance.

Spark sums the covariance over all distinct vectors; only that matrix, whose size is the vectors' length squared, reaches
the driver. Its eigenvectors are found in single precision and then corrected by the iterations of Ogita and Aishima:
matrix products in extended precision tell how far the basis is from orthogonal and from diagonalising the matrix, and one
more product removes the error, which shrinks quadratically. Eigenvalues too close to tell apart at the precision reached
so far form a cluster, which a small eigenproblem of its own resolves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut

ROUNDS = 30
# Partial sums that reach the driver, at most.
SUMS = 32


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (as columns) of a symmetric matrix, both to double precision."""
    size = float(np.abs(matrix).max(initial=0))
    if not size:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    a = matrix.astype(np.longdouble) / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    eye, last = np.eye(len(a), dtype=np.longdouble), np.inf
    for _ in range(ROUNDS):
        skew, image = eye - x.T @ x, x.T @ (a @ x)
        values = np.diag(image) / (1 - np.diag(skew))
        blur = 2 * (np.linalg.norm((image - np.diag(values)).astype(float)) + np.linalg.norm(skew.astype(float)))
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > blur
        fix = np.where(apart, (image + values[None, :] * skew) / np.where(apart, gap, 1), skew / 2)
        x = x + x @ fix
        order = np.argsort(values, kind="stable")
        for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > blur) + 1):
            if len(cluster) > 1:
                inner = x[:, cluster].T @ (a @ x[:, cluster])
                middle = np.trace(inner) / len(cluster)
                turn = np.linalg.eigh((inner - middle * np.eye(len(cluster))).astype(float))[1]
                x[:, cluster] = x[:, cluster] @ turn
        if blur >= last / 2 and blur < 1e-12:
            break
        last = blur
    # Dividing by the narrowest gaps can leave the last basis slightly oblique; this squares what is left of that error.
    x = x + x @ (eye - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order] / np.sqrt(np.einsum("ij,ij->j", x, x))[order]
    return (values[order] * size).astype(float), x.astype(float)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of what ``part`` makes of a block of vectors.

    Every partition gives one row, rows are added up in SUMS groups, and the driver adds the groups' results.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(b.column(0))).ravel() for b in batches if len(b))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], vector)], ["total"])

    def add(rows: pa.Table) -> pa.Table:
        return pa.table({"total": pa.array([_matrix(rows["total"].combine_chunks()).sum(axis=0).tolist()], vector)})

    vector = pa.list_(pa.int64() if kind == "long" else pa.float64())
    schema = f"total array<{kind}>"
    group = F.pmod(F.spark_partition_id(), F.lit(SUMS))
    sums = vectors.mapInArrow(partial, schema).groupBy(group.alias("sum")).applyInArrow(add, schema).collect()
    return np.sum([row["total"] for row in sums], axis=0) if sums else np.zeros(0)


def whiten(
    table: DataFrame, components: int = 4, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for every usable row and component.

    Entries become whole numbers, ``scale`` times their value rounded down. Mean and covariance are taken over the ``n``
    distinct vectors, so copies don't pull them. ``deviation`` is the squared distance from n times the vector to the sum
    of all, exact, or null where a long can't hold it. ``whitened`` is the centred vector's projection on the component
    over its standard deviation, null for a component without variance. ``explained`` is the component's share of all
    variance, null without any. ``identity_error`` is the largest entry by which the whitened vectors' covariance differs
    from the identity. Vectors are of one length, and there are no more components than that. Rows whose vector is null,
    empty or holds null or non-finite entries are left out; repeated rows stay, null ids too; an empty table gives no rows.
    """
    entry = F.col(vector_col)
    odd = F.exists(entry, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = table.filter(entry.isNotNull() & (F.size(entry) > 0) & ~odd).select(
        F.col(id_col).alias("vec_id"), F.transform(entry, lambda c: F.floor(c.cast("double") * scale)).alias("x")
    )
    distinct = cut(rows.select("x").distinct())
    n = distinct.count()
    total = _summed(distinct, lambda x: x.sum(axis=0), "long")
    mean = total / max(n, 1)
    covariance = _summed(distinct, lambda x: (x - mean).T @ (x - mean), "double").reshape(len(total), len(total)) / max(n, 1)
    values, vectors = refined_eigenvectors(covariance) if n else (np.zeros(0), np.zeros((0, 0)))
    # Variance below the rounding error of the covariance is none.
    spread = values[:components] > 1e-13 * max(values.max(initial=0), 1e-300) * len(values)
    turn = vectors[:, :components] / np.sqrt(np.where(spread, values[:components], np.nan))
    of_all = [float(v) / values.sum() if values.sum() > 0 else None for v in values[:components]]

    kept = np.flatnonzero(spread)
    white = _summed(distinct, lambda x: ((x - mean) @ turn[:, kept]).T @ ((x - mean) @ turn[:, kept]), "double") if len(kept) else np.zeros(0)
    error = float(np.abs(white.reshape(len(kept), len(kept)) / max(n, 1) - np.eye(len(kept))).max(initial=0))

    @F.arrow_udf("struct<deviation: long, whitened: array<double>>")
    def project(column: pa.Array) -> pa.Array:
        x = _matrix(column)
        apart = n * x - total
        fits = np.square(n * x.astype(float) - total).sum(axis=1) < 2.0**62
        white = (x - mean) @ turn
        listed = pa.ListArray.from_arrays(
            np.arange(len(x) + 1, dtype=np.int32) * white.shape[1], pa.array(white.ravel(), mask=np.isnan(white.ravel()))
        )
        return pa.StructArray.from_arrays([pa.array(np.square(apart).sum(axis=1), mask=~fits), listed], ["deviation", "whitened"])

    shares = F.array(*[F.lit(v).cast("double") for v in of_all]).cast("array<double>")
    return (
        rows.select("vec_id", project("x").alias("p"))
        .select("vec_id", "p.deviation", F.posexplode("p.whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("at")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
