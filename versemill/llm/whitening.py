"""Embedding whitening: vectors turned to uncorrelated components of variance one.

The covariance matrix is summed over all rows in Spark; only that matrix, whose size is the square of a vector's
length, comes to the driver. Its eigenvectors are found in single precision and then corrected with matrix
multiplications in extended precision (the iteration of Ogita and Aishima). That iteration can't tell apart
eigenvectors whose eigenvalues nearly agree, so each such cluster is solved again within its own subspace.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versemill.llm.tables import written
from versemill.session import ship_package

UNITS = 64  # a vector's entries are rounded down to this part of one
OFFSET = 1_000_000
COMPONENTS = 16
# Components with a smaller part of the largest variance are rounding error, which must not be blown up to variance one.
LEAST_VARIANCE = 1e-12


class Eigen(NamedTuple):
    values: np.ndarray  # falling
    vectors: np.ndarray  # one column each


def _corrected(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, float]:
    """One correction: eigenvalues, better eigenvectors, the largest change, and how close eigenvalues count as clustered."""
    off_unit = np.eye(len(matrix), dtype=matrix.dtype) - vectors.T @ vectors
    rotated = vectors.T @ matrix @ vectors
    rotated = (rotated + rotated.T) / 2  # or rounding errors over a small gap would turn vectors towards each other
    values = np.diag(rotated) / (1 - np.diag(off_unit))
    size = np.abs(matrix).sum(axis=1).max()
    close = 2 * (np.linalg.norm((rotated - np.diag(values)).astype(float)) + size * np.linalg.norm(off_unit.astype(float)))
    gap = values[None, :] - values[:, None]
    apart = np.abs(gap) > close
    change = np.where(apart, (rotated + values[None, :] * off_unit) / np.where(apart, gap, 1), off_unit / 2)
    return values, vectors + vectors @ change, float(np.abs(change).max()), float(close)


def _clusters(values: np.ndarray, close: float) -> list[np.ndarray]:
    """Groups of two or more eigenvalues, each within ``close`` of the next."""
    order = np.argsort(-values, kind="stable")
    starts = np.flatnonzero(-np.diff(values[order]) > close) + 1
    return [group for group in np.split(order, starts) if len(group) > 1]


def refined_eigen(matrix: np.ndarray) -> Eigen:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, to double precision.

    Corrections go on until one changes less than double precision can show, or no longer gets smaller. Eigenvectors of equal
    eigenvalues are any that are perpendicular. An empty matrix has none.
    """
    wide = np.asarray(matrix, dtype=np.longdouble)
    if not len(wide):
        return Eigen(np.zeros(0), np.zeros((0, 0)))
    scale = np.abs(wide).max() or 1
    wide = wide / scale
    vectors = np.linalg.eigh(wide.astype(np.float32))[1].astype(np.longdouble)
    last = np.inf
    while True:
        values, vectors, change, close = _corrected(wide, vectors)
        for cluster in _clusters(values, close):
            # Less their mean, the cluster's eigenvalues differ in all digits of single precision and more.
            inner = vectors[:, cluster].T @ (wide - values[cluster].mean() * np.eye(len(wide))) @ vectors[:, cluster]
            turned = np.linalg.eigh((inner + inner.T).astype(float) / 2)[1]
            vectors[:, cluster] = vectors[:, cluster] @ turned
        if change < np.finfo(float).eps or change >= last:
            break
        last = change
    values = np.diag(vectors.T @ wide @ vectors) / (vectors * vectors).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    vectors = vectors / np.sqrt((vectors * vectors).sum(axis=0))
    return Eigen((values[order] * scale).astype(float), vectors[:, order].astype(float))


def _products(centred: Callable[[np.ndarray], np.ndarray]):
    """Sums of products of the centred entries over one task's rows: a row for each entry."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                rows = centred(np.stack(batch["x"]))
                total = total + rows.T @ rows
        if isinstance(total, np.ndarray):
            yield pd.DataFrame({"i": range(len(total)), "products": list(total)})

    return add


def _covariance(rows: DataFrame, centred: Callable[[np.ndarray], np.ndarray], count: int, size: int) -> np.ndarray:
    """Covariance, divisor ``count``, of what ``centred`` makes of the rows' vectors."""
    sums = rows.mapInPandas(_products(centred), "i int, products array<double>").select("i", F.posexplode("products").alias("j", "product"))
    found = sums.groupBy("i", "j").agg(F.sum("product").alias("product")).toPandas()  # size x size numbers
    matrix = np.zeros((size, size))
    matrix[found["i"], found["j"]] = found["product"] / count
    return (matrix + matrix.T) / 2


def _squares(deviations: np.ndarray) -> list[int | None]:
    """Exact sums of squares of whole numbers; null for one that a long can't hold."""
    if not deviations.size or float(np.abs(deviations).max()) ** 2 * deviations.shape[1] < 2**62:
        return (deviations * deviations).sum(axis=1).tolist()
    sums = (sum(int(d) ** 2 for d in row) for row in deviations)
    return [s if s < 2**63 else None for s in sums]


def _entries(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * UNITS).cast("long") + OFFSET)


def whiten(embeddings: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error): up to ``components`` rows a vector.

    Entries are first rounded down to 64ths. Mean, covariance and components come from the distinct rounded vectors, so copies don't weigh
    in: ``n`` is their number. ``deviation`` is the squared distance from the mean, times n squared: exact, or null beyond a long.
    ``explained`` is the component's part of the total variance. ``identity_error`` tells how far the whitened components' covariance is
    from the identity matrix. Vectors that are null, empty, or hold null or non-finite entries are left out, and so are those that
    aren't as long as the longest ones. Components without variance are left out, so equal vectors give no rows, nor does an empty table.
    """
    spark, vector = embeddings.sparkSession, F.col(vector_col)
    ship_package(spark)
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = embeddings.where(finite & (F.size(vector) > 0)).select(F.col(id_col).alias("vec_id"), _entries(vector).alias("x"))
    size = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = rows.where(F.size("x") == size)
    fitted = written(rows.select("x").distinct(), "distinct_vectors")
    sums = [F.sum(F.col("x")[i].cast("decimal(38,0)")) for i in range(size)]
    count, *total = fitted.agg(F.count(F.lit(1)), *sums).first()
    mean_times_n = np.array([int(t or 0) for t in total], dtype=np.int64)

    def deviations(x: np.ndarray) -> np.ndarray:
        return x * count - mean_times_n  # whole numbers

    eigen = refined_eigen(_covariance(fitted, lambda x: deviations(x) / count, count, size))
    used = np.flatnonzero(eigen.values > LEAST_VARIANCE * max(eigen.values, default=0))[:components]
    schema = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double".format(
        embeddings.schema[id_col].dataType.simpleString())
    if not len(used):
        return spark.createDataFrame([], schema)
    turn = eigen.vectors[:, used] / np.sqrt(eigen.values[used])

    def project(x: np.ndarray) -> np.ndarray:
        return deviations(x) / count @ turn

    off = float(np.abs(_covariance(fitted, project, count, len(used)) - np.eye(len(used))).max())
    explained = (eigen.values[used] / eigen.values.sum()).tolist()

    @F.pandas_udf("deviation long, whitened array<double>")
    def whitened(vectors: pd.Series) -> pd.DataFrame:
        x = np.stack(vectors)
        return pd.DataFrame({"deviation": pd.array(_squares(deviations(x)), dtype="Int64"), "whitened": list(project(x))})

    each = rows.select("vec_id", whitened("x").alias("found")).select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened"))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, explained))[F.col("at")].alias("explained"), F.lit(off).alias("identity_error"))
