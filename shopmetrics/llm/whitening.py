"""Whitening of embeddings: projection on the main directions of their covariance, scaled to unit variance.

The directions come from Chebyshev-filtered subspace iteration. The covariance matrix is never formed: it is applied
to a block of a few more directions than wanted, in one pass over the vectors that sums centred XᵀXQ. A polynomial of
such passes damps all directions whose variance is below that of the block's last one and raises the others.
QR then makes the block orthonormal, and a Rayleigh-Ritz step turns it to the directions of the covariance within it. A
direction is done once its residual certifies it; the rest goes on without it until all wanted ones are done.

Vectors are whole numbers, so sums and centred values are exact however the rows are spread over tasks. Only blocks
of directions, dimensions times a few dozen numbers, move between tasks and the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.common import read_table, saved

SPARE = 16  # directions in the block beyond the wanted ones
DEGREE = 12
SWEEPS = 500
TOLERANCE = 1e-13  # of a direction's own variance
ROUNDING = 1e-14  # of the largest variance
MOST_RAISED = 1e8  # how far a sweep may raise the first direction over the damped ones
LONG = 2.0 ** 63


@dataclass
class Whitening:
    """A fitted projection. ``directions`` holds one unit column per component, ``variances`` falls, ``explained`` is each
    component's share of all variance, and ``residuals`` certify the directions: the norm of Vq - eq for each."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    residuals: np.ndarray


def complete_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has only finite entries and as many as the longest one; null and empty vectors go."""
    finite = F.forall(F.col(vector), lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = rows.where(F.coalesce((F.size(vector) > 0) & finite, F.lit(False)))
    longest = whole.agg(F.max(F.size(vector))).first()[0] or 0
    return whole.where(F.size(vector) == longest)


def fixed_point(vector: Column, scale: int, offset: int = 0) -> Column:
    """Entries as whole numbers: floor(scale * entry) + offset."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + offset)


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    column = batch.column(name)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of part(X) over blocks X of vectors. Each task adds up its own blocks first."""
    arrow = pa.int64() if kind == "long" else pa.float64()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(_matrix(batch, "x"))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel(), arrow)], ["at", "v"])

    cells = vectors.select("x").mapInArrow(add, f"at long, v {kind}").groupBy("at").agg(F.sum("v").alias("v")).toPandas()
    return cells.sort_values("at")["v"].to_numpy()


def fit_whitening(vectors: DataFrame, components: int = 8, seed: int = 42) -> Whitening | None:
    """Fits on all rows of ``vectors`` (x: array<bigint>, equally long, no nulls); None if there are none.

    There are as many components as dimensions if these are fewer. Equal variances leave their directions open; any is
    right. Components beyond the rank of the vectors have no variance.
    """
    totals = _summed(vectors, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(totals):
        return None
    sums, n = totals[:-1], int(totals[-1])
    dims = len(sums)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    def covariance_times(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return c.T @ (c @ block)
        return _summed(vectors, part, "double").reshape(block.shape) / n

    trace = float(_summed(vectors, lambda x: np.array([(centred(x) ** 2).sum()]), "double")[0]) / n
    wanted = min(components, dims)
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, min(components + SPARE, dims))))[0]
    done, variances, residuals = np.zeros((dims, 0)), np.zeros(0), np.zeros(0)

    def remaining(directions: np.ndarray) -> np.ndarray:
        """The covariance without the directions that are done, so that they cannot drown weaker ones."""
        return covariance_times(directions) - done * variances @ (done.T @ directions)

    for _ in range(SWEEPS):
        # Rayleigh-Ritz: the covariance within the block gives its best directions and their variances.
        image = remaining(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = np.maximum(values[::-1], 0), turn[:, ::-1]
        block, image = block @ turn, image @ turn
        first = variances[0] if len(variances) else values[0]
        off = np.linalg.norm(image - block * values, axis=0)
        settled = (off <= TOLERANCE * values + ROUNDING * first) | (len(done) == done.shape[1] + block.shape[1])
        ready = min(len(off) if settled.all() else int(settled.argmin()), wanted - done.shape[1])
        done, block, image = np.hstack([done, block[:, :ready]]), block[:, ready:], image[:, ready:]
        variances, residuals = np.append(variances, values[:ready]), np.append(residuals, off[:ready])
        if done.shape[1] == wanted:
            break
        # Chebyshev polynomial on [0, variance of the last direction], scaled so that the first direction left stays near 1.
        values = values[ready:]
        half = max(values[-1], first * ROUNDING) / 2
        reach = max(values[0] / half - 1, 1 + 1e-9)
        degree = int(np.clip(np.log(MOST_RAISED) / np.arccosh(reach), 1, DEGREE))
        start = step = 1 / reach
        before, now = block, (image - half * block) * (step / half)
        for _ in range(degree - 1):
            following = 1 / (2 / start - step)
            before, now = now, (remaining(now) - half * now) * (2 * following / half) - step * following * before
            step = following
        for _ in range(2):  # once more for what rounding leaves of the directions that are done
            now = np.linalg.qr(now - done @ (done.T @ now))[0]
        block = now
    else:
        raise RuntimeError(f"only {done.shape[1]} of {wanted} directions settled after {SWEEPS} sweeps")
    order = np.argsort(-variances, kind="stable")
    done, variances, residuals = done[:, order], variances[order], residuals[order]
    variances = np.where(variances > variances[0] * ROUNDING, variances, 0)
    return Whitening(n, sums, done, variances, variances / trace if trace else variances, residuals)


def whitened(vectors: DataFrame, key: str, fitted: Whitening) -> DataFrame:
    """For every row of ``vectors`` (with x as in the fit) its ``key``, its components ``whitened`` (array<double>), and
    ``deviation``: the sum of (n*x - sums)² over the dimensions, null beyond the range of a long.

    A component without variance is null.
    """
    n, sums, varies = fitted.count, fitted.sums, fitted.variances > 0
    project = fitted.directions[:, varies] / np.sqrt(fitted.variances[varies])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = n * _matrix(batch, "x") - sums
            values = np.full((len(off), len(varies)), np.nan)
            values[:, varies] = off / n @ project
            squares = pa.array((off * off).sum(axis=1), mask=(off.astype(float) ** 2).sum(axis=1) >= LONG * 0.999)
            flat = pa.array(values.ravel(), from_pandas=True)
            lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, len(varies), dtype=np.int32), flat)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, squares], [key, "whitened", "deviation"])

    rows = vectors.select(key, "x")
    return rows.mapInArrow(add, f"`{key}` {rows.dtypes[0][1]}, whitened array<double>, deviation long")


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: its largest absolute difference."""
    varies = fitted.variances > 0
    project = fitted.directions[:, varies] / np.sqrt(fitted.variances[varies])

    def part(x: np.ndarray) -> np.ndarray:
        w = (fitted.count * x - fitted.sums) / fitted.count @ project
        return w.T @ w

    if not varies.any():
        return 0.0
    found = _summed(vectors, part, "double").reshape(varies.sum(), -1) / fitted.count
    return float(np.abs(found - np.eye(len(found))).max())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every complete embedding, one row each, with the fit's quality.

    Embeddings that are null, empty, shorter than the longest or hold null or non-finite entries are left out. Repeated rows
    count as often as they occur. Without embeddings there are no rows.
    """
    rows = complete_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    vectors = saved(rows.select("vec_id", fixed_point(F.col("embedding"), 1024, 100_000).alias("x")))
    fitted = fit_whitening(vectors)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    explained = F.array(*map(F.lit, fitted.explained.tolist()))
    return whitened(vectors, "vec_id", fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "at").alias("explained"), F.lit(identity_error(vectors, fitted)).alias("identity_error"))
