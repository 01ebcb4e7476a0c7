"""Whitening of embeddings: components with unit variance, by shifted Cholesky QR."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm.storage import stored

# Numbers of one slice of rows that a task works on.
SLICE_NUMBERS = 1 << 20
# Directions with a smaller part of the largest spread are rounding errors.
LEAST_SPREAD = 1e-12


@dataclass
class Whitening:
    """What ``whiten_vectors`` needs. Components are columns, by falling variance.

    ``directions`` are unit eigenvectors of the covariance, ``explained`` their shares of the
    whole variance, and ``identity_error`` the largest absolute entry of the covariance of the
    whitened vectors minus the identity.
    """

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def whiten(self, centred: np.ndarray) -> np.ndarray:
        return centred @ self.directions / self.deviations


def solve_upper(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Q with Q @ factor = rows, for an upper triangular factor, column by column."""
    out = np.empty(rows.shape, order="F")
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def shifted_cholesky(gram: np.ndarray) -> np.ndarray:
    """Upper triangular R with R'R = gram + s * identity, for a small shift s that lets it exist."""
    shift = 100 * len(gram) * np.finfo(float).eps * np.linalg.norm(gram, 2)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift *= 10


def slices(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    step = max(1, SLICE_NUMBERS // width)
    for start in range(0, len(batch), step):
        part = batch.slice(start, step)
        yield part, part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def gram_matrix(vectors: DataFrame, width: int, prepared: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of the products of their prepared components.

    Each task sums its own rows; Spark adds up the tasks' sums, and one matrix reaches the driver.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for _, numbers in slices(batch, width):
                rows = prepared(numbers)
                total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    cells = (vectors.select("vector").mapInArrow(partial, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell"))
    side = int(round(len(cells) ** 0.5))
    return cells["value"].to_numpy().reshape(side, side)


def usual_width(vectors: DataFrame) -> int:
    """The number of components that most vectors have; the larger one of two equally frequent."""
    widths = vectors.where("size(vector) > 0").groupBy(F.size("vector").alias("width")).count()
    most = widths.orderBy(F.desc("count"), F.desc("width")).first()
    return most.width if most else 0


def fit_whitening(vectors: DataFrame, components: int = 16, max_passes: int = 12) -> Whitening:
    """Find the directions of most variance among the distinct vectors of a table.

    ``vectors`` has arrays of integers in the column ``vector``; each distinct array counts once,
    however often it is repeated. Null arrays and those of an unusual length take no part.

    The centred rows A are orthogonalised in passes over the table: the Gram matrix of the rows so far
    gives a triangular factor, and the next pass solves for rows with that factor taken out. The
    shift lets this work for dependent columns too. Once the Gram matrix is a projection, that
    of orthonormal columns, its root times the composed factors has the singular values and
    directions of A. Centring uses exact whole-number sums. There are fewer components than asked
    for if the vectors vary in fewer directions, and none if all are equal or the table is empty.
    """
    width = usual_width(vectors)
    if not width:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    distinct = stored(vectors.where(F.size("vector") == width).select("vector").distinct(), "distinct-vectors")
    totals = (distinct.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("total"), F.count("*").alias("n"))
              .orderBy("pos").collect())
    n, sums = totals[0].n, np.array([row.total for row in totals], np.int64)

    factors: list[np.ndarray] = []

    def orthogonalised(numbers: np.ndarray) -> np.ndarray:
        rows = (n * numbers - sums) / n
        for factor in factors:
            rows = solve_upper(rows, factor)
        return rows

    gram = gram_matrix(distinct, width, orthogonalised)
    variance, composed = float(np.trace(gram)) / n, np.eye(width)
    if variance == 0:
        return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0))
    while len(factors) < max_passes and (not factors or np.abs(gram @ gram - gram).max() > 1e-12):
        factors.append(shifted_cholesky(gram))
        composed = factors[-1] @ composed
        gram = gram_matrix(distinct, width, orthogonalised)

    weights, axes = np.linalg.eigh(gram)
    root = np.sqrt(np.maximum(weights, 0))[:, None] * axes.T
    _, spreads, directions = np.linalg.svd(root @ composed)
    kept = int((spreads[:components] > LEAST_SPREAD * spreads[0]).sum())
    deviations = spreads[:kept] / np.sqrt(n)
    fit = Whitening(n, sums, directions[:kept].T.copy(), deviations, deviations ** 2 / variance)
    whitened = gram_matrix(distinct, width, lambda numbers: fit.whiten((n * numbers - sums) / n))
    fit.identity_error = float(np.abs(whitened / n - np.eye(kept)).max())
    return fit


def whiten_vectors(vectors: DataFrame, fit: Whitening, id_col: str = "vec_id") -> DataFrame:
    """Project every vector on the components of ``fit``.

    Returns a row per vector and component: the id, ``component`` (from 1), ``deviation`` (exact sum of
    (rows * x - sums)^2 over the vector), ``whitened`` and ``explained``. Repeated rows come back as
    often as given and null ids stay; null vectors and those of another length take no part.
    """
    width = len(fit.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, numbers in slices(batch, width):
                away = fit.rows * numbers - fit.sums
                # Whole numbers of any size, only where 64 bits might not hold the sum.
                fits = float(np.abs(away).max()) ** 2 * width < 2 ** 63
                squares = ((away if fits else away.astype(object)) ** 2).sum(axis=1)
                whitened = fit.whiten(away / fit.rows)
                offsets = np.arange(0, whitened.size + 1, whitened.shape[1], np.int32)
                yield pa.record_batch({
                    "id": part.column("id"), "deviation": pa.array([str(x) for x in squares.tolist()]),
                    "whitened": pa.ListArray.from_arrays(offsets, whitened.ravel())})

    given = vectors.where(F.size("vector") == (width or -2)).select(F.col(id_col).alias("id"), "vector")
    schema = f"id {given.schema['id'].dataType.simpleString()}, deviation string, whitened array<double>"
    projected = given.limit(0) if not len(fit.deviations) else given
    shares = F.array(*[F.lit(float(x)) for x in fit.explained]) if len(fit.explained) else F.array().cast("array<double>")
    return (projected.mapInArrow(project, schema)
            .select("id", F.col("deviation").cast("decimal(38,0)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained")))
