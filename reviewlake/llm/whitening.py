"""Whitening of embeddings by shifted Cholesky QR.

The principal directions of centred rows X follow from the R factor of X = QR.
A pass over the rows sums their Gram matrix, whose Cholesky factor is R. On
badly conditioned rows that loses digits or fails, so the first pass adds a
small shift and further passes orthogonalise what the factors so far leave of
the rows. The product of the factors is R, and its singular vectors are the
directions, exact to working precision even where variances differ widely.

Only matrices as large as the dimension squared leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.llm.pieces import with_fields
from reviewlake.llm.words import free_name
from reviewlake.session import ship_package

EPSILON = float(np.finfo(np.float64).eps)
MAX_PASSES = 5
SMALLEST = 1e-11
"""Directions whose deviation is this small a part of the largest one count as constant."""


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation.

    ``total`` is the sum of the rows, ``directions`` has a unit vector in each
    column, ``variances`` belong to the directions and fall, and ``trace`` is
    the variance of all dimensions together.
    """

    rows: int
    total: tuple[int | float, ...]
    centre: tuple[np.ndarray, np.ndarray]
    directions: np.ndarray
    variances: np.ndarray
    trace: float

    def project(self, rows: np.ndarray) -> np.ndarray:
        return centred(rows, self.centre) @ self.directions / np.sqrt(self.variances)


def centred(rows: np.ndarray, centre: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Rows minus their mean, which comes as a whole number and the rest, so that large offsets cost no digits."""
    return (rows - centre[0]) - centre[1]


def matrices(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def summed(vectors: DataFrame, column: str, size: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``part``, which turns a block of rows into one array.

    Each task adds up its blocks, and Spark adds the tasks' sums cell by cell.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                block = part(matrices(batch.column(0).slice(start, 1000), size))
                found = block if found is None else found + block
        if found is not None:
            flat = np.ravel(found)
            yield pa.record_batch({"cell": pa.array(np.arange(len(flat)), pa.int32()), "value": pa.array(flat, pa.float64())})

    cells = vectors.select(column).mapInArrow(add, "cell int, value double").groupBy("cell").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(cells)])


def fit_whitening(vectors: DataFrame, column: str, components: int = 8) -> Whitening | None:
    """Fit the directions of largest variance to the rows' arrays, all of one length and without nulls.

    ``vectors`` is read up to seven times, so store it first. Constant directions
    are left out; an empty table or one of equal rows gives none.
    """
    ship_package(vectors.sparkSession)
    first = vectors.select(F.size(column)).first()
    if first is None or not first[0]:
        return None
    size = first[0]
    rough = summed(vectors, column, size, lambda x: np.append(x.sum(axis=0), len(x)))
    n = int(rough[-1])
    whole = np.rint(rough[:-1] / n)
    rest = summed(vectors, column, size, lambda x: (x - whole).sum(axis=0))
    centre = (whole, rest / n)
    total = tuple(int(w) * n + (int(r) if r == int(r) else float(r)) for w, r in zip(whole.tolist(), rest.tolist()))

    factors: list[np.ndarray] = []
    for turn in range(MAX_PASSES):
        gram = summed(vectors, column, size, lambda x: gram_of(orthogonalised(centred(x, centre), factors))).reshape(size, size)
        if turn == MAX_PASSES - 1 or not gram.any() or np.abs(gram - np.eye(size)).max() < size * 1e-13:
            break
        factors.append(cholesky(gram, n, shifted=not factors))
    # Where the rows have fewer directions than dimensions, what is left is no identity and belongs to R.
    values, vectors_of = np.linalg.eigh(gram)
    upper = np.sqrt(np.maximum(values, 0))[:, None] * vectors_of.T
    for factor in reversed(factors):
        upper = upper @ factor
    _, deviations, directions = np.linalg.svd(upper)
    kept = min(components, int((deviations > SMALLEST * deviations[0]).sum()))
    signs = np.sign(directions[np.arange(kept), np.abs(directions[:kept]).argmax(axis=1)])
    variances = deviations**2 / n
    return Whitening(n, total, centre, (directions[:kept] * signs[:, None]).T, variances[:kept], float(variances.sum()))


def gram_of(rows: np.ndarray) -> np.ndarray:
    return rows.T @ rows


def orthogonalised(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverse of each factor in turn, by solving with it."""
    for factor in factors:
        rows = np.linalg.solve(factor.T, rows.T).T
    return rows


def cholesky(gram: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """The upper factor; the shift covers the rounding errors of a Gram matrix of ``n`` rows."""
    size = len(gram)
    shift = 11 * (n * size + size * (size + 1)) * EPSILON / 2 * np.linalg.norm(gram, 2)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(gram + shift * np.eye(size)).T


def identity_error(vectors: DataFrame, column: str, fit: Whitening) -> float:
    """The largest entry of the whitened rows' covariance minus the identity."""

    def part(rows: np.ndarray) -> np.ndarray:
        found = fit.project(rows)
        return gram_of(np.column_stack((found, np.ones(len(found)))))

    size = fit.directions.shape[1] + 1
    moments = summed(vectors, column, len(fit.directions), part).reshape(size, size) / fit.rows
    mean = moments[-1, :-1]
    return float(np.abs(moments[:-1, :-1] - np.outer(mean, mean) - np.eye(size - 1)).max())


def whiten(vectors: DataFrame, column: str, fit: Whitening) -> DataFrame:
    """Add ``whitened``, the row's value on every direction in units of its deviation.

    A column of that name is kept; the new one then gets an underscore.
    """
    ship_package(vectors.sparkSession)
    name, size = free_name(vectors, "whitened"), len(fit.directions)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = fit.project(matrices(batch.column(column), size))
            ends = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, name])

    return vectors.mapInArrow(run, with_fields(vectors, (name, T.ArrayType(T.DoubleType()))))
