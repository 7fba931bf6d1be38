"""Whitening of vectors: leading principal components by Lanczos bidiagonalisation.

The centred vectors are the rows of a tall matrix A. From a random block of directions V the
method alternates products with A and with its transpose: A V, orthonormalized, gives a block of
left vectors U, and A'U the next directions. In these bases A is a small block bidiagonal matrix
whose singular vectors and values give the components and their standard deviations.

Left vectors have one entry per row. They are never stored: each is A times a short vector of
coefficients, and those coefficients together with A'U are enough to keep all left vectors
orthogonal to each other, as the right ones are. So a step is one pass in which every task
multiplies its own rows, and only matrices of the vectors' length by the block's width are summed.
A block holds twice the wanted components, so that few passes do: vectors of 64 entries need two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsupply.session import checkpoint_root, stored

#: Directions whose deviation is below this share of the largest one carry nothing but rounding.
NEGLIGIBLE = 1e-7
#: A component is final when what A does to it beyond the bases is below this share of the largest deviation.
PRECISION = 1e-13


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column whose lists have one length."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``part(rows)`` over all blocks of rows, each an array of ``shape``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if len(batch):
                total += part(matrix(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = vectors.select("vector").mapInArrow(run, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(int(np.prod(shape)))
    for cell, value in cells.collect():
        total[cell] = value
    return total.reshape(shape)


def orthonormal(gram: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """``(C, R)`` for a block X with X'X = ``gram``: X C is orthonormal and X = X C R.

    Directions of X no longer than ``least`` are left out.
    """
    squares, turn = np.linalg.eigh((gram + gram.T) / 2)
    kept = squares > least**2
    lengths = np.sqrt(squares[kept])
    return turn[:, kept] / lengths, lengths[:, None] * turn[:, kept].T


def bidiagonalize(product: Callable[[np.ndarray], np.ndarray], dimension: int, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Leading right singular vectors (as columns) and singular values of A.

    ``product(P)`` gives A'(A P), computed row by row as A P first and then A' times that.
    """
    width = min(dimension, 2 * components)
    block = np.linalg.qr(np.random.default_rng(dimension).standard_normal((dimension, width)))[0]
    right, coefficients, images = block, np.zeros((dimension, 0)), np.zeros((dimension, 0))
    largest = 0.0
    while True:
        # A (block) without its part along earlier left vectors, written as A times ``short``.
        short = block
        for _ in range(2):
            short = short - coefficients @ (images.T @ short)
        back = product(short)
        gram = short.T @ back
        largest = max(largest, np.sqrt(max(0.0, np.linalg.eigvalsh((gram + gram.T) / 2)[-1])))
        scale, _ = orthonormal(gram, NEGLIGIBLE * largest)
        coefficients, images = np.hstack((coefficients, short @ scale)), np.hstack((images, back @ scale))
        # The images' parts along the right vectors are the bidiagonal matrix; the rest leads on.
        small = images.T @ right
        rest = back @ scale
        for _ in range(2):
            rest = rest - right @ (right.T @ rest)
        left, values, turned = np.linalg.svd(small, full_matrices=False)
        top = min(components, int((values > NEGLIGIBLE * largest).sum()))
        last = left[len(left) - rest.shape[1] :, :top]
        open_part = np.linalg.norm(rest @ last, axis=0) if top else np.zeros(0)
        scale, _ = orthonormal(rest.T @ rest, PRECISION * largest)
        if not scale.size or (open_part <= PRECISION * largest).all() or right.shape[1] == dimension:
            return right @ turned[:top].T, values[:top]
        block = np.linalg.qr(rest @ scale)[0]
        block = np.linalg.qr(block - right @ (right.T @ block))[0][:, : dimension - right.shape[1]]
        right = np.hstack((right, block))


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``count`` different vectors with the given ``sums`` per dimension."""

    count: int
    sums: list
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return (rows - np.array(self.sums, np.float64) / max(1, self.count)) @ self.components / self.deviations

    def apply(self, vectors: DataFrame, vector_col: str = "vector") -> DataFrame:
        """``vectors`` with the column ``whitened``: one number per component, strongest first."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    values = self.whiten(matrix(batch.column(vector_col)))
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))
                    yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "whitened"])

        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema.fields)
        return vectors.mapInArrow(run, f"{columns}, whitened array<double>")

    def identity_error(self, vectors: DataFrame) -> float:
        """Largest entry of the whitened vectors' covariance minus the identity, signs aside."""
        k = len(self.deviations)
        if not k:
            return 0.0

        def part(rows: np.ndarray) -> np.ndarray:
            values = self.whiten(rows)
            return np.vstack((values.T @ values, values.sum(axis=0)))

        total = summed(vectors, part, (k + 1, k)) / self.count
        return float(np.abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max())


def sound_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector holds finite numbers only and has the usual length.

    Null and empty vectors and those with null or non-finite entries go, as do vectors of another
    length than the most frequent one (of equally frequent ones the greatest).
    """
    v = F.col(vector_col)
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    rows = vectors.where(v.isNotNull() & (F.size(v) > 0)).where(F.coalesce(finite, F.lit(False)))
    usual = rows.groupBy(F.size(v).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(v) == (usual.length if usual else 0))


def fit(vectors: DataFrame, components: int = 16, vector_col: str = "vector") -> tuple[Whitening, DataFrame]:
    """Learn the whitening of the different vectors; also returns the table of those vectors.

    Repeated vectors count once. Expects :func:`sound_vectors`. There are fewer components than
    asked for where the vectors vary in fewer directions, and none for an empty table.
    """
    checkpoint_root(vectors.sparkSession)
    distinct = stored(vectors.select(F.col(vector_col).alias("vector")).distinct(), "different-vectors")
    count = distinct.count()
    per_dimension = distinct.select(F.posexplode("vector").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("total"))
    sums = [row.total for row in per_dimension.orderBy("at").collect()]
    if count < 2:
        return Whitening(count, sums, np.zeros((len(sums), 0)), np.zeros(0), np.zeros(0)), distinct
    mean = np.array(sums, np.float64) / count
    spread = 0.0

    def product(directions: np.ndarray) -> np.ndarray:
        nonlocal spread

        def part(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            forth = centred @ directions
            return np.vstack((centred.T @ forth, np.full((1, forth.shape[1]), np.einsum("ij,ij->", centred, centred))))

        total = summed(distinct, part, (len(mean) + 1, directions.shape[1])) / count
        spread = total[-1, 0]
        return total[:-1]

    found, deviations = bidiagonalize(product, len(mean), components)
    return Whitening(count, sums, found, deviations, deviations**2 / spread if spread else deviations), distinct
