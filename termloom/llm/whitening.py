"""Whiten embeddings: project them onto their principal components and scale to unit variance.

Forming a covariance matrix squares the condition number, which loses low-variance directions.
Shifted CholeskyQR (Fukaya et al., 2020) avoids this. Each pass aggregates a Gram matrix across the
cluster and takes its Cholesky factor; the next pass first solves the centred rows against all
previous factors, making them closer to orthogonal. A small diagonal shift prevents numerical
breakdown in the early passes. The product of the factors is the ``R`` of the rows' QR
decomposition, and the SVD of this small matrix gives the components.

Each pass scans the vectors once and shuffles one matrix per task. For high-dimensional vectors that
matrix is as large as an input split, so each task aggregates many splits, and shuffle size scales
with the cluster rather than the table. Only the summed matrix is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    count,
    desc,
    greatest,
    size,
)

from termloom.llm.arrays import to_list_array
from termloom.llm.texts import with_computed_columns
from termloom.sources.filesystem import literal_pattern
from termloom.sources.tables import store_table

#: Directions with a standard deviation below this fraction of the largest are rounding noise.
NOISE_LEVEL = 1e-12

_MAX_PASSES = 5
_BLOCK_ENTRIES = 1 << 21  # entries solved per block, regardless of vector dimension
_UNIT_ROUNDOFF = np.finfo(float).eps / 2


class Centring(NamedTuple):
    """Subtracts the mean in two steps to avoid precision loss from a large common offset."""

    #: A power of two near the largest entry. Dividing by it keeps all squares within range.
    unit: float
    #: A reference vector from the data and the offset from it to the mean, both divided by ``unit``.
    origin: np.ndarray
    offset: np.ndarray | float = 0.0

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return rows / self.unit - self.origin - self.offset


class Whitening(NamedTuple):
    """A whitening model, fitted by ``fit_whitening`` and saved for reuse by ``write_whitening``."""

    n_vectors: int
    centring: Centring
    #: Unit covariance eigenvectors as rows, by descending eigenvalue, with largest entry positive.
    components: np.ndarray
    #: Standard deviations (square roots of the eigenvalues), in the units of ``centring``.
    deviations: np.ndarray
    #: Explained variance ratio of each component.
    explained: np.ndarray

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return self.centring(rows) @ self.components.T / self.deviations


def is_finite(vector: Column | str) -> Column:
    """Check that ``vector`` is non-empty and has no null, infinite or NaN entries."""
    # Unlike a lambda, these support codegen. array_contains is null given a null entry and no match.
    is_complete = ~array_contains(vector, -math.inf)
    return (is_complete & (array_max(vector) < math.inf)).eqNullSafe(True)


def _is_valid_vector(column: str, dim: int) -> Column:
    return is_finite(column) & (size(column) == dim)


def _as_double_vector(column: str) -> Column:
    return col(column).cast("array<double>").alias("vector")


def _rows(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in filter(len, batches):
        rows = _rows(batch["vector"])
        yield from np.array_split(rows, min(len(rows), rows.size // _BLOCK_ENTRIES + 1))


def _total(
    vectors: DataFrame,
    summarise: Callable[[np.ndarray], np.ndarray],
    flatten: Callable[[np.ndarray], np.ndarray] = np.ravel,
) -> np.ndarray:
    """Return the flattened sum of ``summarise`` over all non-empty vector blocks, in one pass."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(summarise, _blocks(batches)))
        if np.ndim(total):
            values = flatten(total)
            yield pa.record_batch({"cell": np.arange(len(values)), "value": values})

    spark = vectors.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    coalesced = vectors.coalesce(
        max(spark.sparkContext.defaultParallelism, n_partitions)
    )
    cells = (
        coalesced.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    return cells.toArrow().sort_by("cell")[1].to_numpy()


def _gram_matrix(
    vectors: DataFrame, transform: Callable[[np.ndarray], np.ndarray], dim: int
) -> np.ndarray:
    """Compute the Gram matrix of the transformed rows, shuffling only its upper triangle."""

    def block_gram(rows):
        rows = transform(rows)
        return rows.T @ rows

    def upper_triangle(matrix):
        return matrix[np.triu_indices(dim)]

    gram = np.empty((dim, dim))
    upper = np.triu_indices(dim)
    gram[upper] = gram.T[upper] = _total(vectors, block_gram, upper_triangle)
    return gram


def _solve_triangular_inplace(columns: np.ndarray, factor: np.ndarray) -> None:
    if len(factor) == 1:
        columns /= factor[0, 0]
        return
    half = len(factor) // 2
    _solve_triangular_inplace(columns[:half], factor[:half, :half])
    columns[half:] -= factor[:half, half:].T @ columns[:half]
    _solve_triangular_inplace(columns[half:], factor[half:, half:])


def solve_triangular(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Solve ``X @ factor == rows`` by substitution, where ``factor`` is upper triangular."""
    columns = np.array(rows.T, float, order="C")
    _solve_triangular_inplace(columns, factor)
    return columns.T


def _triangular_factor(
    vectors: DataFrame, centring: Centring, n_vectors: int
) -> np.ndarray:
    """Compute the ``R`` factor of the centred rows. If rank-deficient, every pass is shifted."""
    dim, factors = len(centring.origin), []
    # The standard shift, but with sqrt(n_vectors) because rounding errors accumulate randomly.
    shift = 11 * (math.sqrt(n_vectors) * dim + dim * (dim + 1)) * _UNIT_ROUNDOFF
    for _ in range(_MAX_PASSES):
        gram = _gram_matrix(
            vectors, lambda rows: reduce(solve_triangular, factors, centring(rows)), dim
        )
        min_eigval, max_eigval = np.linalg.eigvalsh(gram)[[0, -1]]
        if max_eigval == 0:
            return gram
        converged = bool(factors) and min_eigval > max_eigval / 4
        shifted = gram if converged else gram + shift * max_eigval * np.eye(dim)
        factors.append(np.linalg.cholesky(shifted, upper=True))
        if converged:
            break
    return reduce(np.matmul, reversed(factors))


def fit_whitening(
    vectors: DataFrame, n_components: int, column: str = "embedding"
) -> Whitening:
    """Fit the top ``n_components`` principal components of ``column``, using population variance.

    The input is scanned four to seven times, so persist it first if it is expensive to compute.
    Rows are not deduplicated. Vectors are ignored if they are null or empty, contain a null or
    non-finite entry, or differ from the most common dimension (ties go to the largest).
    Zero-variance directions yield no component, so an empty table or a single vector yields none.
    Repeated eigenvalues get an arbitrary orthonormal eigenbasis. Other columns are not read.
    """
    if n_components < 1:
        raise ValueError("n_components must be positive")
    finite = vectors.filter(is_finite(column)).select(_as_double_vector(column))
    modal_dim_stats = (
        finite.groupBy(size("vector").alias("width"))
        .agg(
            count("*").alias("n"),
            F.max(greatest(array_max("vector"), -array_min("vector"))),
        )
        .orderBy(desc("n"), desc("width"))
        .first()
    )
    if modal_dim_stats is None:
        return Whitening(
            0, Centring(1.0, np.zeros(0)), np.zeros((0, 0)), np.zeros(0), np.zeros(0)
        )
    dim, n, max_abs = modal_dim_stats
    valid = finite.filter(size("vector") == dim)
    unit = 2.0 ** (math.frexp(max_abs)[1] - 1)
    initial_centring = Centring(unit, np.array(valid.first().vector) / unit)
    offset = _total(valid, lambda rows: initial_centring(rows).sum(axis=0)) / n
    centring = initial_centring._replace(offset=offset)

    _, singular_values, components = np.linalg.svd(
        _triangular_factor(valid, centring, n)
    )
    top_k = slice(
        min(
            n_components,
            np.count_nonzero(singular_values > NOISE_LEVEL * singular_values[0]),
        )
    )
    signs = np.sign(components[np.arange(dim), np.abs(components).argmax(axis=1)])
    explained = singular_values[top_k] ** 2 / (singular_values @ singular_values)
    components = (components * signs[:, None])[top_k]
    return Whitening(
        n, centring, components, singular_values[top_k] / math.sqrt(n), explained
    )


def write_whitening(
    spark: SparkSession, whitening: Whitening, path: str, *, overwrite: bool = False
) -> None:
    """Save ``whitening`` losslessly as a single-row Parquet table with flattened components."""
    unit, origin, offset = whitening.centring
    arrays = {
        "origin": origin,
        "offset": np.broadcast_to(offset, origin.shape),
        "components": whitening.components.ravel(),
        "deviations": whitening.deviations,
        "explained": whitening.explained,
    }
    columns = {
        name: pa.array([x.tolist()], pa.list_(pa.float64()))
        for name, x in arrays.items()
    }
    row = pa.table({"n_vectors": [whitening.n_vectors], "unit": [unit], **columns})
    store_table(spark.createDataFrame(row), path, overwrite=overwrite)


def read_whitening(spark: SparkSession, path: str) -> Whitening:
    """Load a model saved by ``write_whitening`` to project new vectors into the same space."""
    row = spark.read.parquet(literal_pattern(path)).first()
    centring = Centring(row.unit, np.array(row.origin), np.array(row.offset))
    components = np.reshape(row.components, (len(row.deviations), len(row.origin)))
    deviations = np.array(row.deviations)
    explained = np.array(row.explained)
    return Whitening(row.n_vectors, centring, components, deviations, explained)


def filter_whitenable(
    rows: DataFrame, whitening: Whitening, column: str = "embedding"
) -> DataFrame:
    """Keep rows whose vector is finite and has the dimension that ``whitening`` was fitted on."""
    return rows.filter(_is_valid_vector(column, len(whitening.centring.origin)))


def whiten(
    rows: DataFrame, whitening: Whitening, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: the projection onto each component divided by its standard deviation.

    Rows rejected by ``filter_whitenable`` are dropped. The rest are transformed independently,
    without a shuffle. Other columns pass through, except an existing ``whitened`` column. Empty
    input produces empty output.
    """

    def whiten_batches(batches):
        for vectors in batches:
            whitened = whitening(_rows(vectors))
            offsets = np.arange(len(vectors) + 1) * whitened.shape[1]
            yield {"whitened": to_list_array(whitened.ravel(), offsets)}

    rows = filter_whitenable(rows, whitening, column)
    return with_computed_columns(
        rows, _as_double_vector(column), "whitened array<double>", whiten_batches
    )


def identity_error(
    rows: DataFrame, whitening: Whitening, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    This measures rounding error on the training data and drift on new data. Returns 0 if the
    model has no components, and otherwise 1 if no row passes ``filter_whitenable``.
    """
    vectors = filter_whitenable(rows, whitening, column).select(
        _as_double_vector(column)
    )
    n_components = len(whitening.components)
    sums = _total(
        vectors, lambda block: np.append(whitening(block).sum(axis=0), len(block))
    )
    if len(sums) <= 1:
        return float(n_components > 0)
    mean, n = sums[:-1] / sums[-1], sums[-1]
    covariance = (
        _gram_matrix(vectors, lambda block: whitening(block) - mean, n_components) / n
    )
    return float(np.abs(covariance - np.eye(n_components)).max())
