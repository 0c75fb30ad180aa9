"""Helpers for array columns, including the small dense vectors used by the iterative jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    arrays_zip,
    explode,
    get,
    greatest,
    lit,
    sequence,
    size,
    transform,
    xxhash64,
    zip_with,
)


def materialize_once(value: Column) -> Column:
    """Wrap ``value`` so that downstream operators reuse it instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression once per
    reference. It cannot do that through a generator, so exploding a single-element array keeps an
    expensive expression from being duplicated.
    """
    return explode(array(value))


def adjacent_pairs(items: Column) -> Column:
    """Return each pair of consecutive elements as a struct of ``first`` and ``second``."""
    n_pairs = greatest(size(items) - 1, lit(0))
    return arrays_zip(
        F.slice(items, 1, n_pairs).alias("first"),
        F.slice(items, 2, n_pairs).alias("second"),
    )


def run_boundaries(items: Column) -> Column:
    """Return the start index of each run of equal elements, followed by the end of the last run."""
    return F.filter(
        sequence(lit(0), size(items)),
        lambda i: ~get(items, i - 1).eqNullSafe(get(items, i)),
    )


def _index_sequence(dim: int) -> Column:
    return sequence(lit(0), lit(dim - 1))


def one_hot(index: Column, dim: int) -> Column:
    """Return a one-hot vector with 1 at the zero-based ``index``."""
    return transform(_index_sequence(dim), lambda i: (i == index).cast("double"))


def arg_max(vector: Column) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return (array_position(vector, array_max(vector)) - 1).cast("int")


def total(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    return total(zip_with(left, right, lambda a, b: a * b))


def deterministic_random_vector(key: Column | str, dim: int) -> Column:
    """Return a uniform vector in [-1, 1], seeded by ``key`` so that task retries reproduce it."""
    return transform(_index_sequence(dim), lambda i: xxhash64(key, i) / 2.0**63)
