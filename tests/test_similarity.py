"""Test similarity search and graph operators against the full cosine similarity matrix."""

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from termloom.operators.features import unit_vectors
from termloom.operators.graphs import connected_components
from termloom.operators.terms import count_terms
from termloom.workspace import materialize
from tests.support import assert_same_rows, create_df


@pytest.fixture(scope="module")
def points():
    """Return sparse mixed-sign unit vectors: a third near duplicates, a sixth exact duplicates."""
    rng = np.random.default_rng(3)
    matrix = rng.normal(0.5, 1, (90, 400)) * (rng.random((90, 400)) < 0.03)
    matrix[:, 0] = -0.2
    matrix[1:30] = matrix[0] + 0.5 * matrix[1:30]
    matrix[31:45] = matrix[30]
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _create_vectors_df(spark, vectors):
    rows = [(f"d{i:02d}", f"t{j}", vectors[i, j]) for i, j in zip(*vectors.nonzero())]
    return create_df(spark, "doc string, term string, weight double", rows)


def test_long_chain_and_star_each_form_one_component(spark):
    chain = np.random.default_rng(0).permutation(100).tolist()
    star = [(300, leaf) for leaf in range(200, 250)]
    edges = create_df(
        spark, "a bigint, b bigint", [*pairwise(chain), *star, *star, (400, 400)]
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 200) for n in [*range(201, 250), 300]
    ]
    assert_same_rows(connected_components(edges), expected)
