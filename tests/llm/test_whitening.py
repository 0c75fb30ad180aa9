"""Tests for whitening, using the singular value decomposition of the full matrix as a reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from termloom.llm.whitening import (
    _total,
    fit_whitening,
    identity_error,
    read_whitening,
    solve_triangular,
    whiten,
    write_whitening,
)
from tests.support import fail_first_task_attempts, collect_rows


def make_vectors_with_deviations(std_devs, n_rows=400):
    """Return randomly rotated vectors with the given principal ``std_devs``, and their PCA scores."""
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(n_rows, len(std_devs)))
    scores = np.linalg.qr(noise - noise.mean(axis=0)).Q * math.sqrt(n_rows)
    rotation = np.linalg.qr(rng.normal(size=(len(std_devs),) * 2)).Q
    return scores * std_devs @ rotation, scores


def collect_whitened_vectors(vectors, whitening):
    rows = collect_rows(whiten(vectors, whitening).select("vec_id", "whitened"))
    return np.array([coordinates for _, coordinates in sorted(rows)])


@pytest.mark.parametrize("width", [1, 2, 7, 64])
def test_solve_triangular(width):
    rng = np.random.default_rng(width)
    factor = np.triu(rng.random((width, width))) + np.eye(width)
    rows = rng.random((5, width))
    assert solve_triangular(rows, factor) @ factor == pytest.approx(rows)


@pytest.mark.parametrize(
    ("scale", "offset"), [(1, 0), (1, 1e7), (1e200, 0), (1e-200, 0)]
)
def test_whitened_vectors_match_pca_scores(embeddings_of, scale, offset):
    std_devs = np.linspace(9, 1, 12)
    points, scores = make_vectors_with_deviations(std_devs)
    vectors = embeddings_of(enumerate((scale * points + offset).tolist())).repartition(
        3
    )
    whitening = fit_whitening(vectors, 5)
    actual = collect_whitened_vectors(vectors, whitening)
    assert actual * np.sign(actual[0] * scores[0, :5]) == pytest.approx(
        scores[:, :5], abs=1e-7
    )
    assert whitening.explained == pytest.approx(
        std_devs[:5] ** 2 / (std_devs @ std_devs)
    )
    assert identity_error(vectors, whitening) < 1e-12


def test_fits_high_dimensional_vectors_across_blocks(embeddings_of):
    std_devs = np.logspace(0, -4, 512)
    points, scores = make_vectors_with_deviations(std_devs, n_rows=4200)
    vectors = embeddings_of(enumerate(points)).coalesce(1)
    whitening = fit_whitening(vectors, 512)
    assert whitening.deviations * whitening.centring.unit == pytest.approx(
        std_devs, rel=1e-9
    )
    assert np.abs(np.abs(whitening(points)) - np.abs(scores)).max() < 1e-7


def test_shuffled_partial_sum_count_does_not_grow_with_partitions(spark):
    n_tasks = max(spark.sparkContext.defaultParallelism, 3)
    vectors = spark.range(0, 9000, 1, 9 * n_tasks).selectExpr(
        "array(double(id)) AS vector"
    )
    totals = _total(
        vectors, lambda rows: rows.sum(axis=0), lambda total: np.append(total, 1)
    )
    assert totals.tolist() == [sum(range(9000)), n_tasks]


def test_recovers_components_when_covariance_is_ill_conditioned(embeddings_of):
    std_devs = np.logspace(0, -10, 8)
    points, _ = make_vectors_with_deviations(std_devs)
    naive_eigenvalues = np.linalg.eigvalsh(np.cov(points.T, bias=True))
    assert not math.isclose(naive_eigenvalues[0], 1e-20, rel_tol=0.5)

    vectors = embeddings_of(enumerate(points.tolist())).coalesce(2)
    whitening = fit_whitening(fail_first_task_attempts(vectors), 8)
    assert whitening.deviations * whitening.centring.unit / std_devs == pytest.approx(
        1, abs=1e-5
    )
    assert identity_error(vectors, whitening) < 1e-5


@pytest.mark.parametrize(("n_rows", "rank"), [(0, 0), (1, 0), (2, 1), (50, 3)])
def test_drops_zero_variance_components(embeddings_of, n_rows, rank):
    independent = np.random.default_rng(2).integers(9, size=(n_rows, 3)).astype(float)
    points = np.column_stack(
        [independent, independent[:, 0] - independent[:, 1], np.full(n_rows, 5.0)]
    )
    vectors = embeddings_of(enumerate(points.tolist())).coalesce(2)
    whitening = fit_whitening(vectors, 5)
    assert (whitening.n_vectors, len(whitening.components)) == (n_rows, rank)
    assert collect_whitened_vectors(vectors, whitening).size == n_rows * rank
    assert identity_error(vectors, whitening) < 1e-9


@pytest.mark.parametrize("n_rows", [0, 1, 30])
def test_reloaded_model_produces_same_vectors(spark, embeddings_of, output, n_rows):
    points = 1e6 + np.random.default_rng(3).normal(size=(40, 4))
    fitted = fit_whitening(
        embeddings_of(enumerate(points[:n_rows].tolist())).coalesce(1), 3
    )
    write_whitening(spark, fitted, output)
    loaded = read_whitening(spark, output)
    vectors = embeddings_of(enumerate(points.tolist()))
    assert loaded.n_vectors == n_rows and np.array_equal(
        loaded.explained, fitted.explained
    )
    assert np.array_equal(
        collect_whitened_vectors(vectors, loaded),
        collect_whitened_vectors(vectors, fitted),
    )
    with pytest.raises(FileExistsError):
        write_whitening(spark, fitted, output)


def test_drops_invalid_vectors_and_handles_equal_eigenvalues(embeddings_of):
    valid_rows = [(0, [1, 1]), (0, [1, -1]), (None, [-1, 1]), (3, [-1, -1])] * 2
    invalid_vectors = [None, [], [1, None], [math.nan, 1], [1, math.inf], [1, 2, 3]]
    vectors = embeddings_of([*valid_rows, *enumerate(invalid_vectors, 4)]).coalesce(2)
    whitening = fit_whitening(vectors, 2)
    result = whiten(vectors, whitening)
    assert result.columns == vectors.columns and whitening.explained == pytest.approx(
        [0.5, 0.5]
    )
    rows = collect_rows(result.select("vec_id", "vector", "whitened"))
    assert [row[:2] for row in rows] == [(i, "extra") for i, _ in valid_rows]
    assert [math.hypot(*row[2]) for row in rows] == pytest.approx([math.sqrt(2)] * 8)
    drifted = embeddings_of(
        [(i, [2 * x + 7 for x in vector]) for i, vector in valid_rows]
    )
    assert identity_error(drifted, whitening) == pytest.approx(3)
    assert identity_error(embeddings_of([]), whitening) == 1
