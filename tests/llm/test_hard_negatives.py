"""Tests for residue inner products and triplet mining, checked against exact Python integers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from termloom.llm.hard_negatives import _candidate_columns, mine_hard_negatives
from termloom.llm.residues import PRIMES, inner_products, select_primes, to_residues
from tests.support import assert_same_rows, fail_first_task_attempts, collect_rows


def compute_expected_triplets(rows, anchor_step):
    """Yield the expected triplets for valid ``vec_id, embedding, label`` rows by scoring all pairs."""
    rows = [
        (i, [math.floor(256 * x) for x in vector], label) for i, vector, label in rows
    ]
    for anchor_id, anchor_vector, anchor_label in (
        row for row in rows if row[0] % anchor_step == 0
    ):
        ranked = sorted(
            (-math.sumprod(anchor_vector, vector), i, label)
            for i, vector, label in rows
        )
        positives = [
            (i, -score)
            for score, i, label in ranked
            if label == anchor_label and i != anchor_id
        ]
        negatives = [(i, -score) for score, i, label in ranked if label != anchor_label]
        for pos_id, pos_score in positives[:5]:
            hard_negatives = [
                (i, neg_score)
                for i, neg_score in negatives
                if 50 * pos_score <= 100 * neg_score <= 95 * pos_score
            ]
            for rank, (neg_id, neg_score) in enumerate(hard_negatives[:3], 1):
                yield anchor_id, pos_id, rank, neg_id, pos_score, neg_score


@pytest.mark.parametrize(
    ("largest", "width"),
    [(0, 3), (7, 1), (256, 64), (125, 3000), (10**6, 40), (2**30, 7)],
)
def test_residue_products_are_exact(largest, width):
    left, right = np.random.default_rng(0).integers(
        -largest, largest + 1, (2, 20, width)
    )
    left[0], right[0], right[1] = largest, largest, -largest
    primes = select_primes(left, right)
    residues = [to_residues(matrix, primes) for matrix in (left, right)]
    assert residues[0].dtype == np.float32
    expected = left.astype(object) @ right.astype(object).T
    assert inner_products(*residues, primes).tolist() == expected.tolist()


def test_selects_minimum_number_of_primes():
    assert [len(select_primes(*np.full((2, 1, 1), x))) for x in (10, 256, 3e9)] == [
        1,
        3,
        len(PRIMES),
    ]
    with pytest.raises(OverflowError):
        select_primes(*np.full((2, 1, 1), 2**32))


@pytest.mark.parametrize(
    ("step", "block_rows"),
    [(1 / 256, 25), (0.37, 10_000), (1e5, 100)],
    ids=["ties", "one", "huge"],
)
def test_triplets_match_brute_force(embeddings_of, step, block_rows):
    rng = np.random.default_rng(1)
    points = step * rng.integers(-3, 4, (300, 6))
    points[200:] = points[0]
    labels = [*rng.choice(list("aaaabcd"), 297), "pair", "pair", "alone"]
    rows = list(zip(range(-299, 1), points.tolist(), map(str, labels)))
    vectors_df = fail_first_task_attempts(embeddings_of(rows).coalesce(2))
    triplets_df = mine_hard_negatives(
        vectors_df, col("vec_id") % 2 == 0, block_rows=block_rows
    )
    assert_same_rows(triplets_df, compute_expected_triplets(rows, 2))


def test_candidate_pruning_retains_top_negatives():
    rng = np.random.default_rng(2)
    scores = rng.normal(0, 100, (8, 20_000)).astype(int)
    negative_mask = rng.random((8, 20_000)) < 0.9
    candidates = _candidate_columns(scores, negative_mask, np.full(8, 300), 3)
    assert len(candidates) < 1000
    for row_scores, is_negative in zip(scores.tolist(), negative_mask):
        for max_score in (300, 320, 999):
            ranked = sorted(
                (-x, i)
                for i, x in enumerate(row_scores)
                if is_negative[i] and x <= max_score
            )
            assert {i for _, i in ranked[:3]} <= set(candidates)


def test_negative_score_bounds_are_inclusive(embeddings_of):
    scores_by_label = {"a": [1, 100, 0, -100], "b": [96, 95, 50, 49, 0, -60]}
    rows = [
        ([score / 256], label)
        for label, scores in scores_by_label.items()
        for score in scores
    ]
    vectors_df = embeddings_of([(i, *row) for i, row in enumerate(rows)])
    expected = [(0, 1, 1, 5, 100, 95), (0, 1, 2, 6, 100, 50), (0, 2, 1, 8, 0, 0)]
    assert_same_rows(mine_hard_negatives(vectors_df, col("vec_id") == 0), expected)


def test_handles_edge_case_rows(embeddings_of, as_if_huge):
    valid_rows = [
        (0, [1, 1], "a"),
        (1, [1, 0.9], "a"),
        (2, [0.9, 0.6], "b"),
        (3, [0, 0], "a"),
    ]
    invalid_vectors = [None, [1, None], [math.nan, 1], [-math.inf, 0], [1e30, 0]]
    rows = [
        *valid_rows,
        valid_rows[1],
        (2, [1, 0.7], "b"),
        (4, [1.2], "b"),
        (5, [], "b"),
    ]
    rows += [(None, [1, 0.5], "b"), (6, [1, 0.5], None)]
    rows += [(i, vector, "b") for i, vector in enumerate(invalid_vectors, 7)]
    expected = list(
        compute_expected_triplets(
            [*valid_rows, (4, [1.2, 0], "b"), (5, [0, 0], "b")], 1
        )
    )
    assert len(expected) > 5
    assert_same_rows(mine_hard_negatives(embeddings_of(rows), lit(True)), expected)


@pytest.mark.parametrize("rows", [[], [(1, [1.0], "a"), (3, [1.0], "a")]])
def test_returns_no_triplets_without_anchors(embeddings_of, rows):
    assert (
        collect_rows(mine_hard_negatives(embeddings_of(rows), col("vec_id") % 2 == 0))
        == []
    )
