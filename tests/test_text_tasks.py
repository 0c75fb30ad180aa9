"""Test that term counting bounds partition size on a large corpus without changing results."""

import pytest

from termloom.operators import skew, terms
from tests.catalogue import QUERIES
from tests.support import assert_same_rows, record_calls, collect_rows, session_settings


@pytest.mark.parametrize(
    "name",
    [
        "term_counts",
        "gap_encoded_postings",
        "index_upsert",
    ],
)
def test_term_counting_bounds_partition_size(spark, sample_dir, monkeypatch, name):
    expected = collect_rows(QUERIES[name](spark, sample_dir))
    tokenize_calls = record_calls(monkeypatch, terms, "tokenize")
    with session_settings(spark, {skew.TEXT_TASK_BYTES: "500"}):
        assert_same_rows(QUERIES[name](spark, sample_dir), expected)
    corpus = tokenize_calls[0][0]
    assert skew.input_bytes(corpus) / corpus.rdd.getNumPartitions() < 2 * 500
