"""Check that each estimate is within its error bound of the exact value."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from termloom.operators import sketches
from termloom.plans import estimates
from tests import brute_force
from tests.support import parametrize_larger_and_awkward, collect_rows


@parametrize_larger_and_awkward
def test_document_frequency_is_within_five_percent(spark, data_dir):
    reference = brute_force.load(data_dir)
    rows = collect_rows(estimates.approx_document_frequency(spark, data_dir))
    assert {term: cf for term, cf, _, _ in rows} == reference.cf
    for term, cf, estimate, idf in rows:
        assert 1 <= estimate <= cf
        assert abs(estimate - reference.df[term]) <= max(1, 0.05 * reference.df[term])
        assert math.isclose(
            idf, math.log10(reference.n_docs / (estimate + 1)), abs_tol=1e-12
        )


@parametrize_larger_and_awkward
def test_vocabulary_size_is_within_five_percent(spark, data_dir, output):
    reference = brute_force.load(data_dir)
    monthly_counts = defaultdict(Counter)
    dates = dict(reference.table("corpus_entries", "doc", "modified_at"))
    for (doc, term), n in reference.counts.items():
        if dates.get(doc):
            monthly_counts[dates[doc].date().replace(day=1)][term] += n
    rows = sorted(
        collect_rows(estimates.approx_vocabulary_size(spark, data_dir, output))
    )
    assert [row[0] for row in rows] == sorted(monthly_counts)
    cumulative_terms = set()
    for month, n_tokens, estimate, cumulative_estimate in rows:
        cumulative_terms.update(monthly_counts[month])
        assert n_tokens == monthly_counts[month].total()
        assert estimate == pytest.approx(len(monthly_counts[month]), rel=0.05, abs=2)
        assert cumulative_estimate == pytest.approx(
            len(cumulative_terms), rel=0.05, abs=2
        )
    assert spark.read.parquet(output).agg(F.max(length("sketch"))).first()[0] < 66_000


def _assert_heavy_hitters(rows, cf):
    total = cf.total()
    assert {term for term, n in cf.items() if n >= total / 1000} <= {
        row[0] for row in rows
    }
    for term, estimate, n_tokens in rows:
        assert cf[term] >= total / 2000
        assert abs(estimate - cf[term]) <= total / 2000
        assert n_tokens == total


@parametrize_larger_and_awkward
def test_heavy_hitters(spark, data_dir):
    rows = collect_rows(estimates.heavy_hitter_terms(spark, data_dir))
    _assert_heavy_hitters(rows, brute_force.load(data_dir).cf)


@pytest.mark.parametrize("partitions", [1, 16])
def test_finds_heavy_hitters_in_high_cardinality_input(spark, partitions):
    term_col = (
        when(col("id") < 500, "early")
        .when(col("id") % 990 == 0, "thinly spread")
        .when(col("id") % 2100 == 1, "too rare")
        .otherwise((col("id") % 200_000).cast("string"))
    )
    tokens_df = spark.range(500_000, numPartitions=partitions).select(
        term_col.alias("term")
    )
    rows = collect_rows(sketches.find_heavy_hitters(tokens_df))
    assert {row[0] for row in rows} == {"early", "thinly spread"}
    _assert_heavy_hitters(rows, Counter(tokens_df.toArrow()["term"].to_pylist()))


@parametrize_larger_and_awkward
def test_term_counts_never_underestimate_and_rarely_exceed_error_bound(spark, data_dir):
    reference = brute_force.load(data_dir)
    rows = collect_rows(estimates.approx_term_counts(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(reference.searched)
    assert {row[2] for row in rows} == {reference.cf.total()}
    errors = np.array([estimate - reference.cf[term] for term, estimate, _ in rows])
    assert errors.min() >= 0
    assert np.mean(errors <= reference.cf.total() / 10_000) >= 0.98


def test_count_min_sketch_size_is_bounded(spark):
    tokens_df = spark.range(1_000_000).select(col("id").cast("string").alias("term"))
    assert sketches.build_count_min_sketch(tokens_df).count() <= 4 * 65_536


@parametrize_larger_and_awkward
def test_score_percentiles_are_within_a_tenth_of_a_percent(spark, data_dir):
    scores = np.array(list(brute_force.load(data_dir).scores.values()))
    rows = sorted(collect_rows(estimates.approx_score_quantiles(spark, data_dir)))
    assert [pct for pct, _ in rows] == list(range(1, 100))
    assert [score for _, score in rows] == sorted(score for _, score in rows)
    for pct, score in rows:
        assert np.abs(scores - score).min() < 1e-12
        assert 100 * np.mean(scores < score - 1e-12) <= pct + 0.1
        assert 100 * np.mean(scores <= score + 1e-12) >= pct - 0.1
