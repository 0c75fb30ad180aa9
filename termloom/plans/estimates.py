"""Queries that estimate statistics of ``corpus_lines`` from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import sketches
from termloom.operators.matching import explode_request_terms
from termloom.operators.terms import tokenize
from termloom.plans.inputs import corpus_scores, dated_corpus
from termloom.sources.tables import Tables, store_table
from termloom.workspace import new_persistent_path


def approx_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's exact collection frequency and estimated document frequency and IDF."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_document_frequency(
        tokenize(tables.corpus()), tables.n_entries()
    )


def approx_vocabulary_size(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Write one HLL sketch per month and estimate monthly and cumulative vocabulary sizes."""
    tokens = tokenize(dated_corpus(Tables(spark, data_dir)), ["month_start"])
    monthly_sketches = sketches.build_monthly_vocabulary_sketches(tokens)
    stored_sketches = store_table(
        monthly_sketches,
        output or new_persistent_path(spark, "vocabulary"),
        overwrite=overwrite,
    )
    return sketches.estimate_vocabulary(stored_sketches)


def heavy_hitter_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: terms that account for at least 0.1% of all tokens."""
    return sketches.find_heavy_hitters(tokenize(Tables(spark, data_dir).corpus()))


def approx_term_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Write a count-min sketch of all terms and use it to estimate the counts of query terms."""
    tables = Tables(spark, data_dir)
    sketch = sketches.build_count_min_sketch(tokenize(tables.corpus()))
    stored_sketch = store_table(
        sketch, output or new_persistent_path(spark, "count-min"), overwrite=overwrite
    )
    return sketches.estimate_counts(
        stored_sketch, explode_request_terms(tables.read("search_requests"))
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of all TF-IDF scores, for choosing a pruning threshold."""
    return sketches.score_percentiles(corpus_scores(Tables(spark, data_dir)))
