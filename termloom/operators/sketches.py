"""Approximate statistics from bounded-size sketches, each built in a single pass over the text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    spark_partition_id,
    xxhash64,
)

from termloom.functions.weights import idf
from termloom.workspace import materialize

# Log2 of the HyperLogLog register counts, giving standard errors of about 1.1% and 0.4%.
_DOCUMENT_REGISTERS = 13
_VOCABULARY_REGISTERS = 16

# For T tokens, a count-min row overestimates by more than T / 10,000 with probability at most
# 10,000 / 65,536; all four rows do so with probability below 0.1%.
_COUNT_MIN_DEPTH = 4
_COUNT_MIN_WIDTH = 1 << 16

# Number of input partitions whose frequent-item sketches are merged by a single task.
_MERGE_FAN_IN = 1024


def estimate_document_frequency(tokens: DataFrame, n_docs: int) -> DataFrame:
    """Return ``term, cf, df_estimate, idf_estimate`` without shuffling every document-term pair."""
    approx_docs = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("doc"), _DOCUMENT_REGISTERS)
    )
    estimates = tokens.groupBy("term").agg(
        count("*").alias("cf"), least(approx_docs, count("*")).alias("df_estimate")
    )
    return estimates.withColumn("idf_estimate", idf(n_docs, col("df_estimate")))


def build_monthly_vocabulary_sketches(dated_tokens: DataFrame) -> DataFrame:
    """Return ``month_start, n_tokens, sketch``. Each HLL sketch of terms is at most 64 KB."""
    return dated_tokens.groupBy("month_start").agg(
        count("*").alias("n_tokens"),
        hll_sketch_agg(xxhash64("term"), _VOCABULARY_REGISTERS).alias("sketch"),
    )


def estimate_vocabulary(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative vocabulary sizes using only the monthly sketches."""
    # The unpartitioned window is safe because there is only one row per month.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("month_start"))
    return monthly_sketches.select(
        "month_start",
        "n_tokens",
        hll_sketch_estimate("sketch").alias("terms_estimate"),
        hll_sketch_estimate(cumulative_sketch).alias("total_estimate"),
    )


def find_heavy_hitters(tokens: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return ``term, cf_estimate, n_tokens`` for the most frequent terms.

    Every term with a relative frequency of at least ``1 / inverse_support`` is returned, and none
    below half that threshold. Only frequent-item sketches are shuffled, and they are merged per
    group of input partitions. Sketch error is under 1/9 of the threshold, and truncating to the top
    terms loses at most 1/8. The total is under 1/4, so a cutoff at 3/4 satisfies both bounds.
    """
    top_terms = expr(
        f"approx_top_k(term, {8 * inverse_support:d}, {20 * inverse_support:d})"
    )
    partial_top_terms = materialize(
        tokens.withColumn("tasks", floor(spark_partition_id() / _MERGE_FAN_IN))
        .groupBy("tasks")
        .agg(top_terms.alias("leaders"), count("*").alias("n_tokens"))
    )
    return (
        partial_top_terms.select(inline("leaders").alias("term", "n"))
        .groupBy("term")
        .agg(F.sum("n").alias("cf_estimate"))
        .withColumn("n_tokens", partial_top_terms.agg(F.sum("n_tokens")).scalar())
        .filter(col("cf_estimate") >= 0.75 * col("n_tokens") / inverse_support)
    )


def _count_min_cells(term_col: str) -> Column:
    cells = (
        row * _COUNT_MIN_WIDTH
        + pmod(xxhash64(lit(row), term_col), lit(_COUNT_MIN_WIDTH))
        for row in range(_COUNT_MIN_DEPTH)
    )
    return explode(array(*cells)).alias("cell")


def build_count_min_sketch(tokens: DataFrame) -> DataFrame:
    """Build a fixed-size count-min sketch of all terms as ``cell, total`` rows."""
    return (
        tokens.select(_count_min_cells("term"))
        .groupBy("cell")
        .agg(count("*").alias("total"))
    )


def estimate_counts(sketch: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``term, cf_estimate, n_tokens`` from a count-min sketch. Never underestimates."""
    first_row = sketch.filter(col("cell") < _COUNT_MIN_WIDTH)
    return (
        terms.select("term", _count_min_cells("term"))
        .join(sketch, "cell", "left")
        .groupBy("term")
        .agg(F.min(coalesce("total", lit(0))).alias("cf_estimate"))
        .withColumn(
            "n_tokens", first_row.agg(coalesce(F.sum("total"), lit(0))).scalar()
        )
    )


def score_percentiles(scores: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return ``pct, score`` for percentiles 1 to 99, with rank error at most ``1 / accuracy``."""
    probabilities = [pct / 100 for pct in range(1, 100)]
    quantiles = scores.agg(
        percentile_approx("tfidf", probabilities, accuracy).alias("scores")
    )
    exploded = quantiles.select(posexplode("scores").alias("position", "score"))
    return exploded.select((col("position") + 1).alias("pct"), "score")
