"""Search suggestions: prefix completion, spelling correction and substring matching.

Query terms are matched to the vocabulary by equi-joins on substrings that every match must share,
which avoids a cross join without missing any matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    contains,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    regexp_extract_all,
    sequence,
    substring,
)

from termloom.operators.matching import explode_request_terms
from termloom.operators.skew import salted_join, top_k
from termloom.operators.terms import term_totals

_NGRAM_SIZE = 3


def _distinct_request_terms(requests: DataFrame, output_col: str) -> DataFrame:
    return (
        explode_request_terms(requests).select(col("term").alias(output_col)).distinct()
    )


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def prefix_completions(
    frequencies: DataFrame, max_length: int = 4, k: int = 5
) -> DataFrame:
    """Return the top ``k`` ``term, df`` rows by ``df`` for each prefix up to ``max_length``."""
    prefixes = frequencies.withColumn(
        "length", _explode_range(1, least(length("term"), lit(max_length)))
    ).withColumn("prefix", left("term", "length"))
    top_completions = top_k(prefixes, ["prefix"], [desc("df"), "term"], k)
    return top_completions.select("prefix", "place", "term", "df")


def substring_matches(counts: DataFrame, requests: DataFrame) -> DataFrame:
    """Aggregate the terms that contain each query ``fragment`` of three or more characters."""
    fragments = _distinct_request_terms(requests, "fragment").filter(
        length("fragment") >= _NGRAM_SIZE
    )
    # The lookahead extracts overlapping n-grams in a single pass over the term.
    ngrams = regexp_extract_all("term", lit(f"(?s)(?=(.{{{_NGRAM_SIZE}}}))."), 1)
    totals = term_totals(counts)
    term_ngrams = totals.withColumn("gram", explode(array_distinct(ngrams)))
    fragment_prefixes = fragments.withColumn(
        "gram", substring("fragment", 1, _NGRAM_SIZE)
    )
    matches = (
        salted_join(term_ngrams, fragment_prefixes, ["gram"], salt_by="term")
        .filter(contains("term", "fragment"))
        .select("fragment", "term", "cf")
    )
    term_stats = matches.groupBy("fragment").agg(
        count("*").alias("n_terms"), F.sum("cf").alias("cf")
    )
    doc_counts = (
        salted_join(counts, matches, ["term"], salt_by="doc", size="cf", sizes=totals)
        .groupBy("fragment")
        .agg(count_distinct("doc").alias("df"))
    )
    return (
        fragments.join(term_stats, "fragment", "left")
        .join(doc_counts, "fragment", "left")
        .fillna(0)
    )


def _segment(term_col: str, n_segments: int, shift: Column | int = 0) -> Column:
    """Extract segment ``segment_no``, using the bounds for a term of ``length`` plus ``shift``."""
    start, end = (
        floor(col("length") * (col("segment_no") + offset) / n_segments).cast("int")
        for offset in (0, 1)
    )
    return substring(term_col, greatest(start + shift, lit(0)) + 1, end - start)


def spelling_suggestions(
    frequencies: DataFrame, requests: DataFrame, max_distance: int = 2, k: int = 3
) -> DataFrame:
    """Return the ``k`` nearest terms by edit distance for each out-of-vocabulary query term.

    ``frequencies`` is the vocabulary as ``term, df`` rows. Each term is split into
    ``max_distance + 1`` segments, so ``max_distance`` edits leave at least one segment intact and
    shift it by at most ``max_distance`` positions (Li et al., "Pass-Join", 2011).
    """
    n_segments = max_distance + 1
    query_len = length("unknown_term")
    segments = (
        frequencies.withColumn("length", length("term"))
        .withColumn("segment_no", _explode_range(0, max_distance))
        .withColumn("segment", _segment("term", n_segments))
    )
    probes = (
        _distinct_request_terms(requests, "unknown_term")
        .join(frequencies, col("unknown_term") == col("term"), "left_anti")
        .withColumn(
            "length", _explode_range(query_len - max_distance, query_len + max_distance)
        )
        .withColumn("segment_no", _explode_range(0, max_distance))
        .withColumn("shift", _explode_range(-max_distance, max_distance))
        .withColumn("segment", _segment("unknown_term", n_segments, col("shift")))
    )
    distance = levenshtein("unknown_term", "term", max_distance)
    candidates = (
        salted_join(
            segments, probes, ["length", "segment_no", "segment"], salt_by="term"
        )
        .select(
            "unknown_term",
            col("term").alias("suggestion"),
            distance.alias("distance"),
            "df",
        )
        .filter(col("distance") > 0)
        .distinct()
    )
    top_matches = top_k(
        candidates, ["unknown_term"], ["distance", desc("df"), "suggestion"], k
    )
    return top_matches.select("unknown_term", "place", "suggestion", "distance", "df")
