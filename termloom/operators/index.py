"""The inverted index: each term's mean count and its postings in document order.

This layout has one row per term, and Spark limits a row to 2 GB, or about 100 million postings.
Larger corpora store their postings as counts or in ``posting_layouts.blocked_postings``; ranking,
scoring and search never build full posting lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, count_distinct, lit

from termloom.functions.arrays import materialize_once
from termloom.functions.records import format_posting
from termloom.functions.text import normalize_word
from termloom.functions.weights import mean_count
from termloom.operators.ordering import collect_in_order, concat_in_order
from termloom.operators.terms import sum_partial_counts, count_terms


def _term_total_columns() -> dict[str, Column]:
    return {"cf": col("n"), "df": lit(1).cast("long")}


def _collect_postings(counts: DataFrame) -> DataFrame:
    return collect_in_order(
        counts, ["term"], ["doc", "n"], "postings", _term_total_columns()
    )


def _select_index_columns(posting_lists: DataFrame, postings_col: str) -> DataFrame:
    return posting_lists.select(
        "term", mean_count(col("cf"), col("df")).alias("avg_freq"), postings_col
    )


def build_posting_lists(counts: DataFrame) -> DataFrame:
    """Return ``term, postings``, where postings is an array of ``doc, n`` sorted by document."""
    return _collect_postings(counts).select("term", "postings")


def inverted_index(corpus: DataFrame) -> DataFrame:
    """Build the inverted index of a corpus as ``term, avg_freq, postings``."""
    return _select_index_columns(_collect_postings(count_terms(corpus)), "postings")


def index_from_counts(partial_counts: DataFrame) -> DataFrame:
    """Build the inverted index from ``doc, term, n`` rows, summing duplicate pairs."""
    return _select_index_columns(
        _collect_postings(sum_partial_counts(partial_counts)), "postings"
    )


def build_text_index(counts: DataFrame) -> DataFrame:
    """Return ``term, avg_freq, postings_text``, with postings serialized as ``doc:n;doc:n;``.

    Serializing each posting before aggregation keeps the lists of frequent terms compact.
    """
    totals = _term_total_columns()
    formatted = counts.withColumns(
        {**totals, "postings_text": format_posting(col("doc"), col("n"))}
    )
    posting_lists = concat_in_order(
        formatted,
        ["term"],
        "doc",
        "postings_text",
        lambda parts: array_join(parts, ""),
        sums=[*totals],
    )
    return _select_index_columns(posting_lists, "postings_text")


def build_case_folded_index(counts: DataFrame) -> DataFrame:
    """Build an index that merges words differing only in case or surrounding punctuation.

    Returns ``term, n_forms, cf, postings``; ``n_forms`` counts the surface forms that were merged.
    """
    normalized = counts.select(
        "doc",
        col("term").alias("word"),
        materialize_once(normalize_word("term")).alias("term"),
        "n",
    ).filter(col("term") != "")
    form_counts = normalized.groupBy("term").agg(
        count_distinct("word").alias("n_forms")
    )
    posting_lists = _collect_postings(sum_partial_counts(normalized))
    return posting_lists.join(form_counts, "term", "left").select(
        "term", "n_forms", "cf", "postings"
    )
