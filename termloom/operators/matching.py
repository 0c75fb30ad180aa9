"""Find the documents that match saved searches.

A *request* has ``query_id, text, exclude_text``. It is tokenized like any other text, with no
query operators. All requests are evaluated in one batch by joining on the term. Unrequested
terms are filtered out before any shuffle, as long as the requests are small enough to
broadcast; otherwise the joins are salted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from termloom.functions.text import tokenize_distinct, terms_of
from termloom.operators.positions import term_positions
from termloom.operators.terms import join_on_term, filter_terms, term_counts, tokenize


def _explode_term_slots(requests: DataFrame, terms: Column) -> DataFrame:
    return requests.select(
        "query_id",
        size(terms).alias("n_slots"),
        posexplode(terms).alias("slot", "term"),
    )


def explode_request_terms(requests: DataFrame) -> DataFrame:
    """Return ``query_id, n_slots, slot, term`` per distinct request term; ``slot`` is 0-based."""
    return _explode_term_slots(requests, tokenize_distinct("text"))


def build_match_rules(requests: DataFrame) -> DataFrame:
    """Union ``explode_request_terms`` with the excluded terms, which have a null ``slot``."""
    excluded_terms = requests.select(
        "query_id", explode(terms_of("exclude_text")).alias("term")
    )
    return explode_request_terms(requests).unionByName(
        excluded_terms, allowMissingColumns=True
    )


def is_match() -> Column:
    """Check that a document's ``build_match_rules`` rows cover every slot and no excluded term."""
    return (count("slot") == F.max("n_slots")) & (count("slot") == count("*"))


def count_requested_terms(
    corpus: DataFrame, requests: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count only the terms that appear in ``requests``, for searching an unindexed corpus."""
    tokens = filter_terms(tokenize(corpus, by), build_match_rules(requests))
    return term_counts(tokens, by)


def boolean_search(
    counts: DataFrame, requests: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``query_id, doc, hits`` for documents with all required terms and no excluded terms.

    ``hits`` sums the occurrences of the request's terms. Columns in ``by`` distinguish versions
    of a document.
    """
    return (
        join_on_term(counts, build_match_rules(requests))
        .groupBy("query_id", *by, "doc")
        .agg(F.sum("n").alias("hits"), is_match().alias("matches"))
        .filter("matches")
        .drop("matches")
    )


def phrase_search(corpus: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``query_id, doc, n_matches, first_position`` for exact phrase matches.

    Occurrences are grouped by the position at which their phrase would start. A group that covers
    every slot is a match, so matches may overlap and may cross line boundaries.
    """
    phrase_terms = _explode_term_slots(requests, terms_of("text"))
    return (
        join_on_term(term_positions(corpus, phrase_terms), phrase_terms, "position")
        .groupBy(
            "query_id", "n_slots", "doc", (col("position") - col("slot")).alias("start")
        )
        .count()
        .filter(col("count") == col("n_slots"))
        .groupBy("query_id", "doc")
        .agg(count("*").alias("n_matches"), F.min("start").alias("first_position"))
    )


def _shortest_span_from(hit: Column, index: Column) -> Column:
    """Return the shortest span of ``hits`` starting at ``hit`` that covers every slot, or null."""
    remaining_slots = F.slice("hits.slot", index + 1, size("hits"))
    first_occurrences = transform(
        sequence(lit(0), col("n_slots") - 1),
        lambda slot: array_position(remaining_slots, slot),
    )
    end_position = get("hits", (index + array_max(first_occurrences) - 1).cast("int"))[
        "position"
    ]
    span = struct(
        (end_position - hit["position"] + 1).cast("int").alias("span"),
        hit["position"].alias("first_position"),
    )
    return when(array_min(first_occurrences) > 0, span)


def proximity_search(
    corpus: DataFrame, requests: DataFrame, max_span: int = 20
) -> DataFrame:
    """Return ``query_id, doc, span, first_position`` for the shortest span with all request terms.

    Only multi-term requests and spans of at most ``max_span`` are considered. Documents are split
    into frames of twice that length with 50% overlap. Every such span fits within one frame, so
    group size is bounded by the frame size regardless of document length.
    """
    request_terms = explode_request_terms(requests).filter(
        col("n_slots").between(2, max_span)
    )
    frame = expr(f"position div {max_span:d}")
    return (
        join_on_term(term_positions(corpus, request_terms), request_terms, "position")
        .withColumn("frame", explode(array(frame - 1, frame)))
        .groupBy("query_id", "n_slots", "doc", "frame")
        .agg(sort_array(collect_list(struct("position", "slot"))).alias("hits"))
        .filter(size(array_distinct("hits.slot")) == col("n_slots"))
        .groupBy("query_id", "doc")
        .agg(F.min(array_min(transform("hits", _shortest_span_from))).alias("shortest"))
        .select("query_id", "doc", "shortest.*")
        .filter(col("span") <= max_span)
    )


def search_snippets(corpus: DataFrame, requests: DataFrame) -> DataFrame:
    """For each document with all of a request's terms, return the first line matching the most."""
    tokens = corpus.select(
        "doc", "line_no", explode(tokenize_distinct("text")).alias("term")
    )
    matches_per_line = (
        count("*").over(Window.partitionBy("query_id", "doc", "line_no")).cast("int")
    )
    return (
        join_on_term(tokens, explode_request_terms(requests), "line_no")
        .withColumn("fewer", -matches_per_line)
        .groupBy("query_id", "n_slots", "doc")
        .agg(
            count_distinct("slot").alias("n"),
            F.min(struct("fewer", "line_no")).alias("best"),
        )
        .filter(col("n") == col("n_slots"))
        .select(
            "query_id", "doc", "best.line_no", (-col("best.fewer")).alias("matched")
        )
        .join(corpus, ["doc", "line_no"])
        .select("query_id", "doc", "line_no", "matched", "text")
    )
