"""Point-in-time search over a posting history.

A *history* has ``doc, term, valid_from, valid_to, n`` rows, as produced by
``changes.posting_history``. Document lengths and corpus size are running totals over its events,
so only the query terms' postings are reconstructed per timestamp, never a full corpus snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, stack, struct

from termloom.functions.weights import idf
from termloom.operators.matching import is_match, build_match_rules
from termloom.operators.ordering import with_next_value, with_preceding_sum
from termloom.operators.skew import salted_join
from termloom.workspace import materialize


def _is_valid_as_of() -> Column:
    return expr("valid_from <= as_of AND (valid_to IS NULL OR as_of < valid_to)")


def document_length_history(history: DataFrame) -> DataFrame:
    """Return ``doc, valid_from, valid_to, doc_len`` and the prior length ``before`` (0 if empty)."""
    delta = stack(lit(2), "valid_from", "n", "valid_to", -col("n"))
    deltas = (
        history.select("doc", delta.alias("valid_from", "step"))
        .filter(isnotnull("valid_from"))
        .groupBy("doc", "valid_from")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    lengths = with_preceding_sum(deltas, ["doc"], ["valid_from"], col("step"), "before")
    lengths = lengths.withColumn("doc_len", col("before") + col("step")).drop("step")
    return with_next_value(lengths, ["doc"], "valid_from", "valid_to")


def _corpus_sizes_as_of(lengths: DataFrame, query_times: DataFrame) -> DataFrame:
    """Return ``as_of, n_docs``, summing additions and removals up to and including each time."""
    size_delta = (col("doc_len") > 0).cast("long") - (col("before") > 0).cast("long")
    events = lengths.select("valid_from", lit(False), size_delta).filter(
        size_delta != 0
    )
    query_events = query_times.select("as_of", lit(True), lit(0)).distinct()
    timeline = events.union(query_events).toDF("as_of", "is_asked", "arrivals")
    sizes = with_preceding_sum(
        timeline, [], ["as_of", "is_asked"], col("arrivals"), "n_docs"
    )
    return sizes.filter("is_asked").select("as_of", "n_docs")


def search_as_of(
    history: DataFrame, requests: DataFrame, query_times: DataFrame
) -> DataFrame:
    """Return ``query_id, as_of, doc, hits, score`` per distinct ``query_id, as_of`` requested.

    A document matches if it contained all query terms and no excluded term at ``as_of``. Its score
    is the sum of their TF-IDF at that time, with only non-empty documents counted in the corpus.
    """
    query_times = query_times.select("query_id", "as_of").dropna()
    rules = build_match_rules(requests)
    query_terms = materialize(
        salted_join(query_times.distinct(), rules, ["query_id"], salt_by="as_of")
    )
    lookup_keys = query_terms.select("term", "as_of").distinct()
    salt_key = struct("doc", "valid_from")
    postings = salted_join(history, lookup_keys, ["term"], salt_by=salt_key).filter(
        _is_valid_as_of()
    )
    postings = materialize(postings.select("as_of", "term", "doc", "n"))
    lengths = materialize(document_length_history(history))

    join_keys = ["as_of", "term"]
    doc_freqs = postings.groupBy(*join_keys).agg(count("*").alias("df"))
    term_stats = salted_join(
        doc_freqs, _corpus_sizes_as_of(lengths, query_terms), ["as_of"], salt_by="term"
    )
    query_stats = materialize(
        salted_join(query_terms, term_stats, join_keys, salt_by="query_id")
    )
    matches = materialize(
        salted_join(postings, query_stats, join_keys, salt_by="doc", size="df")
        .groupBy("query_id", "as_of", "doc")
        .agg(
            F.sum("n").alias("hits"),
            F.sum(col("n") * idf(col("n_docs"), col("df"))).alias("weight"),
            is_match().alias("matches"),
        )
        .filter("matches")
    )
    scored = salted_join(matches, lengths, ["doc"], salt_by=struct("query_id", "as_of"))
    score = (col("weight") / col("doc_len")).alias("score")
    return scored.filter(_is_valid_as_of()).select(
        "query_id", "as_of", "doc", "hits", score
    )
