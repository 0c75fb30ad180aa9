"""Summarize documents and categories by their top TF-IDF terms and lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, xxhash64

from termloom.functions.text import tokenize_distinct
from termloom.functions.weights import score_sort_key
from termloom.operators.scoring import inverse_document_frequency
from termloom.operators.skew import (
    find_hot_keys,
    salted_join,
    estimate_text_tasks,
    top_k,
    with_salt_count,
)
from termloom.operators.terms import document_lengths, document_lengths_from_text


def extract_keywords(
    scores: DataFrame, k: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` terms by TF-IDF for each document."""
    top_terms = top_k(scores, [*by, "doc"], [score_sort_key("tfidf").desc(), "term"], k)
    return top_terms.select(*by, "doc", "place", "term", "tfidf")


def _join_line_scores_by_term(lines: DataFrame, scores: DataFrame) -> DataFrame:
    """Attach ``tfidf`` to each line's distinct terms using a salted join."""
    term = explode(tokenize_distinct("text")).alias("term")
    tokens = lines.withColumn("line", xxhash64("text")).select(
        "doc", "line", "line_no", term
    )
    return salted_join(
        tokens, scores, ["doc", "term"], salt_by="line_no", size="n", how="left"
    )


def _join_line_scores_by_document(lines: DataFrame, scores: DataFrame) -> DataFrame:
    """Attach ``tfidf`` to each line's distinct terms, for documents that fit in a single task.

    Lines are co-partitioned with their document's scores and tokenized after the shuffle.
    """
    scores_as_lines = scores.select("doc", col("term").alias("text"), "tfidf")
    combined = lines.select("doc", "line_no", "text", lit(True).alias("is_line"))
    combined = combined.unionByName(scores_as_lines, allowMissingColumns=True)
    n_tasks = estimate_text_tasks(lines)
    combined = (
        combined.repartition(n_tasks, "doc") if n_tasks else combined.repartition("doc")
    )
    # Put the hash first so that the sort rarely has to compare strings.
    doc_term_window = Window.partitionBy(xxhash64("doc", "term"), "doc", "term")
    return (
        combined.withColumn("line", xxhash64("text"))
        .withColumn("term", explode(tokenize_distinct("text")))
        .withColumn("tfidf", F.max("tfidf").over(doc_term_window))
        .filter("is_line")
    )


def _line_scores(tokens: DataFrame) -> DataFrame:
    # Deduplicate lines by hash so that token rows do not need to carry the line text.
    return (
        tokens.groupBy("doc", "line", "line_no")
        .agg(F.sum("tfidf").alias("score"))
        .groupBy("doc", "line")
        .agg(F.min("line_no").alias("line_no"), F.max("score").alias("score"))
    )


def extract_key_lines(corpus: DataFrame, scores: DataFrame, k: int = 3) -> DataFrame:
    """Return each document's top ``k`` unique lines by the total TF-IDF of their distinct terms."""
    hot_keys = find_hot_keys(document_lengths_from_text(corpus), ["doc"], "doc_len")
    lines, scores = (with_salt_count(df, hot_keys, ["doc"]) for df in (corpus, scores))

    def filter_inputs(condition: str) -> list[DataFrame]:
        return [df.filter(condition).drop("_pieces") for df in (lines, scores)]

    small_doc_scores = _line_scores(
        _join_line_scores_by_document(*filter_inputs("_pieces = 1"))
    )
    all_scores = small_doc_scores.unionByName(
        _line_scores(_join_line_scores_by_term(*filter_inputs("_pieces > 1")))
    )
    top_lines = top_k(
        all_scores, ["doc"], [score_sort_key("score").desc(), "line_no"], k
    )
    return top_lines.join(corpus, ["doc", "line_no"]).select(
        "doc", "place", "line_no", "score", "text"
    )


def category_key_terms(
    counts: DataFrame, labels: DataFrame, n_docs: int, k: int = 20
) -> DataFrame:
    """Return the top ``k`` terms by mean TF-IDF for each ``category`` of labelled documents."""
    lengths = document_lengths(counts).select("doc", "doc_len")
    labelled_docs = lengths.join(labels.select("doc", "category").dropna(), "doc")
    category_sizes = labelled_docs.groupBy("category").agg(
        count("*").alias("n_members")
    )
    labelled_docs = salted_join(
        labelled_docs, category_sizes, ["category"], salt_by="doc"
    )
    # IDF is constant per term, so join it after aggregation rather than to every count.
    weighted_tf = col("n") / col("doc_len") / col("n_members")
    mean_scores = (
        salted_join(
            counts,
            labelled_docs,
            ["doc"],
            salt_by="term",
            size="doc_len",
            sizes=lengths,
        )
        .groupBy("category", "term")
        .agg(count("*").alias("n_docs"), F.sum(weighted_tf).alias("mean_tf"))
        .join(inverse_document_frequency(counts, n_docs), "term")
        .withColumn("mean_tfidf", col("mean_tf") * col("idf"))
    )
    top_terms = top_k(
        mean_scores, ["category"], [score_sort_key("mean_tfidf").desc(), "term"], k
    )
    return top_terms.select("category", "place", "term", "n_docs", "mean_tfidf")
