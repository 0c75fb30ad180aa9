"""Predict query-document relevance with a model trained on relevance judgments."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    signum,
    sqrt,
    try_divide,
)

from termloom.functions.weights import bm25, idf
from termloom.operators.matching import explode_request_terms, count_requested_terms
from termloom.operators.relevance import SearchContext, build_relevance_judgments
from termloom.operators.skew import salted_join
from termloom.operators.terms import document_frequency, document_lengths_from_text
from termloom.workspace import materialize


def add_pair_features(
    pairs: DataFrame, corpus: DataFrame, requests: DataFrame, n_docs: int
) -> DataFrame:
    """Add a ``features`` vector to ``query_id, doc`` pairs, filling missing values with zero.

    Most features are normalised by the request's best possible score, so they generalise to
    unseen requests.
    """
    term_counts = count_requested_terms(corpus, requests)
    doc_lengths = materialize(document_lengths_from_text(corpus))
    n_texts, avg_doc_len = doc_lengths.agg(count("*"), avg("doc_len")).first()
    tf = col("n")
    doc_freq = col("df")
    doc_len = col("doc_len")
    idf_weight = greatest(idf(n_docs, doc_freq), lit(0.0))
    query_idf_totals = (
        explode_request_terms(requests)
        .join(document_frequency(term_counts), "term")
        .groupBy("query_id")
        .agg(F.sum(idf_weight).alias("possible"))
    )
    match_scores = (
        SearchContext(requests, term_counts, doc_lengths)
        .hits()
        .groupBy("query_id", "doc")
        .agg(
            F.sum(1 / col("n_slots")).alias("coverage"),
            F.sum(idf_weight).alias("rarity"),
            F.sum(idf_weight * log(tf)).alias("repeats"),
            F.sum(idf_weight * tf / doc_len).alias("tfidf"),
            F.sum(bm25(tf, doc_len, doc_freq, lit(n_texts), lit(avg_doc_len))).alias(
                "bm25"
            ),
        )
    )
    features = (
        col("coverage"),
        signum("coverage"),
        try_divide("rarity", "possible"),
        try_divide("repeats", "possible"),
        try_divide("bm25", "possible"),
        sqrt(try_divide("tfidf", "possible")),
        log1p("bm25"),
        log1p("doc_len"),
        signum("doc_len"),
    )
    vector = array_to_vector(
        array(*(coalesce(feature, lit(0.0)) for feature in features))
    )
    return (
        salted_join(pairs, query_idf_totals, ["query_id"], salt_by="doc", how="left")
        .join(match_scores, ["query_id", "doc"], "left")
        .join(doc_lengths, "doc", "left")
        .select(*pairs.columns, vector.alias("features"))
    )


def predict_relevance(
    corpus: DataFrame, requests: DataFrame, labels: DataFrame, n_docs: int
) -> DataFrame:
    """Return ``query_id, doc, probability`` for the judged pairs of the held-out requests.

    Trains a logistic regression on the remaining pairs to predict whether the grade is at least 1.
    """
    pairs = build_relevance_judgments(labels, requests).withColumn(
        "label", (col("gain") >= 1).cast("double")
    )
    examples = materialize(add_pair_features(pairs, corpus, requests, n_docs))
    training = examples.filter(~col("holdout"))
    held_out = examples.filter("holdout").drop("label")
    base_rate = training.agg(avg("label")).first()[0]
    if base_rate in (None, 0.0, 1.0):
        probability = lit(0.5 if base_rate is None else base_rate)
    else:
        model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(training)
        held_out = model.transform(held_out)
        probability = vector_to_array("probability")[1]
    return held_out.select("query_id", "doc", probability.alias("probability"))
