"""Topic modelling by non-negative factorisation of the document-term matrix (Berry et al., 2007).

Alternating least squares needs only sparse products and a ``k`` by ``k`` Gram matrix, so both
factors stay distributed and the vocabulary is not truncated.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    posexplode,
    transform,
    try_divide,
    zip_with,
)

from termloom.functions.arrays import dot, deterministic_random_vector, total
from termloom.learning.convergence import warn_not_converged
from termloom.operators.features import unit_vectors
from termloom.operators.matrix import Links, gram
from termloom.operators.skew import top_k
from termloom.workspace import materialize, replace_materialized


class TopicModel(NamedTuple):
    """Fitted topic-term and document-topic distributions.

    ``terms``: ``topic, term, weight``, summing to 1 per topic.
    ``mixtures``: ``doc, topic, weight``, summing to 1 per document.
    """

    terms: DataFrame
    mixtures: DataFrame

    def overview(self, n_terms: int = 10) -> DataFrame:
        """Return each topic's top terms and all mixtures as ``kind, topic, name, weight`` rows."""
        top_terms = top_k(self.terms, ["topic"], [desc("weight"), "term"], n_terms)
        terms = top_terms.select(lit("term"), "topic", "term", "weight")
        mixtures = self.mixtures.select(lit("doc"), "topic", "doc", "weight")
        return terms.union(mixtures).toDF("kind", "topic", "name", "weight")


def _solve_factor(
    links: Links, factor: DataFrame, gram_matrix: np.ndarray
) -> DataFrame:
    """Solve for the other factor by least squares with ``factor`` fixed, clipping negatives to 0."""
    inverse = lit(np.linalg.pinv(gram_matrix, rcond=1e-9, hermitian=True).tolist())
    loadings = transform(inverse, lambda row: greatest(dot("vector", row), lit(0.0)))
    return links.sums(factor, len(gram_matrix)).select(
        links.target, loadings.alias("vector")
    )


def fit_topic_model(
    term_counts: DataFrame, k: int = 8, iterations: int = 50, tolerance: float = 0.005
) -> TopicModel:
    """Fit ``k`` topics. Counts are IDF-weighted so that common terms do not dominate every topic.

    Stops when the relative change in the explained sum of squares is at most ``tolerance``, or
    with a ``NotConvergedWarning`` after ``iterations``.
    """
    term_counts = materialize(term_counts)
    docs = term_counts.select("doc").distinct()
    # Add 2 to the document count to keep every IDF, and so every matrix entry, positive.
    entries = materialize(unit_vectors(term_counts, docs.count() + 2))
    # The fourth power skews each document towards one or two topics, so the topics separate sooner.
    doc_factors = docs.withColumn(
        "vector",
        transform(deterministic_random_vector("doc", k), lambda value: value**4),
    )
    with Links(entries, "doc", "term") as to_terms:
        to_docs = to_terms.reversed()
        term_factors, doc_gram, explained = None, gram(doc_factors, k), 0.0
        for _ in range(iterations):
            term_factors = replace_materialized(
                term_factors, _solve_factor(to_terms, doc_factors, doc_gram)
            )
            term_gram = gram(term_factors, k)
            doc_factors = replace_materialized(
                doc_factors, _solve_factor(to_docs, term_factors, term_gram)
            )
            doc_gram = gram(doc_factors, k)
            prev_explained, explained = explained, np.sum(term_gram * doc_gram)
            if abs(explained - prev_explained) <= tolerance * explained:
                break
        else:
            warn_not_converged("the topics", iterations)
    topic_totals = term_factors.agg(
        array(*(F.sum(col("vector")[i]) for i in range(k)))
    ).scalar()
    term_weights = (
        term_factors.select("term", posexplode("vector").alias("topic", "loading"))
        .filter("loading > 0")
        .select(
            "topic",
            "term",
            (col("loading") / topic_totals[col("topic")]).alias("weight"),
        )
    )
    topic_weight = coalesce(try_divide("mass", "whole"), lit(1 / k))
    mixtures = (
        doc_factors.withColumn("masses", topic_totals)
        .withColumn(
            "vector",
            zip_with("vector", "masses", lambda loading, scale: loading * scale),
        )
        .select("doc", total(col("vector")).alias("whole"), posexplode("vector"))
        .toDF("doc", "whole", "topic", "mass")
        .select("doc", "topic", topic_weight.alias("weight"))
    )
    return TopicModel(term_weights, mixtures)
