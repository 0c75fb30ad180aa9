"""TF-IDF features for downstream tools: vocabulary pruning, feature hashing and unit vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, desc, sqrt, transform, when

from termloom.operators.ordering import collect_in_order, with_global_row_number
from termloom.operators.scoring import (
    attach_idf,
    inverse_document_frequency,
    score_counts,
    term_frequency,
)
from termloom.operators.skew import salted_join
from termloom.operators.terms import term_counts, tokenize
from termloom.workspace import materialize


def pruned_tfidf(
    counts: DataFrame,
    n_docs: int,
    stop_terms: DataFrame,
    *,
    min_df: int = 2,
    max_share: float = 0.5,
) -> DataFrame:
    """Compute TF-IDF without stop words, rare terms or terms in over ``max_share`` of documents.

    Document lengths are computed after pruning.
    """
    vocabulary = inverse_document_frequency(counts, n_docs)
    pruned_vocab = vocabulary.filter(col("df").between(min_df, max_share * n_docs))
    pruned_vocab = pruned_vocab.join(
        stop_terms.select("term").distinct(), "term", "left_anti"
    )
    pruned_counts = salted_join(
        counts, pruned_vocab, ["term"], salt_by="doc", size="df", sizes=vocabulary
    )
    frequencies = term_frequency(pruned_counts)
    return frequencies.select(
        "doc", "term", "n", (col("tf") * col("idf")).alias("tfidf")
    )


def hashed_tfidf(
    corpus: DataFrame, n_docs: int, n_features: int = 1 << 18
) -> DataFrame:
    """Compute TF-IDF per ``feature``, a term's CRC-32 modulo ``n_features``, merging collisions."""
    feature = (crc32(col("term").cast("binary")) % n_features).cast("int")
    scores = score_counts(
        term_counts(tokenize(corpus).withColumn("term", feature)), n_docs
    )
    return scores.select("doc", col("term").alias("feature"), "n", "tfidf")


def build_vocabulary(counts: DataFrame, n_docs: int) -> DataFrame:
    """Return ``term, df, idf, term_id``, with zero-based IDs by descending document frequency."""
    vocabulary = inverse_document_frequency(counts, n_docs)
    return with_global_row_number(vocabulary, [desc("df"), "term"], "term_id", start=0)


def sparse_vectors(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each document's ``norm``, ascending ``term_ids`` and L2-normalised ``weights``."""
    # Document length cancels out of a unit vector, so sum it in the aggregation and avoid a join.
    weighted = attach_idf(counts, vocabulary).withColumn(
        "weight", col("n") * col("idf")
    )
    sums = {"n_words": col("n"), "square": col("weight") * col("weight")}
    vectors = collect_in_order(
        weighted, ["doc"], ["term_id", "weight"], "entries", sums
    )
    norm = sqrt("square")
    weights = transform(
        "entries.weight", lambda w: when(norm > 0, w / norm).otherwise(0.0)
    )
    return vectors.select(
        "doc",
        (norm / col("n_words")).alias("norm"),
        col("entries.term_id").alias("term_ids"),
        weights.alias("weights"),
    )


def l2_normalize(entries: DataFrame) -> DataFrame:
    """Scale ``doc, term, weight`` rows to unit L2 norm per document. Zero weights are dropped."""
    entries = materialize(entries.filter(col("weight") != 0))
    norms = entries.groupBy("doc").agg(
        sqrt(F.sum(col("weight") * col("weight"))).alias("length"),
        count("*").alias("n_terms"),
    )
    joined = salted_join(
        entries, norms, ["doc"], salt_by="term", size="n_terms", how="left"
    )
    return joined.withColumn("weight", col("weight") / col("length")).drop(
        "length", "n_terms"
    )


def unit_vectors(counts: DataFrame, n_docs: int) -> DataFrame:
    """Return unit TF-IDF vectors as ``doc, term, weight`` rows, omitting all-zero documents."""
    weighted = attach_idf(counts, inverse_document_frequency(counts, n_docs))
    return l2_normalize(
        weighted.select("doc", "term", (col("n") * col("idf")).alias("weight"))
    )
