"""Rank documents for saved searches, widen the searches, and measure the ranking.

Rankings compare scores at nine decimals and break ties by name, so they do not depend on how the
rows were partitioned. The scores themselves are returned unrounded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    log2,
    struct,
    try_divide,
    when,
)

from termloom.functions.weights import bm25, score_sort_key, idf
from termloom.operators.matching import explode_request_terms, count_requested_terms
from termloom.operators.ordering import with_global_row_number, with_preceding_sum
from termloom.operators.scoring import inverse_document_frequency
from termloom.operators.skew import salted_join, top_k
from termloom.operators.terms import (
    document_frequency,
    document_lengths,
    filter_terms,
    document_lengths_from_text,
)
from termloom.workspace import materialize


@dataclass(frozen=True)
class SearchContext:
    """What ranking needs: the ``counts`` of the requested terms and all document ``lengths``."""

    requests: DataFrame
    counts: DataFrame
    lengths: DataFrame

    @classmethod
    def in_text(cls, corpus: DataFrame, requests: DataFrame) -> SearchContext:
        """Search a corpus that has no index, shuffling nothing of its other terms."""
        return cls(
            requests,
            count_requested_terms(corpus, requests),
            document_lengths_from_text(corpus),
        )

    @classmethod
    def in_counts(cls, counts: DataFrame, requests: DataFrame) -> SearchContext:
        """Search complete counts, such as a stored postings table, without the text."""
        requested = filter_terms(counts, explode_request_terms(requests))
        return cls(
            requests, requested, document_lengths(counts).select("doc", "doc_len")
        )

    def hits(self) -> DataFrame:
        """Each request's terms with their postings, ``df`` and ``doc_len``."""
        sized = salted_join(self.counts, self.lengths, ["doc"], salt_by="term")
        frequencies = document_frequency(self.counts)
        wanted = explode_request_terms(self.requests).join(frequencies, "term")
        return salted_join(
            sized, wanted, ["term"], salt_by="doc", size="df", sizes=frequencies
        )


def _sum_scores(hits: DataFrame, weight: Column) -> DataFrame:
    return hits.groupBy("query_id", "doc").agg(F.sum(weight).alias("score"))


def _top_k_by_score(candidates: DataFrame, k: int) -> DataFrame:
    return top_k(candidates, ["query_id"], [score_sort_key("score").desc(), "doc"], k)


def tfidf_scores(search: SearchContext, n_docs: int) -> DataFrame:
    """``query_id, doc, score``: the summed TF-IDF of every document with any requested term."""
    return _sum_scores(
        search.hits(), col("n") / col("doc_len") * idf(n_docs, col("df"))
    )


def _bm25_hits(search: SearchContext) -> DataFrame:
    size = search.lengths.agg(
        struct(count("*").alias("n"), avg("doc_len").alias("mean"))
    )
    return search.hits().withColumn("size", size.scalar())


def _bm25_weight(**parameters: Column) -> Column:
    return bm25(*map(col, ("n", "doc_len", "df", "size.n", "size.mean")), **parameters)


def bm25_scores(search: SearchContext) -> DataFrame:
    """The same by BM25, for which the corpus is the documents that have any term."""
    return _sum_scores(_bm25_hits(search), _bm25_weight())


def top_k_documents(candidates: DataFrame, k: int = 10) -> DataFrame:
    """Each request's ``k`` candidates with the highest ``score``."""
    return _top_k_by_score(candidates, k).select("query_id", "place", "doc", "score")


def expand_queries(
    counts: DataFrame, requests: DataFrame, n_docs: int, n_best: int = 10, k: int = 5
) -> DataFrame:
    """Per request, the ``k`` further terms with the most TF-IDF in its ``n_best`` documents."""
    search = SearchContext.in_counts(counts, requests)
    # Once stored, the best documents are known to be few, so the counts need not be shuffled.
    best = materialize(
        _top_k_by_score(tfidf_scores(search, n_docs), n_best).join(
            search.lengths, "doc"
        )
    )
    candidates = (
        salted_join(
            counts, best, ["doc"], salt_by="term", size="doc_len", sizes=search.lengths
        )
        .groupBy("query_id", "term")
        .agg(F.sum(col("n") / col("doc_len")).alias("tf"))
        .join(explode_request_terms(requests), ["query_id", "term"], "left_anti")
        .join(inverse_document_frequency(counts, n_docs), "term")
        .withColumn("weight", col("tf") * col("idf"))
    )
    heaviest = top_k(
        candidates, ["query_id"], [score_sort_key("weight").desc(), "term"], k
    )
    return heaviest.select("query_id", "place", "term", "weight")


def build_relevance_judgments(labels: DataFrame, requests: DataFrame) -> DataFrame:
    """``query_id, doc, gain``: a pair's best ``grade``, at least 0, with its request's flags."""
    gain = greatest(F.max("grade"), lit(0)).alias("gain")
    pairs = labels.filter(isnotnull("grade")).groupBy("query_id", "doc").agg(gain)
    return salted_join(
        pairs, requests.drop("text", "exclude_text"), ["query_id"], salt_by="doc"
    )


def _compute_dcg(ranked: DataFrame, name: str) -> DataFrame:
    gain = col("gain") / log2(col("place") + 1)
    return ranked.groupBy("query_id").agg(F.sum(gain).alias(name))


def evaluate_ndcg(candidates: DataFrame, judged: DataFrame, k: int = 10) -> DataFrame:
    """DCG and NDCG at ``k`` of ordering each request's judged documents by their ``score``.

    A judged document that is not among the ``candidates`` scores 0.
    """
    scored = judged.join(candidates, ["query_id", "doc"], "left").fillna({"score": 0.0})
    achieved = _compute_dcg(_top_k_by_score(scored, k), "dcg")
    ideal = _compute_dcg(top_k(judged, ["query_id"], [desc("gain")], k), "ideal")
    return (
        judged.groupBy("query_id")
        .agg(count("*").alias("n_judged"))
        .join(achieved, "query_id")
        .join(ideal, "query_id")
        .select("query_id", "n_judged", "dcg", try_divide("dcg", "ideal").alias("ndcg"))
    )


def _average_precision(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``ap`` per ranking with a relevant document: the mean precision at the relevant places."""
    order = [score_sort_key("score").desc(), "doc"]
    relevant = with_preceding_sum(scored, keys, order, lit(1), "above").filter(
        "gain > 0"
    )
    relevant = materialize(relevant.select(*keys, "above"))
    counted = with_preceding_sum(relevant, keys, ["above"], lit(1), "relevant_above")
    precision = (col("relevant_above") + 1) / (col("above") + 1)
    return counted.groupBy(*keys).agg(avg(precision).alias("ap"))


def _score_parameter_grid(
    search: SearchContext, judged: DataFrame, settings: Sequence[tuple[float, float]]
) -> DataFrame:
    """Each judged pair with its ``score`` under every ``k1, b``.

    A pair's scores are summed side by side, and become rows only once they are complete.
    """

    def scored(k1: Column, b: Column) -> Column:
        score = coalesce(F.sum(_bm25_weight(k1=k1, b=b)), lit(0.0))
        return struct(k1.alias("k1"), b.alias("b"), score.alias("score"))

    pair = ["query_id", "holdout", "doc", "gain"]
    return (
        judged.join(_bm25_hits(search), ["query_id", "doc"], "left")
        .groupBy(*pair)
        .agg(array(*(scored(lit(k1), lit(b)) for k1, b in settings)).alias("scores"))
        .select(*pair, inline("scores"))
    )


def tune_bm25(
    search: SearchContext,
    judged: DataFrame,
    k1_values: Sequence[float] = (0.6, 1.2, 1.8, 2.4),
    b_values: Sequence[float] = (0.0, 0.25, 0.5, 0.75, 1.0),
) -> DataFrame:
    """``k1, b, train_map, holdout_map, chosen`` for every setting, from one pass over the hits.

    Each request's ``judged_pairs`` are ranked by BM25. The setting with the best mean average
    precision on the requests that are not held out is chosen, the smallest on ties.
    """

    def per_setting(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("k1", explode(lit(list(k1_values))))
        return rows.withColumn("b", explode(lit(list(b_values))))

    ranking = ["query_id", "holdout", "k1", "b"]
    grid = sorted(set(product(k1_values, b_values)))
    scored = materialize(_score_parameter_grid(search, judged, grid))
    means = (
        _average_precision(scored, ranking)
        .groupBy("k1", "b")
        .agg(
            avg(when(~col("holdout"), col("ap"))).alias("train_map"),
            avg(when(col("holdout"), col("ap"))).alias("holdout_map"),
        )
    )
    settings = (
        per_setting(judged.sparkSession.range(1))
        .drop("id")
        .join(means, ["k1", "b"], "left")
    )
    placed = with_global_row_number(
        settings, [score_sort_key("train_map").desc(), "k1", "b"], "place"
    )
    return placed.withColumn("chosen", col("place") == 1).drop("place")
