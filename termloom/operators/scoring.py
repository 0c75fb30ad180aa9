"""TF-IDF: ``n / doc_len * log10(n_docs / (df + 1))``. Scores are unrounded and may be negative.

Document lengths and document frequencies are aggregated and joined back with salting. A window
would do it in fewer lines, but would put a whole document or a whole term in one task.
With ``ordered``, those totals are instead computed in the shuffle that sorts the result.
Functions that take ``by`` treat each value of those columns as a separate corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    octet_length,
    try_divide,
    when,
)

from termloom.functions.text import tokenize_distinct
from termloom.functions.weights import idf
from termloom.operators.ordering import range_partition, sort_with_group_total
from termloom.operators.ranking import preview
from termloom.operators.skew import (
    is_large_table,
    null_safe_join,
    salted_join,
    estimate_text_tasks,
)
from termloom.operators.terms import (
    corpus_size,
    count_rows,
    count_terms,
    count_whole_documents,
    document_frequency,
    document_lengths,
    non_null_doc,
    with_document_lengths,
)
from termloom.workspace import ensure_materialized, reads_only_materialized_files

# Together these limits cap the broadcast of the most common terms' weights at about 30 MB.
MAX_COMMON_TERMS = 300_000
_MAX_COMMON_TERM_BYTES = 48

# When read, stored counts expand to about twice as many bytes of rows as stored text does.
_COUNTS_DENSITY = 2


def _with_idf(
    doc_freqs: DataFrame, n_docs: int | DataFrame, by: Sequence[str]
) -> DataFrame:
    if not isinstance(n_docs, DataFrame):
        term_stats = doc_freqs.withColumn("n_docs", lit(n_docs))
    elif by:
        term_stats = salted_join(doc_freqs, n_docs, by, salt_by="term", how="left")
    else:
        term_stats = doc_freqs.withColumn("n_docs", n_docs.scalar())
    return term_stats.select(
        *by, "term", "df", idf(col("n_docs"), col("df")).alias("idf")
    )


def inverse_document_frequency(
    counts: DataFrame, n_docs: int | DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``term, df, idf``. ``n_docs`` is a number or the result of ``terms.corpus_size``."""
    return _with_idf(document_frequency(counts, by), n_docs, by)


def _is_common_term(term_weights: DataFrame) -> Column:
    """Flag up to ``MAX_COMMON_TERMS`` short terms with the highest ``df``, using a histogram."""
    is_short = octet_length(col("term").cast("string")) <= _MAX_COMMON_TERM_BYTES
    bucket = when(is_short, floor(8 * log2("df")))
    histogram = term_weights.groupBy(bucket.alias("band")).count().dropna().collect()
    common_buckets, n_terms = [], 0
    for bucket_id, bucket_size in sorted(histogram, reverse=True):
        n_terms += bucket_size
        if n_terms <= MAX_COMMON_TERMS:
            common_buckets.append(bucket_id)
    return bucket.isin(common_buckets).eqNullSafe(True)


def _join_term_weights(
    postings: DataFrame, term_weights: DataFrame, by: Sequence[str]
) -> DataFrame:
    return salted_join(
        postings, term_weights, [*by, "term"], salt_by="doc", size="df", how="left"
    )


def attach_idf(
    counts: DataFrame, term_weights: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add each term's ``idf`` from ``inverse_document_frequency`` to its rows.

    A few common terms account for most rows. For large materialized counts their weights are
    broadcast, and only the rows of the remaining terms are shuffled.
    """
    if not (
        estimate_text_tasks(counts, _COUNTS_DENSITY)
        and reads_only_materialized_files(counts)
    ):
        return _join_term_weights(counts, term_weights, by).drop("df")
    term_weights = ensure_materialized(term_weights)
    join_keys = [*by, "term"]
    is_common = _is_common_term(term_weights)
    common_weights = broadcast(term_weights.filter(is_common))
    uncommon_postings = null_safe_join(counts, common_weights, join_keys, "left_anti")
    uncommon_postings = _join_term_weights(
        uncommon_postings, term_weights.filter(~is_common), by
    )
    return (
        null_safe_join(counts, common_weights, join_keys)
        .unionByName(uncommon_postings)
        .drop("df")
    )


def term_frequency(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``tf``, the count divided by document length; null if the document's counts sum to 0."""
    return (
        with_document_lengths(counts, by)
        .withColumn("tf", try_divide("n", "doc_len"))
        .drop("doc_len")
    )


def term_idf(
    counts: DataFrame, n_docs: int | DataFrame, *, ordered: bool = False
) -> DataFrame:
    """Run the first stage: build ``doc, term, n, idf`` rows that can be scored without the corpus.

    With ``ordered``, rows are sorted by term, then document.
    """
    if not ordered:
        return attach_idf(counts, inverse_document_frequency(counts, n_docs))
    doc_count = n_docs.scalar() if isinstance(n_docs, DataFrame) else n_docs
    records = sort_with_group_total(counts, ["term"], "doc", lit(1), "df")
    return records.withColumn("idf", idf(doc_count, col("df"))).drop("df")


def score_term_idf(
    records: DataFrame, by: Sequence[str] = (), *, ordered: bool = False
) -> DataFrame:
    """Run the second stage: compute ``doc, term, tfidf`` from ``doc, term, n, idf`` records.

    With ``ordered``, rows are sorted by document, then term.
    """
    if ordered:
        records = sort_with_group_total(
            records, [*by, "doc"], "term", col("n"), "doc_len"
        )
    term_freqs = term_frequency(records, by)
    return term_freqs.select(
        *by, "doc", "term", (col("tf") * col("idf")).alias("tfidf")
    )


def score_counts(
    counts: DataFrame, n_docs: int | DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``tf``, ``idf`` and ``tfidf`` to counts, running both stages in one query plan."""
    term_weights = inverse_document_frequency(counts, n_docs, by)
    weighted = attach_idf(term_frequency(counts, by), term_weights, by)
    return weighted.withColumn("tfidf", col("tf") * col("idf"))


def tfidf(
    corpus: DataFrame, n_docs: int | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``doc, term, tfidf`` for a corpus. ``n_docs`` defaults to its document count."""
    doc_count = corpus_size(corpus, by) if n_docs is None else n_docs
    counts = count_terms(corpus, by, keep_lengths=True)
    return score_counts(counts, doc_count, by).select(*by, "doc", "term", "tfidf")


def _explode_distinct_terms(texts: DataFrame, by: Sequence[str]) -> DataFrame:
    return texts.select(*by, "doc", explode(tokenize_distinct("text")).alias("term"))


def _range_partitioned_counts_with_idf(
    texts: DataFrame, term_weights: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return counts with ``idf``, range-partitioning texts by document before tokenizing them.

    The weights of common terms are broadcast. Every other weight is shuffled to each document that
    needs it as an extra single-term text row.
    """
    term_weights = ensure_materialized(term_weights)
    join_keys = [*by, "term"]
    is_common = _is_common_term(term_weights)
    common_weights = broadcast(term_weights.filter(is_common))
    uncommon_postings = null_safe_join(
        _explode_distinct_terms(texts, by), common_weights, join_keys, "left_anti"
    )
    weight_rows = _join_term_weights(
        uncommon_postings, term_weights.filter(~is_common), by
    ).select(*by, "doc", col("term").alias("text"), col("idf").alias("_sent"))
    combined = texts.select(*by, "doc", "text", lit(True).alias("_is_text"))
    combined = range_partition(
        combined.unionByName(weight_rows, allowMissingColumns=True), non_null_doc()
    )
    counts = (
        count_whole_documents(combined, [*by, "_is_text", "_sent"])
        .withColumn(
            "_sent", F.max("_sent").over(Window.partitionBy("doc", "term", *by))
        )
        .filter("_is_text")
    )
    return null_safe_join(counts, common_weights, join_keys, "left").withColumn(
        "idf", coalesce("idf", "_sent")
    )


def tfidf_of_whole_texts(
    texts: DataFrame, by: Sequence[str] = (), *, ordered: bool = False
) -> DataFrame:
    """Compute TF-IDF when each row is a whole document, using one large shuffle instead of three.

    With ``ordered``, rows are sorted by document, then term.
    """
    doc_freqs = count_rows(_explode_distinct_terms(texts, by), [*by, "term"], "df")
    term_weights = _with_idf(
        doc_freqs, texts.groupBy(*by).agg(count("*").alias("n_docs")), by
    )
    if ordered and is_large_table(texts):
        weighted = _range_partitioned_counts_with_idf(texts, term_weights, by)
    else:
        weighted = attach_idf(count_whole_documents(texts, by), term_weights, by)
    scores = weighted.select(
        *by, "doc", "term", (col("tf") * col("idf")).alias("tfidf")
    )
    return scores.orderBy("doc", "term") if ordered else scores


def preview_scores(counts: DataFrame, n_docs: int) -> DataFrame:
    """Return a ``preview`` of the scores by document and term, scoring only those 100 rows."""
    preview_rows = preview(counts, ["doc", "term"])
    counts_with_lengths = document_lengths(counts).join(broadcast(preview_rows), "doc")
    weighted = inverse_document_frequency(counts, n_docs).join(
        broadcast(counts_with_lengths), "term"
    )
    score = col("n") / col("doc_len") * col("idf")
    return weighted.select("place", "doc", "term", score.alias("tfidf"))
