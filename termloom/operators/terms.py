"""Tokenization, term counts, and per-term and per-document aggregates.

Functions that take ``by`` treat each group of those columns as a separate corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    octet_length,
    raise_error,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from termloom.functions.arrays import adjacent_pairs, run_boundaries
from termloom.functions.text import has_terms, terms_of
from termloom.functions.weights import mean_count
from termloom.operators.skew import (
    find_hot_keys,
    repartition_large_corpus,
    is_large_table,
    estimate_key_sizes,
    salted_join,
    get_text_task_bytes,
    estimate_text_tasks,
    with_salt_count,
)
from termloom.workspace import materialize

_NO_NULLS = "doc IS NOT NULL AND term IS NOT NULL"


def as_corpus(
    df: DataFrame, doc: str, text: str = "text", by: Sequence[str] = ()
) -> DataFrame:
    """Project ``df`` to the corpus schema. Ids become strings, so ``10`` sorts before ``2``."""
    return df.select(*by, col(doc).cast("string").alias("doc"), col(text).alias("text"))


def non_null_doc() -> Column:
    """Return ``doc``, failing on null. Partitioning by this expression survives tokenization."""
    return coalesce("doc", raise_error("a row has no document name"))


def _with_non_null_doc(corpus: DataFrame) -> DataFrame:
    return corpus.withColumn("doc", non_null_doc())


def tokenize(corpus: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one ``doc, term`` row per token. A null ``doc`` fails the job."""
    term = explode(terms_of("text")).alias("term")
    # Neither column is ever null. Filtering up front stops inner joins from adding the same filter
    # to only some branches of a plan, which would prevent shuffle reuse.
    return _with_non_null_doc(corpus).select(*by, "doc", term).filter(_NO_NULLS)


def join_on_term(df: DataFrame, terms: DataFrame, *salt_cols: str) -> DataFrame:
    """Join on ``term``. ``salt_cols`` distinguish rows that have the same document and term."""
    return salted_join(df, terms, ["term"], salt_by=struct("doc", *salt_cols))


def filter_terms(df: DataFrame, terms: DataFrame, *salt_cols: str) -> DataFrame:
    """Keep rows whose term appears in ``terms``, using a semi join to avoid duplicating them."""
    salt_by = struct("doc", *salt_cols)
    return salted_join(
        df, terms.select("term"), ["term"], salt_by=salt_by, how="left_semi"
    )


def count_rows(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Count rows per group in a way that lets all branches of a plan reuse the shuffle."""
    # The filter is always true. It keeps the count from being pruned in some branches, so that
    # they all reuse one shuffle and the text is tokenized only once.
    return (
        df.groupBy(*keys).agg(count("*").alias(output_col)).filter(col(output_col) > 0)
    )


def term_counts(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each term in each document, returning ``doc, term, n``."""
    return count_rows(tokens, [*by, "doc", "term"], "n")


def _with_local_lengths(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``doc_len`` without a shuffle to counts that are already partitioned by document."""
    return counts.withColumn("doc_len", F.sum("n").over(Window.partitionBy(*by, "doc")))


def _count_by_document(
    corpus: DataFrame, by: Sequence[str], keep_lengths: bool
) -> DataFrame:
    """Count each document's terms in one task. Only oversized documents shuffle their counts."""
    doc_sizes = corpus.groupBy(xxhash64("doc").alias("hash")).agg(
        F.sum(octet_length("text")).alias("n_bytes"), count("*").alias("n_rows")
    )
    # The collected list stays small: each hash represents more text than fits in one task.
    large_hashes_agg = collect_list(
        when(col("n_bytes") > get_text_task_bytes(corpus), col("hash"))
    )
    large_hashes, max_rows_per_doc = doc_sizes.agg(
        large_hashes_agg, F.max("n_rows")
    ).first()
    is_large = xxhash64("doc").isin(large_hashes)
    small_docs = corpus.filter(~is_large)
    large_docs = corpus.filter(is_large)
    if max_rows_per_doc == 1 and not keep_lengths:
        small_doc_counts = count_whole_documents(small_docs, by).drop("tf")
    else:
        small_docs = small_docs.repartition(estimate_text_tasks(corpus), non_null_doc())
        small_doc_counts = term_counts(
            tokenize(small_docs, by), by
        ).sortWithinPartitions(*by, "doc")
    large_doc_counts = term_counts(
        tokenize(repartition_large_corpus(large_docs), by), by
    )
    if keep_lengths:
        small_doc_counts = _with_local_lengths(small_doc_counts, by)
        large_doc_counts = with_document_lengths(large_doc_counts, by)
    return small_doc_counts.unionByName(large_doc_counts)


def count_terms(
    corpus: DataFrame, by: Sequence[str] = (), *, keep_lengths: bool = False
) -> DataFrame:
    """Compute term counts. Large tables are counted by document and materialized eagerly.

    With ``keep_lengths``, large-table counts also include ``doc_len``, saving a shuffle in scoring.
    """
    if is_large_table(corpus):
        return materialize(_count_by_document(corpus, by, keep_lengths))
    return term_counts(tokenize(repartition_large_corpus(corpus), by), by)


def count_whole_documents(texts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``doc, term, n, tf`` without a shuffle for a corpus with one row per document."""

    def to_term_count(run_bounds: Column) -> Column:
        n = (run_bounds["second"] - run_bounds["first"]).cast("long")
        return struct(get("terms", run_bounds["first"]).alias("term"), n.alias("n"))

    counts = inline(transform(adjacent_pairs(col("edges")), to_term_count))
    return (
        _with_non_null_doc(texts)
        .withColumn("terms", sort_array(terms_of("text")))
        .withColumns({"edges": run_boundaries(col("terms")), "doc_len": size("terms")})
        .select(*by, "doc", "doc_len", counts)
        .select(*by, "doc", "term", "n", (col("n") / col("doc_len")).alias("tf"))
    )


def sum_partial_counts(partial_counts: DataFrame) -> DataFrame:
    """Sum partial counts per document and term, keeping only positive totals."""
    counts = partial_counts.groupBy("doc", "term").agg(F.sum("n").alias("n"))
    return counts.filter(col("n") > 0)


def sum_partial_counts_for_scoring(partial_counts: DataFrame) -> DataFrame:
    """Sum partial counts. For large tables, add ``doc_len`` in the same shuffle and materialize."""
    if not is_large_table(partial_counts):
        return sum_partial_counts(partial_counts)
    hot_keys = find_hot_keys(
        estimate_key_sizes(partial_counts, ["doc"], "term"), ["doc"], "count"
    )
    annotated = with_salt_count(partial_counts, hot_keys, ["doc"])
    small_docs = annotated.filter("_pieces = 1").repartition(
        estimate_text_tasks(partial_counts), "doc"
    )
    large_doc_counts = with_document_lengths(
        sum_partial_counts(annotated.filter("_pieces > 1"))
    )
    return materialize(
        _with_local_lengths(sum_partial_counts(small_docs)).unionByName(
            large_doc_counts
        )
    )


def term_totals(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return per-term collection frequency ``cf``, document frequency ``df`` and ``avg_freq``."""
    totals = counts.groupBy(*by, "term").agg(
        F.sum("n").alias("cf"), count("*").alias("df")
    )
    return totals.withColumn("avg_freq", mean_count(col("cf"), col("df")))


def document_frequency(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the number of documents containing each term as ``term, df``."""
    return term_totals(counts, by).select(*by, "term", "df")


def collection_frequency(counts: DataFrame) -> DataFrame:
    """Return each term's total count across the corpus as ``term, cf``."""
    return term_totals(counts).select("term", "cf")


def average_frequency(counts: DataFrame) -> DataFrame:
    """Return each term's mean count in the documents containing it as ``term, avg_freq``."""
    return term_totals(counts).select("term", "avg_freq")


def document_lengths(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return token count ``doc_len`` and distinct term count ``n_terms`` per non-empty document."""
    return counts.groupBy(*by, "doc").agg(
        F.sum("n").alias("doc_len"), count("*").alias("n_terms")
    )


def with_document_lengths(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a ``doc_len`` column to ``counts`` unless it is already present."""
    if "doc_len" in counts.columns:
        return counts
    lengths = document_lengths(counts, by)
    joined = salted_join(
        counts, lengths, [*by, "doc"], salt_by="term", size="doc_len", how="left"
    )
    return joined.select(*counts.columns, "doc_len")


def document_lengths_from_text(corpus: DataFrame) -> DataFrame:
    """Compute ``doc, doc_len`` directly from the text, for jobs that do not need full counts."""
    lengths = corpus.groupBy("doc").agg(F.sum(size(terms_of("text"))).alias("doc_len"))
    return lengths.filter(col("doc_len") > 0)


def document_profiles(counts: DataFrame) -> DataFrame:
    """Return each document's length, vocabulary size and most frequent term (smallest on ties)."""
    most_frequent = F.min(struct((-col("n")).alias("fewer"), "term"))
    return counts.groupBy("doc").agg(
        F.sum("n").alias("doc_len"),
        count("*").alias("n_terms"),
        F.max("n").alias("max_n"),
        most_frequent["term"].alias("top_term"),
    )


def corpus_size(corpus: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_docs``, counted before tokenization to include documents without terms."""
    return corpus.groupBy(*by).agg(count_distinct("doc").alias("n_docs"))


def reconcile_listing(corpus: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row reconciling a directory listing (``doc, is_dir``) with the loaded corpus."""
    loaded_docs = corpus.groupBy("doc").agg(
        bool_or(has_terms("text")).alias("has_terms")
    )
    is_listed = col("is_dir").isNotNull()
    is_visible = ~col("is_dir") & ~col("doc").rlike(r"\A[_.]")
    return entries.join(loaded_docs, "doc", "full").agg(
        count_if(is_listed).alias("n_entries"),
        count_if(is_visible).alias("n_visible"),
        count("has_terms").alias("n_loaded"),
        count_if("has_terms").alias("n_with_terms"),
        count_if(is_visible & ~col("has_terms").eqNullSafe(True)).alias("n_empty"),
        count_if(~is_listed).alias("n_unlisted"),
    )
