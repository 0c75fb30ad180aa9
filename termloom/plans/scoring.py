"""Queries that compute and write TF-IDF scores.

Unless otherwise noted, the corpus is ``corpus_lines`` and its size is the row count of
``corpus_entries``. ``options`` are passed to the underlying job: ``overwrite`` and ``single_file``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from termloom.jobs import rebuild
from termloom.jobs import scoring as jobs
from termloom.operators import features, scoring
from termloom.operators.ranking import preview, rank_order
from termloom.operators.stored import split_records
from termloom.operators.terms import (
    as_corpus,
    average_frequency,
    corpus_size,
    count_terms,
)
from termloom.plans import sql
from termloom.plans.inputs import corpus_counts, run_on_lines, restore_text_folder
from termloom.sources.filesystem import validate_output_paths
from termloom.sources.line_files import read_lines, read_tfidf
from termloom.sources.tables import Tables, store_table
from termloom.workspace import ensure_materialized, new_persistent_path


def tfidf(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    n_docs: int | None = None,
    **options,
) -> DataFrame:
    """Write the TF-IDF score of each document-term pair. ``n_docs`` overrides the corpus size."""
    tables = Tables(spark, data_dir)
    output = output or new_persistent_path(spark, "scores")
    total_docs = tables.n_entries() if n_docs is None else n_docs
    jobs.score_corpus(tables.corpus(), output, total_docs, **options)
    return read_tfidf(spark, output)


TFIDF_SQL = f"SELECT doc, term, tfidf FROM {sql.SCORES} WHERE {sql.IS_LINE_SAFE_DOC}"


def folder_tfidf(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    intermediate: str | None = None,
    **options,
) -> DataFrame:
    """Restore ``raw_files`` to a folder and score it in two stages, keeping intermediate output."""
    output = output or new_persistent_path(spark, "scores")
    folder = restore_text_folder(Tables(spark, data_dir))
    jobs.score_folder(
        spark,
        folder,
        intermediate or new_persistent_path(spark, "term-idf"),
        output,
        **options,
    )
    return read_tfidf(spark, output)


def term_idf_stage(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Run only the first stage, which writes each term count with the term's IDF."""
    tables = Tables(spark, data_dir)
    output = output or new_persistent_path(spark, "term-idf")
    jobs.store_term_idf(tables.corpus(), output, tables.n_entries(), **options)
    return split_records(read_lines(spark, output), "term_idf")


TERM_IDF_STAGE_SQL = (
    f"SELECT doc, term, n, idf FROM {sql.SCORES} WHERE {sql.IS_LINE_SAFE_DOC}"
)


def score_stored_term_idf(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Restore ``term_idf_lines`` partitioned by run and score each run; also accepts ``strict``."""
    tables = Tables(spark, data_dir)
    output = output or new_persistent_path(spark, "scores")
    run_on_lines(
        jobs.score_intermediate, tables, "term_idf_lines", output, ["run_id"], **options
    )
    scores_df = read_tfidf(spark, output)
    run_id = col("run_id") if "run_id" in scores_df.columns else lit(None)
    return scores_df.select(run_id.cast("long").alias("run_id"), "doc", "term", "tfidf")


SCORE_STORED_TERM_IDF_SQL = f"""
    SELECT run_id, doc, term, n / nullif(sum(n) OVER (PARTITION BY run_id, doc), 0) * idf AS tfidf
    FROM {sql.SINGLE_LINE_TERM_IDF_RECORDS}"""


def full_rebuild_with_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Rebuild all four outputs, stopping after ``term_idf`` and resuming, then summarize them."""
    tables = Tables(spark, data_dir)
    output = output or new_persistent_path(spark, "rebuild")
    corpus_df = tables.corpus()
    n_docs = tables.n_entries()
    rebuild.rebuild(
        corpus_df, output, n_docs, overwrite=overwrite, stop_after="term_idf"
    )
    rebuild.rebuild(corpus_df, output, n_docs, resume=True)
    return rebuild.summarize_outputs(spark, output)


FULL_REBUILD_WITH_RESTART_SQL = f"""
    WITH pairs AS {sql.scores(sql.INDEXABLE_COUNTS)},
    means AS (SELECT term, {sql.mean_count()} AS mean FROM pairs GROUP BY term)
    SELECT 'index' AS output_name, count(*) AS n_lines, count(*) AS n_terms,
           coalesce(sum(mean), 0) AS total FROM means
    UNION ALL SELECT 'ranking', count(*), count(*), coalesce(sum(mean), 0) FROM means
    UNION ALL SELECT 'term_idf', count(*), count(DISTINCT term), coalesce(sum(idf), 0) FROM pairs
    UNION ALL SELECT 'scores', count(*), count(DISTINCT term), coalesce(sum(tfidf), 0) FROM pairs"""


def result_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 rows each of the index, ranking and scores without a full sort."""
    tables = Tables(spark, data_dir)
    counts_df = corpus_counts(tables)
    avg_freq_df = average_frequency(counts_df).withColumn(
        "doc", lit(None).cast("string")
    )

    def label_preview(name: str, df: DataFrame, score_col: str) -> DataFrame:
        return df.select(
            lit(name).alias("result_name"),
            "place",
            "doc",
            "term",
            col(score_col).alias("score"),
        )

    return (
        label_preview("index", preview(avg_freq_df, ["term"]), "avg_freq")
        .union(label_preview("ranking", preview(avg_freq_df, rank_order()), "avg_freq"))
        .union(
            label_preview(
                "scores", scoring.preview_scores(counts_df, tables.n_entries()), "tfidf"
            )
        )
    )


RESULT_PREVIEWS_SQL = f"""
    SELECT 'index' AS result_name, place, NULL::VARCHAR AS doc, term, avg_freq AS score
    FROM {sql.best(sql.TERM_TOTALS, "true", "term", 100)}
    UNION ALL SELECT 'ranking', place, NULL, term, avg_freq
    FROM {sql.best(sql.TERM_TOTALS, "true", "avg_freq DESC, term", 100)}
    UNION ALL SELECT 'scores', place, doc, term, tfidf
    FROM {sql.best(sql.SCORES, "true", "doc, term", 100)}"""


def term_frequencies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Write the sparse document-term matrix of raw counts and length-normalized frequencies."""
    tf_df = scoring.term_frequency(corpus_counts(Tables(spark, data_dir)))
    return store_table(
        tf_df, output or new_persistent_path(spark, "matrix"), overwrite=overwrite
    )


TERM_FREQUENCIES_SQL = f"SELECT doc, term, n, n / len AS tf FROM {sql.SCORES}"


def source_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF, treating all ``documents`` from the same source as a single document."""
    documents_df = Tables(spark, data_dir).read_spread("documents")
    corpus_df = as_corpus(documents_df.filter(col("source").isNotNull()), "source")
    scores_df = scoring.score_counts(count_terms(corpus_df), corpus_size(corpus_df))
    return scores_df.select(col("doc").alias("source"), "term", "n", "idf", "tfidf")


SOURCE_TFIDF_SQL = f"""
    WITH corpus AS (SELECT source AS doc, text FROM documents WHERE source IS NOT NULL)
    SELECT doc AS source, term, n, idf, tfidf
    FROM {sql.scores(sql.counts("corpus"), "(SELECT count(DISTINCT doc) FROM corpus)")}"""


def tfidf_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for ``documents`` with each language, including null, as a separate corpus."""
    corpus_df = (
        Tables(spark, data_dir)
        .read_spread("documents")
        .withColumnRenamed("doc_id", "doc")
    )
    scores_df = scoring.tfidf_of_whole_texts(corpus_df, by=["lang"])
    return scores_df.select(col("doc").alias("doc_id"), "lang", "term", "tfidf")


TFIDF_PER_LANGUAGE_SQL = f"""
    WITH corpus AS (
        SELECT doc_id AS doc, lang, text, count(*) OVER (PARTITION BY lang) AS n_docs
        FROM documents)
    SELECT doc AS doc_id, lang, term, tfidf
    FROM {sql.scores(sql.counts("corpus", "doc, lang, n_docs"), "n_docs", by="lang,")}"""


def pruned_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF, dropping ``stop_terms`` and terms in only one or over 50% of documents."""
    tables = Tables(spark, data_dir)
    counts_df = corpus_counts(tables)
    return features.pruned_tfidf(
        counts_df, tables.n_entries(), tables.read("stop_terms")
    )


PRUNED_TFIDF_SQL = f"""
    SELECT doc, term, n, n / sum(n) OVER (PARTITION BY doc) * idf AS tfidf
    FROM {sql.SCORES} ANTI JOIN stop_terms USING (term)
    WHERE df >= 2 AND 2 * df <= {sql.N_ENTRIES}"""


def hashed_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF over 262,144 hashed features, so no stored vocabulary is needed."""
    tables = Tables(spark, data_dir)
    return features.hashed_tfidf(tables.corpus(), tables.n_entries())


def sparse_tfidf_vectors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Write tables ``vocabulary`` (term IDs) and ``vectors`` (L2-normalized document vectors)."""
    tables = Tables(spark, data_dir)
    output = output or new_persistent_path(spark, "vectors")
    validate_output_paths(spark, [output], overwrite=overwrite)
    counts_df = ensure_materialized(corpus_counts(tables))
    vocabulary_df = features.build_vocabulary(counts_df, tables.n_entries())
    vocabulary_df = store_table(
        vocabulary_df, f"{output}/vocabulary", overwrite=overwrite
    )
    vectors_df = features.sparse_vectors(counts_df, vocabulary_df)
    return store_table(vectors_df, f"{output}/vectors", overwrite=overwrite)


SPARSE_TFIDF_VECTORS_SQL = f"""
    SELECT doc, any_value(norm) AS norm, list(term_id ORDER BY term_id) AS term_ids,
           list(if(norm > 0, tfidf / norm, 0) ORDER BY term_id) AS weights
    FROM (SELECT *, dense_rank() OVER (ORDER BY df DESC, term) - 1 AS term_id,
                 sqrt(sum(tfidf * tfidf) OVER (PARTITION BY doc)) AS norm
          FROM {sql.SCORES})
    GROUP BY doc"""
