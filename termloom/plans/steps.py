"""Individual steps of the three main jobs, for inspecting or exporting intermediate results.

Each query runs the corresponding operator, reader or writer over a full table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termloom.operators import index, ranking, scoring, stored, terms
from termloom.plans import sql
from termloom.plans.inputs import (
    read_archived_index,
    corpus_counts,
    corpus_scores,
    restore_line_folder,
    restore_text_folder,
)
from termloom.sources import corpus_folder, line_files
from termloom.sources.tables import Tables
from termloom.workspace import new_persistent_path


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the ``raw_files`` folder, tagged with their file names."""
    return corpus_folder.read_corpus(
        spark, restore_text_folder(Tables(spark, data_dir))
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus into one row per term occurrence."""
    return terms.tokenize(Tables(spark, data_dir).corpus())


TOKENIZE_SQL = f"SELECT doc, unnest({sql.terms()}) AS term FROM corpus_lines"


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term in each document."""
    return corpus_counts(Tables(spark, data_dir))


TERM_COUNTS_SQL = f"FROM {sql.COUNTS}"


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that contain each term."""
    return terms.document_frequency(corpus_counts(Tables(spark, data_dir)))


DOCUMENT_FREQUENCY_SQL = f"SELECT term, df FROM {sql.TERM_TOTALS}"


def collection_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term across the corpus."""
    return terms.collection_frequency(corpus_counts(Tables(spark, data_dir)))


COLLECTION_FREQUENCY_SQL = f"SELECT term, cf FROM {sql.TERM_TOTALS}"


def average_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's mean count over the documents that contain it."""
    return terms.average_frequency(corpus_counts(Tables(spark, data_dir)))


AVERAGE_FREQUENCY_SQL = f"SELECT term, avg_freq FROM {sql.TERM_TOTALS}"


def posting_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each term's posting list: an array of documents and counts, sorted by document name."""
    return index.build_posting_lists(corpus_counts(Tables(spark, data_dir)))


POSTING_LISTS_SQL = f"SELECT term, postings FROM ({sql.typed_index(sql.COUNTS)})"


def index_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typed index from the ``partial_counts`` rows with no nulls and a positive count.

    A typed index places no restrictions on names.
    """
    partial_counts = Tables(spark, data_dir).read_spread("partial_counts")
    return index.index_from_counts(partial_counts.dropna().filter(col("n") > 0))


INDEX_FROM_COUNTS_SQL = sql.typed_index("""(
    SELECT doc, term, sum(n) AS n FROM partial_counts
    WHERE doc IS NOT NULL AND term IS NOT NULL AND n > 0 GROUP BY ALL)""")


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's document frequency and IDF."""
    tables = Tables(spark, data_dir)
    return scoring.inverse_document_frequency(corpus_counts(tables), tables.n_entries())


INVERSE_DOCUMENT_FREQUENCY_SQL = f"SELECT DISTINCT term, df, idf FROM {sql.SCORES}"


def attach_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the term's IDF to each term count."""
    tables = Tables(spark, data_dir)
    return scoring.term_idf(corpus_counts(tables), tables.n_entries())


ATTACH_IDF_SQL = f"SELECT doc, term, n, idf FROM {sql.SCORES}"


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the term frequency (count divided by document length) to each term count."""
    return scoring.term_frequency(corpus_counts(Tables(spark, data_dir)))


TERM_FREQUENCY_SQL = f"SELECT doc, term, n, n / len AS tf FROM {sql.SCORES}"


def score_term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF scores per run from the well-formed records of ``term_idf_lines``."""
    lines = Tables(spark, data_dir).read_spread("term_idf_lines")
    return scoring.score_term_idf(stored.parse_records(lines, "term_idf"), ["run_id"])


SCORE_TERM_IDF_SQL = f"""
    SELECT run_id, doc, term, n / nullif(sum(n) OVER (PARTITION BY run_id, doc), 0) * idf AS tfidf
    FROM {sql.TERM_IDF_RECORDS}"""


def rank_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all terms by descending mean count, without building an index."""
    return ranking.rank_terms(average_frequency(spark, data_dir))


RANK_TERMS_SQL = f"{AVERAGE_FREQUENCY_SQL} ORDER BY avg_freq DESC, term"


def order_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed index sorted by term."""
    return ranking.order_by_term(index.inverted_index(Tables(spark, data_dir).corpus()))


ORDER_BY_TERM_SQL = f"{sql.typed_index(sql.COUNTS)} ORDER BY term"


def order_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF scores sorted by document, then term."""
    scores = corpus_scores(Tables(spark, data_dir))
    return ranking.order_by_document(scores.select("doc", "term", "tfidf"))


ORDER_BY_DOCUMENT_SQL = f"SELECT doc, term, tfidf FROM {sql.SCORES} ORDER BY doc, term"


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 terms of the ranking."""
    return ranking.preview(average_frequency(spark, data_dir), ranking.rank_order())


PREVIEW_SQL = f"""
    SELECT place, term, avg_freq
    FROM {sql.best(sql.TERM_TOTALS, "true", "avg_freq DESC, term", 100)}"""


def explode_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode ``index_lines`` into one row per valid posting."""
    return stored.explode_postings(read_archived_index(Tables(spark, data_dir)))


EXPLODE_POSTINGS_SQL = f"FROM {sql.STORED_POSTINGS}"


def check_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines of ``term_idf_lines`` with their rejection reasons."""
    return stored.find_malformed_records(
        Tables(spark, data_dir).read_spread("term_idf_lines"), "term_idf"
    )


CHECK_RECORDS_SQL = f"""
    SELECT run_id, line, if(len(f) <> 4, 'field_count', 'bad_number') AS reason
    FROM {sql.split_fields("term_idf_lines")} WHERE len(f) <> 4 OR NOT {sql.HAS_VALID_TERM_IDF_NUMBERS}"""


def _read_documents_as_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents`` as a corpus. Its numeric document names are safe in every line format."""
    return terms.as_corpus(Tables(spark, data_dir).read_spread("documents"), "doc_id")


_DOCUMENT_COUNTS = sql.counts("(SELECT doc_id::VARCHAR AS doc, text FROM documents)")
_DOCUMENT_SCORES = sql.scores(_DOCUMENT_COUNTS, "(SELECT count(*) FROM documents)")


def write_index(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Export the typed index of ``documents`` as text, and return the written lines."""
    output = output or new_persistent_path(spark, "index")
    typed_index = index.inverted_index(_read_documents_as_corpus(spark, data_dir))
    line_files.write_index(typed_index, output, **options)
    return line_files.read_lines(spark, output)


WRITE_INDEX_SQL = f"""
    SELECT concat_ws(chr(9), term, avg_text, postings) AS line
    FROM ({sql.text_index(_DOCUMENT_COUNTS)})"""


def write_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Export the term ranking of ``documents`` as text, and return the written lines."""
    output = output or new_persistent_path(spark, "ranking")
    counts = terms.count_terms(_read_documents_as_corpus(spark, data_dir))
    line_files.write_ranking(terms.average_frequency(counts), output, **options)
    return line_files.read_lines(spark, output)


WRITE_RANKING_SQL = f"""
    SELECT term || chr(9) || {sql.mean_count()}::FLOAT AS line
    FROM {_DOCUMENT_COUNTS} GROUP BY term"""


def write_term_idf(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Export the term counts of ``documents`` with their IDF as text, and read them back."""
    corpus = _read_documents_as_corpus(spark, data_dir)
    output = output or new_persistent_path(spark, "term-idf")
    records = scoring.term_idf(
        terms.count_terms(corpus), terms.corpus_size(corpus), ordered=True
    )
    line_files.write_term_idf(records, output, presorted=True, **options)
    return line_files.read_term_idf(spark, output)


WRITE_TERM_IDF_SQL = f"SELECT doc, term, n, idf FROM {_DOCUMENT_SCORES}"


def write_tfidf(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Export the TF-IDF scores of ``documents`` as text, and read them back."""
    output = output or new_persistent_path(spark, "scores")
    scores = scoring.tfidf_of_whole_texts(
        _read_documents_as_corpus(spark, data_dir), ordered=True
    )
    line_files.write_tfidf(scores, output, presorted=True, **options)
    return line_files.read_tfidf(spark, output)


WRITE_TFIDF_SQL = f"SELECT doc, term, tfidf FROM {_DOCUMENT_SCORES}"


def read_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``index_lines`` folder, skipping its malformed lines."""
    folder = restore_line_folder(Tables(spark, data_dir), "index_lines")
    return line_files.read_index(spark, folder, strict=False)


READ_INDEX_SQL = f"""
    SELECT f[1] AS term, try_cast(f[2] AS DOUBLE) AS avg_freq, f[3] AS postings_text
    FROM {sql.VALID_INDEX_LINES}"""


def read_term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``term_idf_lines`` folder, skipping its malformed lines."""
    folder = restore_line_folder(Tables(spark, data_dir), "term_idf_lines")
    return line_files.read_term_idf(spark, folder, strict=False)


READ_TERM_IDF_SQL = f"SELECT doc, term, n, idf FROM {sql.SINGLE_LINE_TERM_IDF_RECORDS}"
