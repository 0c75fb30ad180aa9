"""Queries that build and write inverted indexes and term rankings.

``options`` are passed to the underlying job: ``overwrite`` and ``single_file``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from termloom.jobs import indexing, inventory
from termloom.learning import renumbering
from termloom.operators import index, positions, posting_layouts
from termloom.operators.ordering import with_file_order_row_number
from termloom.operators.skew import salted_join
from termloom.operators.stored import split_records
from termloom.operators.terms import as_corpus
from termloom.plans import sql
from termloom.plans.inputs import (
    read_archived_index,
    corpus_counts,
    run_on_lines,
    restore_text_folder,
)
from termloom.sources.corpus_folder import read_corpus
from termloom.sources.filesystem import validate_output_paths
from termloom.sources.line_files import read_lines, read_ranking
from termloom.sources.tables import Tables, store_table
from termloom.workspace import ensure_materialized, new_persistent_path


def read_raw_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored index as unparsed string columns: ``term, avg_text, postings``."""
    records_df = split_records(read_lines(spark, path), "index")
    return records_df.withColumnRenamed("postings_text", "postings")


def inverted_index(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Write the inverted index of ``corpus_lines``: each term's mean count and posting list."""
    output = output or new_persistent_path(spark, "index")
    indexing.index_corpus(Tables(spark, data_dir).corpus(), output, **options)
    return read_raw_index(spark, output)


INVERTED_INDEX_SQL = sql.text_index(sql.INDEXABLE_COUNTS)


def folder_inverted_index(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Restore ``raw_files`` to a folder and write that folder's inverted index."""
    output = output or new_persistent_path(spark, "index")
    indexing.index_folder(
        spark, restore_text_folder(Tables(spark, data_dir)), output, **options
    )
    return read_raw_index(spark, output)


def read_corpus_folder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Restore ``raw_files`` to a folder and write its lines to a ``doc, text`` table."""
    lines_df = read_corpus(spark, restore_text_folder(Tables(spark, data_dir)))
    return store_table(
        lines_df, output or new_persistent_path(spark, "lines"), overwrite=overwrite
    )


def folder_inventory(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Restore ``raw_files`` to a folder and write each file's size, status and word count.

    Only gzip, bzip2 and deflate are decompressed, as they need no native library on any platform.
    """
    folder = restore_text_folder(Tables(spark, data_dir))
    output = output or new_persistent_path(spark, "inventory")
    options = {"extensions": ("gz", "bz2", "deflate"), "overwrite": overwrite}
    return inventory.take_inventory(spark, folder, output, **options).drop("error")


def index_from_partial_counts(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Write an index built from ``partial_counts``; ``strict=True`` raises on invalid rows."""
    output = output or new_persistent_path(spark, "index")
    partial_counts_df = Tables(spark, data_dir).read_spread("partial_counts")
    indexing.index_partial_counts(partial_counts_df, output, **options)
    return read_raw_index(spark, output)


INDEX_FROM_PARTIAL_COUNTS_SQL = sql.text_index(sql.VALID_PARTIAL_COUNTS)


def merge_index_runs(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Merge all runs in ``index_lines`` into one stored index, using each document's latest run."""
    output = output or new_persistent_path(spark, "index")
    indexing.merge_runs(read_archived_index(Tables(spark, data_dir)), output, **options)
    return read_raw_index(spark, output)


MERGE_INDEX_RUNS_SQL = sql.text_index(
    rf"(FROM {sql.LATEST_POSTINGS} WHERE NOT regexp_matches(term || doc, '[\r\n]'))"
)


def term_ranking(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    index_output: str | None = None,
    *,
    overwrite: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Write the index of ``corpus_lines``, then read it back and rank its terms."""
    output = output or new_persistent_path(spark, "ranking")
    index_output = index_output or new_persistent_path(spark, "index")
    validate_output_paths(spark, [index_output, output], overwrite=overwrite)
    indexing.index_corpus(
        Tables(spark, data_dir).corpus(), index_output, overwrite=overwrite
    )
    indexing.rank_index(
        spark, index_output, output, overwrite=overwrite, single_file=single_file
    )
    return with_file_order_row_number(read_ranking(spark, output), "place")


TERM_RANKING_SQL = f"""
    SELECT row_number() OVER (ORDER BY avg_freq DESC, term) AS place, term, avg_freq
    FROM (SELECT term, {sql.mean_count()} AS avg_freq FROM {sql.INDEXABLE_COUNTS} GROUP BY term)"""


def stored_index_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Restore ``index_lines`` to a folder and rank it; ``strict=True`` raises on invalid lines."""
    output = output or new_persistent_path(spark, "ranking")
    run_on_lines(
        indexing.rank_index, Tables(spark, data_dir), "index_lines", output, **options
    )
    return with_file_order_row_number(
        read_ranking(spark, output, avg_type="float"), "place"
    )


STORED_INDEX_RANKING_SQL = f"""
    SELECT row_number() OVER (ORDER BY avg_freq DESC, term) AS place, term, avg_freq
    FROM (SELECT f[1] AS term, try_cast(f[2] AS FLOAT) AS avg_freq FROM {sql.VALID_INDEX_LINES})"""


def table_inverted_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Write the index of ``documents`` to a table, with posting lists as typed arrays."""
    corpus_df = as_corpus(Tables(spark, data_dir).read_spread("documents"), "doc_id")
    output = output or new_persistent_path(spark, "index")
    return store_table(index.inverted_index(corpus_df), output, overwrite=overwrite)


TABLE_INVERTED_INDEX_SQL = sql.typed_index(
    sql.counts("(SELECT doc_id::VARCHAR AS doc, text FROM documents)")
)


def case_folded_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index ``corpus_lines`` with terms lowercased and surrounding punctuation stripped."""
    return index.build_case_folded_index(corpus_counts(Tables(spark, data_dir)))


# DuckDB lowercases one character at a time, so two Unicode special cases are handled explicitly:
# a dotted capital I keeps its dot, and a sigma at the end of a word maps to final sigma.
CASE_FOLDED_INDEX_SQL = rf"""
    WITH cores AS (
        SELECT doc, n, term AS word, regexp_replace(term, '^\pP+|\pP+$', '', 'g') AS core
        FROM {sql.COUNTS}),
    words AS (
        SELECT doc, n, word, lower(regexp_replace(
            replace(core, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS term
        FROM cores WHERE core <> ''),
    lists AS ({sql.typed_index("(SELECT doc, term, sum(n) AS n FROM words GROUP BY ALL)")})
    SELECT term, n_forms, cf, postings
    FROM (SELECT term, count(DISTINCT word) AS n_forms, sum(n)::BIGINT AS cf
          FROM words GROUP BY ALL)
    JOIN lists USING (term)"""


def positional_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Write the positions of each term in each document of ``corpus_lines``."""
    positions_df = positions.build_positional_index(Tables(spark, data_dir).corpus())
    return store_table(
        positions_df,
        output or new_persistent_path(spark, "positions"),
        overwrite=overwrite,
    )


POSITIONAL_INDEX_SQL = f"""
    SELECT term, doc, count(*) AS n, list(position ORDER BY position) AS positions
    FROM {sql.POSITIONS} GROUP BY ALL"""


def blocked_postings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Write the posting lists of ``corpus_lines`` in blocks of 128 with skip data."""
    blocks_df = posting_layouts.blocked_postings(corpus_counts(Tables(spark, data_dir)))
    return store_table(
        blocks_df, output or new_persistent_path(spark, "blocks"), overwrite=overwrite
    )


BLOCKED_POSTINGS_SQL = f"""
    SELECT term, block_no, min(doc) AS first_doc, max(doc) AS last_doc, max(n) AS max_n,
           list(struct_pack(doc, n) ORDER BY doc) AS postings
    FROM (SELECT *, (row_number() OVER (PARTITION BY term ORDER BY doc) - 1) // 128 AS block_no
          FROM {sql.COUNTS})
    GROUP BY term, block_no"""


def gap_encoded_postings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Write a gap-encoded index of ``corpus_lines`` as tables ``documents`` and ``postings``."""
    output = output or new_persistent_path(spark, "gaps")
    validate_output_paths(spark, [output], overwrite=overwrite)
    counts_df = ensure_materialized(corpus_counts(Tables(spark, data_dir)))
    doc_numbers_df = posting_layouts.number_documents(counts_df)
    doc_numbers_df = store_table(
        doc_numbers_df, f"{output}/documents", overwrite=overwrite
    )
    encoded_df = posting_layouts.gap_encoded_postings(counts_df, doc_numbers_df)
    return store_table(encoded_df, f"{output}/postings", overwrite=overwrite)


GAP_ENCODED_POSTINGS_SQL = f"""
    WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY doc) AS doc_no FROM {sql.COUNTS}),
    numbers AS (
        SELECT term, doc_no, 0 AS part,
               doc_no - lag(doc_no, 1, 0) OVER (PARTITION BY term ORDER BY doc_no) AS value
        FROM numbered
        UNION ALL SELECT term, doc_no, 1, n FROM numbered),
    bytes AS (
        SELECT *, value >> shift AS rest
        FROM (SELECT *, unnest(range(0, 63, 7)) AS shift FROM numbers) WHERE rest > 0)
    SELECT term, count(DISTINCT doc_no) AS df,
           unhex(string_agg(printf('%02X', rest % 128 + if(rest >= 128, 128, 0)), ''
                            ORDER BY doc_no, part, shift)) AS encoded
    FROM bytes GROUP BY term"""


def renumber_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Renumber the documents of ``corpus_lines`` to reduce the gaps in the posting lists.

    Writes the ``documents``, ``postings`` and ``costs`` tables and returns ``documents``.
    """
    output = output or new_persistent_path(spark, "renumbered")
    validate_output_paths(spark, [output], overwrite=overwrite)
    counts_df = ensure_materialized(corpus_counts(Tables(spark, data_dir)))
    doc_numbers_df, *costs = renumbering.renumber_documents(counts_df)
    postings_df = salted_join(
        counts_df, doc_numbers_df, ["doc"], salt_by="term"
    ).select("term", "new_no", "n")
    store_table(
        postings_df.orderBy("term", "new_no"), f"{output}/postings", overwrite=overwrite
    )
    costs_df = (
        spark.range(1, numPartitions=1)
        .select(*map(lit, costs))
        .toDF("old_cost", "new_cost")
    )
    store_table(costs_df, f"{output}/costs", overwrite=overwrite)
    return store_table(doc_numbers_df, f"{output}/documents", overwrite=overwrite)


def champion_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by term frequency for each term in ``corpus_lines``."""
    return posting_layouts.champion_lists(corpus_counts(Tables(spark, data_dir)))


CHAMPION_LISTS_SQL = f"""
    SELECT term, place, doc, n, n / len AS tf
    FROM {sql.best(sql.SCORES, "term", "n / len DESC, doc", 10)}"""
