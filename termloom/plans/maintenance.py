"""Index maintenance queries for file changes: upserts, compaction and point-in-time search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.jobs.upserts import VERSIONED_POSTINGS_SCHEMA, PostingsTable
from termloom.operators import changes, history
from termloom.operators.scoring import score_counts
from termloom.plans import sql
from termloom.plans.inputs import corpus_counts
from termloom.sources.segments import SegmentedTable
from termloom.sources.tables import Tables, store_table
from termloom.workspace import materialize, new_persistent_path

_COUNTS_AFTER_CHANGES = sql.counts(f"""(
    SELECT doc, text FROM corpus_lines ANTI JOIN {sql.LATEST_CHANGES} USING (doc)
    UNION ALL SELECT doc, text FROM {sql.LATEST_CHANGES} WHERE op = 'put')""")


def index_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge ``file_changes`` into a postings table, building it first if it does not exist."""
    tables = Tables(spark, data_dir)
    table = PostingsTable(spark, output or new_persistent_path(spark, "postings"))
    if not table.exists():
        table.create(corpus_counts(tables))
    table.merge(tables.read("file_changes"))
    return table.postings().drop("change_id")


INDEX_UPSERT_SQL = f"FROM {_COUNTS_AFTER_CHANGES}"


def tfidf_after_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute and atomically replace all scores, as one file change can affect every IDF."""
    tables = Tables(spark, data_dir)
    latest_changes_df = changes.get_latest_changes(tables.read("file_changes"))
    n_docs = changes.apply_to_listing(
        tables.read("corpus_entries"), latest_changes_df
    ).count()
    counts_df = materialize(
        changes.apply_to_counts(corpus_counts(tables), latest_changes_df)
    )
    output = output or new_persistent_path(spark, "scores")
    table = SegmentedTable(spark, output, "doc string, term string, tfidf double")
    table.replace(score_counts(counts_df, n_docs).select("doc", "term", "tfidf"))
    return table.read()


TFIDF_AFTER_CHANGES_SQL = f"""
    WITH listing AS (
        SELECT doc FROM corpus_entries ANTI JOIN {sql.LATEST_CHANGES} USING (doc)
        UNION ALL SELECT doc FROM {sql.LATEST_CHANGES} WHERE op = 'put')
    SELECT doc, term, tfidf FROM {sql.scores(_COUNTS_AFTER_CHANGES, "(SELECT count(*) FROM listing)")}"""


def ranking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new counts and ranks for terms added, removed or updated by file changes."""
    tables = Tables(spark, data_dir)
    latest_changes_df = changes.get_latest_changes(tables.read("file_changes"))
    return changes.ranking_changes(corpus_counts(tables), latest_changes_df)


def _ranked_totals_sql(counts_sql: str) -> str:
    return f"""(
        SELECT term, sum(n)::BIGINT AS cf, count(*) AS df,
               row_number() OVER (ORDER BY {sql.mean_count()} DESC, term) AS place
        FROM {counts_sql} GROUP BY term)"""


RANKING_CHANGES_SQL = f"""
    SELECT term, coalesce(a.cf, 0) AS old_cf, coalesce(b.cf, 0) AS new_cf,
           coalesce(a.df, 0) AS old_df, coalesce(b.df, 0) AS new_df,
           a.place AS old_place, b.place AS new_place
    FROM {_ranked_totals_sql(sql.COUNTS)} a FULL JOIN {_ranked_totals_sql(_COUNTS_AFTER_CHANGES)} b USING (term)
    WHERE old_cf <> new_cf OR old_df <> new_df"""


def posting_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Write validity intervals for the postings of changed files, for point-in-time search."""
    history_df = changes.posting_history(Tables(spark, data_dir).read("file_changes"))
    return store_table(
        history_df, output or new_persistent_path(spark, "history"), overwrite=overwrite
    )


POSTING_HISTORY_SQL = f"""
    WITH dated AS (
        FROM file_changes WHERE op IN ('put', 'delete') AND changed_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY doc, changed_at ORDER BY change_id DESC) = 1),
    versions AS (
        SELECT doc, changed_at, if(op = 'put', text, '') AS text,
               lead(changed_at) OVER history AS replaced_at, row_number() OVER history AS version_no
        FROM dated WINDOW history AS (PARTITION BY doc ORDER BY changed_at)),
    streaks AS (
        SELECT *, version_no - rank() OVER (PARTITION BY doc, term, n ORDER BY version_no) AS streak
        FROM {sql.counts("versions", "doc, version_no, changed_at, replaced_at")})
    SELECT doc, term, min(changed_at) AS valid_from,
           last(replaced_at ORDER BY version_no) AS valid_to, n
    FROM streaks GROUP BY doc, term, n, streak"""


def search_as_of(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Write the posting history and run the saved searches on it as of ``search_moments``."""
    tables = Tables(spark, data_dir)
    history_df = posting_history(spark, data_dir, output, overwrite=overwrite)
    requests_df = tables.read("search_requests")
    timestamps_df = tables.read("search_moments")
    return history.search_as_of(history_df, requests_df, timestamps_df)


SEARCH_AS_OF_SQL = f"""
    WITH asked AS (SELECT DISTINCT * FROM search_moments),
    texts AS (
        SELECT as_of, doc, if(op = 'put', text, '') AS text
        FROM (SELECT DISTINCT as_of FROM asked) JOIN file_changes ON changed_at <= as_of
        WHERE op IN ('put', 'delete')
        QUALIFY row_number() OVER (
            PARTITION BY as_of, doc ORDER BY changed_at DESC, change_id DESC) = 1),
    counts AS (
        SELECT *, count(DISTINCT doc) OVER (PARTITION BY as_of) AS n_docs
        FROM {sql.counts("texts", "as_of, doc")}),
    banned AS (
        FROM (SELECT query_id, unnest({sql.terms("exclude_text")}) AS term FROM search_requests)
        JOIN asked USING (query_id) JOIN counts USING (as_of, term))
    FROM (SELECT query_id, as_of, doc, sum(n)::BIGINT AS hits, sum(tfidf) AS score
          FROM asked JOIN {sql.REQUEST_TERMS} USING (query_id)
          JOIN {sql.scores("counts", "n_docs", "as_of,")} USING (as_of, term)
          GROUP BY query_id, as_of, doc, n_words HAVING count(*) = n_words)
    ANTI JOIN banned USING (query_id, as_of, doc)"""


def compact_postings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore ``posting_segments`` to a table and compact it, dropping superseded rows.

    Old segments are deleted only after the compaction commits. If it is interrupted, reads return
    the same data and a rerun completes the compaction.
    """
    output = output or new_persistent_path(spark, "postings")
    table = SegmentedTable(
        spark, output, VERSIONED_POSTINGS_SCHEMA, changes.current_postings
    )
    table.restore(Tables(spark, data_dir).read("posting_segments"), "segment_id")
    table.compact()
    return table.unfolded()


COMPACT_POSTINGS_SQL = """
    WITH latest AS (
        FROM posting_segments QUALIFY rank() OVER (
            PARTITION BY doc ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1),
    postings AS (
        SELECT doc, term, max(n) AS n, changed_at, change_id
        FROM latest WHERE term IS NOT NULL AND n >= 1 GROUP BY ALL)
    FROM postings
    UNION SELECT doc, NULL, NULL, changed_at, change_id
    FROM latest ANTI JOIN postings USING (doc)"""
