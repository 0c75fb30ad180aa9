"""Queries that index ``corpus_lines`` by section and by subject."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import sections, subjects
from termloom.operators.summaries import extract_keywords
from termloom.plans import sql
from termloom.plans.inputs import corpus_scores
from termloom.sources.filesystem import validate_output_paths
from termloom.sources.tables import Tables, store_table
from termloom.workspace import materialize, new_persistent_path, scratch_scope


def document_sections(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Segment documents at vocabulary shifts and write the ``sections`` and ``postings`` tables."""
    tables = Tables(spark, data_dir)
    output = output or new_persistent_path(spark, "sections")
    validate_output_paths(spark, [output], overwrite=overwrite)
    with scratch_scope():
        lines = materialize(
            sections.assign_sections(tables.corpus(), tables.n_entries())
        )
        store_table(
            sections.section_postings(lines), f"{output}/postings", overwrite=overwrite
        )
        section_summaries = sections.summarize_sections(lines)
        return store_table(section_summaries, f"{output}/sections", overwrite=overwrite)


DOCUMENT_SECTIONS_SQL = f"""
    WITH lines AS (
        SELECT doc, line_no, {sql.terms()} AS words,
               row_number() OVER (PARTITION BY doc ORDER BY line_no) - 1 AS place,
               count(*) OVER (PARTITION BY doc) AS n_lines
        FROM corpus_lines WHERE len(words) > 0),
    gaps AS (SELECT doc, place AS gap FROM lines WHERE place BETWEEN 20 AND n_lines - 20),
    weights AS (
        SELECT doc, gap, count(*) FILTER (place < gap) * idf AS a,
               count(*) FILTER (place >= gap) * idf AS b
        FROM (SELECT *, unnest(range(gap - 20, gap + 20)) AS place FROM gaps)
        JOIN (SELECT doc, place, unnest(words) AS term FROM lines) USING (doc, place)
        JOIN (SELECT term, {sql.idf("df")} AS idf FROM {sql.TERM_TOTALS}) USING (term)
        GROUP BY doc, gap, term, idf),
    cohesions AS (
        SELECT doc, gap AS place,
               coalesce(sum(a * b) / nullif(sqrt(sum(a * a) * sum(b * b)), 0), 0) AS cohesion
        FROM weights GROUP BY doc, gap),
    cuts AS (
        FROM (SELECT *, (round(cohesion, 9), place) AS depth FROM cohesions)
        QUALIFY round(cohesion, 9) < 0.1 AND depth = min(depth) OVER (
            PARTITION BY doc ORDER BY place ROWS BETWEEN 20 PRECEDING AND 20 FOLLOWING))
    SELECT doc, section_no, min(line_no) AS first_line, max(line_no) AS last_line,
           sum(len(words))::BIGINT AS n_tokens, max(cohesion) AS cohesion
    FROM (SELECT *, 1 + count(cohesion) OVER (PARTITION BY doc ORDER BY place) AS section_no
          FROM lines LEFT JOIN cuts USING (doc, place))
    GROUP BY doc, section_no"""


def subject_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Index documents by combinations of their top ten keywords shared by at least three docs."""
    output = output or new_persistent_path(spark, "subjects")
    validate_output_paths(spark, [output], overwrite=overwrite)
    with scratch_scope():
        index = subjects.build_subject_index(
            extract_keywords(corpus_scores(Tables(spark, data_dir)))
        )
        return store_table(index, output, overwrite=overwrite)


SUBJECT_INDEX_SQL = f"""
    WITH keywords AS (
        SELECT doc, list(term ORDER BY term) AS terms
        FROM {sql.best(sql.SCORES, "doc", "round(tfidf, 9) DESC, term", 10)} GROUP BY doc),
    members AS (
        SELECT *, count(*) OVER (PARTITION BY chosen) AS n_docs FROM (
            SELECT doc, terms, [term FOR term, i IN terms IF (subset >> (i - 1)) & 1 = 1] AS chosen
            FROM (SELECT *, unnest(range(1 << len(terms))) AS subset FROM keywords))
        QUALIFY len(chosen) >= 2 AND n_docs >= 3),
    shared AS (
        SELECT chosen, term FROM (SELECT *, unnest(terms) AS term FROM members)
        GROUP BY chosen, n_docs, term HAVING count(*) = n_docs)
    SELECT array_to_string(chosen, ' ') AS heading, doc, n_docs
    FROM members
    SEMI JOIN (SELECT chosen FROM shared GROUP BY chosen HAVING count(*) = len(chosen))
    USING (chosen)"""
