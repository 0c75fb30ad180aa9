"""Shared fragments for the queries' reference SQL, in the DuckDB dialect.

The SQL favors readability over performance and is written independently of the Spark code.
"""

from __future__ import annotations

NUMBER_PATTERN = "[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?"
IS_LINE_SAFE_DOC = r"NOT regexp_matches(doc, '[\t\r\n]')"
IS_POSTING_SAFE_DOC = r"NOT regexp_matches(doc, '[;\t\r\n]')"
N_ENTRIES = "(SELECT count(*) FROM corpus_entries)"


def terms(text_col: str = "text") -> str:
    return rf"regexp_extract_all(coalesce({text_col}, ''), '[^ \t\n\r\f]+')"


def mean_count(cf: str = "sum(n)", df: str = "count(*)") -> str:
    return f"round(({cf}::BIGINT::FLOAT / {df}::FLOAT)::DOUBLE, 2)"


def idf(df: str, n_docs: str = N_ENTRIES) -> str:
    return f"log10(nullif({n_docs}, 0) / ({df} + 1))"


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def counts(corpus: str = "corpus_lines", keys: str = "doc") -> str:
    return f"""(
        SELECT {keys}, term, count(*) AS n
        FROM (SELECT {keys}, unnest({terms()}) AS term FROM {corpus}) GROUP BY ALL)"""


def scores(counts_sql: str, n_docs: str = N_ENTRIES, by: str = "") -> str:
    """Add ``len, df, idf, tfidf`` to ``counts_sql``; each ``by`` column needs a trailing comma."""
    return f"""(
        SELECT *, n / len * idf AS tfidf FROM (
            SELECT *, {idf("df", n_docs)} AS idf FROM (
                SELECT *, sum(n) OVER (PARTITION BY {by} doc) AS len,
                       count(*) OVER (PARTITION BY {by} term) AS df
                FROM {counts_sql})))"""


def text_index(counts_sql: str) -> str:
    return f"""
        SELECT term, printf('%.2f', {mean_count()}) AS avg_text,
               string_agg(doc || ':' || n || ';', '' ORDER BY doc) AS postings
        FROM {counts_sql} GROUP BY term"""


def typed_index(counts_sql: str) -> str:
    return f"""
        SELECT term, {mean_count()} AS avg_freq,
               list(struct_pack(doc, n := n::BIGINT) ORDER BY doc) AS postings
        FROM {counts_sql} GROUP BY term"""


def best(relation: str, keys: str, order_by: str, k: int) -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order_by})::INT AS place
        FROM {relation} QUALIFY place <= {k})"""


def boolean_matches(counts_sql: str, keys: str) -> str:
    return f"""
        WITH counts AS {counts_sql},
        banned AS (
            FROM counts JOIN (
                SELECT query_id, unnest({terms("exclude_text")}) AS term FROM search_requests)
            USING (term))
        FROM (SELECT query_id, {keys}, sum(n)::BIGINT AS hits
              FROM counts JOIN {REQUEST_TERMS} USING (term)
              GROUP BY query_id, {keys}, n_words HAVING count(*) = n_words)
        ANTI JOIN banned USING (query_id, {keys})"""


def split_fields(relation: str) -> str:
    return f"""(
        SELECT *, string_split(rtrim(coalesce(line, ''), chr(9)), chr(9)) AS f FROM {relation})"""


def _valid_term_idf_records(condition: str) -> str:
    return f"""(
        SELECT run_id, f[1] AS doc, f[2] AS term, try_cast(f[3] AS BIGINT) AS n,
               try_cast(f[4] AS DOUBLE) AS idf
        FROM {split_fields("term_idf_lines")} WHERE len(f) = 4 AND {HAS_VALID_TERM_IDF_NUMBERS} AND {condition})"""


COUNTS = counts()
SCORES = scores(COUNTS)
INDEXABLE_COUNTS = counts(f"corpus_lines WHERE {IS_POSTING_SAFE_DOC}")

TERM_TOTALS = f"""(
    SELECT term, sum(n)::BIGINT AS cf, count(*) AS df, {mean_count()} AS avg_freq
    FROM {COUNTS} GROUP BY term)"""

POSITIONS = f"""(
    SELECT doc, term, row_number() OVER (PARTITION BY doc ORDER BY line_no, i) - 1 AS position
    FROM (SELECT doc, line_no, unnest(words) AS term, generate_subscripts(words, 1) AS i
          FROM (SELECT *, {terms()} AS words FROM corpus_lines)))"""

ADJACENT_PAIRS = f"""(
    SELECT doc, unnest(words[:-2]) AS first_term, unnest(words[2:]) AS second_term
    FROM (SELECT doc, {terms()} AS words FROM corpus_lines) WHERE len(words) > 1)"""

UNIT_VECTORS = f"""(
    SELECT doc, term, tfidf / sqrt(sum(tfidf * tfidf) OVER (PARTITION BY doc)) AS weight
    FROM {SCORES} WHERE tfidf <> 0)"""

REQUEST_TERMS = f"""(
    SELECT query_id, len(words) AS n_words, unnest(words) AS term
    FROM (SELECT query_id, list_distinct({terms()}) AS words FROM search_requests))"""

IS_SINGLE_LINE = r"NOT regexp_matches(line, '[\r\n]')"

VALID_INDEX_LINES = f"""(
    SELECT * FROM {split_fields("index_lines")}
    WHERE regexp_full_match(f[2], '{NUMBER_PATTERN}') AND {IS_SINGLE_LINE})"""

HAS_VALID_TERM_IDF_NUMBERS = f"""(
    regexp_full_match(f[3], '[+-]?[0-9]+') AND try_cast(f[3] AS INT) IS NOT NULL
    AND regexp_full_match(f[4], '{NUMBER_PATTERN}'))"""

TERM_IDF_RECORDS = _valid_term_idf_records("true")
SINGLE_LINE_TERM_IDF_RECORDS = _valid_term_idf_records(IS_SINGLE_LINE)

STORED_ENTRIES = """(
    SELECT *, regexp_extract(entry, '(?s)^(.*):[^:]*$', 1) AS doc,
           nullif(try_cast(regexp_extract(entry, ':([0-9]+)$', 1) AS INT), 0)::BIGINT AS n
    FROM (SELECT line_id, run_id, f[1] AS term, f[2] AS avg_text,
                 unnest(string_split(f[3], ';')) AS entry,
                 generate_subscripts(string_split(f[3], ';'), 1) AS i
          FROM (SELECT row_number() OVER () AS line_id, run_id, string_split(line, chr(9)) AS f
                FROM index_lines))
    WHERE entry <> '')"""

STORED_POSTINGS = (
    f"(SELECT run_id, term, doc, n FROM {STORED_ENTRIES} WHERE n IS NOT NULL)"
)

LATEST_POSTINGS = f"""(
    SELECT doc, term, max(n) AS n
    FROM (FROM {STORED_POSTINGS} QUALIFY run_id = max(run_id) OVER (PARTITION BY doc))
    GROUP BY ALL)"""

VALID_PARTIAL_COUNTS = rf"""(
    SELECT doc, term, sum(n)::BIGINT AS n FROM partial_counts
    WHERE n >= 1 AND {IS_POSTING_SAFE_DOC} AND NOT regexp_matches(term, '[\t\r\n]') GROUP BY ALL)"""

LATEST_CHANGES = """(
    SELECT * FROM file_changes WHERE op IN ('put', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY doc ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1)"""

DISTINCT_PUTS = "(SELECT DISTINCT * FROM file_changes WHERE op = 'put')"
