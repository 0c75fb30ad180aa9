"""Queries that run all ``search_requests`` against ``corpus_lines`` in a single batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import matching, positions, relevance, suggestions
from termloom.operators.stored import explode_postings, get_latest_postings
from termloom.operators.terms import document_frequency
from termloom.plans import sql
from termloom.plans.inputs import read_archived_index, corpus_counts
from termloom.sources.tables import Tables
from termloom.workspace import materialize

_SCORE_ORDER = "round(score, 9) DESC, doc"
_SUMMED_TFIDF = f"""(
    SELECT query_id, doc, sum(tfidf) AS score
    FROM {sql.SCORES} JOIN {sql.REQUEST_TERMS} USING (term) GROUP BY ALL)"""


def boolean_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain all of a query's terms and none of its excluded terms."""
    tables = Tables(spark, data_dir)
    requests_df = tables.read("search_requests")
    return matching.boolean_search(
        matching.count_requested_terms(tables.corpus(), requests_df), requests_df
    )


BOOLEAN_SEARCH_SQL = sql.boolean_matches(sql.COUNTS, "doc")


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a query's terms as an exact phrase."""
    tables = Tables(spark, data_dir)
    return matching.phrase_search(tables.corpus(), tables.read("search_requests"))


PHRASE_SEARCH_SQL = f"""
    WITH positions AS {sql.POSITIONS},
    phrases AS (SELECT query_id, {sql.terms()} AS phrase FROM search_requests)
    SELECT query_id, doc, count(*) AS n_matches, min(start) AS first_position
    FROM (SELECT query_id, head.doc, head.position AS start
          FROM phrases JOIN positions head ON head.term = phrase[1]
          JOIN LATERAL (SELECT unnest(range(len(phrase))) AS step) ON true
          JOIN positions word ON word.doc = head.doc AND word.position = head.position + step
          GROUP BY query_id, phrase, head.doc, head.position
          HAVING list(word.term ORDER BY step) = phrase)
    GROUP BY ALL"""


def proximity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain all of a query's terms in a 20-word window, in any order."""
    tables = Tables(spark, data_dir)
    return matching.proximity_search(tables.corpus(), tables.read("search_requests"))


PROXIMITY_SEARCH_SQL = f"""
    WITH hits AS (FROM {sql.POSITIONS} JOIN {sql.REQUEST_TERMS} USING (term)),
    reached AS (
        SELECT query_id, doc, n_words, start, term, min(position - start) AS distance
        FROM (SELECT query_id, doc, position AS start, position + unnest(range(20)) AS position
              FROM hits)
        JOIN hits USING (query_id, doc, position) WHERE n_words > 1 GROUP BY ALL),
    stretches AS (
        SELECT query_id, doc, (max(distance) + 1)::INT AS span, start
        FROM reached GROUP BY query_id, doc, n_words, start HAVING count(*) = n_words)
    SELECT query_id, doc, span, start AS first_position
    FROM {sql.best("stretches", "query_id, doc", "span, start", 1)}"""


def search_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching line of each document that contains all of a query's terms."""
    tables = Tables(spark, data_dir)
    return matching.search_snippets(tables.corpus(), tables.read("search_requests"))


SEARCH_SNIPPETS_SQL = f"""
    WITH hits AS (
        FROM {sql.counts(keys="doc, line_no, text")} JOIN {sql.REQUEST_TERMS} USING (term)
        QUALIFY count(DISTINCT term) OVER (PARTITION BY query_id, doc) = n_words),
    lines AS (SELECT query_id, doc, line_no, count(*)::INT AS matched, text FROM hits GROUP BY ALL)
    SELECT * EXCLUDE (place)
    FROM {sql.best("lines", "query_id, doc", "matched DESC, line_no", 1)}"""


def tfidf_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents per query by summed TF-IDF."""
    tables = Tables(spark, data_dir)
    context = relevance.SearchContext.in_text(
        tables.corpus(), tables.read("search_requests")
    )
    return relevance.top_k_documents(
        relevance.tfidf_scores(context, tables.n_entries())
    )


TFIDF_SEARCH_SQL = f"""
    SELECT query_id, place, doc, score FROM {sql.best(_SUMMED_TFIDF, "query_id", _SCORE_ORDER, 10)}"""


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents per query by BM25 (TF saturation and length normalization)."""
    tables = Tables(spark, data_dir)
    context = relevance.SearchContext.in_text(
        tables.corpus(), tables.read("search_requests")
    )
    return relevance.top_k_documents(relevance.bm25_scores(context))


def _bm25_top_k_sql(counts_sql: str) -> str:
    return f"""
    WITH postings AS (
        SELECT *, count(DISTINCT doc) OVER () AS n_docs, sum(n) OVER () AS n_tokens
        FROM {sql.scores(counts_sql)}),
    candidates AS (
        SELECT query_id, doc, sum(ln(1 + (n_docs - df + 0.5) / (df + 0.5)) * 2.2 * n
                                  / (n + 1.2 * (0.25 + 0.75 * len / (n_tokens / n_docs)))) AS score
        FROM postings JOIN {sql.REQUEST_TERMS} USING (term) GROUP BY ALL)
    SELECT query_id, place, doc, score FROM {sql.best("candidates", "query_id", _SCORE_ORDER, 10)}"""


BM25_SEARCH_SQL = _bm25_top_k_sql(sql.COUNTS)


def stored_index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 archived documents per query by BM25, using only merged ``index_lines``."""
    tables = Tables(spark, data_dir)
    counts_df = materialize(
        get_latest_postings(explode_postings(read_archived_index(tables)))
    )
    context = relevance.SearchContext.in_counts(
        counts_df, tables.read("search_requests")
    )
    return relevance.top_k_documents(relevance.bm25_scores(context))


STORED_INDEX_SEARCH_SQL = _bm25_top_k_sql(sql.LATEST_POSTINGS)


def query_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five expansion terms per query, selected from its top 10 documents."""
    tables = Tables(spark, data_dir)
    counts_df = materialize(corpus_counts(tables))
    return relevance.expand_queries(
        counts_df, tables.read("search_requests"), tables.n_entries()
    )


QUERY_EXPANSION_SQL = f"""
    WITH candidates AS (
        SELECT query_id, term, sum(tfidf) AS weight
        FROM {sql.best(_SUMMED_TFIDF, "query_id", _SCORE_ORDER, 10)} JOIN {sql.SCORES} USING (doc)
        ANTI JOIN {sql.REQUEST_TERMS} USING (query_id, term) GROUP BY ALL)
    SELECT query_id, place, term, weight
    FROM {sql.best("candidates", "query_id", "round(weight, 9) DESC, term", 5)}"""


def search_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute DCG and NDCG per query for the TF-IDF ranking of its ``relevance_labels``."""
    tables = Tables(spark, data_dir)
    context = relevance.SearchContext.in_text(
        tables.corpus(), tables.read("search_requests")
    )
    judgments_df = relevance.build_relevance_judgments(
        tables.read("relevance_labels"), context.requests
    )
    return relevance.evaluate_ndcg(
        relevance.tfidf_scores(context, tables.n_entries()), judgments_df
    )


SEARCH_QUALITY_SQL = f"""
    WITH judged AS (
        SELECT query_id, doc, greatest(max(grade), 0) AS gain
        FROM relevance_labels SEMI JOIN search_requests USING (query_id)
        WHERE grade IS NOT NULL GROUP BY ALL),
    placed AS (
        SELECT query_id, gain,
               row_number() OVER (
                   PARTITION BY query_id ORDER BY round(coalesce(score, 0), 9) DESC, doc) AS place,
               row_number() OVER (PARTITION BY query_id ORDER BY gain DESC) AS ideal
        FROM judged LEFT JOIN {_SUMMED_TFIDF} USING (query_id, doc))
    SELECT query_id, count(*) AS n_judged, sum(gain / log2(place + 1)) FILTER (place <= 10) AS dcg,
           dcg / nullif(sum(gain / log2(ideal + 1)) FILTER (ideal <= 10), 0) AS ndcg
    FROM placed GROUP BY query_id"""


def tune_search_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search BM25's ``k1`` and ``b``, evaluating each pair on training and holdout queries."""
    tables = Tables(spark, data_dir)
    context = relevance.SearchContext.in_text(
        tables.corpus(), tables.read("search_requests")
    )
    judgments_df = relevance.build_relevance_judgments(
        tables.read("relevance_labels"), context.requests
    )
    return relevance.tune_bm25(context, judgments_df)


TUNE_SEARCH_PARAMETERS_SQL = f"""
    WITH settings AS (
        SELECT k1, unnest([0, 0.25, 0.5, 0.75, 1]::DOUBLE[]) AS b
        FROM (SELECT unnest([0.6, 1.2, 1.8, 2.4]::DOUBLE[]) AS k1)),
    lengths AS (SELECT sum(n) AS len FROM {sql.COUNTS} GROUP BY doc),
    hits AS (
        SELECT query_id, doc, n, len / (SELECT avg(len) FROM lengths) AS relative_len,
               ln(1 + ((SELECT count(*) FROM lengths) - df + 0.5) / (df + 0.5)) AS rarity
        FROM {sql.SCORES} JOIN {sql.REQUEST_TERMS} USING (term)),
    judged AS (
        SELECT query_id, holdout, doc, max(grade) > 0 AS relevant
        FROM relevance_labels JOIN search_requests USING (query_id)
        WHERE grade IS NOT NULL GROUP BY ALL),
    scored AS (
        SELECT query_id, holdout, doc, relevant, k1, b,
               sum(rarity * (k1 + 1) * n / (n + k1 * (1 - b + b * relative_len))) AS score
        FROM judged LEFT JOIN hits USING (query_id, doc), settings GROUP BY ALL),
    ranked AS (
        SELECT *, sum(relevant::INT) OVER best / row_number() OVER best AS share FROM scored
        WINDOW best AS (
            PARTITION BY query_id, k1, b ORDER BY round(coalesce(score, 0), 9) DESC, doc)),
    means AS (
        SELECT k1, b, avg(ap) FILTER (NOT holdout) AS train_map,
               avg(ap) FILTER (holdout) AS holdout_map
        FROM (SELECT query_id, holdout, k1, b, avg(share) AS ap
              FROM ranked WHERE relevant GROUP BY ALL)
        GROUP BY ALL)
    SELECT *, row_number() OVER (ORDER BY round(train_map, 9) DESC, k1, b) = 1 AS chosen
    FROM settings LEFT JOIN means USING (k1, b)"""


def concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of a query term with five terms of context on each side."""
    tables = Tables(spark, data_dir)
    request_terms_df = matching.explode_request_terms(tables.read("search_requests"))
    return positions.build_concordance(tables.corpus(), request_terms_df)


CONCORDANCE_SQL = f"""
    SELECT doc, row_number() OVER reading - 1 AS position, line_no, term,
           coalesce(string_agg(term, ' ') OVER (reading ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
                    '') AS left_context,
           coalesce(string_agg(term, ' ') OVER (reading ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING),
                    '') AS right_context
    FROM (SELECT doc, line_no, unnest(words) AS term, generate_subscripts(words, 1) AS i
          FROM (SELECT *, {sql.terms()} AS words FROM corpus_lines))
    WINDOW reading AS (PARTITION BY doc ORDER BY line_no, i)
    QUALIFY term IN (SELECT term FROM {sql.REQUEST_TERMS})"""


def substring_term_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count terms and documents containing a query term as a substring (e.g. with punctuation)."""
    tables = Tables(spark, data_dir)
    counts_df = corpus_counts(tables)
    return suggestions.substring_matches(counts_df, tables.read("search_requests"))


SUBSTRING_TERM_SEARCH_SQL = f"""
    SELECT fragment, count(DISTINCT term) AS n_terms, coalesce(sum(n), 0)::BIGINT AS cf,
           count(DISTINCT doc) AS df
    FROM (SELECT DISTINCT term AS fragment FROM {sql.REQUEST_TERMS} WHERE length(term) >= 3)
    LEFT JOIN {sql.COUNTS} ON contains(term, fragment) GROUP BY fragment"""


def prefix_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 autocomplete terms by document frequency for each 1-4 character prefix."""
    counts_df = corpus_counts(Tables(spark, data_dir))
    return suggestions.prefix_completions(document_frequency(counts_df))


PREFIX_COMPLETIONS_SQL = f"""
    WITH prefixes AS (
        SELECT DISTINCT left(term, unnest([1, 2, 3, 4])) AS prefix, term, df FROM {sql.TERM_TOTALS})
    SELECT prefix, place, term, df FROM {sql.best("prefixes", "prefix", "df DESC, term", 5)}"""


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three indexed terms within edit distance 2 per out-of-vocabulary query term."""
    tables = Tables(spark, data_dir)
    doc_freq_df = document_frequency(corpus_counts(tables))
    return suggestions.spelling_suggestions(doc_freq_df, tables.read("search_requests"))
