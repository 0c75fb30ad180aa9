"""Inverted indexes, term rankings and TF-IDF for text corpora, on Apache Spark."""

from termloom.operators.index import index_from_counts, inverted_index
from termloom.operators.ranking import rank_terms
from termloom.operators.scoring import score_term_idf, tfidf, tfidf_of_whole_texts
from termloom.operators.terms import as_corpus, count_terms
from termloom.session import build_session
from termloom.sources.corpus_folder import read_corpus
from termloom.sources.line_files import (
    read_index,
    read_ranking,
    read_term_idf,
    read_tfidf,
    write_index,
    write_ranking,
    write_term_idf,
    write_tfidf,
)

__all__ = [
    "as_corpus",
    "build_session",
    "count_terms",
    "index_from_counts",
    "inverted_index",
    "rank_terms",
    "read_corpus",
    "read_index",
    "read_ranking",
    "read_term_idf",
    "read_tfidf",
    "score_term_idf",
    "tfidf",
    "tfidf_of_whole_texts",
    "write_index",
    "write_ranking",
    "write_term_idf",
    "write_tfidf",
]
