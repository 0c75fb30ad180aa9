"""Compare exact queries that cannot be expressed in SQL with pure Python reference implementations."""

import re
import zlib
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import accumulate

import numpy as np

from termloom.plans import indexing, scoring, search, steps
from tests import brute_force
from tests.support import assert_same_rows


def _flatten_to_rows(mapping):
    return [(*key, value) for key, value in mapping.items()]


def test_folder_lines(spark, data_dir):
    expected = brute_force.load(data_dir).folder_lines
    assert_same_rows(indexing.read_corpus_folder(spark, data_dir), expected)
    assert_same_rows(steps.read_corpus(spark, data_dir), expected)


def test_folder_index(spark, data_dir):
    counts = brute_force.count(brute_force.load(data_dir).folder_lines)
    posting_lists = defaultdict(list)
    for (doc, term), n in sorted(counts.items()):
        if not set(doc) & set(";\t\r\n"):
            posting_lists[term].append((doc, n))
    expected = []
    for term, postings in posting_lists.items():
        mean = np.float32(sum(n for _, n in postings)) / np.float32(len(postings))
        formatted_mean = str(
            Decimal(float(mean)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        expected.append(
            (term, formatted_mean, "".join(f"{doc}:{n};" for doc, n in postings))
        )
    assert_same_rows(indexing.folder_inverted_index(spark, data_dir), expected)


def test_folder_scores(spark, data_dir):
    reference = brute_force.load(data_dir)
    n_entries = len(reference.table("raw_files", "doc"))
    scores = brute_force.score(brute_force.count(reference.folder_lines), n_entries)
    expected = [
        row for row in _flatten_to_rows(scores) if not set(row[0]) & set("\t\r\n")
    ]
    assert_same_rows(scoring.folder_tfidf(spark, data_dir), expected)


def test_hashed_features(spark, data_dir):
    reference = brute_force.load(data_dir)
    bucket_counts = Counter()
    for (doc, term), n in reference.counts.items():
        bucket_counts[doc, zlib.crc32(term.encode()) % 262144] += n
    scores = brute_force.score(bucket_counts, reference.n_docs)
    expected = [(*key, n, scores[key]) for key, n in bucket_counts.items()]
    assert_same_rows(scoring.hashed_tfidf(spark, data_dir), expected)


def test_spelling_suggestions(spark, data_dir):
    reference = brute_force.load(data_dir)
    expected = []
    term_chars = {term: set(term) for term in reference.df}
    for word in reference.searched - set(reference.df):
        # Two edits change the length by at most two and remove at most two distinct characters.
        word_chars = set(word)
        candidates = (
            t
            for t in reference.df
            if abs(len(t) - len(word)) <= 2 and len(word_chars - term_chars[t]) <= 2
        )
        ranked = sorted(
            (brute_force.edit_distance(word, t), -reference.df[t], t)
            for t in candidates
        )
        for rank, (distance, neg_doc_freq, term) in enumerate(ranked[:3], 1):
            if distance <= 2:
                expected.append((word, rank, term, distance, -neg_doc_freq))
    assert expected
    assert_same_rows(search.spelling_suggestions(spark, data_dir), expected)
