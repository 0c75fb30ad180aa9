"""Test tokenization, counting, averaging and scoring on cases small enough to check by hand."""

import math

import pytest
from pyspark.sql.functions import lit

from termloom import index_from_counts, inverted_index, rank_terms, tfidf
from termloom.functions.records import format_two_decimals
from termloom.functions.text import normalize_word
from termloom.functions.weights import score_sort_key, mean_count
from termloom.operators import features, ranking, terms
from tests.support import assert_same_rows, create_df, collect_rows


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (" a\tb\fc\r\nd ", ["a", "b", "c", "d"]),
        ("A a,", ["A", "a,"]),
        ("c\x0bd e\xa0f g\u3000h i\x85j", ["c\x0bd", "e\xa0f", "g\u3000h", "i\x85j"]),
        ("", []),
        (" \t\r\n\f", []),
        (None, []),
    ],
)
def test_tokenize_splits_on_only_five_whitespace_characters(corpus_of, text, expected):
    assert [
        term for _, term in collect_rows(terms.tokenize(corpus_of(("d", text))))
    ] == expected


def test_null_document_name_raises(corpus_of):
    with pytest.raises(Exception, match="no document name"):
        terms.count_terms(corpus_of((None, "x"))).collect()


@pytest.mark.parametrize(
    ("cf", "df", "in_index", "in_ranking"),
    [
        (41, 40, "1.02", "1.02"),
        (201, 200, "1.00", "1.0"),
        (107, 40, "2.67", "2.67"),
        (9, 8, "1.13", "1.13"),
        (5, 3, "1.67", "1.67"),
        (3, 2, "1.50", "1.5"),
        (2**32 + 1, 1, "4294967296.00", "4.2949673E9"),
    ],
)
def test_mean_count_uses_float_division_and_rounds_half_up(
    spark, cf, df, in_index, in_ranking
):
    mean = mean_count(lit(cf), lit(df))
    formatted = spark.range(1).select(
        format_two_decimals(mean), mean.cast("float").cast("string")
    )
    assert tuple(formatted.first()) == (in_index, in_ranking)


def test_score_sort_key_rounds_to_nine_decimals(spark):
    scores = [0.1 + 0.2, 0.3, 1 / 1024, -1 / 1024, -1e-12, 0.0]
    keys = create_df(spark, "score double", zip(scores)).select(score_sort_key("score"))
    assert [key for (key,) in collect_rows(keys)] == [
        300000000,
        300000000,
        976563,
        -976563,
        0,
        0,
    ]


def test_normalize_word_lowercases_and_strips_only_surrounding_punctuation(spark):
    expected = {
        "Sat,": "sat",
        "«Don't!»": "don't",
        "$5+": "$5+",
        "...": "",
        "ΟΔΟΣ.": "οδος",
    }
    words = create_df(spark, "word string", zip(expected))
    assert dict(collect_rows(words.select("word", normalize_word("word")))) == expected


def test_postings_are_sorted_lexicographically(spark):
    documents = create_df(
        spark, "id bigint, body string", [(2, "x"), (10, "x"), (1, "x x")]
    )
    index = inverted_index(terms.as_corpus(documents, "id", "body"))
    assert collect_rows(index) == [("x", 1.33, (("1", 2), ("10", 1), ("2", 1)))]


def test_terms_are_in_byte_order(corpus_of):
    expected = ["Z", "a", "\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}"]
    index = ranking.order_by_term(
        inverted_index(corpus_of(("d", " ".join(reversed(expected)))))
    )
    assert [row[0] for row in collect_rows(index)] == expected


def test_scores_are_ordered_by_document_then_term(corpus_of, as_if_huge):
    scores = ranking.order_by_document(
        tfidf(corpus_of(("2", "b a"), ("10", "c"), ("1", "z y")))
    )
    assert ["".join(row[:2]) for row in collect_rows(scores)] == [
        "1y",
        "1z",
        "10c",
        "2a",
        "2b",
    ]


def test_ranking_compares_rounded_means(counts_of):
    rows_with_mean_near_one = [(str(i), "b", 2 if i == 0 else 1) for i in range(200)]
    means = terms.average_frequency(
        counts_of(("0", "a", 1), ("0", "c", 2), *rows_with_mean_near_one)
    )
    assert collect_rows(rank_terms(means)) == [("c", 2.0), ("a", 1.0), ("b", 1.0)]


def test_preview_breaks_ties_by_term(counts_of, as_if_huge):
    means = terms.average_frequency(
        counts_of(*(("d", f"t{i:03d}", 1) for i in range(150)))
    )
    expected = [(i + 1, f"t{i:03d}", 1.0) for i in range(100)]
    assert collect_rows(ranking.preview(means, ranking.rank_order())) == expected


def test_partial_counts_are_summed(counts_of):
    partial_counts = counts_of(
        ("a", "x", 1), ("a", "x", 1), ("a", "x", 2), ("b", "x", 1), ("a", "k:v", 1)
    )
    expected = [("k:v", 1.0, (("a", 1),)), ("x", 2.5, (("a", 4), ("b", 1)))]
    assert collect_rows(index_from_counts(partial_counts)) == expected


@pytest.mark.parametrize(
    ("rows", "n_docs", "score"),
    [
        ([("a", "x")], None, math.log10(1 / 2)),
        ([("a", "x"), ("b", "")], None, 0.0),
        ([("a", "x"), ("b", None)], None, 0.0),
        ([("a", "x")], 20, 1.0),
        ([("a", "x")], 0, None),
    ],
)
def test_corpus_size_counts_documents_without_terms(corpus_of, rows, n_docs, score):
    assert_same_rows(tfidf(corpus_of(*rows), n_docs), [("a", "x", score)])


def test_empty_corpus_has_size_zero(corpus_of):
    assert collect_rows(terms.corpus_size(corpus_of())) == [(0,)]


def test_feature_hashing_uses_crc32(corpus_of):
    hashed = features.hashed_tfidf(corpus_of(("d", "123456789")), 20)
    assert collect_rows(hashed) == [("d", 14630, 1, 1.0)]


def test_zero_vector_remains_zero_after_normalization(counts_of):
    counts = counts_of(("d", "x", 3))
    vectors = features.sparse_vectors(counts, features.build_vocabulary(counts, 2))
    assert collect_rows(vectors) == [("d", 0.0, (0,), (0.0,))]
    assert collect_rows(features.unit_vectors(counts, 2)) == []
