"""Property-based tests of invariants and lossless round trips."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, unhex

from termloom import index_from_counts, inverted_index, tfidf
from termloom.functions import varint
from termloom.operators import stored, suggestions
from termloom.operators.gap_decoding import decode_postings
from termloom.operators.index import build_text_index
from termloom.operators.terms import count_terms
from termloom.plans import indexing
from termloom.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import assert_same_rows, create_df, collect_rows

fast_settings = settings(max_examples=6, deadline=None, derandomize=True, database=None)

corpus_strategy = st.lists(
    st.tuples(
        st.sampled_from(["1", "10", "2", "a b", "h:1", "é"]),
        st.none() | st.text('aAb:;"é\U0001f600 \t\n\r\f\x0b\xa0', max_size=30),
    ),
    min_size=5,
    max_size=25,
)


def _create_corpus_df(spark, rows):
    return create_df(spark, "doc string, text string", rows)


@fast_settings
@given(corpus_strategy)
def test_scores_are_invariant_to_line_breaks_order_and_duplication(spark, rows):
    expected = brute_force.score(brute_force.count(rows), 9)
    single_word_rows = [
        (doc, word) for doc, text in rows for word in brute_force.words(text)
    ]
    scores_df = tfidf(_create_corpus_df(spark, rows + single_word_rows[::-1]), 9)
    assert_same_rows(scores_df, [(*key, value) for key, value in expected.items()])


@fast_settings
@given(corpus_strategy)
def test_index_from_partial_counts_matches_index_from_corpus(spark, rows):
    partial_counts = [
        (*key, n) for row in rows for key, n in brute_force.count([row]).items()
    ]
    index_df = index_from_counts(
        create_df(spark, SCHEMAS["partial_counts"], partial_counts)
    )
    assert collect_rows(index_df) == collect_rows(
        inverted_index(_create_corpus_df(spark, rows))
    )


@fast_settings
@given(corpus_strategy)
def test_text_postings_round_trip(spark, rows):
    postings_df = stored.explode_postings(
        build_text_index(count_terms(_create_corpus_df(spark, rows)))
    )
    assert {
        (doc, term): n for term, doc, n in collect_rows(postings_df)
    } == brute_force.count(rows)


_words = st.sets(
    st.text("abé\U0001f600", min_size=1, max_size=8), min_size=25, max_size=40
)


@fast_settings
@given(_words, _words)
def test_spelling_suggests_all_terms_within_edit_distance_two(
    spark, vocabulary, query_terms
):
    frequencies_df = create_df(
        spark, "term string, df bigint", [(term, 1) for term in vocabulary]
    )
    requests_df = create_df(
        spark, "query_id bigint, text string", [(1, " ".join(query_terms))]
    )
    suggestions_df = suggestions.spelling_suggestions(
        frequencies_df, requests_df, k=len(vocabulary)
    )
    expected = [
        (word, term, distance)
        for word in query_terms - vocabulary
        for term in vocabulary
        if (distance := brute_force.edit_distance(word, term)) <= 2
    ]
    assert_same_rows(
        suggestions_df.select("unknown_term", "suggestion", "distance"), expected
    )


def test_varint_encoding_at_byte_width_boundaries(spark):
    values = [
        (128**width + offset, width + 1 + offset)
        for width in range(1, 7)
        for offset in (-1, 0)
    ]
    values_df = create_df(spark, "value bigint, width bigint", [(0, 1), *values])
    hex_col = varint.leb128_hex(col("value"))
    decoded = [
        (sum((byte & 127) << 7 * i for i, byte in enumerate(data)), len(data))
        for (data,) in collect_rows(values_df.select(unhex(hex_col)))
    ]
    assert decoded == collect_rows(values_df)
    with pytest.raises(Exception, match="more than 7 bytes"):
        spark.range(2**49, 2**49 + 1).select(varint.leb128_hex(col("id"))).collect()


def test_gap_encoded_postings_round_trip(spark, data_dir, output):
    encoded_df = indexing.gap_encoded_postings(spark, data_dir, output)
    postings_df = decode_postings(
        encoded_df, spark.read.parquet(f"{output}/documents")
    ).postings
    decoded = Counter({(doc, term): n for term, doc, n in collect_rows(postings_df)})
    assert decoded == brute_force.load(data_dir).counts
