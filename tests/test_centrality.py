"""Tests for term centrality on the word adjacency graph."""

from termloom.operators import graphs
from tests.support import assert_same_rows, record_calls


def test_merges_both_directions_into_one_undirected_edge(corpus_of, monkeypatch):
    materialize_calls = record_calls(monkeypatch, graphs, "materialize")
    scores = graphs.term_centrality(corpus_of(("doc", "a b a b b c")), iterations=1)
    assert_same_rows(scores, [("a", 1, 0.7875), ("b", 2, 1.85), ("c", 1, 0.3625)])
    assert_same_rows(materialize_calls[0][0], [("a", "b", 3.0), ("b", "c", 1.0)])
