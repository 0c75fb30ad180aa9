"""Iterative algorithms on term and document graphs, with periodic lineage truncation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from termloom.operators.matrix import Links
from termloom.operators.skew import repartition_large_corpus, salted_join
from termloom.operators.vocabulary import adjacent_pairs
from termloom.workspace import materialize, replace_materialized

_ITERATIONS_PER_CHECKPOINT = 5


def symmetrize_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return each edge in both directions by swapping the ``src`` and ``dst`` columns."""
    other_cols = [column for column in edges.columns if column not in (src, dst)]
    endpoints = array(
        struct(src, dst), struct(col(dst).alias(src), col(src).alias(dst))
    )
    return edges.select(inline(endpoints), *other_cols)


def term_centrality(
    corpus: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank on the term adjacency graph, as ``term, degree, score``."""
    term_cols = "first_term", "second_term"
    pairs = materialize(
        adjacent_pairs(repartition_large_corpus(corpus))
        .filter("first_term != second_term")
        .groupBy(least(*term_cols).alias("source"), greatest(*term_cols).alias("term"))
        .agg(count("*").cast("double").alias("weight"))
    )
    edges = symmetrize_edges(pairs, "source", "term")
    terms = materialize(
        edges.groupBy("term").agg(
            count("*").alias("degree"), F.sum("weight").alias("total")
        )
    )
    scores = checkpoint = terms.withColumn("score", lit(1.0))
    contribution = array(col("score") / col("total")).alias("vector")
    score = (1 - damping + damping * col("vector")[0]).alias("score")
    with Links(edges, "source", "term") as links:
        for remaining in reversed(range(iterations)):
            incoming = links.sums(
                scores.select(col("term").alias("source"), contribution), 1
            )
            scores = incoming.select("term", "total", score)
            if remaining % _ITERATIONS_PER_CHECKPOINT == 0:
                scores = checkpoint = replace_materialized(checkpoint, scores)
    return terms.select("term", "degree").join(scores.select("term", "score"), "term")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``lowest``, the minimum ID among each node and its out-neighbours."""
    min_neighbours = edges.groupBy("node").agg(
        least("node", F.min("other")).alias("lowest"), count("*").alias("degree")
    )
    return salted_join(edges, min_neighbours, ["node"], salt_by="other", size="degree")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree 1."""
    undirected = symmetrize_edges(edges, "node", "other")
    nodes = undirected.groupBy("node").agg(
        count("*").alias("degree"), F.min("other").alias("other")
    )
    return nodes.filter("degree > 1 AND other < node").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for a two-column edge list, labelled by minimum node ID.

    Each component's minimum node is omitted. Alternating large-star and small-star steps (Kiveris
    et al., 2014) converge quickly even on long chains, without collecting any adjacency list.
    """
    edges = symmetrize_edges(edges.toDF("node", "other"), "node", "other")
    edges = materialize(edges.filter("node > other").distinct())
    while not _is_star_forest(edges):
        large_star = _with_min_neighbour(
            symmetrize_edges(edges, "node", "other")
        ).filter("other > node")
        small_star = _with_min_neighbour(
            large_star.select("other", "lowest").distinct().toDF("node", "other")
        )
        next_edges = small_star.select(explode(array("node", "other")), "lowest").toDF(
            "node", "other"
        )
        edges = replace_materialized(
            edges, next_edges.filter("node != other").distinct()
        )
    return edges.toDF("node", "component")
