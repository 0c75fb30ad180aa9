"""Group near-duplicate vectors by cosine similarity and keep one per group.

Exact duplicates are collapsed first, using a 128-bit digest. The distinct vectors are assigned to
overlapping spherical k-means cells and compared within each cell by blocked matrix products.
Vectors close to the same centroid are linked by the triangle inequality alone, so a large group of
near-duplicates is counted without pairwise comparisons.

There are no false positives, but links between vectors that share no cell are missed. A sample of
vectors is therefore compared with all others to measure recall, and the cell overlap is increased
until this audit passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from termloom.llm.arrays import run_start_mask
from termloom.llm.cells import CellSettings, assign_cells, normalize_embeddings
from termloom.llm.tiles import UnionFind, block_cross_join, group_by_tile
from termloom.operators.graphs import connected_components
from termloom.operators.skew import salted_join
from termloom.workspace import discard, materialize

SLICE_ROWS = 2048

_BLOCK_ROWS = 256
_AUDIT_BATCH_SIZE = 64
_WIDENING_FACTOR = 1.5


@dataclass(frozen=True)
class RecallAudit:
    """Sampling settings and minimum recall for the brute-force audit."""

    min_recall: float = 0.99
    #: Vectors whose ids are divisible by this are audited.
    id_step: int = 20
    #: The step is scaled up if the sample would exceed this size, so that audit cost is linear in
    #: table size rather than quadratic. This limits only the audit, never the search.
    max_vectors: int = 100_000


class VectorGroups(NamedTuple):
    #: ``vec_id, n_links, component_id, kept``
    groups: DataFrame
    #: Recall on the audited links; 1 if there were none.
    recall: float
    #: The overlap at which the audit passed.
    overlap: float
    #: ``id, cells`` for each distinct vector.
    cells: DataFrame


def _is_finite_nonzero(embedding: Column) -> Column:
    is_finite = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return is_finite & exists(embedding, lambda x: x != 0)


def _hash_embedding(embedding: Column) -> Column:
    """Return a 128-bit digest for equality checks, to avoid shuffling the full vector."""
    halves = (xxhash64(lit(half), embedding).alias(half) for half in ("high", "low"))
    return when(embedding.isNotNull(), struct(*halves))


def _links(tile: pa.Table, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of linked pairs, excluding pairs in the same clique.

    A pair that shares several cells is emitted only for the cell with the lowest id.
    """
    points = normalize_embeddings(tile)
    sides = tile["side"].to_numpy()
    cell = tile["cell"][0].as_py()
    cliques = tile["clique"].fill_null(0).to_numpy()
    no_clique = tile["clique"].is_null().to_numpy()
    cell_lists = tile["cells"].combine_chunks()
    n_cells = cell_lists.value_lengths().to_numpy()
    cells = np.full((len(tile), n_cells.max()), cell)
    cells[np.arange(n_cells.max()) < n_cells[:, None]] = cell_lists.flatten().to_numpy()

    n_probes = np.count_nonzero(sides <= 0)
    first_candidate = np.count_nonzero(sides < 0)
    for start in range(0, n_probes, _BLOCK_ROWS):
        stop = min(start + _BLOCK_ROWS, n_probes)
        right_start = max(start, first_candidate)
        left, right = np.nonzero(
            points[start:stop] @ points[right_start:].T >= threshold
        )
        left, right = left + start, right + right_start
        mask = (left < right) & (
            no_clique[left] | no_clique[right] | (cliques[left] != cliques[right])
        )
        right_cells = cells[right]
        for left_cell in cells[left].T:
            lower_idx = np.flatnonzero(mask & (left_cell < cell))
            mask[lower_idx] = (
                right_cells[lower_idx] != left_cell[lower_idx, None]
            ).all(axis=1)
        yield left[mask], right[mask]


def _summarise_links(tiles: pa.Table, threshold: float) -> pa.Table:
    tiles = tiles.sort_by(
        [(name, "ascending") for name in ("cell", "tile", "side", "id")]
    )
    ids = tiles["id"].to_numpy()
    weights = tiles["weight"].to_numpy()
    n_links = np.zeros(len(tiles), np.int64)
    union_find = UnionFind(len(tiles))
    tile_starts = np.flatnonzero(
        run_start_mask(tiles["cell"].to_numpy(), tiles["tile"].to_numpy())
    )
    for start, stop in pairwise([*tile_starts, len(tiles)]):
        for left, right in _links(tiles[start:stop], threshold):
            left, right = left + start, right + start
            np.add.at(n_links, left, weights[right])
            np.add.at(n_links, right, weights[left])
            union_find.link(left, right)
    return pa.table(
        {"id": ids, "root": ids[union_find.roots], "n_links": n_links}
    ).filter(n_links > 0)


def _summarise_cliques(assigned: DataFrame) -> DataFrame:
    members = assigned.filter(isnotnull("clique")).select("id", "weight", "clique")
    cliques = members.groupBy("clique").agg(
        F.min("id").alias("root"), F.sum("weight").alias("all")
    )
    members = salted_join(members, cliques, ["clique"], salt_by="id", size="all")
    return members.select("id", "root", (col("all") - col("weight")).alias("n_links"))


def _compare_within_cells(
    assigned: DataFrame, threshold: float, slice_rows: int
) -> DataFrame:
    """Return ``id, root, n_links`` rows: a spanning forest of the links, with partial counts."""
    tiles = group_by_tile(
        assigned.withColumn("cell", explode("cells")), "id", slice_rows, slice_rows
    )
    tile_links = tiles.applyInArrow(
        lambda table: _summarise_links(table, threshold),
        "id long, root long, n_links long",
    )
    return materialize(tile_links.union(_summarise_cliques(assigned)))


def _sum_degrees(links: DataFrame) -> DataFrame:
    return links.groupBy("id").agg(F.sum("n_links").alias("n_links"))


def _compute_exact_degrees(
    audit_sample: DataFrame, distinct_vectors: DataFrame, threshold: float
) -> DataFrame:
    """Compute ``id, n_true`` by brute force for the audited vectors that have at least one link."""

    def count_links(queries, candidates):
        (ids, query_points), candidate_points = (
            queries["id"].to_numpy(),
            normalize_embeddings(queries),
        ), normalize_embeddings(candidates)
        for start in range(0, len(queries), _AUDIT_BATCH_SIZE):
            batch = slice(start, start + _AUDIT_BATCH_SIZE)
            rows, columns = np.nonzero(
                query_points[batch] @ candidate_points.T >= threshold
            )
            is_not_self = ids[batch][rows] != candidates["id"].to_numpy()[columns]
            n_links = np.bincount(
                rows, candidates["weight"].to_numpy()[columns] * is_not_self
            )
            linked = np.flatnonzero(n_links)
            yield [ids[batch][linked], n_links[linked].astype(np.int64)]

    partial_counts = block_cross_join(
        audit_sample, distinct_vectors, count_links, "id long, n_links long"
    )
    return materialize(
        _sum_degrees(partial_counts).withColumnRenamed("n_links", "n_true")
    )


def _estimate_recall(exact_degrees: DataFrame, links: DataFrame) -> float:
    """Return the lower of micro-averaged (per link) and macro-averaged (per group) recall.

    Without the macro average, one large group of near-duplicates could mask all other missed links.
    """
    degrees = exact_degrees.join(_sum_degrees(links), "id", "left").fillna(
        {"n_links": 0}
    )
    micro_recall = "sum(n_links) / sum(n_true)"
    macro_recall = "sum(n_links / n_true / n_true) / sum(1 / n_true)"
    return degrees.selectExpr(f"least({micro_recall}, {macro_recall}, 1D)").first()[0]


def _build_groups(
    rows: DataFrame, representatives: DataFrame, links: DataFrame
) -> DataFrame:
    components = connected_components(links.select("id", "root")).toDF(
        "id", "component_id"
    )
    linked = representatives.join(_sum_degrees(links), "id", "left").join(
        components, "id", "left"
    )
    valid_rows = rows.filter(isnotnull("digest"))
    grouped = salted_join(
        valid_rows,
        linked,
        ["digest"],
        salt_by="vec_id",
        size="weight",
        sizes=representatives,
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + weight - 1 AS n_links",
        "coalesce(component_id, id) AS component_id",
    )
    invalid_rows = rows.filter(isnull("digest")).selectExpr("vec_id", "0", "vec_id")
    return grouped.union(invalid_rows).withColumn(
        "kept", expr("vec_id <=> component_id")
    )


def group_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    *,
    settings: CellSettings = CellSettings(),
    audit: RecallAudit = RecallAudit(),
    exact: bool = False,
    slice_rows: int = SLICE_ROWS,
) -> VectorGroups:
    """Return the ``near_duplicate_vectors`` groups with their cell assignments and audit results.

    An ``exact`` search compares all pairs at quadratic cost and skips the audit.
    Cells of more than ``slice_rows`` vectors are tiled, which does not affect the result.
    """
    if not 0 < threshold <= 1 or settings.overlap <= 0:
        raise ValueError(
            "threshold must be above 0 and at most 1, and the overlap positive"
        )
    is_valid = col("vec_id").isNotNull() & _is_finite_nonzero(col("embedding"))
    rows = materialize(
        vectors.groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(when(is_valid, col("embedding"))).alias("embedding"))
        .withColumn("digest", _hash_embedding(col("embedding")))
    )
    n_vectors, max_dim = rows.selectExpr(
        "count(embedding)", "max(array_size(embedding))"
    ).first()
    id_step = audit.id_step * (n_vectors // (audit.id_step * audit.max_vectors) + 1)
    is_audited = bool_or(col("vec_id") % id_step == 0).alias("is_audited")
    by_digest = rows.filter(isnotnull("digest")).groupBy("digest")
    digest_stats = by_digest.agg(
        F.min("vec_id").alias("id"), count("*").alias("weight"), is_audited
    )
    representatives = materialize(
        digest_stats.join(rows.select(col("vec_id").alias("id"), "embedding"), "id")
    )
    distinct_vectors = representatives.select("id", "weight", "embedding")
    audit_sample = representatives.filter("is_audited").select(distinct_vectors.columns)

    if exact:
        single_cell = array(size("embedding").cast("long"))
        assigned = assign_cells(
            distinct_vectors, threshold, replace(settings, overlap=0)
        )
        assigned = assigned.withColumn("cells", single_cell)
        groups = _build_groups(
            rows,
            representatives,
            _compare_within_cells(assigned, threshold, slice_rows),
        )
        return VectorGroups(groups, 1.0, math.inf, assigned.select("id", "cells"))

    exact_degrees = _compute_exact_degrees(audit_sample, distinct_vectors, threshold)
    while True:
        assigned = assign_cells(distinct_vectors, threshold, settings)
        links = _compare_within_cells(assigned, threshold, slice_rows)
        recall = _estimate_recall(exact_degrees, links)
        if recall >= audit.min_recall or settings.overlap**2 >= (max_dim or 0):
            groups = _build_groups(rows, representatives, links)
            return VectorGroups(
                groups, recall, settings.overlap, assigned.select("id", "cells")
            )
        discard(assigned, links)
        settings = replace(settings, overlap=_WIDENING_FACTOR * settings.overlap)


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, **options
) -> DataFrame:
    """Link ``vec_id, embedding`` rows whose float64 cosine similarity is at least ``threshold``.

    Returns one row per id with ``n_links`` (number of directly linked vectors), ``component_id``
    (lowest id in its connected component) and ``kept`` (whether it has that lowest id). ``options``
    are passed to ``group_vectors``; by default the audit requires 99% recall.

    A vector that is null, empty or zero, contains a null or non-finite value, or has a null id has
    no links and is kept. Only vectors of the same dimension are linked. For duplicate ids, the
    first valid vector in sort order is used. Other columns are dropped, and empty input produces
    an empty result.
    """
    return group_vectors(vectors, threshold, **options).groups
