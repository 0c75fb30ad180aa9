"""Assign vectors to the cells of a spherical k-means tree.

The tree gains a level whenever the corpus grows by the branching factor. Each node is fitted in one
task on a bounded sample of its vectors, and every vector is assigned. Centroids are shuffled as
rows; nothing is collected or broadcast.

A vector is also assigned to cells whose boundaries lie within a margin of it. With a margin of half
the threshold angle, two linked vectors would always share a cell, but in high dimensions nearly
every boundary is that close. However, only about ``1 / sqrt(dimensions)`` of the distance between
two linked vectors projects onto any one boundary's normal. The margin is ``overlap`` standard
deviations of that projection.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from termloom.llm.arrays import to_list_array
from termloom.operators.skew import salted_join
from termloom.workspace import discard, materialize, replace_materialized

_ASSIGN_BATCH_ROWS = 8192
_TOLERANCE = 1e-6  # allows for floating-point error in angles
_VECTOR_COLUMNS = ("id", "weight", "embedding")
_CANDIDATE_CELLS_SCHEMA = "array<struct<angle: double, parent: long, centre: long>>"


@dataclass(frozen=True)
class CellSettings:
    """Settings for assigning vectors to cells."""

    #: Target number of vectors per cell, counting each vector only in its nearest cell.
    cell_rows: int = 256
    #: Average number of children per tree node.
    branching: int = 256
    #: Number of vectors sampled per centroid when fitting a node.
    sample_rows: int = 32
    iterations: int = 8
    #: Margin around a cell, in standard deviations. No links are missed at values of
    #: ``sqrt(dimensions)`` or more.
    overlap: float = 2.0


def normalize_embeddings(table: pa.Table) -> np.ndarray:
    """Return the ``embedding`` column as L2-normalised float64 rows. Dimensions must all match."""
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    rows = values.astype(np.float64).reshape(len(table), -1)
    rows /= np.abs(rows).max(
        axis=1, keepdims=True
    )  # avoid overflow and underflow when squaring
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(
    points: np.ndarray, k: int, iterations: int, max_cosine: float
) -> np.ndarray:
    """Fit up to ``k`` unit-norm centroids, initialised from the first ``k`` points.

    Centroids whose cosine similarity reaches ``max_cosine`` are merged. Otherwise a dense group of
    near-duplicates would attract many centroids, and most of its links would cross cell boundaries.
    """

    def deduplicate(centroids):
        return centroids[
            ~np.tril(centroids @ centroids.T >= max_cosine, -1).any(axis=1)
        ]

    centroids = deduplicate(points[:k])
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = deduplicate(np.divide(sums, norms, out=centroids, where=norms > 0))
    return centroids


def _is_within_margin(
    cosines: np.ndarray, centroids: np.ndarray, threshold: float, overlap: float
) -> np.ndarray:
    """Return whether each cell's boundary with a vector's nearest cell lies within the margin."""
    distances = np.sqrt((2 - 2 * centroids @ centroids.T).clip(0))
    scale = min(1, overlap / math.sqrt(centroids.shape[1]))
    margins = scale * math.sin(math.acos(threshold) / 2) * distances + _TOLERANCE
    return (
        cosines.max(axis=1, keepdims=True) - cosines <= margins[cosines.argmax(axis=1)]
    )


def _split(members: DataFrame, threshold: float, settings: CellSettings) -> DataFrame:
    """Split each cell into up to ``k`` children; list each member's candidates in ``choices``."""

    def fit_centroids(sample):
        k = sample["k"][0].as_py()
        points = normalize_embeddings(sample.sort_by("lot"))
        centroids = spherical_kmeans(points, k, settings.iterations, threshold)
        return sample.select(["cell", "n_parts"])[:1].append_column(
            "centres", [[centroids.ravel()]]
        )

    def assign_candidates(rows, fitted):
        if not len(rows):
            row_idx = angles = centroid_idx = np.zeros(0, np.int64)
        else:
            points = normalize_embeddings(rows)
            centroids = (
                fitted["centres"][0].values.to_numpy().reshape(-1, points.shape[1])
            )
            cosines = points @ centroids.T
            row_idx, centroid_idx = np.nonzero(
                _is_within_margin(cosines, centroids, threshold, settings.overlap)
            )
            angles = np.arccos(cosines[row_idx, centroid_idx].clip(-1, 1))
        candidates = pa.StructArray.from_arrays(
            [angles.astype(float), rows["cell"].to_numpy()[row_idx], centroid_idx],
            ["angle", "parent", "centre"],
        )
        candidates = to_list_array(
            candidates, np.searchsorted(row_idx, np.arange(len(rows) + 1))
        )
        return rows.select(_VECTOR_COLUMNS).append_column("choices", candidates)

    is_sampled = pmod("lot", "count") < col("k") * settings.sample_rows
    centroids = (
        members.filter(is_sampled | (col("id") == col("first_id")))
        .groupBy("cell")
        .applyInArrow(fit_centroids, "cell long, n_parts long, centres array<double>")
        .withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
    )
    vectors = members.select(*_VECTOR_COLUMNS)
    salted = members.select(
        *_VECTOR_COLUMNS, "cell", pmod("lot", "n_parts").alias("part")
    )
    return (
        salted.groupBy("cell", "part")
        .cogroup(centroids.groupBy("cell", "part"))
        .applyInArrow(
            assign_candidates,
            f"{vectors.schema.toDDL()}, choices {_CANDIDATE_CELLS_SCHEMA}",
        )
    )


def assign_cells(
    vectors: DataFrame, threshold: float, settings: CellSettings
) -> DataFrame:
    """Add ``cells`` and ``clique`` columns to materialized ``id, weight, embedding`` rows.

    ``cells`` lists every cell within the margin, nearest first. Vectors of different dimensions
    never share a cell. ``clique`` identifies the nearest centroid if the vector is within half the
    threshold angle of it; any two vectors in the same clique are linked.
    """
    n_cells = max(1.0, vectors.count() / settings.cell_rows)
    n_levels = max(1, math.ceil(math.log(n_cells, settings.branching)))
    sorted_candidates = sort_array(flatten(collect_list("choices")))
    nearest = col("choices")[0]
    cells = transform("choices", lambda c: xxhash64(c.parent, c.centre)).alias("cells")
    in_clique = nearest.angle < math.acos(threshold) / 2 - _TOLERANCE
    clique = when(in_clique, xxhash64(nearest.parent, nearest.centre))

    assigned = vectors.withColumn("cells", array(size("embedding").cast("long")))
    for level in range(1, n_levels + 1):
        child_rows = settings.cell_rows * n_cells ** (1 - level / n_levels)
        members = assigned.select("*", posexplode("cells").alias("probe", "cell")).drop(
            "cells"
        )
        k = ceil(count_if(col("probe") == 0) / child_rows)
        nodes = materialize(
            members.groupBy("cell").agg(
                count("*").alias("count"),
                F.min("id").alias("first_id"),
                ceil(count("*") / _ASSIGN_BATCH_ROWS).alias("n_parts"),
                least(greatest(k, lit(1)), lit(2 * settings.branching)).alias("k"),
            )
        )
        members = salted_join(members, nodes, ["cell"], salt_by="id", size="count")
        candidates = _split(
            members.withColumn("lot", xxhash64("id", "cell")), threshold, settings
        )
        merged = candidates.groupBy(*_VECTOR_COLUMNS).agg(
            sorted_candidates.alias("choices")
        )
        assigned = replace_materialized(
            assigned, merged.select(*_VECTOR_COLUMNS, cells, clique.alias("clique"))
        )
        discard(nodes)
    return assigned
