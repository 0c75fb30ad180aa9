"""Mine (anchor, positive, hard negative) triples for contrastive training.

Vectors are quantised to integers and scored exactly with ``residues``, so ties and window
boundaries are deterministic across machines. A negative must score within a window below its
positive: higher scores are likely mislabelled, and lower scores give no training signal.

Anchors are block cross-joined with all rows twice: first to find their positives, then to find the
negatives in each positive's window. Each task emits only its top candidates per anchor, so the full
score matrix is never stored or shuffled. The cost is O(anchors * rows).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    floor,
    isnotnull,
    lit,
    struct,
    transform,
)

from termloom.llm.arrays import distinct, lengths_to_offsets
from termloom.llm.residues import inner_products, select_primes, to_residues
from termloom.llm.tiles import BLOCK_ROWS, block_cross_join
from termloom.operators.skew import top_k
from termloom.workspace import materialize

_STRIP_SCORES = 1 << 18  # scores per batch, sized to fit in the CPU cache
_PILOT_SAMPLE_DIVISOR = 8  # sample every Nth row to set the minimum candidate score
_EXCLUDED_SCORE = np.iinfo(np.int64).min
_MAX_SQUARED_NORM = 9e18

_POSITIVES_SCHEMA = "id long, other long, score long"
_TRIPLES_SCHEMA = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack vectors into a matrix, truncating or zero-padding each to ``width`` components."""
    vectors = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


class _Tile:
    """A block of anchors and a block of rows, with integer-encoded labels and residue vectors."""

    def __init__(self, anchors: pa.Table, rows: pa.Table):
        self.anchor_ids = anchors["id"].to_numpy()
        self.row_ids = rows["id"].to_numpy()
        _, labels = distinct(
            pa.concat_arrays([*rows["label"].chunks, *anchors["label"].chunks])
        )
        self.row_labels, self.anchor_labels = np.split(labels, [len(rows)])

        vectors = [table["vector"].combine_chunks() for table in (anchors, rows)]
        width = max(
            1, min(int(array.value_lengths().to_numpy().max()) for array in vectors)
        )
        matrices = [_to_padded_matrix(array, width) for array in vectors]
        self._primes = select_primes(*matrices)
        self._anchors, self._rows = (
            to_residues(matrix, self._primes) for matrix in matrices
        )

    def strips(self) -> Iterator[np.ndarray]:
        """Return batches of anchor indices, sorted by label."""
        order = np.argsort(self.anchor_labels)
        batch_size = max(16, _STRIP_SCORES // len(self.row_ids))
        return (
            order[start : start + batch_size]
            for start in range(0, len(order), batch_size)
        )

    def scores(self, batch: np.ndarray, rows: slice = slice(None)) -> np.ndarray:
        return inner_products(
            self._anchors[:, batch], self._rows[:, rows], self._primes
        )


def _top_k_indices(
    scores: np.ndarray, mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` scores within ``mask``, leftmost first on ties."""
    remaining = np.where(mask, scores, _EXCLUDED_SCORE)
    row_idx = np.arange(len(scores))
    indices = [np.zeros((2, 0), np.int64)]
    for _ in range(min(k, scores.shape[1])):
        col_idx = remaining.argmax(axis=1)
        indices.append(
            np.stack([row_idx, col_idx])[
                :, remaining[row_idx, col_idx] > _EXCLUDED_SCORE
            ]
        )
        remaining[row_idx, col_idx] = _EXCLUDED_SCORE
    return tuple(np.hstack(indices))


def _find_positives(
    anchors: pa.Table, rows: pa.Table, k: int
) -> Iterator[list[np.ndarray]]:
    tile = _Tile(anchors, rows.sort_by([("label", "ascending"), ("id", "ascending")]))
    for batch in tile.strips():
        ids = tile.anchor_ids[batch]
        labels = tile.anchor_labels[batch]
        label_slice = slice(
            *np.searchsorted(tile.row_labels, [labels[0], labels[-1] + 1])
        )
        scores = tile.scores(batch, label_slice)
        candidate_ids = tile.row_ids[label_slice]
        is_positive = (labels[:, None] == tile.row_labels[label_slice]) & (
            ids[:, None] != candidate_ids
        )
        row_idx, col_idx = _top_k_indices(scores, is_positive, k)
        yield [ids[row_idx], candidate_ids[col_idx], scores[row_idx, col_idx]]


def _floor_percent(scores: np.ndarray, percent: int) -> np.ndarray:
    """Compute ``floor(percent * scores / 100)`` exactly and without overflow."""
    quotient, remainder = np.divmod(scores, 100)
    return percent * quotient + percent * remainder // 100


def _candidate_columns(
    scores: np.ndarray, is_negative: np.ndarray, upper_bounds: np.ndarray, k: int
) -> np.ndarray:
    """Return the columns that may be in the top ``k`` of a window ending at or above the bound.

    Given any ``k`` negatives at or below a row's upper bound, all lower scores can be pruned:
    either those ``k`` are in the window and outrank them, or the lower scores are below it too.
    """
    sample = scores[:, ::_PILOT_SAMPLE_DIVISOR]
    sample_is_negative = is_negative[:, ::_PILOT_SAMPLE_DIVISOR]
    if sample.shape[1] < k:
        return np.arange(scores.shape[1])
    eligible = np.where(
        sample_is_negative & (sample <= upper_bounds[:, None]), sample, _EXCLUDED_SCORE
    )
    thresholds = np.partition(eligible, -k, axis=1)[:, -k, None]
    return np.flatnonzero((is_negative & (scores >= thresholds)).any(axis=0))


def _find_negatives(
    anchors: pa.Table, rows: pa.Table, k: int, window: tuple[int, int]
) -> Iterator[list[np.ndarray]]:
    tile = _Tile(anchors, rows.sort_by("id"))
    positives = anchors["positives"].combine_chunks()
    n_positives = positives.value_lengths().to_numpy()
    offsets = lengths_to_offsets(n_positives)
    positive_ids, positive_scores = (
        field.to_numpy() for field in positives.flatten().flatten()
    )
    lows = -_floor_percent(-positive_scores, window[0])
    highs = _floor_percent(positive_scores, window[1])
    upper_bounds = np.minimum.reduceat(highs, offsets[:-1])

    for batch in tile.strips():
        scores = tile.scores(batch)
        is_negative = tile.anchor_labels[batch, None] != tile.row_labels
        candidates = _candidate_columns(scores, is_negative, upper_bounds[batch], k)
        scores = scores.take(candidates, axis=1)
        is_negative = is_negative.take(candidates, axis=1)
        for i in range(n_positives[batch].max()):
            has_positive = i < n_positives[batch]
            positive_idx = offsets[batch] + i * has_positive
            in_window = (lows[positive_idx, None] <= scores) & (
                scores <= highs[positive_idx, None]
            )
            row_idx, col_idx = _top_k_indices(
                scores, in_window & is_negative & has_positive[:, None], k
            )
            yield [
                tile.anchor_ids[batch[row_idx]],
                positive_ids[positive_idx[row_idx]],
                tile.row_ids[candidates[col_idx]],
                positive_scores[positive_idx[row_idx]],
                scores[row_idx, col_idx],
            ]


def quantise(vectors: DataFrame, is_anchor: Column, scale: float) -> DataFrame:
    """Quantise valid rows and deduplicate by id, returning ``id, label, vector, is_anchor``."""
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # A null component makes this sum null, and a non-finite one makes it exceed the limit.
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2)
    is_valid = (
        isnotnull("vec_id") & isnotnull("label") & (squared_norm < _MAX_SQUARED_NORM)
    )
    row = struct("label", transform(scaled, lambda x: floor(x)), is_anchor)
    return (
        vectors.filter(is_valid)
        .groupBy(col("vec_id").cast("long").alias("id"))
        .agg(F.min(row).alias("row"))
        .select("id", "row.*")
        .toDF("id", "label", "vector", "is_anchor")
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    n_positives: int = 5,
    n_negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: float = 256,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Mine triples for the ``vec_id, embedding, label`` rows that satisfy ``is_anchor``.

    Each component ``x`` becomes ``floor(scale * x)``, and a row's score is its inner product with
    the anchor. Rows are ranked by descending score, then ascending id. An anchor's positives are
    the top ``n_positives`` other rows with the same label. For each positive, the negatives are
    the top ``n_negatives`` rows with a different label that score within ``window``, an inclusive
    percentage range of the positive's score. A positive scoring below zero therefore has none.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, with a
    1-based ``rank``. ``block_rows`` controls task size and does not affect the result.

    A row is dropped if its id, label or vector is null, if a component is null or non-finite, or
    if its squared norm would overflow 64 bits. Short or empty vectors are zero-padded. For
    duplicate ids, the smallest row by label and vector is kept; identical vectors with different
    ids are all kept. Other columns are not returned, and empty input gives empty output.
    """
    if not 0 <= window[0] <= window[1] <= 100 or min(n_positives, n_negatives) < 1:
        raise ValueError(
            "the window must lie within 0 to 100, and the counts be positive"
        )
    quantised = materialize(quantise(vectors, is_anchor, scale))
    rows = quantised.drop("is_anchor")
    anchors = quantised.filter("is_anchor").drop("is_anchor")

    def find_block_positives(anchor_block, row_block):
        return _find_positives(anchor_block, row_block, n_positives)

    def find_block_negatives(anchor_block, row_block):
        return _find_negatives(anchor_block, row_block, n_negatives, window)

    candidates = block_cross_join(
        anchors, rows, find_block_positives, _POSITIVES_SCHEMA, block_rows
    )
    positives = (
        top_k(candidates, ["id"], [desc("score"), "other"], n_positives)
        .groupBy("id")
        .agg(collect_list(struct("other", "score")).alias("positives"))
    )
    anchors = materialize(anchors.join(positives, "id"))
    candidates = block_cross_join(
        anchors, rows, find_block_negatives, _TRIPLES_SCHEMA, block_rows
    )
    pair_keys = ["anchor_id", "positive_id"]
    order_by = [desc("negative_score"), "negative_id"]
    return top_k(candidates, pair_keys, order_by, n_negatives).select(
        *pair_keys,
        col("place").alias("rank"),
        "negative_id",
        "positive_score",
        "negative_score",
    )
