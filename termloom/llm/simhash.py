"""Group near-duplicate texts by the Hamming distance between their 64-bit SimHash fingerprints.

Fingerprints within distance ``d`` match in at least ``8 - d`` of their eight bytes. An inverted
index from byte position and value to fingerprints counts the matching bytes of each pair. Pairs
that reach this threshold are verified by computing the exact distance.

A single global index would put 1/256 of the corpus in each posting list. However, one half of the
fingerprint must contain at least half of a pair's matching bytes, so the index can be partitioned
into *cells* by every such byte combination without missing a match. Identical fingerprints are
deduplicated first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, xxhash64

from termloom.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from termloom.llm.selection import row_key, replicate_rows_by_key
from termloom.llm.texts import (
    WordBatch,
    iter_text_pieces,
    text_or_empty,
    with_computed_columns,
)
from termloom.llm.tiles import UnionFind, group_by_tile
from termloom.operators.graphs import connected_components
from termloom.operators.skew import salted_join
from termloom.workspace import materialize

SEED = 42
SLICE_ROWS = 1024

_POSTINGS_BATCH_SIZE = 1 << 20
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
_FINGERPRINT_BATCH_SIZE = 4096


def _compute_bit_votes(
    texts: pa.Array, shingle_words: int, is_first_chunk: bool
) -> np.ndarray:
    """Return, per text and bit, the number of shingle hashes with a 1 minus those with a 0."""
    words = WordBatch(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, (n_words > 0) & is_first_chunk)
    rows = parent_indices(lengths_to_offsets(n_shingles))
    first_words = concat_ranges(words.bounds[:-1], n_shingles)
    data, offsets = words.spaced()
    starts = offsets[first_words].tolist()
    ends = (
        offsets[np.minimum(first_words + shingle_words, words.bounds[rows + 1])] - 1
    ).tolist()
    data, digest = data.tobytes(), xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(data[start:end], SEED) for start, end in zip(starts, ends)], "<u8"
    )

    bit_counts = [
        np.bincount(rows * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return 2 * np.hstack(bit_counts) - n_shingles[:, None]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    chunks = enumerate(iter_text_pieces(texts, overlap=shingle_words - 1))
    votes = sum(_compute_bit_votes(chunk, shingle_words, i == 0) for i, chunk in chunks)
    return np.packbits(votes > 0, bitorder="little").view("<i8")


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add the SimHash ``fingerprint``, a long with the bits set in over half of the shingle hashes.

    A shingle is ``shingle_words`` consecutive words (or all words of a shorter text), lowercased
    for ASCII only, joined with single spaces and hashed with XXH64. Null texts and texts without
    words get 0. Very long texts are hashed in full, in chunks of bounded size.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batches(batches):
        for texts in batches:
            for start in range(0, len(texts), _FINGERPRINT_BATCH_SIZE):
                batch = texts[start : start + _FINGERPRINT_BATCH_SIZE]
                yield {"fingerprint": _compute_fingerprints(batch, shingle_words)}

    return with_computed_columns(
        docs, text_or_empty("text"), "fingerprint long", fingerprint_batches
    )


def cell_masks(max_distance: int) -> list[int]:
    """Return byte masks, as signed longs, such that near-duplicates match under at least one."""
    n_bytes = (8 - max_distance + 1) // 2
    return [
        int.from_bytes(bytes(255 * (i in positions) for i in range(8)), signed=True)
        for half in (range(4), range(4, 8))
        for positions in combinations(half, n_bytes)
    ]


def _iter_candidate_pairs(
    tiles: pa.Table, min_shared: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row pairs within a tile that share at least ``min_shared`` bytes."""
    values, masks = (
        tiles[name].to_numpy().view(np.uint8).reshape(-1, 8)
        for name in ("fingerprint", "mask")
    )
    tile_ids = np.unique(tiles["tile"].to_numpy(), return_inverse=True)[1]
    # Masked bytes are identical within a cell, so only the other bytes need postings.
    shared_in_cell = np.count_nonzero(masks, axis=1)
    rows, positions = np.nonzero(masks == 0)
    sides = tiles["side"].to_numpy()[rows]
    keys = (
        (tile_ids[rows] * 8 + positions) * 256 + values[rows, positions]
    ) * 4 + sides
    order = np.argsort(keys, kind="stable")
    index = keys[order]
    postings = rows[order]
    ranks = np.argsort(order)

    probe_keys = keys - 2 * sides
    starts = np.where(sides == 0, ranks + 1, np.searchsorted(index, probe_keys))
    n_matches = np.where(
        sides == 1, 0, np.searchsorted(index, probe_keys, "right") - starts
    )
    bounds = lengths_to_offsets(8 - shared_in_cell)
    for probes in bounded_slices(
        np.add.reduceat(n_matches, bounds[:-1]), _POSTINGS_BATCH_SIZE
    ):
        batch = slice(bounds[probes.start], bounds[probes.stop])
        matches = postings[concat_ranges(starts[batch], n_matches[batch])]
        hits = np.sort(np.repeat(rows[batch], n_matches[batch]) << 32 | matches)
        pair_starts = np.flatnonzero(run_start_mask(hits))
        n_shared = (
            np.diff(pair_starts, append=len(hits))
            + shared_in_cell[hits[pair_starts] >> 32]
        )
        candidates = hits[pair_starts[n_shared >= min_shared]]
        yield candidates >> 32, candidates & 0xFFFFFFFF


def _spanning_links(tiles: pa.Table, max_distance: int) -> pa.Table:
    fingerprints = tiles["fingerprint"].to_numpy()
    union_find = UnionFind(len(tiles))
    for left, right in _iter_candidate_pairs(tiles, 8 - max_distance):
        diff_bits = (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
        is_match = np.bitwise_count(diff_bits) <= max_distance
        union_find.link(left[is_match], right[is_match])
    roots = fingerprints[union_find.roots]
    return pa.table({"fingerprint": fingerprints, "root": roots}).filter(
        fingerprints != roots
    )


def link_fingerprints(
    df: DataFrame, max_distance: int = 3, *, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Label materialized ``doc_id, fingerprint`` rows with their connected component.

    ``component_id`` is the component's minimum id and ``root`` its minimum fingerprint. Cells with
    more than ``slice_rows`` fingerprints are tiled, which does not affect the result.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be between 0 and 6")
    fingerprints = materialize(
        df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("n")
        )
    )
    masks = lit(cell_masks(max_distance)).cast("array<long>")
    cell = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    members = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    members = members.withColumns({"cell": cell, "clique": lit(None).cast("long")})
    links = group_by_tile(
        members, "fingerprint", slice_rows, 4 * slice_rows
    ).applyInArrow(
        lambda tiles: _spanning_links(tiles, max_distance),
        "fingerprint long, root long",
    )
    roots = connected_components(materialize(links)).toDF("fingerprint", "root")
    fingerprints = fingerprints.join(roots, "fingerprint", "left")
    fingerprints = materialize(
        fingerprints.withColumn("root", coalesce("root", "fingerprint"))
    )
    components = fingerprints.groupBy("root").agg(
        F.min("first_id").alias("component_id"), count("*").alias("n_classes")
    )
    labeled = salted_join(
        fingerprints, components, ["root"], salt_by="fingerprint", size="n_classes"
    )
    joined = salted_join(
        df, labeled, ["fingerprint"], salt_by="doc_id", size="n", sizes=fingerprints
    )
    return joined.select(*df.columns, "component_id", "root")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every ``doc_id, text`` row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is labeled with its minimum id, which is null only if all its ids are null. Null texts and texts
    without words have fingerprint 0 and are linked as usual. Very long texts are hashed in full,
    in chunks. Duplicate rows are preserved and other columns are dropped. Empty input returns an
    empty DataFrame.
    """
    fingerprints = with_fingerprint(docs.select("doc_id", "text"), shingle_words).drop(
        "text"
    )
    return link_fingerprints(materialize(fingerprints), max_distance).drop("root")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing one with the minimum id.

    All columns are preserved. See ``near_duplicate_groups`` for edge cases and long texts.
    """
    key = row_key("text")
    fingerprints = with_fingerprint(
        docs.select(key, "doc_id", "text"), shingle_words
    ).drop("text")
    groups = link_fingerprints(materialize(fingerprints), max_distance).groupBy("root")
    return replicate_rows_by_key(
        docs, key, groups.agg(F.min("key").alias("key"), lit(1).alias("copies"))
    )
