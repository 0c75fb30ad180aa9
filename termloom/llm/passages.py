"""Find repeated windows across a corpus by shuffling all their occurrences to the same shard.

A text index only finds repeats within the text it covers, and a corpus is far too large for a
single index. Documents are therefore hash-partitioned into *blocks*, and their windows are
partitioned by content into *shards*:

1. A window's *anchor* (its minimizer) is the minimum hash of its half-length substrings. Equal
   windows have equal anchors, and adjacent windows usually share one. A run of windows with the
   same anchor is a *passage*.
2. Blocks exchange their anchors. A passage whose anchor is unique in the corpus cannot contain a
   repeat and is not shuffled.
3. Every other passage is sent to its anchor's shard. The shard indexes the passage text and reports
   whether each window also occurs earlier. Hashes are only used for routing, never for matching.
4. Each block converts the responses into document spans.

A block sends a passage at most twice, no matter how many of its documents contain it. Text shared
by all documents thus costs a shard two entries per block, as in a partial aggregation. That does
not prevent skew from a common phrase in varying contexts, whose passages all differ but share an
anchor. The exchange detects these *hot* anchors, and their windows are routed individually by
window hash. Work and shuffle size are linear in the corpus size, and every step is deterministic,
so failed tasks can be retried safely.

A text that would fill much of a block is split into ``long_texts`` pieces and spread across blocks.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termloom.llm.arrays import (
    distinct,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    pack_strings,
    concat_ranges,
    polynomial_hashes,
    run_start_mask,
    mix_hash64,
    unpack_strings,
)
from termloom.llm.long_texts import TextSplitter, split_into_pieces, merge_piece_results

BLOCK_BYTES = 4 << 20
SPANS_SCHEMA = "array<struct<start: long, end: long>>"

_MAX_WINDOWS = 64  # per passage, so that its repeat bitmask fits in one long
_CACHED_UNITS = (
    1 << 15
)  # units hashed per chunk, which keeps temporary arrays in the CPU cache
_TEXTS_PER_BLOCK, _PIECES_PER_BLOCK = (
    4,
    16,
)  # minimums; longer texts are split into pieces
_ROW_BYTES = 32  # per-row overhead, excluding the text
_MAX_DOC_ID = np.iinfo(np.int64).max
_HOT_TAG_BYTES = (
    256  # an anchor is hot above one passage per this many bytes of block size
)
_HOT_TAG_SAMPLES = (
    64  # target number of sampled passages for an anchor at the hot threshold
)

_ANCHORS_SCHEMA = "shard int, block int, tags array<int>, drawn array<long>"
_SHARED_ANCHORS_SCHEMA = "shard int, block int, tags array<int>, crowded array<int>"
_PASSAGES_SCHEMA = "shard int, block int, texts binary, sizes array<int>, doc_ids array<long>, places array<int>"
_RESPONSES_SCHEMA = "shard int, block int, repeated array<long>"


class PassageOccurrences(NamedTuple):
    """Passages and their locations. The text of occurrence ``i`` is ``texts[kinds[i]]``.

    Locations are ordered by document (``doc_ids``), then by position (``places``). Occurrences are
    sorted by text index (``kinds``) and location; ``earliest`` holds each text's first occurrence.
    """

    texts: pa.Array
    kinds: np.ndarray
    doc_ids: np.ndarray
    places: np.ndarray
    earliest: np.ndarray


def fold(
    texts: pa.Array, doc_ids: np.ndarray, positions: np.ndarray
) -> tuple[PassageOccurrences, np.ndarray]:
    """Deduplicate each passage to its first two occurrences; the second represents all later ones.

    Also returns the index of the representative occurrence for each input passage.
    """
    texts, text_ids = distinct(texts)
    order = np.lexsort((positions, doc_ids, text_ids))
    text_ids = text_ids[order]
    doc_ids = doc_ids[order]
    positions = positions[order]
    is_new_text = run_start_mask(text_ids)
    is_new_location = run_start_mask(text_ids, doc_ids, positions)
    location_ranks = np.cumsum(is_new_location)
    keep_mask = is_new_location & (
        location_ranks - location_ranks[is_new_text][text_ids] < 2
    )
    representatives = np.empty_like(order)
    representatives[order] = np.cumsum(keep_mask) - 1
    earliest = np.flatnonzero(is_new_text[keep_mask])
    return (
        PassageOccurrences(
            texts,
            text_ids[keep_mask],
            doc_ids[keep_mask],
            positions[keep_mask],
            earliest,
        ),
        representatives,
    )


class UnitSequence(ABC):
    """A block's texts as one sequence of bytes or words; text ``i`` starts at ``bounds[i]``."""

    #: Whether an earlier occurrence in the same document makes a window a repeat.
    repeats_within_documents: bool
    #: Output schema of ``describe``: the unit count, then the columns for the retained units.
    schema: str
    cutter: TextSplitter
    bounds: np.ndarray

    @abstractmethod
    def __init__(self, texts: pa.Array):
        """Split ``texts`` into units."""

    @abstractmethod
    def codes(self) -> np.ndarray:
        """Return an unsigned integer code per unit. Equal units have equal codes."""

    @abstractmethod
    def passages(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Encode unit ranges as byte strings that are equal if and only if their units are."""

    @abstractmethod
    def describe(self, starts: np.ndarray, ends: np.ndarray) -> dict:
        """Build the result columns from the sorted, disjoint unit ranges to remove."""

    @staticmethod
    @abstractmethod
    def judge(
        occurrences: PassageOccurrences, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each window also occurs earlier, and the window count per occurrence."""


def remove_byte_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove sorted, disjoint ranges from packed byte strings. Each must lie within one string."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    return pack_strings(
        data[keep_mask],
        offsets - lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)],
    )


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        values = combine(values[:-step], values[step:])
        covered_width += step
    return values


def _anchors(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether it is the hash of the window's last n-gram."""
    ngram_size = (window + 1) // 2
    n_windows = max(0, len(codes) - window + 1)
    anchors = np.empty(n_windows, np.uint64)
    anchor_at_end = np.empty(n_windows, bool)
    for start in range(0, n_windows, _CACHED_UNITS):
        chunk = slice(start, start + _CACHED_UNITS)
        chunk_codes = codes[start : chunk.stop + window - 1].astype(np.uint64)
        ngram_hashes = _rolling_reduce(
            chunk_codes, ngram_size, lambda left, right: mix_hash64(left) + right
        )
        anchors[chunk] = _rolling_reduce(
            ngram_hashes, window - ngram_size + 1, np.minimum
        )
        anchor_at_end[chunk] = anchors[chunk] == ngram_hashes[window - ngram_size :]
    return anchors, anchor_at_end


def _list_values(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy()


def _list_lengths(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().value_lengths().to_numpy()


def _keys(table: pa.Table, tag_column: str) -> np.ndarray:
    shards = np.repeat(
        table["shard"].to_numpy().astype(np.int64), _list_lengths(table, tag_column)
    )
    return shards << 32 | _list_values(table, tag_column).view(np.uint32)


class _PassageRequests(NamedTuple):
    """Occurrences a block sends (``copies``), sorted by ``keys``, with a mapping to its passages.

    Candidate passage ``suspects[i]`` uses the response to request ``asked_as[i]``. Request ``j`` is
    split into ``n_parts[j]`` parts, and ``copy_of_part`` maps each part to its occurrence.
    """

    copies: PassageOccurrences
    keys: np.ndarray
    suspects: np.ndarray
    asked_as: np.ndarray
    n_parts: np.ndarray
    copy_of_part: np.ndarray

    def masks(self, occurrence_masks: np.ndarray) -> np.ndarray:
        """Combine per-occurrence bitmasks into a bitmask of repeated windows per candidate."""
        part_masks = occurrence_masks[self.copy_of_part] << concat_ranges(
            0, self.n_parts
        )
        return np.bitwise_or.reduceat(
            part_masks, lengths_to_offsets(self.n_parts)[:-1]
        )[self.asked_as]


class _Block:
    """A block of documents and their passages. A passage key packs a shard ID and a 32-bit tag."""

    def __init__(
        self, docs: pa.Table, units_cls: type[UnitSequence], window: int, n_shards: int
    ):
        self.docs = docs.sort_by([(name, "ascending") for name in docs.column_names])
        self.units = units_cls(self.docs["text"].combine_chunks())
        self.window = window
        self.codes = self.units.codes()
        self.n_shards = n_shards
        bounds, (anchors, anchor_at_end) = self.units.bounds, _anchors(
            self.codes, window
        )

        # Windows that cross a text boundary form separate runs, which are dropped.
        is_boundary = np.append(run_start_mask(anchors), True)
        is_boundary[
            np.clip(np.concatenate([bounds, bounds - window + 1]), 0, len(anchors))
        ] = True
        edges = np.flatnonzero(is_boundary)
        rows = np.searchsorted(bounds, edges[:-1], "right") - 1
        n_parts = -(-np.diff(edges) // _MAX_WINDOWS) * (
            edges[:-1] + window <= bounds[rows + 1]
        )
        run_ids = np.repeat(np.arange(len(rows)), n_parts)

        self.rows = rows[run_ids]
        self.starts = edges[run_ids] + concat_ranges(0, n_parts) * _MAX_WINDOWS
        self.n_windows = np.minimum(edges[run_ids + 1] - self.starts, _MAX_WINDOWS)
        self.keys = self._keys_of(anchors[self.starts])
        # In periodic text, a passage contains its anchor more than once and may repeat itself.
        recurrences = np.flatnonzero(anchor_at_end & ~is_boundary[:-1])
        n_before_start, n_before_end = np.searchsorted(
            recurrences, [self.starts, self.starts + self.n_windows]
        )
        self.periodic = n_before_end > n_before_start

    def _places(self, positions: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Convert block-relative unit positions in the given rows to document-relative ones."""
        return positions - self.units.bounds[rows]

    def _keys_of(self, hashes: np.ndarray) -> np.ndarray:
        return (mix_hash64(hashes) % np.uint64(self.n_shards << 32)).astype(np.int64)

    def _addresses(self, sorted_keys: np.ndarray) -> tuple[dict, np.ndarray]:
        """Return routing columns with one row per target shard, and each shard's key offset."""
        shard_starts = np.flatnonzero(run_start_mask(sorted_keys >> 32))
        block_ids = np.full(len(shard_starts), self.docs["block"][0].as_py(), np.int32)
        offsets = np.append(shard_starts, len(sorted_keys))
        return {
            "shard": (sorted_keys[shard_starts] >> 32).astype(np.int32),
            "block": block_ids,
        }, offsets

    def _fold(
        self, starts: np.ndarray, n_windows: np.ndarray
    ) -> tuple[PassageOccurrences, np.ndarray]:
        rows = np.searchsorted(self.units.bounds, starts, "right") - 1
        texts = self.units.passages(starts, n_windows + self.window - 1)
        doc_ids = self.docs["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[rows]
        positions = self._places(starts, rows) * self.units.repeats_within_documents
        return fold(texts, doc_ids, positions)

    def _suspects(self, shared_anchors: pa.Table) -> np.ndarray:
        """Return the indices of candidate passages, whose anchor recurs in any block."""
        order = np.argsort(self.keys)
        keys = self.keys[order]
        is_candidate = ~run_start_mask(keys)
        is_candidate |= np.roll(is_candidate, -1) | self.periodic[order]
        is_candidate[np.searchsorted(keys, _keys(shared_anchors, "tags"))] = True
        return np.sort(order[is_candidate])

    def _questions(self, shared_anchors: pa.Table) -> _PassageRequests:
        candidates = self._suspects(shared_anchors)
        is_hot = np.isin(self.keys, _keys(shared_anchors, "crowded"))
        # Deduplicate hot passages before splitting them, or duplicates would inflate the block.
        hot_indices = np.flatnonzero(is_hot)
        representatives = np.arange(len(self.keys))
        if len(hot_indices):
            _, occurrence_ids = self._fold(
                self.starts[hot_indices], self.n_windows[hot_indices]
            )
            representatives[hot_indices] = hot_indices[
                np.unique(occurrence_ids, return_index=True)[1][occurrence_ids]
            ]
        requested, request_indices = np.unique(
            representatives[candidates], return_inverse=True
        )

        n_parts = np.where(is_hot[requested], self.n_windows[requested], 1)
        part_to_passage = requested[parent_indices(lengths_to_offsets(n_parts))]
        starts = concat_ranges(self.starts[requested], n_parts)
        keys = self.keys[part_to_passage]
        is_hot_part = is_hot[part_to_passage]
        if len(hot_indices):
            keys[is_hot_part] = self._keys_of(
                polynomial_hashes(self.codes, starts[is_hot_part], self.window)
            )

        order = np.argsort(keys, kind="stable")
        n_windows = np.where(is_hot_part, 1, self.n_windows[part_to_passage])
        occurrences, occurrence_ids = self._fold(starts[order], n_windows[order])
        part_to_occurrence = np.empty_like(order)
        occurrence_keys = np.empty(len(occurrences.kinds), np.int64)
        part_to_occurrence[order], occurrence_keys[occurrence_ids] = (
            occurrence_ids,
            keys[order],
        )
        return _PassageRequests(
            occurrences,
            occurrence_keys,
            candidates,
            request_indices,
            n_parts,
            part_to_occurrence,
        )

    def anchors(self, sample_interval: int) -> pa.Table:
        """Return the block's distinct anchors, one row per shard.

        ``drawn`` is a random sample of one in ``sample_interval`` passages, each packed as its tag
        and text hash. It is used to detect hot anchors, which affects routing but never results.
        """
        keys = np.sort(self.keys)
        keys = keys[run_start_mask(keys)]
        routing_columns, offsets = self._addresses(keys)

        rng = np.random.default_rng(self.docs["block"][0].as_py())
        sampled = np.flatnonzero(
            rng.integers(sample_interval, size=len(self.keys)) == 0
        )
        text_hashes = polynomial_hashes(
            self.codes, self.starts[sampled], self.n_windows[sampled] + self.window - 1
        )
        text_hashes = (text_hashes >> 32).astype(np.int64)
        sample_keys, sample_hashes = np.unique(
            [self.keys[sampled], text_hashes], axis=1
        )
        shard_starts = np.searchsorted(sample_keys, keys[offsets[:-1]])
        return pa.table(
            {
                **routing_columns,
                "tags": to_list_array(keys.astype(np.int32), offsets),
                "drawn": to_list_array(
                    sample_keys << 32 | sample_hashes,
                    np.append(shard_starts, len(sample_keys)),
                ),
            }
        )

    def passages(self, shared_anchors: pa.Table) -> pa.Table:
        """Return the passages that may contain a repeat, one compressed row per shard."""
        occurrences, keys, *_ = self._questions(shared_anchors)
        routing_columns, offsets = self._addresses(keys)
        data, byte_offsets = unpack_strings(occurrences.texts.take(occurrences.kinds))
        compress = zstandard.ZstdCompressor(level=1).compress
        texts = [
            compress(data[start:end]) for start, end in pairwise(byte_offsets[offsets])
        ]
        return pa.table(
            {
                **routing_columns,
                "texts": pa.array(texts, pa.binary()),
                "sizes": to_list_array(np.diff(byte_offsets).astype(np.int32), offsets),
                "doc_ids": to_list_array(occurrences.doc_ids, offsets),
                "places": to_list_array(occurrences.places.astype(np.int32), offsets),
            }
        )

    def result(self, shared_anchors: pa.Table, responses: pa.Table) -> pa.Table:
        """Return one row per document with the spans covered by its repeated windows."""
        requests = self._questions(shared_anchors)
        masks = requests.masks(_list_values(responses.sort_by("shard"), "repeated"))
        bits = np.unpackbits(
            masks.astype("<i8").view(np.uint8), bitorder="little"
        ).view(bool)
        passage_indices, window_offsets = np.divmod(np.flatnonzero(bits), _MAX_WINDOWS)
        passage_indices = requests.suspects[passage_indices]
        window_starts = self.starts[passage_indices] + window_offsets
        rows = self.rows[passage_indices]

        is_span_start = run_start_mask(rows)
        is_span_start[1:] |= np.diff(window_starts) > self.window
        ends = window_starts[np.roll(is_span_start, -1)] + self.window
        return self._report(window_starts[is_span_start], ends, rows[is_span_start])

    def _spans(self, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> dict:
        doc_positions = [self._places(positions, rows) for positions in (starts, ends)]
        spans = pa.StructArray.from_arrays(doc_positions, ["start", "end"])
        offsets = np.searchsorted(rows, np.arange(len(self.docs) + 1))
        return {"doc_id": self.docs["doc_id"], "spans": to_list_array(spans, offsets)}

    def _report(
        self, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray
    ) -> pa.Table:
        return pa.table(
            self._spans(starts, ends, rows) | self.units.describe(starts, ends)
        )


class _PieceBlock(_Block):
    """A block of pieces of long documents. Each piece reports only on the units it owns."""

    def _places(self, positions: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return super()._places(positions, rows) + self.docs["origin"].to_numpy()[rows]

    def _report(
        self, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray
    ) -> pa.Table:
        piece_starts = self.units.bounds[:-1]
        piece_ends = self.units.bounds[1:]
        own_starts, own_ends = (
            np.minimum(piece_starts + self.docs[name].to_numpy(), piece_ends)
            for name in ("own_start", "own_end")
        )
        starts, ends = np.maximum(starts, own_starts[rows]), np.minimum(
            ends, own_ends[rows]
        )
        spans = self._spans(*(column[starts < ends] for column in (starts, ends, rows)))

        # Remove the overlaps along with the repeats, leaving the piece's share of the output text.
        removed_ranges = np.hstack(
            [[starts, ends], [piece_starts, own_starts], [own_ends, piece_ends]]
        )
        result_columns = self.units.describe(
            *np.sort(removed_ranges[:, removed_ranges[0] < removed_ranges[1]])
        )
        result_columns[next(iter(result_columns))] = own_ends - own_starts
        piece_keys = {name: self.docs[name] for name in ("digest", "origin")}
        return pa.table(spans | result_columns | piece_keys)


def _find_hot_tags(samples: np.ndarray, threshold: int) -> np.ndarray:
    """Return tags with over ``threshold`` samples, ignoring each tag's most frequent text.

    That text is not counted because splitting cannot spread copies of one text across shards.
    """
    passages, counts = np.unique(samples, return_counts=True)
    tag_starts = np.flatnonzero(run_start_mask(passages >> 32))
    remaining_counts = np.add.reduceat(counts, tag_starts) - np.maximum.reduceat(
        counts, tag_starts
    )
    return passages[tag_starts[remaining_counts > threshold]] >> 32


def _find_shared_anchors(anchors: pa.Table, hot_threshold: int) -> pa.Table:
    """For each block, find its anchors in this shard that other blocks share, and the hot ones."""
    tags = _list_values(anchors, "tags")
    entries = np.sort(tags.astype(np.int64) << 32 | np.arange(len(tags)))
    is_duplicate = ~run_start_mask(entries >> 32)
    shared_indices = np.sort(
        entries[is_duplicate | np.roll(is_duplicate, -1)] & 0xFFFFFFFF
    )
    hot_indices = shared_indices[
        np.isin(
            tags[shared_indices],
            _find_hot_tags(_list_values(anchors, "drawn"), hot_threshold),
        )
    ]
    result = anchors.select(["shard", "block"])
    offsets = lengths_to_offsets(_list_lengths(anchors, "tags"))
    for name, indices in (("tags", shared_indices), ("crowded", hot_indices)):
        result = result.append_column(
            name, to_list_array(tags[indices], np.searchsorted(indices, offsets))
        )
    return result.filter(_list_lengths(result, "tags") > 0)


def _find_repeated_windows(
    passages: pa.Table, units_cls: type[UnitSequence], window: int
) -> pa.Table:
    """For each block, flag the windows of its passages in this shard that also occur earlier."""
    decompress = zstandard.ZstdDecompressor().decompress
    data = np.frombuffer(
        b"".join(map(decompress, passages["texts"].to_pylist())), np.uint8
    )
    texts = pack_strings(data, lengths_to_offsets(_list_values(passages, "sizes")))
    occurrences, occurrence_ids = fold(
        texts, _list_values(passages, "doc_ids"), _list_values(passages, "places")
    )
    is_repeated, n_windows = units_cls.judge(occurrences, window)
    bits = np.zeros((len(n_windows), _MAX_WINDOWS), bool)
    bits[np.arange(_MAX_WINDOWS) < n_windows[:, None]] = is_repeated
    masks = np.packbits(bits, bitorder="little").view("<i8")[occurrence_ids]
    responses = to_list_array(
        masks, lengths_to_offsets(_list_lengths(passages, "sizes"))
    )
    return passages.select(["shard", "block"]).append_column("repeated", responses)


def _group_round_robin(df: DataFrame, id_column: str, n_shards: int) -> GroupedData:
    """Group by block or shard ID. Groups are evenly sized, so partition round-robin, not by hash."""
    n_partitions = min(
        n_shards, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(n_partitions, id_column).groupBy(id_column)


class _BlockPipeline:
    """Hash-partitions rows into the blocks in ``block_ids`` and runs the three passes over them."""

    def __init__(
        self,
        df: DataFrame,
        block_ids: range,
        n_shards: int,
        load_block: Callable[[pa.Table], _Block],
    ):
        block_id = (pmod(xxhash64(*df.columns), len(block_ids)) + block_ids.start).cast(
            "int"
        )
        self._grouped = _group_round_robin(
            df.withColumn("block", block_id), "block", n_shards
        )
        self._load = load_block

    def _with(
        self, shard_outputs: GroupedData, func: Callable, schema: str
    ) -> DataFrame:
        """Cogroup each block with its shard outputs and apply ``func``.

        All shard outputs share one shuffle, so those for other pipelines arrive too and are skipped.
        """
        load_block = self._load
        empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
        return self._grouped.cogroup(shard_outputs).applyInArrow(
            lambda docs, outputs: (
                func(load_block(docs), outputs) if len(docs) else empty_table
            ),
            schema,
        )

    def anchors(self, sample_interval: int) -> DataFrame:
        load_block = self._load
        return self._grouped.applyInArrow(
            lambda docs: load_block(docs).anchors(sample_interval), _ANCHORS_SCHEMA
        )

    def passages(self, shared_anchors: GroupedData) -> DataFrame:
        return self._with(shared_anchors, _Block.passages, _PASSAGES_SCHEMA)

    def results(self, shard_outputs: GroupedData, schema: str) -> DataFrame:
        def build_result(block, outputs):
            is_response = outputs["repeated"].is_valid().to_numpy()
            return block.result(
                outputs.filter(~is_response), outputs.filter(is_response)
            )

        return self._with(shard_outputs, build_result, schema)


def remove_repeats(
    docs: DataFrame,
    text: Column,
    units_cls: type[UnitSequence],
    window: int,
    block_bytes: int,
) -> DataFrame:
    """Return ``doc_id``, ``spans`` and the ``units_cls.schema`` columns for each row of ``docs``.

    ``text`` must be binary and non-null. One block and one shard are used per ``block_bytes`` of it.
    """
    if window < 1 or block_bytes < 1:
        raise ValueError("the window and the block size must be positive")
    texts = docs.select(col("doc_id").cast("long"), text.alias("text"))
    is_long = length("text") > block_bytes // _TEXTS_PER_BLOCK
    byte_totals = dict(
        texts.groupBy(is_long).agg(F.sum(length("text") + _ROW_BYTES)).collect()
    )
    n_doc_blocks = byte_totals.get(False, 0) // block_bytes + 1
    n_shards = n_doc_blocks + -(-byte_totals.get(True, 0) // block_bytes)
    hot_threshold = block_bytes // _HOT_TAG_BYTES + 1
    sample_interval = max(1, hot_threshold // _HOT_TAG_SAMPLES)

    def build_pipeline(
        df: DataFrame, block_ids: range, block_cls: type[_Block]
    ) -> _BlockPipeline:
        return _BlockPipeline(
            df,
            block_ids,
            n_shards,
            lambda table: block_cls(table, units_cls, window, n_shards),
        )

    if n_shards == n_doc_blocks:
        pipelines = [build_pipeline(texts, range(n_doc_blocks), _Block)]
    else:
        piece_bytes = block_bytes // _PIECES_PER_BLOCK + 1
        pieces = split_into_pieces(
            texts.where(is_long), units_cls.cutter, window, piece_bytes
        )
        pipelines = [
            build_pipeline(texts.where(~is_long), range(n_doc_blocks), _Block),
            build_pipeline(pieces, range(n_doc_blocks, n_shards), _PieceBlock),
        ]

    anchors = reduce(
        DataFrame.union, [pipeline.anchors(sample_interval) for pipeline in pipelines]
    )
    shared_anchors = _group_round_robin(anchors, "shard", n_shards).applyInArrow(
        lambda table: _find_shared_anchors(table, hot_threshold // sample_interval),
        _SHARED_ANCHORS_SCHEMA,
    )
    shared_by_block = _group_round_robin(shared_anchors, "block", n_shards)
    passages = reduce(
        DataFrame.union, [pipeline.passages(shared_by_block) for pipeline in pipelines]
    )
    responses = _group_round_robin(passages, "shard", n_shards).applyInArrow(
        lambda table: _find_repeated_windows(table, units_cls, window),
        _RESPONSES_SCHEMA,
    )
    shard_outputs = _group_round_robin(
        shared_anchors.unionByName(responses, allowMissingColumns=True),
        "block",
        n_shards,
    )

    schema = f"doc_id long, spans {SPANS_SCHEMA}, {units_cls.schema}"
    result = pipelines[0].results(shard_outputs, schema)
    for pipeline in pipelines[1:]:
        piece_results = pipeline.results(
            shard_outputs, f"{schema}, digest binary, origin long"
        )
        result = result.union(merge_piece_results(piece_results, *result.columns[2:]))
    return result
