"""Exact substring deduplication: remove long byte strings that occur in an earlier document.

``passages`` shuffles all occurrences of a substring to the same shard. They are adjacent in that
shard's suffix array, so a single pass over its buckets finds each substring's first document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from termloom.llm.arrays import cut, concat_ranges, unpack_strings
from termloom.llm.long_texts import TextSplitter
from termloom.llm.passages import (
    BLOCK_BYTES,
    PassageOccurrences,
    UnitSequence,
    remove_repeats,
    remove_byte_ranges,
)
from termloom.llm.suffix_array import SuffixOrder

BUCKET_SUFFIXES = 1 << 16


def assign_substring_ids(
    data: np.ndarray,
    starts: np.ndarray,
    length: int,
    bucket_size: int = BUCKET_SUFFIXES,
) -> np.ndarray:
    """Return ids for the distinct ``length``-byte substrings at ``starts``, indexed by offset."""
    suffix_order = SuffixOrder(data)
    substring_ids = np.zeros(len(data), np.int32)
    prev_suffix = starts[:0]
    for bucket in suffix_order.buckets(starts, bucket_size):
        # Equal substrings may span a bucket boundary, so prepend the preceding suffix.
        suffixes = np.concatenate([prev_suffix, bucket])
        differs = ~suffix_order.share_prefix(suffixes[:-1], suffixes[1:], length)
        substring_ids[suffixes[1:]] = substring_ids[suffixes[:1]] + np.cumsum(differs)
        prev_suffix = suffixes[-1:]
    return substring_ids


def _stretches(text: memoryview, size: int) -> Iterator[tuple[int, int, int]]:
    for start in range(0, len(text), size):
        end = min(start + size, len(text))
        yield start, end, end - start


class _ByteUnits(UnitSequence):
    repeats_within_documents = False
    schema = "n_bytes long, kept binary"
    cutter = TextSplitter(
        _stretches, lambda text, start, n_bytes: min(start + n_bytes, len(text))
    )

    def __init__(self, texts: pa.Array):
        self._data, self.bounds = unpack_strings(texts)

    def codes(self) -> np.ndarray:
        return self._data

    def passages(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return cut(self._data, starts, lengths)

    def describe(self, starts: np.ndarray, ends: np.ndarray) -> dict:
        deduplicated = remove_byte_ranges(self._data, self.bounds, starts, ends)
        return {"n_bytes": np.diff(self.bounds), "kept": deduplicated.cast(pa.binary())}

    @staticmethod
    def judge(
        occurrences: PassageOccurrences, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = unpack_strings(occurrences.texts)
        n_windows = np.diff(offsets) - window + 1
        ids_by_offset = assign_substring_ids(
            data, concat_ranges(offsets[:-1], n_windows), window
        )

        n_windows = n_windows[occurrences.kinds]
        substring_ids = ids_by_offset[
            concat_ranges(offsets[occurrences.kinds], n_windows)
        ]
        doc_ids = np.repeat(occurrences.doc_ids, n_windows)
        first_doc_ids = np.full(substring_ids.max() + 1, doc_ids.max())
        np.minimum.at(first_doc_ids, substring_ids, doc_ids)
        return first_doc_ids[substring_ids] < doc_ids, n_windows


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    Takes ``doc_id, text`` and returns one row per input row: ``doc_id``, ``spans`` (the maximal
    removed ranges as byte offsets, end exclusive), ``n_bytes`` (the input length) and ``kept``.
    ``kept`` is binary, because a removal may split a multi-byte character. Substrings are matched
    against the original input and never cross document boundaries. ``block_bytes`` controls task
    size and does not affect the result.

    Null text is treated as empty, and null ids sort last. Rows with the same id are not
    deduplicated against each other. A very long text is processed in full, as overlapping chunks
    across tasks; only its input and its result must each fit in one row. Other columns are dropped,
    and empty input produces empty output.
    """
    if min_bytes < 4:
        raise ValueError("min_bytes must be at least 4")
    text = coalesce(col("text").cast("binary"), lit(b""))
    return remove_repeats(docs, text, _ByteUnits, min_bytes, block_bytes)
