"""Remove long word sequences that occur earlier in the same document or in a previous one.

``passages`` co-locates all occurrences of a sequence in one shard. Each shard builds an FM-index of
its distinct passages and streams the documents' passages through it. Words are reported as
duplicates where the longest earlier match reaches the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termloom.llm.arrays import (
    bounded_slices,
    cut,
    distinct,
    unaligned_int_view,
    lengths_to_offsets,
    concat_ranges,
    mix_hash64,
    unpack_strings,
)
from termloom.llm.fm_index import FMIndex
from termloom.llm.long_texts import TextSplitter
from termloom.llm.passages import (
    BLOCK_BYTES,
    PassageOccurrences,
    UnitSequence,
    remove_repeats,
    remove_byte_ranges,
)
from termloom.llm.texts import WordBatch, skip_words, text_or_empty, word_stretches

_STREAM_BATCH_WORDS = 1 << 19


def _compute_start_ranks(
    occurrences: PassageOccurrences, lengths: np.ndarray
) -> np.ndarray:
    """Return compact start ranks such that rank plus word offset preserves corpus order."""
    order = np.lexsort((occurrences.places, occurrences.doc_ids))
    doc_ids = occurrences.doc_ids[order]
    max_length = lengths.max()
    gaps = np.minimum(np.diff(occurrences.places[order]), max_length)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = lengths_to_offsets(
        np.where(doc_ids[1:] == doc_ids[:-1], gaps, max_length)
    )
    return ranks


class _WordUnits(UnitSequence):
    repeats_within_documents = True
    schema = "n_words long, text string"
    cutter = TextSplitter(word_stretches, skip_words)

    def __init__(self, texts: pa.Array):
        self._texts, self._words = texts, WordBatch(texts)
        self.bounds = self._words.bounds

    def codes(self) -> np.ndarray:
        """Hash each word in eight-byte chunks."""
        words = self._words
        n_chunks = (words.ends - words.starts + 7) // 8
        chunk_indices = concat_ranges(0, n_chunks)
        starts = np.repeat(words.starts, n_chunks) + 8 * chunk_indices
        excess = np.maximum(starts + 8 - np.repeat(words.ends, n_chunks), 0)
        values = unaligned_int_view(words.data, ">u8")[starts] >> (8 * excess).view(
            np.uint64
        )
        hashes = mix_hash64(mix_hash64(values) + chunk_indices.view(np.uint64))
        return np.add.reduceat(hashes, lengths_to_offsets(n_chunks)[:-1])

    def passages(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        data, offsets = self._words.spaced()
        return cut(data, offsets[starts], offsets[starts + lengths] - offsets[starts])

    def describe(self, starts: np.ndarray, ends: np.ndarray) -> dict:
        """Build the output columns, removing each word range along with its trailing whitespace."""
        words, (data, offsets) = self._words, unpack_strings(self._texts)
        rows = np.searchsorted(self.bounds, starts, "right") - 1
        next_starts = np.append(words.starts, len(words.data))[ends]
        # ``WordBatch`` offsets include one extra space per preceding text.
        byte_starts = words.starts[starts] - rows
        byte_ends = np.minimum(next_starts - rows, offsets[rows + 1])
        deduplicated = remove_byte_ranges(data, offsets, byte_starts, byte_ends)
        return {"n_words": np.diff(self.bounds), "text": deduplicated.cast(pa.string())}

    @staticmethod
    def judge(
        occurrences: PassageOccurrences, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        passages = WordBatch(occurrences.texts)
        _, word_ids = distinct(passages.array())
        starts = passages.bounds[occurrences.kinds]
        lengths = np.diff(passages.bounds)[occurrences.kinds]
        start_ranks = _compute_start_ranks(occurrences, lengths)
        ranks = concat_ranges(
            start_ranks[occurrences.earliest], lengths[occurrences.earliest]
        )
        index = FMIndex(
            word_ids, passages.bounds, ranks.astype(np.min_scalar_type(ranks.max()))
        )

        duplicate_masks = []
        n_windows = lengths - window + 1
        for batch in bounded_slices(lengths, _STREAM_BATCH_WORDS):
            bounds = lengths_to_offsets(lengths[batch])
            match_lengths = index.matching_statistics(
                word_ids[concat_ranges(starts[batch], lengths[batch])],
                bounds,
                concat_ranges(start_ranks[batch], lengths[batch]),
            )
            duplicate_masks.append(
                match_lengths[concat_ranges(bounds[:-1], n_windows[batch])] >= window
            )
        return np.concatenate(duplicate_masks), n_windows


def remove_repeated_words(
    docs: DataFrame, min_words: int = 20, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words with an earlier occurrence.

    An occurrence is earlier if its document has a smaller id, or if it starts earlier in the same
    document. Sequences are matched against the original input, ignoring whitespace differences.

    Takes ``doc_id, text`` and returns one row per input row: ``doc_id``, ``spans`` (maximal removed
    ranges as word indices, end exclusive), ``n_words`` (input word count) and the remaining
    ``text`` with its formatting preserved. ``block_bytes`` controls task size and does not affect
    the result.

    Null texts are treated as empty, and null ids sort last. Rows with the same id are ordered by
    word index only, so duplicate rows get identical results. Very long texts are processed in full
    across multiple tasks, in overlapping chunks split at word boundaries; the only limit is that
    the input and the result must each fit in one row. Other columns are dropped. Empty input
    returns an empty DataFrame.
    """
    text = text_or_empty("text").cast("binary")
    return remove_repeats(docs, text, _WordUnits, min_words, block_bytes)
