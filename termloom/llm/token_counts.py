"""Compute exact token counts for a SentencePiece BPE model without materializing the tokens.

Each task concatenates its texts and splits them into fixed-size chunks, ignoring word and text
boundaries. All chunks run through the model's ``transducer`` in parallel, producing a *state map*
per chunk: from each candidate start state to the end state and the number of tokens emitted. A
parallel prefix scan composes the maps to find every chunk's actual start state and the number of
tokens before it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from termloom.llm.arrays import unpack_strings
from termloom.llm.piece_model import SPACE_MARK, PieceModel
from termloom.llm.texts import text_or_empty, with_computed_columns
from termloom.llm.transducer import (
    END_OF_TEXT,
    FIXED_PIECE,
    FRESH,
    START,
    Transducer,
    Vocabulary,
)

SCAN_BYTES = 2 << 20
MAX_STATES = 60_000

_CHUNK_BYTES = 128
_LOOK_BEHIND = 16


class StateMaps(NamedTuple):
    """One entry per chunk and candidate start state, sorted by ``keys``."""

    #: The chunk index in the high bits and the start state in the low 32 bits.
    keys: np.ndarray
    #: The next chunk's index and this entry's end state, packed the same way.
    exits: np.ndarray
    emitted: np.ndarray


def _run(
    machine: Transducer,
    states: np.ndarray,
    chunks: np.ndarray,
    lengths: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's end state and the token count of its first ``lengths`` bytes."""
    token_counts = np.zeros(len(chunks), np.int32)
    for offset, data in enumerate(np.ascontiguousarray(chunks.T)):
        states, emitted = machine.step(states, data)
        token_counts += emitted if lengths is None else emitted * (offset < lengths)
    return states, token_counts


def _speculate_states(
    machine: Transducer, chunks: np.ndarray, chunk_ids: np.ndarray, lookbehind: int
) -> np.ndarray:
    """Predict the chunks' keys, assuming a token starts ``lookbehind`` bytes before each chunk."""
    states, _ = _run(
        machine, np.full(len(chunk_ids), FRESH), chunks[chunk_ids - 1, -lookbehind:]
    )
    return chunk_ids << 32 | states


def _speculate_periodic_states(machine: Transducer, chunks: np.ndarray) -> np.ndarray:
    """Predict extra keys for chunks in a run like ``aaaa``, whose tokens depend on its start."""
    is_space = chunks[:-1, -_LOOK_BEHIND:] == ord(" ")
    chunk_ids = np.flatnonzero(~(is_space[:, 1:] > is_space[:, :-1]).any(axis=1)) + 1
    lookbehinds = range(_LOOK_BEHIND + 1, _LOOK_BEHIND + 1 + machine.longest_piece)
    return np.concatenate(
        [
            _speculate_states(machine, chunks, chunk_ids, lookbehind)
            for lookbehind in lookbehinds
        ]
    )


def build_state_maps(machine: Transducer, state: int, chunks: np.ndarray) -> StateMaps:
    """Build composable state maps: every end state of a chunk is a start state of the next.

    The state depends mostly on recent input, so the bytes before a chunk nearly always predict it.
    Speculation only saves passes; entries are added until none is missing.
    """
    speculated_keys = _speculate_states(
        machine, chunks, np.arange(1, len(chunks)), _LOOK_BEHIND
    )
    keys = np.append(state, speculated_keys)
    visited_keys = speculated_keys[:0]
    pass_results = []
    while len(keys):
        states, emitted = _run(machine, keys & 0xFFFFFFFF, chunks[keys >> 32])
        exits = (keys >> 32) + 1 << 32 | states
        pass_results.append((keys, exits, emitted))
        required_keys = exits[exits >> 32 < len(chunks)]
        visited_keys = np.append(visited_keys, keys)
        if len(pass_results) == 2 and not np.isin(required_keys, visited_keys).all():
            required_keys = np.append(
                required_keys, _speculate_periodic_states(machine, chunks)
            )
        keys = np.setdiff1d(required_keys, visited_keys)
    order = np.argsort(visited_keys, kind="stable")
    return StateMaps(*(np.concatenate(column)[order] for column in zip(*pass_results)))


def prefix_scan(maps: StateMaps, n_chunks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the map entry for each chunk's actual start state, and the token count before it.

    Each pass composes every map with its successor, doubling the number of chunks it spans.
    """
    successors = np.searchsorted(maps.keys, maps.exits).clip(max=len(maps.keys) - 1)
    emitted = maps.emitted.astype(np.int64)
    entries = prefix_counts = np.zeros(1, np.int64)
    while len(entries) < n_chunks:
        prefix_counts = np.append(prefix_counts, prefix_counts + emitted[entries])
        entries = np.append(entries, successors[entries])
        emitted = emitted + emitted[successors]
        successors = successors[successors]
    return entries[:n_chunks], prefix_counts[:n_chunks]


class TokenCounter:
    """Counts tokens in text batches, ``scan_bytes`` at a time. Neither limit affects the counts."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        scan_bytes: int = SCAN_BYTES,
        max_states: int = MAX_STATES,
    ):
        self._machine = Transducer(vocabulary)
        self._fixed_pattern = vocabulary.fixed_pattern
        self._normalize = (
            vocabulary.normalizing and vocabulary.normalizing.original().normalize
        )
        self._scan_bytes = scan_bytes
        self._max_states = max_states

    def _scan(
        self, state: int, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[int, int, np.ndarray]:
        """Return the end state, total token count and cumulative counts through ``offsets``."""
        if len(self._machine) > self._max_states:
            state = self._machine.forget(state)
        padded = np.pad(
            data, (0, -len(data) % _CHUNK_BYTES), constant_values=END_OF_TEXT
        )
        chunks = padded.reshape(-1, _CHUNK_BYTES)
        maps = build_state_maps(self._machine, state, chunks)
        entries, prefix_counts = prefix_scan(maps, len(chunks))

        chunk_ids, local_offsets = np.divmod(offsets, _CHUNK_BYTES)
        states = maps.keys[entries[chunk_ids]] & 0xFFFFFFFF
        _, local_counts = _run(
            self._machine, states, chunks[chunk_ids], local_offsets + 1
        )
        total = prefix_counts[-1] + maps.emitted[entries[-1]]
        return (
            maps.exits[entries[-1]] & 0xFFFFFFFF,
            total,
            prefix_counts[chunk_ids] + local_counts,
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Texts must be non-null, valid UTF-8."""
        if self._normalize:
            texts = pa.array(map(self._normalize, texts.to_pylist()), pa.string())
        texts = pc.replace_substring(texts, SPACE_MARK, " ").cast(pa.binary())
        if self._fixed_pattern:
            texts = pc.replace_substring_regex(
                texts, self._fixed_pattern, bytes([FIXED_PIECE])
            )
        data, offsets = unpack_strings(
            pc.binary_join_element_wise(texts, b"", bytes([END_OF_TEXT]))
        )
        ends = offsets[1:] - 1
        cumulative_counts = np.zeros(len(texts), np.int64)
        state = START
        total = 0
        size = self._scan_bytes + -self._scan_bytes % _CHUNK_BYTES
        for start in range(0, len(data), size):
            row_slice = slice(*np.searchsorted(ends, [start, start + size]))
            state, scan_total, prefix_counts = self._scan(
                state, data[start : start + size], ends[row_slice] - start
            )
            cumulative_counts[row_slice], total = (
                total + prefix_counts,
                total + scan_total,
            )
        return np.diff(cumulative_counts, prepend=0)


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``n_tokens``, the SentencePiece token count of ``text``, without a shuffle.

    BOS and EOS tokens are not counted, and strings such as ``<s>`` are ordinary text. A
    user-defined piece is one token, as is a run of unknown characters if the model has no byte
    fallback. Unigram models and models with unused pieces are rejected before a job starts. If a
    model maps characters, collapses whitespace or has user-defined pieces, its own normalizer runs
    before the transducer, on one whole text at a time.

    Null and empty texts have no tokens, and invalid UTF-8 counts as U+FFFD. A very long text is
    counted in full, in scans of bounded size. Rows are processed independently, including
    duplicates. Other columns pass through, and an existing ``n_tokens`` column is replaced. Empty
    input produces empty output.
    """
    vocabulary = Vocabulary(model)

    def count_batches(batches):
        counter = TokenCounter(vocabulary)
        return ({"n_tokens": counter.count(texts)} for texts in batches)

    # Use half the scan size to leave room for the end-of-text bytes.
    text = text_or_empty("text")
    batch_size = SCAN_BYTES // 2
    return with_computed_columns(
        docs, text, "n_tokens long", count_batches, batch_size=batch_size
    )
