"""Compile a BPE model into a deterministic transducer from bytes to token counts.

A sequence of pieces is the BPE tokenization of its text if and only if BPE leaves every adjacent
pair unchanged (Berglund and van der Merwe, 2023). An NFA can therefore read a text piece by piece,
continuing with any valid successor of the last piece, and only one path reaches the end of the
text. The weighted subset construction (Mohri, 1997) determinizes it: a state holds the active
paths, and a transition emits the number of tokens that all of them have completed.

The full transducer has far more states than a corpus visits, so each transition is compiled lazily
on first use and cached in a lookup table.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import pairwise

import numpy as np

from termloom.llm.arrays import concat_ranges
from termloom.llm.piece_model import (
    BPE,
    NORMAL,
    SPACE_MARK,
    UNUSED,
    USER_DEFINED,
    PieceModel,
)

#: Sentinel byte that never occurs in UTF-8. Flushes the pending count and resets to ``START``.
END_OF_TEXT = 0xFF
#: Sentinel byte for a user-defined piece, which counts as one token and never merges.
FIXED_PIECE = 0xFE
#: The initial state, and the state in which any piece may begin.
START, FRESH = 1, 2

_INFINITE_RANK = (1 << 31) - 1  # greater than any real rank
_COUNT_BITS = 8
_COUNT_MASK = (1 << _COUNT_BITS) - 1


def _boundary_symbols(piece: str, ranks: dict[str, int]) -> tuple[dict, dict] | None:
    """Map the first and last symbols seen while merging ``piece`` to the rank that replaces them.

    Returns None if BPE never produces this piece.
    """
    symbols = list(piece)
    firsts = {piece: _INFINITE_RANK}
    lasts = {piece: _INFINITE_RANK}
    max_rank = 0
    while len(symbols) > 1:
        pair_ranks = (
            ranks.get(left + right, _INFINITE_RANK) for left, right in pairwise(symbols)
        )
        rank, pos = min((rank, pos) for pos, rank in enumerate(pair_ranks))
        if rank == _INFINITE_RANK:
            return None
        firsts[symbols[0]] = lasts[symbols[-1]] = max_rank = max(max_rank, rank)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    if max_rank > ranks[piece]:
        raise ValueError(f"the piece {piece!r} ranks before one of its parts")
    return firsts, lasts


def _merge_ranks(model: PieceModel) -> dict[str, int]:
    """Return each piece's merge rank. The highest score has rank 0, and ties share a rank."""
    if model.algorithm != BPE or UNUSED in model.kinds:
        raise ValueError("only BPE models without unused pieces can be compiled")
    ranks = np.unique(-np.array(model.scores), return_inverse=True)[1].tolist()
    entries = zip(model.pieces, ranks, model.kinds)
    ranks = {
        text.replace(SPACE_MARK, " "): rank
        for text, rank, kind in entries
        if kind == NORMAL
    }
    if not set("".join(ranks)) <= ranks.keys():
        raise ValueError("every character of a piece must be a piece itself")
    return ranks


def _fixed_pattern(model: PieceModel) -> str:
    """Build a byte regex matching the longest user-defined piece; empty if there are none."""
    fixed_pieces = [
        piece.replace(SPACE_MARK, " ").encode()
        for piece, kind in zip(model.pieces, model.kinds)
        if kind == USER_DEFINED
    ]
    longest_first = sorted(fixed_pieces, key=len, reverse=True)
    return "|".join(
        "".join(rf"\x{byte:02x}" for byte in piece) for piece in longest_first
    )


class Vocabulary:
    """The ``pieces`` that BPE can produce, in byte order, with an index of valid successors."""

    def __init__(self, model: PieceModel):
        ranks = _merge_ranks(model)
        boundaries = {piece: _boundary_symbols(piece, ranks) for piece in sorted(ranks)}
        piece_ids = {
            piece: i for i, piece in enumerate(filter(boundaries.get, boundaries))
        }
        self.pieces = [piece.encode() for piece in piece_ids]
        self.fixed_pattern = _fixed_pattern(model)
        self.byte_fallback = model.byte_fallback
        #: The model, if texts must be normalised first. Its normaliser also adds the leading
        #: space, which may be the start of a user-defined piece.
        self.normalizing = model if model.normalizer() or self.fixed_pattern else None
        self.adds_space = model.dummy_prefix and not self.normalizing

        def pack_key(symbol: str, rank: int) -> int:
            return piece_ids[symbol] << 32 | rank

        def creation_rank(symbol: str) -> int:
            return ranks[symbol] if len(symbol) > 1 else 0

        def boundary_keys(side: int) -> list[tuple[int, int]]:
            return [
                (pack_key(symbol, end_rank), piece_id)
                for piece, piece_id in piece_ids.items()
                for symbol, end_rank in boundaries[piece][side].items()
            ]

        def unzip(pairs: list[tuple[int, int]]) -> np.ndarray:
            return np.array(pairs, np.int64).reshape(-1, 2).T

        # Two symbols merge across a piece boundary if each is still at the boundary once the
        # other exists and their merge rank is reached. Ties go to the leftmost merge.
        merges = [
            (
                pack_key(left, max(rank, creation_rank(right))),
                pack_key(right, max(rank, creation_rank(left))),
            )
            for piece, rank in ranks.items()
            for left, right in (
                (piece[:pos], piece[pos:]) for pos in range(1, len(piece))
            )
            if left in piece_ids and right in piece_ids
        ]
        lefts, rights = unzip(sorted(merges))
        (firsts, first_ids), (lasts, last_ids) = unzip(sorted(boundary_keys(0))), unzip(
            boundary_keys(1)
        )
        self._holders = first_ids.astype(np.int32)
        self._holders_of_merge = np.searchsorted(
            firsts, [rights, (rights | _INFINITE_RANK) + 1]
        )
        self._merges_of_symbol = np.searchsorted(
            lefts, [lasts & ~_INFINITE_RANK, lasts]
        )
        self._symbols_of_piece = np.searchsorted(
            last_ids, np.arange(len(piece_ids) + 1)
        )

    def followers(self, piece_id: int) -> int:
        """Return a bitset of the pieces that can follow ``piece_id`` in a BPE tokenization."""
        starts, ends = self._merges_of_symbol[
            :, slice(*self._symbols_of_piece[piece_id : piece_id + 2])
        ]
        starts, ends = self._holders_of_merge[:, concat_ranges(starts, ends - starts)]
        allowed = np.ones(len(self.pieces), bool)
        allowed[self._holders[concat_ranges(starts, ends - starts)]] = False
        return int.from_bytes(np.packbits(allowed, bitorder="little"), "little")


class _IdRegistry(dict):
    """Assigns sequential IDs to new keys; ``by_number`` is the reverse lookup."""

    def __init__(self, *initial_keys):
        super().__init__((key, key_id) for key_id, key in enumerate(initial_keys))
        self.by_number = list(initial_keys)

    def __missing__(self, key) -> int:
        self.by_number.append(key)
        return self.setdefault(key, len(self))


class _PathNFA:
    """The automaton before determinization.

    A path holds the byte prefix of its current piece and the candidate pieces for that prefix,
    encoded as the ID of the first piece with the prefix and a bitset starting at that ID.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._paths = _IdRegistry()
        self._steps = {}
        self._after = {}
        self.fresh = self._paths[b"", 0, (1 << len(vocabulary.pieces)) - 1]

    def adopt(self, other: _PathNFA, path: int) -> int:
        """Register a path from ``other`` and return its ID in this NFA."""
        return self._paths[other._paths.by_number[path]]

    def _following(self, piece_id: int) -> int:
        if piece_id not in self._after:
            self._after[piece_id] = self._paths[
                b"", 0, self._vocabulary.followers(piece_id)
            ]
        return self._after[piece_id]

    def _step(self, path: int, byte: int) -> tuple[int | None, int | None]:
        (prefix, base, allowed), pieces = (
            self._paths.by_number[path],
            self._vocabulary.pieces,
        )
        prefix += bytes([byte])
        first = bisect_left(pieces, prefix, base)
        n_pieces = bisect_left(pieces, prefix + b"\xff", first) - first
        allowed = allowed >> first - base & (1 << n_pieces) - 1
        ends_piece = allowed & 1 and pieces[first] == prefix
        extended = (
            self._paths[prefix, first, allowed - ends_piece]
            if allowed > ends_piece
            else None
        )
        return extended, self._following(first) if ends_piece else None

    def step(self, path: int, byte: int) -> tuple[int | None, int | None]:
        """Consume ``byte`` and return the paths that extend and complete the piece, if any."""
        key = path << 8 | byte
        if key not in self._steps:
            self._steps[key] = self._step(path, byte)
        return self._steps[key]


def _utf8_char_length(first_byte: int) -> int:
    return 1 + (first_byte >= 0xC0) + (first_byte >= 0xE0) + (first_byte >= 0xF0)


class Transducer:
    """Reads UTF-8 with unescaped spaces and emits token counts.

    A state holds the bytes of an incomplete character, the pending token count if the text ends
    before that character, the active paths with their unemitted token counts, and whether the last
    token is the unknown token, which absorbs consecutive unknown characters.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self.longest_piece = max(map(len, vocabulary.pieces), default=1)
        self._reset()

    def _reset(self) -> None:
        self._paths = _PathNFA(self._vocabulary)
        self._states = _IdRegistry(
            "none", "start", (b"", 0, ((self._paths.fresh, 0),), False)
        )
        # Indexed by (byte, state). Entries pack the next state and emitted count; 0 if uncompiled.
        self._table = np.zeros((256, 1 << 12), np.int32)

    def __len__(self) -> int:
        return len(self._states)

    def forget(self, state: int) -> int:
        """Clear the transition cache and return the new ID of ``state``, invalidating all others."""
        old_nfa = self._paths
        saved_state = self._states.by_number[state]
        self._reset()
        if state == START:
            return START
        char_bytes, pending, paths, in_unknown = saved_state
        paths = tuple(
            (self._paths.adopt(old_nfa, path), n_tokens) for path, n_tokens in paths
        )
        return self._states[char_bytes, pending, paths, in_unknown]

    def _transition(self, state: int, byte: int) -> tuple[int, int]:
        if state == START:
            if byte == END_OF_TEXT:
                return START, 0
            adds_space = self._vocabulary.adds_space
            state, emitted = (
                self._transition(FRESH, ord(" ")) if adds_space else (FRESH, 0)
            )
            state, next_emitted = self._transition(state, byte)
            return state, emitted + next_emitted
        char_bytes, pending, paths, in_unknown = self._states.by_number[state]
        if byte == END_OF_TEXT:
            return START, pending
        if byte == FIXED_PIECE:
            return FRESH, pending + 1

        char_bytes = char_bytes + bytes([byte])
        next_paths = []
        completed = None
        for path, n_tokens in paths:
            extended, successor = self._paths.step(path, byte)
            if extended is not None:
                next_paths.append((extended, n_tokens))
            if successor is not None:
                completed = successor, n_tokens + 1
        if len(char_bytes) == _utf8_char_length(char_bytes[0]):
            # Out-of-vocabulary characters never merge. They use byte fallback or the unknown token.
            byte_fallback = self._vocabulary.byte_fallback
            n_added = len(char_bytes) if byte_fallback else int(not in_unknown)
            next_paths.append(completed or (self._paths.fresh, pending + n_added))
            char_bytes = b""
            pending = next_paths[-1][1]
            in_unknown = not (completed or byte_fallback)
        emitted = min(
            pending, _COUNT_MASK - 1, *[n_tokens for _, n_tokens in next_paths]
        )
        paths = tuple([(path, n_tokens - emitted) for path, n_tokens in next_paths])
        return self._states[char_bytes, pending - emitted, paths, in_unknown], emitted

    def _compile(self, states: np.ndarray, data: np.ndarray) -> None:
        states, data = np.divmod(np.unique(states << 8 | data), 256)
        targets, emitted = np.array(
            list(map(self._transition, states.tolist(), data.tolist()))
        ).T
        if len(self) > (capacity := self._table.shape[1]):
            self._table, old_table = (
                np.zeros((256, len(self) + capacity // 2), np.int32),
                self._table,
            )
            self._table[:, :capacity] = old_table
        self._table[data, states] = targets << _COUNT_BITS | emitted

    def step(
        self, states: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one byte of ``data``; return the next states and token counts."""
        entries = self._table.take(data * np.int64(self._table.shape[1]) + states)
        if not entries.all():
            misses = np.flatnonzero(entries == 0)
            self._compile(states[misses], data[misses])
            entries[misses] = self._table[data[misses], states[misses]]
        return entries >> _COUNT_BITS, entries & _COUNT_MASK
