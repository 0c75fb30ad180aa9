"""Task-local helpers for ragged arrays: byte strings or lists stored as flat values and offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_GATHER_BATCH_SIZE = (
    1 << 16
)  # values per batch; indices use far more memory than the values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``.

    An item that exceeds the limit gets its own slice.
    """
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def unpack_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of ``strings``, which must be non-null, and offsets."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``unpack_strings``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def cut(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Gather possibly overlapping slices of ``data`` into an Arrow binary array."""
    offsets = lengths_to_offsets(lengths)
    gathered = np.empty(offsets[-1], np.uint8)
    for batch in bounded_slices(lengths, _GATHER_BATCH_SIZE):
        target = slice(offsets[batch.start], offsets[batch.stop])
        gathered[target] = data[concat_ranges(starts[batch], lengths[batch])]
    return pack_strings(gathered, offsets)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``; return the distinct values in first-seen order and indices."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def unaligned_int_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the integer at each byte offset from 0 through ``len(data)``, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a cheap bijective hash to unsigned 64-bit integers."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def polynomial_hashes(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return an offset-independent polynomial hash per non-empty slice of unsigned ``values``."""
    lengths = np.broadcast_to(lengths, len(starts))
    hashes = np.empty(len(starts), np.uint64)
    powers = np.cumprod(np.full(lengths.max(initial=0), 0x100000001B3, np.uint64))
    for batch in bounded_slices(lengths, _GATHER_BATCH_SIZE):
        positions = concat_ranges(0, lengths[batch])
        terms = (
            values[np.repeat(starts[batch], lengths[batch]) + positions]
            * powers[positions]
        )
        hashes[batch] = np.add.reduceat(terms, lengths_to_offsets(lengths[batch])[:-1])
    return mix_hash64(hashes)
