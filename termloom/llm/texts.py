"""Helpers for processing text columns in Arrow batches and splitting them into words.

A word is a run of characters other than ASCII whitespace (the space and the control characters
from tab to carriage return).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_replace,
    trim,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from termloom.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    pack_strings,
    unpack_strings,
)

WORD_BYTES = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

# Input bytes that a task processes per batch. Its working memory is a small multiple of this or
# of the longest text.
BATCH_BYTES = 1 << 20

_BETWEEN_WORDS = re.compile(rb"\S\s++(?=\S)")


def text_or_empty(text: Column | str) -> Column:
    """Return ``text`` as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def word_count(text: Column | str) -> Column:
    """Return the number of words in ``text``, or 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace in ``text`` to a single space and trim both ends."""
    return trim(regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    compute: Callable[[Iterator[pa.Array]], Iterator[dict]],
    *,
    batch_size: int = BATCH_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF, without a shuffle.

    ``compute`` is called once per task. It receives the non-null values of ``input_col`` in batches
    of about ``batch_size`` bytes or list elements, and yields a dict of new columns per batch.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def split_batches(batches):
        for batch in batches:
            is_list = pa.types.is_list(batch.type)
            sizes = (
                batch.value_lengths().to_numpy()
                if is_list
                else np.diff(unpack_strings(batch)[1])
            )
            yield from (
                batch[row_slice] for row_slice in bounded_slices(sizes, batch_size)
            )

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(split_batches(batches)):
            arrays = [
                pa.array(columns[field.name], field.type) for field in arrow_fields
            ]
            yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    result = arrow_udf(evaluate, output_schema)(input_col)
    return df.withColumns({name: result[name] for name in output_schema.names})


def word_stretches(text: memoryview, size: int) -> Iterator[tuple[int, int, int]]:
    """Yield ``start, end, n_words`` for chunks of about ``size`` bytes, split at word starts."""
    start = 0
    while start < len(text):
        separator = _BETWEEN_WORDS.search(text, start + size)
        end = separator.end() if separator else len(text)
        yield start, end, (b" " + text[start:end]).translate(WORD_BYTES).count(b"\0\1")
        start = end


def skip_words(text: memoryview, start: int, n_words: int) -> int:
    """Return the offset ``n_words`` words after the word at ``start``, or the end of the text."""
    return re.compile(rb"(?:\S++\s*+){0,%d}" % n_words).match(text, start).end()


def iter_text_pieces(texts: pa.Array, overlap: int = 0) -> Iterator[pa.Array]:
    """Yield the batch as is, or a single long text in chunks overlapping by ``overlap`` words."""
    text = memoryview(unpack_strings(texts)[0])
    if len(texts) > 1 or len(text) <= BATCH_BYTES:
        yield texts
        return
    for start, end, _ in word_stretches(text, BATCH_BYTES):
        yield pa.array(
            [bytes(text[start : skip_words(text, end, overlap)])], texts.type
        )


class WordBatch:
    """The words in a batch of texts, indexed consecutively across the batch.

    ``data`` holds the texts, each followed by a space; text ``i`` starts at byte ``offsets[i]``
    and at word ``bounds[i]``. Word ``j`` is ``data[starts[j]:ends[j]]``. ``word_bytes`` is a lookup
    table marking the byte values that can be part of a word.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = WORD_BYTES):
        self.data, self.offsets = unpack_strings(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        self.inside = np.frombuffer(self.data.tobytes().translate(word_bytes), bool)
        word_boundaries = np.flatnonzero(np.diff(self.inside, prepend=False))
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def array(self) -> pa.Array:
        """Return an array with one byte string per word."""
        return pack_strings(
            self.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        )

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word bytes with exactly one space after each word, and the word offsets."""
        keep_mask = self.inside.copy()
        keep_mask[self.ends] = True
        data = self.data[keep_mask]
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = ord(" ")
        return data, offsets
