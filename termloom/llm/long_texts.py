"""Split texts that are too long for one task into overlapping pieces, and merge the results.

Each piece *owns* a range of units (bytes or words) and has an overlap of ``window - 1`` units on
either side. It therefore contains every window that covers an owned unit, and can decide
independently which of those units to remove. A window in the overlap appears in two pieces, but at
the same text position, so it is not counted as a duplicate of itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    collect_list,
    flatten,
    get,
    row_number,
    sort_array,
    struct,
)

PIECES_SCHEMA = (
    "doc_id long, text binary, digest binary, origin long, own_start long, own_end long"
)


class TextSplitter(NamedTuple):
    """Callbacks for traversing a text by unit, using memory independent of the text's length."""

    #: Splits a text into chunks of roughly the given byte size, yielding ``start, end, n_units``.
    stretches: Callable[[memoryview, int], Iterator[tuple[int, int, int]]]
    #: Advances a byte offset by the given number of units, stopping at the end of the text.
    skip: Callable[[memoryview, int, int], int]


def split_into_pieces(
    texts: DataFrame, splitter: TextSplitter, window: int, piece_bytes: int
) -> DataFrame:
    """Split binary ``doc_id, text`` rows into overlapping pieces with ``PIECES_SCHEMA``.

    ``digest`` identifies the full text and ``origin`` is the offset of the piece's first unit in
    it. The piece owns the units in ``[own_start, own_end)``, clipped to its length.
    """
    overlap = window - 1

    def split_text(doc_id: pa.Scalar, text: memoryview) -> Iterator[pa.RecordBatch]:
        digest = hashlib.sha256(text).digest()
        unit_offset = 0
        for start, end, n_units in splitter.stretches(text, piece_bytes):
            piece = {
                "doc_id": pa.repeat(doc_id, 1),
                "text": [bytes(text[start : splitter.skip(text, end, 2 * overlap)])],
                "digest": [digest],
                "origin": [unit_offset],
                "own_start": [overlap if start else 0],
                "own_end": [n_units + overlap],
            }
            yield pa.record_batch(piece)
            unit_offset += n_units

    def split_batches(batches):
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                yield from split_text(doc_id, memoryview(text.as_buffer()))

    return texts.mapInArrow(split_batches, PIECES_SCHEMA)


def _merge_spans(spans: str) -> Column:
    """Merge adjacent spans in a sorted array column."""
    first_spans = F.filter(
        spans, lambda span, i: ~get(spans, i - 1).end.eqNullSafe(span.start)
    )
    last_spans = F.filter(
        spans, lambda span, i: ~get(spans, i + 1).start.eqNullSafe(span.end)
    )
    return arrays_zip(first_spans.start.alias("start"), last_spans.end.alias("end"))


def merge_piece_results(pieces: DataFrame, count_col: str, text_col: str) -> DataFrame:
    """Combine the results for each piece's owned range into one row per text.

    Returns ``doc_id``, ``spans`` and the columns named by ``count_col`` and ``text_col``. Pieces
    of duplicate rows are numbered so that each input row produces its own output row.
    """
    text_keys = ["doc_id", "digest"]
    copy_number = row_number().over(
        Window.partitionBy(*text_keys, "origin").orderBy("origin")
    )
    parts = sort_array(
        collect_list(struct("origin", "spans", col(text_col).alias("kept")))
    )
    merged_text = array_join(col("parts.kept").cast("array<string>"), "")
    return (
        pieces.withColumn("copy", copy_number)
        .groupBy(*text_keys, "copy")
        .agg(parts.alias("parts"), F.sum(count_col).alias(count_col))
        .withColumns({"all": flatten("parts.spans"), text_col: merged_text})
        .select("doc_id", _merge_spans("all").alias("spans"), count_col, text_col)
        .withColumn(text_col, col(text_col).cast(pieces.schema[text_col].dataType))
    )
