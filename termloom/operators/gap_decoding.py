"""Decode binary posting lists into rows. Malformed lists are rejected without failing the job."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from termloom.operators.skew import salted_join
from termloom.workspace import materialize

# Pickle the NumPy helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A nine-byte varint encodes 63 bits, the limit for a non-negative bigint.
_MAX_VALUE_BYTES = 9
_STEP_BYTES = 1 << 20


class DecodeResult(NamedTuple):
    postings: DataFrame
    rejected: DataFrame


def _decode(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Decode each posting to a row with ``doc_no, n``. A malformed list yields one ``n = 0`` row."""
    data = np.frombuffer(b"".join(batch["encoded"].to_pylist()), np.uint8)
    list_idx = np.repeat(np.arange(len(batch)), pc.binary_length(batch["encoded"]))
    is_list_end = np.diff(list_idx, append=len(batch)) > 0
    malformed = np.zeros(len(batch), bool)
    malformed[list_idx[is_list_end & (data >= 128)]] = True

    starts = np.flatnonzero(np.roll(is_list_end | (data < 128), 1))
    widths = np.diff(starts, append=len(data))
    list_idx = list_idx[starts]
    shifts = 7 * (np.arange(len(data)) - np.repeat(starts, widths))
    values = np.add.reduceat((data & 127).astype(np.int64) << shifts, starts)
    malformed[list_idx[(values == 0) | (widths > _MAX_VALUE_BYTES)]] = True
    n_postings, remainder = np.divmod(np.bincount(list_idx, minlength=len(batch)), 2)
    malformed |= (n_postings != batch["df"].to_numpy()) | (remainder > 0)

    is_valid = ~malformed[list_idx]
    (gaps, counts), list_idx = (
        values[is_valid].reshape(-1, 2).T,
        list_idx[is_valid][::2],
    )
    prefix_sums = np.cumsum(gaps)
    doc_numbers = (
        prefix_sums - (prefix_sums - gaps)[np.searchsorted(list_idx, list_idx)]
    )
    # Gaps are positive, so the first sum to overflow 63 bits wraps to a negative number.
    malformed[list_idx[doc_numbers < 0]] = True

    is_valid = ~malformed[list_idx]
    padding = (0, malformed.sum())
    row_indices = np.concatenate([list_idx[is_valid], np.flatnonzero(malformed)])
    return (
        batch.drop_columns(["df", "encoded"])
        .take(row_indices)
        .append_column("doc_no", pa.array(np.pad(doc_numbers[is_valid], padding)))
        .append_column("n", pa.array(np.pad(counts[is_valid], padding)))
    )


def _decode_batches(batches):
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["encoded"]), dtype=np.int64) // _STEP_BYTES
        )
        for start, length in zip(
            *np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
        ):
            yield _decode(batch.slice(start, length))


def decode_postings(
    posting_lists: DataFrame, doc_numbers: DataFrame, by: Sequence[str] = ()
) -> DecodeResult:
    """Decode the ``term, df, encoded`` rows of ``gap_encoded_postings`` into ``term, doc, n``.

    ``doc_numbers`` maps ``doc_no`` to ``doc`` within each ``by`` group. An invalid list is rejected
    in full, with a ``reason``: ``missing_value`` for a null, ``malformed`` for a truncated, zero or
    overlong value or a ``df`` mismatch, and ``unknown_document`` for an unmatched ``doc_no``.
    """
    posting_lists = materialize(
        posting_lists.withColumn("list_id", monotonically_increasing_id())
    )
    is_complete = isnotnull("term") & isnotnull("df") & isnotnull("encoded")
    key_cols = ["list_id", *by, "term"]
    schema = f"{posting_lists.select(key_cols).schema.toNullable().toDDL()}, doc_no long, n long"
    complete = posting_lists.filter(is_complete).select(*key_cols, "df", "encoded")
    decoded = materialize(complete.mapInArrow(_decode_batches, schema))
    resolved = salted_join(
        decoded, doc_numbers, [*by, "doc_no"], salt_by="list_id", how="left"
    )
    resolved = materialize(resolved)
    reason = when(col("n") == 0, "malformed").when(isnull("doc"), "unknown_document")
    errors = materialize(
        resolved.select("list_id", reason.alias("reason")).dropna().distinct()
    )

    postings = salted_join(
        resolved, errors, ["list_id"], salt_by="doc_no", how="left_anti"
    )
    incomplete = posting_lists.filter(~is_complete).withColumn(
        "reason", lit("missing_value")
    )
    rejected = (
        posting_lists.join(errors, "list_id").unionByName(incomplete).drop("list_id")
    )
    return DecodeResult(postings.select(*by, "term", "doc", "n"), rejected)
