"""Parse stored text lines into typed rows.

A ``lines`` DataFrame has a ``line`` column. Any other column, such as a run id, is passed through.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    concat_ws,
    count,
    explode,
    get,
    lit,
    size,
    split,
    when,
)

from termloom.functions import records
from termloom.functions.arrays import materialize_once
from termloom.operators.skew import salted_join


@dataclass(frozen=True)
class RecordLayout:
    """Validation and parsing rules for a record format. Each takes a line's array of fields."""

    has_all_fields: Callable[[Column], Column]
    has_sound_numbers: Callable[[Column], Column]
    columns: Callable[[Column], dict[str, Column]]


LAYOUTS = {
    "index": RecordLayout(
        has_all_fields=lambda fields: size(fields) >= 2,
        has_sound_numbers=lambda fields: records.is_number(get(fields, 1)),
        columns=lambda fields: {
            "term": get(fields, 0),
            "avg_text": get(fields, 1),
            "postings_text": get(fields, 2),
        },
    ),
    "term_idf": RecordLayout(
        has_all_fields=lambda fields: size(fields) == 4,
        has_sound_numbers=lambda fields: (
            records.is_int32(get(fields, 2)) & records.is_number(get(fields, 3))
        ),
        columns=lambda fields: {
            "doc": get(fields, 0),
            "term": get(fields, 1),
            "n": get(fields, 2).try_cast("long"),
            "idf": get(fields, 3).try_cast("double"),
        },
    ),
}


def _with_reject_reason(lines: DataFrame, layout: str) -> DataFrame:
    rules, fields = LAYOUTS[layout], col("_fields")
    reason = when(~rules.has_all_fields(fields), "field_count").when(
        ~rules.has_sound_numbers(fields), "bad_number"
    )
    split_lines = lines.withColumn(
        "_fields", materialize_once(records.split_fields("line"))
    )
    return split_lines.withColumn("reason", reason)


def find_malformed_records(lines: DataFrame, layout: str) -> DataFrame:
    """Return malformed lines with a ``reason`` of ``field_count`` or ``bad_number``."""
    return (
        _with_reject_reason(lines, layout)
        .filter(col("reason").isNotNull())
        .drop("_fields")
    )


def parse_records(lines: DataFrame, layout: str, *, strict: bool = False) -> DataFrame:
    """Parse lines into columns. Malformed lines are dropped, or fail the job if ``strict``."""
    is_valid = col("reason").isNull()
    if strict:
        message = concat_ws(": ", lit(f"malformed {layout} line"), "reason", "line")
        is_valid = assert_true(is_valid, message).isNull()
    valid_lines = _with_reject_reason(lines, layout).filter(is_valid)
    columns = LAYOUTS[layout].columns(col("_fields"))
    return valid_lines.withColumns(columns).drop("line", "_fields", "reason")


def split_records(lines: DataFrame, layout: str) -> DataFrame:
    """Split lines into columns without validation. Missing or unparsable fields become null."""
    return lines.withColumns(LAYOUTS[layout].columns(split("line", "\t"))).drop("line")


def _parse_posting_entries(index_text: DataFrame) -> DataFrame:
    entries = index_text.withColumn(
        "entry", explode(records.split_postings("postings_text"))
    )
    parsed = entries.withColumn(
        "n", materialize_once(records.parse_posting_count(col("entry")))
    )
    return parsed.drop("avg_text", "avg_freq", "postings_text")


def explode_postings(index_text: DataFrame) -> DataFrame:
    """Explode ``postings_text`` to one ``term, doc, n`` row per valid entry, keeping duplicates."""
    valid_entries = _parse_posting_entries(index_text).filter(col("n").isNotNull())
    postings = valid_entries.withColumn(
        "entry", records.parse_posting_doc(col("entry"))
    )
    return postings.withColumnRenamed("entry", "doc")


def find_malformed_entries(index_text: DataFrame) -> DataFrame:
    """Return ``term, entry`` for the malformed entries that ``explode_postings`` drops."""
    return _parse_posting_entries(index_text).filter(col("n").isNull()).drop("n")


def deduplicate_postings(postings: DataFrame) -> DataFrame:
    """Deduplicate postings on ``run_id, doc, term``, keeping the maximum ``n``."""
    deduplicated = postings.groupBy("run_id", "doc", "term").agg(F.max("n").alias("n"))
    # The filter is always true. As in ``terms.count_rows``, it lets all branches reuse the shuffle.
    return deduplicated.filter(col("n") > 0)


def get_latest_postings(postings: DataFrame) -> DataFrame:
    """Return ``doc, term, n`` using only the latest run that indexed each document."""
    postings = deduplicate_postings(postings)
    latest_runs = postings.groupBy("doc").agg(
        F.max("run_id").alias("newest_run"), count("*").alias("n_postings")
    )
    joined = salted_join(
        postings, latest_runs, ["doc"], salt_by="term", size="n_postings", how="left"
    )
    return joined.filter(col("run_id").eqNullSafe(col("newest_run"))).select(
        "doc", "term", "n"
    )
