"""Reports of a job's rejected rows, stored as a Parquet table inside its output folder.

The table's name starts with ``_``, so readers of the output ignore it. Overwriting the output
also replaces its report.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from termloom.sources.filesystem import find_paths, literal_pattern
from termloom.workspace import materialize, scratch_scope

_REJECTS_FOLDER = "_set_aside"


class MalformedInputError(ValueError):
    """Raised in strict mode for input that would otherwise go to the reject report."""


def write_reject_report(rejected: DataFrame, output: str) -> None:
    """Append rejected rows to the report of a newly written output."""
    rejected.write.mode("append").parquet(f"{output}/{_REJECTS_FOLDER}")


def write_with_reject_report(
    rows: DataFrame,
    is_rejected: Column,
    write_fn: Callable[..., None],
    output: str,
    **options,
) -> None:
    """Send rows matching ``is_rejected`` to the report and write the rest with ``write_fn``."""
    # The rows are read three times: to sample the sort bounds, to sort and to write the report.
    with scratch_scope():
        rows = materialize(rows)
        write_fn(rows.filter(~is_rejected), output, **options)
        write_reject_report(rows.filter(is_rejected), output)


def read_reject_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows rejected by the job that wrote ``output``."""
    part_files = find_paths(spark, output, f"{_REJECTS_FOLDER}/part-*")
    if not part_files:
        raise FileNotFoundError(f"{output} holds no report")
    return spark.read.parquet(*map(literal_pattern, part_files))


def raise_if_rejected(rejected: DataFrame) -> None:
    """Raise if any row was rejected. Strict jobs call this before modifying their output."""
    example = rejected.first()
    if example is not None:
        raise MalformedInputError(
            f"malformed input, for example {example.asDict()!r:.500}"
        )
