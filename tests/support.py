"""Shared test helpers."""

from __future__ import annotations

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark import TaskContext

from termloom.operators.skew import HOT_KEY_ROWS
from termloom.sources.tables import SCHEMAS

# Force small inputs through the large-table code paths: salting, shuffle joins and many partitions.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

parametrize_larger_and_awkward = pytest.mark.parametrize(
    "data_dir", ["larger", "awkward"], indirect=True
)

_COMPOSITE_TYPES = (dict, list, tuple, datetime)
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def create_arrow_table(schema: str, rows) -> pa.Table:
    columns = map(str.split, schema.split(","))
    arrow_schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, schema: str, rows):
    """Create a DataFrame from ``rows`` via Arrow, so that scans do not need a Python worker."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


@contextmanager
def session_settings(spark, settings):
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in reversed(original_conf.items()):
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def fail_first_task_attempts(df):
    """Wrap ``df`` so that each task fails on its first attempt, after emitting its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of a task")

    return df.mapInArrow(fail_first_attempt, df.schema)


def _to_nested_tuple(value):
    if isinstance(value, datetime):
        return round(value.timestamp() * 1e6)
    items = value.values() if isinstance(value, dict) else value
    return tuple(
        [
            _to_nested_tuple(item) if isinstance(item, _COMPOSITE_TYPES) else item
            for item in items
        ]
    )


def collect_rows(df) -> list[tuple]:
    """Collect the rows of ``df`` in order, converting arrays and structs to tuples."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [_to_nested_tuple(row) for row in zip(*columns)]


def _sort_key(row):
    exact_key = repr([value for value in row if not isinstance(value, (float, tuple))])
    return exact_key, *[value for value in row if isinstance(value, float)]


def _is_close(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return type(one) is type(other) and one == other


def assert_same_rows(df, expected) -> None:
    """Assert that rows match in any order, including duplicates, comparing floats to nine digits."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(map(_to_nested_tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row!r:.400} != {expected_row!r:.400}"
    assert len(actual) == len(expected)


def run_sql(query: str, data_dir) -> tuple[list[str], list[tuple]]:
    """Run ``query`` in DuckDB over the tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        relation = connection.sql(query)
        return list(relation.columns), relation.fetchall()


def list_part_files(directory) -> list[Path]:
    return sorted(Path(directory).glob("part-*"))


def read_part_files(directory) -> str:
    """Read and concatenate the part files in ``directory`` in filename order."""
    return b"".join(part.read_bytes() for part in list_part_files(directory)).decode()


def get_final_plan(df) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df) -> int:
    """Execute ``df`` and count shuffle records written, excluding materialized and cached inputs."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = (node.children().apply(i) for i in range(node.children().size()))
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            map(sum_shuffle_records, children)
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def record_calls(monkeypatch, target, name: str) -> list[tuple]:
    """Spy on ``target.<name>`` and return a list that records each call's positional arguments."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls
