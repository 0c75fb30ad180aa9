"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results that a job reuses are materialized there, so all data can be reread or
recomputed after an executor failure.
"""

from __future__ import annotations

import re
import tempfile
import uuid
import weakref
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termloom.sources import filesystem

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SCRATCH_DIR_NAME = "termloom-scratch"

_path_by_table: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_tables_in_scope: ContextVar[list[DataFrame]] = ContextVar("tables_in_scope")


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="termloom-"))
    return sc.getCheckpointDir()


def new_persistent_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint root for output that outlives the application."""
    return (
        f"{get_checkpoint_root(spark).rstrip('/')}/termloom-{label}-{uuid.uuid4().hex}"
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in a new directory that is deleted when the application exits."""
    folder = filesystem.make_temporary_folder(
        spark, get_checkpoint_root(spark), _SCRATCH_DIR_NAME
    )
    return f"{folder}/{label}"


def _write_scratch_table(
    spark: SparkSession, schema: StructType | str, parts: Iterable[DataFrame]
) -> DataFrame:
    path = new_scratch_path(spark, "table")
    filesystem.make_folder(spark, path)
    for df in parts:
        df.write.mode("append").parquet(path)
    table = spark.read.schema(schema).parquet(filesystem.literal_pattern(path))
    _path_by_table[table] = path.rpartition("/")[0]
    return table


def materialize_parts(
    spark: SparkSession, schema: StructType | str, parts: Iterable[DataFrame]
) -> DataFrame:
    """Materialize ``parts`` into a single table, writing each before requesting the next."""
    table = _write_scratch_table(spark, schema, parts)
    _tables_in_scope.get([]).append(table)
    return table


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a Parquet table in scratch storage and read it back.

    This truncates the lineage and gives downstream steps column pruning and accurate size
    statistics. The table lasts until the enclosing ``scratch_scope`` exits or, if there is none,
    until the application exits.
    """
    return materialize_parts(df.sparkSession, df.schema, [df])


def ensure_materialized(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is already a materialized table."""
    return df if df in _path_by_table else materialize(df)


def reads_only_materialized_files(df: DataFrame) -> bool:
    """Return whether ``df`` has input files and all of them are in scratch storage."""
    input_files = df.inputFiles()
    return bool(input_files) and all(
        f"/{_SCRATCH_DIR_NAME}" in path for path in input_files
    )


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables materialized by this module. They must not be read afterwards.

    Other DataFrames are ignored, so loops do not need to special-case their initial input.
    """
    for table in tables:
        if folder := _path_by_table.pop(table, None):
            filesystem.remove_if_owned(table.sparkSession, folder)


def replace_materialized(old_table: DataFrame | None, df: DataFrame) -> DataFrame:
    """Materialize ``df`` as the next state of an iteration, and only then discard ``old_table``.

    The new table outlives any ``scratch_scope``.
    """
    new_table = _write_scratch_table(df.sparkSession, df.schema, [df])
    if old_table is not None:
        discard(old_table)
    return new_table


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Discard all tables materialized inside the ``with`` block when it exits."""
    token = _tables_in_scope.set(tables := [])
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        discard(*tables)
