"""Join selections computed on narrow projections back to the full documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    isnull,
    lit,
    struct,
    xxhash64,
)


def row_key(*content_cols: str) -> Column:
    """Build a key that distinguishes rows with duplicate or null ids. Sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("no_id"),
        "doc_id",
        xxhash64(*content_cols).alias("content"),
    ).alias("key")


def replicate_rows_by_key(
    docs: DataFrame, key: Column, copy_counts: DataFrame
) -> DataFrame:
    """Repeat one matching document ``copies`` times per ``key, copies`` row of ``copy_counts``."""
    # Materialized fields are all nullable. Casting the key only at the join would add a shuffle.
    key = key.cast(copy_counts.schema["key"].dataType).alias("key")
    unique_docs = docs.select(key, struct("*").alias("row")).dropDuplicates(["key"])
    copies = explode(array_repeat(lit(True), col("copies").cast("int")))
    return unique_docs.join(copy_counts, "key").select("row", copies).select("row.*")
