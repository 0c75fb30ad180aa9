"""Pairwise comparison within each cell, or of queries against all rows, in bounded-size tasks.

Rows are split into slices, and each pair of slices to be compared forms one *tile*. Tasks reduce
their matches to a spanning forest or a few rows per query, so pairs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termloom.operators.skew import salted_join
from termloom.workspace import materialize

BLOCK_ROWS = 32_768

_MIN_BLOCK_ROWS = 1024


def group_by_tile(
    members: DataFrame, id_col: str, slice_rows: int, group_rows: int
) -> GroupedData:
    """Split each ``cell`` into tiles and pack whole tiles into groups of about ``group_rows`` rows.

    Adds ``tile`` and ``side``. Within a tile, side 0 rows are paired with each other and side -1
    rows with side 1 rows, so each pair in a cell is compared once. Singleton cells are dropped.

    Rows with the same non-null ``clique`` are already linked and need no comparison. A large clique
    is compared only with the rest of its cell, at a cost linear in its size.
    """
    is_large_clique = isnotnull("clique") & (col("count") > slice_rows // 4)
    cell_sizes = materialize(
        members.groupBy("cell", "clique")
        .count()
        .groupBy("cell")
        .agg(
            F.sum("count").alias("count"),
            F.max(when(is_large_clique, struct("count", "clique"))).alias("largest"),
        )
        .withColumn("n_loose", col("count") - coalesce("largest.count", lit(0)))
        .where("count > 1 AND n_loose > 0")
    )
    n_nonclique = col("n_loose")
    n_clique = col("count") - col("n_loose")
    nonclique_slices = ceil(n_nonclique / slice_rows)
    clique_slices = ceil(n_clique / slice_rows)
    n_rows = cell_sizes.agg(
        F.sum(col("count") * nonclique_slices + n_nonclique * clique_slices)
    ).first()[0]

    in_clique = col("clique") == col("largest.clique")
    id_hash = F.hash(id_col)
    row_slice = when(in_clique, nonclique_slices + pmod(id_hash, clique_slices))
    row_slice = row_slice.otherwise(pmod(id_hash, nonclique_slices))
    other_slice = col("other_slice")
    n_replicas = when(in_clique, nonclique_slices).otherwise(
        nonclique_slices + clique_slices
    )
    return (
        salted_join(members, cell_sizes, ["cell"], salt_by=id_col, size="count")
        .withColumn("other_slice", explode(sequence(lit(0), n_replicas - 1)))
        .select(
            *members.columns,
            xxhash64(
                "cell", least(row_slice, other_slice), greatest(row_slice, other_slice)
            ).alias("tile"),
            signum(row_slice - other_slice).cast("int").alias("side"),
        )
        .withColumn("tile_group", pmod("tile", (n_rows or 0) // group_rows + 1))
        .groupBy("tile_group")
    )


def block_cross_join(
    queries: DataFrame,
    candidates: DataFrame,
    compare: Callable[[pa.Table, pa.Table], Iterable[list[np.ndarray]]],
    schema: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compare every block of ``queries`` with every block of ``candidates`` exactly once.

    Both inputs should be materialized. Rows are assigned to blocks by a hash of ``id``, so clusters
    of similar rows cannot cause skew. ``compare`` receives two non-empty blocks and yields the
    columns of ``schema`` in any number of batches.
    """
    spark = candidates.sparkSession
    n_rows = candidates.count()
    output_schema = StructType.fromDDL(schema)
    n_cores = spark.sparkContext.defaultParallelism
    arrow_schema = to_arrow_schema(output_schema)
    n_query_blocks = queries.count() // block_rows + 1
    # Split smaller tables into more blocks than memory requires, to use all cores.
    n_candidate_blocks = max(
        n_rows // block_rows + 1,
        min(n_cores // n_query_blocks, n_rows // _MIN_BLOCK_ROWS),
    )
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(n_query_blocks * n_candidate_blocks, max(n_cores, n_partitions))

    def hash_block(n_blocks: int) -> Column:
        return array(pmod(F.hash("id"), lit(n_blocks)))

    def all_blocks(n_blocks: int) -> Column:
        return sequence(lit(0), lit(n_blocks - 1))

    def partition_by_tile(
        df: DataFrame, query_blocks: Column, candidate_blocks: Column
    ) -> GroupedData:
        tiles = transform(
            query_blocks,
            lambda i: transform(candidate_blocks, lambda j: i * n_candidate_blocks + j),
        )
        df = df.withColumn("tile", explode(flatten(tiles)))
        return df.repartitionById(n_tasks, "tile").groupBy("tile")

    def compare_blocks(left: pa.Table, right: pa.Table) -> pa.Table:
        results = (
            compare(left.combine_chunks(), right.combine_chunks())
            if left and right
            else []
        )
        batches = [pa.record_batch(columns, arrow_schema) for columns in results]
        return pa.Table.from_batches(batches, arrow_schema).combine_chunks()

    query_tiles = partition_by_tile(
        queries, hash_block(n_query_blocks), all_blocks(n_candidate_blocks)
    )
    return query_tiles.cogroup(
        partition_by_tile(
            candidates, all_blocks(n_query_blocks), hash_block(n_candidate_blocks)
        )
    ).applyInArrow(compare_blocks, output_schema)


class UnionFind:
    """Disjoint sets over ``range(size)``. ``roots`` maps each element to its set's minimum."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (unmerged := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[unmerged]]
            right = self.roots[right[unmerged]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents
