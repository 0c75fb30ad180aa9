"""An incrementally updated table that supports key lookups without a full scan."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from termloom.sources import filesystem
from termloom.sources.segments import MARK_SUCCESS, SegmentedTable
from termloom.workspace import materialize, scratch_scope

BUCKET_ROWS = 16_384
MAX_BUCKETS = 1 << 18


class BucketedTable(SegmentedTable):
    """A ``SegmentedTable`` whose folders are hash-partitioned into buckets by ``key``.

    Each folder's bucket count is a power of two based on its row count. A small update is therefore
    one file, and a key lookup reads about ``bucket_rows`` rows per folder regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        bucket_rows: int = BUCKET_ROWS,
    ):
        super().__init__(spark, path, schema, merge_fn)
        self.key, self._bucket_rows = key, bucket_rows

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(self.key), lit(n_buckets))

    def _scan(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(filesystem.literal_pattern, folders))

    @scratch_scope()
    def _write(self, kind: str, sequence_number: int, rows: DataFrame) -> None:
        rows = materialize(rows)
        n_buckets = min(
            MAX_BUCKETS, 1 << (rows.count() // self._bucket_rows).bit_length()
        )
        partition_cols = {
            "n_buckets": lit(n_buckets),
            "bucket": self._bucket(n_buckets),
        }
        writer = (
            rows.withColumns(partition_cols)
            .hint("rebalance", "bucket")
            .write.partitionBy(*partition_cols)
        )
        writer.options(**MARK_SUCCESS).parquet(self._new_folder(kind, sequence_number))

    def _buckets_in(self, bucket_root: str, hashes: list[int]) -> list[str]:
        n_buckets = int(bucket_root.rpartition("=")[2])
        bucket_paths = sorted(
            {f"{bucket_root}/bucket={value % n_buckets}" for value in hashes}
        )
        if 2 * len(bucket_paths) > n_buckets:
            return [bucket_root]
        return [
            bucket for bucket in bucket_paths if filesystem.exists(self.spark, bucket)
        ]

    def near(self, keys: DataFrame) -> DataFrame:
        """Read the unmerged rows in the buckets for ``keys``. Only bucket IDs are collected."""
        hashes = [
            value
            for (value,) in keys.select(self._bucket(MAX_BUCKETS)).distinct().collect()
        ]
        snapshot, segments = self._parts(self.last_number())
        return self._scan(
            [
                bucket
                for folder in snapshot + segments
                for bucket_root in filesystem.find_paths(
                    self.spark, folder, "n_buckets=*"
                )
                for bucket in self._buckets_in(bucket_root, hashes)
            ]
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the merged rows matching ``keys``. ``fold`` must merge each key independently."""
        return self.fold(self.near(keys).join(keys, self.key, "left_semi"))
