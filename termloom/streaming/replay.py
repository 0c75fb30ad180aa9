"""Backfill a streaming job's tables by replaying stored rows.

Rows are hash-partitioned into deliveries, so they arrive in arbitrary order. The job stops after
each delivery and resumes from its checkpoint for the next, as a scheduled job would. Deliveries
are staged next to the checkpoint, so rerunning a failed backfill resumes it. Rerunning a completed
backfill raises ``FileExistsError``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from termloom.operators.skew import input_bytes
from termloom.sources import filesystem
from termloom.sources.archive import unpack_files
from termloom.sources.corpus_folder import FILES_PER_BATCH, watch_folder
from termloom.sources.segments import MARK_SUCCESS
from termloom.streaming.base import StreamJob
from termloom.streaming.corpus import FolderIndex

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_THRESHOLD_KEY = "spark.sql.sources.parallelPartitionDiscovery.threshold"
_MIN_PARTITION_BYTES = 512 << 10


def _create_sized_session(df: DataFrame, n_batches: int) -> SparkSession:
    """Clone the session, sizing its parallelism for ``df`` split into ``n_batches`` batches.

    Streaming queries never coalesce small partitions, and by default they launch one listing task
    per incoming file. That task overhead is incurred again in every micro-batch.
    """
    spark = df.sparkSession
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key) or key.startswith("spark.termloom."):
            session.conf.set(key, value)
    max_partitions = input_bytes(df) // n_batches // _MIN_PARTITION_BYTES + 2
    session.conf.set(
        _SHUFFLE_PARTITIONS_KEY,
        min(int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), max_partitions),
    )
    session.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    session.conf.set(_LISTING_THRESHOLD_KEY, FILES_PER_BATCH)
    return session


class _Backfill:
    """Stage a job's deliveries and move them from ``waiting`` to ``delivered`` one at a time."""

    def __init__(
        self, df: DataFrame, job: StreamJob, n_deliveries: int, n_batches: int = 1
    ):
        self.spark = _create_sized_session(df, n_batches)
        self._job = job
        self._finished = f"{job.path}/_BACKFILLED"
        staging_markers = filesystem.find_paths(
            self.spark, job.path, "feed-*/waiting/_SUCCESS"
        )
        # A checkpoint with no staged deliveries belongs to a different stream.
        if filesystem.exists(
            self.spark, self._finished if staging_markers else job.checkpoint
        ):
            raise FileExistsError(
                f"{job.path} has been filled already; name a new output"
            )
        if staging_markers:
            self._feed = staging_markers[0].removesuffix("/waiting/_SUCCESS")
        else:
            self._feed = filesystem.new_owned_path(self.spark, job.path, "feed")
            delivery_id = pmod(xxhash64(*df.columns), lit(n_deliveries))
            writer = df.withColumn("delivery", delivery_id).write.options(
                **MARK_SUCCESS
            )
            writer.partitionBy("delivery").parquet(f"{self._feed}/waiting")
        self.delivered = f"{self._feed}/delivered"
        filesystem.make_folder(self.spark, self.delivered)

    def run(
        self, stream: DataFrame, on_delivery: Callable[[str], None] = lambda _: None
    ) -> DataFrame:
        if filesystem.exists(self.spark, self._job.checkpoint):
            self._job.start(stream).awaitTermination()
        pending_paths = filesystem.find_paths(
            self.spark, self._feed, "waiting/delivery=*"
        )
        for path in pending_paths:
            on_delivery(path)
            filesystem.move(
                self.spark, path, f"{self.delivered}/{path.rpartition('=')[2]}"
            )
            self._job.start(stream).awaitTermination()
        if not pending_paths:
            self._job.start(stream).awaitTermination()
        filesystem.make_empty_file(self.spark, self._finished)
        filesystem.remove_if_owned(self.spark, self._feed)
        return self._job.result()


def replay_rows(df: DataFrame, job: StreamJob, n_deliveries: int = 3) -> DataFrame:
    """Stream all rows of ``df`` through ``job`` and return its result."""
    backfill = _Backfill(df, job, n_deliveries)
    reader = backfill.spark.readStream.schema(df.schema).option(
        "recursiveFileLookup", True
    )
    pattern = filesystem.literal_pattern(backfill.delivered)
    if pattern != backfill.delivered:
        # Spark reads a batch once for each of its files whose path contains a glob character.
        reader = reader.option("maxFilesPerTrigger", 1)
    return backfill.run(reader.parquet(pattern))


def replay_file_deliveries(
    files: DataFrame, job: FolderIndex, n_deliveries: int = 3
) -> DataFrame:
    """Replay ``doc, file_bytes`` rows as files in the directory that ``job`` watches."""
    backfill = _Backfill(files, job, n_deliveries, files.count() // FILES_PER_BATCH + 1)
    reader = backfill.spark.read.schema(files.schema)
    filesystem.make_folder(backfill.spark, job.folder)
    return backfill.run(
        watch_folder(backfill.spark, job.folder),
        lambda path: unpack_files(
            reader.parquet(filesystem.literal_pattern(path)), job.folder
        ),
    )
