"""A log-structured Parquet table that uses numbered directories to make writes idempotent."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termloom.sources import filesystem

MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}

# Every COMPACT_FROM segments, compact if their total size has reached that of the last snapshot.
# This keeps an update's amortized cost near its own size. At COMPACT_AT segments, always compact.
COMPACT_FROM, COMPACT_AT = 16, 512


class SegmentedTable:
    """A table with one *segment* directory per update, merged on read by ``fold``.

    A directory is visible only after its write commits (``_SUCCESS``), so readers never see a
    partial update. Write cost scales with the size of the update, not the table. A *snapshot*
    directory covers all updates up to its number. Concurrent writers are not supported.

    Directories superseded by a snapshot are deleted only if this application wrote them. Those
    from earlier applications are left in place; ``superseded`` lists them for manual cleanup.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.fold = fold

    def _finished(self, kind: str) -> dict[int, str]:
        markers = filesystem.find_paths(self.spark, self.path, f"{kind}-*/_SUCCESS")
        folders = (marker.removesuffix("/_SUCCESS") for marker in markers)
        return {int(folder.split("-")[-2]): folder for folder in folders}

    def _scan(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*map(filesystem.literal_pattern, folders))

    def _new_folder(self, kind: str, number: int) -> str:
        # Use a unique directory per attempt so a failed write's files cannot mix with the retry's.
        return filesystem.new_owned_path(self.spark, self.path, f"{kind}-{number:010d}")

    def _write(self, kind: str, number: int, df: DataFrame) -> None:
        df.write.options(**MARK_SUCCESS).parquet(self._new_folder(kind, number))

    def _parts(self, up_to: int) -> tuple[list[str], list[str]]:
        """Return the latest snapshot (if any) and subsequent segments as of update ``up_to``."""
        snapshots = self._finished("snapshot")
        segments = self._finished("segment")
        if (
            0 <= up_to < max(snapshots, default=-1)
            and up_to not in snapshots | segments
        ):
            raise LookupError(f"update {up_to} of {self.path} has been compacted away")
        base = max((number for number in snapshots if number <= up_to), default=-1)
        newer_segments = [
            folder for number, folder in segments.items() if base < number <= up_to
        ]
        return [snapshots[base]] if base >= 0 else [], newer_segments

    def _free(self) -> None:
        for folder in self.superseded():
            filesystem.remove_if_owned(self.spark, folder)

    def _compact_when_due(self, number: int) -> None:
        snapshot, segments = self._parts(number)
        if len(segments) % COMPACT_FROM == 0 and (
            len(segments) >= COMPACT_AT
            or filesystem.total_bytes(self.spark, segments)
            >= filesystem.total_bytes(self.spark, snapshot)
        ):
            # Retain the files this snapshot supersedes until the next one, for in-flight readers.
            self._free()
            self._write("snapshot", number, self.read(number))

    def last_number(self) -> int:
        """Return the number of the latest committed update, or -1 if there is none."""
        return max(self._finished("{segment,snapshot}"), default=-1)

    def add(self, number: int, df: DataFrame) -> None:
        """Write ``df`` as update ``number``, unless that or a later update is already committed."""
        if number > self.last_number():
            self._write("segment", number, df)
            self._compact_when_due(number)

    def append(self, df: DataFrame) -> None:
        """Write ``df`` as the next update."""
        self.add(self.last_number() + 1, df)

    def restore(self, df: DataFrame, segment_col: str) -> None:
        """Restore an exported table in one pass, as updates 0, 1, ... ordered by ``segment_col``.

        Existing updates are skipped, so an interrupted restore is safe to retry.
        """
        staging_path = filesystem.new_owned_path(self.spark, self.path, "_restoring")
        last_committed = self.last_number()
        df.hint("rebalance", segment_col).write.partitionBy(segment_col).parquet(
            staging_path
        )
        folders = filesystem.find_paths(self.spark, staging_path, f"{segment_col}=*")
        for number, folder in enumerate(
            sorted(folders, key=lambda f: int(f.rpartition("=")[2]))
        ):
            if number > last_committed:
                segment_path = self._new_folder("segment", number)
                filesystem.move(self.spark, folder, segment_path)
                filesystem.make_empty_file(self.spark, f"{segment_path}/_SUCCESS")
        filesystem.remove_if_owned(self.spark, staging_path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Readers see the old data until the write commits."""
        self._write("snapshot", self.last_number() + 1, df)
        self._free()

    def compact(self) -> None:
        """Write the merged table as a snapshot now, then clean up superseded directories."""
        number = self.last_number()
        if number >= 0 and number not in self._finished("snapshot"):
            self._write("snapshot", number, self.read(number))
        self._free()

    def superseded(self) -> list[str]:
        """List the superseded and uncommitted directories, which the table does not need."""
        snapshot, segments = self._parts(self.last_number())
        folders = filesystem.find_paths(self.spark, self.path, "{segment,snapshot}-*")
        return sorted(set(folders) - {*snapshot, *segments})

    def segment(self, number: int) -> DataFrame:
        """Return the rows of a single committed update."""
        return self._scan([self._finished("segment")[number]])

    def since(self, number: int) -> DataFrame:
        """Read the updates after ``number``, or all stored rows if compaction removed any."""
        segments = self._finished("segment")
        required = range(number + 1, self.last_number() + 1)
        if all(n in segments for n in required):
            return self._scan([segments[n] for n in required])
        return self.unfolded()

    def unfolded(self, up_to: int | None = None) -> DataFrame:
        """Read the latest snapshot and subsequent segments without applying ``fold``."""
        snapshot, segments = self._parts(self.last_number() if up_to is None else up_to)
        return self._scan(snapshot + segments)

    def read(self, up_to: int | None = None) -> DataFrame:
        """Return the merged table as of update ``up_to`` (the latest by default)."""
        return self.fold(self.unfolded(up_to))
