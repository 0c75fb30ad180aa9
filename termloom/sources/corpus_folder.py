"""Read a flat folder of text files as a corpus.

Each file directly inside the folder is a document, identified by its base name. Names starting with
``_`` or ``.`` are skipped, a leading byte order mark is dropped and invalid UTF-8 becomes U+FFFD.
Lines end at LF, CR or CRLF. Plain files are read in splits, so no task holds a whole file.

``*.gz`` files are decompressed, as are ``*.bz2``, ``*.deflate``, ``*.lz4``, ``*.snappy`` and
``*.zst`` files whose header matches their extension. A corrupt file fails the job. Plain text with
a codec extension is read as text, while data compressed with a different codec fails the job rather
than being misread. The session setting ``spark.termloom.compressedExtensions``, such as ``gz,bz2``,
delegates more formats to Spark's built-in codecs, which are selected by extension alone.

A large bzip2 file is split across tasks like a plain file. The other formats are not splittable, so
if such a file exceeds the folder's bytes per core, its task only decompresses it and the lines are
repartitioned across tasks.

Spark's file scans keep the full file list on the driver. A folder with more entries than
``spark.termloom.maxScannedFiles`` is therefore not scanned: tasks get their files from the stored
listing and open them through PyArrow. Both read paths return the same lines.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    replace,
    sequence,
    split,
    substring_index,
    url_decode,
    when,
)

from termloom.sources import filesystem
from termloom.sources.filesystem import literal_pattern
from termloom.sources.listing import is_hidden, list_matches, list_paths
from termloom.sources.unpacking import (
    CODEC_EXTENSIONS,
    COMPRESSED_EXTENSIONS,
    read_file_lines,
)

#: Files that need content inspection are loaded whole through Spark's file systems up to this
#: on-disk size. Larger files are streamed through PyArrow in byte ranges of this size.
WHOLE_FILE_BYTES = 32 << 20
MAX_SCANNED_FILES = "spark.termloom.maxScannedFiles"
FILES_PER_BATCH = 1000

# Spark's file index takes about a gigabyte for this many files.
_DEFAULT_SCANNED_FILES = "1000000"
# Minimum assumed parallelism, since an autoscaling cluster has few cores at planning time.
_MIN_SHARES = 8

# Spark skips most hidden names itself, but not those that look like a partition, such as "_a=b".
_VISIBLE = "[!_.]*"
# Spark's readers treat these files as in-progress copies and never list them.
_UNLISTED_SUFFIX = "._COPYING_"
_BYTE_ORDER_MARK_SIZE = 3

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Builds a filter condition from the file name and file size columns.
_FilePredicate = Callable[[Column, Column], Column]


def _decode_file_name(name: Column) -> Column:
    """Decode a URI-encoded file name reported by Spark, treating ``+`` as a literal."""
    return url_decode(replace(name, lit("+"), lit("%2B"))).alias("doc")


def _doc_name_column() -> Column:
    return _decode_file_name(col("_metadata.file_name"))


def _steps(uri: Column) -> Column:
    """Split the path of ``uri`` into its components, starting at the root."""
    return split(regexp_replace(uri, r"\A[^:]+:(//[^/]*)?/", ""), "/")


def _has_codec_extension(name: Column) -> Column:
    return name.rlike(rf"(?i)\.({'|'.join(CODEC_EXTENSIONS)})\z")


def _is_unsplittable(name: Column) -> Column:
    return _has_codec_extension(name) & ~name.endswith(".bz2")


def _accept_all_files(name: Column, size: Column) -> Column:
    return lit(True)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _split_into_byte_ranges(files: DataFrame, size: int) -> DataFrame:
    """Split each listed file into ranges of ``size`` bytes, assigned to tasks round-robin."""
    last_range_index = expr(f"greatest(n_bytes - 1, 0) div {size:d}")
    ranges = files.withColumn("number", explode(sequence(lit(0), last_range_index)))
    n_tasks = min(
        _get_shuffle_partitions(files.sparkSession),
        ranges.filter("n_bytes > 0").count() + 1,
    )
    partition_id = pmod(F.hash("path") + col("number"), lit(n_tasks)).cast("int")
    # A retried task must emit lines in the same order, as they may be repartitioned round-robin.
    sorted_ranges = ranges.repartitionById(n_tasks, partition_id).sortWithinPartitions(
        "path", "number"
    )
    return sorted_ranges.select(
        "doc",
        "n_bytes",
        "path",
        when(col("n_bytes") == 0, lit(b"")).alias("content"),
        (col("number") * size).alias("start"),
        least((col("number") + 1) * size, "n_bytes").alias("stop"),
    )


def _repartition_round_robin(lines: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition lines round-robin. Their order is deterministic, so retries need no sort."""
    partition_id = pmod(monotonically_increasing_id(), lit(n_tasks)).cast("int")
    return (
        lines.withColumn("task", partition_id)
        .repartitionById(n_tasks, "task")
        .drop("task")
    )


class _ListingSummary(NamedTuple):
    """File listing statistics used to choose a read strategy."""

    n_entries: int
    n_bytes: int
    n_doubtful: int
    largest_indivisible: int


class TextFiles:
    """Reader for the files in ``folder``, optionally restricted to the given ``names``.

    With ``glob``, ``folder`` is a pattern with ``*``, ``?``, ``[a-z]`` or ``{a,b}`` that matches
    folders or files. Files with the same name then form one document. ``entries`` is the stored
    listing, including hidden names and subfolders.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        glob: bool = False,
        names: Sequence[str] | None = None,
    ):
        pattern = filesystem.resolve_input_pattern(spark, folder, glob=glob)
        if not glob and not filesystem.exists(spark, folder):
            raise FileNotFoundError(f"{folder} does not exist")
        self._spark = spark
        self._glob = glob
        self._depth = filesystem.depth(spark, folder)
        paths = [folder] if names is None else [f"{folder}/{name}" for name in names]
        self._patterns = (
            [pattern] if names is None else [literal_pattern(path) for path in paths]
        )
        use_glob = glob and names is None
        self.entries = (
            list_matches(spark, pattern) if use_glob else list_paths(spark, paths)
        )

    @cached_property
    def _summary(self) -> _ListingSummary:
        name = col("doc")
        is_visible_file = ~col("is_dir") & ~is_hidden("doc")
        totals = self.entries.agg(
            count("*"),
            F.sum(when(is_visible_file, col("n_bytes"))),
            count_if(is_visible_file & self._needs_a_look(name)),
            F.max(when(is_visible_file & _is_unsplittable(name), col("n_bytes"))),
        )
        return _ListingSummary(*(total or 0 for total in totals.first()))

    @property
    def n_entries(self) -> int:
        """The corpus size used for IDF: all entries, including hidden names and subfolders."""
        return self._summary.n_entries

    @cached_property
    def _is_scanned(self) -> bool:
        limit = self._spark.conf.get(MAX_SCANNED_FILES, _DEFAULT_SCANNED_FILES)
        return self.n_entries <= int(limit)

    def _is_direct(self, uri: Column) -> Column:
        path_parts = _steps(uri)
        is_direct = F.size(path_parts) <= self._depth + 1
        return (
            is_direct & ~is_hidden(path_parts[self._depth - 1])
            if self._glob
            else is_direct
        )

    def _load(self, file_format: str) -> DataFrame:
        # Without recursive lookup, partition discovery would treat a subfolder like "year=2023"
        # as the whole table.
        files = self._spark.read.load(
            self._patterns,
            file_format,
            pathGlobFilter=_VISIBLE,
            recursiveFileLookup=True,
        )
        return files.filter(self._is_direct(col("_metadata.file_path")))

    @cached_property
    def _text(self) -> DataFrame:
        return self._load("text")

    @cached_property
    def _binary(self) -> DataFrame:
        return self._load("binaryFile")

    @staticmethod
    def _scanned(scan: DataFrame, predicate: _FilePredicate) -> DataFrame:
        return scan.filter(
            predicate(col("_metadata.file_name"), col("_metadata.file_size"))
        )

    def _listed(self, predicate: _FilePredicate) -> DataFrame:
        files = self.entries.filter(~col("is_dir") & ~is_hidden("doc"))
        return files.filter(predicate(col("doc"), col("n_bytes")))

    def _needs_a_look(self, name: Column) -> Column:
        """Check whether Spark's text reader would skip the file or might misdetect its format."""
        trusted_extensions = self._spark.conf.get(COMPRESSED_EXTENSIONS, "gz").split(
            ","
        )
        is_trusted = substring_index(name, ".", -1).isin(trusted_extensions)
        return _has_codec_extension(name) & ~is_trusted | name.endswith(
            _UNLISTED_SUFFIX
        )

    def contents(self, predicate: _FilePredicate = _accept_all_files) -> DataFrame:
        """Return one row per file, or per byte range of a large file, for ``sources.unpacking``."""
        if not self._is_scanned:
            return _split_into_byte_ranges(self._listed(predicate), WHOLE_FILE_BYTES)

        def can_load_whole(name, size):
            return size.between(1, WHOLE_FILE_BYTES) & ~name.endswith(_UNLISTED_SUFFIX)

        whole_files = self._scanned(
            self._binary, lambda *file: predicate(*file) & can_load_whole(*file)
        )
        remaining_files = self._listed(
            lambda *file: predicate(*file) & ~can_load_whole(*file)
        )
        return _split_into_byte_ranges(remaining_files, WHOLE_FILE_BYTES).union(
            whole_files.select(
                _doc_name_column(), "length", "path", "content", lit(0), "length"
            )
        )

    def _read(self, predicate: _FilePredicate) -> DataFrame:
        """Read the lines of the matching files, without repartitioning after decompression."""
        if not self._is_scanned:
            return read_file_lines(self.contents(predicate))

        def can_use_text_reader(name, size):
            return predicate(name, size) & ~self._needs_a_look(name)

        def needs_inspection(name, size):
            return predicate(name, size) & self._needs_a_look(name)

        text = make_valid_utf8("value").alias("text")
        lines = self._scanned(self._text, can_use_text_reader).select(
            _doc_name_column(), text
        )
        if not self._summary.n_doubtful:
            return lines
        return lines.union(read_file_lines(self.contents(needs_inspection)))

    def lines(self) -> DataFrame:
        """Return one ``doc, text`` row per line. Files without lines produce no rows."""
        parallelism = max(self._spark.sparkContext.defaultParallelism, _MIN_SHARES)
        bytes_per_task = max(self._summary.n_bytes // parallelism, WHOLE_FILE_BYTES)
        if self._summary.largest_indivisible <= bytes_per_task:
            return self._read(_accept_all_files)

        def is_oversized(name, size):
            return _is_unsplittable(name) & (size > bytes_per_task)

        repartitioned_lines = _repartition_round_robin(
            self._read(is_oversized),
            min(parallelism, _get_shuffle_partitions(self._spark)),
        )
        return self._read(lambda *file: ~is_oversized(*file)).union(repartitioned_lines)

    def names(self) -> DataFrame:
        """Return the ``doc`` of every file, including empty files."""
        return self._listed(_accept_all_files).select("doc")

    def lineless(self) -> DataFrame:
        """Return the ``doc`` of every document that has no lines."""

        # A plain file larger than a BOM must have lines, so only the other files are opened.
        def may_be_empty(name, size):
            return (size <= _BYTE_ORDER_MARK_SIZE) | _has_codec_extension(name)

        nonempty_by_size = self._listed(lambda *file: ~may_be_empty(*file)).select(
            "doc"
        )
        nonempty_by_content = self._read(may_be_empty).select("doc").distinct()
        return (
            self.names()
            .distinct()
            .join(nonempty_by_size.union(nonempty_by_content), "doc", "left_anti")
        )


def read_corpus(spark: SparkSession, folder: str, *, glob: bool = False) -> DataFrame:
    """Read one ``doc, text`` row per line, plus one with null text for each file without lines."""
    files = TextFiles(spark, folder, glob=glob)
    return files.lines().unionByName(files.lineless(), allowMissingColumns=True)


def watch_folder(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Return a stream with one row per new file in ``folder``, for ``read_new_files``.

    A file named ``*._COPYING_`` is still being copied and is picked up once it has been renamed.
    """
    if literal_pattern(folder) != folder:
        # Spark lists the batch again for every path in it that contains a glob character.
        files_per_batch = math.isqrt(files_per_batch)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files = reader.load(
        literal_pattern(folder),
        pathGlobFilter=_VISIBLE,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        # A moved file keeps its old modification time, so by default Spark would ignore it.
        maxFileAge="36500d",
    )
    is_direct = (
        F.size(_steps(col("_metadata.file_path")))
        == filesystem.depth(spark, folder) + 1
    )
    return files.filter(is_direct).select(_doc_name_column())


def read_new_files(new_files: DataFrame, folder: str) -> DataFrame:
    """Read the ``doc, text`` lines of a ``watch_folder`` micro-batch, collecting only file names.

    The lines are not streamed directly because Spark's file stream reads a batch's files twice
    if any file name contains a glob character, as in ``draft [2].txt``.
    """
    names = [name for (name,) in new_files.distinct().collect()]
    return TextFiles(new_files.sparkSession, folder, names=names).lines()
