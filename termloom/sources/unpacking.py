"""Read files on executors, detecting each file's codec from its extension and header.

Spark's built-in readers use only the extension, so they cannot read a plain text file named
``notes.bz2``, and a decompression error fails the whole job. Here a file is decompressed only if
its extension matches its header, and in blocks, so no task holds the full text in memory.

The functions take ``doc, n_bytes, path, content, start, stop`` rows. A file whose ``content`` is
null is streamed from its ``path`` and may be split into byte ranges, with one row per range.
"""

from __future__ import annotations

import codecs
import re
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, make_valid_utf8, when

from termloom.sources.decoders import BLOCK_BYTES, EXTENSIONS, FORMATS, DamageError
from termloom.sources.splits import bzip2_range, own_lines, plain_range

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: File extensions that Spark treats as compressed (case-insensitive).
CODEC_EXTENSIONS = ("bz2", "deflate", "gz", "gzip", "lz4", "snappy", "zst", "zstd")
COMPRESSED_EXTENSIONS = "spark.termloom.compressedExtensions"

# Magic bytes for bzip2, gzip, zstandard, LZ4 frames and two Snappy framing formats.
_COMPRESSION_MAGIC_PATTERN = re.compile(
    rb"BZh[1-9]1AY&SY|\x1f\x8b\x08|\x28\xb5\x2f\xfd|\x04\x22\x4d\x18|\xff\x06\0\0sNaPpY|\x82SNAPPY"
)
_BINARY_CHAR_PATTERN = re.compile("[\0-\x08\x0e-\x1a\x1c-\x1f\udc80-\udcff]")
_URI_ROOT_AND_PATH_PATTERN = re.compile(r"([^:]+:(?://[^/]*)?/)(.*)", re.DOTALL)
_SNIFF_BYTES = 4096
_TERM_MASK = bytes(byte not in b" \t\n\r\f" for byte in range(256))


class CorruptFileError(OSError):
    """Raised when a file contains compressed data that cannot be decompressed."""


def to_arrow_uri(path: str) -> str:
    """Convert a qualified Hadoop path to a URI for PyArrow, which accepts only ``s3:`` for S3."""
    return quote(re.sub(r"\As3[an]:", "s3:", path), safe="/:@")


def _looks_compressed(header: bytes) -> bool:
    """Check for magic bytes or binary content, since raw deflate and Snappy have no signature."""
    if _COMPRESSION_MAGIC_PATTERN.match(header) or header.startswith(b"\0"):
        return True
    sample = header[:_SNIFF_BYTES]
    n_binary = len(
        _BINARY_CHAR_PATTERN.findall(sample.decode(errors="surrogateescape"))
    )
    return n_binary > max(2, len(sample) // 10)


def _wrap_corruption_errors(name: str, blocks: Iterator[bytes]) -> Iterator[bytes]:
    try:
        yield from blocks
    except DamageError as error:
        raise CorruptFileError(f"{name} is damaged: {error}") from error


def _read_head(blocks: Iterator[bytes], min_bytes: int) -> bytes:
    """Concatenate leading blocks until at least ``min_bytes`` are read or the input ends."""
    header = b""
    while len(header) < min_bytes and (block := next(blocks, None)) is not None:
        header += block
    return header


class OpenFile:
    """A single-pass reader over a file's raw byte blocks.

    The file is decompressed if its extension is in ``extensions`` and matches its header.
    """

    def __init__(
        self, name: str, blocks: Iterator[bytes], extensions: Sequence[str] = EXTENSIONS
    ):
        header = _read_head(blocks, _SNIFF_BYTES)
        self.name = name
        self._blocks = chain([header], blocks)
        #: Error message if the file cannot be read as text, otherwise None.
        self.refusal = None
        self._read_range = plain_range
        self._mark = codecs.BOM_UTF8
        has_codec_extension = name.lower().endswith(
            tuple(f".{ext}" for ext in CODEC_EXTENSIONS)
        )
        for extension, matches_header, decode in FORMATS:
            if (
                extension in extensions
                and name.endswith(f".{extension}")
                and matches_header(header)
            ):
                self._blocks = _wrap_corruption_errors(name, decode(self._blocks))
                self._read_range = bzip2_range if extension == "bz2" else None
                return
        if has_codec_extension and _looks_compressed(header):
            self.refusal = f"{name} is compressed, but not in a format that is read under this name"
            self._read_range = None

    def narrow(self, raw_blocks: Iterator[bytes], start: int, stop: int) -> None:
        """Restrict reading to the lines of one split. ``raw_blocks`` must begin at ``start``.

        For non-splittable formats, the first split contains all the lines.
        """
        if start > 0:
            self._blocks, self._mark, self.refusal = iter(()), b"", None
        if self._read_range:
            text_blocks = own_lines(
                self._read_range(raw_blocks, start, stop), is_first=start == 0
            )
            self._blocks = _wrap_corruption_errors(self.name, text_blocks)

    def text(self) -> Iterator[bytes]:
        """Return the text as non-empty blocks, with any leading byte order mark removed."""
        header = _read_head(self._blocks, len(self._mark)).removeprefix(self._mark)
        return filter(None, chain([header], self._blocks))

    def lines(self) -> Iterator[list[bytes]]:
        """Yield batches of lines without their line endings."""
        if self.refusal:
            raise CorruptFileError(self.refusal)
        line_buffer = []
        for block in self.text():
            # A trailing carriage return may be the first half of a CRLF.
            if end := max(block.rfind(b"\n"), block.rfind(b"\r", 0, -1)) + 1:
                yield b"".join([*line_buffer, block[:end]]).splitlines()
                line_buffer = []
            line_buffer.append(block[end:])
        yield b"".join(line_buffer).splitlines()

    def measure(self) -> tuple[int, bool]:
        """Return the token count and whether the entire text is valid UTF-8."""
        n_tokens, last_byte, is_valid = 0, b" ", True
        decoder = codecs.getincrementaldecoder("utf-8")()
        for block in chain(self.text(), [b" "]):
            n_tokens += (last_byte + block).translate(_TERM_MASK).count(b"\0\1")
            last_byte = block[-1:]
            try:
                decoder.decode(block)
            except UnicodeDecodeError:
                is_valid = False
        return n_tokens, is_valid


def _read_raw_blocks(
    connect: Callable, path: pa.Scalar, content: pa.Scalar, start: int = 0
) -> Iterator[bytes]:
    if content.is_valid:
        stream = pa.BufferReader(content.as_buffer())
    else:
        root, relative_path = _URI_ROOT_AND_PATH_PATTERN.fullmatch(
            path.as_py()
        ).groups()
        fs, base_path = connect(to_arrow_uri(root))
        stream = fs.open_input_file(f"{base_path.rstrip('/')}/{relative_path}")
    with stream:
        stream.seek(start)
        yield from iter(partial(stream.read, min(BLOCK_BYTES, stream.size())), b"")


def _open_files(
    files: pa.RecordBatch, extensions: Sequence[str] = EXTENSIONS
) -> Iterator[OpenFile]:
    # Connecting to a filesystem may take extra requests, so reuse the connection across files.
    read_blocks = partial(_read_raw_blocks, cache(pyarrow.fs.FileSystem.from_uri))
    splits = zip(
        *(files[column].to_pylist() for column in ("doc", "n_bytes", "start", "stop"))
    )
    for (name, n_bytes, start, stop), path, content in zip(
        splits, files["path"], files["content"]
    ):
        file = OpenFile(name, read_blocks(path, content), extensions)
        if stop - start < n_bytes:
            file.narrow(read_blocks(path, content, start), start, stop)
        yield file


def _iter_line_batches(files: Iterator[OpenFile]) -> Iterator[pa.RecordBatch]:
    """Yield lines in record batches of roughly ``BLOCK_BYTES``, combining small files."""
    names, lines, batch_bytes = [], [], 0
    for file in files:
        for chunk in file.lines():
            names += [file.name] * len(chunk)
            lines += chunk
            batch_bytes += sum(map(len, chunk)) + len(file.name) * len(chunk)
            if batch_bytes >= BLOCK_BYTES:
                yield pa.record_batch({"doc": names, "line": lines})
                names, lines, batch_bytes = [], [], 0
    if lines:
        yield pa.record_batch({"doc": names, "line": lines})


def read_file_lines(files: DataFrame) -> DataFrame:
    """Return one ``doc, text`` row per line. Corrupt files and unsupported codecs fail the job."""

    def split_into_lines(batches):
        return _iter_line_batches(chain.from_iterable(map(_open_files, batches)))

    lines = files.mapInArrow(split_into_lines, "doc string, line binary")
    return lines.select(
        "doc", make_valid_utf8(col("line").cast("string")).alias("text")
    )


def measure_files(
    files: DataFrame, extensions: Sequence[str] = EXTENSIONS
) -> DataFrame:
    """Return ``doc, n_bytes, n_tokens, is_valid, error`` for each file.

    Corrupt files get null ``n_tokens`` and ``is_valid`` and do not fail this job. ``error``
    explains why reading the file's lines would fail.
    """

    def measure_file(file):
        try:
            return *file.measure(), file.refusal
        except CorruptFileError as error:
            return None, None, str(error)

    def measure_batches(batches):
        stat_types = {
            "n_tokens": pa.int64(),
            "is_valid": pa.bool_(),
            "error": pa.string(),
        }
        for batch in filter(len, batches):
            stats = map(
                pa.array,
                zip(*map(measure_file, _open_files(batch, extensions))),
                stat_types.values(),
            )
            columns = {name: batch[name] for name in ("path", "doc", "n_bytes")}
            yield pa.record_batch(columns | dict(zip(stat_types, stats)))

    schema = "path string, doc string, n_bytes long, n_tokens long, is_valid boolean, error string"
    all_splits_measured = count("n_tokens") == count("*")
    return (
        files.mapInArrow(measure_batches, schema)
        .groupBy("path", "doc", "n_bytes")
        .agg(
            when(all_splits_measured, F.sum("n_tokens")).alias("n_tokens"),
            when(all_splits_measured, bool_and("is_valid")).alias("is_valid"),
            F.min("error").alias("error"),
        )
        .drop("path")
    )
