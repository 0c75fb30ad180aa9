"""Tests for folders with one oversized file or too many files to scan. All text is synthetic."""

import gzip
from collections import Counter
from unittest import mock

import pyarrow as pa
import pyarrow.fs
import pytest
from pyspark.sql.functions import spark_partition_id

from termloom import read_corpus
from termloom.sources import corpus_folder, filesystem, unpacking
from termloom.sources.corpus_folder import MAX_SCANNED_FILES, TextFiles
from tests.support import (
    assert_same_rows,
    fail_first_task_attempts,
    get_final_plan,
    collect_rows,
    session_settings,
)
from tests.test_compressed_files import (
    EXPECTED_LINES,
    MIXED_CODEC_FILES,
    COMPRESSORS,
    make_chunked_file,
)

# Half of the lines are identical, so hash partitioning by text would cause skew.
MANY_LINES = [f"line {i * i}" if i % 2 else "refrain" for i in range(3000)]
LONG_TEXT = "\n".join(MANY_LINES).encode()


@pytest.fixture
def small_ranges(monkeypatch):
    monkeypatch.setattr(corpus_folder, "WHOLE_FILE_BYTES", 2000)


@pytest.fixture
def unscanned(spark):
    """Set the file scan limit to zero and fail the test if a Spark file scan is attempted."""
    fail_on_scan = mock.patch.object(
        TextFiles, "_load", side_effect=AssertionError("it was scanned")
    )
    with session_settings(spark, {MAX_SCANNED_FILES: "0"}), fail_on_scan:
        yield


@pytest.mark.parametrize("name", ["one.gz", "one.deflate", "one.zst"])
def test_oversized_file_is_repartitioned_evenly(spark, folder_of, small_ranges, name):
    folder = folder_of(
        {name: COMPRESSORS[name](LONG_TEXT), "small.gz": gzip.compress(b"word")}
    )
    lines_df = TextFiles(spark, folder).lines().withColumn("task", spark_partition_id())
    rows = collect_rows(fail_first_task_attempts(lines_df))
    expected = [("small.gz", "word"), *((name, line) for line in MANY_LINES)]
    assert sorted(row[:2] for row in rows) == sorted(expected)
    assert (
        list(
            Counter(
                partition_id for doc, _, partition_id in rows if doc == name
            ).values()
        )
        == [1000] * 3
    )


def test_many_large_files_are_not_shuffled(spark, folder_of, small_ranges):
    n_files = spark.sparkContext.defaultParallelism + 8
    folder = folder_of({f"{i}.gz": gzip.compress(LONG_TEXT) for i in range(n_files)})
    assert "Exchange" not in get_final_plan(TextFiles(spark, folder).lines())


def test_reads_all_file_types_from_listing(spark, folder_of, small_ranges, unscanned):
    edge_case_names = ["no extension", "é [1]*?#.txt", "line\nbreak", "x._COPYING_"]
    small_files = MIXED_CODEC_FILES | dict.fromkeys(
        edge_case_names, MIXED_CODEC_FILES["plain.txt"]
    )
    large_files = {"long.txt": LONG_TEXT, "long.gz": gzip.compress(LONG_TEXT)}
    folder = folder_of(
        small_files | large_files | {"empty": b"", "_hidden": "word"}, "a b%20"
    )
    folder_of({"nested": "word"}, "a b%20/sub")
    expected = [(name, line) for name in small_files for line in EXPECTED_LINES] + [
        ("empty", None)
    ]
    expected += [(name, line) for name in large_files for line in MANY_LINES]
    assert_same_rows(read_corpus(spark, folder), expected)


def test_reads_glob_pattern_from_listing(spark, folder_of, tmp_path, unscanned):
    for name in ("in-1", "in-2", "_in-3"):
        folder_of({"a.txt": name}, name)
    corpus_df = read_corpus(spark, f"{tmp_path}/*in-?", glob=True)
    assert_same_rows(corpus_df, [("a.txt", "in-1"), ("a.txt", "in-2")])


@pytest.mark.parametrize("per_call", [1, 4, 1000])
def test_listing_returns_complete_entries_for_any_page_size(
    spark, folder_of, monkeypatch, per_call
):
    monkeypatch.setattr(filesystem, "_ENTRIES_PER_CALL", per_call)
    names = [
        "empty",
        "12 3",
        " a b ",
        "line\nfeed\rreturn",
        "back\\nslash",
        "語🙂",
        "%20",
    ]
    folder = folder_of({name: "x" * size for size, name in enumerate(names)})
    expected = [
        (f"file:{folder}/{name}", False, size) for size, name in enumerate(names)
    ]
    subfolder = folder_of({}, "input/sub")
    expected.append((f"file:{subfolder}", True, None))
    assert sorted(filesystem.entries(spark, folder)) == sorted(expected)
    assert list(filesystem.entries(spark, f"{folder}/empty")) == expected[:1]
    assert list(filesystem.entries(spark, subfolder)) == []


def test_missing_folder_error_includes_folder_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_corpus(spark, f"{tmp_path}/nowhere")


def test_small_files_share_batches_of_bounded_size():
    files = (make_chunked_file(f"{i}.txt", b"x" * 999 + b"\n") for i in range(3000))
    batches = list(unpacking._iter_line_batches(files))
    assert sum(map(len, batches)) == 3000 and len(batches) == 3
    assert max(batch.nbytes for batch in batches) < 1.1 * unpacking.BLOCK_BYTES


def test_files_in_same_bucket_reuse_connection(folder_of):
    bucket = folder_of({"a b": "one", "c%20": "two"})
    common_fields = {"n_bytes": 3, "content": None, "start": 0, "stop": 3}
    files = [
        common_fields | {"doc": name, "path": f"s3a://texts/{name}"}
        for name in ("a b", "c%20")
    ]
    with mock.patch("pyarrow.fs.FileSystem") as mock_fs:
        mock_fs.from_uri.return_value = pyarrow.fs.LocalFileSystem(), bucket
        opened_files = unpacking._open_files(pa.RecordBatch.from_pylist(files))
        assert [b"".join(file.text()) for file in opened_files] == [b"one", b"two"]
    mock_fs.from_uri.assert_called_once_with("s3://texts/")
