"""Tests for compressed files, paginated listings and the inventory. Corrupt files are synthetic."""

import bz2
import codecs
import gzip
import random
import re
import zlib
from functools import partial
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pytest

from termloom import read_corpus
from termloom.jobs import scoring
from termloom.plans.indexing import folder_inventory
from termloom.sources import corpus_folder, unpacking
from termloom.sources.corpus_folder import TextFiles
from termloom.sources.line_files import read_tfidf
from termloom.sources.unpacking import CorruptFileError, OpenFile
from tests import brute_force
from tests.support import assert_same_rows, get_final_plan, create_df, collect_rows

RAW_BYTES = codecs.BOM_UTF8 + b"the cat\r\n\nsat \xff\rthe end"
EXPECTED_LINES = ["the cat", "", "sat \ufffd", "the end"]
LONG_TEXT_BYTES = " ".join(
    f"word{random.Random(i).randrange(999)}" for i in range(500)
).encode()


def make_multistream_compressor(compress):
    return lambda data: compress(data[:2]) + compress(b"") + compress(data[2:])


def make_arrow_compressor(codec):
    return partial(pa.compress, codec=codec, asbytes=True)


def make_hadoop_block_compressor(codec):
    def compress(data):
        chunks = (
            make_arrow_compressor(codec)(bytes(part)) for part in batched(data, 200_000)
        )
        return len(data).to_bytes(4) + b"".join(
            len(chunk).to_bytes(4) + chunk for chunk in chunks
        )

    return compress


COMPRESSORS = {
    "plain.txt": bytes,
    "plain.bz2": bytes,
    "plain.deflate": bytes,
    "plain.zst": bytes,
    "one.gz": gzip.compress,
    "one.bz2": bz2.compress,
    "one.deflate": zlib.compress,
    "one.zst": make_arrow_compressor("zstd"),
    "one.lz4": make_arrow_compressor("lz4"),
    "one.block.lz4": make_hadoop_block_compressor("lz4_raw"),
    "one.snappy": make_hadoop_block_compressor("snappy"),
    "two.zstd": make_multistream_compressor(make_arrow_compressor("zstd")),
    "two.lz4": make_multistream_compressor(make_arrow_compressor("lz4")),
    "two.snappy": make_multistream_compressor(make_hadoop_block_compressor("snappy")),
    "two.gz": make_multistream_compressor(gzip.compress),
    "two.bz2": make_multistream_compressor(bz2.compress),
    "a b+%20.gz.deflate": make_multistream_compressor(zlib.compress),
}
MIXED_CODEC_FILES = {
    name: compress(RAW_BYTES) for name, compress in COMPRESSORS.items()
}
CORRUPT_FILES = {
    "cut.gz": gzip.compress(LONG_TEXT_BYTES)[:-3],
    "cut.bz2": bz2.compress(LONG_TEXT_BYTES)[:-3],
    "cut.deflate": zlib.compress(LONG_TEXT_BYTES)[:-3],
    "header.bz2": b"BZh9",
    "second.bz2": bz2.compress(LONG_TEXT_BYTES) + bz2.compress(LONG_TEXT_BYTES)[:40],
    "checksum.deflate": zlib.compress(LONG_TEXT_BYTES)[:-4] + bytes(4),
    "text.gz": LONG_TEXT_BYTES,
    "cut.zst": COMPRESSORS["one.zst"](LONG_TEXT_BYTES)[:-3],
    "cut.lz4": COMPRESSORS["one.lz4"](LONG_TEXT_BYTES)[:-3],
    "cut.block.lz4": COMPRESSORS["one.block.lz4"](LONG_TEXT_BYTES)[:-3],
    "cut.snappy": COMPRESSORS["one.snappy"](LONG_TEXT_BYTES)[:-3],
    "second.zst": COMPRESSORS["one.zst"](LONG_TEXT_BYTES)
    + COMPRESSORS["one.zst"](LONG_TEXT_BYTES)[:40],
    "size.snappy": (9).to_bytes(4) + COMPRESSORS["one.snappy"](LONG_TEXT_BYTES)[4:],
    "huge.snappy": b"\0\0\0\4\0\0\0\5\xff\xff\xff\xff\x0f",
}
MISMATCHED_FORMAT_FILES = {
    "zstandard.lz4": make_arrow_compressor("zstd")(LONG_TEXT_BYTES),
    "lz4.zst": make_arrow_compressor("lz4")(LONG_TEXT_BYTES),
    "raw.snappy": make_arrow_compressor("snappy")(LONG_TEXT_BYTES),
    "blocks.deflate": make_hadoop_block_compressor("snappy")(b"word"),
    "raw.deflate": zlib.compress(LONG_TEXT_BYTES, wbits=-15),
    "gzip.bz2": gzip.compress(b"word"),
    "LOUD.BZ2": bz2.compress(b"word"),
}


def make_chunked_file(name, data, chunk_size=1 << 20):
    return OpenFile(
        name,
        (
            data[offset : offset + chunk_size]
            for offset in range(0, len(data), chunk_size)
        ),
    )


@pytest.mark.parametrize(
    "name", [name for name in COMPRESSORS if name.startswith("one.")]
)
def test_highly_compressed_file_is_decompressed_in_bounded_blocks(name):
    sizes = [
        len(block)
        for block in make_chunked_file(
            name, COMPRESSORS[name](b"\n" * 9_000_000)
        ).text()
    ]
    assert sum(sizes) == 9_000_000 and max(sizes) <= unpacking.BLOCK_BYTES


@pytest.mark.parametrize("name", CORRUPT_FILES | MISMATCHED_FORMAT_FILES)
def test_corrupt_file_or_mismatched_format_raises(name):
    with pytest.raises(CorruptFileError, match=name):
        list(
            make_chunked_file(
                name, (CORRUPT_FILES | MISMATCHED_FORMAT_FILES)[name]
            ).lines()
        )


@pytest.mark.parametrize("name", ["one.bz2", "one.zst", "one.snappy"])
def test_io_error_is_not_reported_as_corrupt_file(name):
    def iter_failing_blocks():
        yield COMPRESSORS[name](random.Random(0).randbytes(9000))[:5000]
        raise OSError("simulated failure")

    with pytest.raises(Exception, match="simulated failure") as exc_info:
        OpenFile(name, iter_failing_blocks()).measure()
    assert not isinstance(exc_info.value, CorruptFileError)


@pytest.mark.parametrize(
    "data", [b"x y z", b"x", b"BZh", b"a\xffb", "日本語".encode() * 999]
)
@pytest.mark.parametrize("name", ["a.bz2", "a.deflate", "a.lz4", "a.snappy", "a.zst"])
def test_plain_text_with_codec_extension_is_read_as_text(name, data):
    assert sum(make_chunked_file(name, data).lines(), []) == [data]


@pytest.mark.parametrize("whole_bytes", [1 << 20, 30], ids=["whole", "streamed"])
def test_reads_mixed_codec_folder_without_configuration(
    spark, folder_of, monkeypatch, whole_bytes
):
    monkeypatch.setattr(corpus_folder, "WHOLE_FILE_BYTES", whole_bytes)
    empty_files = {"nothing.bz2": b"", "mark.deflate": zlib.compress(codecs.BOM_UTF8)}
    folder = folder_of({**MIXED_CODEC_FILES, **empty_files, "_skipped.bz2": b"BZh9"})
    expected = [
        (name, line) for name in MIXED_CODEC_FILES for line in EXPECTED_LINES
    ] + [(n, None) for n in empty_files]
    assert_same_rows(read_corpus(spark, folder), expected)


def test_reads_files_written_by_hadoop_codecs(spark, output):
    # The long line produces a multi-chunk block; the short lines span multiple blocks.
    lines = [
        (LONG_TEXT_BYTES.decode() * 200,),
        *((f"line {i}",) for i in range(50_000)),
    ]
    lines_df = create_df(spark, "text string", lines).coalesce(1)
    for codec in ("bzip2", "deflate", "gzip", "lz4", "snappy"):
        for df in (lines_df, lines_df.limit(0)):
            df.write.mode("append").text(output, compression=codec)
    digests_by_doc = (
        read_corpus(spark, output)
        .selectExpr("doc", "crc32(text) AS digest")
        .groupBy("doc")
    )
    expected_checksum = sum(zlib.crc32(line.encode()) for (line,) in lines)
    assert_same_rows(
        digests_by_doc.sum("digest").drop("doc"), [(expected_checksum,), (None,)] * 5
    )


def test_reads_compressed_files_from_hadoop_only_filesystem(spark, folder_of):
    mount_key = "fs.viewfs.mounttable.texts.link./mixed"
    spark._jsc.hadoopConfiguration().set(
        mount_key, f"file://{folder_of(MIXED_CODEC_FILES)}"
    )
    lines_df = TextFiles(spark, "viewfs://texts/mixed").lines()
    assert_same_rows(
        lines_df,
        [(name, line) for name in MIXED_CODEC_FILES for line in EXPECTED_LINES],
    )


def test_plain_and_gzip_files_need_no_python_worker(spark, folder_of):
    folder = folder_of(
        {name: MIXED_CODEC_FILES[name] for name in ("plain.txt", "one.gz")}
    )
    assert "Arrow" not in get_final_plan(read_corpus(spark, folder))


def test_existing_scores_are_preserved_when_input_is_corrupt(spark, folder_of, output):
    folder = folder_of({"a.txt": "word"})
    original_rows = collect_rows(scoring.tabulate_folder(spark, folder, output))
    Path(folder, "cut.bz2").write_bytes(CORRUPT_FILES["cut.bz2"])
    with pytest.raises(Exception, match="cut.bz2 is damaged"):
        scoring.tabulate_folder(spark, folder, output, overwrite=True)
    assert collect_rows(spark.read.parquet(output)) == original_rows


def test_folder_inventory_matches_raw_files(spark, data_dir):
    def get_status_and_token_count(name, content):
        if name.startswith(("_", ".")):
            return "hidden", None
        content = gzip.decompress(content) if name.endswith(".gz") else content
        n_tokens = len(brute_force.words(content.decode("utf-8-sig", "replace")))
        if content.decode(errors="ignore").encode() != content:
            return "bad_encoding", n_tokens
        return "ok" if n_tokens else "empty", n_tokens

    expected = [
        (
            name,
            len(content),
            *get_status_and_token_count(name, content),
            not set(name) & set(";\t\r\n"),
        )
        for name, content in brute_force.load(data_dir).table(
            "raw_files", "doc", "file_bytes"
        )
    ]
    assert_same_rows(folder_inventory(spark, data_dir), expected)
