"""Queries that run the training-data operators on a table directory with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)

from termloom.llm.embedding_dedup import near_duplicate_vectors
from termloom.llm.mixing import cyclic_weights, plan_mix
from termloom.llm.personal_data import BASE_KINDS, find_personal_data
from termloom.llm.piece_model import PieceModel
from termloom.llm.pieces import encode_texts, read_model
from termloom.llm.sharding import shard_rows
from termloom.llm.simhash import near_duplicate_groups
from termloom.llm.substring_dedup import remove_repeated_words
from termloom.llm.suffix_dedup import remove_repeated_bytes
from termloom.llm.texts import normalize_whitespace
from termloom.llm.token_counts import count_tokens
from termloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from termloom.sources.filesystem import literal_pattern
from termloom.sources.tables import spread
from termloom.workspace import materialize

N_SHARDS = 24
SOURCE_WEIGHTS = (3, 1, 2)
TOXICITY_THRESHOLD = 0.7
CONTEXT_TOKENS = 4096
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_pattern(f"{data_dir}/{name}.parquet"))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def _total_length(spans_col: str) -> Column:
    return aggregate(
        spans_col, lit(0).cast("long"), lambda acc, s: acc + s.end - s.start
    )


def load_piece_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load the SentencePiece model at ``path``, defaulting to the one in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a SentencePiece model, or set TOKENIZER_DIR")
    path = (
        path or f"file:{Path(os.environ['TOKENIZER_DIR'], PIECE_MODEL_FILE).absolute()}"
    )
    return read_model(spark, path)


def build_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train on two thirds of the ``labels`` table, holding out the rest for evaluation."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity(docs, labels.filter(~_is_holdout()))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition documents into 24 shards balanced by row count, co-locating identical texts.

    ``size`` is the record size in bytes: eight for the id plus the text length (zero if null).
    """
    text = coalesce("text", lit(""))
    records = materialize(
        _texts(spark, data_dir).select(
            "doc_id",
            (octet_length(text).cast("long") + 8).alias("size"),
            crc32(text).alias("text_crc32"),
            xxhash64(text).alias("content"),
        )
    )
    return shard_rows(records, "content", N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing 50-byte substrings seen in earlier documents."""
    return remove_repeated_bytes(_texts(spark, data_dir), 50).select(
        "doc_id",
        "n_bytes",
        _total_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document to SentencePiece ids, with parity and round-trip checks."""
    docs = spread(_texts(spark, data_dir), "doc_id")
    return encode_texts(docs, load_piece_model(spark, model_path)).drop("text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHashes of three-word shingles are within Hamming distance 3."""
    groups = near_duplicate_groups(spread(_texts(spark, data_dir), "doc_id"), 3, 3)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest for the base kinds."""

    def format_spans(spans: Column) -> Column:
        entries = transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings linked by a cosine similarity of at least 0.95, keeping one per group."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), 0.95)


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing previously seen 20-word sequences."""
    return remove_repeated_words(_texts(spark, data_dir), 20).select(
        "doc_id",
        "n_words",
        _total_length("spans").alias("n_removed"),
        sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix 1.5 times the corpus size, cycling through source weights 3, 1 and 2."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), budget=1.5, max_copies=2
    )
    sampled_size = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and list its toxic passages."""
    docs = spread(_texts(spark, data_dir), "doc_id")
    return score_toxicity(docs, build_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "passages",
    )


def token_lengths(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those over a 4,096-token context window."""
    docs = spread(_texts(spark, data_dir), "doc_id")
    return count_tokens(docs, load_piece_model(spark, model_path)).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
