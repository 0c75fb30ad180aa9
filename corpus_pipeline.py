"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes
the full output of the previous stage. All stages but the last preserve their input columns,
including any extra ones. Null text is treated as empty, text is never truncated, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from termloom.llm import queries
from termloom.llm.mixing import cyclic_weights, mix_sources
from termloom.llm.personal_data import redact_personal_data
from termloom.llm.pieces import encode_texts
from termloom.llm.simhash import drop_near_duplicates
from termloom.llm.toxicity import drop_toxic
from termloom.sources import filesystem
from termloom.sources.segments import MARK_SUCCESS
from termloom.workspace import new_persistent_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled ``docs`` and drop every document it flags."""
    return drop_toxic(
        docs, queries.build_toxicity_model(docs, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars`` if present."""
    redacted = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting each document up to twice with the same id."""
    return mix_sources(
        docs, cyclic_weights(docs, queries.SOURCE_WEIGHTS), budget=1.5, max_copies=2
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its verified SentencePiece ``ids``."""
    return encode_texts(docs, queries.load_piece_model(spark)).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact),
    ("source_mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each result under ``output``.

    After a crash, rerun with the same input and ``output`` to resume after the last committed
    stage. Each attempt writes to its own directory. A checkpoint written by this application is
    deleted once the next one is written; the final token ids are kept.
    """
    output, checkpoint_path, pending_stages = (
        output or new_persistent_path(spark, "pipeline"),
        None,
        STAGES,
    )
    for stage_number, (name, _) in enumerate(STAGES, 1):
        for marker in filesystem.find_paths(spark, output, f"{name}-*/_SUCCESS"):
            checkpoint_path, pending_stages = (
                marker.removesuffix("/_SUCCESS"),
                STAGES[stage_number:],
            )

    def read_latest() -> DataFrame:
        if checkpoint_path is None:
            return queries.read_table(spark, sf_dir, "documents")
        return spark.read.parquet(filesystem.literal_pattern(checkpoint_path))

    for name, stage in pending_stages:
        stage_path = filesystem.new_owned_path(spark, output, name)
        with scratch_scope():
            stage(spark, read_latest(), sf_dir).write.options(**MARK_SUCCESS).parquet(
                stage_path
            )
        filesystem.remove_if_owned(spark, checkpoint_path)
        checkpoint_path = stage_path
    return read_latest()
