"""A resumable job that builds the index, the ranking and both TF-IDF stages.

The text is tokenized once into a persisted table of counts that the other stages build on. A stage
is complete once its directory contains the current build's completion marker, which is written
after all its files. A partially written directory has no marker, and one left by an earlier build
has a different marker, so neither is treated as complete.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from termloom.jobs.indexing import filter_indexable_docs, find_unindexable_names
from termloom.operators.index import build_text_index
from termloom.operators.scoring import score_term_idf, term_idf
from termloom.operators.stored import split_records
from termloom.operators.terms import average_frequency, count_terms
from termloom.sources import filesystem, line_files
from termloom.sources.reports import write_reject_report
from termloom.sources.tables import store_table
from termloom.workspace import scratch_scope

STAGES = ("counts", "index", "ranking", "term_idf", "scores")
_MARKER_PREFIX = "_FINISHED-"


def _read_stored_records(spark: SparkSession, root: str, layout: str) -> DataFrame:
    return split_records(line_files.read_lines(spark, f"{root}/{layout}"), layout)


@scratch_scope()
def _write_stage(stage: str, corpus: DataFrame, root: str, n_docs: int) -> None:
    spark = corpus.sparkSession
    path = f"{root}/{stage}"
    if stage == "counts":
        store_table(count_terms(filter_indexable_docs(corpus)), path, overwrite=True)
        write_reject_report(find_unindexable_names(corpus), path)
        return
    counts = spark.read.parquet(filesystem.literal_pattern(f"{root}/counts"))
    if stage == "index":
        line_files.write_index(build_text_index(counts), path, overwrite=True)
    elif stage == "ranking":
        line_files.write_ranking(average_frequency(counts), path, overwrite=True)
    elif stage == "term_idf":
        records = term_idf(counts, n_docs, ordered=True)
        line_files.write_term_idf(records, path, overwrite=True, presorted=True)
    else:
        scores = score_term_idf(
            _read_stored_records(spark, root, "term_idf"), ordered=True
        )
        line_files.write_tfidf(scores, path, overwrite=True, presorted=True)


def rebuild(
    corpus: DataFrame,
    root: str,
    n_docs: int,
    *,
    resume: bool = False,
    overwrite: bool = False,
    stop_after: str = STAGES[-1],
) -> list[str]:
    """Write one directory per stage under ``root`` and return the stages that ran.

    Fails if ``root`` exists, unless ``resume`` continues its build (which requires the same input)
    or ``overwrite`` starts a new one. Rejected documents are reported in the ``counts`` directory.
    """
    spark = corpus.sparkSession
    requested_stages = STAGES[: STAGES.index(stop_after) + 1]
    filesystem.validate_output_paths(spark, [root], overwrite=resume or overwrite)
    existing_markers = (
        filesystem.find_paths(spark, f"{root}/counts", f"{_MARKER_PREFIX}*")
        if resume
        else []
    )
    marker = (
        existing_markers[0].rsplit("/", 1)[1]
        if existing_markers
        else f"{_MARKER_PREFIX}{uuid.uuid4().hex}"
    )
    pending_stages = [
        stage
        for stage in requested_stages
        if not filesystem.exists(spark, f"{root}/{stage}/{marker}")
    ]
    for stage in pending_stages:
        _write_stage(stage, corpus, root, n_docs)
        filesystem.make_empty_file(spark, f"{root}/{stage}/{marker}")
    return pending_stages


def summarize_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Return the line count, distinct term count and sum of values for each output."""
    outputs = {
        "index": (_read_stored_records(spark, root, "index"), "avg_text"),
        "ranking": (line_files.read_ranking(spark, f"{root}/ranking"), "avg_freq"),
        "term_idf": (_read_stored_records(spark, root, "term_idf"), "idf"),
        "scores": (line_files.read_tfidf(spark, f"{root}/scores"), "tfidf"),
    }
    summaries = (
        records.agg(
            lit(name).alias("output_name"),
            count("*").alias("n_lines"),
            count_distinct("term").alias("n_terms"),
            coalesce(F.sum(col(value_col).cast("double")), lit(0.0)).alias("total"),
        )
        for name, (records, value_col) in outputs.items()
    )
    return reduce(DataFrame.unionByName, summaries)
