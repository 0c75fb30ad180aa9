"""Read the Parquet input tables of the built-in queries and write typed outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import shiftright

from termloom.operators.skew import input_bytes
from termloom.sources import filesystem

SCHEMAS = {
    "corpus_lines": "doc string, line_no bigint, text string",
    "corpus_entries": "doc string, is_dir boolean, modified_at timestamp",
    "file_changes": (
        "change_id bigint, doc string, op string, text string, "
        "changed_at timestamp, received_at timestamp"
    ),
    "raw_files": "doc string, file_bytes binary",
    "index_lines": "run_id bigint, line string",
    "term_idf_lines": "run_id bigint, line string",
    "partial_counts": "doc string, term string, n bigint",
    "search_requests": "query_id bigint, text string, exclude_text string, holdout boolean",
    "stop_terms": "term string",
    "doc_labels": "doc string, category string, holdout boolean",
    "relevance_labels": "query_id bigint, doc string, grade int",
    "search_moments": "query_id bigint, as_of timestamp",
    "gap_docs": "run_id bigint, doc_no bigint, doc string",
    "gap_index": "run_id bigint, term string, df bigint, encoded binary",
    "posting_segments": (
        "segment_id bigint, doc string, changed_at timestamp, change_id bigint, "
        "term string, n bigint"
    ),
    "documents": "doc_id bigint, text string, lang string, source string",
}

# The minimum on-disk size that justifies a separate task, and the size per core at which the scan
# already provides enough parallelism.
_MIN_TASK_BYTES = 128 << 10
_TARGET_BYTES_PER_CORE = 32 << 20


def spread(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition a medium-sized table across the cores before expensive per-row work.

    A scan yields at most one task per Parquet row group, which leaves most cores idle on such a
    table. Tables that are large or have many files are returned unchanged, without a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = input_bytes(df)
    n_tasks = min(n_cores, n_bytes // _MIN_TASK_BYTES)
    if (
        n_tasks < 2
        or n_bytes >= n_cores * _TARGET_BYTES_PER_CORE
        or len(df.inputFiles()) >= n_tasks
    ):
        return df
    return df.repartition(n_tasks, *partition_cols)


class Tables:
    """Reader for the tables in ``SCHEMAS``, each a ``<name>.parquet`` file or directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        path = filesystem.literal_pattern(f"{self.data_dir}/{name}.parquet")
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def read_spread(self, name: str) -> DataFrame:
        return spread(self.read(name))

    def corpus(self) -> DataFrame:
        """Read the main corpus, co-locating nearby lines for map-side aggregation."""
        return spread(self.read("corpus_lines"), "doc", shiftright("line_no", 7))

    def n_entries(self) -> int:
        """Return the corpus size used for IDF, counting every entry in the directory listing."""
        return self.read("corpus_entries").count()


def store_table(df: DataFrame, path: str, *, overwrite: bool = False) -> DataFrame:
    """Write ``df`` as Parquet and return the stored table."""
    spark = df.sparkSession
    filesystem.validate_output_paths(spark, [path], overwrite=overwrite)
    df.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(filesystem.literal_pattern(path))
