"""Skew-tolerant joins and per-group rankings.

Text data has two sources of skew: the most frequent term occurs in most documents, and a single
document may dominate the corpus. Keys with more rows than ``spark.termloom.hotKeyRows`` are salted
across several tasks. If there are no hot keys, Spark optimizes the salting away at runtime.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from termloom.functions.arrays import materialize_once

HOT_KEY_ROWS = "spark.termloom.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = "100000"

# Caps the size of the hot key broadcast (12 bytes per key). Any key excluded by this limit
# necessarily accounts for less than 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000

#: Target on-disk bytes of text per task. Exploding to one row per token expands it about 30x.
TEXT_TASK_BYTES = "spark.termloom.textTaskBytes"
_DEFAULT_TEXT_TASK_BYTES = str(4 << 20)
_MAX_TEXT_TASKS = 100_000

# Sorting uses less memory per row than aggregating, so one sort task covers this many text tasks.
_TEXT_TASKS_PER_SORT = 4


def input_bytes(df: DataFrame) -> int:
    """Return the on-disk size of the largest source of ``df``, or a very large value if unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def get_text_task_bytes(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(TEXT_TASK_BYTES, _DEFAULT_TEXT_TASK_BYTES))


def estimate_text_tasks(df: DataFrame, rows_per_token: int = 1) -> int | None:
    """Estimate the number of tasks needed to hold the tokenized source text of ``df``.

    Return None to defer to Spark if one task per core is enough, or if the input size is unknown
    or so large that the session's split sizes must be used instead.
    """
    n_tasks = input_bytes(df) * rows_per_token // get_text_task_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return n_tasks if 2 * cores < n_tasks <= _MAX_TEXT_TASKS else None


def estimate_sort_tasks(df: DataFrame) -> int | None:
    """Estimate the tasks needed to sort the postings of ``df``; None if the default is enough."""
    n_tasks = (estimate_text_tasks(df) or 0) // _TEXT_TASKS_PER_SORT
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return n_tasks if n_tasks > shuffle_partitions else None


def is_large_table(df: DataFrame) -> bool:
    """Return whether ``df`` needs extra text tasks and reads Parquet, which is cheap to rescan."""
    files = df.inputFiles() if estimate_text_tasks(df) else []
    return bool(files) and all(path.endswith(".parquet") for path in files)


def repartition_large_corpus(corpus: DataFrame) -> DataFrame:
    """Repartition a large ``doc, text`` corpus into ``estimate_text_tasks`` partitions.

    Input splits are far larger than the target task size. Adjacent numbered lines are co-located
    so that their tokens benefit from map-side aggregation.
    """
    n_tasks = estimate_text_tasks(corpus)
    if n_tasks is None:
        return corpus
    has_line_no = dict(corpus.dtypes).get("line_no") in ("int", "bigint")
    return corpus.repartition(
        n_tasks, "doc", shiftright("line_no", 7) if has_line_no else "text"
    )


def is_broadcastable(lookup: DataFrame) -> bool:
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS, _DEFAULT_HOT_KEY_ROWS))


def estimate_key_sizes(
    df: DataFrame, keys: Sequence[str], sample_by: Column | str
) -> DataFrame:
    """Estimate the row ``count`` per key to detect hot keys. Errors affect plans, not results.

    Rows are sampled by a hash of ``sample_by``, so most small keys are never shuffled. A key at
    the hot key threshold contributes about 1,000 sampled rows.
    """
    sample_interval = max(1, _get_hot_key_threshold(df) // 1000)
    hashed = df.select(*keys, materialize_once(F.hash(sample_by, *keys)).alias("_lot"))
    grouped_sample = hashed.filter(col("_lot") % sample_interval == 0).groupBy(*keys)
    return grouped_sample.agg((count("*") * sample_interval).alias("count"))


def find_hot_keys(sizes: DataFrame, keys: Sequence[str], size: str) -> DataFrame:
    """Return the hash and salt bucket count of each key whose ``size`` exceeds the threshold."""
    threshold = _get_hot_key_threshold(sizes)
    n_tasks = max(2, int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (
        sizes.filter(col(size) > threshold)
        .select(xxhash64(*keys).alias("_hash"), col(size).alias("_size"))
        .orderBy(desc("_size"), "_hash")
        .limit(MAX_HOT_KEYS)
        .groupBy("_hash")
        .agg(
            least(ceil(F.max("_size") / threshold), lit(n_tasks))
            .cast("int")
            .alias("_pieces")
        )
    )


def with_salt_count(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``_pieces``, the number of salt buckets for the row's key (1 unless the key is hot)."""
    joined = df.join(broadcast(hot_keys), xxhash64(*keys) == col("_hash"), "left")
    return joined.withColumn("_pieces", coalesce("_pieces", lit(1))).drop("_hash")


def null_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match as they do in ``groupBy``."""
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _repartitioned_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, n_tasks: int
) -> DataFrame:
    """Like ``null_safe_join``, but in ``n_tasks`` partitions. Struct equality is also null-safe."""
    df = df.repartition(n_tasks, struct(*keys))
    lookup = (
        lookup.withColumn("_group", struct(*keys))
        .drop(*keys)
        .repartition(n_tasks, "_group")
    )
    return df.join(lookup, struct(*keys) == col("_group"), how).drop("_group")


def salt_rows(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt_by: Column | str
) -> DataFrame:
    """Assign each row a ``_salt`` bucket, using a hash so that task retries are deterministic."""
    salt = pmod(xxhash64(salt_by), col("_pieces")).cast("int")
    return with_salt_count(df, hot_keys, keys).withColumn("_salt", salt).drop("_pieces")


def replicate_per_salt(
    lookup: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each hot key's lookup rows once per salt bucket."""
    salts = explode(sequence(lit(0), col("_pieces") - 1))
    return (
        with_salt_count(lookup, hot_keys, keys)
        .withColumn("_salt", salts)
        .drop("_pieces")
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    salt_by: Column | str,
    size: str | None = None,
    sizes: DataFrame | None = None,
    how: str = "inner",
    n_tasks: int | None = None,
) -> DataFrame:
    """Join a skewed ``df`` to ``lookup``, salting hot keys to spread them across tasks.

    A lookup within the session's broadcast threshold is broadcast, which avoids skew entirely.
    Otherwise, hot keys are salted by ``salt_by``, a column of ``df`` that varies within a key.

    Hot keys are detected from sampled row counts, unless ``size`` names a column holding an upper
    bound on those counts. That column is read from ``sizes`` (default: ``lookup``), which must
    then contain every key in ``df``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``n_tasks`` overrides the
    session's number of shuffle partitions.
    """
    if is_broadcastable(lookup):
        return null_safe_join(df, broadcast(lookup), keys, how)
    if size is None:
        sizes = estimate_key_sizes(df, keys, salt_by)
        size = "count"
    hot_keys = find_hot_keys(lookup if sizes is None else sizes, keys, size)
    salted = salt_rows(df, hot_keys, keys, salt_by)
    replicated = replicate_per_salt(lookup, hot_keys, keys)
    if n_tasks:
        return _repartitioned_join(
            salted, replicated, [*keys, "_salt"], how, n_tasks
        ).drop("_salt")
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with their 1-based rank in ``place``.

    For ``k`` up to 1,000 Spark also applies this limit before the shuffle (a partial
    ``WindowGroupLimit``), so even the largest group shuffles at most ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= k)
