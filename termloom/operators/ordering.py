"""Order-dependent operations for tables and groups that are too large for one task.

A plain window sorts a whole group in one task. These operations range-partition the rows instead,
process each partition (``_slice``) separately, and carry a small aggregate across each boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    isnotnull,
    isnull,
    lead,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from termloom.operators.skew import (
    find_hot_keys,
    null_safe_join,
    estimate_key_sizes,
    estimate_sort_tasks,
    with_salt_count,
)
from termloom.workspace import materialize


def position_in_partition() -> Column:
    """Return a row's 0-based position in its partition: the low 33 bits of Spark's row id."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def range_partition(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Repartition by range, using more partitions than the session default if a sort would spill."""
    if n_partitions := estimate_sort_tasks(df):
        return df.repartitionByRange(n_partitions, *order_by)
    return df.repartitionByRange(*order_by)


def _with_range_partition_id(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add partition id ``_slice``. Each action resamples the bounds, so materialize before reuse."""
    partitioned = range_partition(df, *order_by).sortWithinPartitions(*order_by)
    return partitioned.withColumn("_slice", spark_partition_id())


def _preceding_sum(
    value_col: str, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.sum(value_col).over(preceding_window)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers by ``order_by``. Only one count per partition is collected."""
    materialized = materialize(
        _with_range_partition_id(df, order_by).withColumn(
            "_position", position_in_partition()
        )
    )
    row_counts = dict(materialized.groupBy("_slice").count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    row_number = lit(list(offsets))[col("_slice")] + col("_position")
    return materialized.withColumn(output_col, row_number).drop("_slice", "_position")


def with_file_order_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers to a file scan, ordered by file name and then position in the file.

    Only one count per file split is sorted, shuffled and broadcast.
    """
    file_split = struct("_metadata.file_name", "_metadata.file_block_start")
    materialized = materialize(
        df.withColumns({"_split": file_split, "_position": position_in_partition()})
    )
    preceding_count = coalesce(_preceding_sum("count", [], ["_split"]), lit(0))
    offsets = (
        materialized.groupBy("_split")
        .agg(count("*").alias("count"), F.min("_position").alias("first"))
        .select("_split", (preceding_count + 1 - col("first")).alias("_shift"))
    )
    row_number = (col("_position") + col("_shift")).alias(output_col)
    return materialized.join(broadcast(offsets), "_split").select(
        row_number, *df.columns
    )


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of each group, 0 for the first row."""
    materialized = materialize(
        _with_range_partition_id(df.withColumn("_value", value), [*keys, *order_by])
    )
    # Only groups that span partitions need an offset, so this has fewer rows than partitions.
    offsets = (
        materialized.groupBy(*keys, "_slice")
        .agg(F.sum("_value").alias("_value"))
        .select(
            *keys,
            "_slice",
            _preceding_sum("_value", keys, ["_slice"]).alias("_carried"),
        )
        .filter(col("_carried").isNotNull())
    )
    local_sums = materialized.withColumn(
        "_within", _preceding_sum("_value", [*keys, "_slice"], order_by)
    )
    return (
        null_safe_join(local_sums, broadcast(offsets), [*keys, "_slice"], "left")
        .withColumn(
            output_col, coalesce("_within", lit(0)) + coalesce("_carried", lit(0))
        )
        .drop("_value", "_slice", "_within", "_carried")
    )


def sort_with_group_total(
    df: DataFrame, keys: Sequence[str], order_by: str, value: Column, output_col: str
) -> DataFrame:
    """Sort by ``keys`` and ``order_by`` and add each group's sum of ``value`` in a single shuffle.

    A group is summed by the task that sorts it. Hot keys span tasks, so their sums are precomputed
    and broadcast. ``df`` is read several times and should be materialized.
    """
    hot_keys = find_hot_keys(estimate_key_sizes(df, keys, order_by), keys, "count")
    hot_totals = (
        with_salt_count(df, hot_keys, keys)
        .filter("_pieces > 1")
        .groupBy(*keys)
        .agg(F.sum(value).alias("_total"))
    )
    joined = null_safe_join(df, broadcast(hot_totals), keys, "left")
    joined = joined.withColumn("_part", when(isnotnull("_total"), col(order_by)))
    group_window = Window.partitionBy(*keys, "_part").orderBy(order_by)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        range_partition(joined, *keys, "_part")
        .withColumn(output_col, coalesce("_total", F.sum(value).over(unbounded_window)))
        .sortWithinPartitions(*keys, "_part", order_by)
        .drop("_total", "_part")
    )


def with_next_value(
    df: DataFrame, keys: Sequence[str], order_by: str, output_col: str
) -> DataFrame:
    """Add the group's next value of the non-null ``order_by`` column, or null for its last row."""
    materialized = materialize(_with_range_partition_id(df, [*keys, order_by]))
    next_partition_value = lead(order_by).over(
        Window.partitionBy(*keys).orderBy("_slice")
    )
    # Only groups that span partitions have a boundary value, so this has fewer rows than partitions.
    boundary_values = (
        materialized.groupBy(*keys, "_slice")
        .agg(F.min(order_by).alias(order_by))
        .select(*keys, "_slice", next_partition_value.alias("_across"))
        .filter(col("_across").isNotNull())
    )
    local_leads = materialized.withColumn(
        "_within",
        lead(order_by).over(Window.partitionBy(*keys, "_slice").orderBy(order_by)),
    )
    return (
        null_safe_join(
            local_leads, broadcast(boundary_values), [*keys, "_slice"], "left"
        )
        .withColumn(output_col, coalesce("_within", "_across"))
        .drop("_slice", "_within", "_across")
    )


def concat_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value_col: str,
    concat_fn: Callable[[Column], Column],
    *,
    sums: Sequence[str] = (),
    hot_by: Sequence[str] | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Concatenate ``value_col`` in ``order_by`` order into one row per group, sorted by ``keys``.

    ``concat_fn`` combines an ordered array of values into one value, and the columns in ``sums``
    are summed. Hot keys, detected on ``hot_by`` (a cheaper subset of ``keys``), are first sorted
    and pre-aggregated per range partition across many tasks, so the final task only appends sorted
    runs. The range shuffle that groups the rows also orders the result. ``sizes`` supplies the
    ``estimate_key_sizes`` result when it is cheaper to compute from a source other than ``df``.
    """

    def concat_groups(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        sorted_items = sort_array(collect_list(struct(order_by, value_col)))
        aggregated = rows.groupBy(*group_cols).agg(
            sorted_items.alias("_items"),
            *(F.sum(column).alias(column) for column in sums),
        )
        items = col("_items")
        return aggregated.select(
            *keys,
            items[0][order_by].alias(order_by),
            items[value_col].alias(value_col),
            *sums,
        ).withColumn(value_col, concat_fn(col(value_col)))

    df = df.select(*keys, order_by, value_col, *sums)
    hot_by = hot_by or keys
    hot_keys = find_hot_keys(
        estimate_key_sizes(df, hot_by, order_by) if sizes is None else sizes,
        hot_by,
        "count",
    )
    flagged = with_salt_count(df, hot_keys, hot_by)
    sorted_runs = concat_groups(
        _with_range_partition_id(flagged.filter("_pieces > 1"), [*keys, order_by]),
        [*keys, "_slice"],
    )
    df = flagged.filter("_pieces = 1").drop("_pieces").unionByName(sorted_runs)
    return (
        concat_groups(range_partition(df, *keys), keys)
        .drop(order_by)
        .sortWithinPartitions(*keys)
    )


def collect_in_order(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    output_col: str,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Like ``concat_in_order``, but collect structs of ``fields``, sorted by the first field.

    Only flat columns are shuffled: the task that aggregates a group builds the structs and
    evaluates ``sums``, which maps output column names to the expressions to sum.
    """
    hot_keys = find_hot_keys(
        estimate_key_sizes(df, keys, struct(*fields)), keys, "count"
    )
    flagged = with_salt_count(df, hot_keys, keys)
    item = struct(*fields)
    sorted_runs = (
        _with_range_partition_id(flagged.filter("_pieces > 1"), [*keys, fields[0]])
        .groupBy(*keys, "_slice")
        .agg(
            sort_array(collect_list(item)).alias("_run"),
            *(F.sum(value).alias(total_col) for total_col, value in sums.items()),
        )
    )
    combined = flagged.filter("_pieces = 1").unionByName(
        sorted_runs, allowMissingColumns=True
    )
    is_unaggregated = isnull("_run")
    unaggregated_items = sort_array(collect_list(when(is_unaggregated, item)))
    items = concat(unaggregated_items, flatten(sort_array(collect_list("_run"))))
    totals = (
        F.sum(when(is_unaggregated, value).otherwise(col(total_col))).alias(total_col)
        for total_col, value in sums.items()
    )
    grouped = range_partition(combined, *keys).groupBy(*keys)
    return grouped.agg(items.alias(output_col), *totals).sortWithinPartitions(*keys)
