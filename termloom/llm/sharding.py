"""Partition linked documents into evenly sized shards using balanced label propagation.

This is a two-level version of Ugander and Backstrom (2013). ``linked_groups`` propagates labels
among groups, treated as weighted nodes, and assigns each an initial shard. The assignment is then
refined per document. In each iteration a document requests the shard with most of its neighbors,
and the highest-gain requests are accepted up to a quota: two shards may swap equal numbers of
documents, and a shard's spare capacity is divided among the remaining requests. Unlinked documents
do not affect the edge cut, so they fill the remaining capacity at the end.

All steps are DataFrame operations. Only per-shard and per-weight counts are collected.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    size,
    struct,
    to_json,
    xxhash64,
)

from termloom.learning.convergence import warn_not_converged
from termloom.llm.linked_groups import (
    deterministic_uniform,
    assign_groups_to_shards,
    group_linked_docs,
    estimate_num_partitions,
)
from termloom.operators.graphs import symmetrize_edges
from termloom.operators.ordering import with_global_row_number, with_preceding_sum
from termloom.operators.skew import salted_join
from termloom.workspace import materialize, scratch_scope, replace_materialized


def link_rows_by_column(df: DataFrame, column: str) -> DataFrame:
    """Link each materialized row to the minimum ``doc_id`` with the same ``column``, as a star."""
    df = df.select("doc_id", column)
    groups = df.groupBy(column).agg(
        F.min("doc_id").alias("other"), F.count("*").alias("n")
    )
    groups = materialize(groups.filter("n > 1").coalesce(estimate_num_partitions(df)))
    members = salted_join(df, groups, [column], salt_by="doc_id", size="n")
    return members.select("doc_id", "other")


def _remaining_capacity(assignments: DataFrame, capacities: list[int]) -> list[int]:
    shard_sizes = dict(assignments.groupBy("shard").count().coalesce(1).collect())
    return [
        capacity - shard_sizes.get(shard, 0)
        for shard, capacity in enumerate(capacities)
    ]


def _node_priority(iteration: int) -> Column:
    """Return node priorities. Nodes follow only higher-priority neighbors, to avoid oscillation.

    Iterations alternate between favoring high and low degrees, with ties broken pseudorandomly.
    """
    return (col("degree") + deterministic_uniform("doc_id", iteration // 2)) * (
        -1
    ) ** iteration


def _propose_moves(
    edges: DataFrame, assignments: DataFrame, iteration: int
) -> DataFrame:
    """Return documents with more neighbors in another shard, each with its best allowed move."""
    assignments = assignments.withColumn("standing", _node_priority(iteration))
    neighbors = assignments.selectExpr(
        "doc_id other", "shard target", "standing leader", "degree"
    )
    votes = (
        salted_join(edges, neighbors, ["other"], salt_by="doc_id", size="degree")
        .groupBy("doc_id", "target")
        .agg(F.count("*").alias("votes"), F.max("leader").alias("leader"))
    )
    return (
        votes.join(assignments, "doc_id")
        .groupBy("doc_id", "shard")
        .agg(
            expr("sum(if(target = shard, votes, 0)) AS at_home"),
            expr(
                "max(if(leader > standing, struct(votes, leader, target), NULL)) AS best"
            ),
            expr("max(votes) AS most"),
        )
        .filter("most > at_home")
        .selectExpr(
            "doc_id",
            "shard",
            "best.target",
            "best.leader",
            "best.votes - at_home AS gain",
        )
    )


def _compute_move_quotas(requests: DataFrame, spare_capacity: list[int]) -> DataFrame:
    """Compute how many documents can move from each ``shard`` to each ``target`` within capacity."""
    pair_window = Window.partitionBy(
        least("shard", "target"), greatest("shard", "target")
    )
    target_window = Window.partitionBy("target")
    excess = (col("n") - col("swaps")).cast("decimal(19)")
    total_excess = F.sum(excess).over(target_window)
    running_excess = F.sum(excess).over(target_window.orderBy("shard"))
    granted = least(lit(spare_capacity)[col("target")], total_excess)

    def prorate(count: Column) -> Column:
        return call_function("div", granted * count, greatest(total_excess, lit(1)))

    # There is at most one row per pair of shards, so a single partition is enough.
    flows = requests.groupBy("shard", "target").agg(F.count("*").alias("n")).coalesce(1)
    flows = flows.withColumn(
        "swaps", least("n", F.sum("n").over(pair_window) - col("n"))
    )
    quota = col("swaps") + prorate(running_excess) - prorate(running_excess - excess)
    return flows.select("shard", "target", "n", quota.alias("quota")).filter(
        "quota > 0"
    )


def _accept_moves(requests: DataFrame, quotas: DataFrame) -> DataFrame:
    """Accept the highest-gain requests per quota. Ties favor small groups, which fit more easily."""
    keys = ["shard", "target"]
    order = [desc("gain"), F.abs("leader"), "doc_id"]
    ranked = with_preceding_sum(requests, keys, order, lit(1), "ahead")
    ranked = salted_join(ranked, quotas, keys, salt_by="doc_id", size="n")
    return ranked.filter("ahead < quota").select("doc_id", "target")


def _propagate_labels(
    edges: DataFrame, assignments: DataFrame, capacities: list[int], iterations: int
) -> DataFrame:
    n_stalled = 0
    n_partitions = estimate_num_partitions(edges)
    for iteration in range(iterations):
        with scratch_scope():
            proposals = materialize(
                _propose_moves(edges, assignments, iteration).coalesce(n_partitions)
            )
            if proposals.isEmpty():
                break
            requests = proposals.filter("gain > 0")
            quotas = materialize(
                _compute_move_quotas(
                    requests, _remaining_capacity(assignments, capacities)
                )
            )
            n_stalled = n_stalled + 1 if quotas.isEmpty() else 0
            if n_stalled == 2:
                break
            if not n_stalled:
                updated = assignments.join(
                    _accept_moves(requests, quotas), "doc_id", "left"
                )
                updated = updated.withColumn("shard", coalesce("target", "shard")).drop(
                    "target"
                )
                assignments = replace_materialized(
                    assignments, updated.coalesce(n_partitions)
                )
    else:
        warn_not_converged("the propagation of shards", iterations)
    return assignments


def assign_shards(
    docs: DataFrame, links: DataFrame, n_shards: int, *, iterations: int = 8
) -> DataFrame:
    """Return ``doc_id, shard, slot`` per document, aiming to minimize cross-shard ``links``.

    ``links`` has two id columns. Shard row counts differ by at most one, so a group too large for
    one shard is split. Slots are consecutive, zero-based positions within a shard, ordered by id.
    Each level stops when no move is possible, or after ``iterations``, with a
    ``NotConvergedWarning`` if documents were still moving. The result is deterministic and can be
    evaluated with ``count_cut_links``.

    Only ``doc_id`` is read from ``docs``. Rows with the same id, including null, count as one
    document. Links are undirected and deduplicated. Self-loops and links to null or unknown ids
    are ignored. Empty input returns an empty DataFrame.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    links = links.toDF("doc_id", "other").filter("doc_id != other")
    edges = materialize(symmetrize_edges(links, "doc_id", "other").distinct())
    degrees = edges.groupBy("doc_id").agg(F.count("*").alias("degree"))
    nodes = docs.select("doc_id").distinct().join(degrees, "doc_id", "left")
    # Number the unlinked documents first, in hash order, followed by the linked ones.
    nodes = with_global_row_number(
        nodes, [isnotnull("degree"), xxhash64("doc_id"), "doc_id"], "number", 0
    )
    n_docs = nodes.count()
    capacities = [len(range(shard, n_docs, n_shards)) for shard in range(n_shards)]

    linked = nodes.filter("degree IS NOT NULL").select("doc_id", "degree")
    initial_assignments = assign_groups_to_shards(
        group_linked_docs(linked, edges, min(capacities), iterations), capacities
    )
    assignments = materialize(
        initial_assignments.coalesce(estimate_num_partitions(edges))
    )
    assignments = _propagate_labels(edges, assignments, capacities, iterations)

    cumulative_capacity = lit(
        list(accumulate(_remaining_capacity(assignments, capacities)))
    )
    available_shard = size(
        F.filter(cumulative_capacity, lambda end: end <= col("number"))
    )
    unlinked = nodes.filter("degree IS NULL").select(
        "doc_id", available_shard.alias("shard")
    )
    all_assignments = assignments.select("doc_id", "shard").union(unlinked)
    return with_preceding_sum(all_assignments, ["shard"], ["doc_id"], lit(1), "slot")


def count_cut_links(shards: DataFrame, links: DataFrame) -> tuple[int, int]:
    """Return the cross-shard and total counts of distinct ``links`` between known documents."""
    links = links.toDF("one", "other").filter("one != other")
    links = links.selectExpr(
        "least(one, other) one", "greatest(one, other) other"
    ).distinct()
    for endpoint, other_endpoint in (("one", "other"), ("other", "one")):
        endpoint_shards = shards.select("doc_id", "shard").toDF(
            endpoint, f"{endpoint}_shard"
        )
        links = salted_join(links, endpoint_shards, [endpoint], salt_by=other_endpoint)
    return tuple(
        links.selectExpr("count_if(one_shard != other_shard)", "count(*)").first()
    )


def shard_rows(df: DataFrame, group_col: str, n_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row, linking rows with the same ``group_col`` value.

    Every row gets its own slot, including duplicates and rows with a null ``doc_id``. Null is
    treated as a regular value. Existing ``shard`` and ``slot`` columns are overwritten and all
    others are preserved. Empty input returns an empty DataFrame. The input is read twice, so
    materialize it first if it is expensive to compute.
    """
    wrapped = df.select(struct("*").alias("row"), col(group_col).alias("value"))
    nodes = with_global_row_number(
        wrapped, ["row.doc_id", xxhash64(to_json("row"))], "doc_id", 0
    )
    shards = assign_shards(nodes, link_rows_by_column(nodes, "value"), n_shards)
    sharded_row = (
        col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    return nodes.join(shards, "doc_id").select(sharded_row.alias("row")).select("row.*")
