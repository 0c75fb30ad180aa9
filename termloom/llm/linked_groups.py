"""Cluster linked documents into groups that fit a shard, and assign whole groups to shards.

Moving one document at a time cannot relocate a group: its members spread over several shards, and
once those are full no single move helps. So label propagation runs first, starting from one label
per document, and documents that share a label are contracted into one weighted node (Meyerhenke
et al., 2014).

Everything runs as DataFrame operations. Only one count per distinct weight is collected to the
driver, and ``n`` documents have fewer than ``sqrt(2 n)`` distinct weights.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    from_json,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from termloom.operators.ordering import with_global_row_number, with_preceding_sum
from termloom.operators.skew import salted_join
from termloom.workspace import materialize, scratch_scope, replace_materialized

_ROWS_PER_TASK = 1_000_000


def estimate_num_partitions(df: DataFrame) -> int:
    """Size partitions by row count to avoid small files; links are often far fewer than docs."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, df.count() // _ROWS_PER_TASK
    )


def deterministic_uniform(key: str, seed: int) -> Column:
    """Hash ``key`` and ``seed`` to a uniform value in [0, 1) that is reproducible across runs."""
    return pmod(xxhash64(key, lit(seed)), 1 << 20) / (1 << 20)


def _propose_merges(
    edges: DataFrame, members: DataFrame, capacity: int, level: int
) -> DataFrame:
    """Propose merging each group into its most densely linked neighbour with enough capacity.

    A merge is proposed only if that neighbour has a higher priority, which prevents cycles.
    """
    degrees = edges.groupBy("group").agg(F.count("*").alias("degree"))
    groups = (
        members.groupBy("group")
        .agg(F.count("*").alias("weight"))
        .join(degrees, "group")
    )
    priority = struct(
        "degree", deterministic_uniform("group", level).alias("lot"), "group"
    ).alias("standing")
    groups = materialize(
        groups.select("*", priority).coalesce(estimate_num_partitions(members))
    )
    neighbours = groups.selectExpr(
        "group other", "weight occupied", "standing leader", "degree n"
    )
    edges = salted_join(edges, neighbours, ["other"], salt_by="group", size="n")
    return (
        salted_join(edges, groups, ["group"], salt_by="other", size="degree")
        .filter(col("weight") + col("occupied") <= capacity)
        .groupBy("group", "weight", "standing")
        .agg(expr("max(struct(links / occupied AS pull, leader, occupied)) AS best"))
        .filter("best.leader > standing")
        .selectExpr(
            "group",
            "weight",
            "best.leader.group AS target",
            "best.pull",
            "best.occupied",
        )
    )


def _accept_merges(proposals: DataFrame, capacity: int) -> DataFrame:
    """Accept merges by descending link density up to ``capacity``, skipping targets that move."""
    moving_groups = proposals.selectExpr("group AS target")
    candidates = salted_join(
        proposals, moving_groups, ["target"], salt_by="group", how="left_anti"
    )
    order_by = [desc(col("pull") / col("weight")), "group"]
    candidates = with_preceding_sum(
        candidates, ["target"], order_by, col("weight"), "ahead"
    )
    return candidates.filter(f"occupied + ahead + weight <= {capacity:d}").select(
        "group", "target"
    )


def _apply_label_moves(
    df: DataFrame, moves: DataFrame, column: str, salt_by: str
) -> DataFrame:
    joined = salted_join(
        df, moves.toDF(column, "target"), [column], salt_by=salt_by, how="left"
    )
    return joined.withColumn(column, coalesce("target", column)).drop("target")


def group_linked_docs(
    docs: DataFrame, edges: DataFrame, capacity: int, max_levels: int
) -> DataFrame:
    """Add a ``group`` label, with at most ``capacity`` documents per group.

    ``edges`` must contain both directions of each link. Stops when no two linked groups fit
    together, or after ``max_levels`` levels.
    """
    members = docs.withColumn("group", col("doc_id"))
    n_partitions = estimate_num_partitions(edges)
    group_edges = edges.selectExpr("doc_id AS group", "other", "1L AS links")
    for level in range(max_levels):
        with scratch_scope():
            if group_edges.isEmpty():
                break
            proposals = materialize(
                _propose_merges(group_edges, members, capacity, level).coalesce(
                    n_partitions
                )
            )
            if proposals.isEmpty():
                break
            moves = materialize(
                _accept_merges(proposals, capacity).coalesce(n_partitions)
            )
            relabelled = _apply_label_moves(members, moves, "group", "doc_id")
            members = replace_materialized(members, relabelled.coalesce(n_partitions))
            relabelled = group_edges.withColumn("tie", xxhash64("group", "other"))
            relabelled = _apply_label_moves(
                _apply_label_moves(relabelled, moves, "group", "tie"),
                moves,
                "other",
                "tie",
            )
            cut_edges = relabelled.filter("group != other").groupBy("group", "other")
            group_edges = replace_materialized(
                group_edges,
                cut_edges.agg(F.sum("links").alias("links")).coalesce(n_partitions),
            )
    return members


def _balance_group_counts(
    capacities: list[int], weight: int, n_groups: int
) -> list[int]:
    """Count groups per shard when each goes, if it fits, to the shard with most free capacity."""

    def counts_above(threshold: int) -> list[int]:
        return [max(0, capacity - threshold) // weight for capacity in capacities]

    threshold = bisect_left(
        range(max(capacities) + 1), True, key=lambda x: sum(counts_above(x)) <= n_groups
    )
    counts = counts_above(threshold)
    next_counts = counts_above(max(0, threshold - 1))
    eligible_shards = [
        shard for shard, count in enumerate(counts) if next_counts[shard] > count
    ]
    for shard in eligible_shards[: n_groups - sum(counts)]:
        counts[shard] += 1
    return counts


def weighted_quotas(
    n_groups: dict[int, int], capacities: list[int]
) -> dict[int, list[tuple]]:
    """Return the ordered ``shard, n_documents`` quotas for each group weight.

    The heaviest groups are assigned first. Groups that fit in no single shard are split across
    the remaining capacity.
    """
    remaining = list(capacities)
    quotas = {weight: [] for weight in sorted(n_groups, reverse=True)}

    def allocate(weight: int, shard: int, n_docs: int) -> None:
        quotas[weight].append((shard, n_docs))
        remaining[shard] -= n_docs

    for weight in quotas:
        for shard, count in enumerate(
            _balance_group_counts(remaining, weight, n_groups[weight])
        ):
            if count:
                allocate(weight, shard, count * weight)
    for weight in quotas:
        while n_unassigned := weight * n_groups[weight] - sum(
            n_docs for _, n_docs in quotas[weight]
        ):
            allocate(
                weight,
                remaining.index(max(remaining)),
                min(n_unassigned, max(remaining)),
            )
    return quotas


def assign_groups_to_shards(members: DataFrame, capacities: list[int]) -> DataFrame:
    """Replace ``group`` with ``shard`` in materialized ``members``, respecting ``capacities``."""
    weights = members.groupBy("group").agg(F.count("*").alias("weight"))
    weights = materialize(weights.coalesce(estimate_num_partitions(members)))
    quotas = weighted_quotas(
        dict(weights.groupBy("weight").count().collect()), capacities
    )
    end_offsets = accumulate(n_docs for runs in quotas.values() for _, n_docs in runs)
    plan = [
        {
            "weight": weight,
            "runs": [{"shard": shard, "end": next(end_offsets)} for shard, _ in runs],
        }
        for weight, runs in quotas.items()
    ]
    schema = "array<struct<weight: long, runs: array<struct<shard: int, end: long>>>>"
    plan_literal = from_json(lit(json.dumps(plan)), schema)
    quotas_df = members.sparkSession.range(1, numPartitions=1).select(
        inline(plan_literal)
    )

    weighted = salted_join(members, weights, ["group"], salt_by="doc_id", size="weight")
    numbered = with_global_row_number(
        weighted, [desc("weight"), "group", "doc_id"], "turn", 0
    )
    matching_run = F.filter("runs", lambda run: run.end > col("turn"))[0]
    joined = salted_join(numbered, quotas_df, ["weight"], salt_by="doc_id")
    return joined.withColumn("shard", matching_run.shard).drop(
        "group", "weight", "turn", "runs"
    )
