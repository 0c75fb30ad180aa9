"""Tests for balanced source sampling and balanced sharding of linked documents."""

from __future__ import annotations

import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from termloom.llm import mixing, queries
from termloom.llm.linked_groups import weighted_quotas
from termloom.llm.mixing import (
    LANDING_ROWS,
    cyclic_weights,
    fly,
    round_probabilities,
    mix_sources,
    plan_mix,
)
from termloom.llm.sharding import assign_shards, count_cut_links, shard_rows
from tests.llm.corpora import make_edge_case_docs, generate_text, split_words
from tests.support import get_final_plan, create_df, collect_rows

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"
LINKS_SCHEMA = "a bigint, b bigint"


def expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        remaining_budget, total_weight = 1.5 * sum(sizes.values()) - sum(
            targets.values()
        ), sum(weights.values())
        allocations = {
            source: remaining_budget * weight / total_weight
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_valid_mix_plan(rows, plan):
    """Validate a plan of ``source, size, source_size, target, copies`` rows against its input."""
    sizes_by_source = defaultdict(list)
    for _, text, source in rows:
        sizes_by_source[source].append(len(split_words(text)))
    targets = expected_targets(
        {source: sum(sizes) for source, sizes in sizes_by_source.items()}
    )
    for source, sizes in sizes_by_source.items():
        source_plan = np.array([row[1:] for row in plan if row[0] == source])
        assert sorted(source_plan[:, 0]) == sorted(sizes) and set(
            source_plan[:, 3]
        ) <= {0, 1, 2}
        assert (source_plan[:, 1] == sum(sizes)).all() and source_plan[
            :, 2
        ] == pytest.approx(targets[source])
        assert (
            abs(source_plan[:, 0] @ source_plan[:, 3] - targets[source])
            <= max(sizes) / 2
        )
        assert (
            abs(
                source_plan[:, 3].sum()
                - len(sizes) * targets[source] / max(1, sum(sizes))
            )
            <= 1.001
        )


def test_flight_phase_preserves_totals_and_expectations():
    rng = np.random.default_rng(0)
    sizes = rng.integers(0, 6, 60) ** 3
    probabilities = rng.random(60)
    samples = np.array([fly(probabilities, sizes, rng) for _ in range(1500)])
    assert samples @ sizes == pytest.approx(probabilities @ sizes)
    assert samples.sum(axis=1) == pytest.approx(probabilities.sum())
    assert (samples % 1 > 0).sum(axis=1).max() <= LANDING_ROWS
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.05)


@pytest.mark.parametrize("seed", range(8))
def test_round_probabilities_minimizes_size_error(seed):
    rng = np.random.default_rng(seed)
    probabilities = np.append(rng.random(seed), [0, 1])
    sizes = rng.integers(0, 99, seed + 2)
    valid_roundings = [
        (*rounding, 0, 1)
        for rounding in itertools.product([0, 1], repeat=seed)
        if abs(sum(rounding) + 1 - probabilities.sum()) <= 1
    ]
    rounded = round_probabilities(probabilities, sizes)
    assert tuple(rounded) in valid_roundings
    min_error = min(
        abs((rounding - probabilities) @ sizes) for rounding in valid_roundings
    )
    assert abs((rounded - probabilities) @ sizes) == pytest.approx(min_error)


def test_blockwise_sampling_of_skewed_source_is_deterministic(docs_of, as_if_huge):
    rng = random.Random(0)
    sources = ["hot"] * 5 + ["Z", "a", "é", "￿", "🙂", None]
    rows = [
        (i, "w " * rng.choice([0, 5, 5, 40, 300]), rng.choice(sources))
        for i in range(900)
    ]
    rows += [(*row, "odd") for row in make_edge_case_docs()] + [(-1, None, "mute")]
    plans = [
        collect_rows(
            plan_mix(docs_df, cyclic_weights(docs_df, (3, 1, 2)), block_rows=48).drop(
                "key"
            )
        )
        for docs_df in (
            docs_of(rows, SOURCE_DOCS_SCHEMA),
            docs_of(rows[::-1], SOURCE_DOCS_SCHEMA).repartition(5),
        )
    ]
    assert Counter(plans[0]) == Counter(plans[1])
    assert_valid_mix_plan(rows, [row[1:] for row in plans[0]])


def test_duplicate_rows_are_distributed_across_blocks(docs_of, monkeypatch):
    def fly_with_row_limit(probabilities, *args):
        if len(probabilities) > 2 * 48:
            raise MemoryError(f"a block of {len(probabilities)} rows")
        return fly(probabilities, *args)

    monkeypatch.setattr(mixing, "fly", fly_with_row_limit)
    rows = [(None, "a b c", "web")] * 500 + [
        (i, "w " * (i % 9), "books") for i in range(400)
    ]
    docs_df = docs_of(rows, SOURCE_DOCS_SCHEMA)
    plan_df = plan_mix(docs_df, cyclic_weights(docs_df, (3, 1, 2)), block_rows=48)
    assert_valid_mix_plan(rows, collect_rows(plan_df.drop("doc_id", "key")))


def test_mix_query_on_sample_data(spark, larger_dir):
    docs_df = queries.read_table(spark, larger_dir, "documents").select(
        "doc_id", "text", "source"
    )
    plan_df = queries.source_mix(spark, larger_dir).filter("taken = size * copies")
    plan_df = plan_df.select("source", "size", "source_size", "target", "copies")
    assert_valid_mix_plan(collect_rows(docs_df), collect_rows(plan_df))


def test_mix_sources_upsamples_and_drops_rows(spark, docs_of):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c", None),
        (2, "d e", "unweighted"),
    ]
    weights_df = create_df(
        spark, "source string, weight double", [(None, 1.0), ("absent", 9.0)]
    )
    docs_df = docs_of(rows, SOURCE_DOCS_SCHEMA)
    mixed_df = mix_sources(docs_df, weights_df, budget=5)
    assert mixed_df.columns == docs_df.columns
    row_counts = Counter(collect_rows(mixed_df.select("doc_id", "copies")))
    assert row_counts == {(1, "extra"): 4, (None, "extra"): 2}
    assert collect_rows(mix_sources(docs_of([], SOURCE_DOCS_SCHEMA), weights_df)) == []


def assert_valid_shards(assignments, ids, n_shards):
    """Validate ``doc_id, shard, slot`` assignments and return a mapping from ID to shard."""
    assert Counter(row[0] for row in assignments) == Counter(set(ids))
    slots_by_shard = [
        sorted(slot for _, row_shard, slot in assignments if row_shard == shard)
        for shard in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(assignments)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    return {doc_id: shard for doc_id, shard, _ in assignments}


def test_label_propagation_finds_communities_in_full_shards(spark, docs_of):
    rng = random.Random(0)
    links = [
        (i, i // 20 * 20 + rng.randrange(20)) for i in range(400) for _ in range(5)
    ]
    links += [(rng.randrange(400), rng.randrange(400)) for _ in range(40)]
    docs_df = docs_of([(i, None) for i in range(400)])
    assignments = collect_rows(
        assign_shards(docs_df, create_df(spark, LINKS_SCHEMA, links), 4)
    )
    shard_by_id = assert_valid_shards(assignments, range(400), 4)
    assert sum(shard_by_id[a] != shard_by_id[b] for a, b in links) < 0.15 * len(links)


@given(st.lists(st.integers(1, 9), max_size=30), st.integers(1, 5), st.integers(0, 9))
def test_weighted_quotas_match_greedy_assignment(weights, n_shards, spare_capacity):
    capacities = [
        len(range(shard, sum(weights) + spare_capacity, n_shards))
        for shard in range(n_shards)
    ]
    free_slots = list(capacities)
    greedy_counts = Counter()
    for weight in sorted(weights, reverse=True):
        if free_slots[shard := free_slots.index(max(free_slots))] >= weight:
            free_slots[shard] -= weight
            greedy_counts[weight, shard] += weight
    assigned_counts = Counter()
    for weight, quotas in weighted_quotas(Counter(weights), capacities).items():
        assert sum(n_docs for _, n_docs in quotas) == weight * weights.count(weight)
        for shard, n_docs in quotas:
            assigned_counts[weight, shard] += n_docs
            capacities[shard] -= n_docs
    assert greedy_counts <= assigned_counts and min(capacities) >= 0


@pytest.mark.parametrize(
    ("sizes", "share_split"),
    [([20] * 240, 0), ([2] * 2400, 0), ([7, 13, 31] * 94, 0.05)],
)
def test_groups_are_colocated_when_all_rows_are_linked(docs_of, sizes, share_split):
    texts = [str(group) for group, size in enumerate(sizes) for _ in range(size)]
    random.Random(0).shuffle(texts)
    sharded_df = shard_rows(docs_of(list(enumerate(texts))), "text", 24)
    assignments = collect_rows(sharded_df.select("doc_id", "shard", "slot"))
    shard_by_id = assert_valid_shards(assignments, range(len(texts)), 24)
    shards_per_group = Counter(
        text for text, _ in {(text, shard_by_id[i]) for i, text in enumerate(texts)}
    )
    assert sum(n > 1 for n in shards_per_group.values()) <= share_split * len(sizes)


def test_small_graph_gets_optimal_cut_without_python_worker(spark, docs_of):
    clique_links = [
        (a, b) for a, b in itertools.combinations(range(16), 2) if a % 4 == b % 4
    ]
    links = [*clique_links, (0, 1), (4, 5), (2, 3), (6, 7), (9, 10)]
    bisections = map(set, itertools.combinations(range(16), 8))
    min_cut = min(
        sum((a in half) != (b in half) for a, b in links) for half in bisections
    )
    links_df = create_df(spark, LINKS_SCHEMA, [*links, (1, 0), (0, 99)])
    shards_df = assign_shards(docs_of([(i, None) for i in range(16)]), links_df, 2)
    assert count_cut_links(shards_df, links_df) == (min_cut, len(links))
    assert "Python" not in (plan := get_final_plan(shards_df)) and "Arrow" not in plan


@pytest.mark.parametrize("rows", [make_edge_case_docs(), []], ids=["odd", "empty"])
def test_assign_shards_handles_edge_case_docs_and_links(
    spark, docs_of, as_if_huge, rows
):
    links_df = create_df(
        spark, LINKS_SCHEMA, [(1, 2), (2, 1), (1, 2), (3, 3), (4, None), (5, 999)]
    )
    assignments = collect_rows(assign_shards(docs_of(rows), links_df, 5))
    shard_by_id = assert_valid_shards(assignments, [doc_id for doc_id, _ in rows], 5)
    assert shard_by_id.get(1) == shard_by_id.get(2)


@pytest.mark.parametrize("rows", [make_edge_case_docs(), []], ids=["odd", "empty"])
def test_rows_with_duplicate_and_null_ids_get_distinct_slots(docs_of, rows):
    docs_df = docs_of(rows)
    sharded_df = shard_rows(docs_df, "text", 3)
    assert sharded_df.columns == [*docs_df.columns, "slot"]
    assignments = collect_rows(
        sharded_df.select("doc_id", "text", "row", "shard", "slot")
    )
    assert Counter(row[:3] for row in assignments) == Counter(
        (*row, "extra") for row in rows
    )
    assert_valid_shards(
        [(i, *row[3:]) for i, row in enumerate(assignments)], range(len(rows)), 3
    )


def test_duplicate_texts_are_colocated_up_to_shard_capacity(spark, tables_of):
    texts = ["hot"] * 400 + [generate_text(i // 2, 5) for i in range(60)] + [None, "é"]
    rows = list(enumerate(texts + [f"text {i}" for i in range(745)]))
    result = collect_rows(queries.balanced_shards(spark, tables_of(rows)))
    shard_by_id = assert_valid_shards(
        [(row[0], row[4], row[5]) for row in result], range(len(rows)), 24
    )
    assert sum(shard_by_id[i] == shard_by_id[i + 1] for i in range(400, 460, 2)) >= 27
    # Shard capacity is 50 rows, which limits how many of the 400 duplicates share the first's shard.
    assert sum(shard_by_id[i] == shard_by_id[0] for i in range(400)) >= 45
    records = [(i, (text or "").encode()) for i, text in rows]
    assert sorted((*row[:4], row[6]) for row in result) == [
        (i, len(text) + 8, zlib.crc32(text), "rows", None) for i, text in records
    ]
