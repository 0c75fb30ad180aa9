"""Tests for near-duplicate grouping of texts and vectors, checked against all-pairs comparison."""

from __future__ import annotations

import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from termloom.llm import queries, simhash, texts
from termloom.llm.cells import CellSettings, assign_cells
from termloom.llm.embedding_dedup import (
    RecallAudit,
    group_vectors,
    near_duplicate_vectors,
)
from termloom.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from termloom.llm.tiles import group_by_tile
from tests.llm.corpora import (
    components,
    make_edge_case_docs,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, get_final_plan, create_df, collect_rows


def fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def expected_groups(fingerprints, max_distance=3):
    values = {value for _, value in fingerprints}
    groups = components(values, lambda a, b: (a ^ b).bit_count() <= max_distance)
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in groups[value] and other_id is not None
        ]
        yield doc_id, value, min(ids, default=None)


@pytest.mark.parametrize("rows", [make_edge_case_docs(), []], ids=["odd", "empty"])
def test_text_groups_match_brute_force(docs_of, as_if_huge, rows):
    expected = expected_groups([(doc_id, fingerprint(text)) for doc_id, text in rows])
    assert_same_rows(
        near_duplicate_groups(docs_of(rows)),
        [(i, to_signed_int64(value), c) for i, value, c in expected],
    )


@settings(deadline=None, max_examples=300)
@given(st.text("aB \né", max_size=60), st.integers(1, 12))
def test_chunked_hashing_matches_reference_fingerprint(text, batch_bytes):
    with mock.patch.object(texts, "BATCH_BYTES", batch_bytes):
        assert simhash._compute_fingerprints(
            pa.array([text]), 3
        ).item() == to_signed_int64(fingerprint(text))


def test_simhash_query_on_sample_data(spark, sample_dir, sample_texts):
    expected = expected_groups(
        [(doc_id, fingerprint(text)) for doc_id, text in sample_texts]
    )
    assert_same_rows(
        queries.simhash_groups(spark, sample_dir),
        [(i, f"{v:016x}", c) for i, v, c in expected],
    )


@pytest.mark.parametrize(("distance", "slice_rows"), [(3, 16), (3, 1024), (6, 40)])
def test_link_fingerprints_connects_chains_and_dense_clusters(
    spark, distance, slice_rows
):
    rng, values = random.Random(distance), []
    for _ in range(60):
        values.append(rng.getrandbits(64))
        for _ in range(5):
            flipped_bits = rng.sample(
                range(64), rng.choice([distance, distance, distance + 1])
            )
            values.append(values[-1] ^ sum(1 << bit for bit in flipped_bits))
    values += [values[0] ^ rng.getrandbits(20) << 22 for _ in range(200)]
    fingerprints = list(enumerate(values))
    fingerprints_df = create_df(
        spark,
        "doc_id bigint, fingerprint bigint",
        [(i, to_signed_int64(v)) for i, v in fingerprints],
    )
    result_df = link_fingerprints(fingerprints_df, distance, slice_rows=slice_rows)
    expected = [
        (doc_id, component_id)
        for doc_id, _, component_id in expected_groups(fingerprints, distance)
    ]
    assert_same_rows(result_df.select("doc_id", "component_id"), expected)


def test_deduplication_keeps_one_row_per_group(docs_of):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 50)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text.replace("a", "A")),
    ]
    docs_df = docs_of(
        [*rows, (None, other_text), (None, other_text), (9, None), (8, "")]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [rows[1], (None, other_text), (8, "")]
    )


def test_deduplication_shuffles_texts_once(docs_of, as_if_huge):
    plan = get_final_plan(
        drop_near_duplicates(docs_of([(i, generate_text(i, 9)) for i in range(9)]))
    )
    assert (
        plan.count("Exchange hashpartitioning(key") == 2
        and "partitioning(cast" not in plan
    )


def create_vectors_df(spark, ids, vectors):
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float64()))]
    df = spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))
    return df.withColumns(
        {name: lit(None) for name in ("id", "cell", "kept", "weight")}
    )


def cluster_by_brute_force(points):
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    labels = np.arange(len(points))
    while (
        (min_labels := np.where(adjacency, labels, len(points)).min(axis=1)) < labels
    ).any():
        labels = min_labels
    return adjacency.sum(axis=1) - 1, labels


def test_handles_edge_case_vectors(spark, as_if_huge):
    nan, inf = float("nan"), float("inf")
    singletons = [None, [], [0, 0], [0, -0.0], [1, None], [1, nan], [1, nan], [inf, 1]]
    singletons += [[1, 1, 0], [-1, -1]]
    near_duplicates = [[1, 1], [1, 1], [1e300, 1e300], [1e-300, 1.1e-300]]
    ids = [*range(14), 13, 10, None]
    vectors = [*singletons, *near_duplicates, near_duplicates[3], None, [1, 1]]
    result_df = near_duplicate_vectors(create_vectors_df(spark, ids, vectors))
    expected = [(i, 0, i, True) for i in [*range(10), None]]
    assert_same_rows(result_df, expected + [(i, 3, 10, i == 10) for i in range(10, 14)])
    assert collect_rows(near_duplicate_vectors(create_vectors_df(spark, [], []))) == []


def test_tiles_count_every_link_once(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(500, 5))
    points[400:] = points[:100]
    result_df = near_duplicate_vectors(
        create_vectors_df(spark, range(500), points.tolist()),
        settings=CellSettings(cell_rows=100),
        slice_rows=50,
    )
    n_links, labels = (column.tolist() for column in cluster_by_brute_force(points))
    assert_same_rows(
        result_df, [(i, n_links[i], labels[i], i == labels[i]) for i in range(500)]
    )


def test_link_counts_are_exact_for_dense_cluster_with_outliers(spark):
    rng = np.random.default_rng(2)
    noise = np.repeat([0.05, 0.3, 9.0], [400, 100, 100])[:, None] * rng.normal(
        size=(600, 16)
    )
    points = rng.normal(size=16) + noise
    result_df = near_duplicate_vectors(
        create_vectors_df(spark, range(600), points.tolist()), slice_rows=64
    )
    n_links, labels = (column.tolist() for column in cluster_by_brute_force(points))
    assert_same_rows(
        result_df, [(i, n_links[i], labels[i], i == labels[i]) for i in range(600)]
    )


def test_tiling_skips_intra_clique_comparisons(spark):
    members_df = spark.range(5000).selectExpr(
        "id", "0L AS cell", "if(id >= 10, 7L, NULL) AS clique"
    )
    tile_sizes_df = group_by_tile(
        members_df, "id", slice_rows=50, group_rows=500
    ).count()
    assert tile_sizes_df.agg(F.sum("count")).first()[0] == 4990 + 10 * 101


@pytest.mark.parametrize("branching", [256, 12])
def test_recall_just_above_similarity_threshold(spark, branching):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(1000, 64))
    pairs = np.repeat(centres, 2, axis=0) + 0.21 * rng.normal(size=(2000, 64))
    dense_cluster = rng.normal(size=64) + 0.2 * rng.normal(size=(1000, 64))
    points = np.vstack([pairs, dense_cluster])
    result_df = near_duplicate_vectors(
        create_vectors_df(spark, range(3000), points.tolist()),
        settings=CellSettings(cell_rows=30, branching=branching),
    )
    n_links = np.array(sorted(collect_rows(result_df)))[:, 1]
    expected_n_links = cluster_by_brute_force(points)[0]
    assert (n_links <= expected_n_links).all()
    assert n_links[:2000].sum() >= 0.97 * expected_n_links[:2000].sum() > 1000
    assert n_links[2000:].sum() >= 0.99 * expected_n_links[2000:].sum() > 500_000


def make_near_threshold_pairs(n_pairs, dimensions):
    orthonormal_bases = np.linalg.qr(
        np.random.default_rng(3).normal(size=(n_pairs, dimensions, 2))
    ).Q
    return np.vstack(
        [
            orthonormal_bases[:, :, 0],
            orthonormal_bases @ [0.9501, np.sqrt(1 - 0.9501**2)],
        ]
    )


@pytest.mark.parametrize("dimensions", [3, 64])
def test_deep_cell_tree_finds_all_links(spark, dimensions):
    points = make_near_threshold_pairs(1500, dimensions)
    result_df = near_duplicate_vectors(
        create_vectors_df(spark, range(3000), points.tolist()),
        settings=CellSettings(cell_rows=2, branching=12),
        exact=dimensions > CellSettings.overlap**2,
    )
    _, n_links, labels, _ = np.array(sorted(collect_rows(result_df))).T
    expected_n_links, expected_labels = cluster_by_brute_force(points)
    assert (
        np.count_nonzero(n_links != expected_n_links) == 0
        and (labels == expected_labels).all()
    )


def test_overlap_increases_until_recall_audit_passes_despite_dense_cluster(spark):
    dense_cluster = np.ones(64) + 0.05 * np.random.default_rng(5).normal(
        size=(1500, 64)
    )
    points = np.vstack([make_near_threshold_pairs(1500, 64), dense_cluster])
    result = group_vectors(
        create_vectors_df(spark, range(4500), points.tolist()),
        settings=CellSettings(cell_rows=50, overlap=0.8),
        audit=RecallAudit(min_recall=0.97, id_step=4),
    )
    n_links = np.array(sorted(collect_rows(result.groups)))[:, 1]
    expected_n_links = cluster_by_brute_force(points)[0]
    assert result.overlap > 0.8 and (n_links <= expected_n_links).all()
    assert n_links[:3000:4].mean() == pytest.approx(result.recall, abs=0.001)
    assert result.recall >= 0.97 and n_links[:3000].mean() >= 0.95


def test_uniform_vectors_are_partitioned_into_many_cells(spark):
    result = group_vectors(
        create_vectors_df(
            spark, range(50_000), list(make_near_threshold_pairs(25_000, 64))
        )
    )
    cell_sizes_df = (
        result.cells.select(explode("cells").alias("cell")).groupBy("cell").count()
    )
    sizes = cell_sizes_df.toArrow()["count"].to_numpy()
    assert (
        len(sizes) > 150
        and sizes.sum() < 4 * 50_000
        and sizes @ sizes < 0.08 * 50_000**2
    )
    matched_df = result.groups.filter("n_links = 1 AND component_id = vec_id % 25000")
    assert matched_df.count() >= 0.99 * 50_000 and result.recall >= 0.99


def test_distant_clusters_are_assigned_to_separate_cells(spark):
    rng = np.random.default_rng(4)
    points = np.repeat(rng.normal(size=(20, 64)), 50, axis=0) + 0.3 * rng.normal(
        size=(1000, 64)
    )
    vectors_df = create_vectors_df(spark, range(1000), points.tolist())
    vectors_df = vectors_df.selectExpr("vec_id AS id", "1L AS weight", "embedding")
    assignments_df = assign_cells(vectors_df, 0.95, CellSettings(cell_rows=25))
    cell_sizes_df = (
        assignments_df.select(explode("cells").alias("cell")).groupBy("cell").count()
    )
    assert cell_sizes_df.agg(F.max("count")).first()[0] <= 250


def test_embedding_query_returns_every_vector(spark, sample_dir):
    table = (
        queries.read_table(spark, sample_dir, "embeddings").orderBy("vec_id").toArrow()
    )
    ids = table["vec_id"].to_numpy()
    n_links, labels = cluster_by_brute_force(np.array(table["embedding"].to_pylist()))
    expected = zip(
        *(column.tolist() for column in (ids, n_links, ids[labels], ids == ids[labels]))
    )
    assert_same_rows(queries.embedding_groups(spark, sample_dir), expected)
