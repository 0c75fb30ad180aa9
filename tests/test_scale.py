"""Cluster-scale tests: balanced partitions, efficient plans, shared storage and safe retries."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, flatten, spark_partition_id, when

from termloom import tfidf, workspace
from termloom.jobs.indexing import filter_indexable_docs
from termloom.operators import ordering, skew
from termloom.operators.index import build_text_index
from termloom.operators.positions import build_positional_index
from termloom.operators.terms import count_terms
from termloom.sources import filesystem
from termloom.sources.tables import Tables, store_table
from tests import awkward_tables
from tests.catalogue import QUERIES
from tests.support import (
    assert_same_rows,
    fail_first_task_attempts,
    get_final_plan,
    collect_rows,
    session_settings,
)


@pytest.fixture
def skewed(spark, as_if_huge):
    """Yield 3,000 rows, a third with a null key, using 16 shuffle partitions."""
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "16", skew.HOT_KEY_ROWS: "50"}
    ):
        key = when(col("id") % 3 > 0, col("id") % 500)
        yield spark.range(3000).select("id", key.alias("key"))


def _get_max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def _group_by_key(df) -> dict:
    groups = {}
    for row_id, key in sorted(collect_rows(df.select("id", "key"))):
        groups.setdefault(key, []).append(row_id)
    return groups


@pytest.mark.parametrize("size", [None, "count"])
def test_salted_join_distributes_hot_key(skewed, size):
    key_counts = skewed.groupBy("key").count()
    unsalted = skew.null_safe_join(skewed, key_counts, ["key"])
    salted = skew.salted_join(skewed, key_counts, ["key"], salt_by="id", size=size)
    assert_same_rows(salted, collect_rows(unsalted))
    assert _get_max_partition_rows(unsalted) >= 1000
    assert _get_max_partition_rows(salted) < 500


def test_detects_hot_keys_without_shuffling_rare_keys(spark):
    df = spark.range(600_000).withColumn("key", when(col("id") % 3 > 0, col("id")))
    key_sizes = dict(collect_rows(skew.estimate_key_sizes(df, ["key"], "id")))
    assert key_sizes[None] == pytest.approx(200_000, rel=0.1)
    assert len(key_sizes) < 5000


def test_preceding_sum_spans_partitions(skewed):
    totals = ordering.with_preceding_sum(skewed, ["key"], ["id"], col("id"), "before")
    expected = [
        (n, sum(ids[:i]))
        for ids in _group_by_key(skewed).values()
        for i, n in enumerate(ids)
    ]
    assert_same_rows(totals.select("id", "before"), expected)
    assert _get_max_partition_rows(totals.filter("before >= 0")) < 750


def test_next_value_spans_partitions(skewed):
    expected = [
        pair
        for ids in _group_by_key(skewed).values()
        for pair in zip(ids, [*ids[1:], None])
    ]
    assert_same_rows(
        ordering.with_next_value(skewed, ["key"], "id", "next").drop("key"), expected
    )


def test_concat_in_order_builds_complete_sorted_arrays(skewed):
    chunks = skewed.withColumn("ids", array("id"))
    concatenated = ordering.concat_in_order(chunks, ["key"], "id", "ids", flatten)
    assert_same_rows(concatenated, _group_by_key(skewed).items())


def test_global_row_numbers_are_contiguous_after_task_retries(skewed):
    numbered = ordering.with_global_row_number(
        fail_first_task_attempts(skewed), [desc("id")], "place"
    )
    assert_same_rows(
        numbered.select("id", "place"), [(i, 3000 - i) for i in range(3000)]
    )


def test_row_numbers_follow_file_order_across_splits(spark, folder_of):
    values_by_file = {
        "part-0": range(20),
        "part-1": range(20, 300),
        "part-2": range(300, 320),
    }
    parts = {
        name: "\n".join(map(str, values)) for name, values in values_by_file.items()
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        numbered = ordering.with_file_order_row_number(
            spark.read.text(folder_of(parts)), "place"
        )
    assert_same_rows(numbered, [(i + 1, str(i)) for i in range(320)])


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory):
    """Write skewed tables where one document, term and request each have a third of the rows."""
    ids = range(3000)
    rows_by_table = {
        **awkward_tables.ROWS_BY_TABLE,
        "corpus_lines": [("huge", i, f"word{i}") for i in ids]
        + [(f"doc{i}", 1, f"cat word{i}") for i in ids],
        "corpus_entries": [(f"doc{i}", False, None) for i in ids],
        "doc_labels": [(f"doc{i}", "pets", False) for i in ids],
        "relevance_labels": [(0, f"doc{i}", 1) for i in ids],
    }
    return awkward_tables.write(tmp_path_factory.mktemp("lopsided"), rows_by_table)


def _get_shuffle_partition_sizes(node):
    """Yield the partition sizes in bytes for each shuffle under an executed plan node."""
    if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
        yield list(node.mapStats().get().bytesByPartitionId())
    if node.nodeName().endswith("QueryStage"):
        yield from _get_shuffle_partition_sizes(node.plan())
    for i in range(node.children().size()):
        yield from _get_shuffle_partition_sizes(node.children().apply(i))


def _find_shuffle_types(plan: str) -> list[str]:
    return re.findall(
        "Exchange (hash|range|Single)", re.sub("ReusedExchange.*", "", plan)
    )


def test_tfidf_scans_corpus_once_without_window_functions(
    spark, awkward_dir, as_if_huge
):
    plan = get_final_plan(tfidf(Tables(spark, awkward_dir).corpus(), 200))
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<doc:string,text:string>" in plan
    assert "Window" not in plan


def test_sorted_index_uses_two_shuffles(spark, awkward_dir):
    index = build_text_index(
        count_terms(filter_indexable_docs(Tables(spark, awkward_dir).corpus()))
    )
    assert _find_shuffle_types(get_final_plan(index.orderBy("term"))) == [
        "range",
        "hash",
    ]


def test_indexes_with_hot_keys_do_not_rescan_corpus(spark, awkward_dir, as_if_huge):
    corpus = Tables(spark, awkward_dir).corpus()
    assert (
        get_final_plan(
            build_text_index(count_terms(filter_indexable_docs(corpus)))
        ).count("FileScan")
        == 1
    )
    assert not set(build_positional_index(corpus).inputFiles()) & set(
        corpus.inputFiles()
    )


def test_preview_avoids_collect_list_and_global_sort(spark, awkward_dir):
    plan = get_final_plan(QUERIES["preview"](spark, awkward_dir))
    assert "TakeOrderedAndProject" in plan
    assert "collect_list" not in plan and "range" not in _find_shuffle_types(plan)


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        workspace.CHECKPOINT_DIR: str(tmp_path),
    }
    with session_settings(spark, settings):
        files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in path for path in files)


def test_cleanup_removes_only_scratch_tables_from_current_run(spark, output):
    source_df = store_table(spark.range(3), output)
    with workspace.scratch_scope():
        scratch_df = workspace.materialize(source_df)
        retained_df = workspace.replace_materialized(source_df, scratch_df)
    filesystem.remove_if_owned(spark, filesystem.qualify_path(spark, output))
    files = [df.inputFiles()[0] for df in (source_df, scratch_df, retained_df)]
    assert [filesystem.exists(spark, path) for path in files] == [True, False, True]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=sc))
