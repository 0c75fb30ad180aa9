"""Test exactly-once semantics of streams and tables under crashes, replays and out-of-order data."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from termloom.jobs.upserts import VERSIONED_POSTINGS_SCHEMA, PostingsTable
from termloom.operators.changes import current_postings
from termloom.plans import maintenance
from termloom.plans.inputs import corpus_counts
from termloom.sources import segments
from termloom.sources.segments import SegmentedTable
from termloom.sources.tables import SCHEMAS, Tables
from termloom.streaming import changes
from termloom.streaming.replay import replay_rows
from tests import brute_force
from tests.catalogue import QUERIES, STATEMENTS
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    collect_rows,
    run_sql,
)


def _create_standing_searches_job(tables, path):
    return changes.SavedSearchAlerts(tables.spark, path, tables.read("search_requests"))


def _create_keyword_tagger_job(tables, path):
    job = changes.KeywordTagger(tables.spark, path)
    job.fix_idf(corpus_counts(tables), tables.n_entries())
    return job


def _make_job_factory(job_class):
    return lambda tables, path: job_class(tables.spark, path)


def _crash_before_checkpoint_commit(job, stream, monkeypatch):
    """Write one micro-batch to the tables, then crash before the checkpoint is committed."""
    original_store = job.store

    def store_then_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(job, "store", store_then_crash)
        job.start(stream).awaitTermination()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_streaming_query_resumes_after_crash(
    spark, awkward_dir, output, monkeypatch, name
):
    original_add = SegmentedTable.add

    def add_then_crash(table, batch_id, batch_df):
        original_add(table, batch_id, batch_df)
        if batch_id == 1:
            raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(SegmentedTable, "add", add_then_crash)
        QUERIES[name](spark, awkward_dir, output)
    if name in STATEMENTS:
        expected = run_sql(STATEMENTS[name], awkward_dir)[1]
    else:
        counts = brute_force.count(brute_force.load(awkward_dir).folder_lines)
        expected = [(*key, n) for key, n in counts.items()]
    assert_same_rows(QUERIES[name](spark, awkward_dir, output), expected)
    assert not list(Path(output).glob("feed-*"))


def test_late_puts_and_unknown_operations_are_quarantined(spark, awkward_dir, output):
    change_feed = Tables(spark, awkward_dir).read("file_changes")
    daily_job = changes.DailyTermCounts(spark, f"{output}/daily")
    upsert_job = changes.IndexUpserts(spark, f"{output}/upserts")
    for job in (daily_job, upsert_job):
        replay_rows(change_feed, job, n_deliveries=1)
    assert_same_rows(
        daily_job.set_aside.read().select("change_id"), [(2,), (4,), (12,), (14,)]
    )
    assert_same_rows(
        upsert_job.table.quarantined().select("change_id"), [(8,), (9,), (10,)]
    )
    with pytest.raises(FileExistsError):
        replay_rows(change_feed, daily_job)


def test_segmented_table_ignores_duplicate_and_uncommitted_writes(spark, output):
    table = SegmentedTable(spark, output, "id bigint", lambda df: df.distinct())
    assert collect_rows(table.read()) == []
    table.add(0, spark.range(2))
    table.add(0, spark.range(9))
    uncommitted_dir = Path(output, "segment-0000000001-crashed")
    uncommitted_dir.mkdir()
    pq.write_table(
        create_arrow_table("id bigint", [(99,)]), uncommitted_dir / "part-0.parquet"
    )
    assert_same_rows(table.read(), [(0,), (1,)])
    table.add(1, spark.range(3))
    assert_same_rows(table.read(up_to=0), [(0,), (1,)])
    table.compact()
    table.compact()
    assert_same_rows(table.unfolded(), [(0,), (1,), (2,)])
    table.replace(spark.range(7, 8))
    assert collect_rows(table.read()) == [(7,)]
    assert [path.name[:8] for path in sorted(Path(output).iterdir())] == [
        "segment-",
        "snapshot",
    ]
    with pytest.raises(LookupError, match="compacted away"):
        table.read(up_to=0)


def test_auto_compaction_preserves_externally_written_segments(
    spark, output, monkeypatch
):
    monkeypatch.setattr(segments, "COMPACT_FROM", 3)
    external_segment = Path(output, "segment-0000000000-earlier")
    spark.range(1, numPartitions=1).write.parquet(str(external_segment))
    table = SegmentedTable(spark, output, "id bigint", lambda df: df.distinct())
    for row_id in range(1, 12):
        table.append(spark.range(row_id, row_id + 1, numPartitions=1))
    assert_same_rows(table.read(), [(row_id,) for row_id in range(12)])
    assert len(table.unfolded().inputFiles()) == 1
    assert len(list(Path(output).iterdir())) == 6
    table.compact()
    assert table.superseded() == [f"file:{external_segment}"]


def test_interrupted_compaction_causes_no_data_loss(
    spark, awkward_dir, output, monkeypatch
):
    expected = run_sql(maintenance.COMPACT_POSTINGS_SQL, awkward_dir)[1]
    table = SegmentedTable(spark, output, VERSIONED_POSTINGS_SCHEMA, current_postings)
    crash_expr = "isnull(raise_error('simulated crash ' || doc))"
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(
            maintenance.changes, "current_postings", lambda df: df.filter(crash_expr)
        )
        maintenance.compact_postings(spark, awkward_dir, output)
    assert_same_rows(table.read(), expected)
    for _ in range(2):
        assert_same_rows(
            maintenance.compact_postings(spark, awkward_dir, output), expected
        )
        assert len(list(Path(output).iterdir())) == 1


def test_incremental_compaction_matches_full_compaction(spark, sample_dir):
    postings = Tables(spark, sample_dir).read("posting_segments")
    uncompacted = postings.filter("segment_id % 2 = 0").drop("segment_id")
    compacted = current_postings(postings.filter("segment_id % 2 != 0"))
    actual = current_postings(compacted.unionByName(uncompacted))
    assert_same_rows(actual, run_sql(maintenance.COMPACT_POSTINGS_SQL, sample_dir)[1])


def test_tombstone_survives_compaction_and_stale_puts(spark, counts_of, output):
    def make_change(change_id, doc, op, text, day):
        timestamp = datetime(2024, 1, day, tzinfo=UTC)
        return create_df(
            spark,
            SCHEMAS["file_changes"],
            [(change_id, doc, op, text, timestamp, timestamp)],
        )

    table = PostingsTable(spark, output)
    table.create(counts_of(("gone", "x", 1), ("kept", "x", 2)))
    with pytest.raises(FileExistsError):
        table.create(counts_of())
    chmod_change = make_change(3, "kept", "chmod", None, 9)
    table.merge(make_change(1, "gone", "delete", None, 5).union(chmod_change))
    table.compact()
    table.merge(make_change(2, "gone", "put", "back again", 4).union(chmod_change))
    assert collect_rows(table.postings()) == [("kept", "x", 2, None)]
    assert collect_rows(table.quarantined()) == collect_rows(chmod_change)
    table.merge(make_change(4, "gone", "put", "y", 6))
    assert_same_rows(table.postings(), [("kept", "x", 2, None), ("gone", "y", 1, 4)])


@pytest.mark.parametrize(
    "query", [maintenance.index_upsert, maintenance.tfidf_after_changes]
)
def test_applying_changes_is_idempotent(spark, awkward_dir, output, query):
    first_result = collect_rows(query(spark, awkward_dir, output))
    assert_same_rows(query(spark, awkward_dir, output), first_result)
    assert len(list(Path(output).glob("snapshot-*"))) <= 1
