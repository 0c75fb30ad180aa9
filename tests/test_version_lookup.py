"""Test that a merge looks up versions only for its own documents, regardless of table size."""

import pytest

from termloom.jobs.upserts import PostingsTable
from termloom.sources.keyed import BucketedTable
from termloom.sources.segments import SegmentedTable
from tests.support import assert_same_rows


def make_put_changes(spark, n_docs, version, text):
    return spark.range(0, n_docs, 1, 2).selectExpr(
        f"{version} * 10000 + id AS change_id",
        "concat('doc ', id) AS doc",
        "'put' AS op",
        f"'{text}' AS text",
        f"timestamp_seconds({version}) AS changed_at",
        f"timestamp_seconds({version}) AS received_at",
    )


def refuse(*arguments):
    raise OSError("simulated failure")


@pytest.mark.parametrize("n_docs", [500, 5000])
def test_small_merge_scan_is_bounded_regardless_of_table_size(
    spark, output, monkeypatch, n_docs
):
    table = PostingsTable(spark, output, bucket_rows=100)
    table.merge(make_put_changes(spark, n_docs, 5, "first"))
    scans, original_near = [], BucketedTable.near
    with monkeypatch.context() as patch:
        patch.setattr(
            BucketedTable,
            "near",
            lambda *args: scans.append(original_near(*args)) or scans[-1],
        )
        patch.setattr(SegmentedTable, "unfolded", refuse)
        table.merge(
            make_put_changes(spark, 2, 4, "late").union(
                make_put_changes(spark, 1, 6, "second")
            )
        )
    assert 2 <= sum(scan.count() for scan in scans) <= 200
    term_counts = table.postings().groupBy("term").count()
    assert_same_rows(term_counts, [("first", n_docs - 1), ("second", 1)])


@pytest.mark.parametrize("compacted", [False, True])
def test_merge_respects_versions_missing_from_lookup_after_crash(
    spark, output, monkeypatch, compacted
):
    table = PostingsTable(spark, output)
    table.merge(make_put_changes(spark, 3, 1, "first"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="simulated"):
        patch.setattr(BucketedTable, "add", refuse)
        table.merge(make_put_changes(spark, 2, 3, "third"))
    if compacted:
        table.compact()
    PostingsTable(spark, output).merge(make_put_changes(spark, 3, 2, "second"))
    expected = [("doc 0", "third"), ("doc 1", "third"), ("doc 2", "second")]
    assert_same_rows(table.postings().select("doc", "term"), expected)
