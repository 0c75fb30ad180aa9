"""Test that large-table code paths match small-table results and limit posting shuffles."""

import math
import uuid

import pytest
from termloom.operators import scoring, skew, terms
from termloom.sources.tables import Tables
from termloom.workspace import materialize
from tests import awkward_tables
from tests.catalogue import QUERIES, STATEMENTS
from tests.support import assert_same_rows, run_sql, session_settings, read_part_files

N_DOCS, N_LINES, N_WORDS = 200, 4, 50
N_POSTINGS = N_DOCS * N_LINES * N_WORDS


def _line(doc: int, line_no: int) -> str:
    words = (f"w{(7 * doc + N_WORDS * line_no + i) % 300}" for i in range(N_WORDS))
    return " ".join([*words, f"own{doc}", f"pair{doc // 2}", "the"])


@pytest.fixture(scope="module")
def wordy_dir(tmp_path_factory):
    """Write a corpus with ~300 common terms, ~300 rare terms and a document too large for one task."""
    docs, lines = range(N_DOCS), range(N_LINES)
    rows_by_table = {
        **awkward_tables.ROWS_BY_TABLE,
        "corpus_lines": [(f"doc{doc}", i, _line(doc, i)) for i in lines for doc in docs]
        + [("tome", 100 * doc, _line(doc, 0)) for doc in docs],
        "corpus_entries": [(f"doc{doc}", False, None) for doc in docs],
        "documents": [
            (doc, " ".join(_line(doc, i) for i in lines), "en", "web") for doc in docs
        ],
    }
    return awkward_tables.write(tmp_path_factory.mktemp("wordy"), rows_by_table)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Treat every table as large and one document as a hot key; do not broadcast rare terms."""
    task_bytes = 5000
    n_tasks = 2 * spark.sparkContext.defaultParallelism + 1
    monkeypatch.setattr(skew, "input_bytes", lambda _: n_tasks * task_bytes)
    monkeypatch.setattr(scoring, "MAX_COMMON_TERMS", 310, raising=False)
    settings = {
        skew.TEXT_TASK_BYTES: str(task_bytes),
        skew.HOT_KEY_ROWS: "400",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


def _collect_stage_metrics(spark, action) -> list:
    """Run ``action`` and return the metrics for each stage it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def _measure_shuffle_records_per_posting(spark, action) -> float:
    return (
        sum(
            stage.shuffleWriteRecords()
            for stage in _collect_stage_metrics(spark, action)
        )
        / N_POSTINGS
    )


def _assert_query_result(spark, data_dir: str, query_name: str, *args) -> None:
    expected = run_sql(STATEMENTS[query_name], data_dir)[1]
    assert_same_rows(QUERIES[query_name](spark, data_dir, *args), expected)


def test_term_counts_avoid_shuffling_postings(spark, wordy_dir, as_if_large):
    assert (
        _measure_shuffle_records_per_posting(
            spark, lambda: _assert_query_result(spark, wordy_dir, "term_counts")
        )
        < 0.5
    )


def test_idf_join_shuffles_only_rare_terms(spark, wordy_dir, as_if_large):
    counts = materialize(terms.count_terms(Tables(spark, wordy_dir).corpus()))
    assert (
        _measure_shuffle_records_per_posting(
            spark, lambda: scoring.term_idf(counts, N_DOCS).toArrow()
        )
        < 0.5
    )
    _assert_query_result(spark, wordy_dir, "attach_idf")


def test_attach_idf_handles_edge_case_text_in_large_tables(
    spark, awkward_dir, as_if_large
):
    _assert_query_result(spark, awkward_dir, "attach_idf")


def _assert_sorted(output_dir: str, *key_indices: int) -> None:
    records = [line.split("\t") for line in read_part_files(output_dir).splitlines()]
    keys = [[record[i].encode() for i in key_indices] for record in records]
    assert keys and keys == sorted(keys)


def test_rebuild_shuffles_postings_once_per_output(
    spark, wordy_dir, as_if_large, output
):
    def rebuild():
        _assert_query_result(spark, wordy_dir, "full_rebuild_with_restart", output)

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert _measure_shuffle_records_per_posting(spark, rebuild) < 4.5
    _assert_sorted(f"{output}/term_idf", 1, 0)
    _assert_sorted(f"{output}/scores", 0, 1)


def test_exported_counts_are_shuffled_once(spark, wordy_dir, as_if_large, output):
    settings = {
        skew.HOT_KEY_ROWS: "150",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        shuffle_ratio = _measure_shuffle_records_per_posting(
            spark,
            lambda: _assert_query_result(spark, wordy_dir, "write_term_idf", output),
        )
    assert shuffle_ratio < 1.5
    _assert_sorted(output, 1, 0)


def test_rows_with_same_id_count_as_one_document(spark, tmp_path, as_if_large):
    rows = [
        (1, "cat cat", "en", "web"),
        (1, "cat dog", "en", "web"),
        (2, None, "en", "web"),
    ]
    records = QUERIES["write_term_idf"](
        spark, awkward_tables.write(tmp_path, {"documents": rows})
    )
    assert_same_rows(records, [("1", "cat", 3, 0.0), ("1", "dog", 1, 0.0)])


def test_tfidf_export_sorts_by_shuffling_text_instead_of_postings(
    spark, wordy_dir, as_if_large, output
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        shuffle_ratio = _measure_shuffle_records_per_posting(
            spark, lambda: _assert_query_result(spark, wordy_dir, "write_tfidf", output)
        )
    assert shuffle_ratio < 0.5
    _assert_sorted(output, 0, 1)


def test_tfidf_export_handles_edge_case_text_in_large_tables(
    spark, awkward_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(scoring, "MAX_COMMON_TERMS", 3)
    _assert_query_result(spark, awkward_dir, "write_tfidf")


def test_sparse_vectors_are_built_in_one_shuffle(spark, wordy_dir, as_if_large):
    shuffle_ratio = _measure_shuffle_records_per_posting(
        spark, lambda: _assert_query_result(spark, wordy_dir, "sparse_tfidf_vectors")
    )
    assert shuffle_ratio < 2


def _measure_max_task_input_fraction(
    spark, data_dir: str, query_name: str, monkeypatch
) -> float:
    """Return the highest mean shuffle read per task of any stage, as a fraction of all postings.

    The input size is patched to require at least 48 tasks.
    """
    n_tasks = max(48, 2 * spark.sparkContext.defaultParallelism + 1)
    monkeypatch.setattr(skew, "input_bytes", lambda _: n_tasks * 5000)
    stages = _collect_stage_metrics(
        spark, lambda: _assert_query_result(spark, data_dir, query_name)
    )
    max_rows_per_task = max(
        stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages
    )
    return max_rows_per_task / N_POSTINGS


def test_gap_encoding_task_count_scales_with_input_size(
    spark, wordy_dir, as_if_large, monkeypatch
):
    assert (
        _measure_max_task_input_fraction(
            spark, wordy_dir, "gap_encoded_postings", monkeypatch
        )
        < 0.3
    )


def test_index_upsert_task_count_scales_with_input_size(
    spark, wordy_dir, as_if_large, monkeypatch
):
    assert (
        _measure_max_task_input_fraction(spark, wordy_dir, "index_upsert", monkeypatch)
        < 0.3
    )


def test_scores_are_shuffled_only_for_sorting(spark, wordy_dir, as_if_large, output):
    assert (
        _measure_shuffle_records_per_posting(
            spark, lambda: _assert_query_result(spark, wordy_dir, "tfidf", output)
        )
        < 2
    )
    _assert_sorted(output, 0, 1)


def test_typed_posting_lists_are_built_in_one_shuffle(spark, wordy_dir, as_if_large):
    def build_index():
        _assert_query_result(spark, wordy_dir, "table_inverted_index")

    with session_settings(spark, {skew.HOT_KEY_ROWS: "150"}):
        assert _measure_shuffle_records_per_posting(spark, build_index) < 1.5
