"""Test that section detection scales its partition count with the input size."""

from termloom.operators import sections, skew
from tests.support import assert_same_rows, record_calls, session_settings


def test_partition_count_scales_with_text_size(spark, monkeypatch):
    cohesion_calls = record_calls(monkeypatch, sections, "_cohesions")
    corpus = spark.range(600).selectExpr(
        "'a' doc", "id line_no", "md5(string(id div 200)) text"
    )
    with session_settings(spark, {skew.TEXT_TASK_BYTES: "200"}):
        lines = sections.assign_sections(corpus, 10, stretch_lines=64)
    boundaries = sections.summarize_sections(lines).select("first_line", "last_line")
    assert_same_rows(boundaries, [(0, 199), (200, 399), (400, 599)])
    assert cohesion_calls[0][0].rdd.getNumPartitions() > 30
