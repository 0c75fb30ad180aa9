"""End-to-end tests for the corpus pipeline. The toxic words and email address are synthetic."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import concat, lit, raise_error

import corpus_pipeline
from termloom.llm import queries
from termloom.llm.pieces import decode_ids
from termloom.sources import filesystem
from termloom.workspace import materialize
from tests.llm.corpora import DOCUMENTS_SCHEMA, make_edge_case_docs, generate_text
from tests.llm.test_toxicity import make_labelled_texts
from tests.support import collect_rows


def test_pipeline_applies_every_stage(spark, tables_of, output):
    rows, labels = make_labelled_texts()
    long_text = generate_text(1, 3000)
    injected_rows = [
        (1, "blorp grünk snarfwit"),
        (2, long_text),
        (3, f"{long_text} end"),
    ]
    injected_rows.append((4, "to ann@example.org"))
    result = corpus_pipeline.run(spark, tables_of(rows + injected_rows, labels), output)
    assert all(f"{output}/sentencepiece-" in path for path in result.inputFiles())
    decoded = decode_ids(result, queries.load_piece_model(spark))
    actual = collect_rows(decoded.select("doc_id", "text", "n_chars"))
    clean_rows = [row for row, (_, toxic) in zip(rows, labels) if not toxic]
    expected = [*clean_rows, (2, long_text), (4, "to [EMAIL]")]
    assert set(actual) == {(doc_id, text, len(text)) for doc_id, text in expected}
    assert set(Counter(actual).values()) == {1, 2}


def test_stages_preserve_schema_on_edge_case_rows(spark, docs_of, tables_of):
    rows = [
        (*row, None, (None, "web")[i % 2], None)
        for i, row in enumerate(make_edge_case_docs())
    ]
    docs, input_dir = docs_of(rows, DOCUMENTS_SCHEMA), tables_of(
        [], [(4, 0), (None, None)]
    )
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize(stage(spark, docs, input_dir))
    expected_ids = {1, 4, 5, 6, 7, 9, 11, 12, 13, None, -(2**63), 2**62}
    assert {row[0] for row in collect_rows(docs)} == expected_ids
    assert collect_rows(docs.select("key", "row", "score").distinct()) == [
        ("extra",) * 3
    ]


def test_pipeline_resumes_from_failed_stage(spark, tables_of, output, monkeypatch):
    calls = []

    def make_stub_stage(name):
        def stage(spark, docs, data_dir):
            calls.append(name)
            should_fail = name == "source_mixing" and calls.count(name) == 1
            suffix = (
                raise_error(lit("simulated crash")).cast("string")
                if should_fail
                else lit("+")
            )
            return docs.withColumn("text", concat("text", suffix))

        return name, stage

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    input_dir = tables_of([(1, "")])
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stub_stage(name) for name in stage_names]
    )
    with pytest.raises(Exception, match="simulated crash"):
        corpus_pipeline.run(spark, input_dir, output)
    # Simulate a new application, which has no record of the directories the failed run wrote.
    monkeypatch.setattr(filesystem, "_own_paths", set())
    for _ in range(2):
        assert collect_rows(
            corpus_pipeline.run(spark, input_dir, output).select("text")
        ) == [("+++++",)]
        assert calls == [*stage_names[:4], *stage_names[3:]]
    completed_dirs = [
        marker.parent.name for marker in sorted(Path(output).glob("*/_SUCCESS"))
    ]
    assert [name.partition("-")[0] for name in completed_dirs] == [
        "pii",
        "sentencepiece",
    ]


def test_redaction_preserves_columns(spark, docs_of):
    docs = docs_of([(1, "to ann@example.org")])
    assert corpus_pipeline.redact(spark, docs, "").columns == docs.columns


def test_empty_tables(spark, tables_of):
    assert collect_rows(corpus_pipeline.run(spark, tables_of([]))) == []
