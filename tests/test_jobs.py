"""End-to-end job tests: exact output bytes, sort order, reject reports, strict mode and restarts.

All malformed lines and corrupt files in this module are synthetic.
"""

import math
from pathlib import Path

import pytest

from termloom import cli, inverted_index, read_corpus
from termloom.jobs import indexing, rebuild, scoring
from termloom.operators.terms import corpus_size
from termloom.plans import indexing as index_queries
from termloom.plans import scoring as score_queries
from termloom.sources import line_files
from termloom.sources.reports import MalformedInputError, read_reject_report
from tests import awkward_tables
from tests.support import (
    assert_same_rows,
    create_df,
    list_part_files,
    collect_rows,
    read_part_files,
)

INPUT_FILES = {
    "a.txt": "the cat sat\nthe cat",
    "b.txt": "the dog sat",
    "c.txt": "the cat  dog\tdog dog",
    "d.txt": "The the sat,  sat",
}

EXPECTED_INDEX = """\
The\t1.00\td.txt:1;
cat\t1.50\ta.txt:2;c.txt:1;
dog\t2.00\tb.txt:1;c.txt:3;
sat\t1.00\ta.txt:1;b.txt:1;d.txt:1;
sat,\t1.00\td.txt:1;
the\t1.25\ta.txt:2;b.txt:1;c.txt:1;d.txt:1;
"""

EXPECTED_RANKING = "dog\t2.0\ncat\t1.5\nthe\t1.25\nThe\t1.0\nsat\t1.0\nsat,\t1.0\n"

EXPECTED_TERM_IDF = """\
d.txt\tThe\t1\t0.3010299956639812
a.txt\tcat\t2\t0.12493873660829992
c.txt\tcat\t1\t0.12493873660829992
b.txt\tdog\t1\t0.12493873660829992
c.txt\tdog\t3\t0.12493873660829992
a.txt\tsat\t1\t0.0
b.txt\tsat\t1\t0.0
d.txt\tsat\t1\t0.0
d.txt\tsat,\t1\t0.3010299956639812
a.txt\tthe\t2\t-0.09691001300805639
b.txt\tthe\t1\t-0.09691001300805639
c.txt\tthe\t1\t-0.09691001300805639
d.txt\tthe\t1\t-0.09691001300805639
"""

EXPECTED_SCORES = """\
a.txt\tcat\t0.04997549464331997
a.txt\tsat\t0.0
a.txt\tthe\t-0.03876400520322256
b.txt\tdog\t0.04164624553609997
b.txt\tsat\t0.0
b.txt\tthe\t-0.03230333766935213
c.txt\tcat\t0.024987747321659984
c.txt\tdog\t0.07496324196497994
c.txt\tthe\t-0.01938200260161128
d.txt\tThe\t0.0752574989159953
d.txt\tsat\t0.0
d.txt\tsat,\t0.0752574989159953
d.txt\tthe\t-0.024227503252014098
"""

EXPECTED_OUTPUTS = {
    "index": EXPECTED_INDEX,
    "ranking": EXPECTED_RANKING,
    "term_idf": EXPECTED_TERM_IDF,
    "scores": EXPECTED_SCORES,
}


def _read_outputs(root) -> dict[str, str]:
    return {name: read_part_files(f"{root}/{name}") for name in EXPECTED_OUTPUTS}


@pytest.mark.parametrize("flags", [[], ["--single-file"]])
def test_cli_commands_write_expected_output(
    spark, folder_of, output, as_if_huge, flags
):
    folder = folder_of(INPUT_FILES, "texts [1]")
    for command in (
        ["index", folder, f"{output}/index"],
        ["rank", f"{output}/index", f"{output}/ranking", "--strict"],
        ["tfidf", folder, f"{output}/term_idf", f"{output}/scores"],
    ):
        assert cli.main(command + flags, spark) == 0
    assert _read_outputs(output) == EXPECTED_OUTPUTS
    for name in EXPECTED_OUTPUTS:
        assert (len(list_part_files(f"{output}/{name}")) == 1) == bool(flags)


def test_cli_shows_rows_and_reports_errors(spark, folder_of, output, capsys):
    command = [
        "score",
        folder_of({"part-0": EXPECTED_TERM_IDF, "part-1": "torn line\n"}),
        output,
    ]
    assert cli.main([*command, "--strict"], spark) == 1
    assert cli.main([*command, "--show"], spark) == 0
    assert cli.main(command, spark) == 1
    captured = capsys.readouterr()
    assert "0.04997549464331997" in captured.out
    assert all(
        text in captured.err for text in ("torn line", "1 set aside", "already exists")
    )


JOBS = {
    "index": lambda corpus_df, path, **options: indexing.index_corpus(
        corpus_df, path, **options
    ),
    "scores": lambda corpus_df, path, **options: scoring.score_corpus(
        corpus_df, path, **options
    ),
    "term_idf": lambda corpus_df, path, **options: scoring.store_term_idf(
        corpus_df, path, 5, **options
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_existing_output_requires_overwrite_and_is_fully_replaced(
    spark, corpus_of, output, job
):
    JOBS[job](corpus_of(("old", "before"), ("tab\tname", "before")), output)
    assert {row[0] for row in collect_rows(read_reject_report(spark, output))} == {
        "tab\tname"
    }
    with pytest.raises(FileExistsError):
        JOBS[job](corpus_of(("new", "after")), output)
    assert "before" in read_part_files(output)
    JOBS[job](corpus_of(("new", "after")), output, overwrite=True)
    assert "before" not in read_part_files(output) and "after" in read_part_files(
        output
    )
    assert read_reject_report(spark, output).isEmpty()


@pytest.mark.parametrize("target", ["", "/inside", "/.."])
def test_rejects_output_path_overlapping_input(spark, folder_of, target):
    folder = folder_of(INPUT_FILES)
    with pytest.raises(ValueError, match="overlaps"):
        indexing.index_folder(spark, folder, folder + target, overwrite=True)
    assert len(list(Path(folder).iterdir())) == len(INPUT_FILES)


def test_rejected_rows_keep_scores_and_count_toward_idf(spark, corpus_of, output):
    scoring.score_corpus(corpus_of(("a", "x"), ("b\tc", "x")), output, 30)
    assert read_part_files(output) == "a\tx\t1.0\n"
    assert collect_rows(read_reject_report(spark, output)) == [("b\tc", "x", 1.0)]


def test_folder_index_reports_file_names_containing_delimiters(
    spark, folder_of, output
):
    indexing.index_folder(
        spark, folder_of({"a": "x", "b;c": "x y", "empty;": ""}), output
    )
    assert read_part_files(output) == "x\t1.00\ta:1;\n"
    assert_same_rows(read_reject_report(spark, output), [("b;c",), ("empty;",)])


def test_folder_size_counts_every_entry(spark, folder_of, tmp_path, output):
    folder = folder_of({"a": "x", "empty": "", "_SUCCESS": "", ".hidden": "x"})
    (Path(folder) / "nested").mkdir()
    (Path(folder) / "nested" / "deep").write_text("x")
    scoring.score_folder(spark, folder, str(tmp_path / "intermediate"), output)
    assert_same_rows(
        line_files.read_tfidf(spark, output), [("a", "x", math.log10(5 / 2))]
    )
    assert collect_rows(corpus_size(read_corpus(spark, folder))) == [(2,)]


def test_corrupt_gzip_file_fails_without_writing_scores(
    spark, folder_of, tmp_path, output
):
    folder = folder_of({"a.txt": "x", "torn.gz": b"this is no gzip stream"})
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scoring.score_folder(spark, folder, str(tmp_path / "intermediate"), output)
    assert not Path(output).exists()


@pytest.mark.parametrize(
    "query",
    [
        index_queries.stored_index_ranking,
        index_queries.index_from_partial_counts,
        score_queries.score_stored_term_idf,
    ],
)
def test_strict_queries_fail_before_writing(spark, awkward_dir, output, query):
    with pytest.raises(MalformedInputError):
        query(spark, awkward_dir, output, strict=True)
    assert not Path(output).exists()


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (index_queries.stored_index_ranking, "index_lines"),
        (score_queries.score_stored_term_idf, "term_idf_lines"),
    ],
)
def test_valid_and_rejected_counts_sum_to_input_count(
    spark, awkward_dir, output, query, table
):
    n_valid = query(spark, awkward_dir, output).count()
    assert n_valid + read_reject_report(spark, output).count() == len(
        awkward_tables.ROWS_BY_TABLE[table]
    )


def test_scores_are_partitioned_by_run_and_sorted(
    spark, awkward_dir, output, as_if_huge
):
    score_queries.score_stored_term_idf(spark, awkward_dir, output)
    run_dirs = sorted(Path(output).glob("run_id=*"))
    assert [run_dir.name for run_dir in run_dirs] == ["run_id=1", f"run_id={2**40}"]
    for run_dir in run_dirs:
        keys = [line.split("\t")[:2] for line in read_part_files(run_dir).splitlines()]
        assert keys == sorted(keys)


@pytest.mark.parametrize(
    ("read", "line"),
    [
        (line_files.read_index, "cat"),
        (line_files.read_index, "cat\t1,50"),
        (line_files.read_term_idf, "a\tcat\t2\t"),
        (line_files.read_term_idf, "a\tcat\t2\t0.5\tx"),
        (line_files.read_term_idf, "a\tcat\ttwo\t0.5"),
    ],
)
def test_readers_fail_on_a_malformed_line(spark, folder_of, read, line):
    folder = folder_of({"part-0": line})
    with pytest.raises(Exception, match="malformed"):
        read(spark, folder).count()
    assert read(spark, folder, strict=False).count() == 0


@pytest.mark.parametrize("name", ["semi;colon", "tab\tname", "line\nbreak"])
def test_index_writer_rejects_names_containing_delimiters(corpus_of, output, name):
    with pytest.raises(Exception, match="holds a separator"):
        line_files.write_index(inverted_index(corpus_of((name, "x"))), output)


def test_tfidf_write_read_round_trip(spark, output):
    rows = [
        ("\N{BYTE ORDER MARK}first", '"quoted"\\', 1e-4),
        ("\U0001f600", "k:v", -0.1 / 3),
    ]
    line_files.write_tfidf(
        create_df(spark, "doc string, term string, tfidf double", rows), output
    )
    assert '"quoted"\\\t1.0E-4\n' in read_part_files(output)
    assert sorted(collect_rows(line_files.read_tfidf(spark, output))) == rows


def test_leading_bom_is_preserved_in_every_run(spark, tmp_path, output):
    bom_doc = "\N{BYTE ORDER MARK}b"
    lines = [
        (1, "a\tx\t1\t0.5"),
        (2, f"{bom_doc}\tx\t1\t0.5"),
        (2, f"{bom_doc}\ty\t3\t0.5"),
    ]
    lines += [(3, f"{bom_doc}\tx\t1\t0.5")] * 2
    tables_dir = awkward_tables.write(tmp_path, {"term_idf_lines": lines})
    expected = [(1, "a", "x", 0.5), (2, bom_doc, "x", 0.125), (2, bom_doc, "y", 0.375)]
    expected += [(3, bom_doc, "x", 0.25)] * 2
    assert_same_rows(
        score_queries.score_stored_term_idf(spark, tables_dir, output), expected
    )


def test_merge_rejects_only_postings_with_line_breaks(spark, tmp_path, output):
    lines = [(1, "x\t9\ta:1;b\rc:3;"), (1, "y\nz\t9\ta:2;")]
    tables_dir = awkward_tables.write(tmp_path, {"index_lines": lines})
    assert collect_rows(index_queries.merge_index_runs(spark, tables_dir, output)) == [
        ("x", "1.00", "a:1;")
    ]
    assert_same_rows(
        read_reject_report(spark, output), [("b\rc", "x", 3), ("a", "y\nz", 2)]
    )


def test_rebuild_resume_skips_completed_stages(corpus_of, output):
    corpus_df = corpus_of(*INPUT_FILES.items(), ("left;out", "the"))
    assert rebuild.rebuild(corpus_df, output, 4, stop_after="term_idf") == list(
        rebuild.STAGES[:-1]
    )
    term_idf_files = list_part_files(f"{output}/term_idf")
    # Simulate a crash that leaves partial output, including the writer's _SUCCESS marker.
    Path(f"{output}/scores").mkdir()
    Path(f"{output}/scores/part-00000").write_text("half\twritten")
    Path(f"{output}/scores/_SUCCESS").touch()
    with pytest.raises(FileExistsError):
        rebuild.rebuild(corpus_df, output, 4)
    assert rebuild.rebuild(corpus_df, output, 4, resume=True) == ["scores"]
    assert rebuild.rebuild(corpus_df, output, 4, resume=True) == []
    assert list_part_files(f"{output}/term_idf") == term_idf_files
    assert _read_outputs(output) == EXPECTED_OUTPUTS
    assert collect_rows(
        read_reject_report(corpus_df.sparkSession, f"{output}/counts")
    ) == [("left;out",)]


def test_resume_does_not_reuse_stale_stages_from_previous_build(corpus_of, output):
    rebuild.rebuild(corpus_of(("old", "words")), output, 1)
    corpus_df = corpus_of(*INPUT_FILES.items())
    rebuild.rebuild(corpus_df, output, 4, overwrite=True, stop_after="index")
    assert rebuild.rebuild(corpus_df, output, 4, resume=True) == [
        "ranking",
        "term_idf",
        "scores",
    ]
    assert _read_outputs(output) == EXPECTED_OUTPUTS
