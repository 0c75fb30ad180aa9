"""Input helpers shared by the queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from termloom.operators.features import unit_vectors
from termloom.operators.scoring import score_counts
from termloom.operators.stored import split_records
from termloom.operators.terms import count_terms
from termloom.operators.vocabulary import with_month
from termloom.sources.archive import unpack_files
from termloom.sources.line_files import find_unwritable_lines, restore_lines
from termloom.sources.reports import raise_if_rejected, write_reject_report
from termloom.sources.tables import Tables
from termloom.workspace import new_scratch_path


def corpus_counts(tables: Tables) -> DataFrame:
    return count_terms(tables.corpus())


def corpus_scores(tables: Tables) -> DataFrame:
    return score_counts(
        count_terms(tables.corpus(), keep_lengths=True), tables.n_entries()
    )


def corpus_vectors(tables: Tables) -> DataFrame:
    return unit_vectors(corpus_counts(tables), tables.n_entries())


def dated_corpus(tables: Tables) -> DataFrame:
    return with_month(tables.corpus(), tables.read("corpus_entries"))


def read_archived_index(tables: Tables) -> DataFrame:
    """Read ``index_lines`` as unvalidated ``run_id, term, avg_text, postings_text`` rows."""
    return split_records(tables.read_spread("index_lines"), "index")


def restore_text_folder(tables: Tables) -> str:
    """Extract ``raw_files`` to a scratch folder and return its path."""
    folder = new_scratch_path(tables.spark, "files")
    unpack_files(tables.read_spread("raw_files"), folder)
    return folder


def restore_line_folder(tables: Tables, table_name: str, by: Sequence[str] = ()) -> str:
    """Write the lines of ``table_name`` as part files in a scratch folder and return its path."""
    folder = new_scratch_path(tables.spark, table_name)
    restore_lines(tables.read_spread(table_name), folder, by)
    return folder


def run_on_lines(
    job: Callable[..., None],
    tables: Tables,
    table_name: str,
    output: str,
    by: Sequence[str] = (),
    *,
    strict: bool = False,
    **options,
) -> None:
    """Restore ``table_name`` to a folder and run the file-based ``job`` on it.

    Rows that cannot be written as a text line are handled like the job's malformed lines: they
    are added to its reject report, or raise an error if ``strict`` is set.
    """
    rejected = find_unwritable_lines(tables.read(table_name), by)
    if strict:
        raise_if_rejected(rejected)
    job(
        tables.spark,
        restore_line_folder(tables, table_name, by),
        output,
        strict=strict,
        **options,
    )
    write_reject_report(rejected, output)
