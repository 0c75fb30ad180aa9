"""Jobs that write TF-IDF scores, in one stage or in two with a persisted intermediate.

Each job fails if its output exists, unless ``overwrite`` is set, which replaces it entirely.
A document whose name contains a tab or line break counts towards all statistics, but its rows
cannot be written as text lines; read them with ``sources.reports.read_reject_report``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termloom.functions.records import FIELD_SEPARATORS, contains_any
from termloom.operators.scoring import score_counts, score_term_idf, term_idf, tfidf
from termloom.operators.stored import find_malformed_records, parse_records
from termloom.operators.terms import count_terms
from termloom.sources.corpus_folder import TextFiles
from termloom.sources.filesystem import validate_output_paths
from termloom.sources.line_files import (
    read_lines,
    read_term_idf,
    write_term_idf,
    write_tfidf,
)
from termloom.sources.reports import (
    read_reject_report,
    raise_if_rejected,
    write_reject_report,
    write_with_reject_report,
)
from termloom.sources.tables import store_table
from termloom.workspace import materialize, scratch_scope


def _write_scores(
    scores: DataFrame, write_fn: Callable[..., None], output: str, **options
) -> None:
    write_with_reject_report(
        scores, contains_any("doc", FIELD_SEPARATORS), write_fn, output, **options
    )


@scratch_scope()
def score_corpus(
    corpus: DataFrame,
    output: str,
    n_docs: int | None = None,
    *,
    overwrite: bool = False,
    single_file: bool = False,
) -> None:
    """Write the scores of a ``doc, text`` corpus. ``n_docs`` defaults to its document count."""
    validate_output_paths(corpus.sparkSession, [output], overwrite=overwrite)
    scores = tfidf(corpus, n_docs)
    _write_scores(
        scores, write_tfidf, output, overwrite=overwrite, single_file=single_file
    )


@scratch_scope()
def store_term_idf(
    corpus: DataFrame,
    output: str,
    n_docs: int,
    *,
    overwrite: bool = False,
    single_file: bool = False,
) -> None:
    """Run the first stage: write each term count together with the term's IDF."""
    validate_output_paths(corpus.sparkSession, [output], overwrite=overwrite)
    records = term_idf(count_terms(corpus), n_docs)
    _write_scores(
        records, write_term_idf, output, overwrite=overwrite, single_file=single_file
    )


def score_intermediate(
    spark: SparkSession,
    intermediate: str,
    output: str,
    *,
    strict: bool = False,
    overwrite: bool = False,
    single_file: bool = False,
) -> None:
    """Run the second stage: score the records at ``intermediate`` without reading the corpus.

    Partitions such as ``run_id=7`` are treated as separate corpora. They are scored in one job,
    and the output is partitioned the same way. Malformed lines go to the reject report; with
    ``strict`` they fail the job.
    """
    validate_output_paths(spark, [output], overwrite=overwrite, inputs=[intermediate])
    lines = read_lines(spark, intermediate)
    partition_cols = [column for column in lines.columns if column != "line"]
    rejected = find_malformed_records(lines, "term_idf")
    if strict:
        raise_if_rejected(rejected)
    scores = score_term_idf(parse_records(lines, "term_idf"), partition_cols)
    write_tfidf(
        scores, output, by=partition_cols, overwrite=overwrite, single_file=single_file
    )
    write_reject_report(rejected, output)


@scratch_scope()
def score_folder(
    spark: SparkSession,
    folder: str,
    intermediate: str,
    output: str,
    n_docs: int | None = None,
    *,
    overwrite: bool = False,
    single_file: bool = False,
) -> None:
    """Run both stages over a folder of text files and keep the intermediate.

    ``n_docs`` defaults to the number of entries in the folder, including hidden and empty ones.
    The output is not modified until the first stage has finished. The reject report is written to
    both the intermediate and the output.
    """
    validate_output_paths(
        spark, [intermediate, output], overwrite=overwrite, inputs=[folder]
    )
    files = TextFiles(spark, folder)
    if n_docs is None:
        n_docs = files.n_entries
    options = {"overwrite": overwrite, "single_file": single_file}
    store_term_idf(files.lines(), intermediate, n_docs, **options)
    write_tfidf(score_term_idf(read_term_idf(spark, intermediate)), output, **options)
    write_reject_report(read_reject_report(spark, intermediate), output)


@scratch_scope()
def tabulate_folder(
    spark: SparkSession, folder: str, output: str, *, overwrite: bool = False
) -> DataFrame:
    """Write a folder's counts and scores as a ``doc, term, n, tfidf`` table, allowing any doc name.

    The corpus size is the number of folder entries. All files are read before the output is
    modified, so a corrupt file fails the job without publishing or replacing any scores.
    """
    validate_output_paths(spark, [output], overwrite=overwrite, inputs=[folder])
    files = TextFiles(spark, folder)
    scores = score_counts(materialize(count_terms(files.lines())), files.n_entries)
    return store_table(
        scores.select("doc", "term", "n", "tfidf"), output, overwrite=overwrite
    )
