"""Jobs that write an inverted index or rank the terms of an existing one.

Each job fails if its output exists, unless ``overwrite`` is set, which replaces it entirely.
Use ``sources.reports.read_reject_report`` to read the rejected input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from termloom.functions.records import (
    ENTRY_SEPARATORS,
    FIELD_SEPARATORS,
    LINE_BREAKS,
    contains_any,
)
from termloom.operators.index import build_text_index
from termloom.operators.stored import (
    find_malformed_records,
    explode_postings,
    get_latest_postings,
    parse_records,
)
from termloom.operators.terms import sum_partial_counts, count_terms
from termloom.sources.corpus_folder import TextFiles
from termloom.sources.filesystem import validate_output_paths, iter_glob_paths
from termloom.sources.line_files import read_lines, write_index, write_ranking
from termloom.sources.reports import raise_if_rejected, write_reject_report
from termloom.workspace import materialize, scratch_scope


def filter_indexable_docs(corpus: DataFrame) -> DataFrame:
    """Keep the documents whose names can be written to a posting list without escaping."""
    return corpus.filter(~contains_any(coalesce("doc", lit("")), ENTRY_SEPARATORS))


def find_unindexable_names(documents: DataFrame) -> DataFrame:
    """Return the distinct document names that ``filter_indexable_docs`` excludes."""
    return (
        documents.filter(contains_any("doc", ENTRY_SEPARATORS)).select("doc").distinct()
    )


def index_corpus(
    corpus: DataFrame,
    output: str,
    *,
    overwrite: bool = False,
    single_file: bool = False,
) -> None:
    """Build and write the index of a ``doc, text`` corpus."""
    index = build_text_index(count_terms(filter_indexable_docs(corpus)))
    write_index(index, output, overwrite=overwrite, single_file=single_file)
    write_reject_report(find_unindexable_names(corpus), output)


@scratch_scope()
def index_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    *,
    glob: bool = False,
    overwrite: bool = False,
    single_file: bool = False,
) -> None:
    """Build and write the index of a folder of text files, scanning the text once.

    With ``glob``, ``folder`` is a glob pattern for folders or files, and counts are summed across
    files with the same name. The job fails if the pattern matches nothing.
    """
    inputs = iter_glob_paths(spark, folder) if glob else [folder]
    validate_output_paths(spark, [output], overwrite=overwrite, inputs=inputs)
    files = TextFiles(spark, folder, glob=glob)
    index = build_text_index(count_terms(filter_indexable_docs(files.lines())))
    write_index(index, output, overwrite=overwrite, single_file=single_file)
    write_reject_report(find_unindexable_names(files.names()), output)


def index_partial_counts(
    partial_counts: DataFrame,
    output: str,
    *,
    strict: bool = False,
    overwrite: bool = False,
    single_file: bool = False,
) -> None:
    """Build and write an index from partially aggregated ``doc, term, n`` counts.

    Rows with a null, a count below 1 or a separator in ``doc`` or ``term`` go to the reject
    report; with ``strict`` they fail the job.
    """
    validate_output_paths(partial_counts.sparkSession, [output], overwrite=overwrite)
    reason = (
        when(isnull("doc") | isnull("term") | isnull("n"), "missing_value")
        .when(col("n") < 1, "bad_count")
        .when(
            contains_any("doc", ENTRY_SEPARATORS)
            | contains_any("term", FIELD_SEPARATORS),
            "separator",
        )
    )
    rejected = partial_counts.withColumn("reason", reason).filter(
        col("reason").isNotNull()
    )
    if strict:
        raise_if_rejected(rejected)
    index = build_text_index(sum_partial_counts(partial_counts.filter(reason.isNull())))
    write_index(index, output, overwrite=overwrite, single_file=single_file)
    write_reject_report(rejected, output)


def merge_runs(
    index_text: DataFrame,
    output: str,
    *,
    overwrite: bool = False,
    single_file: bool = False,
) -> None:
    """Merge ``run_id, term, postings_text`` rows into one index, using each document's latest run.

    Any remaining posting that contains a line break from a corrupt run goes to the reject report.
    """
    validate_output_paths(index_text.sparkSession, [output], overwrite=overwrite)
    has_line_break = contains_any("term", LINE_BREAKS) | contains_any(
        "doc", LINE_BREAKS
    )
    with scratch_scope():
        postings = materialize(get_latest_postings(explode_postings(index_text)))
        index = build_text_index(postings.filter(~has_line_break))
        write_index(index, output, overwrite=overwrite, single_file=single_file)
        write_reject_report(postings.filter(has_line_break), output)


def rank_index(
    spark: SparkSession,
    index: str,
    output: str,
    *,
    glob: bool = False,
    strict: bool = False,
    overwrite: bool = False,
    single_file: bool = False,
) -> None:
    """Write the terms of the index at ``index``, sorted by stored mean count in descending order.

    Malformed lines go to the reject report; with ``strict`` they fail the job. With ``glob``,
    ``index`` is a glob pattern, and the lines of all matching indexes are ranked together.
    """
    inputs = iter_glob_paths(spark, index) if glob else [index]
    validate_output_paths(spark, [output], overwrite=overwrite, inputs=inputs)
    lines = read_lines(spark, index, glob=glob)
    rejected = find_malformed_records(lines, "index")
    if strict:
        raise_if_rejected(rejected)
    averages = parse_records(lines, "index").select(
        "term", col("avg_text").cast("float").alias("avg_freq")
    )
    write_ranking(averages, output, overwrite=overwrite, single_file=single_file)
    write_reject_report(rejected, output)
