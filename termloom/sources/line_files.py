"""Read and write results as folders of unquoted, tab-separated lines.

========  ==========================  =========================
Result    Fields                      Sort order
========  ==========================  =========================
index     term, mean, ``doc:n;...``   term
ranking   term, mean                  mean descending, term
term_idf  doc, term, n, idf           term, doc
tfidf     doc, term, score            doc, term
========  ==========================  =========================

Rows are globally sorted across part files. Every writer fails on an existing folder unless
``overwrite=True``. With ``single_file=True``, a single task writes one part file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    split,
    transform,
    when,
)

from termloom.functions import records
from termloom.operators.ordering import position_in_partition
from termloom.operators.ranking import rank_order
from termloom.operators.skew import top_k
from termloom.operators.stored import parse_records
from termloom.sources import filesystem
from termloom.workspace import materialize, scratch_scope

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def _is_first_line_with_bom(
    materialized_rows: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> Column:
    """Flag each subfolder's first line if it starts with a BOM. Collects one row ID per match."""
    first_bom_lines = top_k(materialized_rows, by, order, 1).filter(
        col("_line").startswith(_BYTE_ORDER_MARK)
    )
    return col("_row").isin(
        [row_id for (row_id,) in first_bom_lines.select("_row").collect()]
    )


@scratch_scope()
def write_lines(
    rows: DataFrame,
    line: Column,
    path: str,
    order: Sequence[Column | str] = (),
    *,
    by: Sequence[str] = (),
    overwrite: bool = False,
    single_file: bool = False,
    presorted: bool = False,
) -> None:
    """Write ``line`` for each row, partitioned into ``name=value`` folders on the ``by`` columns.

    Set ``presorted`` only if the rows are already sorted by ``order`` across all partitions.
    """
    filesystem.validate_output_paths(rows.sparkSession, [path], overwrite=overwrite)
    starts_subfolder = lit(False)
    if by:
        rows = rows.withColumns({"_line": line, "_row": monotonically_increasing_id()})
        rows = materialize(rows)
        line = col("_line")
        order = [*order, "_row"]
        starts_subfolder = _is_first_line_with_bom(rows, by, order)
    if single_file:
        rows = rows.repartition(1).sortWithinPartitions(*by, *order)
    elif by or (order and not presorted):
        rows = rows.orderBy(*by, *order)
    # Readers strip a file's leading BOM, so prepend another if the first line starts with one.
    # A task starts a new file at its first row and at each new subfolder.
    starts_file = (position_in_partition() == 0) | starts_subfolder
    needs_extra_bom = col("_opens_file") & col("value").startswith(_BYTE_ORDER_MARK)
    value = when(needs_extra_bom, concat(lit(_BYTE_ORDER_MARK), "value")).otherwise(
        col("value")
    )
    (
        rows.select(*by, line.alias("value"), starts_file.alias("_opens_file"))
        .select(*by, value.alias("value"))
        .write.mode("overwrite" if overwrite else "errorifexists")
        .options(maxRecordsPerFile=0, partitionOverwriteMode="static")
        .partitionBy(*by)
        .text(path)
    )


def read_lines(spark: SparkSession, path: str, *, glob: bool = False) -> DataFrame:
    """Read all part files as ``line`` rows, with any partition columns cast to strings."""
    scan = spark.read.text(filesystem.resolve_input_pattern(spark, path, glob=glob))
    partition_cols = (
        col(name).cast("string") for name in scan.columns if name != "value"
    )
    return scan.select(col("value").alias("line"), *partition_cols)


def _is_single_line() -> Column:
    return col("line").isNotNull() & ~records.contains_any("line", records.LINE_BREAKS)


def restore_lines(lines: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Write archived lines back to a folder, skipping those ``find_unwritable_lines`` reports."""
    write_lines(lines.filter(_is_single_line()), col("line"), path, by=by)


def find_unwritable_lines(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return archived lines that are null or contain a line break, in the rejected-line schema."""
    partition_cols = (col(name).cast("string") for name in by)
    return lines.filter(~_is_single_line()).select(
        "line", *partition_cols, lit("not_a_line").alias("reason")
    )


def _text(column: str) -> Column:
    return records.assert_no_separators(col(column), records.FIELD_SEPARATORS)


def _line(*fields: Column) -> Column:
    return concat_ws(
        "\t", *(coalesce(field.cast("string"), lit("")) for field in fields)
    )


def write_index(index: DataFrame, path: str, **options) -> None:
    """Write ``term, avg_freq`` and either typed ``postings`` or preformatted ``postings_text``."""
    if "postings_text" not in index.columns:
        entries = transform(
            "postings",
            lambda posting: records.format_posting(posting["doc"], posting["n"]),
        )
        index = index.withColumn("postings_text", array_join(entries, "")).drop(
            "postings"
        )
    line = _line(
        _text("term"),
        records.format_two_decimals(col("avg_freq")),
        _text("postings_text"),
    )
    write_lines(index, line, path, ["term"], **options)


def write_ranking(ranking: DataFrame, path: str, **options) -> None:
    """Write ``term, avg_freq``, with the mean in its shortest form, such as ``1.5`` or ``2.0``."""
    line = _line(_text("term"), col("avg_freq").cast("float"))
    write_lines(ranking, line, path, rank_order(), **options)


def write_term_idf(term_idf: DataFrame, path: str, **options) -> None:
    """Write ``doc, term, n, idf`` at full precision."""
    line = _line(_text("doc"), _text("term"), col("n"), col("idf"))
    write_lines(term_idf, line, path, ["term", "doc"], **options)


def write_tfidf(scores: DataFrame, path: str, **options) -> None:
    """Write ``doc, term, tfidf`` at full precision."""
    line = _line(_text("doc"), _text("term"), col("tfidf"))
    write_lines(scores, line, path, ["doc", "term"], **options)


def read_index(spark: SparkSession, path: str, *, strict: bool = True) -> DataFrame:
    """Read ``term, avg_freq, postings_text``.

    Malformed lines fail the job if ``strict`` is set and are skipped otherwise.
    """
    index = parse_records(read_lines(spark, path), "index", strict=strict)
    typed_index = index.withColumn("avg_text", col("avg_text").cast("double"))
    return typed_index.withColumnRenamed("avg_text", "avg_freq")


def read_term_idf(spark: SparkSession, path: str, *, strict: bool = True) -> DataFrame:
    """Read ``doc, term, n, idf``.

    Malformed lines fail the job if ``strict`` is set and are skipped otherwise.
    """
    return parse_records(read_lines(spark, path), "term_idf", strict=strict)


def _read_fields(spark: SparkSession, path: str, **column_types: str) -> DataFrame:
    fields = split("line", "\t")
    columns = {
        name: fields[i].try_cast(dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    return read_lines(spark, path).withColumns(columns).drop("line")


def read_ranking(spark: SparkSession, path: str, avg_type: str = "double") -> DataFrame:
    """Read the ``term, avg_freq`` rows written by ``write_ranking``."""
    return _read_fields(spark, path, term="string", avg_freq=avg_type)


def read_tfidf(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``doc, term, tfidf`` rows written by ``write_tfidf``."""
    return _read_fields(spark, path, doc="string", term="string", tfidf="double")
