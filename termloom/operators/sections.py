"""Segment long documents into sections where their vocabulary changes (after Hearst, 1997).

The *cohesion* of a gap between two lines is the TF-IDF cosine similarity of the windows of lines
before and after it. The windows are never materialized. A posting changes the cosine's three sums
only when it enters the later window, moves to the earlier one and exits it, so running totals of
those deltas give every cosine. The totals are decimals, so addition and subtraction are exact.

Each document is processed in chunks of lines (``stretch``) that overlap by two windows, so no
task has to handle more than a chunk at a time, regardless of document length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from termloom.functions.text import has_terms, terms_of
from termloom.functions.weights import score_sort_key
from termloom.operators.ordering import with_preceding_sum
from termloom.operators.scoring import attach_idf, inverse_document_frequency
from termloom.operators.skew import salted_join, estimate_text_tasks
from termloom.operators.terms import count_terms, count_whole_documents
from termloom.workspace import materialize

STRETCH_LINES = 1024

_STRETCH = ("doc", "stretch")
# One delta row each for entering the later window, moving to the earlier one and exiting it.
_ROWS_PER_POSTING = 3
# The cosine's dot product and two squared norms, mapped to the count columns each multiplies.
_SUMS = {
    "shared": ("before", "after"),
    "earlier": ("before", "before"),
    "later": ("after", "after"),
}


def _weighted_postings(lines: DataFrame, n_docs: int, window_size: int) -> DataFrame:
    """Return ``doc, place, term, n, weight`` for documents with at least two full windows."""
    idf = inverse_document_frequency(count_terms(lines), n_docs)
    weights = idf.select(
        "term", "df", (col("idf") ** 2).cast("decimal(21, 18)").alias("weight")
    )
    long_docs = lines.filter(col("place") == 2 * window_size - 1).select("doc")
    long_doc_lines = salted_join(
        lines, long_docs, ["doc"], salt_by="place", how="left_semi"
    )
    return attach_idf(
        count_whole_documents(long_doc_lines, ["place"]).drop("tf"), weights
    )


def _cohesions(postings: DataFrame, window_size: int) -> DataFrame:
    """Return ``doc, stretch, gap, cohesion``; cohesion is null unless both windows fit the chunk.

    A gap is identified by the index (``place``) of the line after it.
    """
    count_deltas = expr(
        f"stack(3, place - {window_size - 1:d}, 0L, n, place + 1, n, -n, place + {window_size + 1:d}, -n, 0L)"
    )
    term_window = Window.partitionBy(*_STRETCH, "term").orderBy("gap")
    counts = (
        postings.select(
            *_STRETCH,
            "term",
            "weight",
            count_deltas.alias("gap", "to_before", "to_after"),
        )
        .groupBy(*_STRETCH, "term", "weight", "gap")
        .agg(F.sum("to_before").alias("to_before"), F.sum("to_after").alias("to_after"))
        .withColumns(
            {
                side: F.sum(f"to_{side}").over(term_window)
                for side in ("before", "after")
            }
        )
    )

    def sum_weighted_deltas(left: str, right: str):
        product_delta = expr(
            f"{left} * {right} - ({left} - to_{left}) * ({right} - to_{right})"
        )
        return F.sum(col("weight") * product_delta.cast("decimal(16, 0)"))

    delta_aggs = (
        sum_weighted_deltas(*factors).alias(name) for name, factors in _SUMS.items()
    )
    chunk_window = Window.partitionBy(*_STRETCH)
    gap = col("gap")
    dot_product, before_norm_sq, after_norm_sq = (
        F.sum(name).over(chunk_window.orderBy(gap)).cast("double") for name in _SUMS
    )
    first_gap = F.min(gap).over(chunk_window)
    last_gap = F.max(gap).over(chunk_window)
    has_full_windows = gap.between(
        first_gap + 2 * window_size - 1, last_gap - 2 * window_size
    )
    cosine = coalesce(
        try_divide(dot_product, sqrt(before_norm_sq * after_norm_sq)), lit(0.0)
    )
    gaps = counts.groupBy(*_STRETCH, "gap").agg(*delta_aggs)
    return gaps.select(
        *_STRETCH, "gap", when(has_full_windows, cosine).alias("cohesion")
    )


def _find_section_boundaries(
    postings: DataFrame, window_size: int, threshold: float, stretch_lines: int
) -> DataFrame:
    """Return each chunk's boundaries (``cuts`` of ``gap, cohesion``) and ``n_earlier_cuts``."""
    first_chunk, last_chunk = (
        f"(place {sign} {2 * window_size:d}) div {stretch_lines:d}" for sign in "-+"
    )
    chunk_ids = explode(expr(f"sequence(greatest({first_chunk}, 0), {last_chunk})"))
    # Spark would size these tasks by their compressed input, which is far smaller than in memory.
    n_partitions = estimate_text_tasks(postings, _ROWS_PER_POSTING)
    repartition_args = (n_partitions, *_STRETCH) if n_partitions else _STRETCH
    gaps = _cohesions(
        postings.withColumn("stretch", chunk_ids).repartition(*repartition_args),
        window_size,
    )

    sort_key = when(
        isnotnull("cohesion"), struct(score_sort_key("cohesion").alias("level"), "gap")
    )
    neighbor_window = (
        Window.partitionBy(*_STRETCH)
        .orderBy("gap")
        .rangeBetween(-window_size, window_size)
    )
    is_boundary = (sort_key == F.min(sort_key).over(neighbor_window)) & (
        sort_key.level < score_sort_key(lit(threshold))
    )
    boundaries = (
        gaps.withColumn("cut", when(is_boundary, struct("gap", "cohesion")))
        .filter(f"gap div {stretch_lines:d} = stretch")
        .groupBy(*_STRETCH)
        .agg(collect_list("cut").alias("cuts"))
    )
    boundaries = materialize(boundaries)
    return with_preceding_sum(
        boundaries, ["doc"], ["stretch"], size("cuts"), "n_earlier_cuts"
    )


def assign_sections(
    corpus: DataFrame,
    n_docs: int,
    window_size: int = 20,
    threshold: float = 0.1,
    *,
    stretch_lines: int = STRETCH_LINES,
) -> DataFrame:
    """Add a 1-based ``section_no`` to the ``doc, line_no, text`` lines that contain a term.

    A gap with ``window_size`` such lines on either side is a boundary if its cohesion is below
    ``threshold`` and the lowest within ``window_size`` gaps; ties at nine decimal places go to the
    earliest. Cohesion is 0 where a window has no weight. ``cohesion`` is null except on the line
    after a boundary. ``stretch_lines`` sets the chunk size and does not affect the result.
    """
    if window_size < 1 or stretch_lines < 1:
        raise ValueError("the window and the stretches must hold at least one line")
    lines = corpus.filter(has_terms("text")).select("doc", "line_no", "text")
    lines = materialize(
        with_preceding_sum(lines, ["doc"], ["line_no"], lit(1), "place")
    )
    boundaries = _find_section_boundaries(
        _weighted_postings(lines, n_docs, window_size),
        window_size,
        threshold,
        stretch_lines,
    )

    preceding_boundaries = F.filter(
        "cuts", lambda boundary: boundary.gap <= col("place")
    )
    boundary_at_line = get(
        F.filter("cuts", lambda boundary: boundary.gap == col("place")), 0
    )
    section_no = (
        coalesce(col("n_earlier_cuts") + size(preceding_boundaries), lit(0)) + 1
    )
    return (
        lines.withColumn("stretch", expr(f"place div {stretch_lines:d}"))
        .join(boundaries, list(_STRETCH), "left")
        .withColumns({"section_no": section_no, "cohesion": boundary_at_line.cohesion})
        .select("doc", "line_no", "text", "section_no", "cohesion")
    )


def summarize_sections(lines: DataFrame) -> DataFrame:
    """Return line range, token count and starting cohesion per section of ``assign_sections``."""
    return lines.groupBy("doc", "section_no").agg(
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.sum(size(terms_of("text"))).alias("n_tokens"),
        F.max("cohesion").alias("cohesion"),
    )


def section_postings(lines: DataFrame) -> DataFrame:
    """Return ``doc, section_no, term, n`` for the output of ``assign_sections``."""
    return count_terms(lines, ["section_no"]).select("doc", "section_no", "term", "n")
