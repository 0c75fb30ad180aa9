"""Term positions: 0-based token offsets within a document, continuing across lines.

The corpus needs a ``line_no`` column that orders a document's rows; it need not be consecutive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from termloom.functions.text import has_terms, terms_of
from termloom.operators.ordering import concat_in_order, with_preceding_sum
from termloom.operators.terms import filter_terms
from termloom.workspace import materialize

_FRAME_TERMS = 256


def line_start_positions(corpus: DataFrame) -> DataFrame:
    """Return each line's first term position as ``doc, line_no, start``, without sorting text."""
    line_lengths = corpus.select(
        "doc", "line_no", size(terms_of("text")).alias("n_tokens")
    )
    line_starts = with_preceding_sum(
        line_lengths, ["doc"], ["line_no"], col("n_tokens"), "start"
    )
    return line_starts.drop("n_tokens")


def term_positions(
    corpus: DataFrame, target_terms: DataFrame | None = None
) -> DataFrame:
    """Return ``doc, term, position`` per occurrence, optionally filtered to ``target_terms``."""
    join_keys = ["doc", "line_no"]
    exploded_terms = posexplode(terms_of("text")).alias("offset", "term")
    line_starts = line_start_positions(corpus)
    # Join whichever is smaller: the unexploded lines or the filtered occurrences.
    if target_terms is None:
        tokens = corpus.join(line_starts, join_keys, "left").select(
            "doc", "start", exploded_terms
        )
    else:
        hits = filter_terms(
            corpus.select(*join_keys, exploded_terms), target_terms, "line_no"
        )
        tokens = hits.join(line_starts, join_keys, "left")
    return tokens.select(
        "doc", "term", (col("start") + col("offset")).alias("position")
    )


def build_positional_index(corpus: DataFrame) -> DataFrame:
    """Return ``term, doc, n, positions``, with positions in ascending order."""
    occurrences = materialize(term_positions(corpus)).withColumns(
        {"positions": array("position"), "n": lit(1).cast("long")}
    )
    index = concat_in_order(
        occurrences,
        ["term", "doc"],
        "position",
        "positions",
        flatten,
        sums=["n"],
        hot_by=["doc"],
    )
    return index.select("term", "doc", "n", "positions")


def build_concordance(
    corpus: DataFrame, target_terms: DataFrame, context_size: int = 5
) -> DataFrame:
    """Return ``doc, position, line_no, term, left_context, right_context`` for ``target_terms``.

    Each context has up to ``context_size`` terms and may cross lines. Documents are split into
    frames that overlap by that many on either side, so groups do not grow with document length.
    """
    frame_size = _FRAME_TERMS
    lines = corpus.join(line_start_positions(corpus), ["doc", "line_no"])
    first_pos = f"greatest(start - {context_size}, 0)"
    last_pos = f"(start + size(terms) - 1 + {context_size})"
    slice_offset = f"greatest(frame * {frame_size} - {context_size} - start, 0)"
    slice_length = f"least((frame + 1) * {frame_size} + {context_size} - start, size(terms)) - {slice_offset}"
    frames = (
        lines.filter(has_terms("text"))
        .withColumn("terms", terms_of("text"))
        .withColumn(
            "frame",
            expr(
                f"explode(sequence({first_pos} div {frame_size}, {last_pos} div {frame_size}))"
            ),
        )
        .withColumn(
            "terms", expr(f"slice(terms, int({slice_offset}) + 1, int({slice_length}))")
        )
        .groupBy("doc", "frame")
        .agg(sort_array(collect_list(struct("line_no", "terms"))).alias("parts"))
        .selectExpr(
            "doc",
            "frame",
            "flatten(parts.terms) AS terms",
            "flatten(transform(parts, p -> array_repeat(p.line_no, size(p.terms)))) AS lines",
        )
    )
    left_terms = (
        f"slice(terms, greatest(i - {context_size}, 0) + 1, least(i, {context_size}))"
    )
    occurrences = frames.selectExpr("*", "posexplode(terms) AS (i, term)").selectExpr(
        "doc",
        f"greatest(frame * {frame_size} - {context_size}, 0) + i AS position",
        "lines[i] AS line_no",
        "term",
        f"array_join({left_terms}, ' ') AS left_context",
        f"array_join(slice(terms, i + 2, {context_size}), ' ') AS right_context",
        "frame",
    )
    deduplicated = occurrences.filter(f"position div {frame_size} = frame").drop(
        "frame"
    )
    return filter_terms(deduplicated, target_terms, "position")
