"""Sample sources to target weights with the cube method (Deville and Tillé, 2004).

Every document in a source starts with the same fractional number of copies. The *flight phase* is
a random walk through the null space of two balancing constraints, the source's word count and its
document count, until nearly all copy counts are integers. It preserves both totals and each
document's expected count. The *landing phase* rounds only the few that remain, so a source misses
its target by less than one document regardless of its size.

Large sources run the flight phase in blocks, then merge the rows that are still fractional and
repeat.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from termloom.llm.selection import row_key, replicate_rows_by_key
from termloom.llm.texts import word_count
from termloom.operators.ordering import with_global_row_number
from termloom.operators.skew import null_safe_join, salted_join
from termloom.workspace import materialize

BLOCK_ROWS = 2048
LANDING_ROWS = 12

_ROUNDING = 1e-9


def _is_fractional(probs: np.ndarray) -> np.ndarray:
    return (probs > _ROUNDING) & (probs < 1 - _ROUNDING)


def fly(probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Run the flight phase until at most ``LANDING_ROWS`` inclusion probabilities are fractional.

    Any three units have a direction that preserves both the plain and the size-weighted sum.
    Each disjoint triple steps forward or backward along its direction until one unit reaches 0 or
    1. The sign is drawn so that the expected step is zero.
    """
    probs, units = probs.copy(), np.arange(len(probs))
    while len(units := units[_is_fractional(probs[units])]) > LANDING_ROWS:
        n_triples = min(len(units) // 3, len(units) - LANDING_ROWS)
        triples = rng.permutation(units)[: 3 * n_triples].reshape(-1, 3)
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        current = probs[triples]
        with np.errstate(divide="ignore"):
            forward = (
                np.where(direction > 0, 1 - current, current) / np.abs(direction)
            ).min(axis=1)
            backward = (
                np.where(direction > 0, current, 1 - current) / np.abs(direction)
            ).min(axis=1)
        step = np.where(
            rng.random(n_triples) * (forward + backward) < backward, forward, -backward
        )
        probs[triples] = current + step[:, None] * direction
    return np.where(_is_fractional(probs), probs, probs.round())


def round_probabilities(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Run the landing phase: round to 0 or 1, minimising size error with count error at most 1."""
    probs, units = probs.copy(), np.flatnonzero(_is_fractional(probs))
    roundings = np.arange(1 << len(units))[:, None] >> np.arange(len(units)) & 1
    roundings = roundings[np.abs(roundings.sum(axis=1) - probs[units].sum()) <= 1]
    probs[units] = roundings[np.abs((roundings - probs[units]) @ sizes[units]).argmin()]
    return probs


def _balance_block(block: pa.Table) -> pa.Table:
    """Run the flight phase on ``copies``, then round them if the source has only one block left."""
    block = block.sort_by("lot")
    sizes = block["size"].to_numpy()
    n_blocks = block["n_blocks"][0].as_py()
    base_copies, probs = np.divmod(block["copies"].to_numpy(), 1)
    rng = np.random.default_rng([block["lot"][0].as_py() % 2**64, n_blocks])
    probs = fly(probs, sizes, rng)
    if n_blocks == 1:
        probs = round_probabilities(probs, sizes)
    return block.set_column(
        block.column_names.index("copies"), "copies", [base_copies + probs]
    )


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, cycling ``pattern`` over sources by code point, nulls last."""
    sources = with_global_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "turn", 0
    )
    weight = lit(list(map(float, pattern)))[col("turn") % len(pattern)]
    return sources.select("source", weight.alias("weight"))


def _allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's cap."""
    word_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap).otherwise(0.0)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (word_budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = (word_budget - capped_words) / uncapped_weight


def _add_repeat_index(df: DataFrame, block_rows: int) -> DataFrame:
    """Add a 0-based ``repeat`` index so duplicate rows can be hashed to different blocks."""
    count, start = col("count"), col("first")
    starts = explode(sequence(lit(0), count - 1, lit(block_rows)))
    repeat_index = explode(sequence(start, least(start + block_rows, count) - 1))
    chunks = df.groupBy(*df.columns).count().withColumn("first", starts)
    return chunks.repartition("key", "first").select(
        *df.columns, repeat_index.alias("repeat")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute how many ``copies`` of each ``doc_id, text, source`` row to include in the mix.

    ``budget`` times the corpus word count is allocated according to the ``source, weight`` rows.
    Each source is capped at ``max_copies`` times its word count, and each row at ``max_copies``.
    Returns one row per input row: ``doc_id, source, size`` (word count), ``source_size, target``
    (per source, in words), ``copies`` and the join ``key`` used by ``mix_sources``. The plan is
    deterministic for the same rows and ``seed``, regardless of partitioning.

    A null text has size 0, and a null source is treated as its own source. Sources with no words or
    no positive weight get no copies; multiple weights for one source are summed. Rows with null or
    duplicate ids each count. Other columns are not returned, and empty input gives empty output.
    """
    if budget < 0 or max_copies < 1 or block_rows < 2 * LANDING_ROWS:
        raise ValueError(
            f"need budget >= 0, max_copies >= 1 and block_rows >= {2 * LANDING_ROWS}"
        )
    doc_sizes = docs.select(
        row_key("text", "source"), "source", word_count("text").alias("size")
    )
    row_hash = xxhash64(lit(seed), "key", "repeat")
    doc_sizes = materialize(
        _add_repeat_index(doc_sizes, block_rows)
        .withColumn("lot", row_hash)
        .drop("repeat")
    )
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n")
    )
    weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    sources = null_safe_join(totals, weights, ["source"], "left")
    sources = materialize(sources.withColumn("weight", greatest("weight", lit(0.0))))
    n_blocks = math.ceil((sources.agg(F.max("n")).first()[0] or 1) / block_rows)
    targets = _allocate_budget(sources, budget, max_copies)

    def balance_blocks(df: DataFrame) -> DataFrame:
        blocks = df.withColumn("block", pmod("lot", "n_blocks"))
        return blocks.groupBy("source", "block").applyInArrow(
            _balance_block, blocks.schema.toNullable()
        )

    pending = salted_join(
        doc_sizes, targets, ["source"], salt_by="lot", size="n"
    ).withColumns(
        {
            "copies": coalesce(try_divide("target", "source_size"), lit(0.0)),
            "n_blocks": ceil(col("n") / block_rows),
        }
    )
    resolved_parts = []
    merge_factor = block_rows // LANDING_ROWS
    while n_blocks > 1:
        balanced = materialize(balance_blocks(pending))
        resolved_parts.append(balanced.filter("copies % 1 = 0"))
        pending = balanced.filter("copies % 1 > 0")
        pending = pending.withColumn("n_blocks", ceil(col("n_blocks") / merge_factor))
        n_blocks = math.ceil(n_blocks / merge_factor)
    plan = balance_blocks(pending)
    for part in resolved_parts:
        plan = plan.unionByName(part)
    return plan.select(
        "key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        col("copies").cast("long"),
        "key",
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Replicate each row by its ``plan_mix`` copy count, leaving all columns unchanged.

    Rows with the same id, text and source have their copy counts summed, and one representative
    row is replicated.
    """
    copy_counts = (
        plan_mix(docs, weights, **options)
        .groupBy("key")
        .agg(F.sum("copies").alias("copies"))
    )
    return replicate_rows_by_key(docs, row_key("text", "source"), copy_counts)
