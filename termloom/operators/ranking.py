"""Sort orders for results, and term ranking by mean count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, desc, monotonically_increasing_id

PREVIEW_ROWS = 100


def rank_order() -> list[Column]:
    """Order by descending mean. Most terms tie at 1.0; the term tiebreaker avoids partition skew."""
    return [desc("avg_freq"), asc("term")]


def rank_terms(index: DataFrame) -> DataFrame:
    """Return all ``term, avg_freq`` rows in rank order, including duplicates."""
    return index.select("term", "avg_freq").orderBy(*rank_order())


def order_by_term(index: DataFrame) -> DataFrame:
    """Sort the index by term in ascending UTF-8 byte order."""
    return index.orderBy("term")


def order_by_document(scores: DataFrame) -> DataFrame:
    """Sort scores by document, then term. Using both keys lets a huge document span partitions."""
    return scores.orderBy("doc", "term")


def preview(
    result: DataFrame, order_by: Sequence[Column | str], k: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``k`` rows with their rank as ``place``, without a full sort."""
    # The k rows are sorted in a single partition, where row ids start at 0.
    top_rows = (
        result.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.select(
        (monotonically_increasing_id() + 1).cast("int").alias("place"), "*"
    )
