"""Term weighting formulas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log, log10, signum, try_divide

BM25_K1 = 1.2
BM25_B = 0.75


def mean_count(cf: Column, df: Column) -> Column:
    """Compute ``cf / df`` in 32-bit floats and round half-up to two decimals.

    Single precision is part of the index format: 41/40 is stored as 1.02, not 1.03.
    """
    quotient = try_divide(cf.cast("float"), df.cast("float")).cast("float")
    return F.round(quotient.cast("double"), 2)


def idf(n_docs: Column | int, df: Column) -> Column:
    """Return ``log10(n_docs / (df + 1))``: <= 0 for the most common terms, null if no documents."""
    return log10(lit(n_docs) / (df + 1))


def bm25(
    n: Column,
    doc_len: Column,
    df: Column,
    n_docs: Column,
    avg_doc_len: Column,
    k1: Column | float = BM25_K1,
    b: Column | float = BM25_B,
) -> Column:
    """Compute one term's contribution to a document's Okapi BM25 score."""
    idf_weight = log(1 + (n_docs - df + 0.5) / (df + 0.5))
    return idf_weight * (k1 + 1) * n / (n + k1 * (1 - b + b * doc_len / avg_doc_len))


def score_sort_key(score: Column | str, decimals: int = 9) -> Column:
    """Convert ``score`` to a fixed-point integer, rounded half-up to ``decimals`` places.

    Floating-point sums vary in their last bits with the order of addition. Ranking by this key
    keeps equal scores tied regardless of partitioning, at a fraction of the cost of ``F.round``.
    """
    score = col(score) if isinstance(score, str) else score
    return signum(score).cast("long") * floor(F.abs(score) * 10.0**decimals + 0.5)
