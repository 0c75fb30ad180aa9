"""Apply a change data capture (CDC) feed of file changes to term counts.

A change has ``change_id, doc, op, text, changed_at``. A ``put`` upserts the file's full text and a
``delete`` removes the file. Changes may be duplicated, late or out of order: the one with the
greatest ``changed_at`` (nulls sort lowest) applies, with ties broken by greatest ``change_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    max_by,
    stack,
    struct,
    when,
)

from termloom.functions.weights import mean_count
from termloom.operators.ordering import with_global_row_number, with_next_value
from termloom.operators.skew import salted_join
from termloom.operators.terms import count_terms


def is_put() -> Column:
    return col("op").eqNullSafe("put")


def is_known_op() -> Column:
    return is_put() | col("op").eqNullSafe("delete")


def version() -> Column:
    """Return the sort key for a document's changes."""
    return struct("changed_at", "change_id")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest put or delete per document. Partial aggregation reduces the shuffle."""
    change = struct("changed_at", "change_id", "op", "text")
    latest_changes = (
        changes.filter(is_known_op()).groupBy("doc").agg(F.max(change).alias("winner"))
    )
    return latest_changes.select("doc", "winner.*")


def apply_to_counts(counts: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the output of ``get_latest_changes`` to ``counts``, tokenizing only the new texts."""
    unchanged = salted_join(
        counts, latest_changes.select("doc"), ["doc"], salt_by="term", how="left_anti"
    )
    return unchanged.unionByName(count_terms(latest_changes.filter(is_put())))


def apply_to_listing(entries: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the output of ``get_latest_changes`` to the names in a directory listing."""
    unchanged = entries.select("doc").join(latest_changes, "doc", "left_anti")
    return unchanged.unionByName(latest_changes.filter(is_put()).select("doc"))


def _with_rank(totals: DataFrame, prefix: str) -> DataFrame:
    """Rank terms by their old or new mean count. Absent terms sort last and get a null rank."""
    cf = col(f"{prefix}_cf")
    df = col(f"{prefix}_df")
    rank_col = f"{prefix}_place"
    averaged = totals.withColumn("avg_freq", mean_count(cf, df))
    ranked = with_global_row_number(
        averaged, [desc_nulls_last("avg_freq"), "term"], rank_col
    )
    return ranked.withColumn(rank_col, when(df > 0, col(rank_col))).drop("avg_freq")


def ranking_changes(counts: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return the terms whose totals changed, with their old and new totals and ranks."""
    changed_docs = latest_changes.select("doc", lit(True).alias("touched"))
    existing = salted_join(
        counts, changed_docs, ["doc"], salt_by="term", how="left"
    ).select(
        "term",
        col("n").alias("old_n"),
        when(isnull("touched"), col("n")).alias("new_n"),
    )
    added = count_terms(latest_changes.filter(is_put())).select(
        "term", col("n").alias("new_n")
    )
    totals = (
        existing.unionByName(added, allowMissingColumns=True)
        .groupBy("term")
        .agg(
            coalesce(F.sum("old_n"), lit(0)).alias("old_cf"),
            coalesce(F.sum("new_n"), lit(0)).alias("new_cf"),
            count("old_n").alias("old_df"),
            count("new_n").alias("new_df"),
        )
    )
    ranked = _with_rank(_with_rank(totals, "old"), "new")
    return ranked.filter("old_cf != new_cf OR old_df != new_df")


def posting_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each document's term counts from timestamped changes.

    ``valid_from`` is inclusive; ``valid_to`` is exclusive, or null for a current posting. Each
    version adds its counts when it starts and subtracts them when it is superseded. Deltas that
    cancel out are ignored, and every other event starts a new validity interval.
    """
    versions = (
        changes.filter(is_known_op() & col("changed_at").isNotNull())
        .groupBy("doc", "changed_at")
        .agg(max_by(when(is_put(), col("text")), "change_id").alias("text"))
    )
    end_times = with_next_value(
        versions.drop("text"), ["doc"], "changed_at", "replaced_at"
    )
    counts = count_terms(
        versions.join(end_times, ["doc", "changed_at"]), ["changed_at", "replaced_at"]
    )
    delta = stack(lit(2), "changed_at", "n", "replaced_at", -col("n"))
    events = (
        counts.select("doc", "term", delta.alias("valid_from", "step"))
        .filter(col("valid_from").isNotNull())
        .groupBy("doc", "term", "valid_from")
        .agg(F.sum("step").alias("net"), F.max("step").alias("n"))
        .filter(col("net") != 0)
    )
    intervals = with_next_value(events, ["doc", "term"], "valid_from", "valid_to")
    return intervals.filter(col("n") > 0).select(
        "doc", "term", "valid_from", "valid_to", "n"
    )


def current_postings(rows: DataFrame) -> DataFrame:
    """Return the ``doc, term, n, changed_at, change_id`` rows of each document's latest version.

    Duplicate postings keep the highest count. A document with no remaining postings keeps a
    tombstone with null ``term`` and ``n``, so a late-arriving older change cannot restore it.
    Applying this to a subset of the rows first does not change the result.
    """
    is_posting = isnotnull("term") & (col("n") >= 1).eqNullSafe(True)
    rows = rows.withColumn(
        "state", struct("changed_at", "change_id", is_posting.alias("holds"))
    )
    latest = rows.groupBy("doc").agg(
        F.max("state").alias("latest"), count("*").alias("size")
    )
    return (
        salted_join(
            rows, latest, ["doc"], salt_by=struct("term", "change_id"), size="size"
        )
        .filter(col("state") == col("latest"))
        .groupBy(
            "doc",
            when(is_posting, col("term")).alias("term"),
            "changed_at",
            "change_id",
        )
        .agg(F.max(when(is_posting, col("n"))).alias("n"))
        .select("doc", "term", "n", "changed_at", "change_id")
    )
