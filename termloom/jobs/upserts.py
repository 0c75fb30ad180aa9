"""A persistent postings table maintained by upserts and deletes from a file change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from termloom.operators.changes import is_known_op, is_put, version, get_latest_changes
from termloom.operators.skew import salted_join, estimate_sort_tasks
from termloom.operators.terms import count_terms
from termloom.sources.keyed import BUCKET_ROWS, BucketedTable
from termloom.sources.segments import SegmentedTable
from termloom.sources.tables import SCHEMAS
from termloom.workspace import materialize, scratch_scope

VERSIONED_POSTINGS_SCHEMA = (
    "doc string, term string, n bigint, changed_at timestamp, change_id bigint"
)

_VERSIONS_SCHEMA = "doc string, latest struct<changed_at: timestamp, change_id: bigint>"


def _max_version_per_doc(versions: DataFrame) -> DataFrame:
    return versions.groupBy("doc").agg(F.max("latest").alias("latest"))


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    return _max_version_per_doc(
        rows.filter(isnull("term")).select("doc", version().alias("latest"))
    )


def _filter_current_rows(rows: DataFrame) -> DataFrame:
    with_latest_version = salted_join(
        rows,
        _get_latest_versions(rows),
        ["doc"],
        salt_by="term",
        how="left",
        n_tasks=estimate_sort_tasks(rows),
    )
    return with_latest_version.filter(
        col("change_id").eqNullSafe(col("latest.change_id"))
    ).drop("latest")


class PostingsTable:
    """A merge-on-read postings table in which a merge reads and writes only changed documents.

    Each applied change appends its postings and a version row with a null term. Reads keep the
    latest version of each document. A delete appends only the version row, a tombstone that
    prevents a late-arriving older put from restoring the document.

    A merge looks up its documents in ``versions``, a copy of the version rows that is
    hash-partitioned by document. The copy is updated after the postings commit, and any rows
    missing after a crash are backfilled before its next use.
    """

    def __init__(self, spark: SparkSession, path: str, bucket_rows: int = BUCKET_ROWS):
        self._rows = SegmentedTable(
            spark, f"{path}/postings", VERSIONED_POSTINGS_SCHEMA, _filter_current_rows
        )
        self.versions = BucketedTable(
            spark,
            f"{path}/versions",
            _VERSIONS_SCHEMA,
            "doc",
            _max_version_per_doc,
            bucket_rows,
        )
        self._quarantine = SegmentedTable(
            spark,
            f"{path}/quarantine",
            SCHEMAS["file_changes"],
            lambda rows: rows.distinct(),
        )

    def _copy_versions(self) -> None:
        last_copied = self.versions.last_number()
        last_committed = self._rows.last_number()
        if last_copied < last_committed:
            self.versions.add(
                last_committed, _get_latest_versions(self._rows.since(last_copied))
            )

    def exists(self) -> bool:
        return self._rows.last_number() >= 0

    def create(self, counts: DataFrame) -> None:
        """Write the initial postings. They are unversioned, so any change supersedes them."""
        if self.exists():
            raise FileExistsError(f"{self._rows.path} already holds postings")
        null_version_cols = {
            "changed_at": lit(None).cast("timestamp"),
            "change_id": lit(None).cast("long"),
        }
        self._rows.append(counts.withColumns(null_version_cols))

    @scratch_scope()
    def merge(self, changes: DataFrame) -> None:
        """Apply changes newer than the stored versions and quarantine unknown operations.

        A merge is atomic and idempotent.
        """
        self._quarantine.append(changes.filter(~is_known_op()))
        self._copy_versions()
        changed_docs = materialize(changes.select("doc").distinct())
        newer_changes = (
            get_latest_changes(changes)
            .join(self.versions.lookup(changed_docs), "doc", "left")
            .filter(isnull("latest") | (version() > col("latest")))
        )
        postings = count_terms(
            newer_changes.filter(is_put()), ["changed_at", "change_id"]
        )
        versions = newer_changes.select("doc", "changed_at", "change_id")
        self._rows.append(postings.unionByName(versions, allowMissingColumns=True))
        self._copy_versions()

    def compact(self) -> None:
        """Remove superseded postings now instead of waiting for automatic compaction."""
        self._rows.compact()

    def postings(self) -> DataFrame:
        """Return the current ``doc, term, n, change_id``; the id is null for unchanged documents."""
        current = self._rows.read().filter(col("term").isNotNull())
        return current.select("doc", "term", "n", "change_id")

    def quarantined(self) -> DataFrame:
        """Return the changes that were neither puts nor deletes."""
        return self._quarantine.read()
