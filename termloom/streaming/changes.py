"""Streaming jobs over a file change feed with late, duplicate and out-of-order events.

None of the jobs uses a watermark, because that would drop changes depending on arrival order.
Events are deduplicated by ``change_id``, which is the only streaming state the jobs keep.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, unix_micros

from termloom.functions.dates import utc_date
from termloom.functions.weights import idf
from termloom.jobs.upserts import PostingsTable
from termloom.operators.changes import is_put
from termloom.operators.matching import boolean_search, count_requested_terms
from termloom.operators.scoring import inverse_document_frequency
from termloom.operators.skew import salted_join
from termloom.operators.summaries import extract_keywords
from termloom.operators.terms import count_terms, count_whole_documents
from termloom.sources.segments import SegmentedTable
from termloom.sources.tables import SCHEMAS
from termloom.streaming.base import StreamJob
from termloom.streaming.corpus import add_up_totals
from termloom.workspace import materialize

_DAILY_COUNTS_SCHEMA = (
    "change_date date, doc string, term string, n bigint, is_new boolean"
)
_DAILY_TOTALS_SCHEMA = "change_date date, term string, cf bigint, df bigint"
_ALERTS_SCHEMA = "query_id bigint, change_id bigint, doc string, hits bigint"
_TAGS_SCHEMA = "change_id bigint, place int, doc string, term string, tfidf double"


class IndexUpserts(StreamJob):
    """Upsert the change feed into a ``PostingsTable``, whose versioning ignores duplicates."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = PostingsTable(spark, path)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_df)

    def result(self) -> DataFrame:
        return self.table.postings()


class _DeduplicatedPutsJob(StreamJob):
    def track(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_put()).dropDuplicates(["change_id"])


class DailyTermCounts(_DeduplicatedPutsJob):
    """Aggregate puts into ``change_date, term, cf, df`` rows by UTC event date.

    Puts with a missing timestamp, or received more than ``max_delay`` after their event time, are
    quarantined in ``set_aside``.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_delay: timedelta = timedelta(days=1)
    ):
        super().__init__(spark, path)
        self.max_delay = max_delay
        self.set_aside = SegmentedTable(
            spark, f"{path}/set_aside", SCHEMAS["file_changes"]
        )
        self.counts = SegmentedTable(spark, f"{path}/counts", _DAILY_COUNTS_SCHEMA)
        self.totals = SegmentedTable(
            spark, f"{path}/totals", _DAILY_TOTALS_SCHEMA, add_up_totals
        )

    def _batch_counts(self, puts: DataFrame, batch_id: int) -> DataFrame:
        """Count terms by day. ``is_new`` flags (date, doc, term) keys not in any earlier batch."""
        dated_puts = puts.withColumn("change_date", utc_date("changed_at"))
        changed_docs = materialize(dated_puts.select("change_date", "doc").distinct())
        days = [
            day for (day,) in changed_docs.select("change_date").distinct().collect()
        ]
        # The counts are sorted by day, so Parquet statistics let the scan skip all other days.
        prior_counts = self.counts.read(batch_id - 1).filter(
            col("change_date").isin(days)
        )
        prior_counts = salted_join(
            prior_counts,
            changed_docs,
            changed_docs.columns,
            salt_by="term",
            how="left_semi",
        )
        join_keys = ["change_date", "doc", "term"]
        seen_keys = prior_counts.filter("is_new").select(
            *join_keys, lit(False).alias("is_new")
        )
        counts = count_terms(dated_puts, ["change_date"]).join(
            seen_keys, join_keys, "left"
        )
        return counts.fillna({"is_new": True}).sortWithinPartitions("change_date")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        delay_micros = unix_micros("received_at") - unix_micros("changed_at")
        is_on_time = (
            delay_micros <= self.max_delay // timedelta(microseconds=1)
        ).eqNullSafe(True)
        self.set_aside.add(batch_id, batch_df.filter(~is_on_time))
        self.counts.add(
            batch_id, self._batch_counts(batch_df.filter(is_on_time), batch_id)
        )
        grouped = self.counts.segment(batch_id).groupBy("change_date", "term")
        self.totals.add(
            batch_id,
            grouped.agg(F.sum("n").alias("cf"), count_if("is_new").alias("df")),
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class SavedSearchAlerts(_DeduplicatedPutsJob):
    """Emit a ``query_id, change_id, doc, hits`` alert when a put matches one of ``requests``."""

    def __init__(self, spark: SparkSession, path: str, requests: DataFrame):
        super().__init__(spark, path)
        self.requests = requests
        self.alerts = SegmentedTable(spark, f"{path}/alerts", _ALERTS_SCHEMA)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = count_requested_terms(batch_df, self.requests, ["change_id"])
        self.alerts.add(batch_id, boolean_search(counts, self.requests, ["change_id"]))

    def result(self) -> DataFrame:
        return self.alerts.read()


class KeywordTagger(_DeduplicatedPutsJob):
    """Tag each put with its top ``k`` terms by TF-IDF, using the IDF precomputed by ``fix_idf``."""

    def __init__(self, spark: SparkSession, path: str, k: int = 5):
        super().__init__(spark, path)
        self.k = k
        self.tags = SegmentedTable(spark, f"{path}/tags", _TAGS_SCHEMA)
        self._idf = SegmentedTable(spark, f"{path}/idf", "term string, idf double")
        self._unseen_idf = SegmentedTable(spark, f"{path}/unseen_idf", "idf double")

    def fix_idf(self, counts: DataFrame, n_docs: int) -> None:
        """Persist each corpus term's IDF and a default for unseen terms, unless already stored."""
        self._idf.add(0, inverse_document_frequency(counts, n_docs))
        unseen_idf = self.spark.range(1, numPartitions=1).select(
            idf(n_docs, lit(0)).alias("idf")
        )
        self._unseen_idf.add(0, unseen_idf)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._unseen_idf.last_number() < 0:
            raise FileNotFoundError(f"{self.path} holds no IDF yet; call fix_idf first")
        term_freqs = count_whole_documents(batch_df, ["change_id"])
        term_idf = self._idf.read()
        unseen_idf = self._unseen_idf.read().scalar()
        scores = salted_join(
            term_freqs, term_idf, ["term"], salt_by="change_id", how="left"
        ).withColumn("tfidf", col("tf") * coalesce("idf", unseen_idf))
        self.tags.add(batch_id, extract_keywords(scores, self.k, ["change_id"]))

    def result(self) -> DataFrame:
        return self.tags.read()
