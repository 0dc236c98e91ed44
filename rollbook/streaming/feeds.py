"""Streaming jobs that consume state attendance feeds and office corrections to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.config import DEFAULT_POLICY, Policy
from rollbook.functions.expressions import all_not_null, aliased_columns
from rollbook.operators.corrections import (
    _HAS_RECORD_KEY,
    LATEST_CHANGE,
    find_invalid_changes,
)
from rollbook.operators.day_facts import (
    filter_roster,
    derive_reported_presence,
    join_feed_reports,
)
from rollbook.sources.feeds import combine_feeds, parse_records
from rollbook.sources.schemas import (
    BIGINT,
    BOOLEAN,
    CHANGED_RECORDS,
    DATE,
    ENROLLED_DAY,
    FEED_KEY,
    REJECTED_CHANGES,
    STRING,
    schema,
)
from rollbook.sources.sizing import fits_broadcast, semi_join
from rollbook.sources.tables import StoredTable
from rollbook.streaming.job import StreamJob
from rollbook.streaming.sinks import ArrivalLog, UpsertTable

_ENROLMENT_SCHEMA = schema(
    state=STRING, school_date=DATE, student_id=BIGINT, site_id=BIGINT
)


class RosterPresence(StreamJob):
    """Derive each enrolment's presence from its state's feed, regardless of which arrives first.

    A stream-stream outer join requires a watermark and would delay unmatched enrolments. Instead,
    both sides are stored in a table by date, and each batch recomputes the join for the affected
    enrolments: those in the batch and those whose state ids match its feed records. For a large
    batch, filtering to those enrolments costs more than the join, so its dates are joined in full.
    """

    def __init__(
        self, spark: SparkSession, location: str, policy: Policy = DEFAULT_POLICY
    ):
        super().__init__(spark, location)
        self._policy = policy
        table_schema = schema(_ENROLMENT_SCHEMA, is_present=BOOLEAN)
        log_schema = schema(table_schema, sis_student_id=BIGINT)
        self._arrivals = ArrivalLog(spark, f"{location}/arrivals", log_schema)
        self._table = UpsertTable(
            spark, f"{location}/table", table_schema, [*ENROLLED_DAY, "state"]
        )

    def updates(self, roster_df: DataFrame, *feed_dfs: DataFrame) -> DataFrame:
        """Union enrolments with feed records, which have a null ``student_id``.

        ``feed_dfs`` must be in the same order as the policy's states.
        """
        enrolments_df = (
            filter_roster(roster_df, policy=self._policy)
            .filter(all_not_null("student_id", "site_id"))
            .select(*_ENROLMENT_SCHEMA.names, "sis_student_id")
        )
        records_df = combine_feeds(
            dict(zip(self._policy.states, feed_dfs, strict=True))
        )
        reports_df = derive_reported_presence(records_df, policy=self._policy)
        return enrolments_df.unionByName(
            reports_df.filter(all_not_null("sis_student_id", "is_present")),
            allowMissingColumns=True,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        log_df = self._arrivals.add(batch_df, batch_id)
        roster_df = log_df.filter("student_id IS NOT NULL").drop("is_present")
        feed_df = log_df.filter("student_id IS NULL").select(
            *FEED_KEY, "is_present", "is_new"
        )
        enrolments_df = roster_df.drop("is_new")
        reports_df = feed_df.drop("is_new")
        if fits_broadcast(self.spark, log_df.filter("is_new").count()):
            matched_df = semi_join(roster_df, feed_df.filter("is_new"), FEED_KEY)
            changed_df = matched_df.unionByName(roster_df.filter("is_new"))
            # An enrolment may have several state ids, so include the records for all of them.
            enrolments_df = semi_join(enrolments_df, changed_df, self._table.key)
            reports_df = semi_join(reports_df, enrolments_df, FEED_KEY)
        presence_df = reports_df.groupBy(FEED_KEY).agg(
            *aliased_columns(is_present="max(is_present)")
        )
        updates_df = (
            join_feed_reports(enrolments_df, presence_df)
            .groupBy(self._table.key)
            .agg(*aliased_columns(is_present="max(is_present)"))
        )
        self._table.write(updates_df, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


class NewestCorrections(StreamJob):
    """Maintain the latest correction and the correction count for each feed record.

    Deleted records are kept as tombstones so that an older, late-arriving change cannot restore
    them. Changes without a record key are written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        table_schema = schema(CHANGED_RECORDS, num_changes=BIGINT)
        self._changes = ArrivalLog(spark, f"{location}/changes", CHANGED_RECORDS)
        self._table = UpsertTable(spark, f"{location}/table", table_schema, FEED_KEY)
        self.quarantine = StoredTable(spark, f"{location}/quarantine", REJECTED_CHANGES)

    def updates(self, corrections_df: DataFrame) -> DataFrame:
        return parse_records(corrections_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append_new(find_invalid_changes(batch_df))
        log_df = self._changes.add(batch_df.filter(_HAS_RECORD_KEY), batch_id)
        updates_df = (
            semi_join(log_df, log_df.filter("is_new"), FEED_KEY)
            .groupBy(FEED_KEY)
            .agg(
                *aliased_columns(
                    newest=LATEST_CHANGE, num_changes="count(DISTINCT change_id)"
                )
            )
            .selectExpr(*FEED_KEY, "newest.*", "num_changes")
        )
        self._table.write(updates_df, batch_id)

    def read(self) -> DataFrame:
        return self._table.read().drop("changed_at")
