"""Period mark storage: upsert and validate the marks that teachers record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.config import DEFAULT_POLICY, Policy
from rollbook.functions.dates import ALL_DATES, DateRange
from rollbook.operators.marks import HAS_MARK_KEY, get_latest_marks
from rollbook.operators.validation import with_failure_reason
from rollbook.sources.calendar import SchoolCalendar
from rollbook.sources.schemas import MARK_KEY, PERIODS, STRING, schema
from rollbook.sources.sizing import fits_broadcast, hint_join_by_size
from rollbook.sources.storage import materialize, scratch_scope
from rollbook.sources.tables import DailyTable, StoredTable, collect_distinct_dates

REJECTED_PERIODS = schema(PERIODS, reason=STRING)


class MarkStore:
    """Stores the latest mark per student and class period as late and corrected rows arrive."""

    def __init__(self, spark: SparkSession, location: str):
        self.marks = DailyTable(spark, f"{location}/marks", PERIODS, rebalance=False)
        self.quarantine = StoredTable(spark, f"{location}/quarantine", REJECTED_PERIODS)

    @scratch_scope()
    def upsert(self, periods: DataFrame) -> None:
        """Idempotently upsert a batch of rows, rewriting only the affected date partitions.

        A small batch is compared only with existing marks that match its keys; other marks in those
        partitions are copied. Rows with an incomplete key are deduplicated and quarantined.
        """
        null_key_df = periods.filter(f"NOT {HAS_MARK_KEY}")
        self.quarantine.append_new(null_key_df.selectExpr("*", "'null_key' AS reason"))
        dates = collect_distinct_dates(periods.filter(HAS_MARK_KEY))
        if set(dates).isdisjoint(self.marks.dates()):
            self.marks.overwrite(_get_latest_marks_by_date(periods))
        else:
            self.marks.rewrite_days(
                dates, lambda existing_df: merge_marks(existing_df, periods)
            )


def merge_marks(existing_df: DataFrame, periods: DataFrame) -> DataFrame:
    """Merge ``periods`` into ``existing_df`` and return the latest mark for each key."""
    incoming_df = periods.filter(HAS_MARK_KEY).select(PERIODS.names)
    num_rows = incoming_df.count()
    if not fits_broadcast(existing_df.sparkSession, num_rows):
        return _get_latest_marks_by_date(existing_df.unionByName(incoming_df))
    keys = hint_join_by_size(incoming_df.select(MARK_KEY), num_rows)
    candidates_df = existing_df.join(keys, MARK_KEY, "left_semi").unionByName(
        incoming_df
    )
    return _get_latest_marks_by_date(candidates_df).unionByName(
        existing_df.join(keys, MARK_KEY, "left_anti")
    )


def _get_latest_marks_by_date(periods: DataFrame) -> DataFrame:
    """Return the latest marks, using one shuffle to deduplicate and partition them for writing.

    Range partitioning gives each task a few small dates or part of a large one.
    """
    range_columns = ["school_date", "site_id", "student_id", "period_order"]
    return get_latest_marks(
        periods.filter(HAS_MARK_KEY).repartitionByRange(*range_columns)
    )


class ValidatedMarkStore:
    """Stores period marks that pass all validation checks and quarantines the rest."""

    def __init__(self, spark: SparkSession, location: str):
        self.accepted = DailyTable(spark, f"{location}/accepted", PERIODS)
        self.quarantine = DailyTable(spark, f"{location}/quarantine", REJECTED_PERIODS)

    @scratch_scope()
    def validate(
        self,
        periods: DataFrame,
        calendar: SchoolCalendar,
        roster: DataFrame,
        dates: DateRange = ALL_DATES,
        policy: Policy = DEFAULT_POLICY,
    ) -> None:
        """Validate marks within ``dates`` or with a null date, overwriting previous results.

        Revalidating a date, e.g. after a roster fix, can move its rows between the two tables.
        """
        scoped_periods = periods.filter(f"{dates.covers()} OR school_date IS NULL")
        scoped_roster = roster.filter(dates.covers())
        validated_df = materialize(
            with_failure_reason(scoped_periods, calendar, scoped_roster, policy)
        )
        self.accepted.replace_days(dates, validated_df.filter("reason IS NULL"))
        self.quarantine.replace_days(dates, validated_df.filter("reason IS NOT NULL"))
