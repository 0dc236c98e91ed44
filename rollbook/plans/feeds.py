"""State feed storage: ingest exports, merge corrections and restate history."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.dates import get_as_of_date
from rollbook.functions.expressions import column_map, is_in
from rollbook.operators.corrections import (
    _HAS_RECORD_KEY,
    apply_changes,
    find_invalid_changes,
)
from rollbook.operators.exports import OK, parse_export_lines
from rollbook.plans.history import HistoryTable
from rollbook.plans.load import backfill
from rollbook.sources.feeds import parse_records
from rollbook.sources.inputs import Inputs
from rollbook.sources.schemas import (
    BIGINT,
    CHANGED_RECORDS,
    EXPORT_LINES,
    FEED_KEY,
    FEED_RECORDS,
    REJECTED_CHANGES,
    STRING,
    schema,
)
from rollbook.sources.sizing import materialize_for_join
from rollbook.sources.storage import materialize, scratch_scope
from rollbook.sources.tables import DailyTable, StoredTable, collect_distinct_dates


class FeedStore:
    """Stores the feeds of all states in one table and merges corrections into it."""

    def __init__(self, spark: SparkSession, location: str):
        self.records = DailyTable(spark, f"{location}/records", CHANGED_RECORDS)
        self.quarantine = StoredTable(spark, f"{location}/quarantine", REJECTED_CHANGES)

    @scratch_scope()
    def add(self, records: DataFrame) -> None:
        """Append the parsed feed records that have a student and a valid date.

        Records whose correction arrived first are skipped, as the merge would have removed them.
        """
        records = records.filter(_HAS_RECORD_KEY)
        if self.records.dates():
            corrected_keys = (
                self.records.read().filter("change_id IS NOT NULL").select(FEED_KEY)
            )
            records = records.join(
                materialize_for_join(corrected_keys), FEED_KEY, "left_anti"
            )
        change_defaults = column_map(
            change_id="bigint(NULL)",
            changed_at="CAST(NULL AS timestamp_ntz)",
            is_deleted="false",
        )
        self.records.append(records.withColumns(change_defaults))

    @scratch_scope()
    def merge(self, corrections: DataFrame) -> list[date]:
        """Apply updates, inserts and deletes, and return the affected dates.

        Only those partitions are rewritten. Corrections without a record key are quarantined.
        """
        changes = parse_records(corrections)
        self.quarantine.append_new(find_invalid_changes(changes))
        dates = sorted(collect_distinct_dates(changes.filter(_HAS_RECORD_KEY)))
        self.records.rewrite_days(
            dates, lambda existing_df: apply_changes(existing_df, changes)
        )
        return dates

    def read(self) -> DataFrame:
        """Return the active records, each with the ``change_id`` that produced it, if any."""
        active_records = self.records.read().filter("NOT is_deleted")
        return active_records.selectExpr(*FEED_RECORDS.names, "change_id")


def apply_corrections(
    inputs: Inputs,
    history: HistoryTable,
    feed_store: FeedStore,
    corrections: DataFrame,
    clock_date: date | None = None,
) -> date | None:
    """Merge corrections, then reload from the earliest corrected date through yesterday.

    Day facts are frozen in history and all later rates depend on them, so reloading only the
    corrected dates is not enough. Returns the first date reloaded, or ``None`` if no correction
    was usable.
    """
    corrected_dates = feed_store.merge(corrections)
    if not corrected_dates:
        return None
    corrected_inputs = replace(inputs, feeds=feed_store.read())
    backfill(
        corrected_inputs,
        history,
        corrected_dates[0],
        get_as_of_date(clock_date),
        clock_date,
    )
    return corrected_dates[0]


class ExportIngestion:
    """Ingests the states' CSV exports as typed rows and quarantines invalid lines."""

    def __init__(self, spark: SparkSession, location: str):
        self.accepted = StoredTable(
            spark,
            f"{location}/accepted",
            schema(FEED_RECORDS, line_id=BIGINT, file_name=STRING),
            partition_by=["state", "school_date"],
        )
        self.quarantine = StoredTable(
            spark, f"{location}/quarantine", schema(EXPORT_LINES, reason=STRING)
        )

    @scratch_scope()
    def land(self, lines: DataFrame) -> None:
        """Validate and store the lines that have not already been ingested."""
        parsed_df = materialize(parse_export_lines(lines))
        valid_df = parsed_df.filter(f"status = '{OK}'")
        invalid_df = parsed_df.filter(f"status != '{OK}'").withColumnRenamed(
            "status", "reason"
        )
        self.accepted.append_new(
            valid_df, among=is_in("school_date", collect_distinct_dates(valid_df))
        )
        self.quarantine.append_new(invalid_df)

    def outcomes(self) -> DataFrame:
        """Return every ingested line with its ``status`` and, if accepted, its typed fields."""
        fields = [name for name in FEED_RECORDS.names if name != "state"]
        valid_df = self.accepted.read().selectExpr(
            "line_id", "state", f"'{OK}' AS status", *fields
        )
        invalid_df = self.quarantine.read().selectExpr(
            "line_id", "state", "reason AS status"
        )
        return valid_df.unionByName(invalid_df, allowMissingColumns=True)
