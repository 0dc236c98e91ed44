"""Readers for input tables in the catalog or a data directory.

A data directory stores each table as ``<name>.parquet``: a single file or a directory, optionally
partitioned by ``school_date``. Every table is read with its declared schema, so there is no schema
inference and extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.config import DEFAULT_POLICY, Policy
from rollbook.sources import schemas
from rollbook.sources.calendar import SchoolCalendar
from rollbook.sources.feeds import combine_feeds


@dataclass(frozen=True)
class CatalogSource:
    """Catalog inputs, resolved as ``<database>.<name>`` unless overridden in ``tables``."""

    database: str = "default"
    tables: Mapping[str, str] = field(default_factory=dict)

    def table_of(self, name: str) -> str:
        """Return the catalog table name for an input."""
        return self.tables.get(name, f"{self.database}.{name}")


Source = str | CatalogSource


@dataclass(frozen=True)
class InputTable:
    """An input table's name, schema and expected (unenforced) primary key."""

    name: str
    schema: StructType
    key: list[str]

    def read(self, spark: SparkSession, source: Source) -> DataFrame:
        """Read the full table from a data directory or the catalog."""
        if isinstance(source, CatalogSource):
            cast_exprs = (
                f"CAST({c.name} AS {c.dataType.simpleString()}) {c.name}"
                for c in self.schema
            )
            return spark.table(source.table_of(self.name)).selectExpr(*cast_exprs)
        return spark.read.schema(self.schema).parquet(f"{source}/{self.name}.parquet")

    def register(
        self, spark: SparkSession, data_dir: str, target: CatalogSource
    ) -> None:
        """Register the table's files in ``data_dir`` as an external table in the catalog."""
        path = f"{data_dir}/{self.name}.parquet"
        spark.catalog.createTable(
            target.table_of(self.name), path, "parquet", self.schema
        )

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read existing and newly arriving files in the table's directory as a stream."""
        return spark.readStream.schema(self.schema).parquet(
            f"{data_dir}/{self.name}.parquet"
        )


CALENDAR = InputTable("school_calendar", schemas.CALENDAR, ["site_id", "calendar_date"])
ROSTER = InputTable("student_roster", schemas.ROSTER, schemas.STUDENT_DAY)
PERIODS = InputTable("period_attendance", schemas.PERIODS, schemas.MARK_KEY)
RESUBMISSIONS = InputTable("period_resubmissions", schemas.PERIODS, schemas.MARK_KEY)
HISTORY = InputTable("attendance_history", schemas.DAY_FACTS, schemas.ENROLLED_DAY)
CORRECTIONS = InputTable("sis_corrections", schemas.CORRECTIONS, ["change_id"])
EXPORT_LINES = InputTable("sis_export_lines", schemas.EXPORT_LINES, ["line_id"])


def feed_table(state: str) -> InputTable:
    """Return the daily attendance feed table for a state's student information system (SIS)."""
    return InputTable(
        f"sis_feed_{state.lower()}", schemas.FEED, ["_studentid", "_calendardate"]
    )


def read_calendar(spark: SparkSession, source: Source) -> SchoolCalendar:
    """Read the school calendar for all sites."""
    return SchoolCalendar(CALENDAR.read(spark, source))


def read_feeds(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Read and parse the feeds for all states in the policy."""
    feeds = {state: feed_table(state).read(spark, source) for state in policy.states}
    return combine_feeds(feeds)


@dataclass(frozen=True)
class Inputs:
    """The input tables and policy that a load uses to compute day facts and metrics."""

    calendar: SchoolCalendar
    roster: DataFrame
    periods: DataFrame
    feeds: DataFrame
    policy: Policy = DEFAULT_POLICY

    @classmethod
    def read(
        cls, spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
    ) -> Inputs:
        """Read the inputs from a data directory or the catalog."""
        return cls(
            calendar=read_calendar(spark, source),
            roster=ROSTER.read(spark, source),
            periods=PERIODS.read(spark, source),
            feeds=read_feeds(spark, source, policy),
            policy=policy,
        )

    def of_students(self, students: DataFrame) -> Inputs:
        """Return a copy with the roster and period marks filtered to the ids in ``students``."""
        return replace(
            self,
            roster=self.roster.join(students, "student_id", "left_semi"),
            periods=self.periods.join(students, "student_id", "left_semi"),
        )
