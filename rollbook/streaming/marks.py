"""Streaming jobs that consume the period attendance marks submitted by teachers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from rollbook.functions.attendance import ABSENT, TARDY, percent, percent_of_rows
from rollbook.functions.expressions import column_map, all_not_null, aliased_columns
from rollbook.operators.horizons import PERIOD_GRAIN
from rollbook.operators.rates import PERIOD_COUNT_NAMES, period_counts, rate_name
from rollbook.sources.calendar import SchoolCalendar
from rollbook.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    ENROLLED_DAY,
    PERIODS,
    SITE_DAY,
    STUDENT_DAY,
    schema,
)
from rollbook.sources.sizing import semi_join
from rollbook.sources.storage import materialize
from rollbook.streaming.job import StreamJob
from rollbook.streaming.sinks import ArrivalLog, UpsertTable, MonthlyTable


class MarkLanding(StreamJob):
    """Ingest deduplicated marks into a table organized by arrival date.

    Batches are deduplicated against the table itself, since a state store would keep a second copy
    of every mark indefinitely. Duplicates have the same ``as_of``, so each batch scans few files.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._table = MonthlyTable(
            spark, f"{location}/table", PERIODS, dated_by="as_of"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.append_new(batch_df)

    def read(self) -> DataFrame:
        return self._table.read()

    def daily_totals(self) -> DataFrame:
        """Return total and late-arriving row counts and the latest arrival date per school date."""
        aggregates = aliased_columns(
            num_rows="count(*)",
            num_late="count_if(as_of > school_date)",
            last_as_of="max(as_of)",
        )
        return self.read().groupBy("school_date").agg(*aggregates)


class PeriodCounts(StreamJob):
    """Maintain the eight period counts for each student-day."""

    state_key = STUDENT_DAY

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        count_fields = dict.fromkeys(PERIOD_COUNT_NAMES.values(), BIGINT)
        table_schema = schema(student_id=BIGINT, school_date=DATE, **count_fields)
        self._table = UpsertTable(spark, f"{location}/table", table_schema, STUDENT_DAY)

    def updates(self, periods_df: DataFrame) -> DataFrame:
        return period_counts(periods_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


class YearRates(StreamJob):
    """Maintain period rates per student and ``academic_year`` using a stateful aggregation."""

    state_key = ("student_id", "academic_year")
    _RATES = {
        rate_name(PERIOD_GRAIN, status, "ytd"): percent_of_rows(
            PERIOD_GRAIN.statuses[status]
        )
        for status in PERIOD_GRAIN.rated
    }

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        table_schema = schema(
            **dict.fromkeys(self.state_key, BIGINT),
            last_school_date=DATE,
            num_periods=BIGINT,
            **dict.fromkeys(self._RATES, DOUBLE),
        )
        self._table = UpsertTable(
            spark, f"{location}/table", table_schema, self.state_key
        )

    def updates(self, periods_df: DataFrame) -> DataFrame:
        return (
            periods_df.filter(all_not_null(*self.state_key, "school_date"))
            .groupBy(*self.state_key)
            .agg(
                *aliased_columns(
                    last_school_date="max(school_date)",
                    num_periods="count(*)",
                    **self._RATES,
                )
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


class SiteTardiness(StreamJob):
    """Count students with a first-period mark, and those who were tardy, per open site-day.

    Totals are updated incrementally: each batch adds only students who are newly marked or newly
    tardy. A late-arriving mark is therefore compared only with the same student's marks for that
    day, regardless of site size.
    """

    def __init__(self, spark: SparkSession, location: str, calendar: SchoolCalendar):
        super().__init__(spark, location)
        self._calendar = calendar
        key_schema = schema(site_id=BIGINT, school_date=DATE)
        log_schema = schema(key_schema, student_id=BIGINT, came_late=BOOLEAN)
        table_schema = schema(
            key_schema, num_students=BIGINT, num_tardy=BIGINT, pct_tardy=DOUBLE
        )
        self._sightings = ArrivalLog(spark, f"{location}/sightings", log_schema)
        self._table = UpsertTable(spark, f"{location}/table", table_schema, SITE_DAY)

    def updates(self, periods_df: DataFrame) -> DataFrame:
        return (
            periods_df.filter("period_order = 1 AND student_id IS NOT NULL")
            .join(
                self._calendar.lookup(self._calendar.open_days()), SITE_DAY, "left_semi"
            )
            .selectExpr(*ENROLLED_DAY, f"{TARDY} AS came_late")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        log_df = self._sightings.add(batch_df, batch_id)
        increments_df = materialize(
            semi_join(log_df, log_df.filter("is_new"), ENROLLED_DAY)
            .groupBy(ENROLLED_DAY)
            .agg(
                *aliased_columns(
                    newly_seen="min(is_new)",
                    newly_late="min(if(came_late, is_new, NULL))",
                )
            )
            .groupBy(SITE_DAY)
            .agg(
                *aliased_columns(
                    num_students="count_if(newly_seen)",
                    num_tardy="count_if(newly_late)",
                )
            )
        )
        totals_df = (
            increments_df.unionByName(
                self._table.rows_for(increments_df, batch_id).drop("pct_tardy")
            )
            .groupBy(SITE_DAY)
            .agg(
                *aliased_columns(
                    num_students="sum(num_students)", num_tardy="sum(num_tardy)"
                )
            )
            .withColumns(column_map(pct_tardy=percent("num_tardy", "num_students")))
        )
        self._table.write(totals_df, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


class AbsenceEpisodes(StreamJob):
    """Sessionize each student's absence dates into episodes with gaps of at most ``max_gap`` days.

    The default gap links Friday to Monday. Spark's session windows require a watermark, so each
    batch instead recomputes its students' episodes from their stored episodes and new absences.
    """

    def __init__(self, spark: SparkSession, location: str, max_gap: int = 3):
        super().__init__(spark, location)
        self._max_gap = max_gap
        table_schema = schema(
            student_id=BIGINT, dates=ArrayType(DATE), num_periods=BIGINT
        )
        self._table = UpsertTable(
            spark, f"{location}/table", table_schema, ["student_id"]
        )

    def updates(self, periods_df: DataFrame) -> DataFrame:
        return periods_df.filter(f"{ABSENT} AND {all_not_null(*STUDENT_DAY)}").select(
            STUDENT_DAY
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self._table.rows_for(batch_df, batch_id)
        # Episodes never split, so an episode's whole period count can go on its first date.
        exploded_df = existing_df.selectExpr(
            "*", "explode(dates) AS school_date"
        ).selectExpr(
            *STUDENT_DAY, "if(school_date = dates[0], num_periods, 0) AS num_periods"
        )
        absences_df = exploded_df.unionByName(
            batch_df.selectExpr(*STUDENT_DAY, "1L AS num_periods")
        )
        self._table.write(self._episodes(absences_df), batch_id)

    def read(self) -> DataFrame:
        return self._table.read().selectExpr(
            "student_id",
            "array_min(dates) AS first_date",
            "array_max(dates) AS last_date",
            "bigint(size(dates)) AS num_days",
            "num_periods",
        )

    def _episodes(self, absences_df: DataFrame) -> DataFrame:
        window_spec = "OVER (PARTITION BY student_id ORDER BY school_date)"
        return (
            absences_df.groupBy(STUDENT_DAY)
            .agg(*aliased_columns(num_periods="sum(num_periods)"))
            .withColumns(
                column_map(gap=f"datediff(school_date, lag(school_date) {window_spec})")
            )
            .withColumns(
                column_map(episode=f"count_if(gap > {self._max_gap:d}) {window_spec}")
            )
            .groupBy("student_id", "episode")
            .agg(
                *aliased_columns(
                    dates="sort_array(collect_list(school_date))",
                    num_periods="sum(num_periods)",
                )
            )
        )
