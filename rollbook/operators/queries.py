"""Entry points for running the snapshot and its individual steps against a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.config import CLOCK_DATE, REPORT_DATE, RUN_DATE
from rollbook.functions.dates import DateRange
from rollbook.operators import day_facts as facts
from rollbook.operators import gate, rates, snapshot
from rollbook.operators.horizons import DAY_GRAIN, PERIOD_GRAIN
from rollbook.session import tuned
from rollbook.sources.inputs import (
    HISTORY,
    PERIODS,
    ROSTER,
    Inputs,
    read_calendar,
    read_feeds,
)


@tuned
def daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    clock_date: date = CLOCK_DATE,
) -> DataFrame:
    """Build a day's attendance per enrolled student, with period counts, YTD and trailing rates."""
    history = HISTORY.read(spark, data_dir)
    return snapshot.build_snapshot(
        Inputs.read(spark, data_dir), history, run_date, clock_date
    )


@tuned
def run_date_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each calendar date by whether its load runs, is skipped or waits for marks."""
    return gate.classify_run_dates(
        read_calendar(spark, data_dir), PERIODS.read(spark, data_dir)
    )


@tuned
def missing_period_data(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Report open site-days with no period marks and the students affected by each."""
    return gate.find_site_days_without_marks(
        read_calendar(spark, data_dir),
        PERIODS.read(spark, data_dir),
        ROSTER.read(spark, data_dir),
        DateRange(last=report_date),
    )


@tuned
def school_day_index(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each site-day's academic year, day number in that year and offset from the run date."""
    index_df = read_calendar(spark, data_dir).day_index(run_date)
    return index_df.withColumnRenamed("school_date", "calendar_date").drop("ordinal")


@tuned
def feed_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all state feeds into one typed table, applying each state's presence rule."""
    return facts.derive_reported_presence(read_feeds(spark, data_dir))


@tuned
def enrolled_at_open_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students enrolled at an open site on each date, with an expeditions day flag."""
    columns = (
        "state",
        "school_date",
        "student_id",
        "site_id",
        "include_student",
        "is_expeditions",
    )
    enrolments_df = facts.get_enrolments(
        ROSTER.read(spark, data_dir), read_calendar(spark, data_dir)
    )
    return enrolments_df.selectExpr(*columns).distinct()


@tuned
def first_period_tardy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct first-period marks, which determine if a student was late to school."""
    calendar = read_calendar(spark, data_dir)
    return facts.get_first_period_marks(
        PERIODS.read(spark, data_dir), calendar
    ).distinct()


@tuned
def day_facts(
    spark: SparkSession,
    data_dir: str,
    first_date: date = RUN_DATE,
    clock_date: date = CLOCK_DATE,
) -> DataFrame:
    """Build the twelve day fact columns, plus ``state``, for every date from ``first_date`` on."""
    return facts.build_day_facts(
        Inputs.read(spark, data_dir), DateRange(first=first_date), clock_date
    )


@tuned
def day_facts_ytd(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    clock_date: date = CLOCK_DATE,
) -> DataFrame:
    """Return YTD day facts, computing the run date and reading earlier dates from history."""
    history = HISTORY.read(spark, data_dir)
    return snapshot.get_ytd_facts(
        Inputs.read(spark, data_dir), history, run_date, clock_date
    )


@tuned
def period_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count present, absent and tardy class periods per student and date."""
    return rates.period_counts(PERIODS.read(spark, data_dir))


@tuned
def day_rates_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date rates of days present and tardy per student and stored date."""
    return rates.compute_ytd_rates(HISTORY.read(spark, data_dir), DAY_GRAIN)


@tuned
def day_rates_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing five-school-day present and tardy rates per student and stored date."""
    calendar = read_calendar(spark, data_dir)
    return rates.compute_trailing_rates(
        HISTORY.read(spark, data_dir), DAY_GRAIN, calendar
    )


@tuned
def period_rates_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five year-to-date period rates per student and date."""
    return rates.compute_ytd_rates(PERIODS.read(spark, data_dir), PERIOD_GRAIN)


@tuned
def period_rates_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five period rates over the trailing five school days per student and date."""
    calendar = read_calendar(spark, data_dir)
    return rates.compute_trailing_rates(
        PERIODS.read(spark, data_dir), PERIOD_GRAIN, calendar
    )


@tuned
def period_ytd_listing(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """List period mark deliveries in load order, with each student's year-to-date totals."""
    return rates.list_deliveries(PERIODS.read(spark, data_dir), run_date)
