"""Audit queries that run against a data directory."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rollbook.audits import history, inputs, roster
from rollbook.config import DEFAULT_POLICY, REPORT_DATE, RUN_DATE
from rollbook.functions.dates import DateRange
from rollbook.session import tuned
from rollbook.sources.inputs import (
    CALENDAR,
    HISTORY,
    PERIODS,
    ROSTER,
    Inputs,
    feed_table,
    read_calendar,
    read_feeds,
)


@tuned
def input_grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each input table against the grain that the load assumes but does not enforce."""
    tables = [
        CALENDAR,
        ROSTER,
        PERIODS,
        *map(feed_table, DEFAULT_POLICY.states),
        HISTORY,
    ]
    audits = [
        inputs.audit_table_grain(t.name, t.read(spark, data_dir), t.key) for t in tables
    ]
    return reduce(DataFrame.unionByName, audits)


@tuned
def academic_year_mislabels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with the wrong academic year, which year-to-date rates silently exclude."""
    tables = {
        table.name: table.read(spark, data_dir) for table in (ROSTER, PERIODS, HISTORY)
    }
    return inputs.count_academic_year_mismatches(tables)


@tuned
def feed_date_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows that the load drops because their date cannot be parsed."""
    return inputs.count_unparseable_dates(read_feeds(spark, data_dir))


@tuned
def late_rows_impact(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find students whose year-to-date period rate would pick up late-arriving marks on a rerun."""
    return inputs.compute_late_mark_impact(PERIODS.read(spark, data_dir), run_date)


@tuned
def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival lag of each site's period marks to size the rerun lookback window."""
    return inputs.compute_arrival_lag(PERIODS.read(spark, data_dir))


@tuned
def roster_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feeds with the roster to find missing, unexpected or ambiguous feed records."""
    return roster.find_feed_mismatches(
        ROSTER.read(spark, data_dir),
        read_feeds(spark, data_dir),
        read_calendar(spark, data_dir),
    )


@tuned
def dual_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students enrolled at two sites on the same dates, whose days the load double-counts."""
    return roster.find_overlapping_enrolments(ROSTER.read(spark, data_dir))


@tuned
def student_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster student ids linked directly or transitively by a shared state id."""
    return roster.build_identity_clusters(ROSTER.read(spark, data_dir))


@tuned
def site_freshness(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each site's latest loaded date and the lag of its published data in school days."""
    calendar = read_calendar(spark, data_dir)
    return history.compute_site_freshness(
        HISTORY.read(spark, data_dir), calendar, report_date
    )


@tuned
def history_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find student-days where history differs from the current sources, to decide what to rerun."""
    return history.detect_source_drift(
        Inputs.read(spark, data_dir), HISTORY.read(spark, data_dir)
    )


@tuned
def history_missed_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stored site-days by the percentage of marks added or corrected since their last load."""
    return history.find_marks_changed_since_load(
        HISTORY.read(spark, data_dir), PERIODS.read(spark, data_dir)
    )


@tuned
def history_load_audit(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Check past site-days for missing, duplicated, incomplete or unexpected loads."""
    return history.audit_load_completeness(
        HISTORY.read(spark, data_dir),
        ROSTER.read(spark, data_dir),
        read_calendar(spark, data_dir),
        DateRange(last=run_date - timedelta(days=1)),
    )


@tuned
def day_period_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare official daily presence with teachers' period marks for each site."""
    periods = PERIODS.read(spark, data_dir)
    return history.compare_presence_with_marks(HISTORY.read(spark, data_dir), periods)


@tuned
def attendance_audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 2022, per_stratum: int = 30
) -> DataFrame:
    """Return a reproducible audit sample of days reported as present, per site and month."""
    return history.sample_present_days(HISTORY.read(spark, data_dir), seed, per_stratum)
