"""Entry points for running the reports on a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.audits.roster import resolve_person_ids
from rollbook.config import REPORT_DATE, RUN_DATE
from rollbook.reports import enrolment, sites, sketches, students
from rollbook.session import tuned
from rollbook.sources.inputs import HISTORY, PERIODS, ROSTER, read_calendar, read_feeds
from rollbook.sources.storage import create_scratch_folder


@tuned
def site_daily_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily attendance and tardiness metrics for each site."""
    return sites.compute_daily_metrics(HISTORY.read(spark, data_dir))


@tuned
def monthly_attendance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average daily attendance by site and month, with totals per site and year."""
    return sites.compute_average_daily_attendance(HISTORY.read(spark, data_dir))


@tuned
def expeditions_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's attendance on expedition days and regular days."""
    return sites.compare_expedition_days(HISTORY.read(spark, data_dir))


@tuned
def period_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each site's absence and tardiness by weekday and class period."""
    return sites.compute_period_profile(PERIODS.read(spark, data_dir))


@tuned
def unreconciled_absence_aging(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each site's backlog of unreconciled absences, by age in school weeks."""
    calendar = read_calendar(spark, data_dir)
    return sites.compute_unreconciled_backlog(
        PERIODS.read(spark, data_dir), calendar, report_date
    )


@tuned
def site_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an absence anomaly score per site-day, to help detect outbreaks and broken feeds."""
    return sites.compute_absence_anomalies(HISTORY.read(spark, data_dir))


@tuned
def presence_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's monthly attendance under every presence rule, for a fair comparison."""
    return sites.compare_presence_rules(read_feeds(spark, data_dir))


@tuned
def weekly_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the attendance register: a row per student, site and week, with a code per weekday."""
    return students.register(HISTORY.read(spark, data_dir))


@tuned
def chronic_absence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify students who missed at least 10% of their enrolled days in an academic year."""
    return students.compute_yearly_absence(HISTORY.read(spark, data_dir))


@tuned
def attendance_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each site's students by absence tier, from satisfactory to severe, to plan support."""
    return students.compute_absence_tiers(HISTORY.read(spark, data_dir))


@tuned
def identity_merged_absence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly absence for students with linked IDs, merging their successive IDs."""
    identities = resolve_person_ids(ROSTER.read(spark, data_dir))
    return students.compute_absence_across_ids(
        HISTORY.read(spark, data_dir), identities
    )


@tuned
def day_absence_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each absent day is excused or unreconciled; the load does not populate this."""
    return students.classify_absence_reasons(
        HISTORY.read(spark, data_dir), PERIODS.read(spark, data_dir)
    )


@tuned
def absence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each student's absence streaks of three or more consecutive recorded school days."""
    return students.find_absence_streaks(HISTORY.read(spark, data_dir))


@tuned
def truancy_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates each student reached 3, 6 and 9 days with an unexcused absence in a year."""
    return students.find_truancy_threshold_dates(PERIODS.read(spark, data_dir))


@tuned
def class_cutting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a student attended class and then missed later periods without excuse."""
    return students.find_skipped_classes(PERIODS.read(spark, data_dir))


@tuned
def attendance_drop_watchlist(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the ten students per site with the largest drop in attendance.

    The drop compares a student's last five school days with their rate for the year.
    """
    periods = PERIODS.read(spark, data_dir)
    roster = ROSTER.read(spark, data_dir)
    return students.find_largest_presence_drops(
        periods, roster, read_calendar(spark, data_dir), run_date
    )


@tuned
def student_attendance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's daily presence trend, which reveals declines masked by yearly rates."""
    return students.compute_presence_trends(HISTORY.read(spark, data_dir))


@tuned
def enrolment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily roster snapshots into spells of continuous enrolment at a site."""
    return enrolment.compute_enrolment_spells(
        ROSTER.read(spark, data_dir), read_calendar(spark, data_dir)
    )


@tuned
def student_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers between sites, with attendance in the four weeks before and after."""
    return enrolment.find_transfers(
        ROSTER.read(spark, data_dir), HISTORY.read(spark, data_dir)
    )


@tuned
def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of student period attendance rates per site and year, and network-wide."""
    return sketches.compute_rate_quantiles(PERIODS.read(spark, data_dir))


@tuned
def approx_distinct_absentees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct students who missed class by site, month and overall from daily sketches."""
    sketch_store = sketches.AbsenteeSketchStore(
        spark, create_scratch_folder(spark, "absentees")
    )
    sketch_store.refresh(PERIODS.read(spark, data_dir))
    return sketch_store.totals()
