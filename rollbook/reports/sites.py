"""Site-level and state-level attendance reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from rollbook.config import DEFAULT_POLICY, Policy
from rollbook.functions.attendance import (
    ABSENT,
    PRESENT,
    TARDY,
    UNRECONCILED,
    percent,
    percent_of_rows,
)
from rollbook.functions.dates import DateRange, academic_year, iso_weekday, month_start
from rollbook.functions.expressions import column_map, all_not_null, aliased_columns
from rollbook.operators.marks import (
    any_latest,
    filter_days_with_status,
    aggregate_marks,
)
from rollbook.sources.calendar import SchoolCalendar
from rollbook.sources.schemas import ENROLLED_DAY, SITE_DAY
from rollbook.sources.sizing import materialize_for_join
from rollbook.sources.storage import materialize

_SCHOOL_DAYS_PER_WEEK = 5


def compute_daily_metrics(history: DataFrame) -> DataFrame:
    """Compute attendance counts and rates per site-day.

    As in the load, the denominator includes every row, so unknown attendance lowers the rates.
    """
    return history.groupBy(SITE_DAY).agg(
        *aliased_columns(
            num_rows="count(*)",
            num_present=f"count_if({PRESENT})",
            num_absent=f"count_if({ABSENT})",
            num_unknown="count_if(is_present IS NULL)",
            num_tardy=f"count_if({TARDY})",
            pct_present=percent_of_rows(PRESENT),
            pct_tardy=percent_of_rows(TARDY),
        )
    )


def compute_average_daily_attendance(
    history: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute official average daily attendance by site-month, site-year and academic year.

    Includes only reportable students in the regular year, deduplicated by student, site and date.
    Totals are rolled up from site-day aggregates, so the extra levels add almost no cost.
    """
    site_days = (
        history.filter("student_id IS NOT NULL AND include_student AND is_regular_year")
        .groupBy(ENROLLED_DAY)
        .agg(*aliased_columns(is_present="max(is_present)"))
        .groupBy(SITE_DAY)
        .agg(*aliased_columns(enrolled="count(*)", present="count_if(is_present)"))
        .withColumns(
            column_map(
                academic_year=academic_year("school_date", policy),
                month_start=month_start(),
            )
        )
    )
    keys = ["academic_year", "site_id", "month_start"]
    level = """CASE
        WHEN grouping(site_id) = 1 THEN 'year'
        WHEN grouping(month_start) = 1 THEN 'site_year'
        ELSE 'site_month'
    END"""
    metrics = {
        "num_dates": "count(DISTINCT school_date)",
        "num_enrolled_days": "sum(enrolled)",
        "num_present_days": "sum(present)",
        "average_daily_attendance": "sum(present) / count(DISTINCT school_date)",
        "pct_present": percent("sum(present)", "sum(enrolled)"),
    }
    return (
        site_days.groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(*aliased_columns(report_level=level, **metrics))
        .selectExpr("report_level", *keys, *metrics)
    )


def compare_expedition_days(
    history: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare presence and tardiness on expedition and ordinary days by site and academic year."""
    day_types = {"expeditions": "is_expeditions", "ordinary": "NOT is_expeditions"}
    counts = {
        f"num_{day_type}": f"count_if({condition})"
        for day_type, condition in day_types.items()
    }
    rates = {
        f"pct_{name}_{day_type}": percent_of_rows(status, among=condition)
        for name, status in (("present", PRESENT), ("tardy", TARDY))
        for day_type, condition in day_types.items()
    }
    return (
        history.filter("is_expeditions IS NOT NULL")
        .withColumns(column_map(academic_year=academic_year("school_date", policy)))
        .groupBy("site_id", "academic_year")
        .agg(*aliased_columns(**counts, **rates))
    )


def compute_period_profile(periods: DataFrame) -> DataFrame:
    """Compute absence and tardy rates by site, weekday and period, ranked by absence per site."""
    rank = "bigint(rank() OVER (PARTITION BY site_id ORDER BY pct_absent DESC))"
    return (
        periods.filter(all_not_null(*SITE_DAY, "period_order"))
        .groupBy("site_id", *aliased_columns(iso_weekday=iso_weekday()), "period_order")
        .agg(
            *aliased_columns(
                num_periods="count(*)",
                pct_absent=percent_of_rows(ABSENT),
                pct_present_tardy=percent_of_rows(TARDY),
            )
        )
        .withColumns(column_map(absence_rank=rank))
    )


def compute_unreconciled_backlog(
    periods: DataFrame, calendar: SchoolCalendar, report_date: date
) -> DataFrame:
    """Count absences that are still unreconciled, by site and age in school weeks."""
    periods_to_date = periods.filter(DateRange(last=report_date).covers())
    unreconciled = materialize(
        aggregate_marks(
            filter_days_with_status(periods_to_date, UNRECONCILED),
            is_unsettled=any_latest(UNRECONCILED),
        )
        .filter("is_unsettled")
        .groupBy(ENROLLED_DAY)
        .agg(*aliased_columns(num_marks="count(*)"))
    )
    ages = materialize_for_join(calendar.school_days_since(unreconciled, report_date))
    return (
        unreconciled.join(ages, SITE_DAY)
        .groupBy(
            "site_id",
            *aliased_columns(
                age_weeks=f"school_days_since DIV {_SCHOOL_DAYS_PER_WEEK}"
            ),
        )
        .agg(
            *aliased_columns(
                num_marks="sum(num_marks)",
                num_students="count(DISTINCT student_id)",
                oldest_date="min(school_date)",
            )
        )
    )


def compute_absence_anomalies(history: DataFrame, baseline_days: int = 20) -> DataFrame:
    """Compute the z-score of each site-day's absence rate against the site's rolling baseline.

    The baseline is null until the site has ``baseline_days`` preceding days. The z-score is null
    if the baseline is null or has zero variance.
    """
    window = f"""OVER (PARTITION BY site_id ORDER BY school_date
        ROWS BETWEEN {baseline_days:d} PRECEDING AND 1 PRECEDING)"""
    has_baseline = f"count(*) {window} = {baseline_days:d}"
    has_variance = f"min(absent_share) {window} < max(absent_share) {window}"
    deviation = "absent_share - baseline_share"
    z_score = f"try_divide(if(abs({deviation}) < 1e-12, 0, {deviation}), spread)"
    return (
        history.filter("is_present IS NOT NULL")
        .groupBy(SITE_DAY)
        .agg(*aliased_columns(absent_share=f"count_if({ABSENT}) / count(*)"))
        .withColumns(
            column_map(
                baseline_share=f"if({has_baseline}, avg(absent_share) {window}, NULL)",
                spread=f"if({has_variance}, stddev_samp(absent_share) {window}, NULL)",
            )
        )
        .withColumns(column_map(z_score=z_score))
        .drop("spread")
    )


def compare_presence_rules(
    feeds: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each state's monthly attendance under every state's rule and count disagreements."""
    rules = {state: f"({rule})" for state, rule in policy.presence_rules.items()}
    rates = {
        f"pct_present_{s.lower()}_rule": percent_of_rows(rule)
        for s, rule in rules.items()
    }
    rules_disagree = (
        f"({' OR '.join(rules.values())}) AND NOT ({' AND '.join(rules.values())})"
    )
    return (
        feeds.filter("school_date IS NOT NULL")
        .groupBy("state", *aliased_columns(month_start=month_start()))
        .agg(
            *aliased_columns(
                num_rows="count(*)", **rates, num_disagree=f"count_if({rules_disagree})"
            )
        )
    )
