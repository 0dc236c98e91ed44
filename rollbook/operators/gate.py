"""Readiness checks that decide whether to load a date, skip it or wait for period marks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.config import DEFAULT_POLICY, Policy
from rollbook.functions.dates import ALL_DATES, DateRange, academic_year, iso_weekday
from rollbook.functions.expressions import column_map, aliased_columns, is_in
from rollbook.sources.calendar import SchoolCalendar
from rollbook.sources.schemas import SITE_DAY
from rollbook.sources.storage import materialize

RUN = "run"
WAIT = "wait"
WEEKEND = "weekend"
OUT_OF_YEAR = "out_of_year"


def classify_run_dates(
    calendar: SchoolCalendar,
    periods: DataFrame,
    dates: DateRange = ALL_DATES,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return a ``decision`` for each ``run_date`` in ``dates`` within the calendar's date range.

    The first matching rule applies: ``out_of_year`` before the first or after the last open date of
    the academic year; ``weekend`` on skipped weekdays, even if a site is open; ``wait`` if sites
    are open but no marks have arrived; otherwise ``run``. Holidays are run so that the load removes
    stale rows for a day that was closed retroactively.
    """
    date_bounds = calendar.rows.agg(
        *aliased_columns(first="min(school_date)", last="max(school_date)")
    )
    open_site_counts = (
        calendar.open_days()
        .groupBy("school_date")
        .agg(*aliased_columns(sites="count(*)"))
    )
    mark_counts = (
        periods.filter(dates.covers())
        .groupBy("school_date")
        .agg(*aliased_columns(marks="count(*)"))
    )

    open_date = "if(num_open_sites > 0, run_date, NULL)"
    year_window = "OVER (PARTITION BY academic_year)"
    decision_expr = f"""CASE
        WHEN (run_date BETWEEN min({open_date}) {year_window} AND max({open_date}) {year_window})
            IS NOT TRUE THEN '{OUT_OF_YEAR}'
        WHEN {is_in(iso_weekday("run_date"), policy.skipped_weekdays)} THEN '{WEEKEND}'
        WHEN num_open_sites > 0 AND num_period_rows = 0 THEN '{WAIT}'
        ELSE '{RUN}'
    END"""
    return (
        date_bounds.selectExpr("explode(sequence(first, last)) AS school_date")
        .join(open_site_counts, "school_date", "left")
        .join(mark_counts, "school_date", "left")
        .select(
            *aliased_columns(
                run_date="school_date",
                academic_year=academic_year("school_date", policy),
                num_open_sites="coalesce(sites, 0)",
                num_period_rows="coalesce(marks, 0)",
            )
        )
        .withColumns(column_map(decision=decision_expr))
        .filter(dates.covers("run_date"))
    )


def find_site_days_without_marks(
    calendar: SchoolCalendar,
    periods: DataFrame,
    roster: DataFrame,
    dates: DateRange = ALL_DATES,
) -> DataFrame:
    """Return the open site-days that have no period marks, with their enrolled student counts."""
    marked_site_days = periods.filter(dates.covers()).select(SITE_DAY).distinct()
    missing_site_days = materialize(
        calendar.open_days(dates).join(marked_site_days, SITE_DAY, "left_anti")
    )
    enrolment_counts = (
        roster.filter(dates.covers())
        .join(calendar.lookup(missing_site_days, dates), SITE_DAY, "left_semi")
        .groupBy(SITE_DAY)
        .agg(*aliased_columns(num_enrolled="count(DISTINCT student_id)"))
    )
    return missing_site_days.join(enrolment_counts, SITE_DAY, "left").fillna(
        {"num_enrolled": 0}
    )
