"""Validate period marks against the calendar and roster, and for internal consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.config import DEFAULT_POLICY, Policy
from rollbook.functions.dates import academic_year
from rollbook.functions.expressions import all_not_null, aliased_columns
from rollbook.operators.marks import HAS_MARK_KEY
from rollbook.sources.calendar import SchoolCalendar
from rollbook.sources.schemas import ENROLLED_DAY, SITE_DAY
from rollbook.sources.sizing import materialize_for_join


def with_failure_reason(
    periods: DataFrame,
    calendar: SchoolCalendar,
    roster: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Add a ``reason`` column with each period row's first failed check, or null if all pass."""
    failure_conditions = {
        "null_key": f"NOT {HAS_MARK_KEY}",
        "closed_day": "is_open IS NULL",
        "not_enrolled": "NOT is_enrolled",
        "wrong_year": f"NOT academic_year <=> {academic_year('school_date', policy)}",
        "loaded_early": "as_of < school_date",
        "no_mark": "is_present IS NULL",
        "tardy_while_absent": "NOT is_present AND is_tardy",
    }
    when_clauses = " ".join(
        f"WHEN {predicate} THEN '{reason}'"
        for reason, predicate in failure_conditions.items()
    )
    open_days_df = calendar.open_days().selectExpr("*", "true AS is_open")
    return (
        periods.join(
            materialize_for_join(_find_unenrolled_days(periods, roster)),
            ENROLLED_DAY,
            "left",
        )
        .join(calendar.lookup(open_days_df), SITE_DAY, "left")
        .selectExpr(*periods.columns, f"CASE {when_clauses} END AS reason")
    )


def _find_unenrolled_days(periods: DataFrame, roster: DataFrame) -> DataFrame:
    """Find student-site-days with marks but no roster row, a much smaller set than the matches."""
    marked_days_df = periods.selectExpr(*ENROLLED_DAY, "false AS is_enrolled")
    return (
        marked_days_df.unionByName(
            roster.selectExpr(*ENROLLED_DAY, "true AS is_enrolled")
        )
        .filter(all_not_null(*ENROLLED_DAY))
        .groupBy(ENROLLED_DAY)
        .agg(*aliased_columns(is_enrolled="max(is_enrolled)"))
        .filter("NOT is_enrolled")
    )
