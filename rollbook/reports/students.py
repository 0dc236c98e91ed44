"""Student-level attendance registers and early warning reports.

Each report first aggregates its input to one row per student and date, or per mark. Window
partitions are therefore bounded by a student's school days, regardless of duplicates in the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from rollbook.config import DEFAULT_POLICY, Policy
from rollbook.functions.attendance import (
    ABSENT,
    PRESENT,
    TARDY,
    UNEXCUSED,
    percent_of_rows,
)
from rollbook.functions.dates import DateRange, academic_year
from rollbook.functions.expressions import column_map, aliased_columns, is_in
from rollbook.operators.day_facts import get_enrolments
from rollbook.operators.horizons import PERIOD_GRAIN, compute_horizon_counts
from rollbook.operators.latest import is_published
from rollbook.operators.marks import (
    all_latest,
    any_latest,
    get_latest_marks,
    filter_days_with_status,
    aggregate_marks,
)
from rollbook.operators.rates import build_rate_exprs, rate_name
from rollbook.operators.student_days import get_known_student_days, student_days
from rollbook.sources.calendar import SchoolCalendar
from rollbook.sources.schemas import STUDENT_DAY
from rollbook.sources.sizing import hint_sort_merge, hint_join_by_size
from rollbook.sources.storage import materialize_with_metrics

_WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday")

# Minimum percentage of days absent for each absence tier.
_TIER_THRESHOLDS = {"satisfactory": 0, "at_risk": 5, "chronic": 10, "severe": 20}


def register(history: DataFrame) -> DataFrame:
    """Pivot attendance to one row per site, student and week, with a status code per weekday.

    Conflicting rows are resolved in this order of precedence: T (tardy), P (present), A (absent),
    U (unknown).
    """
    precedence = f"CASE WHEN {TARDY} THEN 1 WHEN {PRESENT} THEN 2 WHEN {ABSENT} THEN 3 ELSE 4 END"
    codes = {
        name: f"elt(min(if(weekday = {index}, precedence, NULL)), 'T', 'P', 'A', 'U')"
        for index, name in enumerate(_WEEKDAYS)
    }
    return (
        history.withColumns(
            column_map(weekday="weekday(school_date)", precedence=precedence)
        )
        .filter(f"student_id IS NOT NULL AND weekday < {len(_WEEKDAYS)}")
        .groupBy(
            "site_id",
            "student_id",
            *aliased_columns(week_start="date_sub(school_date, weekday)"),
        )
        .agg(*aliased_columns(**codes))
    )


def compute_yearly_absence(
    history: DataFrame, chronic_percent: int = 10, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count absent days per student and academic year, and flag chronic absence.

    ``site_id`` is taken from the student's latest day in the year.
    """
    return (
        student_days(history, policy)
        .groupBy("student_id", "academic_year")
        .agg(
            *aliased_columns(
                site_id="max_by(site_id, school_date)",
                num_days="count(*)",
                num_absent=f"count_if({ABSENT})",
                num_unknown="count_if(is_present IS NULL)",
                pct_absent=percent_of_rows(ABSENT),
                is_chronic=f"100 * count_if({ABSENT}) >= {chronic_percent:d} * count(*)",
            )
        )
    )


def compute_absence_tiers(
    history: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the students in each absence tier per site and academic year."""
    tier_cases = " ".join(
        f"WHEN 100 * num_absent >= {min_percent} * num_days THEN '{name}'"
        for name, min_percent in reversed(_TIER_THRESHOLDS.items())
    )
    return (
        compute_yearly_absence(history, _TIER_THRESHOLDS["chronic"], policy)
        .withColumns(column_map(tier=f"CASE {tier_cases} END"))
        .groupBy("site_id", "academic_year")
        .agg(
            *aliased_columns(
                num_students="count(*)",
                **{
                    f"num_{name}": f"count_if(tier = '{name}')"
                    for name in _TIER_THRESHOLDS
                },
                pct_chronic_or_severe=percent_of_rows("is_chronic"),
            )
        )
    )


def compute_absence_across_ids(
    history: DataFrame, identities: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Run :func:`compute_yearly_absence` per person, across all of their student ids.

    ``identities`` is the output of :func:`~rollbook.audits.roster.resolve_person_ids`. A new id
    resets a student's history, which can mask chronic absence. Different students who share a
    state id remain separate rows, flagged by ``shares_state_id``.
    """
    identities, num_ids = materialize_with_metrics(identities, "count(*)")
    person_history = history.join(hint_join_by_size(identities, num_ids), "student_id")
    persons = hint_join_by_size(
        identities.filter("student_id = person_id").drop("student_id"), num_ids
    )
    return (
        compute_yearly_absence(
            person_history.withColumns(column_map(student_id="person_id")),
            policy=policy,
        )
        .withColumnRenamed("student_id", "person_id")
        .join(persons, "person_id")
    )


def classify_absence_reasons(history: DataFrame, periods: DataFrame) -> DataFrame:
    """Flag each absent day at a site as unreconciled or excused, using its latest absent marks.

    A day is unreconciled if any mark is unreconciled, and unexcused if any mark is unexcused. A
    flag is null if null values leave it undetermined, or if the day has no absent marks.
    """
    absent_days, num_days = materialize_with_metrics(
        history.filter("student_id IS NOT NULL")
        .groupBy(*STUDENT_DAY, "site_id")
        .agg(*aliased_columns(is_present="max(is_present)"))
        .filter(ABSENT)
        .drop("is_present"),
        "count(*)",
    )
    marks = get_latest_marks(
        periods.join(
            hint_join_by_size(absent_days, num_days), absent_days.columns, "left_semi"
        )
    )

    def any_mark(condition: str) -> str:
        has_no_nulls = f"count({condition}) = count(period_order)"
        return f"if(max({condition}) OR {has_no_nulls}, max({condition}), NULL)"

    return (
        absent_days.unionByName(marks.filter(ABSENT), allowMissingColumns=True)
        .groupBy(absent_days.columns)
        .agg(
            *aliased_columns(
                num_periods_absent="count(period_order)",
                is_unreconciled_absence=any_mark("is_unreconciled_absence"),
                is_excused=f"NOT {any_mark('NOT is_excused')}",
            )
        )
    )


def find_absence_streaks(
    history: DataFrame, min_days: int = 3, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find consecutive absences within an academic year. Missing dates don't break a streak."""
    window_prefix = "OVER (PARTITION BY student_id ORDER BY school_date"
    return (
        student_days(history, policy)
        .withColumns(
            column_map(
                # Gaps and islands: the running count of non-absent days is constant in a streak.
                run=f"count_if(is_present IS NOT FALSE) {window_prefix} ROWS UNBOUNDED PRECEDING)",
                is_last_day=f"lead(school_date) {window_prefix}) IS NULL",
            )
        )
        .filter(ABSENT)
        .groupBy("student_id", "academic_year", "run")
        .agg(
            *aliased_columns(
                first_date="min(school_date)",
                last_date="max(school_date)",
                num_days="count(*)",
                is_ongoing="bool_or(is_last_day)",
            )
        )
        .filter(f"num_days >= {min_days:d}")
        .drop("academic_year", "run")
    )


def find_truancy_threshold_dates(
    periods: DataFrame,
    thresholds: Sequence[int] = (3, 6, 9),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find the date and site at which a student reached each truancy threshold.

    Thresholds apply to the number of days with an unexcused mark in an academic year.
    """
    day_number = "row_number() OVER (PARTITION BY student_id, academic_year ORDER BY school_date)"
    return (
        aggregate_marks(
            filter_days_with_status(periods, UNEXCUSED),
            is_unexcused=all_latest(UNEXCUSED),
        )
        .filter("is_unexcused")
        .groupBy(STUDENT_DAY)
        .agg(
            *aliased_columns(
                site_id="min(site_id)",
                academic_year=academic_year("school_date", policy),
            )
        )
        .selectExpr(
            "student_id",
            "academic_year",
            f"bigint({day_number}) AS threshold",
            "school_date AS reached_on",
            "site_id",
        )
        .filter(is_in("threshold", thresholds))
    )


def find_skipped_classes(periods: DataFrame) -> DataFrame:
    """Find days when a student attended a period and later had an unexcused mark at that site."""
    status_flags = {
        "is_attended": any_latest(PRESENT),
        "is_unexcused": all_latest(UNEXCUSED),
    }
    attended_period = "if(is_attended, period_order, NULL)"
    day_window = "OVER (PARTITION BY student_id, school_date, site_id)"
    return (
        aggregate_marks(filter_days_with_status(periods, UNEXCUSED), **status_flags)
        .withColumns(
            column_map(
                first_attended=f"min({attended_period}) {day_window}",
                last_attended=f"max({attended_period}) {day_window}",
            )
        )
        .filter("is_unexcused AND period_order > first_attended")
        .groupBy(*STUDENT_DAY, "site_id")
        .agg(
            *aliased_columns(
                num_cut="count(*)",
                first_cut_period="min(period_order)",
                came_back="max(last_attended) > min(period_order)",
            )
        )
    )


def find_largest_presence_drops(
    periods: DataFrame,
    roster: DataFrame,
    calendar: SchoolCalendar,
    run_date: date,
    top_n: int = 10,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the ``top_n`` students per published site with the largest drop in period presence.

    The drop is the year-to-date rate minus the trailing-window rate, in percentage points.
    """
    dates = DateRange.on(run_date)
    enrolled = get_enrolments(roster, calendar, dates, policy).filter(
        is_published(policy)
    )
    rates = build_rate_exprs(PERIOD_GRAIN, "ytd", policy) | build_rate_exprs(
        PERIOD_GRAIN, "recent", policy
    )
    ytd_col, recent_col = (
        rate_name(PERIOD_GRAIN, "present", h, policy) for h in ("ytd", "recent")
    )
    drops = (
        compute_horizon_counts(periods, PERIOD_GRAIN, calendar, dates, policy)
        .select(
            "student_id",
            *aliased_columns(
                **{ytd_col: rates[ytd_col], recent_col: rates[recent_col]}
            ),
        )
        .withColumns(column_map(drop_points=f"round({ytd_col} - {recent_col}, 1)"))
        .filter("drop_points > 0")
    )
    rank = (
        "row_number() OVER (PARTITION BY site_id ORDER BY drop_points DESC, student_id)"
    )
    return (
        enrolled.select("site_id", "student_id")
        .distinct()
        .join(hint_sort_merge(drops), "student_id")
        .withColumns(column_map(place=rank))
        .filter(f"place <= {top_n:d}")
        .selectExpr(
            "site_id",
            "bigint(place) AS site_rank",
            "student_id",
            ytd_col,
            recent_col,
            "drop_points",
        )
    )


def compute_presence_trends(
    history: DataFrame, min_days: int = 10, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the least-squares slope of daily presence per student and academic year.

    Integer sums keep the slope deterministic regardless of aggregation order.
    """
    covariance = "count(*) * sum(x * y) - sum(x) * sum(y)"
    variance = "count(*) * sum(x * x) - sum(x) * sum(x)"
    scaled_slope = f"100 * 30 * try_divide({covariance}, {variance})"
    return (
        get_known_student_days(history, policy)
        .withColumns(
            column_map(x="bigint(unix_date(school_date))", y="int(is_present)")
        )
        .groupBy("student_id", "academic_year")
        .agg(
            *aliased_columns(
                num_days="count(*)",
                present_share="sum(y) / count(*)",
                points_per_30_days=f"if(abs({scaled_slope}) < 1e-9, 0, {scaled_slope})",
            )
        )
        .filter(f"num_days >= {min_days:d}")
    )
