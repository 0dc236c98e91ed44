"""Aggregate per-student row counts over three horizons ending on a given date.

``today``
    The student's rows on that date, across all sites.
``ytd``
    The student's rows up to and including that date that are labelled with its academic year.
``recent``
    The ``ytd`` rows within the trailing window of school days, using each row's site calendar.
    The window is not row-based: days can be missing or duplicated, and after a transfer the old
    site's rows expire according to the old site's calendar.

Rows are pre-aggregated before the shuffle, so downstream steps see one row per student, site, date
and academic year label regardless of input size.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from rollbook.config import DEFAULT_POLICY, Policy
from rollbook.functions.attendance import (
    DAY_STATUSES,
    PERIOD_STATUSES,
    RATED_PERIOD_STATUSES,
)
from rollbook.functions.dates import (
    ALL_DATES,
    DateRange,
    academic_year,
    academic_year_of,
)
from rollbook.functions.expressions import (
    column_map,
    all_not_null,
    literal,
    aliased_columns,
)
from rollbook.sources.calendar import SchoolCalendar
from rollbook.sources.schemas import SITE_DAY, STUDENT_DAY

_STUDENT_YEAR_WINDOW = "PARTITION BY student_id, year ORDER BY step_date"


@dataclass(frozen=True)
class Grain:
    """The granularity of attendance rows (day or period) and the counters computed for it.

    Attributes:
        unit: The unit name used in column names.
        statuses: The SQL predicates counted for ``today``, keyed by status name.
        rated: The statuses that are also counted for ``ytd`` and ``recent``.
        today_needs_label: Whether a row with the wrong academic year label is excluded from ``ytd``
            and ``recent`` even on its own date. If false, it counts on that date but not the next.
    """

    unit: str
    statuses: Mapping[str, str]
    rated: tuple[str, ...]
    today_needs_label: bool

    @property
    def counters(self) -> dict[str, str]:
        """Predicates by counter name: ``rows``, which matches every row, then the statuses."""
        return {"rows": "true", **self.statuses}

    @property
    def running(self) -> tuple[str, ...]:
        """The names of the counters accumulated for ``ytd`` and ``recent``."""
        return ("rows", *self.rated)

    @property
    def prefix(self) -> str:
        """The column prefix that distinguishes this grain's counts from another grain's."""
        return f"{self.unit}_"


DAY_GRAIN = Grain("days", DAY_STATUSES, tuple(DAY_STATUSES), today_needs_label=False)
PERIOD_GRAIN = Grain(
    "periods", PERIOD_STATUSES, RATED_PERIOD_STATUSES, today_needs_label=True
)


def get_carryover_rows(
    df: DataFrame, dates: DateRange, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the rows before ``dates`` that are labelled with an academic year in that range."""
    year_filter = f"academic_year >= {academic_year_of(dates.first, policy)}"
    if dates.last:
        year_filter += f" AND academic_year <= {academic_year_of(dates.last, policy)}"
    return df.filter(f"school_date < {literal(dates.first)} AND {year_filter}")


def compute_horizon_counts(
    df: DataFrame,
    grain: Grain,
    calendar: SchoolCalendar | None = None,
    dates: DateRange = ALL_DATES,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute counts for each ``student_id`` and ``school_date`` with rows in ``dates``.

    Output columns are ``<horizon>_<counter>``, such as ``ytd_rows`` or ``recent_present``, and
    ``<horizon>_has_today``, which flags whether ``ytd`` or ``recent`` includes a row on that date.
    ``recent`` is omitted if no calendar is given. With a calendar and a single date, this delegates
    to :func:`compute_counts_as_of`.
    """
    relevant_df = _filter_relevant_rows(df, dates, policy)
    if calendar and dates.is_single_day:
        return compute_counts_as_of(relevant_df, grain, calendar, dates.first, policy)
    if calendar and dates.first:
        relevant_df = _collapse_into_opening_balance(
            relevant_df, calendar, dates.first, policy
        )
    return _compute_running_counts(relevant_df, grain, calendar, policy).filter(
        dates.covers()
    )


def with_horizon_counts(
    facts: DataFrame,
    periods: DataFrame,
    calendar: SchoolCalendar,
    dates: DateRange = ALL_DATES,
    policy: Policy = DEFAULT_POLICY,
    other_facts: DataFrame | None = None,
    weight: str = "1L",
) -> DataFrame:
    """Add :func:`compute_horizon_counts` for both grains to distinct day ``facts`` in ``dates``.

    Count columns carry their grain's prefix and are null if the student or date is null. Facts are
    carried through the running sums as a struct alongside the student's aggregates. This avoids
    shuffling the many count columns, which compress poorly, for a join.

    Args:
        other_facts: Additional day facts that are counted but not returned.
        weight: A SQL expression for the number of rows each row of ``facts`` represents.
    """
    has_key = all_not_null(*STUDENT_DAY)
    fact_count_exprs = {
        f"{DAY_GRAIN.prefix}n_{name}": f"if({predicate}, {weight}, 0)"
        for name, predicate in DAY_GRAIN.counters.items()
    }
    counts_df = facts.filter(has_key).select(
        "student_id",
        "academic_year",
        *SITE_DAY,
        *aliased_columns(fact="struct(*)", **fact_count_exprs),
    )
    count_exprs = {}
    for grain, source_df in ((DAY_GRAIN, other_facts), (PERIOD_GRAIN, periods)):
        count_exprs |= _running_sum_exprs(grain, has_calendar=True, prefix=grain.prefix)
        if source_df is not None:
            source_df = _filter_relevant_rows(source_df, dates, policy)
            if dates.first:
                source_df = _collapse_into_opening_balance(
                    source_df, calendar, dates.first, policy
                )
            grain_counts_df = _aggregate_counts(
                source_df, grain, SITE_DAY, grain.prefix
            )
            counts_df = counts_df.unionByName(grain_counts_df, allowMissingColumns=True)
    return (
        _build_count_deltas(counts_df, calendar, policy)
        .withColumns(column_map(fact="if(is_today, fact, NULL)"))
        .select("fact", *aliased_columns(**count_exprs))
        .filter("fact IS NOT NULL")
        .selectExpr("fact.*", *count_exprs)
        .unionByName(facts.filter(f"NOT {has_key}"), allowMissingColumns=True)
    )


def compute_counts_as_of(
    df: DataFrame,
    grain: Grain,
    calendar: SchoolCalendar,
    as_of_date: date,
    policy: Policy,
) -> DataFrame:
    """Compute one date's horizons from rows through it, including students with no row that day."""
    window_df = calendar.trailing_window(as_of_date, policy.trailing_days).selectExpr(
        "*", "true AS is_near"
    )
    in_today = f"school_date = {literal(as_of_date)}"
    in_ytd = f"academic_year = {academic_year_of(as_of_date, policy)}"
    if not grain.today_needs_label:
        in_ytd = f"({in_ytd} OR {in_today})"

    count_exprs = {
        f"today_{name}": f"sum(if(in_today, n_{name}, 0))" for name in grain.counters
    }
    for horizon in ("ytd", "recent"):
        count_exprs[f"{horizon}_has_today"] = f"bool_or(in_{horizon} AND in_today)"
        for name in grain.running:
            count_exprs[f"{horizon}_{name}"] = f"sum(if(in_{horizon}, n_{name}, 0))"
    return (
        _aggregate_counts(
            _collapse_into_opening_balance(df, calendar, as_of_date, policy),
            grain,
            SITE_DAY,
        )
        .join(window_df, SITE_DAY, "left")
        .withColumns(
            column_map(
                in_today=in_today, in_ytd=in_ytd, in_recent=f"{in_ytd} AND is_near"
            )
        )
        .groupBy("student_id")
        .agg(*aliased_columns(school_date=literal(as_of_date), **count_exprs))
    )


def _filter_relevant_rows(df: DataFrame, dates: DateRange, policy: Policy) -> DataFrame:
    in_range_df = df.filter(dates.covers())
    # Use two scans instead of an OR so the first prunes by date and the second by academic year.
    return (
        in_range_df.unionByName(get_carryover_rows(df, dates, policy))
        if dates.first
        else in_range_df
    )


def _collapse_into_opening_balance(
    df: DataFrame, calendar: SchoolCalendar, start_date: date, policy: Policy
) -> DataFrame:
    """Collapse rows older than every trailing window from ``start_date`` into an opening balance.

    Their site is set to null and their date to the day before ``start_date``, so most of a year is
    shuffled as one aggregate per student. No calendar join is needed, so raw rows are not shuffled.
    """
    in_lookback = calendar.reach(start_date, policy.trailing_days).covers
    return df.withColumns(
        column_map(
            site_id=f"if({in_lookback}, site_id, NULL)",
            school_date=f"if({in_lookback}, school_date, {literal(start_date - timedelta(days=1))})",
        )
    )


def _aggregate_counts(
    df: DataFrame, grain: Grain, group_cols: list[str], prefix: str = ""
) -> DataFrame:
    count_exprs = {
        f"{prefix}n_{name}": f"count_if({predicate})"
        for name, predicate in grain.counters.items()
    }
    return (
        df.filter("student_id IS NOT NULL")
        .groupBy("student_id", "academic_year", *group_cols)
        .agg(*aliased_columns(**count_exprs))
    )


def _compute_running_counts(
    df: DataFrame, grain: Grain, calendar: SchoolCalendar | None, policy: Policy
) -> DataFrame:
    """Compute all horizons for every date as running sums of count deltas.

    Each aggregate is added on its own date and subtracted on the date it leaves the trailing
    window. This takes two deltas per aggregate for any window length, and one sort per student.
    """
    counts_df = _aggregate_counts(df, grain, SITE_DAY if calendar else ["school_date"])
    count_exprs = _running_sum_exprs(grain, has_calendar=calendar is not None)
    is_last_for_date = (
        f"lead(step_date) OVER ({_STUDENT_YEAR_WINDOW}) IS DISTINCT FROM step_date"
    )
    return (
        _build_count_deltas(counts_df, calendar, policy)
        .select(
            "student_id",
            "year",
            "step_date",
            *aliased_columns(ends_date=is_last_for_date, **count_exprs),
        )
        .filter("ends_date AND today_rows > 0")
        .drop("ends_date")
        .withColumnRenamed("step_date", "school_date")
    )


def _running_sum_exprs(
    grain: Grain, has_calendar: bool, prefix: str = ""
) -> dict[str, str]:
    """Build window expressions that sum deltas into a grain's counts through each ``step_date``."""
    cumulative_window = f"OVER ({_STUDENT_YEAR_WINDOW} RANGE UNBOUNDED PRECEDING)"
    same_date_window = f"OVER ({_STUDENT_YEAR_WINDOW} RANGE CURRENT ROW)"
    is_counted_today = (
        "is_today AND is_labelled" if grain.today_needs_label else "is_today"
    )
    is_counted_today += f" AND {prefix}n_rows > 0"
    # The multiplier applied to a delta's counts in each horizon.
    weights = {"ytd": "int(is_own_date)"} | ({"recent": "step"} if has_calendar else {})

    count_exprs = {
        f"today_{name}": f"sum(if(is_today, {prefix}n_{name}, 0)) {same_date_window}"
        for name in grain.counters
    }
    for horizon, weight in weights.items():
        count_exprs[f"{horizon}_has_today"] = (
            f"max({is_counted_today} AND {weight} = 1) {same_date_window}"
        )
        for name in grain.running:
            delta = f"{weight} * {prefix}n_{name}"
            total = f"sum(if(is_labelled, {delta}, 0)) {cumulative_window}"
            if not grain.today_needs_label:
                total += f" + sum(if(is_today AND NOT is_labelled, {delta}, 0)) {same_date_window}"
            count_exprs[f"{horizon}_{name}"] = total
    return {f"{prefix}{name}": expr for name, expr in count_exprs.items()}


def _build_count_deltas(
    counts_df: DataFrame, calendar: SchoolCalendar | None, policy: Policy
) -> DataFrame:
    """Explode aggregated counts into one delta per ``year`` and ``step_date`` they affect.

    An aggregate labelled with a later academic year is emitted for two years: its date's year, to
    count for ``today``, and its label's year, to count for ``ytd`` and ``recent``.
    """
    counts_df = counts_df.repartition("student_id")
    if calendar:
        steps_df = calendar.lookup(calendar.trailing_steps(policy.trailing_days))
        default_steps = "array(named_struct('step_date', school_date, 'step', 0))"
        counts_df = counts_df.join(steps_df, SITE_DAY, "left").selectExpr(
            "*", f"inline(coalesce(steps, {default_steps}))"
        )
    else:
        counts_df = counts_df.withColumns(column_map(step_date="school_date"))
    years = "if(academic_year > date_year, array(date_year, academic_year), array(date_year))"
    return (
        counts_df.withColumns(
            column_map(date_year=academic_year("school_date", policy))
        )
        .selectExpr("*", f"explode({years}) AS year")
        .withColumns(
            column_map(
                is_own_date="step_date = school_date",
                is_today="step_date = school_date AND year = date_year",
                is_labelled="year <=> academic_year",
            )
        )
    )
