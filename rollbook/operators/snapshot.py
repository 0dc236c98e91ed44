"""Build snapshots of day facts with period counts and rates, for one or more dates."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from rollbook.config import DEFAULT_POLICY, Policy
from rollbook.functions.attendance import percent
from rollbook.functions.dates import ALL_DATES, DateRange
from rollbook.functions.expressions import column_map, aliased_columns, is_in
from rollbook.operators.day_facts import build_day_facts
from rollbook.operators.horizons import (
    DAY_GRAIN,
    PERIOD_GRAIN,
    get_carryover_rows,
    compute_counts_as_of,
    compute_horizon_counts,
    with_horizon_counts,
)
from rollbook.operators.rates import PERIOD_COUNT_NAMES, build_rate_exprs, rate_name
from rollbook.sources.calendar import SchoolCalendar
from rollbook.sources.inputs import Inputs
from rollbook.sources.schemas import DAY_FACTS, STUDENT_DAY, snapshot_schema
from rollbook.sources.sizing import hint_sort_merge
from rollbook.sources.storage import materialize

_HORIZONS = ("ytd", "recent")
# Duplicate rows are regenerated in batches of this size to bound the size of the exploded array.
_COPIES_PER_RUN = 10_000


def build_snapshot(
    inputs: Inputs, history: DataFrame, run_date: date, clock_date: date | None = None
) -> DataFrame:
    """Build the snapshot for ``run_date``, ordered by site and student."""
    return snapshots(inputs, history, [run_date], clock_date).orderBy(
        asc_nulls_last("site_id"), asc_nulls_last("student_id")
    )


def snapshots(
    inputs: Inputs,
    history: DataFrame,
    run_dates: Collection[date],
    clock_date: date | None = None,
    starts: DataFrame | None = None,
) -> DataFrame:
    """Build the rows that loading ``run_dates`` sequentially in ascending order would write.

    Each load reads only the day facts written by earlier loads, and those do not depend on history.
    Facts for all dates are therefore computed at once and used in place of those dates' stored
    rows. Day rates reflect history as it was stored, while period rates are always recomputed.

    ``starts`` is a join-ready DataFrame with one ``start_date`` per ``student_id``. If given, it
    restricts the load to those students, each from their own start date onward.
    """
    calendar, policy = inputs.calendar, inputs.policy
    date_range = DateRange(min(run_dates), max(run_dates))
    load_filter = is_in("school_date", sorted(run_dates))
    stored_df = history.selectExpr(*DAY_FACTS.names)
    if starts is not None:
        inputs = inputs.of_students(starts)
    facts = build_day_facts(inputs, date_range, clock_date)
    if starts is not None:
        facts = facts.join(starts, "student_id")
        stored_df = stored_df.join(starts, "student_id")
        load_filter = f"({load_filter} AND school_date >= start_date)"
    facts = _with_same_day_counts(facts.filter(load_filter))
    stored_df = stored_df.filter(f"NOT {load_filter}")

    if date_range.is_single_day:
        carryover_df = get_carryover_rows(stored_df, date_range, policy)
        day_counts_df = compute_counts_as_of(
            carryover_df, DAY_GRAIN, calendar, date_range.first, policy
        )
        period_counts_df = compute_horizon_counts(
            inputs.periods, PERIOD_GRAIN, calendar, date_range, policy
        )
        prior_counts_df = day_counts_df.select(
            *STUDENT_DAY, *aliased_columns(**_prior_count_exprs())
        )
        metrics_df = period_counts_df.select(
            *STUDENT_DAY, *aliased_columns(**_period_metric_exprs(policy))
        )
        enriched_df = facts.join(hint_sort_merge(prior_counts_df), STUDENT_DAY, "left")
        enriched_df = enriched_df.join(hint_sort_merge(metrics_df), STUDENT_DAY, "left")
    else:
        enriched_df = with_horizon_counts(
            materialize(facts),
            inputs.periods,
            calendar,
            date_range,
            policy,
            other_facts=stored_df,
        )
        derived_exprs = _prior_count_exprs(DAY_GRAIN.prefix) | _period_metric_exprs(
            policy, PERIOD_GRAIN.prefix
        )
        enriched_df = enriched_df.withColumns(column_map(**derived_exprs))
    snapshot_df = enriched_df.withColumns(column_map(**_day_rate_exprs(policy)))
    return snapshot_df.selectExpr(*snapshot_schema(policy).names)


def with_recomputed_metrics(
    history: DataFrame,
    periods: DataFrame,
    calendar: SchoolCalendar,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Recompute the student-day metrics for every history row, leaving its day facts unchanged."""
    facts = history.groupBy(DAY_FACTS.names).agg(*aliased_columns(copies="count(*)"))
    metric_exprs = _period_metric_exprs(policy, PERIOD_GRAIN.prefix)
    for horizon in _HORIZONS:
        metric_exprs |= build_rate_exprs(DAY_GRAIN, horizon, policy, DAY_GRAIN.prefix)
    return (
        with_horizon_counts(
            facts, periods, calendar, ALL_DATES, policy, weight="copies"
        )
        .withColumns(column_map(**metric_exprs))
        .selectExpr(
            "*", f"explode(sequence(copies, 1L, -{_COPIES_PER_RUN}L)) AS copies_left"
        )
        .selectExpr(
            "*", f"explode(array_repeat(0, int(least(copies_left, {_COPIES_PER_RUN}))))"
        )
        .selectExpr(*snapshot_schema(policy).names)
    )


def get_ytd_facts(
    inputs: Inputs, history: DataFrame, run_date: date, clock_date: date | None = None
) -> DataFrame:
    """Return the inputs to day rates: new facts for ``run_date`` plus the year's earlier history."""
    date_range = DateRange.on(run_date)
    stored_df = get_carryover_rows(
        history.selectExpr(*DAY_FACTS.names), date_range, inputs.policy
    )
    return (
        build_day_facts(inputs, date_range, clock_date)
        .drop("state")
        .unionByName(stored_df)
    )


def _with_same_day_counts(facts: DataFrame) -> DataFrame:
    """Add counts of the facts with the same student, date and state to each row.

    States report separately. For a student enrolled in two states, each state's rates include only
    its own facts for the current date, but both states' facts for all earlier dates.
    """
    state_window = f"OVER (PARTITION BY {', '.join(STUDENT_DAY)}, state)"
    count_exprs = {
        f"own_{name}": f"count_if({predicate}) {state_window}"
        for name, predicate in DAY_GRAIN.counters.items()
    }
    return facts.withColumns(column_map(**count_exprs))


def _prior_count_exprs(prefix: str = "") -> dict[str, str]:
    return {
        f"earlier_{horizon}_{name}": f"{prefix}{horizon}_{name} - {prefix}today_{name}"
        for horizon in _HORIZONS
        for name in DAY_GRAIN.running
    }


def _day_rate_exprs(policy: Policy) -> dict[str, str]:
    def build_total_expr(horizon: str, name: str) -> str:
        return f"own_{name} + coalesce(earlier_{horizon}_{name}, 0)"

    return {
        rate_name(DAY_GRAIN, status, horizon, policy): percent(
            build_total_expr(horizon, status),
            f"if(student_id IS NULL, 0, {build_total_expr(horizon, 'rows')})",
        )
        for horizon in _HORIZONS
        for status in DAY_GRAIN.rated
    }


def _period_metric_exprs(policy: Policy, prefix: str = "") -> dict[str, str]:
    metric_exprs = {
        column: f"if({prefix}today_rows > 0, {prefix}today_{name}, NULL)"
        for name, column in PERIOD_COUNT_NAMES.items()
    }
    for horizon in _HORIZONS:
        metric_exprs |= build_rate_exprs(PERIOD_GRAIN, horizon, policy, prefix)
    return metric_exprs
