"""Revise stored history: repair source drift, backfill metrics and compare policies."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from rollbook.audits.history import detect_source_drift
from rollbook.config import Policy
from rollbook.functions.dates import ALL_DATES, academic_year
from rollbook.functions.expressions import aliased_columns
from rollbook.operators import gate
from rollbook.operators.day_facts import (
    get_enrolments,
    derive_reported_presence,
    join_feed_reports,
)
from rollbook.operators.snapshot import snapshots, with_recomputed_metrics
from rollbook.plans.history import HistoryTable
from rollbook.plans.load import Load, rebuild_history
from rollbook.sources.calendar import SchoolCalendar
from rollbook.sources.inputs import Inputs, Source, read_feeds
from rollbook.sources.schemas import FEED_KEY, STUDENT_DAY, snapshot_schema
from rollbook.sources.sizing import hint_join_by_size
from rollbook.sources.storage import materialize_with_metrics, scratch_scope
from rollbook.sources.tables import collect_distinct_dates


@scratch_scope()
def reload_drifted(
    inputs: Inputs, history: HistoryTable, clock_date: date | None = None
) -> int:
    """Reload the students whose stored facts differ from ``inputs`` and return their count.

    Each student is reloaded from their first mismatched date onward, as all their later rates
    depend on it. Only stored dates that are eligible for loading are considered. All other rows are
    unchanged, and a second run is a no-op.
    """
    decisions = Load(inputs, history, ALL_DATES).decisions
    stored_dates = sorted(
        collect_distinct_dates(history.read().filter(ALL_DATES.covers()))
    )
    eligible_dates = [day for day in stored_dates if decisions.get(day) == gate.RUN]
    start_dates_df, num_students, min_start_date = materialize_with_metrics(
        detect_source_drift(inputs, history.days(eligible_dates))
        .groupBy("student_id")
        .agg(*aliased_columns(start_date="min(school_date)")),
        "count(*)",
        "string(min(start_date))",
    )
    if num_students:
        start_dates_df = hint_join_by_size(start_dates_df, num_students)
        reload_dates = [
            day for day in eligible_dates if day >= date.fromisoformat(min_start_date)
        ]
        reloaded_df = snapshots(
            inputs, history.read(), reload_dates, clock_date, start_dates_df
        )

        def merge_reloaded_rows(existing_df: DataFrame) -> DataFrame:
            is_unaffected = "(school_date >= start_date) IS NOT TRUE"
            unaffected_df = (
                existing_df.join(start_dates_df, "student_id", "left")
                .filter(is_unaffected)
                .drop("start_date")
            )
            return reloaded_df.unionByName(unaffected_df)

        history.rewrite_days(reload_dates, merge_reloaded_rows)
    history.publish_latest()
    return num_students


def backfill_metrics(
    history: HistoryTable, periods: DataFrame, calendar: SchoolCalendar
) -> None:
    """Extend a history of day facts to the full snapshot schema and backfill metrics for all dates.

    The facts stay frozen, so day rates are computed from them rather than from the current feeds.
    Rerunning produces the same result.
    """
    history.widen(snapshot_schema(history.policy))
    history.rewrite_days(
        history.dates(),
        lambda df: with_recomputed_metrics(df, periods, calendar, history.policy),
    )
    history.publish_latest()


def compare_policies(
    source: Source,
    trial_history: HistoryTable,
    current_policy: Policy,
    clock_date: date | None = None,
) -> DataFrame:
    """Compare each student's yearly attendance under the trial policy and ``current_policy``.

    Rebuilds ``trial_history`` under its own policy. Only presence is needed under the current
    policy, so no second history is built for it.
    """
    proposed_inputs = Inputs.read(trial_history.spark, source, trial_history.policy)
    rebuild_history(proposed_inputs, trial_history, clock_date)
    current_inputs = replace(
        proposed_inputs,
        feeds=read_feeds(trial_history.spark, source, current_policy),
        policy=current_policy,
    )
    student_days = (
        trial_history.read()
        .selectExpr(
            *STUDENT_DAY,
            "true AS in_trial",
            "is_present",
            "pct_days_present_ytd AS rate",
        )
        .unionByName(_compute_daily_presence(current_inputs), allowMissingColumns=True)
        .filter("student_id IS NOT NULL")
        .groupBy(STUDENT_DAY)
        .agg(
            *aliased_columns(
                **{
                    c: f"max({c})"
                    for c in ("in_trial", "is_present", "was_present", "rate")
                }
            )
        )
        .filter("in_trial")
    )
    year_columns = aliased_columns(
        academic_year=academic_year("school_date", trial_history.policy)
    )
    return student_days.groupBy("student_id", *year_columns).agg(
        *aliased_columns(
            num_days="count(*)",
            num_present_current="count_if(was_present)",
            num_present_proposed="count_if(is_present)",
            pct_days_present_ytd="max_by(rate, school_date)",
        )
    )


def _compute_daily_presence(inputs: Inputs) -> DataFrame:
    enrolments = get_enrolments(inputs.roster, inputs.calendar, policy=inputs.policy)
    present_df = derive_reported_presence(inputs.feeds, policy=inputs.policy).filter(
        "is_present"
    )
    student_days = join_feed_reports(
        enrolments.select("student_id", *FEED_KEY).distinct(), present_df.distinct()
    )
    return student_days.selectExpr(*STUDENT_DAY, "is_present AS was_present")
