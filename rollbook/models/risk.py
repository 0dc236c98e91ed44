"""Risk models for chronic absence and next-day absence."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from rollbook.functions.attendance import ABSENT, TARDY, UNEXCUSED
from rollbook.functions.dates import DateRange
from rollbook.functions.expressions import column_map, literal, aliased_columns
from rollbook.models.fitting import fit_logistic_regression, log_odds, weekday_features
from rollbook.operators.student_days import get_known_student_days
from rollbook.sources.schemas import STUDENT_DAY
from rollbook.sources.sizing import hint_sort_merge
from rollbook.sources.storage import materialize

_CHRONIC_FEATURES = {
    "days_absent": log_odds("early_absent", "early_days"),
    "days_absent_lately": log_odds("last_month_absent", "last_month_days"),
    "periods_absent": log_odds("absent_periods", "periods"),
    "periods_unexcused": log_odds("unexcused_periods", "periods"),
    "periods_tardy": log_odds("tardy_periods", "periods"),
}

_BASELINE_ABSENCE_LOG_ODDS = log_odds("absent_before", "days_before")
_NEXT_DAY_FEATURES = {
    "absent_last_time": "was_absent",
    "absent_the_time_before": "was_absent_before_that",
    "absent_both_times": "was_absent AND was_absent_before_that",
    "absent_before_weekend": "was_absent AND days_since > 1",
    "absent_before_holidays": "was_absent AND days_since > 4",
    "usual_absence": _BASELINE_ABSENCE_LOG_ODDS,
    "usual_absence_if_away": f"if(was_absent, {_BASELINE_ABSENCE_LOG_ODDS}, 0)",
    "absence_lately": log_odds("absent_lately", "days_lately"),
    **weekday_features(),
}
_LOOKBACK_DAYS = 20


def predict_chronic_absence_risk(
    history: DataFrame,
    periods: DataFrame,
    early: DateRange,
    later: DateRange,
    min_days: int = 10,
    holdout_modulus: int = 5,
) -> DataFrame:
    """Predict each student's ``risk`` of missing at least 10% of their days in ``later``.

    Features come only from ``early``. Students with at least ``min_days`` known days in both date
    ranges are scored. Those whose id is divisible by ``holdout_modulus`` are held out of training
    so that their rows can be used to evaluate the model.
    """
    last_month = DateRange(early.last - timedelta(days=29), early.last)
    date_ranges = {"early": early, "later": later, "last_month": last_month}
    day_counts = (
        get_known_student_days(history.filter(f"{early.covers()} OR {later.covers()}"))
        .groupBy("student_id")
        .agg(
            *aliased_columns(
                **{
                    f"{name}_days": f"count_if({dates.covers()})"
                    for name, dates in date_ranges.items()
                }
            ),
            *aliased_columns(
                **{
                    f"{name}_absent": f"count_if({dates.covers()} AND {ABSENT})"
                    for name, dates in date_ranges.items()
                }
            ),
        )
        .filter(f"least(early_days, later_days) >= {min_days:d}")
    )
    period_counts = (
        periods.filter(early.covers())
        .groupBy("student_id")
        .agg(
            *aliased_columns(
                periods="count(is_present)",
                absent_periods=f"count_if({ABSENT})",
                unexcused_periods=f"count_if({UNEXCUSED})",
                tardy_periods=f"count_if({TARDY})",
            )
        )
    )
    evaluation_cols = column_map(
        is_test=f"student_id % {holdout_modulus:d} = 0",
        early_absent_share="early_absent / early_days",
        is_chronic_later="10 * later_absent >= later_days",
    )
    students = materialize(
        day_counts.join(
            hint_sort_merge(period_counts), "student_id", "left"
        ).withColumns(evaluation_cols)
    )
    train_df = students.filter("NOT is_test")
    risk_expr = fit_logistic_regression(train_df, _CHRONIC_FEATURES, "is_chronic_later")
    return students.selectExpr("student_id", *evaluation_cols, f"{risk_expr} AS risk")


def predict_next_day_risk(history: DataFrame, first_date: date) -> DataFrame:
    """Return the absence ``risk`` and actual outcome of each student-day from ``first_date`` onward.

    The model is trained on earlier dates. Features come from the weekday and the student's prior
    attendance, so each student's first day is excluded.
    """
    window_prefix = "OVER (PARTITION BY student_id ORDER BY school_date"
    prior_days_window = (
        f"{window_prefix} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    student_days = materialize(
        get_known_student_days(history)
        .selectExpr(*STUDENT_DAY, f"{ABSENT} AS is_absent")
        .withColumns(
            column_map(
                days_before=f"count(*) {prior_days_window}",
                absent_before=f"count_if(is_absent) {prior_days_window}",
                was_absent=f"lag(is_absent) {window_prefix})",
                was_absent_before_that=f"lag(is_absent, 2, false) {window_prefix})",
                days_since=f"datediff(school_date, lag(school_date) {window_prefix}))",
            )
        )
        .withColumns(
            column_map(
                days_lately=f"least(days_before, {_LOOKBACK_DAYS})",
                absent_lately=f"absent_before - lag(absent_before, {_LOOKBACK_DAYS}, 0) {window_prefix})",
            )
        )
        .filter("days_before > 0")
    )
    is_scored = f"school_date >= {literal(first_date)}"
    risk_expr = fit_logistic_regression(
        student_days.filter(f"NOT {is_scored}"), _NEXT_DAY_FEATURES, "is_absent"
    )
    return student_days.filter(is_scored).selectExpr(
        *STUDENT_DAY, "is_absent", f"{risk_expr} AS risk"
    )
