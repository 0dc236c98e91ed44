"""Impute official presence from period marks for days that a feed left unknown."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from rollbook.functions.expressions import (
    column_map,
    all_not_null,
    literal,
    aliased_columns,
)
from rollbook.sources.schemas import STUDENT_DAY
from rollbook.sources.sizing import materialize_for_join
from rollbook.sources.storage import materialize

_ATTENDANCE_EXTENT = """CASE
    WHEN attended = 0 THEN 'none'
    WHEN attended = marks THEN 'all'
    WHEN 2 * attended < marks THEN 'under_half'
    ELSE 'half_or_more'
END"""

# Grouping keys from coarsest to finest, each with the prior weight (in days) of the parent estimate.
_SMOOTHING_LEVELS = (
    (["extent"], 1),
    (["extent", "site_id"], 3),
    (["extent", "site_id", "quarters"], 10),
)


def estimate_presence_probability(
    history: DataFrame, periods: DataFrame, train_before: date
) -> DataFrame:
    """Estimate the probability of official presence for each stored student-day with marks.

    The fraction of a day required to count as present varies by state, and therefore by site. The
    estimate is the presence rate of labelled days before ``train_before`` with the same site and
    fraction attended, with each group shrunk towards its parent group. The model is fitted in a
    single aggregation and handles groups with no training data.
    """
    student_days = materialize(_aggregate_marked_days(history, periods))
    finest_keys = _SMOOTHING_LEVELS[-1][0]
    train_label = f"if(school_date < {literal(train_before)}, stored_present, NULL)"
    model = student_days.groupBy(finest_keys).agg(
        *aliased_columns(
            known=f"count({train_label})",
            present=f"count_if({train_label})",
            present_probability="0.5D",
        )
    )
    for keys, prior_weight in _SMOOTHING_LEVELS:
        group_window = f"OVER (PARTITION BY {', '.join(keys)})"
        smoothed_rate = (
            f"(sum(present) {group_window} + {prior_weight} * present_probability)"
            f" / (sum(known) {group_window} + {prior_weight})"
        )
        model = model.withColumns(column_map(present_probability=smoothed_rate))
    return student_days.join(materialize_for_join(model), finest_keys).selectExpr(
        *STUDENT_DAY, "stored_present", "present_probability"
    )


def _aggregate_marked_days(history: DataFrame, periods: DataFrame) -> DataFrame:
    stored_days = history.selectExpr(
        *STUDENT_DAY, "site_id", "is_present AS stored_present"
    )
    period_marks = periods.selectExpr(*STUDENT_DAY, "is_present AS mark")
    return (
        stored_days.unionByName(period_marks, allowMissingColumns=True)
        .filter(all_not_null(*STUDENT_DAY))
        .groupBy(STUDENT_DAY)
        .agg(
            *aliased_columns(
                site_id="min(site_id)",
                stored_present="max(stored_present)",
                marks="count(mark)",
                attended="count_if(mark)",
            )
        )
        .filter("site_id IS NOT NULL AND marks > 0")
        .withColumns(
            column_map(extent=_ATTENDANCE_EXTENT, quarters="4 * attended DIV marks")
        )
        .drop("marks", "attended")
    )
