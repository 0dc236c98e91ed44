"""Resolve duplicate or conflicting history rows to one attendance status per student and date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.config import DEFAULT_POLICY, Policy
from rollbook.functions.dates import academic_year
from rollbook.functions.expressions import column_map, aliased_columns
from rollbook.sources.schemas import STUDENT_DAY


def student_days(history: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Aggregate history to one row per student and date across all sites.

    ``is_present`` is true if any row is true, else false if any is false, else null. ``site_id`` is
    the day's minimum site ID. ``academic_year`` is derived from the date, not the stored label.
    """
    return (
        history.filter("student_id IS NOT NULL")
        .groupBy(STUDENT_DAY)
        .agg(*aliased_columns(is_present="max(is_present)", site_id="min(site_id)"))
        .withColumns(column_map(academic_year=academic_year("school_date", policy)))
    )


def get_known_student_days(
    history: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Apply :func:`student_days` to rows where ``is_present`` is not null."""
    return student_days(history.filter("is_present IS NOT NULL"), policy)
