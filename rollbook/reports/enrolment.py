"""Enrolment spells and site transfers derived from daily roster snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.config import DEFAULT_POLICY, Policy
from rollbook.functions.attendance import PRESENT, percent
from rollbook.functions.dates import academic_year
from rollbook.functions.expressions import column_map, all_not_null, aliased_columns
from rollbook.sources.calendar import SchoolCalendar
from rollbook.sources.schemas import ENROLLED_DAY, SITE_DAY, STUDENT_DAY
from rollbook.sources.sizing import hint_join_by_size
from rollbook.sources.storage import materialize_with_metrics


def compute_enrolment_spells(
    roster: DataFrame, calendar: SchoolCalendar, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return spells of enrolment on consecutive open days, per student, site and academic year."""
    open_days = (
        calendar.days()
        .filter("is_open")
        .selectExpr(
            *SITE_DAY, "ordinal", f"{academic_year('school_date', policy)} AS year"
        )
    )
    # Gaps and islands: the site's day ordinal minus the student's row number is constant per spell.
    spell_id_expr = "ordinal - row_number() OVER (PARTITION BY student_id, site_id ORDER BY school_date)"
    return (
        roster.filter(all_not_null(*ENROLLED_DAY))
        .select(ENROLLED_DAY)
        .distinct()
        .join(calendar.lookup(open_days), SITE_DAY)
        .withColumns(column_map(spell=spell_id_expr))
        .groupBy("student_id", "site_id", "year", "spell")
        .agg(
            *aliased_columns(
                first_date="min(school_date)",
                last_date="max(school_date)",
                num_school_days="count(*)",
            )
        )
        .drop("year", "spell")
    )


def find_transfers(
    roster: DataFrame, history: DataFrame, window_days: int = 28
) -> DataFrame:
    """Return transfers, with presence rates at the old site before and at the new site after.

    Dates on which a student is listed at multiple sites are ambiguous, so they are ignored when
    detecting transfers.
    """
    transfer_key = ["student_id", "transfer_date", "from_site_id", "to_site_id"]
    transfers, num_transfers = materialize_with_metrics(
        _find_site_changes(roster).select(transfer_key), "count(*)"
    )
    transfer_windows = transfers.selectExpr(
        "*",
        f"""stack(2,
            false, from_site_id, transfer_date - {window_days:d}, transfer_date - 1,
            true, to_site_id, transfer_date, transfer_date + {window_days - 1:d}
        ) AS (is_after, site_id, first_date, last_date)""",
    )
    window_attendance = (
        history.groupBy(ENROLLED_DAY)
        .agg(*aliased_columns(num_rows="count(*)", num_present=f"count_if({PRESENT})"))
        .join(
            hint_join_by_size(transfer_windows, 2 * num_transfers),
            ["student_id", "site_id"],
        )
        .filter("school_date BETWEEN first_date AND last_date")
    )

    def build_rate_expr(condition: str) -> str:
        return percent(
            f"sum(if({condition}, num_present, 0))",
            f"sum(if({condition}, num_rows, 0))",
        )

    return (
        transfers.unionByName(window_attendance, allowMissingColumns=True)
        .groupBy(transfer_key)
        .agg(
            *aliased_columns(
                pct_present_before=build_rate_expr("NOT is_after"),
                pct_present_after=build_rate_expr("is_after"),
            )
        )
    )


def _find_site_changes(roster: DataFrame) -> DataFrame:
    previous_site_expr = (
        "lag(to_site_id) OVER (PARTITION BY student_id ORDER BY transfer_date)"
    )
    return (
        roster.filter(all_not_null(*ENROLLED_DAY))
        .groupBy(STUDENT_DAY)
        .agg(
            *aliased_columns(
                to_site_id="min(site_id)", has_one_site="min(site_id) = max(site_id)"
            )
        )
        .filter("has_one_site")
        .withColumnRenamed("school_date", "transfer_date")
        .withColumns(column_map(from_site_id=previous_site_expr))
        .filter("from_site_id != to_site_id")
    )
