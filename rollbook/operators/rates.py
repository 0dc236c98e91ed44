"""Period counts and attendance rates per student and date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from rollbook.config import DEFAULT_POLICY, Policy
from rollbook.functions.attendance import PRESENT, percent
from rollbook.functions.dates import academic_year_of
from rollbook.functions.expressions import (
    column_map,
    all_not_null,
    literal,
    aliased_columns,
)
from rollbook.operators.horizons import PERIOD_GRAIN, Grain, compute_horizon_counts
from rollbook.operators.ordering import add_row_numbers
from rollbook.sources.calendar import SchoolCalendar
from rollbook.sources.schemas import STUDENT_DAY

# Maps each daily period counter to its output column name.
PERIOD_COUNT_NAMES = {
    name: "num_periods_today" if name == "rows" else f"num_periods_{name}_today"
    for name in PERIOD_GRAIN.counters
}


def rate_name(
    grain: Grain, status: str, horizon: str, policy: Policy = DEFAULT_POLICY
) -> str:
    """Return a rate's output column name, such as ``pct_days_tardy_prior_5_school_days``."""
    suffix = policy.trailing_suffix if horizon == "recent" else horizon
    return f"pct_{grain.unit}_{status}_{suffix}"


def build_rate_exprs(
    grain: Grain, horizon: str, policy: Policy = DEFAULT_POLICY, prefix: str = ""
) -> dict[str, str]:
    """Build a horizon's rate expressions, which are null unless it includes a row on that date."""
    count_prefix = f"{prefix}{horizon}"
    denominator = f"if({count_prefix}_has_today, {count_prefix}_rows, 0)"
    return {
        rate_name(grain, status, horizon, policy): percent(
            f"{count_prefix}_{status}", denominator
        )
        for status in grain.rated
    }


def filter_year_to_date(
    df: DataFrame, run_date: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Filter to rows on or before ``run_date`` that are labelled with its academic year."""
    year = academic_year_of(run_date, policy)
    return df.filter(f"academic_year = {year} AND school_date <= {literal(run_date)}")


def period_counts(periods: DataFrame) -> DataFrame:
    """Compute the eight period counts per student-day. ``periods`` may be a streaming DataFrame."""
    count_exprs = {
        PERIOD_COUNT_NAMES[name]: f"count_if({predicate})"
        for name, predicate in PERIOD_GRAIN.counters.items()
    }
    return (
        periods.filter(all_not_null(*STUDENT_DAY))
        .groupBy(STUDENT_DAY)
        .agg(*aliased_columns(**count_exprs))
    )


def compute_ytd_rates(
    df: DataFrame, grain: Grain, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute year-to-date rates as of each date on which a student has a row."""
    return _select_rates(
        compute_horizon_counts(df, grain, policy=policy), grain, "ytd", policy
    )


def compute_trailing_rates(
    df: DataFrame,
    grain: Grain,
    calendar: SchoolCalendar,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute rates over the trailing school days for each date on which a student has a row."""
    return _select_rates(
        compute_horizon_counts(df, grain, calendar, policy=policy),
        grain,
        "recent",
        policy,
    )


def list_deliveries(
    periods: DataFrame, run_date: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List year-to-date mark deliveries, numbered in load order, with per-student totals.

    A delivery is the marks that share a student, site, date and ``as_of``. Totals are window sums
    over the pre-aggregated delivery counts, so their cost does not grow with duplicate marks.
    """
    delivery_key = ["as_of", "school_date", "student_id", "site_id"]
    load_order = [
        desc_nulls_last(name) if name == "school_date" else asc_nulls_last(name)
        for name in delivery_key
    ]
    deliveries_df = (
        filter_year_to_date(periods, run_date, policy)
        .groupBy(delivery_key)
        .agg(*aliased_columns(num_rows="count(*)", num_present=f"count_if({PRESENT})"))
    )
    rate_expr = percent("num_periods_present_ytd", "num_periods_ytd")
    return (
        add_row_numbers(deliveries_df, load_order, "row_position")
        .selectExpr(
            "row_position",
            *delivery_key,
            "sum(num_rows) OVER (PARTITION BY student_id) AS num_periods_ytd",
            "sum(num_present) OVER (PARTITION BY student_id) AS num_periods_present_ytd",
        )
        .withColumns(column_map(pct_periods_present_ytd=rate_expr))
    )


def _select_rates(
    counts_df: DataFrame, grain: Grain, horizon: str, policy: Policy
) -> DataFrame:
    columns = {
        f"num_{grain.unit}": f"{horizon}_rows",
        **build_rate_exprs(grain, horizon, policy),
    }
    return counts_df.filter(f"{horizon}_has_today").select(
        *STUDENT_DAY, *aliased_columns(**columns)
    )
