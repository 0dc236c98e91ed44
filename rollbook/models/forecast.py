"""Daily attendance forecasts for each site."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from rollbook.functions.attendance import PRESENT
from rollbook.functions.expressions import column_map, literal, aliased_columns
from rollbook.models.fitting import fit_ridge_regression, weekday_features
from rollbook.sources.calendar import SchoolCalendar
from rollbook.sources.schemas import SITE_DAY
from rollbook.sources.storage import materialize

_FEATURES = {
    **weekday_features(),
    "middle_school_away": "is_ms_expeditions IS TRUE",
    "high_school_away": "is_hs_expeditions IS TRUE",
}


def forecast_site_days(
    history: DataFrame,
    calendar: SchoolCalendar,
    first_date: date,
    half_life_days: int = 120,
) -> DataFrame:
    """Return the forecast and actual attendance rate of each site-day from ``first_date`` onward.

    The forecast is the site's recency-weighted mean before ``first_date`` plus network-wide weekday
    and expedition effects. Sites differ mostly in their mean, and pooling the effects gives small
    sites more stable estimates. ``baseline_share`` is the site's unweighted training mean.
    """
    cutoff = literal(first_date)
    is_training = f"school_date < {cutoff}"
    recency_weight = f"pow(0.5D, datediff({cutoff}, school_date) / {half_life_days:d})"
    site_window = "OVER (PARTITION BY site_id)"
    expeditions = (
        calendar.sessions()
        .groupBy(SITE_DAY)
        .agg(
            *aliased_columns(is_ms_expeditions="max(is_ms_expeditions)"),
            *aliased_columns(is_hs_expeditions="max(is_hs_expeditions)"),
        )
    )
    site_days = materialize(
        history.filter("is_present IS NOT NULL")
        .groupBy(SITE_DAY)
        .agg(
            *aliased_columns(
                actual_share=f"count_if({PRESENT}) / count(*)",
                influence=f"if({is_training}, count(*) * {recency_weight}, 0)",
            )
        )
        .join(calendar.lookup(expeditions), SITE_DAY, "left")
        .withColumns(
            column_map(
                baseline_share=f"avg(if({is_training}, actual_share, NULL)) {site_window}",
                level=f"try_divide(sum(influence * actual_share) {site_window}, sum(influence) {site_window})",
            )
        )
        .withColumns(column_map(level="coalesce(level, baseline_share)"))
        .filter("baseline_share IS NOT NULL")
    )
    train_df = site_days.filter("influence > 0")
    effect_expr = fit_ridge_regression(
        train_df, _FEATURES, "actual_share - level", "influence", penalty=0.002
    )
    return site_days.filter(f"NOT {is_training}").selectExpr(
        *SITE_DAY,
        "actual_share",
        "baseline_share",
        f"least(1, greatest(0, level + {effect_expr})) AS forecast_share",
    )
