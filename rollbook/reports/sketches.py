"""Approximate network-wide metrics from bounded-size sketches, mergeable across tasks and days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType

from rollbook.functions.attendance import ABSENT, PRESENT
from rollbook.functions.dates import ALL_DATES, DateRange, month_start
from rollbook.functions.expressions import column_map, all_not_null, aliased_columns
from rollbook.sources.schemas import BIGINT, DATE, ENROLLED_DAY, SITE_DAY, schema
from rollbook.sources.tables import DailyTable

# Limits a quantile's rank error to 1/2000 of the group size.
_QUANTILE_ACCURACY = 2000
# 2^14 registers give a standard error of 0.8% at about 8 KB per sketch.
_HLL_PRECISION = 14


def compute_rate_quantiles(
    periods: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Estimate percentiles of students' period presence rates by ``academic_year`` label and site.

    Each year also gets a network-wide row with a null ``site_id``, which combines each student's
    marks across sites.
    """
    student_year = ["academic_year", "student_id"]
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles = f"approx_percentile(rate, array({fractions}), {_QUANTILE_ACCURACY})"
    return (
        periods.filter(all_not_null(*student_year, "site_id"))
        .groupBy(*student_year, "site_id")
        .agg(*aliased_columns(marks="count(*)", present=f"count_if({PRESENT})"))
        .groupingSets(
            [[*student_year, "site_id"], student_year], *student_year, "site_id"
        )
        .agg(*aliased_columns(rate="100 * sum(present) / sum(marks)"))
        .groupBy("academic_year", "site_id")
        .agg(
            *aliased_columns(num_students="count(*)"),
            *aliased_columns(
                **{
                    f"p{p}": f"{quantiles}[{index}]"
                    for index, p in enumerate(percentiles)
                }
            ),
        )
    )


class AbsenteeSketchStore:
    """Stores a HyperLogLog sketch of absent students for each site-day.

    Distinct counts are not additive across days or sites, but sketches can be merged. Rollups
    therefore never rescan the marks, and late-arriving marks only require refreshing their dates.
    """

    _SCHEMA = schema(
        site_id=BIGINT, school_date=DATE, absences=BIGINT, students=BinaryType()
    )

    def __init__(self, spark: SparkSession, location: str):
        self.table = DailyTable(spark, location, self._SCHEMA)

    def refresh(self, periods: DataFrame, dates: DateRange = ALL_DATES) -> None:
        """Recompute and overwrite the absence counts and sketches for ``dates``."""
        sketch = f"hll_sketch_agg(student_id, {_HLL_PRECISION})"
        daily_sketches = (
            periods.filter(
                f"{ABSENT} AND {all_not_null(*ENROLLED_DAY)} AND {dates.covers()}"
            )
            .groupBy(SITE_DAY)
            .agg(*aliased_columns(absences="count(*)", students=sketch))
        )
        self.table.replace_days(dates, daily_sketches)

    def totals(self) -> DataFrame:
        """Sum absences and estimate distinct absentees by site-month, site, month and overall."""
        return (
            self.table.read()
            .withColumns(column_map(month_start=month_start()))
            .cube("site_id", "month_start")
            .agg(
                *aliased_columns(
                    num_absent_periods="sum(absences)",
                    approx_students="hll_sketch_estimate(hll_union_agg(students))",
                )
            )
        )
