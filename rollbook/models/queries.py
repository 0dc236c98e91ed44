"""Entry points that fit and score each model on a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.config import RUN_DATE
from rollbook.functions.dates import DateRange, academic_year_of
from rollbook.models import effects, forecast, imputation, marking, risk, segments
from rollbook.session import tuned
from rollbook.sources.inputs import (
    HISTORY,
    PERIODS,
    RESUBMISSIONS,
    ROSTER,
    read_calendar,
    read_feeds,
)

# Default training cutoffs: the first day after the winter break, and three weeks later.
SPRING_TERM = date(2022, 1, 3)
FORECAST_START = date(2022, 1, 24)


@tuned
def chronic_absence_model(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Predict each student's risk of chronic absence later in the year from autumn attendance."""
    year = academic_year_of(run_date)
    return risk.predict_chronic_absence_risk(
        HISTORY.read(spark, data_dir),
        PERIODS.read(spark, data_dir),
        early=DateRange(date(year - 1, 7, 1), date(year - 1, 11, 30)),
        later=DateRange(date(year - 1, 12, 1), date(year, 6, 30)),
    )


@tuned
def next_day_absence_model(
    spark: SparkSession, data_dir: str, first_date: date = SPRING_TERM
) -> DataFrame:
    """Predict each student's risk of absence on their next school day from prior attendance."""
    return risk.predict_next_day_risk(HISTORY.read(spark, data_dir), first_date)


@tuned
def unknown_presence_imputation(
    spark: SparkSession, data_dir: str, train_before: date = SPRING_TERM
) -> DataFrame:
    """Estimate presence from period marks, including on days that the state feed left unknown."""
    history = HISTORY.read(spark, data_dir)
    periods = PERIODS.read(spark, data_dir)
    return imputation.estimate_presence_probability(history, periods, train_before)


@tuned
def attendance_segments(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Cluster students into five segments by their tardy, excused and unexcused rates."""
    return segments.segment_students(
        PERIODS.read(spark, data_dir), academic_year_of(run_date)
    )


@tuned
def site_attendance_forecast(
    spark: SparkSession, data_dir: str, first_date: date = FORECAST_START
) -> DataFrame:
    """Return each site's forecast and actual daily attendance from ``first_date`` onward."""
    calendar = read_calendar(spark, data_dir)
    return forecast.forecast_site_days(
        HISTORY.read(spark, data_dir), calendar, first_date
    )


@tuned
def student_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each student's attendance rate, adjusted for the site-days they were enrolled."""
    return effects.estimate_adjusted_presence(HISTORY.read(spark, data_dir))


@tuned
def suspicious_marking_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rolls (site, date and period) by evidence of defaulted, copied or bulk-edited marks."""
    periods = PERIODS.read(spark, data_dir)
    roster = ROSTER.read(spark, data_dir)
    return marking.rank_rolls(periods, roster, read_feeds(spark, data_dir))


@tuned
def resubmitted_roll_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rolls resubmitted by offices by review priority before they are merged."""
    input_dfs = (
        table.read(spark, data_dir) for table in (RESUBMISSIONS, PERIODS, ROSTER)
    )
    return marking.rank_resubmissions(*input_dfs, read_feeds(spark, data_dir))
