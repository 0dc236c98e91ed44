"""Audit the input tables for violations of the load's assumptions and measure their impact."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from rollbook.config import DEFAULT_POLICY, Policy
from rollbook.functions.attendance import PRESENT, percent_of_rows
from rollbook.functions.dates import academic_year
from rollbook.functions.expressions import (
    column_map,
    all_not_null,
    literal,
    aliased_columns,
)
from rollbook.operators.rates import filter_year_to_date

# SQL functions that convert a key column to a number, and the consecutive values per shuffled row.
_NUMERIC_CONVERSIONS = {"bigint": "bigint", "date": "unix_date"}
_KEY_BUCKET_SIZE = 16


def audit_table_grain(
    table_name: str, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return a one-row summary of a table's null-key rows, duplicate rows and conflicting keys.

    If the last key column is a bigint or a date, it is bucketed. Rows that differ only in that
    column within a bucket, such as the periods of a day, are shuffled as one row with a bitmask.
    """
    *key_prefix, last_key = key_columns
    numeric_fn = _NUMERIC_CONVERSIONS.get(dict(df.dtypes)[last_key])
    bucket_size, bucket, bit_offset = 1, last_key, "0"
    if numeric_fn:
        bucket_size, numeric_key = _KEY_BUCKET_SIZE, f"{numeric_fn}({last_key})"
        bucket = f"{numeric_key} & -{bucket_size}"
        bit_offset = f"int({numeric_key} & {bucket_size - 1})"
    variant_aggs = ", ".join(
        f"count_if(bit_get(places, {index}) = 1)" for index in range(bucket_size)
    )
    variant_counts = [f"variants[{index}]" for index in range(bucket_size)]

    def count_keys_above(threshold: int) -> str:
        return f"coalesce(sum({' + '.join(f'int({count} > {threshold})' for count in variant_counts)}), 0)"

    has_key = all_not_null(*key_columns)
    has_bucket = all_not_null(*key_prefix, "run")
    # Null-key rows are only counted, so null out all their columns to combine them map-side.
    masked = df.select(
        aliased_columns(**{c: f"if({has_key}, {c}, NULL)" for c in df.columns})
    )
    duplicate_count = f"copies - ({' + '.join(variant_counts)})"
    return (
        masked.groupBy(
            *(c for c in df.columns if c != last_key), *aliased_columns(run=bucket)
        )
        .agg(
            *aliased_columns(
                copies="count(*)",
                places=f"bit_or(if({has_key}, shiftleft(1, {bit_offset}), 0))",
            )
        )
        .groupBy(*key_prefix, "run")
        .agg(*aliased_columns(copies="sum(copies)", variants=f"array({variant_aggs})"))
        .agg(
            *aliased_columns(
                table_name=literal(table_name),
                num_rows="coalesce(sum(copies), 0)",
                num_null_key_rows=f"coalesce(sum(if({has_bucket}, 0, copies)), 0)",
                num_keys=count_keys_above(0),
                num_repeated_rows=f"coalesce(sum(if({has_bucket}, {duplicate_count}, 0)), 0)",
                num_conflicting_keys=count_keys_above(1),
            )
        )
    )


def count_academic_year_mismatches(
    tables: Mapping[str, DataFrame], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count rows whose academic year does not match their date, per table and pair of years."""
    labelled = [
        df.selectExpr(
            f"{literal(table_name)} AS table_name",
            f"{academic_year('school_date', policy)} AS expected_year",
            "academic_year AS stored_year",
            "student_id",
            "school_date",
        )
        for table_name, df in tables.items()
    ]
    return (
        reduce(DataFrame.unionByName, labelled)
        .filter("school_date IS NOT NULL AND NOT stored_year <=> expected_year")
        .groupBy("table_name", "expected_year", "stored_year")
        .agg(
            *aliased_columns(
                num_rows="count(*)",
                num_students="count(DISTINCT student_id)",
                first_date="min(school_date)",
                last_date="max(school_date)",
            )
        )
    )


def count_unparseable_dates(feeds: DataFrame) -> DataFrame:
    """Count feed rows dropped from every load for an unparseable date, per state and raw date."""
    return (
        feeds.filter("school_date IS NULL")
        .groupBy("state", "raw_date")
        .agg(
            *aliased_columns(
                num_rows="count(*)", num_students="count(DISTINCT sis_student_id)"
            )
        )
    )


def compute_late_mark_impact(
    periods: DataFrame, run_date: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare students' year-to-date presence with and without marks arriving after ``run_date``."""
    return (
        filter_year_to_date(periods, run_date, policy)
        .filter("student_id IS NOT NULL")
        .withColumns(column_map(is_late=f"(as_of > {literal(run_date)}) IS TRUE"))
        .groupBy("student_id")
        .agg(
            *aliased_columns(
                num_known="count_if(NOT is_late)",
                num_late="count_if(is_late)",
                pct_present_known=percent_of_rows(PRESENT, among="NOT is_late"),
                pct_present_now=percent_of_rows(PRESENT),
            )
        )
        .filter("num_late > 0")
    )


def compute_arrival_lag(
    periods: DataFrame, percentiles: Sequence[int] = (50, 90, 95)
) -> DataFrame:
    """Count late-arriving marks per site and compute percentiles of their lag in days.

    Lags are whole days, so an exact histogram is as compact as a quantile sketch.
    """
    is_late = "as_of > school_date"
    lag = f"if({is_late}, bigint(datediff(as_of, school_date)), NULL)"
    percentile_aggs = {
        f"p{percentile}_lag": f"min(if(100 * late_so_far >= {percentile} * late_in_all, lag, NULL))"
        for percentile in percentiles
    }
    return (
        periods.filter(all_not_null("site_id", "as_of", "school_date"))
        .groupBy("site_id", *aliased_columns(lag=lag))
        .agg(*aliased_columns(marks="count(*)", late=f"count_if({is_late})"))
        .withColumns(
            column_map(
                late_so_far="sum(late) OVER (PARTITION BY site_id ORDER BY lag)",
                late_in_all="sum(late) OVER (PARTITION BY site_id)",
            )
        )
        .groupBy("site_id")
        .agg(
            *aliased_columns(
                num_rows="sum(marks)",
                num_late="sum(late)",
                **percentile_aggs,
                max_lag="max(lag)",
            )
        )
    )
