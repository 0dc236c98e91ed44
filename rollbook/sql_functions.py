"""Spark SQL functions that expose the library's date and rate logic."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rollbook.config import DEFAULT_POLICY, Policy
from rollbook.functions.attendance import percent
from rollbook.functions.dates import academic_year, parse_feed_date
from rollbook.sources.calendar import SchoolCalendar

_DAYS_VIEW = "rollbook_school_days"


def register_sql_functions(
    spark: SparkSession, calendar: SchoolCalendar, policy: Policy = DEFAULT_POLICY
) -> None:
    """Register four temporary SQL functions in the session.

    ``academic_year(day)``
        Return the academic year that contains the date.
    ``school_days_between(later, earlier, site)``
        Count the site's open days from ``earlier`` (exclusive) to ``later`` (inclusive). Return
        null if either date is missing from the site's calendar.
    ``readable_date(text)``
        Parse a feed date string, returning null if it is invalid.
    ``percent_of(part, whole)``
        Return a percentage rounded half up to one decimal place.

    Spark inlines the SQL function bodies, so a calendar lookup becomes a join, not a per-row call.
    """
    calendar.days().createOrReplaceTempView(_DAYS_VIEW)

    def build_ordinal_subquery(day: str) -> str:
        predicate = f"site_id = site AND school_date = {day}"
        return f"(SELECT max(ordinal) FROM {_DAYS_VIEW} WHERE {predicate})"

    days_between = (
        f"{build_ordinal_subquery('later')} - {build_ordinal_subquery('earlier')}"
    )
    function_bodies = {
        "academic_year(day DATE)": academic_year("day", policy),
        "school_days_between(later DATE, earlier DATE, site BIGINT)": days_between,
        "readable_date(text STRING)": parse_feed_date("text"),
        "percent_of(part BIGINT, whole BIGINT)": percent("part", "whole"),
    }
    for signature, body in function_bodies.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
