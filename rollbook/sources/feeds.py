"""Parse the states' daily attendance feeds into typed records."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from rollbook.functions.dates import DateRange, build_date_prefilter, parse_feed_date
from rollbook.functions.expressions import literal

_FEED_COLUMN_MAPPING = {
    "_studentid": "sis_student_id",
    "_calendardate": "raw_date",
    "_pctdayposattpct": "pct_attended",
    "_attendancevalue": "share_attended",
}


def parse_records(df: DataFrame) -> DataFrame:
    """Rename the feed columns and add ``school_date``, null if ``raw_date`` cannot be parsed."""
    # The generator blocks predicate pushdown, so the date is parsed once, not once per filter.
    parsed_date = f"explode(array({parse_feed_date('raw_date')})) AS school_date"
    return df.withColumnsRenamed(_FEED_COLUMN_MAPPING).selectExpr("*", parsed_date)


def combine_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union and parse the state feeds, tagging each record with its ``state``."""
    tagged_feeds = [
        feed.selectExpr(f"{literal(state)} AS state", "*")
        for state, feed in feeds.items()
    ]
    return parse_records(reduce(DataFrame.unionByName, tagged_feeds))


def filter_records_by_date(records: DataFrame, dates: DateRange) -> DataFrame:
    """Return the records with a valid date within ``dates``."""
    if "raw_date" in records.columns:
        records = records.filter(build_date_prefilter("raw_date", dates))
    return records.filter(dates.covers())
