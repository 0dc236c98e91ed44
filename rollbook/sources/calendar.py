"""Site calendars: open dates, school-day distances and trailing windows."""

from __future__ import annotations

from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame

from rollbook.config import DEFAULT_POLICY, Policy
from rollbook.functions.dates import ALL_DATES, DateRange, academic_year
from rollbook.functions.expressions import (
    column_map,
    all_not_null,
    literal,
    aliased_columns,
)
from rollbook.sources.schemas import SITE_DAY
from rollbook.sources.sizing import hint_join_by_size

# Number of hash buckets used when inlining per-site values into a SQL expression.
_LANES = 512


class LookbackBounds(NamedTuple):
    """Lookback bounds for trailing windows that end on or after a given date."""

    covers: str  # SQL predicate matching all site-days in those windows, with few false positives
    num_site_days: (
        int  # number of site-days in those windows on or before the given date
    )


class SchoolCalendar:
    """Views over a calendar table that may have duplicate, conflicting or missing rows.

    A date is *listed* for a site if it has any row, and *open* if any of those rows has
    ``is_school_day`` set. The school-day distance between two dates is the number of the site's
    open dates in ``(start, end]``. It is defined only if both dates are listed.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows.withColumnRenamed("calendar_date", "school_date").filter(
            all_not_null(*SITE_DAY)
        )
        self._reaches: dict[tuple[date, int], LookbackBounds] = {}

    @cached_property
    def _rows_by_date(self) -> dict[date, int]:
        return dict(self.rows.groupBy("school_date").count().collect())

    def lookup(self, df: DataFrame, dates: DateRange = ALL_DATES) -> DataFrame:
        """Add a join hint to ``df``, using the calendar row count for ``dates`` as its max size."""
        return hint_join_by_size(
            df, sum(n for day, n in self._rows_by_date.items() if day in dates)
        )

    def sessions(self, dates: DateRange = ALL_DATES) -> DataFrame:
        """Return the distinct calendar rows for open days, including their expedition flags."""
        return self.rows.filter(f"is_school_day AND {dates.covers()}").distinct()

    def open_days(self, dates: DateRange = ALL_DATES) -> DataFrame:
        """Return one row per open ``site_id`` and ``school_date``."""
        return (
            self.rows.filter(f"is_school_day AND {dates.covers()}")
            .select(SITE_DAY)
            .distinct()
        )

    def days(self) -> DataFrame:
        """Return one row per listed site-day, with ``is_open`` and a running count of open dates.

        The difference between two ``ordinal`` values of a site is their school-day distance.
        """
        ordinal = "count_if(is_open) OVER (PARTITION BY site_id ORDER BY school_date)"
        return (
            self.rows.groupBy(SITE_DAY)
            .agg(*aliased_columns(is_open="bool_or(is_school_day IS TRUE)"))
            .withColumns(column_map(ordinal=ordinal))
        )

    def day_index(self, run_date: date, policy: Policy = DEFAULT_POLICY) -> DataFrame:
        """Extend :meth:`days` with academic year, school day number and distance to ``run_date``.

        ``school_days_to_run`` is null after ``run_date`` and at sites that do not list it.
        """
        run_date_sql = literal(run_date)
        run_ordinal = f"max(if(school_date = {run_date_sql}, ordinal, NULL)) OVER (PARTITION BY site_id)"
        year_window = "PARTITION BY site_id, academic_year ORDER BY school_date"
        return (
            self.days()
            .withColumns(column_map(academic_year=academic_year("school_date", policy)))
            .withColumns(
                column_map(
                    school_day_number=f"count_if(is_open) OVER ({year_window})",
                    school_days_to_run=f"if(school_date <= {run_date_sql}, {run_ordinal} - ordinal, NULL)",
                )
            )
        )

    def school_days_since(self, site_days: DataFrame, end_date: date) -> DataFrame:
        """Count the open dates after each distinct site-day, up to and including ``end_date``.

        Unlike school-day distance, this count is also defined for unlisted dates and sites.
        """
        requested_days = site_days.selectExpr(*SITE_DAY, "true AS is_asked").distinct()
        open_days = self.open_days(DateRange(last=end_date)).selectExpr(
            "*", "false AS is_asked"
        )
        later_open_days = """count_if(NOT is_asked) OVER (PARTITION BY site_id
            ORDER BY school_date DESC, is_asked DESC ROWS UNBOUNDED PRECEDING)"""
        return (
            requested_days.unionByName(open_days)
            .withColumns(column_map(school_days_since=later_open_days))
            .filter("is_asked")
            .drop("is_asked")
        )

    def reach(self, min_end_date: date, length: int) -> LookbackBounds:
        """Return bounds for ``length``-school-day windows ending on or after ``min_end_date``."""
        if (min_end_date, length) not in self._reaches:
            age = f"datediff({literal(min_end_date)}, school_date)"
            bucket = f"int(pmod(site_id, {_LANES}))"
            distance = "max(ordinal) OVER (PARTITION BY site_id) - ordinal"
            bucket_stats = (
                self.days()
                .filter(DateRange(last=min_end_date).covers())
                .withColumns(column_map(distance=distance))
                .filter(f"distance < {length}")
                .groupBy(*aliased_columns(lane=bucket))
                .agg(*aliased_columns(oldest=f"max({age})", size="count(*)"))
                .collect()
            )
            max_ages = dict.fromkeys(range(_LANES), 0) | {
                row.lane: row.oldest for row in bucket_stats
            }
            age_limit = f"coalesce(get(array({', '.join(map(str, max_ages.values()))}), {bucket}), 0)"
            self._reaches[min_end_date, length] = LookbackBounds(
                f"{age} <= {age_limit}", sum(r.size for r in bucket_stats)
            )
        return self._reaches[min_end_date, length]

    def trailing_window(self, run_date: date, length: int) -> DataFrame:
        """Return the site-days fewer than ``length`` school days before ``run_date``.

        The result has a size-based join hint.
        """
        window = (
            self.day_index(run_date)
            .filter(f"school_days_to_run < {length}")
            .select(SITE_DAY)
        )
        return hint_join_by_size(window, self.reach(run_date, length).num_site_days)

    def trailing_steps(self, length: int) -> DataFrame:
        """Return the dates on which each listed site-day enters and exits the trailing window.

        A site-day enters on its own date and exits permanently by ``expires_on``. In between, it is
        excluded on dates that the site does not list. ``steps`` holds these deltas as ``step_date``
        and ``step`` (+1 or -1). Their cumulative sum through a date is 1 if and only if that date's
        window contains the site-day.
        """
        next_listed = (
            "lead(school_date) OVER (PARTITION BY site_id ORDER BY school_date)"
        )
        gap = "named_struct('since', school_date + 1, 'until', next_listed)"
        forward_window = f"""OVER (PARTITION BY site_id ORDER BY ordinal
            RANGE BETWEEN CURRENT ROW AND {length - 1} FOLLOWING)"""
        steps = """concat(
            array(named_struct('step_date', school_date, 'step', 1)),
            transform(gaps, g -> named_struct('step_date', g.since, 'step', -1)),
            transform(gaps, g -> named_struct('step_date', g.until, 'step', 1)),
            array(named_struct('step_date', expires_on, 'step', -1))
        )"""
        return (
            self.days()
            .selectExpr("*", f"{next_listed} AS next_listed")
            .selectExpr(
                *SITE_DAY,
                f"max(school_date + 1) {forward_window} AS expires_on",
                f"collect_list(if(next_listed > school_date + 1, {gap}, NULL)) {forward_window} AS gaps",
            )
            .withColumns(
                column_map(
                    gaps="filter(gaps, g -> g.since > school_date AND g.until < expires_on)"
                )
            )
            .selectExpr(*SITE_DAY, "expires_on", f"{steps} AS steps")
        )
