"""Academic years, date ranges and date parsing for the state feeds."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from rollbook.config import DEFAULT_POLICY, Policy
from rollbook.functions.expressions import literal

_YEAR = "(?!0000)[0-9]{4}"
_MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
# Searching a string for more substrings than this is slower than parsing it.
_MAX_DATE_FRAGMENTS = 10


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``. An omitted end is unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def on(cls, day: date) -> DateRange:
        """Create a range containing a single date."""
        return cls(day, day)

    @property
    def is_single_day(self) -> bool:
        """Whether the range contains exactly one date."""
        return self.first is not None and self.first == self.last

    def __contains__(self, day: date) -> bool:
        return (self.first or date.min) <= day <= (self.last or date.max)

    def covers(self, column: str = "school_date") -> str:
        """Build a predicate that checks ``column`` is within the range. Nulls never match."""
        conditions = [f"{column} IS NOT NULL"]
        if self.first:
            conditions.append(f"{column} >= {literal(self.first)}")
        if self.last:
            conditions.append(f"{column} <= {literal(self.last)}")
        return "(" + " AND ".join(conditions) + ")"


ALL_DATES = DateRange()


def get_as_of_date(clock_date: date | None = None) -> date:
    """Return the ``as_of`` date for a load: the day before ``clock_date`` (default: today)."""
    return (clock_date or date.today()) - timedelta(days=1)


def academic_year(day: str = "school_date", policy: Policy = DEFAULT_POLICY) -> str:
    """Derive the academic year from a date, ignoring any year label on the row."""
    # Shift the year end to 31 December, in the direction that does not cross a leap day.
    end_day_of_year = date(2000, *policy.year_end).timetuple().tm_yday
    if policy.year_end >= (2, 29):
        return f"bigint(year(date_add({day}, {366 - end_day_of_year})))"
    return f"bigint(year(date_sub({day}, {end_day_of_year})) + 1)"


def academic_year_of(day: date, policy: Policy = DEFAULT_POLICY) -> int:
    """Compute :func:`academic_year` in Python for a date known at planning time."""
    return day.year + ((day.month, day.day) > policy.year_end)


def iso_weekday(day: str = "school_date") -> str:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return f"bigint(weekday({day}) + 1)"


def month_start(day: str = "school_date") -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({day}, 'month')"


def parse_feed_date(column: str) -> str:
    """Parse a feed's date string, returning null if it is invalid.

    After trimming spaces, the value must be a valid date in ASCII digits, formatted as
    ``yyyy-MM-dd`` (anything after a following space or ``T`` is ignored), ``M/d/yyyy`` or
    ``dd-MMM-yyyy``. Each format is matched by regex and normalised to year-first order. Spark's
    built-in parsers are more lenient, accepting a bare ``2022`` for example, and their result
    depends on the session time zone.
    """
    trimmed = f"trim({column})"
    year = f"substring({trimmed}, -4)"
    month_number = (
        f"find_in_set(upper(substring({trimmed}, 4, 3)), '{','.join(_MONTHS)}')"
    )
    return rf"""try_cast(CASE
        WHEN {column} RLIKE r'^ *{_YEAR}-[0-9]{{2}}-[0-9]{{2}}(?:[ T]|\z)'
            THEN substring({trimmed}, 1, 10)
        WHEN {column} RLIKE r'^ *[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR} *\z'
            THEN concat_ws('-', {year}, replace(substring_index({trimmed}, '/', 2), '/', '-'))
        WHEN {column} RLIKE r'^ *[0-9]{{2}}-[A-Za-z]{{3}}-{_YEAR} *\z'
            THEN concat_ws('-', {year}, {month_number}, substring({trimmed}, 1, 2))
    END AS date)"""


def build_date_prefilter(column: str, date_range: DateRange) -> str:
    """Build a cheap substring predicate that matches every parseable date string in the range.

    Filters on a parsed date cannot be pushed down to Parquet, but substring filters can be checked
    against a row group's dictionary. This lets a single-day job skip a feed's other days, and a
    backfill skip other years, without parsing or even reading them.
    """
    if not (date_range.first and date_range.last) or date_range.last < date_range.first:
        return "true"
    if date_range.is_single_day:
        fragments = _get_date_fragments(date_range.first)
    else:
        fragments = {
            f"{year:04}"
            for year in range(date_range.first.year, date_range.last.year + 1)
        }
    if len(fragments) > _MAX_DATE_FRAGMENTS:
        return "true"
    return (
        "("
        + " OR ".join(
            f"contains({column}, '{fragment}')" for fragment in sorted(fragments)
        )
        + ")"
    )


def _get_date_fragments(day: date) -> set[str]:
    month_initial = _MONTHS[day.month - 1][0]
    return {
        day.isoformat(),
        f"{day.month}/{day.day}/{day.year:04}",
        f"{day.month}/{day.day:02}/{day.year:04}",
        f"{day.day:02}-{month_initial}",
        f"{day.day:02}-{month_initial.lower()}",
    }
