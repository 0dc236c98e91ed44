"""Synthetic data for six students over ten days of January 2024, small enough to verify by hand.

All four sites are closed from the 13th to the 15th. Site 3 is also closed on the 11th and site 4 on
the 17th. The last five school days through the 17th are therefore 10, 11, 12, 16, 17 at sites 1
and 2, but 9, 10, 12, 16, 17 at site 3.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.config import DEFAULT_POLICY, Policy
from rollbook.sources import schemas
from rollbook.sources.calendar import SchoolCalendar
from rollbook.sources.feeds import combine_feeds
from rollbook.sources.inputs import Inputs
from tests.support import make_df

_FLAGS = ("is_present", "is_tardy", "is_excused", "is_unreconciled_absence")
_CODES = {
    "P": (True, False, None, False),
    "T": (True, True, None, False),
    "Q": (True, None, None, False),
    "E": (False, False, True, False),
    "X": (False, False, False, False),
    "U": (False, False, None, True),
    "N": (None, None, None, None),
}


def january(day: int) -> date:
    return date(2024, 1, day)


TODAY = january(17)
CLOCK_DATE = january(18)


def make_enrolment_row(student, site, state, sis_id, day=17, **overrides) -> dict:
    row = {
        "student_id": student,
        "site_id": site,
        "state": state,
        "sis_student_id": sis_id,
    }
    defaults = {
        "school_type": "high_school",
        "include_student": True,
        "is_regular_year": True,
    }
    return (
        row
        | defaults
        | {"school_date": january(day), "academic_year": 2024}
        | overrides
    )


def record(sis_id, attendance_fraction, date_str="2024-01-17") -> dict:
    return dict(
        zip(
            schemas.FEED.names,
            (sis_id, date_str, 100 * attendance_fraction, attendance_fraction),
        )
    )


def marks(student, site, codes_by_day: str, **overrides) -> list[dict]:
    """Build attendance rows from a string such as ``16=PP 17=-T``.

    Each entry maps a day of January to one code per period; ``-`` skips a period.
    """
    return [
        {
            "student_id": student,
            "site_id": site,
            "period_order": period,
            "academic_year": 2024,
        }
        | {"as_of": january(int(day)), "school_date": january(int(day))}
        | dict(zip(_FLAGS, _CODES[code]))
        | overrides
        for day, codes in (entry.split("=") for entry in codes_by_day.split())
        for period, code in enumerate(codes, start=1)
        if code != "-"
    ]


@dataclass
class School:
    """Example tables stored as lists of rows, which tests can modify before building inputs."""

    calendar: list[dict]
    roster: list[dict]
    periods: list[dict]
    feeds: dict[str, list[dict]]
    history: list[dict]

    def inputs(self, spark: SparkSession, policy: Policy = DEFAULT_POLICY) -> Inputs:
        return Inputs(
            SchoolCalendar(make_df(spark, schemas.CALENDAR, self.calendar)),
            make_df(spark, schemas.ROSTER, self.roster),
            make_df(spark, schemas.PERIODS, self.periods),
            combine_feeds(
                {
                    state: make_df(spark, schemas.FEED, rows)
                    for state, rows in self.feeds.items()
                }
            ),
            policy,
        )

    def stored(self, spark: SparkSession) -> DataFrame:
        return make_df(spark, schemas.DAY_FACTS, self.history)


def make_example_school() -> School:
    last_year = {"school_date": date(2023, 5, 10), "academic_year": 2023}
    return School(
        calendar=[
            {
                "site_id": site,
                "calendar_date": january(day),
                "is_school_day": day not in (13, 14, 15)
                and (site, day) not in ((3, 11), (4, 17)),
                "is_ms_expeditions": True,
                "is_hs_expeditions": False,
            }
            for site in (1, 2, 3, 4)
            for day in range(8, 18)
        ],
        roster=[
            make_enrolment_row(101, 2, "CA", 1, school_type="middle_school"),
            make_enrolment_row(
                102, 1, "CA", 2, school_type=None, include_student=False
            ),
            make_enrolment_row(103, 4, "CA", 3),
            make_enrolment_row(201, 3, "WA", 1),
            make_enrolment_row(202, 3, "WA", 2),
            make_enrolment_row(301, 2, "OR", 9),
        ],
        periods=[
            *marks(101, 2, "8=XE 16=PP 17=TQEXUN"),
            *marks(101, 2, "8=X", **last_year),
            *marks(102, 1, "17=-P"),
            *marks(201, 3, "17=TXXX"),
            *marks(202, 3, "16=P"),
        ],
        feeds={
            "CA": [record(1, 0.25), record(2, 1.0, "n/a"), record(3, 1.0)],
            "WA": [record(1, 0.25), record(2, 0.5, "01/17/2024")],
        },
        history=[
            *marks(101, 2, "8=X 9=P 10=T 11=P 12=X 16=P"),
            *marks(101, 2, "8=X", **last_year),
            *marks(102, 1, "16=P"),
            *marks(103, 4, "16=P"),
            *marks(201, 3, "8=P 9=P 10=X 12=P 16=P"),
        ],
    )
