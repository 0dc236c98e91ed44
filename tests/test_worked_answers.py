"""Test audits and reports against hand-computed results on small synthetic datasets.

Every case includes a null, a tie or conflict, and values on both sides of a rule's boundary.
"""

from __future__ import annotations

import hashlib
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from rollbook.catalog import QUERIES
from tests.support import assert_same_rows, collect_sorted_rows, write_tables
from tests.worked_example import make_enrolment_row, marks, record

JUNE_30 = date(2021, 6, 30)
JULY_1 = date(2021, 7, 1)
CASES = {}


def case(build):
    """Register a builder of input tables and expected rows for the query with the same name."""
    CASES[build.__name__] = build
    return build


def tables(calendar=(), roster=(), periods=(), history=(), ca=(), wa=()) -> dict:
    return {
        "school_calendar": calendar,
        "student_roster": roster,
        "period_attendance": periods,
        "attendance_history": history,
        "sis_feed_ca": ca,
        "sis_feed_wa": wa,
    }


def feb(day: int) -> date:
    """Return a February 2022 date, rolling over for out-of-range days. The 7th is a Monday."""
    return date(2022, 1, 31) + timedelta(days=day)


def make_mark_rows(student, site, day: date, codes: str, **overrides) -> list[dict]:
    """Build one day's attendance marks from one code per period.

    Codes: P present, T tardy, E excused, X unexcused, U unreconciled, N null.
    """
    defaults = {"as_of": day, "school_date": day, "academic_year": 2022}
    return marks(student, site, f"1={codes}", **(defaults | overrides))


def run(student, site, start_date: date, codes: str, **overrides) -> list[dict]:
    """Build one row per consecutive date using ``make_mark_rows`` codes; ``-`` skips a date."""
    daily_rows = (
        make_mark_rows(student, site, start_date + timedelta(offset), code, **overrides)
        for offset, code in enumerate(codes)
    )
    return [row for rows in daily_rows for row in rows]


def make_roster_rows(student, site, *days: date, state="CA", sis_id=None) -> list[dict]:
    row = make_enrolment_row(student, site, state, sis_id, academic_year=2022)
    return [row | {"school_date": day} for day in days]


def make_calendar_rows(site, *days: date, flag=True) -> list[dict]:
    return [
        {"site_id": site, "calendar_date": day, "is_school_day": flag} for day in days
    ]


def feb_range(first_day: int, last_day: int) -> list[date]:
    return [feb(day) for day in range(first_day, last_day + 1)]


@case
def truancy_notices():
    periods = run(1, 3, feb(1), "XXUXXX") + make_mark_rows(1, 2, feb(6), "XX")
    # Feb 2 is excused later, Feb 4 has conflicting marks, and a null as_of never takes precedence.
    periods += make_mark_rows(1, 3, feb(2), "E", as_of=feb(9)) + make_mark_rows(
        1, 3, feb(4), "P"
    )
    periods += make_mark_rows(1, 3, feb(5), "P", as_of=None)
    periods += run(2, 3, JUNE_30, "XXX") + run(None, 3, feb(1), "XXX")
    return tables(periods=periods), [(1, 2022, 3, feb(6), 2)]


@case
def class_cutting():
    periods = make_mark_rows(1, 2, feb(7), "XPXTX") * 2 + make_mark_rows(
        2, 2, feb(7), "PUEXN"
    )
    periods += make_mark_rows(3, 2, feb(7), "XX") + make_mark_rows(3, 2, feb(7), "P")
    periods += make_mark_rows(4, 2, feb(7), "PX") + make_mark_rows(
        4, 2, feb(7), "-E", as_of=feb(8)
    )
    periods += (
        make_mark_rows(5, 2, feb(7), "P")
        + make_mark_rows(5, 3, feb(7), "-X")
        + make_mark_rows(None, 2, feb(7), "PX")
    )
    return tables(periods=periods), [
        (1, feb(7), 2, 2, 3, True),
        (2, feb(7), 2, 1, 4, False),
        (3, feb(7), 2, 1, 2, False),
    ]


@case
def absence_streaks():
    history = run(1, 2, feb(1), "XX--XNXXPXXX") + run(1, 3, feb(1), "N")
    history += run(None, 2, feb(1), "XXX")
    history += (
        run(2, 2, feb(1), "XXX") + run(2, 3, feb(2), "P") + run(3, 2, JUNE_30, "XXX")
    )
    return tables(history=history), [
        (1, feb(1), feb(5), 3, False),
        (1, feb(10), feb(12), 3, True),
    ]


@case
def enrolment_spells():
    calendar = make_calendar_rows(2, JUNE_30, JULY_1, feb(4), *feb_range(7, 9))
    calendar += make_calendar_rows(2, feb(5), feb(7), flag=None)
    roster = make_roster_rows(1, 2, feb(4), feb(5), feb(7), feb(7), feb(9), state=None)
    roster += make_roster_rows(2, 2, JUNE_30, JULY_1) + make_roster_rows(
        None, 2, feb(4)
    )
    return tables(calendar, roster), [
        (1, 2, feb(4), feb(7), 2),
        (1, 2, feb(9), feb(9), 1),
        (2, 2, JUNE_30, JUNE_30, 1),
        (2, 2, JULY_1, JULY_1, 1),
    ]


@case
def student_transfers():
    roster = (
        make_roster_rows(1, 2, feb(-1), feb(0))
        + make_roster_rows(1, 3, feb(0), feb(1))
        + make_roster_rows(1, None, feb(1))
    )
    roster += make_roster_rows(2, 5, JUNE_30) + make_roster_rows(2, 4, feb(1))
    history = (
        run(1, 2, feb(-28), "PPNX") + run(1, 2, feb(1), "P") + run(1, 3, feb(27), "PXP")
    )
    expected = [(1, feb(1), 2, 3, 33.3, 50.0), (2, feb(1), 5, 4, None, None)]
    return tables(roster=roster, history=history), expected


@case
def history_drift():
    roster = [
        row
        for student in (1, 2, 3, 4)
        for row in make_roster_rows(student, 2, feb(7), feb(8), sis_id=student)
    ]
    feed = [
        record(sis_id, fraction, "2022-02-07")
        for sis_id, fraction in [(2, 1.0), (2, 0.0), (3, 1.0), (4, 0.0)]
    ]
    history = (
        run(1, 2, feb(7), "N") * 2 + run(2, 2, feb(7), "Q") + run(3, 2, feb(7), "P")
    )
    history += run(5, 2, feb(7), "X") + run(None, 2, feb(7), "P")
    return tables(
        make_calendar_rows(2, feb(7), feb(8)), roster, history=history, ca=feed
    ), [
        (feb(7), 2, 2, "changed", True, True),
        (feb(7), 3, 2, "changed", True, True),
        (feb(7), 4, 2, "only_in_sources", None, False),
        (feb(7), 5, 2, "only_stored", False, None),
    ]


@case
def identity_merged_absence():
    # Student ID 1 replaces ID 2. Students 3 and 4 have overlapping enrolments, and 4 uses 3's
    # SIS ID for one day.
    roster = make_roster_rows(2, 5, *feb_range(1, 5), sis_id=10) + make_roster_rows(
        1, 6, *feb_range(6, 20), sis_id=10
    )
    roster += make_roster_rows(3, 5, *feb_range(1, 5), sis_id=20) + make_roster_rows(
        4, 5, feb(5), sis_id=20
    )
    roster += (
        make_roster_rows(4, 5, *feb_range(6, 9), sis_id=21)
        + make_roster_rows(7, 5, feb(1))
        + make_roster_rows(8, 5, feb(2))
    )
    history = (
        run(2, 5, feb(1), "XXPPN")
        + run(1, 6, feb(6), "P" * 15)
        + run(7, 5, feb(1), "X")
    )
    history += run(3, 5, feb(1), "PPPPX") + run(4, 5, feb(5), "PXPPP")
    return tables(roster=roster, history=history), [
        (1, 2022, 6, 20, 2, 1, 10.0, True, 1, 2, False),
        (3, 2022, 5, 5, 1, 0, 20.0, True, 3, 1, True),
        (4, 2022, 5, 5, 1, 0, 20.0, True, 3, 1, True),
    ]


@case
def history_missed_marks():
    history = [
        row for site in (2, 3, 4) for row in run(1, site, feb(7), "P", as_of=feb(8))
    ]
    after_load = {"as_of": feb(9)}
    periods = make_mark_rows(1, 2, feb(7), "PXP", as_of=feb(8)) + make_mark_rows(
        1, 2, feb(7), "PE-P", **after_load
    )
    periods += make_mark_rows(1, 3, feb(7), "PP", as_of=None) + make_mark_rows(
        1, 3, feb(7), "T", **after_load
    )
    periods += make_mark_rows(1, 4, feb(7), "P") + make_mark_rows(
        1, 4, feb(7), "P", **after_load
    )
    periods += make_mark_rows(None, 4, feb(7), "X", **after_load)
    return tables(periods=periods, history=history), [
        (3, feb(7), feb(8), feb(9), 2, 0, 1, 0, 1, 50.0, 1),
        (2, feb(7), feb(8), feb(9), 4, 1, 1, 1, 0, 50.0, 2),
    ]


@case
def attendance_tiers():
    history = [
        row
        for n in (21, 20, 11, 10, 6, 5)
        for row in run(n, 2, feb(1), "X".ljust(n, "N"))
    ]
    history += (
        run(1, 2, feb(1), "X") + run(1, 3, feb(1), "P") + run(None, 2, feb(1), "X")
    )
    return tables(history=history), [(2, 2022, 7, 2, 2, 2, 1, 42.9)]


@case
def chronic_absence():
    history = run(1, 3, JUNE_30, "PXNPPPPPPPP") + run(1, 2, date(2021, 7, 10), "X")
    history += run(2, 3, JULY_1, "X" + "P" * 10) + run(None, 3, JULY_1, "X")
    return tables(history=history), [
        (1, 2021, 3, 1, 0, 0, 0.0, False),
        (1, 2022, 2, 10, 1, 1, 10.0, True),
        (2, 2022, 3, 11, 1, 0, 9.1, False),
    ]


@case
def day_absence_reasons():
    history = [
        row for student in (1, 2, 3, 4, 5, None) for row in run(student, 2, feb(7), "X")
    ]
    history += run(5, 2, feb(7), "P")
    periods = make_mark_rows(1, 2, feb(7), "UEP") + make_mark_rows(
        1, 2, feb(7), "E", as_of=feb(20)
    )
    periods += make_mark_rows(2, 2, feb(7), "UE") + make_mark_rows(3, 2, feb(7), "X")
    periods += make_mark_rows(3, 2, feb(7), "-U", is_unreconciled_absence=None)
    return tables(periods=periods, history=history), [
        (1, feb(7), 2, 2, False, True),
        (2, feb(7), 2, 2, True, None),
        (3, feb(7), 2, 2, None, False),
        (4, feb(7), 2, 0, None, None),
    ]


@case
def dual_enrolments():
    roster = make_roster_rows(1, 2, *feb_range(1, 3), feb(3)) + make_roster_rows(
        1, 3, *feb_range(2, 4), state="WA"
    )
    roster += (
        make_roster_rows(1, 4, feb(3), state="wa")
        + make_roster_rows(2, 2, feb(1))
        + make_roster_rows(2, None, feb(1))
    )
    return tables(roster=roster), [
        (1, 2, 3, 2, feb(2), feb(3), True),
        (1, 2, 4, 1, feb(3), feb(3), False),
        (1, 3, 4, 1, feb(3), feb(3), False),
    ]


@case
def site_daily_attendance():
    history = make_mark_rows(None, 1, feb(7), "TPP" + "N" * 12) + make_mark_rows(
        1, 1, feb(7), "X", is_tardy=True
    )
    return tables(history=history), [(1, feb(7), 16, 3, 1, 12, 1, 18.8, 6.3)]


@case
def monthly_attendance_rollup():
    history = (
        run(1, 2, JUNE_30, "PXN") + run(1, 2, JULY_1, "P") + run(2, 3, JULY_1, "X")
    )
    history += run(3, 2, JULY_1, "P", include_student=None) + run(None, 2, JULY_1, "P")
    history = [
        {"include_student": True, "is_regular_year": True} | row for row in history
    ]
    return tables(history=history), [
        ("site_month", 2021, 2, date(2021, 6, 1), 1, 1, 1, 1.0, 100.0),
        ("site_year", 2021, 2, None, 1, 1, 1, 1.0, 100.0),
        ("year", 2021, None, None, 1, 1, 1, 1.0, 100.0),
        ("site_month", 2022, 2, JULY_1, 2, 2, 1, 0.5, 50.0),
        ("site_year", 2022, 2, None, 2, 2, 1, 0.5, 50.0),
        ("site_month", 2022, 3, JULY_1, 1, 1, 0, 0.0, 0.0),
        ("site_year", 2022, 3, None, 1, 1, 0, 0.0, 0.0),
        ("year", 2022, None, None, 2, 3, 1, 0.5, 33.3),
    ]


@case
def expeditions_comparison():
    history = run(1, 2, JUNE_30, "PTNX", is_expeditions=True) + run(1, 2, JULY_1, "P")
    history += run(None, 2, JULY_1, "P", is_expeditions=False) * 2
    return tables(history=history), [
        (2, 2021, 1, 0, 100.0, None, 0.0, None),
        (2, 2022, 3, 2, 33.3, 100.0, 33.3, 0.0),
    ]


@case
def period_slot_profile():
    periods = (
        make_mark_rows(1, 2, feb(7), "XX")
        + make_mark_rows(None, 2, feb(14), "TN")
        + make_mark_rows(1, 2, feb(6), "P")
    )
    periods += make_mark_rows(1, None, feb(7), "X")
    expected = [
        (2, 1, 1, 2, 50.0, 50.0, 1),
        (2, 1, 2, 2, 50.0, 0.0, 1),
        (2, 7, 1, 1, 0.0, 0.0, 3),
    ]
    return tables(periods=periods), expected


@case
def unreconciled_absence_aging():
    # The report date is feb(39), so marks dated feb(34) are five school days old.
    periods = (
        run(1, 2, feb(34), "UU----U")
        + make_mark_rows(2, 2, feb(35), "UU")
        + make_mark_rows(2, 2, feb(35), "E")
    )
    periods += make_mark_rows(2, 2, feb(35), "-E", as_of=feb(36))
    periods += make_mark_rows(1, 9, feb(1), "U") + make_mark_rows(None, 2, feb(1), "U")
    expected = [(2, 1, 1, 1, feb(34)), (2, 0, 2, 2, feb(35)), (9, 0, 1, 1, feb(1))]
    return (
        tables(make_calendar_rows(2, *feb_range(30, 45), feb(39)), periods=periods),
        expected,
    )


@case
def site_day_anomalies():
    history = run(1, 2, feb(1), "PX" * 10 + "NX") + run(1, 3, feb(1), "P" * 20 + "X")
    return tables(history=history), [
        *((2, feb(1 + offset), float(offset % 2), None, None) for offset in range(20)),
        (2, feb(22), 1.0, 0.5, 0.5 / math.sqrt(5 / 19)),
        *((3, feb(1 + offset), 0.0, None, None) for offset in range(20)),
        (3, feb(21), 1.0, 0.0, None),
    ]


@case
def presence_rule_comparison():
    feed = [record(1, fraction, "2/28/2022") for fraction in (0.0, 0.49, 0.5, math.nan)]
    feed += [record(None, 1.0, "01-feb-2022") | {"_attendancevalue": None}]
    feed += [record(1, 1.0, "2/29/2022")]
    return tables(wa=feed), [("WA", feb(1), 5, 80.0, 40.0, 1)]


@case
def weekly_register():
    history = (
        run(1, 2, feb(4), "PXXTPXN")
        + run(1, 2, feb(7), "PXN")
        + run(None, 2, feb(7), "P")
    )
    return tables(history=history), [
        (2, 1, feb(0), None, None, None, None, "P"),
        (2, 1, feb(7), "T", "P", "A", "U", None),
    ]


@case
def attendance_drop_watchlist():
    codes_by_student = {student: "PPPPPX" for student in range(1, 12)} | {
        12: "PPPNXX",
        13: "XPPPPP",
        14: "PXXXX",
    }
    periods = [
        row
        for student, student_codes in codes_by_student.items()
        for row in run(student, 2, feb(4), student_codes)
    ]
    roster = [
        row
        for student in codes_by_student
        for site in (1, 2)
        for row in make_roster_rows(student, site, feb(9))
    ]
    expected = [(2, 1, 12, 50.0, 40.0, 10.0)]
    expected += [(2, student + 1, student, 83.3, 80.0, 3.3) for student in range(1, 10)]
    return (
        tables(
            make_calendar_rows(1, feb(9)) + make_calendar_rows(2, *feb_range(4, 9)),
            roster,
            periods,
        ),
        expected,
    )


@case
def student_attendance_trend():
    history = run(1, 2, feb(1), "PPPPPXXXXX") + run(2, 2, feb(1), "PPPPPPPPPN")
    history += run(3, 2, feb(1), "P" * 10) + run(3, 3, feb(1), "X")
    expected = [(1, 2022, 10, 0.5, 3000 * -12.5 / 82.5), (3, 2022, 10, 1.0, 0.0)]
    return tables(history=history), expected


@case
def input_grain_audit():
    periods = make_mark_rows(1, 2, feb(7), "NP") * 2 + make_mark_rows(
        1, 2, feb(7), "-X"
    )
    periods += make_mark_rows(None, 2, feb(7), "P") * 2
    feed = [record(1, 1.0, "2022-02-07"), record(1, 0.0, "2022-02-07 ")]
    empty_tables = (
        "school_calendar",
        "student_roster",
        "sis_feed_wa",
        "attendance_history",
    )
    return tables(periods=periods, ca=feed), [
        ("period_attendance", 7, 2, 2, 2, 1),
        ("sis_feed_ca", 2, 0, 2, 0, 0),
        *((name, 0, 0, 0, 0, 0) for name in empty_tables),
    ]


@case
def academic_year_mislabels():
    periods = run(1, 2, JUNE_30, "PP") * 2 + make_mark_rows(1, 2, None, "P")
    history = run(None, 2, feb(1), "PP", academic_year=None)
    return tables(
        roster=make_roster_rows(1, 2, JULY_1), periods=periods, history=history
    ), [
        ("period_attendance", 2021, 2022, 2, 1, JUNE_30, JUNE_30),
        ("attendance_history", 2022, None, 2, 0, feb(1), feb(2)),
    ]


@case
def feed_date_rejects():
    feed = [
        record(1, 1.0, date_str)
        for date_str in (None, "", "2/29/2022", "2/29/2022", " 2/29/2024 ")
    ]
    return tables(ca=feed, wa=[record(None, 1.0, "")]), [
        ("CA", None, 1, 1),
        ("CA", "", 1, 1),
        ("CA", "2/29/2022", 2, 1),
        ("WA", "", 1, 0),
    ]


@case
def late_rows_impact():
    periods = make_mark_rows(1, 2, feb(9), "P") + make_mark_rows(
        1, 2, feb(8), "N", as_of=None
    )
    periods += make_mark_rows(3, 2, feb(10), "P")
    periods += make_mark_rows(1, 2, feb(9), "P", as_of=feb(10)) + make_mark_rows(
        2, 2, feb(9), "X", as_of=feb(10)
    )
    return tables(periods=periods), [(1, 2, 1, 50.0, 66.7), (2, 0, 1, None, 0.0)]


@case
def approx_arrival_lag():
    periods = run(1, 2, feb(1), "P" * 11, as_of=feb(11)) + make_mark_rows(
        1, 3, feb(2), "PP", as_of=feb(1)
    )
    periods += make_mark_rows(1, 2, feb(1), "P", as_of=None)
    return tables(periods=periods), [
        (2, 11, 10, 5, 9, 10, 10),
        (3, 2, 0, None, None, None, None),
    ]


@case
def roster_feed_reconciliation():
    student_sis_pairs = [(1, 1), (2, 2), (3, 2), (4, 4), (None, 4), (5, 5), (6, None)]
    roster = [
        row
        for student, sis_id in student_sis_pairs
        for row in make_roster_rows(student, 2, feb(6), feb(7), sis_id=sis_id)
    ]
    feed = [
        record(sis_id, fraction, "2/7/2022")
        for sis_id in (2, 4)
        for fraction in (0.0, 0.01)
    ]
    feed += [
        record(5, 1.0, "2/7/2022"),
        record(5, 1.0, "2/7/2022") | {"_pctdayposattpct": None},
    ]
    return tables(
        make_calendar_rows(2, feb(7)), roster, ca=feed, wa=[record(1, 1.0, "2/7/2022")]
    ), [
        ("CA", 1, feb(7), "no_feed_row", 1, 0),
        ("WA", 1, feb(7), "not_expected", 0, 1),
        ("CA", 2, feb(7), "shared_id", 2, 2),
        ("CA", 4, feb(7), "conflict", 1, 2),
    ]


@case
def site_freshness():
    history = run(1, 2, feb(6), "P", as_of=feb(20)) + make_mark_rows(
        None, 2, feb(7), "PP"
    )
    history += run(1, 1, feb(7), "P") + run(1, 9, feb(1), "N")
    calendar = make_calendar_rows(
        2, feb(7), feb(8), feb(8), feb(39), feb(40)
    ) + make_calendar_rows(2, feb(9), flag=None)
    return tables(calendar, history=history), [
        (2, feb(7), 2, feb(7), 2),
        (9, feb(1), 1, feb(1), 0),
    ]


@case
def history_load_audit():
    days = [feb(3), feb(4), feb(5), *feb_range(7, 9)]
    roster = (
        make_roster_rows(1, 2, *days)
        + make_roster_rows(2, 2, feb(8))
        + make_roster_rows(3, 2, feb(3), state="OR")
    )
    history = (
        run(1, 2, feb(3), "P-P-PPP")
        + run(1, 2, feb(7), "X")
        + run(None, 2, feb(3), "PP")
    )
    return tables(make_calendar_rows(2, *days), roster, history=history), [
        (feb(3), 2, 1, 1, 1, "ok"),
        (feb(4), 2, 1, 0, 0, "missing"),
        (feb(5), 2, 0, 1, 1, "unexpected"),
        (feb(7), 2, 1, 1, 2, "doubled"),
        (feb(8), 2, 2, 1, 1, "count_differs"),
    ]


@case
def day_period_agreement():
    history = (
        run(1, 2, feb(1), "PXNP") + run(1, 2, feb(1), "XN") + run(None, 2, feb(1), "P")
    )
    periods = run(1, 2, feb(1), "PXNPP") + run(1, 2, feb(1), "NN-X", as_of=feb(9))
    return tables(periods=periods, history=history), [
        (2, "present", "all_present", 1),
        (2, "absent", "all_absent", 1),
        (2, "unknown", "no_marks", 1),
        (2, "present", "mixed", 1),
    ]


@case
def attendance_audit_sample():
    history = [
        row
        for student in (*range(31), 0, None)
        for row in run(student, 7, feb(28), "P")
    ]
    history += run(1, 7, feb(29), "PXN")
    hash_sorted_ids = sorted(
        range(31),
        key=lambda student: hashlib.sha256(b"2022:7:2022-02-28:%d" % student).digest(),
    )
    expected = [
        (7, feb(28), student, rank, 31, 31 / 30)
        for rank, student in enumerate(hash_sorted_ids[:30], start=1)
    ]
    return tables(history=history), [*expected, (7, feb(29), 1, 1, 1, 1.0)]


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    """Map each selected query name to a future for its result rows.

    Query planning is single-threaded, so several queries run concurrently.
    """

    def run_query(name: str, data_dir) -> list[tuple]:
        return collect_sorted_rows(
            QUERIES[name](spark, write_tables(data_dir, CASES[name]()[0]))
        )

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in query_names
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(answers, name):
    assert_same_rows(answers[name].result(), CASES[name]()[1])
