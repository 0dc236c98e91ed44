"""Tests that compare general-purpose operators with brute-force results."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import desc

from rollbook.audits.roster import build_identity_clusters
from rollbook.operators.ordering import add_row_numbers
from rollbook.sources import schemas
from rollbook.sources.calendar import SchoolCalendar
from tests.support import days_between, make_df, collect_sorted_rows


def test_identity_clusters_handle_long_chain_large_star_and_singletons(spark):
    chain = [
        (student_id, "CA", student_id + offset)
        for student_id in range(200)
        for offset in (0, 1)
    ]
    star = [(student_id, "WA", 5) for student_id in range(1000, 4000)]
    singletons = [
        (-1, "OR", 5),
        (-2, "OR", 5),
        (-3, "CA", None),
        (-4, "CA", None),
        (None, "CA", 3),
    ]
    columns = ("student_id", "state", "sis_student_id")
    rows = [dict(zip(columns, row)) for row in chain + chain + star + singletons]
    assert collect_sorted_rows(
        build_identity_clusters(make_df(spark, schemas.ROSTER, rows))
    ) == [
        *((student_id, student_id, 1) for student_id in range(-4, 0)),
        *((student_id, 0, 200) for student_id in range(200)),
        *((student_id, 1000, 3000) for student_id in range(1000, 4000)),
    ]


def test_row_numbers_are_consecutive_across_range_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered = add_row_numbers(spark.range(10_000), [desc("id")], "position")
    assert len(numbered.inputFiles()) > 1
    assert collect_sorted_rows(numbered) == [
        (value, 10_000 - value) for value in range(10_000)
    ]


@pytest.mark.parametrize("length", [1, 5])
def test_cumulative_calendar_steps_match_window_membership(spark, length):
    rng = random.Random(length)
    dates = days_between(date(2022, 1, 1), date(2022, 3, 1))
    is_open = {day: rng.random() < 0.5 for day in dates[:-1] if rng.random() < 0.7}
    rows = [
        {"site_id": 1, "calendar_date": day, "is_school_day": flag}
        for day, flag in is_open.items()
    ]
    rows += [row | {"is_school_day": None} for row in rows]
    calendar = SchoolCalendar(make_df(spark, schemas.CALENDAR, rows))

    run_dates_by_day = defaultdict(list)
    for day, run_date in (
        (day, end_date) for day in is_open for end_date in is_open if day <= end_date
    ):
        if sum(is_open[other] for other in is_open if day < other <= run_date) < length:
            run_dates_by_day[day].append(run_date)

    steps = dict(
        calendar.trailing_steps(length).select("school_date", "steps").collect()
    )
    assert set(steps) == set(is_open)
    for day, changes in steps.items():
        totals = [
            sum(
                delta for effective_date, delta in changes if effective_date <= run_date
            )
            for run_date in dates
        ]
        assert totals == [int(run_date in run_dates_by_day[day]) for run_date in dates]
