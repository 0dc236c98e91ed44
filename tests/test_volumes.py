"""Tests for the shuffle volume and task counts of audits and reports."""

from __future__ import annotations

from datetime import date

import pytest

from rollbook.audits.history import detect_source_drift, find_marks_changed_since_load
from rollbook.audits.inputs import audit_table_grain
from rollbook.audits.roster import find_feed_mismatches
from rollbook.models.marking import rank_rolls
from rollbook.operators.day_facts import build_day_facts
from rollbook.operators.marks import pack_marks, unpack_marks
from rollbook.reports.sites import compute_unreconciled_backlog
from rollbook.reports.students import find_skipped_classes, find_truancy_threshold_dates
from rollbook.sources import schemas
from rollbook.sources.inputs import Inputs
from rollbook.sources.sizing import (
    MAX_BROADCAST_ROWS_SETTING,
    ROWS_PER_TASK_SETTING,
    estimate_task_count,
)
from rollbook.sources.storage import materialize
from tests.support import (
    days_between,
    make_df,
    sort_rows,
    rows_moved,
    collect_sorted_rows,
    write_tables,
)
from tests.worked_example import make_example_school

DAY = date(2022, 1, 17)
STUDENTS, MARKS = 5_000, 35_000
TERM = days_between(date(2021, 9, 1), DAY)
CLASS = range(40)


@pytest.fixture(scope="module")
def school_day(spark):
    """Seven period marks per student; 1% of students have an unexcused last-period absence."""
    return materialize(
        spark.range(STUDENTS, numPartitions=4)
        .selectExpr("id AS student_id", "explode(sequence(1L, 7L)) AS period_order")
        .selectExpr(
            "*",
            f"DATE '{DAY}' AS as_of",
            f"DATE '{DAY}' AS school_date",
            "2L AS site_id",
            "2022L AS academic_year",
            "student_id % 100 > 0 OR period_order < 7 AS is_present",
            "false AS is_tardy",
            "NOT is_present AS is_unreconciled_absence",
            "false AS is_excused",
        )
        .select(schemas.PERIODS.names)
    )


@pytest.fixture(scope="module")
def term(spark, tmp_path_factory) -> Inputs:
    """Inputs for students enrolled all term, each absent when the day of month equals their ID."""
    student_days = [(student, day) for student in CLASS for day in TERM]
    keys = [
        dict(student_id=student, site_id=2, school_date=day)
        for student, day in student_days
    ]
    tables = {
        "school_calendar": [
            dict(site_id=2, calendar_date=day, is_school_day=True) for day in TERM
        ],
        "student_roster": [
            dict(key, sis_student_id=key["student_id"], state="WA") for key in keys
        ],
        "period_attendance": [
            dict(key, period_order=1, is_tardy=False) for key in keys
        ],
        "sis_feed_wa": [
            dict(
                _studentid=student,
                _calendardate=str(day),
                _attendancevalue=float(is_present),
            )
            for student, day in student_days
            for is_present in [day.day != student]
        ],
    }
    return Inputs.read(spark, write_tables(tmp_path_factory.mktemp("term"), tables))


@pytest.fixture
def small_broadcasts(setting):
    setting(MAX_BROADCAST_ROWS_SETTING, "10")


def test_pack_unpack_round_trip_preserves_distinct_rows(spark):
    rows = [
        dict(
            student_id=1,
            site_id=2,
            school_date=DAY,
            period_order=period,
            as_of=as_of,
            **flags,
        )
        for period in (-(2**63), -17, -1, 0, 1, 1, 15, 16, 64, 2**63 - 1, None)
        for as_of in (None, date(1969, 12, 31), DAY)
        for flags in (
            {},
            {"is_present": True, "is_tardy": False},
            {"is_excused": period == 1},
        )
    ]
    periods_df = make_df(spark, schemas.PERIODS, rows)
    expected_df = (
        periods_df.filter("period_order IS NOT NULL").drop("academic_year").distinct()
    )
    assert collect_sorted_rows(
        unpack_marks(pack_marks(periods_df)), *expected_df.columns
    ) == collect_sorted_rows(expected_df)


def test_task_count_scales_with_row_count(setting, school_day):
    setting(ROWS_PER_TASK_SETTING, "10")
    assert (
        estimate_task_count(school_day),
        estimate_task_count(school_day.union(school_day)),
    ) == (3_500, 7_000)


def test_changed_marks_audit_shuffles_at_day_grain(spark, school_day):
    history_df = make_df(
        spark, schemas.DAY_FACTS, [dict(as_of=DAY, school_date=DAY, site_id=2)]
    )
    periods_df = school_day.selectExpr(
        "* EXCEPT (as_of)", "as_of + int(NOT is_present) AS as_of"
    )
    with rows_moved(spark) as metrics:
        (result,) = find_marks_changed_since_load(history_df, periods_df).collect()
    assert (result.num_marks, result.num_new) == (MARKS, 50)
    assert metrics["shuffled"] < MARKS / 3


def test_reconciliation_shuffles_unshared_sis_ids_once(spark):
    inputs = make_example_school().inputs(spark)
    roster_df = (
        inputs.roster.filter("student_id = 101")
        .drop("student_id", "sis_student_id")
        .selectExpr("*", f"explode(sequence(1L, {STUDENTS}L)) AS student_id")
        .selectExpr("*", "-greatest(student_id, 3) AS sis_student_id")
    )
    with rows_moved(spark) as metrics:
        mismatches = find_feed_mismatches(
            roster_df, inputs.feeds, inputs.calendar
        ).collect()
    student_counts = sorted(
        row.num_students for row in mismatches if row.problem == "no_feed_row"
    )
    assert student_counts == [1] * (STUDENTS - 3) + [3]
    assert metrics["shuffled"] < 1.5 * STUDENTS


def test_rank_rolls_shuffles_at_day_grain(spark, school_day):
    inputs = make_example_school().inputs(spark)
    with rows_moved(spark) as metrics:
        ranked_df = rank_rolls(school_day, inputs.roster, inputs.feeds)
        counts = collect_sorted_rows(
            ranked_df, "period_order", "num_marks", "num_unchanged"
        )
    assert counts[-2:] == [(6, STUDENTS, STUDENTS), (7, STUDENTS, STUDENTS - 50)]
    assert metrics["shuffled"] < MARKS / 3


def test_grain_audit_groups_adjacent_keys_to_reduce_shuffle(spark, school_day):
    absent_df = school_day.filter("NOT is_present")
    null_year_df = absent_df.selectExpr(
        "* EXCEPT (academic_year)", "bigint(NULL) AS academic_year"
    )
    null_key_df = absent_df.selectExpr("* EXCEPT (site_id)", "bigint(NULL) AS site_id")
    periods_df = (
        school_day.union(absent_df).unionByName(null_year_df).unionByName(null_key_df)
    )
    with rows_moved(spark) as metrics:
        audit_rows = collect_sorted_rows(
            audit_table_grain("marks", periods_df, schemas.MARK_KEY)
        )
    assert audit_rows == [("marks", MARKS + 150, 50, MARKS, 50, 50)]
    assert metrics["shuffled"] < MARKS / 3


def test_truancy_report_avoids_full_shuffle_above_broadcast_limit(
    spark, small_broadcasts, school_day
):
    with rows_moved(spark) as metrics:
        threshold_rows = collect_sorted_rows(
            find_truancy_threshold_dates(school_day, [1])
        )
    assert threshold_rows == [
        (student, 2022, 1, DAY, 2) for student in range(0, STUDENTS, 100)
    ]
    assert metrics["shuffled"] < MARKS / 3


def test_skipped_classes_report_avoids_full_shuffle_above_broadcast_limit(
    spark, small_broadcasts, school_day
):
    with rows_moved(spark) as metrics:
        skipped_classes = collect_sorted_rows(find_skipped_classes(school_day))
    assert skipped_classes == [
        (student, DAY, 2, 1, 7, False) for student in range(0, STUDENTS, 100)
    ]
    assert metrics["shuffled"] < MARKS / 3


def test_backlog_report_avoids_full_shuffle_above_broadcast_limit(
    spark, small_broadcasts, school_day
):
    calendar = make_example_school().inputs(spark).calendar
    with rows_moved(spark) as metrics:
        assert collect_sorted_rows(
            compute_unreconciled_backlog(school_day, calendar, DAY)
        ) == [(2, 0, 50, 50, DAY)]
    assert metrics["shuffled"] < MARKS / 3


def test_day_facts_join_batches_dates_to_reduce_shuffle(spark, term):
    with rows_moved(spark) as metrics:
        facts = collect_sorted_rows(
            build_day_facts(term), "student_id", "school_date", "is_present", "is_tardy"
        )
    assert facts == [
        (student, day, day.day != student, False) for student in CLASS for day in TERM
    ]
    assert metrics["shuffled"] < len(facts) / 2


def test_drift_detection_shuffles_daily_rows_only_for_comparison(spark, term):
    history_rows = [
        dict(
            student_id=student,
            site_id=2,
            school_date=day,
            is_present=True,
            is_tardy=False,
        )
        for student in CLASS
        for day in TERM
    ]
    with rows_moved(spark) as metrics:
        drift_rows = collect_sorted_rows(
            detect_source_drift(term, make_df(spark, schemas.DAY_FACTS, history_rows))
        )
    assert drift_rows == [(day, day.day, 2, "changed", True, False) for day in TERM]
    assert metrics["shuffled"] < 3 * len(history_rows)


def test_drift_detection_batches_dates_to_reduce_shuffle(spark, term):
    def make_fact_row(student, day, **overrides):
        defaults = dict(site_id=2, is_present=day.day != student, is_tardy=False)
        return dict(defaults, student_id=student, school_date=day) | overrides

    history_rows = [
        make_fact_row(student, day)
        for student in CLASS
        for day in TERM
        if (student, day) != (0, DAY)
    ]
    history_rows += [
        make_fact_row(1, DAY, site_id=None),
        make_fact_row(2, DAY, is_present=False),
        make_fact_row(3, DAY),
    ]
    history_rows += [
        make_fact_row(17, DAY, is_present=None),
        make_fact_row(99, DAY, is_present=None),
    ]
    history_rows += [make_fact_row(39, day, is_tardy=None) for day in TERM]
    with rows_moved(spark) as metrics:
        drift_rows = detect_source_drift(
            term, make_df(spark, schemas.DAY_FACTS, history_rows)
        ).collect()
    assert sort_rows(map(tuple, drift_rows)) == sort_rows(
        [
            (DAY, 0, 2, "only_in_sources", None, True),
            (DAY, 1, None, "only_stored", True, None),
            (DAY, 2, 2, "changed", True, True),
            (DAY, 17, 2, "changed", False, False),
            (DAY, 99, 2, "only_stored", None, None),
            *((day, 39, 2, "changed", True, True) for day in TERM),
        ]
    )
    assert metrics["shuffled"] < len(history_rows)
