"""Tests that history revisions update only the intended data and are idempotent."""

from __future__ import annotations

from rollbook.plans.history import HistoryTable
from rollbook.plans.revisions import backfill_metrics, reload_drifted
from rollbook.sources.schemas import DAY_FACTS, snapshot_schema
from tests.support import list_data_files, collect_sorted_rows
from tests.worked_example import (
    CLOCK_DATE,
    TODAY,
    make_enrolment_row,
    make_example_school,
    january,
    marks,
    record,
)


def test_drifted_student_is_reloaded_from_first_mismatched_date(spark, tmp_path):
    school = make_example_school()
    school.roster = [
        make_enrolment_row(n, 2, "CA", n, day) for n in (1, 2) for day in (16, 17)
    ]
    school.periods = marks(1, 2, "16=P 17=P") + marks(2, 2, "16=P 17=P")
    school.history = school.periods + marks(3, 2, "17=P") + marks(None, 2, "17=P")
    school.feeds["CA"] = [record(1, 0.0, "2024-01-16"), record(2, 1.0, "2024-01-16")]
    school.feeds["CA"] += [record(1, 1.0), record(2, 1.0)]
    history = HistoryTable(spark, str(tmp_path))
    history.adopt(school.stored(spark))

    assert reload_drifted(school.inputs(spark), history, CLOCK_DATE) == 2
    assert collect_sorted_rows(
        history.read(), "student_id", "school_date", "pct_days_present_ytd"
    ) == [
        (1, january(16), 0.0),
        (1, TODAY, 50.0),
        (2, january(16), None),
        (2, TODAY, None),
        (None, TODAY, None),
    ]
    files_before = list_data_files(history.location)
    assert reload_drifted(school.inputs(spark), history, CLOCK_DATE) == 0
    assert list_data_files(history.location) == files_before


def test_backfill_adds_metrics_in_place_and_preserves_facts(spark, tmp_path):
    school = make_example_school()
    inputs = school.inputs(spark)
    history = HistoryTable(spark, str(tmp_path), columns=DAY_FACTS)
    history.adopt(school.stored(spark))

    backfill_metrics(history, inputs.periods, inputs.calendar)
    first_run_rows = collect_sorted_rows(history.read())
    backfill_metrics(history, inputs.periods, inputs.calendar)

    assert (
        collect_sorted_rows(spark.table(history.name), *snapshot_schema().names)
        == first_run_rows
    )
    assert collect_sorted_rows(history.read(), *DAY_FACTS.names) == collect_sorted_rows(
        school.stored(spark)
    )
    assert collect_sorted_rows(
        history.latest().filter("student_id = 101"), "pct_days_present_ytd"
    ) == [(66.7,)]
