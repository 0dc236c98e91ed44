"""Tests for history loads: overwriting partitions, skipping dates, resuming and publishing."""

from __future__ import annotations

import pytest

from rollbook.functions.dates import DateRange
from rollbook.functions.expressions import column_map
from rollbook.plans import load
from rollbook.plans.history import HistoryTable
from rollbook.plans.load import Load, LoadStep, backfill, load_day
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


@pytest.fixture
def school():
    """Return the example school with source rows for the 16th and stale history rows.

    The stale rows fall on a weekend, a holiday and today.
    """
    school = make_example_school()
    school.roster += [
        make_enrolment_row(101, 2, "CA", 1, day=16),
        make_enrolment_row(101, 3, "WA", 7, day=16),
    ]
    school.feeds["CA"] += [record(1, 0.0, "16-Jan-2024")]
    school.history += marks(999, 2, "13=P 15=P 17=P")
    return school


@pytest.fixture
def new_history(spark, school, tmp_path):
    def make_history_table(dir_name: str = "history", **table_kwargs) -> HistoryTable:
        history = HistoryTable(spark, str(tmp_path / dir_name), **table_kwargs)
        history.adopt(school.stored(spark))
        return history

    return make_history_table


def test_load_overwrites_only_its_partition_and_is_visible_in_existing_view(
    spark, school, new_history
):
    spark.sql("CREATE DATABASE IF NOT EXISTS district")
    history = new_history(name="district.days", view="district.last_days")
    history.publish_latest()
    other_partition_files = {
        file
        for file in list_data_files(history.location)
        if str(TODAY) not in str(file)
    }

    next(Load(school.inputs(spark), history, DateRange.on(TODAY), CLOCK_DATE).steps())

    assert collect_sorted_rows(history.days([TODAY]), "student_id") == [
        (101,),
        (102,),
        (201,),
        (202,),
    ]
    assert other_partition_files <= list_data_files(history.location)
    assert collect_sorted_rows(
        spark.table("district.last_days"), "student_id", "school_date"
    ) == [
        (101, TODAY),
        (103, january(16)),
        (201, TODAY),
        (202, TODAY),
    ]


@pytest.mark.parametrize(
    ("day", "decision"), [(13, "weekend"), (12, "wait"), (30, "out_of_year")]
)
def test_load_is_noop_when_date_is_not_due(spark, school, new_history, day, decision):
    history = new_history()
    files_before = list_data_files(history.location)
    assert load_day(school.inputs(spark), history, january(day), CLOCK_DATE) == decision
    assert list_data_files(history.location) == files_before
    assert not spark.catalog.tableExists(history.view)


def test_backfill_matches_interrupted_and_resumed_daily_loads(
    spark, school, new_history
):
    inputs = school.inputs(spark)
    dates = DateRange(january(12), TODAY)
    backfill_history = new_history("at-once")
    backfill(inputs, backfill_history, dates.first, dates.last, CLOCK_DATE)

    daily_history = new_history("daily")
    for step, written_dates in Load(
        inputs, daily_history, dates, CLOCK_DATE, "january", days_per_commit=1
    ).steps():
        if (step, written_dates) == (LoadStep.RECORDED, [january(16)]):
            break
    committed_files = {
        file
        for file in list_data_files(daily_history.location)
        if str(TODAY) not in str(file)
    }
    spark.sql(f"DROP TABLE {daily_history.name}")
    reopened_history = HistoryTable(spark, daily_history.location)
    Load(inputs, reopened_history, dates, CLOCK_DATE, "january").run()

    assert committed_files <= list_data_files(daily_history.location)
    assert collect_sorted_rows(reopened_history.read()) == collect_sorted_rows(
        backfill_history.read()
    )
    # The stale weekend row is retained; the stale rows for the holiday and today are removed.
    assert collect_sorted_rows(
        backfill_history.read().filter("student_id = 999"), "school_date"
    ) == [(january(13),)]


def test_resume_reprocesses_dates_after_a_gap(spark, school, new_history):
    history = new_history()
    history.completed.record("january", [january(15), TODAY])
    history.completed.record("another/run_", [january(16)])
    job = Load(
        school.inputs(spark),
        history,
        DateRange(january(15), TODAY),
        CLOCK_DATE,
        "january",
    )
    assert job.pending() == [january(16), TODAY]


def test_resume_after_late_marks_or_cleared_date_matches_clean_run(
    spark, school, new_history
):
    dates = DateRange(january(16), TODAY)
    history = new_history()
    complete_inputs = school.inputs(spark)
    expected_history = new_history("clean")
    backfill(complete_inputs, expected_history, dates.first, dates.last, CLOCK_DATE)

    school.periods = [
        row for row in school.periods if row["school_date"] != january(16)
    ]
    assert (
        Load(school.inputs(spark), history, dates, CLOCK_DATE, "run").run()[january(16)]
        == "wait"
    )
    # The late marks arrive, and the next run stops with the 16th recorded and the 17th still stale.
    steps = Load(
        complete_inputs, history, dates, CLOCK_DATE, "run", days_per_commit=1
    ).steps()
    assert (LoadStep.RECORDED, [january(16)]) in steps
    Load(
        complete_inputs, HistoryTable(spark, history.location), dates, CLOCK_DATE, "run"
    ).run()
    assert collect_sorted_rows(history.read()) == collect_sorted_rows(
        expected_history.read()
    )

    history.clear_day(january(16))
    Load(complete_inputs, history, dates, CLOCK_DATE, "run").run()
    assert collect_sorted_rows(history.read()) == collect_sorted_rows(
        expected_history.read()
    )
    assert Load(complete_inputs, history, dates, CLOCK_DATE, "run").pending() == []


def test_load_recovers_from_write_failure(spark, school, new_history, monkeypatch):
    inputs = school.inputs(spark)
    history = new_history()
    expected_history = new_history("clean")
    load_day(inputs, expected_history, TODAY, CLOCK_DATE)

    def inject_task_failure(*args, original_snapshots=load.snapshots):
        failing_columns = column_map(
            site_id="if(student_id = 202, raise_error('lost'), site_id)"
        )
        return original_snapshots(*args).withColumns(failing_columns)

    def fail_during_overwrite(df, original_overwrite=history.overwrite):
        original_overwrite(df.limit(1))
        raise ConnectionError("lost")

    for fault in [
        (load, "snapshots", inject_task_failure),
        (history, "overwrite", fail_during_overwrite),
    ]:
        with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
            patch.setattr(*fault)
            load_day(inputs, history, TODAY, CLOCK_DATE)

    reopened_history = HistoryTable(spark, history.location)
    load_day(inputs, reopened_history, TODAY, CLOCK_DATE)
    assert collect_sorted_rows(reopened_history.read()) == collect_sorted_rows(
        expected_history.read()
    )
    assert collect_sorted_rows(reopened_history.latest()) == collect_sorted_rows(
        expected_history.latest()
    )


def test_latest_view_falls_back_when_latest_date_is_cleared(new_history):
    history = new_history()
    history.publish_latest()
    assert (2, TODAY) in collect_sorted_rows(history.latest(), "site_id", "school_date")
    history.clear_day(TODAY)
    assert set(collect_sorted_rows(history.latest(), "school_date")) == {(january(16),)}
    assert collect_sorted_rows(history.latest(), "site_id") == [(2,), (3,), (4,)]


def test_deduplication_rewrites_only_affected_partitions_and_is_idempotent(
    spark, school, new_history
):
    school.history += marks(101, 2, "9=P", as_of=TODAY) + marks(101, 2, "10=X")
    history = new_history()
    files_before = list_data_files(history.location)

    assert history.remove_repeats() == [january(9)]

    rewritten_files = files_before - list_data_files(history.location)
    assert {file.parent.name for file in rewritten_files} == {"school_date=2024-01-09"}
    assert collect_sorted_rows(history.days([january(9)]), "student_id", "as_of") == [
        (101, TODAY),
        (201, january(9)),
    ]
    assert history.remove_repeats() == []
