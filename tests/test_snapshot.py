"""Tests that compare the snapshot with hand-calculated expected values."""

from __future__ import annotations

from collections import defaultdict

import pytest

from rollbook.config import Policy
from rollbook.operators.snapshot import (
    build_snapshot,
    snapshots,
    with_recomputed_metrics,
)
from rollbook.sources.schemas import snapshot_schema
from tests.support import get_physical_plan, collect_sorted_rows
from tests.worked_example import (
    CLOCK_DATE,
    TODAY,
    make_enrolment_row,
    make_example_school,
    january,
    marks,
    record,
)

COUNTS, DAY_RATES = slice(12, 20), slice(20, 24)
PERIOD_YTD = slice(24, 29)
PERIOD_RECENT = slice(29, 34)


@pytest.fixture(scope="module")
def school():
    """Return the example school with an additional student for each edge case."""
    school = make_example_school()
    school.roster += [
        make_enrolment_row(401, 2, "CA", 41),
        make_enrolment_row(402, 3, "WA", 42),
        make_enrolment_row(402, 3, "WA", 42),
        make_enrolment_row(403, 3, "WA", 43),
        make_enrolment_row(404, 2, "CA", 44),
        make_enrolment_row(404, 3, "WA", 44),
        make_enrolment_row(405, 2, "CA", 1, academic_year=2023),
        make_enrolment_row(406, 2, "CA", 1),
        make_enrolment_row(None, 2, "CA", 1),
    ]
    school.feeds["CA"] += [record(41, 1.0), record(44, 0.0)]
    school.feeds["WA"] += [record(42, 1.0)] * 2 + [record(43, 1.0), record(43, 0.0)]
    school.feeds["WA"] += [record(44, 1.0)]
    school.history += (
        marks(401, 3, "9=X") + marks(401, 2, "9=P") + marks(404, 2, "16=P")
    )
    school.history += marks(405, 2, "16=X", academic_year=2023) + marks(None, 2, "16=P")
    school.periods += (
        marks(402, 3, "17=P") * 2 + marks(None, 2, "17=T") + marks(406, 4, "17=T")
    )
    school.periods += marks(405, 2, "16=P") + marks(405, 2, "17=P", academic_year=None)
    return school


@pytest.fixture(scope="module", params=["one date", "several dates"])
def rows(request, spark, school):
    """Return today's rows by student via the single- or multi-date path. The 15th is a holiday."""
    run_dates = [TODAY] if request.param == "one date" else [january(15), TODAY]
    by_student = defaultdict(list)
    for row in snapshots(
        school.inputs(spark), school.stored(spark), run_dates, CLOCK_DATE
    ).collect():
        by_student[row.student_id].append(row)
    return by_student


def test_excludes_closed_sites_and_states_without_rule(rows):
    assert set(rows) == {101, 102, 201, 202, 401, 402, 403, 404, 405, 406, None}


def test_computes_all_metrics_for_student_with_every_mark_type(rows):
    (row,) = rows[101]
    assert row[:12] == (
        TODAY,
        TODAY,
        101,
        2,
        True,
        None,
        None,
        True,
        True,
        2024,
        True,
        True,
    )
    assert row[COUNTS] == (6, 2, 1, 1, 3, 1, 1, 1)
    assert row[DAY_RATES] == (71.4, 28.6, 80.0, 40.0)
    assert row[PERIOD_YTD] == (40.0, 10.0, 50.0, 20.0, 20.0)
    assert row[PERIOD_RECENT] == (50.0, 12.5, 37.5, 12.5, 12.5)


def test_unknown_presence_stays_null_and_lowers_rate(rows):
    (row,) = rows[102]
    assert (row.is_present, row.is_tardy, row.is_expeditions) == (None, None, False)
    assert row[DAY_RATES] == (50.0, 0.0, 50.0, 0.0)


def test_tardy_while_absent_is_preserved_but_excluded_from_tardy_rate(rows):
    (row,) = rows[201]
    assert (row.is_present, row.is_tardy) == (False, True)
    assert row[DAY_RATES] == (66.7, 0.0, 60.0, 0.0)


def test_period_metrics_are_null_without_marks_on_run_date(rows):
    (row,) = rows[202]
    assert row.is_present and row[DAY_RATES] == (100.0, 0.0, 100.0, 0.0)
    assert set(row[COUNTS] + row[PERIOD_YTD] + row[PERIOD_RECENT]) == {None}


def test_trailing_window_uses_site_calendar_of_each_row(rows):
    (row,) = rows[401]
    assert row[DAY_RATES] == (66.7, 0.0, 50.0, 0.0)


def test_deduplicates_facts_but_counts_duplicate_marks(rows):
    (row,) = rows[402]
    assert row.num_periods_today == 2


def test_conflicting_feed_records_produce_separate_rows(rows):
    assert sorted((row.is_present, row.pct_days_present_ytd) for row in rows[403]) == [
        (False, 50.0),
        (True, 50.0),
    ]


def test_counts_run_date_per_state_and_history_across_states(rows):
    assert sorted((row.site_id, row.pct_days_present_ytd) for row in rows[404]) == [
        (2, 50.0),
        (3, 100.0),
    ]


def test_rates_include_wrong_year_days_only_on_run_date_and_exclude_wrong_year_marks(
    rows,
):
    (row,) = rows[405]
    assert row[DAY_RATES] == (100.0, 0.0, 100.0, 0.0)
    assert row.num_periods_today == 1
    assert set(row[PERIOD_YTD] + row[PERIOD_RECENT]) == {None}


def test_mark_at_closed_site_counts_in_rates_but_does_not_set_is_tardy(rows):
    (row,) = rows[406]
    assert (row.is_tardy, row.pct_periods_present_tardy_prior_5_school_days) == (
        None,
        100.0,
    )


def test_null_student_id_has_facts_but_null_metrics(rows):
    (row,) = rows[None]
    assert (row.is_present, row.is_tardy) == (True, None)
    assert set(row[12:]) == {None}


def test_custom_policy_changes_rules_window_and_column_names(spark):
    policy = Policy(
        {"CA": "share_attended >= 1", "OR": "pct_attended > 10"}, trailing_days=2
    )
    school = make_example_school()
    school.feeds["OR"] = [record(9, 0.2)]
    result = build_snapshot(
        school.inputs(spark, policy), school.stored(spark), TODAY, CLOCK_DATE
    )
    assert result.dtypes == [
        (c.name, c.dataType.simpleString()) for c in snapshot_schema(policy)
    ]
    assert collect_sorted_rows(
        result, "student_id", "is_present", "pct_days_present_prior_2_school_days"
    ) == [
        (101, False, 50.0),
        (102, None, 50.0),
        (301, True, 100.0),
    ]


def test_rows_are_ordered_by_site_then_student(spark):
    school = make_example_school()
    result = build_snapshot(
        school.inputs(spark), school.stored(spark), TODAY, CLOCK_DATE
    )
    assert [row.student_id for row in result.collect()] == [102, 101, 201, 202]


def test_recomputing_metrics_preserves_duplicates_and_avoids_sort_merge_join(spark):
    school = make_example_school()
    school.history = [
        *marks(101, 2, "12=X") * 5_000,
        *marks(101, 2, "16=P") * 15_000,
        *marks(None, 2, "16=P") * 2,
    ]
    inputs = school.inputs(spark)
    result = with_recomputed_metrics(
        school.stored(spark), inputs.periods, inputs.calendar
    )
    assert "SortMergeJoin" not in get_physical_plan(result)
    assert collect_sorted_rows(
        result.groupBy("pct_days_present_ytd", "num_periods_today").count()
    ) == [
        (0.0, None, 5_000),
        (75.0, 2, 15_000),
        (None, None, 2),
    ]
