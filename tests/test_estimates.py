"""Tests comparing sketch-based reports with exact results."""

from __future__ import annotations

from datetime import date

from rollbook.functions.dates import DateRange
from rollbook.reports import queries, sketches
from tests.support import database, sort_rows, collect_sorted_rows


def assert_quantiles(result_df, rates_by_group):
    rows = collect_sorted_rows(result_df)
    assert sort_rows(row[:2] for row in rows) == sort_rows(rates_by_group)
    for year, site_id, num_students, *estimates in rows:
        rates = rates_by_group[year, site_id]
        assert num_students == len(rates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates, strict=True):
            num_below = sum(rate < estimate - 1e-9 for rate in rates)
            num_at_or_below = sum(rate <= estimate + 1e-9 for rate in rates)
            assert num_below < num_at_or_below
            assert num_below <= (quantile + 0.002) * len(rates)
            assert num_at_or_below >= (quantile - 0.002) * len(rates)


def test_rate_quantiles_for_small_messy_groups(spark, messy_dir):
    exact_rates = database(messy_dir).sql(
        """SELECT academic_year, site_id, list(rate) FROM (
            SELECT academic_year, site_id, 100 * count(*) FILTER (is_present) / count(*) AS rate
            FROM period_attendance
            WHERE student_id IS NOT NULL AND site_id IS NOT NULL AND academic_year IS NOT NULL
            GROUP BY academic_year, student_id, ROLLUP (site_id)
        ) GROUP BY ALL"""
    )
    rates_by_group = {
        (year, site_id): rates for year, site_id, rates in exact_rates.fetchall()
    }
    assert_quantiles(queries.approx_rate_quantiles(spark, messy_dir), rates_by_group)


def test_rate_quantiles_for_group_exceeding_sketch_size(spark):
    num_students, marks_per_student = 20_000, 50
    periods_df = spark.range(num_students * marks_per_student).selectExpr(
        f"id DIV {marks_per_student} AS student_id",
        "7L AS site_id",
        "2022L AS academic_year",
        f"id % {marks_per_student} < student_id * student_id % 47 AS is_present",
    )
    rates = [
        100 * (student_id * student_id % 47) / marks_per_student
        for student_id in range(num_students)
    ]
    assert_quantiles(
        sketches.compute_rate_quantiles(periods_df),
        {(2022, 7): rates, (2022, None): rates},
    )


def test_distinct_absentee_count_is_exact_at_low_cardinality(spark, messy_dir):
    exact_counts = database(messy_dir).sql(
        """SELECT site_id, date_trunc('month', school_date)::DATE AS month_start,
            count(*), count(DISTINCT student_id)
        FROM period_attendance
        WHERE NOT is_present
            AND student_id IS NOT NULL AND site_id IS NOT NULL AND school_date IS NOT NULL
        GROUP BY CUBE (site_id, month_start)"""
    )
    result_df = queries.approx_distinct_absentees(spark, messy_dir)
    assert collect_sorted_rows(result_df) == sort_rows(exact_counts.fetchall())


def test_high_cardinality_sketches_stay_compact_merge_and_refresh_by_date(
    spark, tmp_path
):
    periods_df = spark.range(150_000).selectExpr(
        "id % 100000 AS student_id",
        "7L AS site_id",
        "DATE '2022-01-30' + int(id DIV 50000) AS school_date",
        "false AS is_present",
    )
    store = sketches.AbsenteeSketchStore(spark, str(tmp_path))
    store.refresh(periods_df)
    *_, (_, _, num_absences, num_students) = collect_sorted_rows(store.totals())
    assert num_absences == 150_000 and abs(num_students / 100_000 - 1) < 0.03
    assert all(len(row.students) < 20_000 for row in store.table.read().collect())

    store.refresh(periods_df.filter("false"), DateRange.on(date(2022, 1, 31)))
    *_, (_, _, num_absences, num_students) = collect_sorted_rows(store.totals())
    assert num_absences == 100_000 and abs(num_students / 50_000 - 1) < 0.03
