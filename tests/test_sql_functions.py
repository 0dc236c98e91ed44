"""Tests for the registered Spark SQL functions."""

from __future__ import annotations

from rollbook.sql_functions import register_sql_functions
from tests.support import get_physical_plan, collect_sorted_rows
from tests.worked_example import make_example_school


def test_sql_functions_compute_trailing_rate(spark):
    school = make_example_school()
    register_sql_functions(spark, school.inputs(spark).calendar)
    result = spark.sql(
        """SELECT student_id, percent_of(count_if(is_present), count(*))
        FROM {history}
        WHERE academic_year = academic_year(readable_date('17-Jan-2024'))
            AND school_days_between(DATE '2024-01-17', school_date, site_id) < 5
        GROUP BY student_id""",
        history=school.stored(spark),
    )
    assert collect_sorted_rows(result) == [
        (101, 75.0),
        (102, 100.0),
        (103, 100.0),
        (201, 75.0),
    ]
    assert "Join" in get_physical_plan(
        result
    ) and "NestedLoop" not in get_physical_plan(result)
