"""Audit the history table for completeness, freshness and consistency with its sources."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from rollbook.config import DEFAULT_POLICY, Policy
from rollbook.functions.attendance import percent_of_rows
from rollbook.functions.dates import DateRange, iso_weekday, month_start
from rollbook.functions.expressions import (
    column_map,
    all_not_null,
    aliased_columns,
    is_in,
)
from rollbook.operators.day_facts import (
    DAY_BIT,
    DATE_BUCKET,
    build_day_facts,
    filter_roster,
)
from rollbook.operators.latest import is_published
from rollbook.operators.marks import (
    aggregate_marks,
    latest_value,
    pack_marks,
    unpack_marks,
)
from rollbook.operators.ordering import add_row_numbers
from rollbook.sources.calendar import SchoolCalendar
from rollbook.sources.inputs import Inputs
from rollbook.sources.schemas import ENROLLED_DAY, SITE_DAY
from rollbook.sources.sizing import materialize_for_join, estimate_task_count
from rollbook.sources.tables import collect_distinct_dates


def compute_site_freshness(
    history: DataFrame,
    calendar: SchoolCalendar,
    report_date: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each published site's latest loaded date and its lag in school days."""
    latest_days = (
        history.filter(is_published(policy))
        .groupBy(SITE_DAY)
        .agg(*aliased_columns(num_rows="count(*)", last_as_of="max(as_of)"))
        .groupBy("site_id")
        .agg(
            *aliased_columns(last_day="max(struct(school_date, num_rows, last_as_of))")
        )
        .selectExpr("site_id", "last_day.*")
    )
    return latest_days.join(
        calendar.school_days_since(latest_days, report_date), SITE_DAY
    ).selectExpr(
        "site_id",
        "school_date AS last_school_day",
        "num_rows",
        "last_as_of",
        "school_days_since AS school_days_behind",
    )


def detect_source_drift(inputs: Inputs, history: DataFrame) -> DataFrame:
    """Find student-site-days on loaded dates where history differs from the current sources.

    Either side may have multiple rows per key, so the two are compared as sets of
    (``is_present``, ``is_tardy``) pairs. The dates on which each pair occurs are encoded as one
    bitmask per side and date bucket, and only the buckets that differ are expanded back to dates.
    """
    dates = collect_distinct_dates(history)
    date_range = DateRange(min(dates, default=None), max(dates, default=None))
    source_facts = build_day_facts(inputs, date_range).filter(
        is_in("school_date", dates)
    )

    # Outcome codes: 0-2 = absent, 3-5 = present, 6-8 = unknown.
    outcome = "3 * coalesce(int(is_present), 2) + coalesce(int(is_tardy), 2)"
    columns = (
        "student_id",
        "site_id",
        f"{DATE_BUCKET} AS run",
        f"{outcome} AS outcome",
    )
    day_bit = f"coalesce({DAY_BIT}, 1L)"
    bitmask_aggs = {"drifted": "bit_or(stored ^ fresh)"}
    presence_columns = []
    for side in ("stored", "fresh"):
        bitmask_aggs[side] = f"bit_or({side})"
        bitmask_aggs[f"{side}_in"] = f"bit_or(if(outcome DIV 3 = 1, {side}, 0))"
        bitmask_aggs[f"{side}_known"] = f"bit_or(if(outcome < 6, {side}, 0))"
        is_present = (
            f"if(bit_get({side}_known, place) = 1, bit_get({side}_in, place) = 1, NULL)"
        )
        presence_columns.append(f"{is_present} AS {side}_present")
    drift_type = """CASE
        WHEN bit_get(fresh, place) = 0 THEN 'only_stored'
        WHEN bit_get(stored, place) = 0 THEN 'only_in_sources'
        ELSE 'changed'
    END"""
    return (
        history.selectExpr(*columns, f"{day_bit} AS stored", "0L AS fresh")
        .unionByName(
            source_facts.selectExpr(*columns, "0L AS stored", f"{day_bit} AS fresh")
        )
        .filter("student_id IS NOT NULL")
        .groupBy("student_id", "site_id", "run", "outcome")
        .agg(*aliased_columns(stored="bit_or(stored)", fresh="bit_or(fresh)"))
        .groupBy("student_id", "site_id", "run")
        .agg(*aliased_columns(**bitmask_aggs))
        .filter("drifted != 0")
        .selectExpr("*", "explode(sequence(0, 63)) AS place")
        .filter("bit_get(drifted, place) = 1")
        .withColumns(column_map(school_date="date_from_unix_date(run + place)"))
        .selectExpr(
            "school_date",
            "student_id",
            "site_id",
            f"{drift_type} AS drift",
            *presence_columns,
        )
    )


def find_marks_changed_since_load(history: DataFrame, periods: DataFrame) -> DataFrame:
    """Find stored site-days whose marks changed since their last load, ranked by rerun priority.

    A load includes the marks that arrived on or before its ``as_of``. Later marks are new,
    corrected or redelivered unchanged; site-days with only redeliveries are excluded.
    ``num_tardy_changes`` counts first-period marks with a tardy flag value not seen at load time.
    ``rerun_rank`` orders by the percentage of new or corrected marks, then by tardy changes.
    """
    last_loads = history.groupBy(SITE_DAY).agg(
        *aliased_columns(loaded_as_of="max(as_of)")
    )
    was_loaded = "(as_of > loaded_as_of) IS NOT TRUE"
    tardy_bit = "shiftleft(1, coalesce(int(is_tardy), 2))"
    packed_marks = pack_marks(periods).join(materialize_for_join(last_loads), SITE_DAY)
    marks = aggregate_marks(
        unpack_marks(
            packed_marks.repartition(estimate_task_count(periods), *ENROLLED_DAY)
        ),
        loaded_as_of="max(loaded_as_of)",
        last_arrival="max(as_of)",
        loaded=latest_value(among=was_loaded),
        current=latest_value(),
        has_new_flag=f"bit_or({tardy_bit}) != bit_or(if({was_loaded}, {tardy_bit}, 0))",
    )
    site_days = (
        marks.groupBy(*SITE_DAY, "loaded_as_of")
        .agg(
            *aliased_columns(
                last_arrival="max(last_arrival)",
                num_marks="count(*)",
                num_new="count_if(loaded IS NULL)",
                num_corrected="count_if(loaded != current)",
                num_redelivered="count_if(loaded = current AND last_arrival > loaded_as_of)",
                num_tardy_changes="count_if(period_order = 1 AND has_new_flag)",
                pct_changed=percent_of_rows("NOT loaded <=> current"),
            )
        )
        .filter("num_new + num_corrected + num_tardy_changes > 0")
    )
    sort_order = [desc("pct_changed"), desc("num_tardy_changes"), *map(asc, SITE_DAY)]
    return add_row_numbers(site_days, sort_order, "rerun_rank")


def audit_load_completeness(
    history: DataFrame,
    roster: DataFrame,
    calendar: SchoolCalendar,
    date_range: DateRange,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare expected and loaded student counts for each site-day."""
    scheduled_days = calendar.open_days(date_range).filter(
        f"NOT {is_in(iso_weekday(), policy.skipped_weekdays)}"
    )
    expected = (
        filter_roster(roster, date_range, policy)
        .join(calendar.lookup(scheduled_days, date_range), SITE_DAY, "left_semi")
        .selectExpr(*ENROLLED_DAY, "false AS is_stored")
    )
    stored = history.filter(date_range.covers()).selectExpr(
        *ENROLLED_DAY, "true AS is_stored"
    )
    status = """CASE
        WHEN num_stored = 0 THEN 'missing'
        WHEN num_expected = 0 THEN 'unexpected'
        WHEN num_doubled = num_stored THEN 'doubled'
        WHEN num_stored != num_expected THEN 'count_differs'
        ELSE 'ok'
    END"""
    return (
        expected.unionByName(stored)
        .filter("student_id IS NOT NULL")
        .groupBy(ENROLLED_DAY)
        .agg(
            *aliased_columns(
                is_expected="bool_or(NOT is_stored)", copies="count_if(is_stored)"
            )
        )
        .groupBy("school_date", "site_id")
        .agg(
            *aliased_columns(
                num_expected="count_if(is_expected)",
                num_stored="count_if(copies > 0)",
                num_rows="sum(copies)",
                num_doubled="count_if(copies > 1)",
            )
        )
        .withColumns(column_map(status=status))
        .drop("num_doubled")
    )


def compare_presence_with_marks(history: DataFrame, periods: DataFrame) -> DataFrame:
    """Count stored student-days by site, official presence status and period mark status."""
    student_days = history.selectExpr(
        *ENROLLED_DAY, "true AS is_stored", "is_present AS day_present"
    )
    marks = periods.filter("is_present IS NOT NULL").selectExpr(
        *ENROLLED_DAY, "is_present AS mark"
    )
    day_status = """CASE max(day_present)
        WHEN true THEN 'present' WHEN false THEN 'absent' ELSE 'unknown'
    END"""
    period_status = """CASE
        WHEN min(mark) THEN 'all_present'
        WHEN NOT max(mark) THEN 'all_absent'
        WHEN max(mark) THEN 'mixed'
        ELSE 'no_marks'
    END"""
    return (
        student_days.unionByName(marks, allowMissingColumns=True)
        .filter(all_not_null(*ENROLLED_DAY))
        .groupBy(ENROLLED_DAY)
        .agg(
            *aliased_columns(
                is_stored="max(is_stored)",
                day_status=day_status,
                period_status=period_status,
            )
        )
        .filter("is_stored")
        .groupBy("site_id", "day_status", "period_status")
        .agg(*aliased_columns(num_student_days="count(*)"))
    )


def sample_present_days(history: DataFrame, seed: int, per_stratum: int) -> DataFrame:
    """Return a deterministic sample of days reported as present, stratified by site and month.

    The rows with the lowest SHA-256 hashes of ``seed:site:yyyy-MM-dd:student`` are selected, so
    the sample can be reproduced without Spark. Each task emits only its local top-k rows, which
    avoids shuffling all of a large stratum into a single partition.
    """
    population = (
        history.filter("is_present AND student_id IS NOT NULL")
        .select(ENROLLED_DAY)
        .distinct()
        .withColumns(column_map(month_start=month_start()))
    )
    sample_hash = (
        f"sha2(concat_ws(':', '{seed:d}', site_id, school_date, student_id), 256)"
    )
    sample_rank = (
        f"row_number() OVER (PARTITION BY site_id, month_start ORDER BY {sample_hash})"
    )
    sampled = population.withColumns(column_map(draw=sample_rank)).filter(
        f"draw <= {per_stratum:d}"
    )
    stratum_sizes = population.groupBy("site_id", "month_start").agg(
        *aliased_columns(stratum_size="count(*)")
    )
    return sampled.join(stratum_sizes, ["site_id", "month_start"]).selectExpr(
        *SITE_DAY,
        "student_id",
        "bigint(draw) AS draw_order",
        "stratum_size",
        f"stratum_size / least(stratum_size, {per_stratum:d}) AS weight",
    )
