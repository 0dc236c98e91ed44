"""Tests for physical plan scalability and the code paths used for large inputs."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest

from rollbook.catalog import QUERIES
from rollbook.models.marking import rank_rolls
from rollbook.operators import validation
from rollbook.operators.day_facts import build_day_facts
from rollbook.operators.snapshot import snapshots
from rollbook.plans.periods import merge_marks
from rollbook.sources import schemas
from rollbook.sources.schemas import BIGINT, DATE, schema
from rollbook.sources.sizing import MAX_BROADCAST_ROWS_SETTING
from rollbook.sources.storage import materialize
from rollbook.sources.tables import DailyTable
from tests.support import list_data_files, make_df, get_physical_plan, rows_moved
from tests.worked_example import TODAY, make_example_school, january, marks

LARGE_RANGE_EXPR = "explode(sequence(1L, 60000L))"


def find_scan_nodes(plan: str, table: str) -> list[str]:
    return [node for node in plan.split("\n\n") if f"/{table}.parquet]" in node]


@pytest.fixture(scope="module")
def snapshot_plan(spark, messy_dir) -> str:
    return get_physical_plan(QUERIES["daily_snapshot"](spark, messy_dir))


def test_snapshot_avoids_python_udfs_cross_joins_and_single_partitions(snapshot_plan):
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", snapshot_plan)


def test_snapshot_pushes_down_date_filter_to_large_scans(snapshot_plan):
    for table in ("student_roster", "period_attendance", "attendance_history"):
        assert find_scan_nodes(snapshot_plan, table)
        assert all(
            "(school_date,2022-02-09)" in scan
            for scan in find_scan_nodes(snapshot_plan, table)
        )
    (feed_scan,) = find_scan_nodes(snapshot_plan, "sis_feed_ca")
    assert "StringContains(_calendardate,2022-02-09)" in feed_scan


def test_snapshot_scans_prior_marks_once_for_all_states_and_windows(snapshot_plan):
    period_scans = find_scan_nodes(snapshot_plan, "period_attendance")
    (prior_scan,) = [scan for scan in period_scans if "LessThan(school_date" in scan]
    assert "academic_year,2022" in prior_scan and "as_of" not in prior_scan


@pytest.mark.parametrize(
    "name", ["attendance_audit_sample", "attendance_drop_watchlist"]
)
def test_top_n_per_site_is_applied_before_shuffle(spark, messy_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, messy_dir))
    assert re.search(r"row_number\(\), \d+, Partial", plan)


def test_ytd_rows_are_aggregated_before_calendar_join_shuffle(
    spark, setting, messy_dir
):
    setting(MAX_BROADCAST_ROWS_SETTING, "0")
    for node in get_physical_plan(QUERIES["daily_snapshot"](spark, messy_dir)).split(
        "\n\n"
    ):
        if "hashpartitioning(site_id" in node:
            assert "is_present" not in node


def test_latest_view_prunes_partitions_and_does_not_shuffle_student_rows(
    spark, messy_dir
):
    plan = get_physical_plan(QUERIES["latest_attendance_view"](spark, messy_dir))
    nodes = plan.split("\n\n")
    (scan,) = [node for node in nodes if "ReadSchema" in node and "version" not in node]
    assert re.search(r"PartitionFilters: .*array_contains", scan)
    exchanges = [node for node in nodes if re.match(r"\s*\(\d+\) \w*Exchange", node)]
    assert exchanges and not any("student_id" in node for node in exchanges)


def test_upsert_aggregates_only_marks_in_batch(spark):
    batch = make_df(spark, schemas.PERIODS, marks(1, 2, "17=X"))
    stored = materialize(
        batch.selectExpr("* EXCEPT (student_id)", f"{LARGE_RANGE_EXPR} AS student_id")
    )
    with rows_moved(spark) as metrics:
        assert merge_marks(stored, batch).toArrow().num_rows == 60_000
    assert 0 < metrics["shuffled"] < 10


@pytest.fixture
def tiny_partitions(setting):
    """Lower the AQE size thresholds so that test-sized partitions are split."""
    setting("spark.sql.shuffle.partitions", "32")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k")


def test_day_facts_use_skew_join_for_hot_sis_student_id(spark, tiny_partitions):
    inputs = make_example_school().inputs(spark)
    roster = (
        inputs.roster.filter("student_id = 101")
        .selectExpr(
            "* EXCEPT (student_id, sis_student_id)", f"{LARGE_RANGE_EXPR} AS id"
        )
        .selectExpr(
            "* EXCEPT (id)",
            "id AS student_id",
            "if(id % 3 = 0, 1, -id) AS sis_student_id",
        )
    )
    facts = build_day_facts(replace(inputs, roster=roster))
    presence = facts.toArrow()["is_present"]
    assert (len(presence), presence.null_count) == (60_000, 40_000)
    assert "skew=true" in get_physical_plan(facts)


def test_append_splits_only_skewed_date_partition_into_multiple_files(
    spark, tiny_partitions, tmp_path
):
    table = DailyTable(spark, str(tmp_path), schema(id=BIGINT, school_date=DATE))
    date_expr = f"DATE '{TODAY}' - if(id < 100, 1, 0) AS school_date"
    table.append(spark.range(200_000, numPartitions=8).selectExpr("id", date_expr))
    in_hot_partition = [
        str(TODAY) in file.parent.name for file in list_data_files(tmp_path)
    ]
    assert (in_hot_partition.count(True), in_hot_partition.count(False)) == (8, 1)


def test_validation_uses_skew_join_for_hot_key(spark, setting, tiny_partitions):
    inputs = make_example_school().inputs(spark)
    setting(MAX_BROADCAST_ROWS_SETTING, "100")
    periods = materialize(
        make_df(spark, schemas.PERIODS, marks(101, 2, "17=P"))
        .selectExpr(
            "* EXCEPT (student_id, period_order)", f"{LARGE_RANGE_EXPR} AS period_order"
        )
        .selectExpr("*", "if(period_order % 3 = 0, 101, -period_order) AS student_id")
        .repartition(8)
    )
    validated = validation.with_failure_reason(periods, inputs.calendar, inputs.roster)
    reasons = validated.toArrow()["reason"]
    assert (len(reasons), reasons.null_count) == (60_000, 20_000)
    assert "skew=true" in get_physical_plan(validated)


def find_shuffle_nodes(df) -> list[str]:
    nodes = get_physical_plan(df).split("\n\n")
    return [node for node in nodes if re.match(r"\s*\(\d+\) Exchange", node)]


def test_multi_date_load_does_not_shuffle_running_counts(spark):
    school = make_example_school()
    shuffles = find_shuffle_nodes(
        snapshots(school.inputs(spark), school.stored(spark), [january(16), TODAY])
    )
    assert shuffles and not any("_ytd" in node for node in shuffles)


def test_day_facts_shuffle_first_period_marks_once(spark):
    shuffles = find_shuffle_nodes(build_day_facts(make_example_school().inputs(spark)))
    assert (
        len([node for node in shuffles if "student_id" in node and "state" not in node])
        == 1
    )


def test_rank_rolls_shuffles_each_mark_at_most_twice(spark):
    inputs = make_example_school().inputs(spark)
    template_df = make_df(spark, schemas.PERIODS, marks(1, 2, "17=P"))
    periods = materialize(
        template_df.selectExpr(
            "* EXCEPT (student_id)", f"{LARGE_RANGE_EXPR} AS student_id"
        )
    )
    with rows_moved(spark) as metrics:
        (ranked,) = rank_rolls(periods, inputs.roster, inputs.feeds).collect()
    assert ranked.num_marks == 60_000 and metrics["shuffled"] < 121_000
