"""Tests for streaming jobs with out-of-order data and a crash between batch write and commit."""

from __future__ import annotations

from functools import partial
from types import SimpleNamespace

import pytest

from rollbook.catalog import STREAM_JOBS
from rollbook.sources.inputs import read_calendar
from rollbook.sources.schemas import BIGINT, PERIODS, schema
from rollbook.sources.sizing import MAX_BROADCAST_ROWS_SETTING
from rollbook.sources.storage import materialize
from rollbook.streaming import marks
from rollbook.streaming.job import get_state_store_settings
from rollbook.streaming.replay import StreamReplay, replay
from rollbook.streaming.sinks import UpsertTable
from tests.support import make_df, rows_moved, collect_sorted_rows
from tests.worked_example import make_enrolment_row, make_example_school, record
from tests.worked_example import marks as marks_of


def test_superseded_versions_expire_and_are_not_restored_by_empty_batches(
    spark, tmp_path
):
    table_schema = schema(key=BIGINT, value=BIGINT)
    table = UpsertTable(spark, str(tmp_path), table_schema, ["key"], compact_every=2)

    def make_batch(pairs):
        return make_df(
            spark, table_schema, [dict(zip(table_schema.names, pair)) for pair in pairs]
        )

    assert collect_sorted_rows(table.rows_for(make_batch([(1, 0)]), batch_id=0)) == []
    batches = [[(1, 1), (1, 2), (2, 1), (3, 1)], [(1, 3)], []]
    batches += [[(1, 4), (2, 4), (2, 5)], [(3, 6)], []]
    for batch_id, batch in enumerate(batches):
        table.write(make_batch(batch), batch_id)
    assert collect_sorted_rows(
        table.rows_for(make_batch([(1, 0), (3, 0)]), batch_id=6)
    ) == [(1, 4), (3, 6)]

    for batch_id in (6, 6, 7):
        table.write(make_batch([(batch_id, 0)]), batch_id)
    assert collect_sorted_rows(table.read()) == [
        (1, 4),
        (2, 4),
        (2, 5),
        (3, 6),
        (6, 0),
        (7, 0),
    ]
    assert len(list(tmp_path.glob("*=*"))) == 4


@pytest.mark.parametrize(
    "name",
    [name for name in STREAM_JOBS if name not in ("period_counts", "period_rates_ytd")],
)
def test_single_row_batch_shuffles_and_writes_only_affected_rows(spark, tmp_path, name):
    job_factory, tables = STREAM_JOBS[name]
    if job_factory is marks.SiteTardiness:
        job_factory = partial(
            job_factory, calendar=make_example_school().inputs(spark).calendar
        )
    job = job_factory(spark, str(tmp_path))
    row = (
        marks_of(0, 2, "17=X")[0]
        | make_enrolment_row(0, 2, "CA", 0)
        | record(0, 1.0)
        | {"change_id": 0}
    )
    single_row_dfs = [make_df(spark, table.schema, [row]) for table in tables]

    def make_large_batch(template_df):
        id_exprs = dict.fromkeys(
            ("student_id", "sis_student_id", "_studentid", "change_id"), "id"
        )
        # latest_attendance replaces a site's whole latest day. Other jobs must handle one large site.
        overrides = id_exprs | (
            {"site_id": "if(id < 3, 2L, 3L)"} if name == "latest_attendance" else {}
        )
        exploded_df = template_df.selectExpr("*", "explode(sequence(0L, 19999L)) AS id")
        return materialize(
            exploded_df.selectExpr(
                *(f"{overrides.get(c, c)} AS {c}" for c in template_df.columns)
            )
        )

    job.store(job.updates(*map(make_large_batch, single_row_dfs)), 0)
    with rows_moved(spark) as metrics:
        job.store(job.updates(*single_row_dfs), 1)
    assert 0 < metrics["shuffled"] < 500 and metrics["written"] < 20


def test_state_partition_count_is_not_derived_from_cluster_cores(spark):
    cluster = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", defaultParallelism=2)
    )
    assert "spark.sql.shuffle.partitions" not in get_state_store_settings(cluster)
    assert "spark.sql.shuffle.partitions" in get_state_store_settings(spark)


def test_splitting_table_into_replay_batches_holds_no_rows_in_memory(spark):
    with rows_moved(spark) as metrics:
        StreamReplay(spark.range(3000, numPartitions=2), "id % 7")
    assert (metrics["written"], metrics["held"]) == (3000, 0)


def test_large_enrolment_batch_is_joined_without_key_lists(spark, setting, tmp_path):
    setting(MAX_BROADCAST_ROWS_SETTING, "10")
    job_factory, tables = STREAM_JOBS["roster_presence"]
    job = job_factory(spark, str(tmp_path))

    def process_batch(batch_id, *rows_per_table):
        dfs = (
            make_df(spark, table.schema, rows)
            for table, rows in zip(tables, rows_per_table)
        )
        job.store(job.updates(*dfs), batch_id)

    process_batch(
        0,
        [make_enrolment_row(0, 2, "CA", 0)],
        [record(1, 1.0), record(2, 0.0)],
        [record(3, 1.0)],
    )
    roster = [
        make_enrolment_row(student_id, 2, "CA", student_id)
        for student_id in range(1, 100)
    ]
    with rows_moved(spark) as metrics:
        process_batch(1, roster, [record(0, 1.0), record(1, 0.0)], [])
    assert metrics["written"] == 101 + 100
    expected_presence = [True, True, False, *[None] * 97]
    assert collect_sorted_rows(job.read(), "student_id", "is_present") == list(
        enumerate(expected_presence)
    )


@pytest.mark.parametrize("kind", [marks.YearRates, marks.PeriodCounts])
def test_replay_scales_state_partitions_with_row_count(
    spark, setting, monkeypatch, tmp_path, kind
):
    setting("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr("rollbook.streaming.replay.ROWS_PER_STATE_PARTITION", 10)
    periods = make_df(
        spark, PERIODS, [row for n in range(45) for row in marks_of(n, 2, "17=P")]
    )
    result = replay(
        kind(spark, str(tmp_path)), StreamReplay(periods, "student_id", count=1)
    )
    assert collect_sorted_rows(result, "student_id") == [
        (student_id,) for student_id in range(45)
    ]
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 5
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


@pytest.mark.parametrize(
    ("kind", "expected"), [(marks.PeriodCounts, 5), (marks.YearRates, 3)]
)
def test_replay_scales_state_partitions_with_key_count(
    spark, setting, monkeypatch, tmp_path, kind, expected
):
    setting("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(
        "rollbook.streaming.replay.KEYS_PER_STATE_PARTITION", 4, raising=False
    )
    two_day_marks = [row for n in range(9) for row in marks_of(n, 2, "16=PP 17=P")]
    periods = make_df(spark, PERIODS, two_day_marks)
    result = replay(
        kind(spark, str(tmp_path)), StreamReplay(periods, "student_id", count=1)
    )
    assert collect_sorted_rows(result, *result.columns[:2]) == collect_sorted_rows(
        periods[result.columns[:2]].distinct()
    )
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == expected


def test_job_unloads_state_store_on_commit(spark, setting, tmp_path):
    setting("spark.sql.shuffle.partitions", "2")
    source = StreamReplay(
        make_df(spark, PERIODS, marks_of(1, 2, "17=P")), "student_id", count=1
    )
    source.deliver(0)
    job = marks.PeriodCounts(spark, str(tmp_path))
    conf_key = "spark.sql.streaming.stateStore.unloadOnCommit"
    observed_values = []
    original_store = job.store

    def spy_on_store(batch, batch_id):
        observed_values.append(batch.sparkSession.conf.get(conf_key))
        original_store(batch, batch_id)

    job.store = spy_on_store
    job.start(source.stream).awaitTermination()
    assert (observed_values, spark.conf.get(conf_key)) == (["true"], "false")
    assert collect_sorted_rows(job.read(), "student_id", "num_periods_today") == [
        (1, 1)
    ]
