"""Tests for stored tables and scratch space, including recovery from partial writes."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from rollbook.functions.expressions import column_map
from rollbook.sources.schemas import BIGINT, DATE, schema
from rollbook.sources.sizing import MAX_BROADCAST_ROWS_SETTING
from rollbook.sources.storage import (
    materialize_with_metrics,
    create_scratch_folder,
    scratch_scope,
)
from rollbook.sources.tables import DailyTable
from tests.support import make_df, rows_moved, collect_sorted_rows

SCHEMA = schema(school_date=DATE, value=BIGINT)
MONDAY, TUESDAY, WEDNESDAY = (date(2022, 2, day) for day in (7, 8, 9))


def rows(spark, *pairs):
    return make_df(spark, SCHEMA, [dict(zip(SCHEMA.names, pair)) for pair in pairs])


@pytest.fixture
def table(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path / "a table"), SCHEMA)
    table.append(rows(spark, (MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)))
    return table


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_replace_days_clears_dates_without_rows_in_any_overwrite_mode(
    spark, setting, table, mode
):
    setting("spark.sql.sources.partitionOverwriteMode", mode)
    table.replace_days([MONDAY, TUESDAY], rows(spark, (TUESDAY, 20)))
    assert collect_sorted_rows(table.read()) == [(TUESDAY, 20), (WEDNESDAY, 3)]


def test_clear_day_deletes_partition_files(spark, table):
    for day in (TUESDAY, TUESDAY, date(2030, 1, 1)):
        table.clear_day(day)
    assert collect_sorted_rows(spark.read.parquet(table.location), "value") == [
        (1,),
        (3,),
    ]


def test_failed_write_preserves_existing_rows(spark, table):
    failing_df = table.read().withColumns(
        column_map(value="if(value = 2, raise_error('lost'), 0)")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace_days([MONDAY, TUESDAY, WEDNESDAY], failing_df)
    assert collect_sorted_rows(table.read(), "value") == [(1,), (2,), (3,)]


def test_interrupted_partition_swap_is_recovered_once_on_reopen(
    spark, table, monkeypatch
):
    def clear_partition_and_fail(_):
        table.clear_day(MONDAY)
        raise ConnectionError

    monkeypatch.setattr(table, "overwrite", clear_partition_and_fail)
    with pytest.raises(ConnectionError):
        table.rewrite_days(
            [MONDAY], lambda df: df.withColumns(column_map(value="value * 10"))
        )

    reopened = DailyTable(spark, table.location, SCHEMA)
    assert collect_sorted_rows(reopened.days([MONDAY])) == [(MONDAY, 10)]
    reopened.replace_days([MONDAY], rows(spark, (MONDAY, 11)))
    assert collect_sorted_rows(
        DailyTable(spark, table.location, SCHEMA).days([MONDAY])
    ) == [(MONDAY, 11)]


def test_append_new_deduplicates_with_null_safe_equality(spark, table):
    for _ in range(2):
        table.append_new(rows(spark, (MONDAY, 1), (None, None), (None, None)))
    assert collect_sorted_rows(table.read(), "value") == [(1,), (2,), (3,), (None,)]


def test_reopen_discovers_partitions_missing_from_catalog(spark, table):
    thursday_df = rows(spark, (date(2022, 2, 10), 4))
    thursday_df.write.mode("append").partitionBy("school_date").parquet(table.location)
    reopened = DailyTable(spark, table.location, SCHEMA)
    reopened.append_new(thursday_df)
    assert collect_sorted_rows(reopened.read(), "value") == [(1,), (2,), (3,), (4,)]


def test_rejects_table_without_dynamic_partition_overwrite(spark, tmp_path):
    spark.sql(
        f"""CREATE TABLE made_by_hand (value bigint, school_date date) USING parquet
        PARTITIONED BY (school_date) LOCATION '{tmp_path}'"""
    )
    with pytest.raises(ValueError, match="partitionOverwriteMode"):
        DailyTable(spark, str(tmp_path), SCHEMA, name="made_by_hand")


def test_rejects_table_name_registered_at_another_location(spark, table, tmp_path):
    with pytest.raises(ValueError, match="elsewhere"):
        DailyTable(spark, str(tmp_path / "elsewhere"), SCHEMA, name=table.name)


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_folders(spark):
    outer_dir = Path(create_scratch_folder(spark, "outer").removeprefix("file:"))
    with scratch_scope():
        materialized_df, total = materialize_with_metrics(spark.range(5), "sum(id)")
        inner_dir = Path(materialized_df.inputFiles()[0].removeprefix("file:")).parent
        assert (total, materialized_df.count()) == (10, 5)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        outer_dir.parent
        == inner_dir.parent
        == Path(checkpoint_dir.removeprefix("file:"))
    )
    assert outer_dir.exists() and not inner_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster, "step")


def test_append_new_deduplicates_large_batch_in_one_shuffle(spark, setting, tmp_path):
    setting(MAX_BROADCAST_ROWS_SETTING, "10")
    target_table = DailyTable(spark, str(tmp_path), SCHEMA)
    pairs = [(MONDAY, value) for value in (*range(999), None)]
    target_table.append(rows(spark, *pairs[10:]))
    with rows_moved(spark) as metrics:
        target_table.append_new(rows(spark, *pairs))
    assert metrics["shuffled"] < 2100 and metrics["written"] == 10
    assert collect_sorted_rows(target_table.read()) == pairs
