"""Tests that merges and ingestion are idempotent and independent of how the input is batched."""

from __future__ import annotations

from datetime import date

from rollbook.operators.marks import get_latest_marks
from rollbook.plans.feeds import ExportIngestion, FeedStore
from rollbook.plans.periods import MarkStore, ValidatedMarkStore
from rollbook.sources.feeds import parse_records
from rollbook.sources.inputs import (
    CORRECTIONS,
    EXPORT_LINES,
    PERIODS,
    ROSTER,
    read_calendar,
    read_feeds,
)
from rollbook.sources.sizing import MAX_BROADCAST_ROWS_SETTING
from tests.support import (
    assert_matches_definition,
    list_data_files,
    make_df,
    rows_moved,
    collect_sorted_rows,
)
from tests.worked_example import marks as marks_of


def test_out_of_order_corrections_do_not_overwrite_newer_ones(
    spark, messy_dir, tmp_path
):
    corrections_df = CORRECTIONS.read(spark, messy_dir)
    store = FeedStore(spark, str(tmp_path))
    store.add(read_feeds(spark, messy_dir))
    files_before = list_data_files(store.records.location)

    store.merge(corrections_df.filter("hour(changed_at) >= 9"))
    affected_dates = store.merge(corrections_df.filter("hour(changed_at) <= 9"))

    assert_matches_definition(store.read(), "feed_corrections_merge", messy_dir)
    rewritten_partitions = {
        file.parent.name
        for file in files_before - list_data_files(store.records.location)
    }
    assert rewritten_partitions == {f"school_date={day}" for day in affected_dates}
    invalid_df = parse_records(corrections_df).filter(
        "sis_student_id IS NULL OR school_date IS NULL"
    )
    quarantined_ids = collect_sorted_rows(store.quarantine.read(), "change_id")
    assert quarantined_ids == sorted(set(collect_sorted_rows(invalid_df, "change_id")))


def test_corrections_may_arrive_before_their_records(spark, messy_dir, tmp_path):
    store = FeedStore(spark, str(tmp_path))
    store.merge(CORRECTIONS.read(spark, messy_dir))
    store.add(read_feeds(spark, messy_dir))
    assert_matches_definition(store.read(), "feed_corrections_merge", messy_dir)


def test_mark_upsert_handles_out_of_order_and_overlapping_batches(
    spark, messy_dir, tmp_path
):
    periods_df = PERIODS.read(spark, messy_dir)
    store = MarkStore(spark, str(tmp_path))
    store.upsert(periods_df.filter("as_of >= '2022-02-04'"))
    store.upsert(periods_df.filter("as_of <= '2022-02-08' OR as_of IS NULL"))

    assert_matches_definition(store.marks.read(), "period_marks_upsert", messy_dir)
    null_key_rows = {row for row in collect_sorted_rows(periods_df) if None in row[1:5]}
    quarantined_rows = collect_sorted_rows(store.quarantine.read().drop("reason"))
    assert (
        len(quarantined_rows) == len(null_key_rows)
        and set(quarantined_rows) == null_key_rows
    )


def test_packing_preserves_extreme_dates_and_academic_years(spark):
    as_of_dates = [None, date.min, date.max, date(1969, 12, 31), None]
    academic_years = [-(2**63), 2**63 - 1, None, 0, -1]
    rows = [
        marks_of(student_id, 2, f"17={code}", as_of=as_of, academic_year=year)[0]
        for student_id, (code, as_of, year) in enumerate(
            zip("PNUTE", as_of_dates, academic_years)
        )
    ]
    periods_df = make_df(spark, PERIODS.schema, rows)
    assert collect_sorted_rows(get_latest_marks(periods_df)) == collect_sorted_rows(
        periods_df
    )


def test_export_ingestion_is_idempotent(spark, messy_dir, tmp_path):
    lines_df = EXPORT_LINES.read(spark, messy_dir)
    ingestion = ExportIngestion(spark, str(tmp_path))
    ingestion.land(lines_df.filter("line_id < 100"))
    ingestion.land(lines_df)

    assert_matches_definition(ingestion.outcomes(), "sis_export_ingest", messy_dir)
    state_partitions = {
        file.parent.parent.name for file in list_data_files(ingestion.accepted.location)
    }
    assert state_partitions == {"state=CA", "state=WA"}
    assert set(collect_sorted_rows(ingestion.quarantine.read().drop("reason"))) < set(
        collect_sorted_rows(lines_df)
    )


def test_union_of_accepted_and_quarantined_marks_equals_latest_batch(
    spark, messy_dir, tmp_path
):
    periods_df = PERIODS.read(spark, messy_dir)
    store = ValidatedMarkStore(spark, str(tmp_path))
    for batch_df in (
        periods_df,
        periods_df.filter("school_date IS DISTINCT FROM '2022-02-09'"),
    ):
        store.validate(
            batch_df, read_calendar(spark, messy_dir), ROSTER.read(spark, messy_dir)
        )
    stored_df = store.accepted.read().unionByName(
        store.quarantine.read().drop("reason")
    )
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(batch_df)


def test_large_upserts_shuffle_each_mark_once(spark, setting, tmp_path):
    setting(MAX_BROADCAST_ROWS_SETTING, "10")
    store = MarkStore(spark, str(tmp_path))

    def make_batch_df(codes, **overrides):
        rows = [
            row
            for student_id in range(500)
            for row in marks_of(student_id, 2, codes, **overrides)
        ]
        return make_df(spark, PERIODS.schema, rows)

    corrected_df = make_batch_df("17=P", as_of=date(2024, 1, 19))
    with rows_moved(spark) as metrics:
        store.upsert(make_batch_df("17=XX"))
        store.upsert(corrected_df)
    assert metrics["shuffled"] < 1000 + 1500 + 100
    assert collect_sorted_rows(store.marks.read()) == collect_sorted_rows(
        corrected_df.unionByName(make_batch_df("17=-X"))
    )
