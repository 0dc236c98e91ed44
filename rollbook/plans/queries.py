"""Dry runs of the jobs that modify tables, using a data directory as input.

Each job writes to its own scratch tables and returns the results read back from them, showing what
it would do without modifying a production table.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.config import CLOCK_DATE, DEFAULT_POLICY, RUN_DATE, Policy
from rollbook.functions.dates import DateRange, get_as_of_date
from rollbook.functions.expressions import literal, aliased_columns
from rollbook.plans import load, revisions
from rollbook.plans.feeds import ExportIngestion, FeedStore, apply_corrections
from rollbook.plans.history import HistoryTable
from rollbook.plans.periods import MarkStore, ValidatedMarkStore
from rollbook.session import tuned
from rollbook.sources.inputs import (
    CALENDAR,
    CORRECTIONS,
    EXPORT_LINES,
    HISTORY,
    PERIODS,
    ROSTER,
    CatalogSource,
    Inputs,
    feed_table,
    read_calendar,
    read_feeds,
)
from rollbook.sources.schemas import DAY_FACTS
from rollbook.sources.storage import create_scratch_folder

_ROW_COUNT_EXPRS = {"num_rows": "count(*)", "num_present": "count_if(is_present)"}


@tuned
def daily_attendance_load(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    clock_date: date = CLOCK_DATE,
) -> DataFrame:
    """Run the daily load to check, overwrite and publish one date, and return the full history."""
    history = _copy_history(spark, data_dir)
    load.load_day(Inputs.read(spark, data_dir), history, run_date, clock_date)
    return history.read()


@tuned
def state_day_insert(
    spark: SparkSession,
    data_dir: str,
    state: str = "WA",
    run_date: date = RUN_DATE,
    clock_date: date = CLOCK_DATE,
) -> DataFrame:
    """Append one state's snapshot for ``run_date`` and return all rows for that date."""
    history = _copy_history(spark, data_dir)
    inputs = Inputs.read(spark, data_dir, DEFAULT_POLICY.for_state(state))
    load.insert_state_day(inputs, history, state, run_date, clock_date)
    return history.days([run_date])


@tuned
def history_clear_day(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Delete one date from history and return the remaining row counts per site-day."""
    history = _copy_history(spark, data_dir, DAY_FACTS)
    history.clear_day(run_date)
    return _aggregate_by_site_day(history.read(), **_ROW_COUNT_EXPRS)


@tuned
def latest_attendance_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the view of each site's latest loaded day."""
    history = _copy_history(spark, data_dir, DAY_FACTS)
    history.publish_latest()
    return history.latest()


@tuned
def daily_load_retry(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    clock_date: date = CLOCK_DATE,
) -> DataFrame:
    """Interrupt a daily load after its write step, retry it and return the published view."""
    inputs = Inputs.read(spark, data_dir)
    history = _copy_history(spark, data_dir)
    _run_until_step(
        load.Load(inputs, history, DateRange.on(run_date), clock_date),
        load.LoadStep.WRITTEN,
    )

    reopened_history = HistoryTable(spark, history.location)
    load.load_day(inputs, reopened_history, run_date, clock_date)
    return reopened_history.latest()


@tuned
def attendance_backfill(
    spark: SparkSession,
    data_dir: str,
    first_date: date = RUN_DATE,
    clock_date: date = CLOCK_DATE,
) -> DataFrame:
    """Backfill through yesterday in one job and return history from ``first_date`` onward."""
    inputs = Inputs.read(spark, data_dir)
    history = _copy_history(spark, data_dir)
    load.backfill(inputs, history, first_date, get_as_of_date(clock_date), clock_date)
    return history.read().filter(DateRange(first=first_date).covers())


@tuned
def backfill_resume(
    spark: SparkSession,
    data_dir: str,
    first_date: date = RUN_DATE,
    clock_date: date = CLOCK_DATE,
    days_before_stop: int = 10,
) -> DataFrame:
    """Interrupt a backfill after its first batch, resume it and return totals per site-day."""
    inputs = Inputs.read(spark, data_dir)
    history = _copy_history(spark, data_dir)
    dates = DateRange(first_date, get_as_of_date(clock_date))
    first_run = load.Load(
        inputs, history, dates, clock_date, "catch-up", days_before_stop
    )
    _run_until_step(first_run, load.LoadStep.RECORDED)

    reopened_history = HistoryTable(spark, history.location)
    load.Load(inputs, reopened_history, dates, clock_date, "catch-up").run()
    return _aggregate_by_site_day(
        reopened_history.read(),
        **_ROW_COUNT_EXPRS,
        num_periods="sum(num_periods_today)",
        mean_pct_days_present_ytd="avg(pct_days_present_ytd)",
    )


@tuned
def history_full_rebuild(
    spark: SparkSession, data_dir: str, clock_date: date = CLOCK_DATE
) -> DataFrame:
    """Rebuild and return the full history using only the source tables."""
    history = HistoryTable(spark, create_scratch_folder(spark, "history"))
    load.rebuild_history(Inputs.read(spark, data_dir), history, clock_date)
    return history.read()


@tuned
def late_correction_restatement(
    spark: SparkSession, data_dir: str, clock_date: date = CLOCK_DATE
) -> DataFrame:
    """Apply feed corrections and return restated history from the earliest corrected date on."""
    history = _copy_history(spark, data_dir)
    feed_store = _copy_feeds(spark, data_dir)
    corrections = CORRECTIONS.read(spark, data_dir)
    first_date = apply_corrections(
        Inputs.read(spark, data_dir), history, feed_store, corrections, clock_date
    )
    return history.read().filter(
        DateRange(first=first_date).covers() if first_date else "false"
    )


@tuned
def history_targeted_reload(
    spark: SparkSession, data_dir: str, clock_date: date = CLOCK_DATE
) -> DataFrame:
    """Reload only students whose facts differ from the corrected feeds; return the full history."""
    history = _copy_history(spark, data_dir)
    feed_store = _copy_feeds(spark, data_dir)
    feed_store.merge(CORRECTIONS.read(spark, data_dir))
    corrected_inputs = replace(Inputs.read(spark, data_dir), feeds=feed_store.read())
    revisions.reload_drifted(corrected_inputs, history, clock_date)
    return history.read()


@tuned
def history_metrics_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the snapshot metrics onto the frozen day facts and return the full history."""
    history = _copy_history(spark, data_dir, DAY_FACTS)
    revisions.backfill_metrics(
        history, PERIODS.read(spark, data_dir), read_calendar(spark, data_dir)
    )
    return history.read()


@tuned
def policy_trial_load(
    spark: SparkSession,
    data_dir: str,
    rule: str = "share_attended >= 0.5",
    clock_date: date = CLOCK_DATE,
) -> DataFrame:
    """Return each student's days present per year if every state used the same presence rule."""
    folder = create_scratch_folder(spark, "trial")
    source = CatalogSource(f"rollbook_trial_{uuid.uuid4().hex}")
    spark.sql(f"CREATE DATABASE {source.database} LOCATION {literal(folder)}")
    for table in (CALENDAR, ROSTER, PERIODS, *map(feed_table, DEFAULT_POLICY.states)):
        table.register(spark, data_dir, source)
    proposed_policy = Policy(presence_rules=dict.fromkeys(DEFAULT_POLICY.states, rule))
    trial_history = HistoryTable(
        spark, f"{folder}/history", source.table_of("history"), policy=proposed_policy
    )
    return revisions.compare_policies(source, trial_history, DEFAULT_POLICY, clock_date)


@tuned
def history_repair_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per site-day before and after removing duplicates from double inserts."""
    history = _copy_history(spark, data_dir, DAY_FACTS)
    history.remove_repeats()
    counts_before = _aggregate_by_site_day(
        HISTORY.read(spark, data_dir), num_rows_before="count(*)"
    )
    counts_after = _aggregate_by_site_day(
        history.read(), num_rows_after="count(*)", first_as_of="min(as_of)"
    )
    return counts_before.join(counts_after, ["school_date", "site_id"])


@tuned
def sis_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return each export line: typed if it matches the feed schema, else quarantined."""
    ingestion = ExportIngestion(spark, create_scratch_folder(spark, "exports"))
    ingestion.land(EXPORT_LINES.read(spark, data_dir))
    return ingestion.outcomes()


@tuned
def feed_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the school offices' updates, inserts and deletes, and return the resulting feeds."""
    feed_store = _copy_feeds(spark, data_dir)
    feed_store.merge(CORRECTIONS.read(spark, data_dir))
    return feed_store.read()


@tuned
def period_marks_upsert(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load marks that arrived before ``run_date``, upsert the rest and return the latest marks."""
    periods = PERIODS.read(spark, data_dir)
    store = MarkStore(spark, create_scratch_folder(spark, "marks"))
    store.upsert(periods.filter(f"as_of IS NULL OR as_of < {literal(run_date)}"))
    store.upsert(periods.filter(f"as_of >= {literal(run_date)}"))
    return store.marks.read()


@tuned
def period_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined period marks, each with the first validation check that it failed."""
    store = ValidatedMarkStore(spark, create_scratch_folder(spark, "validation"))
    store.validate(
        PERIODS.read(spark, data_dir),
        read_calendar(spark, data_dir),
        ROSTER.read(spark, data_dir),
    )
    return store.quarantine.read()


def _copy_history(
    spark: SparkSession, data_dir: str, columns: StructType | None = None
) -> HistoryTable:
    history = HistoryTable(
        spark, create_scratch_folder(spark, "history"), columns=columns
    )
    history.adopt(HISTORY.read(spark, data_dir))
    return history


def _copy_feeds(spark: SparkSession, data_dir: str) -> FeedStore:
    feed_store = FeedStore(spark, create_scratch_folder(spark, "feeds"))
    feed_store.add(read_feeds(spark, data_dir))
    return feed_store


def _run_until_step(job: load.Load, last_step: load.LoadStep) -> None:
    for step, _ in job.steps():
        if step is last_step:
            return


def _aggregate_by_site_day(rows: DataFrame, **agg_exprs: str) -> DataFrame:
    return rows.groupBy("school_date", "site_id").agg(*aliased_columns(**agg_exprs))
