"""Queries that replay a data folder through the streaming jobs, restarting after each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.config import DEFAULT_POLICY
from rollbook.functions.dates import parse_feed_date
from rollbook.session import tuned
from rollbook.sources.inputs import (
    CORRECTIONS,
    HISTORY,
    PERIODS,
    ROSTER,
    feed_table,
    read_calendar,
)
from rollbook.sources.storage import create_scratch_folder
from rollbook.streaming import feeds, latest, marks
from rollbook.streaming.replay import StreamReplay, replay


@tuned
def stream_period_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streamed period marks exactly once and return row counts per date."""
    job = marks.MarkLanding(spark, create_scratch_folder(spark, "landing"))
    replay(job, _build_mark_replay(spark, data_dir))
    return job.daily_totals()


@tuned
def stream_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight period counts per student-day, updated as teachers submit marks."""
    job = marks.PeriodCounts(spark, create_scratch_folder(spark, "period-counts"))
    return replay(job, _build_mark_replay(spark, data_dir))


@tuned
def stream_period_rates_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date period rates from streamed marks without rescanning the year."""
    job = marks.YearRates(spark, create_scratch_folder(spark, "year-rates"))
    return replay(job, _build_mark_replay(spark, data_dir))


@tuned
def stream_site_tardiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a running count of students tardy to first period at each open site."""
    calendar = read_calendar(spark, data_dir)
    job = marks.SiteTardiness(
        spark, create_scratch_folder(spark, "tardiness"), calendar
    )
    return replay(job, _build_mark_replay(spark, data_dir))


@tuned
def stream_absence_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each student's absences into episodes, merging those linked by a late-arriving mark."""
    job = marks.AbsenceEpisodes(spark, create_scratch_folder(spark, "episodes"))
    return replay(job, _build_mark_replay(spark, data_dir))


@tuned
def stream_roster_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed enrolments to the state feeds, regardless of which side arrives first."""
    # Replay the feeds in reverse date order so that each side sometimes arrives before the other.
    newest_first = f"-unix_date({parse_feed_date('_calendardate')})"
    roster_source = StreamReplay(ROSTER.read(spark, data_dir), "unix_date(school_date)")
    feed_sources = [
        StreamReplay(feed_table(state).read(spark, data_dir), newest_first)
        for state in DEFAULT_POLICY.states
    ]
    return replay(
        feeds.RosterPresence(spark, create_scratch_folder(spark, "presence")),
        roster_source,
        *feed_sources,
    )


@tuned
def stream_feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest correction per feed record, handling out-of-order and duplicate changes."""
    job = feeds.NewestCorrections(spark, create_scratch_folder(spark, "corrections"))
    return replay(job, StreamReplay(CORRECTIONS.read(spark, data_dir), "change_id"))


@tuned
def stream_latest_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each site's latest day of attendance from streamed history rows."""
    job = latest.LatestDays(spark, create_scratch_folder(spark, "latest-days"))
    return replay(job, StreamReplay(HISTORY.read(spark, data_dir), "unix_date(as_of)"))


def _build_mark_replay(spark: SparkSession, data_dir: str) -> StreamReplay:
    return StreamReplay(PERIODS.read(spark, data_dir), "unix_date(as_of)")
