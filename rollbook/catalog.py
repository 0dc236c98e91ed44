"""Registry of packaged queries and streaming jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rollbook.audits import queries as audits
from rollbook.config import DEFAULT_POLICY
from rollbook.models import queries as models
from rollbook.operators import queries as operators
from rollbook.plans import queries as plans
from rollbook.reports import queries as reports
from rollbook.sources.inputs import CORRECTIONS, HISTORY, PERIODS, ROSTER, feed_table
from rollbook.streaming import feeds, latest, marks
from rollbook.streaming import queries as streaming

# All public functions of the queries modules. Each takes a SparkSession and a data directory.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (operators, plans, audits, reports, streaming, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

# Each streaming job's class and its source tables, in argument order.
STREAM_JOBS = {
    "period_landing": (marks.MarkLanding, [PERIODS]),
    "period_counts": (marks.PeriodCounts, [PERIODS]),
    "period_rates_ytd": (marks.YearRates, [PERIODS]),
    "site_tardiness": (marks.SiteTardiness, [PERIODS]),
    "absence_episodes": (marks.AbsenceEpisodes, [PERIODS]),
    "roster_presence": (
        feeds.RosterPresence,
        [ROSTER, *map(feed_table, DEFAULT_POLICY.states)],
    ),
    "feed_corrections": (feeds.NewestCorrections, [CORRECTIONS]),
    "latest_attendance": (latest.LatestDays, [HISTORY]),
}
