"""Load snapshots into history: daily loads, single-state inserts, backfills and full rebuilds."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import date, timedelta
from enum import Enum
from functools import cached_property
from itertools import dropwhile, groupby

from rollbook.functions.dates import ALL_DATES, DateRange
from rollbook.operators import gate
from rollbook.operators.snapshot import snapshots
from rollbook.plans.history import HistoryTable
from rollbook.sources.inputs import Inputs
from rollbook.sources.storage import scratch_scope

log = logging.getLogger(__name__)


class LoadStep(Enum):
    """The step that a load has just completed."""

    WRITTEN = "written"
    RECORDED = "recorded"
    PUBLISHED = "published"


@dataclass
class Load:
    """Overwrite the eligible dates of a range in history, then publish the latest-day view.

    Skipped and deferred dates keep their existing rows. An eligible date is overwritten for all
    states at once, even if the result is empty, so the load is idempotent.

    Attributes:
        clock_date: The date to treat as today. New rows are stamped with the previous day.
        run_name: Makes the load resumable. Completed dates are checkpointed under this name, and a
            later load with the same name resumes after them.
        days_per_commit: Splits the range into batches of this many calendar days, written
            sequentially to limit the work lost on failure. Defaults to a single batch.
    """

    inputs: Inputs
    history: HistoryTable
    dates: DateRange
    clock_date: date | None = None
    run_name: str | None = None
    days_per_commit: int | None = None

    @cached_property
    def decisions(self) -> dict[date, str]:
        """The run decision for each date in the range that the calendar spans, in date order."""
        inputs = self.inputs
        decisions_df = gate.classify_run_dates(
            inputs.calendar, inputs.periods, self.dates, inputs.policy
        )
        return dict(sorted(decisions_df.selectExpr("run_date", "decision").collect()))

    def run(self) -> dict[date, str]:
        """Run all load steps and return the decision for each date."""
        for step, dates in self.steps():
            log.info("%s: %s, %d dates", self.history.name, step.value, len(dates))
        return self.decisions

    def pending(self) -> list[date]:
        """Return the eligible dates that still need to be loaded.

        Only the leading completed dates are skipped. If a date was deferred, the rates of all later
        dates were computed without it, so they are reloaded. If any job has since written or
        cleared a date, that date and all later ones are also reloaded.
        """
        completed_dates = (
            self.history.completed.of(self.run_name) if self.run_name else set()
        )
        eligible_dates = (
            day for day, decision in self.decisions.items() if decision == gate.RUN
        )
        return list(dropwhile(lambda day: day in completed_dates, eligible_dates))

    def steps(self) -> Iterator[tuple[LoadStep, list[date]]]:
        """Run the load, yielding after each step. It is safe to stop and restart at any point."""
        clock_date = self.clock_date or date.today()
        pending_dates = self.pending()
        for batch_dates in self._stretches(pending_dates):
            with scratch_scope():
                snapshot_df = snapshots(
                    self.inputs, self.history.read(), batch_dates, clock_date
                )
                self.history.replace_days(batch_dates, snapshot_df)
            yield LoadStep.WRITTEN, batch_dates
            if self.run_name:
                self.history.completed.record(self.run_name, batch_dates)
                yield LoadStep.RECORDED, batch_dates
        self.history.publish_latest()
        yield LoadStep.PUBLISHED, pending_dates

    def _stretches(self, dates: list[date]) -> list[list[date]]:
        if not dates or not self.days_per_commit:
            return [dates] if dates else []
        start = self.dates.first or dates[0]
        interval = timedelta(days=self.days_per_commit)
        return [
            list(batch)
            for _, batch in groupby(dates, key=lambda day: (day - start) // interval)
        ]


def load_day(
    inputs: Inputs,
    history: HistoryTable,
    run_date: date,
    clock_date: date | None = None,
) -> str:
    """Run the daily load and return its decision. The table and view change only on ``run``."""
    job = Load(inputs, history, DateRange.on(run_date), clock_date)
    decision = job.decisions.get(run_date, gate.OUT_OF_YEAR)
    if decision == gate.RUN:
        job.run()
    return decision


def backfill(
    inputs: Inputs,
    history: HistoryTable,
    first_date: date,
    last_date: date,
    clock_date: date | None = None,
) -> dict[date, str]:
    """Backfill a range in one job, equivalent to running the daily load for each date in order."""
    return Load(inputs, history, DateRange(first_date, last_date), clock_date).run()


def rebuild_history(
    inputs: Inputs, history: HistoryTable, clock_date: date | None = None
) -> dict[date, str]:
    """Load every eligible date in the calendar, across academic years."""
    return Load(inputs, history, ALL_DATES, clock_date).run()


def insert_state_day(
    inputs: Inputs,
    history: HistoryTable,
    state: str,
    run_date: date,
    clock_date: date | None = None,
) -> None:
    """Append one state's snapshot to a date that was loaded only for the other states.

    The date is not validated and no rows are removed. Unlike a load, this is not idempotent:
    running it twice inserts duplicates.
    """
    state_inputs = replace(inputs, policy=inputs.policy.for_state(state))
    history.append(
        snapshots(state_inputs, history.read(), [run_date], clock_date), [run_date]
    )
