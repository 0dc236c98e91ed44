"""The history table and its latest-day view."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.config import DEFAULT_POLICY, Policy
from rollbook.functions.expressions import column_map, aliased_columns
from rollbook.operators.latest import build_latest_dates_sql, build_latest_rows_sql
from rollbook.plans.bookkeeping import CompletedDateLog, SiteDayIndex
from rollbook.session import has_persistent_catalog
from rollbook.sources.schemas import snapshot_schema
from rollbook.sources.sizing import fits_broadcast
from rollbook.sources.storage import HadoopPath
from rollbook.sources.tables import DailyTable, collect_distinct_dates

log = logging.getLogger(__name__)


class HistoryTable(DailyTable):
    """Snapshots partitioned by date. The table is created if it does not exist.

    All writes must go through this class, which maintains the site-day index used by the view and
    invalidates any ``completed`` checkpoints that a write makes stale.

    Args:
        name: The table's name in the catalog, optionally qualified with a database.
        view: The name of the latest-day view. Defaults to the table name plus ``_latest``.
        columns: The schema, for a history that stores only a subset of the snapshot columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str | None = None,
        view: str | None = None,
        policy: Policy = DEFAULT_POLICY,
        columns: StructType | None = None,
    ):
        columns = columns or snapshot_schema(policy)
        self.completed = CompletedDateLog(
            HadoopPath(spark, f"{location}/_books/completed")
        )
        self._site_days = SiteDayIndex(
            spark, f"{location}/_books/sites", name and f"{name}_site_days"
        )
        super().__init__(
            spark, location, columns, sort_by=["site_id", "student_id"], name=name
        )
        self.view = view or f"{self.name}_latest"
        self.policy = policy

    def append(self, df: DataFrame, dates: Collection[date] | None = None) -> None:
        """Append ``df``. Pass the ``dates`` it contains to avoid scanning the other partitions."""
        with self._changing(dates):
            super().append(df)

    def clear_day(self, day: date) -> None:
        with self._changing([day]):
            super().clear_day(day)

    def replace_days(self, dates: Collection[date], df: DataFrame) -> None:
        with self._changing(dates):
            super().replace_days(dates, df)

    def adopt(self, df: DataFrame) -> None:
        """Append rows from an external source, filling missing columns (e.g. metrics) with null."""
        input_columns = set(df.columns)
        missing_column_exprs = {
            field.name: f"CAST(NULL AS {field.dataType.simpleString()})"
            for field in self.schema
            if field.name not in input_columns
        }
        self.append(df.withColumns(column_map(**missing_column_exprs)))

    def publish_latest(self) -> None:
        """Create or replace the view of each site's latest day. Later loads appear immediately."""
        if not self._site_days.num_files():
            self._note_site_days(None)
        latest_dates_sql = build_latest_dates_sql(self._site_days.sql(), self.policy)
        can_broadcast = fits_broadcast(
            self.spark, self.spark.sql(latest_dates_sql).count()
        )
        query = build_latest_rows_sql(
            self.name, self.schema.names, latest_dates_sql, broadcast=can_broadcast
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.view} AS {query}")
        if not has_persistent_catalog(self.spark):
            log.warning(
                "view %s will not outlive this job: no metastore is configured",
                self.view,
            )

    def latest(self) -> DataFrame:
        """Read the published latest-day view."""
        return self.spark.table(self.view)

    def remove_repeats(self) -> list[date]:
        """Deduplicate rows on all columns except ``as_of``, keeping the latest.

        Use this to repair a double insert. Returns the dates that had duplicates. Other partitions
        are not rewritten.
        """
        dedup_key = [name for name in self.schema.names if name != "as_of"]
        dates = collect_distinct_dates(
            self.read().groupBy(dedup_key).count().filter("count > 1")
        )
        self.rewrite_days(
            dates,
            lambda df: df.groupBy(dedup_key).agg(*aliased_columns(as_of="max(as_of)")),
        )
        return sorted(dates)

    @contextmanager
    def _changing(self, dates: Collection[date] | None) -> Iterator[None]:
        """Invalidate checkpoints before a write and update the site-day index after it.

        Invalidating first ensures that a crash cannot leave a stale checkpoint.
        """
        self.completed.void_from(
            date.min if dates is None else min(dates, default=date.max)
        )
        yield
        self._note_site_days(dates if self._site_days.num_files() else None)

    def _note_site_days(self, dates: Collection[date] | None) -> None:
        if dates := self.dates() if dates is None else dates:
            self._site_days.note(dates, self.days(dates))
