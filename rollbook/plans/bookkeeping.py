"""History table metadata: an index of sites per date and a log of completed dates.

Both are append-only logs in which the latest entry for a date takes precedence.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.expressions import literal
from rollbook.sources.schemas import BIGINT, DATE, SITE_DAY, schema
from rollbook.sources.storage import HadoopPath
from rollbook.sources.tables import StoredTable


class SiteDayIndex:
    """An index of sites per date, used to find each site's latest date without scanning history."""

    def __init__(self, spark: SparkSession, location: str, name: str | None):
        log_schema = schema(version=BIGINT, site_id=BIGINT, school_date=DATE)
        self._log = StoredTable(spark, location, log_schema, name=name)

    def num_files(self) -> int:
        """Return the number of data files in the log, which is also the next version number."""
        return sum(name.startswith("part-") for name in self._log.folder.names())

    def note(self, dates: Collection[date], df: DataFrame) -> None:
        """Record the site-days in ``df``, superseding all earlier entries for ``dates``."""
        # A placeholder with a null site supersedes earlier entries for a date that is now empty.
        dates_expr = f"explode(array({', '.join(map(literal, dates))}))"
        placeholders_df = self._log.spark.sql(
            f"SELECT bigint(NULL) AS site_id, {dates_expr} AS school_date"
        )
        entries_df = df.select(SITE_DAY).unionByName(placeholders_df).distinct()
        self._log.append(entries_df.selectExpr("*", f"{self.num_files()}L AS version"))

    def sql(self) -> str:
        """Return a SQL subquery selecting the current site-days."""
        return f"""(SELECT site_id, school_date
            FROM (SELECT *, max(version) OVER (PARTITION BY school_date) AS newest
                  FROM {self._log.name})
            WHERE version = newest)"""


class CompletedDateLog:
    """A log of dates completed by named catch-up runs, stored as empty, numbered marker files.

    Completion cannot be inferred from history: an interrupted load may leave rows behind, and a
    completed holiday has none.
    """

    def __init__(self, folder: HadoopPath):
        self._folder = folder

    def of(self, run_name: str) -> set[date]:
        """Return the dates completed by ``run_name`` that have not since been invalidated."""
        return {
            day
            for day, encoded_name in self._in_force()
            if encoded_name == quote(run_name, safe="")
        }

    def record(self, run_name: str, dates: Iterable[date]) -> None:
        """Mark ``dates`` as fully loaded by ``run_name``."""
        self._write(f"{day}_{quote(run_name, safe='')}" for day in dates)

    def void_from(self, start_date: date) -> None:
        """Invalidate all records for ``start_date`` and later dates, whose rates depend on it."""
        if any(day >= start_date for day, _ in self._in_force()):
            self._write([f"{start_date}_"])

    def _in_force(self) -> set[tuple[date, str]]:
        records: set[tuple[date, str]] = set()
        for entry in sorted(self._folder.names()):
            _, date_str, encoded_name = entry.split("_", 2)
            day = date.fromisoformat(date_str)
            records = (
                records | {(day, encoded_name)}
                if encoded_name
                else {r for r in records if r[0] < day}
            )
        return records

    def _write(self, entries: Iterable[str]) -> None:
        for sequence_number, entry in enumerate(
            entries, start=len(list(self._folder.names()))
        ):
            (self._folder / f"{sequence_number:09d}_{entry}").touch()
