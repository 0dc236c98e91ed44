"""Parquet-backed catalog tables that support appends and overwrites by date partition.

Plain Parquet has no transactions, so a table supports one writer at a time. Every operation except
a plain append can be retried, and an interrupted job is recovered by rerunning it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Container, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.functions.expressions import literal, aliased_columns, is_in
from rollbook.sources.sizing import fits_broadcast, semi_join
from rollbook.sources.storage import ManagedFolder, HadoopPath, scratch_scope

# Without this option, overwriting one partition would truncate the whole table.
_DYNAMIC_OVERWRITE_OPTION = "'partitionOverwriteMode' = 'dynamic'"


def collect_distinct_dates(
    df: DataFrame, column: str = "school_date"
) -> list[date | None]:
    """Collect a column's distinct dates: at most one value per partition of a daily table."""
    return [row[0] for row in df.select(column).distinct().collect()]


class StoredTable:
    """A Parquet table at ``location``. The constructor creates it or registers existing files.

    Args:
        partition_by: Partition columns.
        sort_by: Columns to sort by within each file, to improve compression and data skipping.
        name: Catalog table name. Defaults to a name derived from the location.
        rebalance: Whether to shuffle before writing, so that small partitions get one file and
            large ones get multiple writers. Can be disabled for writes to only a few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        name: str | None = None,
        rebalance: bool = True,
    ):
        self.spark = spark
        self.folder = HadoopPath(spark, location)
        self.location = self.folder.absolute()
        self.schema = schema
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.rebalance = rebalance
        self.name = (
            name
            or f"rollbook_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )
        if spark.catalog.tableExists(self.name):
            self._check_definition()
        else:
            self._create()
        # The files are the source of truth: a writer may have failed before updating the catalog.
        if any("=" in entry for entry in self.folder.names()):
            spark.catalog.recoverPartitions(self.name)

    @property
    def _data_columns(self) -> list[str]:
        return [
            column for column in self.schema.names if column not in self.partition_by
        ]

    def read(self) -> DataFrame:
        """Read the table with columns in schema order."""
        return self.spark.sql(f"SELECT {', '.join(self.schema.names)} FROM {self.name}")

    def append(self, df: DataFrame) -> None:
        """Append ``df``, leaving existing rows unchanged."""
        self._insert(df, overwrite=False)

    @scratch_scope()
    def append_new(self, df: DataFrame, among: str = "true") -> None:
        """Append the distinct rows of ``df`` not already in the table, using null-safe equality.

        ``among`` is a predicate on the existing rows that could match, used for partition pruning.
        If ``df`` is small, only existing rows with a matching hash are shuffled. One aggregation
        then both deduplicates and identifies new rows, however many duplicates there are.
        """
        columns = self.schema.names
        hash_expr = f"xxhash64({', '.join(columns)}) AS digest"
        incoming_df = df.selectExpr(*columns, hash_expr, "false AS is_stored")
        existing_df = (
            self.read()
            .filter(among)
            .selectExpr(*columns, hash_expr, "true AS is_stored")
        )
        if fits_broadcast(self.spark, df.count()):
            existing_df = semi_join(existing_df, incoming_df, ["digest"])
        self.append(
            existing_df.unionByName(incoming_df)
            .groupBy(columns)
            .agg(*aliased_columns(is_stored="max(is_stored)"))
            .filter("NOT is_stored")
        )

    def widen(self, schema: StructType) -> None:
        """Evolve the table to ``schema`` by adding missing columns, null in existing rows."""
        existing = self.spark.table(self.name).columns
        added = [
            f"{c.name} {c.dataType.simpleString()}"
            for c in schema
            if c.name not in existing
        ]
        if added:
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({', '.join(added)})")
        self.schema = schema

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned."""
        self._insert(df, overwrite=True)

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        df = df.selectExpr(*self._data_columns, *self.partition_by)
        if self.rebalance and self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        df.write.insertInto(self.name, overwrite=overwrite)
        self.spark.catalog.refreshTable(self.name)

    def _create(self) -> None:
        self.folder.make_folder()
        columns_ddl = ", ".join(
            f"{c.name} {c.dataType.simpleString()}" for c in self.schema
        )
        partition_ddl = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING parquet
            OPTIONS ({_DYNAMIC_OVERWRITE_OPTION}) {partition_ddl} LOCATION {literal(self.location)}"""
        )

    def _check_definition(self) -> None:
        ddl = self.spark.sql(f"SHOW CREATE TABLE {self.name}").first()[0].lower()
        for clause in (_DYNAMIC_OVERWRITE_OPTION, f"LOCATION {literal(self.location)}"):
            if clause.lower() not in ddl:
                raise ValueError(
                    f"table {self.name} exists, but is not defined with {clause}"
                )
        self.spark.catalog.refreshTable(self.name)


class DailyTable(StoredTable):
    """A table partitioned by ``school_date``, where each date can be overwritten independently.

    The constructor completes any interrupted rewrite, so only the writer should instantiate it.
    Readers should access the table by name or location.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        sort_by: Sequence[str] = (),
        name: str | None = None,
        rebalance: bool = True,
    ):
        super().__init__(
            spark, location, schema, ["school_date"], sort_by, name, rebalance
        )
        self._rewrites = self.folder / "_rewrites"
        self._finish_rewrites()

    def dates(self) -> list[date]:
        """List the partition dates using only catalog metadata."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        values = (row.partition.rpartition("=")[2] for row in partitions)
        return [date.fromisoformat(value) for value in values if value[0].isdigit()]

    def days(self, dates: Iterable[date]) -> DataFrame:
        """Read the rows for the given dates."""
        return self.read().filter(is_in("school_date", dates))

    def clear_day(self, day: date) -> None:
        """Delete all rows for the given date, if any."""
        self._empty(day)

    def _empty(self, day: date) -> None:
        null_columns = ", ".join(["NULL"] * len(self._data_columns))
        self.spark.sql(
            f"""INSERT OVERWRITE {self.name} PARTITION (school_date = {literal(day)})
            SELECT {null_columns} WHERE false"""
        )

    def replace_days(self, dates: Container[date], df: DataFrame) -> None:
        """Replace the partitions for ``dates`` with ``df``, which must contain only those dates.

        Old rows stay readable until all new rows are written. Dynamic partition overwrite skips
        dates with no new rows, so partitions whose old files remain are cleared after the write.
        """
        old_files = {day: self._any_file(day) for day in self.dates() if day in dates}
        self.overwrite(df)
        for day, old_file in old_files.items():
            if old_file and old_file.exists():
                self._empty(day)

    def rewrite_days(
        self, dates: Sequence[date], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions for ``dates`` using ``transform``, without reading other dates.

        The table holds the only copy of these rows, so a crash during the partition swap could lose
        them. The result is therefore staged first, and the next instantiation or rewrite completes
        an interrupted swap. A run deletes only its own staging folder; any folder marked
        ``_APPLIED`` is safe to delete.
        """
        if not dates:
            return
        self._finish_rewrites()
        if set(dates).isdisjoint(self.dates()):
            self.replace_days(dates, transform(self.days(dates)))
            return
        staging_dir = ManagedFolder(self.spark, self._rewrites.location, "rows")
        transform(self.days(dates)).write.mode("append").parquet(staging_dir.location)
        (staging_dir / "_READY").touch()
        self.replace_days(dates, self._read_saved(staging_dir))
        (staging_dir / "_APPLIED").touch()
        staging_dir.remove()

    def _finish_rewrites(self) -> None:
        for name in self._rewrites.names():
            staging_dir = self._rewrites / name
            if (staging_dir / "_READY").exists() and not (
                staging_dir / "_APPLIED"
            ).exists():
                staged_df = self._read_saved(staging_dir)
                self.replace_days(collect_distinct_dates(staged_df), staged_df)
                (staging_dir / "_APPLIED").touch()

    def _read_saved(self, staging_dir: HadoopPath) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(staging_dir.location)

    def _any_file(self, day: date) -> HadoopPath | None:
        partition = self.folder / f"school_date={day.isoformat()}"
        name = next(partition.names(), None)
        return partition / name if name else None
