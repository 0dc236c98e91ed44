"""Streaming sinks that tolerate replayed micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.functions.dates import month_start
from rollbook.functions.expressions import column_map, literal, aliased_columns, is_in
from rollbook.sources.schemas import BIGINT, DATE, schema
from rollbook.sources.sizing import materialize_for_join, hint_join_by_size
from rollbook.sources.storage import materialize, materialize_with_metrics
from rollbook.sources.tables import StoredTable, collect_distinct_dates


class MonthlyTable:
    """An append-only table partitioned by the month of a date column.

    Late-arriving rows spread a batch over many dates, so daily partitions would produce many
    small files. Files are sorted by date instead, so they can be pruned by their statistics.
    """

    def __init__(
        self, spark: SparkSession, location: str, columns: StructType, dated_by: str
    ):
        self._dated_by = dated_by
        self._table = StoredTable(
            spark,
            location,
            schema(columns, month=DATE),
            partition_by=["month"],
            sort_by=[dated_by],
            rebalance=False,
        )

    def read(self) -> DataFrame:
        """Return all rows."""
        return self._table.read().drop("month")

    def on_dates_of(self, df: DataFrame) -> DataFrame:
        """Return the stored rows for the dates present in ``df``."""
        return self._table.read().filter(self._has_date_of(df)).drop("month")

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._table.append(self._with_month(df))

    def append_new(self, df: DataFrame) -> None:
        """Append the distinct rows of ``df`` that are not already stored."""
        self._table.append_new(self._with_month(df), among=self._has_date_of(df))

    def _with_month(self, df: DataFrame) -> DataFrame:
        return df.withColumns(column_map(month=month_start(self._dated_by)))

    def _has_date_of(self, df: DataFrame) -> str:
        dates = collect_distinct_dates(df, self._dated_by)
        months = {day and day.replace(day=1) for day in dates}
        return f"{is_in('month', months)} AND {is_in(self._dated_by, dates)}"


class ArrivalLog:
    """An append-only log of all ingested rows, for results that are insensitive to duplicates.

    Replaces a state store that would have to retain every row indefinitely. Duplicates are left
    to batch aggregation, which combines them before the shuffle; streaming deduplication would
    send all duplicates of a row to a single task.
    """

    def __init__(self, spark: SparkSession, location: str, columns: StructType):
        self._table = MonthlyTable(
            spark, location, schema(columns, batch_id=BIGINT), "school_date"
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return all rows for its dates, flagging its rows with ``is_new``.

        Callers filter the result to the keys affected by the new rows before shuffling.
        """
        self._table.append(batch_df.selectExpr("*", f"{batch_id}L AS batch_id"))
        logged_df = self._table.on_dates_of(batch_df)
        return logged_df.selectExpr(
            "* EXCEPT (batch_id)", f"batch_id = {batch_id} AS is_new"
        )


class UpsertTable:
    """A merge-on-read table where each batch replaces the rows for its keys. Keys are non-null.

    Late-arriving marks affect a few students on each of many dates, and rewriting those dates
    would cost far more than the batch itself. Each batch therefore writes only its own rows, and
    readers select the latest version of each key. Every ``compact_every`` batches, the table is
    compacted into a full snapshot that supersedes all earlier batches.

    Batches are stored in a ring buffer of ``2 * compact_every`` partitions. Superseded versions
    are overwritten a full compaction interval after their last use, and a replayed batch
    overwrites its earlier attempt. Readers rely on the interval, so it must not change.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: StructType,
        key: Sequence[str],
        compact_every: int = 100,
    ):
        self.columns = columns.names
        self.key = list(key)
        self.compact_every = compact_every
        ring_schema = schema(columns, batch_id=BIGINT, slot=BIGINT)
        self._ring = StoredTable(
            spark, location, ring_schema, ["slot"], self.key[:1], rebalance=False
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df`` as the result of a batch. Every batch must be written, even if empty."""
        batch_id_expr = f"{batch_id}L AS batch_id"
        if batch_id and batch_id % self.compact_every == 0:
            batch_df = materialize(df.selectExpr(*self.columns, batch_id_expr))
            df = self._newest(
                self._versions(batch_id - 1).unionByName(batch_df), batch_id - 1
            )
        slot_expr = f"{self._slot(batch_id)}L AS slot"
        self._ring.overwrite(df.selectExpr(*self.columns, batch_id_expr, slot_expr))

    def read(self) -> DataFrame:
        """Return the latest rows for each key."""
        (last_batch_id,) = (
            self._ring.read().selectExpr("coalesce(max(batch_id), 0)").first()
        )
        return self._newest(self._versions(last_batch_id), last_batch_id)

    def rows_for(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows for a batch's keys as of the previous batch, ignoring earlier attempts.

        Files are sorted by the leading key, so those outside the batch's range are skipped.
        """
        leading_key = self.key[0]
        keys_df, num_keys, min_key, max_key = materialize_with_metrics(
            batch_df.select(self.key).distinct(),
            "count(*)",
            f"min({leading_key})",
            f"max({leading_key})",
        )
        versions_df = (
            self._versions(batch_id - 1)
            .filter(f"{leading_key} BETWEEN {literal(min_key)} AND {literal(max_key)}")
            .join(hint_join_by_size(keys_df, num_keys), self.key, "left_semi")
        )
        return self._newest(versions_df, batch_id - 1)

    def _slot(self, batch_id: int) -> int:
        return batch_id % (2 * self.compact_every)

    def _last_whole(self, batch_id: int) -> int:
        return batch_id - batch_id % self.compact_every

    def _versions(self, last_batch_id: int) -> DataFrame:
        snapshot_batch_id = self._last_whole(last_batch_id)
        slot_filter = f"slot BETWEEN {self._slot(snapshot_batch_id)} AND {self._slot(last_batch_id)}"
        # An empty batch overwrites nothing, so its slot may hold stale rows from an earlier cycle.
        live_df = self._ring.read().filter(
            f"{slot_filter} AND batch_id BETWEEN {snapshot_batch_id} AND {last_batch_id}"
        )
        return live_df.drop("slot")

    def _newest(self, versions_df: DataFrame, last_batch_id: int) -> DataFrame:
        """Keep each key's latest version; only keys written since compaction can have several."""
        updated_keys_df = (
            versions_df.filter(f"batch_id > {self._last_whole(last_batch_id)}")
            .groupBy(self.key)
            .agg(*aliased_columns(newest="max(batch_id)"))
        )
        return (
            versions_df.join(materialize_for_join(updated_keys_df), self.key, "left")
            .filter("newest IS NULL OR batch_id = newest")
            .selectExpr(*self.columns)
        )
