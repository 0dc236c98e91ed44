"""Replay stored tables through a streaming job to backfill it or test restarts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.expressions import literal
from rollbook.session import temporary_defaults
from rollbook.sources.storage import HadoopPath, create_scratch_folder
from rollbook.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3
# A state partition cannot be split later, and its task holds every key a batch updates in it.
ROWS_PER_STATE_PARTITION = 6_000_000
KEYS_PER_STATE_PARTITION = 400_000


class StreamReplay:
    """A file stream source that replays a table's rows, unchanged, in batches of equal time span.

    Args:
        arrival_expr: Integer SQL expression for a row's arrival time. Nulls go in the first batch.
    """

    def __init__(
        self, rows: DataFrame, arrival_expr: str, count: int = DEFAULT_NUM_BATCHES
    ):
        spark = rows.sparkSession
        folder = HadoopPath(spark, create_scratch_folder(spark, "deliveries"))
        self.count = count
        self._rows = rows
        self._waiting = folder / "waiting"
        self._inbox = folder / "inbox"

        stats_df = rows.selectExpr(
            f"min({arrival_expr})", f"max({arrival_expr})", "count(*)"
        )
        start, end, self.num_rows = stats_df.first()
        bucket_expr = (
            f"width_bucket({arrival_expr}, {literal(start)}, {literal(end)}, {count})"
        )
        batch_index_expr = f"least(coalesce({bucket_expr}, 1), {count}) - 1"
        staged_df = rows.selectExpr("*", f"{batch_index_expr} AS delivery")
        # One concurrent writer per batch lets tasks skip sorting by the partition column.
        writer_settings = {"spark.sql.maxConcurrentOutputFileWriters": str(count + 1)}
        with temporary_defaults(spark, writer_settings):
            staged_df.write.partitionBy("delivery").parquet(self._waiting.location)

        self._inbox.make_folder()
        reader = spark.readStream.schema(rows.schema).option(
            "recursiveFileLookup", "true"
        )
        self.stream = reader.parquet(self._inbox.location)

    def num_keys(self, key_columns: Sequence[str]) -> int:
        """Return the approximate number of distinct keys across all batches."""
        count_expr = f"approx_count_distinct(xxhash64({', '.join(key_columns)}))"
        return self._rows.selectExpr(count_expr).first()[0]

    def deliver(self, batch_index: int) -> None:
        """Move all of a batch's files into the stream's input folder in a single rename."""
        batch_dir = self._waiting / f"delivery={batch_index}"
        if batch_dir.exists():
            batch_dir.move_to(self._inbox / str(batch_index))


def replay(job: StreamJob, *sources: StreamReplay) -> DataFrame:
    """Run a job one batch at a time, restarting it from its checkpoint for each batch."""
    num_partitions = _estimate_state_partitions(job, sources)
    streams = [source.stream for source in sources]
    for batch_index in range(max(source.count for source in sources)):
        for source in sources:
            source.deliver(batch_index)
        job.start(*streams, least_partitions=num_partitions).awaitTermination()
    return job.read()


def _estimate_state_partitions(job: StreamJob, sources: Sequence[StreamReplay]) -> int:
    """Estimate the number of state partitions needed to bound both rows and keys per task.

    Keys have a separate limit because every row may have a distinct key.
    """
    num_rows = sum(source.num_rows for source in sources)
    num_keys = (
        sum(source.num_keys(job.state_key) for source in sources)
        if job.state_key
        else 0
    )
    return math.ceil(
        max(num_rows / ROWS_PER_STATE_PARTITION, num_keys / KEYS_PER_STATE_PARTITION)
    )
