"""Base class for streaming jobs, covering storage location, checkpointing and query startup."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollbook.session import is_local, get_per_core_shuffle_settings, temporary_defaults
from rollbook.sources.storage import scratch_scope

# State never expires, so keep it on disk in RocksDB and upload only the changelog on each commit.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A loaded state partition keeps its write buffer in memory, which only helps subsequent batches.
_SINGLE_RUN_SETTINGS = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``location``.

    A new instance with the same location resumes from the existing checkpoint.

    Attributes:
        state_key: Input columns that key the job's state store. Empty for stateless queries.
    """

    state_key: Sequence[str] = ()

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def updates(self, *streams: DataFrame) -> DataFrame:
        """Build the stream to write to the sink. By default, return the single input unchanged."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, because Spark retries it after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last written batch."""

    def start(
        self, *streams: DataFrame, every: str | None = None, least_partitions: int = 1
    ) -> StreamingQuery:
        """Process available data and stop, or keep running with ``every`` as the trigger interval.

        ``least_partitions`` sets the minimum number of state partitions on the first start.
        """
        writer = (
            self.updates(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .foreachBatch(scratch_scope()(self.store))
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        settings = get_state_store_settings(self.spark) | (
            {} if every else _SINGLE_RUN_SETTINGS
        )
        with temporary_defaults(self.spark, settings):
            with _ensure_min_partitions(self.spark, least_partitions):
                return writer.trigger(**trigger).start()


def get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store defaults, which a query pins in its checkpoint on first start.

    Every state partition commits in every batch, so local mode performs best with few partitions.
    On a cluster, the core count at startup does not predict the eventual state size, so the
    partition count is left to ``spark.sql.shuffle.partitions``.
    """
    return _STATE_STORE_DEFAULTS | (
        get_per_core_shuffle_settings(spark) if is_local(spark) else {}
    )


@contextmanager
def _ensure_min_partitions(spark: SparkSession, least: int) -> Iterator[None]:
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    if int(original_value) >= least:
        yield
        return
    with temporary_defaults(spark, {key: original_value}):
        spark.conf.set(key, str(least))
        try:
            yield
        finally:
            spark.conf.set(key, original_value)
