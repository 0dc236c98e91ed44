"""Spark session defaults tuned for attendance data.

These settings affect only performance and never override values set by the cluster or the caller.
The CLI and the packaged queries apply them automatically. When calling operators on your own
session, apply them with :func:`tune_session`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import wraps
from typing import Concatenate, ParamSpec

from pyspark.sql import DataFrame, SparkSession

_Arguments = ParamSpec("_Arguments")
_Query = Callable[Concatenate[SparkSession, _Arguments], DataFrame]

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Adaptive query execution (AQE) renders the plan after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load compiles more stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_COMMON_SETTINGS = {
    # A row takes about 2 bytes in Parquet but over 100 in a sort or aggregation, so an 8 MB
    # partition holds about 3 million rows and needs roughly 400 MB of task memory.
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_LOCAL_SETTINGS = {
    # Listing a few hundred local directories is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Single-machine datasets rarely have partitions large enough to split at the 64 MB default.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

_CLUSTER_SETTINGS = {
    # Shuffle data compresses 10x or more, so the default 64 MB partitions would spill.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

# AQE coalesces small partitions, but cannot split large ones for an aggregation or a window.
_MIN_INITIAL_PARTITIONS = 1000


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def has_persistent_catalog(spark: SparkSession) -> bool:
    """Return whether catalog tables and views persist after the application exits."""
    in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    return (
        not in_memory or spark.conf.get("spark.sql.catalog.spark_catalog") != "builtin"
    )


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session and apply the tuning defaults."""
    merged_settings = {**_STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("rollbook").config(map=merged_settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    tune_session(spark)
    if is_local(spark):
        _apply_defaults(spark, get_per_core_shuffle_settings(spark))
    return spark


def tune_session(spark: SparkSession) -> None:
    """Tune partition sizes for highly compressible data without overriding existing settings."""
    _apply_defaults(
        spark,
        _COMMON_SETTINGS
        | (_LOCAL_SETTINGS if is_local(spark) else _get_cluster_settings(spark)),
    )


def tuned(query: _Query[_Arguments]) -> _Query[_Arguments]:
    """Decorate a query entry point to call :func:`tune_session` on its session first."""

    @wraps(query)
    def wrapper(
        spark: SparkSession, *args: _Arguments.args, **kwargs: _Arguments.kwargs
    ) -> DataFrame:
        tune_session(spark)
        return query(spark, *args, **kwargs)

    return wrapper


def get_per_core_shuffle_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for one shuffle partition per core, to limit per-partition overhead."""
    return {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any ``settings`` that are not already set, and unset them on exit."""
    applied_keys = _apply_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _get_cluster_settings(spark: SparkSession) -> dict[str, str]:
    initial_partitions = max(
        _MIN_INITIAL_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    partition_settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            initial_partitions
        )
    }
    return _CLUSTER_SETTINGS | partition_settings


def _apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
