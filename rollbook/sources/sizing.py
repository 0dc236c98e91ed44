"""Join strategy selection based on row counts.

Attendance rows compress to about two bytes each, so the file sizes Spark uses for automatic
broadcast joins underestimate in-memory size by about 50x: 10 MB of Parquet is five million rows.
Joins therefore use explicit hints, and a DataFrame is broadcast only after a row count check.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.storage import materialize_with_metrics

MAX_BROADCAST_ROWS_SETTING = "spark.rollbook.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
ROWS_PER_TASK_SETTING = "spark.rollbook.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 750_000


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk, for data that scales with student count."""
    return df.hint("merge")


def fits_broadcast(spark: SparkSession, num_rows: int) -> bool:
    """Return whether ``num_rows`` is within the broadcast threshold."""
    threshold = spark.conf.get(
        MAX_BROADCAST_ROWS_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS)
    )
    return num_rows <= int(threshold)


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count by row count, for use when shuffle size understates the workload."""
    spark = df.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(df.count() / rows_per_task)
    )


def hint_join_by_size(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join if ``df`` is small enough, otherwise a sort-merge join.

    ``max_rows`` is a known upper bound on the row count of ``df``.
    """
    return (
        df.hint("broadcast")
        if fits_broadcast(df.sparkSession, max_rows)
        else hint_sort_merge(df)
    )


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize and count a typically small DataFrame, then add a size-based join hint.

    If it is too large to broadcast, the join reads a plain shuffle of the materialized rows. That
    plan shape lets adaptive query execution split skewed partitions on the other side.
    """
    return hint_join_by_size(*materialize_with_metrics(df, "count(*)"))


def semi_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` that match ``right`` on ``join_keys``. Null keys never match."""
    distinct_keys = materialize_for_join(right.select(*join_keys).distinct())
    return left.join(distinct_keys, list(join_keys), "left_semi").selectExpr(
        *left.columns
    )
