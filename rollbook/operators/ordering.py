"""Assign global row numbers without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame

from rollbook.functions.expressions import aliased_columns
from rollbook.sources.storage import materialize


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` must define a total ordering.

    Each range partition numbers its own rows, offset by the sizes of the preceding partitions. The
    sorted rows are materialized first because range boundaries are sampled and would change on
    recomputation. Only one summary row per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS sort_range",
            "monotonically_increasing_id() AS slot",
        )
    )
    partitions = sorted(
        sorted_df.groupBy("sort_range")
        .agg(*aliased_columns(size="count(*)", first_slot="min(slot)"))
        .collect()
    )
    offsets = [0] * (partitions[-1].sort_range + 1 if partitions else 1)
    for partition, first_row_number in zip(
        partitions, accumulate((p.size for p in partitions), initial=1)
    ):
        offsets[partition.sort_range] = first_row_number - partition.first_slot
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[sort_range]"
    return sorted_df.selectExpr(*df.columns, f"slot + {offset_expr} AS {output_col}")
