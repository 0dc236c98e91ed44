"""Deterministic salting to partition rows evenly, even when one row is heavily duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from rollbook.functions.expressions import aliased_columns
from rollbook.sources.sizing import hint_join_by_size
from rollbook.sources.storage import materialize_with_metrics


def with_partition_salt(
    df: DataFrame, load: str, max_load: int
) -> tuple[DataFrame, int]:
    """Add the partition salt column ``lot``, and return the rows and their total ``load``.

    A random salt would partition differently on task retry, so the salt is a hash of the whole row.
    That alone would send all duplicates of a row to one task. If their combined load exceeds
    ``max_load``, they are collapsed to a count and regenerated in splits of about that load, each
    with its own salt.
    """
    hashed = df.select("*", *aliased_columns(lot="xxhash64(*)", load=f"bigint({load})"))
    skewed_keys, num_skewed_keys, total_load = materialize_with_metrics(
        hashed.groupBy("lot")
        .agg(*aliased_columns(load="sum(load)", repeats="count(*)"))
        .groupBy(
            *aliased_columns(lot=f"IF(repeats > 1 AND load > {max_load}, lot, NULL)")
        )
        .agg(*aliased_columns(load="sum(load)")),
        "count(lot)",
        "coalesce(sum(load), 0)",
    )
    if not num_skewed_keys:
        return hashed.drop("load"), total_load

    skewed_keys = hint_join_by_size(skewed_keys.select("lot"), num_skewed_keys + 1)
    rows_per_split = f"greatest({max_load} DIV load, 1)"
    split_size = f"int(least({rows_per_split}, repeats - share * {rows_per_split}))"
    resalted = (
        hashed.join(skewed_keys, "lot", "left_semi")
        .groupBy(hashed.columns)
        .agg(*aliased_columns(repeats="count(*)"))
        .withColumn(
            "share", expr(f"explode(sequence(0, (repeats - 1) DIV {rows_per_split}))")
        )
        .withColumn("lot", xxhash64("lot", "share"))
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "lot")
        .selectExpr("*", f"explode(array_repeat(0, {split_size}))")
    )
    columns = [*df.columns, "lot"]
    non_skewed = hashed.join(skewed_keys, "lot", "left_anti")
    return non_skewed.select(columns).unionByName(resalted.select(columns)), total_load
