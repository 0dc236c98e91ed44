"""Streaming job that consumes rows written to the history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.config import DEFAULT_POLICY, Policy
from rollbook.functions.expressions import aliased_columns
from rollbook.operators.latest import is_published
from rollbook.sources.schemas import DAY_FACTS, SITE_DAY
from rollbook.sources.sizing import semi_join
from rollbook.streaming.job import StreamJob
from rollbook.streaming.sinks import UpsertTable


class LatestDays(StreamJob):
    """Materialize each published site's latest day so that readers do not have to scan history.

    Rows with a later date replace a site's rows, rows with the same date are appended, and rows
    with an earlier date are ignored. Each batch writes only the sites that changed.
    """

    def __init__(
        self, spark: SparkSession, location: str, policy: Policy = DEFAULT_POLICY
    ):
        super().__init__(spark, location)
        self._policy = policy
        self._table = UpsertTable(spark, f"{location}/table", DAY_FACTS, ["site_id"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.filter(is_published(self._policy))
        existing_df = self._table.rows_for(incoming_df, batch_id).selectExpr(
            "*", "false AS is_new"
        )
        candidates_df = existing_df.unionByName(
            incoming_df.selectExpr("*", "true AS is_new")
        )
        max_new_date = "max(if(is_new, school_date, NULL))"
        changed_sites_df = (
            candidates_df.groupBy("site_id")
            .agg(
                *aliased_columns(last_new=max_new_date, school_date="max(school_date)")
            )
            .filter("last_new = school_date")
        )
        self._table.write(
            semi_join(candidates_df, changed_sites_df, SITE_DAY), batch_id
        )

    def read(self) -> DataFrame:
        return self._table.read()
