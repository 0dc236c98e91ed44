"""Validate, deduplicate and apply office corrections to feed records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.expressions import column_map, all_not_null, aliased_columns
from rollbook.sources.schemas import FEED_KEY
from rollbook.sources.sizing import hint_join_by_size
from rollbook.sources.storage import materialize_with_metrics

# A change can be applied only if its record key is complete.
_HAS_RECORD_KEY = all_not_null("sis_student_id", "school_date")

# Aggregate that selects the latest change by changed_at, with ties going to the last one received.
LATEST_CHANGE = (
    "max(struct(changed_at, change_id, is_deleted, pct_attended, share_attended))"
)


def find_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the parsed changes that have an incomplete record key, each with a ``reason``."""
    reason_expr = "if(sis_student_id IS NULL, 'null_id', 'bad_date')"
    return changes.filter(f"NOT {_HAS_RECORD_KEY}").withColumns(
        column_map(reason=reason_expr)
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per feed record, regardless of delivery order or duplicates."""
    return (
        changes.filter(_HAS_RECORD_KEY)
        .groupBy(FEED_KEY)
        .agg(*aliased_columns(newest=LATEST_CHANGE))
        .selectExpr(*FEED_KEY, "newest.*")
    )


def apply_changes(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest change per key into the stored feed records, replacing that key's rows.

    Previously applied changes are deduplicated together with the new ones, and deleted records are
    kept as ``is_deleted`` tombstones, so a late-arriving older change cannot overwrite a newer one.
    """
    applied_changes = records.filter("change_id IS NOT NULL")
    all_changes = changes.select(records.columns).unionByName(applied_changes)
    latest_changes, num_changes = materialize_with_metrics(
        get_latest_changes(all_changes), "count(*)"
    )
    return (
        records.filter("change_id IS NULL")
        .join(hint_join_by_size(latest_changes, num_changes), FEED_KEY, "left_anti")
        .unionByName(latest_changes)
    )
