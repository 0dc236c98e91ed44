"""SQL builders for selecting each site's latest loaded date."""

from __future__ import annotations

from rollbook.config import DEFAULT_POLICY, Policy
from rollbook.functions.expressions import is_in


def is_published(policy: Policy = DEFAULT_POLICY) -> str:
    """Return a SQL predicate matching rows whose site is included in published output."""
    return f"(site_id IS NOT NULL AND NOT {is_in('site_id', policy.unpublished_sites)})"


def build_latest_dates_sql(site_days: str, policy: Policy = DEFAULT_POLICY) -> str:
    """Build a query for the latest date of each published site in the ``site_days`` relation."""
    return f"""SELECT site_id, max(school_date) AS school_date
        FROM {site_days} WHERE {is_published(policy)} GROUP BY site_id"""


def build_latest_rows_sql(
    table: str, columns: list[str], latest_dates_sql: str, broadcast: bool
) -> str:
    """Build the SQL for a view of all rows in ``table`` on their site's latest date.

    The filter on the set of latest dates is logically redundant with the join. It enables partition
    pruning, so only a few dates of a long history are scanned.
    """
    return f"""
        WITH last_days AS ({latest_dates_sql})
        SELECT /*+ {"BROADCAST" if broadcast else "MERGE"}(last_days) */ {", ".join(columns)}
        FROM {table} LEFT SEMI JOIN last_days USING (site_id, school_date)
        WHERE array_contains((SELECT collect_set(school_date) FROM last_days), school_date)"""
