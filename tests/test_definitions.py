"""Tests that packaged queries match their SQL definitions."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from rollbook.catalog import QUERIES
from rollbook.definitions import has_definition

QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if has_definition(name)]
# These queries have lookback windows that exceed the messy dataset's date range.
LONG_RANGE_QUERIES = [
    "daily_snapshot",
    "attendance_backfill",
    "site_day_anomalies",
    "student_transfers",
]
# These queries act on intermediate results, which may be empty.
MULTI_STEP_QUERIES = [
    "daily_load_retry",
    "history_metrics_upgrade",
    "history_targeted_reload",
    "identity_merged_absence",
    "late_correction_restatement",
    "period_ytd_listing",
    "stream_period_counts",
    "student_identity_clusters",
    *(name for name in QUERIES if name not in QUERIES_WITH_DEFINITIONS),
]


@pytest.fixture(scope="module")
def folders(messy_dir, empty_dir) -> dict[str, str]:
    return {"messy": messy_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """Submit each selected test's query and yield the futures, keyed by query name and dataset.

    On small inputs, single-threaded planning dominates the runtime, so batch queries run
    concurrently. Streaming queries run serially because starting one briefly changes the session
    configuration.
    """

    def run_query(query_name: str, dataset: str):
        return QUERIES[query_name](spark, folders[dataset]).toArrow()

    batch_pool = ThreadPoolExecutor(3)
    stream_pool = ThreadPoolExecutor(1)
    futures = {}
    for test in request.session.items:
        if test.module is request.module and "outcomes" in test.fixturenames:
            query_name, dataset = (
                test.callspec.params["name"],
                test.callspec.params["data"],
            )
            pool = stream_pool if query_name.startswith("stream_") else batch_pool
            futures[query_name, dataset] = pool.submit(run_query, query_name, dataset)
    yield futures
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "data"), [(name, "empty") for name in MULTI_STEP_QUERIES]
)
def test_empty_input_returns_no_rows(outcomes, name, data):
    assert outcomes[name, data].result().num_rows == 0
