"""Tests for the session settings that keep per-task data small as tables grow."""

from __future__ import annotations

import re

import pytest

from rollbook import session
from rollbook.catalog import QUERIES
from tests.support import get_physical_plan


@pytest.fixture
def cluster(spark, monkeypatch):
    monkeypatch.setattr(session, "is_local", lambda _: False)
    return spark.newSession()


@pytest.mark.parametrize(("configured", "expected"), [(8, 1000), (4000, 4000)])
def test_cluster_enforces_minimum_initial_shuffle_partitions(
    cluster, configured, expected
):
    cluster.conf.set("spark.sql.shuffle.partitions", configured)
    session.tune_session(cluster)
    counts = cluster.range(10).selectExpr("id % 3 AS key").groupBy("key").count()
    assert f", {expected}), ENSURE_REQUIREMENTS" in get_physical_plan(counts)


@pytest.mark.parametrize(
    "key",
    [
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ],
)
def test_cluster_uses_small_partition_size_unless_overridden(cluster, key):
    session.tune_session(cluster)
    assert cluster.conf.get(key) == "8m"
    cluster.conf.set(key, "100m")
    session.tune_session(cluster)
    assert cluster.conf.get(key) == "100m"


def test_period_rates_ytd_uses_many_shuffle_partitions_on_cluster(cluster, messy_dir):
    plan = get_physical_plan(QUERIES["period_rates_ytd"](cluster, messy_dir))
    assert re.findall(r"hashpartitioning\(.*, (\d+)\)", plan) == ["1000", "1000"]
