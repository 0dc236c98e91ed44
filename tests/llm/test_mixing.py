"""Tests for source mixing: hand-computed targets and systematic sampling guarantees."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from rollbook.llm.mixing import assign_round_robin_weights, apply_mix_plan, plan_mix
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, split_words
from tests.support import sort_rows, collect_sorted_rows


def test_weights_cycle_in_code_point_order_and_excess_is_redistributed_twice(spark):
    # Weights are 1, 2, 3, 1, 2. Of the 1,000-word budget, "b" is capped at 30 and "é" at 0;
    # redistributing the excess pushes "a" over its cap of 270.
    sizes = {"B": 500, "a": 90, "b": 10, "é": 0, None: 400}
    docs_df = make_documents_df(
        spark, [(size, "w " * size, source) for source, size in sizes.items()]
    )
    targets = dict(
        plan_mix(docs_df, assign_round_robin_weights(docs_df))
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx(
        {"B": 700 / 3, "a": 270, "b": 30, "é": 0, None: 1400 / 3}
    )


def test_sources_are_within_one_document_of_target_regardless_of_row_order(spark):
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "small", "unwanted", "unlisted", None], [9, 1, 1, 1, 3], k=900
    )
    rows = [
        (n, "word " * rng.randint(0, 200), source) for n, source in enumerate(sources)
    ]
    rows += [*EDGE_CASE_ROWS, (900, "long " * 100_000, "unlisted")]
    weights_df = spark.sql(
        "VALUES ('hot', 1), ('small', 1), ('small', 9), ('unwanted', NULL), (NULL, 1),"
        " ('absent', 5) AS weights (source, weight)"
    )
    docs_df = make_documents_df(spark, rows)
    plan_df = plan_mix(docs_df, weights_df, share=0.5)

    assert collect_sorted_rows(plan_df, "doc_id", "size") == sort_rows(
        (r[0], len(split_words(r[1]))) for r in rows
    )
    by_source = defaultdict(list)
    for row in plan_df.collect():
        by_source[row.source].append(row)
    targets = {
        source: source_rows[0].target for source, source_rows in by_source.items()
    }
    assert sum(targets.values()) == pytest.approx(
        sum(len(split_words(r[1])) for r in rows) / 2
    )
    assert (
        targets["unwanted"] == targets["unlisted"] == 0
        and targets["hot"] == targets[None]
    )
    assert {row.copies for row in by_source["small"]} == {3}
    for source, source_rows in by_source.items():
        rate = targets[source] / sum(row.size for row in source_rows)
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(r.taken for r in source_rows) - targets[source]) <= max(
            r.size for r in source_rows
        )

    expected_counts = Counter(
        row.doc_id for row in plan_df.collect() for _ in range(row.copies)
    )
    mixed_df = apply_mix_plan(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert (
        Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
        == expected_counts
    )
    reordered_df = make_documents_df(spark, rows[::-1]).repartition(3)
    assert collect_sorted_rows(
        plan_mix(reordered_df, weights_df, share=0.5)
    ) == collect_sorted_rows(plan_df)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert plan_mix(empty_df, assign_round_robin_weights(empty_df)).count() == 0


def test_heavily_duplicated_row_is_upsampled_across_multiple_tasks(spark):
    docs_df = spark.range(30_000).selectExpr(
        "least(id, 9) AS doc_id", "'a b' AS text", "'web' source"
    )
    mixed_df = apply_mix_plan(
        docs_df, plan_mix(docs_df, assign_round_robin_weights(docs_df), share=2)
    )
    rows_per_task = (
        mixed_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(size for _, size in rows_per_task) == 60_000
    assert max(size for _, size in rows_per_task) < 50_000
