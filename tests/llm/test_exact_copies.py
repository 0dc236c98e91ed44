"""Tests for exact deduplication against an in-memory reference implementation."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from rollbook.llm import exact_copies as module
from rollbook.llm.corpus import prepare_salted_texts, filter_kept_documents
from rollbook.llm.exact_copies import find_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    long_text = generate_text(rng, 100_000)
    prefix = generate_text(rng, 20)
    return [
        *((n, f"{prefix} {n % 350}") for n in range(400)),
        *(
            (n, "the same" + " " * (n % 3) + "in a third of all rows")
            for n in range(400, 600)
        ),
        *[
            (600, long_text),
            (601, long_text + "\n"),
            (602, long_text + "!"),
            (603, "THE SAME"),
        ],
        *EDGE_CASE_ROWS,
    ]


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for content, members in groups.items():
        ids, digest = [m[2] for m in sorted(members)], hashlib.sha256(
            content.encode()
        ).hexdigest()
        yield from (
            (member_id, ids[0], len(ids), n == 0, digest)
            for n, member_id in enumerate(ids)
        )


def test_groups_match_reference_and_one_full_row_is_kept_per_group(spark, rows):
    docs_df = make_documents_df(spark, rows)
    expected = sort_rows(expected_groups(rows))
    result_df = find_exact_duplicates(docs_df)
    assert collect_sorted_rows(result_df.drop("row_hash")) == expected
    assert "Python" not in get_physical_plan(result_df)

    deduplicated_df = filter_kept_documents(docs_df, result_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (row[0], "clash") for row in expected if row[3]
    ]


def test_range_partitioning_balances_duplicate_texts_and_rows(spark, rows):
    texts_df, total_bytes = prepare_salted_texts(
        make_documents_df(spark, rows[:600] + rows[:1] * 300), max_bytes=1000
    )
    range_bounds = module._compute_range_bounds(texts_df, total_bytes, num_ranges=60)
    assigned_df = module._assign_ranges(module._normalise_texts(texts_df), range_bounds)
    assert (
        max(count for _, count in assigned_df.groupBy("range_id").count().collect())
        < 100
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert filter_kept_documents(empty_df, find_exact_duplicates(empty_df)).count() == 0
