"""Tests for suffix arrays and passage deduplication against brute-force implementations."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from rollbook.llm.passages import remove_repeated_passages
from rollbook.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import sort_rows, get_physical_plan


def test_suffix_array_and_lcp_match_naive_sorting():
    rng = random.Random(0)
    for _ in range(400):
        alphabet = [0, 1, 2, 255][: rng.randint(1, 4)]
        symbols = rng.choices(alphabet, k=rng.randrange(40))
        runs = ([symbol] * rng.choice([1, 1, 9]) for symbol in symbols)
        text = b"".join(map(bytes, runs)) * rng.choice([1, 3])
        data = np.frombuffer(text, np.uint8)
        suffix_array = build_suffix_array(data)
        suffixes = [text[start:] for start in suffix_array]
        assert suffixes == sorted(text[start:] for start in range(len(text)))
        expected_lcp = [
            len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
        ]
        assert (
            compute_permuted_lcp(data, suffix_array)[suffix_array].tolist()
            == expected_lcp
        )


def deduplicate_brute_force(rows, length):
    texts = [
        (float("inf") if n is None else n, n, (text or "").encode()) for n, text in rows
    ]
    min_rank_by_passage = {}
    for rank, _, data in sorted(texts, key=lambda entry: entry[0]):
        for start in range(len(data) - length + 1):
            min_rank_by_passage.setdefault(data[start : start + length], rank)
    for rank, doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_rank_by_passage[data[start : start + length]] < rank:
                removal_mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), [
            run.span() for run in re.finditer(b"x+", removal_mask)
        ], kept_bytes


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    shared_passage = generate_text(rng, 30)
    long_text = generate_text(rng, 30_000)
    texts = [long_text, long_text[40_000:], "a" * 70_000, "a" * 60]
    texts += ["ab " * 300, "b ab a" + "b a" * 40]
    texts += [shared_passage[:49], "x" * 25, "x" * 25, "x" * 50]
    texts += ["0123456789" * 5, "0123456789" * 5 + "x" * 50]
    for _ in range(300):
        start = rng.randrange(3000)
        filler = generate_text(rng, rng.randrange(20))
        excerpt = long_text[start : start + rng.choice([30, 46, 47, 48, 49, 50, 200])]
        texts.append(
            "".join(
                rng.sample(
                    [filler, filler, excerpt, shared_passage, rng.choice("xyz")], 3
                )
            )
        )
    ids = rng.sample(range(1000), len(texts))
    return [*zip(ids, texts), *EDGE_CASE_ROWS, *[(None, shared_passage)] * 200]


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"block_bytes": 30_000, "copies_per_shard": 8},
        {"length": 13, "copies_per_shard": 64},
    ],
)
def test_passage_removal_matches_brute_force_regardless_of_partitioning(
    spark, rows, settings
):
    result_df = remove_repeated_passages(make_documents_df(spark, rows), **settings)
    actual = [
        (r.doc_id, r.n_bytes, [*map(tuple, r.spans)], bytes(r.kept))
        for r in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        deduplicate_brute_force(rows, settings.get("length", 50))
    )
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0
