"""Tests for the sketch-based similarity join against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import arrays
from rollbook.llm.census import SharedKeyStats
from rollbook.llm.corpus import filter_kept_documents
from rollbook.llm.near_copies import _ComparisonGroups, find_near_duplicates
from rollbook.llm.parity_sketches import (
    build_band_sketches,
    assign_candidate_buckets,
    build_shingle_sets,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import sort_rows, collect_sorted_rows


def make_shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_similar_pairs(shingle_sets, percent):
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, rng.randint(0, 2))
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    base_text = generate_text(rng, 120)
    passage = generate_text(rng, 70)
    long_text = generate_text(rng, 40_000)
    chain_words = generate_text(rng, 400).split()
    return [
        # A large cluster near the similarity threshold, and a group that only shares a passage.
        *(apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(150)),
        *(f"{passage} {generate_text(rng, rng.randint(5, 30))}" for _ in range(80)),
        # A transitive chain with disjoint endpoints, and text sizes spanning the small bands.
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 10)),
        *(
            " ".join(chain_words[320 : 320 + n])
            for n in (1, 2, 4, 5, 6, 8, 9, 16, 20, 24, 36, 44, 55)
        ),
        *[
            long_text,
            apply_random_edits(rng, long_text, 500),
            apply_random_edits(rng, long_text, 2000),
        ],
        *["Same Few WORDS", "same few\twords", "same few wörds", "same few wÖrds"],
        *["so " * 9, "so " * 90],
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {
            "percent": 90,
            "count_links": True,
            "block_bytes": 50_000,
            "tile_shingles": 2000,
        },
    ],
)
def test_components_match_brute_force_regardless_of_partitioning(
    spark, texts, settings
):
    ids = random.Random(1).sample(range(1000), len(texts))
    rows = [*zip(ids, texts), *EDGE_CASE_ROWS, (None, texts[0])]
    shingle_sets = [make_shingles(text) for _, text in rows]
    components = np.arange(len(rows))
    degrees = np.zeros(len(rows), int)
    for i, j in find_similar_pairs(shingle_sets, settings.get("percent", 80)):
        components[components == components[j]] = components[i]
        degrees[[i, j]] += 1
    min_ids = {
        c: sort_rows(rows[n][:1] for n in np.flatnonzero(components == c))[0]
        for c in set(components)
    }

    docs_df = make_documents_df(spark, rows)
    result_df = find_near_duplicates(docs_df, **settings)
    expected = [
        (row[0], len(shingles), *min_ids[c])
        for row, shingles, c in zip(rows, shingle_sets, components)
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", "n_shingles", "component_id"
    ) == sort_rows(expected)
    assert collect_sorted_rows(
        filter_kept_documents(docs_df, result_df), "doc_id"
    ) == sort_rows(min_ids.values())
    if settings:
        expected_degrees = [(row[0], degree) for row, degree in zip(rows, degrees)]
        assert collect_sorted_rows(result_df, "doc_id", "n_links") == sort_rows(
            expected_degrees
        )


@pytest.mark.parametrize("percent", [30, 50, 80, 100])
def test_similar_pairs_share_a_bucket_even_if_no_two_cells_do(texts, percent):
    sketches = build_band_sketches(build_shingle_sets(pa.array(texts), 5), percent)
    _, codes, counts = np.unique(sketches.keys, return_inverse=True, return_counts=True)
    set_indices, buckets = assign_candidate_buckets(
        sketches, SharedKeyStats(codes, counts[codes], codes)
    )
    offsets = arrays.lengths_to_offsets(np.bincount(set_indices, minlength=len(texts)))
    buckets_by_text = [
        set(text_buckets) for text_buckets in np.split(buckets, offsets[1:-1])
    ]
    pairs = find_similar_pairs([make_shingles(text) for text in texts], percent)
    assert pairs and all(buckets_by_text[i] & buckets_by_text[j] for i, j in pairs)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_large_cluster_without_a_hub_is_connected_incrementally(spark, monkeypatch):
    # Each text omits two words and is similar only to texts that omit words at nearby positions.
    words = generate_text(random.Random(0), 80).split()
    gaps = [(i, j) for i, j in combinations(range(5, 75), 2) if j - i > 5]
    texts = [" ".join(words[:i] + words[i + 1 : j] + words[j + 1 :]) for i, j in gaps]
    workloads = []
    original_all_tiles = _ComparisonGroups.all_tiles
    monkeypatch.setattr(
        _ComparisonGroups,
        "all_tiles",
        lambda self: workloads.append(self.work) or original_all_tiles(self),
    )

    result_df = find_near_duplicates(
        make_documents_df(spark, list(enumerate(texts))), tile_shingles=10_000
    )
    assert set(collect_sorted_rows(result_df, "component_id")) == {(0,)}
    assert sum(workloads) < 3 * len(words) * len(texts)
