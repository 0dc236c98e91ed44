"""Tests for the binary-quantised nearest-neighbour index against brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm.neighbours import BitCodeIndex
from tests.llm.corpus import table
from tests.support import collect_sorted_rows


def make_embeddings_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


@pytest.mark.parametrize(("dimension", "shift"), [(48, 0), (300, 3)])
def test_recall_is_high_and_scores_are_exact(spark, dimension, shift):
    vectors = (
        np.random.default_rng(0).standard_normal((3000, dimension)) + shift
    ).astype("f4")
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors)))
    index = BitCodeIndex(embeddings_df, shard_values=1000 * dimension)
    results = index.search(embeddings_df.filter("vec_id % 50 = 0")).collect()

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    cosines = unit_vectors[::50] @ unit_vectors.T
    true_neighbours = np.argsort(-cosines, axis=1)[:, 1:6]
    assert len(results) == 5 * 60
    assert (
        np.mean([row.vec_id in true_neighbours[row.query_id // 50] for row in results])
        >= 0.97
    )
    assert all(
        abs(row.score - cosines[row.query_id // 50, row.vec_id]) < 1e-12
        for row in results
    )


def test_search_handles_ties_duplicates_invalid_vectors_and_few_candidates(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1]]
    rows = [(n, [3, 4]) for n in range(300)] + [
        (1, [3, 4]),
        (0, [3, 4]),
        (None, [3, 4]),
    ]
    rows += [(-n, vector) for n, vector in enumerate(invalid_vectors, start=1)]
    rows += [(500, [1, 0, 0]), (501, [-2, 0, 0]), (502, [0, 1e-30, 0]), (600, [1])]
    embeddings_df = make_embeddings_df(spark, rows)
    queries_df = embeddings_df.filter("vec_id NOT BETWEEN 1 AND 499")
    result_df = BitCodeIndex(embeddings_df, shard_values=200).search(queries_df, k=3)
    assert collect_sorted_rows(result_df, "query_id", "rank", "vec_id") == [
        *[(0, 1, 1), (0, 2, 2), (0, 3, 3)],
        *[
            (500, 1, 502),
            (500, 2, 501),
            (501, 1, 502),
            (501, 2, 500),
            (502, 1, 500),
            (502, 2, 501),
        ],
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_embeddings_df(spark, [])
    assert BitCodeIndex(empty_df).search(empty_df).count() == 0
