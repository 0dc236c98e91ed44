"""Tests for the quality classifier on held-out documents and edge-case rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm.quality import fit_quality, compute_text_statistics
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text, table


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def generate_sample_text(rng: random.Random, is_good: bool) -> str:
    words = generate_text(rng, rng.randint(30, 300)).split()
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:2] * len(words)),
    ]
    return " ".join(words) if is_good else rng.choice(low_quality_texts)


def test_classifies_held_out_documents_and_scores_edge_cases(spark):
    rng = random.Random(0)
    rows = [(n, generate_sample_text(rng, n % 4 > 0)) for n in range(400)]
    # The spam only appears after a long, high-quality prefix.
    rows.append((400, generate_text(rng, 20_000) + " SPAM!!" * 200_000))
    labels = [(n, int(n % 4 > 0)) for n in range(200)] * 2 + [
        (None, 1),
        (3, None),
        (5, 7),
        (777, 0),
    ]
    corpus_df = make_documents_df(spark, rows + EDGE_CASE_ROWS)
    model = fit_quality(corpus_df, make_labels_df(spark, labels))

    scored_rows = corpus_df.select("doc_id", model.score()).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert [scores[n] >= 0.5 for n in range(200, 401)] == [
        n % 4 > 0 for n in range(200, 401)
    ]
    assert scores[9001] == scores[9002]


@pytest.mark.parametrize(
    ("known", "share"), [([], 1 / 2), ([(9002, 1), (-7, 1)], 3 / 4)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, known, share
):
    corpus_df = make_documents_df(spark, EDGE_CASE_ROWS)
    score_col = fit_quality(corpus_df, make_labels_df(spark, known)).score()
    assert [row[0] for row in corpus_df.select(score_col).collect()] == [
        pytest.approx(share)
    ] * 10
    assert make_documents_df(spark, []).select(score_col).collect() == []


def test_text_statistics_are_independent_of_other_rows_in_batch():
    texts = ["so so so so", "so it. Goes\n12 $", None, "so", "", "so so"]
    batch_stats = compute_text_statistics(pa.array(texts))
    assert np.array_equal(
        batch_stats,
        [compute_text_statistics(pa.array([t], pa.string()))[0] for t in texts],
    )
    assert batch_stats[0, 2:7] ** 2 == pytest.approx([1 / 4, 1, 3 / 4, 3 / 4, 1 / 4])
    assert batch_stats[1, 7:] ** 2 == pytest.approx([1 / 5, 1 / 5, 2 / 5, 1 / 5, 1 / 5])
