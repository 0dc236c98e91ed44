"""Tests for pattern and CRF-based PII detection. All names, numbers and credentials are fake."""

from __future__ import annotations

import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from rollbook.llm import crf
from rollbook.llm.personal_data import fit_personal_data
from rollbook.llm.personal_patterns import find_pattern_spans
from rollbook.llm.starter_sentences import generate_synthetic_sentences
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text


def find_reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits):
        return (
            sum(sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(digits[::-1]))
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 14 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 10 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_linear_time_patterns_match_reference_regexes():
    rng = random.Random(0)
    parts = [
        *"a@._+-( )é٣",
        "b.c",
        "0",
        "0000255",
        "256",
        "1.2",
        "3.4.",
        "4111",
        "+1",
        "1111 1111",
    ]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(8000)]
    assert [find_pattern_spans(text) for text in texts] == [
        find_reference_spans(text) for text in texts
    ]
    assert len({kind for text in texts for kind, _, _ in find_pattern_spans(text)}) == 4
    assert find_pattern_spans("7" * 300_000 + "a" * 300_000 + "@") == []


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 3, 4, 9, 11])
    emissions = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    best_labels = []
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        tokens = np.arange(start, end)
        paths = [np.array(path, int) for path in product(range(3), repeat=end - start)]
        scores = [
            emissions[tokens, p].sum() + transitions[p[:-1], p[1:]].sum() for p in paths
        ]
        path_weights = np.exp(scores)
        best_labels += paths[path_weights.argmax()].tolist()
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[tokens, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    assert crf.viterbi(emissions, transitions, offsets).tolist() == best_labels
    actual_marginals, actual_counts = crf.forward_backward(
        emissions, transitions, offsets
    )
    assert np.allclose(actual_marginals, marginals) and np.allclose(
        actual_counts, transition_counts
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_personal_data(generate_synthetic_sentences(spark))


def test_span_precision_and_recall_on_held_out_sentences(spark, model):
    predicted, expected = set(), set()
    sentences_df = generate_synthetic_sentences(spark, 600, seed=1).select(
        "spans", model.spans()
    )
    for row_index, (labelled_spans, detected_spans) in enumerate(
        sentences_df.collect()
    ):
        predicted |= {
            (row_index, span.kind, span.start, span.end)
            for span in detected_spans
            if span.learnt
        }
        expected |= {
            (row_index, span.kind, span.start, span.end) for span in labelled_spans
        }
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected))


def test_span_offsets_in_long_and_edge_case_texts(spark, model):
    filler = generate_text(random.Random(0), 30_000)
    text = (
        f"{filler} 🙂 write to 1.2.3.4@mail.example.org or ask Dr. Émile Varga, who lives at\n"
        "12 Linden Street. Or call +1 (202) 555-0143"
        ' with token = "0f3a9c1b7d2e4f6a8b0c1d2e3f4a5b6c"'
    )
    rows = (
        make_documents_df(spark, [(1, text), *EDGE_CASE_ROWS])
        .select(model.spans())
        .collect()
    )
    assert [
        (span.kind, text[span.start : span.end], span.learnt) for span in rows[0][0]
    ] == [
        ("email", "1.2.3.4@mail.example.org", False),
        ("ip", "1.2.3.4", False),
        ("name", "Émile Varga", True),
        ("address", "12 Linden Street", True),
        ("phone", "+1 (202) 555-0143", False),
        ("secret", "0f3a9c1b7d2e4f6a8b0c1d2e3f4a5b6c", True),
    ]
    assert [row[0] for row in rows[1:]] == [[]] * len(EDGE_CASE_ROWS)
    assert make_documents_df(spark, []).select(model.spans()).collect() == []


def test_falls_back_to_patterns_without_training_data(spark):
    untrained_model = fit_personal_data(
        generate_synthetic_sentences(spark, 10).limit(0)
    )
    spans_df = make_documents_df(
        spark, [(1, "Dr. Ada Varga, 10.0.0.1"), (2, None)]
    ).select(untrained_model.spans())
    assert [row[0] for row in spans_df.collect()] == [[("ip", 15, 23, False)], []]
