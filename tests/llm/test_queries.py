"""Tests for the packaged corpus queries on the sample tables."""

from __future__ import annotations

import hashlib
import html
import re

import duckdb
import pytest

from rollbook.definitions import get_definition
from rollbook.llm import queries
from rollbook.llm.corpus import read_table
from tests.llm.test_passages import deduplicate_brute_force
from tests.llm.test_personal_data import find_reference_spans
from tests.support import sort_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, data_dir) -> dict[int, str]:
    return dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )


@pytest.mark.parametrize("query", [queries.exact_copy_groups, queries.near_copy_groups])
def test_query_matches_sql_definition(spark, data_dir, query):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(get_definition(query.__name__))
    result_df = query(spark, data_dir)
    assert result_df.columns == expected.columns
    assert collect_sorted_rows(result_df) == sort_rows(expected.fetchall())


def test_passage_digests_match_brute_force(spark, data_dir, texts):
    assert collect_sorted_rows(queries.repeated_passages(spark, data_dir)) == sort_rows(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in deduplicate_brute_force(
            texts.items(), 50
        )
    )


def test_pii_spans_match_reference_and_skip_plain_prose(spark, data_dir, texts):
    for row in queries.personal_data_spans(spark, data_dir).collect():
        spans = sorted(
            find_reference_spans(texts[row.doc_id]), key=lambda span: span[1]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert row.spans == "" or re.search("[0-9@]", texts[row.doc_id])


def test_quality_classifier_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scores_df = queries.quality_scores(spark, data_dir).filter("held_out")
    labeled_rows = scores_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert (
        sum(row.predicted == row.quality for row in labeled_rows)
        >= 0.98 * len(labeled_rows)
        > 100
    )


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    expected = []
    for page in read_table(spark, data_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected.append((page.page_id, "\n".join(filter(None, blocks))))
    assert collect_sorted_rows(
        queries.page_main_text(spark, data_dir), "page_id", "text"
    ) == sort_rows(expected)
