"""Tests for each corpus pipeline stage on synthetic documents with known defects."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa

import corpus_pipeline
from rollbook.sources.storage import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text, table


def write_tables(spark, data_dir, rows, labels) -> str:
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = table(spark, labels, doc_id=pa.int64(), quality=pa.int32())
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    clean = [
        (n, generate_text(rng, rng.randint(80, 400)), "ab"[n % 4 == 0])
        for n in range(200)
    ]
    spam = [(n, "BUY!! " * rng.randint(50, 300), "a") for n in range(200, 240)]
    exact_duplicates = [(300 + n, clean[n][1], "a") for n in range(10)]
    near_duplicates = [(400 + n, f"{clean[n][1]} and more", "b") for n in range(5, 15)]
    labels = [(n, int(n < 200)) for n in range(240)]
    data_dir = write_tables(
        spark, tmp_path, clean + spam + exact_duplicates + near_duplicates, labels
    )

    edge_cases_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (9006, generate_text(rng, 40_000))]
    )
    docs_df, id_counts = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == edge_cases_df.columns
        # Re-inject the edge cases at every stage, since earlier stages may drop or modify them.
        docs_df = materialize(
            stage(spark, docs_df.unionByName(edge_cases_df), data_dir)
        )
        docs_df = docs_df.filter("doc_id BETWEEN 0 AND 999")
        id_counts[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    assert id_counts["quality"] == Counter(
        row[0] for row in clean + exact_duplicates + near_duplicates
    )
    assert id_counts["exact_dedup"] == Counter(
        row[0] for row in clean + near_duplicates
    )
    assert id_counts["near_dedup"] == Counter(range(200))
    assert {id_counts["mixing"][n] for n in range(200) if n % 4} == {0, 1}
    assert all(id_counts["mixing"][n] >= 2 for n in range(0, 200, 4))
    assert id_counts["packing"] == id_counts["mixing"]


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
