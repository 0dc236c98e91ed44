"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use for their output and intermediate results.
CLASHING_NAMES = (
    "size copies row_hash block content place score kept start length ids spans whole part pool"
).split()

# Nulls in every column, empty and blank texts, duplicate rows and a duplicate id.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (None, "a text without an id, and long enough to hold more than fifty bytes"),
    (None, None),
    (9004, "a row that was delivered twice, with ü, 字 and 🙂 among its characters"),
    (9004, "a row that was delivered twice, with ü, 字 and 🙂 among its characters"),
    (9005, "one id for this text"),
    (9005, "and for this one too"),
    (-7, "no-break\u00a0space and \x00 are no white space"),
]


def generate_text(rng: random.Random, num_words: int) -> str:
    lengths = (rng.randint(2, 8) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoé", k=length)) for length in lengths
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark: SparkSession, rows: list[tuple], **types: pa.DataType) -> DataFrame:
    """Build a DataFrame with the given columns, plus extra ones to expose name collisions."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    extra_columns = {name: lit("clash") for name in CLASHING_NAMES if name not in types}
    return spark.createDataFrame(arrow_table).coalesce(2).withColumns(extra_columns)


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())
