"""Read corpus tables and apply per-document filtering and replication decisions.

Document ids may be duplicated or null. Decisions are therefore keyed by ``doc_id`` together with a
``row_hash`` of the columns they were based on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rollbook.functions.expressions import aliased_columns
from rollbook.llm.lots import with_partition_salt
from rollbook.sources.sizing import hint_join_by_size
from rollbook.sources.storage import materialize_with_metrics

# ASCII whitespace that separates words, for use in a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"
TEXT = "coalesce(text, '')"
ROW_HASH = f"xxhash64(doc_id, {TEXT})"

# Estimated row size. The fixed overhead ensures that empty texts are also spread across tasks.
ROW_BYTES = f"(octet_length({TEXT}) + 64L)"

_COPIES_PER_SPLIT = 1024


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default suits small rows. With documents, each task holds several off-heap copies of a
    batch, and its Python worker retains that memory for later stages.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, "4m")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored as ``<name>.parquet`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def prepare_salted_texts(documents: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """Return the salted texts and the estimated in-memory size of the corpus in bytes.

    The output columns are ``doc_id``, ``text``, ``row_hash`` and the partition salt ``lot``.
    """
    texts = documents.select(
        *aliased_columns(doc_id="bigint(doc_id)", text=TEXT, row_hash=ROW_HASH)
    )
    return with_partition_salt(texts, ROW_BYTES, max_bytes)


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept``, with all columns, deduplicated by id and row hash."""
    return replicate_documents(documents, decisions, copies="max(int(kept))")


def replicate_documents(
    documents: DataFrame, decisions: DataFrame, copies: str, row_hash: str = ROW_HASH
) -> DataFrame:
    """Emit each document ``copies`` times, where ``copies`` is an aggregate over its ``decisions``.

    Only decisions that change the output are joined, which avoids shuffling the texts as long as
    they are few enough to broadcast. Rows with the same id and hash are deduplicated, keeping an
    arbitrary one.
    """
    changes, num_changes, has_duplicates = materialize_with_metrics(
        decisions.groupBy(
            *aliased_columns(decided_id="doc_id", decided_hash="row_hash")
        )
        .agg(*aliased_columns(copies=copies, is_repeated="count(*) > 1"))
        .filter("copies != 1 OR is_repeated"),
        "count(*)",
        "bool_or(is_repeated)",
    )
    joined = documents.select(
        "doc_id", *aliased_columns(row_hash=row_hash, whole="struct(*)")
    ).join(
        hint_join_by_size(changes, num_changes),
        expr("doc_id <=> decided_id AND row_hash = decided_hash"),
        "left",
    )
    if has_duplicates:
        deduplicated = joined.filter("is_repeated").dropDuplicates(
            ["doc_id", "row_hash"]
        )
        joined = joined.filter("is_repeated IS NOT TRUE").unionByName(
            _split_copies(deduplicated)
        )
    replicated = joined.selectExpr(
        "whole", "explode(array_repeat(0, int(coalesce(copies, 1))))"
    )
    return replicated.select("whole.*")


def _split_copies(df: DataFrame) -> DataFrame:
    """Split each row's ``copies`` across tasks, since one row may expand to much of the table."""
    split_starts = f"explode(sequence(0, copies - 1, {_COPIES_PER_SPLIT}))"
    return (
        df.filter("copies > 0")
        .withColumn("first", expr(split_starts))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "row_hash", "first"
        )
        .withColumn("copies", expr(f"least(copies - first, {_COPIES_PER_SPLIT})"))
        .drop("first")
    )
