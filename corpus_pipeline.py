"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages except the last preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from rollbook.llm.corpus import filter_kept_documents, limit_arrow_batches, read_table
from rollbook.llm.exact_copies import find_exact_duplicates
from rollbook.llm.mixing import assign_round_robin_weights, apply_mix_plan, plan_mix
from rollbook.llm.near_copies import find_near_duplicates
from rollbook.llm.packing import pack_pieces, tokenise_and_chunk
from rollbook.llm.queries import default_tokenizer_file, quality_model
from rollbook.sources.storage import create_scratch_folder, scratch_scope


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return docs.filter(quality_model(spark, sf_dir).score() >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% overlap of 5-word shingles)."""
    return filter_kept_documents(docs, find_near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights of 1, 2, 3. Upsampled copies keep their original id."""
    return apply_mix_plan(docs, plan_mix(docs, assign_round_robin_weights(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per chunk with its token ids."""
    limit_arrow_batches(spark)
    packed = pack_pieces(tokenise_and_chunk(docs, default_tokenizer_file()))
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", drop_poor_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, last_stage) = STAGES
    for name, stage in intermediate_stages:
        stage_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.mode("append").parquet(stage_dir)
        docs = spark.read.schema(docs.schema).parquet(stage_dir)
    return last_stage(spark, docs, sf_dir)
