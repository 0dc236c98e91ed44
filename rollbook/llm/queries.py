"""Queries that run the corpus operators with production settings on a data directory's tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from rollbook.functions.expressions import aliased_columns
from rollbook.llm.corpus import limit_arrow_batches, read_table
from rollbook.llm.exact_copies import find_exact_duplicates
from rollbook.llm.main_text import fit_main_text
from rollbook.llm.mixing import assign_round_robin_weights, plan_mix
from rollbook.llm.near_copies import find_near_duplicates
from rollbook.llm.neighbours import BitCodeIndex
from rollbook.llm.packing import pack_pieces, tokenise_and_chunk
from rollbook.llm.passages import remove_repeated_passages
from rollbook.llm.personal_data import fit_personal_data
from rollbook.llm.personal_patterns import PATTERN_KINDS
from rollbook.llm.quality import QualityModel, fit_quality
from rollbook.llm.starter_pages import generate_synthetic_pages
from rollbook.llm.starter_sentences import generate_synthetic_sentences

# Hold out a third of the labels for evaluating the classifier.
_IS_HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labels that are not held out."""
    limit_arrow_batches(spark)
    train_labels = read_table(spark, data_dir, "labels").filter(f"NOT ({_IS_HELD_OUT})")
    return fit_quality(read_table(spark, data_dir, "documents"), train_labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix with source weights 1, 2, 3."""
    documents = read_table(spark, data_dir, "documents")
    return plan_mix(documents, assign_round_robin_weights(documents)).drop("row_hash")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each id divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return BitCodeIndex(embeddings).search(embeddings.filter("vec_id % 50 = 0"), k=5)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a decision tree trained on synthetic pages."""
    limit_arrow_batches(spark)
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return fit_main_text(generate_synthetic_pages(spark)).extract(pages)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return their positions and checksums."""
    limit_arrow_batches(spark)
    chunks = tokenise_and_chunk(
        read_table(spark, data_dir, "documents"), default_tokenizer_file()
    )
    return pack_pieces(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-byte passages and return removal counts and a hash of each remaining text."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        *aliased_columns(
            n_removed="n_bytes - length(kept)",
            n_spans="bigint(size(spans))",
            kept_sha256="sha2(kept, 256)",
        ),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans for each document, plus counts and a hash of the regex matches."""
    limit_arrow_batches(spark)
    model = fit_personal_data(generate_synthetic_sentences(spark))

    def format_spans(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(base, s -> s.kind = '{kind}')))"
        for kind in PATTERN_KINDS
    }
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", model.spans().alias("found"))
        .withColumn("base", expr("filter(found, s -> NOT s.learnt)"))
        .select(
            "doc_id",
            *aliased_columns(
                **count_exprs,
                base_sha256=f"sha2({format_spans('base')}, 256)",
                spans=format_spans("found"),
            ),
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, predicted label and held-out flag."""
    score = quality_model(spark, data_dir).score().alias("score")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", *aliased_columns(held_out=_IS_HELD_OUT), score)
        .withColumn("predicted", expr("int(score >= 0.5)"))
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "row_hash"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document in its connected component of near-duplicates.

    Two documents are linked if they share at least 80% of their 5-word shingles.
    """
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")
