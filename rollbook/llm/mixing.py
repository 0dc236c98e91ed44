"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Each document has an expected copy count of ``target / source_size``. These counts are accumulated
within each source from a random offset, and a document is emitted once for each integer that the
cumulative sum crosses. Documents are sorted by size, so long and short ones are sampled evenly: a
source's sampled word count differs from its target by no more than its longest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, least, lit, xxhash64

from rollbook.functions.expressions import aliased_columns
from rollbook.llm.corpus import TEXT, WHITE_SPACE, replicate_documents
from rollbook.operators.ordering import add_row_numbers
from rollbook.sources.sizing import hint_join_by_size
from rollbook.sources.storage import materialize, materialize_with_metrics

_ROW_HASH = f"xxhash64(doc_id, {TEXT}, source)"


def assign_round_robin_weights(
    documents: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = documents.select("source").distinct()
    numbered = add_row_numbers(sources, [asc_nulls_last("source")], "place")
    weight = lit([float(value) for value in cycle])[
        expr(f"int((place - 1) % {len(cycle)})")
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The budget is the fraction ``share`` of all words, allocated to sources by ``weights``
    (``source``, ``weight``). Each target is capped at ``max_repeats`` times the source's size, and
    the excess is redistributed to the other sources by weight.
    Returns one row per input row: ``doc_id``, ``size`` in words, ``source_size``, the source's
    ``target``, ``taken`` (words sampled), ``source``, ``copies`` and ``row_hash``. The result is
    deterministic for given rows and ``seed``, regardless of row order or partitioning.

    Null or empty text has size 0, and null is treated as a separate source. Sources with no words
    or no positive weight are not sampled; if a source has several weights, the largest is used.
    Duplicate rows and null ids are treated as ordinary documents, and size ties are broken randomly.
    Texts are not truncated, other columns are ignored, and empty input produces empty output.
    """
    word_count = f"bigint(regexp_count({TEXT}, r'[^{WHITE_SPACE}]+'))"
    doc_sizes = materialize(
        documents.select(
            "doc_id", "source", *aliased_columns(row_hash=_ROW_HASH, size=word_count)
        )
    )
    # Number rows with a range-partitioned sort so that a large source is spread over many tasks.
    sort_keys = [
        col("source"),
        col("size"),
        xxhash64("row_hash", lit(seed)),
        col("doc_id"),
    ]
    numbered_docs = add_row_numbers(doc_sizes, sort_keys, "place")

    sources, num_sources, total_words = materialize_with_metrics(
        _aggregate_weighted_sources(numbered_docs, weights, max_repeats),
        "count(*)",
        "sum(source_size)",
    )
    targets = _with_targets(sources, share * (total_words or 0)).select(
        "*",
        *aliased_columns(
            expected=f"least(coalesce(try_divide(target, source_size), 0), {max_repeats})",
            start=f"shiftrightunsigned(xxhash64({seed}, name), 11) / power(2, 53)",
        ),
    )

    def cumulative_extra_copies(num_documents: str) -> str:
        # Accumulate only the fractional part to keep the sum small and rounding error harmless.
        return f"floor(start + expected % 1 * ({num_documents}))"

    doc_index = "place - first_place"
    copies = f"floor(expected) + least({cumulative_extra_copies(f'{doc_index} + 1')} - {cumulative_extra_copies(doc_index)}, 1)"
    return (
        numbered_docs.join(
            hint_join_by_size(targets, num_sources), expr("source <=> name")
        )
        .withColumn("copies", expr(copies))
        .withColumn("taken", expr("copies * size"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "copies",
            "row_hash",
        )
    )


def apply_mix_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document, with all its columns, by its copy count from :func:`plan_mix`."""
    return replicate_documents(
        documents, plan, copies="sum(copies)", row_hash=_ROW_HASH
    )


def _aggregate_weighted_sources(
    numbered_docs: DataFrame, weights: DataFrame, max_repeats: int
) -> DataFrame:
    return (
        numbered_docs.unionByName(
            weights.select("source", "weight"), allowMissingColumns=True
        )
        .groupBy(col("source").alias("name"))
        .agg(
            *aliased_columns(
                source_size="sum(size)",
                first_place="min(place)",
                weight="greatest(double(max(weight)), 0D)",
                ceiling=f"double({max_repeats} * sum(size))",
            )
        )
        .filter("first_place IS NOT NULL")
    )


def _with_targets(sources: DataFrame, budget: float) -> DataFrame:
    """Add a ``target`` column that allocates the word budget by weighted water-filling.

    The words per unit of weight increase until the uncapped sources cover the remaining budget.
    Each step caps at least one more source and collects only three scalars to the driver,
    regardless of the number of sources.
    """
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = f"ceiling <= weight * {words_per_weight!r}D"
        num_capped, capped_words, uncapped_weight = sources.selectExpr(
            f"count_if({is_capped})",
            f"sum(IF({is_capped}, ceiling, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least("ceiling", col("weight") * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped
