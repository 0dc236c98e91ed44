"""Sort-based exact deduplication using only DataFrame operations.

Normalised texts are range-partitioned using sampled boundaries. Each range is sorted, spilling to
disk if needed, and adjacent texts are compared in full, so hash collisions cannot cause false
matches. A boundary may fall inside a duplicate group, which spreads a skewed group over many
ranges. The few runs that touch a boundary are compared again across ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, expr, lit, rand, substring, when

from rollbook.functions.expressions import aliased_columns
from rollbook.llm.corpus import ROW_BYTES, WHITE_SPACE, prepare_salted_texts
from rollbook.sources.sizing import materialize_for_join
from rollbook.sources.storage import materialize

_RANGES_PER_TASK = 8
_SAMPLES_PER_RANGE = 16

# A range key is a 16-byte content prefix, an 8-byte content hash and the 8-byte salt (``lot``). The
# prefix and hash keep equal texts together; the hash and salt let boundaries split a common prefix.
_CONTENT_KEY_BYTES = 24
_KEY_BYTES = 32
_RANGE_KEY = """concat(
    rpad(content, 16, X'00'),
    unhex(lpad(hex(xxhash64(content)), 16, '0')),
    unhex(lpad(hex(lot), 16, '0')))"""

_DEDUP_ORDER = "n_chars DESC, doc_id NULLS LAST, row_hash"


def find_exact_duplicates(
    documents: DataFrame, *, range_bytes: int = 4 << 20, max_ranges: int = 1 << 16
) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the id of the group's retained row),
    ``group_size``, ``kept``, ``text_sha256`` of the normalised text, and the ``row_hash`` required
    by :func:`~rollbook.llm.corpus.filter_kept_documents`. The row with the longest original text
    is kept, with ties broken by smallest id.

    Null, empty and blank texts form one group. Null ids sort last in ties. Duplicate rows are all
    counted, and exactly one row per group is ``kept``. Texts are compared in full regardless of
    length, columns other than ``doc_id`` and ``text`` are ignored, and empty input produces empty
    output.

    ``range_bytes`` and ``max_ranges`` only affect partitioning. Range boundaries are chosen from a
    sample of about 16 keys of 32 bytes per range.
    """
    spark = documents.sparkSession
    texts, total_bytes = prepare_salted_texts(documents, range_bytes)
    min_ranges = _RANGES_PER_TASK * spark.sparkContext.defaultParallelism
    num_ranges = min(max(total_bytes // range_bytes, min_ranges), max_ranges)
    with_range_id = _assign_ranges(
        _normalise_texts(texts), _compute_range_bounds(texts, total_bytes, num_ranges)
    )
    runs = materialize(
        _assign_run_ids(
            with_range_id.repartition(-(-num_ranges // _RANGES_PER_TASK), "range_id")
        )
    )
    return runs.join(
        materialize_for_join(_merge_boundary_runs(runs)), ["range_id", "run"], "left"
    ).select(
        "doc_id",
        *aliased_columns(
            keep_id="IF(joined_size IS NULL, leader_id, joined_id)",
            group_size="coalesce(joined_size, run_size)",
            kept="leads AND coalesce(wins, true)",
        ),
        "text_sha256",
        "row_hash",
    )


def _normalise_texts(texts: DataFrame) -> DataFrame:
    content = f"binary(regexp_replace(text, r'[{WHITE_SPACE}]+', ''))"
    return (
        texts.select("*", *aliased_columns(n_chars="length(text)", content=content))
        .withColumn("range_key", expr(_RANGE_KEY))
        .drop("text", "lot")
    )


def _compute_range_bounds(
    texts: DataFrame, total_bytes: int, num_ranges: int
) -> list[bytes]:
    """Sample boundary keys that split the corpus into ranges of roughly equal size in bytes."""
    sample_rate_per_byte = _SAMPLES_PER_RANGE * num_ranges / max(total_bytes, 1)
    sample = texts.filter(rand(0) < expr(ROW_BYTES) * sample_rate_per_byte)
    keys = sorted(
        bytes(key) for (key,) in _normalise_texts(sample).select("range_key").collect()
    )
    return keys[:: max(len(keys) // num_ranges, 1)]


def _assign_ranges(df: DataFrame, range_bounds: list[bytes]) -> DataFrame:
    """Assign range ids by binary search and flag rows that may have duplicates in other ranges."""
    packed_bounds = lit(b"".join(range_bounds))
    key = col("range_key")

    def get_bound(index: Column, width: int = _KEY_BYTES) -> Column:
        return substring(packed_bounds, (index - 1) * _KEY_BYTES + 1, width)

    def advance_search(index: Column, step: Column) -> Column:
        can_advance = (index + step <= len(range_bounds)) & (
            get_bound(index + step) <= key
        )
        return when(can_advance, index + step).otherwise(index)

    steps = [1 << power for power in range(len(range_bounds).bit_length(), -1, -1)]
    adjacent_bounds = [
        get_bound(col("range_id") + offset, _CONTENT_KEY_BYTES) for offset in (0, 1)
    ]
    return (
        df.withColumn("range_id", aggregate(lit(steps), lit(0), advance_search))
        .withColumn(
            "at_bound", substring(key, 1, _CONTENT_KEY_BYTES).isin(*adjacent_bounds)
        )
        .drop("range_key")
    )


def _assign_run_ids(df: DataFrame) -> DataFrame:
    """Assign ids to runs of equal texts in each range. Only boundary runs retain their content."""
    content_window = f"OVER (PARTITION BY range_id ORDER BY content, {_DEDUP_ORDER})"
    ranked = df.select(
        "*",
        *aliased_columns(
            place=f"row_number() {content_window}",
            leads=f"NOT content <=> lag(content) {content_window}",
        ),
    )
    pruned = ranked.select(
        "*",
        *aliased_columns(
            text_sha256="sha2(content, 256)",
            bound_content="IF(leads AND at_bound, content, NULL)",
        ),
    ).drop("content", "at_bound")
    run_id = "max(IF(leads, place, 0)) OVER (PARTITION BY range_id ORDER BY place)"
    run_window = "OVER (PARTITION BY range_id, run)"
    return pruned.withColumn("run", expr(run_id)).select(
        "*",
        *aliased_columns(
            leader_id=f"max(IF(leads, doc_id, NULL)) {run_window}",
            run_size=f"count(*) {run_window}",
        ),
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Merge runs split by range boundaries. Each group gets one row per range it spans."""
    window_spec = f"PARTITION BY bound_content ORDER BY {_DEDUP_ORDER}, range_id"
    return runs.filter("bound_content IS NOT NULL").select(
        "range_id",
        "run",
        *aliased_columns(
            joined_id=f"first(doc_id) OVER ({window_spec})",
            joined_size="sum(run_size) OVER (PARTITION BY bound_content)",
            wins=f"row_number() OVER ({window_spec}) = 1",
        ),
    )
