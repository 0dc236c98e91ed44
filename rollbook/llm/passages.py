"""Passage-level deduplication using sharded suffix arrays.

A suffix array only covers one shard, so identical substrings must be co-located first:

1. Each window of ``length`` bytes selects an *anchor*, a substring determined only by the window's
   bytes (mod-minimizers: Groot Koerkamp and Pibiri, 2024). Adjacent windows usually share one.
2. A corpus-wide count finds repeated anchors. Windows with a unique anchor cannot be duplicates.
3. The remaining windows are merged into fragments and sharded by their anchor's first occurrence.
4. Each shard is suffix-sorted. Adjacent suffixes with a common prefix of ``length`` bytes are
   duplicate windows, and only those with the smallest document id are kept.

Hot anchors are salted across several shards to limit skew. The windows that survive in each of
those shards are then deduplicated in a second pass, so the result is exact at any scale.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.llm import arrays
from rollbook.llm.census import BLOCK_BYTES, CorpusBlocks, SharedKeyLookup
from rollbook.llm.suffix_array import (
    to_uint64_windows,
    compute_permuted_lcp,
    build_suffix_array,
)

_SEED_BYTES = 7
_REGION_BYTES = 1024
_MAX_FRAGMENT_WINDOWS = 1 << 15
_SORT_BATCH_BYTES = 400_000
_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    documents: DataFrame,
    *,
    length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    copies_per_shard: int = 2048,
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Texts are processed in full as UTF-8. Matches never cross document boundaries and are computed
    on the original input, not on the text left after removal. Returns one row per input row:
    ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``, exclusive ``end``) and the
    ``kept`` bytes, which may be cut in the middle of a multi-byte character.

    Null text is treated as empty, and a null id as the largest id. Rows with the same id are never
    deduplicated against each other, so duplicate rows get the same result. Other columns are
    ignored, and empty input gives empty output. ``block_bytes`` and ``copies_per_shard`` only
    affect partitioning.
    """
    if not 8 <= length <= 4096:
        raise ValueError("length must lie between 8 and 4096 bytes")
    blocks = CorpusBlocks(documents, block_bytes)
    num_shards = blocks.num_blocks

    def extract_anchor_keys(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        runs = _find_anchored_runs(*arrays.unpack_binary_column(block["text"]), length)
        return runs.keys, runs.starts // _REGION_BYTES

    fragments = blocks.census(
        extract_anchor_keys,
        partial(
            _extract_fragments,
            length=length,
            num_shards=num_shards,
            max_copies=copies_per_shard,
        ),
        "shard long, family long, is_split boolean, block long, row long, doc_id long, start long,"
        " content binary",
    )
    candidate_spans = (
        fragments.repartition(blocks.num_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _search_shard(shard, length),
            "block long, row long, doc_id long, start long, end long, contested binary",
        )
    )
    # Confirmed duplicates pass through, partitioned by block to avoid skew on the null key.
    # A window that needs the second pass (``contested``) has one row per salted shard.
    min_doc_id_expr = (
        "min(doc_id) OVER (PARTITION BY contested, IF(contested IS NULL, block, 0))"
    )
    removals = (
        candidate_spans.withColumn("first_holder", expr(min_doc_id_expr))
        .filter("contested IS NULL OR doc_id > first_holder")
        .select("block", "row", "start", "end")
    )
    return blocks.meet(
        removals,
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


class _AnchoredRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor."""

    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray


def _find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> _AnchoredRuns:
    words = to_uint64_windows(data)
    num_seeds = (length - _SEED_BYTES + 1) // 2 * 2
    anchor_bytes = length - num_seeds // 2 + 1
    anchors = np.full(len(data), -1, np.int32)
    for chunk_start in range(0, len(data) - length + 1, _MAX_FRAGMENT_WINDOWS):
        selected = _select_anchors(
            words[chunk_start : chunk_start + _MAX_FRAGMENT_WINDOWS + num_seeds - 1],
            num_seeds,
        )
        anchors[chunk_start : chunk_start + len(selected)] = selected + chunk_start
    tail_lengths = np.minimum(np.diff(offsets), length - 1)
    anchors[arrays.concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = -1

    run_offsets = arrays.find_run_offsets(anchors)
    is_valid = anchors[run_offsets[:-1]] >= 0
    starts = run_offsets[:-1][is_valid]
    ends = run_offsets[1:][is_valid]
    positions = anchors[starts].astype(np.int64)
    keys = np.zeros(len(starts), np.uint64)
    for byte_offset in [*range(0, anchor_bytes - 8, 8), anchor_bytes - 8]:
        keys = arrays.mix64(keys ^ words[positions + byte_offset])
    return _AnchoredRuns(starts, ends, keys)


def _select_anchors(words: np.ndarray, num_seeds: int) -> np.ndarray:
    """Return the position of each window's minimum-hash seed, wrapped into its first half."""
    positions = np.arange(len(words), dtype=np.uint32)
    # The multiplier's low byte is zero, which excludes each word's eighth byte from the hash.
    minima = (words * 0x9E3779B97F4A7D00 >> 48).astype(np.uint32) << 16 | positions
    width = 1
    while step := min(width, num_seeds - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    minima &= 0xFFFF
    half = np.uint32(num_seeds // 2)
    return minima - half * (minima - positions[: len(minima)] >= half)


def _extract_fragments(
    block: pa.Table,
    lookup: SharedKeyLookup,
    length: int,
    num_shards: int,
    max_copies: int,
) -> pa.Table:
    """Extract the text around repeated anchors. Equal windows share a ``family`` unless salted."""
    data, offsets = arrays.unpack_binary_column(block["text"])
    runs = _find_anchored_runs(data, offsets, length)
    key_stats = lookup(runs.keys)
    # Round each anchor's salt count up to a power of four so that adjacent anchors rarely differ.
    num_salts = 4 ** np.ceil(np.log2(-(-key_stats.counts // max_copies)) / 2).astype(
        np.int64
    )
    shared = np.flatnonzero(key_stats.counts > 1)
    shared = shared[np.lexsort((num_salts[shared], key_stats.homes[shared]))]
    starts = runs.starts[shared]
    ends = runs.ends[shared] + length - 1

    group_offsets = arrays.find_run_offsets(
        key_stats.homes[shared], num_salts[shared], starts // _MAX_FRAGMENT_WINDOWS
    )
    first_indices, ends = _merge_overlapping_spans(
        arrays.offsets_to_parent_indices(group_offsets), starts, ends
    )
    starts = starts[first_indices]
    num_salts = num_salts[shared[first_indices]]
    base_keys = key_stats.homes[shared[first_indices]]
    rows = np.searchsorted(offsets, starts, "right") - 1
    salts = (
        arrays.mix64(block["lot"].to_numpy()[rows] + starts).view(np.int64) % num_salts
    )
    salted_keys = arrays.mix64(arrays.mix64(base_keys).view(np.int64) + salts).view(
        np.int64
    )
    sizes = ends - starts
    return pa.table(
        {
            "shard": salted_keys % num_shards,
            "family": salted_keys,
            "is_split": num_salts > 1,
            "block": block["block"].take(rows),
            "row": rows,
            "doc_id": block["doc_id"].fill_null(_MAX_DOC_ID).take(rows),
            "start": starts - offsets[rows],
            "content": arrays.pack_binary_column(
                data[arrays.concat_ranges(starts, sizes)],
                arrays.lengths_to_offsets(sizes),
            ),
        }
    )


def _merge_overlapping_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans, which must be sorted by group and start.

    Returns, for each merged span, the index of its first input span and its end position.
    """
    group_shift = group_ids * (ends.max(initial=0) + 1)
    is_first = np.ones(len(starts), bool)
    is_first[1:] = (starts + group_shift)[1:] >= np.maximum.accumulate(
        ends + group_shift
    )[:-1]
    first_indices = np.flatnonzero(is_first)
    return first_indices, np.maximum.reduceat(ends, first_indices)


def _search_shard(shard: pa.Table, length: int) -> pa.Table:
    """Find exact duplicate fragments, then suffix-sort the rest in batches by ``family``."""
    shard = shard.sort_by(
        [("family", "ascending"), ("doc_id", "ascending")]
    ).combine_chunks()
    codes = shard["content"].chunk(0).dictionary_encode().indices.to_numpy()
    doc_ids = shard["doc_id"].to_numpy()
    sizes = np.diff(arrays.unpack_binary_column(shard["content"])[1])
    min_doc_ids = np.full(len(codes), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[codes]
    span_tables = [
        _to_document_spans(shard.filter(is_duplicate), 0, sizes[is_duplicate])
    ]

    remaining = shard.filter(~is_duplicate)
    family_offsets = arrays.find_run_offsets(remaining["family"].to_numpy())
    for start, end in arrays.iter_chunk_bounds(
        arrays.lengths_to_offsets(sizes[~is_duplicate])[family_offsets],
        _SORT_BATCH_BYTES,
    ):
        span_tables += _find_repeated_windows(
            remaining[family_offsets[start] : family_offsets[end]], length
        )
    return pa.concat_tables(span_tables)


def _find_repeated_windows(fragments: pa.Table, length: int) -> list[pa.Table]:
    """Return spans duplicated from a smaller id, and windows that need a cross-shard check."""
    data, offsets = arrays.unpack_binary_column(fragments["content"])
    suffix_array = build_suffix_array(data)
    substring_ids = np.empty(len(data), np.int64)
    substring_ids[suffix_array] = (
        np.cumsum(compute_permuted_lcp(data, suffix_array)[suffix_array] < length) - 1
    )

    num_windows = np.diff(offsets) - length + 1
    window_starts = arrays.concat_ranges(offsets[:-1], num_windows)
    fragment_ids = np.repeat(np.arange(len(fragments)), num_windows)
    substring_ids = substring_ids[window_starts]
    doc_ids = fragments["doc_id"].to_numpy()[fragment_ids]
    min_doc_ids = np.full(len(data), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, substring_ids, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[substring_ids]
    metadata = fragments.drop_columns("content")

    def build_spans(
        indices: np.ndarray, group_ids: np.ndarray, needs_recheck: bool
    ) -> pa.Table:
        first_indices, ends = _merge_overlapping_spans(
            group_ids, window_starts[indices], window_starts[indices] + length
        )
        starts = window_starts[indices[first_indices]]
        source_rows = fragment_ids[indices[first_indices]]
        dedup_keys = None
        if needs_recheck:
            content = data[starts[:, None] + np.arange(length)].ravel()
            dedup_keys = arrays.pack_binary_column(
                content, length * np.arange(len(starts) + 1)
            )
        shift = offsets[source_rows]
        return _to_document_spans(
            metadata.take(source_rows), starts - shift, ends - shift, dedup_keys
        )

    duplicates = np.flatnonzero(is_duplicate)
    candidates = np.flatnonzero(
        ~is_duplicate & fragments["is_split"].to_numpy()[fragment_ids]
    )
    candidates = candidates[np.argsort(substring_ids[candidates], kind="stable")]
    candidate_groups = arrays.offsets_to_parent_indices(
        arrays.find_run_offsets(substring_ids[candidates], fragment_ids[candidates])
    )
    return [
        build_spans(duplicates, fragment_ids[duplicates], False),
        build_spans(candidates, candidate_groups, True),
    ]


def _to_document_spans(
    fragments: pa.Table, starts, ends, dedup_keys: pa.Array | None = None
) -> pa.Table:
    """Convert fragment-relative spans to document-relative spans."""
    shift = fragments["start"].to_numpy()
    return pa.table(
        {
            **{name: fragments[name] for name in ("block", "row", "doc_id")},
            "start": shift + starts,
            "end": shift + ends,
            "contested": (
                pa.nulls(len(fragments), pa.binary())
                if dedup_keys is None
                else dedup_keys
            ),
        }
    )


def _remove_spans(block: pa.Table, removals: pa.Table) -> pa.Table:
    data, offsets = arrays.unpack_binary_column(block["text"])
    removals = removals.sort_by([("row", "ascending"), ("start", "ascending")])
    rows, starts, ends = (removals[name].to_numpy() for name in ("row", "start", "end"))
    # Extend each span by one byte so that adjacent spans are merged too.
    first_indices, ends = _merge_overlapping_spans(rows, starts, ends + 1)
    rows = rows[first_indices]
    starts = starts[first_indices]
    ends = ends - 1

    boundaries = np.column_stack([offsets[rows] + starts, offsets[rows] + ends]).ravel()
    sizes = np.diff(boundaries, prepend=0, append=len(data))
    retained_bytes = data[np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)]
    span_offsets = np.searchsorted(rows, np.arange(len(block) + 1))
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": arrays.pack_binary_column(
                retained_bytes,
                offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )
