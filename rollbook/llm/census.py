"""Find which of each document's hashed keys also occur elsewhere in the corpus.

Deduplication derives hundreds of keys per document, and nearly all of them are unique. One row per
key would be several times larger than the corpus. Instead, documents are partitioned into blocks of
a few megabytes, and each block pre-aggregates its keys into packed arrays of about six bytes per
key. A hot key found in a third of all documents therefore costs at most one entry per block, and
only shared keys are shuffled back to the blocks.

Each block emits one row per key bucket. The number of buckets grows with the corpus, so larger
corpora pack fewer keys per row. Above about 100 GB, raise ``block_bytes`` as far as memory allows:
a task needs roughly thirty times the block size.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from rollbook.llm import arrays
from rollbook.llm.corpus import prepare_salted_texts

BLOCK_BYTES = 2 << 20
_BLOCKS_PER_TASK = 12
_BLOCKS_PER_BUCKET = 2
# A shuffle has one segment per pair of tasks. Above this cap, each task processes more blocks.
_MAX_TASKS = 1 << 16


class SharedKeyStats(NamedTuple):
    """Corpus-wide statistics for a batch of keys. A key has the same result in every block.

    Keys are truncated, so about one in ten thousand collides with an unrelated key and is counted
    with it. A shared key is never reported as unique.
    """

    keys: np.ndarray  # truncated keys
    counts: np.ndarray  # number of occurrences in the corpus
    homes: np.ndarray  # packed block id and position of a shared key's first occurrence


SharedKeyLookup = Callable[[np.ndarray], SharedKeyStats]


class CorpusBlocks:
    """A corpus partitioned into blocks with columns ``doc_id``, ``text``, ``row_hash``, ``lot``.

    Block assignment and row order are deterministic, so a retried task sees the same block. All
    passes over the blocks within one query reuse the same shuffle files.
    """

    def __init__(self, documents: DataFrame, block_bytes: int = BLOCK_BYTES):
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        texts, total_bytes = prepare_salted_texts(documents, block_bytes // 2)
        self.num_blocks = max(-(-total_bytes // block_bytes), parallelism)
        self.num_tasks = max(
            min(self.num_blocks // _BLOCKS_PER_TASK, _MAX_TASKS), parallelism
        )
        with_block_id = texts.withColumn("block", pmod("lot", lit(self.num_blocks)))
        self._rows = with_block_id.repartition(self.num_tasks, "block")

    def meet(
        self,
        other: DataFrame,
        process_block: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup with ``other`` on ``block`` and apply ``process_block`` to each group pair."""
        other_grouped = other.repartition(self.num_tasks, "block").groupBy("block")
        cogrouped = self._rows.groupBy("block").cogroup(other_grouped)
        return cogrouped.applyInArrow(
            lambda block, other_rows: process_block(_sort_block(block), other_rows),
            schema,
        )

    def census(
        self,
        extract_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        process_block: Callable[[pa.Table, SharedKeyLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count keys across all blocks, then call ``process_block`` with each block and a lookup.

        ``extract_keys`` returns a block's uniformly distributed 64-bit keys and a small integer
        position within the block for each. Keys that first occur at the same block and position
        get the same value in ``SharedKeyStats.homes``.
        """
        num_buckets = max(self.num_blocks // _BLOCKS_PER_BUCKET, 1)
        partial_counts = self._rows.groupBy("block").applyInArrow(
            lambda block: _build_partial_counts(
                block, *extract_keys(_sort_block(block)), num_buckets
            ),
            "bucket long, block long, keys binary, counts binary, places binary",
        )
        shared_keys = (
            partial_counts.repartition(self.num_tasks, "bucket")
            .groupBy("bucket")
            .applyInArrow(
                _merge_partial_counts,
                "bucket long, block long, keys binary, counts binary, homes binary",
            )
        )
        return self.meet(
            shared_keys,
            lambda block, stats: process_block(
                block, _build_lookup(stats, num_buckets)
            ),
            schema,
        )


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by(
        [("lot", "ascending"), ("doc_id", "ascending")]
    ).combine_chunks()


def _truncate_keys(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Truncate keys to a bucket id plus 32 bits.

    The number of buckets grows with the corpus, so the collision rate stays constant.
    """
    return (keys % (num_buckets << 32)).astype(np.int64)


def _build_partial_counts(
    block: pa.Table, keys: np.ndarray, positions: np.ndarray, num_buckets: int
) -> pa.Table:
    keys = _truncate_keys(keys, num_buckets)
    order = np.argsort(keys)
    run_offsets = arrays.find_run_offsets(keys[order])
    distinct_keys = keys[order[run_offsets[:-1]]]
    first_positions = np.minimum.reduceat(positions[order], run_offsets[:-1])
    bucket_offsets = arrays.find_run_offsets(distinct_keys >> 32)
    return pa.table(
        {
            "bucket": distinct_keys[bucket_offsets[:-1]] >> 32,
            "block": pa.repeat(block["block"][0], len(bucket_offsets) - 1),
            "keys": arrays.pack_binary_column(
                distinct_keys.astype(np.uint32), bucket_offsets
            ),
            "counts": arrays.pack_binary_column(
                np.diff(run_offsets).astype(np.uint32), bucket_offsets
            ),
            "places": arrays.pack_binary_column(
                first_positions.astype(np.uint16), bucket_offsets
            ),
        }
    )


def _merge_partial_counts(reports: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and emit its shared keys for each block containing them."""
    reports = reports.sort_by("block")
    keys, offsets = arrays.unpack_binary_column(reports["keys"], np.uint32)
    counts, _ = arrays.unpack_binary_column(reports["counts"], np.uint32)
    positions, _ = arrays.unpack_binary_column(reports["places"], np.uint16)
    block_ids = np.repeat(reports["block"].to_numpy(), np.diff(offsets))

    sorted_entries = np.sort(keys.astype(np.int64) << 31 | np.arange(len(keys)))
    order = sorted_entries & 0x7FFFFFFF
    run_offsets = arrays.find_run_offsets(sorted_entries >> 31)
    totals = np.add.reduceat(counts[order], run_offsets[:-1], dtype=np.int64)
    run_ids = np.empty(len(keys), np.int64)
    run_ids[order] = arrays.offsets_to_parent_indices(run_offsets)

    shared_indices = np.flatnonzero(totals[run_ids] > 1)
    first_indices = order[run_offsets[run_ids[shared_indices]]]
    block_offsets = arrays.find_run_offsets(block_ids[shared_indices])
    return pa.table(
        {
            "bucket": pa.repeat(reports["bucket"][0], len(block_offsets) - 1),
            "block": block_ids[shared_indices[block_offsets[:-1]]],
            "keys": arrays.pack_binary_column(keys[shared_indices], block_offsets),
            "counts": arrays.pack_binary_column(
                totals[run_ids[shared_indices]], block_offsets
            ),
            "homes": arrays.pack_binary_column(
                block_ids[first_indices] << 16 | positions[first_indices], block_offsets
            ),
        }
    )


def _build_lookup(shared_keys: pa.Table, num_buckets: int) -> SharedKeyLookup:
    shared_keys = shared_keys.sort_by("bucket")
    low_bits, offsets = arrays.unpack_binary_column(shared_keys["keys"], np.uint32)
    buckets = np.repeat(shared_keys["bucket"].to_numpy(), np.diff(offsets))
    # Append a sentinel, larger than any key, that holds the defaults for unique keys.
    sorted_keys = np.append(buckets << 32 | low_bits, num_buckets << 32)
    counts = np.append(
        arrays.unpack_binary_column(shared_keys["counts"], np.int64)[0], 1
    )
    first_locations = np.append(
        arrays.unpack_binary_column(shared_keys["homes"], np.int64)[0], -1
    )

    def lookup(keys: np.ndarray) -> SharedKeyStats:
        keys = _truncate_keys(keys, num_buckets)
        indices = np.searchsorted(sorted_keys, keys)
        indices[sorted_keys[indices] != keys] = -1
        return SharedKeyStats(keys, counts[indices], first_locations[indices])

    return lookup
