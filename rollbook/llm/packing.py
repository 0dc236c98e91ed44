"""Pack documents into training sequences using Karmarkar-Karp multiway differencing.

:func:`tokenise_and_chunk` splits documents into pieces of token ids, :func:`pack_pieces` assigns
the pieces to sequences, and :func:`build_padded_sequences` assembles the result. Pieces are
hash-partitioned into pools of a few thousand that are packed independently, so the work per task
does not grow with the corpus.
"""

from __future__ import annotations

import heapq
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.functions.expressions import aliased_columns
from rollbook.llm import arrays
from rollbook.llm.tokens import TextEncoder
from rollbook.sources.sizing import hint_join_by_size
from rollbook.sources.storage import materialize_with_metrics

# Larger tokenisation batches contain a higher proportion of repeated words.
_TOKENISE_BATCH_BYTES = 4 << 20

_Windows = list[tuple[int, list[int]]]


def tokenise_and_chunk(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    max_length: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Tokenise each full text, append ``end_id``, and split the ids every ``max_length`` tokens.

    When ``max_length`` equals the sequence capacity, documents that fit in one sequence are never
    split and padding is about 1%. Shorter pieces trade more splits for less padding.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``ids`` (little-endian uint32) and ``doc_tokens``. Null or empty text produces only ``end_id``.
    Duplicate rows and null ids are treated as ordinary documents, other columns are ignored, and
    empty input produces empty output. The tokenizer file is read on the driver and shipped with
    the tasks.
    """
    tokenizer_definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def split_into_pieces(
        doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray
    ) -> pa.RecordBatch:
        num_pieces = -(-doc_lengths // max_length)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), num_pieces)
        starts = (
            arrays.concat_ranges(np.zeros_like(doc_lengths), num_pieces) * max_length
        )
        offsets = np.append(
            arrays.lengths_to_offsets(doc_lengths)[doc_indices] + starts, len(token_ids)
        )
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "start": starts,
                "length": np.diff(offsets),
                "ids": arrays.pack_binary_column(
                    token_ids.astype("<u4", copy=False), offsets
                ),
                "doc_tokens": doc_lengths[doc_indices],
            }
        )

    def tokenise(batches):
        encoder = None
        for batch in batches:
            encoder = encoder or TextEncoder(tokenizer_definition)
            for start, end in arrays.iter_chunk_bounds(
                arrays.unpack_binary_column(batch["text"])[1], _TOKENISE_BATCH_BYTES
            ):
                token_ids, offsets = encoder.encode(batch["text"][start:end])
                ids_with_eos = np.insert(token_ids, offsets[1:], end_id)
                yield split_into_pieces(
                    batch["doc_id"][start:end], ids_with_eos, np.diff(offsets) + 1
                )

    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text"
    ).mapInArrow(
        tokenise, "doc_id long, start long, length long, ids binary, doc_tokens long"
    )


def pack_pieces(
    pieces: DataFrame, *, capacity: int = 2048, pool_size: int = 8192
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing pieces contiguously from 0.

    Packing reads only ``length``, which must be between 0 and ``capacity``. Other columns are joined
    back afterwards, but any existing ``sequence_id`` or ``offset`` is replaced. Pieces are
    materialized with a unique row id that determines their pool and breaks ties, so duplicate
    documents are distributed like any others. Sequence ids are unique but not consecutive.
    """
    columns_with_id = aliased_columns(
        piece="struct(*)", number="monotonically_increasing_id()"
    )
    numbered_pieces, num_pieces = materialize_with_metrics(
        pieces.drop("sequence_id", "offset").select(columns_with_id), "count(*)"
    )
    num_pools = max(round(num_pieces / pool_size), 1)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("number")
        lengths = pool["length"].to_numpy()
        windows = pack_into_windows(lengths.tolist(), capacity)
        order = np.concatenate(windows)
        window_offsets = arrays.lengths_to_offsets(
            np.array([len(window) for window in windows])
        )
        window_indices = arrays.offsets_to_parent_indices(window_offsets)
        token_offsets = arrays.lengths_to_offsets(lengths[order])
        return pa.table(
            {
                "number": pool["number"].take(order),
                "sequence_id": window_indices * num_pools + pool["pool"][0].as_py(),
                "offset": token_offsets[:-1]
                - token_offsets[window_offsets[window_indices]],
            }
        )

    assignments = (
        numbered_pieces.selectExpr(
            "number", "piece.length", f"pmod(xxhash64(number), {num_pools}) AS pool"
        )
        .groupBy("pool")
        .applyInArrow(pack_pool, "number long, sequence_id long, offset long")
    )
    packed = numbered_pieces.join(hint_join_by_size(assignments, num_pieces), "number")
    return packed.select("piece.*", "sequence_id", "offset")


def build_padded_sequences(
    packed: DataFrame, *, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and piece ``offsets`` for attention masks.

    Each sequence is padded to ``capacity`` with ``pad_id`` unless ``num_tokens`` is a power of two.
    """
    pad_hex = pad_id.to_bytes(4, "little").hex()
    concatenated_ids = "aggregate(parts.ids, X'', (before, ids) -> concat(before, ids))"
    padded_length = f"IF(bit_count(num_tokens) = 1, num_tokens, {capacity})"
    return (
        packed.groupBy("sequence_id")
        .agg(
            *aliased_columns(
                num_tokens="sum(length)",
                parts="sort_array(collect_list((offset, ids)))",
            )
        )
        .select(
            "sequence_id",
            "num_tokens",
            *aliased_columns(
                offsets="parts.offset",
                ids=f"rpad({concatenated_ids}, int(4 * {padded_length}), X'{pad_hex}')",
            ),
        )
    )


def pack_into_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bin-pack items into windows and return the item indices for each window.

    Differencing starts from a lower bound on the number of windows. Items in windows that exceed
    ``capacity`` are repartitioned across more windows until all fit.
    """
    if not all(0 <= length <= capacity for length in lengths):
        raise ValueError(f"piece lengths must lie between 0 and {capacity}")
    packed_windows = [
        [item] for item, length in enumerate(lengths) if length == capacity
    ]
    remaining = {
        item: length for item, length in enumerate(lengths) if length < capacity
    }
    while remaining:
        num_large = sum(2 * length > capacity for length in remaining.values())
        windows = _partition_by_differencing(
            remaining, max(-(-sum(remaining.values()) // capacity), num_large, 1)
        )
        packed_windows += [items for load, items in windows if load <= capacity]
        remaining = {
            item: lengths[item]
            for load, items in windows
            if load > capacity
            for item in items
        }
    return packed_windows


def _partition_by_differencing(lengths: dict[int, int], num_windows: int) -> _Windows:
    """Partition items into windows of nearly equal load, each returned as ``(load, items)``.

    Each item starts as its own partition. The two partitions with the largest spread between maximum
    and minimum load are merged, pairing heaviest windows with lightest, until one remains. Each
    partition is a heap of only its non-empty windows, so merge cost scales with the smaller side.
    """
    queue = [
        (-length, item, length, [(length, [item])]) for item, length in lengths.items()
    ]
    heapq.heapify(queue)
    while len(queue) > 1:
        _, tie_break, max_load, windows = heapq.heappop(queue)
        *_, other_max_load, other_windows = heapq.heappop(queue)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        num_to_merge = max(len(windows) + len(other_windows) - num_windows, 0)
        lightest = [heapq.heappop(windows) for _ in range(num_to_merge)]
        max_load = max(max_load, other_max_load)
        for load, items in sorted(other_windows):
            if lightest:
                paired_load, paired_items = lightest.pop()
                load = load + paired_load
                items = items + paired_items
            heapq.heappush(windows, (load, items))
            max_load = max(max_load, load)
        min_load = windows[0][0] if len(windows) == num_windows else 0
        heapq.heappush(queue, (min_load - max_load, tie_break, max_load, windows))
    return queue[0][-1] if queue else []
