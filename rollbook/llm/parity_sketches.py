"""Shingle sets and parity sketches for the task-local steps of a similarity join.

Each shingle hash selects one cell of a sketch and is XORed into it. Shingles shared by two sets
cancel out, so the Hamming distance between their sketches (the number of differing cells) never
exceeds the size of their symmetric difference. Wide cells serve as join keys, and one-bit cells as
a filter.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from rollbook.llm import arrays
from rollbook.llm.census import SharedKeyStats

# Allocate more cells than the pigeonhole minimum so that a set can skip empty or frequent ones.
_CELLS_PER_DIFFERENCE = 1.6
_SPARE_CELLS = 32

# Fallback bucket for sets with too few occupied cells to guarantee a shared one.
_EMPTY_CELLS_BUCKET = -1


class ShingleSets(NamedTuple):
    """Sorted sets of 64-bit shingle hashes, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def members(self, set_index: int) -> np.ndarray:
        """Return the hashes of the set at ``set_index``."""
        return self.hashes[self.offsets[set_index] : self.offsets[set_index + 1]]


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text's distinct ``width``-word shingles, with A-Z lowercased.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    data, offsets = arrays.unpack_binary_column(texts)
    lowercased = data | ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5
    words = arrays.split_words(lowercased, offsets)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text to at least the shingle width.
    num_words = np.diff(words.offsets)
    padded_offsets = arrays.lengths_to_offsets(np.maximum(num_words, width))
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], num_words)] = word_hashes[
        words.codes
    ]
    factors = arrays.mix64(np.arange(1, width + 1)) | 1
    combined = sum(
        padded[shift : shift - width] * factor for shift, factor in enumerate(factors)
    )

    num_shingles = np.where(num_words, np.maximum(num_words - width + 1, 1), 0)
    hashes = arrays.mix64(
        combined[arrays.concat_ranges(padded_offsets[:-1], num_shingles)]
    )
    shingles = ShingleSets(hashes, arrays.lengths_to_offsets(num_shingles))
    for set_index in range(len(num_shingles)):
        shingles.members(set_index).sort()
    distinct_indices = arrays.find_run_offsets(
        hashes, arrays.offsets_to_parent_indices(shingles.offsets)
    )[:-1]
    return ShingleSets(
        hashes[distinct_indices], np.searchsorted(distinct_indices, shingles.offsets)
    )


class Sketches(NamedTuple):
    """One sketch per set and size band, stored as the keys of its occupied cells."""

    sets: np.ndarray  # set index of each sketch
    max_differences: (
        np.ndarray
    )  # maximum Hamming distance from each sketch to a similar set's
    offsets: np.ndarray  # start offset of each sketch in keys
    keys: np.ndarray

    @property
    def set_of_key(self) -> np.ndarray:
        """The set index of each key."""
        return np.repeat(self.sets, np.diff(self.offsets))


def build_band_sketches(sets: ShingleSets, percent: int) -> Sketches:
    """Sketch each set in its own size band and in any lower band that could contain a similar set.

    Each band covers sizes up to a power of two, and a pair is matched in its smaller set's band.
    """
    non_empty = np.flatnonzero(sets.sizes)
    own_band = np.frexp(sets.sizes[non_empty] - 1)[1].astype(np.int64)
    lowest_band = np.frexp(-(-sets.sizes[non_empty] * percent // 100) - 1)[1]
    set_indices = np.repeat(non_empty, own_band - lowest_band + 1)
    sizes = sets.sizes[set_indices]
    band_limits = 1 << arrays.concat_ranges(lowest_band, own_band - lowest_band + 1)

    max_match_sizes = np.where(
        sizes <= band_limits, sizes * 100 // percent, band_limits
    )
    max_differences = (sizes + max_match_sizes) * (100 - percent) // (100 + percent)
    num_cells = (
        _CELLS_PER_DIFFERENCE * band_limits * (100 - percent) / percent
    ).astype(np.uint64)
    num_cells = np.repeat(num_cells + _SPARE_CELLS, sizes)

    # Hashes are sorted and their high bits select the cell, so each cell's shingles are contiguous.
    hashes = sets.hashes[arrays.concat_ranges(sets.offsets[set_indices], sizes)]
    sketch_indices = np.repeat(np.arange(len(set_indices)), sizes)
    cell_starts = arrays.find_run_offsets(
        sketch_indices, (hashes >> 32) * num_cells >> 32
    )[:-1]
    parities = np.bitwise_xor.reduceat(arrays.mix64(hashes), cell_starts)
    keys = arrays.mix64(
        parities + band_limits[sketch_indices[cell_starts]].astype(np.uint64)
    )
    offsets = np.searchsorted(cell_starts, arrays.lengths_to_offsets(sizes))
    return Sketches(set_indices, max_differences, offsets, keys)


def assign_candidate_buckets(
    sketches: Sketches, key_stats: SharedKeyStats
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct ``(set, bucket)`` pairs such that any two similar sets share a bucket.

    Uses prefix filtering, with all cells ranked by ascending corpus frequency. If a sketch differs
    from another in at most ``d`` cells, then by the pigeonhole principle their rarest matching cell
    is among its ``d + 1`` rarest. Cells that occur only once count towards this prefix but match
    nothing, so most sets are not assigned to any bucket.
    """
    sketch_indices = arrays.offsets_to_parent_indices(sketches.offsets)
    shared_cells = np.flatnonzero(key_stats.counts > 1)
    shared_cells = shared_cells[
        np.lexsort(
            (
                key_stats.keys[shared_cells],
                key_stats.counts[shared_cells],
                sketch_indices[shared_cells],
            )
        )
    ]
    parent_sketches = sketch_indices[shared_cells]
    num_more_frequent = (
        np.searchsorted(parent_sketches, parent_sketches, "right")
        - 1
        - np.arange(len(parent_sketches))
    )
    num_occupied = np.diff(sketches.offsets)
    in_prefix = (
        num_occupied[parent_sketches] - num_more_frequent
        <= sketches.max_differences[parent_sketches] + 1
    )

    sparse_sets = sketches.sets[num_occupied <= sketches.max_differences]
    set_indices = np.append(sketches.sets[parent_sketches[in_prefix]], sparse_sets)
    buckets = np.append(
        key_stats.homes[shared_cells[in_prefix]],
        np.full(len(sparse_sets), _EMPTY_CELLS_BUCKET),
    )
    order = np.lexsort((buckets, set_indices))
    distinct_indices = order[
        arrays.find_run_offsets(set_indices[order], buckets[order])[:-1]
    ]
    return set_indices[distinct_indices], buckets[distinct_indices]


def find_spanning_links(
    sets: ShingleSets,
    components: np.ndarray,
    probes: np.ndarray,
    targets: np.ndarray,
    percent: int,
) -> list[tuple[int, int]]:
    """Return verified ``(probe, target)`` links that form a spanning forest of the similar pairs.

    Sets with the same label in ``components`` are treated as already connected. Other pairs must
    pass a size filter and a Hamming filter, and are then verified on their shingles, nearest first.
    """
    sizes = sets.sizes
    components = components.copy()
    links = []
    bits = _build_bit_sketches(sets)
    target_bits = bits[targets]
    target_sizes = sizes[targets]
    for probe in probes:
        distances = np.bitwise_count(target_bits ^ bits[probe]).sum(
            axis=1, dtype=np.int64
        )
        min_differences = np.maximum(distances, abs(target_sizes - sizes[probe]))
        max_differences = (
            (target_sizes + sizes[probe]) * (100 - percent) // (100 + percent)
        )
        candidates = np.flatnonzero(
            (min_differences <= max_differences)
            & (components[targets] != components[probe])
        )
        for target in targets[candidates[np.argsort(distances[candidates])]]:
            if components[target] != components[probe] and _are_similar(
                sets, probe, target, percent
            ):
                links.append((probe, target))
                components[components == components[target]] = components[probe]
    return links


def sum_similar_weights(
    sets: ShingleSets, weights: np.ndarray, probes: np.ndarray, percent: int
) -> list[int]:
    """Return the total weight of the sets similar to each probe, including the probe itself."""
    distinct_hashes, codes = np.unique(sets.hashes, return_inverse=True)
    encoded_sets = ShingleSets(codes, sets.offsets)
    sizes = sets.sizes
    totals = []
    for probe in probes:
        in_probe = np.zeros(len(distinct_hashes), bool)
        in_probe[encoded_sets.members(probe)] = True
        overlaps = np.add.reduceat(in_probe[codes], sets.offsets[:-1], dtype=np.int64)
        totals.append(
            weights[100 * overlaps >= percent * (sizes + sizes[probe] - overlaps)].sum()
        )
    return totals


def _build_bit_sketches(sets: ShingleSets) -> np.ndarray:
    """Build sketches of one-bit cells, eight per shingle of an average set, packed in 64-bit words."""
    num_words = int(sets.sizes.mean()) // 8 + 1
    word_indices = ((sets.hashes >> 32) * num_words >> 32).astype(np.int64)
    bits = np.zeros(len(sets.sizes) * num_words, np.uint64)
    flat_indices = (
        arrays.offsets_to_parent_indices(sets.offsets) * num_words + word_indices
    )
    run_starts = arrays.find_run_offsets(flat_indices)[:-1]
    bits[flat_indices[run_starts]] = np.bitwise_xor.reduceat(
        np.uint64(1) << (sets.hashes & 63), run_starts
    )
    return bits.reshape(-1, num_words)


def _are_similar(
    sets: ShingleSets, left_index: int, right_index: int, percent: int
) -> bool:
    left = sets.members(left_index)
    right = sets.members(right_index)
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * overlap >= percent * (len(left) + len(right) - overlap)
