"""Suffix array and permuted longest common prefix (PLCP) array construction in NumPy.

Suffixes are sorted with SA-IS (Nong, Zhang and Chan, 2009). Its induction passes are sequential as
published; for speed, they are vectorised here over all entries up to the first unfilled slot. The
PLCP computation follows Kärkkäinen, Manzini and Puglisi (2009).
"""

from __future__ import annotations

import numpy as np

from rollbook.llm import arrays

_UNFILLED = -1


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    if not len(data):
        return np.empty(0, np.int32)
    return _sort_suffixes(np.append(data + np.int32(1), np.int32(0)))[1:]


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of ``text``, which must end in a unique 0 sentinel."""
    run_offsets = arrays.find_run_offsets(text)
    symbols = text[run_offsets[:-1]]
    run_lengths = np.diff(run_offsets)
    # A suffix is S-type if it sorts before the next one, else L-type. A whole run shares one type.
    is_s_type = np.repeat(np.append(symbols[:-1] < symbols[1:], True), run_lengths)
    index_in_run = (
        np.arange(len(text)) - np.repeat(run_offsets[:-1], run_lengths)
    ).astype(np.int32)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    del run_offsets, symbols, run_lengths

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    lms_index = np.full(len(text), -1, np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))
    lms_order = lms_index[_induced_sort(text, is_s_type, index_in_run, lms_positions)]
    lms_order = lms_order[lms_order >= 0]
    ranks = _rank_lms_substrings(text, lms_positions, lms_order)
    if ranks[lms_order[-1]] + 1 < len(ranks):
        lms_order = _sort_suffixes(ranks)
    return _induced_sort(text, is_s_type, index_in_run, lms_positions[lms_order])


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring; equal substrings share a rank."""
    starts = lms_positions[lms_order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_order]
    is_new = np.append(False, lengths[1:] != lengths[:-1])
    candidates = np.flatnonzero(~is_new)[1:]
    current = text[arrays.concat_ranges(starts[candidates], lengths[candidates])]
    previous = text[arrays.concat_ranges(starts[candidates - 1], lengths[candidates])]
    is_new[candidates] = np.logical_or.reduceat(
        current != previous, arrays.lengths_to_offsets(lengths[candidates])[:-1]
    )
    ranks = np.empty(len(lms_order), np.int32)
    ranks[lms_order] = np.cumsum(is_new)
    return ranks


def _induced_sort(
    text: np.ndarray,
    is_s_type: np.ndarray,
    index_in_run: np.ndarray,
    lms_positions: np.ndarray,
) -> np.ndarray:
    """Induce the order of L-type suffixes from ``lms_positions``, then S-type from L-type."""
    bucket_sizes = np.bincount(text)
    num_l_type = np.bincount(text[~is_s_type], minlength=len(bucket_sizes))
    bucket_starts = arrays.lengths_to_offsets(bucket_sizes)[:-1]
    sub_bucket_sizes = np.column_stack([num_l_type, bucket_sizes - num_l_type]).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(bucket_sizes)), sub_bucket_sizes)
    # Slots that the first pass leaves empty hold suffix 0, which has no predecessor to induce.
    suffix_array = np.where(is_s_slot, np.int32(0), np.int32(_UNFILLED))
    _append_to_buckets(
        suffix_array, bucket_starts + num_l_type, text[lms_positions], lms_positions
    )
    _induce_pass(
        suffix_array, bucket_starts, np.where(is_s_type, -1, text), index_in_run
    )

    # The S-type pass reuses the L-type pass with both the array and the alphabet reversed.
    suffix_array = np.where(is_s_slot, np.int32(_UNFILLED), suffix_array)[::-1].copy()
    reversed_buckets = np.where(is_s_type, len(bucket_sizes) - 1 - text, -1)
    suffix_array[-1] = len(text) - 1
    _induce_pass(
        suffix_array,
        arrays.lengths_to_offsets(bucket_sizes[::-1]),
        reversed_buckets,
        index_in_run,
    )
    return suffix_array[::-1]


def _induce_pass(
    suffix_array: np.ndarray,
    heads: np.ndarray,
    bucket_ids: np.ndarray,
    index_in_run: np.ndarray,
) -> None:
    """Scan ``suffix_array``, appending each suffix's predecessor to its bucket if it has one."""
    bucket_ids[-1] = -1
    pos, window_size = 0, 256
    while pos < len(suffix_array):
        window = suffix_array[pos : pos + window_size]
        gap = window.argmin()
        induced = (window[:gap] if window[gap] == _UNFILLED else window) - np.int64(1)
        pos = pos + len(induced)
        window_size = min(256 + 3 * len(induced), 1 << 16)
        buckets = bucket_ids[induced]
        valid_indices = (buckets >= 0).nonzero()[0]
        if not len(valid_indices):
            continue
        induced = induced[valid_indices]
        buckets = buckets[valid_indices]
        appends_at_pos = heads[buckets[0]] == pos and (buckets == buckets[0]).all()
        if appends_at_pos and (num_steps := index_in_run[induced].min()):
            # Within runs of one symbol, each step would only induce the next, so batch the steps.
            skipped = (induced - np.arange(num_steps)[:, None]).ravel()
            suffix_array[pos : pos + len(skipped)] = skipped
            pos = heads[buckets[0]] = pos + len(skipped)
            induced -= num_steps
        _append_to_buckets(suffix_array, heads, buckets, induced)


def _append_to_buckets(
    suffix_array: np.ndarray,
    heads: np.ndarray,
    buckets: np.ndarray,
    suffixes: np.ndarray,
) -> None:
    """Write ``suffixes`` at their bucket heads, preserving input order, and advance the heads."""
    indices = np.arange(len(suffixes))
    sort_keys = buckets.astype(np.int64) << 32 | indices
    sort_keys.sort()
    buckets = sort_keys >> 32
    group_starts = indices.copy()
    group_starts[1:] *= buckets[1:] != buckets[:-1]
    slots = heads[buckets] + indices - np.maximum.accumulate(group_starts)
    suffix_array[slots] = suffixes[sort_keys & 0xFFFFFFFF]
    np.add.at(heads, buckets, 1)


def to_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each position as a little-endian uint64."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its suffix array predecessor, indexed by text position.

    If both suffixes are preceded by the same byte, the value is one less than at the previous
    position. Only the remaining (irreducible) values need direct comparison, in doubling strides.
    """
    size = len(data)
    previous = np.full(size, size, np.int32)
    previous[suffix_array[1:]] = suffix_array[:-1]
    is_irreducible = (previous == 0) | (previous == size)
    is_irreducible[1:] |= data[:-1] != data[previous[1:] - 1]
    is_irreducible[:1] = True

    words = to_uint64_windows(data)
    match_ends = np.zeros(size, np.int32)
    starts = np.flatnonzero(is_irreducible)
    bytes_compared = 0
    num_words = 1
    while len(starts):
        prev_starts = previous[starts]
        offsets = bytes_compared + 8 * np.arange(num_words)[:, None]
        diff_bits = (
            words[np.minimum(starts + offsets, size)]
            ^ words[np.minimum(prev_starts + offsets, size)]
        )
        equal_bytes = np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
        max_lcp = size - np.maximum(starts, prev_starts)
        lcp = np.minimum(
            np.where(diff_bits, offsets + equal_bytes, size).min(axis=0), max_lcp
        )
        match_ends[starts] = starts + lcp
        bytes_compared = bytes_compared + 8 * num_words
        num_words = 2 * num_words
        starts = starts[lcp > bytes_compared]
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)
