"""Suffix sorting by bucket-pointer refinement, with q-gram bucketing to distribute the work.

See Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007).
"""

from __future__ import annotations

import numpy as np

from marquee.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_RATIO_64,
    sliding_uint64_windows,
    opens_run,
    lengths_to_row_indices,
    concat_ranges,
)


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array sorted by the first `depth` bytes, and each suffix's bucket pointer.

    A bucket holds the suffixes that are tied so far, and its pointer is its first index in the
    array. Initial buckets are based on the first eight bytes. Each pass sorts the suffixes in
    unresolved buckets by the pointers of the suffixes at a later offset. The previous pass refined
    those pointers, so the offset doubles and no byte is read twice.
    """
    size, sorted_depth = len(data), min(8, depth)
    suffix_array = np.empty(size, np.int64)
    pointers = np.full(size + depth, -1, np.int64)
    suffixes = slots = np.arange(size)
    keys = (sliding_uint64_windows(data)[:size] & BYTE_MASKS[sorted_depth]).byteswap()
    while len(suffixes):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_bucket_start = opens_run(keys[order])
        suffix_array[slots] = suffixes
        pointers[suffixes] = np.maximum.accumulate(slots * is_bucket_start)
        if sorted_depth == depth:
            break
        tied_indices = np.flatnonzero(
            ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        )
        suffixes = suffixes[tied_indices]
        slots = slots[tied_indices]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = pointers[suffixes] * (size + 1) + pointers[suffixes + offset]
        sorted_depth += offset
    return suffix_array, pointers[:size]


def find_repeated_windows(
    data: np.ndarray, bounds: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and window count of each run of repeated `length`-byte windows."""
    windows_per_text = np.maximum(np.diff(bounds) - length + 1, 0)
    row_indices = lengths_to_row_indices(windows_per_text)
    starts = concat_ranges(bounds[:-1], windows_per_text)
    buckets = sort_suffixes(data, length)[1][starts]
    repeated_indices = np.flatnonzero(np.bincount(buckets)[buckets] > 1)
    row_indices = row_indices[repeated_indices]
    starts = starts[repeated_indices]
    run_start_indices = np.flatnonzero(
        opens_run(starts - np.arange(len(starts))) | opens_run(row_indices)
    )
    row_indices = row_indices[run_start_indices]
    return (
        row_indices,
        starts[run_start_indices] - bounds[row_indices],
        np.diff(run_start_indices, append=len(starts)),
    )


def bucket_runs(
    data: np.ndarray, split_points: np.ndarray, length: int, gram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group the `length`-byte windows of `data` into runs by minimizer (minimum q-gram hash).

    Equal windows have the same minimizer regardless of position, and adjacent windows usually do.
    Runs are also split at `split_points` and capped in length. Return each run's start, window
    count and minimizer, and whether that minimizer recurs within the run; if it does not, no two
    windows in the run can be equal.
    """
    hashes = _hash_qgrams(data, gram_size)
    minimizers, span = hashes, 1
    while step := min(span, length - gram_size + 1 - span):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step
    is_run_start = opens_run(minimizers)
    is_run_start[
        split_points[(split_points >= 0) & (split_points < len(is_run_start))]
    ] = True
    starts = np.flatnonzero(is_run_start)
    max_run_length = 2 * length
    chunk_counts = -(-np.diff(starts, append=len(is_run_start)) // max_run_length)
    starts = np.repeat(starts, chunk_counts) + max_run_length * concat_ranges(
        0, chunk_counts
    )
    minimizer_recurs = hashes[length - gram_size :] == minimizers
    minimizer_recurs[starts] = False
    window_counts = np.diff(starts, append=len(is_run_start))
    return (
        starts,
        window_counts,
        minimizers[starts],
        np.logical_or.reduceat(minimizer_recurs, starts),
    )


def _hash_qgrams(data: np.ndarray, gram_size: int) -> np.ndarray:
    width = min(8, gram_size)
    hashes = (
        sliding_uint64_windows(data)[: len(data) - width + 1] & BYTE_MASKS[width]
    ) * GOLDEN_RATIO_64
    while step := min(width, gram_size - width):
        combined_hashes = hashes[:-step] >> 29
        combined_hashes ^= hashes[:-step]
        combined_hashes *= GOLDEN_RATIO_64
        combined_hashes += hashes[step:]
        hashes, width = combined_hashes, width + step
    return hashes
