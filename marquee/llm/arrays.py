"""NumPy utilities for hashing and ragged arrays (variable-length rows in one flat array).

The *offsets* (or *bounds*) of a ragged array are its row starts followed by the total length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# BYTE_MASKS[n] keeps the first n bytes (0 to 8) of a little-endian 64-bit integer.
BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix_hash64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integers to 64 bits with a seeded, bijective mixing function."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64((seed + 1) * int(GOLDEN_RATIO_64) % 2**64)
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_columns(rows: Sequence[np.ndarray]) -> np.ndarray:
    """Return one hash per column of the given integer rows."""
    hashes = mix_hash64(rows[0])
    for row in rows[1:]:
        hashes = mix_hash64(hashes ^ row.astype(np.uint64, copy=False))
    return hashes


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded, little-endian uint64 at every byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each row, returning zero for empty rows."""
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def opens_run(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def unique_with_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts = np.flatnonzero(opens_run(sorted_values))
    return sorted_values[starts], np.diff(starts, append=len(values))


def approx_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort 64-bit keys, ignoring the lowest bits, which are used to store each key's index.

    Sorting the packed integers is several times faster than `argsort`.
    """
    index_bits = len(keys).bit_length()
    packed = keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & (2**index_bits - 1)).view(np.int64)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `values`, returning an index per distinct value and a code per element."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(values))
    return unique_indices, codes


def find_in_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.searchsorted(sorted_values, targets)
    return np.where(sorted_values.take(indices, mode="clip") == targets, indices, -1)


def run_slices(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    starts = np.flatnonzero(opens_run(values)).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(values)])
    ]


def slices_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split rows into slices whose total weight, excluding the last row, is below `limit`."""
    return run_slices(lengths_to_offsets(weights)[:-1] // limit)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list. Lists must not be null."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy(), combined.value_lengths().to_numpy().astype(
        np.int64
    )
