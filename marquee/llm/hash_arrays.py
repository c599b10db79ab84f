"""Sorted hash arrays: read-only count lookup tables that workers memory-map and binary-search.

Each sorted key is split in two. Its leading bits index a directory of buckets of about eight keys,
and only the next 32 bits are stored, so a key takes four bytes and the false positive rate is about
two per billion lookups. Rows of counts are dictionary-encoded. Most n-grams occur once and so share
a default row; a bitmap flags the remaining keys, and codes are stored only for those.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from marquee.llm.arrays import lengths_to_offsets, factorize, hash_columns
from marquee.llm.storage import new_file


def write_hash_array(
    uri: str, keys: np.ndarray, values: np.ndarray, exact: bool = False
) -> None:
    """Write sorted, distinct keys, each with a column of `values`. `exact` stores all key bits."""
    bits = max(len(keys).bit_length() - 3, 1)
    buckets, remainders = _split_keys(
        keys, bits, np.dtype(np.uint64 if exact else np.uint32)
    )
    unique_indices, codes = factorize(hash_columns(values))
    default_code = np.bincount(codes).argmax()
    has_code = codes != default_code
    bitmap = np.packbits(
        np.pad(has_code, (0, -len(keys) % 64)), bitorder="little"
    ).view("<u8")
    arrays = {
        "directory": _downcast_counts(
            lengths_to_offsets(np.bincount(buckets, minlength=2**bits))
        ),
        "remainders": remainders,
        "marks": bitmap,
        "marks_before": _downcast_counts(lengths_to_offsets(np.bitwise_count(bitmap))),
        "codes": _downcast_counts(np.append(default_code, codes[has_code]) + 1),
        "values": np.pad(values[:, unique_indices], ((0, 0), (1, 0))).ravel(),
    }
    row = {
        name: pa.LargeListArray.from_arrays([0, len(arr)], arr)
        for name, arr in arrays.items()
    }
    batch = pa.record_batch({"width": [len(values)], **row})
    with new_file(uri) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
        writer.write_batch(batch)


class HashArray:
    """A memory-mapped hash array. All workers on a machine share its pages."""

    def __init__(self, local_path: str):
        with pa.memory_map(local_path) as file:
            (row,) = pa.ipc.open_file(file).get_batch(0).to_struct_array()
        arrays = {name: row[name].values.to_numpy() for name in row if name != "width"}
        self._directory = arrays["directory"]
        self._remainders = arrays["remainders"]
        self._marks = arrays["marks"]
        self._marks_before = arrays["marks_before"]
        self._codes = arrays["codes"]
        self._values = arrays["values"].reshape(row["width"].as_py(), -1)
        self._bits = len(self._directory).bit_length() - 1

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the column of values for each key, or zeros if the key is missing."""
        buckets, targets = _split_keys(keys, self._bits, self._remainders.dtype)
        indices = self._directory[buckets].astype(np.int64)
        last_indices = self._directory[buckets + 1].astype(np.int64) - 1
        is_nonempty = last_indices >= indices
        for power in reversed(
            range(int((last_indices - indices).max(initial=0)).bit_length())
        ):
            probes = np.minimum(indices + 2**power, last_indices)
            indices = np.where(self._remainders[probes] <= targets, probes, indices)
        indices = np.minimum(indices, len(self._remainders) - 1)
        found = is_nonempty & (self._remainders[indices] == targets)
        return self._values.take(self._codes_at(indices) * found, axis=1)

    def _codes_at(self, indices: np.ndarray) -> np.ndarray:
        """Look up each key's code by bitmap rank. Unflagged keys get the default, at index 0."""
        word_indices = indices >> 6
        prefix_bits = self._marks[word_indices] << (~indices & 63).view(np.uint64)
        ranks = self._marks_before[word_indices] + np.bitwise_count(prefix_bits)
        return self._codes[ranks * (prefix_bits >= 2**63)]


def _split_keys(
    keys: np.ndarray, bits: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    remainders = keys << bits >> (64 - 8 * dtype.itemsize)
    return (keys >> (64 - bits)).view(np.int64), remainders.astype(dtype)


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()))
