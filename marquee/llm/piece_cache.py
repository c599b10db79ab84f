"""A size-bounded cache that avoids re-encoding repeated pieces of text."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-entry overhead: two offsets and a usage count.
_ENTRY_BYTES = 12


class PieceCache:
    """An LFU cache of packed token ids by piece, limited to about `most_bytes`.

    Usage is counted once per block. Entries are stored in Arrow arrays because a Python dictionary
    would use four times as much memory.
    """

    def __init__(
        self, encode: Callable[[list[str]], list[bytes]], most_bytes: int = 24 * 2**20
    ):
        self._encode = encode
        self._most_bytes = most_bytes
        self._entries = pa.schema(
            {"piece": pa.string(), "packed": pa.binary()}
        ).empty_table()
        self._uses = np.zeros(0, np.int32)

    def encode_lists(self, lists: pa.ListArray) -> pa.Array:
        """Return the concatenated packed token ids for each list of pieces."""
        return encode_distinct_and_concat(lists, self._encode_distinct)

    def _encode_distinct(self, pieces: pa.Array) -> pa.Array:
        pieces = pieces.cast(pa.string())
        piece_indices = pc.index_in(self._entries["piece"], pieces)
        is_hit = piece_indices.is_valid()
        hit_indices = piece_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(pieces)), hit_indices)
        misses = pieces.take(miss_indices)
        encoded = pa.array(
            self._encode(misses.to_numpy(zero_copy_only=False).tolist()), pa.binary()
        )
        packed = pa.concat_arrays(
            [*self._entries["packed"].filter(is_hit).chunks, encoded]
        )

        new_entries = pa.table({"piece": misses, "packed": encoded})
        self._entries = pa.concat_tables([self._entries, new_entries])
        self._uses = np.append(
            self._uses + is_hit.to_numpy(), np.ones(len(misses), np.int32)
        )
        if self._entries.nbytes + self._uses.nbytes > self._most_bytes:
            self._shrink()
        return packed.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _shrink(self) -> None:
        sizes = sum(
            pc.binary_length(column).to_numpy() for column in self._entries.columns
        )
        sort_order = np.argsort(-self._uses, kind="stable")
        keep_mask = np.empty(len(sort_order), bool)
        keep_mask[sort_order] = (
            np.cumsum(sizes[sort_order] + _ENTRY_BYTES) <= 0.75 * self._most_bytes
        )
        self._entries, self._uses = (
            self._entries.filter(keep_mask),
            self._uses[keep_mask],
        )


def encode_distinct_and_concat(
    lists: pa.ListArray, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Apply `encode` to the distinct items in `lists` and concatenate the results per list."""
    items = lists.flatten().dictionary_encode()
    encoded = encode(items.dictionary).take(items.indices)
    return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, encoded), b"")
