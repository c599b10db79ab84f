"""Byte pair encoding (BPE) merges in rank order, using a hierarchical-bitmap priority queue.

The tokens of a pre-token form a linked list over its byte positions. Each mergeable pair is queued
in the bucket for its rank, and a two-level bitmap tracks the active buckets, so two find-first-set
operations give the next rank. Deletion is lazy: a merge removes nothing from the queue, and stale
entries are skipped when reached. No step rescans the pre-token, so a megabyte-long one costs about
as much per byte as an ordinary word. Short pre-tokens are batched into one queue.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from marquee.llm.arrays import lengths_to_offsets, run_slices, slices_by_weight

_NO_RANK = 2**30 - 1
_QUEUE_BYTES = 2**17


class RankQueue(dict[int, list[int]]):
    """A bucket queue of positions keyed by rank. Accessing a missing rank creates its bucket."""

    def __init__(self) -> None:
        super().__init__()
        self._root = 0
        self._leaves: dict[int, int] = defaultdict(int)
        self._begun: dict[int, Iterator[int]] = {}

    def __missing__(self, rank: int) -> list[int]:
        self._leaves[rank >> 8] |= 1 << (rank & 255)
        self._root |= 1 << (rank >> 8)
        return self.setdefault(rank, [])

    def lowest(self) -> tuple[int, Iterator[int]]:
        """Return the lowest active rank and its unconsumed positions, in ascending order."""
        leaf_index = (self._root & -self._root).bit_length() - 1
        leaf = self._leaves[leaf_index]
        rank = (leaf_index << 8) + (leaf & -leaf).bit_length() - 1
        if rank not in self._begun:
            self._begun[rank] = iter(sorted(self[rank]))
        return rank, self._begun[rank]

    def close(self, rank: int) -> None:
        del self[rank], self._begun[rank]
        self._leaves[rank >> 8] ^= 1 << (rank & 255)
        if not self._leaves[rank >> 8]:
            self._root ^= 1 << (rank >> 8)


class PairMerger:
    """A BPE encoder for a vocabulary whose merge ranks are also its token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_ranks, self._pair_ranks = (
            np.array(
                [ranks.get(n.to_bytes(size), _NO_RANK) for n in range(256**size)],
                np.int32,
            )
            for size in (1, 2)
        )

    def encode(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Return each pre-token's token ids, packed as little-endian unsigned 32-bit integers.

        A pre-token in the vocabulary maps directly to its id. Otherwise, the lowest-ranked pair is
        merged repeatedly, leftmost first, until no mergeable pair remains.
        """
        oov_pieces = [piece for piece in pieces if piece not in self._ranks]
        batches = slices_by_weight(np.array(list(map(len, oov_pieces))), _QUEUE_BYTES)
        merged = (
            packed for batch in batches for packed in self._merge(oov_pieces[batch])
        )
        ranks = map(self._ranks.get, pieces)
        return [
            next(merged) if rank is None else rank.to_bytes(4, "little")
            for rank in ranks
        ]

    def _merge(self, pieces: Sequence[bytes]) -> list[bytes]:
        content = b"".join(pieces)
        offsets = lengths_to_offsets(list(map(len, pieces)))
        data = np.frombuffer(content, np.uint8).astype(np.int32)
        ids = self._byte_ranks[data]
        pair_ranks = self._pair_ranks[data << 8 | np.roll(data, -1)]
        prev_pos = np.arange(-1, len(data), dtype=np.int32)
        next_pos = prev_pos + 2
        prev_pos[offsets] = -1
        pair_ranks[prev_pos[1:] < 0] = _NO_RANK

        queue = RankQueue()
        positions = np.flatnonzero(pair_ranks != _NO_RANK)
        ranks, positions = np.divmod(
            np.sort(pair_ranks[positions].astype(np.int64) << 32 | positions), 2**32
        )
        for run in run_slices(ranks):
            queue[int(ranks[run.start])].extend(positions[run].tolist())
        self._drain(
            queue, content, *map(memoryview, (ids, pair_ranks, prev_pos, next_pos))
        )

        starts = np.flatnonzero(pair_ranks >= 0)
        packed = ids[starts].astype("<u4").tobytes()
        splits = 4 * np.searchsorted(starts, offsets)
        return [packed[start:end] for start, end in pairwise(splits.tolist())]

    def _drain(
        self,
        queue: RankQueue,
        content: bytes,
        ids: memoryview,
        pair_ranks: memoryview,
        prev_pos: memoryview,
        next_pos: memoryview,
    ) -> None:
        """Apply merges until the queue is empty.

        At a token's first byte, `pair_ranks` holds the rank of its pair with the next token; at
        its other bytes, the value is negative. `prev_pos` is negative at the start of a pre-token.
        New pairs are longer than the one just merged, so none is added to a partially consumed
        bucket. A new pair with a lower rank preempts the current bucket.
        """
        get_rank = self._ranks.get
        while queue:
            rank, positions = queue.lowest()
            for left in positions:
                if pair_ranks[left] != rank:
                    continue
                right, start = next_pos[left], prev_pos[left]
                end = next_pos[left] = next_pos[right]
                ids[left], pair_ranks[right] = rank, -1
                next_rank = prev_rank = _NO_RANK
                if prev_pos[end] >= 0:
                    prev_pos[end] = left
                    next_rank = pair_ranks[left] = get_rank(
                        content[left : next_pos[end]], _NO_RANK
                    )
                    if next_rank != _NO_RANK:
                        queue[next_rank].append(left)
                if start >= 0:
                    prev_rank = pair_ranks[start] = get_rank(
                        content[start:end], _NO_RANK
                    )
                    if prev_rank != _NO_RANK:
                        queue[prev_rank].append(start)
                if next_rank < rank or prev_rank < rank:
                    break
            else:
                queue.close(rank)
