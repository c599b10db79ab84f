"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny for a short item in a long document. Items are
therefore partitioned by size, and each partition scans documents in overlapping windows of twice
its size. This converts the containment threshold into a document-independent Jaccard threshold,
which determines the partition's number of hash functions (based on Zhu et al., "LSH Ensemble",
2016). An item that shares any MinHash value with a window is verified against the full document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrays import (
    lengths_to_offsets,
    find_in_sorted,
    mix_hash64,
    concat_ranges,
    row_sums,
    run_slices,
)
from marquee.llm.tables import deduplicate_by_id, sanitize_text
from marquee.llm.tasks import Columns, map_blocks
from marquee.llm.words import TextBatch
from marquee.operators.joins import broadcast_if_small
from marquee.sources.scratch import frees_scratch

_MIN_PARTITION_SIZE = 8


@dataclass(frozen=True)
class _MinHashPartition:
    """Sorted MinHash values and their item indices, for items with up to `size` shingles.

    `present` is a bitmap over the values' low bits that rejects most windows without a search.
    """

    size: int
    hashes: int
    minima: np.ndarray
    items: np.ndarray
    present: np.ndarray

    def matches(self, minhashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position in `minhashes` and the item index of every MinHash match."""
        candidates = np.flatnonzero(
            self.present[minhashes.view(np.int64) & (len(self.present) - 1)]
        )
        starts = np.searchsorted(self.minima, minhashes[candidates])
        counts = np.searchsorted(self.minima, minhashes[candidates], "right") - starts
        return np.repeat(candidates, counts), self.items[concat_ranges(starts, counts)]


class ItemIndex:
    """Index of benchmark items' shingle sets and size-partitioned MinHash values."""

    def __init__(
        self, texts: pa.Array, shingle_words: int, threshold: float, miss_rate: float
    ):
        self._shingle_words = shingle_words
        self._threshold = threshold
        hashes, offsets = self._shingles(texts)
        shingle_sets = [
            np.unique(hashes[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        self._sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        self._starts = lengths_to_offsets(self._sizes)[:-1]
        self._members = np.concatenate([hashes[:0], *shingle_sets])
        size_buckets = 2 ** np.ceil(
            np.log2(np.maximum(self._sizes, _MIN_PARTITION_SIZE))
        ).astype(int)
        self._partitions = [
            self._partition(
                size,
                np.flatnonzero((size_buckets == size) & (self._sizes > 0)),
                miss_rate,
            )
            for size in np.unique(size_buckets[self._sizes > 0]).tolist()
        ]

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index, item index and exact containment of every match."""
        hashes, offsets = self._shingles(texts)
        pairs = np.unique(
            np.concatenate([offsets[:0], *self._candidates(hashes, offsets)])
        )
        doc_indices, item_indices = np.divmod(pairs, max(len(self._sizes), 1))
        containment = np.zeros(len(pairs))
        for group in run_slices(doc_indices):
            doc, (shingles, item_offsets) = doc_indices[group.start], self._sets_of(
                item_indices[group]
            )
            found = (
                find_in_sorted(
                    np.sort(hashes[offsets[doc] : offsets[doc + 1]]), shingles
                )
                >= 0
            )
            containment[group] = row_sums(found, item_offsets) / np.diff(item_offsets)
        is_match = containment >= self._threshold
        return doc_indices[is_match], item_indices[is_match], containment[is_match]

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TextBatch.of(pc.utf8_lower(texts)).letter_runs(digits=True)
        hashes, counts = words.shingles(self._shingle_words)
        return hashes, lengths_to_offsets(counts)

    def _sets_of(self, item_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self._sizes[item_indices]
        return self._members[
            concat_ranges(self._starts[item_indices], sizes)
        ], lengths_to_offsets(sizes)

    def _partition(
        self, size: int, item_indices: np.ndarray, miss_rate: float
    ) -> _MinHashPartition:
        min_size = self._sizes[item_indices].min()
        jaccard = (
            self._threshold * min_size / (2 * size + (1 - self._threshold) * min_size)
        )
        num_hashes = math.ceil(math.log(miss_rate) / math.log1p(-jaccard))
        shingles, offsets = self._sets_of(item_indices)
        minhashes = np.concatenate(
            [
                np.minimum.reduceat(shingles * factor, offsets[:-1])
                for factor in _generate_hash_multipliers(num_hashes)
            ]
        )
        bitmap = np.zeros(2 ** min(len(minhashes).bit_length() + 5, 24), bool)
        bitmap[minhashes.view(np.int64) & (len(bitmap) - 1)] = True
        order = np.argsort(minhashes)
        return _MinHashPartition(
            size,
            num_hashes,
            minhashes[order],
            np.tile(item_indices, num_hashes)[order],
            bitmap,
        )

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidate (document, item) pairs, each encoded as a single integer.

        The batch's shingles are split into tiles, and a window spans two adjacent tiles. MinHash
        values for larger tiles are derived from those of the smallest partition.
        """
        if not self._partitions or not len(hashes):
            return
        min_size = self._partitions[0].size
        max_size = self._partitions[-1].size
        padded = np.pad(hashes, (0, -len(hashes) % max_size + max_size), mode="edge")
        tiled = np.ascontiguousarray(padded.reshape(-1, min_size).T)
        factors = _generate_hash_multipliers(
            max(partition.hashes for partition in self._partitions)
        )
        tiles = np.array([(tiled * factor).min(axis=0) for factor in factors])
        size = min_size
        for partition in self._partitions:
            while size < partition.size:
                tiles = np.minimum(tiles[:, ::2], tiles[:, 1::2])
                size = 2 * size
            windows = np.minimum(
                tiles[: partition.hashes, :-1], tiles[: partition.hashes, 1:]
            )
            positions, item_indices = partition.matches(windows.ravel())
            unique_pairs = np.unique(
                positions % windows.shape[1] * len(self._sizes) + item_indices
            )
            window_indices, item_indices = np.divmod(unique_pairs, len(self._sizes))
            spans = np.minimum(
                [window_indices * size, (window_indices + 2) * size - 1],
                len(hashes) - 1,
            )
            first_docs, last_docs = np.searchsorted(offsets, spans, "right") - 1
            counts = last_docs - first_docs + 1
            yield concat_ranges(first_docs, counts) * len(self._sizes) + np.repeat(
                item_indices, counts
            )


def _generate_hash_multipliers(count: int) -> np.ndarray:
    """Generate odd multipliers, each defining a different permutation of the shingle hashes."""
    return mix_hash64(np.arange(count)) | 1


@frees_scratch
def find_items(
    documents: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
    index_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Return the (`doc_id`, `item_id`) pairs whose `containment` is at least `threshold`.

    Containment is the fraction of the item's distinct shingles found in the document, ignoring
    case and punctuation. `miss_rate` is the false negative rate for a passage at the threshold.
    Items are broadcast in shards of about `index_bytes`. Each shard requires one pass over the
    documents, which are never shuffled.

    Null text or text without words never matches, and an item shorter than one shingle matches
    only a document with the same words. Items are deduplicated and may have a null id. Document
    ids are handled by `deduplicate_by_id`. Other columns are ignored; empty input returns no rows.
    """
    texts = deduplicate_by_id(documents.select("doc_id", sanitize_text()))
    items = items.select("item_id", sanitize_text()).distinct()
    (estimated_bytes,) = items.agg(
        F.zeroifnull(F.sum(F.octet_length("text") + 256))
    ).first()
    num_shards = estimated_bytes // index_bytes + 1

    def search_shard(shard_id: int) -> DataFrame:
        shard = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard_id
        ).toArrow()
        index = ItemIndex(shard["text"], shingle_words, threshold, miss_rate)
        broadcast_index = documents.sparkSession.sparkContext.broadcast(
            (index, shard["item_id"])
        )

        def search_texts(batch: pa.RecordBatch) -> Columns:
            shard_index, item_ids = broadcast_index.value
            doc_indices, item_indices, containment = shard_index.search(batch["text"])
            return (
                batch["doc_id"].take(doc_indices),
                item_ids.take(item_indices),
                containment,
            )

        schema = "doc_id long, item_id long, containment double"
        return map_blocks(texts, search_texts, schema, block_bytes=2**18)

    return reduce(DataFrame.union, map(search_shard, range(num_shards)))


def drop_contaminated(
    documents: DataFrame, items: DataFrame, **options: float
) -> DataFrame:
    """Return the deduplicated documents with no `find_items` match, preserving all columns."""
    contaminated_ids = find_items(documents, items, **options).select("doc_id")
    clean_docs = deduplicate_by_id(documents).join(
        broadcast_if_small(contaminated_ids), "doc_id", "left_anti"
    )
    return clean_docs.to(documents.schema)
