"""Lookup tables too large for a single hash array, stored as a folder of shards."""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from marquee.llm.arrays import approx_argsort, run_slices
from marquee.llm.hash_arrays import HashArray
from marquee.llm.storage import resolve_filesystem

_MAX_MAPPED_FILES = 2**14


def shard_name(table: int, shard: int) -> str:
    return f"{table}-{shard:06d}.arrow"


@dataclass(frozen=True)
class Shards:
    """A shard folder and the (table, shard) pairs stored in it."""

    folder: str
    stored: frozenset[tuple[int, int]]

    @classmethod
    def publish(
        cls, spark: SparkSession, folder: str, stored: Iterable[tuple[int, int]]
    ) -> Shards:
        """Make the shards available to executors.

        A mounted folder is memory-mapped in place; Spark copies any other folder to each executor.
        """
        shards = cls(folder, frozenset(stored))
        if shards.stored and not _is_local_uri(folder):
            spark.sparkContext.addFile(folder, recursive=True)
        return shards

    def lookup(
        self, table: int, shard_ids: np.ndarray, keys: np.ndarray, width: int
    ) -> np.ndarray:
        """Look up the `width` values of each key in its shard, returning zeros for missing keys."""
        order = approx_argsort(shard_ids.view(np.uint64) << 44 | keys >> 20)
        shard_ids, keys = shard_ids[order], keys[order]
        values = np.zeros((width, len(keys)), np.int64)
        for shard_slice in run_slices(shard_ids):
            if (table, shard := int(shard_ids[shard_slice.start])) in self.stored:
                values[:, shard_slice] = _mmap_shard(self.folder, table, shard).lookup(
                    keys[shard_slice]
                )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return values.take(inverse_order, axis=1)


def _is_local_uri(folder: str) -> bool:
    return folder.startswith("file:")


@lru_cache(_MAX_MAPPED_FILES)
def _mmap_shard(folder: str, table: int, shard: int) -> HashArray:
    local_folder = (
        resolve_filesystem(folder)[1]
        if _is_local_uri(folder)
        else SparkFiles.get(os.path.basename(folder))
    )
    return HashArray(os.path.join(local_folder, shard_name(table, shard)))
