"""Versioned Parquet tables with atomic commits.

Spark writes every change to a new folder. A small version file then lists the folders that make
up the table, so partial writes are never visible and a DataFrame keeps reading the snapshot it was
created from. A keyed update stores only the changed rows, as a delta (an *amendment*) that is
merged on read until `compact` rewrites the partition. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import asdict, dataclass, field
from itertools import chain, takewhile
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.operators.columns import align_to_schema
from marquee.operators.keyed import latest
from marquee.operators.layout import sort_for_compression
from marquee.operators.sieve import bloom_anti_join
from marquee.schemas import LONG, TEXT, build_schema
from marquee.sources.files import Location, OwnedFolderRegistry

logger = logging.getLogger(__name__)

# Most of the data is hex keys and digits, which Spark's default codec compresses poorly.
CODEC = "zstd"

_UNPARTITIONED = "all"
_WRITE_PREFIX = "write="
_AMENDMENT_SCHEMA = build_schema(change=TEXT, amended_in=LONG)

_owned_folders = OwnedFolderRegistry()


@dataclass(frozen=True)
class Partitioning:
    """A low-cardinality, non-null partition column and an optional expression to derive it.

    Files are sorted by `clustered_by`, so filters on that column can skip most Parquet pages.
    Rows that share an `alike_by` value repeat most other values too, so they are sorted together
    to improve shuffle compression.
    """

    column: str
    clustered_by: str
    derive: Callable[[], Column] | None = None
    alike_by: str | None = None


class SchemaChange(NamedTuple):
    added: list[str]
    vanished: list[str]


@dataclass
class _Version:
    schema: dict
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, list[str]] = field(default_factory=dict)
    amendments: dict[str, list[str]] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    last_plain_write: int = 0
    upkeep_writes: int = 0


class StoredTable:
    """A versioned table at `path`. It is empty, with the declared `schema`, until first written.

    Every write aligns the table to the declared schema. Write methods take an optional `batch_id`
    and skip batches that are already committed, which makes retries idempotent. Pass `dealt=True`
    to skip the shuffle when the input is already distributed by the partition column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partitioning = partitioning
        self._newest = 0, json.dumps({"schema": schema.jsonValue()})

    @property
    def version(self) -> int:
        """The current version number, incremented by every commit."""
        return self._current().number

    @property
    def edition(self) -> int:
        """Like `version`, but excluding maintenance commits, which do not change the data."""
        version = self._current()
        return version.number - version.upkeep_writes

    def exists(self) -> bool:
        return self.version > 0

    def folders(self) -> dict[str, list[str]]:
        """Return the current base and delta folders, keyed by partition value."""
        version, folders = self._current(), {}
        for partition, names in chain(
            version.folders.items(), version.amendments.items()
        ):
            folders.setdefault(partition, []).extend(map(self._resolve, names))
        return folders

    def file_sizes(self) -> dict[str, list[int]]:
        """Return the size in bytes of each current data file, keyed by partition value."""
        return {
            partition: [
                size
                for path in paths
                for size in Location(self.spark, path).file_sizes()
            ]
            for partition, paths in self.folders().items()
        }

    def stored_rows(self) -> int:
        """Count the rows in the current base and delta files, reading only the Parquet footers."""
        version = self._current()
        folders = chain(*version.folders.values(), *version.amendments.values())
        return self._scan(version, list(folders)).count()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the given partitions."""
        version = self._current()
        selected = (
            version.folders | version.amendments if partitions is None else partitions
        )
        with_deltas = [p for p in selected if p in version.amendments]
        df = self._scan(
            version,
            _get_entry_folders(
                version.folders, [p for p in selected if p not in with_deltas]
            ),
        )
        if (
            self.partitioning
            and _UNPARTITIONED in version.folders
            and _UNPARTITIONED not in selected
        ):
            is_selected = F.col(self.partitioning.column).isin(list(selected))
            df = df.union(
                self._scan(version, version.folders[_UNPARTITIONED]).filter(is_selected)
            )
        if not with_deltas:
            return df
        base_df = self._scan(version, _get_entry_folders(version.folders, with_deltas))
        unchanged_df = bloom_anti_join(
            base_df,
            self._scan(version, _get_entry_folders(version.amendments, with_deltas)),
            version.key,
        )
        upserted_df = self._changes(version, with_deltas).filter(
            F.col("change") != "deleted"
        )
        return df.union(unchanged_df).union(upserted_df.select(df.columns))

    def upserted_since(self, since_version: int) -> DataFrame | None:
        """Return rows upserted after `since_version`, or None if deltas do not cover that range."""
        version = self._current()
        if version.last_plain_write > since_version:
            return None
        changes_df = self._changes(version, version.amendments).filter(
            F.col("amended_in") > since_version
        )
        return changes_df.filter(F.col("change") != "deleted").drop(
            *_AMENDMENT_SCHEMA.names
        )

    def batches(self) -> list[str]:
        """Return the retained IDs of committed batches, oldest first."""
        return list(self._current().batches)

    def has_batch(self, batch_id: str | None) -> bool:
        return batch_id in self.batches()

    def read_batch(self, *batch_ids: str) -> DataFrame:
        """Read the rows written by the given batches."""
        version = self._current()
        return self._scan(version, _get_entry_folders(version.batches, batch_ids))

    def batches_missing_in(
        self, downstream: StoredTable, prefix: str = ""
    ) -> Iterator[tuple[str, DataFrame]]:
        """Yield the ID and rows of each batch not yet committed to `downstream`, oldest first.

        A job that updates several tables commits to one first and propagates its batches to the
        others, so the next run can finish the work of an interrupted one.
        """
        committed = set(downstream.batches())
        for batch_id in self.batches():
            if batch_id.startswith(prefix) and batch_id not in committed:
                yield batch_id, self.read_batch(batch_id)

    def batches_since(self, downstream: StoredTable) -> list[str]:
        """Return the IDs of all batches after the last one committed to `downstream`."""
        committed = set(downstream.batches())
        return list(
            takewhile(
                lambda batch_id: batch_id not in committed, reversed(self.batches())
            )
        )

    def rows_since(self, downstream: StoredTable) -> DataFrame:
        return self.read_batch(*self.batches_since(downstream))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of `df`, sorted."""
        partition_col = F.col(self.partitioning.column).cast("string")
        return sorted(
            row[0]
            for row in self._derive(df).select(partition_col).distinct().collect()
        )

    def around(self, df: DataFrame) -> DataFrame:
        """Read the partitions that overlap with `df`, which should already be materialized."""
        return self.read(
            self.partitions_of(df) if self.folders().keys() - {_UNPARTITIONED} else None
        )

    def create(self, existing_rows: str | None = None) -> None:
        """Create the table if it does not exist, optionally registering Parquet files in place.

        The files at `existing_rows` remain unpartitioned until `compact` repartitions their rows.
        """
        version = self._current()
        if version.number > 0:
            return
        if existing_rows:
            version.folders = {
                _UNPARTITIONED: [Location(self.spark, existing_rows).uri()]
            }
        version.last_plain_write = 1
        self._publish(version)

    def schema_change(self) -> SchemaChange:
        """Compare the declared schema with the stored schema by column name."""
        stored_columns = StructType.fromJson(self._current().schema).names
        return SchemaChange(
            added=[name for name in self.schema.names if name not in stored_columns],
            vanished=[name for name in stored_columns if name not in self.schema.names],
        )

    def sync_schema(self) -> SchemaChange:
        """Rewrite the table if its columns differ from the declared ones. New columns are null."""
        change = self.schema_change()
        if any(change):
            logger.info("%s gains columns %s and loses %s", self.path, *change)
            self.replace(
                align_to_schema(self.read(), self.schema),
                dealt=_UNPARTITIONED not in self.folders(),
            )
        return change

    def append(
        self, df: DataFrame, batch_id: str | None = None, dealt: bool = False
    ) -> None:
        self.sync_schema()
        self._write(df, (), batch_id, dealt=dealt)

    def replace(
        self, df: DataFrame, batch_id: str | None = None, dealt: bool = False
    ) -> None:
        self._write(df, self.folders(), batch_id, dealt=dealt)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: str | None = None,
    ) -> None:
        """Overwrite the table with the result of applying `merge_fn` to its rows and `df`."""
        self.replace(merge_fn(align_to_schema(self.read(), self.schema), df), batch_id)

    def upsert(
        self, df: DataFrame, key: Sequence[str], batch_id: str | None = None
    ) -> None:
        """Update the rows that match `df` on `key` and insert the remaining rows of `df`."""
        self.amend(df.withColumn("change", F.lit("updated")), key, batch_id)

    def amend(
        self, changes_df: DataFrame, key: Sequence[str], batch_id: str | None = None
    ) -> None:
        """Write the output of `diff_by_key` as a delta. The key must determine the partition."""
        if not self.folders():
            self.append(changes_df.filter(F.col("change") != "deleted"), batch_id)
        elif not self.has_batch(batch_id):
            self.sync_schema()
            version = self._current()
            delta_df = changes_df.withColumn("amended_in", F.lit(version.number + 1))
            new_folders = self._write_folder(
                delta_df, build_schema(self.schema, _AMENDMENT_SCHEMA)
            )
            version.key = list(key)
            self._record(version, version.amendments, new_folders, batch_id)

    def compact(self, target_file_bytes: int) -> list[str]:
        """Rewrite partitions that have deltas or too many small files, and return their values.

        A table with an outdated schema is skipped and left for its next writer to migrate.
        """
        if any(self.schema_change()):
            return []
        version = self._current()
        file_sizes = self.file_sizes()
        if self.partitioning and _UNPARTITIONED in file_sizes:
            self.replace(self.read())
            return sorted({*self.folders(), *self.compact(target_file_bytes)})
        target_counts = {
            p: sum(sizes) // target_file_bytes + 1 for p, sizes in file_sizes.items()
        }

        def is_fragmented(partition: str) -> bool:
            is_single_large_write = (
                len(version.folders[partition]) == 1 and target_counts[partition] > 1
            )
            return (
                len(file_sizes[partition]) > target_counts[partition]
                and not is_single_large_write
            )

        to_compact = sorted(
            p for p in file_sizes if p in version.amendments or is_fragmented(p)
        )
        if to_compact:
            self._write(
                self.read(to_compact),
                to_compact,
                None,
                {p: target_counts[p] for p in to_compact},
            )
            # Compacted data may compress better and now fit in a single file.
            self.compact(target_file_bytes)
        return to_compact

    def forget_batches(
        self, keep_data: Collection[str], keep_ids: Collection[str]
    ) -> None:
        """Prune the batch history, keeping `keep_data` readable and `keep_ids` as IDs only."""
        version = self._current()
        retained = {
            batch_id: folders if batch_id in keep_data else []
            for batch_id, folders in version.batches.items()
            if batch_id in keep_data or batch_id in keep_ids
        }
        if retained != version.batches:
            version.batches = retained
            version.upkeep_writes += 1
            self._publish(version)

    def retire(self) -> list[str]:
        """Delete the unreferenced folders written by this application and return the rest.

        The rest are left to a retention job, which knows how long old versions may still be read.
        """
        batch_folders = chain.from_iterable(self._current().batches.values())
        in_use = {
            *chain.from_iterable(self.folders().values()),
            *map(self._resolve, batch_folders),
        }
        pattern = (
            f"{_WRITE_PREFIX}*/{self.partitioning.column}=*"
            if self.partitioning
            else f"{_WRITE_PREFIX}*"
        )
        existing = map(self._resolve, Location(self.spark, self.path).matches(pattern))
        return _owned_folders.remove(
            self.spark, [path for path in existing if path not in in_use]
        )

    def _version_file(self, number: int) -> Location:
        return Location(self.spark, f"{self.path}/_versions/{number:012d}.json")

    def _current(self) -> _Version:
        """Load the latest version. Numbers are contiguous, so no directory listing is needed."""
        cached_number, version_json = self._newest
        number, step = cached_number, 1
        while step:
            if self._version_file(number + step).exists():
                number, step = number + step, 2 * step
            else:
                step //= 2
        if number > cached_number:
            version_json = self._version_file(number).read_text()
            self._newest = number, version_json
        return _Version(**json.loads(version_json))

    def _publish(self, version: _Version) -> None:
        version.number += 1
        self._version_file(version.number).publish_text(json.dumps(asdict(version)))

    def _resolve(self, folder: str) -> str:
        return f"{self.path}/{folder}" if folder.startswith(_WRITE_PREFIX) else folder

    def _derive(self, df: DataFrame) -> DataFrame:
        if self.partitioning and self.partitioning.derive:
            return df.withColumn(self.partitioning.column, self.partitioning.derive())
        return df

    def _scan(
        self, version: _Version, folders: Sequence[str], *extra_schemas: StructType
    ) -> DataFrame:
        schema = build_schema(StructType.fromJson(version.schema), *extra_schemas)
        managed_paths = [
            self._resolve(name) for name in folders if name.startswith(_WRITE_PREFIX)
        ]
        external_paths = [
            name for name in folders if not name.startswith(_WRITE_PREFIX)
        ]
        dfs = []
        if managed_paths:
            options = {"basePath": self.path} if self.partitioning else {}
            dfs.append(
                self.spark.read.schema(schema)
                .options(**options)
                .parquet(*managed_paths)
            )
        if external_paths:
            dfs.append(
                self._derive(self.spark.read.schema(schema).parquet(*external_paths))
            )
        if not dfs:
            dfs.append(align_to_schema(self.spark.range(1).select(), schema).limit(0))
        first_df, *other_dfs = (df.select(schema.names) for df in dfs)
        return first_df.union(*other_dfs) if other_dfs else first_df

    def _changes(self, version: _Version, partitions: Collection[str]) -> DataFrame:
        """Return the latest delta record for each key."""
        changes_df = self._scan(
            version,
            _get_entry_folders(version.amendments, partitions),
            _AMENDMENT_SCHEMA,
        )
        needs_dedup = any(
            len(version.amendments[partition]) > 1 for partition in partitions
        )
        return (
            latest(changes_df, version.key, ["amended_in"])
            if needs_dedup
            else changes_df
        )

    def _write(
        self,
        df: DataFrame,
        overwrite_partitions: Collection[str],
        batch_id: str | None,
        file_counts: dict[str, int] | None = None,
        dealt: bool = False,
    ) -> None:
        version = self._current()
        if batch_id in version.batches:
            return
        new_folders = self._write_folder(df, self.schema, file_counts, dealt)
        for partition in overwrite_partitions:
            version.folders.pop(partition, None)
            version.amendments.pop(partition, None)
        version.schema, version.last_plain_write = (
            self.schema.jsonValue(),
            version.number + 1,
        )
        version.upkeep_writes += file_counts is not None
        self._record(version, version.folders, new_folders, batch_id)

    def _record(
        self,
        version: _Version,
        manifest: dict[str, list[str]],
        new_folders: dict[str, str],
        batch_id: str | None,
    ) -> None:
        for partition, folder in new_folders.items():
            manifest.setdefault(partition, []).append(folder)
        if batch_id:
            version.batches[batch_id] = list(new_folders.values())
        self._publish(version)

    def _write_folder(
        self,
        df: DataFrame,
        schema: StructType,
        file_counts: dict[str, int] | None = None,
        dealt: bool = False,
    ) -> dict[str, str]:
        """Write `df` to a new folder and return the relative path of each partition."""
        folder = f"{_WRITE_PREFIX}w{uuid4().hex}"
        df = self._derive(df).select(schema.names).to(schema)
        if self.partitioning:
            column = self.partitioning.column
            partitioned_df = (
                df
                if dealt
                else _repartition_for_write(df, self.partitioning, file_counts)
            )
            sorted_df = partitioned_df.sortWithinPartitions(
                column, self.partitioning.clustered_by
            )
            sorted_df.write.partitionBy(column).parquet(
                self._resolve(folder), compression=CODEC
            )
            names = Location(self.spark, self._resolve(folder)).matches(f"{column}=*")
            new_folders = {
                name.removeprefix(f"{column}="): f"{folder}/{name}" for name in names
            }
        else:
            partitioned_df = (
                df.repartition(file_counts[_UNPARTITIONED]) if file_counts else df
            )
            partitioned_df.write.parquet(self._resolve(folder), compression=CODEC)
            new_folders = {_UNPARTITIONED: folder}
        _owned_folders.add(map(self._resolve, new_folders.values()))
        return new_folders


def _get_entry_folders(
    manifest: dict[str, list[str]], entries: Collection[str]
) -> list[str]:
    return [folder for entry in entries for folder in manifest.get(entry, [])]


def _repartition_for_write(
    df: DataFrame, partitioning: Partitioning, file_counts: dict[str, int] | None
) -> DataFrame:
    """Scale write tasks to partition size, using `file_counts` or else a rebalance hint."""
    column = partitioning.column
    if partitioning.alike_by:
        df = sort_for_compression(df, partitioning.alike_by)
    if not file_counts:
        return df.hint("rebalance", column)
    file_count_map = F.create_map(*map(F.lit, chain.from_iterable(file_counts.items())))
    salt = F.pmod(F.xxhash64(*df.columns), file_count_map[F.col(column).cast("string")])
    return df.repartition(sum(file_counts.values()), F.col(column), salt)
