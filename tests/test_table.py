"""Tests for stored tables and scratch storage."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from marquee.jobs.schema_sync import upsert_with_schema
from marquee.schemas import INT, LONG, TEXT, build_schema
from marquee.sources.files import Location
from marquee.sources.scratch import (
    materialize,
    get_checkpoint_folder,
    short_lived_scratch,
)
from marquee.sources.table import Partitioning, StoredTable
from tests.compare import assert_same_rows, count_rows_on_disk
from tests.rows import make_df

SCHEMA = build_schema(k=TEXT, year=INT, v=INT)
ROWS = [("a", 2024, 1), (None, 2025, 2), ("c", 2025, 3)]


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(
        spark, str(tmp_path / "table"), SCHEMA, Partitioning("year", "k")
    )
    assert not stored_table.exists()
    assert stored_table.read().dtypes == [
        ("k", "string"),
        ("year", "int"),
        ("v", "int"),
    ]
    stored_table.append(make_df(spark, ROWS, SCHEMA), "first")
    return stored_table


def test_upsert_writes_only_upserted_rows(spark, table):
    folders_before = table.folders()
    snapshot_df = table.read()
    upsert_rows = [(None, 2025, 9), ("d", 2026, 4)]
    table.upsert(make_df(spark, upsert_rows, SCHEMA), ["k"])
    assert_same_rows(table.read(), [ROWS[0], ROWS[2], *upsert_rows])
    assert count_rows_on_disk(table) == len(ROWS) + len(upsert_rows)
    assert table.folders()["2024"] == folders_before["2024"]
    assert_same_rows(snapshot_df, ROWS)
    assert_same_rows(table.upserted_since(1), upsert_rows)
    assert table.upserted_since(0) is None


def test_latest_change_applies_before_and_after_compaction(spark, table):
    change_schema = build_schema(SCHEMA, change=TEXT)
    table.amend(
        make_df(
            spark, [(*ROWS[2], "deleted"), ("a", 2024, 5, "updated")], change_schema
        ),
        ["k"],
    )
    table.amend(
        make_df(
            spark, [("c", 2025, 0, "inserted"), (*ROWS[0], "deleted")], change_schema
        ),
        ["k"],
    )
    edition_before = table.edition
    expected = [ROWS[1], ("c", 2025, 0)]
    assert_same_rows(table.read(), expected)
    assert table.compact(2**20) == ["2024", "2025"]
    assert_same_rows(table.read(), expected)
    assert (list(table.folders()), table.edition) == (["2025"], edition_before)


def test_external_files_are_filtered_until_compaction_partitions_them(spark, tmp_path):
    make_df(spark, ROWS, SCHEMA).write.parquet(str(tmp_path / "foreign"))
    table = StoredTable(
        spark, str(tmp_path / "table"), SCHEMA, Partitioning("year", "k")
    )
    table.create(existing_rows=str(tmp_path / "foreign"))
    assert_same_rows(table.read(["2024"]), ROWS[:1])
    assert table.compact(2**20) == ["2024", "2025"]
    assert table.retire() == []
    assert_same_rows(table.read(), spark.read.parquet(str(tmp_path / "foreign")))


def test_named_batch_writes_are_idempotent(spark, table):
    table.append(make_df(spark, ROWS, SCHEMA), "first")
    table.replace(table.read().limit(0), "first")
    assert_same_rows(table.read(), ROWS)


def test_failed_or_interrupted_write_leaves_table_unchanged(table, stopped_before):
    failing_col = F.when(F.col("v") == 3, F.raise_error("lost")).otherwise(F.col("v"))
    with pytest.raises(Exception, match="lost"):
        table.replace(table.read().withColumn("v", failing_col))
    with stopped_before(table):
        table.append(table.read())
    assert_same_rows(table.read(), ROWS)


def test_task_retry_does_not_duplicate_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    source_df = spark.range(1000, numPartitions=3)
    flaky_df = source_df.mapInArrow(fail_first_attempt, source_df.schema)
    stored_table = StoredTable(spark, str(tmp_path / "numbers"), build_schema(id=LONG))
    stored_table.append(flaky_df)
    assert_same_rows(stored_table.read(), source_df)
    assert_same_rows(materialize(flaky_df), source_df)


def test_warehouse_bootstrap_fails_on_missing_folder(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        warehouse.adopt(str(tmp_path / "nowhere"))


def test_incremental_read_returns_batches_missing_downstream(spark, tmp_path, table):
    downstream_table = StoredTable(spark, str(tmp_path / "follower"), SCHEMA)
    downstream_table.append(table.read(), "first")
    new_rows = [("x", 2020, 0), ("y", 2021, 0)]
    for row in new_rows:
        table.append(make_df(spark, [row], SCHEMA), row[0])
    assert [name for name, _ in table.batches_missing_in(downstream_table)] == [
        "x",
        "y",
    ]
    assert_same_rows(table.rows_since(downstream_table), new_rows)


def test_second_writer_cannot_publish_the_same_version(spark, tmp_path):
    version_file = Location(spark, str(tmp_path / "1.json"))
    version_file.publish_text("mine")
    with pytest.raises(FileExistsError):
        version_file.publish_text("theirs")
    assert version_file.read_text() == "mine"


def test_schema_sync_adds_and_drops_columns(spark, table):
    batch_df = make_df(
        spark,
        [("c", 2025, None), ("d", 2025, "new")],
        "k string, year int, note string",
    )
    assert upsert_with_schema(batch_df, table, ["k"]) == (["note"], ["v"])
    assert_same_rows(
        table.read(),
        [("a", 2024, None), (None, 2025, None), ("c", 2025, None), ("d", 2025, "new")],
    )


def test_scratch_scope_uses_checkpoint_folder_and_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        scoped_file = Location(spark, materialize(outer_df).inputFiles()[0])
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert scoped_file.uri().startswith(
        Location(spark, get_checkpoint_folder(spark)).uri()
    )
    assert outer_df.count() == 3
