"""Scalability tests: job cost scales with the changed data, and full-table shuffles are minimized."""

import pytest
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.dates import instant
from marquee.jobs import queries, staging
from marquee.operators.columns import align_to_schema
from marquee.operators.sieve import bloom_semi_join
from marquee.plans.daily import daily_fact
from marquee.plans.dimensions import build_distributor_dimension
from marquee.plans.models import Models
from marquee.plans.staging import stage
from marquee.plans.weekly import movie_weeks, weekly_fact, weekly_rollup
from marquee.quality.checks import Check, find_failing_rows
from marquee.quality.raw_audit import find_duplicate_keys
from marquee.sources.csv_files import unpack_to_landing, read_line_stream
from marquee.sources.landing import (
    FILES_PER_BATCH,
    compute_files_per_batch,
    write_landing,
    read_landing_stream,
)
from marquee.sources.scratch import materialize
from marquee.sources.warehouse import with_load_timestamp
from marquee.streaming import files, revenue
from marquee.streaming.queries import stream_landing_files
from tests.compare import assert_matches_statement, assert_same_rows, collect_rows
from tests.rows import RUN_TIME, day, make_df, write_data_folder
from tests.work import measured


@pytest.fixture
def measure(spark, configure, tmp_path_factory):
    """Collect Spark metrics for a block, with auto-broadcast joins disabled to mimic large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return lambda: measured(spark, tmp_path_factory.mktemp("events"))


@pytest.fixture(scope="module")
def history(spark):
    """Synthetic raw rows in load order: 1,000 releases per day for 40 days."""
    release = (F.col("id") % 1000).cast("string")
    day_offset = (F.col("id") / 1000).cast("int")
    raw_df = spark.range(40_000).select(
        F.md5(release).alias("id"),
        F.date_add(F.lit(day("2025-01-10")), day_offset).alias("revenue_date"),
        F.concat(F.lit("film "), release).alias("title"),
        (F.pmod(F.hash("id"), 5000) + 1).alias("revenue"),
        F.lit(10).alias("theaters"),
        F.concat(F.lit("House "), release).alias("distributor"),
        instant(RUN_TIME).alias("ingestion_timestamp"),
    )
    return materialize(align_to_schema(raw_df, schemas.RAW_REVENUES))


def test_files_per_batch_depends_on_total_bytes():
    assert compute_files_per_batch(90_000, 3, total_bytes=90_000 * 3000) == 30_000
    assert (
        compute_files_per_batch(90_000, 3, total_bytes=90_000 * 2**20)
        == FILES_PER_BATCH
    )
    assert compute_files_per_batch(90_000, 3) == FILES_PER_BATCH
    assert compute_files_per_batch(
        10**9, 3, total_bytes=0
    ) == compute_files_per_batch(10**8, 3, total_bytes=0)


def test_small_files_do_not_create_one_task_per_file(spark, tmp_path, measure):
    session = spark.newSession()
    session.conf.unset("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    archive_rows = [
        (f"{n}.csv", RUN_TIME, f"id,date\n{n},2025-01-01") for n in range(400)
    ]
    folder = write_data_folder(tmp_path, landing_files=archive_rows)
    with measure() as metrics:
        assert stream_landing_files(session, folder, batches=1).count() == 400
    assert metrics["tasks"] < 150


@pytest.fixture
def many_keys(monkeypatch):
    """Treat any set of keys as too large to broadcast."""
    monkeypatch.setattr("marquee.operators.sieve.FEW_KEYS", 0)


def test_bloom_semi_join_is_exact_and_filters_before_shuffle(spark, measure, many_keys):
    source_df = spark.range(50_000).select(F.nullif("id", F.lit(0)).alias("k"), "id")
    keys_df = spark.range(0, 60_000, 100).select(
        F.nullif("id", F.lit(0)).cast("int").alias("k")
    )
    with measure() as metrics:
        matched_df = bloom_semi_join(source_df, keys_df.union(keys_df), ["k"])
        assert_same_rows(matched_df, [(n, n) for n in range(100, 50_000, 100)])
    assert metrics["rows_shuffled"] < 5000


def test_file_batch_does_not_collect_or_shuffle_full_manifest(
    spark, warehouse, tmp_path_factory
):
    landing_dir = str(tmp_path_factory.mktemp("landing"))
    archive_df = make_df(
        spark, [("a.csv", RUN_TIME, "id,date\na,2025-01-01")], schemas.LANDING_FILES
    )
    unpack_to_landing(archive_df, landing_dir)
    file_name = F.sha2(F.col("id").cast("string"), 256)
    manifest_columns = {
        "file_name": file_name,
        "landed_at": instant(RUN_TIME),
        "stored_as": file_name,
    }
    manifest_df = spark.range(30_000).withColumns(manifest_columns).drop("id")
    manifest_df.write.parquet(f"{landing_dir}/_manifest", "append")
    with measured(spark, tmp_path_factory.mktemp("events")) as metrics:
        files.load_files_into_raw(
            read_line_stream(spark, landing_dir), warehouse
        ).awaitTermination()
    assert metrics["bytes_collected"] + metrics["bytes_shuffled"] < 1_000_000
    assert_same_rows(
        warehouse.raw_revenues.read().select("file_name", "id"), [("a.csv", "a")]
    )


@pytest.fixture(scope="module")
def restated(history):
    """Restated revenue for every day of two releases, one with a matching movie and one without."""
    overrides = {
        "revenue": F.lit("7777"),
        "ingestion_timestamp": instant(RUN_TIME.replace(hour=2)),
    }
    return materialize(
        history.filter("title IN ('film 5', 'film 950')").withColumns(overrides)
    )


def test_amendments_are_applied_without_shuffling_the_table(
    spark, warehouse, measure, many_keys
):
    base_df = spark.range(50_000).select(
        F.nullif("id", F.lit(0)).alias("k"), F.lit(1).alias("v")
    )
    table = warehouse.table(
        "numbers", schemas.build_schema(k=schemas.LONG, v=schemas.INT)
    )
    table.append(base_df)
    changes_df = base_df.filter("k IS NULL OR k < 200").withColumn("v", F.lit(2))
    table.amend(
        changes_df.withColumn("change", F.expr("if(k >= 100, 'deleted', 'updated')")),
        ["k"],
    )
    expected = [(n or None, 2) for n in range(100)] + [
        (n, 1) for n in range(200, 50_000)
    ]
    with measure() as metrics:
        assert_same_rows(table.read(), expected)
    assert metrics["rows_shuffled"] < 5000


def test_staging_shuffles_once_and_writes_few_files(
    warehouse, history, measure, monkeypatch
):
    monkeypatch.setattr("marquee.operators.layout.ROWS_PER_TASK", 8000)
    with measure() as metrics:
        staging.rebuild_staging(history, warehouse, RUN_TIME)
    assert metrics["rows_shuffled"] < 1.2 * history.count()
    assert sum(map(len, warehouse.stage_revenue.file_sizes().values())) == 5 + 1
    expected_df = stage(history)
    assert_same_rows(
        warehouse.stage_revenue.read().select(expected_df.columns), expected_df
    )


def test_staging_deduplicates_hot_key_before_shuffle(spark, warehouse, measure):
    duplicates_df = spark.range(150_000).selectExpr(
        "'a' id", "'2025-01-01' revenue_date", "id theaters"
    )
    with measure() as metrics:
        staging.rebuild_staging(
            align_to_schema(duplicates_df, schemas.RAW_REVENUES), warehouse, RUN_TIME
        )
    assert metrics["rows_shuffled"] < 100
    assert_same_rows(
        warehouse.stage_revenue.read().select("id", "theaters"), [("a", 99_999)]
    )


def test_schema_evolution_does_not_shuffle(warehouse, history, measure):
    table = warehouse.raw_revenues
    old_schema = schemas.build_schema(schemas.RAW_REVENUES, revenue_month=schemas.TEXT)
    warehouse.table("raw_revenues", old_schema, table.partitioning).append(history)
    with measure() as metrics:
        assert table.sync_schema().added == ["source_table", "file_name"]
    assert metrics["rows_shuffled"] == 0
    assert_same_rows(table.read().select(history.columns), history)


@pytest.fixture
def backlog(spark, history, restated, tmp_path, measure, monkeypatch, stopped_before):
    """Return a function that streams half of `history`, a few restatements, then all of `history`.

    The last batch is interrupted before the write to `target_table`, then retried. The function
    returns the number of rows shuffled per input row of that batch.
    """
    monkeypatch.setattr("marquee.jobs.staging.BULK_ROWS", 1000)

    def run_backlog(start_query, target_table):
        def process_available():
            start_query(
                read_landing_stream(spark, landing_dir, history.schema, "parquet")
            ).awaitTermination()

        landing_dir = str(tmp_path / "landing")
        for batch_df in (history.filter("revenue_date < '2025-01-30'"), restated):
            write_landing(batch_df, landing_dir, "parquet")
            process_available()
        write_landing(history, landing_dir, "parquet")
        with measure() as metrics:
            with stopped_before(target_table):
                process_available()
            process_available()
        return metrics["rows_shuffled"] / history.count()

    return run_backlog


def test_movie_weeks_backlog_is_merged_in_bulk(warehouse, history, restated, backlog):
    movies_df = materialize(
        history.selectExpr("id AS imdb_id", "title AS clean_title").distinct()
    )
    table = warehouse.movie_weeks
    assert (
        backlog(
            lambda stream_df: revenue.maintain_movie_weeks(
                stream_df, movies_df, warehouse
            ),
            table,
        )
        < 3.5
    )
    expected_df = movie_weeks(stage(history.union(restated)), movies_df)
    assert_same_rows(table.read().select(expected_df.columns), expected_df)


def test_distributor_totals_backlog_is_merged_in_bulk(
    warehouse, history, restated, backlog
):
    table = warehouse.dim_distributors
    assert (
        backlog(
            lambda stream_df: revenue.keep_distributor_totals(stream_df, warehouse),
            table,
        )
        < 3
    )
    expected_df = build_distributor_dimension(stage(history.union(restated)))
    assert_same_rows(table.read().select(expected_df.columns), expected_df)


def test_backlog_is_staged_in_bulk_and_preserves_rows_not_superseded(
    warehouse, history, restated, backlog
):
    table = warehouse.stage_revenue
    assert (
        backlog(lambda stream_df: revenue.keep_staging(stream_df, warehouse), table)
        < 3.5
    )
    expected_df = stage(history.union(restated))
    assert_same_rows(table.read().select(expected_df.columns), expected_df)
    load_counts_df = table.read().groupBy("loaded_at").count().drop("loaded_at")
    assert_same_rows(load_counts_df, [(19_960,), (80,), (19_960,)])


def test_unique_check_compares_only_candidate_duplicates(spark, measure):
    key = F.when(F.col("id") < 40_050, F.md5((F.col("id") % 40_000).cast("string")))
    df = spark.range(40_060).withColumn("key", key)
    with measure() as metrics:
        failing_df = find_failing_rows(
            Check("rows", "key", "unique"), {"rows": df}
        ).select("id")
        assert_same_rows(
            failing_df, [(n,) for n in (*range(50), *range(40_000, 40_050))]
        )
    assert metrics["bytes_shuffled"] < 20 * 40_000


def test_merge_does_not_shuffle_full_staging_table(
    warehouse, history, restated, measure, many_keys
):
    staging.rebuild_staging(history, warehouse, RUN_TIME)
    with measure() as metrics:
        changes_df = staging.merge_into_staging(restated, warehouse, RUN_TIME)
    assert metrics["rows_shuffled"] < history.count() / 10
    assert_same_rows(changes_df.groupBy("change").count(), [("updated", 80)])


@pytest.fixture(scope="module")
def data_folder(history, tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("data"), raw_revenues=collect_rows(history)
    )


def test_reused_models_are_stored_compactly(spark, data_folder, measure):
    with measure() as baseline_metrics:
        models = Models(spark, data_folder)
        expected_df = materialize(daily_fact(materialize(models.staged), models.movies))
    with measure() as metrics:
        daily_df = Models(spark, data_folder, reuse=True).daily
    assert metrics["bytes_written"] < 0.75 * baseline_metrics["bytes_written"]
    assert_same_rows(daily_df, expected_df)


def test_daily_fact_query_does_not_shuffle_key_columns(
    spark, warehouse, data_folder, measure
):
    with measure() as baseline_metrics:
        staged_df, movies_df = Models(
            spark, data_folder, reuse=True
        ).staged_and_movies()
        warehouse.daily_fact.replace(
            with_load_timestamp(daily_fact(staged_df, movies_df), RUN_TIME)
        )
    with measure() as metrics:
        fact_df = queries.daily_fact(spark, data_folder)
    assert metrics["bytes_shuffled"] < 0.8 * baseline_metrics["bytes_shuffled"]
    assert_matches_statement(fact_df, "daily_fact", data_folder)


def test_find_duplicate_keys_avoids_reshuffling_unique_rows(history, restated, measure):
    with measure() as metrics:
        kind_counts = collect_rows(
            find_duplicate_keys(history.union(restated))
            .groupBy("kind", "row_count")
            .count()
        )
    assert kind_counts == [("restated", 2, 80)]
    assert metrics["rows_shuffled"] < 1.3 * history.count()
