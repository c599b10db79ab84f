"""Tests that streaming results are independent of batch order and survive restarts."""

import os

import pytest

from marquee import schemas
from marquee.plans.models import Models
from marquee.sources.csv_files import (
    unpack_to_landing,
    validate_archive,
    read_line_stream,
)
from marquee.sources.inputs import read_input
from marquee.sources.landing import write_landing, read_landing_stream
from marquee.sqltext import statement
from marquee.streaming import files, lookups, revenue
from tests.compare import assert_matches_statement, assert_same_rows
from tests.rows import (
    NOT_FOUND,
    answer,
    at,
    day,
    document,
    feed_row,
    make_df,
    payload,
    raw,
    write_data_folder,
)

# Restatements leave one distributor and one movie with no rows, and an older report arrives last.
RAW_BATCHES = [
    [
        raw(
            "a",
            "2025-01-31",
            "5",
            title="Old Name",
            distributor="Gone",
            loaded="2025-02-01",
        ),
        raw("a", "2025-02-01", "9", loaded="2025-02-02"),
    ],
    [
        raw("a", "2025-01-31", "6", loaded="2025-02-09"),
        raw("a", "2025-02-01", "10", loaded="2025-02-02"),
    ],
    [
        raw("a", "2025-01-31", "7", distributor="Gone", loaded="2025-02-05"),
        raw(None, None),
    ],
]
# A success arrives between two errors, and an older document from the same day arrives last.
ANSWER_BATCHES = [
    [answer(n, f"2025-03-02 0{n}:10", "kite", NOT_FOUND) for n in (2, 4)],
    [answer(3, "2025-03-02 02:50", "kite", payload("k", "Paper Kite", imdbVotes="2"))]
    * 2,
    [
        answer(
            1, "2025-03-02 01:00", "kite", payload("k", "Paper Kite", imdbVotes="1")
        ),
        answer(2, "2025-03-02 02:10", "kite", NOT_FOUND),
    ],
]
FEED_BATCHES = [
    [feed_row("a", "2025-01-31"), feed_row("b", "2020-01-01", theaters=None)],
    [
        feed_row("b", "2020-01-01", theaters=None, source="other"),
        feed_row("b", "2020-01-01", "2"),
    ],
    [feed_row("b", "2020-01-01", "2"), feed_row(None, "2020-01-01")],
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("streams"),
        raw_revenues=sum(RAW_BATCHES, []),
        lookup_responses=sum(ANSWER_BATCHES, []),
        revenue_feed=sum(FEED_BATCHES, []),
        movie_documents=[document("k", "Paper Kite"), document("o", "Old Name")],
    )


@pytest.fixture
def feed_in(spark, tmp_path, stopped_before):
    """Land three batches, restarting the query for each and injecting a failure in the second."""

    def run_batches(batches, schema, start_query, failing_table):
        landing_path = str(tmp_path / "landing")
        for batch_index, rows in enumerate(batches):
            write_landing(make_df(spark, rows, schema), landing_path, "json")
            stream_df = read_landing_stream(spark, landing_path, schema, "json")
            if batch_index == 1:
                with stopped_before(failing_table):
                    start_query(stream_df).awaitTermination()
            start_query(stream_df).awaitTermination()

    return run_batches


def test_distributor_totals_retract_restated_revenue(warehouse, folder, feed_in):
    def start_query(stream_df):
        return revenue.keep_distributor_totals(stream_df, warehouse)

    feed_in(RAW_BATCHES, schemas.RAW_REVENUES, start_query, warehouse.release_months)
    models = Models(warehouse.spark, warehouse.root)
    assert (
        assert_matches_statement(models.distributors, "dim_distributors", folder) == 1
    )
    assert_matches_statement(models.staged, "stage_revenue", folder)


def test_movie_week_is_deleted_when_its_rows_change_title(
    spark, warehouse, folder, feed_in
):
    def start_query(stream_df):
        return revenue.maintain_movie_weeks(
            stream_df, Models(spark, folder).movies, warehouse
        )

    feed_in(RAW_BATCHES, schemas.RAW_REVENUES, start_query, warehouse.movie_weeks)
    weeks_df = warehouse.movie_weeks.read().select(schemas.MOVIE_WEEKS.names)
    assert assert_matches_statement(weeks_df, "stream_weekly_revenue", folder) == 1


def test_continuous_ingest_loads_each_version_once(spark, warehouse, folder, feed_in):
    def start_query(stream_df):
        history_df = read_input(spark, folder, "raw_revenues")
        return revenue.ingest_continuously(stream_df, history_df, warehouse)

    feed_in(FEED_BATCHES, schemas.REVENUE_FEED, start_query, warehouse.raw_revenues)
    ingested_df = warehouse.raw_revenues.read().select(schemas.REVENUE_REPORT.names)
    assert assert_matches_statement(ingested_df, "stream_raw_ingest", folder) == 2


def test_lookup_health_deduplicates_requests(warehouse, folder, feed_in):
    def start_query(stream_df):
        return lookups.keep_lookup_health(stream_df, warehouse)

    feed_in(
        ANSWER_BATCHES, schemas.LOOKUP_RESPONSES, start_query, warehouse.lookup_health
    )
    assert_matches_statement(
        warehouse.lookup_health.read(), "stream_lookup_health", folder
    )


@pytest.fixture
def drop_box(tmp_path):
    (tmp_path / "drop").mkdir()
    return tmp_path / "drop"


def test_files_are_loaded_exactly_once(spark, warehouse, drop_box, stopped_before):
    def load_files():
        files.load_files_into_raw(
            read_line_stream(spark, str(drop_box)), warehouse
        ).awaitTermination()

    (drop_box / "one day+.csv").write_text("id,date\na,2025-01-01\nb,never\n")
    with stopped_before(warehouse.raw_revenues):
        load_files()
    load_files()
    (drop_box / "two.csv").write_text("date,id\n2025-01-01,a\n")
    load_files()
    assert_same_rows(
        warehouse.raw_revenues.read().select("file_name", "id"),
        [("one day+.csv", "a"), ("two.csv", "a")],
    )
    assert_same_rows(
        warehouse.quarantine.read().select("file_name", "status", "bad_line"),
        [("one day+.csv", "bad_date", "b,never")],
    )


def test_stream_and_batch_readers_handle_unusual_file_names(
    spark, warehouse, drop_box, monkeypatch
):
    monkeypatch.setattr("marquee.streaming.runner.BATCHES_BETWEEN_UPKEEP", 2)
    file_names = ["興行収入" * 30 + ".csv", "_a/../b c%" * 100, "plain.csv"]
    archive = [
        (name, at("2025-01-02"), "\ufeffid,date\r\na,2025-01-01") for name in file_names
    ]
    archive = make_df(spark, archive, schemas.LANDING_FILES)
    assert unpack_to_landing(archive, str(drop_box)) == 3
    files.load_files_into_raw(
        read_line_stream(spark, str(drop_box), 2), warehouse
    ).awaitTermination()
    expected = [(name, "a") for name in file_names]
    assert_same_rows(warehouse.raw_revenues.read().select("file_name", "id"), expected)
    assert_same_rows(validate_archive(archive).select("file_name", "id"), expected)
    assert len(warehouse.raw_revenues.batches()) == 2
    assert len(warehouse.raw_revenues.file_sizes()["2025-01"]) == 1


def test_header_applies_to_all_partitions_of_a_split_file(
    spark, warehouse, drop_box, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2k"})
    csv_path = drop_box / "large.csv"
    csv_path.write_text(
        "\n\ndate,id\n" + "".join(f"2025-01-01,{n}\n" for n in range(2000))
    )
    os.utime(csv_path, (86_400, 86_400))
    files.load_files_into_staging(
        read_line_stream(spark, str(drop_box)), warehouse
    ).awaitTermination()
    assert_same_rows(
        warehouse.stage_revenue.read()
        .groupBy("revenue_date", "ingestion_timestamp")
        .count(),
        [(day("2025-01-01"), at("1970-01-02"), 2000)],
    )


def test_late_arriving_file_loads_without_overwriting_newer_rows(
    spark, warehouse, drop_box
):
    def load_files():
        lines_df = read_line_stream(spark, str(drop_box))
        files.load_files_into_staging(lines_df, warehouse).awaitTermination()

    (drop_box / "new.csv").write_text("id,date,theaters\na,2025-01-01,2\n")
    load_files()
    (drop_box / "old.csv").write_text(
        "id,date,theaters\na,2025-01-01,9\nb,2025-01-01,1\n"
    )
    os.utime(drop_box / "old.csv", (86_400, 86_400))
    load_files()
    assert_same_rows(
        warehouse.stage_revenue.read().select("id", "theaters"), [("a", 2), ("b", 1)]
    )
