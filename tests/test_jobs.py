"""Tests for the warehouse state produced by batch jobs, including after interruptions and reruns."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee import schemas
from marquee.jobs import staging
from marquee.plans.enrichment import classify_responses
from marquee.sources.inputs import read_input
from tests.rows import (
    RUN_TIME,
    NOT_FOUND,
    QUOTA_EXCEEDED,
    answer,
    at,
    day,
    document,
    feed_row,
    make_df,
    payload,
    raw,
    run,
    write_data_folder,
)

EARLIER = at("2025-03-15 01:00")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Nightly inputs where one title gains a movie match, one loses it, and one series gets late data."""
    return write_data_folder(
        tmp_path_factory.mktemp("night"),
        raw_revenues=[
            *run("calm", "2024-06-01", [9, 8], title="Calm"),
            *run("kite", "2025-02-26", [50, ..., 30, 20]),
            *run("reel", "2025-03-01", [7, 6], title="Reel"),
            *run("reel", "2025-03-03", [5, 4], title="Reeel"),
            *run("lost", "2025-01-01", [3, 2], title="Lost", distributor="South"),
            raw("wait", "2025-03-01", title="Wait"),
        ],
        revenue_feed=[
            *[feed_row("kite", "2025-03-18")] * 2,
            feed_row(None, "2025-03-18"),
            feed_row("kite", "2025-03-15"),
            feed_row("kite", "2025-02-26", "51"),
            feed_row("kite", "2025-02-27", "40", source="new"),
        ],
        ingestion_log=[("main", EARLIER, 7), ("retired", None, None)],
        movie_documents=[
            document("c", "Calm"),
            document("k", "Paper Kite"),
            document("l", "Lost"),
        ],
        fetch_state=[
            ("calm", day("2025-03-13"), None),
            ("elsewhere", None, day("2025-01-01")),
        ],
        api_usage_log=[(day("2025-03-20"), 10)],
        lookup_responses=[
            answer(1, "2025-03-18", "calm", payload("c", "Calm")),
            *[answer(2, "2025-03-18", "reel", payload("r", "Reel"))] * 2,
            answer(3, "2025-03-18", "reeel", NOT_FOUND),
            answer(4, "2025-03-19", "lost", payload("l", "Found")),
            answer(5, "2025-03-19", "wait", QUOTA_EXCEEDED),
        ],
    )


@pytest.fixture(scope="module")
def feed(spark, folder):
    return read_input(spark, folder, "revenue_feed")


@pytest.fixture
def warehouse(warehouse, folder):
    return warehouse.adopt(folder)


def test_restatement_is_ignored_by_stage_new_days_and_applied_by_merge(
    spark, warehouse
):
    staging.stage_new_days(warehouse.raw_revenues.read(), warehouse, EARLIER)
    rows = [
        raw("calm", "2024-06-01", "1", loaded="2025-03-19"),
        raw("calm", "2025-03-05", "2"),
    ]
    incoming_df = make_df(spark, rows, schemas.RAW_REVENUES)

    def sum_staged_revenue():
        return (
            warehouse.stage_revenue.read()
            .filter("id = 'calm'")
            .agg(F.sum("revenue"))
            .first()[0]
        )

    for _ in range(2):
        staging.stage_new_days(incoming_df, warehouse, RUN_TIME)
        assert sum_staged_revenue() == Decimal(9 + 8 + 2)
    for _ in range(2):
        staging.merge_into_staging(incoming_df, warehouse, RUN_TIME)
        assert sum_staged_revenue() == Decimal(1 + 8 + 2)
