"""Tests that warehouse reports and quality checks read only from materialized marts."""

import re

import pytest
from marquee.quality.queries import layer_reconciliation, quality_suite_job
from marquee.reports import dashboard, queries
from marquee.sources.warehouse import MissingTableError
from tests.compare import collect_rows
from tests.rows import document, raw, run, write_data_folder


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("dashboard"),
        raw_revenues=[
            *run("kite", "2025-02-27", [4, 3, 2, 1]),
            *run("twin", "2024-11-30", [50, 40], title="Twin", distributor="South"),
            raw("other", "2023-01-01", title="No Movie", distributor=None),
        ],
        movie_documents=[
            document("k", "Paper Kite"),
            *(document(m, "Twin") for m in "tu"),
        ],
    )


def _get_scanned_months(df):
    return set(re.findall(r"revenue_month=([\d-]+)", " ".join(df.inputFiles())))


def test_missing_mart_raises_and_fails_quality_checks(spark, warehouse, folder):
    warehouse.adopt(folder)
    with pytest.raises(MissingTableError):
        dashboard.build_reports(warehouse, ["title_list"])
    with pytest.raises(MissingTableError, match="daily_fact"):
        queries.date_bounds(spark, warehouse.root)
    results_df = quality_suite_job(spark, warehouse.root).select("failures", "passed")
    assert collect_rows(results_df) == [(None, False)] * 58
