"""Tests for raw table compaction."""

from pathlib import Path

import pytest
from marquee.jobs.queries import raw_compaction_job
from tests.compare import assert_matches_statement, assert_same_rows
from tests.rows import raw, report, write_data_folder

REPORTS = [report("a", "2025-01-05"), report(None, "2025-02-05"), report("a", None)]


def test_manifest_counts_rows_per_month(spark, tmp_path):
    load_times = ["2023-12-31 23:59:59.999999", "2024-01-01", "2024-01-01"]
    rows = [
        raw(None, date, loaded=ts) for date in ("1900-01-01", None) for ts in load_times
    ]
    folder = write_data_folder(tmp_path, raw_revenues=[*rows, raw("a", "2025-01-01")])
    manifest_df = raw_compaction_job(spark, folder)
    assert_matches_statement(
        manifest_df.drop("files_before", "files_after"), "raw_months", folder
    )
    assert_same_rows(
        manifest_df.drop("last_loaded"),
        [
            ("1900-01", 3, 2, 2, 2, 1),
            ("undated", 3, 2, 2, 2, 1),
            ("2025-01", 1, 1, 1, 1, 1),
        ],
    )
