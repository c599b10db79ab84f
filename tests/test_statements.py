"""Tests comparing each query with its reference SQL, if any, on edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marquee.catalog import discover_queries
from marquee.sqltext import has_statement
from tests.compare import assert_matches_statement

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def row_counts(request, spark, odd_folder, empty_folder):
    """Row count futures for the selected cases, run concurrently as each mostly waits on small Spark jobs."""
    folders = {"odd": odd_folder, "empty": empty_folder}

    def run_case(name, tables):
        result_df = QUERIES[name](spark, folders[tables])
        if has_statement(name):
            return assert_matches_statement(result_df, name, folders[tables])
        return result_df.count()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_reference_sql(row_counts, name, tables):
    assert row_counts[name, tables].result() > 0


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(row_counts, name, tables):
    assert row_counts[name, tables].result() == 0 or has_statement(name)
