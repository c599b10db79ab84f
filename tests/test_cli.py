"""End-to-end CLI tests against a small warehouse."""

import pytest

from marquee.cli import main
from tests.rows import document, feed_row, raw, write_data_folder


def test_end_to_end_from_init_to_report(spark, tmp_path, capsys):
    data_folder = write_data_folder(
        tmp_path,
        raw_revenues=[raw("a", "2025-03-07", "100")],
        revenue_feed=[feed_row("a", "2025-03-08", "20")],
        movie_documents=[document("k", "Paper Kite", Released="2025-03-07")],
    )
    root = str(tmp_path / "warehouse")
    feed_path = f"{data_folder}/revenue_feed.parquet"

    def run_cli(*args, exit_code=0):
        assert main(args) == exit_code
        return capsys.readouterr().out

    run_cli("init", root, data_folder)
    assert "1 rows ingested" in run_cli("refresh", root, feed_path)
    assert "no backlog" in run_cli("refresh", root, feed_path, "--only-with-backlog")
    assert "58 of 58 checks passed" in run_cli("check", root)

    (tmp_path / "drop").mkdir()
    (tmp_path / "drop/late.csv").write_text(
        "id,date,title,revenue\na,2025-03-01,Paper Kite,3\n"
    )
    run_cli("stream", root, "files-into-raw", str(tmp_path / "drop"))
    assert "0 rows ingested" in run_cli(
        "refresh", root, feed_path, "--only-with-backlog", "--incremental"
    )
    assert "123.00" in run_cli(
        "query", "top_titles_by_period", root, "--periods", "last_month"
    )
    assert "failed daily_fact.theaters not_null: 1" in run_cli(
        "check", root, exit_code=1
    )

    custom_sql = "SELECT sum(revenue) FROM daily_fact JOIN dim_movies USING (movie_key) WHERE title = :t"
    assert "123.00" in run_cli("sql", root, custom_sql, "--bind", "t=Paper Kite")

    output_path = str(tmp_path / "series")
    run_cli(
        "query",
        "movie_daily_series",
        root,
        "--title",
        "Paper Kite",
        "--output",
        output_path,
    )
    assert spark.read.parquet(output_path).count() == 3


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "weekend_chart" in capsys.readouterr().out
