"""Run the box-office warehouse's jobs, streams, checks and queries."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from itertools import chain
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.catalog import discover_queries
from marquee.functions.dates import as_utc, utc_now
from marquee.jobs import ingest, marts, refresh, staging, upkeep
from marquee.plans.models import Models
from marquee.quality.checks import MART_CHECKS, run_checks
from marquee.quality.freshness import check_current_freshness
from marquee.reports import dashboard
from marquee.reports.ad_hoc import query_marts
from marquee.reports.rankings import PERIODS
from marquee.session import build_session, size_shuffles
from marquee.sources.csv_files import read_line_stream
from marquee.sources.files import Location
from marquee.sources.inputs import input_path
from marquee.sources.landing import FILES_PER_BATCH, read_landing_stream
from marquee.sources.metadata_service import MetadataService
from marquee.sources.warehouse import LOAD_TIMESTAMP_COLUMN, Warehouse
from marquee.streaming import files, lookups, revenue

API_KEY_VARIABLE = "MARQUEE_API_KEY"

_FILE_STREAMS = {
    "files-into-raw": files.load_files_into_raw,
    "files-into-staging": files.load_files_into_staging,
}
_RAW_STREAMS = {
    "staging": revenue.keep_staging,
    "distributor-totals": revenue.keep_distributor_totals,
    "movie-weeks": lambda raw_df, warehouse, trigger_interval: revenue.maintain_movie_weeks(
        raw_df, warehouse.dim_movies.read(), warehouse, trigger_interval
    ),
}
_RESPONSE_STREAMS = {
    "enrichment": lookups.keep_enrichment,
    "lookup-health": lookups.keep_lookup_health,
}


def _read_source(spark: SparkSession, args: Namespace) -> DataFrame:
    df = spark.read.parquet(args.source).withColumnRenamed("date", "revenue_date")
    return (
        df.withColumn("source_table", F.lit(args.source_table))
        if args.source_table
        else df
    )


def _init(warehouse: Warehouse, args: Namespace) -> None:
    """Initialize a warehouse from a data folder's tables and build its marts."""
    refresh.set_up(warehouse.adopt(args.data), args.run_time)


def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Append rows newer than each source's watermark to the raw table."""
    source_df = _read_source(warehouse.spark, args)
    print(
        f"{ingest.ingest(source_df, warehouse, args.run_time, args.mark_by_data)} rows ingested"
    )


def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Append late-arriving and restated source rows skipped by the watermarks."""
    backfilled_df = ingest.backfill(
        _read_source(warehouse.spark, args), warehouse, args.run_time
    )
    print(f"{backfilled_df.count()} rows recovered")


def _stage(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the staging table, or append only rows after its latest date."""
    job = staging.stage_new_days if args.new_days else staging.rebuild_staging
    job(warehouse.raw_revenues.read(), warehouse, args.run_time)


def _marts(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the dimension and fact tables and print their manifest."""
    marts.build_marts(warehouse, args.run_time, args.only)
    manifest_df = marts.manifest(warehouse).orderBy("table_name", "partition_value")
    manifest_df.show(args.rows, truncate=False)


def _rebuild_models(warehouse: Warehouse, args: Namespace) -> None:
    """Stage new dates and rebuild the title list and marts with their current schemas."""
    refresh.run_models(warehouse.raw_revenues.read(), warehouse, args.run_time)


def _compact_tables(warehouse: Warehouse, args: Namespace) -> None:
    """Compact the tables and list their superseded folders."""
    for name, partitions in upkeep.tidy(
        warehouse, args.tables, args.file_bytes
    ).items():
        print(f"{name}: {len(partitions)} partitions rewritten")
        for folder in getattr(warehouse, name).retire():
            print(f"superseded {folder}")


def _dashboard(warehouse: Warehouse, args: Namespace) -> None:
    """Build the selected reports (all by default) from the stored marts."""
    report_options = args.period, args.days, args.limit, args.category, args.title
    for name, df in dashboard.build_reports(
        warehouse, args.reports, *report_options
    ).items():
        print(name)
        if args.output:
            df.write.parquet(f"{args.output}/{name}")
        else:
            df.show(args.rows, truncate=False)


def _refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Run the nightly pipeline from source to marts."""
    metadata_service = None
    if args.service_url:
        if API_KEY_VARIABLE not in os.environ:
            raise SystemExit(
                f"--service-url needs the service's key in {API_KEY_VARIABLE}"
            )
        metadata_service = MetadataService(
            args.service_url, os.environ[API_KEY_VARIABLE]
        )
    source_df = _read_source(warehouse.spark, args)
    report = refresh.refresh(
        source_df,
        warehouse,
        args.run_time,
        metadata_service,
        args.only_with_backlog,
        args.incremental,
    )
    if report is None:
        print("no backlog")
    else:
        print(
            f"{report.rows_ingested} rows ingested, {report.titles_fetched} titles fetched"
        )


def _check(warehouse: Warehouse, args: Namespace) -> int:
    """Check mart data quality and raw and staging freshness; exit with 1 on failure."""
    results_df = run_checks(
        MART_CHECKS, Models(warehouse.spark, warehouse.root).marts()
    )
    failed_checks = results_df.filter(~F.col("passed")).collect()
    for check in failed_checks:
        print(
            f"failed {check.table_name}.{check.column_name} {check.check_name}: {check.failures}"
        )
    print(
        f"{len(MART_CHECKS) - len(failed_checks)} of {len(MART_CHECKS)} checks passed"
    )
    any_stale = False
    for name, timestamp_col in (
        ("raw_revenues", "ingestion_timestamp"),
        ("stage_revenue", LOAD_TIMESTAMP_COLUMN),
    ):
        freshness = check_current_freshness(
            getattr(warehouse, name).read(), timestamp_col, args.run_time
        ).first()
        print(
            f"freshness of {name}: {freshness.status}, last loaded {freshness.last_loaded_at}"
        )
        any_stale |= freshness.status == "error"
    return int(bool(failed_checks) or any_stale)


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Process the available files in a landing folder, or keep polling for new ones."""
    spark = warehouse.spark
    name = args.stream
    max_files = args.files_per_batch
    if name in _FILE_STREAMS:
        df = read_line_stream(spark, args.landing, max_files)
    elif name in _RAW_STREAMS:
        df = read_landing_stream(
            spark, args.landing, schemas.RAW_REVENUES, "parquet", max_files
        )
    else:
        df = read_landing_stream(
            spark, args.landing, schemas.LOOKUP_RESPONSES, "json", max_files
        )
    start_stream = (_FILE_STREAMS | _RAW_STREAMS | _RESPONSE_STREAMS)[name]
    start_stream(df, warehouse, args.every).awaitTermination()


def _parse_utc_timestamp(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _get_query_options(query: Callable[..., DataFrame]) -> dict[str, Any]:
    hints = get_type_hints(query)
    return {
        name: hints[name] for name in hints if name not in ("spark", "folder", "return")
    }


def _add_option(parser: ArgumentParser, name: str, type_hint: Any) -> None:
    """Expose a query's keyword parameter as a CLI option of its annotated type."""
    if get_origin(type_hint) is UnionType:
        type_hint = get_args(type_hint)[0]
    is_sequence = get_origin(type_hint) is not None
    item_type = get_args(type_hint)[0] if is_sequence else type_hint
    converter = {date: date.fromisoformat, datetime: _parse_utc_timestamp}.get(
        item_type, item_type
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=converter,
        nargs="+" if is_sequence else None,
    )


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    options = {name: getattr(args, name) for name in _get_query_options(args.query)}
    query_kwargs = {name: value for name, value in options.items() if value is not None}
    return args.query(spark, args.folder, **query_kwargs)


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run an ad hoc SQL query against the marts."""
    parameters = dict(pair.split("=", 1) for pair in args.bind)
    return query_marts(spark, args.folder, args.statement, **parameters)


def _add_output_options(
    command: ArgumentParser, compute: Callable[..., DataFrame]
) -> None:
    command.set_defaults(compute=compute)
    command.add_argument("folder", help="a warehouse's root folder or a data folder")
    command.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="marquee", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine with so many threads"
    )
    parser.add_argument("--rows", type=int, default=100, help="the most rows to print")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job(
        name: str, handler: Callable, with_source: bool = False
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(job=handler)
        command.add_argument(
            "folder", metavar="warehouse", help="the warehouse's root folder"
        )
        command.add_argument(
            "--run-time",
            type=_parse_utc_timestamp,
            default=utc_now(),
            help="default: now",
        )
        if with_source:
            command.add_argument("source", help="the Parquet table to load from")
            command.add_argument(
                "--source-table", help="its name, if its rows do not carry one"
            )
        return command

    add_job("init", _init).add_argument(
        "data", help="a folder of <table>.parquet files"
    )
    add_job("ingest", _ingest, with_source=True).add_argument(
        "--mark-by-data",
        action="store_true",
        help="mark the latest day loaded, not the run time",
    )
    add_job("backfill", _backfill, with_source=True)
    add_job("stage", _stage).add_argument("--new-days", action="store_true")
    add_job("marts", _marts).add_argument("--only", choices=marts.MARTS)
    add_job("models", _rebuild_models)
    tidy_parser = add_job("tidy", _compact_tables)
    tidy_parser.add_argument("--tables", nargs="+", default=[])
    tidy_parser.add_argument("--file-bytes", type=int, default=upkeep.TARGET_FILE_BYTES)
    dashboard_parser = add_job("dashboard", _dashboard)
    reports = list(dashboard.REPORTS)
    dashboard_parser.add_argument(
        "--reports", nargs="+", choices=reports, default=reports
    )
    dashboard_parser.add_argument(
        "--period", choices=PERIODS, help="of the ranking of titles"
    )
    dashboard_parser.add_argument("--days", type=int, help="of the trends")
    dashboard_parser.add_argument(
        "--limit", type=int, help="the length of the rankings"
    )
    dashboard_parser.add_argument("--category", help="a class of distributors")
    dashboard_parser.add_argument("--title")
    dashboard_parser.add_argument(
        "--output", help="write each report to a new Parquet folder under this one"
    )
    refresh_parser = add_job("refresh", _refresh, with_source=True)
    refresh_parser.add_argument(
        "--service-url", help=f"the metadata service; set {API_KEY_VARIABLE} too"
    )
    refresh_parser.add_argument("--only-with-backlog", action="store_true")
    refresh_parser.add_argument(
        "--incremental", action="store_true", help="redo only what has changed"
    )
    add_job("check", _check)
    stream_parser = add_job("stream", _stream)
    stream_parser.add_argument(
        "stream", choices=[*_FILE_STREAMS, *_RAW_STREAMS, *_RESPONSE_STREAMS]
    )
    stream_parser.add_argument("landing", help="the folder in which files arrive")
    stream_parser.add_argument(
        "--every", help="keep running with this interval, such as '5 minutes'"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    sql_parser = subparsers.add_parser(
        "sql", help=_run_sql.__doc__, description=_run_sql.__doc__
    )
    _add_output_options(sql_parser, _run_sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--bind", action="append", default=[], metavar="NAME=VALUE")

    query_parser = subparsers.add_parser(
        "query", help="Run a query on a warehouse or a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for name, query in discover_queries().items():
        command = query_subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        command.set_defaults(query=query)
        _add_output_options(command, _run_query)
        for option, type_hint in _get_query_options(query).items():
            _add_option(command, option, type_hint)
    return parser


def _estimate_revenue_bytes(spark: SparkSession, args: Namespace) -> int:
    """Estimate the size in bytes of the revenue data a command may shuffle."""
    raw_folders = Warehouse(spark, args.folder).raw_revenues.folders().values()
    data_folder = args.data if "data" in args else args.folder
    paths = [*chain.from_iterable(raw_folders), input_path(data_folder, "raw_revenues")]
    if "source" in args:
        paths.append(args.source)
    return sum(Location(spark, path).size() for path in paths)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("marquee").setLevel(logging.INFO)
    spark = build_session(args.cores)
    size_shuffles(spark, _estimate_revenue_bytes(spark, args))
    if "job" in args:
        return args.job(Warehouse(spark, args.folder), args) or 0
    result_df = args.compute(spark, args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)
    return 0
