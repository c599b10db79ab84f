"""Build all dashboard reports from a warehouse's stored marts to keep them consistent."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from inspect import signature

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.jobs.marts import MARTS
from marquee.reports import queries
from marquee.schemas import DATE, LONG, MONEY_TOTAL, TEXT
from marquee.session import run_concurrently
from marquee.sources.warehouse import Warehouse

REPORTS = {
    report.__name__: report
    for report in (
        queries.date_bounds,
        queries.top_titles_all_time,
        queries.top_titles_by_period,
        queries.revenue_trend,
        queries.revenue_trend_by_category,
        queries.distributor_share,
        queries.distributor_details,
        queries.title_list,
        queries.movie_summary,
        queries.movie_daily_series,
        queries.movie_weekly_series,
    )
}

# Overview column -> (data type, candidate source columns). The first candidate present is used.
_OVERVIEW_COLUMNS = {
    "section": (TEXT, ["period", "period_days"]),
    "position": (LONG, ["position"]),
    "label": (TEXT, ["title", "distributor", "distributor_category"]),
    "day": (DATE, ["revenue_date", "week_start_date", "start_date"]),
    "revenue": (
        MONEY_TOTAL,
        ["total_revenue", "daily_revenue", "weekly_revenue", "revenue"],
    ),
}


def build_reports(
    warehouse: Warehouse,
    names: Sequence[str] = tuple(REPORTS),
    period: str | None = None,
    days: int | None = None,
    limit: int | None = None,
    category: str | None = None,
    title: str | None = None,
) -> dict[str, DataFrame]:
    """Build the named reports (all by default), each with its own schema.

    `period` applies to the title ranking and `days` to the trends. Options left as None use each
    report's default. Raises an error if any mart is missing.
    """
    for mart in MARTS:
        warehouse.stored(mart)

    def build_report(name: str) -> DataFrame:
        period_days = (
            [days]
            if days and REPORTS[name] is queries.revenue_trend_by_category
            else days
        )
        options = {
            "periods": period and [period],
            "period_days": period_days,
            "limit": limit,
            "category": category,
            "title": title,
        }
        accepted_params = signature(REPORTS[name]).parameters
        kwargs = {
            key: value
            for key, value in options.items()
            if key in accepted_params and value is not None
        }
        return REPORTS[name](warehouse.spark, warehouse.root, **kwargs)

    report_dfs = run_concurrently(
        warehouse.spark, *(partial(build_report, name) for name in names)
    )
    return dict(zip(names, report_dfs, strict=True))


def build_overview(reports: dict[str, DataFrame]) -> DataFrame:
    """Union the given reports after mapping their main columns to a common schema."""

    def normalize_report(name: str, df: DataFrame) -> DataFrame:
        if name == "date_bounds":
            df = df.toDF("earliest", "latest").unpivot(
                [], None, "period", "revenue_date"
            )
        overview_cols = [
            next((F.col(c) for c in source_cols if c in df.columns), F.lit(None))
            .cast(data_type)
            .alias(target_col)
            for target_col, (data_type, source_cols) in _OVERVIEW_COLUMNS.items()
        ]
        return df.select(F.lit(name).alias("report"), *overview_cols)

    return reduce(
        DataFrame.union, [normalize_report(name, df) for name, df in reports.items()]
    )
