"""Revenue sources for reports: read from the stored marts, or derived from a data folder.

Both expose the join keys `movie_link` and `distributor_link`, and a row counts once for each
matching movie. The stored daily fact joins on surrogate keys. Derived rows use the clean title and
distributor name instead, so reports can aggregate before joining and never need the fact table.
"""

from __future__ import annotations

from copy import copy
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import CALENDAR_START
from marquee.operators.joins import join_skewed
from marquee.plans.dimensions import build_distributor_dimension
from marquee.plans.models import Models
from marquee.sources.scratch import materialize
from marquee.sources.warehouse import Warehouse

_REVENUE_COLUMNS = ("revenue_date", "revenue", "theaters")


class DerivedRevenueSource:
    """Revenue derived from a data folder. With `reuse`, the raw table is scanned only once."""

    def __init__(self, models: Models, reuse: bool = False):
        self.models = models
        self._reuse = reuse

    @cached_property
    def _staged(self) -> DataFrame:
        df = self.models.staged.select(
            "id", "clean_title", "distributor", *_REVENUE_COLUMNS
        )
        return materialize(df) if self._reuse else df

    def rows(self, since: date | None = None) -> DataFrame:
        df = (
            self._staged.filter(F.col("revenue_date") >= since)
            if since
            else self._staged
        )
        key_exprs = "clean_title AS movie_link", "distributor AS distributor_link"
        return df.selectExpr(*key_exprs, *_REVENUE_COLUMNS)

    def edges(self) -> DataFrame:
        """Return rows that include the earliest and latest revenue dates."""
        return self._staged

    def latest_day(self) -> date:
        """Return the end date of report periods, as a scalar to allow predicate pushdown."""
        return self._staged.agg(F.max("revenue_date")).first()[0] or CALENDAR_START

    def movies(self) -> DataFrame:
        return self.models.movies.withColumn("movie_link", F.col("clean_title"))

    def distributors(self) -> DataFrame:
        distributors_df = build_distributor_dimension(self._staged)
        return distributors_df.withColumn("distributor_link", F.col("distributor"))

    def with_distributor(self, df: DataFrame) -> DataFrame:
        """Add the distributor name for each row's `distributor_link`."""
        return df.withColumn("distributor", F.col("distributor_link"))

    def of_title(self, title: str | None) -> DerivedRevenueSource:
        """Return a source filtered to the movies with the given title and their revenue."""
        return DerivedRevenueSource(self.models.of_title(title))


class StoredRevenueSource:
    """Revenue read from the warehouse marts. Never reads raw or staging, or rebuilds a mart."""

    def __init__(self, warehouse: Warehouse):
        self.models = Models(warehouse.spark, warehouse.root)
        self._warehouse = warehouse

    def rows(self, since: date | None = None) -> DataFrame:
        fact = self._warehouse.stored("daily_fact")
        if since:
            months = [
                month for month in fact.folders() if month >= since.isoformat()[:7]
            ]
            df = fact.read(months).filter(F.col("revenue_date") >= since)
        else:
            df = fact.read()
        key_exprs = "movie_key AS movie_link", "distributor_key AS distributor_link"
        return df.selectExpr(*key_exprs, *_REVENUE_COLUMNS)

    def edges(self) -> DataFrame:
        return self._outer_month(last=False).union(self._outer_month(last=True))

    def latest_day(self) -> date:
        return (
            self._outer_month(last=True).agg(F.max("revenue_date")).first()[0]
            or CALENDAR_START
        )

    def movies(self) -> DataFrame:
        return self.models.movies.withColumn("movie_link", F.col("movie_key"))

    def distributors(self) -> DataFrame:
        return self.models.distributors.withColumn(
            "distributor_link", F.col("distributor_key")
        )

    def with_distributor(self, df: DataFrame) -> DataFrame:
        lookup_df = self.distributors().select("distributor_link", "distributor")
        return join_skewed(df, lookup_df, ["distributor_link"])

    def of_title(self, title: str | None) -> StoredRevenueSource:
        filtered_source = copy(self)
        filtered_source.models = self.models.of_title(title)
        return filtered_source

    def _outer_month(self, last: bool) -> DataFrame:
        """Read the daily fact's first or last month, skipping partitions emptied by amendments."""
        fact = self._warehouse.stored("daily_fact")
        partition_dfs = (
            fact.read([month]) for month in sorted(fact.folders(), reverse=last)
        )
        return next((df for df in partition_dfs if not df.isEmpty()), fact.read([]))


RevenueSource = DerivedRevenueSource | StoredRevenueSource


def get_revenue_source(
    spark: SparkSession, folder: str, reuse: bool = False
) -> RevenueSource:
    """Return a stored source if `folder` is a warehouse, otherwise a derived source."""
    warehouse = Warehouse(spark, folder)
    if warehouse.exists():
        return StoredRevenueSource(warehouse)
    return DerivedRevenueSource(Models(spark, folder), reuse)
