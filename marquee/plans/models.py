"""A single interface to the models, whether stored or derived on demand."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee import schemas
from marquee.functions.titles import movie_title
from marquee.operators.joins import semi_join_skewed
from marquee.plans.daily import daily_fact, join_revenue_to_movies
from marquee.plans.dimensions import (
    build_date_dimension,
    build_distributor_dimension,
    build_movie_dimension,
)
from marquee.plans.staging import stage, stage_by_month
from marquee.plans.weekly import weekly_fact, weekly_rollup
from marquee.session import run_concurrently, size_shuffles
from marquee.sources.files import Location
from marquee.sources.inputs import INPUT_SCHEMAS, input_path, read_input
from marquee.sources.scratch import materialize
from marquee.sources.table import CODEC
from marquee.sources.warehouse import Warehouse


class Models:
    """Lazy access to the tables of a warehouse or data folder.

    In a warehouse root, tables are read from storage and a missing table is an error. In a data
    folder, which holds only input tables, they are derived on demand. Set `reuse` for queries that
    read the same models repeatedly, to materialize each derived model to scratch space once.
    """

    def __init__(self, spark: SparkSession, folder: str, reuse: bool = False):
        self._spark = spark
        self._folder = folder
        self._reuse = reuse
        self._warehouse = Warehouse(spark, folder)
        self.is_stored = self._warehouse.exists()
        if self.is_stored:
            self._warehouse.size_shuffles()
        else:
            size_shuffles(
                spark, Location(spark, input_path(folder, "raw_revenues")).size()
            )

    def _input(self, name: str) -> DataFrame:
        if self.is_stored:
            return (
                getattr(self._warehouse, name).read().select(INPUT_SCHEMAS[name].names)
            )
        return read_input(self._spark, self._folder, name)

    def _model(
        self, name: str, schema: StructType, build_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        if self.is_stored:
            return self._warehouse.stored(name).read().select(schema.names)
        df = build_fn().select(schema.names)
        return materialize(df, CODEC) if self._reuse else df

    @cached_property
    def raw(self) -> DataFrame:
        return self._input("raw_revenues")

    @cached_property
    def documents(self) -> DataFrame:
        return self._input("movie_documents")

    @cached_property
    def responses(self) -> DataFrame:
        return self._input("lookup_responses")

    @cached_property
    def fetch_state(self) -> DataFrame:
        return self._input("fetch_state")

    @cached_property
    def staged(self) -> DataFrame:
        stage_fn = stage_by_month if self._reuse else stage
        return self._model(
            "stage_revenue", schemas.STAGE_REVENUE, lambda: stage_fn(self.raw)
        )

    @cached_property
    def dates(self) -> DataFrame:
        return self._model(
            "dim_dates", schemas.DIM_DATES, lambda: build_date_dimension(self._spark)
        )

    @cached_property
    def distributors(self) -> DataFrame:
        return self._model(
            "dim_distributors",
            schemas.DIM_DISTRIBUTORS,
            lambda: build_distributor_dimension(self.staged),
        )

    @cached_property
    def movies(self) -> DataFrame:
        return self._model(
            "dim_movies",
            schemas.DIM_MOVIES,
            lambda: build_movie_dimension(self.documents),
        )

    @cached_property
    def daily(self) -> DataFrame:
        return self._model(
            "daily_fact",
            schemas.DAILY_FACT,
            lambda: daily_fact(self.staged, self.movies),
        )

    @cached_property
    def daily_revenue(self) -> DataFrame:
        """Movie key, date and revenue of each daily fact row, without computing window columns."""
        df = (
            self.daily
            if self.is_stored
            else join_revenue_to_movies(self.staged, self.movies)
        )
        return df.select("movie_key", "revenue_date", "revenue")

    @cached_property
    def weekly(self) -> DataFrame:
        return self._model(
            "weekly_fact",
            schemas.WEEKLY_FACT,
            lambda: weekly_fact(weekly_rollup(self.staged, self.movies)),
        )

    def staged_and_movies(self) -> list[DataFrame]:
        """Load the two upstream models, staged revenue and the movie dimension, concurrently."""
        return run_concurrently(self._spark, lambda: self.staged, lambda: self.movies)

    def marts(self, *names: str) -> dict[str, DataFrame]:
        """Return the requested dimensions and facts (all five by default), keyed by name.

        Tables missing from a warehouse are omitted.
        """
        getters = {
            "dim_dates": lambda: self.dates,
            "dim_distributors": lambda: self.distributors,
            "dim_movies": lambda: self.movies,
            "daily_fact": lambda: self.daily,
            "weekly_fact": lambda: self.weekly,
        }
        table_names = names or tuple(getters)
        if self.is_stored:
            tables = {name: getattr(self._warehouse, name) for name in table_names}
            return {
                name: table.read() for name, table in tables.items() if table.exists()
            }
        self.staged_and_movies()
        return dict(
            zip(
                table_names,
                run_concurrently(self._spark, *map(getters.get, table_names)),
                strict=True,
            )
        )

    def of_title(self, title: str | None) -> Models:
        """Return models filtered to the movies with this title and their matching staged rows."""
        filtered_models = Models(self._spark, self._folder)
        filtered_models.movies = materialize(
            self.movies.filter(F.col("title") == F.lit(title))
        )
        if not self.is_stored:
            clean_title = movie_title(F.lit(title).cast("string"))
            filtered_models.staged = self.staged.filter(
                F.col("clean_title") == clean_title
            )
        return filtered_models

    def of_movies(self, movies_df: DataFrame) -> Models:
        """Return models filtered to the materialized `movies_df`; derived facts cover only those movies."""
        filtered_models = Models(self._spark, self._folder)
        filtered_models.movies = movies_df
        if not self.is_stored:
            filtered_models.staged = materialize(
                semi_join_skewed(self.staged, movies_df, ["clean_title"])
            )
        return filtered_models
