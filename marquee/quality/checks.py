"""Declarative column-level data quality checks, with failure counts and failing row extraction."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from marquee import schemas
from marquee.operators.joins import join_skewed
from marquee.operators.sieve import find_duplicate_candidates
from marquee.sources.scratch import materialize
from marquee.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

# Failure predicates for rules that can be evaluated on a single row.
_ROW_RULES = {"not_null": F.isnull, "positive_value": lambda column: F.col(column) <= 0}
RULES = (*_ROW_RULES, "unique", "relationships")


@dataclass(frozen=True)
class Check:
    """One of `RULES` applied to a column. 'relationships' checks a foreign key against `parent`."""

    table: str
    column: str
    rule: str
    parent: str | None = None

    def __post_init__(self) -> None:
        if self.rule not in RULES or (self.rule == "relationships") != bool(
            self.parent
        ):
            raise ValueError(f"not a valid check: {self}")

    def can_run(self, tables: Tables) -> bool:
        """Return whether the column exists in each required table and its type suits the rule."""
        required_tables = filter(None, (self.table, self.parent))
        if not all(
            name in tables and self.column in tables[name].columns
            for name in required_tables
        ):
            return False
        data_type = tables[self.table].schema[self.column].dataType
        return self.rule != "positive_value" or isinstance(data_type, NumericType)


def build_table_checks(
    table: str,
    keys: Sequence[str] = (),
    positive: Sequence[str] = (),
    required: Sequence[str] = (),
    parents: Mapping[str, str] | None = None,
) -> list[Check]:
    """Build the checks for a table. `keys` and `positive` columns also get a not-null check."""
    return [
        *(Check(table, column, "unique") for column in keys),
        *(Check(table, column, "positive_value") for column in positive),
        *(Check(table, column, "not_null") for column in (*keys, *positive, *required)),
        *(
            Check(table, column, "relationships", parent)
            for column, parent in (parents or {}).items()
        ),
    ]


MART_CHECKS = (
    *build_table_checks(
        "dim_dates", keys=["date_key", "date"], required=schemas.DIM_DATES.names[2:]
    ),
    *build_table_checks(
        "dim_distributors",
        keys=["distributor_key", "distributor"],
        required=["total_movies", "total_revenue"],
    ),
    *build_table_checks(
        "dim_movies",
        keys=["movie_key", "imdb_id"],
        required=["title", "clean_title", "year"],
    ),
    *build_table_checks(
        "daily_fact",
        keys=["revenue_key"],
        positive=["revenue", "theaters"],
        required=["revenue_date", "day_number", "days_since_release"],
        parents={
            "date_key": "dim_dates",
            "movie_key": "dim_movies",
            "distributor_key": "dim_distributors",
        },
    ),
    *build_table_checks(
        "weekly_fact",
        keys=["weekly_revenue_key"],
        positive=["weekly_revenue", "cumulative_revenue"],
        required=[
            "year",
            "week_of_year_iso",
            "week_number_since_release",
            "weekly_theaters",
            "days_in_week",
            "days_in_theaters",
            "week_start_date",
            "week_end_date",
            "released_date",
        ],
        parents={"movie_key": "dim_movies"},
    ),
)


def _find_failing_values(check: Check, tables: Tables) -> DataFrame:
    """Return the duplicate or orphaned values in the checked column, each with its row `count`."""
    column = check.column
    value_counts = (
        tables[check.table].filter(F.col(column).isNotNull()).groupBy(column).count()
    )
    if check.rule == "unique":
        return value_counts.filter(F.col("count") > 1)
    return value_counts.join(tables[check.parent].select(column), column, "left_anti")


def find_failing_rows(check: Check, tables: Tables) -> DataFrame:
    """Return the rows that fail a check, with all their columns."""
    df = tables[check.table]
    if check.rule in _ROW_RULES:
        return df.filter(_ROW_RULES[check.rule](check.column))
    if check.rule == "unique":
        df = materialize(
            find_duplicate_candidates(
                df.filter(F.isnotnull(check.column)), [check.column]
            )
        )
        tables = {check.table: df}
    return join_skewed(
        df, _find_failing_values(check, tables), [check.column], "left_semi"
    )


def store_failing_rows(check: Check, tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Write a check's failing rows to a dedicated table under `failures` and return them."""
    failing_rows = find_failing_rows(check, tables)
    table = warehouse.table(
        f"failures/{check.table}.{check.column}.{check.rule}", failing_rows.schema
    )
    table.replace(failing_rows)
    return table.read()


def _build_result_struct(check: Check, failures: Column) -> Column:
    return F.struct(
        F.lit(check.table).alias("table_name"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.rule).alias("check_name"),
        failures.cast("long").alias("failures"),
    )


def _count_values(checks: Sequence[Check], tables: Tables) -> DataFrame:
    """Count `rows` per `check` index and `value`. `known` flags values in the parent table."""
    value_dfs = []
    for name, df in tables.items():
        value_structs = [
            F.struct(
                F.lit(check_index).alias("check"),
                F.col(check.column).cast("string").alias("value"),
                F.lit(is_parent).alias("is_parent"),
            )
            for check_index, check in enumerate(checks)
            for is_parent, table in ((False, check.table), (True, check.parent))
            if table == name
        ]
        if value_structs:
            value_dfs.append(df.select(F.inline(F.array(*value_structs))))
    return (
        reduce(DataFrame.union, value_dfs)
        .filter(F.isnotnull("value"))
        .groupBy("check", "value")
        .agg(
            F.count_if(~F.col("is_parent")).alias("rows"),
            F.bool_or("is_parent").alias("known"),
        )
    )


def _count_value_failures(check_index: int, check: Check) -> Column:
    matches_check = F.col("check") == check_index
    if check.rule == "unique":
        return F.count_if(matches_check & (F.col("rows") > 1))
    return F.zeroifnull(F.sum(F.when(matches_check & ~F.col("known"), F.col("rows"))))


def run_checks(checks: Sequence[Check], tables: Tables) -> DataFrame:
    """Run the checks and return one row per check with its `failures` count and `passed` flag.

    Each table is scanned once for all row-level rules and once for all key checks. A check with a
    missing table or column, or an unsupported column type, fails with a null failure count. As
    with any other failure, the remaining checks still run.
    """
    runnable_checks = [check for check in checks if check.can_run(tables)]
    aggregations: list[tuple[DataFrame, list[Column]]] = []
    for name, df in tables.items():
        row_checks = [
            c for c in runnable_checks if c.table == name and c.rule in _ROW_RULES
        ]
        results = [
            _build_result_struct(c, F.count_if(_ROW_RULES[c.rule](c.column)))
            for c in row_checks
        ]
        aggregations.append((df, results))
    if key_checks := [
        check for check in runnable_checks if check.rule not in _ROW_RULES
    ]:
        results = [
            _build_result_struct(c, _count_value_failures(i, c))
            for i, c in enumerate(key_checks)
        ]
        aggregations.append((_count_values(key_checks, tables), results))
    if unrunnable_checks := [check for check in checks if check not in runnable_checks]:
        logger.warning("checks that cannot run: %s", unrunnable_checks)
        single_row_df = SparkSession.active().range(1)
        aggregations.append(
            (
                single_row_df,
                [
                    _build_result_struct(check, F.lit(None))
                    for check in unrunnable_checks
                ],
            )
        )

    result_dfs = [
        df.select(F.array(*results).alias("results")).select(F.inline("results"))
        for df, results in aggregations
        if results
    ]
    return reduce(DataFrame.union, result_dfs).withColumn(
        "passed", F.col("failures").eqNullSafe(0)
    )
