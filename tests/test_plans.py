"""Tests for physical plan properties that affect performance at scale."""

import re
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from marquee.catalog import discover_queries
from marquee.operators.joins import join_skewed
from marquee.plans.daily import daily_fact
from marquee.plans.models import Models
from marquee.reports import queries as reports
from marquee.session import INITIAL_PARTITIONS, run_concurrently, size_shuffles
from marquee.sources.csv_files import validate_archive
from marquee.sources.inputs import read_input


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "weekly_rollup",
        "top_titles_by_period",
        "revenue_trend_by_category",
        "layer_reconciliation",
        "unmatched_titles",
        "fiscal_rollup",
        "talent_revenue",
    ],
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, small_folder, configure, plan_of, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(discover_queries()[name](spark, small_folder))
    assert not re.search("Broadcast|Cartesian|Python|Pandas", plan)


def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, small_folder, plan_of
):
    plan = plan_of(Models(spark, small_folder).staged)
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan.split("Exchange")[1]


def test_titles_are_cleaned_and_documents_parsed_once(spark, small_folder, plan_of):
    plan = plan_of(reports.top_titles_all_time(spark, small_folder))
    assert plan.count("(?:19|20)") == 1
    assert plan.count("from_json") == 1
    assert "regexp_replace" not in plan_of(
        reports.distributor_details(spark, small_folder)
    )


def test_period_filter_is_pushed_down_to_scan(spark, odd_folder, plan_of):
    plan = plan_of(reports.top_titles_by_period(spark, odd_folder))
    assert "GreaterThanOrEqual(revenue_date,2024-03-14)" in plan


@pytest.mark.parametrize(
    ("name", "scans"),
    [("layer_reconciliation", 1), ("orphan_keys", 0), ("revenue_trend_by_category", 0)],
)
def test_raw_table_is_scanned_once_or_materialized_upstream(
    spark, small_folder, plan_of, name, scans
):
    assert (
        plan_of(discover_queries()[name](spark, small_folder)).count(
            "raw_revenues.parquet"
        )
        == scans
    )


def test_quality_suite_scans_each_table_twice_with_one_shared_shuffle(
    spark, small_folder, plan_of
):
    plan = plan_of(discover_queries()["quality_suite_job"](spark, small_folder))
    assert plan.count("FileScan") == 2 * 5
    assert plan.count("Exchange hashpartitioning") == 1


def test_daily_fact_uses_one_shuffle_and_one_window(spark, small_folder, plan_of):
    models = Models(spark, small_folder, reuse=True)
    plan = plan_of(daily_fact(models.staged, models.movies))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Window [") == 1


def test_archive_validation_broadcasts_headers_not_lines(spark, small_folder, plan_of):
    plan = plan_of(validate_archive(read_input(spark, small_folder, "landing_files")))
    assert "LeftOuter, BuildRight" in plan


def test_skewed_partition_is_split_when_joined_with_own_aggregate(
    spark, configure, plan_of
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "50",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    id_col = F.col("id")
    skewed_df = spark.range(60_000).withColumn(
        "k", F.when(id_col % 3 == 0, 0).otherwise(id_col % 1000)
    )
    joined_df = join_skewed(skewed_df, skewed_df.groupBy("k").count(), ["k"])
    result_df = joined_df.groupBy("k").agg(F.sum(id_col * F.col("count")))
    result_df.collect()
    assert "skew=true" in plan_of(result_df)


def test_shuffle_partitions_scale_with_input_unless_already_set(spark):
    session = spark.newSession()
    size_shuffles(session, 10**6)
    assert session.conf.get(INITIAL_PARTITIONS, None) is None
    size_shuffles(session, 2**40)
    size_shuffles(session, 2**45)
    assert session.conf.get(INITIAL_PARTITIONS) == "16384"


def test_concurrent_steps_have_isolated_local_properties(spark):
    barrier = Barrier(2)

    def run_step(name):
        spark.sparkContext.setLocalProperty("step", name)
        barrier.wait(30)
        return spark.sparkContext.getLocalProperty("step")

    assert run_concurrently(
        spark, lambda: run_step("one"), lambda: run_step("two")
    ) == ["one", "two"]
