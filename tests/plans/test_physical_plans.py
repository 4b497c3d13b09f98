"""Tests for physical plan properties that affect scalability."""

import pytest
from pyspark.sql import functions as F

from starloom.audits import queries as audits
from starloom.plans import queries
from starloom.plans.layers import Layers
from starloom.reports import queries as reports
from starloom.sources.folder import FolderSource
from starloom.sources.schemas import ORDER_ITEMS
from tests.support.frames import get_executed_plan
from tests.support.plans import shuffled_columns, find_plan_nodes
from tests.support.sessions import SKEW_JOIN_CONF, settings


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (queries.clean_orders, "IsNotNull(customer_id)"),
        (queries.clean_order_items, "GreaterThan(qty,0)"),
        (queries.clean_payments, "GreaterThan(amount,0.00)"),
    ],
)
def test_cleaning_pushes_down_filters_without_shuffling(
    spark, sample_dir, query, pushed
):
    plan = get_executed_plan(query(spark, sample_dir))
    assert pushed in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [queries.fact_orders, queries.fact_point_in_time, reports.customer_lifetime_value],
)
def test_plans_avoid_unscalable_operators(spark, sample_dir, query):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(query(spark, sample_dir))
    for operator in ("Broadcast", "CartesianProduct", "SinglePartition", "Python"):
        assert operator not in plan


def test_fact_orders_prunes_unused_dimension_columns(spark, sample_dir):
    plan = get_executed_plan(queries.fact_orders(spark, sample_dir))
    for unused_column in ("city", "product_name", "category_id"):
        assert unused_column not in plan


@pytest.mark.parametrize("hot_column", ["order_id", "product_id"])
def test_fact_orders_uses_skew_join_for_hot_key(spark, larger_sample_dir, hot_column):
    layers = Layers.of_versions(FolderSource(spark, larger_sample_dir).read)
    (hot_key,) = layers["order_lines"].agg(F.min(hot_column)).first()
    skewed_key = F.when(F.pmod(F.xxhash64("order_item_id"), 3) == 0, hot_key)
    items_df = layers[ORDER_ITEMS].withColumn(
        hot_column, F.coalesce(skewed_key, hot_column)
    )
    with settings(spark, SKEW_JOIN_CONF):
        plan = get_executed_plan(
            layers.with_bronze({ORDER_ITEMS: items_df})["fact_orders"]
        )
    assert any("skew=true" in line and hot_column in line for line in plan.splitlines())


@pytest.fixture
def no_automatic_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_surrogate_keys_are_not_shuffled(spark, sample_dir, no_automatic_broadcasts):
    shuffled = set().union(*shuffled_columns(queries.fact_orders(spark, sample_dir)))
    assert "order_id" in shuffled
    assert not shuffled & {"customer_sk", "product_sk"}


@pytest.mark.parametrize(
    "report", [reports.revenue_by_category_month, reports.revenue_cube]
)
def test_date_range_filter_is_applied_before_joins(
    spark, sample_dir, no_automatic_broadcasts, report
):
    filters = find_plan_nodes(report(spark, sample_dir), "Filter")
    assert any(
        "2026-12-31" in node.condition().toString()
        and downstream.count("SortMergeJoin") >= 2
        for node, downstream in filters
    )


def test_order_value_quantiles_do_not_shuffle_order_totals(
    spark, sample_dir, no_automatic_broadcasts
):
    shuffles = shuffled_columns(reports.approx_order_value_quantiles(spark, sample_dir))
    assert shuffles
    assert not any("order_total" in columns for columns in shuffles)


@pytest.mark.parametrize(
    "audit", [audits.approx_column_profile, audits.approx_hot_keys]
)
def test_sketches_are_merged_in_two_levels(spark, sample_dir, audit):
    scans = find_plan_nodes(audit(spark, sample_dir), "Scan parquet")
    assert min(downstream.count("Exchange") for _, downstream in scans) >= 2
