"""Physical-plan properties: no Python UDFs, no Cartesian products, no
single-partition exchange for results over customers or product pairs, and
filters pushed into the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from salesmart import jobs
from salesmart.functions.joins import partitions_for
from salesmart.sources.raw import RawTables

LAZY_JOBS = [
    "clean_customers", "clean_orders", "clean_order_lines", "clean_territories",
    "clean_products", "clean_categories", "classify_customers", "enrich_orders", "enrich_sales",
    "product_hierarchy", "product_pricing_profile", "customer_dimension", "product_dimension",
    "monthly_sales", "territory_quarterly", "sales_performance", "order_value_mix",
    "sales_growth", "period_rankings", "sales_scorecard", "territory_roi", "channel_performance",
    "product_sales_summary", "abc_classification", "percentile_tiers", "product_portfolio",
    "product_monthly_trend", "product_lifecycle", "customer_lifetime_value", "clv_by_territory",
    "customer_cohort_retention", "customer_history", "product_pairs", "product_associations",
    "category_associations", "shipping_performance", "discount_impact", "order_status_summary",
    "territory_yearly_growth", "category_revenue_trend", "category_abc_mix",
    "weekday_season_revenue", "not_null_violations", "duplicate_line_check",
    "accepted_values_check", "orphan_order_check", "orphan_line_check",
    "staging_quality_report", "revenue_reconciliation", "approx_monthly_distinct_customers",
    "approx_top_products",
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_udf_or_cartesian_product(spark, tiny, name):
    plan = plan_text(getattr(jobs, name)(spark, tiny))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                     "BroadcastNestedLoopJoin"):
        assert operator not in plan, f"{name} plans {operator}"


@pytest.mark.parametrize("name", ["customer_lifetime_value", "product_associations",
                                  "customer_cohort_retention", "clv_by_territory"])
def test_no_single_partition_over_growing_sets(spark, tiny, name):
    assert "SinglePartition" not in plan_text(getattr(jobs, name)(spark, tiny))


def test_line_validity_filters_reach_the_scan(spark, tiny):
    plan = plan_text(jobs.enrich_sales(spark, tiny))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThan(order_quantity,0)" in line for line in pushed)


def test_scans_read_only_needed_columns(spark, tiny):
    plan = plan_text(jobs.order_status_summary(spark, tiny))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("comment" not in s and "purchase_order_number" not in s
                           for s in schemas)


def test_spread_keys_need_no_union(spark):
    # A union of two joins is taken for partitioned by order and can fail in the next join.
    from salesmart.functions.joins import skew_split_left_join
    orders = spark.range(100).selectExpr("id AS order_id", "if(id < 50, 7, id) AS customer_id")
    customers = spark.range(60).selectExpr("id AS customer_id", "'Individual' AS customer_type")
    got = skew_split_left_join(orders, customers, "customer_id", spread_by="order_id")
    assert "Union" not in plan_text(got)
    assert got.where("customer_id = 7 AND customer_type IS NOT NULL").count() == 50


def test_order_lines_are_dealt_by_their_stored_size(spark, small):
    lines = RawTables.load(spark, small).order_detail
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert partitions_for(lines) == usual
    assert partitions_for(lines, 10_000) > 2 * partitions_for(lines, 30_000) > 2 * usual


def test_product_summary_keeps_no_sets_in_memory(spark, tiny):
    plan = plan_text(jobs.product_sales_summary(spark, tiny))
    assert "collect_set" not in plan and "ObjectHashAggregate" not in plan


@pytest.mark.parametrize("name", ["cross_mart_revenue_check", "mart_quality_report", "sql_assertion_suite",
                                  "cross_sell_recommendations"])
def test_results_over_many_marts_join_the_lines_once(spark, tiny, name):
    assert "sales_order_detail" not in plan_text(getattr(jobs, name)(spark, tiny))
