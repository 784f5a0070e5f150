"""Incremental, streaming and published results equal a full rebuild."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators import customers
from salesmart.plans import refresh
from salesmart.plans.model import SalesModel
from salesmart.sources import sinks
from salesmart.sources.raw import RawTables, source_path
from tests.frames import assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="salesmart-test-")


def _copy(spark, source: str, halves: dict[str, str] | None = None) -> tuple[str, dict]:
    """The raw tables of ``source`` in a new folder; of tables in ``halves`` only the
    rows that fulfil the condition, and the other rows for later."""
    folder, later = _scratch(), {}
    for name, df in RawTables.load(spark, source).by_name().items():
        if condition := (halves or {}).get(name):
            later[name] = df.where(f"NOT coalesce({condition}, false)")
            df = df.where(condition)
        df.write.parquet(source_path(folder, name))
    return folder, later


def _files(folder: str) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet") if p.is_file()}


def test_incremental_refresh_continues_with_new_files(spark, odd):
    folder, later = _copy(spark, odd, {"sales_order_header": "order_id % 3 > 0", "sales_order_detail": "line_id % 4 > 0",
                                       "sales_customer": "year(modified_date) < 2024", "product_master": "product_id % 9 > 0"})
    target = _scratch()
    for _ in range(2):
        got = jobs.incremental_fact_refresh(spark, folder, target)
        full = jobs.enrich_sales(spark, folder)
        assert_same_rows(_rows(got), _rows(full), full.columns)
        for name, df in later.items():
            df.write.mode("append").parquet(source_path(folder, name))
        later = {}
    before = _files(f"{target}/incremental_fact/fact")
    jobs.incremental_fact_refresh(spark, folder, target)
    assert _files(f"{target}/incremental_fact/fact") == before


def test_customer_history_closes_intervals_of_later_versions(spark, odd):
    folder, later = _copy(spark, odd, {"sales_customer": "year(modified_date) < 2023"})
    target = _scratch()
    first = jobs.customer_history(spark, folder, target)
    open_before = {r["customer_id"] for r in first.where("is_current").collect()}
    later["sales_customer"].write.mode("append").parquet(source_path(folder, "sales_customer"))
    got = jobs.customer_history(spark, folder, target)
    whole = customers.customer_history(RawTables.load(spark, odd).customer)
    assert_same_rows(_rows(got), _rows(whole), whole.columns)
    assert open_before & {r["customer_id"] for r in got.where("NOT is_current").collect()}


def test_publish_hides_unfinished_versions(spark, tiny):
    target = _scratch()
    df = spark.range(5)
    assert sinks.read_published(spark, target, "t") is None
    sinks.publish_table(df, target, "t")
    # A stopped attempt: written but never published.
    sinks.write_version(spark.range(100), target, "t")
    assert sinks.read_published(spark, target, "t").count() == 5


def test_daily_refresh_publishes_every_mart(spark, tiny):
    target = _scratch()
    counts = {r.mart_name: r.row_count for r in
              jobs.daily_mart_refresh(spark, tiny, target).collect()}
    assert set(counts) == set(refresh.MART_NAMES)
    model = SalesModel.from_folder(spark, tiny)
    assert counts["calendar_dimension"] == 11323
    assert counts["sales_transactions"] == model.enriched_sales.count()
    stored = sinks.read_published(spark, target, "monthly_sales")
    assert stored.count() == counts["monthly_sales"]
    # A rerun replaces every mart with one complete version of the same rows.
    again = {r.mart_name: r.row_count for r in
             jobs.mart_refresh_restart(spark, tiny, target).collect()}
    assert again == counts


def test_gated_refresh_stops_at_failed_staging(spark, tiny):
    target = _scratch()
    out = {r.layer: (r.status, r.failed_rules)
           for r in jobs.gated_mart_refresh(spark, tiny, target).collect()}
    assert out["staging"][0] == "failed" and out["staging"][1] > 0
    assert out["intermediate"] == ("skipped", 0) and out["marts"] == ("skipped", 0)
    assert sinks.read_published(spark, target, "monthly_sales") is None


def _clean_copy(spark, source: str) -> str:
    """The tiny tables with every row that breaks a staging rule removed."""
    raw = RawTables.load(spark, source)
    folder = _scratch()
    customers = raw.customer.where(F.col("customer_id").isNotNull())
    single = customers.groupBy("customer_id").count().where("count = 1").select("customer_id")
    customers = customers.join(single, "customer_id", "left_semi")
    model = SalesModel(raw)
    good_orders = (model.enriched_orders
                   .where(F.col("customer_id").isNotNull() & F.col("total_due").isNotNull())
                   .join(single, "customer_id", "left_semi").select("order_id"))
    headers = raw.order_header.join(good_orders, "order_id", "left_semi")
    lines = (raw.order_detail.dropDuplicates()
             .where("line_id IS NOT NULL AND product_id IS NOT NULL AND order_quantity > 0 "
                    "AND unit_price > 0 AND line_total IS NOT NULL")
             .join(good_orders, "order_id", "left_semi"))
    once = lines.groupBy("line_id").count().where("count = 1").select("line_id")
    lines = lines.join(once, "line_id", "left_semi")
    numbers = raw.product.groupBy("product_number").count().where("count = 1")
    products = (raw.product.where(F.col("product_name").isNotNull())
                .join(numbers.select("product_number"), "product_number", "left_semi"))
    lines = lines.join(products.select("product_id"), "product_id", "left_semi")
    tables = {"sales_order_header": headers, "sales_order_detail": lines,
              "sales_customer": customers,
              "sales_territory": raw.territory.where(F.col("territory_name").isNotNull()),
              "product_master": products, "product_subcategory": raw.subcategory,
              "product_category": raw.category.where(F.col("category_name").isNotNull())}
    for name, df in tables.items():
        df.select(*RawTables.load(spark, source).by_name()[name].columns).write.parquet(
            f"{folder}/{name}.parquet")
    return folder


def test_gated_refresh_tests_marts_before_publishing(spark, tiny):
    source = _clean_copy(spark, tiny)
    target = _scratch()
    out = {r.layer: (r.status, r.failed_rules)
           for r in jobs.gated_mart_refresh(spark, source, target).collect()}
    assert out["staging"] == ("passed", 0) and out["intermediate"] == ("passed", 0)
    # No sales in 2011, so the yearly revenue floor fails and nothing is published.
    assert out["marts"][0] == "failed" and out["marts"][1] >= 1
    assert sinks.read_published(spark, target, "sales_transactions") is None


def test_gated_refresh_publishes_marts_that_pass(spark, tiny):
    source, target = _clean_copy(spark, tiny), _scratch()
    last_day = jobs.enrich_sales(spark, source).agg(F.max("order_date").cast("date")).first()[0]
    out = {r.layer: (r.status, r.failed_rules)
           for r in jobs.gated_mart_refresh(spark, source, target, as_of=last_day,
                                             year=last_day.year, floor=1).collect()}
    assert out["marts"] == ("passed", 0)
    for mart in ("sales_transactions", "monthly_sales", "customer_lifetime_value", "product_associations"):
        assert sinks.read_published(spark, target, mart) is not None


def test_a_damaged_mart_stays_unpublished(spark, tiny, monkeypatch):
    source, target = _clean_copy(spark, tiny), _scratch()
    build = refresh.MART_BUILDERS["territory_roi"]
    monkeypatch.setitem(refresh.MART_BUILDERS, "territory_roi",
                        lambda m: build(m).withColumn("roi_category", F.lit("Unheard of")))
    last_day = jobs.enrich_sales(spark, source).agg(F.max("order_date").cast("date")).first()[0]
    out = {r.layer: (r.status, r.failed_rules)
           for r in jobs.gated_mart_refresh(spark, source, target, as_of=last_day, year=last_day.year, floor=1).collect()}
    assert out["intermediate"] == ("passed", 0) and out["marts"] == ("failed", 1)
    assert sinks.read_published(spark, target, "territory_roi") is None


def test_mart_quality_report_covers_every_rule(spark, tiny):
    from salesmart.plans import checks
    report = jobs.mart_quality_report(spark, tiny)
    rows = report.collect()
    assert report.columns == ["table_name", "rule", "column_name", "failures"]
    assert len(rows) == len(checks.MART_RULES)
    # Every label the marts produce is one of their accepted values.
    assert all(r.failures == 0 for r in rows if r.rule == "accepted_values")
    # Keys the marts promise to be unique are unique.
    assert all(r.failures == 0 for r in rows
               if r.rule == "unique" and r.table_name != "sales_transactions")
