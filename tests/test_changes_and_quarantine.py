"""Changes between mart versions, and refreshes that set bad rows aside."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators.quality import quality_report
from salesmart.plans import checks, quarantine, refresh
from salesmart.sources import sinks
from salesmart.sources.raw import RawTables, source_path


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="salesmart-test-")


def test_bad_rows_are_set_aside_and_the_rest_is_published(spark, tiny):
    source, target = _scratch(), _scratch()
    for name, df in RawTables.load(spark, tiny).by_name().items():
        if name == "product_master":  # two products share a number
            two = [r[0] for r in df.select("product_id").orderBy("product_id").limit(2).collect()]
            df = df.withColumn("product_number", F.when(F.col("product_id").isin(two), "same").otherwise(F.col("product_number")))
        if name == "sales_customer":  # the orders of this customer lose it, their lines lose the orders
            gone = df.where("customer_id IS NOT NULL").agg(F.min("customer_id")).first()[0]
            df = df.where(F.col("customer_id") != gone)
        df.write.parquet(source_path(source, name))
    model = jobs._model(spark, source)
    report = {r["table_name"]: r for r in jobs.quarantined_mart_refresh(spark, source, target).collect()}
    staged = checks.staging_tables(model)
    assert set(report) == set(staged) | set(refresh.MART_NAMES)
    for name, table in staged.items():
        assert report[name]["row_count"] + report[name]["quarantined_rows"] == table.count(), name
    apart = {name: sinks.read_published(spark, f"{target}/quarantine", name) for name in staged}
    numbers = Counter(r[0] for r in model.products.select("product_number").collect())
    twins = {number for number, n in numbers.items() if number is not None and n > 1}
    found = apart["clean_products"].where(F.array_contains(quarantine.BROKEN, "unique product_number")).collect()
    assert "same" in twins and Counter(r["product_number"] for r in found) == {number: numbers[number] for number in twins}
    orders = apart["enrich_orders"].where(F.col("customer_id") == gone)
    assert orders.count() == model.enriched_orders.where(F.col("customer_id") == gone).count()
    lines = model.lines.join(apart["enrich_orders"].select("order_id").distinct(), "order_id", "left_semi")
    assert lines.join(apart["clean_order_lines"], "line_id", "left_anti").isEmpty()
    kept = {name: sinks.read_published(spark, f"{target}/staged", name).where(F.size(quarantine.BROKEN) == 0) for name in staged}
    assert quality_report(kept, checks.STAGING_RULES).where("failures > 0").isEmpty()
    assert report["sales_transactions"]["row_count"] == report["clean_order_lines"]["row_count"]
