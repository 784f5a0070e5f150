"""Marts of past run dates depend only on the sales up to then and are stored date by date."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans.backfill import DATED_MARTS, folder_of
from salesmart.sources import sinks


def test_a_date_is_replaced_alone_and_later_sales_change_nothing(spark, tiny):
    target, dates = tempfile.mkdtemp(prefix="salesmart-test-"), (dt.date(2023, 6, 30), dt.date(2024, 6, 30))
    both = {tuple(r) for r in jobs.mart_backfill(spark, tiny, target, dates).collect()}
    assert {(r[0], r[1]) for r in both} >= {(date, "customer_lifetime_value") for date in dates}
    version = lambda date: [sinks.current_version(spark, folder_of(target, date), mart) for mart in DATED_MARTS]
    first, second = map(version, dates)
    # The same tables without the orders placed after the earlier date.
    past = tempfile.mkdtemp(prefix="salesmart-test-")
    for name in ("sales_order_header", "sales_order_detail", "sales_customer", "sales_territory", "product_master",
                 "product_subcategory", "product_category"):
        df = spark.read.parquet(f"{tiny}/{name}.parquet")
        if name == "sales_order_header":
            df = df.where(F.col("order_date") <= F.lit(dates[0]))
        df.write.parquet(f"{past}/{name}.parquet")
    again = {tuple(r) for r in jobs.mart_backfill(spark, past, target, dates[:1]).collect()}
    assert again == {r for r in both if r[0] == dates[0]}
    assert version(dates[1]) == second and not set(version(dates[0])) & set(first)
    assert sinks.read_published(spark, target, "customer_lifetime_value") is None
