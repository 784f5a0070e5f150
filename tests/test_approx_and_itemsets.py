"""Approximate aggregates within their stated error, and frequent itemsets
against a brute-force count."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans.model import SalesModel


def test_approx_distinct_customers_within_five_percent(spark, small):
    sales = SalesModel.from_folder(spark, small).sales
    exact = {(r[0], r[1], r[2]): (r[3], r[4]) for r in sales.groupBy(
        "order_year", "order_month", "sales_channel").agg(
        F.count(F.lit(1)), F.count_distinct("customer_id")).collect()}
    got = jobs.approx_monthly_distinct_customers(spark, small).collect()
    assert len(got) == len(exact)
    for r in got:
        lines, customers = exact[(r.order_year, r.order_month, r.sales_channel)]
        assert r.line_count == lines
        assert abs(r.approx_customers - customers) <= 0.05 * customers


def test_approx_percentiles_within_rank_bound(spark, small):
    summary = SalesModel.from_folder(spark, small).product_sales_summary
    got = jobs.approx_quantity_percentiles(spark, small).first()
    for col, p, est in [("total_quantity_sold", 0.5, got.q50_quantity),
                        ("total_quantity_sold", 0.8, got.q80_quantity),
                        ("total_orders", 0.5, got.q50_orders),
                        ("total_orders", 0.8, got.q80_orders)]:
        values = sorted(r[0] for r in summary.select(col).collect() if r[0] is not None)
        n = len(values)
        positions = [i + 1 for i, v in enumerate(values) if v == est]
        assert positions, f"{col} estimate {est} is not a value of the column"
        assert min(abs(pos - p * n) for pos in positions) <= 0.01 * n + 1


def test_approx_top_products_within_bounds(spark, small):
    sales = SalesModel.from_folder(spark, small).sales
    total = sales.count()
    exact = {r[0]: r[1] for r in sales.groupBy("product_id").count().collect()}
    got = jobs.approx_top_products(spark, small).collect()
    assert len(got) <= 20 and len({r.product_id for r in got}) == len(got)
    for r in got:
        assert abs(r.approx_line_count - exact[r.product_id]) <= 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[19]
    listed = {r.product_id for r in got}
    for pid, n in exact.items():
        if n > twentieth + 0.002 * total:
            assert pid in listed


def test_frequent_itemsets_equal_brute_force(spark, small):
    as_of = dt.date(2024, 12, 31)
    sales = SalesModel.from_folder(spark, small).sales
    window = sales.where(F.col("order_date") >= F.add_months(F.lit(as_of), -12))
    baskets = [set(r[1]) for r in window.groupBy("order_id").agg(
        F.collect_set("product_id")).collect()]
    n = len(baskets)
    threshold = max(5.0, 0.005 * n)
    expected: dict[tuple, int] = {}
    level = Counter(frozenset([p]) for b in baskets for p in b)
    size = 1
    while level:
        frequent = {s: c for s, c in level.items() if c >= threshold}
        expected.update({tuple(sorted(s)): c for s, c in frequent.items()})
        size += 1
        items = sorted({p for s in frequent for p in s})
        candidates = {frozenset(c) for c in combinations(items, size)
                      if all(frozenset(sub) in frequent for sub in combinations(c, size - 1))}
        level = Counter(c for b in baskets for c in candidates if c <= b)
    got = {tuple(r["items"]): (r["order_count"], r["itemset_size"], r["support"])
           for r in jobs.frequent_product_itemsets(spark, small).collect()}
    assert set(got) == set(expected)
    for items, (count, size_, support) in got.items():
        assert count == expected[items] and size_ == len(items)
        assert math.isclose(support, count / n)
