"""Approximate aggregates for dashboards where exact answers cost too much:
distinct buyers (HyperLogLog++), percentile cut points (Greenwald-Khanna
summaries) and heavy hitters (a frequent-items sketch).

Each sketch is built per partition and merged, so the work is one pass with
map-side partial aggregation and no per-key exact state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_monthly_distinct_customers(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line counts and approximate distinct buyers per month and channel.

    ``rsd`` is the HyperLogLog++ relative standard deviation; 0.01 keeps
    estimates well inside a 5 % error band.
    """
    return sales.groupBy("order_year", "order_month", "sales_channel").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))


def approx_quantity_percentiles(summary: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 80th percentile of product quantity and orders.

    With ``accuracy`` a, each estimate's rank is within n / a of the exact
    rank.
    """
    q = F.percentile_approx("total_quantity_sold", [0.5, 0.8], accuracy)
    o = F.percentile_approx("total_orders", [0.5, 0.8], accuracy)
    return summary.agg(q.alias("_q"), o.alias("_o")).select(
        F.col("_q")[0].cast("double").alias("q50_quantity"),
        F.col("_q")[1].cast("double").alias("q80_quantity"),
        F.col("_o")[0].cast("double").alias("q50_orders"),
        F.col("_o")[1].cast("double").alias("q80_orders"))


def approx_top_products(sales: DataFrame, k: int = 20, items_tracked: int = 10_000) -> DataFrame:
    """Approximate top ``k`` products by number of sales lines.

    A frequent-items sketch tracking ``items_tracked`` items bounds each
    count's error by a few parts in ``items_tracked`` of all lines.
    """
    top = sales.agg(F.expr(f"approx_top_k(product_id, {k}, {items_tracked})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").cast("bigint").alias("product_id"),
        F.col("t.count").cast("bigint").alias("approx_line_count"))
