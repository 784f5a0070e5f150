"""Gross profit of products against their standard cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.exprs import pct
from salesmart.functions.joins import bounded_broadcast


def product_gross_profit(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue, cost and profit per order year and product.

    A product's present standard cost applies to all years.  Where it is
    missing or not above 0, cost and everything derived from it is NULL.
    """
    catalog = products.select("product_id", "product_name", "category_name",
                              F.when(F.col("standard_cost") > 0, F.col("standard_cost")).alias("unit_cost"))
    total = F.coalesce("line_total", F.lit(0))
    below = F.col("line_total") < F.col("order_quantity") * F.col("unit_cost")
    money = lambda amount: amount.cast("decimal(38,6)")
    sums = (sales.select("order_year", "product_id", "order_quantity", "line_total")
            .join(bounded_broadcast(catalog), "product_id", "left")
            .groupBy("order_year", "product_id", "product_name", "category_name", "unit_cost")
            .agg(F.sum("order_quantity").alias("units"), money(F.sum(total)).alias("revenue"),
                 money(F.sum(F.when(below, total).otherwise(0))).alias("_below")))
    costed = sums.withColumn("cost", money(F.col("units") * F.col("unit_cost")))
    return costed.withColumn("gross_profit", money(F.col("revenue") - F.col("cost"))).select(
        "order_year", "product_id", "product_name", "category_name", "units", "revenue", "cost", "gross_profit",
        pct(F.col("gross_profit"), F.col("revenue")).alias("gross_margin_pct"),
        F.when(F.col("unit_cost").isNotNull(), F.col("_below")).alias("below_cost_revenue"))


def _profit_sql() -> str:
    from salesmart.operators.enrich import _staged
    return _staged("""
, costed AS (
  SELECT s.order_year, s.product_id, p.product_name, p.category_name, s.order_quantity AS q,
    coalesce(s.line_total, 0) AS total, s.line_total, CASE WHEN p.standard_cost > 0 THEN p.standard_cost END AS unit_cost
  FROM enrich_sales s LEFT JOIN product_categories p ON s.product_id = p.product_id),
sums AS (
  SELECT order_year, product_id, product_name, category_name, CAST(sum(q) AS BIGINT) AS units,
    CAST(sum(total) AS DECIMAL(38,6)) AS revenue, CAST(sum(q * unit_cost) AS DECIMAL(38,6)) AS cost,
    CASE WHEN unit_cost IS NOT NULL THEN
      CAST(coalesce(sum(total) FILTER (line_total < q * unit_cost), 0) AS DECIMAL(38,6)) END AS below_cost_revenue
  FROM costed GROUP BY order_year, product_id, product_name, category_name, unit_cost)
SELECT order_year, product_id, product_name, category_name, units, revenue, cost,
  revenue - cost AS gross_profit,
  CASE WHEN revenue <> 0 THEN round(CAST(100 * CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE)
    AS DECIMAL(30,8)), 2)::DOUBLE END AS gross_margin_pct, below_cost_revenue
FROM sums""".replace("\n, costed", ", costed", 1))


# DuckDB statement of what ``product_gross_profit`` returns.
PRODUCT_GROSS_PROFIT_SQL = _profit_sql()
