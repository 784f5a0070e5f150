"""Operational and trend reports: shipping, discounts, order status,
territory and category growth, ABC mix per category, and revenue by weekday
and season.

Period-over-period comparisons look up the previous calendar period
explicitly (previous year, previous month), so a gap yields NULL rather than
comparing with an older period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.exprs import as_exact, first_match, growth_pct, pct
from salesmart.functions.joins import bounded_broadcast
from salesmart.operators.facts import MONEY_SUM


def shipping_performance(orders: DataFrame) -> DataFrame:
    """Monthly shipping speed and on-time delivery per channel (order grain)."""
    shipped = F.col("ship_date").isNotNull()
    return (
        orders.groupBy("order_year", "order_month", "sales_channel")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(shipped).alias("shipped_orders"),
            F.avg(F.when(shipped, F.col("days_to_ship"))).alias("avg_days_to_ship"),
            F.count_if(F.col("is_on_time_delivery")).alias("on_time_orders"),
        )
        .withColumn("on_time_pct", pct(as_exact("on_time_orders"), as_exact("shipped_orders")))
    )


def discount_impact(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Yearly gross sales, discount given and net revenue per discount tier,
    summed as exact decimals."""
    gross = F.col("order_quantity") * F.col("unit_price")
    return (
        lines.select("order_id", "order_quantity", "unit_price", "discount", "line_total",
                     "discount_tier")
        .join(orders.select("order_id", "order_year"), "order_id")
        .groupBy("order_year", "discount_tier")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("order_quantity").cast("bigint").alias("units"),
            F.sum(gross).cast(MONEY_SUM).alias("gross_amount"),
            F.sum(gross * F.col("discount")).cast(T.DecimalType(38, 8)).alias("discount_given"),
            F.sum("line_total").cast(MONEY_SUM).alias("net_revenue"),
        )
    )


def order_status_summary(orders: DataFrame) -> DataFrame:
    """Yearly orders and order value per status, showing how much rejected and
    cancelled business the revenue figures include."""
    return orders.groupBy("order_year", "status_description").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("is_order_completed")).alias("completed_orders"),
        F.sum("total_due").cast(T.DecimalType(38, 4)).alias("total_due_sum"),
        F.count_if(F.col("sales_channel") == "Online").alias("online_orders"),
    )


def territory_yearly_growth(sales: DataFrame) -> DataFrame:
    """Yearly revenue per territory with growth over its previous calendar
    year (NULL when that year has no lines)."""
    yearly = (
        sales.where(F.col("territory_id").isNotNull())
        .groupBy("territory_id", "territory_name", "region", "order_year")
        .agg(F.sum("line_total").cast(MONEY_SUM).alias("total_revenue"),
             F.count_distinct("order_id").alias("total_orders"))
    )
    per_territory = Window.partitionBy("territory_id").orderBy("order_year")
    prev_year = F.lag("order_year").over(per_territory)
    prev_rev = F.lag("total_revenue").over(per_territory)
    out = yearly.withColumn(
        "prev_year_revenue", F.when(prev_year == F.col("order_year") - 1, prev_rev))
    return out.withColumn("yoy_growth_pct",
                          growth_pct(F.col("total_revenue"), F.col("prev_year_revenue")))


def category_revenue_trend(trend: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue and units per category with growth over the category's
    previous calendar month."""
    cats = bounded_broadcast(
        products.select(F.col("product_id").alias("product_key"), "category_name"))
    monthly = (
        trend.join(cats, "product_key", "left")
        .groupBy("category_name", "year_month")
        .agg(F.sum("monthly_revenue").cast(MONEY_SUM).alias("monthly_revenue"),
             F.sum("monthly_units").cast("bigint").alias("monthly_units"))
    )
    per_category = Window.partitionBy("category_name").orderBy("year_month")
    prev_month = F.lag("year_month").over(per_category)
    prev_rev = F.lag("monthly_revenue").over(per_category)
    out = monthly.withColumn(
        "prev_month_revenue",
        F.when(prev_month == F.add_months(F.col("year_month"), -1), prev_rev))
    return out.withColumn("mom_growth_pct",
                          growth_pct(F.col("monthly_revenue"), F.col("prev_month_revenue")))


def category_abc_mix(portfolio: DataFrame, products: DataFrame) -> DataFrame:
    """Products and revenue per category and ABC class, with the share of all
    product revenue."""
    cats = products.select("product_id", "category_name")
    mix = (
        portfolio.select("product_id", "abc_category", "total_revenue")
        .join(cats, "product_id", "left")
        .groupBy("category_name", "abc_category")
        .agg(F.count(F.lit(1)).alias("product_count"),
             F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue"))
    )
    grand = F.sum("total_revenue").over(Window.partitionBy())
    return mix.withColumn("revenue_share_pct", pct(F.col("total_revenue"), grand))


def weekday_season_revenue(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Yearly lines, orders and revenue on weekdays against weekends and by
    season, through the calendar dimension.

    The calendar holds one row per day of a fixed 31-year span, so its size
    is bounded by construction and it is broadcast.
    """
    days = calendar.select(
        F.col("date_day").alias("order_date"), "is_weekend",
        first_match([(F.col("is_winter") == 1, "winter"), (F.col("is_spring") == 1, "spring"),
                     (F.col("is_summer") == 1, "summer")], "fall").alias("season"))
    return (
        sales.join(F.broadcast(days), "order_date")
        .groupBy("order_year", "is_weekend", "season")
        .agg(F.count(F.lit(1)).alias("line_count"),
             F.count_distinct("order_id").alias("total_orders"),
             F.sum("line_total").cast(MONEY_SUM).alias("total_revenue"))
    )


# DuckDB statements of what the reports return over the raw tables.
def _report_sql(sql: str) -> str:
    from salesmart.operators.enrich import _staged
    return _staged(sql)


SHIPPING_PERFORMANCE_SQL = _report_sql("""
SELECT order_year, order_month, sales_channel, count(*) AS orders,
  count(*) FILTER (WHERE ship_date IS NOT NULL) AS shipped_orders,
  avg(CASE WHEN ship_date IS NOT NULL THEN days_to_ship END) AS avg_days_to_ship,
  count(*) FILTER (WHERE is_on_time_delivery) AS on_time_orders,
  CAST(round(CAST(100 * count(*) FILTER (WHERE is_on_time_delivery)
    / nullif(count(*) FILTER (WHERE ship_date IS NOT NULL), 0) AS DECIMAL(30,8)), 2) AS DOUBLE)
    AS on_time_pct
FROM enrich_orders GROUP BY 1, 2, 3""")

DISCOUNT_IMPACT_SQL = _report_sql("""
SELECT o.order_year, l.discount_tier, count(*) AS line_count,
  CAST(sum(l.order_quantity) AS BIGINT) AS units,
  CAST(sum(l.order_quantity * l.unit_price) AS DECIMAL(38,6)) AS gross_amount,
  CAST(sum(l.order_quantity * l.unit_price * l.discount) AS DECIMAL(38,8)) AS discount_given,
  CAST(sum(l.line_total) AS DECIMAL(38,6)) AS net_revenue
FROM clean_order_lines l JOIN enrich_orders o ON l.order_id = o.order_id GROUP BY 1, 2""")

ORDER_STATUS_SUMMARY_SQL = _report_sql("""
SELECT order_year, status_description, count(*) AS orders,
  count(*) FILTER (WHERE is_order_completed) AS completed_orders,
  CAST(sum(total_due) AS DECIMAL(38,4)) AS total_due_sum,
  count(*) FILTER (WHERE sales_channel = 'Online') AS online_orders
FROM enrich_orders GROUP BY 1, 2""")

TERRITORY_YEARLY_GROWTH_SQL = _report_sql(""", yearly AS (
  SELECT territory_id, territory_name, region, order_year,
    CAST(sum(line_total) AS DECIMAL(38,6)) AS total_revenue,
    count(DISTINCT order_id) AS total_orders
  FROM enrich_sales WHERE territory_id IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT y.*, p.total_revenue AS prev_year_revenue,
  CASE WHEN p.total_revenue > 0 THEN CAST(round(CAST(100 * (y.total_revenue - p.total_revenue)
    / p.total_revenue AS DECIMAL(30,8)), 2) AS DOUBLE) END AS yoy_growth_pct
FROM yearly y LEFT JOIN yearly p
  ON y.territory_id = p.territory_id AND p.order_year = y.order_year - 1""")

CATEGORY_REVENUE_TREND_SQL = _report_sql(""", monthly AS (
  SELECT p.category_name, CAST(date_trunc('month', e.order_date) AS DATE) AS year_month,
    CAST(sum(e.line_total) AS DECIMAL(38,6)) AS monthly_revenue,
    CAST(sum(e.order_quantity) AS BIGINT) AS monthly_units
  FROM enrich_sales e LEFT JOIN product_categories p ON e.product_id = p.product_id
  GROUP BY 1, 2)
SELECT m.*, p.monthly_revenue AS prev_month_revenue,
  CASE WHEN p.monthly_revenue > 0 THEN CAST(round(CAST(100 * (m.monthly_revenue
    - p.monthly_revenue) / p.monthly_revenue AS DECIMAL(30,8)), 2) AS DOUBLE) END
    AS mom_growth_pct
FROM monthly m LEFT JOIN monthly p ON m.category_name IS NOT DISTINCT FROM p.category_name
  AND p.year_month = CAST(m.year_month - INTERVAL 1 MONTH AS DATE)""")

WEEKDAY_SEASON_REVENUE_SQL = _report_sql("""
SELECT order_year, CAST(CASE WHEN dayofweek(order_date) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER)
    AS is_weekend,
  CASE WHEN month(order_date) IN (12, 1, 2) THEN 'winter'
       WHEN month(order_date) IN (3, 4, 5) THEN 'spring'
       WHEN month(order_date) IN (6, 7, 8) THEN 'summer' ELSE 'fall' END AS season,
  count(*) AS line_count, count(DISTINCT order_id) AS total_orders,
  CAST(sum(line_total) AS DECIMAL(38,6)) AS total_revenue
FROM enrich_sales WHERE order_date BETWEEN DATE '2000-01-01' AND DATE '2030-12-31'
GROUP BY 1, 2, 3""")


def _category_abc_mix_sql() -> str:
    from salesmart.operators.products import ABC_CLASSIFICATION_SQL
    head, tail = ABC_CLASSIFICATION_SQL.rsplit("\nSELECT *, CASE", 1)
    return head + "\n, abc AS (SELECT *, CASE" + tail + """),
mix AS (
  SELECT p.category_name, abc.abc_category, count(*) AS product_count,
    CAST(sum(abc.total_revenue) AS DECIMAL(38,6)) AS total_revenue
  FROM abc LEFT JOIN product_categories p ON abc.product_id = p.product_id GROUP BY 1, 2)
SELECT *, CAST(round(CAST(100 * total_revenue / nullif(sum(total_revenue) OVER (), 0)
  AS DECIMAL(30,8)), 2) AS DOUBLE) AS revenue_share_pct
FROM mix"""


CATEGORY_ABC_MIX_SQL = _category_abc_mix_sql()
