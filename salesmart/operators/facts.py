"""Sales facts: the stored line-grain fact and its monthly and quarterly rollups.

Rollups take the line-grain fact (``enrich_sales`` output or the stored
``sales_transactions`` table).  Order totals are summed and averaged over
lines, so an order with three lines contributes its total three times; the
columns are named ``total_order_value`` and ``avg_order_value`` for that
line-weighted figure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.exprs import pct

MONEY_SUM = T.DecimalType(38, 6)
DUE_SUM = T.DecimalType(38, 4)

B2C_TYPES = ("Individual",)
B2B_TYPES = ("Store/Business", "Store Contact")


ORDER_LEVEL = ["customer_id", "customer_type", "sales_channel", "order_revenue_category",
               "order_total_due"]


def segment_measures(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Every rollup measure per ``keys``, computed without replicating lines.

    ``keys`` must be attributes of the order (date parts, territory, channel,
    customer type, value band), as they are in every rollup.  Spark answers
    several distinct counts in one aggregate by copying each input row once
    per distinct column; here the lines are instead reduced in three
    map-side-combined steps:

    1. order grain: one row per order (its lines' count, revenue, quantity,
       extremes and revenue splits);
    2. customer grain: one row per (keys, customer), so distinct customers
       and customers per value band become plain counts;
    3. segment grain: sums of the above.

    Distinct products are the one line-level distinct count; they come from a
    separate (keys, product) aggregate joined back with NULL-safe keys.
    Order totals are weighted by the order's line count, which keeps the
    line-weighted ``total_order_value`` and ``avg_order_value``.
    """
    extra = [c for c in ORDER_LEVEL if c not in keys]
    ct, ch = F.col("customer_type"), F.col("sales_channel")
    rev = F.col("_revenue")
    band = F.col("order_revenue_category")
    orders = sales.groupBy("order_id", *keys, *extra).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("line_total").alias("_revenue"),
        F.count("line_total").alias("_revenue_n"),
        F.sum("order_quantity").alias("_qty"),
        F.min("line_total").alias("_min"),
        F.max("line_total").alias("_max"),
    ).withColumns({
        "_due_lines": F.col("order_total_due") * F.col("_lines"),
        "_due_n": F.when(F.col("order_total_due").isNotNull(), F.col("_lines")),
        "_b2c": F.when(ct.isin(*B2C_TYPES), rev).otherwise(F.lit(0)),
        "_b2b": F.when(ct.isin(*B2B_TYPES), rev).otherwise(F.lit(0)),
        "_online": F.when(ch == "Online", rev).otherwise(F.lit(0)),
        "_offline": F.when(ch == "Offline", rev).otherwise(F.lit(0)),
    })
    band_flags = {f"_{name}": band == label for name, label in ORDER_BANDS}
    summed = ["_lines", "_revenue", "_revenue_n", "_qty", "_due_lines", "_due_n", "_b2c",
              "_b2b", "_online", "_offline"]
    customers = orders.groupBy(*keys, "customer_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        *[F.sum(c).alias(c) for c in summed],
        F.min("_min").alias("_min"), F.max("_max").alias("_max"),
        *[F.count_if(flag).alias(f"{name}_orders") for name, flag in band_flags.items()],
    )
    known = F.col("customer_id").isNotNull()
    segments = customers.groupBy(*keys).agg(
        F.sum("_orders").alias("total_orders"),
        F.count("customer_id").alias("unique_customers"),
        F.sum("_lines").alias("total_line_items"),
        F.sum("_revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.try_divide(F.sum("_revenue").cast("double"), F.sum("_revenue_n")).alias("avg_line_value"),
        F.sum("_due_lines").cast(DUE_SUM).alias("total_order_value"),
        F.try_divide(F.sum("_due_lines").cast("double"), F.sum("_due_n")).alias("avg_order_value"),
        F.sum("_qty").cast("bigint").alias("total_quantity"),
        F.min("_min").alias("min_line_value"),
        F.max("_max").alias("max_line_value"),
        *[F.count_if(known & (F.col(f"{name}_orders") > 0)).alias(f"{name[1:]}_customers")
          for name in band_flags],
        *[F.sum(f"{name}_orders").cast("bigint").alias(f"{name[1:]}_orders")
          for name in band_flags],
        *[F.sum(f"_{s}").cast(MONEY_SUM).alias(f"{s}_revenue")
          for s in ("b2c", "b2b", "online", "offline")],
    )
    products = sales.groupBy(*keys).agg(F.count_distinct("product_id").alias("unique_products"))
    s, p = segments.alias("s"), products.alias("p")
    cond = None
    for k in keys:
        c = F.col(f"s.{k}").eqNullSafe(F.col(f"p.{k}"))
        cond = c if cond is None else cond & c
    return s.join(p, cond, "left").select("s.*", F.col("p.unique_products"))


ORDER_BANDS = [  # column stem -> order value label
    ("high_value", "High Value (10K+)"),
    ("medium_value", "Medium Value (1K-10K)"),
    ("low_value", "Low Value (100-1K)"),
    ("micro_value", "Micro Value (<100)"),
]

BASE_COLUMNS = ["total_orders", "unique_customers", "unique_products", "total_line_items",
                "total_revenue", "avg_line_value", "total_order_value", "avg_order_value"]
SPLIT_COLUMNS = ["b2c_revenue", "b2b_revenue", "online_revenue", "offline_revenue"]

MONTHLY_KEYS = ["order_year", "order_month", "territory_name", "region", "sales_channel",
                "customer_type", "order_revenue_category"]


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Counts and revenue per month, segment and order value band.

    NULL key values form their own group.
    """
    return segment_measures(sales, MONTHLY_KEYS).select(*MONTHLY_KEYS, *BASE_COLUMNS)


QUARTERLY_KEYS = ["territory_name", "region", "order_year", "order_quarter", "sales_channel"]


def territory_quarterly(sales: DataFrame) -> DataFrame:
    """Quarterly territory and channel totals with revenue splits, and the rank
    and share of each row within its region and quarter.

    The region window holds one row per territory and channel of a quarter,
    a set bounded by the territory list, so it stays small at any data size.
    """
    base = [c for c in BASE_COLUMNS if not c.startswith("avg_")]
    agg = segment_measures(sales.where(F.col("territory_name").isNotNull()),
                           QUARTERLY_KEYS).select(*QUARTERLY_KEYS, *base, *SPLIT_COLUMNS)
    region = Window.partitionBy("region", "order_year", "order_quarter")
    return agg.withColumns({
        "revenue_rank_in_region": F.rank().over(region.orderBy(F.desc("total_revenue"))),
        "revenue_share_in_region": pct(F.col("total_revenue"),
                                       F.sum("total_revenue").over(region)),
    })


# DuckDB statement of what ``monthly_sales`` returns over the raw tables.
def _monthly_sales_sql() -> str:
    from salesmart.operators.enrich import _staged
    return _staged("""
SELECT order_year, order_month, territory_name, region, sales_channel, customer_type,
  order_revenue_category, count(DISTINCT order_id) AS total_orders,
  count(DISTINCT customer_id) AS unique_customers, count(DISTINCT product_id) AS unique_products,
  count(*) AS total_line_items, CAST(sum(line_total) AS DECIMAL(38,6)) AS total_revenue,
  avg(line_total) AS avg_line_value, CAST(sum(order_total_due) AS DECIMAL(38,4)) AS total_order_value,
  avg(order_total_due) AS avg_order_value
FROM enrich_sales
GROUP BY order_year, order_month, territory_name, region, sales_channel, customer_type,
  order_revenue_category""")


MONTHLY_SALES_SQL = _monthly_sales_sql()


def _r2_sql(num: str, den: str) -> str:
    """DuckDB text of r2(num / den), NULL when den is 0."""
    return f"CAST(round(CAST(({num}) / nullif({den}, 0) AS DECIMAL(30,8)), 2) AS DOUBLE)"


SPLITS_SQL = """
  CAST(sum(CASE WHEN customer_type = 'Individual' THEN line_total ELSE 0 END) AS DECIMAL(38,6))
    AS b2c_revenue,
  CAST(sum(CASE WHEN customer_type IN ('Store/Business', 'Store Contact') THEN line_total ELSE 0
    END) AS DECIMAL(38,6)) AS b2b_revenue,
  CAST(sum(CASE WHEN sales_channel = 'Online' THEN line_total ELSE 0 END) AS DECIMAL(38,6))
    AS online_revenue,
  CAST(sum(CASE WHEN sales_channel = 'Offline' THEN line_total ELSE 0 END) AS DECIMAL(38,6))
    AS offline_revenue"""


def _territory_quarterly_sql() -> str:
    from salesmart.operators.enrich import _staged
    region = "PARTITION BY region, order_year, order_quarter"
    return _staged(f""", agg AS (
  SELECT territory_name, region, order_year, order_quarter, sales_channel,
    count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT product_id) AS unique_products, count(*) AS total_line_items,
    CAST(sum(line_total) AS DECIMAL(38,6)) AS total_revenue,
    CAST(sum(order_total_due) AS DECIMAL(38,4)) AS total_order_value, {SPLITS_SQL}
  FROM enrich_sales WHERE territory_name IS NOT NULL GROUP BY 1, 2, 3, 4, 5)
SELECT *,
  CAST(rank() OVER ({region} ORDER BY total_revenue DESC NULLS LAST) AS INTEGER)
    AS revenue_rank_in_region,
  {_r2_sql("100 * total_revenue", f"sum(total_revenue) OVER ({region})")}
    AS revenue_share_in_region
FROM agg""")


TERRITORY_QUARTERLY_SQL = _territory_quarterly_sql()
