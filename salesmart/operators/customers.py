"""Customer analytics: lifetime value, value segments per territory, cohort
retention and the type-2 customer history.

Customers grow with the business, so nothing here ranks them in a single
partition: the lifetime-value decile comes from a distributed global
position (``salesmart.functions.ranking``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.exprs import first_match, pct, as_exact
from salesmart.functions.joins import bounded_broadcast
from salesmart.functions.ranking import global_row_number, ntile_of
from salesmart.operators.facts import MONEY_SUM

CLV_SEGMENTS = [  # lifetime revenue lower bound -> segment
    (10000, "VIP"),
    (5000, "Premium"),
    (1000, "Regular"),
]
CLV_DEFAULT = "Basic"


def customer_lifetime_value(sales: DataFrame, customers: DataFrame, as_of: dt.date,
                            deciles: int = 10, segments: list[tuple[int, str]] = CLV_SEGMENTS) -> DataFrame:
    """Revenue, lifespan, monthly value, value segment and decile per customer.

    ``sales`` is the line-grain fact, ``customers`` the customer dimension.
    Customers who never bought are absent; ``avg_order_value`` is the mean
    line total.  Decile 1 holds the highest lifetime revenue, ties broken by
    customer key.
    """
    per_customer = (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").alias("customer_key"))
        .agg(
            F.min("order_date").alias("first_purchase_date"),
            F.max("order_date").alias("last_purchase_date"),
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("line_total").cast(MONEY_SUM).alias("lifetime_revenue"),
            F.avg("line_total").cast("double").alias("avg_order_value"),
        )
    )
    rev = F.col("lifetime_revenue")
    lifespan = F.datediff(F.col("last_purchase_date"), F.col("first_purchase_date"))
    shaped = per_customer.withColumn("customer_lifespan_days", lifespan).withColumns({
        "customer_segment": first_match([(rev >= lo, label) for lo, label in segments],
                                        CLV_DEFAULT),
        "monthly_value": F.when(F.col("customer_lifespan_days") == 0, rev.cast("double"))
        .otherwise(rev.cast("double") / (F.col("customer_lifespan_days") / F.lit(30.0))),
    })
    dims = customers.select(
        F.col("customer_id").alias("customer_key"), F.col("customer_id"), "account_number",
        "customer_type", "business_segment", "account_status", "territory_status")
    joined = shaped.join(dims, "customer_key", "left")
    numbered, total = global_row_number(
        joined, [F.desc_nulls_last("lifetime_revenue"), F.asc("customer_key")], "_pos")
    return numbered.select(
        "customer_key", "first_purchase_date", "last_purchase_date", "total_orders",
        "lifetime_revenue", "avg_order_value", "customer_lifespan_days", "customer_segment",
        "monthly_value", ntile_of(F.col("_pos"), total, deciles).alias("clv_decile"),
        "customer_id", "account_number", "customer_type", "business_segment",
        "account_status", "territory_status", F.lit(as_of).alias("updated_at"),
    )


def clv_by_territory(clv: DataFrame, customers: DataFrame, territories: DataFrame) -> DataFrame:
    """Customers, lifetime revenue and mean monthly value per home territory
    and value segment.  The territory is the customer's current one."""
    home = customers.select(F.col("customer_id").alias("customer_key"), "territory_id")
    names = bounded_broadcast(territories.select("territory_id", "territory_name", "region"))
    return (
        clv.select("customer_key", "customer_segment", "lifetime_revenue", "monthly_value")
        .join(home, "customer_key", "left")
        .join(names, "territory_id", "left")
        .groupBy("territory_name", "region", "customer_segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("lifetime_revenue").cast(MONEY_SUM).alias("lifetime_revenue"),
            F.avg("monthly_value").alias("avg_monthly_value"),
        )
    )


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first purchase and counted
    active in each later month.

    The work is two aggregations: distinct (customer, month) pairs, whose
    minimum per customer is the cohort, then counts per (cohort, offset).
    """
    active = (
        sales.where(F.col("customer_id").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("active_month"))
        .distinct()
    )
    cohort_of = Window.partitionBy("customer_id")
    tagged = active.withColumn("cohort_month", F.min("active_month").over(cohort_of))
    tagged = tagged.withColumn(
        "months_since",
        F.months_between(F.col("active_month"), F.col("cohort_month")).cast("int"))
    sizes = (tagged.where(F.col("months_since") == 0)
             .groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size")))
    counts = tagged.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        pct(as_exact("active_customers"), as_exact("cohort_size")).alias("retention_pct"))


def customer_history(raw_customers: DataFrame) -> DataFrame:
    """Type-2 history: one row per customer version with its validity interval.

    ``valid_to`` is the next version's ``modified_date``; the latest version
    is current.  Identical re-deliveries of a version count once.
    """
    versions = (
        raw_customers.where(F.col("customer_id").isNotNull())
        .dropDuplicates(["customer_id", "modified_date"])
    )
    per_customer = Window.partitionBy("customer_id").orderBy("modified_date")
    return versions.select(
        "customer_id", "person_id", "store_id", "territory_id", "account_number",
        F.col("modified_date").alias("valid_from"),
        F.lead("modified_date").over(per_customer).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


# DuckDB statement of what ``customer_lifetime_value`` returns for as_of 2024-12-31.
def _clv_sql() -> str:
    from salesmart.operators.enrich import _staged
    return _staged("""
, per_customer AS (
  SELECT customer_id AS customer_key, min(order_date) AS first_purchase_date,
    max(order_date) AS last_purchase_date, count(DISTINCT order_id) AS total_orders,
    CAST(sum(line_total) AS DECIMAL(38,6)) AS lifetime_revenue, avg(line_total) AS avg_order_value,
    CAST(max(order_date) - min(order_date) AS INTEGER) AS customer_lifespan_days
  FROM enrich_sales WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT p.*,
  CASE WHEN lifetime_revenue >= 10000 THEN 'VIP' WHEN lifetime_revenue >= 5000 THEN 'Premium'
       WHEN lifetime_revenue >= 1000 THEN 'Regular' ELSE 'Basic' END AS customer_segment,
  CASE WHEN customer_lifespan_days = 0 THEN CAST(lifetime_revenue AS DOUBLE)
       ELSE CAST(lifetime_revenue AS DOUBLE) / (customer_lifespan_days / 30.0) END AS monthly_value,
  CAST(ntile(10) OVER (ORDER BY lifetime_revenue DESC NULLS LAST, customer_key) AS INTEGER)
    AS clv_decile,
  c.customer_id, c.account_number, c.customer_type, c.business_segment, c.account_status,
  c.territory_status, DATE '2024-12-31' AS updated_at
FROM per_customer p LEFT JOIN classify_customers c ON p.customer_key = c.customer_id""").replace(
        "\n, per_customer", ", per_customer")


CUSTOMER_LIFETIME_VALUE_SQL = _clv_sql()

CLV_BY_TERRITORY_SQL = "\n, clv AS (SELECT p.*,".join(
    CUSTOMER_LIFETIME_VALUE_SQL.rsplit("\nSELECT p.*,", 1)) + """)
SELECT t.territory_name, t.region, clv.customer_segment, count(*) AS customers,
  CAST(sum(clv.lifetime_revenue) AS DECIMAL(38,6)) AS lifetime_revenue,
  avg(clv.monthly_value) AS avg_monthly_value
FROM clv LEFT JOIN classify_customers c ON clv.customer_key = c.customer_id
LEFT JOIN clean_territories t ON c.territory_id = t.territory_id
GROUP BY 1, 2, 3"""


def _cohort_sql() -> str:
    from salesmart.operators.enrich import _staged
    return _staged(""", active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS active_month
  FROM enrich_sales WHERE customer_id IS NOT NULL),
tagged AS (
  SELECT *, min(active_month) OVER (PARTITION BY customer_id) AS cohort_month FROM active),
shaped AS (
  SELECT *, CAST(date_diff('month', cohort_month, active_month) AS INTEGER) AS months_since
  FROM tagged),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM shaped WHERE months_since = 0
          GROUP BY 1)
SELECT s.cohort_month, s.months_since, z.cohort_size, count(*) AS active_customers,
  CAST(round(CAST(100 * count(*) / z.cohort_size AS DECIMAL(30,8)), 2) AS DOUBLE)
    AS retention_pct
FROM shaped s JOIN sizes z ON s.cohort_month = z.cohort_month
GROUP BY 1, 2, 3""")


CUSTOMER_COHORT_RETENTION_SQL = _cohort_sql()

CUSTOMER_HISTORY_SQL = """
WITH versions AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, modified_date) AS rn
                 FROM sales_customer WHERE customer_id IS NOT NULL) t WHERE rn = 1)
SELECT customer_id, person_id, store_id, territory_id, account_number,
  modified_date AS valid_from,
  lead(modified_date) OVER (PARTITION BY customer_id ORDER BY modified_date) AS valid_to,
  lead(modified_date) OVER (PARTITION BY customer_id ORDER BY modified_date) IS NULL
    AS is_current
FROM versions"""
