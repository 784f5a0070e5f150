"""Sales as they were: each line with the customer's attributes of its order date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.joins import bounded_broadcast
from salesmart.operators.enrich import classify_customers


def versions_on(days: DataFrame, history: DataFrame) -> DataFrame:
    """``days(customer_id, day)`` plus ``version`` and ``current``, two structs.

    ``version`` is the customer's latest version that began on or before
    ``day``, or the first one for earlier days; ``current`` is the last one.
    Versions and asked days are put in one order per customer, which costs one
    sort where a range join would compare every day with every version.  Both
    are first reduced to one row per calendar day, so no customer has more rows
    than the calendar has days.
    """
    version = F.struct("valid_from", "customer_type", "account_number", "territory_id")
    began = classify_customers(history).select(
        "customer_id", F.to_date("valid_from").alias("day"), version.alias("version"), F.lit(False).alias("asked"))
    asked = days.select("customer_id", "day", F.lit(None).cast(began.schema["version"].dataType).alias("version"),
                        F.lit(True).alias("asked"))
    events = (began.unionByName(asked).groupBy("customer_id", "day")
              .agg(F.max("version").alias("version"), F.max("asked").alias("asked")))
    in_order = Window.partitionBy("customer_id").orderBy("day")
    until = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    always = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return events.select(
        "customer_id", "day", "asked",
        F.coalesce(F.last("version", ignorenulls=True).over(until),
                   F.first("version", ignorenulls=True).over(always)).alias("version"),
        F.last("version", ignorenulls=True).over(always).alias("current")).where("asked").drop("asked")


def point_in_time_sales(sales: DataFrame, history: DataFrame) -> DataFrame:
    """One row per sales line with the customer type, account and home territory
    that held on the order date, and the home territory of today.

    Lines of no or an unknown customer keep NULLs in these columns.
    """
    days = sales.where("customer_id IS NOT NULL").select("customer_id", F.col("order_date").alias("day")).distinct()
    known = versions_on(days, history).withColumnRenamed("day", "order_date")
    lines = sales.select("order_id", "line_id", "customer_id", "order_date", "line_total")
    return lines.join(bounded_broadcast(known), ["customer_id", "order_date"], "left").select(
        "order_id", "line_id", "customer_id", "order_date", "line_total",
        F.col("version.valid_from").alias("version_from"), "version.customer_type", "version.account_number",
        F.col("version.territory_id").alias("home_territory_id"),
        F.col("current.territory_id").alias("current_territory_id"))


def _point_in_time_sql() -> str:
    from salesmart.operators.customers import CUSTOMER_HISTORY_SQL
    from salesmart.operators.enrich import _staged
    return _staged(f""", history AS ({CUSTOMER_HISTORY_SQL}),
dated AS (
  SELECT *, min(valid_from) OVER (PARTITION BY customer_id) = valid_from AS is_first FROM history),
choices AS (
  SELECT d.customer_id, d.order_date, h.*,
    row_number() OVER (PARTITION BY d.customer_id, d.order_date ORDER BY h.valid_from DESC) AS choice
  FROM (SELECT DISTINCT customer_id, order_date FROM enrich_sales) d
  JOIN (SELECT customer_id AS owner, person_id, store_id, territory_id, account_number, valid_from, is_first
        FROM dated) h
    ON h.owner = d.customer_id AND (CAST(h.valid_from AS DATE) <= d.order_date OR h.is_first))
SELECT s.order_id, s.line_id, s.customer_id, s.order_date, s.line_total, v.valid_from AS version_from,
  CASE WHEN v.owner IS NULL THEN NULL
       WHEN v.person_id IS NOT NULL AND v.store_id IS NULL THEN 'Individual'
       WHEN v.store_id IS NOT NULL AND v.person_id IS NULL THEN 'Store/Business'
       WHEN v.person_id IS NOT NULL THEN 'Store Contact' ELSE 'Unknown' END AS customer_type,
  v.account_number, v.territory_id AS home_territory_id, c.territory_id AS current_territory_id
FROM enrich_sales s
LEFT JOIN choices v ON v.customer_id = s.customer_id AND v.order_date = s.order_date AND v.choice = 1
LEFT JOIN history c ON c.customer_id = s.customer_id AND c.is_current""")


# DuckDB statement of what ``point_in_time_sales`` returns.
POINT_IN_TIME_SALES_SQL = _point_in_time_sql()
