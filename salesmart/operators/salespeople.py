"""Sales per salesperson and territory against the salesperson's quota."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.joins import bounded_broadcast
from salesmart.operators.facts import MONEY_SUM
from salesmart.operators.performance import trailing_window


def salesperson_performance(sales: DataFrame, territories: DataFrame, people: DataFrame,
                            as_of: dt.date, months: int = 24) -> DataFrame:
    """Orders, customers and revenue of the trailing window per salesperson and territory.

    Listed salespeople without a sale get one row, in their home territory.
    ``quota_attainment`` compares a person's yearly revenue over all territories
    with the yearly quota.  The windows run over staff times territories.
    """
    keys, revenue = ["salesperson_id", "territory_id"], F.col("total_revenue")
    sold = (trailing_window(sales, as_of, months).where("salesperson_id IS NOT NULL")
            .groupBy(*keys, "order_id", "customer_id").agg(F.sum("line_total").alias("_revenue"))
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("total_orders"),
                                F.count_distinct("customer_id").alias("unique_customers"),
                                F.coalesce(F.sum("_revenue"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue")))
    zero = F.lit(0).cast("bigint")
    idle = people.join(sold, "salesperson_id", "left_anti").select(
        *keys, zero.alias("total_orders"), zero.alias("unique_customers"), zero.cast(MONEY_SUM).alias("total_revenue"))
    staff = people.select("salesperson_id", F.col("territory_id").alias("home_territory_id"),
                          F.col("hire_date").cast("date").alias("hire_date"), "sales_quota")
    in_territory = Window.partitionBy("territory_id").orderBy(F.desc("total_revenue"))
    yearly = F.sum(revenue).over(Window.partitionBy("salesperson_id")).cast("double") * 12 / months
    return (sold.unionByName(idle)
            .withColumns({"revenue_rank_in_territory": F.rank().over(in_territory), "_yearly": yearly})
            .join(bounded_broadcast(territories.select("territory_id", "territory_name")), "territory_id", "left")
            .join(bounded_broadcast(staff), "salesperson_id", "left")
            .select(*keys, "territory_name", "total_orders", "unique_customers", "total_revenue",
                    "revenue_rank_in_territory", "home_territory_id", "hire_date", "sales_quota",
                    F.try_divide("_yearly", F.col("sales_quota").cast("double")).alias("quota_attainment")))


def _performance_sql() -> str:
    from salesmart.operators.enrich import _staged
    return _staged("""
, sold AS (
  SELECT salesperson_id, territory_id, count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers, CAST(coalesce(sum(line_total), 0) AS DECIMAL(38,6)) AS total_revenue
  FROM enrich_sales WHERE salesperson_id IS NOT NULL AND order_date >= DATE '2022-12-31' GROUP BY 1, 2),
everyone AS (
  SELECT * FROM sold UNION ALL
  SELECT salesperson_id, territory_id, 0, 0, 0 FROM sales_person
  WHERE salesperson_id NOT IN (SELECT salesperson_id FROM sold))
SELECT e.salesperson_id, e.territory_id, t.territory_name, total_orders, unique_customers, total_revenue,
  CAST(rank() OVER (PARTITION BY e.territory_id ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank_in_territory,
  p.territory_id AS home_territory_id, CAST(p.hire_date AS DATE) AS hire_date, p.sales_quota,
  CASE WHEN p.sales_quota <> 0 THEN
    CAST(sum(total_revenue) OVER (PARTITION BY e.salesperson_id) AS DOUBLE) / 2 / CAST(p.sales_quota AS DOUBLE) END
    AS quota_attainment
FROM everyone e LEFT JOIN clean_territories t ON e.territory_id = t.territory_id
LEFT JOIN sales_person p ON e.salesperson_id = p.salesperson_id""".replace("\n, sold", ", sold", 1))


# DuckDB statement of what ``salesperson_performance`` returns for as_of 2024-12-31.
SALESPERSON_PERFORMANCE_SQL = _performance_sql()
