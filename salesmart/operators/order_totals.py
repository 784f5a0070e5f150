"""Order headers against the sum of their lines."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.clean import CLEAN_ORDER_LINES_SQL, CLEAN_ORDERS_SQL, ORDER_LINE_QUARANTINE_SQL
from salesmart.operators.clean import distinct_lines, line_rejection_reason
from salesmart.operators.facts import MONEY_SUM


def order_total_reconciliation(orders: DataFrame, raw_lines: DataFrame,
                               tolerance: Decimal = Decimal("0.01")) -> DataFrame:
    """Orders whose subtotal is off the sum of their valid lines by more than ``tolerance``.

    ``rejected_lines`` counts the order's invalid lines, which may explain the
    gap.  Both kinds are summed in one pass over the distinct raw lines.
    """
    valid = line_rejection_reason().isNull()
    per_order = distinct_lines(raw_lines.where("order_id IS NOT NULL")).groupBy("order_id").agg(
        F.sum(F.when(valid, F.col("line_total"))).alias("_sum"),
        F.count_if(valid).alias("_valid"), F.count_if(~valid).alias("_invalid"))
    none = F.lit(0)
    return (orders.select("order_id", "order_date", "sub_total").join(per_order, "order_id", "left")
            .withColumn("lines_total", F.coalesce("_sum", none).cast(MONEY_SUM))
            .withColumn("difference", (F.col("sub_total") - F.col("lines_total")).cast(MONEY_SUM))
            .where(F.abs("difference") > F.lit(tolerance))
            .select("order_id", "order_date", "sub_total", "lines_total", "difference",
                    F.coalesce("_valid", none).cast("bigint").alias("line_count"),
                    F.coalesce("_invalid", none).cast("bigint").alias("rejected_lines")))


# DuckDB statement of what ``order_total_reconciliation`` returns.
ORDER_TOTAL_RECONCILIATION_SQL = f"""
WITH accepted AS (SELECT order_id, sum(line_total) AS total, count(*) AS n
                  FROM ({CLEAN_ORDER_LINES_SQL}) GROUP BY 1),
rejected AS (SELECT order_id, count(*) AS n FROM ({ORDER_LINE_QUARANTINE_SQL}) GROUP BY 1),
compared AS (
  SELECT o.order_id, o.order_date, o.sub_total, CAST(coalesce(a.total, 0) AS DECIMAL(38,6)) AS lines_total,
    coalesce(a.n, 0) AS line_count, coalesce(r.n, 0) AS rejected_lines
  FROM ({CLEAN_ORDERS_SQL}) o LEFT JOIN accepted a USING (order_id) LEFT JOIN rejected r USING (order_id))
SELECT order_id, order_date, sub_total, lines_total,
  CAST(sub_total - lines_total AS DECIMAL(38,6)) AS difference, line_count, rejected_lines
FROM compared WHERE abs(sub_total - lines_total) > 0.01
"""
