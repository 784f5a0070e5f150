"""Products to offer each customer, from the rules of what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.joins import bounded_broadcast


def association_rules(pairs: DataFrame) -> DataFrame:
    """Both directions of ``product_associations``: ``(product_id, offered, confidence)``."""
    a, b = F.col("product_a_key"), F.col("product_b_key")
    rule = lambda start, end, confidence: F.struct(
        start.alias("product_id"), end.alias("offered"), F.col(confidence).alias("confidence"))
    return pairs.select(F.explode(F.array(
        rule(a, b, "confidence_a_to_b"), rule(b, a, "confidence_b_to_a"))).alias("rule")).select("rule.*")


def cross_sell_recommendations(sales: DataFrame, pairs: DataFrame, products: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` products per customer that rules lead to from what they own.

    Each customer's products are gathered first; a customer owns at most the
    catalog.  Of the offers of one owned product only the best ``top`` that the
    customer does not own can be among the customer's best, and they stand among
    its first ``top`` plus as many as the customer owns.  So every owned product
    adds ``top`` rows at most, however many rules start from it.
    """
    held = (sales.where("customer_id IS NOT NULL AND product_id IS NOT NULL")
            .groupBy("customer_id").agg(F.collect_set("product_id").alias("held")))
    rules = association_rules(pairs)
    # Negative confidence sorts the highest first, then the lowest product.
    offers = rules.groupBy("product_id").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("confidence")).alias("less"), "offered")))["offered"].alias("offers"))
    fresh = F.array_except(F.slice("offers", F.lit(1), F.size("held") + top), "held")
    offered = (held.withColumn("product_id", F.explode("held")).join(bounded_broadcast(offers), "product_id")
               .select("customer_id", "product_id", F.explode(F.slice(fresh, 1, top)).alias("offered"))
               .join(bounded_broadcast(rules), ["product_id", "offered"]))
    # The highest confidence wins, then the lowest product that leads there.
    reason = F.struct("confidence", (-F.col("product_id")).alias("less"))
    best = (offered.select("customer_id", F.col("offered").alias("product_id"), reason.alias("reason"))
            .groupBy("customer_id", "product_id").agg(F.max("reason").alias("reason")))
    order = Window.partitionBy("customer_id").orderBy(F.desc("reason.confidence"), "product_id")
    ranked = best.withColumn("recommendation_rank", F.row_number().over(order)).where(F.col("recommendation_rank") <= top)
    return ranked.join(bounded_broadcast(products.select("product_id", "product_name")), "product_id", "left").select(
        "customer_id", "recommendation_rank", "product_id", "product_name",
        (-F.col("reason.less")).alias("because_of_product_id"), F.col("reason.confidence").alias("confidence"))


def _recommendations_sql() -> str:
    from salesmart.operators.basket import PRODUCT_ASSOCIATIONS_SQL
    staged, last = PRODUCT_ASSOCIATIONS_SQL.rsplit("SELECT CAST(row_number()", 1)
    return f"""{staged.rstrip()}, associations AS (SELECT CAST(row_number(){last}),
directed AS (
  SELECT product_a_key AS start, product_b_key AS product_id, confidence_a_to_b AS confidence FROM associations
  UNION ALL SELECT product_b_key, product_a_key, confidence_b_to_a FROM associations),
owned AS (SELECT DISTINCT customer_id, product_id FROM enrich_sales WHERE customer_id IS NOT NULL),
candidates AS (
  SELECT o.customer_id, d.product_id, d.start, d.confidence,
    row_number() OVER (PARTITION BY o.customer_id, d.product_id ORDER BY d.confidence DESC, d.start) AS choice
  FROM owned o JOIN directed d ON o.product_id = d.start
  WHERE NOT EXISTS (SELECT 1 FROM owned x WHERE x.customer_id = o.customer_id AND x.product_id = d.product_id)),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, product_id) AS INTEGER)
    AS recommendation_rank
  FROM candidates WHERE choice = 1)
SELECT customer_id, recommendation_rank, r.product_id, p.product_name, start AS because_of_product_id, confidence
FROM ranked r LEFT JOIN clean_products p ON r.product_id = p.product_id WHERE recommendation_rank <= 5"""


# DuckDB statement of what ``cross_sell_recommendations`` returns for as_of 2024-12-31.
CROSS_SELL_RECOMMENDATIONS_SQL = _recommendations_sql()
