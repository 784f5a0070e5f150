"""Sales totals at every combination of year, region, channel and category.

Totals of a level cannot be added up to distinct customers of the level above,
and counting them anew for each of the sixteen combinations would copy every
line sixteen times.  Instead, the ids found in each finest cell become bits of
mergeable bitmaps; only those few bitmaps are copied, joined by OR and counted,
which gives exact counts at every level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.joins import bounded_broadcast

LEVELS = ["order_year", "region", "sales_channel", "category_name"]
MEASURE = "decimal(38,6)"


def sales_cube(sales: DataFrame, products: DataFrame) -> DataFrame:
    """One row per subset of ``LEVELS`` and combination of their values, NULL being a value.

    ``levels`` names the subset; a level outside it is NULL in the row.
    """
    categories = bounded_broadcast(products.select("product_id", "category_name"))
    # Every line is counted once for its order, which also carries its amounts, and once for its customer.
    count = lambda kind, key, revenue, quantity: F.struct(
        F.lit(kind).alias("kind"), F.col(key).alias("id"), revenue.alias("revenue"), quantity.alias("quantity"))
    ids = F.explode(F.array(
        count("order", "order_id", F.coalesce("line_total", F.lit(0).cast("decimal(28,6)")),
              F.col("order_quantity").cast("bigint")),
        count("customer", "customer_id", F.lit(0).cast("decimal(28,6)"), F.lit(0).cast("bigint"))))
    lines = sales.join(categories, "product_id", "left").select(*LEVELS, ids.alias("counted")).select(*LEVELS, "counted.*")
    found = lines.groupBy(*LEVELS, "kind", "id").agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"))
    cells = (found.withColumn("bucket", F.bitmap_bucket_number("id")).groupBy(*LEVELS, "kind", "bucket")
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("ids"),
                  F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity")))
    subsets = [[name for at, name in enumerate(LEVELS) if chosen >> at & 1] for chosen in range(1 << len(LEVELS))]
    rolled = cells.groupingSets([[*map(F.col, subset), F.col("kind"), F.col("bucket")] for subset in subsets],
                                *LEVELS, "kind", "bucket").agg(
        *[F.grouping(name).alias(f"no_{name}") for name in LEVELS],
        F.bitmap_count(F.bitmap_or_agg("ids")).alias("ids"),
        F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"))
    levels = F.concat_ws(",", *[F.when(F.col(f"no_{name}") == 0, F.lit(name)) for name in LEVELS])
    distinct = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("ids"))), F.lit(0)).cast("bigint")
    return rolled.withColumn("levels", levels).groupBy("levels", *LEVELS).agg(
        F.sum("revenue").cast(MEASURE).alias("total_revenue"), F.sum("quantity").cast("bigint").alias("total_quantity"),
        distinct("order").alias("total_orders"), distinct("customer").alias("unique_customers"))


def _cube_sql() -> str:
    from salesmart.operators.enrich import _staged
    named = ", ".join(f"CASE WHEN grouping({name}) = 0 THEN '{name}' END" for name in LEVELS)
    return _staged(f"""
SELECT concat_ws(',', {named}) AS levels, order_year, region, sales_channel, category_name,
  CAST(sum(coalesce(line_total, 0)) AS DECIMAL(38,6)) AS total_revenue, sum(order_quantity) AS total_quantity,
  count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers
FROM enrich_sales LEFT JOIN (SELECT product_id, category_name FROM product_categories) USING (product_id)
GROUP BY CUBE (order_year, region, sales_channel, category_name)
HAVING count(*) > 0""")


# DuckDB statement of what ``sales_cube`` returns.
SALES_CUBE_SQL = _cube_sql()
