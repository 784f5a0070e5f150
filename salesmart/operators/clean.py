"""Staging layer: cleanse each raw table and derive row-level labels.

Every function takes the raw DataFrame and returns a lazy DataFrame; nothing
is collected.  Deduplication keeps the latest version of a record with a
row-number window per key, so unread columns are pruned from the scan.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.exprs import first_match, round_half_up
from salesmart.functions.joins import partitions_for


def _latest_per_key(df: DataFrame, key: str, order_by: list[str], dealt_by: list[str] | None = None) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``order_by`` tuple.

    Rows tied on the whole ordering are identical by the source's promise, so
    whichever one is numbered first is the same row.  A row-number window
    (rather than an aggregate over a struct of every column) lets Catalyst
    prune the columns no consumer reads, such as long free-text comments.
    ``dealt_by`` names columns derived from ``key`` that ``df`` is partitioned by already.
    """
    latest_first = Window.partitionBy(*(dealt_by or []), key).orderBy(*[F.desc(c) for c in order_by])
    return (
        df.where(F.col(key).isNotNull())
        .withColumn("_version_rank", F.row_number().over(latest_first))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Current row per customer: NULL ids dropped, latest ``modified_date`` kept.

    Account numbers pass through untouched (no trimming or case change).
    """
    return _latest_per_key(raw, "customer_id", ["modified_date"])


def clean_orders(raw: DataFrame) -> DataFrame:
    """Latest version of each order, with order, due and ship dates as dates.

    The highest ``revision_number`` wins, then the latest ``modified_date``.
    An order whose surviving version has no order date is dropped afterwards,
    so an undated newer version is never replaced by an older dated one.
    """
    latest = _latest_per_key(raw, "order_id", ["revision_number", "modified_date"])
    return (
        latest.where(F.col("order_date").isNotNull())
        .withColumns({
            "order_date": F.col("order_date").cast("date"),
            "due_date": F.col("due_date").cast("date"),
            "ship_date": F.col("ship_date").cast("date"),
        })
    )


QUANTITY_BANDS = [  # order quantity lower bound -> volume label
    (50, "High Volume (50+)"),
    (10, "Medium Volume (10-50)"),
    (5, "Low Volume (5-10)"),
]
QUANTITY_DEFAULT = "Unit Sales (1-4)"

LINE_REVENUE_BANDS = [  # line total lower bound -> revenue label
    (5000, "High Revenue (5K+)"),
    (1000, "Medium Revenue (1K-5K)"),
    (100, "Low Revenue (100-1K)"),
]
LINE_REVENUE_DEFAULT = "Micro Revenue (<100)"


def _valid_line(df: DataFrame) -> DataFrame:
    return df.where(
        F.col("line_id").isNotNull() & F.col("order_id").isNotNull()
        & F.col("product_id").isNotNull()
        & (F.col("order_quantity") > 0) & (F.col("unit_price") > 0))


def distinct_lines(raw: DataFrame) -> DataFrame:
    """Raw order lines with exact re-deliveries collapsed, hash-partitioned by
    ``order_id``.

    Partitioning on ``order_id`` before the distinct lets the deduplication
    and the later join with orders share one shuffle of the largest table.  The
    number of partitions follows the stored size, so a task holds no more lines
    when the table grows.
    """
    return raw.repartition(partitions_for(raw), "order_id").dropDuplicates()


def derive_line_measures(lines: DataFrame) -> DataFrame:
    """Net price, discount measures, bands and the arithmetic check of a line."""
    q, price, disc, total = (F.col("order_quantity"), F.col("unit_price"),
                             F.col("discount"), F.col("line_total"))
    expected = q * price * (F.lit(1) - disc)
    return lines.withColumns({
        "effective_unit_price": F.round(price * (F.lit(1) - disc), 4).cast(T.DecimalType(19, 4)),
        "discount_amount": F.round(price * disc, 4).cast(T.DecimalType(19, 4)),
        "discount_percentage": F.round(disc * F.lit(100), 2).cast(T.DecimalType(7, 2)),
        "quantity_category": first_match(
            [(q >= lo, label) for lo, label in QUANTITY_BANDS], QUANTITY_DEFAULT),
        "line_revenue_category": first_match(
            [(total >= lo, label) for lo, label in LINE_REVENUE_BANDS], LINE_REVENUE_DEFAULT),
        "is_line_total_accurate": F.coalesce(F.abs(total - expected) <= F.lit(Decimal("0.01")), F.lit(False)),
        "discount_status": F.when(disc > 0, "Discounted").otherwise("Full Price"),
        "discount_tier": first_match(
            [(disc >= F.lit(Decimal("0.3")), "High Discount (30%+)"),
             (disc >= F.lit(Decimal("0.1")), "Medium Discount (10-30%)"),
             (disc > 0, "Low Discount (0-10%)")],
            "No Discount"),
    })


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """Valid order lines with derived measures.

    Exact duplicate rows count once; lines missing a key, with a quantity
    below 1 or a price of 0 are dropped.  Distinct lines that share a
    ``line_id`` all stay.  The stored line total is kept as delivered and only
    checked against quantity x price x (1 - discount).
    """
    return derive_line_measures(distinct_lines(_valid_line(raw)))


def line_rejection_reason() -> Column:
    """Reason of the first failing validity test of a raw line, else NULL."""
    q, price = F.col("order_quantity"), F.col("unit_price")
    rules = [  # first failing test -> quarantine reason
        ("null_line_id", F.col("line_id").isNull()),
        ("null_order_id", F.col("order_id").isNull()),
        ("null_product_id", F.col("product_id").isNull()),
        ("non_positive_quantity", q.isNull() | (q <= 0)),
        ("non_positive_price", price.isNull() | (price <= 0)),
    ]
    expr = None
    for reason, failed in rules:
        expr = F.when(failed, reason) if expr is None else expr.when(failed, reason)
    return expr


def quarantine_order_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (accepted, rejected).

    Exact duplicates count once on both sides.  ``rejected`` carries the
    reason of the first failing test; ``accepted`` equals ``clean_order_lines``.
    Rows are dealt by all their columns, so lines without an order id do not
    meet in one task.
    """
    distinct = raw.dropDuplicates()
    reason = line_rejection_reason()
    rejected = (
        distinct.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("line_id", "order_id", "product_id", "order_quantity",
                "unit_price", "line_total", "reason"))
    accepted = derive_line_measures(_valid_line(distinct))
    return accepted, rejected


def clean_territories(raw: DataFrame) -> DataFrame:
    """Territories with trend, size band, world region and growth and margin %."""
    ytd, last, cost = F.col("sales_ytd"), F.col("sales_last_year"), F.col("cost_ytd")
    country = F.col("country_code")
    return raw.where(F.col("territory_id").isNotNull()).withColumns({
        "performance_trend": first_match(
            [(ytd > last, "Growing"), (ytd < last, "Declining"), (ytd == last, "Stable")],
            "Unknown"),
        "territory_size": first_match(
            [(ytd >= 10_000_000, "Large Territory (10M+)"),
             (ytd >= 5_000_000, "Medium Territory (5M-10M)"),
             (ytd >= 1_000_000, "Small Territory (1M-5M)")],
            "Micro Territory (<1M)"),
        # Country codes per world region, compared exactly.
        "region": first_match(
            [(country.isin("US", "CA"), "North America"),
             (country.isin("GB", "FR", "DE"), "Europe"),
             (country.isin("AU", "JP"), "Asia Pacific")],
            "Other"),
        "growth_percentage": F.when(
            last > 0, round_half_up(F.try_divide((ytd - last) * F.lit(100), last), 2)),
        "profit_margin_percentage": F.when(
            (ytd > 0) & (cost > 0),
            round_half_up(F.try_divide((ytd - cost) * F.lit(100), ytd), 2)),
    })


def clean_products(raw: DataFrame) -> DataFrame:
    """Products with status, price band, gross margin and presence labels."""
    lp, cost = F.col("list_price"), F.col("standard_cost")
    priced = (lp > 0) & (cost > 0)
    return (
        raw.where(F.col("product_id").isNotNull())
        .withColumns({
            "sell_start_date": F.col("sell_start_date").cast("date"),
            "sell_end_date": F.col("sell_end_date").cast("date"),
            "discontinued_date": F.col("discontinued_date").cast("date"),
        })
        .withColumns({
            "product_status": first_match(
                [(F.col("sell_end_date").isNull() & F.col("discontinued_date").isNull(), "Active"),
                 (F.col("sell_end_date").isNotNull(), "Discontinued - End of Sales")],
                "Discontinued"),
            "price_category": first_match(
                [(lp == 0, "No List Price"),
                 (lp >= 1000, "Premium (1000+)"),
                 (lp >= 100, "Mid-Range (100-1000)"),
                 (lp >= 10, "Budget (10-100)")],
                "Low Cost (<10)"),
            "gross_margin_percentage": F.when(
                priced, round_half_up(F.try_divide((lp - cost) * F.lit(100), lp), 2)),
            "gross_margin_amount": F.when(priced, lp - cost).cast(T.DecimalType(20, 4)),
            "product_type": F.when(F.col("make_flag"), "Manufactured").otherwise("Purchased"),
            "product_category_type": F.when(
                F.col("finished_goods_flag"), "Finished Goods").otherwise("Component/Raw Material"),
            "color_status": F.when(F.col("color").isNotNull(), "Colored").otherwise("No Color"),
            "size_status": F.when(F.col("size").isNotNull(), "Sized").otherwise("No Size"),
            "weight_status": F.when(F.col("weight").isNotNull(), "Weighted").otherwise("No Weight"),
        })
    )


def clean_categories(raw: DataFrame) -> DataFrame:
    """Categories typed and prioritised by keywords in the upper-cased name."""
    u = F.upper(F.col("category_name"))
    return (
        raw.where(F.col("category_id").isNotNull() & F.col("category_name").isNotNull())
        .select(
            "category_id", "category_name", "modified_date",
            first_match(
                [(u.contains("BIKE"), "Bikes"),
                 (u.contains("COMPONENT"), "Components"),
                 (u.contains("CLOTHING"), "Clothing"),
                 (u.contains("ACCESSORY") | u.contains("ACCESSORIES"), "Accessories")],
                "Other").alias("category_type"),
            first_match(
                [(u.contains("BIKE"), "High Priority"),
                 (u.contains("COMPONENT"), "Medium Priority")],
                "Standard Priority").alias("business_priority"),
        )
    )


# DuckDB statements of what the staging functions return, over the raw tables
# registered as views under their own names; the test suite checks the
# DataFrame results against them.
CLEAN_CUSTOMERS_SQL = """
SELECT customer_id, person_id, store_id, territory_id, account_number, modified_date
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY modified_date DESC) AS rn
      FROM sales_customer WHERE customer_id IS NOT NULL) t
WHERE rn = 1
"""

CLEAN_ORDERS_SQL = """
SELECT order_id, revision_number, CAST(order_date AS DATE) AS order_date,
       CAST(due_date AS DATE) AS due_date, CAST(ship_date AS DATE) AS ship_date, status,
       is_online, order_number, purchase_order_number, account_number, customer_id,
       salesperson_id, territory_id, sub_total, tax_amount, freight, total_due, comment,
       modified_date
FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                                   ORDER BY revision_number DESC, modified_date DESC) AS rn
      FROM sales_order_header WHERE order_id IS NOT NULL) t
WHERE rn = 1 AND order_date IS NOT NULL
"""

CLEAN_ORDER_LINES_SQL = """
SELECT *,
  CAST(round(unit_price * (1 - discount), 4) AS DECIMAL(19,4)) AS effective_unit_price,
  CAST(round(unit_price * discount, 4) AS DECIMAL(19,4)) AS discount_amount,
  CAST(round(discount * 100, 2) AS DECIMAL(7,2)) AS discount_percentage,
  CASE WHEN order_quantity >= 50 THEN 'High Volume (50+)'
       WHEN order_quantity >= 10 THEN 'Medium Volume (10-50)'
       WHEN order_quantity >= 5 THEN 'Low Volume (5-10)'
       ELSE 'Unit Sales (1-4)' END AS quantity_category,
  CASE WHEN line_total >= 5000 THEN 'High Revenue (5K+)'
       WHEN line_total >= 1000 THEN 'Medium Revenue (1K-5K)'
       WHEN line_total >= 100 THEN 'Low Revenue (100-1K)'
       ELSE 'Micro Revenue (<100)' END AS line_revenue_category,
  coalesce(abs(line_total - order_quantity * unit_price * (1 - discount)) <= 0.01, false)
    AS is_line_total_accurate,
  CASE WHEN discount > 0 THEN 'Discounted' ELSE 'Full Price' END AS discount_status,
  CASE WHEN discount >= 0.3 THEN 'High Discount (30%+)'
       WHEN discount >= 0.1 THEN 'Medium Discount (10-30%)'
       WHEN discount > 0 THEN 'Low Discount (0-10%)'
       ELSE 'No Discount' END AS discount_tier
FROM (SELECT DISTINCT * FROM sales_order_detail
      WHERE line_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
        AND order_quantity > 0 AND unit_price > 0) d
"""

CLEAN_TERRITORIES_SQL = """
SELECT *,
  CASE WHEN sales_ytd > sales_last_year THEN 'Growing'
       WHEN sales_ytd < sales_last_year THEN 'Declining'
       WHEN sales_ytd = sales_last_year THEN 'Stable' ELSE 'Unknown' END AS performance_trend,
  CASE WHEN sales_ytd >= 10000000 THEN 'Large Territory (10M+)'
       WHEN sales_ytd >= 5000000 THEN 'Medium Territory (5M-10M)'
       WHEN sales_ytd >= 1000000 THEN 'Small Territory (1M-5M)'
       ELSE 'Micro Territory (<1M)' END AS territory_size,
  CASE WHEN country_code IN ('US', 'CA') THEN 'North America'
       WHEN country_code IN ('GB', 'FR', 'DE') THEN 'Europe'
       WHEN country_code IN ('AU', 'JP') THEN 'Asia Pacific' ELSE 'Other' END AS region,
  CASE WHEN sales_last_year > 0 THEN CAST(round(CAST(100 * (sales_ytd - sales_last_year)
       / sales_last_year AS DECIMAL(30,8)), 2) AS DOUBLE) END AS growth_percentage,
  CASE WHEN sales_ytd > 0 AND cost_ytd > 0 THEN CAST(round(CAST(100 * (sales_ytd - cost_ytd)
       / sales_ytd AS DECIMAL(30,8)), 2) AS DOUBLE) END AS profit_margin_percentage
FROM sales_territory WHERE territory_id IS NOT NULL
"""

CLEAN_PRODUCTS_SQL = """
SELECT product_id, product_name, product_number, make_flag, finished_goods_flag, color,
  standard_cost, list_price, size, size_unit, weight_unit, weight, subcategory_id, model_id,
  CAST(sell_start_date AS DATE) AS sell_start_date, CAST(sell_end_date AS DATE) AS sell_end_date,
  CAST(discontinued_date AS DATE) AS discontinued_date, modified_date,
  CASE WHEN sell_end_date IS NULL AND discontinued_date IS NULL THEN 'Active'
       WHEN sell_end_date IS NOT NULL THEN 'Discontinued - End of Sales'
       ELSE 'Discontinued' END AS product_status,
  CASE WHEN list_price = 0 THEN 'No List Price' WHEN list_price >= 1000 THEN 'Premium (1000+)'
       WHEN list_price >= 100 THEN 'Mid-Range (100-1000)' WHEN list_price >= 10 THEN 'Budget (10-100)'
       ELSE 'Low Cost (<10)' END AS price_category,
  CASE WHEN list_price > 0 AND standard_cost > 0 THEN CAST(round(CAST(100 * (list_price
       - standard_cost) / list_price AS DECIMAL(30,8)), 2) AS DOUBLE) END AS gross_margin_percentage,
  CASE WHEN list_price > 0 AND standard_cost > 0 THEN list_price - standard_cost END
    AS gross_margin_amount,
  CASE WHEN make_flag THEN 'Manufactured' ELSE 'Purchased' END AS product_type,
  CASE WHEN finished_goods_flag THEN 'Finished Goods' ELSE 'Component/Raw Material' END
    AS product_category_type,
  CASE WHEN color IS NOT NULL THEN 'Colored' ELSE 'No Color' END AS color_status,
  CASE WHEN size IS NOT NULL THEN 'Sized' ELSE 'No Size' END AS size_status,
  CASE WHEN weight IS NOT NULL THEN 'Weighted' ELSE 'No Weight' END AS weight_status
FROM product_master WHERE product_id IS NOT NULL
"""

CLEAN_CATEGORIES_SQL = """
SELECT category_id, category_name, modified_date,
  CASE WHEN upper(category_name) LIKE '%BIKE%' THEN 'Bikes'
       WHEN upper(category_name) LIKE '%COMPONENT%' THEN 'Components'
       WHEN upper(category_name) LIKE '%CLOTHING%' THEN 'Clothing'
       WHEN upper(category_name) LIKE '%ACCESSORY%' OR upper(category_name) LIKE '%ACCESSORIES%'
         THEN 'Accessories'
       ELSE 'Other' END AS category_type,
  CASE WHEN upper(category_name) LIKE '%BIKE%' THEN 'High Priority'
       WHEN upper(category_name) LIKE '%COMPONENT%' THEN 'Medium Priority'
       ELSE 'Standard Priority' END AS business_priority
FROM product_category WHERE category_id IS NOT NULL AND category_name IS NOT NULL
"""

ORDER_LINE_QUARANTINE_SQL = """
SELECT line_id, order_id, product_id, order_quantity, unit_price, line_total,
  CASE WHEN line_id IS NULL THEN 'null_line_id' WHEN order_id IS NULL THEN 'null_order_id'
       WHEN product_id IS NULL THEN 'null_product_id'
       WHEN order_quantity IS NULL OR order_quantity <= 0 THEN 'non_positive_quantity'
       ELSE 'non_positive_price' END AS reason
FROM (SELECT DISTINCT * FROM sales_order_detail) d
WHERE line_id IS NULL OR order_id IS NULL OR product_id IS NULL OR order_quantity IS NULL
  OR order_quantity <= 0 OR unit_price IS NULL OR unit_price <= 0
"""

CURRENT_ORDERS_SQL = """
SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                                   ORDER BY revision_number DESC, modified_date DESC) AS rn
      FROM sales_order_header WHERE order_id IS NOT NULL) t
WHERE rn = 1
"""
