"""Intermediate layer: classify customers, enrich orders, star-join the lines
and attach the product hierarchy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.exprs import first_match
from salesmart.functions.joins import bounded_broadcast, skew_split_left_join

ORDER_VALUE_BANDS = [  # order total due lower bound -> order value label
    (10000, "High Value (10K+)"),
    (1000, "Medium Value (1K-10K)"),
    (100, "Low Value (100-1K)"),
]
ORDER_VALUE_DEFAULT = "Micro Value (<100)"

STATUS_NAMES = {  # order status code -> name
    1: "In Process",
    2: "Approved",
    3: "Backordered",
    4: "Rejected",
    5: "Shipped",
    6: "Cancelled",
}

MARGIN_BANDS = [  # gross margin % lower bound -> margin label (0 is exclusive)
    (50, "High Margin (50%+)"),
    (30, "Medium Margin (30-50%)"),
    (10, "Low Margin (10-30%)"),
]


def classify_customers(customers: DataFrame) -> DataFrame:
    """Customer type, B2B/B2C segment, account and territory status.

    A customer with both a person and a store is a store contact, and counts
    as B2C because the person test comes first.
    """
    person = F.col("person_id").isNotNull()
    store = F.col("store_id").isNotNull()
    return customers.withColumns({
        "customer_type": first_match(
            [(person & ~store, "Individual"),
             (store & ~person, "Store/Business"),
             (person & store, "Store Contact")],
            "Unknown"),
        "business_segment": first_match([(person, "B2C"), (store, "B2B")], "Unknown"),
        "account_status": F.when(F.col("account_number").isNotNull(), "Has Account Number")
        .otherwise("No Account Number"),
        "territory_status": F.when(F.col("territory_id").isNotNull(), "Assigned Territory")
        .otherwise("No Territory"),
    })


def order_value_band(total_due: F.Column) -> F.Column:
    return first_match([(total_due >= lo, label) for lo, label in ORDER_VALUE_BANDS],
                       ORDER_VALUE_DEFAULT)


def enrich_orders(orders: DataFrame) -> DataFrame:
    """Calendar parts, status name, channel, completion, shipping time, on-time
    flag and order value band of each cleaned order."""
    d = F.col("order_date")
    status = F.col("status")
    return orders.withColumns({
        "order_year": F.year(d),
        "order_month": F.month(d),
        "order_quarter": F.quarter(d),
        "order_day_of_week": F.dayofweek(d),
        "order_year_month": F.date_format(d, "yyyy-MM"),
        "status_description": first_match(
            [(status == code, name) for code, name in STATUS_NAMES.items()], "Unknown"),
        "sales_channel": F.when(F.col("is_online"), "Online").otherwise("Offline"),
        "is_order_completed": F.coalesce(status.isin(5, 6), F.lit(False)),
        "days_to_ship": F.datediff(F.col("ship_date"), d),
        "is_on_time_delivery": F.col("ship_date") <= F.col("due_date"),
        "revenue_category": order_value_band(F.col("total_due")),
    })


SALES_COLUMNS = [
    "order_id", "line_id", "customer_id", "product_id", "salesperson_id", "territory_id",
    "order_date", "order_year", "order_month", "order_quarter", "sales_channel",
    "order_revenue_category", "line_revenue_category", "quantity_category",
    "order_quantity", "line_total", "order_total_due", "customer_type",
    "territory_name", "region", "product_name", "subcategory_id",
]


def enrich_sales(orders: DataFrame, lines: DataFrame, customers: DataFrame,
                 territories: DataFrame, products: DataFrame) -> DataFrame:
    """Star join at line grain.

    ``orders`` are enriched orders, ``lines`` cleaned lines, ``customers``
    classified customers, ``territories`` and ``products`` cleaned dimensions.
    Orders are joined to their customer and territory first, since orders are
    several times fewer than lines and one large reseller owns many of them;
    the lines then meet their order on ``order_id``, which both sides are
    already partitioned by.  Territories and products are broadcast after a
    size check, so their hot keys never meet in one task; customers grow with
    the business and join by shuffle, except the few customers that own a
    large share of orders, whose orders are spread over many tasks.  Missing
    dimension rows give NULL attributes.  The territory is the order's, not
    the customer's.
    """
    order_cols = orders.select(
        "order_id", "customer_id", "salesperson_id", "territory_id", "order_date",
        "order_year", "order_month", "order_quarter", "sales_channel",
        F.col("revenue_category").alias("order_revenue_category"),
        F.col("total_due").alias("order_total_due"))
    order_side = (
        skew_split_left_join(order_cols, customers.select("customer_id", "customer_type"),
                             "customer_id", spread_by="order_id")
        .join(bounded_broadcast(territories.select("territory_id", "territory_name", "region")),
              "territory_id", "left")
    )
    line_side = lines.select(
        "order_id", "line_id", "product_id", "order_quantity", "line_total",
        "line_revenue_category", "quantity_category")
    return (
        line_side.join(order_side, "order_id", "inner")
        .join(bounded_broadcast(products.select("product_id", "product_name", "subcategory_id")),
              "product_id", "left")
        .select(*SALES_COLUMNS)
    )


def _category_lookup(subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """subcategory_id -> category attributes, one row per subcategory id.

    Subcategory ids are unique in the source, so the product join cannot fan
    out; a subcategory whose category is missing keeps NULL category fields.
    """
    return (
        subcategories.where(F.col("subcategory_id").isNotNull())
        .select("subcategory_id", "category_id")
        .join(categories.select("category_id", "category_name", "category_type"),
              "category_id", "left")
    )


CATEGORY_LINKS = ("subcategory", "direct")


def with_category(products: DataFrame, subcategories: DataFrame,
                  categories: DataFrame, link: str = "subcategory") -> DataFrame:
    """Products with ``category_id``, ``category_name`` and ``category_type``.
    One row per product.

    ``link="subcategory"`` (the default) follows the product's subcategory to
    its category.  ``link="direct"`` reproduces the older lookup that matched
    a product's subcategory id against category ids, for comparing marts
    built before the subcategory table was used; its names are only right
    where the two id ranges happen to coincide.
    """
    if link == "subcategory":
        return products.join(_category_lookup(subcategories, categories), "subcategory_id", "left")
    if link == "direct":
        cats = categories.select(F.col("category_id").alias("_cat"), "category_name",
                                 "category_type")
        return (products.join(cats, products["subcategory_id"] == cats["_cat"], "left")
                .withColumnRenamed("_cat", "category_id"))
    raise ValueError(f"link must be one of {CATEGORY_LINKS}, not {link!r}")


def margin_band(margin_pct: F.Column) -> F.Column:
    return first_match(
        [(margin_pct >= lo, label) for lo, label in MARGIN_BANDS]
        + [(margin_pct > 0, "Minimal Margin (0-10%)")],
        "No Margin Data")


def product_hierarchy(products: DataFrame, subcategories: DataFrame,
                      categories: DataFrame, link: str = "subcategory") -> DataFrame:
    """Products with their category, margin tier and availability."""
    status, lp = F.col("product_status"), F.col("list_price")
    return with_category(products, subcategories, categories, link).select(
        "product_id", "product_name", "product_number", "subcategory_id", "category_id",
        "category_name", "category_type", "list_price", "standard_cost",
        "gross_margin_percentage", "product_status",
        margin_band(F.col("gross_margin_percentage")).alias("margin_tier"),
        first_match(
            [((status == "Active") & (lp > 0), "Available"),
             ((status == "Active") & (lp == 0), "Active - No Price")],
            "Discontinued").alias("availability_status"),
    )


PRODUCT_BASE_COLUMNS = [
    "product_id", "product_name", "product_number", "make_flag", "finished_goods_flag",
    "color", "standard_cost", "list_price", "size", "size_unit", "weight_unit", "weight",
    "subcategory_id", "model_id", "sell_start_date", "sell_end_date", "discontinued_date",
    "modified_date",
]


def product_pricing_profile(products: DataFrame, subcategories: DataFrame,
                            categories: DataFrame, link: str = "subcategory") -> DataFrame:
    """Product attributes with category, pricing completeness and margin band."""
    lp, cost = F.col("list_price"), F.col("standard_cost")
    return with_category(products, subcategories, categories, link).select(
        *PRODUCT_BASE_COLUMNS, "gross_margin_percentage", "category_id", "category_name",
        first_match(
            [((lp > 0) & (cost > 0), "Has Complete Pricing"),
             (lp > 0, "Has List Price Only"),
             (cost > 0, "Has Cost Only")],
            "No Pricing Data").alias("pricing_completeness"),
        margin_band(F.col("gross_margin_percentage")).alias("margin_category"),
    )


# DuckDB statements of what the enrichment functions return (see clean.py).
def _staged(sql: str) -> str:
    from salesmart.operators import clean
    return f"""
WITH clean_customers AS ({clean.CLEAN_CUSTOMERS_SQL}),
clean_orders AS ({clean.CLEAN_ORDERS_SQL}),
clean_order_lines AS ({clean.CLEAN_ORDER_LINES_SQL}),
clean_territories AS ({clean.CLEAN_TERRITORIES_SQL}),
clean_products AS ({clean.CLEAN_PRODUCTS_SQL}),
clean_categories AS ({clean.CLEAN_CATEGORIES_SQL}),
product_categories AS ({PRODUCT_CATEGORIES_BODY}),
classify_customers AS ({CLASSIFY_CUSTOMERS_BODY}),
enrich_orders AS ({ENRICH_ORDERS_BODY}),
enrich_sales AS ({ENRICH_SALES_BODY})
{sql}"""


PRODUCT_CATEGORIES_BODY = """
SELECT p.*, s.category_id, c.category_name, c.category_type
FROM clean_products p
LEFT JOIN (SELECT * FROM product_subcategory WHERE subcategory_id IS NOT NULL) s
  ON p.subcategory_id = s.subcategory_id
LEFT JOIN clean_categories c ON s.category_id = c.category_id
"""

CLASSIFY_CUSTOMERS_BODY = """
SELECT *,
  CASE WHEN person_id IS NOT NULL AND store_id IS NULL THEN 'Individual'
       WHEN store_id IS NOT NULL AND person_id IS NULL THEN 'Store/Business'
       WHEN person_id IS NOT NULL AND store_id IS NOT NULL THEN 'Store Contact'
       ELSE 'Unknown' END AS customer_type,
  CASE WHEN person_id IS NOT NULL THEN 'B2C' WHEN store_id IS NOT NULL THEN 'B2B'
       ELSE 'Unknown' END AS business_segment,
  CASE WHEN account_number IS NOT NULL THEN 'Has Account Number'
       ELSE 'No Account Number' END AS account_status,
  CASE WHEN territory_id IS NOT NULL THEN 'Assigned Territory'
       ELSE 'No Territory' END AS territory_status
FROM clean_customers
"""

ENRICH_ORDERS_BODY = """
SELECT *, CAST(year(order_date) AS INTEGER) AS order_year,
  CAST(month(order_date) AS INTEGER) AS order_month,
  CAST(quarter(order_date) AS INTEGER) AS order_quarter,
  CAST(dayofweek(order_date) + 1 AS INTEGER) AS order_day_of_week,
  strftime(order_date, '%Y-%m') AS order_year_month,
  CASE status WHEN 1 THEN 'In Process' WHEN 2 THEN 'Approved' WHEN 3 THEN 'Backordered'
    WHEN 4 THEN 'Rejected' WHEN 5 THEN 'Shipped' WHEN 6 THEN 'Cancelled'
    ELSE 'Unknown' END AS status_description,
  CASE WHEN is_online THEN 'Online' ELSE 'Offline' END AS sales_channel,
  coalesce(status IN (5, 6), false) AS is_order_completed,
  CAST(ship_date - order_date AS INTEGER) AS days_to_ship,
  ship_date <= due_date AS is_on_time_delivery,
  CASE WHEN total_due >= 10000 THEN 'High Value (10K+)'
       WHEN total_due >= 1000 THEN 'Medium Value (1K-10K)'
       WHEN total_due >= 100 THEN 'Low Value (100-1K)'
       ELSE 'Micro Value (<100)' END AS revenue_category
FROM clean_orders
"""

ENRICH_SALES_BODY = """
SELECT l.order_id, l.line_id, o.customer_id, l.product_id, o.salesperson_id, o.territory_id,
  o.order_date, o.order_year, o.order_month, o.order_quarter, o.sales_channel,
  o.revenue_category AS order_revenue_category, l.line_revenue_category, l.quantity_category,
  l.order_quantity, l.line_total, o.total_due AS order_total_due, c.customer_type,
  t.territory_name, t.region, p.product_name, p.subcategory_id
FROM clean_order_lines l
JOIN enrich_orders o ON l.order_id = o.order_id
LEFT JOIN classify_customers c ON o.customer_id = c.customer_id
LEFT JOIN clean_territories t ON o.territory_id = t.territory_id
LEFT JOIN clean_products p ON l.product_id = p.product_id
"""

CLASSIFY_CUSTOMERS_SQL = _staged("SELECT * FROM classify_customers")
ENRICH_ORDERS_SQL = _staged("SELECT * FROM enrich_orders")
ENRICH_SALES_SQL = _staged("SELECT * FROM enrich_sales")


def _margin_sql(col: str) -> str:
    return f"""CASE WHEN {col} >= 50 THEN 'High Margin (50%+)'
       WHEN {col} >= 30 THEN 'Medium Margin (30-50%)'
       WHEN {col} >= 10 THEN 'Low Margin (10-30%)'
       WHEN {col} > 0 THEN 'Minimal Margin (0-10%)' ELSE 'No Margin Data' END"""


PRODUCT_HIERARCHY_SQL = _staged(f"""
SELECT product_id, product_name, product_number, subcategory_id, category_id, category_name,
  category_type, list_price, standard_cost, gross_margin_percentage, product_status,
  {_margin_sql("gross_margin_percentage")} AS margin_tier,
  CASE WHEN product_status = 'Active' AND list_price > 0 THEN 'Available'
       WHEN product_status = 'Active' AND list_price = 0 THEN 'Active - No Price'
       ELSE 'Discontinued' END AS availability_status
FROM product_categories""")

PRODUCT_PRICING_PROFILE_SQL = _staged(f"""
SELECT product_id, product_name, product_number, make_flag, finished_goods_flag, color,
  standard_cost, list_price, size, size_unit, weight_unit, weight, subcategory_id, model_id,
  sell_start_date, sell_end_date, discontinued_date, modified_date, gross_margin_percentage,
  category_id, category_name,
  CASE WHEN list_price > 0 AND standard_cost > 0 THEN 'Has Complete Pricing'
       WHEN list_price > 0 THEN 'Has List Price Only'
       WHEN standard_cost > 0 THEN 'Has Cost Only' ELSE 'No Pricing Data' END
    AS pricing_completeness,
  {_margin_sql("gross_margin_percentage")} AS margin_category
FROM product_categories""")
