"""Declared schemas of the seven raw landing tables.

Raw tables are read with these schemas instead of inferring them, so a source
that drops or retypes a column fails loudly at read time rather than flowing
NULLs into the marts.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
LINE_TOTAL = T.DecimalType(28, 6)
DISCOUNT = T.DecimalType(5, 4)
WEIGHT = T.DecimalType(8, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDER_HEADER = _schema(
    ("order_id", T.LongType()),
    ("revision_number", T.IntegerType()),
    ("order_date", TS),
    ("due_date", TS),
    ("ship_date", TS),
    ("status", T.IntegerType()),
    ("is_online", T.BooleanType()),
    ("order_number", T.StringType()),
    ("purchase_order_number", T.StringType()),
    ("account_number", T.StringType()),
    ("customer_id", T.LongType()),
    ("salesperson_id", T.LongType()),
    ("territory_id", T.LongType()),
    ("sub_total", MONEY),
    ("tax_amount", MONEY),
    ("freight", MONEY),
    ("total_due", MONEY),
    ("comment", T.StringType()),
    ("modified_date", TS),
)

ORDER_DETAIL = _schema(
    ("line_id", T.LongType()),
    ("order_id", T.LongType()),
    ("carrier_tracking_number", T.StringType()),
    ("order_quantity", T.IntegerType()),
    ("product_id", T.LongType()),
    ("special_offer_id", T.IntegerType()),
    ("unit_price", MONEY),
    ("discount", DISCOUNT),
    ("line_total", LINE_TOTAL),
    ("modified_date", TS),
)

CUSTOMER = _schema(
    ("customer_id", T.LongType()),
    ("person_id", T.LongType()),
    ("store_id", T.LongType()),
    ("territory_id", T.LongType()),
    ("account_number", T.StringType()),
    ("modified_date", TS),
)

TERRITORY = _schema(
    ("territory_id", T.LongType()),
    ("territory_name", T.StringType()),
    ("country_code", T.StringType()),
    ("territory_group", T.StringType()),
    ("sales_ytd", MONEY),
    ("sales_last_year", MONEY),
    ("cost_ytd", MONEY),
    ("cost_last_year", MONEY),
    ("modified_date", TS),
)

PRODUCT = _schema(
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("product_number", T.StringType()),
    ("make_flag", T.BooleanType()),
    ("finished_goods_flag", T.BooleanType()),
    ("color", T.StringType()),
    ("standard_cost", MONEY),
    ("list_price", MONEY),
    ("size", T.StringType()),
    ("size_unit", T.StringType()),
    ("weight_unit", T.StringType()),
    ("weight", WEIGHT),
    ("subcategory_id", T.LongType()),
    ("model_id", T.LongType()),
    ("sell_start_date", TS),
    ("sell_end_date", TS),
    ("discontinued_date", TS),
    ("modified_date", TS),
)

SUBCATEGORY = _schema(
    ("subcategory_id", T.LongType()),
    ("category_id", T.LongType()),
    ("subcategory_name", T.StringType()),
    ("modified_date", TS),
)

CATEGORY = _schema(
    ("category_id", T.LongType()),
    ("category_name", T.StringType()),
    ("modified_date", TS),
)

SALESPERSON = _schema(
    ("salesperson_id", T.LongType()),
    ("territory_id", T.LongType()),
    ("hire_date", TS),
    ("sales_quota", MONEY),
    ("modified_date", TS),
)

# Raw table name -> declared schema, in the order the sources are documented.
RAW_TABLES: dict[str, T.StructType] = {
    "sales_order_header": ORDER_HEADER,
    "sales_order_detail": ORDER_DETAIL,
    "sales_customer": CUSTOMER,
    "sales_territory": TERRITORY,
    "product_master": PRODUCT,
    "product_subcategory": SUBCATEGORY,
    "product_category": CATEGORY,
}

# Tables that only some reports read.
REPORT_TABLES: dict[str, T.StructType] = {"sales_person": SALESPERSON}
