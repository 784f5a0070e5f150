"""Conformed dimensions: customers, products and the calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.exprs import flag
from salesmart.operators.enrich import with_category


def customer_dimension(classified: DataFrame) -> DataFrame:
    """Classified customers with four 0/1 presence flags."""
    return classified.select(
        "customer_id", "person_id", "store_id", "territory_id", "account_number",
        "customer_type", "business_segment", "account_status", "territory_status",
        flag(F.col("person_id").isNotNull()).alias("is_individual"),
        flag(F.col("store_id").isNotNull()).alias("is_business"),
        flag(F.col("account_number").isNotNull()).alias("has_account_number"),
        flag(F.col("territory_id").isNotNull()).alias("has_territory"),
    )


def product_dimension(products: DataFrame, subcategories: DataFrame,
                      categories: DataFrame, link: str = "subcategory") -> DataFrame:
    """Product attributes, category through the subcategory table, five flags.

    ``is_active`` looks at the sell-end date only; the discontinued date that
    ``product_status`` also uses is deliberately ignored here.
    """
    return with_category(products, subcategories, categories, link).select(
        "product_id", "product_name", "product_number", "color", "size", "weight",
        "list_price", "standard_cost", "subcategory_id", "category_id", "category_name",
        "product_status", "price_category",
        flag(F.col("make_flag")).alias("is_manufactured"),
        flag(F.col("finished_goods_flag")).alias("is_finished_goods"),
        flag(F.col("sell_end_date").isNull()).alias("is_active"),
        flag(F.col("standard_cost") > 0).alias("has_standard_cost"),
        flag(F.col("list_price") > 0).alias("has_list_price"),
    )


CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def calendar_dimension(spark: SparkSession, start: dt.date = CALENDAR_START,
                       end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive with parts, names and
    flags.  Rows come from a range, so the calendar never depends on which
    days happen to have orders."""
    days = (end - start).days + 1
    d = F.col("date_day")
    month = F.month(d)
    dow = F.dayofweek(d)
    return (
        spark.range(0, days)
        .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))
        .select(
            d,
            F.year(d).alias("year"),
            month.alias("month"),
            F.dayofmonth(d).alias("day"),
            F.quarter(d).alias("quarter"),
            dow.alias("day_of_week"),
            F.dayofyear(d).alias("day_of_year"),
            F.weekofyear(d).alias("week_of_year"),
            F.date_format(d, "yyyy-MM").alias("year_month"),
            F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))
            .alias("year_quarter"),
            F.date_format(d, "EEEE").alias("day_name"),
            F.date_format(d, "MMMM").alias("month_name"),
            flag(dow.isin(1, 7)).alias("is_weekend"),
            flag(dow.between(2, 6)).alias("is_weekday"),
            flag(month.isin(12, 1, 2)).alias("is_winter"),
            flag(month.isin(3, 4, 5)).alias("is_spring"),
            flag(month.isin(6, 7, 8)).alias("is_summer"),
            flag(month.isin(9, 10, 11)).alias("is_fall"),
            flag(F.dayofmonth(d) <= 15).alias("is_first_half_month"),
            flag(F.dayofmonth(d) > 15).alias("is_second_half_month"),
        )
    )


# DuckDB statements of what the dimensions return over the raw tables.
def _dimension_sql(sql: str) -> str:
    from salesmart.operators.enrich import _staged
    return _staged(sql)


def _flag(cond: str) -> str:
    return f"CAST(CASE WHEN {cond} THEN 1 ELSE 0 END AS INTEGER)"


CUSTOMER_DIMENSION_SQL = _dimension_sql(f"""
SELECT customer_id, person_id, store_id, territory_id, account_number, customer_type,
  business_segment, account_status, territory_status,
  {_flag("person_id IS NOT NULL")} AS is_individual,
  {_flag("store_id IS NOT NULL")} AS is_business,
  {_flag("account_number IS NOT NULL")} AS has_account_number,
  {_flag("territory_id IS NOT NULL")} AS has_territory
FROM classify_customers""")

PRODUCT_DIMENSION_SQL = _dimension_sql(f"""
SELECT product_id, product_name, product_number, color, size, weight, list_price,
  standard_cost, subcategory_id, category_id, category_name, product_status, price_category,
  {_flag("make_flag")} AS is_manufactured, {_flag("finished_goods_flag")} AS is_finished_goods,
  {_flag("sell_end_date IS NULL")} AS is_active, {_flag("standard_cost > 0")} AS has_standard_cost,
  {_flag("list_price > 0")} AS has_list_price
FROM product_categories""")

CALENDAR_DIMENSION_SQL = f"""
SELECT CAST(d AS DATE) AS date_day, CAST(year(d) AS INTEGER) AS year,
  CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
  CAST(quarter(d) AS INTEGER) AS quarter, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
  CAST(dayofyear(d) AS INTEGER) AS day_of_year, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
  strftime(d, '%Y-%m') AS year_month, strftime(d, '%Y') || '-Q' || quarter(d) AS year_quarter,
  dayname(d) AS day_name, monthname(d) AS month_name,
  {_flag("dayofweek(d) IN (0, 6)")} AS is_weekend, {_flag("dayofweek(d) BETWEEN 1 AND 5")} AS is_weekday,
  {_flag("month(d) IN (12, 1, 2)")} AS is_winter, {_flag("month(d) IN (3, 4, 5)")} AS is_spring,
  {_flag("month(d) IN (6, 7, 8)")} AS is_summer, {_flag("month(d) IN (9, 10, 11)")} AS is_fall,
  {_flag("day(d) <= 15")} AS is_first_half_month, {_flag("day(d) > 15")} AS is_second_half_month
FROM range(DATE '2000-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)"""
