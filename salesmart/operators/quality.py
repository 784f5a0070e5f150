"""Data-quality checks.

Single checks return the violating rows, so an empty result is a pass and a
failure can be inspected directly.  ``quality_report`` runs a whole rule set
and returns one row per rule with its failure count; all not-null rules on a
table share one scan (``count_if`` per column), and each uniqueness or
relationship rule adds one aggregate or anti join.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.facts import MONEY_SUM


# single checks
def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, cols: list[str]) -> DataFrame:
    """Non-NULL keys seen more than once, with ``duplicate_count``."""
    present = df
    for c in cols:
        present = present.where(F.col(c).isNotNull())
    return (present.groupBy(*cols).agg(F.count(F.lit(1)).alias("duplicate_count"))
            .where(F.col("duplicate_count") > 1))


def check_accepted_values(df: DataFrame, col: str, values: list[str]) -> DataFrame:
    """Rows whose non-NULL ``col`` is outside ``values`` (exact, case-sensitive)."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL foreign key ``col`` has no parent ``key``."""
    parents = parent.select(F.col(key).alias(col)).where(F.col(col).isNotNull())
    return child.where(F.col(col).isNotNull()).join(parents, col, "left_anti")


def check_line_totals(sales: DataFrame) -> DataFrame:
    """Fact lines with a negative line total (0 and NULL pass)."""
    return sales.where(F.col("line_total") < 0).select("order_id", "line_id", "line_total")


def check_no_future_dates(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Fact lines dated after ``as_of``, once per line."""
    return sales.where(F.col("order_date") > F.lit(as_of)).select(
        "order_id", "line_id", "order_date", F.lit(as_of).alias("as_of_date"))


def check_lifetime_value(clv: DataFrame) -> DataFrame:
    """Customers with negative lifetime revenue (0 passes)."""
    return clv.where(F.col("lifetime_revenue") < 0).select("customer_key", "lifetime_revenue")


def check_lift(rules: DataFrame) -> DataFrame:
    """Association rules whose lift is not above 1."""
    return rules.where(F.col("lift") <= 1).select(
        "association_key", "product_a_key", "product_b_key", "lift")


def check_period_total(sales: DataFrame, year: int = 2011,
                       floor: Decimal | int = 1_000_000) -> DataFrame:
    """One row (order_year, total_revenue) when ``year``'s revenue is below
    ``floor``; a year without lines totals 0 and fails."""
    total = sales.where(F.col("order_year") == year).agg(
        F.coalesce(F.sum("line_total"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"))
    return total.where(F.col("total_revenue") < F.lit(floor)).select(
        F.lit(year).cast("int").alias("order_year"), "total_revenue")


RECONCILE_KEYS = ["order_year", "order_month", "sales_channel"]


def reconcile_revenue(sales: DataFrame, monthly: DataFrame,
                      tolerance: Decimal = Decimal("0.01")) -> DataFrame:
    """Groups where line revenue and rollup revenue differ by more than the
    tolerance, or where either side is missing.

    Both sides are summed to (year, month, channel) first, then matched with
    NULL equal to NULL in a full outer join so missing groups surface.
    """
    tx = sales.groupBy(*RECONCILE_KEYS).agg(
        F.sum("line_total").cast(MONEY_SUM).alias("transaction_revenue"))
    mo = monthly.groupBy(*RECONCILE_KEYS).agg(
        F.sum("total_revenue").cast(MONEY_SUM).alias("monthly_revenue"))
    tx = tx.withColumn("_present", F.lit(True))
    mo = mo.withColumn("_present", F.lit(True))
    t, m = tx.alias("t"), mo.alias("m")
    cond = None
    for k in RECONCILE_KEYS:
        c = F.col(f"t.{k}").eqNullSafe(F.col(f"m.{k}"))
        cond = c if cond is None else cond & c
    joined = t.join(m, cond, "full_outer").select(
        *[F.when(F.col("t._present"), F.col(f"t.{k}")).otherwise(F.col(f"m.{k}")).alias(k)
          for k in RECONCILE_KEYS],
        F.col("t._present").isNotNull().alias("_has_t"),
        F.col("m._present").isNotNull().alias("_has_m"),
        F.col("t.transaction_revenue").alias("transaction_revenue"),
        F.col("m.monthly_revenue").alias("monthly_revenue"),
    )
    diff = (F.col("transaction_revenue") - F.col("monthly_revenue")).cast(MONEY_SUM)
    return (
        joined.withColumn("difference", F.when(F.col("_has_t") & F.col("_has_m"), diff))
        .where(~F.col("_has_t") | ~F.col("_has_m")
               | (F.abs(F.col("difference")) > F.lit(tolerance)))
        .select(*RECONCILE_KEYS, "transaction_revenue", "monthly_revenue", "difference")
    )


# rule sets
@dataclass(frozen=True)
class Rule:
    """One column rule: ``not_null``, ``unique``, ``accepted_values`` or
    ``relationship`` (to ``parent``.``parent_key``)."""

    table: str
    rule: str
    column: str
    values: tuple[str, ...] = ()
    parent: str | None = None
    parent_key: str | None = None


def not_null(table: str, *cols: str) -> list[Rule]:
    return [Rule(table, "not_null", c) for c in cols]


def unique(table: str, *cols: str) -> list[Rule]:
    return [Rule(table, "unique", c) for c in cols]


def accepted(table: str, col: str, values: list[str]) -> list[Rule]:
    return [Rule(table, "accepted_values", col, tuple(values))]


def relationship(table: str, col: str, parent: str, key: str) -> list[Rule]:
    return [Rule(table, "relationship", col, parent=parent, parent_key=key)]


ROW_RULES = ("not_null", "accepted_values")  # rules that each row keeps or breaks on its own


def breaks(rule: Rule) -> Column:
    """Whether a row breaks one of the ``ROW_RULES``."""
    value = F.col(rule.column)
    return value.isNull() if rule.rule == "not_null" else value.isNotNull() & ~value.isin(*rule.values)


def quality_report(tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """One row per rule: table_name, rule, column_name, failures.

    not_null counts NULL rows; unique counts non-NULL values seen more than
    once; accepted_values counts rows holding a non-NULL value outside the
    list; relationship counts rows whose non-NULL key has no parent.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        by_table.setdefault(r.table, []).append(r)
    for table, trules in by_table.items():
        df = tables[table]
        row_rules = [r for r in trules if r.rule in ROW_RULES]
        if row_rules:
            aggs = []
            for i, r in enumerate(row_rules):
                aggs.append(F.count_if(breaks(r)).alias(f"r{i}"))
            wide = df.agg(*aggs)
            stack = ", ".join(
                f"'{r.rule}', '{r.column}', r{i}" for i, r in enumerate(row_rules))
            parts.append(wide.selectExpr(
                f"stack({len(row_rules)}, {stack}) as (rule, column_name, failures)")
                .select(F.lit(table).alias("table_name"), "rule", "column_name",
                        F.col("failures").cast("bigint").alias("failures")))
        for r in trules:
            if r.rule == "unique":
                bad = check_unique(df, [r.column]).agg(F.count(F.lit(1)).alias("failures"))
            elif r.rule == "relationship":
                bad = check_relationship(df, r.column, tables[r.parent], r.parent_key).agg(
                    F.count(F.lit(1)).alias("failures"))
            else:
                continue
            parts.append(bad.select(F.lit(table).alias("table_name"), F.lit(r.rule).alias("rule"),
                                    F.lit(r.column).alias("column_name"),
                                    F.col("failures").cast("bigint").alias("failures")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def violations_report(tables: dict[str, DataFrame], rules: list[Rule],
                      key_of: dict[str, str]) -> DataFrame:
    """Not-null violations as rows: table_name, column_name, row_key."""
    parts = []
    for r in rules:
        df = tables[r.table]
        parts.append(check_not_null(df, r.column).select(
            F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"),
            F.col(key_of[r.table]).alias("row_key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def accepted_values_report(tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """Values outside their accepted lists: table_name, column_name,
    bad_value, row_count."""
    parts = []
    for r in rules:
        bad = check_accepted_values(tables[r.table], r.column, list(r.values))
        parts.append(bad.groupBy(F.col(r.column).cast("string").alias("bad_value"))
                     .agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(r.table).alias("table_name"),
                             F.lit(r.column).alias("column_name"), "bad_value", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statements of what the single checks return over the raw tables.
def _check_sql(sql: str) -> str:
    from salesmart.operators.enrich import _staged
    return _staged(sql)


ORPHAN_ORDER_CHECK_SQL = _check_sql("""
SELECT order_id, customer_id FROM enrich_orders o
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = o.customer_id)""")

ORPHAN_LINE_CHECK_SQL = _check_sql("""
SELECT line_id, order_id FROM clean_order_lines l
WHERE NOT EXISTS (SELECT 1 FROM enrich_orders o WHERE o.order_id = l.order_id)""")

DUPLICATE_LINE_CHECK_SQL = _check_sql("""
SELECT line_id, count(*) AS duplicate_count FROM enrich_sales
WHERE line_id IS NOT NULL GROUP BY line_id HAVING count(*) > 1""")

NEGATIVE_LINE_TOTAL_CHECK_SQL = _check_sql("""
SELECT order_id, line_id, line_total FROM enrich_sales WHERE line_total < 0""")

FUTURE_ORDER_DATE_CHECK_SQL = _check_sql("""
SELECT order_id, line_id, order_date, DATE '2024-12-31' AS as_of_date FROM enrich_sales
WHERE order_date > DATE '2024-12-31'""")

NOT_NULL_VIOLATIONS_SQL = _check_sql("""
SELECT 'enrich_orders' AS table_name, 'customer_id' AS column_name, order_id AS row_key
FROM enrich_orders WHERE customer_id IS NULL
UNION ALL SELECT 'enrich_orders', 'total_due', order_id FROM enrich_orders WHERE total_due IS NULL
UNION ALL SELECT 'clean_order_lines', 'line_total', line_id FROM clean_order_lines
  WHERE line_total IS NULL
UNION ALL SELECT 'clean_products', 'product_name', product_id FROM clean_products
  WHERE product_name IS NULL
UNION ALL SELECT 'clean_territories', 'territory_name', territory_id FROM clean_territories
  WHERE territory_name IS NULL""")

PERIOD_REVENUE_FLOOR_CHECK_SQL = _check_sql("""
, total AS (SELECT CAST(coalesce(sum(line_total), 0) AS DECIMAL(38,6)) AS total_revenue
            FROM enrich_sales WHERE order_year = 2011)
SELECT CAST(2011 AS INTEGER) AS order_year, total_revenue FROM total
WHERE total_revenue < 1000000""".replace("\n, total", ", total", 1))

REVENUE_RECONCILIATION_SQL = _check_sql("""
, tx AS (SELECT order_year, order_month, sales_channel,
           CAST(sum(line_total) AS DECIMAL(38,6)) AS transaction_revenue
         FROM enrich_sales GROUP BY 1, 2, 3),
mo AS (SELECT order_year, order_month, sales_channel,
         CAST(sum(line_total) AS DECIMAL(38,6)) AS monthly_revenue
       FROM enrich_sales GROUP BY 1, 2, 3)
SELECT coalesce(tx.order_year, mo.order_year) AS order_year,
  coalesce(tx.order_month, mo.order_month) AS order_month,
  CASE WHEN tx.order_year IS NOT NULL THEN tx.sales_channel ELSE mo.sales_channel END
    AS sales_channel,
  transaction_revenue, monthly_revenue,
  CAST(transaction_revenue - monthly_revenue AS DECIMAL(38,6)) AS difference
FROM tx FULL OUTER JOIN mo ON tx.order_year IS NOT DISTINCT FROM mo.order_year
  AND tx.order_month IS NOT DISTINCT FROM mo.order_month
  AND tx.sales_channel IS NOT DISTINCT FROM mo.sales_channel
WHERE tx.order_year IS NULL OR mo.order_year IS NULL
  OR abs(transaction_revenue - monthly_revenue) > 0.01""".replace("\n, tx", ", tx", 1))
