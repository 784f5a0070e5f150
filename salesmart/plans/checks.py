"""The project's rule sets and SQL-style assertions, bound to a ``SalesModel``.

The staging rules guard the cleaned and enriched inputs of the marts; the
mart rules guard the published marts; the assertions are cross-table checks
that return violating rows.
"""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import quality as q
from salesmart.operators.enrich import ORDER_VALUE_BANDS, ORDER_VALUE_DEFAULT
from salesmart.plans.model import SalesModel

ORDER_VALUE_LABELS = [label for _, label in ORDER_VALUE_BANDS] + [ORDER_VALUE_DEFAULT]
CHANNELS = ["Online", "Offline"]
CUSTOMER_TYPES = ["Individual", "Store/Business", "Store Contact", "Unknown"]
SEGMENTS = ["B2C", "B2B", "Unknown"]
PRODUCT_STATUSES = ["Active", "Discontinued - End of Sales", "Discontinued"]
PRODUCT_TYPES = ["Manufactured", "Purchased"]
LIFECYCLE_STAGES = ["Crescimento", "Maturidade", "Declínio", "Descontinuado"]


def staging_tables(m: SalesModel) -> dict[str, DataFrame]:
    return {
        "classify_customers": m.classified_customers,
        "enrich_orders": m.enriched_orders,
        "clean_order_lines": m.lines,
        "clean_territories": m.territories,
        "clean_products": m.products,
        "clean_categories": m.categories,
    }


STAGING_RULES: list[q.Rule] = [
    *q.unique("classify_customers", "customer_id"),
    *q.not_null("classify_customers", "customer_id"),
    *q.unique("enrich_orders", "order_id"),
    *q.not_null("enrich_orders", "order_id", "customer_id", "order_date", "total_due"),
    *q.unique("clean_order_lines", "line_id"),
    *q.not_null("clean_order_lines", "line_id", "order_id", "product_id", "order_quantity",
                "unit_price", "line_total"),
    *q.unique("clean_territories", "territory_id"),
    *q.not_null("clean_territories", "territory_id", "territory_name"),
    *q.unique("clean_products", "product_id", "product_number"),
    *q.not_null("clean_products", "product_id", "product_name", "product_number"),
    *q.unique("clean_categories", "category_id"),
    *q.not_null("clean_categories", "category_id", "category_name"),
    *q.relationship("enrich_orders", "customer_id", "classify_customers", "customer_id"),
    *q.relationship("clean_order_lines", "order_id", "enrich_orders", "order_id"),
]

# Not-null rules on columns that cleansing does not already filter.
NOT_NULL_RULES: list[q.Rule] = [
    *q.not_null("enrich_orders", "customer_id", "total_due"),
    *q.not_null("clean_order_lines", "line_total"),
    *q.not_null("clean_products", "product_name"),
    *q.not_null("clean_territories", "territory_name"),
]
ROW_KEYS = {"enrich_orders": "order_id", "clean_order_lines": "line_id",
            "clean_products": "product_id", "clean_territories": "territory_id"}

ACCEPTED_VALUE_RULES: list[q.Rule] = [
    *q.accepted("enrich_orders", "sales_channel", CHANNELS),
    *q.accepted("enrich_orders", "revenue_category", ORDER_VALUE_LABELS),
    *q.accepted("classify_customers", "customer_type", CUSTOMER_TYPES),
    *q.accepted("classify_customers", "business_segment", SEGMENTS),
    *q.accepted("clean_products", "product_status", PRODUCT_STATUSES),
    *q.accepted("clean_products", "product_type", PRODUCT_TYPES),
    *q.accepted("product_lifecycle", "lifecycle_stage", LIFECYCLE_STAGES),
]


def staging_quality_report(m: SalesModel) -> DataFrame:
    return q.quality_report(staging_tables(m), STAGING_RULES)


def not_null_violations(m: SalesModel) -> DataFrame:
    tables = staging_tables(m)
    # A line_id repeated by distinct lines gives one row per distinct line.
    return q.violations_report(tables, NOT_NULL_RULES, ROW_KEYS)


def accepted_values_check(m: SalesModel, lifecycle: DataFrame | None = None) -> DataFrame:
    tables = {**staging_tables(m),
              "product_lifecycle": lifecycle if lifecycle is not None else m.product_lifecycle}
    return q.accepted_values_report(tables, ACCEPTED_VALUE_RULES)


def orphan_order_check(m: SalesModel) -> DataFrame:
    return q.check_relationship(m.enriched_orders, "customer_id", m.customers,
                                "customer_id").select("order_id", "customer_id")


def orphan_line_check(m: SalesModel) -> DataFrame:
    return q.check_relationship(m.lines, "order_id", m.enriched_orders,
                                "order_id").select("line_id", "order_id")


def duplicate_line_check(sales: DataFrame) -> DataFrame:
    return q.check_unique(sales, ["line_id"])


# Mart rules, with the labels each mart may hold.
MART_RULES: list[q.Rule] = [
    *q.unique("sales_transactions", "line_id"),
    *q.not_null("sales_transactions", "order_id", "line_id", "customer_id", "product_id",
                "order_date", "line_total", "order_total_due", "product_name"),
    *q.accepted("sales_transactions", "sales_channel", CHANNELS),
    *q.not_null("monthly_sales", "order_year", "order_month", "total_orders",
                "total_line_items", "unique_customers", "unique_products", "total_revenue",
                "total_order_value"),
    *q.accepted("monthly_sales", "sales_channel", CHANNELS),
    *q.not_null("territory_quarterly", "territory_name", "region", "order_year",
                "order_quarter", "total_orders", "total_line_items", "unique_customers",
                "unique_products", "total_revenue", "total_order_value", "b2c_revenue",
                "b2b_revenue", "online_revenue", "offline_revenue", "revenue_rank_in_region",
                "revenue_share_in_region"),
    *q.accepted("territory_quarterly", "sales_channel", CHANNELS),
    *q.not_null("sales_performance", "order_year", "order_month", "order_quarter",
                "total_orders", "total_revenue", "unique_customers"),
    *q.accepted("sales_performance", "sales_channel", CHANNELS),
    *q.accepted("sales_performance", "customer_type", CUSTOMER_TYPES),
    *q.unique("product_portfolio", "product_id"),
    *q.not_null("product_portfolio", "product_id", "product_name", "total_revenue",
                "total_quantity_sold", "total_orders", "unique_customers", "revenue_rank",
                "revenue_share_pct", "cumulative_revenue_pct", "importance_score"),
    *q.accepted("product_portfolio", "abc_category", ["A", "B", "C"]),
    *q.accepted("product_portfolio", "volume_category",
                ["High Volume", "Medium Volume", "Low Volume"]),
    *q.accepted("product_portfolio", "frequency_category",
                ["High Frequency", "Medium Frequency", "Low Frequency"]),
    *q.accepted("product_portfolio", "product_strategy",
                ["Star Product", "Cash Cow", "Problem Child", "Dog", "Regular Product"]),
    *q.accepted("product_portfolio", "product_status",
                ["Active", "Slow Moving", "Dormant", "Inactive"]),
    *q.not_null("sales_scorecard", "order_year", "order_month", "order_quarter",
                "total_revenue", "total_orders", "unique_customers", "revenue_rank_in_month",
                "revenue_share_in_month", "performance_score"),
    *q.accepted("sales_scorecard", "sales_channel", CHANNELS),
    *q.accepted("sales_scorecard", "customer_type", CUSTOMER_TYPES),
    *q.accepted("sales_scorecard", "performance_category",
                ["Top Performer", "High Performer", "Average Performer", "Below Average",
                 "Poor Performer"]),
    *q.accepted("sales_scorecard", "growth_trend",
                ["No Data", "High Growth", "Positive Growth", "Slight Decline",
                 "Significant Decline"]),
    *q.unique("customer_lifetime_value", "customer_key"),
    *q.not_null("customer_lifetime_value", "customer_key", "total_orders",
                "lifetime_revenue", "clv_decile"),
    *q.accepted("customer_lifetime_value", "customer_segment",
                ["VIP", "Premium", "Regular", "Basic"]),
    *q.unique("product_lifecycle", "product_key"),
    *q.not_null("product_lifecycle", "product_key", "total_units_sold", "total_revenue",
                "revenue_quintile"),
    *q.accepted("product_lifecycle", "lifecycle_stage", LIFECYCLE_STAGES),
    *q.accepted("product_lifecycle", "performance_category",
                ["Top Performer", "Good Performer", "Average Performer", "Low Performer"]),
    *q.unique("territory_roi", "territory_key"),
    *q.not_null("territory_roi", "territory_key", "total_orders", "total_revenue",
                "unique_customers", "revenue_rank", "efficiency_rank", "aov_rank",
                "performance_quartile"),
    *q.accepted("territory_roi", "roi_category",
                ["High ROI", "Medium ROI", "Low ROI", "Very Low ROI"]),
    *q.unique("channel_performance", "channel_key"),
    *q.not_null("channel_performance", "channel_key", "total_orders", "total_revenue",
                "unique_customers", "total_units_sold"),
    *q.accepted("channel_performance", "channel_type", ["Online", "Reseller", "Other"]),
    *q.accepted("channel_performance", "customer_value_segment",
                ["High Value", "Medium Value", "Low Value"]),
    *q.accepted("channel_performance", "purchase_frequency_segment",
                ["High Frequency", "Medium Frequency", "Low Frequency"]),
    *q.unique("product_associations", "association_key"),
    *q.not_null("product_associations", "association_key", "product_a_key",
                "product_b_key", "co_occurrence_count", "support", "confidence_a_to_b",
                "confidence_b_to_a", "lift"),
    *q.accepted("product_associations", "association_strength",
                ["Strong Association", "Moderate Association", "Weak Association",
                 "No Association"]),
]


# What the joined sales lines must fulfil before any mart is built from them.
INTERMEDIATE_RULES: list[q.Rule] = [
    *[replace(r, table="enrich_sales") for r in MART_RULES
      if r.table == "sales_transactions" and r.rule in ("not_null", "unique")],
    *q.accepted("enrich_sales", "sales_channel", CHANNELS),
    *q.accepted("enrich_sales", "order_revenue_category", ORDER_VALUE_LABELS),
    *q.accepted("enrich_sales", "customer_type", CUSTOMER_TYPES),
]


def gate_report(m: SalesModel, layer: str) -> DataFrame:
    """Failures per rule that the staging or intermediate layer must pass."""
    if layer == "intermediate":
        return q.quality_report({"enrich_sales": m.enriched_sales}, INTERMEDIATE_RULES)
    tables = staging_tables(m)
    return q.quality_report(tables, STAGING_RULES + [r for r in ACCEPTED_VALUE_RULES if r.table in tables])


def mart_quality_report(marts: dict[str, DataFrame]) -> DataFrame:
    """Failures per mart rule, over the marts given (rules of absent marts
    are skipped)."""
    return q.quality_report(marts, [r for r in MART_RULES if r.table in marts])


ASSERTION_YEAR = 2011
ASSERTION_FLOOR = Decimal(1_000_000)


def assertion_results(m: SalesModel, sales: DataFrame, monthly: DataFrame, clv: DataFrame,
                      associations: DataFrame, lifecycle: DataFrame, year: int = ASSERTION_YEAR,
                      floor: Decimal | int = ASSERTION_FLOOR) -> dict[str, DataFrame]:
    """Violating rows of each SQL assertion, by assertion name; ``year`` must
    have sold for at least ``floor``."""
    lifecycle_rule = [r for r in ACCEPTED_VALUE_RULES if r.table == "product_lifecycle"]
    return {
        "no_duplicate_transactions": duplicate_line_check(sales),
        "positive_line_totals": q.check_line_totals(sales),
        "order_dates_not_future": q.check_no_future_dates(sales, m.as_of),
        "positive_clv": q.check_lifetime_value(clv),
        "valid_lift_values": q.check_lift(associations),
        f"sales_{year}_total": q.check_period_total(sales, year, floor),
        "revenue_consistency": q.reconcile_revenue(sales, monthly),
        # One row per bad value, as the lifecycle rule of the accepted-values report.
        "valid_lifecycle_stages": q.accepted_values_report(
            {"product_lifecycle": lifecycle}, lifecycle_rule),
    }


def sql_assertion_suite(results: dict[str, DataFrame]) -> DataFrame:
    """One row per assertion: assertion, violations, passed."""
    parts = [df.agg(F.count(F.lit(1)).alias("violations"))
             .select(F.lit(name).alias("assertion"), "violations")
             for name, df in results.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0)


def cross_mart_revenue_check(sales: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Revenue per mart against the fact's total (lines with a customer for
    the lifetime-value mart); ``matches`` is exact equality."""
    money = "decimal(38,6)"
    expected = sales.agg(
        F.sum("line_total").cast(money),
        F.sum(F.when(F.col("customer_id").isNotNull(), F.col("line_total"))).cast(money),
    ).first()
    revenue_col = {"sales_transactions": "line_total", "customer_lifetime_value":
                   "lifetime_revenue"}
    parts = []
    for name, df in marts.items():
        col = revenue_col.get(name, "total_revenue")
        value = expected[1] if name == "customer_lifetime_value" else expected[0]
        parts.append(df.agg(F.sum(col).cast(money).alias("total_revenue")).select(
            F.lit(name).alias("mart_name"), "total_revenue",
            F.lit(value).cast(money).alias("expected_revenue")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("matches", F.coalesce(
        F.col("total_revenue") == F.col("expected_revenue"), F.lit(False)))


# DuckDB statements of the reports above, composed from the statements of
# the marts they read.
def _values(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _accepted_values_sql() -> str:
    from salesmart.operators.enrich import _staged
    from salesmart.operators.products import PRODUCT_LIFECYCLE_SQL
    parts = []
    for r in ACCEPTED_VALUE_RULES:
        source = (f"({PRODUCT_LIFECYCLE_SQL}) lc" if r.table == "product_lifecycle"
                  else r.table)
        parts.append(
            f"SELECT '{r.table}' AS table_name, '{r.column}' AS column_name, "
            f"CAST({r.column} AS VARCHAR) AS bad_value, count(*) AS row_count FROM {source} "
            f"WHERE {r.column} IS NOT NULL AND {r.column} NOT IN ({_values(r.values)}) "
            f"GROUP BY 1, 2, 3")
    return _staged("\n" + "\nUNION ALL\n".join(parts))


def _staging_report_sql() -> str:
    from salesmart.operators.enrich import _staged
    parts = []
    for r in STAGING_RULES:
        head = f"SELECT '{r.table}' AS table_name, '{r.rule}' AS rule, '{r.column}' AS column_name, "
        if r.rule == "not_null":
            parts.append(head + f"count(*) FILTER (WHERE {r.column} IS NULL) AS failures "
                                f"FROM {r.table}")
        elif r.rule == "unique":
            parts.append(head + f"(SELECT count(*) FROM (SELECT {r.column} FROM {r.table} "
                                f"WHERE {r.column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))"
                                " AS failures")
        else:
            parts.append(head + f"count(*) AS failures FROM {r.table} c WHERE {r.column} IS NOT "
                                f"NULL AND NOT EXISTS (SELECT 1 FROM {r.parent} p "
                                f"WHERE p.{r.parent_key} = c.{r.column})")
    return _staged("\n" + "\nUNION ALL\n".join(parts))


ACCEPTED_VALUES_CHECK_SQL = _accepted_values_sql()
STAGING_QUALITY_REPORT_SQL = _staging_report_sql()


def _mart_check_sqls() -> dict[str, str]:
    from salesmart.operators.basket import PRODUCT_ASSOCIATIONS_SQL
    from salesmart.operators.customers import CUSTOMER_LIFETIME_VALUE_SQL
    from salesmart.operators.enrich import ENRICH_SALES_SQL
    from salesmart.operators.facts import MONTHLY_SALES_SQL
    from salesmart.operators.performance import ORDER_VALUE_MIX_SQL, SALES_PERFORMANCE_SQL
    from salesmart.operators.products import PRODUCT_LIFECYCLE_SQL, PRODUCT_SALES_SUMMARY_SQL
    from salesmart.operators.quality import (DUPLICATE_LINE_CHECK_SQL,
                                             FUTURE_ORDER_DATE_CHECK_SQL,
                                             NEGATIVE_LINE_TOTAL_CHECK_SQL,
                                             PERIOD_REVENUE_FLOOR_CHECK_SQL,
                                             REVENUE_RECONCILIATION_SQL)
    negative_clv = (f"SELECT customer_key, lifetime_revenue FROM ({CUSTOMER_LIFETIME_VALUE_SQL}) "
                    "clv WHERE lifetime_revenue < 0")
    lift = (f"SELECT association_key, product_a_key, product_b_key, lift "
            f"FROM ({PRODUCT_ASSOCIATIONS_SQL}) r WHERE lift <= 1")
    stages = f"SELECT DISTINCT lifecycle_stage FROM ({PRODUCT_LIFECYCLE_SQL}) lc " \
             f"WHERE lifecycle_stage NOT IN ({_values(LIFECYCLE_STAGES)})"
    assertions = {
        "no_duplicate_transactions": DUPLICATE_LINE_CHECK_SQL,
        "positive_line_totals": NEGATIVE_LINE_TOTAL_CHECK_SQL,
        "order_dates_not_future": FUTURE_ORDER_DATE_CHECK_SQL,
        "positive_clv": negative_clv,
        "valid_lift_values": lift,
        "sales_2011_total": PERIOD_REVENUE_FLOOR_CHECK_SQL,
        "revenue_consistency": REVENUE_RECONCILIATION_SQL,
        "valid_lifecycle_stages": stages,
    }
    suite = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS assertion, (SELECT count(*) FROM ({sql}) v) AS violations"
        for name, sql in assertions.items())
    marts = {
        "sales_transactions": ("line_total", ENRICH_SALES_SQL),
        "monthly_sales": ("total_revenue", MONTHLY_SALES_SQL),
        "sales_performance": ("total_revenue", SALES_PERFORMANCE_SQL),
        "order_value_mix": ("total_revenue", ORDER_VALUE_MIX_SQL),
        "product_sales_summary": ("total_revenue", PRODUCT_SALES_SUMMARY_SQL),
        "customer_lifetime_value": ("lifetime_revenue", CUSTOMER_LIFETIME_VALUE_SQL),
    }
    fact = f"({ENRICH_SALES_SQL}) f"
    cross = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS mart_name, "
        f"(SELECT CAST(sum({col}) AS DECIMAL(38,6)) FROM ({sql}) m) AS total_revenue, "
        f"(SELECT CAST(sum(line_total) AS DECIMAL(38,6)) FROM {fact}"
        f"{' WHERE customer_id IS NOT NULL' if name == 'customer_lifetime_value' else ''})"
        " AS expected_revenue"
        for name, (col, sql) in marts.items())
    return {
        "negative_clv_check": negative_clv,
        "lift_check": lift,
        "sql_assertion_suite": f"SELECT *, violations = 0 AS passed FROM ({suite}) s",
        "cross_mart_revenue_check": (f"SELECT *, coalesce(total_revenue = expected_revenue, "
                                     f"false) AS matches FROM ({cross}) c"),
    }


_MART_CHECKS = _mart_check_sqls()
NEGATIVE_CLV_CHECK_SQL = _MART_CHECKS["negative_clv_check"]
LIFT_CHECK_SQL = _MART_CHECKS["lift_check"]
SQL_ASSERTION_SUITE_SQL = _MART_CHECKS["sql_assertion_suite"]
CROSS_MART_REVENUE_CHECK_SQL = _MART_CHECKS["cross_mart_revenue_check"]
