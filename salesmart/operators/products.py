"""Product analytics: sales summary, ABC (Pareto) classes, percentile tiers,
portfolio quadrants, monthly trend and lifecycle stage.

Global ranks here run over products, a set bounded by the product catalog
rather than by the number of orders, so plain windows are used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.exprs import first_match, pct, round_double
from salesmart.operators.facts import MONEY_SUM

SUMMARY_KEYS = ["product_id", "product_name", "subcategory_id"]


def product_sales_summary(sales: DataFrame) -> DataFrame:
    """Per-product revenue, units, orders, reach, line statistics and first and
    last sale.  ``months_active`` counts distinct month numbers, so it stops at
    12; ``avg_quantity_per_order`` is the mean quantity per line.

    Lines are first reduced to one row per (product, order) together with the
    order's customer, territory and date, reusing the star join's order-id
    partitioning.  Distinct orders are then a row count.  The other distinct
    counts are plain ones: Spark copies each row once per distinct column, but
    territories, years and months shrink to a few rows before the shuffle, and
    no task has to keep a set for every product and customer.
    """
    order_level = ["order_id", "customer_id", "territory_name", "order_date", "order_year",
                   "order_month"]
    per_order = sales.groupBy(*SUMMARY_KEYS, *order_level).agg(
        F.sum("line_total").alias("_revenue"),
        F.count("line_total").alias("_revenue_n"),
        F.sum("order_quantity").alias("_qty"),
        F.count("order_quantity").alias("_qty_n"),
        F.count(F.lit(1)).alias("_lines"),
        F.min("line_total").alias("_min"),
        F.max("line_total").alias("_max"),
    )
    return per_order.groupBy(*SUMMARY_KEYS).agg(
        F.sum("_revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.sum("_qty").cast("bigint").alias("total_quantity_sold"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("_lines").cast("bigint").alias("total_line_items"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("territory_name").alias("territories_sold"),
        F.try_divide(F.sum("_revenue").cast("double"), F.sum("_revenue_n")).alias("avg_line_value"),
        F.min("_min").alias("min_line_value"),
        F.max("_max").alias("max_line_value"),
        F.try_divide(F.sum("_qty").cast("double"), F.sum("_qty_n")).alias("avg_quantity_per_order"),
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
        F.count_distinct("order_year").alias("years_active"),
        F.count_distinct("order_month").alias("months_active"),
    )


def abc_classification(summary: DataFrame, cuts: tuple[float, float] = (80, 95)) -> DataFrame:
    """Pareto classes by revenue with rank, share and cumulative share.

    The running total uses a RANGE frame without a tie-breaker, so tied
    products share one cumulative share that includes all of them, and a
    product's own revenue counts toward its class.
    """
    a_cut, b_cut = cuts
    by_revenue = Window.orderBy(F.desc_nulls_last("total_revenue"))
    running = by_revenue.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    grand = F.sum("total_revenue").over(Window.partitionBy())
    ranked = summary.withColumns({
        "revenue_rank": F.rank().over(by_revenue),
        "revenue_percentile": F.percent_rank().over(by_revenue),
        "revenue_share_pct": pct(F.col("total_revenue"), grand),
        "cumulative_revenue_pct": pct(F.sum("total_revenue").over(running), grand),
    })
    cum = F.col("cumulative_revenue_pct")
    return ranked.withColumn(
        "abc_category", first_match([(cum <= a_cut, "A"), (cum <= b_cut, "B")], "C"))


def tier_columns(cuts: tuple[float, float] = (0.8, 0.5)) -> dict[str, F.Column]:
    """``volume_category`` and ``frequency_category`` against exact
    interpolated percentiles of all rows.

    The four cut points are exact ``percentile`` aggregates evaluated as
    window aggregates over the whole product set (bounded by the catalog), so
    the rows they rank are computed once.
    """
    high, mid = cuts
    everything = Window.partitionBy()
    q_high = F.percentile("total_quantity_sold", high).over(everything)
    q_mid = F.percentile("total_quantity_sold", mid).over(everything)
    f_high = F.percentile("total_orders", high).over(everything)
    f_mid = F.percentile("total_orders", mid).over(everything)
    q, o = F.col("total_quantity_sold"), F.col("total_orders")
    return {
        "volume_category": first_match(
            [(q >= q_high, "High Volume"), (q >= q_mid, "Medium Volume")], "Low Volume"),
        "frequency_category": first_match(
            [(o >= f_high, "High Frequency"), (o >= f_mid, "Medium Frequency")],
            "Low Frequency"),
    }


def percentile_tiers(summary: DataFrame, cuts: tuple[float, float] = (0.8, 0.5)) -> DataFrame:
    """Volume and order-frequency tiers against exact interpolated percentiles."""
    return summary.withColumns(tier_columns(cuts)).select(
        "product_id", "product_name", "subcategory_id", "total_quantity_sold", "total_orders",
        "volume_category", "frequency_category")


def product_portfolio(classified: DataFrame, as_of: dt.date,
                      cuts: tuple[float, float] = (0.8, 0.5)) -> DataFrame:
    """Strategy quadrant, recency status and importance scores per product.

    ``classified`` is the ABC classification; volume and frequency tiers are
    computed on the same rows.  ``importance_score`` keeps the historical
    weighting (descending percent ranks, so the leader scores 0, and a last
    term weighted 10); ``importance_score_100`` is 100 x (1 - the ranks
    weighted 0.4, 0.3, 0.2, 0.1), so the leader scores 100.
    """
    joined = classified.withColumns(tier_columns(cuts))
    everything = Window.partitionBy()

    def p(c: str) -> F.Column:
        return F.percent_rank().over(everything.orderBy(F.desc_nulls_last(c)))

    abc, vol = F.col("abc_category"), F.col("volume_category")
    days = F.datediff(F.lit(as_of), F.col("last_sale_date"))
    scored = joined.withColumns({
        "_pr": p("total_revenue"), "_pq": p("total_quantity_sold"),
        "_po": p("total_orders"), "_pc": p("unique_customers"),
    })
    weighted = 0.4 * F.col("_pr") + 0.3 * F.col("_pq") + 0.2 * F.col("_po")
    return scored.withColumns({
        "product_strategy": first_match(
            [((abc == "A") & (vol == "High Volume"), "Star Product"),
             ((abc == "A") & (vol == "Low Volume"), "Cash Cow"),
             ((abc == "C") & (vol == "High Volume"), "Problem Child"),
             ((abc == "C") & (vol == "Low Volume"), "Dog")],
            "Regular Product"),
        "days_since_last_sale": days,
        "product_status": first_match(
            [(days <= 30, "Active"), (days <= 90, "Slow Moving"), (days <= 365, "Dormant")],
            "Inactive"),
        "importance_score": round_double(weighted + 10 * F.col("_pc"), 2),
        "importance_score_100": round_double(100 * (1 - (weighted + 0.1 * F.col("_pc"))), 2),
    }).drop("_pr", "_pq", "_po", "_pc")


def product_monthly_trend(sales: DataFrame) -> DataFrame:
    """Units, revenue and distinct buyers per product and calendar month."""
    return (
        sales.groupBy(F.col("product_id").alias("product_key"),
                      F.trunc("order_date", "month").alias("year_month"))
        .agg(
            F.sum("order_quantity").cast("bigint").alias("monthly_units"),
            F.sum("line_total").cast(MONEY_SUM).alias("monthly_revenue"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
    )


# Lower bounds of a product's revenue class, highest first.
REVENUE_CLASSES = [(100000, "Top Performer"), (50000, "Good Performer"), (10000, "Average Performer")]


def product_lifecycle(trend: DataFrame, products: DataFrame, as_of: dt.date,
                      classes: list[tuple[int, str]] = REVENUE_CLASSES) -> DataFrame:
    """Lifecycle stage from the mean monthly units of the last six months
    against the six before, with revenue quintile and performance class.

    Means run over months with sales only.  The stage test compares the two
    means exactly as fractions of integers, so a ratio of exactly 1.2 or 0.8
    never flips on binary rounding.  A product with recent but no previous
    months is declining, since any comparison with NULL fails.
    """
    ym, units = F.col("year_month"), F.col("monthly_units")
    recent_start = F.add_months(F.lit(as_of), -6)
    previous_start = F.add_months(F.lit(as_of), -12)
    is_recent = ym >= recent_start
    is_previous = (ym >= previous_start) & (ym < recent_start)
    agg = trend.groupBy("product_key").agg(
        F.min("year_month").alias("launch_month"),
        F.max("year_month").alias("last_sale_month"),
        F.count(F.lit(1)).alias("active_months"),
        F.sum("monthly_units").cast("bigint").alias("total_units_sold"),
        F.sum("monthly_revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.avg("monthly_units").cast("double").alias("avg_monthly_units"),
        F.sum(F.when(is_recent, units)).alias("_rs"),
        F.count(F.when(is_recent, units)).alias("_rn"),
        F.sum(F.when(is_previous, units)).alias("_ps"),
        F.count(F.when(is_previous, units)).alias("_pn"),
    )
    rs, rn, ps, pn = (F.col(c).cast("decimal(38,0)") for c in ("_rs", "_rn", "_ps", "_pn"))
    recent = F.try_divide(F.col("_rs"), F.col("_rn")).cast("double")
    previous = F.try_divide(F.col("_ps"), F.col("_pn")).cast("double")

    def above(num: int, den: int) -> F.Column:
        """recent > (num / den) * previous, compared on integers."""
        return (rs * pn * den) > (ps * rn * num)

    staged = agg.withColumns({
        "recent_avg_units": recent,
        "previous_avg_units": previous,
        "lifecycle_stage": first_match(
            [((F.col("_pn") > 0) & (F.col("_rn") > 0) & above(6, 5), "Crescimento"),
             ((F.col("_pn") > 0) & (F.col("_rn") > 0) & above(4, 5), "Maturidade"),
             (recent > 0, "Declínio")],
            "Descontinuado"),
    })
    rev = F.col("total_revenue")
    by_revenue = Window.orderBy(F.desc_nulls_last("total_revenue"), F.asc("product_key"))
    dims = products.select(F.col("product_id").alias("product_key"), "product_name",
                           "category_name", "subcategory_id")
    return (
        staged.withColumns({
            "revenue_quintile": F.ntile(5).over(by_revenue),
            "performance_category": first_match(
                [(rev >= lo, label) for lo, label in classes],
                "Low Performer"),
        })
        .join(dims, "product_key", "left")
        .select(
            "product_key", "launch_month", "last_sale_month", "active_months",
            "total_units_sold", "total_revenue", "avg_monthly_units", "recent_avg_units",
            "previous_avg_units", "lifecycle_stage", "revenue_quintile",
            "performance_category", "product_name", "category_name", "subcategory_id",
            F.lit(as_of).alias("updated_at"))
    )


# DuckDB statements of what the product summary and ABC classes return.
def _summary_sql(select: str) -> str:
    from salesmart.operators.enrich import _staged
    return _staged(f""", product_sales_summary AS (
  SELECT product_id, product_name, subcategory_id,
    CAST(sum(line_total) AS DECIMAL(38,6)) AS total_revenue,
    CAST(sum(order_quantity) AS BIGINT) AS total_quantity_sold,
    count(DISTINCT order_id) AS total_orders, count(*) AS total_line_items,
    count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT territory_name) AS territories_sold, avg(line_total) AS avg_line_value,
    min(line_total) AS min_line_value, max(line_total) AS max_line_value,
    avg(order_quantity) AS avg_quantity_per_order, min(order_date) AS first_sale_date,
    max(order_date) AS last_sale_date, count(DISTINCT order_year) AS years_active,
    count(DISTINCT order_month) AS months_active
  FROM enrich_sales GROUP BY product_id, product_name, subcategory_id)
{select}""").replace("\n, product_sales_summary", ", product_sales_summary")


PRODUCT_SALES_SUMMARY_SQL = _summary_sql("SELECT * FROM product_sales_summary")

ABC_CLASSIFICATION_SQL = _summary_sql("""
, ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
    percent_rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS revenue_percentile,
    CAST(round(CAST(100 * total_revenue / nullif(sum(total_revenue) OVER (), 0)
      AS DECIMAL(30,8)), 2) AS DOUBLE) AS revenue_share_pct,
    CAST(round(CAST(100 * sum(total_revenue) OVER (ORDER BY total_revenue DESC NULLS LAST
      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(sum(total_revenue) OVER (), 0)
      AS DECIMAL(30,8)), 2) AS DOUBLE) AS cumulative_revenue_pct
  FROM product_sales_summary)
SELECT *, CASE WHEN cumulative_revenue_pct <= 80 THEN 'A'
               WHEN cumulative_revenue_pct <= 95 THEN 'B' ELSE 'C' END AS abc_category
FROM ranked""".replace("\n, ranked", ", ranked"))

PRODUCT_MONTHLY_TREND_BODY = """
SELECT product_id AS product_key, CAST(date_trunc('month', order_date) AS DATE) AS year_month,
  CAST(sum(order_quantity) AS BIGINT) AS monthly_units,
  CAST(sum(line_total) AS DECIMAL(38,6)) AS monthly_revenue,
  count(DISTINCT customer_id) AS unique_customers
FROM enrich_sales GROUP BY 1, 2"""

PRODUCT_MONTHLY_TREND_SQL = _summary_sql(
    f", trend AS ({PRODUCT_MONTHLY_TREND_BODY})\nSELECT * FROM trend".replace("\n, trend", ", trend"))

PERCENTILE_TIERS_SQL = _summary_sql("""
, cuts AS (
  SELECT quantile_cont(total_quantity_sold, 0.8) AS q80,
    quantile_cont(total_quantity_sold, 0.5) AS q50, quantile_cont(total_orders, 0.8) AS f80,
    quantile_cont(total_orders, 0.5) AS f50 FROM product_sales_summary)
SELECT product_id, product_name, subcategory_id, total_quantity_sold, total_orders,
  CASE WHEN total_quantity_sold >= q80 THEN 'High Volume'
       WHEN total_quantity_sold >= q50 THEN 'Medium Volume' ELSE 'Low Volume' END
    AS volume_category,
  CASE WHEN total_orders >= f80 THEN 'High Frequency'
       WHEN total_orders >= f50 THEN 'Medium Frequency' ELSE 'Low Frequency' END
    AS frequency_category
FROM product_sales_summary, cuts""".replace("\n, cuts", ", cuts"))


def _portfolio_sql() -> str:
    abc = ABC_CLASSIFICATION_SQL[ABC_CLASSIFICATION_SQL.index(", ranked AS ("):]
    abc_body = abc[len(", ranked AS ("):]
    ranked_cte, final_select = abc_body.split("\nSELECT *, CASE", 1)
    tiers = PERCENTILE_TIERS_SQL[PERCENTILE_TIERS_SQL.index(", cuts AS ("):]
    cuts_cte, tiers_select = tiers[len(", cuts AS ("):].split("\nSELECT ", 1)

    def p(c: str) -> str:
        return f"percent_rank() OVER (ORDER BY {c} DESC NULLS LAST)"

    return _summary_sql(f""", ranked AS ({ranked_cte}
, abc AS (SELECT *, CASE{final_select}),
cuts AS ({cuts_cte}
, tiers AS (SELECT {tiers_select}),
joined AS (
  SELECT abc.*, t.volume_category, t.frequency_category,
    {p("abc.total_revenue")} AS pr, {p("abc.total_quantity_sold")} AS pq,
    {p("abc.total_orders")} AS po, {p("abc.unique_customers")} AS pc,
    CAST(DATE '2024-12-31' - abc.last_sale_date AS INTEGER) AS days
  FROM abc LEFT JOIN tiers t ON abc.product_id = t.product_id)
SELECT product_id, product_name, subcategory_id, total_revenue, total_quantity_sold,
  total_orders, total_line_items, unique_customers, territories_sold, avg_line_value,
  min_line_value, max_line_value, avg_quantity_per_order, first_sale_date, last_sale_date,
  years_active, months_active, revenue_rank, revenue_percentile, revenue_share_pct,
  cumulative_revenue_pct, abc_category, volume_category, frequency_category,
  CASE WHEN abc_category = 'A' AND volume_category = 'High Volume' THEN 'Star Product'
       WHEN abc_category = 'A' AND volume_category = 'Low Volume' THEN 'Cash Cow'
       WHEN abc_category = 'C' AND volume_category = 'High Volume' THEN 'Problem Child'
       WHEN abc_category = 'C' AND volume_category = 'Low Volume' THEN 'Dog'
       ELSE 'Regular Product' END AS product_strategy,
  days AS days_since_last_sale,
  CASE WHEN days <= 30 THEN 'Active' WHEN days <= 90 THEN 'Slow Moving'
       WHEN days <= 365 THEN 'Dormant' ELSE 'Inactive' END AS product_status,
  CAST(round(CAST(0.4 * pr + 0.3 * pq + 0.2 * po + 10 * pc AS DECIMAL(30,8)), 2) AS DOUBLE)
    AS importance_score,
  CAST(round(CAST(100 * (1 - (0.4 * pr + 0.3 * pq + 0.2 * po + 0.1 * pc)) AS DECIMAL(30,8)), 2)
    AS DOUBLE) AS importance_score_100
FROM joined""".replace("\n, ranked", ", ranked"))


PRODUCT_PORTFOLIO_SQL = _portfolio_sql()

PRODUCT_LIFECYCLE_SQL = _summary_sql(f""", trend AS ({PRODUCT_MONTHLY_TREND_BODY}),
agg AS (
  SELECT product_key, min(year_month) AS launch_month, max(year_month) AS last_sale_month,
    count(*) AS active_months, CAST(sum(monthly_units) AS BIGINT) AS total_units_sold,
    CAST(sum(monthly_revenue) AS DECIMAL(38,6)) AS total_revenue,
    avg(monthly_units) AS avg_monthly_units,
    avg(CASE WHEN year_month >= DATE '2024-06-30' THEN monthly_units END) AS recent_avg_units,
    avg(CASE WHEN year_month >= DATE '2023-12-31' AND year_month < DATE '2024-06-30'
        THEN monthly_units END) AS previous_avg_units
  FROM trend GROUP BY product_key)
SELECT a.product_key, launch_month, last_sale_month, active_months, total_units_sold,
  total_revenue, avg_monthly_units, recent_avg_units, previous_avg_units,
  CASE WHEN recent_avg_units * 5 > previous_avg_units * 6 THEN 'Crescimento'
       WHEN recent_avg_units * 5 > previous_avg_units * 4 THEN 'Maturidade'
       WHEN recent_avg_units > 0 THEN 'Declínio' ELSE 'Descontinuado' END AS lifecycle_stage,
  CAST(ntile(5) OVER (ORDER BY total_revenue DESC NULLS LAST, a.product_key) AS INTEGER)
    AS revenue_quintile,
  CASE WHEN total_revenue >= 100000 THEN 'Top Performer'
       WHEN total_revenue >= 50000 THEN 'Good Performer'
       WHEN total_revenue >= 10000 THEN 'Average Performer' ELSE 'Low Performer' END
    AS performance_category,
  p.product_name, p.category_name, p.subcategory_id, DATE '2024-12-31' AS updated_at
FROM agg a LEFT JOIN product_categories p ON a.product_key = p.product_id""")
