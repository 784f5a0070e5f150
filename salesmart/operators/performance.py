"""Monthly segment KPIs, growth, rankings and scorecards; territory and channel
performance over a trailing window.

A segment is (territory_name, region, sales_channel, customer_type); NULL
keys form their own group and equal each other in windows.  Windows over
segment-month rows, territories and channels span sets bounded by the
calendar and the territory list, not by the number of orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.exprs import (as_exact, first_match, growth_pct, pct, round_double,
                                       rounded_ratio)
from salesmart.operators.enrich import ORDER_VALUE_BANDS, ORDER_VALUE_DEFAULT
from salesmart.operators.facts import (BASE_COLUMNS, MONEY_SUM, SPLIT_COLUMNS,
                                       segment_measures)

SEGMENT = ["territory_name", "region", "sales_channel", "customer_type"]
PERIOD_KEYS = ["order_year", "order_month", "order_quarter", *SEGMENT]

HIGH, MEDIUM, LOW = (label for _, label in ORDER_VALUE_BANDS)
MICRO = ORDER_VALUE_DEFAULT


def sales_performance(sales: DataFrame) -> DataFrame:
    """Monthly segment KPIs: base measures, value-band customers, revenue mix
    and efficiency ratios.

    Because channel and customer type are grouping keys, the channel and
    customer-type mix percentages of a row are only ever 0, 100 or NULL.
    """
    agg = segment_measures(sales, PERIOD_KEYS).select(
        *PERIOD_KEYS, *BASE_COLUMNS,
        F.col("total_quantity").alias("total_quantity_sold"), "min_line_value",
        "max_line_value", "high_value_customers", "medium_value_customers",
        "low_value_customers", *SPLIT_COLUMNS)
    rev = F.col("total_revenue")
    return agg.withColumns({
        "online_revenue_pct": pct(F.col("online_revenue"), rev),
        "offline_revenue_pct": pct(F.col("offline_revenue"), rev),
        "b2c_revenue_pct": pct(F.col("b2c_revenue"), rev),
        "b2b_revenue_pct": pct(F.col("b2b_revenue"), rev),
        "revenue_per_order": rounded_ratio(rev, as_exact("total_orders")),
        "revenue_per_customer": rounded_ratio(rev, as_exact("unique_customers")),
        "avg_items_per_order": rounded_ratio(as_exact("total_quantity_sold"),
                                             as_exact("total_orders")),
    })


def order_value_mix(sales: DataFrame) -> DataFrame:
    """Monthly segment totals, efficiency ratios and the count and share of
    orders in each order value band."""
    agg = segment_measures(sales, PERIOD_KEYS).select(
        *PERIOD_KEYS, "total_orders", "unique_customers", "unique_products",
        "total_line_items", "total_revenue", "total_order_value", "avg_order_value",
        F.col("avg_line_value").alias("avg_line_revenue"), "total_quantity",
        "high_value_orders", "medium_value_orders", "low_value_orders", "micro_value_orders")
    orders = as_exact("total_orders")
    rev = F.col("total_revenue")
    return agg.withColumns({
        "high_value_orders_pct": pct(as_exact("high_value_orders"), orders),
        "medium_value_orders_pct": pct(as_exact("medium_value_orders"), orders),
        "low_value_orders_pct": pct(as_exact("low_value_orders"), orders),
        "micro_value_orders_pct": pct(as_exact("micro_value_orders"), orders),
        "orders_per_customer": rounded_ratio(orders, as_exact("unique_customers")),
        "revenue_per_order": rounded_ratio(rev, orders),
        "revenue_per_customer": rounded_ratio(rev, as_exact("unique_customers")),
        "avg_items_per_order": rounded_ratio(as_exact("total_quantity"), orders),
    })


def _with_growth(mix: DataFrame) -> DataFrame:
    """All ``order_value_mix`` columns plus the growth columns."""
    seg = Window.partitionBy(*SEGMENT).orderBy("order_year", "order_month")
    trailing = seg.rowsBetween(-2, Window.currentRow)
    rev = F.col("total_revenue")
    out = mix.withColumns({
        "prev_month_revenue": F.lag("total_revenue", 1).over(seg),
        "prev_month_orders": F.lag("total_orders", 1).over(seg),
        "prev_month_customers": F.lag("unique_customers", 1).over(seg),
        "_revenue_3m_avg": F.avg("total_revenue").over(trailing),
        "orders_3m_avg": F.avg("total_orders").over(trailing).cast("double"),
    })
    return out.withColumns({
        "revenue_3m_avg": F.col("_revenue_3m_avg").cast("double"),
        "revenue_growth_pct": growth_pct(rev, F.col("prev_month_revenue")),
        "orders_growth_pct": growth_pct(as_exact("total_orders"), as_exact("prev_month_orders")),
        "customers_growth_pct": growth_pct(as_exact("unique_customers"),
                                           as_exact("prev_month_customers")),
        "revenue_vs_3m_avg_pct": growth_pct(rev, F.col("_revenue_3m_avg")),
    }).drop("_revenue_3m_avg")


GROWTH_COLUMNS = [
    *PERIOD_KEYS, "total_revenue", "total_orders", "unique_customers",
    "prev_month_revenue", "prev_month_orders", "prev_month_customers", "revenue_3m_avg",
    "orders_3m_avg", "revenue_growth_pct", "orders_growth_pct", "customers_growth_pct",
    "revenue_vs_3m_avg_pct",
]


def sales_growth(mix: DataFrame) -> DataFrame:
    """Growth on the previous month present and distance from a three-row
    moving average, per segment.  Missing months are skipped, not filled."""
    return _with_growth(mix).select(*GROWTH_COLUMNS)


def _with_rankings(growth: DataFrame) -> DataFrame:
    month = Window.partitionBy("order_year", "order_month")
    quarter = Window.partitionBy("order_year", "order_quarter")
    return growth.withColumns({
        "revenue_rank_in_month": F.rank().over(month.orderBy(F.desc("total_revenue"))),
        "revenue_rank_in_quarter": F.rank().over(quarter.orderBy(F.desc("total_revenue"))),
        "revenue_percentile_in_month": F.percent_rank().over(
            month.orderBy(F.asc("total_revenue"))),
        "revenue_share_in_month": pct(F.col("total_revenue"),
                                      F.sum("total_revenue").over(month)),
    })


RANKING_COLUMNS = [
    *PERIOD_KEYS, "total_revenue", "total_orders", "unique_customers", "revenue_growth_pct",
    "revenue_rank_in_month", "revenue_rank_in_quarter", "revenue_percentile_in_month",
    "revenue_share_in_month",
]


def period_rankings(mix: DataFrame) -> DataFrame:
    """Rank, ascending percentile and share of each segment row in its month,
    and its rank among all monthly rows of its quarter."""
    return _with_rankings(_with_growth(mix)).select(*RANKING_COLUMNS)


SCORECARD_COLUMNS = [
    *PERIOD_KEYS, "total_revenue", "total_orders", "unique_customers", "orders_per_customer",
    "revenue_per_customer", "revenue_growth_pct", "revenue_rank_in_month",
    "revenue_rank_in_quarter", "revenue_percentile_in_month", "revenue_share_in_month",
    "performance_category", "growth_trend", "performance_score", "performance_score_100",
]


def sales_scorecard(mix: DataFrame) -> DataFrame:
    """Performance class, growth trend and weighted scores per segment month.

    ``performance_score`` keeps the historical weighting, in which the last
    term dominates; ``performance_score_100`` weights the four parts 0.4, 0.3,
    0.2 and 0.1 on a 0-100 scale, with growth clamped to [0, 100] %.
    """
    ranked = _with_rankings(_with_growth(mix))
    everything = Window.partitionBy()
    pct_rank = F.col("revenue_percentile_in_month")
    growth = F.coalesce(F.col("revenue_growth_pct"), F.lit(0.0))
    p_opc = F.percent_rank().over(everything.orderBy(F.asc_nulls_first("orders_per_customer")))
    p_rpc = F.percent_rank().over(everything.orderBy(F.asc_nulls_first("revenue_per_customer")))
    scored = ranked.withColumns({"_p_opc": p_opc, "_p_rpc": p_rpc})
    clamped = F.least(F.greatest(growth / 100.0, F.lit(0.0)), F.lit(1.0))
    g = F.col("revenue_growth_pct")
    return scored.withColumns({
        "performance_category": first_match(
            [(pct_rank >= 0.8, "Top Performer"), (pct_rank >= 0.6, "High Performer"),
             (pct_rank >= 0.4, "Average Performer"), (pct_rank >= 0.2, "Below Average")],
            "Poor Performer"),
        "growth_trend": first_match(
            [(g.isNull(), "No Data"), (g > 10, "High Growth"), (g > 0, "Positive Growth"),
             (g > -10, "Slight Decline")],
            "Significant Decline"),
        "performance_score": round_double(
            0.4 * pct_rank + 0.003 * growth + 0.2 * F.col("_p_opc") + 10 * F.col("_p_rpc"), 2),
        "performance_score_100": round_double(
            100 * (0.4 * pct_rank + 0.3 * clamped + 0.2 * F.col("_p_opc")
                   + 0.1 * F.col("_p_rpc")), 2),
    }).select(*SCORECARD_COLUMNS)


def trailing_window(sales: DataFrame, as_of: dt.date, months: int) -> DataFrame:
    """Lines dated on or after ``as_of`` minus ``months`` months (no upper bound)."""
    start = F.add_months(F.lit(as_of), -months)
    return sales.where(F.col("order_date") >= start)


# Lower bounds of territory and channel classes, highest first.
ROI_BANDS = [(500000, "High ROI"), (250000, "Medium ROI"), (100000, "Low ROI")]  # revenue per salesperson
CUSTOMER_VALUE_BANDS = [(2000, "High Value"), (1000, "Medium Value")]  # revenue per customer
FREQUENCY_BANDS = [(3, "High Frequency"), (2, "Medium Frequency")]  # orders per customer


def territory_roi(sales: DataFrame, as_of: dt.date, months: int = 24,
                  bands: list[tuple[int, str]] = ROI_BANDS) -> DataFrame:
    """Territory revenue per salesperson over the trailing window, three ranks,
    ROI class and revenue quartile.  No cost enters the ROI class.

    Lines are reduced to orders first (territory, customer and salesperson
    are order attributes), so distinct orders become a row count.
    """
    keys = [F.col("territory_id").alias("territory_key"), "territory_name",
            F.col("region").alias("country_region")]
    per_order = (
        trailing_window(sales, as_of, months)
        .where(F.col("territory_id").isNotNull())
        .groupBy(*keys, "order_id", "customer_id", "salesperson_id")
        .agg(F.sum("line_total").alias("_revenue"), F.count("line_total").alias("_revenue_n"))
    )
    # Salespeople per territory are bounded by the sales staff, so a set
    # replaces a second distinct count.
    agg = (
        per_order.groupBy("territory_key", "territory_name", "country_region")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.sum("_revenue").cast(MONEY_SUM).alias("total_revenue"),
            F.try_divide(F.sum("_revenue").cast("double"), F.sum("_revenue_n"))
            .alias("avg_order_value"),
            F.size(F.collect_set("salesperson_id")).cast("bigint").alias("active_salespeople"),
        )
        .withColumn("revenue_per_salesperson",
                    F.try_divide(F.col("total_revenue"),
                                 as_exact("active_salespeople")).cast("double"))
    )
    everything = Window.partitionBy()
    rps = F.col("revenue_per_salesperson")
    return agg.select(
        "territory_key", "territory_name", "country_region", "total_orders",
        "unique_customers", "total_revenue", "avg_order_value", "active_salespeople",
        "revenue_per_salesperson",
        F.rank().over(everything.orderBy(F.desc_nulls_last("total_revenue")))
        .alias("revenue_rank"),
        F.rank().over(everything.orderBy(F.desc_nulls_last("revenue_per_salesperson")))
        .alias("efficiency_rank"),
        F.rank().over(everything.orderBy(F.desc_nulls_last("avg_order_value")))
        .alias("aov_rank"),
        first_match(
            [(rps >= lo, label) for lo, label in bands],
            "Very Low ROI").alias("roi_category"),
        F.ntile(4).over(everything.orderBy(F.desc_nulls_last("total_revenue"),
                                           F.asc("territory_key")))
        .alias("performance_quartile"),
        F.lit(as_of).alias("updated_at"),
    )


def channel_performance(sales: DataFrame, as_of: dt.date, months: int = 24,
                        value_bands: list[tuple[int, str]] = CUSTOMER_VALUE_BANDS,
                        frequency_bands: list[tuple[int, str]] = FREQUENCY_BANDS) -> DataFrame:
    """Online against reseller totals over the trailing window, with customer
    value and purchase frequency segments."""
    per_order = (
        trailing_window(sales, as_of, months)
        .groupBy("sales_channel", "order_id", "customer_id")
        .agg(F.sum("line_total").alias("_revenue"), F.count("line_total").alias("_revenue_n"),
             F.sum("order_quantity").alias("_qty"))
    )
    agg = per_order.groupBy("sales_channel").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("_revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.try_divide(F.sum("_revenue").cast("double"), F.sum("_revenue_n"))
        .alias("avg_order_value"),
        F.sum("_qty").cast("bigint").alias("total_units_sold"),
    )
    customers = as_exact("unique_customers")
    rpc = F.try_divide(F.col("total_revenue"), customers).cast("double")
    opc = F.try_divide(as_exact("total_orders"), customers).cast("double")
    ch = F.col("sales_channel")
    shaped = agg.select(
        first_match([(ch == "Online", "Online"), (ch == "Offline", "Reseller")], "Other")
        .alias("channel_type"),
        "total_orders", "unique_customers", "total_revenue", "avg_order_value",
        "total_units_sold", rpc.alias("revenue_per_customer"),
        opc.alias("orders_per_customer"),
    )
    rpc_c, opc_c = F.col("revenue_per_customer"), F.col("orders_per_customer")
    return shaped.select(
        F.row_number().over(Window.orderBy(F.desc_nulls_last("total_revenue"),
                                           F.asc("channel_type"))).alias("channel_key"),
        "channel_type", "total_orders", "unique_customers", "total_revenue",
        "avg_order_value", "total_units_sold", "revenue_per_customer", "orders_per_customer",
        first_match([(rpc_c >= lo, label) for lo, label in value_bands],
                    "Low Value").alias("customer_value_segment"),
        first_match([(opc_c >= lo, label) for lo, label in frequency_bands],
                    "Low Frequency").alias("purchase_frequency_segment"),
        F.lit(as_of).alias("updated_at"),
    )


# DuckDB statements of what the trailing-window marts return for as_of 2024-12-31.
def _window_sql(select: str) -> str:
    from salesmart.operators.enrich import _staged
    return _staged(f""", recent AS (SELECT * FROM enrich_sales WHERE order_date >= DATE '2022-12-31')
{select}""").replace("\n, recent", ", recent")


TERRITORY_ROI_SQL = _window_sql("""
, agg AS (
  SELECT territory_id AS territory_key, territory_name, region AS country_region,
    count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
    CAST(sum(line_total) AS DECIMAL(38,6)) AS total_revenue, avg(line_total) AS avg_order_value,
    count(DISTINCT salesperson_id) AS active_salespeople,
    CAST(sum(line_total) AS DOUBLE) / nullif(count(DISTINCT salesperson_id), 0)
      AS revenue_per_salesperson
  FROM recent WHERE territory_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT *,
  CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
  CAST(rank() OVER (ORDER BY revenue_per_salesperson DESC NULLS LAST) AS INTEGER) AS efficiency_rank,
  CAST(rank() OVER (ORDER BY avg_order_value DESC NULLS LAST) AS INTEGER) AS aov_rank,
  CASE WHEN revenue_per_salesperson >= 500000 THEN 'High ROI'
       WHEN revenue_per_salesperson >= 250000 THEN 'Medium ROI'
       WHEN revenue_per_salesperson >= 100000 THEN 'Low ROI' ELSE 'Very Low ROI' END AS roi_category,
  CAST(ntile(4) OVER (ORDER BY total_revenue DESC NULLS LAST, territory_key) AS INTEGER)
    AS performance_quartile,
  DATE '2024-12-31' AS updated_at
FROM agg""".replace("\n, agg", ", agg"))

CHANNEL_PERFORMANCE_SQL = _window_sql("""
, agg AS (
  SELECT CASE sales_channel WHEN 'Online' THEN 'Online' WHEN 'Offline' THEN 'Reseller'
    ELSE 'Other' END AS channel_type,
    count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
    CAST(sum(line_total) AS DECIMAL(38,6)) AS total_revenue, avg(line_total) AS avg_order_value,
    CAST(sum(order_quantity) AS BIGINT) AS total_units_sold
  FROM recent GROUP BY 1),
ratios AS (
  SELECT *, CAST(total_revenue AS DOUBLE) / nullif(unique_customers, 0) AS revenue_per_customer,
    CAST(total_orders AS DOUBLE) / nullif(unique_customers, 0) AS orders_per_customer FROM agg)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, channel_type) AS INTEGER)
    AS channel_key, *,
  CASE WHEN revenue_per_customer >= 2000 THEN 'High Value'
       WHEN revenue_per_customer >= 1000 THEN 'Medium Value' ELSE 'Low Value' END
    AS customer_value_segment,
  CASE WHEN orders_per_customer >= 3 THEN 'High Frequency'
       WHEN orders_per_customer >= 2 THEN 'Medium Frequency' ELSE 'Low Frequency' END
    AS purchase_frequency_segment,
  DATE '2024-12-31' AS updated_at
FROM ratios""".replace("\n, agg", ", agg"))


def _period_sql(measures: str, select: str) -> str:
    from salesmart.operators.enrich import _staged
    return _staged(f""", agg AS (
  SELECT order_year, order_month, order_quarter, territory_name, region, sales_channel,
    customer_type, {measures}
  FROM enrich_sales GROUP BY 1, 2, 3, 4, 5, 6, 7)
{select}""")


def _sales_performance_sql() -> str:
    from salesmart.operators.facts import SPLITS_SQL, _r2_sql
    band = "count(DISTINCT CASE WHEN order_revenue_category = '{}' THEN customer_id END)"
    measures = f"""count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers, count(DISTINCT product_id) AS unique_products,
    count(*) AS total_line_items, CAST(sum(line_total) AS DECIMAL(38,6)) AS total_revenue,
    avg(line_total) AS avg_line_value, CAST(sum(order_total_due) AS DECIMAL(38,4))
    AS total_order_value, avg(order_total_due) AS avg_order_value,
    CAST(sum(order_quantity) AS BIGINT) AS total_quantity_sold,
    min(line_total) AS min_line_value, max(line_total) AS max_line_value,
    {band.format(HIGH)} AS high_value_customers, {band.format(MEDIUM)} AS medium_value_customers,
    {band.format(LOW)} AS low_value_customers, {SPLITS_SQL}"""
    select = f"""SELECT *,
  {_r2_sql("100 * online_revenue", "total_revenue")} AS online_revenue_pct,
  {_r2_sql("100 * offline_revenue", "total_revenue")} AS offline_revenue_pct,
  {_r2_sql("100 * b2c_revenue", "total_revenue")} AS b2c_revenue_pct,
  {_r2_sql("100 * b2b_revenue", "total_revenue")} AS b2b_revenue_pct,
  {_r2_sql("total_revenue", "total_orders")} AS revenue_per_order,
  {_r2_sql("total_revenue", "unique_customers")} AS revenue_per_customer,
  {_r2_sql("total_quantity_sold", "total_orders")} AS avg_items_per_order
FROM agg"""
    return _period_sql(measures, select)


def _order_value_mix_body() -> tuple[str, str]:
    from salesmart.operators.facts import _r2_sql
    band = "count(DISTINCT CASE WHEN order_revenue_category = '{}' THEN order_id END)"
    measures = f"""count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers, count(DISTINCT product_id) AS unique_products,
    count(*) AS total_line_items, CAST(sum(line_total) AS DECIMAL(38,6)) AS total_revenue,
    CAST(sum(order_total_due) AS DECIMAL(38,4)) AS total_order_value,
    avg(order_total_due) AS avg_order_value, avg(line_total) AS avg_line_revenue,
    CAST(sum(order_quantity) AS BIGINT) AS total_quantity,
    {band.format(HIGH)} AS high_value_orders, {band.format(MEDIUM)} AS medium_value_orders,
    {band.format(LOW)} AS low_value_orders, {band.format(MICRO)} AS micro_value_orders"""
    select = f"""SELECT *,
  {_r2_sql("100 * high_value_orders", "total_orders")} AS high_value_orders_pct,
  {_r2_sql("100 * medium_value_orders", "total_orders")} AS medium_value_orders_pct,
  {_r2_sql("100 * low_value_orders", "total_orders")} AS low_value_orders_pct,
  {_r2_sql("100 * micro_value_orders", "total_orders")} AS micro_value_orders_pct,
  {_r2_sql("total_orders", "unique_customers")} AS orders_per_customer,
  {_r2_sql("total_revenue", "total_orders")} AS revenue_per_order,
  {_r2_sql("total_revenue", "unique_customers")} AS revenue_per_customer,
  {_r2_sql("total_quantity", "total_orders")} AS avg_items_per_order
FROM agg"""
    return measures, select


SALES_PERFORMANCE_SQL = _sales_performance_sql()
ORDER_VALUE_MIX_SQL = _period_sql(*_order_value_mix_body())


def _growth_cte() -> str:
    from salesmart.operators.facts import _r2_sql
    seg = "PARTITION BY territory_name, region, sales_channel, customer_type " \
          "ORDER BY order_year, order_month"
    avg3 = f"avg(total_revenue) OVER ({seg} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"
    return f"""
, lagged AS (
  SELECT *, lag(total_revenue) OVER ({seg}) AS prev_month_revenue,
    lag(total_orders) OVER ({seg}) AS prev_month_orders,
    lag(unique_customers) OVER ({seg}) AS prev_month_customers,
    {avg3} AS revenue_3m_avg,
    avg(total_orders) OVER ({seg} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS orders_3m_avg
  FROM mix),
growth AS (
  SELECT *,
    CASE WHEN prev_month_revenue > 0 THEN {_r2_sql("100 * (total_revenue - prev_month_revenue)",
                                                   "prev_month_revenue")} END AS revenue_growth_pct,
    CASE WHEN prev_month_orders > 0 THEN {_r2_sql("100 * (total_orders - prev_month_orders)",
                                                  "prev_month_orders")} END AS orders_growth_pct,
    CASE WHEN prev_month_customers > 0 THEN {_r2_sql(
        "100 * (unique_customers - prev_month_customers)", "prev_month_customers")} END
      AS customers_growth_pct,
    CASE WHEN revenue_3m_avg > 0 THEN {_r2_sql("100 * (total_revenue - revenue_3m_avg)",
                                               "revenue_3m_avg")} END AS revenue_vs_3m_avg_pct
  FROM lagged),
ranked AS (
  SELECT *,
    CAST(rank() OVER (PARTITION BY order_year, order_month ORDER BY total_revenue DESC NULLS LAST)
      AS INTEGER) AS revenue_rank_in_month,
    CAST(rank() OVER (PARTITION BY order_year, order_quarter
      ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank_in_quarter,
    percent_rank() OVER (PARTITION BY order_year, order_month
      ORDER BY total_revenue ASC NULLS FIRST) AS revenue_percentile_in_month,
    {_r2_sql("100 * total_revenue", "sum(total_revenue) OVER (PARTITION BY order_year, order_month)")}
      AS revenue_share_in_month
  FROM growth)"""


def _mix_sql(select: str) -> str:
    measures, mix_select = _order_value_mix_body()
    return _period_sql(measures, f""", mix AS ({mix_select}){_growth_cte()}
{select}""")


_KEYS_SQL = ("order_year, order_month, order_quarter, territory_name, region, sales_channel, "
             "customer_type")

SALES_GROWTH_SQL = _mix_sql(f"""SELECT {_KEYS_SQL}, total_revenue, total_orders, unique_customers,
  prev_month_revenue, prev_month_orders, prev_month_customers, revenue_3m_avg, orders_3m_avg,
  revenue_growth_pct, orders_growth_pct, customers_growth_pct, revenue_vs_3m_avg_pct
FROM growth""")

PERIOD_RANKINGS_SQL = _mix_sql(f"""SELECT {_KEYS_SQL}, total_revenue, total_orders, unique_customers,
  revenue_growth_pct, revenue_rank_in_month, revenue_rank_in_quarter,
  revenue_percentile_in_month, revenue_share_in_month
FROM ranked""")

SALES_SCORECARD_SQL = _mix_sql(f""", scored AS (
  SELECT *, coalesce(revenue_growth_pct, 0) AS g,
    percent_rank() OVER (ORDER BY orders_per_customer ASC NULLS FIRST) AS p_opc,
    percent_rank() OVER (ORDER BY revenue_per_customer ASC NULLS FIRST) AS p_rpc
  FROM ranked)
SELECT {_KEYS_SQL}, total_revenue, total_orders, unique_customers, orders_per_customer,
  revenue_per_customer, revenue_growth_pct, revenue_rank_in_month, revenue_rank_in_quarter,
  revenue_percentile_in_month, revenue_share_in_month,
  CASE WHEN revenue_percentile_in_month >= 0.8 THEN 'Top Performer'
       WHEN revenue_percentile_in_month >= 0.6 THEN 'High Performer'
       WHEN revenue_percentile_in_month >= 0.4 THEN 'Average Performer'
       WHEN revenue_percentile_in_month >= 0.2 THEN 'Below Average' ELSE 'Poor Performer' END
    AS performance_category,
  CASE WHEN revenue_growth_pct IS NULL THEN 'No Data' WHEN revenue_growth_pct > 10 THEN 'High Growth'
       WHEN revenue_growth_pct > 0 THEN 'Positive Growth'
       WHEN revenue_growth_pct > -10 THEN 'Slight Decline' ELSE 'Significant Decline' END
    AS growth_trend,
  CAST(round(CAST(0.4 * revenue_percentile_in_month + 0.003 * g + 0.2 * p_opc + 10 * p_rpc
    AS DECIMAL(30,8)), 2) AS DOUBLE) AS performance_score,
  CAST(round(CAST(100 * (0.4 * revenue_percentile_in_month
    + 0.3 * least(greatest(g / 100, 0), 1) + 0.2 * p_opc + 0.1 * p_rpc) AS DECIMAL(30,8)), 2)
    AS DOUBLE) AS performance_score_100
FROM scored""")
