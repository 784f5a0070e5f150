"""Runnable jobs: one function per published result, each taking a Spark
session and the folder holding the raw tables, and returning a DataFrame.

These are the entry points a scheduler or notebook calls.  Each builds a
``SalesModel`` over the raw tables and asks for one result, so Catalyst sees
the whole plan from Parquet scan to mart.  Results that are published as
tables (the sales fact, the daily refresh) write to ``target`` when given,
else to ``salesmart.sources.sinks.default_target``.  Jobs with trailing
windows or a run date in their result take it as ``as_of``.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import approx
from salesmart.operators import clean as clean_ops
from salesmart.operators import quality
from salesmart.operators.enrich import SALES_COLUMNS
from salesmart.plans import backfill, changes, checks, incremental, quarantine, refresh
from salesmart.plans.model import DEFAULT_AS_OF, SalesModel
from salesmart.sources import sinks
from salesmart.sources.raw import RawTables, source_load_report
from salesmart.streaming.sales_stream import StreamingFact, upsert_order_stream


def _model(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> SalesModel:
    """The model over the tables in ``source_dir``, with windows ending at ``as_of``."""
    return SalesModel(RawTables.load(spark, source_dir), as_of)


def _stored_model(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> SalesModel:
    """The same model for results that read the sales lines more than once: the
    lines are joined and stored first, not joined anew for every reader."""
    m = _model(spark, source_dir, as_of)
    return m.with_stored_sales(sinks.store_once(m.enriched_sales))


# sources
def raw_source_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read and rows lacking their identifying column, per raw table."""
    return source_load_report(RawTables.load(spark, source_dir).by_name())


# staging
def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current row per customer id, NULL ids dropped."""
    return _model(spark, source_dir).customers


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest version of each order with dates as dates; undated orders dropped."""
    return _model(spark, source_dir).orders


def clean_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid distinct order lines with price, discount, volume and revenue bands."""
    return _model(spark, source_dir).lines


def clean_territories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Territories with trend, size band, world region, growth and margin %."""
    return _model(spark, source_dir).territories


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with status, price band, gross margin and presence labels."""
    return _model(spark, source_dir).products


def clean_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories typed and prioritised by keywords in their names."""
    return _model(spark, source_dir).categories


# intermediate
def classify_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with type, B2B/B2C segment, account and territory status."""
    return _model(spark, source_dir).classified_customers


def enrich_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with calendar parts, status name, channel, shipping time and value band."""
    return _model(spark, source_dir).enriched_orders


def enrich_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The line-grain star join of lines, orders, customers, territories and products."""
    return _model(spark, source_dir).enriched_sales


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with category, margin tier and availability."""
    return _model(spark, source_dir).product_hierarchy


def product_pricing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product attributes with category, pricing completeness and margin band."""
    return _model(spark, source_dir).product_pricing_profile


# dimensions and facts
def customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classified customers with four 0/1 presence flags."""
    return _model(spark, source_dir).customer_dimension


def product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product attributes, category and five 0/1 flags."""
    return _model(spark, source_dir).product_dimension


def calendar_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per day from 2000-01-01 to 2030-12-31 with parts and flags."""
    return _model(spark, source_dir).calendar_dimension


def sales_transactions(spark: SparkSession, source_dir: str,
                       target: str | None = None) -> DataFrame:
    """Build the line-grain fact, publish it partitioned by order year and
    return the stored table as read back."""
    fact = _model(spark, source_dir).enriched_sales
    return sinks.publish_table(fact.select(*SALES_COLUMNS), target or sinks.default_target(spark),
                               "sales_transactions", partition_by=["order_year"])


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and revenue per month, segment and order value band."""
    return _model(spark, source_dir).monthly_sales


def territory_quarterly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly territory and channel totals with splits, rank and share in region."""
    return _model(spark, source_dir).territory_quarterly


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals at every combination of year, region, channel and category."""
    return _model(spark, source_dir).sales_cube


def point_in_time_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with what was known of the customer on the order date."""
    return _model(spark, source_dir).point_in_time_sales


def product_gross_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue against standard cost per product and year."""
    return _model(spark, source_dir).product_gross_profit


# sales performance
def sales_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly segment KPIs, value-band customers, revenue mix and ratios."""
    return _model(spark, source_dir).sales_performance


def order_value_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly segment totals with the count and share of orders per value band."""
    return _model(spark, source_dir).order_value_mix


def sales_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Growth on the previous month present and against a three-row average."""
    return _model(spark, source_dir).sales_growth


def period_rankings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank, percentile and share of each segment row in its month and quarter."""
    return _model(spark, source_dir).period_rankings


def sales_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Performance class, growth trend and weighted scores per segment month."""
    return _model(spark, source_dir).sales_scorecard


def territory_roi(spark: SparkSession, source_dir: str,
                  as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Trailing 24-month revenue per salesperson, ranks, ROI class and quartile."""
    return _model(spark, source_dir, as_of).territory_roi


def channel_performance(spark: SparkSession, source_dir: str,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Trailing 24-month online against reseller totals with segments."""
    return _model(spark, source_dir, as_of).channel_performance


def salesperson_performance(spark: SparkSession, source_dir: str,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Trailing 24-month sales per salesperson and territory against the quota."""
    return _model(spark, source_dir, as_of).salesperson_performance


# products
def product_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-product revenue, units, orders, reach and first and last sale."""
    return _model(spark, source_dir).product_sales_summary


def abc_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pareto ABC classes with rank, share and cumulative share."""
    return _model(spark, source_dir).abc_classification


def percentile_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume and frequency tiers against exact percentiles."""
    return _model(spark, source_dir).percentile_tiers


def product_portfolio(spark: SparkSession, source_dir: str,
                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Strategy quadrant, recency status and importance scores per product."""
    return _model(spark, source_dir, as_of).product_portfolio


def product_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, revenue and buyers per product and month."""
    return _model(spark, source_dir).product_monthly_trend


def product_lifecycle(spark: SparkSession, source_dir: str,
                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Lifecycle stage, revenue quintile and performance class per product."""
    return _model(spark, source_dir, as_of).product_lifecycle


# customers
def customer_lifetime_value(spark: SparkSession, source_dir: str,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Lifetime revenue, lifespan, monthly value, segment and decile."""
    return _model(spark, source_dir, as_of).customer_lifetime_value


def clv_by_territory(spark: SparkSession, source_dir: str,
                     as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers, lifetime revenue and monthly value per home territory and segment."""
    return _model(spark, source_dir, as_of).clv_by_territory


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per first-purchase month still buying in later months."""
    return _model(spark, source_dir).customer_cohort_retention


def customer_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Type-2 history of customer versions with validity intervals, stored under
    ``target``: a later call adds the versions that landed since."""
    return incremental.refresh_customer_history(
        spark, source_dir, incremental.state_root(spark, target, "customer_history"))


# market basket
def product_pairs(spark: SparkSession, source_dir: str,
                  as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Trailing 12-month co-occurrence count and support of product pairs."""
    return _model(spark, source_dir, as_of).product_pairs


def product_associations(spark: SparkSession, source_dir: str,
                         as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Pair rules with confidence, lift above 1, strength and names."""
    return _model(spark, source_dir, as_of).product_associations


def category_associations(spark: SparkSession, source_dir: str,
                          as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Support, confidence and lift of category pairs."""
    return _model(spark, source_dir, as_of).category_associations


def frequent_product_itemsets(spark: SparkSession, source_dir: str,
                              as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Product sets of any size in enough trailing 12-month orders."""
    return _model(spark, source_dir, as_of).frequent_product_itemsets


def cross_sell_recommendations(spark: SparkSession, source_dir: str,
                               as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The five products to offer each customer next, from what is bought together."""
    return _stored_model(spark, source_dir, as_of).cross_sell_recommendations


# operations and trends
def shipping_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly shipping speed and on-time share per channel."""
    return _model(spark, source_dir).shipping_performance


def discount_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly gross sales, discount given and net revenue per discount tier."""
    return _model(spark, source_dir).discount_impact


def order_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly orders and order value per status."""
    return _model(spark, source_dir).order_status_summary


def territory_yearly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly territory revenue against the previous calendar year."""
    return _model(spark, source_dir).territory_yearly_growth


def category_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly category revenue against the previous calendar month."""
    return _model(spark, source_dir).category_revenue_trend


def category_abc_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products and revenue per category and ABC class."""
    return _model(spark, source_dir).category_abc_mix


def weekday_season_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue on weekdays against weekends and by season."""
    return _model(spark, source_dir).weekday_season_revenue


def order_line_quarantine(spark: SparkSession, source_dir: str,
                          target: str | None = None) -> DataFrame:
    """Publish rejected raw lines with their reason to a quarantine table and
    return it; the accepted lines are passed on as the view ``clean_order_lines``."""
    raw = RawTables.load(spark, source_dir).order_detail
    accepted, rejected = clean_ops.quarantine_order_lines(raw)
    sinks.publish_view(accepted, "clean_order_lines")
    return sinks.publish_table(rejected, target or sinks.default_target(spark),
                               "order_line_quarantine")


# checks
def order_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose subtotal differs from the sum of their lines."""
    return _model(spark, source_dir).order_total_reconciliation


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking the staging not-null rules, with their keys."""
    return checks.not_null_violations(_model(spark, source_dir))


def duplicate_line_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line ids stored more than once in the sales fact."""
    return checks.duplicate_line_check(_model(spark, source_dir).sales)


def accepted_values_check(spark: SparkSession, source_dir: str,
                          as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Labels outside their accepted lists, per rule."""
    return checks.accepted_values_check(_model(spark, source_dir, as_of))


def orphan_order_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose customer is not among the staged customers."""
    return checks.orphan_order_check(_model(spark, source_dir))


def orphan_line_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose order is not among the staged orders."""
    return checks.orphan_line_check(_model(spark, source_dir))


def negative_line_total_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines with a negative line total."""
    return quality.check_line_totals(_model(spark, source_dir).sales)


def future_order_date_check(spark: SparkSession, source_dir: str,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Fact lines dated after the run date."""
    m = _model(spark, source_dir, as_of)
    return quality.check_no_future_dates(m.sales, m.as_of)


def negative_clv_check(spark: SparkSession, source_dir: str,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers with negative lifetime revenue."""
    return quality.check_lifetime_value(_model(spark, source_dir, as_of).customer_lifetime_value)


def lift_check(spark: SparkSession, source_dir: str,
               as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Association rules whose lift is not above 1."""
    return quality.check_lift(_model(spark, source_dir, as_of).product_associations)


def period_revenue_floor_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2011 revenue total when it is below the floor."""
    return quality.check_period_total(_model(spark, source_dir).sales,
                                      checks.ASSERTION_YEAR, checks.ASSERTION_FLOOR)


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months and channels where line and rollup revenue disagree."""
    m = _model(spark, source_dir)
    return quality.reconcile_revenue(m.sales, m.monthly_sales)


def cross_mart_revenue_check(spark: SparkSession, source_dir: str,
                             as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Revenue totals of the fact and the marts built from it."""
    m = _stored_model(spark, source_dir, as_of)
    return checks.cross_mart_revenue_check(m.sales, {
        "sales_transactions": m.sales,
        "monthly_sales": m.monthly_sales,
        "sales_performance": m.sales_performance,
        "order_value_mix": m.order_value_mix,
        "product_sales_summary": m.product_sales_summary,
        "customer_lifetime_value": m.customer_lifetime_value,
    })


def staging_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures per staging column rule."""
    return checks.staging_quality_report(_model(spark, source_dir))


def mart_quality_report(spark: SparkSession, source_dir: str,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Mart column rules over marts built from the raw tables."""
    m = _stored_model(spark, source_dir, as_of)
    return checks.mart_quality_report({name: build(m) for name, build in
                                       [("sales_transactions", lambda x: x.sales),
                                        *refresh.MART_BUILDERS.items()]})


def sql_assertion_suite(spark: SparkSession, source_dir: str,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Violations per data assertion, with pass or fail."""
    m = _stored_model(spark, source_dir, as_of)
    return checks.sql_assertion_suite(checks.assertion_results(
        m, m.sales, m.monthly_sales, m.customer_lifetime_value, m.product_associations,
        m.product_lifecycle))


# refreshes
def daily_mart_refresh(spark: SparkSession, source_dir: str, target: str | None = None,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild and publish all fourteen marts; (mart_name, row_count)."""
    return refresh.daily_refresh(_model(spark, source_dir, as_of), target or sinks.default_target(spark))


def gated_mart_refresh(spark: SparkSession, source_dir: str, target: str | None = None,
                       as_of: dt.date = DEFAULT_AS_OF, year: int = checks.ASSERTION_YEAR,
                       floor: Decimal | int = checks.ASSERTION_FLOOR) -> DataFrame:
    """Build-test-proceed refresh; (layer, status, failed_rules).  Marts are
    published only if, among other checks, ``year`` sold for at least ``floor``."""
    return refresh.gated_refresh(_model(spark, source_dir, as_of), target or sinks.default_target(spark),
                                 year, floor)


def mart_refresh_restart(spark: SparkSession, source_dir: str, target: str | None = None,
                         as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rerun of the daily refresh into a target that may hold leftovers of a
    stopped attempt.  Unpublished versions are never read, so the rerun
    publishes exactly one complete version per mart."""
    return refresh.daily_refresh(_model(spark, source_dir, as_of), target or sinks.default_target(spark))


def quarantined_mart_refresh(spark: SparkSession, source_dir: str, target: str | None = None,
                             as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Refresh all marts from the rows that keep the staging rules and set the others
    aside; (table_name, row_count, quarantined_rows)."""
    return quarantine.quarantined_refresh(_model(spark, source_dir, as_of), target or sinks.default_target(spark))


CHANGES_SINCE = dt.datetime(2024, 6, 30)


def mart_change_report(spark: SparkSession, source_dir: str, target: str | None = None,
                       since: dt.datetime = CHANGES_SINCE, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rows added, removed, changed and unchanged per mart by the raw rows modified after ``since``."""
    folder = target or sinks.default_target(spark)
    previous, _ = refresh.build_marts(SalesModel(RawTables(spark, source_dir, since), as_of), folder, publish=True)
    current, _ = refresh.build_marts(_model(spark, source_dir, as_of), folder, publish=True)
    return changes.change_report(spark, previous, current)


def mart_backfill(spark: SparkSession, source_dir: str, target: str | None = None,
                  dates: tuple[dt.date, ...] = backfill.QUARTER_ENDS) -> DataFrame:
    """Build and store the date-dependent marts as they stood on each of ``dates``;
    (as_of, mart_name, label, row_count) shows how their labels shifted."""
    return backfill.backfill_marts(_model(spark, source_dir), target or sinks.default_target(spark), dates)


def order_header_merge(spark: SparkSession, source_dir: str,
                       target: str | None = None) -> DataFrame:
    """Upsert header versions, batch by landing year, into a current-orders
    table and return it."""
    headers = RawTables.load(spark, source_dir).order_header
    root = incremental.state_root(spark, target, "order_header_merge")
    return incremental.merge_order_headers(spark, headers, root)


INCREMENTAL_CUTOFF = dt.datetime(2024, 6, 30)


def incremental_fact_refresh(spark: SparkSession, source_dir: str,
                             target: str | None = None) -> DataFrame:
    """The stored sales fact, brought up to date with the raw rows that landed.

    The first call under a ``target`` builds the fact from rows modified up to the
    cutoff and then applies the rest; later calls apply only files that are new.
    """
    state = incremental.FactState(spark, incremental.state_root(spark, target, "incremental_fact"))
    if state.read("fact") is None:
        incremental.refresh_fact(state, source_dir, INCREMENTAL_CUTOFF)
    incremental.refresh_fact(state, source_dir)
    return state.fact()


# streaming
def streaming_order_upsert(spark: SparkSession, source_dir: str,
                           target: str | None = None) -> DataFrame:
    """Current-orders table kept by a stream of header versions."""
    root = incremental.state_root(spark, target, "streaming_order_upsert")
    return upsert_order_stream(spark, source_dir, f"{root}/state", f"{root}/checkpoint")


def _streamed_fact(spark: SparkSession, source_dir: str, target: str | None,
                   name: str) -> StreamingFact:
    root = incremental.state_root(spark, target, name)
    job = StreamingFact(spark, source_dir, f"{root}/state", f"{root}/checkpoint")
    job.run()
    return job


def streaming_sales_fact_append(spark: SparkSession, source_dir: str,
                                target: str | None = None) -> DataFrame:
    """Sales fact kept by streams of headers and lines."""
    return _streamed_fact(spark, source_dir, target, "streaming_sales_fact").fact()


def streaming_daily_channel_revenue(spark: SparkSession, source_dir: str,
                                    target: str | None = None) -> DataFrame:
    """Daily channel revenue kept by streams of headers and lines."""
    return _streamed_fact(spark, source_dir, target,
                          "streaming_daily_channel").daily_channel_revenue()


# approximate
def approx_monthly_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct buyers per month and channel."""
    return approx.approx_monthly_distinct_customers(_model(spark, source_dir).sales)


def approx_quantity_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantity and order-count percentiles of products."""
    return approx.approx_quantity_percentiles(_model(spark, source_dir).product_sales_summary)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate top 20 products by number of lines."""
    return approx.approx_top_products(_model(spark, source_dir).sales)


# learned scores
def customer_churn_scoring(spark: SparkSession, source_dir: str,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Churn probability per customer, learned from the six months before the
    run date."""
    return _model(spark, source_dir, as_of).customer_churn_scoring


def product_demand_forecast(spark: SparkSession, source_dir: str,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Units per product for the three months after the run date's month."""
    return _model(spark, source_dir, as_of).product_demand_forecast
