"""The layered sales model: raw tables -> staging -> intermediate -> marts.

``SalesModel`` wires the operators together lazily.  Each property builds
its DataFrame once per model and reuses it, so a job that needs the fact and
five marts composes one set of logical plans and Catalyst optimizes each
mart end to end (filters reach the Parquet scans, unused columns are
pruned).  Nothing is computed until an action runs.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import (basket, clean, cube, customers, dimensions, enrich, facts,
                                 operations, order_totals, performance, point_in_time, predictive, products,
                                 profit, recommend, salespeople)
from salesmart.sources.raw import RawTables

DEFAULT_AS_OF = dt.date(2024, 12, 31)
# Staged tables that the rules guard, with the property that holds each.
STAGED = {"classify_customers": "classified_customers", "enrich_orders": "enriched_orders", "clean_order_lines": "lines",
          "clean_territories": "territories", "clean_products": "products", "clean_categories": "categories"}


class SalesModel:
    """Every layer of the sales model over one set of raw tables."""

    def __init__(self, raw: RawTables, as_of: dt.date = DEFAULT_AS_OF,
                 sales: DataFrame | None = None, staged: dict[str, DataFrame] | None = None):
        self.raw = raw
        self.as_of = as_of
        self._stored_sales = sales
        self._staged = staged or {}
        for name, df in self._staged.items():
            setattr(self, STAGED[name], df)  # takes the place of the property's own result

    @classmethod
    def from_folder(cls, spark: SparkSession, location: str,
                    as_of: dt.date = DEFAULT_AS_OF) -> "SalesModel":
        return cls(RawTables.load(spark, location), as_of)

    def with_stored_sales(self, sales: DataFrame) -> "SalesModel":
        """A model whose marts read an already stored line-grain fact."""
        return SalesModel(self.raw, self.as_of, sales, self._staged)

    def with_staged(self, staged: dict[str, DataFrame]) -> "SalesModel":
        """A model that builds on the given staged tables instead of its own."""
        return SalesModel(self.raw, self.as_of, staged=staged)

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    # staging
    @cached_property
    def customers(self) -> DataFrame:
        return clean.clean_customers(self.raw.customer)

    @cached_property
    def orders(self) -> DataFrame:
        return clean.clean_orders(self.raw.order_header)

    @cached_property
    def lines(self) -> DataFrame:
        return clean.clean_order_lines(self.raw.order_detail)

    @cached_property
    def territories(self) -> DataFrame:
        return clean.clean_territories(self.raw.territory)

    @cached_property
    def products(self) -> DataFrame:
        return clean.clean_products(self.raw.product)

    @cached_property
    def categories(self) -> DataFrame:
        return clean.clean_categories(self.raw.category)

    @property
    def subcategories(self) -> DataFrame:
        return self.raw.subcategory

    # intermediate
    @cached_property
    def classified_customers(self) -> DataFrame:
        return enrich.classify_customers(self.customers)

    @cached_property
    def enriched_orders(self) -> DataFrame:
        return enrich.enrich_orders(self.orders)

    @cached_property
    def enriched_sales(self) -> DataFrame:
        return enrich.enrich_sales(self.enriched_orders, self.lines, self.classified_customers,
                                   self.territories, self.products)

    @cached_property
    def product_hierarchy(self) -> DataFrame:
        return enrich.product_hierarchy(self.products, self.subcategories, self.categories)

    @cached_property
    def product_pricing_profile(self) -> DataFrame:
        return enrich.product_pricing_profile(self.products, self.subcategories, self.categories)

    # dimensions and facts
    @cached_property
    def customer_dimension(self) -> DataFrame:
        return dimensions.customer_dimension(self.classified_customers)

    @cached_property
    def product_dimension(self) -> DataFrame:
        return dimensions.product_dimension(self.products, self.subcategories, self.categories)

    @cached_property
    def calendar_dimension(self) -> DataFrame:
        return dimensions.calendar_dimension(self.spark)

    @property
    def sales(self) -> DataFrame:
        """The line-grain fact: the stored table when one was given, else the
        star join computed from the raw tables."""
        return self._stored_sales if self._stored_sales is not None else self.enriched_sales

    @cached_property
    def monthly_sales(self) -> DataFrame:
        return facts.monthly_sales(self.sales)

    @cached_property
    def territory_quarterly(self) -> DataFrame:
        return facts.territory_quarterly(self.sales)

    @cached_property
    def sales_cube(self) -> DataFrame:
        return cube.sales_cube(self.sales, self.product_dimension)

    @cached_property
    def point_in_time_sales(self) -> DataFrame:
        return point_in_time.point_in_time_sales(self.sales, self.customer_history)

    @cached_property
    def product_gross_profit(self) -> DataFrame:
        return profit.product_gross_profit(self.sales, self.product_dimension)

    # sales performance
    @cached_property
    def sales_performance(self) -> DataFrame:
        return performance.sales_performance(self.sales)

    @cached_property
    def order_value_mix(self) -> DataFrame:
        return performance.order_value_mix(self.sales)

    @cached_property
    def sales_growth(self) -> DataFrame:
        return performance.sales_growth(self.order_value_mix)

    @cached_property
    def period_rankings(self) -> DataFrame:
        return performance.period_rankings(self.order_value_mix)

    @cached_property
    def sales_scorecard(self) -> DataFrame:
        return performance.sales_scorecard(self.order_value_mix)

    @cached_property
    def territory_roi(self) -> DataFrame:
        return performance.territory_roi(self.sales, self.as_of)

    @cached_property
    def channel_performance(self) -> DataFrame:
        return performance.channel_performance(self.sales, self.as_of)

    # products
    @cached_property
    def product_sales_summary(self) -> DataFrame:
        return products.product_sales_summary(self.sales)

    @cached_property
    def abc_classification(self) -> DataFrame:
        return products.abc_classification(self.product_sales_summary)

    @cached_property
    def percentile_tiers(self) -> DataFrame:
        return products.percentile_tiers(self.product_sales_summary)

    @cached_property
    def product_portfolio(self) -> DataFrame:
        return products.product_portfolio(self.abc_classification, self.as_of)

    @cached_property
    def product_monthly_trend(self) -> DataFrame:
        return products.product_monthly_trend(self.sales)

    @cached_property
    def product_lifecycle(self) -> DataFrame:
        return products.product_lifecycle(self.product_monthly_trend, self.product_dimension,
                                          self.as_of)

    # customers
    @cached_property
    def customer_lifetime_value(self) -> DataFrame:
        return customers.customer_lifetime_value(self.sales, self.customer_dimension,
                                                 self.as_of)

    @cached_property
    def clv_by_territory(self) -> DataFrame:
        return customers.clv_by_territory(self.customer_lifetime_value,
                                          self.customer_dimension, self.territories)

    @cached_property
    def customer_cohort_retention(self) -> DataFrame:
        return customers.customer_cohort_retention(self.sales)

    @cached_property
    def customer_history(self) -> DataFrame:
        return customers.customer_history(self.raw.customer)

    # market basket
    @cached_property
    def product_pairs(self) -> DataFrame:
        return basket.product_pairs(self.sales, self.as_of)

    @cached_property
    def product_associations(self) -> DataFrame:
        return basket.product_associations(self.sales, self.product_dimension, self.as_of)

    @cached_property
    def category_associations(self) -> DataFrame:
        return basket.category_associations(self.sales, self.product_dimension, self.as_of)

    @cached_property
    def frequent_product_itemsets(self) -> DataFrame:
        return basket.frequent_itemsets(self.sales, self.as_of)

    @cached_property
    def cross_sell_recommendations(self) -> DataFrame:
        return recommend.cross_sell_recommendations(self.sales, self.product_associations, self.product_dimension)

    # operations and trends
    @cached_property
    def shipping_performance(self) -> DataFrame:
        return operations.shipping_performance(self.enriched_orders)

    @cached_property
    def discount_impact(self) -> DataFrame:
        return operations.discount_impact(self.lines, self.enriched_orders)

    @cached_property
    def order_status_summary(self) -> DataFrame:
        return operations.order_status_summary(self.enriched_orders)

    @cached_property
    def territory_yearly_growth(self) -> DataFrame:
        return operations.territory_yearly_growth(self.sales)

    @cached_property
    def category_revenue_trend(self) -> DataFrame:
        return operations.category_revenue_trend(self.product_monthly_trend,
                                                 self.product_dimension)

    @cached_property
    def category_abc_mix(self) -> DataFrame:
        return operations.category_abc_mix(self.product_portfolio, self.product_dimension)

    @cached_property
    def weekday_season_revenue(self) -> DataFrame:
        return operations.weekday_season_revenue(self.sales, self.calendar_dimension)

    @cached_property
    def order_total_reconciliation(self) -> DataFrame:
        return order_totals.order_total_reconciliation(self.orders, self.raw.order_detail)

    @cached_property
    def salesperson_performance(self) -> DataFrame:
        return salespeople.salesperson_performance(self.sales, self.territories, self.raw.salesperson, self.as_of)

    # learned scores
    @cached_property
    def customer_churn_scoring(self) -> DataFrame:
        return predictive.customer_churn_scoring(self.sales, self.as_of)

    @cached_property
    def product_demand_forecast(self) -> DataFrame:
        return predictive.product_demand_forecast(self.product_monthly_trend, self.as_of)
