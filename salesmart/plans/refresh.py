"""Full refreshes of the published marts.

``daily_refresh`` rebuilds everything from the raw tables: the line-grain
fact is written once (partitioned by order year) and every mart reads the
stored fact instead of recomputing the star join.  Checks run in warning
mode and their results are stored beside the marts.

``gated_refresh`` follows the build-test-proceed order: a layer is checked
before the next one starts, and marts are written as unpublished versions
that become current only after their assertions pass.  A failed run leaves
the previously published marts untouched.

Both publish through ``salesmart.sources.sinks``, where a version becomes
visible only once complete; a rerun after a stopped attempt ignores that
attempt's leftovers and produces exactly one complete version per mart.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.enrich import SALES_COLUMNS
from salesmart.operators.quality import ROW_RULES, Rule, breaks, quality_report
from salesmart.plans import checks
from salesmart.plans.model import SalesModel
from salesmart.sources import sinks

FACT = "sales_transactions"

# Published marts in build order; the fact comes first and feeds the others.
MART_BUILDERS: dict[str, Callable[[SalesModel], DataFrame]] = {
    "monthly_sales": lambda m: m.monthly_sales,
    "territory_quarterly": lambda m: m.territory_quarterly,
    "sales_performance": lambda m: m.sales_performance,
    "sales_scorecard": lambda m: m.sales_scorecard,
    "product_portfolio": lambda m: m.product_portfolio,
    "customer_lifetime_value": lambda m: m.customer_lifetime_value,
    "product_lifecycle": lambda m: m.product_lifecycle,
    "territory_roi": lambda m: m.territory_roi,
    "channel_performance": lambda m: m.channel_performance,
    "product_associations": lambda m: m.product_associations,
    "customer_dimension": lambda m: m.customer_dimension,
    "product_dimension": lambda m: m.product_dimension,
    "calendar_dimension": lambda m: m.calendar_dimension,
}
MART_NAMES = [FACT, *MART_BUILDERS]


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "mart_name string, row_count bigint")


class MartFailures:
    """Failures per mart rule.  Rules on single rows are counted while a mart is
    written; only unique columns are read again."""

    def __init__(self) -> None:
        self.counts: dict[Rule, int] = {}

    def write(self, df: DataFrame, target: str, name: str, partition_by: list[str] | None = None) -> str:
        """Write a mart as a new, unpublished version and return its folder."""
        rules = [r for r in checks.MART_RULES if r.table == name and r.rule in ROW_RULES]
        if not rules:
            return sinks.write_version(df, target, name, partition_by)
        seen = Observation()
        path = sinks.write_version(
            df.observe(seen, *[F.count_if(breaks(rule)).alias(f"r{i}") for i, rule in enumerate(rules)]),
            target, name, partition_by)
        self.counts |= {rule: seen.get[f"r{i}"] for i, rule in enumerate(rules)}
        return path

    def report(self, marts: dict[str, DataFrame]) -> DataFrame:
        """One row per mart rule: table_name, rule, column_name, failures."""
        rest = [r for r in checks.MART_RULES if r.table in marts and r not in self.counts]
        counted = [(r.table, r.rule, r.column, n) for r, n in self.counts.items()]
        spark = marts[FACT].sparkSession
        return quality_report(marts, rest).unionByName(spark.createDataFrame(
            counted, "table_name string, rule string, column_name string, failures bigint"))


def _write_fact(model: SalesModel, target: str, failures: MartFailures) -> tuple[str, DataFrame]:
    path = failures.write(model.enriched_sales.select(*SALES_COLUMNS), target, FACT, ["order_year"])
    back = sinks.read_version(model.spark, path)
    fact = back.select(*[F.col(c).cast("int").alias(c) if c == "order_year" else F.col(c)
                         for c in SALES_COLUMNS])
    return path, fact


def build_marts(model: SalesModel, target: str, publish: bool) -> tuple[dict[str, str], MartFailures]:
    """Write the fact and every mart as new versions; publish them when asked.

    Returns the version folder per mart and what the marts' column rules found.
    """
    failures = MartFailures()
    fact_path, fact = _write_fact(model, target, failures)
    stored = model.with_stored_sales(fact)
    paths = {FACT: fact_path}
    for name, build in MART_BUILDERS.items():
        paths[name] = failures.write(build(stored), target, name)
    if publish:
        for path in paths.values():
            sinks.mark_published(model.spark, path)
    return paths, failures


def _stored_marts(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {name: sinks.read_version(spark, path) for name, path in paths.items()}


def mart_row_counts(spark: SparkSession, paths: dict[str, str]) -> dict[str, int]:
    return {name: sinks.read_version(spark, path).count() for name, path in paths.items()}


def _assertions_over(model: SalesModel, marts: dict[str, DataFrame], **floor) -> DataFrame:
    sales = marts[FACT]
    results = checks.assertion_results(
        model, sales, marts["monthly_sales"],
        marts["customer_lifetime_value"], marts["product_associations"],
        marts["product_lifecycle"], **floor)
    return checks.sql_assertion_suite(results)


def publish_layer_views(model: SalesModel, layer: str) -> None:
    """Expose a layer's results as temporary views under their names; the
    staging and intermediate layers are views, never stored."""
    views = {
        "staging": {"clean_customers": model.customers, "clean_orders": model.orders,
                    "clean_order_lines": model.lines, "clean_territories": model.territories,
                    "clean_products": model.products, "clean_categories": model.categories},
        "intermediate": {"classify_customers": model.classified_customers,
                         "enrich_orders": model.enriched_orders,
                         "enrich_sales": model.enriched_sales},
    }[layer]
    for name, df in views.items():
        sinks.publish_view(df, name)


def daily_refresh(model: SalesModel, target: str) -> DataFrame:
    """Rebuild and publish every mart, store the check results (warning mode)
    and return (mart_name, row_count) per mart."""
    spark = model.spark
    publish_layer_views(model, "staging")
    publish_layer_views(model, "intermediate")
    paths, failures = build_marts(model, target, publish=True)
    marts = _stored_marts(spark, paths)
    sinks.publish_table(failures.report(marts), target, "mart_quality_report")
    sinks.publish_table(checks.staging_quality_report(model), target, "staging_quality_report")
    sinks.publish_table(_assertions_over(model, marts), target, "sql_assertion_suite")
    return _counts_frame(spark, mart_row_counts(spark, paths))


LAYERS = ["staging", "intermediate", "marts"]


def gated_refresh(model: SalesModel, target: str, year: int = checks.ASSERTION_YEAR,
                  floor: Decimal | int = checks.ASSERTION_FLOOR) -> DataFrame:
    """Build, test and proceed layer by layer; stop at the first failed layer.

    Returns (layer, status, failed_rules).  Marts are published only after
    their column rules and the assertion suite pass over their new versions;
    the suite includes sales of at least ``floor`` in ``year``.
    """
    spark = model.spark
    outcome: dict[str, int] = {}
    for layer in ("staging", "intermediate"):
        publish_layer_views(model, layer)
        outcome[layer] = checks.gate_report(model, layer).where(F.col("failures") > 0).count()
        if outcome[layer]:
            break
    else:
        paths, failures = build_marts(model, target, publish=False)
        marts = _stored_marts(spark, paths)
        suite = _assertions_over(model, marts, year=year, floor=floor)
        outcome["marts"] = (failures.report(marts).where(F.col("failures") > 0).count()
                            + suite.where(~F.col("passed")).count())
        if not outcome["marts"]:
            for path in paths.values():
                sinks.mark_published(spark, path)

    rows = [(layer, "skipped" if layer not in outcome else "failed" if outcome[layer] else "passed",
             outcome.get(layer, 0)) for layer in LAYERS]
    return spark.createDataFrame(rows, "layer string, status string, failed_rules bigint")
