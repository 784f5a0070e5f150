"""Marts as they stood at past run dates.

The sales fact is computed and stored once; the marts of every run date read it
up to their date.  Each date has its own folder of versioned tables, so a date
can be run again alone, and other dates and the current marts stay as they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.enrich import SALES_COLUMNS
from salesmart.plans.model import SalesModel
from salesmart.sources import sinks

# Marts whose rows depend on the run date, with the label that places each row.
DATED_MARTS = {
    "product_portfolio": "product_status",
    "customer_lifetime_value": "customer_segment",
    "product_lifecycle": "lifecycle_stage",
    "territory_roi": "roi_category",
    "channel_performance": "customer_value_segment",
    "product_associations": "association_strength",
}
QUARTER_ENDS = (dt.date(2024, 3, 31), dt.date(2024, 6, 30), dt.date(2024, 9, 30), dt.date(2024, 12, 31))


def folder_of(target: str, as_of: dt.date) -> str:
    return f"{target.rstrip('/')}/mart_backfill/{as_of:%Y-%m-%d}"


def backfill_marts(model: SalesModel, target: str, dates: Iterable[dt.date] = QUARTER_ENDS) -> DataFrame:
    """Build and store the dated marts for each of ``dates`` from the sales up to
    that date; return ``as_of, mart_name, label, row_count``."""
    stored = sinks.publish_table(model.enriched_sales.select(*SALES_COLUMNS), f"{target.rstrip('/')}/mart_backfill",
                                 "sales", partition_by=["order_year"])
    counts = None
    for as_of in sorted(set(dates)):
        sold = stored.where((F.col("order_year") <= as_of.year) & (F.col("order_date") <= F.lit(as_of)))
        then = SalesModel(model.raw, as_of, sold)
        for mart, label in DATED_MARTS.items():
            rows = sinks.publish_table(getattr(then, mart), folder_of(target, as_of), mart)
            found = rows.groupBy(F.lit(as_of).alias("as_of"), F.lit(mart).alias("mart_name"), F.col(label).alias("label")).agg(
                F.count(F.lit(1)).alias("row_count"))
            counts = found if counts is None else counts.unionByName(found)
    return counts
