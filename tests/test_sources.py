"""Raw scans fail on missing or retyped columns; reports count every row."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.sources.raw import SchemaMismatch, load_source, source_load_report, source_path
from salesmart.sources.schemas import RAW_TABLES


def _folder_with(spark, df, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="salesmart-source-")
    df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_missing_column_fails_the_read(spark, tiny):
    raw = spark.read.parquet(f"{tiny}/sales_territory.parquet").drop("territory_group")
    folder = _folder_with(spark, raw, "sales_territory")
    with pytest.raises(SchemaMismatch, match="missing column territory_group"):
        load_source(spark, "sales_territory", folder)


def test_retyped_column_fails_the_read(spark, tiny):
    raw = spark.read.parquet(f"{tiny}/sales_territory.parquet").withColumn(
        "sales_ytd", F.col("sales_ytd").cast("double"))
    folder = _folder_with(spark, raw, "sales_territory")
    with pytest.raises(SchemaMismatch, match="sales_ytd is double"):
        load_source(spark, "sales_territory", folder)


@pytest.mark.parametrize("bad_first", [True, False])
def test_one_bad_file_among_good_ones_fails_the_read(spark, tiny, bad_first):
    good = spark.read.parquet(f"{tiny}/sales_territory.parquet")
    bad = good.drop("territory_group").withColumn("cost_ytd", F.col("cost_ytd").cast("double"))
    folder = tempfile.mkdtemp(prefix="salesmart-source-")
    path = source_path(folder, "sales_territory")
    for df in [bad, good, good] if bad_first else [good, good, bad]:
        df.coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column territory_group; column cost_ytd is double"):
        load_source(spark, "sales_territory", folder)


def test_a_result_needs_only_its_own_tables(spark, tiny):
    folder = _folder_with(spark, spark.read.parquet(f"{tiny}/sales_customer.parquet"), "sales_customer")
    assert jobs.clean_customers(spark, folder).count() == jobs.clean_customers(spark, tiny).count()


def test_extra_columns_are_ignored_and_order_is_declared(spark, tiny):
    raw = spark.read.parquet(f"{tiny}/product_category.parquet")
    shuffled = raw.select("modified_date", F.lit(1).alias("extra"), "category_name", "category_id")
    folder = _folder_with(spark, shuffled, "product_category")
    df = load_source(spark, "product_category", folder)
    assert df.columns == ["category_id", "category_name", "modified_date"]
    assert df.count() == raw.count()


def test_load_report_counts_duplicates_and_null_keys(spark):
    # Made-up rows: one repeated row and one without its key.
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "k bigint, v string")
    row = source_load_report({"t": df}).first()
    assert (row.table_name, row.row_count, row.null_key_rows) == ("t", 3, 1)


def test_files_added_between_two_calls_are_read(spark, tiny):
    raw = {name: spark.read.parquet(source_path(tiny, name)) for name in RAW_TABLES}
    folder = tempfile.mkdtemp(prefix="salesmart-source-")
    for name, df in raw.items():
        df.write.parquet(source_path(folder, name))
    count = lambda: {r["table_name"]: r["row_count"] for r in jobs.raw_source_load(spark, folder).collect()}
    before = count()["sales_customer"]
    raw["sales_customer"].write.mode("append").parquet(source_path(folder, "sales_customer"))
    assert count()["sales_customer"] == 2 * before


def test_the_run_date_moves_windows_and_stamps(spark, tiny):
    past = dt.date(2022, 6, 30)
    then, now = (jobs.territory_roi(spark, tiny, **given) for given in ({"as_of": past}, {}))
    assert {r["updated_at"] for r in then.select("updated_at").collect()} == {past}
    assert then.drop("updated_at").exceptAll(now.drop("updated_at")).count() > 0
