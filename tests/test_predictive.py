"""Held-out accuracy of the learned scores."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from salesmart.operators import predictive
from salesmart.plans.model import SalesModel

AS_OF = dt.date(2024, 12, 31)


def test_minus_months_clamps_like_add_months():
    assert predictive.minus_months(dt.date(2024, 12, 31), 6) == dt.date(2024, 6, 30)
    assert predictive.minus_months(dt.date(2024, 3, 31), 1) == dt.date(2024, 2, 29)
    assert predictive.minus_months(dt.date(2024, 1, 15), 13) == dt.date(2022, 12, 15)


def test_churn_model_ranks_held_out_customers(spark, small):
    sales = SalesModel.from_folder(spark, small).sales
    labelled = predictive.churn_training_set(sales, AS_OF)
    held_out = F.pmod(F.xxhash64("customer_id"), F.lit(4)) == 0
    model = predictive.churn_pipeline().fit(labelled.where(~held_out))
    auc = BinaryClassificationEvaluator(labelCol="churned").evaluate(
        model.transform(labelled.where(held_out)))
    assert auc > 0.55


def test_churn_scores_every_buyer_once(spark, tiny):
    m = SalesModel.from_folder(spark, tiny)
    scores = predictive.customer_churn_scoring(m.sales, AS_OF)
    buyers = m.sales.where(F.col("customer_id").isNotNull()
                           & (F.col("order_date") <= F.lit(AS_OF))).select("customer_id")
    assert scores.count() == buyers.distinct().count() == scores.select("customer_id").distinct().count()
    assert scores.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def test_churn_is_scored_in_a_session_that_observed_a_result(spark, tiny):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    scores = predictive.customer_churn_scoring(SalesModel.from_folder(spark, tiny).sales, AS_OF)
    assert scores.where(F.col("churn_probability").between(0, 1)).count() == scores.count() > 0


def test_churn_reads_the_sales_lines_once(spark, tiny):
    sales = SalesModel.from_folder(spark, tiny).sales.localCheckpoint()
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    scores = predictive.customer_churn_scoring(sales.mapInArrow(counted, sales.schema), AS_OF)
    assert scores.count() > 0
    assert read.value == sales.count()


def test_customer_features_count_orders_and_products_once(spark):
    rows = [(1, 10, dt.date(2024, 12, 1), 5, Decimal(4), "Online"), (1, 10, dt.date(2024, 12, 1), 6, None, "Online"),
            (1, 11, dt.date(2024, 2, 1), 5, Decimal(8), "Offline"), (1, 12, dt.date(2025, 1, 1), 7, Decimal(9), "Online"),
            (None, 13, dt.date(2024, 1, 1), 7, Decimal(9), "Online")]
    sales = spark.createDataFrame(rows, "customer_id bigint, order_id bigint, order_date date, product_id bigint, "
                                        "line_total decimal(19,4), sales_channel string")
    (got,) = predictive.customer_features(sales, AS_OF).collect()
    assert tuple(got)[:7] == (1, 30, 334, 2, 12, 6, 2)
    assert abs(got["online_share"] - 2 / 3) < 1e-12
    assert (got["orders_last_90_days"], got["orders_last_365_days"]) == (1, 2)


def test_forecast_beats_last_month_on_held_out_quarter(spark, small):
    trend = SalesModel.from_folder(spark, small).product_monthly_trend
    cut = dt.date(2024, 9, 30)
    forecast = predictive.product_demand_forecast(trend.where(F.col("year_month") <= F.lit(cut)),
                                                  cut)
    actual = trend.where(F.col("year_month") > F.lit(cut)).select(
        F.col("product_key").alias("product_id"), F.col("year_month").alias("forecast_month"),
        "monthly_units")
    last = trend.where(F.col("year_month") == F.lit(dt.date(2024, 9, 1))).select(
        F.col("product_key").alias("product_id"), F.col("monthly_units").alias("last"))
    joined = (forecast.join(actual, ["product_id", "forecast_month"], "left")
              .join(last, "product_id", "left").fillna(0, ["monthly_units", "last"]))
    err = joined.agg(
        F.avg(F.abs(F.col("forecast_units") - F.col("monthly_units"))).alias("model"),
        F.avg(F.abs(F.col("last") - F.col("monthly_units"))).alias("naive")).first()
    assert err.model < err.naive
    assert forecast.where(F.col("forecast_units") < 0).count() == 0
