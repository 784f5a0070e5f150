"""Learned scores: customer churn risk and product demand forecasts.

Both are Spark ML pipelines over features built with DataFrame aggregations
and windows, so feature building, training and scoring all run on the
cluster.

Churn: a customer has churned when they place no order in the ``horizon``
months after a snapshot date.  The model learns from the snapshot
``horizon`` months before the run date (features from history up to then,
label from the months after) and scores every customer on history up to the
run date.

Demand: monthly units per product on a complete month grid (months without
sales count as 0).  One linear model per forecast horizon maps the last
months' units, the units a year before the target month and the target's
calendar month to the units ``h`` months ahead.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.exprs import first_match
from salesmart.session import checkpoint_dir
from salesmart.sources.sinks import store_once

CHURN_FEATURES = ["recency_days", "tenure_days", "frequency", "monetary", "avg_line_value",
                  "distinct_products", "online_share", "orders_last_90_days",
                  "orders_last_365_days"]


def customer_features(sales: DataFrame, snapshot: dt.date) -> DataFrame:
    """RFM-style features per customer from lines dated up to ``snapshot``.

    Lines are first reduced to one row per order, so that orders are counted as
    rows; only the distinct products need the lines themselves.
    """
    snap = F.lit(snapshot)
    hist = sales.where(F.col("customer_id").isNotNull() & (F.col("order_date") <= snap))
    per_order = hist.groupBy("customer_id", "order_id").agg(
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last"),
        F.sum("line_total").alias("_total"), F.count("line_total").alias("_totals"),
        F.count_if(F.col("sales_channel") == "Online").alias("_online"), F.count(F.lit(1)).alias("_lines"))
    ordered, days_before = F.col("order_id").isNotNull(), F.datediff(snap, F.col("_last"))
    products = hist.groupBy("customer_id").agg(F.count_distinct("product_id").alias("distinct_products"))
    return per_order.groupBy("customer_id").agg(
        F.datediff(snap, F.max("_last")).alias("recency_days"),
        F.datediff(snap, F.min("_first")).alias("tenure_days"),
        F.count("order_id").alias("frequency"),
        F.coalesce(F.sum("_total"), F.lit(0)).cast("double").alias("monetary"),
        F.coalesce(F.try_divide(F.sum("_total"), F.sum("_totals")), F.lit(0)).cast("double").alias("avg_line_value"),
        (F.sum("_online") / F.sum("_lines")).alias("online_share"),
        F.count_if(ordered & (days_before <= 90)).alias("orders_last_90_days"),
        F.count_if(ordered & (days_before <= 365)).alias("orders_last_365_days"),
    ).join(products, "customer_id").select("customer_id", *[F.col(c).cast("double").alias(c) for c in CHURN_FEATURES])


def churn_training_set(sales: DataFrame, as_of: dt.date, horizon: int = 6) -> DataFrame:
    """Features at ``as_of`` minus ``horizon`` months with the churn label of
    the ``horizon`` months after."""
    snapshot = minus_months(as_of, horizon)
    feats = customer_features(sales, snapshot)
    later = (sales.where((F.col("order_date") > F.lit(snapshot))
                         & (F.col("order_date") <= F.lit(as_of)))
             .where(F.col("customer_id").isNotNull())
             .select("customer_id").distinct().withColumn("_active", F.lit(1)))
    return (feats.join(later, "customer_id", "left")
            .withColumn("churned", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0))
            .drop("_active"))


def minus_months(d: dt.date, n: int) -> dt.date:
    """``d`` moved back ``n`` calendar months, clamped to the month's end
    (as Spark's ``add_months``)."""
    total = d.year * 12 + d.month - 1 - n
    year, month = divmod(total, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last_day))


class ScoringPipeline(Pipeline):
    """A pipeline whose fitted model leaves out the summary of its training.

    The summary refers to the Spark session, which cannot be sent to tasks once
    a result has been observed in it.  A model read back from storage has none.
    """

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        path = f"{checkpoint_dir(dataset.sparkSession)}/model-{uuid.uuid4().hex}"
        super()._fit(dataset).save(path)
        return PipelineModel.load(path)


def churn_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="churned", maxIter=50,
                               regParam=0.01)
    return ScoringPipeline(stages=[assembler, scaler, model])


def customer_churn_scoring(sales: DataFrame, as_of: dt.date, horizon: int = 6) -> DataFrame:
    """Churn probability and risk band per customer who has bought by ``as_of``.

    Training reads its rows many times, so the columns of the sales lines that the
    features need and the training set are each computed once and stored.
    """
    lines = store_once(sales.where(F.col("customer_id").isNotNull() & (F.col("order_date") <= F.lit(as_of)))
                       .select("customer_id", "order_id", "order_date", "product_id", "line_total", "sales_channel"))
    model = churn_pipeline().fit(store_once(churn_training_set(lines, as_of, horizon)))
    scored = model.transform(customer_features(lines, as_of))
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "customer_id", *[F.col(c) for c in ("recency_days", "frequency", "monetary",
                                            "tenure_days")],
        p.alias("churn_probability"),
        first_match([(p >= 0.7, "High"), (p >= 0.4, "Medium")], "Low").alias("churn_risk"),
        F.lit(as_of).alias("scored_at"))


LAGS = (1, 2, 3, 6)


def monthly_grid(trend: DataFrame, last_month: dt.date) -> DataFrame:
    """Units per product and month from its first sale month to ``last_month``,
    with 0 for months without sales."""
    spans = trend.groupBy("product_key").agg(F.min("year_month").alias("_first"))
    months = spans.select(
        "product_key",
        F.explode(F.sequence(F.col("_first"), F.lit(last_month),
                             F.expr("interval 1 month"))).alias("year_month"))
    units = trend.select("product_key", "year_month",
                         F.col("monthly_units").cast("double").alias("units"))
    return (months.join(units, ["product_key", "year_month"], "left")
            .withColumn("units", F.coalesce(F.col("units"), F.lit(0.0))))


def demand_features(grid: DataFrame, horizons: tuple[int, ...]) -> DataFrame:
    """Per product and month: recent lags, and per horizon the target, the
    units a year before the target and the target's calendar month."""
    w = Window.partitionBy("product_key").orderBy("year_month")
    out = grid
    for lag in LAGS:
        out = out.withColumn(f"lag_{lag}", F.coalesce(F.lag("units", lag).over(w), F.lit(0.0)))
    out = out.withColumn("mean_3", (F.col("units") + F.col("lag_1") + F.col("lag_2")) / 3)
    for h in horizons:
        out = out.withColumns({
            f"target_{h}": F.lead("units", h).over(w),
            f"year_ago_{h}": F.coalesce(F.lag("units", 12 - h).over(w), F.lit(0.0)),
            f"month_{h}": F.month(F.add_months(F.col("year_month"), h)).cast("double"),
        })
    return out


def _demand_pipeline(h: int) -> Pipeline:
    encoder = OneHotEncoder(inputCols=[f"month_{h}"], outputCols=[f"_month_vec_{h}"],
                            handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["units", *[f"lag_{lag}" for lag in LAGS], "mean_3", f"year_ago_{h}",
                   f"_month_vec_{h}"],
        outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol=f"target_{h}", regParam=0.1,
                             elasticNetParam=0.0, predictionCol=f"prediction_{h}")
    return Pipeline(stages=[encoder, assembler, model])


def product_demand_forecast(trend: DataFrame, as_of: dt.date,
                            horizons: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Forecast units per product for each of the ``horizons`` months after
    the month of ``as_of``, learned from the complete monthly history."""
    last_month = as_of.replace(day=1)
    grid = monthly_grid(trend.where(F.col("year_month") <= F.lit(last_month)), last_month)
    feats = demand_features(grid, horizons).cache()
    current = feats.where(F.col("year_month") == F.lit(last_month))
    parts = []
    for h in horizons:
        train = feats.where(F.col(f"target_{h}").isNotNull())
        model = _demand_pipeline(h).fit(train)
        parts.append(model.transform(current).select(
            F.col("product_key").alias("product_id"),
            F.add_months(F.col("year_month"), h).alias("forecast_month"),
            F.lit(h).alias("horizon_months"),
            F.greatest(F.col(f"prediction_{h}"), F.lit(0.0)).alias("forecast_units")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
