"""Hand-built inputs pinning thresholds, ties, NULL branches and the worked
examples of each mart's definition."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.functions.exprs import rounded_ratio
from salesmart.functions.ranking import global_row_number, ntile_of
from salesmart.operators import (basket, customers, dimensions, operations, performance, point_in_time, products,
                                 profit, quality)
from salesmart.operators.enrich import SALES_COLUMNS
from salesmart.operators.facts import MONEY_SUM

AS_OF = dt.date(2024, 12, 31)

SALES_SCHEMA = (
    "order_id bigint, line_id bigint, customer_id bigint, product_id bigint, "
    "salesperson_id bigint, territory_id bigint, order_date date, order_year int, "
    "order_month int, order_quarter int, sales_channel string, order_revenue_category string, "
    "line_revenue_category string, quantity_category string, order_quantity int, "
    "line_total decimal(28,6), order_total_due decimal(19,4), customer_type string, "
    "territory_name string, region string, product_name string, subcategory_id bigint")


def sales_rows(spark, rows: list[dict]):
    """Line-grain fact rows; unspecified columns get plain defaults."""
    out = []
    for i, r in enumerate(rows):
        d = r.get("order_date", dt.date(2024, 11, 15))
        base = {
            "order_id": i + 1, "line_id": i + 1, "customer_id": 1, "product_id": 1,
            "salesperson_id": None, "territory_id": 1, "order_date": d, "order_year": d.year,
            "order_month": d.month, "order_quarter": (d.month - 1) // 3 + 1,
            "sales_channel": "Online", "order_revenue_category": "Micro Value (<100)",
            "line_revenue_category": "Micro Revenue (<100)", "quantity_category": "Unit Sales (1-4)",
            "order_quantity": 1, "line_total": Decimal("10"), "order_total_due": Decimal("10"),
            "customer_type": "Individual", "territory_name": "T1", "region": "Europe",
            "product_name": "P", "subcategory_id": 1,
        }
        base.update(r)
        base["line_total"] = Decimal(str(base["line_total"])) if base["line_total"] is not None \
            else None
        out.append(tuple(base[c] for c in SALES_COLUMNS))
    return spark.createDataFrame(out, SALES_SCHEMA)


def test_ntile_of_matches_sql_ntile(spark):
    for total in (1, 3, 9, 10, 11, 23, 100):
        df = spark.range(1, total + 1).withColumnRenamed("id", "pos")
        expected = df.withColumn("t", F.ntile(10).over(Window.orderBy("pos")))
        got = df.withColumn("t", ntile_of(F.col("pos"), total, 10))
        assert sorted(expected.collect()) == sorted(got.collect())


def test_global_row_number_is_a_total_order(spark):
    # Many ties on the value, including a value shared by a third of the rows.
    df = spark.range(0, 3000).select(
        F.col("id").alias("k"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 50).alias("v"))
    numbered, total = global_row_number(df, [F.desc("v"), F.asc("k")], "pos", partitions=7)
    expected = df.withColumn(
        "pos", F.row_number().over(Window.orderBy(F.desc("v"), F.asc("k"))))
    assert total == 3000
    assert sorted(numbered.collect()) == sorted(expected.select("k", "v", "pos").collect())


def _summary(spark, revenues):
    rows = [(i + 1, f"p{i}", 1, Decimal(str(r)), 1, 1, 1, 1, 1, 1.0, Decimal(str(r)),
             Decimal(str(r)), 1.0, dt.date(2024, 1, 1), dt.date(2024, 12, 1), 1, 1)
            for i, r in enumerate(revenues)]
    return spark.createDataFrame(rows, (
        "product_id bigint, product_name string, subcategory_id bigint, "
        "total_revenue decimal(38,6), total_quantity_sold bigint, total_orders bigint, "
        "total_line_items bigint, unique_customers bigint, territories_sold bigint, "
        "avg_line_value double, min_line_value decimal(28,6), max_line_value decimal(28,6), "
        "avg_quantity_per_order double, first_sale_date date, last_sale_date date, "
        "years_active bigint, months_active bigint"))


@pytest.mark.parametrize("revenues,cum,classes", [
    ([80, 15, 5], [80.0, 95.0, 100.0], ["A", "B", "C"]),
    ([60, 20, 20], [60.0, 100.0, 100.0], ["A", "C", "C"]),
    ([90, 10], [90.0, 100.0], ["B", "C"]),
])
def test_abc_classes_share_running_totals_on_ties(spark, revenues, cum, classes):
    out = products.abc_classification(_summary(spark, revenues)).orderBy("product_id").collect()
    assert [r.cumulative_revenue_pct for r in out] == cum
    assert [r.abc_category for r in out] == classes


def test_abc_with_no_revenue_gives_null_shares(spark):
    out = products.abc_classification(_summary(spark, [0, 0])).collect()
    assert all(r.revenue_share_pct is None and r.abc_category == "C" for r in out)


def test_percentile_tiers_interpolate(spark):
    summary = _summary(spark, [1, 1, 1, 1]).drop("total_quantity_sold").withColumn(
        "total_quantity_sold", (F.element_at(F.array(*[F.lit(x) for x in (1, 2, 4, 10)]),
                                              F.col("product_id").cast("int"))).cast("bigint"))
    out = products.percentile_tiers(summary).orderBy("product_id").collect()
    assert [r.volume_category for r in out] == ["Low Volume", "Low Volume", "Medium Volume",
                                                "High Volume"]


def test_sales_growth_skips_missing_months(spark):
    rows = [{"order_date": dt.date(2024, 1, 10), "line_total": 100},
            {"order_date": dt.date(2024, 2, 10), "line_total": 110},
            {"order_date": dt.date(2024, 4, 10), "line_total": 99}]
    mix = performance.order_value_mix(sales_rows(spark, rows))
    out = performance.sales_growth(mix).orderBy("order_month").collect()
    assert [r.revenue_growth_pct for r in out] == [None, 10.0, -10.0]
    assert [r.revenue_3m_avg for r in out] == [100.0, 105.0, 103.0]
    assert out[2].revenue_vs_3m_avg_pct == -3.88


def test_pairs_and_rules_worked_example(spark):
    # 20 orders; five of them hold products X (1) and Y (2), the rest product 3.
    rows = []
    for o in range(1, 21):
        items = [1, 2] if o <= 5 else [3]
        for p in items:
            rows.append({"order_id": o, "line_id": len(rows) + 1, "product_id": p})
    sales = sales_rows(spark, rows)
    pairs = basket.product_pairs(sales, AS_OF).collect()
    assert [(r.product_a_key, r.product_b_key, r.co_occurrence_count, r.support)
            for r in pairs] == [(1, 2, 5, 0.25)]
    dims = spark.createDataFrame([(1, "X", "Bikes"), (2, "Y", None)],
                                 "product_id bigint, product_name string, category_name string")
    rules = basket.product_associations(sales, dims, AS_OF).collect()
    assert len(rules) == 1
    r = rules[0]
    assert (r.confidence_a_to_b, r.confidence_b_to_a, r.lift) == (1.0, 1.0, 4.0)
    assert r.association_strength == "Strong Association" and r.association_key == 1
    assert (r.product_a_name, r.product_b_category) == ("X", None)


def test_pairs_in_one_large_basket_are_all_counted(spark):
    # Six orders share the same 40 products; small chunks split each basket.
    rows = [{"order_id": o, "line_id": o * 100 + p, "product_id": p}
            for o in range(1, 7) for p in range(1, 41)]
    sales = sales_rows(spark, rows)
    window = basket.basket_window(sales, AS_OF)
    items = basket.basket_items(window, "product_id")
    pairs = basket.pair_counts(items, basket.item_counts(items), 5, chunk_size=7)
    got = pairs.collect()
    assert len(got) == 40 * 39 // 2
    assert {r.n_pair for r in got} == {6}


def test_lifecycle_stage_compares_exactly(spark):
    trend = spark.createDataFrame([
        # recent mean 6 against previous 5: exactly 1.2x, so not growth
        (1, dt.date(2024, 9, 1), 6, Decimal("1")), (1, dt.date(2024, 3, 1), 5, Decimal("1")),
        # new product with only recent months: declining
        (2, dt.date(2024, 10, 1), 3, Decimal("1")),
        # previous months only: discontinued
        (3, dt.date(2024, 1, 1), 3, Decimal("1")),
        # recent 13 against previous 10: growth
        (4, dt.date(2024, 11, 1), 13, Decimal("1")), (4, dt.date(2024, 2, 1), 10, Decimal("1")),
    ], "product_key bigint, year_month date, monthly_units bigint, monthly_revenue decimal(38,6)")
    dims = spark.createDataFrame([], "product_id bigint, product_name string, "
                                     "category_name string, subcategory_id bigint")
    out = {r.product_key: r.lifecycle_stage
           for r in products.product_lifecycle(trend, dims, AS_OF).collect()}
    assert out == {1: "Maturidade", 2: "Declínio", 3: "Descontinuado", 4: "Crescimento"}


def test_calendar_span_and_first_day(spark):
    cal = dimensions.calendar_dimension(spark)
    assert cal.count() == 11323
    first = cal.orderBy("date_day").first()
    assert (first.day_of_week, first.week_of_year, first.year_quarter, first.day_name,
            first.month_name, first.is_weekend, first.is_winter) == (
        7, 52, "2000-Q1", "Saturday", "January", 1, 1)


def test_period_floor_fails_on_empty_year(spark):
    sales = sales_rows(spark, [{"order_date": dt.date(2024, 1, 1)}])
    out = quality.check_period_total(sales, 2011, 1_000_000).collect()
    assert [(r.order_year, r.total_revenue) for r in out] == [(2011, Decimal("0.000000"))]


def test_reconciliation_reports_gaps_and_missing_groups(spark):
    sales = sales_rows(spark, [
        {"order_date": dt.date(2024, 1, 5), "line_total": 100},
        {"order_date": dt.date(2024, 2, 5), "line_total": 50, "sales_channel": None},
    ])
    monthly = spark.createDataFrame(
        [(2024, 1, "Online", Decimal("99")), (2024, 3, "Online", Decimal("1"))],
        "order_year int, order_month int, sales_channel string, total_revenue decimal(38,6)")
    out = {(r.order_month, r.sales_channel): (r.transaction_revenue, r.monthly_revenue,
                                              r.difference)
           for r in quality.reconcile_revenue(sales, monthly).collect()}
    assert out[(1, "Online")] == (Decimal("100"), Decimal("99"), Decimal("1"))
    assert out[(2, None)] == (Decimal("50"), None, None)
    assert out[(3, "Online")] == (None, Decimal("1"), None)


def test_territory_growth_uses_previous_calendar_year(spark):
    sales = sales_rows(spark, [{"order_date": dt.date(2021, 5, 1), "line_total": 100},
                               {"order_date": dt.date(2023, 5, 1), "line_total": 150},
                               {"order_date": dt.date(2024, 5, 1), "line_total": 300}])
    out = {r.order_year: (r.prev_year_revenue, r.yoy_growth_pct)
           for r in operations.territory_yearly_growth(sales).collect()}
    assert out[2023] == (None, None)
    assert out[2024] == (Decimal("150.000000"), 100.0)


def test_scorecard_scores_stay_in_range(spark):
    rows = [{"order_date": dt.date(2024, m, 3), "line_total": 100 * m, "customer_id": m,
             "territory_name": t, "territory_id": i}
            for m in range(1, 7) for i, t in enumerate(["A", "B", "C"])]
    card = performance.sales_scorecard(performance.order_value_mix(sales_rows(spark, rows)))
    scores = [r.performance_score_100 for r in card.collect()]
    assert scores and all(0 <= s <= 100 for s in scores)
    assert card.where(F.col("total_revenue").cast(MONEY_SUM) < 0).count() == 0


def test_category_links(spark):
    from salesmart.operators.enrich import with_category
    products = spark.createDataFrame([(1, 10), (2, 2), (3, None)],
                                     "product_id bigint, subcategory_id bigint")
    subs = spark.createDataFrame([(10, 2), (2, 99)], "subcategory_id bigint, category_id bigint")
    cats = spark.createDataFrame([(2, "Bikes", "Bikes")],
                                 "category_id bigint, category_name string, category_type string")
    via_sub = {r.product_id: r.category_name for r in with_category(products, subs, cats).collect()}
    assert via_sub == {1: "Bikes", 2: None, 3: None}
    direct = {r.product_id: r.category_name
              for r in with_category(products, subs, cats, link="direct").collect()}
    assert direct == {1: None, 2: "Bikes", 3: None}
    with pytest.raises(ValueError):
        with_category(products, subs, cats, link="other")


def test_skew_split_join_equals_plain_join(spark):
    from salesmart.functions.joins import skew_split_left_join
    # One customer holds half of the orders; some orders have no or unknown customer.
    orders = spark.createDataFrame(
        [(i, 7 if i % 2 == 0 else (None if i % 7 == 0 else i % 50)) for i in range(1, 2001)],
        "order_id bigint, customer_id bigint")
    customers = spark.createDataFrame([(c, f"t{c % 3}") for c in range(0, 40)],
                                      "customer_id bigint, customer_type string")
    got = skew_split_left_join(orders, customers, "customer_id")
    expected = orders.join(customers, "customer_id", "left")
    assert sorted(map(repr, got.collect())) == sorted(
        map(repr, expected.select(*got.columns).collect()))


def test_ratios_are_rounded_once(spark):
    rows = [(Decimal("12.344999999"), Decimal(1)), (Decimal("-0.125"), Decimal(1)), (Decimal(1), Decimal(8)),
            (Decimal(1), Decimal(-8)), (Decimal(3), Decimal(0)), (None, Decimal(2))]
    df = spark.createDataFrame(rows, "a decimal(28,9), b decimal(20,0)")
    got = [r[0] for r in df.select(rounded_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [12.34, -0.13, 0.13, -0.13, None, None]


def test_sales_keep_the_customer_of_their_day(spark):
    at = dt.datetime
    versions = [(1, 10, None, 2, "A", at(2024, 3, 1, 9)), (1, 10, None, 5, "B", at(2024, 6, 10, 23)),
                (1, 10, 7, 6, "C", at(2024, 6, 12))]
    history = customers.customer_history(spark.createDataFrame(
        versions, "customer_id long, person_id long, store_id long, territory_id long, account_number string, "
                  "modified_date timestamp_ntz"))
    days = [(1, dt.date(2024, 1, 5)), (1, dt.date(2024, 6, 9)), (1, dt.date(2024, 6, 10)), (1, dt.date(2024, 6, 10)),
            (None, dt.date(2024, 6, 9)), (2, dt.date(2024, 6, 9))]
    sales = spark.createDataFrame([(i, i, c, d, Decimal(1)) for i, (c, d) in enumerate(days)],
                                  "order_id long, line_id long, customer_id long, order_date date, line_total decimal(28,6)")
    found = point_in_time.point_in_time_sales(sales, history).orderBy("order_id").collect()
    assert [(r["home_territory_id"], r["account_number"], r["current_territory_id"]) for r in found] == [
        (2, "A", 6), (2, "A", 6), (5, "B", 6), (5, "B", 6), (None, None, None), (None, None, None)]


def test_profit_counts_lines_below_cost(spark):
    sales = spark.createDataFrame([(2024, 1, 2, Decimal(20)), (2024, 1, 1, Decimal(5)), (2024, 2, 1, Decimal(5))],
                                  "order_year int, product_id long, order_quantity int, line_total decimal(28,6)")
    products = spark.createDataFrame([(1, "a", "b", Decimal(6)), (2, "c", "d", Decimal(0))],
                                     "product_id long, product_name string, category_name string, standard_cost decimal(19,4)")
    rows = {r["product_id"]: r for r in profit.product_gross_profit(sales, products).collect()}
    assert tuple(rows[1])[4:] == (3, 25, 18, 7, 28.0, 5)
    assert tuple(rows[2])[4:] == (1, 5, None, None, None, None)
