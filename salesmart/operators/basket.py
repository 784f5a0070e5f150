"""Market-basket analysis: co-occurring product (or category) pairs, rules
with confidence and lift, and frequent itemsets of any size.

Pair counting is the one quadratic step.  It is kept in check three ways:

* baskets are distinct (order, item) rows, so a product listed on several
  lines of an order counts once;
* items in fewer than ``min_count`` orders are dropped before pairing, which
  loses no pair that can reach ``min_count``;
* pairs are generated per order in chunks: an order with more than
  ``chunk_size`` items has them hashed into several chunks, and each pair of
  chunks is joined on its own key, so one very large basket is spread over
  many tasks instead of one.  Pair counts are pre-aggregated on the map side
  before the shuffle.

No basket is capped or sampled.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.exprs import first_match
from salesmart.functions.joins import bounded_broadcast
from salesmart.functions.ranking import global_row_number
from salesmart.operators.performance import trailing_window

EXACT = "decimal(38,0)"


def basket_window(sales: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """Lines of the trailing window the basket measures are computed over."""
    return trailing_window(sales, as_of, months)


def order_total(window_lines: DataFrame) -> int:
    """Distinct orders in the window, single-item ones included.

    A single number, computed once and attached to pair rows as a literal.
    """
    return window_lines.agg(F.count_distinct("order_id")).first()[0]


def basket_items(window_lines: DataFrame, item: str) -> DataFrame:
    """Distinct (order_id, item) rows; lines without an item are ignored."""
    return (window_lines.where(F.col(item).isNotNull())
            .select("order_id", F.col(item).alias("item")).distinct())


def item_counts(items: DataFrame) -> DataFrame:
    """Orders holding each item: (item, n_item)."""
    return items.groupBy("item").agg(F.count(F.lit(1)).alias("n_item"))


def pair_counts(items: DataFrame, counts: DataFrame, min_count: int,
                chunk_size: int = 256) -> DataFrame:
    """(item_a, item_b, n_pair) for a < b with n_pair >= ``min_count``."""
    frequent = counts.where(F.col("n_item") >= min_count).select("item")
    kept = items.join(frequent, "item", "left_semi")
    sizes = kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("_k"))
    chunked = (
        kept.join(sizes, "order_id")
        .withColumn("_chunks", F.greatest(F.lit(1), F.ceil(F.col("_k") / F.lit(chunk_size))))
        .withColumn("_chunk", F.pmod(F.xxhash64("item"), F.col("_chunks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), (F.col("_chunks") - 1).cast("int"))))
    )
    left = chunked.select("order_id", F.col("_chunk").alias("ca"), F.col("_other").alias("cb"),
                          F.col("item").alias("item_a"))
    right = chunked.select("order_id", F.col("_other").alias("ca"), F.col("_chunk").alias("cb"),
                           F.col("item").alias("item_b"))
    return (
        left.join(right, ["order_id", "ca", "cb"])
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("n_pair"))
        .where(F.col("n_pair") >= min_count)
    )


def product_pairs(sales: DataFrame, as_of: dt.date, months: int = 12,
                  min_count: int = 5) -> DataFrame:
    """Orders in the trailing window holding each unordered product pair,
    with the pair's support over all window orders."""
    window = basket_window(sales, as_of, months)
    items = basket_items(window, "product_id")
    pairs = pair_counts(items, item_counts(items), min_count)
    n_orders = F.lit(order_total(window)).cast("bigint")
    return pairs.select(
        F.col("item_a").alias("product_a_key"), F.col("item_b").alias("product_b_key"),
        F.col("n_pair").alias("co_occurrence_count"),
        (F.col("n_pair") / n_orders).alias("support"))


def _rules(pairs: DataFrame, counts: DataFrame, total: int) -> DataFrame:
    """Pairs with n(a), n(b), N, confidence both ways and lift."""
    a = counts.select(F.col("item").alias("item_a"), F.col("n_item").alias("n_a"))
    b = counts.select(F.col("item").alias("item_b"), F.col("n_item").alias("n_b"))
    joined = pairs.join(a, "item_a").join(b, "item_b")
    n_ab, n_a, n_b = (F.col(c) for c in ("n_pair", "n_a", "n_b"))
    n = F.lit(total).cast("bigint")
    return joined.withColumns({
        "support": n_ab / n,
        "confidence_a_to_b": n_ab / n_a,
        "confidence_b_to_a": n_ab / n_b,
        "lift": (n_ab.cast("double") * n.cast("double"))
        / (n_a.cast("double") * n_b.cast("double")),
        "_lift_above_one": n_ab.cast(EXACT) * n.cast(EXACT) > n_a.cast(EXACT) * n_b.cast(EXACT),
    })


def association_strength(lift: F.Column) -> F.Column:
    return first_match(
        [(lift >= 2, "Strong Association"), (lift >= 1.5, "Moderate Association"),
         (lift >= 1.1, "Weak Association")],
        "No Association")


def product_associations(sales: DataFrame, products: DataFrame, as_of: dt.date,
                         months: int = 12, min_count: int = 5) -> DataFrame:
    """Rules on product pairs with lift above 1 (tested exactly as
    n(ab) x N > n(a) x n(b)), strength and product names.

    ``association_key`` numbers the kept rules by lift, highest first, with a
    distributed global position, since pairs grow with the catalog squared.
    """
    window = basket_window(sales, as_of, months)
    items = basket_items(window, "product_id")
    counts = item_counts(items)
    rules = (_rules(pair_counts(items, counts, min_count), counts, order_total(window))
             .where(F.col("_lift_above_one")))
    named = rules.select(
        F.col("item_a").alias("product_a_key"), F.col("item_b").alias("product_b_key"),
        F.col("n_pair").alias("co_occurrence_count"), "support", "confidence_a_to_b",
        "confidence_b_to_a", "lift", association_strength(F.col("lift"))
        .alias("association_strength"))
    dims = bounded_broadcast(products.select("product_id", "product_name", "category_name"))
    named = (
        named.join(dims.select(F.col("product_id").alias("product_a_key"),
                               F.col("product_name").alias("product_a_name"),
                               F.col("category_name").alias("product_a_category")),
                   "product_a_key", "left")
        .join(dims.select(F.col("product_id").alias("product_b_key"),
                          F.col("product_name").alias("product_b_name"),
                          F.col("category_name").alias("product_b_category")),
              "product_b_key", "left")
    )
    numbered, _ = global_row_number(
        named, [F.desc("lift"), F.asc("product_a_key"), F.asc("product_b_key")], "_pos")
    return numbered.select(
        F.col("_pos").cast("int").alias("association_key"), "product_a_key", "product_b_key",
        "co_occurrence_count", "support", "confidence_a_to_b", "confidence_b_to_a", "lift",
        "association_strength", "product_a_name", "product_a_category", "product_b_name",
        "product_b_category", F.lit(as_of).alias("updated_at"))


def category_associations(sales: DataFrame, products: DataFrame, as_of: dt.date,
                          months: int = 12, min_count: int = 5) -> DataFrame:
    """Support, confidence and lift of category pairs over window orders.

    Each line takes its product's category; lines without one are ignored,
    but N still counts every window order.  No lift filter.
    """
    window = basket_window(sales, as_of, months)
    categorized = window.join(bounded_broadcast(products.select("product_id", "category_name")),
                              "product_id", "left")
    items = basket_items(categorized, "category_name")
    counts = item_counts(items)
    rules = _rules(pair_counts(items, counts, min_count), counts, order_total(window))
    return rules.select(
        F.col("item_a").alias("category_a"), F.col("item_b").alias("category_b"),
        F.col("n_pair").alias("co_occurrence_count"), "support", "confidence_a_to_b",
        "confidence_b_to_a", "lift")


def frequent_itemsets(sales: DataFrame, as_of: dt.date, months: int = 12,
                      min_orders: int = 5, min_share: float = 0.005) -> DataFrame:
    """Product sets of any size in at least max(``min_orders``, ``min_share``
    x N) window orders, mined with Spark's parallel FP-growth.

    Each basket is the set of distinct products of one order, bounded by the
    catalog.  FP-growth's own threshold is set half an order below the exact
    one and the exact test is applied to its counts, so float rounding of the
    support fraction can neither drop nor admit an itemset.
    """
    from pyspark.ml.fpm import FPGrowth

    window = basket_window(sales, as_of, months)
    items = basket_items(window, "product_id")
    baskets = items.groupBy("order_id").agg(F.collect_list("item").alias("items"))
    n_orders = window.select("order_id").distinct().count()
    if n_orders == 0:
        return items.sparkSession.createDataFrame(
            [], "items array<bigint>, itemset_size int, order_count bigint, support double")
    threshold = max(float(min_orders), min_share * n_orders)
    needed = math.ceil(threshold)
    model = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / n_orders,
                     minConfidence=1.0).fit(baskets)
    found = model.freqItemsets
    return found.where(F.col("freq") >= F.lit(threshold)).select(
        F.array_sort(F.col("items")).alias("items"),
        F.size("items").cast("int").alias("itemset_size"),
        F.col("freq").alias("order_count"),
        (F.col("freq") / F.lit(n_orders)).alias("support"))


# DuckDB statement of what ``product_pairs`` returns for as_of 2024-12-31, by
# brute force over all pairs of distinct products within an order.
def _pairs_sql() -> str:
    from salesmart.operators.enrich import _staged
    return _staged(""", items AS (
  SELECT DISTINCT order_id, product_id FROM enrich_sales WHERE order_date >= DATE '2023-12-31'),
n AS (SELECT count(DISTINCT order_id) AS n_orders FROM enrich_sales
      WHERE order_date >= DATE '2023-12-31')
SELECT a.product_id AS product_a_key, b.product_id AS product_b_key,
  count(*) AS co_occurrence_count, count(*) / max(n.n_orders) AS support
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id, n
GROUP BY 1, 2 HAVING count(*) >= 5""").replace("\n, items", ", items")


PRODUCT_PAIRS_SQL = _pairs_sql()


def _rules_sql(item: str, source: str, select: str) -> str:
    from salesmart.operators.enrich import _staged
    return _staged(f""", window_lines AS (
  SELECT * FROM {source} WHERE order_date >= DATE '2023-12-31'),
items AS (SELECT DISTINCT order_id, {item} AS item FROM window_lines WHERE {item} IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n_orders FROM window_lines),
counts AS (SELECT item, count(*) AS n_item FROM items GROUP BY 1),
pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, count(*) AS n_pair
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.item < b.item
  GROUP BY 1, 2 HAVING count(*) >= 5),
rules AS (
  SELECT p.*, ca.n_item AS n_a, cb.n_item AS n_b, n.n_orders,
    CAST(p.n_pair AS DOUBLE) / n.n_orders AS support,
    CAST(p.n_pair AS DOUBLE) / ca.n_item AS confidence_a_to_b,
    CAST(p.n_pair AS DOUBLE) / cb.n_item AS confidence_b_to_a,
    CAST(p.n_pair AS DOUBLE) * n.n_orders / (CAST(ca.n_item AS DOUBLE) * cb.n_item) AS lift
  FROM pairs p JOIN counts ca ON p.item_a = ca.item JOIN counts cb ON p.item_b = cb.item, n)
{select}""")


CATEGORY_ASSOCIATIONS_SQL = _rules_sql(
    "category_name",
    "(SELECT e.*, p.category_name FROM enrich_sales e "
    "LEFT JOIN product_categories p ON e.product_id = p.product_id)",
    """SELECT item_a AS category_a, item_b AS category_b, n_pair AS co_occurrence_count, support,
  confidence_a_to_b, confidence_b_to_a, lift FROM rules""")

PRODUCT_ASSOCIATIONS_SQL = _rules_sql("product_id", "enrich_sales", """, kept AS (
  SELECT * FROM rules WHERE CAST(n_pair AS HUGEINT) * n_orders > CAST(n_a AS HUGEINT) * n_b)
SELECT CAST(row_number() OVER (ORDER BY lift DESC, item_a, item_b) AS INTEGER) AS association_key,
  item_a AS product_a_key, item_b AS product_b_key, n_pair AS co_occurrence_count, support,
  confidence_a_to_b, confidence_b_to_a, lift,
  CASE WHEN lift >= 2 THEN 'Strong Association' WHEN lift >= 1.5 THEN 'Moderate Association'
       WHEN lift >= 1.1 THEN 'Weak Association' ELSE 'No Association' END
    AS association_strength,
  pa.product_name AS product_a_name, pa.category_name AS product_a_category,
  pb.product_name AS product_b_name, pb.category_name AS product_b_category,
  DATE '2024-12-31' AS updated_at
FROM kept LEFT JOIN product_categories pa ON kept.item_a = pa.product_id
LEFT JOIN product_categories pb ON kept.item_b = pb.product_id""")
