"""Products that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.lookup import bounded_broadcast
from orderlens.plans.common import typed
from orderlens.workspace import materialize

COLUMNS = [
    ("product_a", "bigint"),
    ("product_b", "bigint"),
    ("name_a", "string"),
    ("name_b", "string"),
    ("orders_together", "bigint"),
    ("support", "double"),
    ("confidence_a_to_b", "double"),
    ("confidence_b_to_a", "double"),
    ("lift", "double"),
]


def products_bought_together(lines: DataFrame, products: DataFrame, orders_per_pair: int = 1000) -> DataFrame:
    """Product pairs in at least one of every ``orders_per_pair`` orders, with support, confidence and lift.

    A basket is the set of known products of an order, so repeated lines
    count once.  A pair cannot be frequent unless both products are: rare
    products are dropped first, which leaves few pairs to count.  Pairs are
    made within each order, so a popular product's orders stay spread over
    all tasks, and each task adds up its pairs before they are shuffled.
    """
    spark = lines.sparkSession
    items = lines.where("product_id IS NOT NULL AND order_id IS NOT NULL").select("order_id", "product_id").distinct()
    items = materialize(spark, items, "basket-items")
    # Each order is counted once, in exact whole numbers.
    baskets = items.agg(F.count_distinct("order_id")).scalar()
    enough = lambda n: F.lit(orders_per_pair) * F.col(n) >= baskets
    frequent = materialize(spark, items.groupBy("product_id").agg(F.count("*").alias("n")).where(enough("n")), "frequent-products")

    kept = items.join(bounded_broadcast(frequent.select("product_id")), "product_id")
    sets = kept.groupBy("order_id").agg(F.sort_array(F.collect_list("product_id")).alias("basket")).where(F.size("basket") > 1)
    # Each product with all that come after it in the basket.
    rest = sets.select(F.posexplode("basket").alias("at", "product_a"), "basket")
    pairs = rest.select("product_a", F.explode(F.expr("slice(basket, at + 2, size(basket))")).alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")).where(enough("orders_together"))

    names = frequent.join(products.select("product_id", "product_name"), "product_id", "left")
    for side in "ab":
        one = names.select(F.col("product_id").alias(f"product_{side}"), F.col("product_name").alias(f"name_{side}"), F.col("n").alias(f"n_{side}"))
        pairs = pairs.join(bounded_broadcast(one), f"product_{side}")
    share = lambda n, of: F.col(n).cast("double") / of
    out = (
        pairs.withColumn("support", share("orders_together", baskets))
        .withColumn("confidence_a_to_b", share("orders_together", F.col("n_a")))
        .withColumn("confidence_b_to_a", share("orders_together", F.col("n_b")))
        .withColumn("lift", F.col("support") / (share("n_a", baskets) * share("n_b", baskets)))
    )
    return typed(out, COLUMNS)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT order_id, product_id FROM order_details WHERE product_id IS NOT NULL),
t AS (SELECT count(DISTINCT order_id) AS n FROM i),
c AS (SELECT product_id, count(*) AS n FROM i GROUP BY 1),
p AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
  FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, x.product_name AS name_a, y.product_name AS name_b, together AS orders_together,
       together / t.n AS support, together / a.n AS confidence_a_to_b, together / b.n AS confidence_b_to_a,
       (together / t.n) / ((a.n / t.n) * (b.n / t.n)) AS lift
FROM p CROSS JOIN t JOIN c a ON a.product_id = product_a JOIN c b ON b.product_id = product_b
LEFT JOIN products x ON x.product_id = product_a LEFT JOIN products y ON y.product_id = product_b
WHERE 1000 * together >= t.n
"""
