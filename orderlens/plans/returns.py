"""Revenue after returned goods, with returns that cannot be right set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import gross_value, ratio
from orderlens.plans.common import typed
from orderlens.plans.fact import FACT_WITH_SQL

COLUMNS = [
    ("year", "int"),
    ("category_name", "string"),
    ("gross_revenue", "decimal(38,4)"),
    ("returned_revenue", "decimal(38,4)"),
    ("net_revenue", "decimal(38,4)"),
    ("return_rate", "double"),
]

LINE = ["order_id", "product_id"]


def checked_returns(returns: DataFrame, fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Every return once, with its order's ``year``, its product's ``category_name`` and the first ``reason`` to reject it.

    ``reason`` is NULL for a good return, else ``missing_value``,
    ``bad_quantity``, ``unknown_line`` (the order does not hold the product)
    or ``excess_quantity`` (the returns of a product that pass the other
    rules add up to more units than the order sold).
    """
    once = returns.dropDuplicates(["return_id"])
    # Only orders with returns matter, so sold lines are met with these before anything else.
    wanted = once.select(*LINE).distinct()
    known = fact.join(wanted, LINE, "left_semi").groupBy(*LINE).agg(
        F.first("year").alias("year"), F.first("category_name").alias("category_name"), F.lit(True).alias("known")
    )
    sold = lines.join(wanted, LINE, "left_semi").groupBy(*LINE).agg(F.sum("quantity").alias("sold"))
    reason = (
        F.when(F.col("product_id").isNull() | F.col("quantity").isNull() | F.col("unit_price").isNull(), "missing_value")
        .when(F.col("quantity") <= 0, "bad_quantity")
        .when(F.col("known").isNull(), "unknown_line")
    )
    first = once.join(known, LINE, "left").withColumn("reason", reason).drop("known")
    units = first.where("reason IS NULL").groupBy(*LINE).agg(F.sum("quantity").alias("returned"))
    excess = units.join(sold, LINE, "left").where(F.col("returned") > F.coalesce("sold", F.lit(0))).select(*LINE, F.lit(True).alias("excess"))
    last = F.coalesce("reason", F.when(F.col("excess"), "excess_quantity"))
    return first.join(excess, LINE, "left").withColumn("reason", last).drop("excess")


def rejected_returns(checked: DataFrame) -> DataFrame:
    """The quarantine table: each rejected return with its reason."""
    return checked.where("reason IS NOT NULL").drop("year", "category_name")


def revenue_after_returns(fact: DataFrame, checked: DataFrame) -> DataFrame:
    """Revenue per order year and category before and after accepted returns; NULL category is a group."""
    money = lambda c: F.col(c).cast("decimal(38,4)")
    sales = fact.select("year", "category_name", money("revenue").alias("gross"), F.lit(None).cast("decimal(38,4)").alias("returned"))
    back = checked.where("reason IS NULL").select(
        "year", "category_name", F.lit(None).cast("decimal(38,4)").alias("gross"), gross_value().cast("decimal(38,4)").alias("returned")
    )
    out = (
        sales.unionByName(back)
        .groupBy("year", "category_name")
        .agg(F.sum("gross").alias("gross_revenue"), F.coalesce(F.sum("returned"), F.lit(0)).alias("returned_revenue"))
        .withColumn("net_revenue", F.col("gross_revenue") - F.col("returned_revenue"))
        .withColumn("return_rate", F.when(F.col("gross_revenue").isNotNull(), ratio("returned_revenue", "gross_revenue")))
    )
    return typed(out, COLUMNS)


_CHECKED_SQL = FACT_WITH_SQL + """
, once AS (SELECT DISTINCT * FROM order_returns),
first_rules AS (
  SELECT *, CASE WHEN product_id IS NULL OR quantity IS NULL OR unit_price IS NULL THEN 'missing_value'
                 WHEN quantity <= 0 THEN 'bad_quantity'
                 WHEN NOT EXISTS (SELECT 1 FROM sales_fact f WHERE f.order_id = r.order_id AND f.product_id = r.product_id)
                 THEN 'unknown_line' END AS early
  FROM once r
),
checked AS (
  SELECT *, coalesce(early, CASE WHEN
      (SELECT sum(quantity) FROM first_rules o WHERE o.order_id = r.order_id AND o.product_id = r.product_id AND o.early IS NULL)
      > coalesce((SELECT sum(quantity) FROM order_details d WHERE d.order_id = r.order_id AND d.product_id = r.product_id), 0)
    THEN 'excess_quantity' END) AS reason
  FROM first_rules r
)
"""

REJECTED_RETURNS_SQL = _CHECKED_SQL + "SELECT order_id, product_id, return_id, unit_price, quantity, discount, returned_date, reason FROM checked WHERE reason IS NOT NULL"

REVENUE_AFTER_RETURNS_SQL = _CHECKED_SQL + """
, g AS (SELECT year, category_name, sum(revenue) AS gross FROM sales_fact GROUP BY ALL),
k AS (SELECT DISTINCT order_id, product_id, year, category_name FROM sales_fact),
b AS (
  SELECT k.year, k.category_name, sum(c.unit_price * c.quantity) AS returned
  FROM checked c JOIN k ON k.order_id = c.order_id AND k.product_id = c.product_id WHERE c.reason IS NULL GROUP BY ALL
)
SELECT g.year, g.category_name, CAST(gross AS DECIMAL(38,4)) AS gross_revenue,
       CAST(coalesce(returned, 0) AS DECIMAL(38,4)) AS returned_revenue,
       CAST(gross - coalesce(returned, 0) AS DECIMAL(38,4)) AS net_revenue,
       CAST(coalesce(returned, 0) AS DOUBLE) / nullif(CAST(gross AS DOUBLE), 0) AS return_rate
FROM g LEFT JOIN b ON g.year = b.year AND g.category_name IS NOT DISTINCT FROM b.category_name
"""
