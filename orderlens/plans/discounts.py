"""Discount reports: impact by band, category summaries and bands per year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import net_value, ratio, round_half_away
from orderlens.operators.banding import band
from orderlens.operators.lookup import bounded_broadcast
from orderlens.operators.preserving import preserving_join
from orderlens.plans.common import desc, typed
from orderlens.plans.fact import FACT_WITH_SQL
from orderlens.sources.tables import SalesTables

# Discount level labels, from no discount to the highest band.
DISCOUNT_LEVELS = ["No Discount", "Low Discount", "Medium Discount", "High Discount"]


def discount_level(discount: Column, low="0.2", medium="0.5") -> Column:
    """No (= 0), Low (0, low], Medium (low, medium], High (> medium); NULL for NULL or negative."""
    return band(discount, ["0", str(low), str(medium)], DISCOUNT_LEVELS)


def discount_impact(t: SalesTables, low="0.2", medium="0.5") -> DataFrame:
    """Per (category, discount level) over the whole catalog: distinct orders and discounted sales.

    Every product is kept, sold or not (an unsold product gives a NULL level);
    lines of unknown products are not read and orders are not consulted.
    """
    products = t.products.select("product_id", "category_id")
    lines = t.order_details.select("product_id", "order_id", "unit_price", "quantity", "discount")
    categories = t.categories.select("category_id", "category_name")
    rows = preserving_join(products, lines, "product_id", broadcast_one_rows=200_000).join(
        bounded_broadcast(categories), "category_id", "left"
    )
    out = (
        rows.groupBy(F.col("category_name").alias("category"), discount_level(F.col("discount"), low, medium).alias("discount_level"))
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            round_half_away(F.sum(net_value()), 2).alias("total_profit"),
        )
        .orderBy(F.col("category").desc())
    )
    return typed(out, [("category", "string"), ("discount_level", "string"), ("total_orders", "bigint"), ("total_profit", "decimal(18,2)")])


def category_discount_summary(fact: DataFrame) -> DataFrame:
    """Per category: distinct product names and the mean discount amount per fact row."""
    amount = F.col("discount") * F.col("quantity") * F.col("price")
    out = (
        fact.groupBy(F.col("category_name").alias("cat_name"))
        .agg(F.count_distinct("product_name").alias("num_products"), F.sum(amount).alias("s"), F.count(amount).alias("c"))
        .select("cat_name", "num_products", ratio("s", "c").alias("avg_discount"))
        .orderBy(desc("avg_discount"))
    )
    return typed(out, [("cat_name", "string"), ("num_products", "bigint"), ("avg_discount", "double")])


def category_discount_rate(fact: DataFrame) -> DataFrame:
    """Per category: distinct product names and the mean discount rate per fact row."""
    out = (
        fact.groupBy(F.col("category_name").alias("cat_name"))
        .agg(
            F.count_distinct("product_name").alias("num_products"),
            F.sum("discount").alias("s"),
            F.count("discount").alias("c"),
        )
        .select("cat_name", "num_products", ratio("s", "c").alias("avg_discount"))
        .orderBy(F.col("num_products").desc())
    )
    return typed(out, [("cat_name", "string"), ("num_products", "bigint"), ("avg_discount", "double")])


def discount_band_by_year(fact: DataFrame, low="0.2", medium="0.5") -> DataFrame:
    """Per (order year, discount level): fact rows, distinct orders, revenue and profit."""
    out = fact.groupBy("year", discount_level(F.col("discount"), low, medium).alias("discount_level")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("profit").alias("total_profit"),
    )
    return typed(
        out,
        [
            ("year", "int"),
            ("discount_level", "string"),
            ("fact_rows", "bigint"),
            ("total_orders", "bigint"),
            ("total_revenue", "decimal(38,4)"),
            ("total_profit", "bigint"),
        ],
    )


# DuckDB statements of the reports above.
_LEVEL_SQL = """CASE WHEN {d} = 0 THEN 'No Discount' WHEN {d} > 0 AND {d} <= 0.2 THEN 'Low Discount'
     WHEN {d} > 0.2 AND {d} <= 0.5 THEN 'Medium Discount' WHEN {d} > 0.5 THEN 'High Discount' END"""

DISCOUNT_IMPACT_SQL = """
SELECT c.category_name AS category, """ + _LEVEL_SQL.format(d="d.discount") + """ AS discount_level,
       count(DISTINCT d.order_id) AS total_orders,
       CAST(round(sum(d.unit_price * d.quantity * (1 - d.discount)), 2) AS DECIMAL(18,2)) AS total_profit
FROM products p LEFT JOIN order_details d ON p.product_id = d.product_id
LEFT JOIN categories c ON p.category_id = c.category_id
GROUP BY 1, 2 ORDER BY 1 DESC NULLS LAST
"""

CATEGORY_DISCOUNT_SUMMARY_SQL = FACT_WITH_SQL + """
SELECT category_name AS cat_name, count(DISTINCT product_name) AS num_products,
       CAST(sum(discount * quantity * price) AS DOUBLE) / nullif(count(discount * quantity * price), 0) AS avg_discount
FROM sales_fact GROUP BY category_name ORDER BY avg_discount DESC NULLS LAST
"""

CATEGORY_DISCOUNT_RATE_SQL = FACT_WITH_SQL + """
SELECT category_name AS cat_name, count(DISTINCT product_name) AS num_products,
       CAST(sum(discount) AS DOUBLE) / nullif(count(discount), 0) AS avg_discount
FROM sales_fact GROUP BY category_name ORDER BY num_products DESC
"""

DISCOUNT_BAND_BY_YEAR_SQL = FACT_WITH_SQL + """
SELECT year, """ + _LEVEL_SQL.format(d="discount") + """ AS discount_level, count(*) AS fact_rows,
       count(DISTINCT order_id) AS total_orders, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue,
       CAST(sum(profit) AS BIGINT) AS total_profit
FROM sales_fact GROUP BY 1, 2
"""
