"""Revenue and profit breakdowns over the sales fact.

Each function takes the fact (see :mod:`orderlens.plans.fact`) and returns a
lazy DataFrame.  Plain sums and counts aggregate partially in every task
before the shuffle, so a dominant key (a region with a fifth of all orders)
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import gross_value
from orderlens.operators.shares import share_of_total
from orderlens.plans.common import desc, region_label, typed
from orderlens.plans.fact import FACT_PRODUCT_SUPPLIER_WITH_SQL, FACT_WITH_SQL


def _rev_profit():
    return [F.sum("revenue").alias("total_revenue"), F.sum("profit").alias("total_profit")]


def revenue_profit_total(fact: DataFrame) -> DataFrame:
    """Total revenue and profit after discount; always exactly one row."""
    out = fact.agg(
        F.sum("revenue").alias("total_revenue_overall"),
        F.sum("profit").alias("total_profit_overall"),
    )
    return typed(out, [("total_revenue_overall", "decimal(38,4)"), ("total_profit_overall", "bigint")])


def revenue_by_year(fact: DataFrame) -> DataFrame:
    """Revenue and profit per order year, ascending."""
    out = fact.groupBy("year").agg(*_rev_profit()).orderBy("year")
    return typed(out, [("year", "int"), ("total_revenue", "decimal(38,4)"), ("total_profit", "bigint")])


def revenue_by_category(fact: DataFrame) -> DataFrame:
    """Revenue and profit per category name (NULL is a group), by profit descending."""
    out = fact.groupBy("category_name").agg(*_rev_profit()).orderBy(desc("total_profit"))
    return typed(out, [("category_name", "string"), ("total_revenue", "decimal(38,4)"), ("total_profit", "bigint")])


def revenue_by_region(fact: DataFrame) -> DataFrame:
    """Fact rows, revenue and profit per raw region, NULL shown as Other afterwards."""
    out = (
        fact.groupBy("region")
        .agg(F.count("order_id").alias("total_number_order"), *_rev_profit())
        .select(region_label().alias("region"), "total_number_order", "total_revenue", "total_profit")
        .orderBy(desc("total_profit"))
    )
    return typed(
        out,
        [("region", "string"), ("total_number_order", "bigint"), ("total_revenue", "decimal(38,4)"), ("total_profit", "bigint")],
    )


def orders_by_region(fact: DataFrame) -> DataFrame:
    """Distinct orders and gross sales per raw region, NULL shown as Other."""
    out = (
        fact.groupBy("region")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum(gross_value("price", "quantity")).alias("total_revenue"),
        )
        .select(region_label().alias("region"), "total_orders", "total_revenue")
        .orderBy(desc("total_orders"))
    )
    return typed(out, [("region", "string"), ("total_orders", "bigint"), ("total_revenue", "decimal(38,4)")])


def revenue_by_year_category(fact: DataFrame) -> DataFrame:
    """Revenue, profit and distinct orders per (year, category)."""
    out = fact.groupBy("year", "category_name").agg(*_rev_profit(), F.count_distinct("order_id").alias("total_orders"))
    return typed(
        out,
        [("year", "int"), ("category_name", "string"), ("total_revenue", "decimal(38,4)"), ("total_profit", "bigint"), ("total_orders", "bigint")],
    )


def revenue_by_employee_year(fact: DataFrame) -> DataFrame:
    """Revenue, profit and distinct orders per (salesperson, year)."""
    out = fact.groupBy("employees_id", "full_name_emp", "year").agg(
        *_rev_profit(), F.count_distinct("order_id").alias("total_orders")
    )
    return typed(
        out,
        [
            ("employees_id", "bigint"),
            ("full_name_emp", "string"),
            ("year", "int"),
            ("total_revenue", "decimal(38,4)"),
            ("total_profit", "bigint"),
            ("total_orders", "bigint"),
        ],
    )


def revenue_by_country(fact: DataFrame) -> DataFrame:
    """Revenue, profit and distinct orders per destination country as spelled."""
    out = (
        fact.groupBy("shipped_country")
        .agg(F.max("region").alias("region"), *_rev_profit(), F.count_distinct("order_id").alias("total_orders"))
        .orderBy(desc("total_revenue"))
    )
    return typed(
        out,
        [
            ("shipped_country", "string"),
            ("region", "string"),
            ("total_revenue", "decimal(38,4)"),
            ("total_profit", "bigint"),
            ("total_orders", "bigint"),
        ],
    )


def supplier_revenue_profit(fact_product_supplier: DataFrame) -> DataFrame:
    """Revenue, profit, distinct orders and distinct products per supplier name.

    The two distinct counts are computed by two aggregations joined on the
    supplier name instead of one aggregation with two distinct columns, which
    Spark would plan by duplicating every input row.
    """
    f = fact_product_supplier
    orders = f.groupBy("supplier_name").agg(*_rev_profit(), F.count_distinct("order_id").alias("total_orders"))
    products = f.groupBy(F.col("supplier_name").alias("__supplier")).agg(
        F.count_distinct("product_id").alias("num_products")
    )
    out = orders.join(products, orders["supplier_name"].eqNullSafe(products["__supplier"]), "left").orderBy(
        desc("total_revenue")
    )
    return typed(
        out,
        [
            ("supplier_name", "string"),
            ("total_revenue", "decimal(38,4)"),
            ("total_profit", "bigint"),
            ("total_orders", "bigint"),
            ("num_products", "bigint"),
        ],
    )


# DuckDB statements of the reports above (tests compare them with Spark).
REVENUE_PROFIT_TOTAL_SQL = FACT_WITH_SQL + """
SELECT CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue_overall,
       CAST(sum(profit) AS BIGINT) AS total_profit_overall
FROM sales_fact
"""

REVENUE_BY_YEAR_SQL = FACT_WITH_SQL + """
SELECT year, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue, CAST(sum(profit) AS BIGINT) AS total_profit
FROM sales_fact GROUP BY year ORDER BY year
"""

REVENUE_BY_CATEGORY_SQL = FACT_WITH_SQL + """
SELECT category_name, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue, CAST(sum(profit) AS BIGINT) AS total_profit
FROM sales_fact GROUP BY category_name ORDER BY total_profit DESC NULLS LAST
"""

REVENUE_BY_REGION_SQL = FACT_WITH_SQL + """
SELECT coalesce(region, 'Other') AS region, count(order_id) AS total_number_order,
       CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue, CAST(sum(profit) AS BIGINT) AS total_profit
FROM sales_fact GROUP BY region ORDER BY total_profit DESC NULLS LAST
"""

ORDERS_BY_REGION_SQL = FACT_WITH_SQL + """
SELECT coalesce(region, 'Other') AS region, count(DISTINCT order_id) AS total_orders,
       CAST(sum(price * quantity) AS DECIMAL(38,4)) AS total_revenue
FROM sales_fact GROUP BY region ORDER BY total_orders DESC
"""

REVENUE_BY_YEAR_CATEGORY_SQL = FACT_WITH_SQL + """
SELECT year, category_name, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue,
       CAST(sum(profit) AS BIGINT) AS total_profit, count(DISTINCT order_id) AS total_orders
FROM sales_fact GROUP BY year, category_name
"""

REVENUE_BY_EMPLOYEE_YEAR_SQL = FACT_WITH_SQL + """
SELECT employees_id, full_name_emp, year, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue,
       CAST(sum(profit) AS BIGINT) AS total_profit, count(DISTINCT order_id) AS total_orders
FROM sales_fact GROUP BY employees_id, full_name_emp, year
"""

REVENUE_BY_COUNTRY_SQL = FACT_WITH_SQL + """
SELECT shipped_country, max(region) AS region, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue,
       CAST(sum(profit) AS BIGINT) AS total_profit, count(DISTINCT order_id) AS total_orders
FROM sales_fact GROUP BY shipped_country ORDER BY total_revenue DESC NULLS LAST
"""

SUPPLIER_REVENUE_PROFIT_SQL = FACT_PRODUCT_SUPPLIER_WITH_SQL + """
SELECT supplier_name, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue, CAST(sum(profit) AS BIGINT) AS total_profit,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT product_id) AS num_products
FROM sales_fact GROUP BY supplier_name ORDER BY total_revenue DESC NULLS LAST
"""


def category_share_by_region(fact: DataFrame) -> DataFrame:
    """Per raw region (NULL shown as Other) and category: revenue and its share of the region.

    The region total is taken over all categories of the region (including
    the NULL category) and joined back, so a dominant region is not routed
    through one task.
    """
    grouped = fact.groupBy("region", "category_name").agg(F.sum("revenue").alias("total_revenue"))
    shared = share_of_total(grouped, "total_revenue", ["region"], total_name="region_revenue", share_name="share")
    out = shared.select(region_label().alias("region"), "category_name", "total_revenue", "region_revenue", "share")
    return typed(
        out,
        [
            ("region", "string"),
            ("category_name", "string"),
            ("total_revenue", "decimal(38,4)"),
            ("region_revenue", "decimal(38,4)"),
            ("share", "double"),
        ],
    )


CATEGORY_SHARE_BY_REGION_SQL = FACT_WITH_SQL + """
, g AS (SELECT region, category_name, sum(revenue) AS total_revenue FROM sales_fact GROUP BY region, category_name)
, t AS (SELECT *, sum(total_revenue) OVER (PARTITION BY region) AS region_revenue FROM g)
SELECT coalesce(region, 'Other') AS region, category_name, CAST(total_revenue AS DECIMAL(38,4)) AS total_revenue,
       CAST(region_revenue AS DECIMAL(38,4)) AS region_revenue,
       CAST(total_revenue AS DOUBLE) / nullif(CAST(region_revenue AS DOUBLE), 0) AS share
FROM t
"""
