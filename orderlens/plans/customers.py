"""Customers: the best ones, and how many come back.

An order belongs to the customer on its ``order_customers`` row, provided
that ``sales_customers`` knows the customer; other orders are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import gross_value, month_text, ratio
from orderlens.operators.ranking import top_n
from orderlens.plans.common import asc, desc, typed
from orderlens.plans.fact import CURRENT_ORDERS_SQL, FACT_WITH_SQL, current_orders


def owned_orders(order_customers: DataFrame, customers: DataFrame) -> DataFrame:
    """``order_id`` and ``customer_id`` of each order of a known customer."""
    return order_customers.where("customer_id IS NOT NULL").join(customers.select("customer_id"), "customer_id", "left_semi")


def top_customers_by_revenue(fact: DataFrame, order_customers: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue, with their orders and average order value.

    The fact is summed per order first, so each order is one row when it
    meets its customer, and orders need no distinct count.
    """
    orders = fact.groupBy("order_id").agg(F.sum("revenue").alias("revenue"), F.sum(gross_value("price", "quantity")).alias("value"))
    grouped = (
        orders.join(owned_orders(order_customers, customers), "order_id")
        .groupBy("customer_id")
        .agg(F.sum("revenue").alias("total_revenue"), F.count("*").alias("total_order"), F.sum("value").alias("value"))
    )
    best = top_n(grouped, [desc("total_revenue"), asc("customer_id")], n).withColumn("average_order_value", ratio("value", "total_order"))
    out = best.join(customers, "customer_id").orderBy(desc("total_revenue"), asc("customer_id"))
    return typed(
        out,
        [
            ("customer_id", "bigint"),
            ("customer_name", "string"),
            ("total_revenue", "decimal(38,4)"),
            ("total_order", "bigint"),
            ("average_order_value", "double"),
        ],
    )


def cohort_retention(orders: DataFrame, order_customers: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first purchase and each later month with orders: active and returning customers.

    Orders are counted per customer and month first.  What follows looks at
    one customer's months, or one cohort's, so no task sees all orders of
    anyone, however many there are.
    """
    dated = current_orders(orders, ["order_date"]).select("order_id", F.trunc("order_date", "month").alias("month"))
    monthly = dated.join(owned_orders(order_customers, customers), "order_id").groupBy("customer_id", "month").agg(F.count("*").alias("n"))
    own = Window.partitionBy("customer_id").orderBy("month")
    so_far = F.sum("n").over(own)
    seen = monthly.select(
        F.first("month").over(own).alias("cohort"),
        "month",
        # True in the one month in which the customer reaches a second order.
        ((so_far >= 2) & (so_far - F.col("n") < 2)).alias("returns"),
    )
    counts = seen.groupBy("cohort", "month").agg(F.count("*").alias("active_customers"), F.count_if("returns").alias("new_repeat"))
    cohort = Window.partitionBy("cohort").orderBy("month")
    out = (
        counts.withColumn("cohort_customers", F.first("active_customers").over(cohort))
        .withColumn("repeat_customers", F.sum("new_repeat").over(cohort))
        .withColumn("months_since_first", F.months_between("month", "cohort"))
        .withColumn("cohort_month", month_text("cohort"))
        .withColumn("retention_rate", ratio("active_customers", "cohort_customers"))
        .withColumn("repeat_rate", ratio("repeat_customers", "cohort_customers"))
    )
    return typed(
        out,
        [
            ("cohort_month", "string"),
            ("months_since_first", "int"),
            ("cohort_customers", "bigint"),
            ("active_customers", "bigint"),
            ("retention_rate", "double"),
            ("repeat_customers", "bigint"),
            ("repeat_rate", "double"),
        ],
    )


TOP_CUSTOMERS_BY_REVENUE_SQL = FACT_WITH_SQL + """
SELECT c.customer_id, c.customer_name, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue,
       count(DISTINCT f.order_id) AS total_order,
       CAST(sum(price * quantity) AS DOUBLE) / count(DISTINCT f.order_id) AS average_order_value
FROM sales_fact f JOIN order_customers o ON o.order_id = f.order_id JOIN sales_customers c ON c.customer_id = o.customer_id
GROUP BY ALL ORDER BY total_revenue DESC NULLS LAST, c.customer_id LIMIT 10
"""

COHORT_RETENTION_SQL = "WITH cur AS (" + CURRENT_ORDERS_SQL + """),
o AS (
  SELECT customer_id, date_trunc('month', order_date) AS m
  FROM cur JOIN order_customers USING (order_id) JOIN sales_customers USING (customer_id)
),
f AS (SELECT customer_id, min(m) AS cohort FROM o GROUP BY 1),
size AS (SELECT cohort, count(*) AS customers FROM f GROUP BY 1),
months AS (SELECT DISTINCT cohort, m FROM o JOIN f USING (customer_id)),
counted AS (
  SELECT cohort, m, customers,
         (SELECT count(DISTINCT o.customer_id) FROM o JOIN f USING (customer_id) WHERE f.cohort = months.cohort AND o.m = months.m) AS active,
         (SELECT count(*) FROM (SELECT o.customer_id FROM o JOIN f USING (customer_id)
            WHERE f.cohort = months.cohort AND o.m <= months.m GROUP BY 1 HAVING count(*) >= 2)) AS repeats
  FROM months JOIN size USING (cohort)
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort, m) AS INTEGER) AS months_since_first,
       customers AS cohort_customers, active AS active_customers, active / customers AS retention_rate,
       repeats AS repeat_customers, repeats / customers AS repeat_rate
FROM counted
"""
