"""Order-level reports: top orders, per-order summaries, value bands and backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import gross_value, month_text, net_value, ratio
from orderlens.operators.ranking import top_n
from orderlens.plans.common import asc, desc, typed
from orderlens.plans.fact import CURRENT_ORDERS_SQL, FACT_WITH_SQL, current_orders
from orderlens.sources.tables import SalesTables

ORDER_MEASURE_COLUMNS = [("order_id", "bigint"), ("average_order_value", "double"), ("average_selling_price", "double")]


def order_measures(fact: DataFrame) -> DataFrame:
    """Per order: gross value (as the order value) and average selling price."""
    grouped = fact.groupBy("order_id").agg(
        F.sum(gross_value("price", "quantity")).alias("gross"), F.sum("quantity").alias("units")
    )
    return grouped.select(
        "order_id",
        F.col("gross").cast("double").alias("average_order_value"),
        ratio("gross", "units").alias("average_selling_price"),
    )


def top_orders_by_value(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` orders with the highest gross value."""
    best = top_n(order_measures(fact), [desc("average_order_value"), asc("order_id")], n)
    return typed(best, ORDER_MEASURE_COLUMNS)


def top_orders_by_selling_price(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` orders with the highest average selling price."""
    best = top_n(order_measures(fact), [desc("average_selling_price"), asc("order_id")], n)
    return typed(best, ORDER_MEASURE_COLUMNS)


def lines_per_order(lines: DataFrame) -> DataFrame:
    """Per order id: line rows, units, gross and net value (exact; partial aggregation)."""
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(gross_value()).alias("gross"),
        F.sum(net_value()).alias("net"),
    )


def order_summary(t: SalesTables) -> DataFrame:
    """One row per current order with its line count, units, gross and net value."""
    orders = current_orders(t.sales_orders, ["order_date", "shipped_date"])
    out = orders.join(lines_per_order(t.order_details), "order_id", "left").select(
        "order_id",
        "order_date",
        "shipped_date",
        F.coalesce(F.col("lines"), F.lit(0)).alias("lines"),
        "units",
        "gross",
        "net",
    )
    return typed(
        out,
        [
            ("order_id", "bigint"),
            ("order_date", "date"),
            ("shipped_date", "date"),
            ("lines", "bigint"),
            ("units", "bigint"),
            ("gross", "decimal(38,4)"),
            ("net", "decimal(38,7)"),
        ],
    )


def order_value_bands(fact: DataFrame, small: int = 100, large: int = 1000) -> DataFrame:
    """Orders grouped by gross value: Small (<= small), Medium (<= large), Large; NULL unvalued."""
    per_order = fact.groupBy("order_id").agg(F.sum(gross_value("price", "quantity")).alias("value"))
    value = F.col("value")
    labelled = per_order.withColumn(
        "band",
        F.when(value <= F.lit(small), F.lit("Small"))
        .when(value <= F.lit(large), F.lit("Medium"))
        .when(value > F.lit(large), F.lit("Large")),
    )
    out = labelled.groupBy("band").agg(F.count(F.lit(1)).alias("orders"), F.sum("value").alias("total_value"))
    return typed(out, [("band", "string"), ("orders", "bigint"), ("total_value", "decimal(38,4)")])


def unshipped_order_backlog(t: SalesTables) -> DataFrame:
    """Per order month: current unshipped orders, their line rows and gross line value."""
    open_orders = current_orders(t.sales_orders, ["order_date", "shipped_date"]).where(F.col("shipped_date").isNull()).select("order_id", "order_date")
    per_order = t.order_details.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(gross_value()).alias("gross")
    )
    out = (
        open_orders.join(per_order, "order_id", "left")
        .groupBy(month_text("order_date").alias("ordermonth"))
        .agg(
            F.count(F.lit(1)).alias("open_orders"),
            F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
            F.sum("gross").alias("open_value"),
        )
        .orderBy("ordermonth")
    )
    return typed(out, [("ordermonth", "string"), ("open_orders", "bigint"), ("lines", "bigint"), ("open_value", "decimal(38,4)")])


# DuckDB statements of the reports above.
_ORDER_MEASURES_SQL = """
, g AS (
  SELECT order_id, CAST(sum(price * quantity) AS DOUBLE) AS average_order_value,
         CAST(sum(price * quantity) AS DOUBLE) / nullif(CAST(sum(quantity) AS DOUBLE), 0) AS average_selling_price
  FROM sales_fact GROUP BY order_id
)
"""

TOP_ORDERS_BY_VALUE_SQL = FACT_WITH_SQL + _ORDER_MEASURES_SQL + """
SELECT * FROM g ORDER BY average_order_value DESC NULLS LAST, order_id LIMIT 10
"""

TOP_ORDERS_BY_SELLING_PRICE_SQL = FACT_WITH_SQL + _ORDER_MEASURES_SQL + """
SELECT * FROM g ORDER BY average_selling_price DESC NULLS LAST, order_id LIMIT 10
"""

ORDER_SUMMARY_SQL = "WITH current_orders AS (" + CURRENT_ORDERS_SQL + """)
SELECT o.order_id, o.order_date, o.shipped_date, count(d.order_id) AS lines, CAST(sum(d.quantity) AS BIGINT) AS units,
       CAST(sum(d.unit_price * d.quantity) AS DECIMAL(38,4)) AS gross,
       CAST(sum(d.unit_price * d.quantity * (1 - d.discount)) AS DECIMAL(38,7)) AS net
FROM current_orders o LEFT JOIN order_details d ON o.order_id = d.order_id
GROUP BY o.order_id, o.order_date, o.shipped_date
"""

ORDER_VALUE_BANDS_SQL = FACT_WITH_SQL + """
, v AS (SELECT order_id, sum(price * quantity) AS value FROM sales_fact GROUP BY order_id)
SELECT CASE WHEN value <= 100 THEN 'Small' WHEN value <= 1000 THEN 'Medium' WHEN value > 1000 THEN 'Large' END AS band,
       count(*) AS orders, CAST(sum(value) AS DECIMAL(38,4)) AS total_value
FROM v GROUP BY 1
"""

UNSHIPPED_ORDER_BACKLOG_SQL = "WITH current_orders AS (" + CURRENT_ORDERS_SQL + """)
, o AS (SELECT order_id, order_date FROM current_orders WHERE shipped_date IS NULL)
, l AS (SELECT order_id, count(*) AS lines, sum(unit_price * quantity) AS gross FROM order_details GROUP BY order_id)
SELECT strftime(o.order_date, '%Y-%m') AS ordermonth, count(*) AS open_orders,
       CAST(coalesce(sum(l.lines), 0) AS BIGINT) AS lines, CAST(sum(l.gross) AS DECIMAL(38,4)) AS open_value
FROM o LEFT JOIN l ON o.order_id = l.order_id GROUP BY 1 ORDER BY 1
"""
