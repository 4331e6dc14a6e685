"""Delivery-time and destination reports.

Days are calendar days from order date to shipped date; negative values
(shipment recorded before the order) count as they are, unshipped orders have
no days.  Means are integer sums divided by the count of values, truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import days_between, gross_value, month_text, ratio
from orderlens.operators.durations import duration_stats
from orderlens.operators.lookup import bounded_broadcast
from orderlens.operators.ranking import top_n, top_n_per_group
from orderlens.plans.common import asc, desc, region_label, typed
from orderlens.plans.fact import CURRENT_ORDERS_SQL, FACT_WITH_SQL, current_orders
from orderlens.sources.tables import SalesTables

_DAYS = ("min_days", "avg_days", "max_days")
_DAY_TYPES = [("min_days", "int"), ("avg_days", "int"), ("max_days", "int")]


def _days():
    return days_between("order_date", "shipped_date")


def shipping_by_country(fact: DataFrame) -> DataFrame:
    """Per destination country: average order value and min / mean / max days (per fact row)."""
    names = ("min_shipping_duration", "average_shipping_duration", "max_shipping_duration")
    out = fact.groupBy("shipped_country").agg(
        F.sum(gross_value("price", "quantity")).alias("gross"),
        F.count_distinct("order_id").alias("orders"),
        *duration_stats(_days(), names),
    ).select("shipped_country", ratio("gross", "orders").alias("average_order_value"), *names)
    return typed(
        out,
        [("shipped_country", "string"), ("average_order_value", "double")] + [(n, "int") for n in names],
    )


def shipping_by_category(fact: DataFrame) -> DataFrame:
    """Per category: fastest, mean and slowest days (per fact row)."""
    names = ("fastest_shipping_duration", "average_shipping_duration", "slowest_shipping_duration")
    out = fact.groupBy(F.col("category_name").alias("category")).agg(*duration_stats(_days(), names))
    return typed(out, [("category", "string")] + [(n, "int") for n in names])


def shipping_overall(t: SalesTables) -> DataFrame:
    """Fastest, mean and slowest days over all current orders, each counted once; one row."""
    names = ("fastest_shipping_duration", "average_shipping_duration", "slowest_shipping_duration")
    out = current_orders(t.sales_orders, ["order_date", "shipped_date"]).agg(*duration_stats(_days(), names))
    return typed(out, [(n, "int") for n in names])


def shipping_by_shipper(t: SalesTables) -> DataFrame:
    """Per carrier number: current orders, shipped orders and day statistics."""
    out = current_orders(t.sales_orders, ["shipper_id", "order_date", "shipped_date"]).groupBy("shipper_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count("shipped_date").alias("shipped_orders"),
        *duration_stats(_days(), _DAYS),
    )
    return typed(out, [("shipper_id", "bigint"), ("total_orders", "bigint"), ("shipped_orders", "bigint"), *_DAY_TYPES])


def shipping_duration_monthly(t: SalesTables) -> DataFrame:
    """Per order month: current orders, shipped orders and day statistics, by month."""
    out = (
        current_orders(t.sales_orders, ["order_date", "shipped_date"])
        .groupBy(month_text("order_date").alias("ordermonth"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count("shipped_date").alias("shipped_orders"),
            *duration_stats(_days(), _DAYS),
        )
        .orderBy("ordermonth")
    )
    return typed(out, [("ordermonth", "string"), ("total_orders", "bigint"), ("shipped_orders", "bigint"), *_DAY_TYPES])


def top_cities_by_orders(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (city, country, raw region) groups with the most distinct orders."""
    grouped = fact.groupBy("shipped_city", "shipped_country", "region").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum(gross_value("price", "quantity")).alias("gross"),
    )
    order = [desc("total_orders"), asc("shipped_city"), asc("shipped_country"), asc("region")]
    # Sort on the raw region first; the label is applied afterwards.
    out = top_n(grouped, order, n).orderBy(*order).select(
        "shipped_city",
        "shipped_country",
        region_label().alias("region"),
        "total_orders",
        ratio("gross", "total_orders").alias("average_order_value"),
    )
    return typed(
        out,
        [
            ("shipped_city", "string"),
            ("shipped_country", "string"),
            ("region", "string"),
            ("total_orders", "bigint"),
            ("average_order_value", "double"),
        ],
    )


def top_cities_per_region(t: SalesTables, n: int = 3) -> DataFrame:
    """In each region (NULL is one) the ``n`` (city, country) with the most current orders."""
    regions = t.country_regions.select(F.col("country").alias("ship_country"), "region")
    orders = current_orders(t.sales_orders, ["ship_city", "ship_country"])
    grouped = (
        orders.join(bounded_broadcast(regions), "ship_country", "left")
        .groupBy("region", "ship_city", "ship_country")
        .agg(F.count(F.lit(1)).alias("total_orders"))
    )
    best = top_n_per_group(grouped, ["region"], [desc("total_orders"), asc("ship_city"), asc("ship_country")], n)
    return typed(best, [("region", "string"), ("ship_city", "string"), ("ship_country", "string"), ("total_orders", "bigint")])


# DuckDB statements of the reports above.
_DAYS_SQL = "(shipped_date - order_date)"
_STATS_SQL = (
    "min(" + _DAYS_SQL + ") AS {lo}, CAST(trunc(sum(" + _DAYS_SQL + ") / count(" + _DAYS_SQL + ")) AS INTEGER) AS {mean}, "
    "max(" + _DAYS_SQL + ") AS {hi}"
)

SHIPPING_BY_COUNTRY_SQL = FACT_WITH_SQL + """
SELECT shipped_country, CAST(sum(price * quantity) AS DOUBLE) / count(DISTINCT order_id) AS average_order_value, """ + _STATS_SQL.format(
    lo="min_shipping_duration", mean="average_shipping_duration", hi="max_shipping_duration"
) + """
FROM sales_fact GROUP BY shipped_country
"""

SHIPPING_BY_CATEGORY_SQL = FACT_WITH_SQL + """
SELECT category_name AS category, """ + _STATS_SQL.format(
    lo="fastest_shipping_duration", mean="average_shipping_duration", hi="slowest_shipping_duration"
) + """
FROM sales_fact GROUP BY category_name
"""

SHIPPING_OVERALL_SQL = "WITH current_orders AS (" + CURRENT_ORDERS_SQL + ")\nSELECT " + _STATS_SQL.format(
    lo="fastest_shipping_duration", mean="average_shipping_duration", hi="slowest_shipping_duration"
) + " FROM current_orders"

SHIPPING_BY_SHIPPER_SQL = "WITH current_orders AS (" + CURRENT_ORDERS_SQL + ")\nSELECT shipper_id, count(*) AS total_orders, count(shipped_date) AS shipped_orders, " + _STATS_SQL.format(
    lo="min_days", mean="avg_days", hi="max_days"
) + " FROM current_orders GROUP BY shipper_id"

SHIPPING_DURATION_MONTHLY_SQL = "WITH current_orders AS (" + CURRENT_ORDERS_SQL + ")\nSELECT strftime(order_date, '%Y-%m') AS ordermonth, count(*) AS total_orders, count(shipped_date) AS shipped_orders, " + _STATS_SQL.format(
    lo="min_days", mean="avg_days", hi="max_days"
) + " FROM current_orders GROUP BY 1 ORDER BY 1"

TOP_CITIES_BY_ORDERS_SQL = FACT_WITH_SQL + """
SELECT shipped_city, shipped_country, coalesce(region, 'Other') AS region, count(DISTINCT order_id) AS total_orders,
       CAST(sum(price * quantity) AS DOUBLE) / count(DISTINCT order_id) AS average_order_value
FROM sales_fact GROUP BY shipped_city, shipped_country, sales_fact.region
ORDER BY total_orders DESC, shipped_city ASC NULLS LAST, shipped_country ASC NULLS LAST, sales_fact.region ASC NULLS LAST
LIMIT 10
"""

TOP_CITIES_PER_REGION_SQL = "WITH current_orders AS (" + CURRENT_ORDERS_SQL + """)
, g AS (
  SELECT r.region, o.ship_city, o.ship_country, count(*) AS total_orders
  FROM current_orders o LEFT JOIN country_regions r ON o.ship_country = r.country GROUP BY 1, 2, 3
)
SELECT * FROM g
QUALIFY row_number() OVER (PARTITION BY region ORDER BY total_orders DESC, ship_city ASC NULLS LAST, ship_country ASC NULLS LAST) <= 3
"""


def shipping_on_time_by_region(t: SalesTables, days: int = 7) -> DataFrame:
    """Per sales region (NULL shown as Other) and order month: shipped orders and on-time share.

    Current orders only.  An order is on time when it shipped within ``days``
    calendar days of its order date (a shipment recorded before the order
    counts as on time); ``on_time_rate`` is on-time / shipped as a double,
    NULL when nothing shipped.
    """
    regions = t.country_regions.select(F.col("country").alias("ship_country"), "region")
    orders = current_orders(t.sales_orders, ["order_date", "shipped_date", "ship_country"]).join(
        bounded_broadcast(regions), "ship_country", "left"
    )
    shipped = F.col("shipped_date").isNotNull()
    out = (
        orders.groupBy("region", month_text("order_date").alias("ordermonth"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count("shipped_date").alias("shipped_orders"),
            F.sum(F.when(shipped & (_days() <= F.lit(days)), F.lit(1)).otherwise(F.lit(0))).alias("on_time_orders"),
        )
        .select(
            region_label().alias("region"),
            "ordermonth",
            "total_orders",
            "shipped_orders",
            "on_time_orders",
            ratio("on_time_orders", "shipped_orders").alias("on_time_rate"),
        )
        .orderBy("region", "ordermonth")
    )
    return typed(
        out,
        [
            ("region", "string"),
            ("ordermonth", "string"),
            ("total_orders", "bigint"),
            ("shipped_orders", "bigint"),
            ("on_time_orders", "bigint"),
            ("on_time_rate", "double"),
        ],
    )


SHIPPING_ON_TIME_BY_REGION_SQL = "WITH current_orders AS (" + CURRENT_ORDERS_SQL + """)
SELECT coalesce(r.region, 'Other') AS region, strftime(o.order_date, '%Y-%m') AS ordermonth, count(*) AS total_orders,
       count(o.shipped_date) AS shipped_orders,
       CAST(sum(CASE WHEN o.shipped_date IS NOT NULL AND o.shipped_date - o.order_date <= 7 THEN 1 ELSE 0 END) AS BIGINT) AS on_time_orders,
       CAST(sum(CASE WHEN o.shipped_date IS NOT NULL AND o.shipped_date - o.order_date <= 7 THEN 1 ELSE 0 END) AS DOUBLE)
         / nullif(count(o.shipped_date), 0) AS on_time_rate
FROM current_orders o LEFT JOIN country_regions r ON o.ship_country = r.country
GROUP BY r.region, 2 ORDER BY 1, 2
"""
