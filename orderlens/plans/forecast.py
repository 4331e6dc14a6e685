"""How many units of each product the next months will bring.

A product's forecast is the mean of its monthly units since its first sale,
in which each month counts 5 % less than the one after it.  The same rule,
run as of three months ago, is set against what was then sold, so every
refresh shows how far off it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.plans.common import typed
from orderlens.plans.fact import CURRENT_ORDERS_SQL, current_orders
from orderlens.workspace import materialize

#: What a month counts against the month after it.
FADE = 0.95

#: Months that each forecast covers.
HORIZON = 3

COLUMNS = [
    ("product_id", "bigint"),
    ("month", "string"),
    ("kind", "string"),
    ("forecast_units", "double"),
    ("actual_units", "bigint"),
]


def _month(date: str) -> Column:
    """Months since year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def monthly_units(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Units of each product by month of its orders, from lines with a product and a positive quantity."""
    months = current_orders(orders, ["order_date"]).select("order_id", _month("order_date").alias("month"))
    sold = lines.where("product_id IS NOT NULL AND quantity > 0").select("order_id", "product_id", "quantity")
    return sold.join(months, "order_id").groupBy("product_id", "month").agg(F.sum("quantity").alias("units"))


def product_demand_forecast(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product, monthly units from the latest order's month on, and a backtest of the three months before it.

    The latest month is taken as incomplete, so no forecast learns from it.
    Products without sales before a forecast's first month have no rows in it.
    """
    units = materialize(lines.sparkSession, monthly_units(orders, lines), "monthly-units")
    latest = current_orders(orders, ["order_date"]).agg(F.max(_month("order_date"))).scalar()
    kinds = F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), (latest - back).alias("begin")) for k, back in (("backtest", HORIZON), ("forecast", 0)))))
    known = units.withColumn("of", kinds).select("product_id", "month", "units", "of.*").where("month < begin")
    weight = F.pow(F.lit(FADE), F.col("begin") - 1 - F.col("month"))
    grouped = known.groupBy("product_id", "kind", "begin").agg(F.sum(F.col("units") * weight).alias("faded"), F.min("month").alias("first"))
    # The weights of all months since the first sale, months without sales included.
    weights = (1 - F.pow(F.lit(FADE), F.col("begin") - F.col("first"))) / (1 - FADE)
    months = F.explode(F.sequence("begin", F.col("begin") + HORIZON - 1)).alias("month")
    rows = grouped.select("product_id", "kind", (F.col("faded") / weights).alias("forecast_units"), months)
    out = rows.join(units, ["product_id", "month"], "left").select(
        "product_id",
        F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("month"),
        "kind",
        "forecast_units",
        F.when(F.col("kind") == "backtest", F.coalesce("units", F.lit(0))).alias("actual_units"),
    )
    return typed(out, COLUMNS)


PRODUCT_DEMAND_FORECAST_SQL = "WITH cur AS (" + CURRENT_ORDERS_SQL + """),
u AS (
  SELECT product_id, CAST(year(order_date) * 12 + month(order_date) - 1 AS BIGINT) AS m, sum(quantity) AS units
  FROM order_details JOIN cur USING (order_id) WHERE product_id IS NOT NULL AND quantity > 0 GROUP BY ALL
),
k AS (
  SELECT kind, max(year(order_date) * 12 + month(order_date) - 1) - back AS b
  FROM cur, (VALUES ('backtest', 3), ('forecast', 0)) v(kind, back) GROUP BY kind, back
),
g AS (
  SELECT product_id, kind, b, sum(units * pow(0.95, b - 1 - m)) / ((1 - pow(0.95, b - min(m))) / 0.05) AS f
  FROM u JOIN k ON m < b GROUP BY product_id, kind, b
),
r AS (SELECT product_id, kind, f, b + i AS m FROM g, range(3) t(i))
SELECT r.product_id, printf('%04d-%02d', r.m // 12, r.m % 12 + 1) AS month, kind, f AS forecast_units,
       CASE WHEN kind = 'backtest' THEN CAST(coalesce(units, 0) AS BIGINT) END AS actual_units
FROM r LEFT JOIN u ON u.product_id = r.product_id AND u.m = r.m
"""
