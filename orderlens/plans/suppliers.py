"""Supplier reports over one year of orders, suppliers taken through products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.lookup import bounded_broadcast
from orderlens.operators.preserving import preserving_join
from orderlens.operators.ranking import top_n
from orderlens.plans.common import asc, desc, typed, year_range
from orderlens.plans.fact import CURRENT_ORDERS_SQL, current_orders
from orderlens.sources.tables import SalesTables


def _year_orders(t: SalesTables, year: int) -> DataFrame:
    # The year applies to each order's current version, so the filter
    # follows the latest-version aggregation (a stale version dated in the
    # year must not pull its order in).
    return current_orders(t.sales_orders, ["order_date"]).where(year_range("order_date", year)).select("order_id")


def _product_suppliers(t: SalesTables) -> DataFrame:
    suppliers = t.suppliers.select("supplier_id", "supplier_name")
    return t.products.select("product_id", "supplier_id").join(bounded_broadcast(suppliers), "supplier_id", "left")


def supplier_order_score(t: SalesTables, year: int = 2022, pairs: int = 11) -> DataFrame:
    """Score suppliers by their largest (supplier, order) pairs in ``year``.

    Rows are the year's current orders left-joined to their lines, products
    and suppliers.  ``c`` counts rows per (supplier name, order); ``p`` is the
    number of pairs of the supplier.  The ``pairs`` largest pairs by ``c``
    (ties: supplier name, NULL last, then order id) are kept and each
    supplier's score is the sum of ``p`` over its kept pairs.
    """
    orders = _year_orders(t, year)
    lines = t.order_details.select("order_id", "product_id")
    rows = preserving_join(orders, lines, "order_id").join(_product_suppliers(t), "product_id", "left")
    per_pair = rows.groupBy("supplier_name", "order_id").agg(F.count(F.lit(1)).alias("c"))
    per_supplier = per_pair.groupBy(F.col("supplier_name").alias("__supplier")).agg(F.count(F.lit(1)).alias("p"))
    kept = top_n(per_pair, [desc("c"), asc("supplier_name"), asc("order_id")], pairs)
    scored = kept.join(per_supplier, kept["supplier_name"].eqNullSafe(per_supplier["__supplier"]), "left")
    out = scored.groupBy("supplier_name").agg(F.sum("p").alias("total_number")).orderBy(desc("total_number"))
    return typed(out, [("supplier_name", "string"), ("total_number", "bigint")])


def top_suppliers_by_orders(t: SalesTables, year: int = 2022, n: int = 5) -> DataFrame:
    """The ``n`` supplier names with the most distinct orders in ``year`` (inner joins)."""
    orders = _year_orders(t, year)
    rows = (
        t.order_details.select("order_id", "product_id")
        .join(orders, "order_id", "inner")
        .join(_product_suppliers(t).where(F.col("supplier_name").isNotNull()), "product_id", "inner")
    )
    grouped = rows.groupBy("supplier_name").agg(F.count_distinct("order_id").alias("total_orders"))
    best = top_n(grouped, [desc("total_orders"), asc("supplier_name")], n)
    return typed(best, [("supplier_name", "string"), ("total_orders", "bigint")])


# DuckDB statements of the reports above (year 2022, 11 pairs, top 5).
SUPPLIER_ORDER_SCORE_SQL = "WITH current_orders AS (" + CURRENT_ORDERS_SQL + """)
, r AS (
  SELECT s.supplier_name, o.order_id
  FROM current_orders o LEFT JOIN order_details d ON o.order_id = d.order_id
  LEFT JOIN products p ON d.product_id = p.product_id
  LEFT JOIN suppliers s ON p.supplier_id = s.supplier_id
  WHERE year(o.order_date) = 2022
), pr AS (
  SELECT supplier_name, order_id, count(*) AS c, count(*) OVER (PARTITION BY supplier_name) AS p
  FROM r GROUP BY supplier_name, order_id
), k AS (
  SELECT * FROM pr ORDER BY c DESC, supplier_name ASC NULLS LAST, order_id ASC LIMIT 11
)
SELECT supplier_name, CAST(sum(p) AS BIGINT) AS total_number FROM k GROUP BY supplier_name ORDER BY total_number DESC
"""

TOP_SUPPLIERS_BY_ORDERS_SQL = "WITH current_orders AS (" + CURRENT_ORDERS_SQL + """)
SELECT s.supplier_name, count(DISTINCT o.order_id) AS total_orders
FROM current_orders o JOIN order_details d ON o.order_id = d.order_id
JOIN products p ON d.product_id = p.product_id
JOIN suppliers s ON p.supplier_id = s.supplier_id
WHERE year(o.order_date) = 2022
GROUP BY s.supplier_name ORDER BY total_orders DESC, s.supplier_name LIMIT 5
"""
