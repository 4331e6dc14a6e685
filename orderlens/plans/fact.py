"""The sales fact: one row per distinct order line of every current order.

Grain: one row per distinct (order_id, product_id, unit price, quantity,
discount) of the current version of each order, plus one row for each order
without lines.  All other columns are functions of the order or the product
because every dimension key is unique, so the plan groups the lines on those
five columns *before* joining anything:

1. ``order_details`` is aggregated on the grain.  Partial aggregation runs in
   every task before the shuffle, so a burst of repeated line rows collapses
   where it is read instead of landing on one reducer.  Only the number of
   copies is kept: revenue and profit follow from it and the grain, so they
   are worked out last and never shuffled.
2. Products are enriched with categories (and suppliers for the variant) and
   looked up by product id.  A catalog of at most ``PRODUCT_BROADCAST_ROWS``
   rows is broadcast after a bounded check, once the lines have met their
   orders, so that names are not shuffled; a larger one is a shuffle join on
   product id before that, in which Adaptive Query Execution splits the
   partition of a product that dominates the lines.
3. Current orders (latest ``updated_at`` per ``order_id``) are enriched with
   the small employee, region and supplier dimensions, each broadcast only
   after a bounded row-count check, and joined to the line groups on
   ``order_id``.  An inner join, in which Adaptive Query Execution can split
   an order that dominates the lines, gives the orders with lines; an anti
   join adds the others.

Revenue is the exact sum of price x quantity; profit is the exact sum of
price x quantity x (1 - discount) truncated toward zero once per fact row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import full_name, gross_value, net_value, truncate_to_long
from orderlens.operators.latest import latest_version
from orderlens.operators.lookup import bounded_broadcast, has_at_most
from orderlens.operators.preserving import preserving_join
from orderlens.sources.tables import SalesTables

# Largest catalog (rows) that is broadcast to the line groups; a larger one
# is joined by shuffling both sides on product id.
PRODUCT_BROADCAST_ROWS = 200_000

LINE_GRAIN = ["order_id", "product_id", "unit_price", "quantity", "discount"]

FACT_COLUMNS = [
    ("year", "int"),
    ("order_id", "bigint"),
    ("employees_id", "bigint"),
    ("full_name_emp", "string"),
    ("revenue", "decimal(38,4)"),
    ("profit", "bigint"),
    ("discount", "decimal(4,3)"),
    ("category_name", "string"),
    ("product_name", "string"),
    ("supplier_name", "string"),
    ("shipped_date", "date"),
    ("order_date", "date"),
    ("shipped_city", "string"),
    ("shipped_country", "string"),
    ("region", "string"),
    ("price", "decimal(19,4)"),
    ("quantity", "int"),
    ("product_id", "bigint"),
]


def current_orders(orders: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current state of each order: its row with the greatest ``updated_at``.

    ``columns`` limits the output (and the scan) to ``order_id`` and those columns.
    """
    return latest_version(orders, "order_id", "updated_at", columns)


def line_groups(lines: DataFrame) -> DataFrame:
    """Order lines grouped on the fact grain with their number of ``copies``."""
    return lines.groupBy(*LINE_GRAIN).agg(F.count(F.lit(1)).alias("copies"))


def _times_copies(value: Column, kind: str) -> Column:
    """The exact sum of ``value`` over a group's equal lines; ``kind`` leaves room for the product in 38 digits."""
    return value.cast(kind) * F.col("copies").cast("decimal(10,0)")


def _orders_enriched(t: SalesTables) -> DataFrame:
    # The fact's employee id comes from the employee table, so it is NULL
    # for an unknown salesperson, whose name is then a single space.
    employees = t.employees.select(
        F.col("employee_id"),
        F.col("employee_id").alias("employees_id"),
        full_name().alias("full_name_emp"),
    )
    regions = t.country_regions.select(F.col("country").alias("ship_country"), "region")
    suppliers = t.suppliers.select(F.col("supplier_id").alias("shipper_id"), "supplier_name")
    cur = current_orders(
        t.sales_orders,
        ["employee_id", "shipper_id", "order_date", "shipped_date", "ship_city", "ship_country"],
    )
    enriched = (
        cur.join(bounded_broadcast(employees), "employee_id", "left")
        .join(bounded_broadcast(regions), "ship_country", "left")
        .join(bounded_broadcast(suppliers), "shipper_id", "left")
    )
    return enriched.select(
        "order_id",
        "employees_id",
        F.coalesce(F.col("full_name_emp"), F.lit(" ")).alias("full_name_emp"),
        "supplier_name",
        "shipped_date",
        "order_date",
        F.col("ship_city").alias("shipped_city"),
        F.col("ship_country").alias("shipped_country"),
        "region",
    )


def _products_enriched(t: SalesTables, supplier_through_product: bool) -> DataFrame:
    categories = t.categories.select("category_id", "category_name")
    products = t.products.select("product_id", "product_name", "category_id", "supplier_id")
    enriched = products.join(bounded_broadcast(categories), "category_id", "left")
    cols = ["product_id", "product_name", "category_name"]
    if supplier_through_product:
        suppliers = t.suppliers.select(
            F.col("supplier_id"), F.col("supplier_name").alias("product_supplier_name")
        )
        enriched = enriched.join(bounded_broadcast(suppliers), "supplier_id", "left")
        cols.append("product_supplier_name")
    return enriched.select(*cols)


def _build(t: SalesTables, supplier_through_product: bool, product_broadcast_rows: int) -> DataFrame:
    groups = line_groups(t.order_details)
    products = _products_enriched(t, supplier_through_product)
    orders, keys = _orders_enriched(t), t.order_details.select("order_id")
    if has_at_most(products, product_broadcast_rows):
        rows = preserving_join(orders, groups, "order_id", keys=keys).join(F.broadcast(products), "product_id", "left")
    else:
        rows = preserving_join(orders, groups.join(products, "product_id", "left"), "order_id", keys=keys)
    supplier = F.col("product_supplier_name") if supplier_through_product else F.col("supplier_name")
    return rows.select(
        F.year("order_date").cast("int").alias("year"),
        F.col("order_id").cast("bigint"),
        F.col("employees_id").cast("bigint"),
        F.col("full_name_emp"),
        _times_copies(gross_value(), "decimal(27,4)").cast("decimal(38,4)").alias("revenue"),
        truncate_to_long(_times_copies(net_value(), "decimal(27,7)")).alias("profit"),
        F.col("discount").cast("decimal(4,3)"),
        F.col("category_name"),
        F.col("product_name"),
        supplier.alias("supplier_name"),
        F.col("shipped_date"),
        F.col("order_date"),
        F.col("shipped_city"),
        F.col("shipped_country"),
        F.col("region"),
        F.col("unit_price").cast("decimal(19,4)").alias("price"),
        F.col("quantity").cast("int"),
        F.col("product_id").cast("bigint"),
    )


def sales_fact(
    t: SalesTables,
    product_broadcast_rows: int = PRODUCT_BROADCAST_ROWS,
) -> DataFrame:
    """The sales fact with the supplier looked up by the order's shipper number.
    """
    return _build(t, False, product_broadcast_rows)


def sales_fact_product_supplier(
    t: SalesTables,
    product_broadcast_rows: int = PRODUCT_BROADCAST_ROWS,
) -> DataFrame:
    """The sales fact with each line's supplier looked up through its product."""
    return _build(t, True, product_broadcast_rows)


# DuckDB statement of the same fact over views named like the source tables;
# used by the tests as an independent statement of the grain and the rules.
CURRENT_ORDERS_SQL = """
SELECT * FROM sales_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
"""

_FACT_SELECT_SQL = """
SELECT CAST(year(o.order_date) AS INTEGER) AS year,
       o.order_id,
       e.employee_id AS employees_id,
       coalesce(e.first_name, '') || ' ' || coalesce(e.last_name, '') AS full_name_emp,
       CAST(sum(d.unit_price * d.quantity) AS DECIMAL(38,4)) AS revenue,
       CAST(trunc(sum(d.unit_price * d.quantity * (1 - d.discount))) AS BIGINT) AS profit,
       d.discount,
       c.category_name,
       p.product_name,
       {supplier}.supplier_name,
       o.shipped_date,
       o.order_date,
       o.ship_city AS shipped_city,
       o.ship_country AS shipped_country,
       r.region,
       d.unit_price AS price,
       d.quantity,
       d.product_id
FROM current_orders o
LEFT JOIN order_details d ON o.order_id = d.order_id
LEFT JOIN products p ON d.product_id = p.product_id
LEFT JOIN categories c ON p.category_id = c.category_id
LEFT JOIN employees e ON o.employee_id = e.employee_id
LEFT JOIN country_regions r ON o.ship_country = r.country
LEFT JOIN suppliers s ON o.shipper_id = s.supplier_id
LEFT JOIN suppliers ps ON p.supplier_id = ps.supplier_id
GROUP BY ALL
"""

# "WITH current_orders AS (...), sales_fact AS (...)" prefix for report SQL.
FACT_WITH_SQL = (
    "WITH current_orders AS (" + CURRENT_ORDERS_SQL + "),\n"
    "sales_fact AS (" + _FACT_SELECT_SQL.format(supplier="s") + ")\n"
)

# Same prefix with the supplier taken through the product.
FACT_PRODUCT_SUPPLIER_WITH_SQL = (
    "WITH current_orders AS (" + CURRENT_ORDERS_SQL + "),\n"
    "sales_fact AS (" + _FACT_SELECT_SQL.format(supplier="ps") + ")\n"
)

SALES_FACT_SQL = FACT_WITH_SQL + "SELECT * FROM sales_fact"

SALES_FACT_PRODUCT_SUPPLIER_SQL = FACT_PRODUCT_SUPPLIER_WITH_SQL + "SELECT * FROM sales_fact"
