"""Data-quality jobs: line and header validation, integrity and duplicate audits,
and late-arrival monitoring.

Validation keeps every input row: each failing row goes to a quarantine
output with the first rule it breaks, and the rest pass on.  Referential checks
are joins against distinct key sets (partially aggregated, so a hot key
costs one row per task) rather than per-row lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import month_text
from orderlens.operators.lookup import bounded_broadcast
from orderlens.plans.common import typed
from orderlens.plans.fact import CURRENT_ORDERS_SQL, LINE_GRAIN, current_orders
from orderlens.sources.tables import SalesTables

LINE_COLUMNS = [
    ("order_id", "bigint"),
    ("product_id", "bigint"),
    ("unit_price", "decimal(19,4)"),
    ("quantity", "int"),
    ("discount", "decimal(4,3)"),
    ("loaded_at", "timestamp_ntz"),
]

# Line rules in the order they are checked; a line reports the first it breaks.
LINE_RULES = [
    "missing_product",
    "unknown_product",
    "unknown_order",
    "missing_price",
    "negative_price",
    "missing_quantity",
    "bad_quantity",
    "missing_discount",
    "bad_discount",
]


def _known(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def classify_lines(t: SalesTables) -> DataFrame:
    """Every order line with ``reason``: the first rule it breaks, or NULL if valid."""
    lines = t.order_details
    flagged = lines.join(_known(t.products, "product_id", "__known_product"), "product_id", "left").join(
        _known(t.sales_orders, "order_id", "__known_order"), "order_id", "left"
    )
    checks = [
        F.col("product_id").isNull(),
        F.col("__known_product").isNull(),
        F.col("__known_order").isNull(),
        F.col("unit_price").isNull(),
        F.col("unit_price") < 0,
        F.col("quantity").isNull(),
        F.col("quantity") <= 0,
        F.col("discount").isNull(),
        (F.col("discount") < 0) | (F.col("discount") > 1),
    ]
    reason = F.when(checks[0], F.lit(LINE_RULES[0]))
    for check, rule in zip(checks[1:], LINE_RULES[1:]):
        reason = reason.when(check, F.lit(rule))
    return flagged.select(*[c for c, _ in LINE_COLUMNS], reason.alias("reason"))


def rejected_lines(t: SalesTables) -> DataFrame:
    """Order lines that break a rule, each with the first rule it breaks."""
    out = classify_lines(t).where(F.col("reason").isNotNull())
    return typed(out, LINE_COLUMNS + [("reason", "string")])


def validated_lines(t: SalesTables) -> DataFrame:
    """Order lines that pass every rule, with their six columns."""
    return typed(classify_lines(t).where(F.col("reason").isNull()), LINE_COLUMNS)


# Header rules, one output row per (order, broken rule).
HEADER_RULES = ["unknown_employee", "unknown_country", "shipped_before_order"]


def flagged_orders(t: SalesTables) -> DataFrame:
    """Current orders that break a header rule, one row per (order, rule)."""
    employees = t.employees.select("employee_id").distinct().withColumn("__known_employee", F.lit(True))
    countries = t.country_regions.select(F.col("country").alias("ship_country")).distinct().withColumn(
        "__known_country", F.lit(True)
    )
    orders = (
        current_orders(t.sales_orders, ["employee_id", "ship_country", "order_date", "shipped_date"])
        .join(bounded_broadcast(employees), "employee_id", "left")
        .join(bounded_broadcast(countries), "ship_country", "left")
    )
    rules = F.array(
        F.when(F.col("__known_employee").isNull(), F.lit(HEADER_RULES[0])),
        F.when(F.col("__known_country").isNull(), F.lit(HEADER_RULES[1])),
        F.when(F.col("shipped_date") < F.col("order_date"), F.lit(HEADER_RULES[2])),
    )
    out = orders.select("order_id", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))
    return typed(out, [("order_id", "bigint"), ("rule", "string")])


# Integrity checks in output order.
INTEGRITY_CHECKS = [
    "lines_unknown_order",
    "lines_null_product",
    "lines_unknown_product",
    "orders_unknown_employee",
    "orders_unknown_country",
    "orders_without_lines",
    "products_unknown_category",
    "products_unknown_supplier",
]


def _as_rows(one_row: DataFrame, names: list[str]) -> DataFrame:
    return one_row.unpivot([], names, "check_name", "bad_rows")


def referential_integrity_audit(t: SalesTables) -> DataFrame:
    """Rows whose references point nowhere; exactly one row per check.

    Three single-pass aggregations (lines, current orders, products), each a
    conditional count over one join with distinct key sets, unpivoted and
    combined.
    """

    def bad(cond) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")

    lines = t.order_details.select("order_id", "product_id")
    lines = lines.join(_known(t.sales_orders, "order_id", "__known_order"), "order_id", "left").join(
        _known(t.products, "product_id", "__known_product"), "product_id", "left"
    )
    line_counts = lines.agg(
        bad(F.col("__known_order").isNull()).alias("lines_unknown_order"),
        bad(F.col("product_id").isNull()).alias("lines_null_product"),
        bad(F.col("product_id").isNotNull() & F.col("__known_product").isNull()).alias("lines_unknown_product"),
    )

    employees = _known(t.employees, "employee_id", "__known_employee")
    countries = _known(t.country_regions.select(F.col("country").alias("ship_country")), "ship_country", "__known_country")
    with_lines = _known(t.order_details, "order_id", "__has_lines")
    orders = (
        current_orders(t.sales_orders, ["employee_id", "ship_country"])
        .join(bounded_broadcast(employees), "employee_id", "left")
        .join(bounded_broadcast(countries), "ship_country", "left")
        .join(with_lines, "order_id", "left")
    )
    order_counts = orders.agg(
        bad(F.col("employee_id").isNotNull() & F.col("__known_employee").isNull()).alias("orders_unknown_employee"),
        bad(F.col("ship_country").isNotNull() & F.col("__known_country").isNull()).alias("orders_unknown_country"),
        bad(F.col("__has_lines").isNull()).alias("orders_without_lines"),
    )

    categories = _known(t.categories, "category_id", "__known_category")
    suppliers = _known(t.suppliers, "supplier_id", "__known_supplier")
    products = (
        t.products.select("category_id", "supplier_id")
        .join(bounded_broadcast(categories), "category_id", "left")
        .join(bounded_broadcast(suppliers), "supplier_id", "left")
    )
    product_counts = products.agg(
        bad(F.col("category_id").isNotNull() & F.col("__known_category").isNull()).alias("products_unknown_category"),
        bad(F.col("supplier_id").isNotNull() & F.col("__known_supplier").isNull()).alias("products_unknown_supplier"),
    )
    out = (
        _as_rows(line_counts, INTEGRITY_CHECKS[0:3])
        .unionByName(_as_rows(order_counts, INTEGRITY_CHECKS[3:6]))
        .unionByName(_as_rows(product_counts, INTEGRITY_CHECKS[6:8]))
    )
    return typed(out, [("check_name", "string"), ("bad_rows", "bigint")])


def duplicate_line_audit(lines: DataFrame) -> DataFrame:
    """Line values that occur more than once, with copies and distinct load times."""
    out = (
        lines.groupBy(*LINE_GRAIN)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("loaded_at").alias("distinct_loads"))
        .where(F.col("copies") >= 2)
    )
    return typed(out, LINE_COLUMNS[:5] + [("copies", "bigint"), ("distinct_loads", "bigint")])


def late_arrival_report(t: SalesTables, days: int = 7) -> DataFrame:
    """Per order month: joined lines, lines loaded ``days`` or more after the order date, longest delay."""
    orders = current_orders(t.sales_orders, ["order_date"])
    rows = t.order_details.select("order_id", "loaded_at").join(orders, "order_id", "inner")
    delay = F.datediff(F.to_date("loaded_at"), F.col("order_date"))
    out = (
        rows.groupBy(month_text("order_date").alias("ordermonth"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.when(delay >= F.lit(days), F.lit(1)).otherwise(F.lit(0))).alias("late_lines"),
            F.max(delay).alias("max_delay_days"),
        )
        .orderBy("ordermonth")
    )
    return typed(out, [("ordermonth", "string"), ("lines", "bigint"), ("late_lines", "bigint"), ("max_delay_days", "int")])


# DuckDB statements of the jobs above.
ORDER_LINE_REJECTS_SQL = """
SELECT d.*, CASE
  WHEN d.product_id IS NULL THEN 'missing_product'
  WHEN d.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'unknown_product'
  WHEN d.order_id NOT IN (SELECT order_id FROM sales_orders) THEN 'unknown_order'
  WHEN d.unit_price IS NULL THEN 'missing_price'
  WHEN d.unit_price < 0 THEN 'negative_price'
  WHEN d.quantity IS NULL THEN 'missing_quantity'
  WHEN d.quantity <= 0 THEN 'bad_quantity'
  WHEN d.discount IS NULL THEN 'missing_discount'
  WHEN d.discount < 0 OR d.discount > 1 THEN 'bad_discount' END AS reason
FROM order_details d
"""

ORDER_LINE_VALIDATION_SQL = "SELECT * FROM (" + ORDER_LINE_REJECTS_SQL + ") WHERE reason IS NOT NULL"

ORDER_HEADER_VALIDATION_SQL = "WITH current_orders AS (" + CURRENT_ORDERS_SQL + """)
SELECT order_id, 'unknown_employee' AS rule FROM current_orders
WHERE employee_id IS NULL OR employee_id NOT IN (SELECT employee_id FROM employees)
UNION ALL
SELECT order_id, 'unknown_country' FROM current_orders
WHERE ship_country IS NULL OR ship_country NOT IN (SELECT country FROM country_regions)
UNION ALL
SELECT order_id, 'shipped_before_order' FROM current_orders WHERE shipped_date < order_date
"""

REFERENTIAL_INTEGRITY_AUDIT_SQL = "WITH current_orders AS (" + CURRENT_ORDERS_SQL + """)
SELECT 'lines_unknown_order' AS check_name,
       (SELECT count(*) FROM order_details WHERE order_id NOT IN (SELECT order_id FROM sales_orders)) AS bad_rows
UNION ALL SELECT 'lines_null_product', (SELECT count(*) FROM order_details WHERE product_id IS NULL)
UNION ALL SELECT 'lines_unknown_product', (SELECT count(*) FROM order_details
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products))
UNION ALL SELECT 'orders_unknown_employee', (SELECT count(*) FROM current_orders
  WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees))
UNION ALL SELECT 'orders_unknown_country', (SELECT count(*) FROM current_orders
  WHERE ship_country IS NOT NULL AND ship_country NOT IN (SELECT country FROM country_regions))
UNION ALL SELECT 'orders_without_lines', (SELECT count(*) FROM current_orders o
  WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.order_id = o.order_id))
UNION ALL SELECT 'products_unknown_category', (SELECT count(*) FROM products
  WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories))
UNION ALL SELECT 'products_unknown_supplier', (SELECT count(*) FROM products
  WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers))
"""

DUPLICATE_LINE_AUDIT_SQL = """
SELECT order_id, product_id, unit_price, quantity, discount, count(*) AS copies, count(DISTINCT loaded_at) AS distinct_loads
FROM order_details GROUP BY ALL HAVING count(*) >= 2
"""

LATE_ARRIVAL_REPORT_SQL = "WITH current_orders AS (" + CURRENT_ORDERS_SQL + """)
SELECT strftime(o.order_date, '%Y-%m') AS ordermonth, count(*) AS lines,
       CAST(sum(CASE WHEN CAST(d.loaded_at AS DATE) - o.order_date >= 7 THEN 1 ELSE 0 END) AS BIGINT) AS late_lines,
       max(CAST(d.loaded_at AS DATE) - o.order_date) AS max_delay_days
FROM order_details d JOIN current_orders o ON d.order_id = o.order_id
GROUP BY 1 ORDER BY 1
"""
