"""Product rankings, shares, pivots and catalog checks.

Some reports identify a product by name (several ids may share one), others
by id; each function says which.  Ties are broken on the name or id, NULL last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import gross_value, net_value, ratio, relative_change, truncate_to_long
from orderlens.operators.lookup import bounded_broadcast
from orderlens.operators.periods import anchored, months_back_cutoff, relative_period_pivot, since
from orderlens.operators.ranking import top_n, top_n_per_group
from orderlens.operators.shares import share_of_total
from orderlens.plans.common import asc, desc, typed
from orderlens.plans.fact import FACT_WITH_SQL
from orderlens.sources.tables import SalesTables

TRAILING_MONTHS = 13


def top_products_by_revenue(fact: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` (product name, category) groups with the highest revenue."""
    grouped = fact.groupBy("product_name", "category_name").agg(F.sum("revenue").alias("total_revenue"))
    best = top_n(grouped, [desc("total_revenue"), asc("product_name"), asc("category_name")], n)
    out = best.select(F.col("category_name").alias("category"), "product_name", "total_revenue")
    return typed(out, [("category", "string"), ("product_name", "string"), ("total_revenue", "decimal(38,4)")])


def top_products_per_category(fact: DataFrame, n: int = 2) -> DataFrame:
    """In each category the ``n`` product names with the highest revenue, with fact rows."""
    grouped = fact.groupBy("category_name", "product_name").agg(
        F.count(F.lit(1)).alias("number_of_order"), F.sum("revenue").alias("total_revenue")
    )
    best = top_n_per_group(grouped, ["category_name"], [desc("total_revenue"), asc("product_name")], n)
    return typed(
        best,
        [("category_name", "string"), ("product_name", "string"), ("number_of_order", "bigint"), ("total_revenue", "decimal(38,4)")],
    )


def recent_top_products_per_category(fact: DataFrame, n: int = 3, months: int = 6, as_of=None) -> DataFrame:
    """Top ``n`` product names per category over orders since the latest order date minus ``months``."""
    fact, anchor = anchored(fact, as_of=as_of)
    cutoff = months_back_cutoff(anchor, months)
    grouped = (
        fact.where(since("order_date", cutoff))
        .groupBy("category_name", "product_name")
        .agg(F.sum("revenue").alias("total_revenue"))
    )
    best = top_n_per_group(grouped, ["category_name"], [desc("total_revenue"), asc("product_name")], n)
    return typed(best, [("category_name", "string"), ("product_name", "string"), ("total_revenue", "decimal(38,4)")])


PRODUCT_MEASURE_COLUMNS = [
    ("prod_id", "bigint"),
    ("prod_name", "string"),
    ("cat_name", "string"),
    ("revenue", "decimal(38,4)"),
    ("profit", "bigint"),
    ("avg_order_value", "double"),
    ("avg_selling_price", "double"),
]


def product_measures(fact: DataFrame) -> DataFrame:
    """Per (product id, name, category): gross sales, profit truncated once, AOV and ASP."""
    grouped = fact.groupBy("product_id", "product_name", "category_name").agg(
        F.sum(gross_value("price", "quantity")).alias("revenue"),
        F.sum(net_value("price", "quantity", "discount")).alias("net"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("units"),
    )
    return grouped.select(
        F.col("product_id").alias("prod_id"),
        F.col("product_name").alias("prod_name"),
        F.col("category_name").alias("cat_name"),
        "revenue",
        truncate_to_long("net").alias("profit"),
        ratio("revenue", "orders").alias("avg_order_value"),
        ratio("revenue", "units").alias("avg_selling_price"),
    )


def top_products_by_profit(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest profit after discount."""
    best = top_n(product_measures(fact), [desc("profit"), asc("prod_id")], n)
    return typed(best, PRODUCT_MEASURE_COLUMNS)


def top_products_by_selling_price(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest average selling price."""
    best = top_n(product_measures(fact), [desc("avg_selling_price"), asc("prod_id")], n)
    return typed(best, PRODUCT_MEASURE_COLUMNS)


def _month_columns(prefix: str = "month_ago_", months: int = TRAILING_MONTHS):
    return [(f"{prefix}{k}", "decimal(38,4)") for k in range(1, months + 1)]


def product_trailing_months(fact: DataFrame, months: int = TRAILING_MONTHS, as_of=None) -> DataFrame:
    """Per product id and name: all-time revenue and revenue in each of the ``months`` months
    before the month of the latest order (the anchor is taken before filtering)."""
    fact, anchor = anchored(fact, as_of=as_of)
    fact = fact.withColumn("__anchor", anchor)
    zero = F.lit(0).cast("decimal(38,4)")
    pivots = relative_period_pivot(
        F.col("order_date"), F.col("revenue"), F.col("__anchor"), range(1, months + 1), "month", "month_ago_{k}",
        zero_when_empty=False, zero=zero,
    )
    grouped = (
        fact.where(F.col("product_id").isNotNull())
        .groupBy("product_id", "product_name")
        .agg(F.sum("revenue").alias("total_revenue"), *pivots)
        .orderBy(desc("total_revenue"))
    )
    return typed(grouped, [("product_name", "string"), ("total_revenue", "decimal(38,4)"), *_month_columns(months=months)])


def category_trailing_months(fact: DataFrame, months: int = TRAILING_MONTHS, as_of=None) -> DataFrame:
    """Per category: all-time revenue and revenue in each of the ``months`` months before the
    latest order's month, 0 when the category has no valued row in a month."""
    fact, anchor = anchored(fact, as_of=as_of)
    fact = fact.withColumn("__anchor", anchor)
    zero = F.lit(0).cast("decimal(38,4)")
    pivots = relative_period_pivot(
        F.col("order_date"), F.col("revenue"), F.col("__anchor"), range(1, months + 1), "month", "month_ago_{k}",
        zero_when_empty=True, zero=zero,
    )
    grouped = (
        fact.groupBy("category_name")
        .agg(F.sum("revenue").alias("total_revenue"), *pivots)
        .orderBy(desc("total_revenue"))
    )
    return typed(grouped, [("category_name", "string"), ("total_revenue", "decimal(38,4)"), *_month_columns(months=months)])


def product_share_of_category(fact: DataFrame) -> DataFrame:
    """Each (category, product id, name) group's revenue and share of its category."""
    grouped = fact.groupBy("category_name", "product_id", "product_name").agg(F.sum("revenue").alias("total_revenue"))
    out = share_of_total(grouped, "total_revenue", ["category_name"], total_name="category_revenue", share_name="share")
    return typed(
        out,
        [
            ("category_name", "string"),
            ("product_id", "bigint"),
            ("product_name", "string"),
            ("total_revenue", "decimal(38,4)"),
            ("category_revenue", "decimal(38,4)"),
            ("share", "double"),
        ],
    )


def top_products_per_region(fact: DataFrame, n: int = 3) -> DataFrame:
    """In each raw region (NULL is one) the ``n`` products with the highest revenue."""
    grouped = (
        fact.where(F.col("product_id").isNotNull())
        .groupBy("region", "product_id", "product_name")
        .agg(F.sum("revenue").alias("total_revenue"))
    )
    best = top_n_per_group(grouped, ["region"], [desc("total_revenue"), asc("product_id")], n)
    return typed(
        best, [("region", "string"), ("product_id", "bigint"), ("product_name", "string"), ("total_revenue", "decimal(38,4)")]
    )


def unsold_products(t: SalesTables) -> DataFrame:
    """Catalog products whose id appears on no order line (of any order)."""
    sold = t.order_details.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    categories = t.categories.select("category_id", "category_name")
    out = (
        t.products.join(sold, "product_id", "left_anti")
        .join(bounded_broadcast(categories), "category_id", "left")
        .select("product_id", "product_name", "category_name", "discontinued")
    )
    return typed(
        out, [("product_id", "bigint"), ("product_name", "string"), ("category_name", "string"), ("discontinued", "boolean")]
    )


def product_year_over_year(fact: DataFrame, as_of=None) -> DataFrame:
    """Per product: revenue in the latest order year Y and in Y-1 and Y-2 (0 when absent)."""
    fact, anchor = anchored(fact, as_of=as_of)
    fact = fact.withColumn("__anchor", anchor)
    zero = F.lit(0).cast("decimal(38,4)")
    pivots = relative_period_pivot(
        F.col("order_date"), F.col("revenue"), F.col("__anchor"), (0, 1, 2), "year", "rev_year_{k}", zero_when_empty=True, zero=zero
    )
    grouped = fact.where(F.col("product_id").isNotNull()).groupBy("product_id", "product_name").agg(*pivots)
    out = grouped.withColumn("change_1", relative_change("rev_year_0", "rev_year_1"))
    return typed(
        out,
        [
            ("product_id", "bigint"),
            ("product_name", "string"),
            ("rev_year_0", "decimal(38,4)"),
            ("rev_year_1", "decimal(38,4)"),
            ("rev_year_2", "decimal(38,4)"),
            ("change_1", "double"),
        ],
    )


# DuckDB statements of the reports above.
TOP_PRODUCTS_BY_REVENUE_SQL = FACT_WITH_SQL + """
SELECT category_name AS category, product_name, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue
FROM sales_fact GROUP BY product_name, category_name
ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS LAST, category_name ASC NULLS LAST LIMIT 5
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = FACT_WITH_SQL + """
, g AS (
  SELECT category_name, product_name, count(*) AS number_of_order, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue
  FROM sales_fact GROUP BY category_name, product_name
)
SELECT * FROM g
QUALIFY row_number() OVER (PARTITION BY category_name ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS LAST) <= 2
"""

RECENT_TOP_PRODUCTS_PER_CATEGORY_SQL = FACT_WITH_SQL + """
, g AS (
  SELECT category_name, product_name, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue
  FROM sales_fact
  WHERE order_date >= CAST((SELECT max(order_date) FROM sales_fact) - INTERVAL 6 MONTH AS DATE)
  GROUP BY category_name, product_name
)
SELECT * FROM g
QUALIFY row_number() OVER (PARTITION BY category_name ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS LAST) <= 3
"""

_PRODUCT_MEASURES_SQL = """
, g AS (
  SELECT product_id AS prod_id, product_name AS prod_name, category_name AS cat_name,
         CAST(sum(price * quantity) AS DECIMAL(38,4)) AS revenue,
         CAST(trunc(sum(price * quantity * (1 - discount))) AS BIGINT) AS profit,
         CAST(sum(price * quantity) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS avg_order_value,
         CAST(sum(price * quantity) AS DOUBLE) / nullif(CAST(sum(quantity) AS DOUBLE), 0) AS avg_selling_price
  FROM sales_fact GROUP BY product_id, product_name, category_name
)
"""

TOP_PRODUCTS_BY_PROFIT_SQL = FACT_WITH_SQL + _PRODUCT_MEASURES_SQL + """
SELECT * FROM g ORDER BY profit DESC NULLS LAST, prod_id ASC NULLS LAST LIMIT 10
"""

TOP_PRODUCTS_BY_SELLING_PRICE_SQL = FACT_WITH_SQL + _PRODUCT_MEASURES_SQL + """
SELECT * FROM g ORDER BY avg_selling_price DESC NULLS LAST, prod_id ASC NULLS LAST LIMIT 10
"""

_MONTH_TERM_SQL = (
    "order_date >= CAST(date_trunc('month', (SELECT max(order_date) FROM sales_fact)) - INTERVAL {k} MONTH AS DATE) "
    "AND order_date < CAST(date_trunc('month', (SELECT max(order_date) FROM sales_fact)) - INTERVAL {k1} MONTH AS DATE)"
)

PRODUCT_TRAILING_MONTHS_SQL = FACT_WITH_SQL + "SELECT product_name, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue" + "".join(
    f",\n CAST(sum(CASE WHEN {_MONTH_TERM_SQL.format(k=k, k1=k - 1)} THEN revenue ELSE 0 END) AS DECIMAL(38,4)) AS month_ago_{k}"
    for k in range(1, TRAILING_MONTHS + 1)
) + "\nFROM sales_fact WHERE product_id IS NOT NULL GROUP BY product_id, product_name ORDER BY total_revenue DESC NULLS LAST"

CATEGORY_TRAILING_MONTHS_SQL = FACT_WITH_SQL + "SELECT category_name, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue" + "".join(
    f",\n CAST(coalesce(sum(CASE WHEN {_MONTH_TERM_SQL.format(k=k, k1=k - 1)} THEN revenue END), 0) AS DECIMAL(38,4)) AS month_ago_{k}"
    for k in range(1, TRAILING_MONTHS + 1)
) + "\nFROM sales_fact GROUP BY category_name ORDER BY total_revenue DESC NULLS LAST"

PRODUCT_SHARE_OF_CATEGORY_SQL = FACT_WITH_SQL + """
, g AS (
  SELECT category_name, product_id, product_name, sum(revenue) AS total_revenue
  FROM sales_fact GROUP BY category_name, product_id, product_name
), t AS (SELECT *, sum(total_revenue) OVER (PARTITION BY category_name) AS category_revenue FROM g)
SELECT category_name, product_id, product_name, CAST(total_revenue AS DECIMAL(38,4)) AS total_revenue,
       CAST(category_revenue AS DECIMAL(38,4)) AS category_revenue,
       CAST(total_revenue AS DOUBLE) / nullif(CAST(category_revenue AS DOUBLE), 0) AS share
FROM t
"""

TOP_PRODUCTS_PER_REGION_SQL = FACT_WITH_SQL + """
, g AS (
  SELECT region, product_id, product_name, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue
  FROM sales_fact WHERE product_id IS NOT NULL GROUP BY region, product_id, product_name
)
SELECT * FROM g
QUALIFY row_number() OVER (PARTITION BY region ORDER BY total_revenue DESC NULLS LAST, product_id) <= 3
"""

UNSOLD_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, c.category_name, p.discontinued
FROM products p LEFT JOIN categories c ON p.category_id = c.category_id
WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.product_id = p.product_id)
"""

PRODUCT_YEAR_OVER_YEAR_SQL = FACT_WITH_SQL + """
, g AS (
  SELECT product_id, product_name,
    CAST(coalesce(sum(CASE WHEN year = (SELECT max(year) FROM sales_fact) THEN revenue END), 0) AS DECIMAL(38,4)) AS rev_year_0,
    CAST(coalesce(sum(CASE WHEN year = (SELECT max(year) FROM sales_fact) - 1 THEN revenue END), 0) AS DECIMAL(38,4)) AS rev_year_1,
    CAST(coalesce(sum(CASE WHEN year = (SELECT max(year) FROM sales_fact) - 2 THEN revenue END), 0) AS DECIMAL(38,4)) AS rev_year_2
  FROM sales_fact WHERE product_id IS NOT NULL GROUP BY product_id, product_name
)
SELECT *, (CAST(rev_year_0 AS DOUBLE) - CAST(rev_year_1 AS DOUBLE)) / nullif(CAST(rev_year_1 AS DOUBLE), 0) AS change_1 FROM g
"""


def price_realization_by_category(fact: DataFrame, t: SalesTables) -> DataFrame:
    """Per category: sales at the unit prices charged against the same units at list price.

    ``realization`` = charged value / list value as a double (NULL for a NULL
    or zero list value); below 1 means goods sold under their list price
    before any line discount.  Only fact rows of catalog products with a
    price and quantity count.  The catalog is looked up behind a size check.
    """
    catalog = t.products.select("product_id", "list_price")
    # A fact row stands for all equal lines of an order.
    single = gross_value("price", "quantity")
    copies = F.when(single != 0, F.round(F.col("revenue") / single)).otherwise(F.lit(1)).cast("bigint")
    rows = (
        fact.where(F.col("product_id").isNotNull() & F.col("price").isNotNull() & F.col("quantity").isNotNull())
        .join(bounded_broadcast(catalog, 200_000), "product_id", "inner")
    )
    out = (
        rows.groupBy("category_name")
        .agg(
            F.sum("revenue").alias("charged_value"),
            F.sum(gross_value("list_price", "quantity") * copies).alias("list_value"),
        )
        .withColumn("realization", ratio("charged_value", "list_value"))
        .orderBy(F.col("realization").asc_nulls_last(), asc("category_name"))
    )
    return typed(
        out, [("category_name", "string"), ("charged_value", "decimal(38,4)"), ("list_value", "decimal(38,4)"), ("realization", "double")]
    )


def discontinued_product_sales(fact: DataFrame, t: SalesTables, months: int = 6, as_of=None) -> DataFrame:
    """Discontinued catalog products still sold since the latest order date minus ``months``.

    One row per discontinued product with at least one fact row in the
    window: its revenue, distinct orders and last order date there.
    """
    fact, anchor = anchored(fact, as_of=as_of)
    cutoff = months_back_cutoff(anchor, months)
    discontinued = t.products.where(F.col("discontinued")).select("product_id")
    out = (
        fact.where(since("order_date", cutoff))
        .join(bounded_broadcast(discontinued, 200_000), "product_id", "left_semi")
        .groupBy("product_id", "product_name")
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.count_distinct("order_id").alias("total_orders"),
            F.max("order_date").alias("last_order_date"),
        )
        .orderBy(desc("total_revenue"), asc("product_id"))
    )
    return typed(
        out,
        [("product_id", "bigint"), ("product_name", "string"), ("total_revenue", "decimal(38,4)"), ("total_orders", "bigint"), ("last_order_date", "date")],
    )


PRICE_REALIZATION_BY_CATEGORY_SQL = FACT_WITH_SQL + """
SELECT f.category_name, CAST(sum(f.revenue) AS DECIMAL(38,4)) AS charged_value,
       CAST(sum(p.list_price * f.quantity * CASE WHEN f.price * f.quantity <> 0 THEN CAST(round(f.revenue / (f.price * f.quantity)) AS BIGINT) ELSE 1 END) AS DECIMAL(38,4)) AS list_value,
       CAST(charged_value AS DOUBLE) / nullif(CAST(list_value AS DOUBLE), 0) AS realization
FROM sales_fact f JOIN products p ON f.product_id = p.product_id
WHERE f.price IS NOT NULL AND f.quantity IS NOT NULL
GROUP BY f.category_name ORDER BY realization ASC NULLS LAST, f.category_name ASC NULLS LAST
"""

DISCONTINUED_PRODUCT_SALES_SQL = FACT_WITH_SQL + """
SELECT f.product_id, f.product_name, CAST(sum(f.revenue) AS DECIMAL(38,4)) AS total_revenue,
       count(DISTINCT f.order_id) AS total_orders, max(f.order_date) AS last_order_date
FROM sales_fact f
WHERE f.order_date >= CAST((SELECT max(order_date) FROM sales_fact) - INTERVAL 6 MONTH AS DATE)
  AND f.product_id IN (SELECT product_id FROM products WHERE discontinued)
GROUP BY f.product_id, f.product_name ORDER BY total_revenue DESC NULLS LAST, f.product_id
"""
