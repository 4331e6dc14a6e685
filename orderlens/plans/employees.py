"""Salesperson rankings, shares, KPIs and trends over the sales fact.

Salespeople are identified by (employees_id, full_name_emp); orders with an
unknown salesperson share the group (NULL, " ").  Rankings use a complete
ordering (measure, then the smaller id with NULL last), so results at the cut
are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import days_between, gross_value, month_text, ratio, round_half_away
from orderlens.operators.durations import duration_stats
from orderlens.operators.lookup import bounded_broadcast
from orderlens.operators.periods import anchored, period_over_period
from orderlens.operators.ranking import top_n, top_n_per_group
from orderlens.operators.shares import share_of_total
from orderlens.plans.common import asc, desc, typed
from orderlens.plans.fact import FACT_WITH_SQL
from orderlens.sources.tables import SalesTables

EMPLOYEE = ["employees_id", "full_name_emp"]


def top_employees_by_revenue(fact: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` salespeople with the highest revenue, with orders and average order value."""
    grouped = fact.groupBy(*EMPLOYEE).agg(
        F.sum("revenue").alias("total_revenue"),
        F.count_distinct("order_id").alias("total_order"),
        F.sum(gross_value("price", "quantity")).alias("gross"),
    )
    best = top_n(grouped, [desc("total_revenue"), asc("employees_id")], n)
    out = best.select(
        F.col("employees_id").alias("id"),
        F.col("full_name_emp").alias("name"),
        "total_revenue",
        "total_order",
        ratio("gross", "total_order").alias("average_order_value"),
    )
    return typed(
        out,
        [("id", "bigint"), ("name", "string"), ("total_revenue", "decimal(38,4)"), ("total_order", "bigint"), ("average_order_value", "double")],
    )


def _employee_category_revenue(fact: DataFrame) -> DataFrame:
    return fact.groupBy(*EMPLOYEE, "category_name").agg(F.sum("revenue").alias("total_revenue"))


def top_employees_per_category(fact: DataFrame, n: int = 3) -> DataFrame:
    """In each category the ``n`` salespeople with the highest revenue, by name."""
    best = top_n_per_group(
        _employee_category_revenue(fact), ["category_name"], [desc("total_revenue"), asc("employees_id")], n
    )
    out = best.select(F.col("full_name_emp").alias("full_name"), "category_name", "total_revenue").orderBy(
        F.col("full_name").asc()
    )
    return typed(out, [("full_name", "string"), ("category_name", "string"), ("total_revenue", "decimal(38,4)")])


def employee_share_of_category(fact: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` salespeople per category with the category total (before the cut) and their share."""
    grouped = share_of_total(
        _employee_category_revenue(fact), "total_revenue", ["category_name"], total_name="total_cat_rev", share_name=None
    )
    best = top_n_per_group(grouped, ["category_name"], [desc("total_revenue"), asc("employees_id")], n)
    share = F.try_divide(F.lit(100.0) * F.col("total_revenue").cast("double"), F.col("total_cat_rev").cast("double"))
    out = best.select(
        F.col("full_name_emp").alias("full_name"),
        "total_cat_rev",
        "category_name",
        "total_revenue",
        share.alias("revenue_ratio"),
    ).orderBy(F.col("category_name").desc())
    return typed(
        out,
        [
            ("full_name", "string"),
            ("total_cat_rev", "decimal(38,4)"),
            ("category_name", "string"),
            ("total_revenue", "decimal(38,4)"),
            ("revenue_ratio", "double"),
        ],
    )


def top_employees_by_orders_per_category(fact: DataFrame, n: int = 3) -> DataFrame:
    """In each category the ``n`` salespeople with the most distinct orders."""
    grouped = fact.groupBy(*EMPLOYEE, "category_name").agg(F.count_distinct("order_id").alias("total_order"))
    best = top_n_per_group(grouped, ["category_name"], [desc("total_order"), asc("employees_id")], n)
    out = best.select(
        F.col("employees_id").alias("id"),
        F.col("full_name_emp").alias("full_name"),
        "total_order",
        "category_name",
    )
    return typed(out, [("id", "bigint"), ("full_name", "string"), ("total_order", "bigint"), ("category_name", "string")])


def _rounded_ratio(numerator: str, denominator: str, kind: str, scale: int = 1):
    """numerator x scale / denominator to 2 places, rounded once, half away from zero; NULL for a zero divisor.

    The quotient of whole numbers needs no intermediate rounding.  A value
    that ``kind`` cannot hold is an error.
    """
    size = lambda c: F.abs(F.col(c)).cast("decimal(30,4)")
    double = size(denominator) * F.lit(2)
    hundredths = F.floor(F.call_function("div", size(numerator) * F.lit(200 * scale) + size(denominator), F.nullif(double, F.lit(0))))
    sign = F.when((F.col(numerator) < 0) != (F.col(denominator) < 0), F.lit(-1)).otherwise(F.lit(1))
    value = (hundredths * sign).cast("decimal(20,0)") / F.lit(100)
    fits = value.try_cast(kind)
    return F.when(value.isNotNull() & fits.isNull(), F.raise_error(F.lit(f"a ratio does not fit {kind}")).cast(kind)).otherwise(fits)


def employee_category_mix(fact: DataFrame) -> DataFrame:
    """Each salesperson's gross sales per category, their total and the fraction (2 places)."""
    grouped = fact.groupBy(*EMPLOYEE, "category_name").agg(F.sum(gross_value("price", "quantity")).alias("g"))
    with_total = share_of_total(grouped, "g", ["employees_id"], total_name="t", share_name=None)
    out = with_total.select(
        F.col("employees_id").alias("emp_id"),
        F.col("full_name_emp").alias("name"),
        F.col("category_name").alias("cat"),
        F.col("g").cast("bigint").alias("profit_cat"),
        F.col("t").cast("bigint").alias("profit_all"),
        _rounded_ratio("g", "t", "decimal(5,2)").alias("profit_ratio"),
    ).orderBy(F.col("emp_id").asc(), desc("profit_ratio"))
    return typed(
        out,
        [
            ("emp_id", "bigint"),
            ("name", "string"),
            ("cat", "string"),
            ("profit_cat", "bigint"),
            ("profit_all", "bigint"),
            ("profit_ratio", "decimal(5,2)"),
        ],
    )


def employee_category_profit_mix(fact: DataFrame) -> DataFrame:
    """Each salesperson's profit per category, their total profit and the percentage."""
    grouped = fact.groupBy(*EMPLOYEE, "category_name").agg(F.sum("profit").alias("profit_cat"))
    with_total = share_of_total(grouped, "profit_cat", ["employees_id"], total_name="profit_all", share_name=None)
    out = with_total.select(
        F.col("employees_id").alias("emp_id"),
        F.col("full_name_emp").alias("name"),
        F.col("category_name").alias("cat"),
        "profit_cat",
        "profit_all",
        _rounded_ratio("profit_cat", "profit_all", "decimal(7,2)", 100).alias("profit_ratio"),
    ).orderBy(F.col("emp_id").asc(), desc("profit_ratio"))
    return typed(
        out,
        [
            ("emp_id", "bigint"),
            ("name", "string"),
            ("cat", "string"),
            ("profit_cat", "bigint"),
            ("profit_all", "bigint"),
            ("profit_ratio", "decimal(7,2)"),
        ],
    )


KPI_COLUMNS = [
    ("emp_name", "string"),
    ("total_rev", "double"),
    ("rev_curr_year", "decimal(38,4)"),
    ("rev_1yr_ago", "decimal(38,4)"),
    ("rev_2yr_ago", "decimal(38,4)"),
    ("curr_yr_ratio", "double"),
    ("ratio_1yr_ago", "double"),
    ("ratio_2yr_ago", "double"),
]


def _kpi(fact: DataFrame, limit_current_year: bool, own_divisors: bool, as_of=None) -> DataFrame:
    # Years before the anchor year; the anchor is projected once per row so
    # the aggregate itself stays deterministic.
    fact, anchor = anchored(fact, as_of=as_of)
    aged = fact.withColumn("__age", F.year(anchor) - F.col("year"))
    shipped = F.col("shipped_date").isNotNull()
    zero = F.lit(0).cast("decimal(38,4)")

    def cond_sum(cond, name):
        return F.sum(F.when(cond, F.col("revenue")).otherwise(zero)).alias(name)

    grouped = aged.groupBy(*EMPLOYEE).agg(
        cond_sum(shipped, "all_years"),
        cond_sum(shipped & (F.col("__age") == 0), "year_0"),
        cond_sum(shipped & (F.col("__age") == 1), "year_1"),
        cond_sum(shipped & (F.col("__age") == 2), "year_2"),
    )
    current = "year_0" if limit_current_year else "all_years"
    totals = grouped.agg(
        F.struct(
            F.sum(current).alias("cur"),
            F.sum("year_1").alias("y1"),
            F.sum("year_2").alias("y2"),
        )
    ).scalar()
    num1 = "year_1" if own_divisors else current
    num2 = "year_2" if own_divisors else current
    out = grouped.select(
        F.col("full_name_emp").alias("emp_name"),
        F.coalesce(F.col("all_years").cast("double"), F.lit(0.0)).alias("total_rev"),
        F.col(current).alias("rev_curr_year"),
        F.col("year_1").alias("rev_1yr_ago"),
        F.col("year_2").alias("rev_2yr_ago"),
        ratio(F.col(current), totals["cur"]).alias("curr_yr_ratio"),
        ratio(F.col(num1), totals["y1"]).alias("ratio_1yr_ago"),
        ratio(F.col(num2), totals["y2"]).alias("ratio_2yr_ago"),
    ).orderBy(desc("total_rev"))
    return typed(out, KPI_COLUMNS)


def employee_kpi(fact: DataFrame, as_of=None) -> DataFrame:
    """Salesperson KPI: shipped revenue over all years and for Y-1 and Y-2.

    Y is the latest order year (or the year of ``as_of``).  All three ratios
    divide the all-years value by the company totals of all years, Y-1 and
    Y-2 respectively.
    """
    return _kpi(fact, limit_current_year=False, own_divisors=False, as_of=as_of)


def employee_kpi_by_year(fact: DataFrame, as_of=None) -> DataFrame:
    """Salesperson KPI with the current column limited to Y and each ratio over its own year."""
    return _kpi(fact, limit_current_year=True, own_divisors=True, as_of=as_of)


def employee_quarterly_kpi(fact: DataFrame, as_of=None) -> DataFrame:
    """Salesperson KPI: shipped revenue overall, in the latest order's quarter and in each of the two before it.

    Each quarter's ratio divides by the company total of that quarter.
    """
    fact, anchor = anchored(fact, as_of=as_of)
    quarters = lambda date: F.year(date) * 4 + F.quarter(date)
    aged = fact.withColumn("__age", quarters(anchor) - quarters("order_date"))
    shipped = F.col("shipped_date").isNotNull()
    names = ["curr_quarter", "1q_ago", "2q_ago"]
    condition_sum = lambda cond: F.sum(F.when(cond, F.col("revenue")).otherwise(F.lit(0).cast("decimal(38,4)")))
    grouped = aged.groupBy(*EMPLOYEE).agg(
        condition_sum(shipped).alias("total"), *(condition_sum(shipped & (F.col("__age") == i)).alias(f"rev_{n}") for i, n in enumerate(names))
    )
    totals = grouped.agg(F.struct(*(F.sum(f"rev_{n}").alias(n) for n in names))).scalar()
    share = {n: ratio(f"rev_{n}", totals[n]) for n in names}
    out = grouped.select(
        F.col("employees_id").alias("emp_id"),
        F.col("full_name_emp").alias("emp_name"),
        F.coalesce(F.col("total").cast("double"), F.lit(0.0)).alias("total_rev"),
        *(f"rev_{n}" for n in names),
        share["curr_quarter"].alias("curr_quarter_ratio"),
        share["1q_ago"].alias("ratio_1q_ago"),
        share["2q_ago"].alias("ratio_2q_ago"),
    ).orderBy(desc("total_rev"))
    money = [(f"rev_{n}", "decimal(38,4)") for n in names]
    ratios = [(c, "double") for c in ("curr_quarter_ratio", "ratio_1q_ago", "ratio_2q_ago")]
    return typed(out, [("emp_id", "bigint"), ("emp_name", "string"), ("total_rev", "double"), *money, *ratios])


EMPLOYEE_QUARTERLY_KPI_SQL = FACT_WITH_SQL + """
, a AS (SELECT *, year(order_date) * 4 + quarter(order_date) AS q FROM sales_fact),
g AS (
  SELECT employees_id, full_name_emp,
         sum(CASE WHEN shipped_date IS NOT NULL THEN revenue ELSE 0 END) AS total,
         sum(CASE WHEN shipped_date IS NOT NULL AND q = (SELECT max(q) FROM a) THEN revenue ELSE 0 END) AS q0,
         sum(CASE WHEN shipped_date IS NOT NULL AND q = (SELECT max(q) FROM a) - 1 THEN revenue ELSE 0 END) AS q1,
         sum(CASE WHEN shipped_date IS NOT NULL AND q = (SELECT max(q) FROM a) - 2 THEN revenue ELSE 0 END) AS q2
  FROM a GROUP BY ALL
)
SELECT employees_id AS emp_id, full_name_emp AS emp_name, coalesce(CAST(total AS DOUBLE), 0) AS total_rev,
       CAST(q0 AS DECIMAL(38,4)) AS rev_curr_quarter, CAST(q1 AS DECIMAL(38,4)) AS rev_1q_ago, CAST(q2 AS DECIMAL(38,4)) AS rev_2q_ago,
       CAST(q0 AS DOUBLE) / nullif((SELECT CAST(sum(q0) AS DOUBLE) FROM g), 0) AS curr_quarter_ratio,
       CAST(q1 AS DOUBLE) / nullif((SELECT CAST(sum(q1) AS DOUBLE) FROM g), 0) AS ratio_1q_ago,
       CAST(q2 AS DOUBLE) / nullif((SELECT CAST(sum(q2) AS DOUBLE) FROM g), 0) AS ratio_2q_ago
FROM g ORDER BY total_rev DESC
"""


def employee_shipping_times(fact: DataFrame) -> DataFrame:
    """Fastest, average (truncated) and slowest days to ship per salesperson, per fact row."""
    out = fact.groupBy(*EMPLOYEE).agg(
        F.count_distinct("order_id").alias("total_orders"),
        *duration_stats(days_between("order_date", "shipped_date")),
    )
    return typed(
        out,
        [
            ("employees_id", "bigint"),
            ("full_name_emp", "string"),
            ("total_orders", "bigint"),
            ("min_days", "int"),
            ("avg_days", "int"),
            ("max_days", "int"),
        ],
    )


def employee_monthly_revenue_trend(fact: DataFrame) -> DataFrame:
    """Per salesperson and month: revenue and change against their previous month with sales."""
    monthly = fact.groupBy("employees_id", month_text("order_date").alias("ordermonth")).agg(
        F.sum("revenue").cast("double").alias("cur_rev")
    )
    out = period_over_period(
        monthly,
        "ordermonth",
        "cur_rev",
        lags=(1,),
        keys=["employees_id"],
        prev_name="prev_rev",
        change_name="pct_change",
        direction_name="direction",
    )
    return typed(
        out,
        [
            ("employees_id", "bigint"),
            ("ordermonth", "string"),
            ("cur_rev", "double"),
            ("prev_rev", "double"),
            ("pct_change", "double"),
            ("direction", "string"),
        ],
    )


def employee_top_products(fact: DataFrame, n: int = 3) -> DataFrame:
    """For each salesperson the ``n`` products (by id) with the highest revenue."""
    grouped = (
        fact.where(F.col("product_id").isNotNull())
        .groupBy("employees_id", "product_id", "product_name")
        .agg(F.sum("revenue").alias("total_revenue"))
    )
    best = top_n_per_group(grouped, ["employees_id"], [desc("total_revenue"), asc("product_id")], n)
    return typed(
        best,
        [("employees_id", "bigint"), ("product_id", "bigint"), ("product_name", "string"), ("total_revenue", "decimal(38,4)")],
    )


# DuckDB statements of the reports above.
TOP_EMPLOYEES_BY_REVENUE_SQL = FACT_WITH_SQL + """
SELECT employees_id AS id, full_name_emp AS name, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue,
       count(DISTINCT order_id) AS total_order,
       CAST(sum(price * quantity) AS DOUBLE) / count(DISTINCT order_id) AS average_order_value
FROM sales_fact GROUP BY employees_id, full_name_emp
ORDER BY total_revenue DESC NULLS LAST, id ASC NULLS LAST LIMIT 5
"""

_EMP_CAT_RANKED_SQL = """
, g AS (
  SELECT employees_id, full_name_emp, category_name, sum(revenue) AS total_revenue
  FROM sales_fact GROUP BY employees_id, full_name_emp, category_name
), r AS (
  SELECT *, sum(total_revenue) OVER (PARTITION BY category_name) AS total_cat_rev,
         row_number() OVER (PARTITION BY category_name
                            ORDER BY total_revenue DESC NULLS LAST, employees_id ASC NULLS LAST) AS rn
  FROM g
)
"""

TOP_EMPLOYEES_PER_CATEGORY_SQL = FACT_WITH_SQL + _EMP_CAT_RANKED_SQL + """
SELECT full_name_emp AS full_name, category_name, CAST(total_revenue AS DECIMAL(38,4)) AS total_revenue
FROM r WHERE rn <= 3 ORDER BY full_name
"""

EMPLOYEE_SHARE_OF_CATEGORY_SQL = FACT_WITH_SQL + _EMP_CAT_RANKED_SQL + """
SELECT full_name_emp AS full_name, CAST(total_cat_rev AS DECIMAL(38,4)) AS total_cat_rev, category_name,
       CAST(total_revenue AS DECIMAL(38,4)) AS total_revenue,
       100.0 * CAST(total_revenue AS DOUBLE) / nullif(CAST(total_cat_rev AS DOUBLE), 0) AS revenue_ratio
FROM r WHERE rn <= 3 ORDER BY category_name DESC NULLS LAST
"""

TOP_EMPLOYEES_BY_ORDERS_PER_CATEGORY_SQL = FACT_WITH_SQL + """
, g AS (
  SELECT employees_id, full_name_emp, category_name, count(DISTINCT order_id) AS total_order
  FROM sales_fact GROUP BY employees_id, full_name_emp, category_name
)
SELECT employees_id AS id, full_name_emp AS full_name, total_order, category_name FROM g
QUALIFY row_number() OVER (PARTITION BY category_name ORDER BY total_order DESC, employees_id ASC NULLS LAST) <= 3
"""

# Exact half-away-from-zero rounding of a ratio of decimals, on 1/10000 units.
_EXACT_ROUND_SQL = """
CAST(sign({num}) * sign({den}) * ((abs(CAST({num} * 10000 AS HUGEINT)) * {scale} * 2 + abs(CAST({den} * 10000 AS HUGEINT)))
     // (2 * abs(CAST({den} * 10000 AS HUGEINT)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))
"""

EMPLOYEE_CATEGORY_MIX_SQL = FACT_WITH_SQL + """
, g AS (
  SELECT employees_id, full_name_emp, category_name, sum(price * quantity) AS g
  FROM sales_fact GROUP BY employees_id, full_name_emp, category_name
), t AS (SELECT *, sum(g) OVER (PARTITION BY employees_id) AS t FROM g)
SELECT employees_id AS emp_id, full_name_emp AS name, category_name AS cat,
       CAST(trunc(g) AS BIGINT) AS profit_cat, CAST(trunc(t) AS BIGINT) AS profit_all,
       CAST(CASE WHEN t <> 0 THEN """ + _EXACT_ROUND_SQL.format(num="g", den="t", scale=100) + """ END AS DECIMAL(5,2)) AS profit_ratio
FROM t ORDER BY emp_id ASC NULLS FIRST, profit_ratio DESC NULLS LAST
"""

EMPLOYEE_CATEGORY_PROFIT_MIX_SQL = FACT_WITH_SQL + """
, g AS (
  SELECT employees_id, full_name_emp, category_name, CAST(sum(profit) AS BIGINT) AS profit_cat
  FROM sales_fact GROUP BY employees_id, full_name_emp, category_name
), t AS (SELECT *, CAST(sum(profit_cat) OVER (PARTITION BY employees_id) AS BIGINT) AS profit_all FROM g)
SELECT employees_id AS emp_id, full_name_emp AS name, category_name AS cat, profit_cat, profit_all,
       CAST(CASE WHEN profit_all <> 0 THEN """ + _EXACT_ROUND_SQL.format(num="profit_cat", den="profit_all", scale=10000) + """ END AS DECIMAL(7,2)) AS profit_ratio
FROM t ORDER BY emp_id ASC NULLS FIRST, profit_ratio DESC NULLS LAST
"""

_KPI_SQL = """
, y AS (SELECT max(year) AS y FROM sales_fact),
g AS (
  SELECT employees_id, full_name_emp,
         sum(CASE WHEN shipped_date IS NOT NULL THEN revenue ELSE 0 END) AS all_years,
         sum(CASE WHEN shipped_date IS NOT NULL AND year = (SELECT y FROM y) THEN revenue ELSE 0 END) AS year_0,
         sum(CASE WHEN shipped_date IS NOT NULL AND year = (SELECT y FROM y) - 1 THEN revenue ELSE 0 END) AS year_1,
         sum(CASE WHEN shipped_date IS NOT NULL AND year = (SELECT y FROM y) - 2 THEN revenue ELSE 0 END) AS year_2
  FROM sales_fact GROUP BY employees_id, full_name_emp
)
SELECT full_name_emp AS emp_name, coalesce(CAST(all_years AS DOUBLE), 0.0) AS total_rev,
       CAST({cur} AS DECIMAL(38,4)) AS rev_curr_year, CAST(year_1 AS DECIMAL(38,4)) AS rev_1yr_ago,
       CAST(year_2 AS DECIMAL(38,4)) AS rev_2yr_ago,
       CAST({cur} AS DOUBLE) / nullif(CAST((SELECT sum({cur}) FROM g) AS DOUBLE), 0) AS curr_yr_ratio,
       CAST({n1} AS DOUBLE) / nullif(CAST((SELECT sum(year_1) FROM g) AS DOUBLE), 0) AS ratio_1yr_ago,
       CAST({n2} AS DOUBLE) / nullif(CAST((SELECT sum(year_2) FROM g) AS DOUBLE), 0) AS ratio_2yr_ago
FROM g ORDER BY total_rev DESC
"""

EMPLOYEE_KPI_SQL = FACT_WITH_SQL + _KPI_SQL.format(cur="all_years", n1="all_years", n2="all_years")

EMPLOYEE_KPI_BY_YEAR_SQL = FACT_WITH_SQL + _KPI_SQL.format(cur="year_0", n1="year_1", n2="year_2")

EMPLOYEE_SHIPPING_TIMES_SQL = FACT_WITH_SQL + """
SELECT employees_id, full_name_emp, count(DISTINCT order_id) AS total_orders,
       min(shipped_date - order_date) AS min_days,
       CAST(trunc(sum(shipped_date - order_date) / count(shipped_date - order_date)) AS INTEGER) AS avg_days,
       max(shipped_date - order_date) AS max_days
FROM sales_fact GROUP BY employees_id, full_name_emp
"""

EMPLOYEE_MONTHLY_REVENUE_TREND_SQL = FACT_WITH_SQL + """
, m AS (
  SELECT employees_id, strftime(order_date, '%Y-%m') AS ordermonth, CAST(sum(revenue) AS DOUBLE) AS cur_rev
  FROM sales_fact GROUP BY ALL
), l AS (
  SELECT *, lag(cur_rev) OVER (PARTITION BY employees_id ORDER BY ordermonth) AS prev_rev FROM m
)
SELECT employees_id, ordermonth, cur_rev, prev_rev,
       round((cur_rev - prev_rev) / nullif(prev_rev, 0), 2) AS pct_change,
       CASE WHEN cur_rev > prev_rev THEN 'UP' WHEN cur_rev = prev_rev THEN 'EVEN'
            WHEN cur_rev < prev_rev THEN 'DOWN' END AS direction
FROM l
"""

EMPLOYEE_TOP_PRODUCTS_SQL = FACT_WITH_SQL + """
, g AS (
  SELECT employees_id, product_id, product_name, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue
  FROM sales_fact WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT * FROM g
QUALIFY row_number() OVER (PARTITION BY employees_id ORDER BY total_revenue DESC NULLS LAST, product_id) <= 3
"""


def revenue_by_employee_tenure(fact: DataFrame, t: SalesTables) -> DataFrame:
    """Revenue, profit, distinct orders and salespeople by whole years of tenure at the order date.

    Tenure is the number of completed years from the salesperson's hire date
    to the order date (negative if the order predates the hire); orders of
    unknown salespeople form the NULL tenure group.  The employee table is
    looked up behind a size check.
    """
    hires = t.employees.select(F.col("employee_id").alias("employees_id"), "hire_date")
    tenure = F.floor(F.months_between(F.col("order_date"), F.col("hire_date")) / F.lit(12)).cast("int")
    out = (
        fact.join(bounded_broadcast(hires), "employees_id", "left")
        .groupBy(tenure.alias("tenure_years"))
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.sum("profit").alias("total_profit"),
            F.count_distinct("order_id").alias("total_orders"),
        )
        .orderBy(F.col("tenure_years").asc_nulls_last())
    )
    return typed(
        out,
        [("tenure_years", "int"), ("total_revenue", "decimal(38,4)"), ("total_profit", "bigint"), ("total_orders", "bigint")],
    )


REVENUE_BY_EMPLOYEE_TENURE_SQL = FACT_WITH_SQL + """
SELECT CAST(floor((date_diff('month', e.hire_date, f.order_date)
                   - CASE WHEN day(f.order_date) < day(e.hire_date)
                               AND f.order_date <> last_day(f.order_date) THEN 1 ELSE 0 END) / 12) AS INTEGER) AS tenure_years,
       CAST(sum(f.revenue) AS DECIMAL(38,4)) AS total_revenue, CAST(sum(f.profit) AS BIGINT) AS total_profit,
       count(DISTINCT f.order_id) AS total_orders
FROM sales_fact f LEFT JOIN employees e ON f.employees_id = e.employee_id
GROUP BY 1 ORDER BY 1 NULLS LAST
"""
