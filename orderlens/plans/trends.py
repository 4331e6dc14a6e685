"""Period-over-period trends and trailing windows.

Revenue is summed exactly per period and converted to a double afterwards,
so a period's value does not depend on partitioning.  Lags count present
periods: a month without sales is skipped, not treated as zero.  The lag
windows run on already aggregated period rows (one per month or year per
key), never on fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import month_text
from orderlens.operators.periods import anchored, months_back_cutoff, period_over_period, relative_period_pivot, since
from orderlens.plans.common import region_label, typed
from orderlens.plans.fact import FACT_WITH_SQL

def monthly_trend_columns(lags) -> list[tuple[str, str]]:
    """Names and types of the monthly trend for the given lags."""
    compared = [c for k in lags for c in ((f"prev_{k}m_rev", "double"), (f"pct_curr_vs_{k}m", "double"))]
    return [("ordermonth", "string"), ("cur_rev", "double"), *compared, *((f"diff_curr_{k}m", "string") for k in lags)]


def monthly_revenue_trend(fact: DataFrame, lags=(1, 2, 3)) -> DataFrame:
    """Monthly revenue compared with the months ``lags`` present months earlier."""
    monthly = fact.groupBy(month_text("order_date").alias("ordermonth")).agg(
        F.sum("revenue").cast("double").alias("cur_rev")
    )
    out = period_over_period(
        monthly,
        "ordermonth",
        "cur_rev",
        lags=lags,
        prev_name="prev_{k}m_rev",
        change_name="pct_curr_vs_{k}m",
        direction_name="diff_curr_{k}m",
    ).orderBy("ordermonth")
    return typed(out, monthly_trend_columns(lags))


def category_monthly_revenue_trend(fact: DataFrame) -> DataFrame:
    """Per category and month: revenue and change against the category's previous month."""
    monthly = fact.groupBy("category_name", month_text("order_date").alias("ordermonth")).agg(
        F.sum("revenue").cast("double").alias("cur_rev")
    )
    out = period_over_period(
        monthly,
        "ordermonth",
        "cur_rev",
        lags=(1,),
        keys=["category_name"],
        prev_name="prev_rev",
        change_name="pct_change",
        direction_name="direction",
    )
    return typed(
        out,
        [
            ("category_name", "string"),
            ("ordermonth", "string"),
            ("cur_rev", "double"),
            ("prev_rev", "double"),
            ("pct_change", "double"),
            ("direction", "string"),
        ],
    )


def yearly_revenue_growth_by_region(fact: DataFrame) -> DataFrame:
    """Per raw region and year: exact revenue and growth against the previous present year."""
    yearly = fact.groupBy("region", "year").agg(F.sum("revenue").alias("cur_rev"))
    out = period_over_period(
        yearly,
        "year",
        "cur_rev",
        lags=(1,),
        keys=["region"],
        places=None,
        prev_name="prev_rev",
        change_name="growth",
        direction_name=None,
    ).withColumn("growth", F.try_divide((F.col("cur_rev") - F.col("prev_rev")).cast("double"), F.col("prev_rev").cast("double")))
    return typed(
        out,
        [("region", "string"), ("year", "int"), ("cur_rev", "decimal(38,4)"), ("prev_rev", "decimal(38,4)"), ("growth", "double")],
    )


def trailing_revenue_by_region(fact: DataFrame, months: int = 6, as_of=None) -> DataFrame:
    """Revenue, profit and distinct orders per region since the latest order date minus ``months``."""
    fact, anchor = anchored(fact, as_of=as_of)
    cutoff = months_back_cutoff(anchor, months)
    out = (
        fact.where(since("order_date", cutoff))
        .groupBy("region")
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.sum("profit").alias("total_profit"),
            F.count_distinct("order_id").alias("total_orders"),
        )
        .select(region_label().alias("region"), "total_revenue", "total_profit", "total_orders")
    )
    return typed(
        out, [("region", "string"), ("total_revenue", "decimal(38,4)"), ("total_profit", "bigint"), ("total_orders", "bigint")]
    )


def country_year_revenue_pivot(fact: DataFrame, as_of=None) -> DataFrame:
    """Per destination country: all-time revenue and revenue in Y, Y-1 and Y-2 (0 when absent)."""
    fact, anchor = anchored(fact, as_of=as_of)
    fact = fact.withColumn("__anchor", anchor)
    zero = F.lit(0).cast("decimal(38,4)")
    pivots = relative_period_pivot(
        F.col("order_date"), F.col("revenue"), F.col("__anchor"), (0, 1, 2), "year", "rev_year_{k}", zero_when_empty=True, zero=zero
    )
    out = fact.groupBy("shipped_country").agg(F.sum("revenue").alias("total_revenue"), *pivots)
    return typed(
        out,
        [
            ("shipped_country", "string"),
            ("total_revenue", "decimal(38,4)"),
            ("rev_year_0", "decimal(38,4)"),
            ("rev_year_1", "decimal(38,4)"),
            ("rev_year_2", "decimal(38,4)"),
        ],
    )


# DuckDB statements of the reports above.
def _lag_cols(k: int) -> str:
    return f"lag(cur_rev, {k}) OVER (ORDER BY ordermonth) AS prev_{k}m_rev"


def _dir(k: int) -> str:
    p = f"prev_{k}m_rev"
    return (
        f"CASE WHEN cur_rev > {p} THEN 'UP' WHEN cur_rev = {p} THEN 'EVEN' WHEN cur_rev < {p} THEN 'DOWN' END AS diff_curr_{k}m"
    )


MONTHLY_REVENUE_TREND_SQL = FACT_WITH_SQL + """
, m AS (SELECT strftime(order_date, '%Y-%m') AS ordermonth, CAST(sum(revenue) AS DOUBLE) AS cur_rev FROM sales_fact GROUP BY 1)
, l AS (SELECT ordermonth, cur_rev, """ + ", ".join(_lag_cols(k) for k in (1, 2, 3)) + """ FROM m)
SELECT ordermonth, cur_rev, """ + ", ".join(
    f"prev_{k}m_rev, round((cur_rev - prev_{k}m_rev) / nullif(prev_{k}m_rev, 0), 2) AS pct_curr_vs_{k}m" for k in (1, 2, 3)
) + ", " + ", ".join(_dir(k) for k in (1, 2, 3)) + """
FROM l ORDER BY ordermonth
"""

CATEGORY_MONTHLY_REVENUE_TREND_SQL = FACT_WITH_SQL + """
, m AS (
  SELECT category_name, strftime(order_date, '%Y-%m') AS ordermonth, CAST(sum(revenue) AS DOUBLE) AS cur_rev
  FROM sales_fact GROUP BY 1, 2
), l AS (SELECT *, lag(cur_rev) OVER (PARTITION BY category_name ORDER BY ordermonth) AS prev_rev FROM m)
SELECT category_name, ordermonth, cur_rev, prev_rev, round((cur_rev - prev_rev) / nullif(prev_rev, 0), 2) AS pct_change,
       CASE WHEN cur_rev > prev_rev THEN 'UP' WHEN cur_rev = prev_rev THEN 'EVEN' WHEN cur_rev < prev_rev THEN 'DOWN' END AS direction
FROM l
"""

YEARLY_REVENUE_GROWTH_BY_REGION_SQL = FACT_WITH_SQL + """
, y AS (SELECT region, year, CAST(sum(revenue) AS DECIMAL(38,4)) AS cur_rev FROM sales_fact GROUP BY 1, 2)
, l AS (SELECT *, lag(cur_rev) OVER (PARTITION BY region ORDER BY year) AS prev_rev FROM y)
SELECT region, year, cur_rev, prev_rev,
       CAST(cur_rev - prev_rev AS DOUBLE) / nullif(CAST(prev_rev AS DOUBLE), 0) AS growth
FROM l
"""

TRAILING_SIX_MONTH_REVENUE_BY_REGION_SQL = FACT_WITH_SQL + """
SELECT coalesce(region, 'Other') AS region, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue,
       CAST(sum(profit) AS BIGINT) AS total_profit, count(DISTINCT order_id) AS total_orders
FROM sales_fact
WHERE order_date >= CAST((SELECT max(order_date) FROM sales_fact) - INTERVAL 6 MONTH AS DATE)
GROUP BY region
"""

COUNTRY_YEAR_REVENUE_PIVOT_SQL = FACT_WITH_SQL + """
SELECT shipped_country, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue,
  CAST(coalesce(sum(CASE WHEN year = (SELECT max(year) FROM sales_fact) THEN revenue END), 0) AS DECIMAL(38,4)) AS rev_year_0,
  CAST(coalesce(sum(CASE WHEN year = (SELECT max(year) FROM sales_fact) - 1 THEN revenue END), 0) AS DECIMAL(38,4)) AS rev_year_1,
  CAST(coalesce(sum(CASE WHEN year = (SELECT max(year) FROM sales_fact) - 2 THEN revenue END), 0) AS DECIMAL(38,4)) AS rev_year_2
FROM sales_fact GROUP BY shipped_country
"""
