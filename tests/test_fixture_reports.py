"""Reports over the hand-worked order book, checked against values worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from orderlens.plans import discounts, employees, fact, orders, products, revenue, shipping, suppliers, trends
from tests.fixture import fixture_tables


@pytest.fixture(scope="module")
def tables(spark):
    return fixture_tables(spark)


@pytest.fixture(scope="module")
def sales(tables):
    return fact.sales_fact(tables).cache()


def test_fact_grain_and_merge(sales):
    rows = sales.collect()
    assert len(rows) == 8
    merged = [r for r in rows if r.order_id == 1 and r.product_id == 12]
    assert len(merged) == 1
    assert merged[0].revenue == D("11.5") and merged[0].profit == 9 and merged[0].quantity == 1
    peru = [r for r in rows if r.order_id == 3][0]
    assert peru.supplier_name is None and peru.region is None
    bo = [r for r in rows if r.order_id == 2][0]
    assert bo.full_name_emp == "Bo "
    lineless = [r for r in rows if r.order_id == 6][0]
    assert lineless.product_id is None and lineless.revenue is None and lineless.profit is None
    # Order 4 keeps its newest version.
    four = [r for r in rows if r.order_id == 4][0]
    assert four.shipped_city == "Osaka" and four.shipped_date == date(2023, 3, 2)


def test_totals(sales):
    assert tuple(revenue.revenue_profit_total(sales).first()) == (D("198.5"), 138)
    assert [tuple(r) for r in revenue.revenue_by_year(sales).collect()] == [
        (2021, D("41.5"), 39),
        (2022, D("100"), 47),
        (2023, D("57"), 52),
    ]
    assert [tuple(r) for r in revenue.revenue_by_category(sales).collect()] == [
        ("Drinks", D("127"), 102),
        ("Dairy", D("71.5"), 36),
        (None, None, None),
    ]


def test_regions_keep_null_and_label_it(sales):
    assert [tuple(r) for r in revenue.revenue_by_region(sales).collect()] == [
        ("Europe", 4, D("91.5"), 66),
        ("Asia", 2, D("57"), 52),
        ("Other", 2, D("50"), 20),
    ]
    rows = {r.region: (r.total_orders, r.total_revenue) for r in revenue.orders_by_region(sales).collect()}
    assert rows == {"Europe": (2, D("85.75")), "Asia": (2, D("57")), "Other": (2, D("50"))}


def test_top_employees_tie_break_and_names(sales):
    rows = [tuple(r) for r in employees.top_employees_by_revenue(sales).collect()]
    assert rows[0][:4] == (1, "Ann Lee", D("91.5"), 3)
    assert rows[0][4] == pytest.approx(85.75 / 3)
    assert rows[1][:4] == (2, "Bo ", D("57"), 2)
    assert rows[2][:4] == (3, "Ann Lee", D("50"), 1)


def test_share_is_taken_before_the_cut(sales):
    rows = [tuple(r) for r in employees.employee_share_of_category(sales, n=1).collect()]
    assert rows[0][:4] == ("Ann Lee", D("127"), "Drinks", D("80"))
    assert rows[0][4] == pytest.approx(80 / 127 * 100)
    assert rows[1][:4] == ("Ann Lee", D("71.5"), "Dairy", D("50"))
    assert rows[2][:4] == ("Ann Lee", None, None, None)


def test_shipping_means_truncate(sales, tables):
    rows = {r.shipped_country: tuple(r)[1:] for r in shipping.shipping_by_country(sales).collect()}
    assert rows["France"] == (pytest.approx(42.875), 1, 2, 4)
    assert rows["Japan"] == (pytest.approx(28.5), 2, 2, 2)
    assert rows["Peru"] == (pytest.approx(25.0), 10, 10, 10)
    assert tuple(shipping.shipping_overall(tables).first()) == (1, 4, 10)


def test_top_orders_tie_goes_to_smaller_id(sales):
    rows = [tuple(r) for r in orders.top_orders_by_value(sales, n=2).collect()]
    assert [r[0] for r in rows] == [2, 3]
    assert rows[0][2] == pytest.approx(50 / 3)


def test_top_products_by_profit_truncates_once(sales):
    rows = [tuple(r) for r in products.top_products_by_profit(sales, n=2).collect()]
    assert rows[0][:5] == (10, "Tea", "Drinks", D("80"), 75)
    assert rows[1][:5] == (12, "Brie", "Dairy", D("65.75"), 32)
    assert rows[1][6] == pytest.approx(65.75 / 4)


def test_discount_band_edges(tables):
    rows = {(r.category, r.discount_level): (r.total_orders, r.total_profit) for r in discounts.discount_impact(tables).collect()}
    assert rows[("Drinks", "No Discount")] == (2, D("37.00"))
    assert rows[("Drinks", "Low Discount")] == (1, D("45.00"))
    assert rows[("Drinks", "Medium Discount")] == (1, D("20.00"))
    assert rows[("Dairy", "Low Discount")] == (1, D("9.20"))
    assert rows[("Dairy", "Medium Discount")] == (1, D("7.50"))
    assert rows[("Dairy", "High Discount")] == (1, D("20.00"))
    # Kefir is unsold: its row has a NULL level, no orders and no sales.
    assert rows[("Dairy", None)] == (0, None)


def test_monthly_trend_skips_missing_months(sales):
    rows = [(r.ordermonth, r.cur_rev, r.prev_1m_rev, r.pct_curr_vs_1m, r.diff_curr_1m) for r in trends.monthly_revenue_trend(sales).collect()]
    assert rows == [
        ("2021-03", 41.5, None, None, None),
        ("2022-06", 50.0, 41.5, 0.2, "UP"),
        ("2022-07", 50.0, 50.0, 0.0, "EVEN"),
        ("2023-02", 57.0, 50.0, 0.14, "UP"),
        ("2023-08", None, 57.0, None, None),
    ]


def test_kpi_current_year_has_no_year_limit(sales):
    rows = {r.emp_name: r for r in employees.employee_kpi(sales).collect() if r.emp_name == "Ann Lee" and r.total_rev == 91.5}
    row = rows["Ann Lee"]
    assert (row.rev_curr_year, row.rev_1yr_ago, row.rev_2yr_ago) == (D("91.5"), D("0"), D("41.5"))
    assert row.curr_yr_ratio == pytest.approx(91.5 / 191.5)
    assert row.ratio_1yr_ago == pytest.approx(91.5 / 100)
    assert row.ratio_2yr_ago == pytest.approx(91.5 / 41.5)


def test_trailing_months_exclude_the_anchor_month(sales):
    rows = [tuple(r) for r in products.product_trailing_months(sales).collect()]
    by_total = {(r[0], r[1]): r[2:] for r in rows}
    tea80 = by_total[("Tea", D("80"))]
    assert tea80[5] == D("50") and sum(v for i, v in enumerate(tea80) if i != 5) == 0
    tea47 = by_total[("Tea", D("47"))]
    assert tea47[5] == D("7") and tea47[12] == D("40")
    brie = by_total[("Brie", D("71.5"))]
    assert brie[12] == D("10")


def test_recent_top_products_uses_clamped_cutoff(sales):
    rows = {(r.category_name, r.product_name): r.total_revenue for r in products.recent_top_products_per_category(sales).collect()}
    assert rows == {("Drinks", "Tea"): D("50"), (None, None): None}


def test_supplier_score_and_top_suppliers(tables):
    assert [tuple(r) for r in suppliers.supplier_order_score(tables, year=2022).collect()] == [("Gamma", 4)]
    assert [tuple(r) for r in suppliers.top_suppliers_by_orders(tables, year=2022).collect()] == [("Gamma", 2)]


def test_empty_tables_give_one_total_row(spark, tables):
    empty = tables.replace(
        sales_orders=tables.sales_orders.limit(0), order_details=tables.order_details.limit(0)
    )
    f = fact.sales_fact(empty)
    assert [tuple(r) for r in revenue.revenue_profit_total(f).collect()] == [(None, None)]
    assert revenue.revenue_by_year(f).count() == 0
    assert tuple(shipping.shipping_overall(empty).first()) == (None, None, None)


def test_reports_as_of_a_past_day(sales):
    rows = {(r.product_name, r.total_revenue): r for r in products.product_trailing_months(sales, as_of=date(2023, 3, 15)).collect()}
    # Order 6 (2023-08-31) is after the day and left out; February is one month back.
    assert rows[("Tea", D("80"))].month_ago_1 == D("50")
    assert rows[("Tea", D("47"))].month_ago_1 == D("7")
    kpi = {r.emp_name: r for r in employees.employee_kpi_by_year(sales, as_of=date(2022, 12, 31)).collect()}
    assert kpi["Bo "].rev_curr_year == D("50")
    assert kpi["Bo "].rev_1yr_ago == D("0")


def _without_orders(tables, ids):
    return tables.replace(
        sales_orders=tables.sales_orders.where(~F.col("order_id").isin(ids)),
        order_details=tables.order_details.where(~F.col("order_id").isin(ids)),
    )


def test_removing_an_order_turns_the_trend_down(tables):
    f = fact.sales_fact(_without_orders(tables, [4]))
    rows = {r.ordermonth: r for r in trends.monthly_revenue_trend(f).collect()}
    feb = rows["2023-02"]
    assert (feb.cur_rev, feb.pct_curr_vs_1m, feb.diff_curr_1m) == (7.0, -0.86, "DOWN")


def test_no_revenue_two_years_back_gives_null_ratios(tables):
    f = fact.sales_fact(_without_orders(tables, [1]))
    assert {r.ratio_2yr_ago for r in employees.employee_kpi(f).collect()} == {None}


def test_a_real_other_region_stays_separate(spark, tables):
    regions = spark.createDataFrame([("France", "Europe"), ("Japan", "Other")], "country string, region string")
    f = fact.sales_fact(tables.replace(country_regions=regions))
    labels = [r.region for r in revenue.revenue_by_region(f).collect()]
    assert sorted(labels) == ["Europe", "Other", "Other"]


def test_unknown_salesperson_has_null_id_and_blank_name(spark, tables):
    orders = tables.sales_orders.withColumn(
        "employee_id", F.when(F.col("order_id") == 3, F.lit(99)).otherwise(F.col("employee_id"))
    )
    row = fact.sales_fact(tables.replace(sales_orders=orders)).where("order_id = 3").first()
    assert row.employees_id is None and row.full_name_emp == " "
