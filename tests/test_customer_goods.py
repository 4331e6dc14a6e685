"""Baskets, returns, cohorts and forecasts on small made-up tables, and stored tables against changed sources."""

from __future__ import annotations

import itertools
import os
import random
import tempfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal as D

from orderlens import jobs
from orderlens.plans import baskets, customers, forecast, publish, returns
from orderlens.plans.fact import sales_fact
from orderlens.sources.schemas import ORDER_CUSTOMERS, ORDER_DETAILS, ORDER_RETURNS, PRODUCTS, SALES_CUSTOMERS, SALES_ORDERS, SCHEMAS
from orderlens.sources.tables import SalesTables, load_tables
from tests.conftest import data_dir

LOADED = datetime(2023, 1, 1)


def _order(order_id, day, updated=LOADED):
    return (order_id, 1, 1, day, None, "C", "X", updated)


def _line(order_id, product, quantity=1, price=D("2")):
    return (order_id, product, price, quantity, D("0"), LOADED)


def test_pairs_equal_brute_force_with_a_product_in_most_orders(spark):
    rng = random.Random(4)
    orders = {i: {1} | {rng.randint(2, 12) for _ in range(rng.randint(0, 5))} if i % 4 else {rng.randint(2, 12)} for i in range(300)}
    lines = [_line(i, p) for i, basket in orders.items() for p in basket for _ in range(rng.randint(1, 3))] + [_line(7, None), _line(999, None)]
    products = [(p, f"P{p}", 1, 1, D("1"), "", False) for p in range(1, 12)]
    found = baskets.products_bought_together(spark.createDataFrame(lines, ORDER_DETAILS), spark.createDataFrame(products, PRODUCTS), orders_per_pair=20)
    single, pairs = Counter(p for b in orders.values() for p in b), Counter(p for b in orders.values() for p in itertools.combinations(sorted(b), 2))
    expected = {(a, b): (n, n / single[a], n / single[b]) for (a, b), n in pairs.items() if 20 * n >= len(orders)}
    rows = found.collect()
    assert {(r.product_a, r.product_b): (r.orders_together, r.confidence_a_to_b, r.confidence_b_to_a) for r in rows} == expected
    # Product 12 is in no catalog.
    assert all((r.name_b is None) == (r.product_b == 12) for r in rows)


def test_each_return_gets_its_first_reason(spark):
    orders = spark.createDataFrame([_order(1, date(2022, 5, 1)), _order(2, date(2023, 5, 1))], SALES_ORDERS)
    lines = spark.createDataFrame([_line(1, 10, 3), _line(1, 10, 3), _line(2, 10, 1), _line(2, 11, None)], ORDER_DETAILS)
    empty = {n: spark.createDataFrame([], s) for n, s in SCHEMAS.items() if n not in ("sales_orders", "order_details")}
    fact = sales_fact(SalesTables(sales_orders=orders, order_details=lines, **empty))
    back = lambda i, order, product, quantity, price=D("2"): (i, order, product, price, quantity, D("0"), date(2023, 6, 1))
    rows = [
        back(1, 1, 10, 4), back(1, 1, 10, 4), back(2, 1, 10, 2), back(3, 1, None, 2), back(4, 1, 10, 0), back(5, 1, 11, 1),
        back(6, 2, 10, 1), back(7, 2, 10, 1), back(8, 2, 10, 5, None), back(9, 2, 11, 1), back(10, 9, 10, -1),
    ]
    checked = returns.checked_returns(spark.createDataFrame(rows, ORDER_RETURNS), fact, lines)
    assert {r.return_id: r.reason for r in checked.collect()} == {
        1: None, 2: None, 3: "missing_value", 4: "bad_quantity", 5: "unknown_line",
        6: "excess_quantity", 7: "excess_quantity", 8: "missing_value", 9: "excess_quantity", 10: "bad_quantity",
    }
    assert {r.year: (r.gross_revenue, r.returned_revenue) for r in returns.revenue_after_returns(fact, checked).collect()} == {
        2022: (D("12"), D("12")), 2023: (D("2"), D("0")),
    }
    assert returns.rejected_returns(checked).count() == 8


def test_repeat_customers_count_from_their_second_order_on(spark):
    days = {1: date(2023, 1, 5), 2: date(2023, 1, 5), 3: date(2023, 1, 9), 4: date(2023, 4, 1), 5: date(2023, 4, 2), 6: date(2023, 4, 3)}
    orders = spark.createDataFrame([_order(i, d) for i, d in days.items()] + [_order(4, date(2022, 1, 1), datetime(2022, 1, 1))], SALES_ORDERS)
    # Customer 7 is unknown; order 6 has no customer.
    owned = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 2), (5, 7), (6, None)], ORDER_CUSTOMERS)
    known = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], SALES_CUSTOMERS)
    rows = {(r.cohort_month, r.months_since_first): tuple(r)[2:] for r in customers.cohort_retention(orders, owned, known).collect()}
    assert rows == {("2023-01", 0): (2, 2, 1.0, 1, 0.5), ("2023-01", 3): (2, 1, 0.5, 2, 1.0)}


def test_forecast_is_no_worse_than_the_mean_of_a_year(spark):
    tables = load_tables(spark, data_dir("sf0.01"))
    units = forecast.monthly_units(tables.sales_orders, tables.order_details).collect()
    rows = [r for r in jobs.product_demand_forecast(spark, data_dir("sf0.01")).collect() if r.kind == "backtest"]
    first = min(int(r.month[:4]) * 12 + int(r.month[5:]) - 1 for r in rows)
    mean = Counter()
    for r in units:
        if first - 12 <= r.month < first:
            mean[r.product_id] += r.units / 12
    own = sum(abs(r.forecast_units - r.actual_units) for r in rows)
    assert own <= 1.1 * sum(abs(mean[r.product_id] - r.actual_units) for r in rows)
    assert all(r.forecast_units >= 0 for r in rows)


def test_stored_tables_follow_changed_sources(spark):
    root, target = tempfile.mkdtemp(prefix="orderlens-sources-"), tempfile.mkdtemp(prefix="orderlens-reports-")
    tables = load_tables(spark, data_dir("sf0.001"))
    for name in SCHEMAS:
        getattr(tables, name).write.parquet(os.path.join(root, f"{name}.parquet"))
    before = {r.table_name: r for r in publish.reconcile_reports(spark, root, target).collect()}
    # The new lines repeat known ones, so every total must grow.
    tables.order_details.limit(500).write.mode("append").parquet(os.path.join(root, "order_details.parquet"))
    after = {r.table_name: r for r in publish.reconcile_reports(spark, root, target).collect()}
    assert all(r.reconciled for r in [*before.values(), *after.values()]) and len(after) == 5
    assert after["monthly_revenue_trend"].source_total > before["monthly_revenue_trend"].source_total
    # Each reported location holds the table's rows, and nothing else.
    for row in publish.refresh_all_reports(spark, root, target).collect():
        assert spark.read.parquet(row.location).count() == row.stored_rows == spark.table(row.table_name).count()
