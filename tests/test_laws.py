"""Invariants that hold on any input: breakdowns reconcile and partitioning changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens.plans import employees, fact, products, revenue
from orderlens.sources.tables import load_tables
from tests.conftest import data_dir


def test_breakdowns_add_up_to_the_total(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    f = fact.sales_fact(t).cache()
    total = revenue.revenue_profit_total(f).first()
    for report in (revenue.revenue_by_year, revenue.revenue_by_category, revenue.revenue_by_region):
        sums = report(f).agg(F.sum("total_revenue"), F.sum("total_profit")).first()
        assert tuple(sums) == tuple(total)
    orders = revenue.orders_by_region(f).agg(F.sum("total_orders")).first()[0]
    assert orders == t.sales_orders.select("order_id").distinct().count()
    shares = products.product_share_of_category(f).groupBy("category_name").agg(F.sum("share").alias("s"))
    assert all(abs(r.s - 1.0) < 1e-9 for r in shares.where(F.col("s").isNotNull()).collect())
    f.unpersist()


def test_results_do_not_depend_on_partitioning(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    shuffled = t.replace(
        sales_orders=t.sales_orders.repartition(13, "ship_city"),
        order_details=t.order_details.repartition(7).sortWithinPartitions(F.rand(7)),
    )
    for report in (revenue.revenue_by_category, employees.employee_kpi_by_year, products.top_products_by_profit):
        a = sorted(map(tuple, report(fact.sales_fact(t)).collect()), key=str)
        b = sorted(map(tuple, report(fact.sales_fact(shuffled)).collect()), key=str)
        assert a == b
