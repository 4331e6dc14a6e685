"""Estimates against exact brute-force answers within their stated bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.functions.measures import gross_value
from tests.conftest import data_dir


def test_distinct_orders_within_two_percent(spark):
    root = data_dir("sf0.01")
    est = {r.category_name: (r.fact_rows, r.approx_orders) for r in jobs.approx_distinct_orders_by_category(spark, root).collect()}
    fact = jobs.sales_fact(spark, root)
    exact = {r[0]: (r[1], r[2]) for r in fact.groupBy("category_name").agg(F.count(F.lit(1)), F.count_distinct("order_id")).collect()}
    assert set(est) == set(exact)
    for key, (rows, approx) in est.items():
        assert rows == exact[key][0]
        assert abs(approx - exact[key][1]) <= 0.02 * exact[key][1]


def test_distinct_products_within_two_percent(spark):
    root = data_dir("sf0.01")
    est = {r.region: r.approx_products for r in jobs.approx_distinct_products_by_region(spark, root).collect()}
    fact = jobs.sales_fact(spark, root)
    exact = {r[0]: r[1] for r in fact.groupBy("region").agg(F.count_distinct("product_id")).collect()}
    assert set(est) == set(exact)
    for key, value in est.items():
        assert abs(value - exact[key]) <= 0.02 * exact[key]


def _nearest_rank(values, q):
    values = sorted(values)
    return values[max(math.ceil(q * len(values)) - 1, 0)]


def test_order_value_quantiles_within_two_percent(spark):
    root = data_dir("sf0.01")
    est = {r.region: r for r in jobs.approx_order_value_quantiles(spark, root).collect()}
    fact = jobs.sales_fact(spark, root)
    per_order = (
        fact.groupBy("order_id", "region")
        .agg(F.sum(gross_value("price", "quantity")).alias("v"))
        .where(F.col("v").isNotNull())
        .collect()
    )
    by_region = {}
    for r in per_order:
        by_region.setdefault(r.region, []).append(float(r.v))
    assert set(est) == set(by_region)
    for region, values in by_region.items():
        row = est[region]
        assert row.orders == len(values)
        for q, got in ((0.5, row.median_value), (0.9, row.p90_value)):
            exact = _nearest_rank(values, q)
            assert abs(got - exact) <= 0.02 * abs(exact)


def test_heavy_hitters_match_brute_force(spark):
    root = data_dir("sf0.01")
    got = {r.product_id: r.est_share for r in jobs.approx_top_products(spark, root).collect()}
    lines = spark.read.parquet(f"{root}/order_details.parquet").where(F.col("product_id").isNotNull())
    counts = {r[0]: r[1] for r in lines.groupBy("product_id").count().collect()}
    total = sum(counts.values())
    for product, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert product in got and abs(got[product] - share) <= 0.1 * share
        if share < 0.009:
            assert product not in got
