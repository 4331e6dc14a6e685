"""The fact stays exact when one product, one order and one group of copies dominate.

The rows are made up for the test: a third of all lines are one product,
one order carries hundreds of distinct lines, and one line is repeated many
times.  Broadcasts are switched off and Adaptive Query Execution's skew
thresholds lowered, so the shuffle joins and their skew splitting run.
"""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest

from orderlens.plans import fact, revenue
from orderlens.sources.schemas import FURTHER_SCHEMAS, SCHEMAS
from orderlens.sources.tables import load_tables
from tests.oracle import compare_rows, duckdb_connection


def _skewed_rows():
    orders, lines = [], []
    base = datetime(2023, 1, 1, 8)
    for o in range(1, 301):
        d = date(2023, 1, 1) + timedelta(days=o % 200)
        orders.append((o, o % 7 + 1, o % 3 + 1, d, d + timedelta(days=o % 9) if o % 5 else None, f"City{o % 4}", "Aland" if o % 3 else "Borduria", base + timedelta(days=o)))
        if o % 50 == 0:
            # An older, superseded version.
            orders.append((o, 99, 1, d, None, "Old", "Old", base))
    for o in range(1, 301):
        for k in range(3):
            lines.append((o, 1000 + (o * 7 + k) % 40, D("9.5000"), k + 1, D("0.100"), base + timedelta(days=o)))
    # A third of all lines on one product.
    for o in range(1, 301):
        for k in range(2):
            lines.append((o, 1000, D("12.2500"), 10 + k, D("0.050"), base + timedelta(days=o)))
    # One order with many distinct lines.
    for k in range(400):
        lines.append((7, 1000 + k % 40, D(f"{1 + k}.0000"), 1 + k % 3, D("0.000"), base))
    # One line delivered many times.
    lines.extend([(11, 1001, D("3.0000"), 2, D("0.200"), base)] * 600)
    lines.append((11, None, None, None, None, base))
    lines.append((999, 1002, D("1.0000"), 1, D("0"), base))
    products = [(1000 + p, f"P{p}", p % 5 + 1 if p % 9 else None, p % 6 + 1, D("10"), "box", p % 11 == 0) for p in range(40)]
    categories = [(c, f"Cat{c}", None) for c in range(1, 6)]
    suppliers = [(s, f"Sup{s}", None) for s in range(1, 7)]
    employees = [(e, f"E{e}", None if e == 3 else "X", "Rep", date(2020, 1, 1)) for e in range(1, 8)]
    regions = [("Aland", "North")]
    return {
        "sales_orders": orders,
        "order_details": lines,
        "products": products,
        "categories": categories,
        "suppliers": suppliers,
        "employees": employees,
        "country_regions": regions,
    }


@pytest.fixture(scope="module")
def skewed_root(spark):
    root = tempfile.mkdtemp(prefix="orderlens-skew-")
    # Customers and returns play no part here, so their tables are empty.
    for name, rows in (_skewed_rows() | dict.fromkeys(FURTHER_SCHEMAS, [])).items():
        spark.createDataFrame(rows, (SCHEMAS | FURTHER_SCHEMAS)[name]).repartition(4).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


SKEW_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture()
def skew_settings(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_fact_exact_under_skew(spark, skewed_root, skew_settings):
    t = load_tables(spark, skewed_root)
    built = fact.sales_fact(t, product_broadcast_rows=0)
    rows = built.collect()
    final_plan = built._jdf.queryExecution().executedPlan().toString()
    # Partitions of the dominant product and of orders with many lines are split across tasks, whatever their share.
    assert "SortMergeJoin(skew=true)" in final_plan
    expected = duckdb_connection(skewed_root).sql(fact.SALES_FACT_SQL).fetchall()
    assert compare_rows(rows, expected) == []
    totals = revenue.revenue_by_category(built).collect()
    expected_totals = duckdb_connection(skewed_root).sql(revenue.REVENUE_BY_CATEGORY_SQL).fetchall()
    assert compare_rows(totals, expected_totals) == []
