"""Stored report tables hold exactly the rows of their reports, and refreshing twice changes nothing."""

from __future__ import annotations

import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.plans import discounts, employees, products, publish, trends
from orderlens.workspace import workspace
from tests.conftest import data_dir
from tests.oracle import compare_rows


def test_refresh_all_reports_round_trip(spark):
    root = data_dir("sf0.01")
    target = tempfile.mkdtemp(prefix="orderlens-reports-")
    summary = {r.table_name: r.stored_rows for r in publish.refresh_all_reports(spark, root, target).collect()}
    ws = workspace(spark, root)
    expected = {
        publish.DISCOUNT_REPORT: discounts.discount_impact(ws.tables),
        publish.EMPLOYEES_PROFIT_CAT: employees.employee_category_mix(ws.fact),
        publish.MONTHLY_REVENUE_TREND: trends.monthly_revenue_trend(ws.fact),
        publish.KPI_EMPLOYEE: employees.employee_kpi(ws.fact),
        publish.PRODUCT_PERFORMANCE: products.product_trailing_months(ws.fact),
    }
    assert set(summary) == set(expected)
    for name, report in expected.items():
        stored = publish.read_published(spark, name)
        assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in report.schema], name
        rows = report.collect()
        assert summary[name] == len(rows)
        assert compare_rows(stored.collect(), rows) == [], name
    # A second refresh replaces the rows instead of adding to them.
    again = {r.table_name: r.stored_rows for r in publish.refresh_all_reports(spark, root, target).collect()}
    assert again == summary


def test_refresh_without_arguments_uses_session_settings(spark):
    target = tempfile.mkdtemp(prefix="orderlens-reports-")
    spark.conf.set(publish.SOURCE_CONF, data_dir("sf0.001"))
    spark.conf.set(publish.REPORT_ROOT_CONF, target)
    try:
        stored = publish.refresh_product_performance()
        assert stored.count() > 0
        totals = [r.total_revenue for r in stored.collect()]
        assert totals == sorted(totals, key=lambda v: (v is None, -(v or 0)))
        assert publish.refresh_employee_kpi().count() > 0
    finally:
        spark.conf.unset(publish.SOURCE_CONF)
        spark.conf.unset(publish.REPORT_ROOT_CONF)


def test_publish_with_declared_schema_and_append(spark):
    from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

    root = tempfile.mkdtemp(prefix="orderlens-publish-")
    declared = StructType(
        [StructField("cat", StringType()), StructField("orders", LongType()), StructField("amount", DecimalType(18, 2))]
    )
    first = spark.createDataFrame([("a", 1, 2.345)], "x string, y int, z double")
    stored = publish.publish(first, "declared", root, schema=declared)
    assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in declared]
    second = spark.createDataFrame([("b", 2, 1.0)], "p string, q int, r double")
    stored = publish.publish(second, "declared", root, schema=declared, mode="append")
    assert sorted(map(tuple, stored.collect())) == [("a", 1, Decimal("2.35")), ("b", 2, Decimal("1.00"))]


def test_validated_and_quarantined_lines_give_back_every_line(spark):
    from orderlens import jobs
    from orderlens.sources.tables import load_tables

    rejected = jobs.order_line_validation(spark, data_dir("odd"))
    assert "reason" in rejected.columns and spark.table("quarantined_order_lines").count() == rejected.count()
    both = spark.table("validated_order_lines").unionByName(rejected.drop("reason"))
    original = load_tables(spark, data_dir("odd")).order_details
    assert both.count() == original.count()
    assert both.exceptAll(original).count() == 0 and original.exceptAll(both).count() == 0


def test_refresh_sees_changed_sources_and_keeps_earlier_results(spark, tmp_path):
    import shutil
    from pathlib import Path

    for file in Path(data_dir("sf0.001")).glob("*.parquet"):
        if file.stem in ("sales_orders", "order_details", "products", "categories", "suppliers", "employees", "country_regions"):
            (tmp_path / file.name).mkdir()
            shutil.copy(file, tmp_path / file.name / "first.parquet")
    root, target = str(tmp_path), str(tmp_path / "reports")
    before = publish.refresh_employee_kpi(spark, root, target)
    order = spark.read.parquet(f"{root}/sales_orders.parquet").where("shipped_date is not null and employee_id is not null")
    known = spark.read.parquet(f"{root}/employees.parquet")
    order = order.join(known, "employee_id", "left_semi").limit(1).select(*order.columns).withColumn("order_id", F.lit(-5).cast("long"))
    line = spark.read.parquet(f"{root}/order_details.parquet").where("product_id is not null").limit(1).selectExpr(
        "-5L as order_id", "product_id", "cast(1000000 as decimal(19,4)) as unit_price", "1 as quantity", "cast(0 as decimal(4,3)) as discount", "loaded_at"
    )
    order.write.mode("append").parquet(f"{root}/sales_orders.parquet")
    line.write.mode("append").parquet(f"{root}/order_details.parquet")
    after = publish.refresh_employee_kpi(spark, root, target)
    total = lambda df: sum(r.total_rev for r in df.collect())
    assert total(after) == total(before) + 1000000
    revenue = [r.total_rev for r in after.collect()]
    assert revenue == sorted(revenue, reverse=True)
    assert total(spark.newSession().table(publish.KPI_EMPLOYEE)) == total(after)


def test_monthly_trend_takes_any_lags(spark):
    fact = workspace(spark, data_dir("sf0.001")).fact
    for lags in ((1,), (1, 12)):
        trend = trends.monthly_revenue_trend(fact, lags)
        assert [c for c in trend.columns if c.startswith("prev")] == [f"prev_{k}m_rev" for k in lags]
        assert trend.count() > 0


def test_employee_mix_rounds_once(spark):
    rows = [(1, "a", "x", Decimal("0.0050"), 1), (1, "a", "y", Decimal("1.0000"), 1), (1, "a", "z", Decimal("-0.0051"), 1)]
    fact = spark.createDataFrame(rows, "employees_id long, full_name_emp string, category_name string, price decimal(19,4), quantity int")
    # 0.0050 / 0.9999 = 0.005000500...
    assert {r.cat: str(r.profit_ratio) for r in employees.employee_category_mix(fact).collect()} == {"x": "0.01", "y": "1.00", "z": "-0.01"}
    rows = [(1, "a", "x", Decimal("49999.9960"), 1), (1, "a", "y", Decimal("9999999.2040"), 1)]
    mix = employees.employee_category_mix(spark.createDataFrame(rows, fact.schema))
    # 49999.996 / 10049999.2 = 0.00497512
    assert {r.cat: str(r.profit_ratio) for r in mix.collect()} == {"x": "0.00", "y": "1.00"}


def test_years_are_written_without_sorting(spark):
    from orderlens.workspace import materialize

    materialize(spark, spark.range(10).selectExpr("id", "id % 3 AS year"), "years", ["year"])
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) >= 3
