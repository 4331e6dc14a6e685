"""Physical-plan properties the reports rely on at scale."""

from __future__ import annotations

from orderlens import jobs
from orderlens.plans import fact, suppliers
from orderlens.sources.tables import load_tables
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_no_python_and_no_cartesian_products(spark):
    root = data_dir("sf0.001")
    for job in [jobs.sales_fact, jobs.employee_kpi_by_year, jobs.product_share_of_category, jobs.referential_integrity_audit, jobs.order_line_validation]:
        text = _formatted(job(spark, root))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_global_top_k_is_take_ordered(spark):
    text = _formatted(jobs.top_products_by_profit(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text


def test_top_k_per_group_limits_before_the_shuffle(spark):
    df = jobs.top_products_per_region(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Each task keeps its best n rows per group before the exchange.
    partial = plan.index("row_number(), 3, Partial")
    assert "Exchange hashpartitioning(region" in plan[:partial]
    assert "row_number(), 3, Final" in plan[: plan.index("Exchange hashpartitioning(region")]


def test_year_filter_follows_the_latest_version(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    text = _formatted(suppliers.top_suppliers_by_orders(t, year=2023))
    before, _, after = text.partition("Scan parquet")
    assert "order_date >= 2023-01-01" in text
    assert "GreaterThanOrEqual(order_date" not in text


def test_fact_scan_reads_only_needed_columns(spark):
    text = _formatted(jobs.revenue_by_year(spark, data_dir("sf0.001")))
    scan_lines = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scan_lines and all("product_name" not in line for line in scan_lines)


def test_fact_shuffles_lines_without_sums_or_names(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    assert fact.line_groups(t.order_details).columns == [*fact.LINE_GRAIN, "copies"]
    plan = _plan(fact.sales_fact(t))
    # Names are looked up above all shuffles of lines.
    assert plan.index("product_name") < plan.index("Exchange hashpartitioning(order_id") and "sum(" not in plan.replace("sum(copies", "")


def test_fact_shuffles_orders_once(spark):
    built = fact.sales_fact(load_tables(spark, data_dir("sf0.001")))
    built.collect()
    assert "ReusedExchange" in _plan(built) or "ReusedQueryStage" in _plan(built)
