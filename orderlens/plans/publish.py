"""Stored report tables for visualisation tools, and their refresh jobs.

Each refresh writes a report to a new folder under ``<root>/<table>`` (by
default in the session's warehouse, ``spark.sql.warehouse.dir``) and then
switches the catalog table of that name to it.  Readers of the previous rows
can finish, a failed write changes nothing, and every session of the
application sees the new rows.  The refresh jobs rebuild a table from the
current source files; they can be called with no arguments inside a session
that names its source folder in ``spark.orderlens.source``.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.config import warehouse_dir
from orderlens.functions.measures import gross_value, net_value
from orderlens.operators.lookup import bounded_broadcast
from orderlens.plans.discounts import discount_impact
from orderlens.plans.employees import employee_category_mix, employee_kpi, employee_quarterly_kpi
from orderlens.plans.fact import PRODUCT_BROADCAST_ROWS, sales_fact
from orderlens.plans.products import product_trailing_months
from orderlens.plans.trends import monthly_revenue_trend
from orderlens.sources.tables import SalesTables, load_tables
from orderlens.workspace import Workspace, workspace

SOURCE_CONF = "spark.orderlens.source"
REPORT_ROOT_CONF = "spark.orderlens.reports"

# The stored report tables and the reports that fill them.
DISCOUNT_REPORT = "discount_report"
EMPLOYEES_PROFIT_CAT = "employees_profit_cat"
MONTHLY_REVENUE_TREND = "monthly_revenue_trend"
KPI_EMPLOYEE = "kpi_employee"
PRODUCT_PERFORMANCE = "product_performance"
KPI_EMPLOYEE_QUARTERLY = "kpi_employee_quarterly"
SALES_FACT = "sales_fact"


def report_root(spark: SparkSession, root: str | None = None) -> str:
    """Folder holding the stored report tables."""
    return root or spark.conf.get(REPORT_ROOT_CONF, None) or warehouse_dir(spark)


def table_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{report_root(spark, root).rstrip('/')}/{name}"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """``df``'s columns taken by position and cast to ``schema``'s names and types."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns for a table of {len(schema.fields)}")
    return df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])


# Folders of each table written by this process, oldest first.
_VERSIONS: dict[str, list[str]] = {}


def _switch(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """Point catalog table ``name`` at ``path``; one step unless its columns change."""
    if spark.catalog.tableExists(name) and spark.table(name).schema == schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path, "parquet", schema)


def _delete_folder(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def publish(
    df: DataFrame, name: str, root: str | None = None, schema: StructType | None = None, mode: str = "overwrite"
) -> DataFrame:
    """Store ``df`` as catalog table ``name`` and return the stored rows.

    ``mode="overwrite"`` replaces the table's rows; ``"append"`` adds to them.
    With ``schema`` the columns are taken by position and cast to the
    declared names and types first, so a table keeps its declared layout.
    The rows replaced last stay readable; folders that this process wrote
    before those are deleted.
    """
    spark = df.sparkSession
    if schema is not None:
        df = conform(df, schema)
    if mode == "append" and spark.catalog.tableExists(name):
        df.write.insertInto(name)
        return spark.table(name)
    path = f"{table_location(spark, name, root)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    _switch(spark, name, path, df.schema)
    versions = _VERSIONS.setdefault(name, [])
    versions.append(path)
    while len(versions) > 2:
        _delete_folder(spark, versions.pop(0))
    return spark.read.schema(df.schema).parquet(path)


def read_published(spark: SparkSession, name: str) -> DataFrame:
    """The stored rows of table ``name``."""
    return spark.table(name)


def _session_source(spark: SparkSession) -> str:
    source = spark.conf.get(SOURCE_CONF, None)
    if not source:
        raise ValueError(f"no source folder: pass one or set {SOURCE_CONF}")
    return source


def _session_workspace(spark: SparkSession | None, source: str | None) -> Workspace:
    spark = spark or SparkSession.active()
    return workspace(spark, source or _session_source(spark), current=True)


def refresh_employee_kpi(spark: SparkSession | None = None, source: str | None = None, root: str | None = None) -> DataFrame:
    """Rebuild the ``kpi_employee`` table; rerunning gives the same table."""
    ws = _session_workspace(spark, source)
    return publish(employee_kpi(ws.fact), KPI_EMPLOYEE, root).orderBy(F.col("total_rev").desc_nulls_last())


def refresh_product_performance(
    spark: SparkSession | None = None, source: str | None = None, root: str | None = None
) -> DataFrame:
    """Rebuild the ``product_performance`` table and return its rows by total revenue."""
    ws = _session_workspace(spark, source)
    stored = publish(product_trailing_months(ws.fact), PRODUCT_PERFORMANCE, root)
    return stored.orderBy(F.col("total_revenue").desc_nulls_last())


def refresh_discount_report(spark: SparkSession | None = None, source: str | None = None, root: str | None = None) -> DataFrame:
    """Rebuild the ``discount_report`` table (category by discount level)."""
    ws = _session_workspace(spark, source)
    return publish(discount_impact(ws.tables), DISCOUNT_REPORT, root).orderBy(F.col("category").desc())


def refresh_employee_category_mix(
    spark: SparkSession | None = None, source: str | None = None, root: str | None = None
) -> DataFrame:
    """Rebuild the ``employees_profit_cat`` table."""
    ws = _session_workspace(spark, source)
    stored = publish(employee_category_mix(ws.fact), EMPLOYEES_PROFIT_CAT, root)
    return stored.orderBy(F.col("emp_id").asc(), F.col("profit_ratio").desc_nulls_last())


def refresh_monthly_revenue_trend(
    spark: SparkSession | None = None, source: str | None = None, root: str | None = None
) -> DataFrame:
    """Rebuild the ``monthly_revenue_trend`` table."""
    ws = _session_workspace(spark, source)
    return publish(monthly_revenue_trend(ws.fact), MONTHLY_REVENUE_TREND, root).orderBy("ordermonth")


def refresh_employee_quarterly_kpi(spark: SparkSession | None = None, source: str | None = None, root: str | None = None) -> DataFrame:
    """Rebuild the ``kpi_employee_quarterly`` table."""
    ws = _session_workspace(spark, source)
    return publish(employee_quarterly_kpi(ws.fact), KPI_EMPLOYEE_QUARTERLY, root).orderBy(F.col("total_rev").desc_nulls_last())


def _publish_reports(tables: SalesTables, fact: DataFrame, root: str | None) -> dict[str, DataFrame]:
    reports = {
        DISCOUNT_REPORT: discount_impact(tables),
        EMPLOYEES_PROFIT_CAT: employee_category_mix(fact),
        MONTHLY_REVENUE_TREND: monthly_revenue_trend(fact),
        KPI_EMPLOYEE: employee_kpi(fact),
        PRODUCT_PERFORMANCE: product_trailing_months(fact),
    }
    return {name: publish(report, name, root) for name, report in reports.items()}


def refresh_all_reports(spark: SparkSession | None = None, source: str | None = None, root: str | None = None) -> DataFrame:
    """Build the fact once and republish the five stored report tables.

    Returns one row per table with its name, the folder that holds its
    present rows, and their number.
    """
    ws = _session_workspace(spark, source)
    rows = [
        stored.agg(F.count(F.lit(1)).alias("stored_rows")).select(
            F.lit(name).alias("table_name"), F.lit(_VERSIONS[name][-1]).alias("location"), "stored_rows"
        )
        for name, stored in _publish_reports(ws.tables, ws.fact, root).items()
    ]
    return reduce(DataFrame.unionByName, rows)


def reconcile_reports(spark: SparkSession | None = None, source: str | None = None, root: str | None = None) -> DataFrame:
    """Rebuild the stored fact and the five report tables, then set each table's total against its sources.

    The fact is built anew from the source files and stored as table
    ``sales_fact``, which other sessions and tools can read by name too.
    Each report is read back by name.  Its rows are rounded, so its total may
    be off by as much for each row.
    """
    spark = spark or SparkSession.active()
    tables = load_tables(spark, source or _session_source(spark))
    publish(sales_fact(tables), SALES_FACT, root)
    fact = read_published(spark, SALES_FACT)
    _publish_reports(tables, fact, root)
    sold = tables.order_details.join(bounded_broadcast(tables.products.select("product_id"), PRODUCT_BROADCAST_ROWS), "product_id", "left_semi")
    checks = [
        (DISCOUNT_REPORT, "total_profit", 0.01, sold, net_value()),
        (EMPLOYEES_PROFIT_CAT, "profit_cat", 1.0, fact, gross_value("price", "quantity")),
        (MONTHLY_REVENUE_TREND, "cur_rev", 0.01, fact, F.col("revenue")),
        (KPI_EMPLOYEE, "total_rev", 0.01, fact.where("shipped_date IS NOT NULL"), F.col("revenue")),
        (PRODUCT_PERFORMANCE, "total_revenue", 0.01, fact.where("product_id IS NOT NULL"), F.col("revenue")),
    ]
    total = lambda value: F.coalesce(F.sum(value).cast("double"), F.lit(0.0))
    rows = []
    for name, column, rounding, rows_of, value in checks:
        stored = read_published(spark, name).agg(F.count(F.lit(1)).alias("stored_rows"), total(column).alias("stored_total"))
        both = stored.withColumn("source_total", rows_of.agg(total(value)).scalar())
        close = F.abs(F.col("stored_total") - F.col("source_total")) <= F.col("stored_rows") * rounding
        rows.append(both.select(F.lit(name).alias("table_name"), "*", close.alias("reconciled")))
    return reduce(DataFrame.unionByName, rows)
