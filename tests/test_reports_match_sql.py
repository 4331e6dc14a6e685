"""Every report matches its DuckDB statement on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from orderlens import jobs
from orderlens.plans import baskets, customers, discounts, employees, fact, forecast, orders, products, quality, returns, revenue, shipping, suppliers, trends
from tests.conftest import data_dir
from tests.oracle import compare_rows, duckdb_connection

CASES = {
    "products_bought_together": (jobs.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "revenue_after_returns": (jobs.revenue_after_returns, returns.REVENUE_AFTER_RETURNS_SQL),
    "top_customers_by_revenue": (jobs.top_customers_by_revenue, customers.TOP_CUSTOMERS_BY_REVENUE_SQL),
    "customer_cohort_retention": (jobs.customer_cohort_retention, customers.COHORT_RETENTION_SQL),
    "product_demand_forecast": (jobs.product_demand_forecast, forecast.PRODUCT_DEMAND_FORECAST_SQL),
    "employee_quarterly_kpi": (jobs.employee_quarterly_kpi, employees.EMPLOYEE_QUARTERLY_KPI_SQL),
    "sales_fact": (jobs.sales_fact, fact.SALES_FACT_SQL),
    "sales_fact_product_supplier": (jobs.sales_fact_product_supplier, fact.SALES_FACT_PRODUCT_SUPPLIER_SQL),
    "revenue_profit_total": (jobs.revenue_profit_total, revenue.REVENUE_PROFIT_TOTAL_SQL),
    "revenue_by_year": (jobs.revenue_by_year, revenue.REVENUE_BY_YEAR_SQL),
    "revenue_by_category": (jobs.revenue_by_category, revenue.REVENUE_BY_CATEGORY_SQL),
    "revenue_by_region": (jobs.revenue_by_region, revenue.REVENUE_BY_REGION_SQL),
    "orders_by_region": (jobs.orders_by_region, revenue.ORDERS_BY_REGION_SQL),
    "revenue_by_year_category": (jobs.revenue_by_year_category, revenue.REVENUE_BY_YEAR_CATEGORY_SQL),
    "revenue_by_employee_year": (jobs.revenue_by_employee_year, revenue.REVENUE_BY_EMPLOYEE_YEAR_SQL),
    "revenue_by_country": (jobs.revenue_by_country, revenue.REVENUE_BY_COUNTRY_SQL),
    "supplier_revenue_profit": (jobs.supplier_revenue_profit, revenue.SUPPLIER_REVENUE_PROFIT_SQL),
    "top_employees_by_revenue": (jobs.top_employees_by_revenue, employees.TOP_EMPLOYEES_BY_REVENUE_SQL),
    "top_employees_per_category": (jobs.top_employees_per_category, employees.TOP_EMPLOYEES_PER_CATEGORY_SQL),
    "employee_share_of_category": (jobs.employee_share_of_category, employees.EMPLOYEE_SHARE_OF_CATEGORY_SQL),
    "top_employees_by_orders_per_category": (
        jobs.top_employees_by_orders_per_category,
        employees.TOP_EMPLOYEES_BY_ORDERS_PER_CATEGORY_SQL,
    ),
    "employee_category_mix": (jobs.employee_category_mix, employees.EMPLOYEE_CATEGORY_MIX_SQL),
    "employee_category_profit_mix": (jobs.employee_category_profit_mix, employees.EMPLOYEE_CATEGORY_PROFIT_MIX_SQL),
    "employee_kpi_report": (jobs.employee_kpi_report, employees.EMPLOYEE_KPI_SQL),
    "employee_kpi_by_year": (jobs.employee_kpi_by_year, employees.EMPLOYEE_KPI_BY_YEAR_SQL),
    "employee_shipping_times": (jobs.employee_shipping_times, employees.EMPLOYEE_SHIPPING_TIMES_SQL),
    "employee_monthly_revenue_trend": (jobs.employee_monthly_revenue_trend, employees.EMPLOYEE_MONTHLY_REVENUE_TREND_SQL),
    "employee_top_products": (jobs.employee_top_products, employees.EMPLOYEE_TOP_PRODUCTS_SQL),
    "top_products_by_revenue": (jobs.top_products_by_revenue, products.TOP_PRODUCTS_BY_REVENUE_SQL),
    "top_products_per_category": (jobs.top_products_per_category, products.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "recent_top_products_per_category": (jobs.recent_top_products_per_category, products.RECENT_TOP_PRODUCTS_PER_CATEGORY_SQL),
    "top_products_by_profit": (jobs.top_products_by_profit, products.TOP_PRODUCTS_BY_PROFIT_SQL),
    "top_products_by_selling_price": (jobs.top_products_by_selling_price, products.TOP_PRODUCTS_BY_SELLING_PRICE_SQL),
    "product_trailing_months_report": (jobs.product_trailing_months_report, products.PRODUCT_TRAILING_MONTHS_SQL),
    "category_trailing_months_report": (jobs.category_trailing_months_report, products.CATEGORY_TRAILING_MONTHS_SQL),
    "product_share_of_category": (jobs.product_share_of_category, products.PRODUCT_SHARE_OF_CATEGORY_SQL),
    "top_products_per_region": (jobs.top_products_per_region, products.TOP_PRODUCTS_PER_REGION_SQL),
    "unsold_products": (jobs.unsold_products, products.UNSOLD_PRODUCTS_SQL),
    "product_year_over_year": (jobs.product_year_over_year, products.PRODUCT_YEAR_OVER_YEAR_SQL),
    "top_orders_by_value": (jobs.top_orders_by_value, orders.TOP_ORDERS_BY_VALUE_SQL),
    "top_orders_by_selling_price": (jobs.top_orders_by_selling_price, orders.TOP_ORDERS_BY_SELLING_PRICE_SQL),
    "order_summary": (jobs.order_summary, orders.ORDER_SUMMARY_SQL),
    "order_value_bands": (jobs.order_value_bands, orders.ORDER_VALUE_BANDS_SQL),
    "unshipped_order_backlog": (jobs.unshipped_order_backlog, orders.UNSHIPPED_ORDER_BACKLOG_SQL),
    "shipping_by_country": (jobs.shipping_by_country, shipping.SHIPPING_BY_COUNTRY_SQL),
    "shipping_by_category": (jobs.shipping_by_category, shipping.SHIPPING_BY_CATEGORY_SQL),
    "shipping_overall": (jobs.shipping_overall, shipping.SHIPPING_OVERALL_SQL),
    "shipping_by_shipper": (jobs.shipping_by_shipper, shipping.SHIPPING_BY_SHIPPER_SQL),
    "shipping_duration_monthly": (jobs.shipping_duration_monthly, shipping.SHIPPING_DURATION_MONTHLY_SQL),
    "top_cities_by_orders": (jobs.top_cities_by_orders, shipping.TOP_CITIES_BY_ORDERS_SQL),
    "top_cities_per_region": (jobs.top_cities_per_region, shipping.TOP_CITIES_PER_REGION_SQL),
    "discount_impact_report": (jobs.discount_impact_report, discounts.DISCOUNT_IMPACT_SQL),
    "category_discount_summary": (jobs.category_discount_summary, discounts.CATEGORY_DISCOUNT_SUMMARY_SQL),
    "category_discount_rate": (jobs.category_discount_rate, discounts.CATEGORY_DISCOUNT_RATE_SQL),
    "discount_band_by_year": (jobs.discount_band_by_year, discounts.DISCOUNT_BAND_BY_YEAR_SQL),
    "supplier_order_score": (jobs.supplier_order_score, suppliers.SUPPLIER_ORDER_SCORE_SQL),
    "top_suppliers_by_orders": (jobs.top_suppliers_by_orders, suppliers.TOP_SUPPLIERS_BY_ORDERS_SQL),
    "monthly_revenue_trend": (jobs.monthly_revenue_trend, trends.MONTHLY_REVENUE_TREND_SQL),
    "category_monthly_revenue_trend": (jobs.category_monthly_revenue_trend, trends.CATEGORY_MONTHLY_REVENUE_TREND_SQL),
    "yearly_revenue_growth_by_region": (jobs.yearly_revenue_growth_by_region, trends.YEARLY_REVENUE_GROWTH_BY_REGION_SQL),
    "trailing_six_month_revenue_by_region": (
        jobs.trailing_six_month_revenue_by_region,
        trends.TRAILING_SIX_MONTH_REVENUE_BY_REGION_SQL,
    ),
    "country_year_revenue_pivot": (jobs.country_year_revenue_pivot, trends.COUNTRY_YEAR_REVENUE_PIVOT_SQL),
    "order_line_validation": (jobs.order_line_validation, quality.ORDER_LINE_VALIDATION_SQL),
    "order_header_validation": (jobs.order_header_validation, quality.ORDER_HEADER_VALIDATION_SQL),
    "referential_integrity_audit": (jobs.referential_integrity_audit, quality.REFERENTIAL_INTEGRITY_AUDIT_SQL),
    "duplicate_line_audit": (jobs.duplicate_line_audit, quality.DUPLICATE_LINE_AUDIT_SQL),
    "late_arrival_report": (jobs.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    "category_share_by_region": (jobs.category_share_by_region, revenue.CATEGORY_SHARE_BY_REGION_SQL),
    "price_realization_by_category": (jobs.price_realization_by_category, products.PRICE_REALIZATION_BY_CATEGORY_SQL),
    "discontinued_product_sales": (jobs.discontinued_product_sales, products.DISCONTINUED_PRODUCT_SALES_SQL),
    "shipping_on_time_by_region": (jobs.shipping_on_time_by_region, shipping.SHIPPING_ON_TIME_BY_REGION_SQL),
    "revenue_by_employee_tenure": (jobs.revenue_by_employee_tenure, employees.REVENUE_BY_EMPLOYEE_TENURE_SQL),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections():
    return {}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, connections, folder, name):
    root = data_dir(folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    if folder not in connections:
        connections[folder] = duckdb_connection(root)
    job, sql = CASES[name]
    rows = job(spark, root).collect()
    expected = connections[folder].sql(sql).fetchall()
    assert compare_rows(rows, expected) == []
