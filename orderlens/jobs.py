"""Job entry points: each takes a session and the folder of the source tables.

Every job reads the seven source tables under ``root`` (sharing one sales
fact per session and folder, see :mod:`orderlens.workspace`) and returns a
lazy DataFrame.  Parameters of the underlying reports keep their defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans import approximate, baskets, customers, discounts, employees, forecast, orders, products, publish, quality
from orderlens.plans import returns, revenue, shipping, suppliers, trends
from orderlens.sources.tables import read_table
from orderlens.workspace import materialize, workspace


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return workspace(spark, root).fact


def _tables(spark: SparkSession, root: str):
    return workspace(spark, root).tables


# The fact itself.
def sales_fact(spark: SparkSession, root: str) -> DataFrame:
    return _fact(spark, root)


def sales_fact_product_supplier(spark: SparkSession, root: str) -> DataFrame:
    return workspace(spark, root).fact_product_supplier


# Revenue breakdowns.
def revenue_profit_total(spark, root):
    return revenue.revenue_profit_total(_fact(spark, root))


def revenue_by_year(spark, root):
    return revenue.revenue_by_year(_fact(spark, root))


def revenue_by_category(spark, root):
    return revenue.revenue_by_category(_fact(spark, root))


def revenue_by_region(spark, root):
    return revenue.revenue_by_region(_fact(spark, root))


def orders_by_region(spark, root):
    return revenue.orders_by_region(_fact(spark, root))


def revenue_by_year_category(spark, root):
    return revenue.revenue_by_year_category(_fact(spark, root))


def revenue_by_employee_year(spark, root):
    return revenue.revenue_by_employee_year(_fact(spark, root))


def revenue_by_country(spark, root):
    return revenue.revenue_by_country(_fact(spark, root))


def category_share_by_region(spark, root):
    return revenue.category_share_by_region(_fact(spark, root))


def supplier_revenue_profit(spark, root):
    return revenue.supplier_revenue_profit(workspace(spark, root).fact_product_supplier)


# Salespeople.
def top_employees_by_revenue(spark, root):
    return employees.top_employees_by_revenue(_fact(spark, root))


def top_employees_per_category(spark, root):
    return employees.top_employees_per_category(_fact(spark, root))


def employee_share_of_category(spark, root):
    return employees.employee_share_of_category(_fact(spark, root))


def top_employees_by_orders_per_category(spark, root):
    return employees.top_employees_by_orders_per_category(_fact(spark, root))


def employee_category_mix(spark, root):
    return publish.refresh_employee_category_mix(spark, root)


def employee_category_profit_mix(spark, root):
    return employees.employee_category_profit_mix(_fact(spark, root))


def employee_kpi_report(spark, root):
    return publish.refresh_employee_kpi(spark, root)


def employee_kpi_by_year(spark, root):
    return employees.employee_kpi_by_year(_fact(spark, root))


def employee_shipping_times(spark, root):
    return employees.employee_shipping_times(_fact(spark, root))


def employee_monthly_revenue_trend(spark, root):
    return employees.employee_monthly_revenue_trend(_fact(spark, root))


def revenue_by_employee_tenure(spark, root):
    return employees.revenue_by_employee_tenure(_fact(spark, root), _tables(spark, root))


def employee_top_products(spark, root):
    return employees.employee_top_products(_fact(spark, root))


# Products.
def top_products_by_revenue(spark, root):
    return products.top_products_by_revenue(_fact(spark, root))


def top_products_per_category(spark, root):
    return products.top_products_per_category(_fact(spark, root))


def recent_top_products_per_category(spark, root):
    return products.recent_top_products_per_category(_fact(spark, root))


def top_products_by_profit(spark, root):
    return products.top_products_by_profit(_fact(spark, root))


def top_products_by_selling_price(spark, root):
    return products.top_products_by_selling_price(_fact(spark, root))


def product_trailing_months_report(spark, root):
    return publish.refresh_product_performance(spark, root)


def category_trailing_months_report(spark, root):
    return products.category_trailing_months(_fact(spark, root))


def product_share_of_category(spark, root):
    return products.product_share_of_category(_fact(spark, root))


def top_products_per_region(spark, root):
    return products.top_products_per_region(_fact(spark, root))


def unsold_products(spark, root):
    return products.unsold_products(_tables(spark, root))


def price_realization_by_category(spark, root):
    return products.price_realization_by_category(_fact(spark, root), _tables(spark, root))


def discontinued_product_sales(spark, root):
    return products.discontinued_product_sales(_fact(spark, root), _tables(spark, root))


def product_year_over_year(spark, root):
    return products.product_year_over_year(_fact(spark, root))


# Orders.
def top_orders_by_value(spark, root):
    return orders.top_orders_by_value(_fact(spark, root))


def top_orders_by_selling_price(spark, root):
    return orders.top_orders_by_selling_price(_fact(spark, root))


def order_summary(spark, root):
    return orders.order_summary(_tables(spark, root))


def order_value_bands(spark, root):
    return orders.order_value_bands(_fact(spark, root))


def unshipped_order_backlog(spark, root):
    return orders.unshipped_order_backlog(_tables(spark, root))


# Shipping and destinations.
def shipping_by_country(spark, root):
    return shipping.shipping_by_country(_fact(spark, root))


def shipping_by_category(spark, root):
    return shipping.shipping_by_category(_fact(spark, root))


def shipping_overall(spark, root):
    return shipping.shipping_overall(_tables(spark, root))


def shipping_by_shipper(spark, root):
    return shipping.shipping_by_shipper(_tables(spark, root))


def shipping_duration_monthly(spark, root):
    return shipping.shipping_duration_monthly(_tables(spark, root))


def shipping_on_time_by_region(spark, root):
    return shipping.shipping_on_time_by_region(_tables(spark, root))


def top_cities_by_orders(spark, root):
    return shipping.top_cities_by_orders(_fact(spark, root))


def top_cities_per_region(spark, root):
    return shipping.top_cities_per_region(_tables(spark, root))


# Discounts.
def discount_impact_report(spark, root):
    return publish.refresh_discount_report(spark, root)


def category_discount_summary(spark, root):
    return discounts.category_discount_summary(_fact(spark, root))


def category_discount_rate(spark, root):
    return discounts.category_discount_rate(_fact(spark, root))


def discount_band_by_year(spark, root):
    return discounts.discount_band_by_year(_fact(spark, root))


# Baskets, demand and returns.
def products_bought_together(spark, root):
    tables = _tables(spark, root)
    return baskets.products_bought_together(tables.order_details, tables.products)


def product_demand_forecast(spark, root):
    tables = _tables(spark, root)
    return forecast.product_demand_forecast(tables.sales_orders, tables.order_details)


def revenue_after_returns(spark, root):
    fact = _fact(spark, root)
    checked = materialize(spark, returns.checked_returns(read_table(spark, root, "order_returns"), fact, _tables(spark, root).order_details), "returns")
    publish.publish(returns.rejected_returns(checked), "quarantined_returns")
    return returns.revenue_after_returns(fact, checked)


# Customers.
def top_customers_by_revenue(spark, root):
    return customers.top_customers_by_revenue(_fact(spark, root), read_table(spark, root, "order_customers"), read_table(spark, root, "sales_customers"))


def customer_cohort_retention(spark, root):
    buyers = (read_table(spark, root, name) for name in ("order_customers", "sales_customers"))
    return customers.cohort_retention(_tables(spark, root).sales_orders, *buyers)


# Suppliers.
def supplier_order_score(spark, root):
    return suppliers.supplier_order_score(_tables(spark, root))


def top_suppliers_by_orders(spark, root):
    return suppliers.top_suppliers_by_orders(_tables(spark, root))


# Trends.
def monthly_revenue_trend(spark, root):
    return publish.refresh_monthly_revenue_trend(spark, root)


def category_monthly_revenue_trend(spark, root):
    return trends.category_monthly_revenue_trend(_fact(spark, root))


def yearly_revenue_growth_by_region(spark, root):
    return trends.yearly_revenue_growth_by_region(_fact(spark, root))


def trailing_six_month_revenue_by_region(spark, root):
    return trends.trailing_revenue_by_region(_fact(spark, root), months=6)


def country_year_revenue_pivot(spark, root):
    return trends.country_year_revenue_pivot(_fact(spark, root))


# Estimates.
def approx_distinct_orders_by_category(spark, root):
    return approximate.approx_distinct_orders_by_category(_fact(spark, root))


def approx_distinct_products_by_region(spark, root):
    return approximate.approx_distinct_products_by_region(_fact(spark, root))


def approx_order_value_quantiles(spark, root):
    return approximate.approx_order_value_quantiles(_fact(spark, root))


def approx_top_products(spark, root):
    return approximate.heavy_hitter_products(_tables(spark, root).order_details)


# Data quality.
def order_line_validation(spark, root):
    tables = _tables(spark, root)
    publish.publish(quality.validated_lines(tables), "validated_order_lines")
    return publish.publish(quality.rejected_lines(tables), "quarantined_order_lines")


def order_header_validation(spark, root):
    return publish.publish(quality.flagged_orders(_tables(spark, root)), "quarantined_orders")


def referential_integrity_audit(spark, root):
    return quality.referential_integrity_audit(_tables(spark, root))


def duplicate_line_audit(spark, root):
    return quality.duplicate_line_audit(_tables(spark, root).order_details)


def late_arrival_report(spark, root):
    return quality.late_arrival_report(_tables(spark, root))


# Stored reports.
def published_reports_refresh(spark, root):
    return publish.refresh_all_reports(spark, root)


def stored_reports_reconciliation(spark, root):
    return publish.reconcile_reports(spark, root)


def employee_quarterly_kpi(spark, root):
    return publish.refresh_employee_quarterly_kpi(spark, root)
