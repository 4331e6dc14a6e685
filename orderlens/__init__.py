"""Sales analytics on Spark.

The package turns an order-management source (order headers with versions,
order lines, a product catalog and four small dimensions) into one reusable
sales fact and a catalogue of reports over it: revenue and profit breakdowns,
salesperson, product and supplier rankings, delivery times, discount impact,
period-over-period trends, trailing-month pivots, data-quality audits,
approximate sketches and streaming / incremental maintenance jobs.

Everything is expressed with the DataFrame API so that Catalyst and Adaptive
Query Execution choose the physical plan; no Python runs per row.
"""

from orderlens.sources.tables import SalesTables, load_tables
from orderlens.plans.fact import current_orders, sales_fact, sales_fact_product_supplier
from orderlens.workspace import Workspace, workspace

__all__ = [
    "SalesTables",
    "Workspace",
    "current_orders",
    "load_tables",
    "sales_fact",
    "sales_fact_product_supplier",
    "workspace",
]
