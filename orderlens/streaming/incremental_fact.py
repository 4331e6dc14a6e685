"""Incremental maintenance of the stored sales fact.

A batch of new order versions and lines touches some orders.  The fact rows
of these orders are computed anew, from all versions and lines received for
them so far, and appended; an order's present rows are those of the last batch
that touched it.  Nothing else is written (see
:mod:`orderlens.streaming.change_table`).

Versions, lines and fact rows are three tables, appended in this order.  After
a stop, replaying the batch repeats only the steps that are missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

from orderlens.plans.fact import FACT_COLUMNS, sales_fact
from orderlens.sources.schemas import ORDER_DETAILS
from orderlens.sources.tables import SalesTables
from orderlens.streaming.change_table import ChangeTable, all_rows, newest_batch
from orderlens.streaming.current_orders import current_orders_table, merge_order_versions

FACT_SCHEMA = StructType(
    [
        StructField(name, dtype, True)
        for name, dtype in zip(
            [n for n, _ in FACT_COLUMNS],
            [
                IntegerType(), LongType(), LongType(), StringType(), DecimalType(38, 4), LongType(), DecimalType(4, 3),
                StringType(), StringType(), StringType(), DateType(), DateType(), StringType(), StringType(), StringType(),
                DecimalType(19, 4), IntegerType(), LongType(),
            ],
        )
    ]
)


class IncrementalFact:
    """The stored sales fact plus the orders and lines needed to update it batch by batch."""

    def __init__(self, spark: SparkSession, location: str, dimensions: SalesTables, buckets: int = 64):
        location = location.rstrip("/")
        self.dimensions = dimensions
        self.orders = current_orders_table(spark, f"{location}/orders", buckets)
        self.lines = ChangeTable(spark, f"{location}/lines", ORDER_DETAILS, "order_id", all_rows, buckets)
        self.fact_table = ChangeTable(spark, f"{location}/fact", FACT_SCHEMA, "order_id", newest_batch("order_id"), buckets)

    def apply(self, batch_id: int, versions: DataFrame, lines: DataFrame) -> None:
        """Apply one batch of new order versions and new order lines (idempotent per id; ids increase)."""
        if self.fact_table.last_batch() >= batch_id:
            return
        merge_order_versions(self.orders, versions, batch_id)
        self.lines.append(batch_id, lines.where("order_id IS NOT NULL"))
        touched = self.orders.batch(batch_id).select("order_id").union(self.lines.batch(batch_id).select("order_id")).distinct()
        known = self.dimensions.replace(sales_orders=self.orders.rows(touched), order_details=self.lines.rows(touched))
        self.fact_table.append(batch_id, sales_fact(known))

    def fact(self) -> DataFrame:
        """The stored fact rows."""
        return self.fact_table.rows()
