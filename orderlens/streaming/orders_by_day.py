"""Current orders stored by order day, with a lookup from each order to its day and version.

A batch of order versions rewrites only the days on which an order changed,
arrived or left.  A rewritten day is appended as a whole and takes the place
of its earlier rows (see :mod:`orderlens.streaming.change_table`), so tools that
read a few days read only their folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderlens.operators.latest import latest_version
from orderlens.sources.schemas import SALES_ORDERS
from orderlens.streaming.change_table import ChangeTable, newest_batch
from orderlens.workspace import materialize

LOOKUP = StructType([f for f in SALES_ORDERS.fields if f.name in ("order_id", "order_date", "updated_at")])


class OrdersByDay:
    """The day table and the lookup, kept in step."""

    def __init__(self, spark: SparkSession, location: str, buckets: int = 64):
        location = location.rstrip("/")
        self.spark = spark
        self.days = ChangeTable(spark, f"{location}/days", SALES_ORDERS, "order_date", newest_batch("order_date"), buckets=None)
        self.lookup = ChangeTable(spark, f"{location}/lookup", LOOKUP, "order_id", newest_batch("order_id"), buckets)

    def apply(self, batch_id: int, versions: DataFrame) -> None:
        """Merge one batch of order versions (idempotent per id; ids increase)."""
        if self.lookup.last_batch() >= batch_id:
            return
        # State is read as of the batch before, so a replay after a stop finds the same changes.
        arrived = materialize(self.spark, latest_version(versions.select(*SALES_ORDERS.fieldNames()), "order_id", "updated_at"), "arrived-orders")
        found = self.lookup.rows(arrived, before=batch_id)
        found = found.select("order_id", F.col("order_date").alias("old_day"), F.col("updated_at").alias("old_version"))
        changed = arrived.join(found, "order_id", "left").where("old_version IS NULL OR updated_at > old_version").drop("old_version")
        changed = materialize(self.spark, changed, "changed-orders")

        days = changed.select(F.explode(F.array("order_date", "old_day")).alias("order_date")).where("order_date IS NOT NULL").distinct()
        kept = self.days.rows(days, before=batch_id).join(changed.select("order_id"), "order_id", "left_anti")
        # A row without an order keeps each day in the batch, even one that its last order has left.
        marks = days.select(*(F.col(f.name) if f.name == "order_date" else F.lit(None).cast(f.dataType).alias(f.name) for f in SALES_ORDERS.fields))
        self.days.append(batch_id, kept.where("order_id IS NOT NULL").unionByName(changed.drop("old_day")).unionByName(marks))
        self.lookup.append(batch_id, changed)

    def orders(self) -> DataFrame:
        """The current row of every order."""
        return self.days.rows().where("order_id IS NOT NULL")

    def start(self, versions: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Merge every micro-batch of a stream of order versions."""
        writer = versions.writeStream.foreachBatch(lambda df, batch_id: self.apply(batch_id, df)).option("checkpointLocation", checkpoint)
        return (writer.trigger(**trigger) if trigger else writer).start()
