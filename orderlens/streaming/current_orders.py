"""Current state of every order, maintained from arriving order versions.

Each batch appends its order versions.  An order's current row is its
version with the newest ``updated_at``, so a late older version and an exact
repeat change nothing, and the result does not depend on how the versions
were split into batches.

A batch can also store its effect on per-month order counts: -1 for the
state in which it found each order and +1 for the one in which it left it.
Monthly counts are then the sum of a tiny table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from orderlens.functions.measures import month_text
from orderlens.operators.latest import latest_version
from orderlens.plans.common import typed
from orderlens.sources.schemas import SALES_ORDERS
from orderlens.streaming.change_table import ChangeTable, all_rows, newest_version

STATUS = StructType([StructField("ordermonth", StringType()), StructField("orders", LongType()), StructField("shipped_orders", LongType())])


def current_orders_table(spark: SparkSession, location: str, buckets: int = 64) -> ChangeTable:
    """The stored current-orders table at ``location``."""
    return ChangeTable(spark, location, SALES_ORDERS, "order_id", newest_version("order_id", "updated_at"), buckets)


def status_table(spark: SparkSession, location: str) -> ChangeTable:
    """The stored changes of per-month order counts at ``location``."""
    return ChangeTable(spark, location, STATUS, "ordermonth", all_rows, buckets=1)


def _status(df: DataFrame, sign: int) -> DataFrame:
    return df.select(
        month_text("order_date").alias("ordermonth"),
        F.lit(sign).cast("bigint").alias("orders"),
        F.when(F.col("shipped_date").isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("bigint").alias("shipped_orders"),
    )


def _summed(df: DataFrame) -> DataFrame:
    return df.groupBy("ordermonth").agg(F.sum("orders").alias("orders"), F.sum("shipped_orders").alias("shipped_orders"))


def merge_order_versions(table: ChangeTable, versions: DataFrame, batch_id: int, status: ChangeTable | None = None) -> None:
    """Add one batch of order versions to ``table``, and its change of the monthly counts to ``status`` (idempotent per ``batch_id``)."""
    table.append(batch_id, latest_version(versions, "order_id", "updated_at"))
    if status and status.last_batch() < batch_id:
        keys = table.batch(batch_id)
        changes = _status(table.rows(keys, before=batch_id + 1), 1).unionByName(_status(table.rows(keys, before=batch_id), -1))
        status.append(batch_id, _summed(changes).where("orders <> 0 OR shipped_orders <> 0"))


def monthly_status_counts(status: ChangeTable) -> DataFrame:
    """Per order month: current orders, shipped and unshipped."""
    out = _summed(status.rows()).where("orders > 0").withColumn("unshipped_orders", F.col("orders") - F.col("shipped_orders")).orderBy("ordermonth")
    return typed(out, [("ordermonth", "string"), ("orders", "bigint"), ("shipped_orders", "bigint"), ("unshipped_orders", "bigint")])


def start_current_orders_stream(
    versions: DataFrame,
    table: ChangeTable,
    checkpoint: str,
    status: ChangeTable | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start a stream that merges every micro-batch of ``versions`` into ``table``.

    ``versions`` is a streaming DataFrame with the ``sales_orders`` columns.
    The checkpoint records applied batches; after a restart Spark replays the
    last unfinished batch with the same id, which the merge absorbs.
    """
    writer = versions.writeStream.foreachBatch(lambda df, batch_id: merge_order_versions(table, df, batch_id, status))
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
