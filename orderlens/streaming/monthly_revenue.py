"""Monthly gross revenue kept current while order lines and order versions stream in.

A table keeps what every micro-batch brought for each order: its newest
version's month, and the revenue and number of its lines.  Lines that come
before their order wait there, and when a newer version moves an order to
another month, its revenue moves along.  No line is ever too late.

Each micro-batch takes the orders it touched out of their old months and adds
them to the new ones.  These few rows are appended to a second table, and the
monthly result is their sum.  After a stop, replaying the batch repeats only
the step that is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType

from orderlens.functions.measures import gross_value, month_text
from orderlens.plans.common import typed
from orderlens.streaming.change_table import ChangeTable, all_rows

#: Revenue, lines with a value, and all lines.  Revenue without any valued line is NULL, not 0.
SUMS = [StructField("revenue", DecimalType(38, 4)), StructField("valued", LongType()), StructField("lines", LongType())]
CHANGES = StructType([StructField("ordermonth", StringType()), *SUMS])
ORDERS = StructType([StructField("order_id", LongType()), StructField("order_date", DateType()), StructField("updated_at", TimestampNTZType()), *SUMS])


def revenue_table(spark: SparkSession, location: str) -> ChangeTable:
    """The stored changes of monthly revenue at ``location``."""
    return ChangeTable(spark, location, CHANGES, "ordermonth", all_rows, buckets=1)


def _orders_table(table: ChangeTable, buckets: int) -> ChangeTable:
    """What each batch brought for its orders, stored beside the monthly changes."""
    return ChangeTable(table.spark, f"{table.location}/orders", ORDERS, "order_id", all_rows, buckets)


def _events(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Lines and order versions as one stream with the columns of ``ORDERS``."""
    value = gross_value().cast("decimal(38,4)")
    sold = lines.select("order_id", value.alias("revenue"), value.isNotNull().cast("bigint").alias("valued"), F.lit(1).cast("bigint").alias("lines"))
    return sold.unionByName(versions.select("order_id", "order_date", "updated_at"), allowMissingColumns=True).where("order_id IS NOT NULL")


def _per_order(events: DataFrame) -> DataFrame:
    newest = F.max_by("order_date", "updated_at").alias("order_date"), F.max("updated_at").alias("updated_at")
    return events.groupBy("order_id").agg(*newest, *(F.coalesce(F.sum(f.name), F.lit(0)).alias(f.name) for f in SUMS))


def _follow(history: DataFrame, batch_id: int) -> DataFrame:
    """The orders in ``history`` as they were before the batch, negated, and as they are after it."""

    def state(sign: int, counts: Column) -> Column:
        month = month_text(F.max_by("order_date", F.when(counts, F.col("updated_at")))).alias("ordermonth")
        return F.struct(month, *((sign * F.sum(F.when(counts, F.col(f.name)))).cast(f.dataType).alias(f.name) for f in SUMS))

    both = F.array(state(-1, F.col("batch") < batch_id), state(1, F.lit(True)))
    return history.groupBy("order_id").agg(both.alias("states")).select(F.inline("states")).where("ordermonth IS NOT NULL AND lines <> 0")


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("ordermonth").agg(*(F.sum(c).alias(c) for c in ("revenue", "valued", "lines")))


def monthly_revenue(table: ChangeTable) -> DataFrame:
    """Per order month: gross value and number of the lines of known orders."""
    out = _summed(table.rows()).where("lines > 0").withColumn("revenue", F.when(F.col("valued") > 0, F.col("revenue"))).orderBy("ordermonth")
    return typed(out, [("ordermonth", "string"), ("revenue", "decimal(38,4)"), ("lines", "bigint")])


def start_monthly_revenue_stream(
    lines: DataFrame, versions: DataFrame, table: ChangeTable, checkpoint: str, trigger: dict | None = None, buckets: int = 64
) -> StreamingQuery:
    """Start the stream; after every trigger :func:`monthly_revenue` of ``table`` is up to date.

    ``lines`` and ``versions`` are streaming DataFrames of order lines and
    order versions.  Set ``buckets`` as for any change table of all orders.
    """
    orders = _orders_table(table, buckets)

    def apply(events: DataFrame, batch_id: int) -> None:
        orders.append(batch_id, _per_order(events))
        if table.last_batch() < batch_id:
            history = orders.history(orders.batch(batch_id), before=batch_id + 1)
            table.append(batch_id, _summed(_follow(history, batch_id)))

    writer = _events(lines, versions).writeStream.foreachBatch(apply)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()
