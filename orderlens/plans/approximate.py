"""Estimates for very large facts: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``), which
merge per task and per key without shuffling the distinct values; quantiles
use Greenwald-Khanna summaries (``percentile_approx``); heavy hitters use
frequent-item sketches (``approx_top_k``).  All are mergeable, so results do not depend on partitioning beyond their error bounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import gross_value
from orderlens.plans.common import typed

# Relative standard deviation of the distinct-count sketches: 0.5% keeps
# every group within 2% of the exact count with a wide margin.
DISTINCT_RSD = 0.005

# Accuracy of the quantile summaries (relative rank error 1 / accuracy).
QUANTILE_ACCURACY = 50_000


def approx_distinct_orders_by_category(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per category: exact fact rows and estimated distinct orders."""
    out = fact.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_orders"),
    )
    return typed(out, [("category_name", "string"), ("fact_rows", "bigint"), ("approx_orders", "double")])


def approx_distinct_products_by_region(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per raw region (NULL shown as NULL): estimated distinct non-NULL product ids."""
    out = fact.groupBy("region").agg(F.approx_count_distinct("product_id", rsd).cast("double").alias("approx_products"))
    return typed(out, [("region", "string"), ("approx_products", "double")])


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per raw region: valued orders and estimated median and 90th percentile of order value."""
    per_order = (
        fact.groupBy("order_id", "region")
        .agg(F.sum(gross_value("price", "quantity")).alias("value"))
        .where(F.col("value").isNotNull())
    )
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9], accuracy)
    out = per_order.groupBy("region").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "region", "orders", F.col("q")[0].alias("median_value"), F.col("q")[1].alias("p90_value")
    )
    return typed(out, [("region", "string"), ("orders", "bigint"), ("median_value", "double"), ("p90_value", "double")])


def heavy_hitter_products(lines: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Products holding at least ``threshold`` of all order lines with a product id, with their estimated share.

    Each task keeps a sketch of its most frequent products, and only the
    sketches are merged: one scan, and no shuffle of product ids.  A sketch
    that tracks ``n`` products overstates a count by at most 3.5 / n of all
    lines, here 3.5 % of the threshold, and never understates it, so no
    product at or above the threshold is missed.
    """
    most, tracked = math.ceil(1.1 / threshold), math.ceil(100 / threshold)
    known = lines.where(F.col("product_id").isNotNull())
    sketch = known.agg(F.expr(f"approx_top_k(product_id, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    shares = sketch.select(F.inline("top"), "total").select(F.col("item").alias("product_id"), (F.col("count") / F.col("total")).alias("est_share"))
    return typed(shares.where(F.col("est_share") >= F.lit(threshold)), [("product_id", "bigint"), ("est_share", "double")])
