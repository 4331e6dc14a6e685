"""Group totals and each row's share of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def share_of_total(
    df: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    total_name: str = "total",
    share_name: str | None = "share",
    scale: float = 1.0,
) -> DataFrame:
    """Add the total of ``value`` over rows sharing ``keys`` and each row's share.

    The total is computed by a separate aggregate (partial sums per task, then
    one row per key) and joined back on the keys with NULL-safe equality, so
    NULL keys form one group.  Unlike ``sum().over(partitionBy(keys))`` this
    does not route every row of a large key through one task; the totals side
    is small and Adaptive Query Execution broadcasts it when its measured size
    allows, otherwise both sides are shuffled and a skewed key is split.
    With no keys the grand total is a scalar subquery evaluated once.
    The share is ``scale * value / total`` as a double, NULL for a NULL or
    zero divisor.
    """
    if not keys:
        total = df.agg(F.sum(value)).scalar()
        out = df.withColumn(total_name, total)
    else:
        renamed = {k: f"__total_key_{i}" for i, k in enumerate(keys)}
        totals = df.groupBy(*keys).agg(F.sum(value).alias(total_name))
        totals = totals.select(*[F.col(k).alias(renamed[k]) for k in keys], total_name)
        cond = [df[k].eqNullSafe(totals[renamed[k]]) for k in keys]
        out = df.join(totals, cond, "left").drop(*renamed.values())
    if share_name is None:
        return out
    share = F.try_divide(F.col(value).cast("double"), F.col(total_name).cast("double"))
    if scale != 1.0:
        share = F.lit(float(scale)) * share
    return out.withColumn(share_name, share)
