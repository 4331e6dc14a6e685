"""Elapsed-time statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def duration_stats(days: Column, names: Sequence[str] = ("min_days", "avg_days", "max_days")) -> list[Column]:
    """Aggregates: min, truncated mean and max of ``days`` (NULLs skipped).

    The mean is the integer sum divided by the number of non-NULL values,
    truncated toward zero, as an int.  All three are NULL when no value is
    present.  Returned as aggregate columns so callers can combine them with
    other measures in a single ``agg``.
    """
    lo, mean, hi = names
    total = F.sum(days.cast("bigint"))
    count = F.count(days)
    truncated = F.when(count > 0, (total / count).cast("bigint"))
    return [
        F.min(days).alias(lo),
        truncated.cast("int").alias(mean),
        F.max(days).alias(hi),
    ]
