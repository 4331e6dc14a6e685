"""Latest version of each key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str, version: str, columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    ``columns`` limits the output to the key and those columns, which lets
    the scan read only them (Catalyst does not prune fields of the packed
    struct on its own).

    Rows equal in (key, version) must be identical copies; any of them is
    returned.  ``max_by`` over a struct of the other columns is an aggregate,
    so each task keeps only its newest row per key before the shuffle
    (map-side combine), and repeated deliveries of one key never pile up in a
    single reducer.  The output is hash-partitioned and sorted by ``key``,
    which a following join on ``key`` reuses without another exchange.
    """
    others = [c for c in (columns if columns is not None else df.columns) if c != key]
    picked = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(version)).alias("__latest"))
    return picked.select(key, *[F.col("__latest")[c].alias(c) for c in others])
