"""Size-checked broadcast for dimension lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    Above the bound the frame is returned unchanged and the planner picks a
    shuffle join, with Adaptive Query Execution still free to broadcast it
    later from measured sizes.
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows.

    The check fetches at most ``max_rows + 1`` one-column rows with
    ``take``, which scans partitions incrementally and stops as soon as the
    bound is exceeded, so it stays cheap when the table is large.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), max_rows)
    if key in _TOO_LARGE:
        return False
    if len(df.select(F.lit(1)).take(max_rows + 1)) <= max_rows:
        return True
    _TOO_LARGE.add(key)
    return False


# Plans found above their bound in this application.  Only that outcome is
# remembered: tables grow, so a table once too large stays too large, while
# one found small is checked again on every use (a long-running job may see
# it grow past the bound).
_TOO_LARGE: set[tuple] = set()
