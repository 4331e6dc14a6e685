"""A left join whose larger side may have dominant keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.lookup import bounded_broadcast


def preserving_join(one: DataFrame, many: DataFrame, key: str, broadcast_one_rows: int | None = None, keys: DataFrame | None = None) -> DataFrame:
    """``one LEFT JOIN many ON key`` written so that skew on ``many`` can be split.

    Matching rows come from an inner join (Adaptive Query Execution may split
    a hot key on either side of an inner join, but never the right side of a
    left outer join); rows of ``one`` without a match come from an anti join
    against the distinct keys of ``many``, whose partial aggregation
    collapses a hot key before the shuffle.  Columns of ``many`` are NULL on
    unmatched rows, exactly as in a left outer join.  With
    ``broadcast_one_rows`` the ``one`` side is broadcast into the inner join
    when it has at most that many rows, so ``many`` is not shuffled at all.
    ``keys`` are the keys of ``many`` where a plainer frame has them, so that
    ``many`` is not computed twice.
    """
    # Both joins see the same rows, so a shuffle inside ``one`` runs once; rows without a key match nothing.
    keyless, one = one.where(F.col(key).isNull()), one.where(F.col(key).isNotNull())
    build = bounded_broadcast(one, broadcast_one_rows) if broadcast_one_rows is not None else one
    matched = many.join(build, key, "inner")
    keys = (many if keys is None else keys).select(key).where(F.col(key).isNotNull()).distinct()
    unmatched = one.join(keys, key, "left_anti")
    return matched.unionByName(unmatched.unionByName(keyless), allowMissingColumns=True)
