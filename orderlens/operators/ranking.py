"""Global and per-group top-k.

Both keep exactly ``n`` rows (per group) with no widening on ties, so callers
pass a complete ordering: the ranking measure followed by tie-break keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of ``df`` under ``order``.

    ``orderBy`` followed by ``limit`` plans as ``TakeOrderedAndProject``: every
    task keeps its own best ``n`` rows and only those reach the final merge, so
    the cost is one scan with no full sort and no shuffle of the input.
    """
    return df.orderBy(*order).limit(n)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str | None = None,
) -> DataFrame:
    """At most ``n`` rows per distinct ``keys`` (NULL keys form a group).

    A ``row_number`` filter on a literal ``n`` lets Spark insert a
    ``WindowGroupLimit`` below the shuffle, so each task forwards at most
    ``n`` rows per group and a hot group does not overload one reducer.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    name = rank_col or "__rank"
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(n))
    return ranked if rank_col else ranked.drop(name)
