"""Labelling values by right-closed ranges."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(value: Column, edges: Sequence, labels: Sequence[str]) -> Column:
    """Label ``value`` by ranges.

    ``labels[0]`` is the value equal to ``edges[0]``; ``labels[i]`` for
    ``0 < i < len(edges)`` is ``(edges[i-1], edges[i]]``; the last label is
    everything above ``edges[-1]``.  Values below ``edges[0]`` and NULL get
    NULL.  Edges are compared as exact decimals when given as ``Decimal`` or
    text, so a decimal(4, 3) discount of 0.2 falls in ``(0, 0.2]``.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("band needs one more label than edges")
    lits = [F.lit(Decimal(str(e))) if not isinstance(e, Column) else e for e in edges]
    expr = F.when(value == lits[0], F.lit(labels[0]))
    for i in range(1, len(lits)):
        expr = expr.when((value > lits[i - 1]) & (value <= lits[i]), F.lit(labels[i]))
    return expr.when(value > lits[-1], F.lit(labels[-1]))
