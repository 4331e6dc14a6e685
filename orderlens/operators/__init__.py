"""Reusable table operators, independent of the sales schema."""

from orderlens.operators.banding import band
from orderlens.operators.durations import duration_stats
from orderlens.operators.latest import latest_version
from orderlens.operators.lookup import bounded_broadcast
from orderlens.operators.periods import (
    months_back_cutoff,
    period_over_period,
    relative_period_pivot,
)
from orderlens.operators.preserving import preserving_join
from orderlens.operators.ranking import top_n, top_n_per_group
from orderlens.operators.shares import share_of_total

__all__ = [
    "band",
    "bounded_broadcast",
    "duration_stats",
    "latest_version",
    "months_back_cutoff",
    "period_over_period",
    "preserving_join",
    "relative_period_pivot",
    "share_of_total",
    "top_n",
    "top_n_per_group",
]
