"""Column expressions shared by the reports (all built-in, JVM-side)."""

from orderlens.functions.measures import (
    DIRECTION_DOWN,
    DIRECTION_EVEN,
    DIRECTION_UP,
    days_between,
    direction,
    full_name,
    gross_value,
    month_text,
    net_value,
    ratio,
    relative_change,
    round_half_away,
    truncate_to_long,
)

__all__ = [
    "DIRECTION_DOWN",
    "DIRECTION_EVEN",
    "DIRECTION_UP",
    "days_between",
    "direction",
    "full_name",
    "gross_value",
    "month_text",
    "net_value",
    "ratio",
    "relative_change",
    "round_half_away",
    "truncate_to_long",
]
