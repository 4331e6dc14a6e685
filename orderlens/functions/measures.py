"""Numeric and text rules used across reports.

Money stays in exact decimals until a report asks for a double, so sums do
not depend on partitioning or on the order in which tasks finish.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the period-over-period direction column.
DIRECTION_UP = "UP"
DIRECTION_EVEN = "EVEN"
DIRECTION_DOWN = "DOWN"


def _one() -> Column:
    # Decimal(1, 0) one: keeps (1 - discount) at decimal(5, 3) so that
    # price * quantity * (1 - discount) stays exact at decimal(36, 7).
    return F.lit(Decimal("1"))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gross_value(price="unit_price", quantity="quantity") -> Column:
    """price x quantity, exact (decimal(30, 4) for the source types)."""
    return _col(price) * _col(quantity)


def net_value(price="unit_price", quantity="quantity", discount="discount") -> Column:
    """price x quantity x (1 - discount), exact (decimal(36, 7))."""
    return _col(price) * _col(quantity) * (_one() - _col(discount))


def truncate_to_long(c) -> Column:
    """Drop the fraction toward zero and return a bigint."""
    return _col(c).cast("bigint")


def full_name(first="first_name", last="last_name") -> Column:
    """First name, one space, last name; a NULL part becomes empty text."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))


def days_between(start="order_date", end="shipped_date") -> Column:
    """Calendar days from ``start`` to ``end``; NULL when either is NULL."""
    return F.datediff(_col(end), _col(start))


def month_text(d="order_date") -> Column:
    """A date as ``yyyy-MM`` text."""
    return F.date_format(_col(d), "yyyy-MM")


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as doubles; NULL for a NULL or zero divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def round_half_away(c, places: int = 2) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP)."""
    return F.round(_col(c), places)


def relative_change(current, previous, places: int | None = None) -> Column:
    """(current - previous) / previous as a double, optionally rounded."""
    cur = _col(current).cast("double")
    prev = _col(previous).cast("double")
    change = F.try_divide(cur - prev, prev)
    return change if places is None else round_half_away(change, places)


def direction(current, previous) -> Column:
    """UP, EVEN or DOWN comparing ``current`` with ``previous``; NULL if either is NULL."""
    cur, prev = _col(current), _col(previous)
    return (
        F.when(cur > prev, F.lit(DIRECTION_UP))
        .when(cur == prev, F.lit(DIRECTION_EVEN))
        .when(cur < prev, F.lit(DIRECTION_DOWN))
    )
