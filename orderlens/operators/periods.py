"""Time-relative operators: cutoffs, lags and month/year pivots.

Anchors such as "the latest order date" are scalar subqueries, evaluated once
by Spark and used as constants inside the plan; nothing is collected to the
driver and no cross join is planned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import direction, relative_change


def latest(df: DataFrame, column: str) -> Column:
    """Scalar subquery: the greatest value of ``column`` in ``df``."""
    return df.agg(F.max(column)).scalar()


def anchored(df: DataFrame, date: str = "order_date", as_of=None) -> tuple[DataFrame, Column]:
    """The rows a dated report sees and its anchor date.

    Without ``as_of`` the anchor is the latest ``date`` in ``df`` (a scalar
    subquery) and every row counts.  With ``as_of`` (a date) the report is
    run as of that day: the anchor is ``as_of`` and later rows are left out.
    """
    if as_of is None:
        return df, latest(df, date)
    anchor = F.lit(as_of).cast("date")
    return df.where(F.col(date) <= anchor), anchor


def since(date: str, cutoff: Column, year: str | None = "year") -> Column:
    """Rows dated on or after ``cutoff``.

    With ``year`` (a column holding the year of ``date``) the same bound is
    also stated on the year, so a table partitioned by year skips the
    partitions before the cutoff.
    """
    cond = F.col(date) >= cutoff
    return cond & (F.col(year) >= F.year(cutoff)) if year else cond


def months_back_cutoff(anchor: Column, months: int) -> Column:
    """``anchor`` moved back ``months`` calendar months.

    ``add_months`` clamps to the last day of a shorter month (31 August
    minus six months is 28 or 29 February).
    """
    return F.add_months(anchor, -months)


def period_over_period(
    df: DataFrame,
    period: str,
    value: str,
    lags: Sequence[int] = (1,),
    keys: Sequence[str] = (),
    places: int | None = 2,
    prev_name: str = "prev_{k}",
    change_name: str = "pct_{k}",
    direction_name: str | None = "direction_{k}",
) -> DataFrame:
    """Compare each period's ``value`` with the one ``k`` present periods earlier.

    ``df`` must hold one row per (keys, period).  Missing periods are skipped,
    not treated as zero.  For each lag adds the earlier value, the relative
    change ``(cur - prev) / prev`` (rounded to ``places`` unless None; NULL
    for a NULL or zero divisor) and, if ``direction_name`` is given, UP, EVEN
    or DOWN.  The window partitions by ``keys``; it runs on already aggregated
    period rows, so each partition holds at most one row per period.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col(period).asc())
    out = df
    for k in lags:
        prev = prev_name.format(k=k)
        out = out.withColumn(prev, F.lag(F.col(value), k).over(w))
        out = out.withColumn(change_name.format(k=k), relative_change(value, prev, places))
        if direction_name is not None:
            out = out.withColumn(direction_name.format(k=k), direction(F.col(value), F.col(prev)))
    return out


def month_start_offsets(anchor_month_start: Column, date: Column, k: int) -> Column:
    """True when ``date`` lies in the k-th calendar month before ``anchor_month_start``."""
    return (date >= F.add_months(anchor_month_start, -k)) & (date < F.add_months(anchor_month_start, -(k - 1)))


def relative_period_pivot(
    date: Column,
    value: Column,
    anchor: Column,
    offsets: Sequence[int],
    unit: str,
    name: str,
    zero_when_empty: bool = True,
    zero=None,
) -> list[Column]:
    """One conditional-sum aggregate per offset before ``anchor``.

    ``unit`` is ``"month"`` (calendar months before the month of ``anchor``;
    the anchor's own month is excluded) or ``"year"`` (offset 0 is the
    anchor's year).  All columns are computed in the same aggregation pass,
    which plans as one shuffle, unlike ``pivot`` that needs two.

    With ``zero_when_empty`` a column is 0 when no row of the group has a
    non-NULL value in that period; otherwise the term of a row outside the
    period is 0 and a sum is NULL only when every term is NULL.
    """
    zero_lit = F.lit(0) if zero is None else zero
    cols = []
    for k in offsets:
        if unit == "month":
            m0 = F.trunc(anchor, "month")
            cond = month_start_offsets(m0, date, k)
        elif unit == "year":
            cond = F.year(date) == (F.year(anchor) - F.lit(k))
        else:
            raise ValueError(f"unknown unit {unit!r}")
        if zero_when_empty:
            agg = F.coalesce(F.sum(F.when(cond, value)), zero_lit)
        else:
            agg = F.sum(F.when(cond, value).otherwise(zero_lit))
        cols.append(agg.alias(name.format(k=k)))
    return cols
