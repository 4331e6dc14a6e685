"""Small helpers shared by the report plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


OTHER_REGION = "Other"


def typed(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Select ``columns`` in order, cast to their declared types."""
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in columns])


def desc(c: str) -> Column:
    """Descending with NULL lowest (last)."""
    return F.col(c).desc_nulls_last()


def asc(c: str) -> Column:
    """Ascending with NULL last (used for tie-breaks)."""
    return F.col(c).asc_nulls_last()


def region_label(c: str = "region") -> Column:
    """Show a NULL region as ``Other`` (applied after grouping on the raw value)."""
    return F.coalesce(F.col(c), F.lit(OTHER_REGION))


def year_range(date: str, year: int) -> Column:
    """``date`` within calendar ``year`` as a half-open range (pushes down to Parquet)."""
    return (F.col(date) >= F.lit(f"{year:04d}-01-01").cast("date")) & (
        F.col(date) < F.lit(f"{year + 1:04d}-01-01").cast("date")
    )
