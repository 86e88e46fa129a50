"""Calendar helpers for zone-less hire timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_bounds(year: int) -> tuple[Column, Column]:
    """Half-open ``[1 Jan year, 1 Jan year+1)`` bounds as TIMESTAMP_NTZ literals."""
    start = F.expr(f"TIMESTAMP_NTZ '{year:04d}-01-01 00:00:00'")
    end = F.expr(f"TIMESTAMP_NTZ '{year + 1:04d}-01-01 00:00:00'")
    return start, end


def year_range(ts: Column, year: int) -> Column:
    """True when ``ts`` falls in calendar ``year``.

    A range on the raw column, unlike ``year(ts) = y``, reaches the Parquet
    scan as pushed filters and lets row groups be skipped.
    """
    start, end = year_bounds(year)
    return (ts >= start) & (ts < end)


def quarter_of(ts: Column) -> Column:
    """Calendar quarter 1-4."""
    return F.quarter(ts)
