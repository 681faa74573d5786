"""UTC time buckets used by the reports (the session runs in UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.date_trunc("hour", ts)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.to_date(ts)


def minus_interval(ts: Column, interval: str) -> Column:
    """``ts`` shifted back by a duration such as '5 minutes'."""
    return ts - F.expr(f"INTERVAL {interval}")
