"""Buckets of time for splitting long timelines among tasks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_number(time: Column) -> Column:
    """Hours from the start of 1970 to the hour of a wall-clock time, whatever the session's
    time zone. It never falls while the time rises."""
    return F.unix_date(F.to_date(time)) * 24 + F.hour(time)
