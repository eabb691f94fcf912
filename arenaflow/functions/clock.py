"""The job clock: every operator that reads a clock takes an as_of argument."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

AsOf = Column | dt.datetime | str | None


def as_of_col(as_of: AsOf) -> Column:
    """as_of as a timestamp column; None means the query's current time."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(as_of).cast("timestamp")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from earlier to later with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def floor_to(ts: Column, width_seconds: int) -> Column:
    """Start of the width-second bin holding ts, bins aligned to the epoch."""
    micros = F.lit(width_seconds * 1_000_000)
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(ts), micros))
