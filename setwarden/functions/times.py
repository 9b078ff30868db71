"""UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def period_index(ts: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and `ts`."""
    return F.floor(F.unix_seconds(ts) / period_seconds)


def period_start(ts: Column | str, period_seconds: int) -> Column:
    """Truncate `ts` to the start of its period, such as the minute or hour."""
    return F.timestamp_seconds(period_index(ts, period_seconds) * period_seconds)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of `ts`."""
    return F.date_from_unix_date(period_index(ts, DAY_SECONDS).cast("int"))
