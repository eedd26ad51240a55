"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone.

    ``to_date`` would use the session zone; counting whole days since the
    epoch from the instant's microseconds does not.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_start(d: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")


def days_in_month(d: Column | str) -> Column:
    """Number of days in the date's month."""
    return F.dayofmonth(F.last_day(F.col(d) if isinstance(d, str) else d))
