"""Date parameters as literals the optimizer can fold and push to the scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Print formats of the report.
REPORT_DAY = "dd/MM/yyyy"
RUN_LINE = "dd/MM/yyyy hh:mm:ss"
FRESHNESS = "yyyy-MM-dd HH:mm:ss"
REQUEST_DATE = "dd-MM-yyyy"
CERTIFICATE_EXPIRY = "EEE MMM dd HH:mm:ss 'UTC' yyyy"


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def as_timestamp(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A zone-free timestamp literal, comparable with timestamp_ntz columns."""
    ts = as_timestamp(value)
    return F.expr(f"TIMESTAMP_NTZ '{ts.isoformat(sep=' ')}'")


def date_lit(value: dt.date | str) -> Column:
    return F.expr(f"DATE '{as_date(value).isoformat()}'")


def day_start(day: dt.date | str, days_back: int = 0) -> dt.datetime:
    """Midnight ``days_back`` days before ``day``."""
    d = as_date(day) - dt.timedelta(days=days_back)
    return dt.datetime(d.year, d.month, d.day)


def month_start(day: dt.date | str, months_back: int = 0) -> dt.date:
    """First day of the month ``months_back`` months before ``day``'s month."""
    d = as_date(day)
    index = d.year * 12 + d.month - 1 - months_back
    return dt.date(index // 12, index % 12 + 1, 1)
