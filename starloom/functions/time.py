"""Calendar fields of timestamps in UTC, whatever the session time zone.

``year(ts)`` and friends follow ``spark.sql.session.timeZone``. Batches are
cut by UTC calendar months, so these helpers go through epoch microseconds,
which carry no zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400 * 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month_start(ts: Column | str) -> Column:
    """First day (a DATE) of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def month_label(d: Column | str) -> Column:
    """'YYYY-MM' of a date."""
    d = _col(d)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def instant_of_date(d: Column | str) -> Column:
    """The instant 00:00 UTC at the start of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY))
