"""Calendar helpers.

Instants are split into UTC dates and hours with epoch arithmetic, so results
never depend on the session time zone. Month and weekday names are English
with an initial capital, as the feeds write them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_US = 3_600_000_000
_DAY_US = 86_400_000_000
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour_start(ts) -> Column:
    """The instant truncated to the whole UTC hour."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(_HOUR_US)))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_DAY_US)).cast("int"))


def hour_of_day(ts) -> Column:
    """The UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(_HOUR_US)), F.lit(24)).cast("int")


def weekday_name(date) -> Column:
    """English weekday name of a date ('Monday')."""
    return F.get(F.array(*map(F.lit, WEEKDAYS)), F.weekday(_col(date)))


def is_weekend(date) -> Column:
    return F.dayofweek(_col(date)).isin(1, 7)


def month_name(month_number) -> Column:
    """English month name for 1 to 12, NULL for any other number."""
    m = _col(month_number)
    return F.when(m.between(1, 12), F.date_format(F.make_date(F.lit(2000), m, F.lit(1)), "MMMM"))


def reporting_period_year(as_of) -> Column:
    """Year of the default reporting period of an as-of date: the previous
    month's year from the 25th on, otherwise the as-of year."""
    d = _col(as_of)
    return F.when(F.dayofmonth(d) >= 25, F.year(F.add_months(d, -1))).otherwise(F.year(d))


def reporting_period_month(as_of) -> Column:
    """Month name of the default reporting period: the previous calendar month
    from the 25th on (January rolls back to December), otherwise NULL."""
    d = _col(as_of)
    return F.when(F.dayofmonth(d) >= 25, F.date_format(F.add_months(d, -1), "MMMM"))
