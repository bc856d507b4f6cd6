"""Calendar arithmetic on zone-less timestamps.

Ride times carry no time zone and are kept as ``TIMESTAMP_NTZ``, so none of
these expressions depends on the session time zone. Literals are built from
text so that comparisons stay on the bare column and reach the Parquet scan as
pushed filters.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: date | datetime | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal; a date means its midnight."""
    if isinstance(value, datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def as_date(value: date | datetime | str) -> date:
    """Normalise a run-date argument to a ``date``."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(value[:10])


def day_after(value: date | datetime | str) -> date:
    """Midnight that ends the given calendar day, as a date."""
    return as_date(value) + timedelta(days=1)


def day_of(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def format_day(ts: Column | str) -> Column:
    """``YYYY-MM-DD`` text of a timestamp or date."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def _between(start: Column | str, end: Column | str) -> Column:
    """The interval between two wall-clock times, whatever the session's time zone."""
    return _col(end).cast("timestamp_ntz") - _col(start).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end``, negative when reversed."""
    part = lambda name: F.extract(F.lit(name), _between(start, end)).cast("bigint")
    seconds = F.extract(F.lit("SECOND"), _between(start, end))
    whole = (part("DAY") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return whole * 60_000_000 + (seconds * 1_000_000).cast("bigint")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Complete 24-hour periods from ``start`` to ``end``.

    23:00 to 01:00 the next day is 0 periods; a calendar-day difference would
    give 1.
    """
    return F.extract(F.lit("DAY"), _between(start, end)).cast("bigint")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from ``start`` to ``end`` with fractions, negative when reversed."""
    return micros_between(start, end).cast("double") / F.lit(3_600_000_000.0)


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date or timestamp, as a date."""
    return F.to_date(F.date_trunc("week", _col(d)))
