"""Calendar expressions: integer date keys and month-end spines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column | str) -> Column:
    """The integer yyyymmdd key of a date."""
    c = F.col(d) if isinstance(d, str) else d
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def week_ending(d: Column | str) -> Column:
    """The Saturday that ends the Sunday-to-Saturday week holding the date."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_add(c, 7 - F.dayofweek(c))


def month_index(d: Column | str) -> Column:
    """Months since year 0, so differences count calendar months exactly."""
    c = F.col(d) if isinstance(d, str) else d
    return F.year(c) * 12 + F.month(c)


def month_ends(start: Column, end: Column) -> Column:
    """Array of month-end dates from the month of `start` to the month of `end`.

    Steps over first-of-month dates (stepping month-ends drifts after February)
    and is empty when start is after end or either is null.
    """
    first = F.trunc(start, "month")
    last = F.trunc(end, "month")
    seq = F.sequence(first, last, F.expr("interval 1 month"))
    return F.when(first <= last, F.transform(seq, lambda x: F.last_day(x))).otherwise(
        F.array().cast("array<date>"))


def key_to_date(k: Column | str) -> Column:
    """The date of a yyyymmdd integer key."""
    c = F.col(k) if isinstance(k, str) else k
    return F.make_date((c / 10000).cast("int"), ((c / 100).cast("int") % 100), (c % 100))


def last_day_of(d):
    """Last day of the month of a Python date."""
    import calendar
    import datetime as dt

    return dt.date(d.year, d.month, calendar.monthrange(d.year, d.month)[1])
