"""Date expressions: report periods, day offsets, day numbers and parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts accepted in delivered files: ISO and the Russian day-first form.
DATE_FORMATS = {
    "yyyy-MM-dd": r"^\d{4}-\d{2}-\d{2}$",
    "dd.MM.yyyy": r"^\d{2}\.\d{2}\.\d{4}$",
}


def as_date(value: str | dt.date | Column) -> Column:
    """A date literal from ``YYYY-MM-DD`` text or a ``date``; columns pass through."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def to_py_date(value: str | dt.date) -> dt.date:
    """Parse ``YYYY-MM-DD`` text strictly; raises on impossible dates."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.datetime.strptime(value, "%Y-%m-%d").date()


def period_of(report_date: str | dt.date) -> tuple[dt.date, dt.date, dt.date]:
    """(from_date, to_date, prev_date) of the calendar month before the report date.

    A January report date gives December of the previous year.
    """
    r = to_py_date(report_date)
    first_this = r.replace(day=1)
    to_date = first_this - dt.timedelta(days=1)
    from_date = to_date.replace(day=1)
    return from_date, to_date, from_date - dt.timedelta(days=1)


def period_from(report: Column) -> Column:
    """First day of the month before the month of ``report``."""
    return F.add_months(F.trunc(report, "MM"), -1)


def period_to(report: Column) -> Column:
    """Last day of the month before the month of ``report``."""
    return F.last_day(period_from(report))


def period_prev(report: Column) -> Column:
    """The day before the reporting month."""
    return F.date_sub(period_from(report), 1)


def day_number(date: Column) -> Column:
    """Days since 1970-01-01; lets windows use integer range frames over dates."""
    return F.unix_date(date)


def from_day_number(n: Column) -> Column:
    return F.date_from_unix_date(n)


def parse_date(text: Column, formats: dict[str, str] = DATE_FORMATS) -> Column:
    """Parse text in any of the accepted layouts; NULL when none matches exactly."""
    parsed = [
        F.when(text.rlike(pattern), F.try_to_date(text, fmt))
        for fmt, pattern in formats.items()
    ]
    return F.coalesce(*parsed)


def month_start(date: Column) -> Column:
    return F.trunc(date, "MM")
