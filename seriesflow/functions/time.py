"""Parsing of time text and calendar arithmetic, as Catalyst expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month text such as 2013-01 or 2013-1, after trimming.
_MONTH_TEXT = r"^(\d{4})-(\d{1,2})$"
# Day-first hour text such as 31-12-2024 23:00: two-digit day, month, hour and minute.
_DAY_FIRST_TEXT = r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}):(\d{2})$"


def parse_month(text: Column) -> Column:
    """First day of the month for trimmed ``yyyy-MM`` or ``yyyy-M`` text; NULL otherwise."""
    t = F.trim(text)
    ok = t.rlike(_MONTH_TEXT)
    year = F.regexp_extract(t, _MONTH_TEXT, 1).cast("int")
    month = F.regexp_extract(t, _MONTH_TEXT, 2).cast("int")
    return F.when(ok & month.between(1, 12), F.make_date(year, month, F.lit(1)))


def parse_strict_month(text: Column) -> Column:
    """First day of the month for exact ``yyyy-MM`` text; NULL otherwise."""
    ok = text.rlike(r"^\d{4}-\d{2}$")
    return F.when(ok, parse_month(text))


def parse_day_first_hour(text: Column) -> Column:
    """``dd-MM-yyyy HH:mm`` text to ``timestamp_ntz``; NULL unless exact and a real time."""
    ok = text.rlike(_DAY_FIRST_TEXT)

    def part(i: int) -> Column:
        return F.regexp_extract(text, _DAY_FIRST_TEXT, i).cast("int")

    ts = F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), F.lit(0))
    return F.when(ok, ts)


def month_end(day: Column) -> Column:
    """Last day of the month of ``day``."""
    return F.last_day(day)


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a ``timestamp_ntz``, whatever the session's time zone."""
    since = ts.cast("timestamp_ntz") - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (since.cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("long")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds at microsecond precision."""
    return (micros(later) - micros(earlier)) / F.lit(1e6)


def add_hours(ts: Column, hours: Column) -> Column:
    return F.timestamp_add("HOUR", hours, ts)


def add_months(day: Column, months: Column) -> Column:
    return F.add_months(day, months)


def calendar_features(day: Column) -> tuple[Column, Column]:
    """Year and month number of a date, as integers."""
    return F.year(day), F.month(day)
