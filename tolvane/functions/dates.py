"""Date parsing and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST_PADDED = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
YEAR_FIRST_LOOSE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
DAY_FIRST_LOOSE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"


def _real_year(d: Column) -> Column:
    return F.when(F.year(d) >= 1, d)


def parse_form_date(c: Column) -> Column:
    """A padded day-first 'DD-MM-YYYY' date, as the entry form requires, or NULL."""
    return _real_year(F.when(c.rlike(DAY_FIRST_PADDED), F.try_to_date(c, "dd-MM-yyyy")))


def parse_loose_date(c: Column) -> Column:
    """Year-first 'yyyy-M-d', else day-first 'd-M-yyyy'; one- or two-digit day and month."""
    year_first = F.when(c.rlike(YEAR_FIRST_LOOSE), F.try_to_date(c, "yyyy-M-d"))
    day_first = F.when(c.rlike(DAY_FIRST_LOOSE), F.try_to_date(c, "d-M-yyyy"))
    return _real_year(F.coalesce(year_first, day_first))


def display_timestamp(ts: Column, date_only: Column | None = None) -> Column:
    """'dd-MM-yyyy HH:mm', or 'dd-MM-yyyy' for readings entered without a time."""
    full = F.date_format(ts, "dd-MM-yyyy HH:mm")
    if date_only is None:
        return full
    return F.when(F.coalesce(date_only, F.lit(False)), F.date_format(ts, "dd-MM-yyyy")).otherwise(full)


def month_start(ts: Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def at_time_of(day: Column, ts: Column) -> Column:
    """The calendar ``day`` combined with the time of day of ``ts`` (whole seconds kept)."""
    return F.try_make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.hour(ts), F.minute(ts), F.second(ts),
    )
