"""Date parsing and naming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 local date-times as the exports write them: a 'T' or a space between
# date and a valid clock time, optional seconds and fraction, optional UTC offset
# of 18 hours at most.
ISO_DATETIME = (r"^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?"
                r"(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?$")


def iso_calendar_date(col: Column) -> Column:
    """The calendar date written in an ISO 8601 date-time string, or null when
    the string is not a valid date-time (bad format, impossible day or time).
    The date is read as written, independent of the session time zone."""
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(ISO_DATETIME),
                  F.try_to_date(F.substring(trimmed, 1, 10), "yyyy-MM-dd"))


def iso_date(col: Column) -> Column:
    """A strict ISO date 'yyyy-MM-dd', null when malformed."""
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(trimmed, "yyyy-MM-dd"))


def month_name(month: Column) -> Column:
    """Full English month name for a month number 1-12."""
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMMM")
