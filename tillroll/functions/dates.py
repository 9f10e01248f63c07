"""Calendar arithmetic on date and ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def invoice_day() -> Column:
    """Return ``invoice_date`` cast to a date, aliased as ``ds``."""
    return F.col("invoice_date").cast("date").alias("ds")


def invoice_month() -> Column:
    """Return ``invoice_date`` truncated to the first day of the month, aliased as ``invoice_month``."""
    return F.trunc(invoice_day(), "month").alias("invoice_month")


def weekday_no(date_col: str) -> Column:
    """Return the ISO weekday (1 = Monday, 7 = Sunday) of a date or timestamp column, aliased as ``weekday_no``."""
    return (F.weekday(F.col(date_col).cast("date")) + 1).alias("weekday_no")


def month_index(date_col: Column | str) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col)


def whole_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods between two timestamps. This may be less than the calendar-day difference."""
    return F.extract(F.lit("day"), end - start).cast("long")
