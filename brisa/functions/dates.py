"""Date parsing and day buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_mdy(column) -> Column:
    """Date from the first ten characters as MM/dd/yyyy (a trailing time is ignored)."""
    col = F.col(column) if isinstance(column, str) else column
    return F.to_date(F.substring(col, 1, 10), "MM/dd/yyyy")


def day_bucket(day: Column, first_day, width: int = 30) -> Column:
    """Index of the ``width``-day bucket counted from ``first_day``."""
    return F.floor(F.datediff(day, first_day) / F.lit(width)).cast("int")


def parse_utc(column, pattern: str) -> Column:
    """Parse wall-clock text as a UTC instant, whatever the session time zone; null if it does not parse."""
    col = F.col(column) if isinstance(column, str) else column
    return F.try_to_timestamp(F.concat(col, F.lit("Z")), F.lit(pattern + "X"))


def format_utc(column, pattern: str) -> Column:
    """Render a timestamp as UTC wall-clock text, whatever the session time zone."""
    col = F.col(column) if isinstance(column, str) else column
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), col.cast("timestamp_ntz")), pattern)
