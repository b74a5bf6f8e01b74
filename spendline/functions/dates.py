"""Date arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_format,
    datediff,
    floor,
    last_day,
    least,
    lit,
    month,
    pmod,
    trunc,
    when,
    year,
)

from spendline.functions.columns import ColumnOrName, as_column

_REFERENCE_MONDAY = date(1970, 1, 5)


def lead_time_days(gr_date: ColumnOrName, bedat: ColumnOrName) -> Column:
    """Return calendar days from order to receipt; negative if the receipt predates the order."""
    return datediff(gr_date, bedat)


def offset_date(day: ColumnOrName, days: ColumnOrName) -> Column:
    """Add an integer number of days to a date."""
    return date_add(day, as_column(days).cast("int"))


def order_month(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_number(day: ColumnOrName) -> Column:
    """Convert a date to a sequential month index, so that months can be subtracted."""
    return year(day) * 12 + month(day)


def month_label(day: ColumnOrName) -> Column:
    """Format a date as year and month, e.g. ``2024-01``."""
    return date_format(day, "yyyy-MM")


def _weekdays_through(day: ColumnOrName) -> Column:
    days = datediff(day, lit(_REFERENCE_MONDAY))
    return floor(days / 7) * 5 + least(pmod(days, lit(7)), lit(4))


def working_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count weekdays (Mon-Fri) from ``start`` (exclusive) to ``end`` (inclusive), floored at 0."""
    days = _weekdays_through(end) - _weekdays_through(start)
    return when(days < 0, 0).otherwise(days).cast("int")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact seconds between two timestamps without time zone, as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def days_after_month_end(entered_at: ColumnOrName, day: ColumnOrName) -> Column:
    """Return days from the end of ``day``'s month to ``entered_at``; positive after the close."""
    return datediff(as_column(entered_at).cast("date"), last_day(day))
