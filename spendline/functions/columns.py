"""Column helpers shared by the other expressions."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def nulls_last(column: ColumnOrName) -> list[Column]:
    """Return ascending sort keys that put nulls last, even when used inside a struct."""
    column = as_column(column)
    return [column.isNull(), column]


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def is_true(condition: ColumnOrName) -> Column:
    """Convert the condition to a non-nullable boolean, treating null as false."""
    return coalesce(condition, lit(False))


def sum_counts(count: ColumnOrName, where: ColumnOrName | None = None) -> Column:
    """Sum an integer column over the rows matching ``where``, returning 0 if none match."""
    count = as_column(count)
    return zeroifnull(F.sum(count if where is None else when(as_column(where), count)))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a percentage, or null if the denominator is 0."""
    return ratio(numerator, denominator) * 100


def checksum(*columns: str) -> Column:
    """Return a row hash that can be summed over rows to detect inserts, deletes and updates."""
    return xxhash64(*columns, *map(isnull, columns)).cast("decimal(20,0)")
