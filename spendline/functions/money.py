"""Exact monetary arithmetic. Amounts are decimals in a single currency."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_multiply, when
from pyspark.sql.types import DecimalType

from spendline.functions.columns import ColumnOrName, as_column

MONEY_TYPE = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(28, 2)


def as_total(amount: ColumnOrName) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return coalesce(as_column(amount).cast(TOTAL_TYPE), lit(0).cast(TOTAL_TYPE))


def total(amount: ColumnOrName, where: ColumnOrName | None = None) -> Column:
    """Sum an amount over the rows matching ``where``, returning 0 if none match."""
    amount = as_column(amount)
    return as_total(F.sum(amount if where is None else when(as_column(where), amount)))


def scaled_amount(amount: ColumnOrName, multiplier: ColumnOrName) -> Column:
    """Multiply an amount and round to two decimals, half away from zero; null on overflow."""
    return F.round(try_multiply(amount, multiplier), 2).try_cast(MONEY_TYPE)
