"""Gap filling for daily, monthly or quarterly time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    explode,
    floor,
    lead,
    least,
    lit,
    sequence,
    when,
)

from spendline.functions.dates import month_number

_MONTHS_PER_UNIT = {"month": 1, "quarter": 3}


def fill_periods(
    df: DataFrame,
    period_column: str,
    unit: str,
    end_date: Column,
    zero: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Fill each series to one row per ``day``, ``month`` or ``quarter`` through ``end_date``.

    ``df`` must have at most one row per ``by`` and ``period_column`` (the period's first day), so
    window partitions are bounded by the number of periods. Added rows are forward-filled, except
    that the columns in ``zero`` are set to 0. Rows after ``end_date`` are dropped.
    """
    start, step = col(period_column), col("_step")

    def periods_until(day: Column) -> Column:
        if unit == "day":
            return datediff(day, start)
        return floor(
            (month_number(day) - month_number(start)) / _MONTHS_PER_UNIT[unit]
        ).cast("int")

    next_start = lead(period_column).over(
        Window.partitionBy(*by).orderBy(period_column)
    )
    shifted_start = (
        start + step
        if unit == "day"
        else add_months(start, step * _MONTHS_PER_UNIT[unit])
    )
    return (
        df.withColumn(
            "_step", least(periods_until(next_start) - 1, periods_until(end_date))
        )
        .filter(step >= 0)
        .withColumn("_step", explode(sequence(lit(0), step)))
        .withColumns({name: when(step == 0, col(name)).otherwise(0) for name in zero})
        .withColumn(period_column, shifted_start)
        .drop("_step")
    )
