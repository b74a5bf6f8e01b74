"""Helpers for combining DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_scalars(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    combined = union_by_name(*single_row_dfs)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def with_subtotals(
    df: DataFrame, dimensions: Sequence[str], total_label: str | None = None
) -> DataFrame:
    """Repeat each row per subset of ``dimensions``, setting the rolled-up ones to ``total_label``.

    Unlike ``cube``, this preserves the partitioning, so grouping within it needs no extra shuffle.
    """
    for name in dimensions:
        df = df.withColumn(name, explode(array(name, lit(total_label))))
    return df
