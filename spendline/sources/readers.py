"""Readers for a directory of input tables.

Each table is read from ``<name>.parquet`` (a file or directory), falling back to the stored table
``<name>``. This lets one job's output serve as the next job's input.
"""

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType

from spendline.concurrency import run_in_parallel
from spendline.sources.files import exists
from spendline.sources.schemas import SCHEMAS, required_fields
from spendline.sources.store import StoredTable

_MAX_DIGITS = 38


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


class Documents(NamedTuple):
    """Order headers, order items, goods receipt lines and invoices."""

    ekko: DataFrame
    ekpo: DataFrame
    mseg: DataFrame
    rbkp: DataFrame


def require_columns(
    table: str, columns: Iterable[str], required: Iterable[str]
) -> None:
    """Raise :class:`MissingColumnsError` if any required column is missing.

    Names in ``columns`` are matched case-insensitively.
    """
    available = {name.lower() for name in columns}
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{table} lacks the required columns: {', '.join(missing)}"
        )


def conform_to_schema(
    df: DataFrame, table: str, all_columns: bool = False
) -> DataFrame:
    """Conform a DataFrame to the declared column names, order and types of ``table``.

    Decimal precision is widened if the source type has more integer digits than declared. If
    ``all_columns`` is set, undeclared columns are appended unchanged, for jobs that copy a table.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    require_columns(
        table, source_types, (field.name for field in required_fields(table))
    )
    target_types = {
        field.name: field.dataType
        for field in SCHEMAS[table]
        if field.name in source_types
    }
    extra_columns = [
        name for name in df.columns if all_columns and name.lower() not in target_types
    ]
    return df.selectExpr(
        *(
            f"CAST({name} AS {_widen_decimal_type(data_type, source_types[name]).simpleString()}) AS {name}"
            for name, data_type in target_types.items()
        ),
        *(f"`{name.replace('`', '``')}`" for name in extra_columns),
    )


def _widen_decimal_type(target_type: DataType, source_type: DataType) -> DataType:
    if not (
        isinstance(target_type, DecimalType) and isinstance(source_type, DecimalType)
    ):
        return target_type
    precision = max(
        target_type.precision,
        source_type.precision - source_type.scale + target_type.scale,
    )
    return DecimalType(min(precision, _MAX_DIGITS), target_type.scale)


def read_table(
    spark: SparkSession, folder: str, table: str, all_columns: bool = False
) -> DataFrame:
    """Read one input table with its declared schema; see :func:`conform_to_schema`.

    The file schema is validated because passing an explicit schema to the reader would silently
    fill missing columns with nulls.
    """
    path = f"{folder}/{table}.parquet"
    if exists(spark, path):
        return conform_to_schema(spark.read.parquet(path), table, all_columns)
    stored_table = StoredTable(spark, f"{folder}/{table}")
    if not stored_table.exists():
        raise FileNotFoundError(
            f"{folder} has neither {table}.parquet nor a stored table {table}"
        )
    return conform_to_schema(stored_table.read(), table, all_columns)


def read_tables(
    spark: SparkSession, folder: str, *tables: str, all_columns: bool = False
) -> list[DataFrame]:
    """Read input tables in parallel and return them in the order requested."""
    read_tasks = [
        partial(read_table, spark, folder, table, all_columns) for table in tables
    ]
    return run_in_parallel(spark, read_tasks)


def load_documents(
    spark: SparkSession, folder: str, all_columns: bool = False
) -> Documents:
    """Read the four document tables."""
    return Documents(
        *read_tables(spark, folder, *Documents._fields, all_columns=all_columns)
    )


def load_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Read vendor codes and names."""
    return read_table(spark, folder, "lfa1").select("lifnr", "name")
