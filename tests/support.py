"""Helpers for building small tables and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendline.sources import files
from spendline.sources.schemas import SCHEMAS

Tables = Mapping[str, Sequence[dict]]


def write_rows(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write rows of an input table to a single Parquet file; omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])), path
    )


def write_folder(folder: Path, tables: Tables) -> str:
    """Write all input tables to a folder; omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame from a DDL schema and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a folder of tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    rounded_floats = [round(value, 6) for value in row if isinstance(value, float)]
    return [value is None for value in row], exact_values, rounded_floats


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order: floats within a tolerance, all other values exactly."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the DuckDB query result."""
    columns, expected = run_sql(folder, sql)
    assert df.columns == columns, f"{df.columns} is not {columns}"
    assert_same_rows(collect_rows(df), expected)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the DataFrame's largest partition."""
    rows = df.withColumn("task", spark_partition_id()).collect()
    return max(Counter(row.task for row in rows).values()) / len(rows)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_publishing(table: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` writes to a table, then crash the next between writing its data files and committing."""
    create_text = files.create_text
    attempted_paths = []

    def create_text_or_crash(spark: SparkSession, path: str, text: str) -> None:
        if f"/{table}/" in path:
            attempted_paths.append(path)
            if len(attempted_paths) > after:
                raise SimulatedCrash(path)
        create_text(spark, path, text)

    with patch.object(files, "create_text", create_text_or_crash):
        with pytest.raises((SimulatedCrash, StreamingQueryException), match=table):
            yield
