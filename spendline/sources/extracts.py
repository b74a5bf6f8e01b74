"""Validate and parse raw lines from document extracts.

Each line contains the required columns of one document table in schema order, delimited by
``|`` with no quoting or padding.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, get, lit, split, when
from pyspark.sql.types import StructField

from spendline.functions.money import MONEY_TYPE
from spendline.sources.schemas import DATE, LONG, required_fields

OK = "ok"

# Key fields that must be non-empty, per table.
KEY_FIELDS = {
    "ekko": ["ebeln"],
    "ekpo": ["ebeln", "ebelp"],
    "mseg": ["mblnr"],
    "rbkp": ["belnr"],
}

# Validation regex for each data type. Year 0000 is rejected because the calendar has no year 0.
_FORMATS = {
    DATE: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    LONG: r"-?[0-9]{1,18}",
    MONEY_TYPE: r"-?[0-9]{1,16}(\.[0-9]{1,2})?",
}


def _split(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", split("payload", r"\|"))


def _raw_fields(table: str) -> list[tuple[StructField, Column]]:
    return [
        (field, get("fields", index))
        for index, field in enumerate(required_fields(table))
    ]


def _is_malformed(field: StructField, raw: Column) -> Column:
    matches_format = raw.rlike(rf"\A{_FORMATS[field.dataType]}\z")
    return (raw != "") & ~(matches_format & raw.try_cast(field.dataType).isNotNull())


def _verdict(table: str) -> Column:
    fields = _raw_fields(table)
    empty_key_checks = [
        raw == "" for field, raw in fields if field.name in KEY_FIELDS[table]
    ]
    malformed_checks = [
        _is_malformed(field, raw) for field, raw in fields if field.dataType in _FORMATS
    ]
    return (
        when(~array_size("fields").eqNullSafe(len(fields)), "field_count")
        .when(reduce(or_, empty_key_checks), "missing_key")
        .when(reduce(or_, malformed_checks), "bad_value")
        .otherwise(OK)
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and add a ``verdict`` column: ``ok`` or the first validation error."""
    table_verdicts = [
        when(col("doc_table") == table, _verdict(table)) for table in KEY_FIELDS
    ]
    verdict = coalesce(*table_verdicts, lit("unknown_table"))
    return _split(lines.distinct()).withColumn("verdict", verdict).drop("fields")


def parse_valid_rows(validated_lines: DataFrame, table: str) -> DataFrame:
    """Parse one table's valid lines into typed columns, keeping ``record_id``."""

    def parse_field(field: StructField, raw: Column) -> Column:
        # An empty invoice status means "posted"; any other empty field becomes null.
        normalized = raw if field.name == "bstat" else when(raw != "", raw)
        return normalized.try_cast(field.dataType).alias(field.name)

    valid_df = validated_lines.filter(
        (col("doc_table") == table) & (col("verdict") == OK)
    )
    return _split(valid_df).select(
        *(parse_field(field, raw) for field, raw in _raw_fields(table)), "record_id"
    )
