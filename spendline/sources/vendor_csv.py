"""Lossless CSV format for the vendor master.

Values are quoted as in RFC 4180. An empty field is null, and ``""`` is the empty string.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from spendline.sources.readers import require_columns
from spendline.sources.schemas import SCHEMAS, TEXT
from spendline.sources.store import FileFormat

VENDOR_COLUMNS = SCHEMAS["lfa1"].fieldNames()

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default is NUL, which would strip NUL characters from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

CSV = FileFormat(
    "csv",
    # Multiline CSV files are not splittable, so limit their size.
    write_options={**_CSV_OPTIONS, "maxRecordsPerFile": 1_000_000},
    # Spark reads any value that equals nullValue as null, even a quoted one. A random sentinel
    # ensures that only empty fields are read as null.
    read_options={
        **_CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid4().hex,
    },
)


def read_vendor_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read vendor CSVs with all columns as strings; fail on missing columns or malformed rows."""
    reader = spark.read.options(**CSV.read_options, enforceSchema=False)
    header = reader.csv(path).columns
    require_columns("the vendor file", header, VENDOR_COLUMNS)
    string_schema = StructType([StructField(name, TEXT) for name in header])
    return reader.schema(string_schema).csv(path).select(*VENDOR_COLUMNS)
