"""Jobs that import, export, sample and quarantine documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    lit,
    transform,
)

from spendline.analytics import quality
from spendline.functions.labels import vendor_short_name
from spendline.functions.money import as_total
from spendline.operators import sampling
from spendline.operators.dossiers import order_dossiers
from spendline.operators.frames import union_by_name
from spendline.operators.preparation import sort_orders
from spendline.sources import extracts
from spendline.sources.readers import (
    Documents,
    load_documents,
    read_table,
    require_columns,
)
from spendline.sources.scratch import materialize, resolve_target_dir
from spendline.sources.store import FileFormat, StoredTable, write_table, write_tables
from spendline.sources.vendor_csv import CSV, VENDOR_COLUMNS, read_vendor_csv

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

JSON_LINES = FileFormat(
    "json",
    write_options={
        **_TIMESTAMP_OPTIONS,
        "ignoreNullFields": False,
        "compression": "gzip",
    },
    read_options={**_TIMESTAMP_OPTIONS, "mode": "FAILFAST"},
)

# The subset of dossier fields needed to build the index.
_DOSSIER_INDEX_SCHEMA = """
    ebeln STRING,
    items ARRAY<STRUCT<
        ebelp STRING, netwr DECIMAL(18,2), receipts ARRAY<STRUCT<mblnr STRING, zeile STRING>>
    >>,
    invoices ARRAY<STRUCT<belnr STRING, gjahr INT, netwr DECIMAL(18,2)>>
"""


def load_document_extracts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load raw lines into the four typed tables and ``quarantine``; return each line's verdict."""
    validated = materialize(
        extracts.validate_lines(read_table(spark, folder, "extract_lines"))
    )
    tables = {
        table: extracts.parse_valid_rows(validated, table)
        for table in Documents._fields
    }
    tables["quarantine"] = validated.filter(col("verdict") != extracts.OK)
    stored = write_tables(tables, resolve_target_dir(spark, target))

    def with_report_columns(table: str, **column_mapping: str) -> DataFrame:
        columns = {name: col(source) for name, source in column_mapping.items()}
        labels = {"doc_table": lit(table), "verdict": lit(extracts.OK)}
        return stored[table].withColumns(columns | labels)

    return union_by_name(
        with_report_columns("ekko", doc_no="ebeln", doc_date="bedat"),
        with_report_columns("ekpo", doc_no="ebeln"),
        with_report_columns("mseg", doc_no="mblnr", doc_date="budat"),
        with_report_columns("rbkp", doc_no="belnr", doc_date="bldat"),
        stored["quarantine"],
    ).select(
        "record_id",
        "doc_table",
        "verdict",
        "doc_no",
        "ebeln",
        "doc_date",
        "menge",
        "netwr",
    )


def vendor_master_exchange(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Export the vendor master to CSV, read it back and return the loaded rows."""
    vendors = read_table(spark, folder, "lfa1")
    require_columns("lfa1", vendors.columns, VENDOR_COLUMNS)
    export = StoredTable(spark, f"{resolve_target_dir(spark, target)}/vendors", CSV)
    export.replace(vendors)
    loaded = read_vendor_csv(spark, *export.folders())
    return loaded.withColumn(
        "vendor_short_name", vendor_short_name(coalesce("name", "lifnr"))
    )


def sorted_order_export(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Export orders sorted by date within and across files; return each order's global position."""
    orders = sort_orders(read_table(spark, folder, "ekko", all_columns=True))
    exported = write_table(
        orders, f"{resolve_target_dir(spark, target)}/order_register"
    ).select(
        "ebeln", "bedat", "lifnr", "netwr", "_metadata.file_name", "_metadata.row_index"
    )
    # The unpartitioned window is small: one row per file, and one file per shuffle partition.
    rows_before = F.sum("count").over(Window.orderBy("file_name")) - col("count")
    offsets = exported.groupBy("file_name").count().withColumn("offset", rows_before)
    position = col("offset") + col("row_index") + 1
    return exported.join(broadcast(offsets), "file_name").select(
        "ebeln", position.alias("position"), "bedat", "lifnr", "netwr"
    )


def order_dossier_export(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Export one nested record per order as gzipped JSON Lines; return an index of the export."""
    dossiers = order_dossiers(load_documents(spark, folder, all_columns=True))
    export = StoredTable(
        spark, f"{resolve_target_dir(spark, target)}/dossiers", JSON_LINES
    )
    export.replace(dossiers)
    exported = spark.read.json(export.folders(), _DOSSIER_INDEX_SCHEMA, mode="FAILFAST")

    def concat_keys(records: Column, *key_fields: str) -> Column:
        keys = transform(
            records, lambda record: concat_ws("/", *map(record.getField, key_fields))
        )
        return array_join(keys, ",")

    def sum_amounts(amounts: str) -> Column:
        return aggregate(
            amounts, as_total(lit(0)), lambda acc, x: as_total(acc + as_total(x))
        )

    return exported.select(
        "ebeln",
        concat_keys(col("items"), "ebelp").alias("item_list"),
        concat_keys(flatten("items.receipts"), "mblnr", "zeile").alias("receipt_list"),
        concat_keys(col("invoices"), "belnr", "gjahr").alias("invoice_list"),
        sum_amounts("items.netwr").alias("item_value"),
        sum_amounts("invoices.netwr").alias("invoiced_amount"),
    )


def sample_orders(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    rate: float = 0.87,
    salt: str = "gr",
) -> DataFrame:
    """Write a sample of complete orders from all four tables; return row counts per order."""
    docs = load_documents(spark, folder, all_columns=True)._asdict()
    sampled = {
        name: sampling.sample_orders(table, rate, salt) for name, table in docs.items()
    }
    stored = write_tables(sampled, resolve_target_dir(spark, target))
    count_columns = {
        "ekko": "n_headers",
        "ekpo": "n_items",
        "mseg": "n_receipts",
        "rbkp": "n_invoices",
    }
    return (
        union_by_name(
            *(
                df.select("ebeln", lit(name).alias("table"))
                for name, df in stored.items()
            )
        )
        .groupBy("ebeln")
        .agg(
            *(
                count_if(col("table") == name).alias(column)
                for name, column in count_columns.items()
            )
        )
    )


def orphan_documents(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Quarantine documents with no matching order line, one table per source, and list them."""
    orphans = quality.orphan_documents(load_documents(spark, folder, all_columns=True))
    stored = write_tables(
        orphans._asdict(), f"{resolve_target_dir(spark, target)}/orphans"
    )
    keys = {
        "ekko": ("ebeln", lit("")),
        "ekpo": ("ebeln", "ebelp"),
        "mseg": ("mblnr", "zeile"),
        "rbkp": ("belnr", col("gjahr").cast("string")),
    }
    columns = ["doc_table", "doc_no", "doc_item", "ebeln", "reason"]
    return union_by_name(
        *(
            stored[table].select(lit(table), *key, "ebeln", "reason").toDF(*columns)
            for table, key in keys.items()
        )
    )
