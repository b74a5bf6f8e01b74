"""Query plans for each step of loading, preparing, posting and joining procurement documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spendline.operators import flow, posting, preparation
from spendline.operators.frames import union_by_name
from spendline.sources.readers import (
    load_documents,
    load_vendors,
    read_table,
    read_tables,
)


def document_register(spark: SparkSession, folder: str) -> DataFrame:
    """Union all rows of the four document tables, with their identifying columns."""
    ekko, ekpo, mseg, rbkp = load_documents(spark, folder)
    tables = {
        "ekko": ekko.withColumns({"doc_no": col("ebeln"), "doc_date": col("bedat")}),
        "ekpo": ekpo.withColumn("doc_no", col("ebeln")),
        "mseg": mseg.withColumnsRenamed({"mblnr": "doc_no", "budat": "doc_date"}),
        "rbkp": rbkp.withColumnsRenamed({"belnr": "doc_no", "bldat": "doc_date"}),
    }
    union_df = union_by_name(
        *(df.withColumn("doc_table", lit(name)) for name, df in tables.items())
    )
    return union_df.select(
        "doc_table", "doc_no", "ebeln", "ebelp", "doc_date", "menge", "netwr"
    )


def vendor_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return vendor codes and names."""
    return load_vendors(spark, folder)


def sort_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Sort orders by date, with null dates last."""
    return preparation.sort_orders(read_table(spark, folder, "ekko"))


def number_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Assign gapless order numbers to drafts in date order."""
    return preparation.number_orders(
        read_table(spark, folder, "order_drafts"), ["draft_id"]
    )


def number_items(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate draft lines and assign item numbers."""
    lines = read_table(spark, folder, "draft_lines").distinct()
    return preparation.number_items(lines, ["line_id"], key="draft_id")


def inherit_plant(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item with the plant from its order header."""
    items = preparation.inherit_plant(*read_tables(spark, folder, "ekpo", "ekko"))
    return items.select("ebeln", "ebelp", "werks")


def prepare_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Build order items from draft lines, adding number, material group, unit, value and plant."""
    lines, drafts = read_tables(spark, folder, "draft_lines", "order_drafts")
    return preparation.prepare_order_items(lines, drafts)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the total value and item count per order."""
    return preparation.order_totals(read_table(spark, folder, "ekpo"))


def post_goods_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Generate goods receipt lines from pending delivery notices."""
    return posting.post_goods_receipts(
        *read_tables(spark, folder, "deliveries", "ekko", "ekpo")
    )


def post_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Generate invoices from pending billings for received orders."""
    return posting.post_invoices(
        *read_tables(spark, folder, "billings", "ekko", "mseg")
    )


def receipt_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Select the item key, date and movement type of each receipt row."""
    return flow.receipt_keys(read_table(spark, folder, "mseg"))


def invoice_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Select the order number, date, amount and status of each invoice row."""
    return flow.invoice_keys(read_table(spark, folder, "rbkp"))


def distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct order numbers that have a receipt row."""
    return flow.distinct_orders(read_table(spark, folder, "mseg"))


def first_receipt_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest receipt date for each received order."""
    return flow.first_receipt_date(read_table(spark, folder, "mseg"))


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Join order items to their headers."""
    return flow.order_lines(*read_tables(spark, folder, "ekko", "ekpo"))


def attach_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Join items to their receipts, keeping open items."""
    return flow.attach_receipts(*read_tables(spark, folder, "ekpo", "mseg"))


def attach_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Join orders to their invoices, keeping uninvoiced orders."""
    return flow.attach_invoices(*read_tables(spark, folder, "ekko", "rbkp"))


def delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the procurement lines that have a receipt date."""
    return flow.delivered_lines(flow.procurement_lines(load_documents(spark, folder)))
