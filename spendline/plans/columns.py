"""Queries that each add one derived column to documents: a flag, code, date or label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spendline.functions import codes, dates, labels, money, status
from spendline.operators import flow, metrics
from spendline.operators.frames import union_by_name
from spendline.operators.preparation import order_totals
from spendline.sources.readers import load_vendors, read_table, read_tables
from spendline.sources.schemas import ITEM_KEY


def _read_items(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "ekpo").select(*ITEM_KEY, *columns)


def _read_orders(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "ekko").select("ebeln", *columns)


def _first_receipts(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    orders = flow.order_lead_times(*read_tables(spark, folder, "ekko", "mseg"))
    return orders.select("ebeln", *columns)


def is_gr_posted(spark: SparkSession, folder: str) -> DataFrame:
    """Join items to their receipts and flag the rows that have a receipt date."""
    lines = flow.attach_receipts(
        _read_items(spark, folder), read_table(spark, folder, "mseg")
    )
    return lines.select(
        *ITEM_KEY, "gr_date", status.is_gr_posted("gr_date").alias("is_gr_posted")
    )


def is_invoiced(spark: SparkSession, folder: str) -> DataFrame:
    """Join orders to their invoices and flag the rows that have an invoice date."""
    lines = flow.attach_invoices(
        _read_orders(spark, folder), read_table(spark, folder, "rbkp")
    )
    return lines.select(
        "ebeln", "inv_date", status.is_invoiced("inv_date").alias("is_invoiced")
    )


def is_sla_met(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each order's first receipt met the SLA."""
    orders = _first_receipts(spark, folder, "lead_days")
    return orders.withColumn("is_sla_met", status.is_sla_met("lead_days"))


def sla_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SLA zone of each order's first receipt."""
    orders = _first_receipts(spark, folder, "lead_days")
    return orders.withColumn("sla_zone", status.sla_zone("lead_days"))


def match_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three-way match status of each order."""
    flags = flow.order_status_flags(*read_tables(spark, folder, "ekko", "mseg", "rbkp"))
    return flags.select("ebeln", "status")


def document_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document numbers reserved for pending delivery notices and bills."""
    prefixes = {"deliveries": codes.RECEIPT_PREFIX, "billings": codes.INVOICE_PREFIX}
    return union_by_name(
        *(
            read_table(spark, folder, table).select(
                "doc_seq", codes.document_id(prefix, "doc_seq").alias("document_id")
            )
            for table, prefix in prefixes.items()
        )
    )


def item_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's last item number, assuming its items are numbered without gaps."""
    orders = order_totals(read_table(spark, folder, "ekpo"))
    return orders.select(
        "ebeln", "n_items", codes.item_id("n_items").alias("last_ebelp")
    )


def material_group(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each item's material group from its material code."""
    return _read_items(spark, folder, "matnr").withColumn(
        "matkl", codes.material_group("matnr")
    )


def unit_of_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each item's unit of measure from its material code."""
    return _read_items(spark, folder, "matnr").withColumn(
        "meins", codes.unit_of_measure("matnr")
    )


def material_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return the display label of each material."""
    materials = read_table(spark, folder, "mara")
    return materials.select(
        "matnr", labels.material_label("matnr").alias("material_label")
    )


def vendor_short_name(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the first word of each vendor's name."""
    vendors = load_vendors(spark, folder)
    return vendors.withColumn("vendor_short_name", labels.vendor_short_name("name"))


def lead_time_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of days from each order's date to its first receipt."""
    return _first_receipts(spark, folder, "bedat", "first_gr_date", "lead_days")


def offset_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's due date, the last day on which delivery meets the SLA."""
    due_on = dates.offset_date("bedat", lit(status.SLA_DAYS))
    return _read_orders(spark, folder, "bedat").withColumn("due_on", due_on)


def order_month(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate each order's date to the first day of the month."""
    return _read_orders(spark, folder, "bedat").withColumn(
        "month", dates.order_month("bedat")
    )


def month_label(spark: SparkSession, folder: str) -> DataFrame:
    """Format each order's month as a text label."""
    return _read_orders(spark, folder, "bedat").withColumn(
        "month_label", dates.month_label("bedat")
    )


def scaled_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each item's value as price times quantity."""
    items = _read_items(spark, folder, "netpr", "menge")
    return items.withColumn("item_value", money.scaled_amount("netpr", "menge"))


def format_crore(spark: SparkSession, folder: str) -> DataFrame:
    """Format each vendor's spend in crore."""
    spend = metrics.vendor_spend(read_table(spark, folder, "ekko"))
    return spend.withColumn("label", labels.format_crore("spend"))


def format_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Format each order's value as a whole number in the largest applicable unit."""
    return _read_orders(spark, folder, "netwr").withColumn(
        "label", labels.format_compact("netwr")
    )


def format_millions(spark: SparkSession, folder: str) -> DataFrame:
    """Format each material's spend in millions."""
    spend = metrics.spend_by_material(read_table(spark, folder, "ekpo"))
    return spend.withColumn("label", labels.format_millions("spend"))


def format_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Format each vendor's receipt rate as a percentage label."""
    rates = metrics.vendor_gr_rate(*read_tables(spark, folder, "ekko", "mseg"))
    return rates.withColumn("label", labels.format_metric("gr_rate", "%"))
