"""Joins between orders and their items, receipts and invoices.

Join keys must match exactly, and null keys never match. A *line* is one combination of an item that
has a header, one of the item's receipt rows and one of the order's invoice rows. Header and
invoice amounts repeat on every line, so amounts must be summed from the document tables instead.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from spendline.concurrency import run_in_parallel
from spendline.functions import status
from spendline.functions.columns import all_not_null, is_true
from spendline.functions.dates import lead_time_days
from spendline.functions.status import SLA_DAYS, WARN_DAYS
from spendline.operators.frames import union_by_name
from spendline.operators.skew import (
    KeySample,
    bundle,
    colocate,
    count_rows,
    hot_keys,
    salted_join,
    shuffle_by,
)
from spendline.sources.readers import Documents
from spendline.sources.schemas import INVOICE_KEY, ITEM_KEY, ORDER_KEY, RECEIPT_KEY

LINE_COUNT = "line_count"
# Lets a join on the item key reuse an existing partitioning by order.
ORDER_COPARTITION_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_HEADER_COLUMNS = [
    "ebeln",
    "lifnr",
    "ekorg",
    "werks_hdr",
    "bsart",
    "bedat",
    "netwr_hdr",
    "waers",
]
_ITEM_COLUMNS = [
    "ebelp",
    "matnr",
    "matkl",
    "menge",
    "meins",
    "netpr",
    "netwr_itm",
    "werks_itm",
]
_RECEIPT_AND_INVOICE_COLUMNS = [
    "gr_date",
    "move_type",
    "inv_date",
    "inv_amount",
    "inv_status",
]
_DERIVED_COLUMNS = [
    "lead_time_days",
    "is_gr_posted",
    "is_invoiced",
    "is_sla_met",
    "sla_zone",
]


def receipt_keys(mseg: DataFrame) -> DataFrame:
    """Select the receipt columns used in a line: item key, date and movement type."""
    return mseg.select(
        *ITEM_KEY, col("budat").alias("gr_date"), col("bwart").alias("move_type")
    )


def invoice_keys(rbkp: DataFrame) -> DataFrame:
    """Select the invoice columns used in a line: order key, date, amount and status."""
    return rbkp.select(
        "ebeln",
        col("bldat").alias("inv_date"),
        col("netwr").alias("inv_amount"),
        col("bstat").alias("inv_status"),
    )


def distinct_invoices(rbkp: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate invoices, keeping the invoice key and ``columns``."""
    return rbkp.select(*INVOICE_KEY, *columns).distinct()


def distinct_orders(documents: DataFrame) -> DataFrame:
    """Return the distinct non-null order numbers in a document table."""
    return documents.filter(all_not_null("ebeln")).select("ebeln").distinct()


def hot_orders(*documents: DataFrame) -> DataFrame | None:
    """Find the skewed order keys across these tables, in the format returned by ``hot_keys``."""
    return hot_keys(union_by_name(*(df.select("ebeln") for df in documents)), ORDER_KEY)


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.withColumnsRenamed({name: name + suffix for name in ("werks", "netwr")})


def order_lines(ekko: DataFrame, ekpo: DataFrame) -> DataFrame:
    """Join headers to items, suffixing their plant and value columns with ``_hdr`` and ``_itm``."""
    return _add_column_suffix(ekko, "_hdr").join(
        _add_column_suffix(ekpo, "_itm"), "ebeln"
    )


def _left_join_documents(
    df: DataFrame, documents: DataFrame, keys: list[str]
) -> DataFrame:
    sample = KeySample(documents.select(*keys))
    hot = sample.hot(keys)
    bundles = bundle(documents, hot, sample.share_rows, "document")
    return bundles.unpack(
        salted_join(
            df,
            bundles.rows,
            keys,
            "left",
            hot_right=hot,
            right_identity=bundles.identity,
        )
    )


def attach_receipts(items: DataFrame, mseg: DataFrame) -> DataFrame:
    """Left-join receipts on the item key, repeating each item once per receipt row."""
    return _left_join_documents(items, receipt_keys(mseg), ITEM_KEY)


def attach_invoices(orders: DataFrame, rbkp: DataFrame) -> DataFrame:
    """Left-join invoices on the order key, repeating each input row once per invoice row."""
    return _left_join_documents(orders, invoice_keys(rbkp), ORDER_KEY)


def _delivery_columns(sla_days: int, warn_days: int) -> dict[str, Column]:
    days = lead_time_days("gr_date", "bedat")
    return {
        "lead_time_days": days,
        "is_gr_posted": status.is_gr_posted("gr_date"),
        "is_sla_met": status.is_sla_met(days, sla_days),
        "sla_zone": status.sla_zone(days, sla_days, warn_days),
    }


def procurement_lines(
    docs: Documents,
    sla_days: int = SLA_DAYS,
    warn_days: int = WARN_DAYS,
    orders: DataFrame | None = None,
    by_order: bool = False,
) -> DataFrame:
    """Return every line with its header, item, receipt, invoice, lead time and status flags.

    Items are joined to receipts and headers to invoices before the final join, so the wide,
    fanned-out rows are never shuffled. Receipts of hot items and invoices of hot orders are
    pre-aggregated into counted bundles and only exploded after the joins. Predicate pushdown and
    column pruning reach the scans with or without hot keys.

    If ``orders`` is given, all four tables are filtered to those orders before joining.
    With ``by_order``, an action run under ``ORDER_COPARTITION_CONF`` shuffles each table only
    once, unless an order key is hot.
    """
    spark = docs.ekko.sparkSession
    line_keys = union_by_name(docs.ekpo.select("ebeln"), docs.mseg.select(*ITEM_KEY))
    line_sample, invoice_sample = run_in_parallel(
        spark,
        [partial(KeySample, keys) for keys in (line_keys, docs.rbkp.select("ebeln"))],
    )
    hot_line_keys = line_sample.hot(ORDER_KEY)
    hot_receipt_keys = line_sample.hot(ITEM_KEY)
    hot_invoice_keys = invoice_sample.hot(ORDER_KEY)
    if by_order and hot_line_keys is None and hot_invoice_keys is None:
        n_rows = count_rows(*docs)
        docs = Documents(*(shuffle_by(df, ORDER_KEY, n_rows) for df in docs))
    if orders is not None:
        docs = Documents(*(df.join(orders, "ebeln", "left_semi") for df in docs))

    receipts = bundle(
        receipt_keys(docs.mseg), hot_receipt_keys, line_sample.share_rows, "receipt"
    )
    invoices = bundle(
        invoice_keys(docs.rbkp), hot_invoice_keys, invoice_sample.share_rows, "invoice"
    )
    receipt_join_kwargs = {
        "hot_right": hot_receipt_keys,
        "right_identity": receipts.identity,
    }
    invoice_join_kwargs = {
        "hot_right": hot_invoice_keys,
        "right_identity": invoices.identity,
    }
    items = _add_column_suffix(docs.ekpo, "_itm")
    headers = _add_column_suffix(docs.ekko, "_hdr")
    joined = salted_join(
        salted_join(items, receipts.rows, ITEM_KEY, "left", **receipt_join_kwargs),
        salted_join(headers, invoices.rows, ORDER_KEY, "left", **invoice_join_kwargs),
        ORDER_KEY,
        hot_left=hot_line_keys,
        left_identity=["ebelp", *receipts.identity],
        **invoice_join_kwargs,
    ).withColumns(
        _delivery_columns(sla_days, warn_days)
        | {"is_invoiced": status.is_invoiced("inv_date")}
    )
    return invoices.unpack(receipts.unpack(joined)).select(
        *_HEADER_COLUMNS,
        *_ITEM_COLUMNS,
        *_RECEIPT_AND_INVOICE_COLUMNS,
        *_DERIVED_COLUMNS,
    )


def counted_lines(
    docs: Documents,
    item_columns: Sequence[str] = (),
    sla_days: int = SLA_DAYS,
    warn_days: int = WARN_DAYS,
) -> DataFrame:
    """Return lines weighted by count, so that line-level metrics avoid the join fan-out.

    Each row has the header columns, ``item_columns``, the receipt date, the lead time and its
    flags, and ``line_count``, the number of lines that the row represents.
    """
    invoice_counts = docs.rbkp.groupBy("ebeln").agg(count("*").alias("n_invoices"))
    orders = docs.ekko.join(invoice_counts, "ebeln", "left")
    return (
        counted_deliveries(
            orders, docs.ekpo, docs.mseg, item_columns, sla_days, warn_days
        )
        .withColumn(LINE_COUNT, col(LINE_COUNT) * coalesce("n_invoices", lit(1)))
        .drop("n_invoices")
    )


def counted_deliveries(
    ekko: DataFrame,
    ekpo: DataFrame,
    mseg: DataFrame,
    item_columns: Sequence[str] = (),
    sla_days: int = SLA_DAYS,
    warn_days: int = WARN_DAYS,
) -> DataFrame:
    """Like :func:`counted_lines`, but without multiplying ``line_count`` by the invoice count.

    Items are matched to receipts with a window instead of a join. Unlike a join, the window can
    reuse the partitioning by order, so each table is shuffled only once unless an order key is hot.
    """
    hot = hot_orders(ekpo, mseg)
    combined = union_by_name(
        ekpo.select(*ITEM_KEY, *item_columns, lit(True).alias("is_item")),
        receipt_keys(mseg.filter(all_not_null(*ITEM_KEY))).select(*ITEM_KEY, "gr_date"),
    )
    if hot is None:
        combined = combined.repartition("ebeln").withColumn(LINE_COUNT, lit(1))
    else:
        # Pre-aggregate to one row per item and receipt date, however many receipts an item has.
        combined = combined.groupBy(*combined.columns).agg(count("*").alias(LINE_COUNT))
    item_window = Window.partitionBy(*ITEM_KEY)
    # Each receipt of an item is a line; an item without receipts counts as one line.
    is_line = when(col("is_item"), count("*").over(item_window) == 1).otherwise(
        F.max("is_item").over(item_window)
    )
    item_values = {name: F.max(name).over(item_window) for name in item_columns}
    lines = (
        combined.withColumns(item_values | {"is_line": is_line})
        .filter("is_line")
        .select("ebeln", *item_columns, "gr_date", LINE_COUNT)
    )
    return salted_join(lines, ekko, ORDER_KEY, hot_left=hot).withColumns(
        _delivery_columns(sla_days, warn_days)
    )


def delivered_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that have a receipt date."""
    return lines.filter("is_gr_posted")


def first_receipt_date(mseg: DataFrame) -> DataFrame:
    """Return the earliest receipt date for each order with receipts, or null if all are undated."""
    return (
        mseg.filter(all_not_null("ebeln"))
        .groupBy("ebeln")
        .agg(F.min("budat").alias("gr_date"))
    )


def order_lead_times(ekko: DataFrame, mseg: DataFrame) -> DataFrame:
    """Add ``has_gr``, ``first_gr_date`` and ``lead_days`` (days to first receipt) to each order."""
    first_receipts = first_receipt_date(mseg).select(
        "ebeln", lit(True).alias("has_gr"), col("gr_date").alias("first_gr_date")
    )
    return ekko.join(first_receipts, "ebeln", "left").withColumns(
        {
            "has_gr": is_true("has_gr"),
            "lead_days": lead_time_days("first_gr_date", "bedat"),
        }
    )


def order_status_flags(ekko: DataFrame, mseg: DataFrame, rbkp: DataFrame) -> DataFrame:
    """Extend :func:`order_lead_times` with ``has_inv`` and the match ``status``.

    The status depends only on whether receipts and invoices exist.
    """
    invoiced_orders = distinct_orders(rbkp).withColumn("has_inv", lit(True))
    return (
        order_lead_times(ekko, mseg)
        .join(invoiced_orders, "ebeln", "left")
        .withColumn("has_inv", is_true("has_inv"))
        .withColumn("status", status.match_status("has_gr", "has_inv"))
    )


def item_movements(
    mseg: DataFrame,
    movement_types: Sequence[str] = (status.GOODS_RECEIPT, status.REVERSAL),
    n_rows: int | None = None,
) -> DataFrame:
    """Return deduplicated item receipts and reversals, with their date and signed ``quantity``.

    ``n_rows`` sizes the partitions when the movements will be joined to other rows, such as items.
    """
    movements = (
        mseg.filter(all_not_null(*ITEM_KEY))
        .filter(col("bwart").isin(*movement_types))
        .withColumn("quantity", status.signed_quantity("bwart", "menge"))
    )
    by_item = colocate(movements, ITEM_KEY, hot_keys(mseg, ITEM_KEY), n_rows)
    return by_item.select(*RECEIPT_KEY, *ITEM_KEY, "budat", "quantity").distinct()
