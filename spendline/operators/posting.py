"""Post delivery notices as goods receipts and vendor bills as invoices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spendline.concurrency import run_in_parallel
from spendline.functions.codes import INVOICE_PREFIX, RECEIPT_PREFIX, document_id
from spendline.functions.dates import offset_date
from spendline.functions.money import scaled_amount
from spendline.functions.status import GOODS_RECEIPT
from spendline.operators.flow import first_receipt_date, hot_orders
from spendline.operators.skew import salted_join
from spendline.sources.schemas import ITEM_KEY, ORDER_KEY
from spendline.sources.scratch import materialize


def post_goods_receipts(
    deliveries: DataFrame, ekko: DataFrame, ekpo: DataFrame
) -> DataFrame:
    """Create a full-quantity receipt line for every item of each delivery notice's order.

    Notices are deduplicated, and those for unknown orders are dropped.
    """
    deliveries = materialize(deliveries.distinct())
    notice_hot_keys, item_hot_keys = run_in_parallel(
        ekpo.sparkSession, [lambda: hot_orders(deliveries), lambda: hot_orders(ekpo)]
    )
    notices = salted_join(
        deliveries, ekko.select("ebeln", "bedat"), ORDER_KEY, hot_left=notice_hot_keys
    ).select(
        "ebeln",
        document_id(RECEIPT_PREFIX, "doc_seq").alias("mblnr"),
        offset_date("bedat", "lead_days").alias("budat"),
    )
    lines = salted_join(
        notices,
        ekpo.select(*ITEM_KEY, "matnr", "menge", "werks"),
        ORDER_KEY,
        hot_left=notice_hot_keys,
        hot_right=item_hot_keys,
        right_identity=["ebelp"],
    )
    return lines.select(
        "mblnr",
        *ITEM_KEY,
        "matnr",
        "menge",
        lit(GOODS_RECEIPT).alias("bwart"),
        "budat",
        "werks"
    )


def post_invoices(billings: DataFrame, ekko: DataFrame, mseg: DataFrame) -> DataFrame:
    """Create an invoice per distinct bill of a received order, dated from its first receipt."""
    received_orders = ekko.select("ebeln", "netwr", "waers").join(
        first_receipt_date(mseg), "ebeln"
    )
    bills = salted_join(
        billings.distinct(), received_orders, ORDER_KEY, hot_left=hot_orders(billings)
    )
    invoice_date = offset_date("gr_date", "lag_days")
    return bills.select(
        document_id(INVOICE_PREFIX, "doc_seq").alias("belnr"),
        "ebeln",
        invoice_date.alias("bldat"),
        invoice_date.alias("budat"),
        scaled_amount("netwr", "factor").alias("netwr"),
        "waers",
        "bstat",
    )
