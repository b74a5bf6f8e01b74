"""Double-entry accounting for purchasing documents.

A receipt debits ``stock`` and credits ``clearing`` with its value at the order price; a reversal
does the opposite. An invoice debits ``clearing`` and credits ``payables``. A payment debits
``payables`` and credits its cash to ``bank`` and its discount to ``discounts``. Debits are positive
and credits negative. Duplicate documents are posted once, and null amounts are treated as zero.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from spendline.analytics import NONE
from spendline.functions.columns import all_not_null, is_true
from spendline.functions.dates import order_month
from spendline.functions.money import as_total, total
from spendline.functions.status import GOODS_RECEIPT, REVERSAL, signed_quantity
from spendline.operators import clearing
from spendline.operators.flow import distinct_invoices
from spendline.operators.frames import union_by_name
from spendline.operators.skew import colocate, hot_keys, salted_join
from spendline.sources.schemas import INVOICE_KEY, ITEM_KEY, ORDER_KEY, RECEIPT_KEY

# Columns identifying a journal line's source document. Payments also carry the referenced invoice key.
SOURCE = ["source_table", *RECEIPT_KEY, *INVOICE_KEY, "payment_id"]

UNDATED = "undated"


def postings(
    ekpo: DataFrame, mseg: DataFrame, rbkp: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row per document with ``SOURCE``, its order number, ``posted_on`` and ``moves``.

    ``reason`` is set if it can't be posted: ``undated``, ``unknown_item`` or ``unknown_movement``.
    """
    hot_item_keys = hot_keys(mseg, ITEM_KEY, nulls=True)
    movements = colocate(mseg, ITEM_KEY, hot_item_keys).select(
        *RECEIPT_KEY, *ITEM_KEY, "menge", "bwart", "budat"
    )
    prices = ekpo.select(*ITEM_KEY, "netpr", lit(True).alias("has_item"))
    receipt_value = as_total(signed_quantity("bwart", "menge") * col("netpr"))
    is_known_type = is_true(col("bwart").isin(GOODS_RECEIPT, REVERSAL))
    receipt_error = when(isnull("has_item"), "unknown_item").when(
        ~is_known_type, "unknown_movement"
    )
    receipts = salted_join(
        movements.distinct(), prices, ITEM_KEY, "left", hot_left=hot_item_keys
    ).select(
        *_posting_columns(
            "mseg", "budat", stock=receipt_value, clearing=-receipt_value
        ),
        *RECEIPT_KEY,
        receipt_error.alias("reason"),
    )

    invoice_amount = as_total("netwr")
    invoices = distinct_invoices(rbkp, "ebeln", "budat", "netwr").select(
        *_posting_columns(
            "rbkp", "budat", clearing=invoice_amount, payables=-invoice_amount
        ),
        *INVOICE_KEY,
    )
    cash = as_total("amount")
    discount = as_total("discount")
    payment_postings = salted_join(
        clearing.distinct_payments(payments, "paid_on"),
        distinct_invoices(rbkp, "ebeln"),
        INVOICE_KEY,
        "left",
        hot_left=hot_keys(payments, INVOICE_KEY, nulls=True),
    ).select(
        *_posting_columns(
            "payments",
            "paid_on",
            payables=cash + discount,
            bank=-cash,
            discounts=-discount,
        ),
        *INVOICE_KEY,
        "payment_id",
    )
    reason = when(isnull("posted_on"), UNDATED).otherwise(col("reason"))
    return union_by_name(receipts, invoices, payment_postings).withColumn(
        "reason", reason
    )


def _posting_columns(
    source_table: str, day: str, **amounts_by_account: Column
) -> list[Column]:
    entries = [
        struct(lit(account).alias("account"), as_total(amount).alias("amount"))
        for account, amount in amounts_by_account.items()
    ]
    return [
        lit(source_table).alias("source_table"),
        col("ebeln"),
        col(day).alias("posted_on"),
        array(*entries).alias("moves"),
    ]


def journal(documents: DataFrame, ekko: DataFrame) -> DataFrame:
    """Explode valid :func:`postings` into one line per non-zero entry, with the order's plant."""
    valid_postings = documents.filter(isnull("reason"))
    hot_order_keys = hot_keys(valid_postings, ORDER_KEY, nulls=True)
    plant = coalesce("werks", lit(NONE)).alias("werks")
    return (
        salted_join(
            valid_postings,
            ekko.select("ebeln", "werks"),
            ORDER_KEY,
            "left",
            hot_left=hot_order_keys,
        )
        .select("posted_on", plant, inline("moves"), *SOURCE)
        .filter("amount != 0")
    )


def unposted_rows(
    documents: DataFrame, mseg: DataFrame, rbkp: DataFrame, payments: DataFrame
) -> dict[str, DataFrame]:
    """Return each table's distinct rows rejected by :func:`postings`, with all columns and ``reason``."""
    rejected_receipts = documents.filter(all_not_null("reason", *RECEIPT_KEY)).select(
        *RECEIPT_KEY, "reason"
    )
    hot_receipt_keys = hot_keys(mseg, RECEIPT_KEY)
    rejected_by_table = {
        "mseg": salted_join(
            mseg.drop("reason"),
            rejected_receipts,
            RECEIPT_KEY,
            hot_left=hot_receipt_keys,
        ),
        "rbkp": rbkp.filter(isnull("budat")).withColumn("reason", lit(UNDATED)),
        "payments": payments.filter(isnull("paid_on")).withColumn(
            "reason", lit(UNDATED)
        ),
    }
    return {name: df.distinct() for name, df in rejected_by_table.items()}


def unbalanced_documents(lines: DataFrame) -> DataFrame:
    """Return documents whose journal lines don't sum to zero, with the ``difference``."""
    return (
        lines.groupBy(*SOURCE)
        .agg(total("amount").alias("difference"))
        .filter("difference != 0")
    )


def trial_balance(lines: DataFrame) -> DataFrame:
    """Compute debits, credits and the running balance per plant, account and month with activity."""
    amount = col("amount")
    running_window = Window.partitionBy("werks", "account").orderBy("month")
    return (
        lines.groupBy("werks", "account", order_month("posted_on").alias("month"))
        .agg(
            count("*").alias("n_lines"),
            total(amount, amount > 0).alias("debit"),
            total(-amount, amount < 0).alias("credit"),
        )
        .withColumn(
            "balance",
            as_total(F.sum(col("debit") - col("credit")).over(running_window)),
        )
    )
