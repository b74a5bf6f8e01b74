"""Joins between invoices, vendor payment terms and clearing payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from spendline.functions.columns import all_not_null
from spendline.functions.money import as_total, scaled_amount, total
from spendline.operators.flow import distinct_invoices
from spendline.operators.skew import hot_keys, salted_join
from spendline.sources.schemas import INVOICE_KEY, ORDER_KEY
from spendline.sources.scratch import materialize


def cleared() -> Column:
    """Return the amount a payment clears: the cash paid plus the discount taken."""
    return as_total("amount") + as_total("discount")


def discount_offer() -> Column:
    """Return the cash discount that the payment terms offer on an invoice, rounded to the cent."""
    return scaled_amount("netwr", col("discount_pct") / 100)


def distinct_payments(payments: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate payments, keeping ID, invoice key, ``amount``, ``discount`` and ``columns``."""
    return payments.select(
        "payment_id", *INVOICE_KEY, "amount", "discount", *columns
    ).distinct()


def vendor_invoices(ekko: DataFrame, rbkp: DataFrame, *columns: str) -> DataFrame:
    """Return distinct invoices with ``netwr``, ``columns`` and their order's ``lifnr``, if any."""
    invoices = distinct_invoices(rbkp, "ebeln", "netwr", *columns)
    vendors = ekko.select("ebeln", "lifnr")
    hot = hot_keys(rbkp, ORDER_KEY, nulls=True)
    return salted_join(
        invoices, vendors, ORDER_KEY, "left", hot_left=hot, left_identity=INVOICE_KEY
    ).drop("ebeln")


def open_invoices(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the invoices with a non-zero ``balance`` after payments."""
    cleared_totals = (
        distinct_payments(payments.filter(all_not_null(*INVOICE_KEY)))
        .groupBy(*INVOICE_KEY)
        .agg(total(cleared()).alias("balance"))
    )
    return (
        invoices.join(cleared_totals, INVOICE_KEY, "left")
        .withColumn("balance", as_total(as_total("netwr") - as_total("balance")))
        .filter("balance != 0")
    )


def with_vendor_data(df: DataFrame, vendor_data: DataFrame) -> DataFrame:
    """Left-join a table with one row per ``lifnr``, salting hot vendor keys."""
    df = materialize(df)
    hot = hot_keys(df, ["lifnr"], nulls=True)
    return salted_join(df, vendor_data, ["lifnr"], "left", hot_left=hot)


def with_invoice_data(
    payments: DataFrame, invoice_data: DataFrame, n_payments: int | None = None
) -> DataFrame:
    """Left-join a table with one row per invoice, salting hot invoice keys."""
    hot = hot_keys(payments, INVOICE_KEY, nulls=True, n_rows=n_payments)
    return salted_join(payments, invoice_data, INVOICE_KEY, "left", hot_left=hot)
