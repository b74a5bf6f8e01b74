"""Query plans for accounts payable."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendline.analytics import AS_OF, payables, payments
from spendline.sources.readers import load_documents, read_table, read_tables


def receipt_invoice_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Build the accrual list by reconciling goods received with the amount invoiced per order."""
    return payables.receipt_invoice_balance(load_documents(spark, folder))


def vendor_open_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the open exposure KPI by vendor."""
    return payables.vendor_open_exposure(*read_tables(spark, folder, "ekko", "rbkp"))


def blocked_invoice_aging(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the count, amount and age of blocked invoices per vendor."""
    return payables.blocked_invoice_aging(
        *read_tables(spark, folder, "ekko", "rbkp"), as_of
    )


def invoice_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders invoiced at less than 97% or more than 102% of their total item value."""
    return payables.invoice_variance(
        *read_tables(spark, folder, "ekko", "ekpo", "rbkp")
    )


def duplicate_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate invoices entered under a new number and match each to its original."""
    return payables.duplicate_invoices(*read_tables(spark, folder, "ekko", "rbkp"))


def invoice_receipt_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate invoices to goods receipts in FIFO order."""
    return payables.invoice_receipt_allocation(
        *read_tables(spark, folder, "ekpo", "mseg", "rbkp")
    )


def invoice_latest_receipt(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each invoice to its latest prior receipt, flagging those that precede delivery."""
    return payables.invoice_latest_receipt(*read_tables(spark, folder, "mseg", "rbkp"))


def late_invoice_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change in each month's invoiced amount after month-end close."""
    return payables.late_invoice_restatement(read_table(spark, folder, "rbkp"))


def invoice_digit_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how the leading digits of invoice amounts deviate from Benford's law per vendor."""
    return payables.invoice_digit_audit(*read_tables(spark, folder, "ekko", "rbkp"))


def days_payable_outstanding(spark: SparkSession, folder: str) -> DataFrame:
    """Compute days from invoice to payment per vendor, with cash discounts taken and missed."""
    tables = read_tables(spark, folder, "ekko", "rbkp", "payments", "payment_terms")
    return payments.days_payable_outstanding(*tables)


def match_unapplied_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Match payments with no invoice reference to open invoices by note or amount."""
    tables = read_tables(spark, folder, "ekko", "rbkp", "payments")
    return payments.match_unapplied_payments(*tables)
