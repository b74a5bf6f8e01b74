"""Query plans for the individual metrics used in the standard reports."""

from pyspark.sql import DataFrame, SparkSession

from spendline.operators import flow, metrics
from spendline.sources.readers import (
    load_documents,
    load_vendors,
    read_table,
    read_tables,
)


def total_po_value(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the header value of all purchase orders."""
    return metrics.total_po_value(read_table(spark, folder, "ekko"))


def invoiced_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the amount of all invoice rows."""
    return metrics.invoiced_amount(read_table(spark, folder, "rbkp"))


def open_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ordered value, the invoiced amount and their difference."""
    return metrics.open_exposure(*read_tables(spark, folder, "ekko", "rbkp"))


def document_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders and items."""
    return metrics.document_counts(*read_tables(spark, folder, "ekko", "ekpo"))


def gr_completion_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of lines that have a goods receipt."""
    return metrics.gr_completion_rate(flow.counted_lines(load_documents(spark, folder)))


def avg_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average days from order to receipt across all lines."""
    return metrics.avg_lead_time(flow.counted_lines(load_documents(spark, folder)))


def on_time_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of delivered lines that met the SLA."""
    return metrics.on_time_rate(flow.counted_lines(load_documents(spark, folder)))


def lead_time_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count lines by lead time in days."""
    return metrics.lead_time_histogram(
        flow.counted_lines(load_documents(spark, folder))
    )


def spend_by_material(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the ordered value per material."""
    return metrics.spend_by_material(read_table(spark, folder, "ekpo"))


def sort_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Sort materials by spend in ascending order."""
    return metrics.sort_by_spend(spend_by_material(spark, folder))


def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the total order value and order count per month."""
    return metrics.monthly_totals(read_table(spark, folder, "ekko"))


def rolling_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly totals with a rolling average of order value."""
    return metrics.rolling_spend(monthly_totals(spark, folder))


def vendor_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the order header value per vendor."""
    return metrics.vendor_spend(read_table(spark, folder, "ekko"))


def vendor_gr_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of each vendor's orders that have a goods receipt."""
    return metrics.vendor_gr_rate(*read_tables(spark, folder, "ekko", "mseg"))


def align_vendor_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Join each vendor's spend to its goods receipt rate."""
    return metrics.align_vendor_metrics(
        vendor_spend(spark, folder), vendor_gr_rate(spark, folder)
    )


def attach_vendor_name(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich vendor spend with vendor names."""
    return metrics.attach_vendor_name(
        vendor_spend(spark, folder), load_vendors(spark, folder)
    )


def match_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders per match status."""
    flags = flow.order_status_flags(*read_tables(spark, folder, "ekko", "mseg", "rbkp"))
    return metrics.match_status_counts(flags)


def status_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and percentage of orders per match status."""
    return metrics.status_share(match_status_counts(spark, folder))
