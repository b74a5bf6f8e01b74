"""Query plans for the standard reports."""

from pyspark.sql import DataFrame, SparkSession

from spendline.analytics import reports
from spendline.functions.status import SLA_DAYS, WARN_DAYS
from spendline.operators import flow
from spendline.operators.metrics import ROLLING_PERIODS
from spendline.sources.readers import (
    load_documents,
    load_vendors,
    read_table,
    read_tables,
)


def procurement_lines(
    spark: SparkSession,
    folder: str,
    sla_days: int = SLA_DAYS,
    warn_days: int = WARN_DAYS,
) -> DataFrame:
    """Return each order item with its receipts, invoices, lead time and status flags."""
    return flow.procurement_lines(load_documents(spark, folder), sla_days, warn_days)


def kpi_summary(
    spark: SparkSession, folder: str, sla_days: int = SLA_DAYS
) -> DataFrame:
    """The eight headline figures of purchasing in one row."""
    return reports.kpi_summary(load_documents(spark, folder), sla_days)


def kpi_summary_labels(
    spark: SparkSession, folder: str, sla_days: int = SLA_DAYS
) -> DataFrame:
    """Format the KPIs for display, with monetary amounts in crore."""
    return reports.kpi_labels(kpi_summary(spark, folder, sla_days))


def material_spend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ordered value per material, labelled and ranked in ascending order."""
    return reports.material_spend_report(read_table(spark, folder, "ekpo"))


def lead_time_distribution(
    spark: SparkSession,
    folder: str,
    sla_days: int = SLA_DAYS,
    warn_days: int = WARN_DAYS,
) -> DataFrame:
    """Build a histogram of days from order to receipt, with the average and the on-time rate."""
    lines = flow.counted_lines(load_documents(spark, folder))
    return reports.lead_time_distribution(lines, sla_days, warn_days)


def monthly_trend(
    spark: SparkSession, folder: str, periods: int = ROLLING_PERIODS
) -> DataFrame:
    """Return monthly order value and count, with a rolling average (three periods by default)."""
    return reports.monthly_trend(read_table(spark, folder, "ekko"), periods)


def vendor_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute spend and the share of orders received per vendor."""
    ekko, mseg = read_tables(spark, folder, "ekko", "mseg")
    return reports.vendor_scorecard(ekko, mseg, load_vendors(spark, folder))


def three_way_match(spark: SparkSession, folder: str) -> DataFrame:
    """Group orders by whether they have a receipt and an invoice, with each status's share."""
    return reports.three_way_match(*read_tables(spark, folder, "ekko", "mseg", "rbkp"))


def order_status_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three-way match flags and status for each order."""
    flags = flow.order_status_flags(*read_tables(spark, folder, "ekko", "mseg", "rbkp"))
    return flags.select("ebeln", "has_gr", "has_inv", "status", "first_gr_date")
