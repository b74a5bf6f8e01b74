"""Queries on deliveries and on the flow of orders over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendline.analytics import AS_OF, delivery, process
from spendline.sources.readers import load_documents, read_table, read_tables


def open_order_aging(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return orders that have no receipt, with their age and backlog rank."""
    return delivery.open_order_aging(*read_tables(spark, folder, "ekko", "mseg"), as_of)


def receipt_quantity_match(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each item's ordered and received quantities, net of reversals."""
    return delivery.receipt_quantity_match(*read_tables(spark, folder, "ekpo", "mseg"))


def daily_open_backlog(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the count and value of orders awaiting their first receipt, per plant and day."""
    return delivery.daily_open_backlog(
        *read_tables(spark, folder, "ekko", "mseg"), as_of
    )


def receipt_survival_curve(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate, per plant, the probability that an order is still undelivered after N days."""
    return delivery.receipt_survival_curve(
        *read_tables(spark, folder, "ekko", "mseg"), as_of
    )


def sla_zones_by_plant_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count lines per SLA zone for each plant and order month."""
    return delivery.sla_zones_by_plant_month(load_documents(spark, folder))


def sla_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each material group's on-time rate for every SLA threshold from 1 to 26 days."""
    return delivery.sla_threshold_sweep(load_documents(spark, folder))


def order_cycle_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order's cycle times between stages, in calendar and business days."""
    return process.order_cycle_times(
        *read_tables(spark, folder, "ekko", "mseg", "rbkp")
    )


def month_end_match_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-end snapshots of three-way match status and open exposure."""
    return process.month_end_match_status(
        *read_tables(spark, folder, "ekko", "mseg", "rbkp")
    )


def document_flow_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return process variants: the observed sequences in which an order's documents are posted."""
    return process.document_flow_variants(
        *read_tables(spark, folder, "ekko", "mseg", "rbkp")
    )


def split_order_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of orders for the same vendor and plant, which may indicate split purchases."""
    return process.split_order_bursts(read_table(spark, folder, "ekko"))
