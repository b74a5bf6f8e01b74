"""Query plans that fit models to the procurement documents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendline.functions.status import SLA_DAYS
from spendline.models import (
    TRAINING_CUTOFF,
    anomalies,
    cash_flow,
    forecast,
    invoice_blocks,
    item_groups,
    lead_time,
    rate_changes,
    second_sources,
    segments,
)
from spendline.sources.readers import load_documents, read_table, read_tables


def late_delivery_risk(
    spark: SparkSession,
    folder: str,
    cutoff: date = TRAINING_CUTOFF,
    sla_days: int = SLA_DAYS,
) -> DataFrame:
    """Predict the probability that each new order misses the SLA."""
    tables = read_tables(spark, folder, "ekko", "ekpo", "mseg")
    return lead_time.late_delivery_risk(*tables, cutoff, sla_days)


def lead_time_prediction(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the number of days until each new order's first receipt."""
    tables = read_tables(spark, folder, "ekko", "ekpo", "mseg")
    return lead_time.lead_time_prediction(*tables, cutoff)


def invoice_block_risk(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each new invoice is blocked, to prioritize manual review."""
    return invoice_blocks.invoice_block_risk(load_documents(spark, folder), cutoff)


def item_group_classifier(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict material groups from item descriptions so reports can include free-text items."""
    return item_groups.item_group_classifier(
        *read_tables(spark, folder, "ekko", "ekpo"), cutoff
    )


def vendor_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vendors into four segments by delivery reliability and speed."""
    return segments.vendor_segments(*read_tables(spark, folder, "ekko", "mseg"))


def plant_spend_forecast(
    spark: SparkSession, folder: str, first_month: date = forecast.FORECAST_FROM
) -> DataFrame:
    """Forecast each plant's order count and value six months ahead, alongside actuals."""
    return forecast.plant_spend_forecast(read_table(spark, folder, "ekko"), first_month)


def unusual_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Compute order anomaly scores for audit from prices, quantities, timing and invoices."""
    return anomalies.unusual_orders(load_documents(spark, folder))


def on_time_change_drivers(
    spark: SparkSession, folder: str, year: int | None = None, sla_days: int = SLA_DAYS
) -> DataFrame:
    """Attribute the latest on-time rate change to vendors, plants, order types and groups."""
    tables = read_tables(spark, folder, "ekko", "ekpo", "mseg")
    return rate_changes.on_time_change_drivers(*tables, year, sla_days)


def cash_outflow_forecast(
    spark: SparkSession, folder: str, cutoff: date = cash_flow.FORECAST_START
) -> DataFrame:
    """Forecast weekly cash outflow from existing orders per organisation for the next 13 weeks."""
    tables = read_tables(spark, folder, "ekko", "rbkp", "payments", "payment_terms")
    return cash_flow.cash_outflow_forecast(*tables, cutoff)


def second_source_suggestions(
    spark: SparkSession,
    folder: str,
    cutoff: date = TRAINING_CUTOFF,
    n_suggestions: int = 5,
) -> DataFrame:
    """Recommend the vendors most likely to become an additional source for each material."""
    ekko, ekpo = read_tables(spark, folder, "ekko", "ekpo")
    return second_sources.second_source_suggestions(ekko, ekpo, cutoff, n_suggestions)
