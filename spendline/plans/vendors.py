"""Query plans for vendor performance and vendor master data."""

from pyspark.sql import DataFrame, SparkSession

from spendline.analytics import vendor_master, vendors
from spendline.functions.status import SLA_DAYS
from spendline.sources.readers import load_vendors, read_table, read_tables


def vendor_lead_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median, tail percentiles and spread of each vendor's lead time."""
    return vendors.vendor_lead_time_percentiles(
        *read_tables(spark, folder, "ekko", "mseg")
    )


def vendor_late_streaks(
    spark: SparkSession, folder: str, sla_days: int = SLA_DAYS
) -> DataFrame:
    """Find streaks of three or more consecutive late orders per vendor."""
    return vendors.vendor_late_streaks(
        *read_tables(spark, folder, "ekko", "mseg"), sla_days
    )


def vendor_on_time_in_full(
    spark: SparkSession, folder: str, sla_days: int = SLA_DAYS
) -> DataFrame:
    """Compute the share of each vendor's items delivered in full within the SLA (OTIF)."""
    tables = read_tables(spark, folder, "ekko", "ekpo", "mseg")
    return vendors.vendor_on_time_in_full(*tables, sla_days)


def plant_adjusted_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute vendor lead times, controlling for the receiving plant."""
    return vendors.plant_adjusted_lead_time(*read_tables(spark, folder, "ekko", "mseg"))


def vendor_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vendor's monthly spend with its rolling average, prior-year value and rank."""
    return vendors.vendor_monthly_trend(read_table(spark, folder, "ekko"))


def vendor_base_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report new, retained, returning and lapsed vendors per quarter."""
    return vendors.vendor_base_changes(read_table(spark, folder, "ekko"))


def vendor_group_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up vendor spend to the ultimate parent through ownership hierarchies of any depth."""
    return vendor_master.vendor_group_spend(*read_tables(spark, folder, "lfa1", "ekko"))


def duplicate_vendor_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vendor codes into companies by shared tax number or bank account."""
    return vendor_master.duplicate_vendor_clusters(
        *read_tables(spark, folder, "lfa1", "ekko")
    )


def similar_vendor_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find all vendor pairs with near-duplicate names."""
    return vendor_master.similar_vendor_names(load_vendors(spark, folder))
