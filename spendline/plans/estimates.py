"""Query plans for approximate aggregations and sampled estimates."""

from pyspark.sql import DataFrame, SparkSession

from spendline.analytics import estimates
from spendline.sources.readers import read_table, read_tables


def approx_active_vendors_materials(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct vendor and material counts per month and over twelve months."""
    return estimates.approx_active_vendors_materials(
        *read_tables(spark, folder, "ekko", "ekpo")
    )


def approx_item_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of item value per material group."""
    return estimates.approx_item_value_quantiles(read_table(spark, folder, "ekpo"))


def approx_frequent_materials(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plant's most frequently ordered materials, with approximate counts."""
    return estimates.approx_frequent_materials(read_table(spark, folder, "ekpo"))


def sampled_match_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate three-way match shares from a 10% sample of orders, with standard errors."""
    return estimates.sampled_match_shares(
        *read_tables(spark, folder, "ekko", "mseg", "rbkp")
    )
