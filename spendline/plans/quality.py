"""Query plans for data quality checks on the procurement documents."""

from pyspark.sql import DataFrame, SparkSession

from spendline.analytics import quality
from spendline.sources.readers import load_documents, load_vendors, read_tables


def document_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of each data quality rule that the reports depend on."""
    docs = load_documents(spark, folder)
    return quality.document_quality_audit(docs, load_vendors(spark, folder))


def line_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders with join fan-out and measure how much a line-level sum would overstate them."""
    return quality.line_fanout_audit(load_documents(spark, folder))


def order_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in the order number sequence and the orphaned items that reference them."""
    return quality.order_number_gaps(*read_tables(spark, folder, "ekko", "ekpo"))


def master_code_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest corrections for vendor and material codes missing from the master data."""
    return quality.master_code_repairs(
        *read_tables(spark, folder, "ekko", "ekpo", "lfa1", "mara")
    )
