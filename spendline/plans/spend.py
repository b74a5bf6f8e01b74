"""Query plans for spend and price analysis."""

from pyspark.sql import DataFrame, SparkSession

from spendline.analytics import prices, spend
from spendline.sources.readers import read_table, read_tables


def spend_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate spend by organisation, plant, material group and year, with all subtotals."""
    return spend.spend_cube(*read_tables(spark, folder, "ekko", "ekpo"))


def material_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify materials as A, B or C by cumulative spend."""
    return spend.material_abc_classes(read_table(spark, folder, "ekpo"))


def top_vendors_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five vendors by spend for each material group and year."""
    return spend.top_vendors_per_group(
        *read_tables(spark, folder, "ekko", "ekpo", "lfa1")
    )


def material_vendor_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure vendor concentration for each material."""
    return spend.material_vendor_concentration(
        *read_tables(spark, folder, "ekko", "ekpo")
    )


def materials_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find material pairs that are frequently ordered together, as candidates for bundling."""
    return spend.materials_ordered_together(read_table(spark, folder, "ekpo"))


def price_range_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Find items purchased outside their material's agreed price range."""
    return prices.price_range_exceptions(*read_tables(spark, folder, "ekpo", "mara"))


def trailing_price_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each item's price with its material's price over the trailing 90 days."""
    return prices.trailing_price_variance(*read_tables(spark, folder, "ekko", "ekpo"))


def group_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose year-over-year spend change per material group into price and volume effects."""
    return prices.group_price_index(*read_tables(spark, folder, "ekko", "ekpo"))


def sourcing_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute potential savings per material and year from using the cheapest regular vendor."""
    return prices.sourcing_savings(*read_tables(spark, folder, "ekko", "ekpo"))
