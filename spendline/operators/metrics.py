"""Metrics for the standard reports.

Monetary sums are 0 for empty input, undefined averages and rates are null, and rows with a null
grouping key are excluded. Any ``lines`` parameter accepts the output of either
``procurement_lines`` or ``counted_lines``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from spendline.functions.columns import all_not_null, percent, ratio, sum_counts
from spendline.functions.dates import order_month
from spendline.functions.money import as_total, total
from spendline.functions.status import MATCH_STATUSES
from spendline.operators.flow import LINE_COUNT, order_lead_times
from spendline.operators.frames import cross_join_scalars, union_by_name

# Inclusive range of the lead time histogram, in days.
FIRST_BIN = 1
LAST_BIN = 26

ROLLING_PERIODS = 3


def total_po_value(ekko: DataFrame) -> DataFrame:
    """Return the total header value of all orders as a single row."""
    return ekko.agg(total("netwr").alias("total_po_value"))


def invoiced_amount(rbkp: DataFrame) -> DataFrame:
    """Sum all invoices into a single row, including blocked ones and those of unknown orders."""
    return rbkp.agg(total("netwr").alias("invoiced_amount"))


def open_exposure(ekko: DataFrame, rbkp: DataFrame) -> DataFrame:
    """Return one row with ordered value, invoiced amount and their difference (may be negative)."""
    return cross_join_scalars(total_po_value(ekko), invoiced_amount(rbkp)).withColumn(
        "open_exposure", as_total(col("total_po_value") - col("invoiced_amount"))
    )


def document_counts(ekko: DataFrame, ekpo: DataFrame) -> DataFrame:
    """Return the order and item counts as a single row."""
    return cross_join_scalars(
        ekko.agg(count("*").alias("n_pos")), ekpo.agg(count("*").alias("n_items"))
    )


def _line_count_aggregates(lines: DataFrame) -> dict[str, Column]:
    """Build the additive aggregates from which all line-level rates are derived."""
    weight = col(LINE_COUNT) if LINE_COUNT in lines.columns else lit(1)
    days = col("lead_time_days")
    return {
        "n_lines": sum_counts(weight),
        "n_delivered": sum_counts(weight, "is_gr_posted"),
        "n_on_time": sum_counts(weight, "is_sla_met"),
        "n_timed": sum_counts(weight, days.isNotNull()),
        "total_days": sum_counts(weight * days),
    }


def _line_rates() -> list[Column]:
    return [
        percent("n_delivered", "n_lines").alias("gr_completion_rate"),
        ratio("total_days", "n_timed").alias("avg_lead_time"),
        percent("n_on_time", "n_delivered").alias("on_time_rate"),
    ]


def delivery_rates(lines: DataFrame) -> DataFrame:
    """Compute one row with receipt rate, average lead time and on-time rate in a single pass."""
    aggregates = _line_count_aggregates(lines)
    return lines.agg(*(expr.alias(name) for name, expr in aggregates.items())).select(
        *_line_rates()
    )


def gr_completion_rate(lines: DataFrame) -> DataFrame:
    """Return the percentage of lines (not orders) with a receipt date as a single row."""
    return delivery_rates(lines).select("gr_completion_rate")


def avg_lead_time(lines: DataFrame) -> DataFrame:
    """Return the average line lead time, not weighted by quantity or value, as a single row."""
    return delivery_rates(lines).select("avg_lead_time")


def on_time_rate(lines: DataFrame) -> DataFrame:
    """Return the percentage of delivered lines that met the SLA as a single row."""
    return delivery_rates(lines).select("on_time_rate")


def lead_time_bins(
    lines: DataFrame, min_days: int = FIRST_BIN, max_days: int = LAST_BIN
) -> DataFrame:
    """Count lines per lead time from ``min_days`` to ``max_days`` and add the overall rates.

    Out-of-range lines go into a null bin that counts toward the rates but is not returned.
    """
    days = col("lead_time_days")
    aggregates = _line_count_aggregates(lines)
    populated_bins = lines.groupBy(
        when(days.between(min_days, max_days), days).alias("lead_days")
    ).agg(*(expr.alias(name) for name, expr in aggregates.items()))
    all_bins = lines.sparkSession.range(min_days, max_days + 1, numPartitions=1).select(
        col("id").cast("int").alias("lead_days")
    )
    global_window = Window.partitionBy()
    return (
        union_by_name(populated_bins, all_bins)
        .groupBy("lead_days")
        .agg(*(sum_counts(name).alias(name) for name in aggregates))
        .select(
            "lead_days",
            col("n_lines").alias("line_count"),
            *(F.sum(name).over(global_window).alias(name) for name in aggregates),
        )
        .filter(all_not_null("lead_days"))
        .select("lead_days", "line_count", *_line_rates())
    )


def lead_time_histogram(
    lines: DataFrame, min_days: int = FIRST_BIN, max_days: int = LAST_BIN
) -> DataFrame:
    """Count lines per lead time from ``min_days`` to ``max_days``, including empty bins."""
    return lead_time_bins(lines, min_days, max_days).select("lead_days", "line_count")


def spend_by_material(ekpo: DataFrame) -> DataFrame:
    """Sum the ordered value per material, regardless of receipt status."""
    return (
        ekpo.filter(all_not_null("matnr"))
        .groupBy("matnr")
        .agg(total("netwr").alias("spend"))
    )


def sort_by_spend(spend: DataFrame) -> DataFrame:
    """Sort materials by ascending spend, breaking ties by material code."""
    return spend.orderBy("spend", "matnr")


def monthly_totals(ekko: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate order value and count by month and ``group_cols``, omitting empty months."""
    return (
        ekko.filter(all_not_null("bedat", *group_cols))
        .groupBy(*group_cols, order_month("bedat").alias("month"))
        .agg(total("netwr").alias("po_value"), count("*").alias("po_count"))
    )


def rolling_spend(
    monthly: DataFrame, *group_cols: str, periods: int = ROLLING_PERIODS
) -> DataFrame:
    """Add the rolling average value of the last ``periods`` rows, skipping months without orders.

    Each window partition has one row per month, so its size is bounded by the date range.
    """
    if periods < 1:
        raise ValueError(f"periods must be at least 1, not {periods}")
    window = (
        Window.partitionBy(*group_cols).orderBy("month").rowsBetween(1 - periods, 0)
    )
    return monthly.withColumn(
        "rolling_avg", ratio(F.sum("po_value").over(window), count("*").over(window))
    )


def vendor_spend(ekko: DataFrame) -> DataFrame:
    """Sum the order header value per vendor."""
    return (
        ekko.filter(all_not_null("lifnr"))
        .groupBy("lifnr")
        .agg(total("netwr").alias("spend"))
    )


def vendor_metrics(ekko: DataFrame, mseg: DataFrame) -> DataFrame:
    """Compute spend and receipt rate per vendor in a single aggregation."""
    return (
        order_lead_times(ekko.filter(all_not_null("lifnr")), mseg)
        .groupBy("lifnr")
        .agg(
            total("netwr").alias("spend"),
            percent(count_if("has_gr"), count("*")).alias("gr_rate"),
        )
    )


def vendor_gr_rate(ekko: DataFrame, mseg: DataFrame) -> DataFrame:
    """Return each vendor's percentage of orders (not lines) with at least one receipt."""
    return vendor_metrics(ekko, mseg).select("lifnr", "gr_rate")


def align_vendor_metrics(spend: DataFrame, rates: DataFrame) -> DataFrame:
    """Inner-join two per-vendor tables, dropping vendors with any null metric."""
    return spend.join(rates, "lifnr").dropna()


def attach_vendor_name(df: DataFrame, vendors: DataFrame) -> DataFrame:
    """Add ``vendor_name``, falling back to the vendor code for unknown or unnamed vendors.

    The vendor master can grow large, so Spark decides whether to broadcast it based on its size.
    """
    vendor_names = vendors.select("lifnr", col("name").alias("vendor_name"))
    return df.join(vendor_names, "lifnr", "left").withColumn(
        "vendor_name", coalesce("vendor_name", "lifnr")
    )


def aggregate_by_match_status(orders: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate orders by ``status``, padding each status with a null row so none is missing."""
    all_statuses = orders.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(MATCH_STATUSES))).alias("status")
    )
    return union_by_name(orders, all_statuses).groupBy("status").agg(*aggregates)


def sort_by_status(df: DataFrame) -> DataFrame:
    """Sort rows by match ``status`` in reporting order."""
    return df.orderBy(array_position(lit(list(MATCH_STATUSES)), col("status")))


def match_status_counts(flags: DataFrame) -> DataFrame:
    """Count orders per match status. Always returns three rows."""
    return aggregate_by_match_status(flags, count("ebeln").alias("po_count"))


def status_share(counts: DataFrame) -> DataFrame:
    """Add each match status's percentage of all orders."""
    total_orders = F.sum("po_count").over(Window.partitionBy())
    return counts.withColumn("share_pct", percent("po_count", total_orders))
