"""The standard procurement reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spendline.functions import labels
from spendline.functions.dates import month_label
from spendline.functions.status import SLA_DAYS, WARN_DAYS, is_sla_met, sla_zone
from spendline.operators import flow, metrics
from spendline.operators.frames import cross_join_scalars
from spendline.operators.metrics import FIRST_BIN, LAST_BIN, ROLLING_PERIODS
from spendline.operators.ordered import position, scan_table
from spendline.sources.readers import Documents


def kpi_summary(
    docs: Documents, sla_days: int = SLA_DAYS, lines: DataFrame | None = None
) -> DataFrame:
    """The eight headline figures in one row. Pass ``lines`` if they are stored already."""
    lines = flow.counted_lines(docs) if lines is None else lines
    return cross_join_scalars(
        metrics.document_counts(docs.ekko, docs.ekpo),
        metrics.delivery_rates(_with_sla_flag(lines, sla_days)),
        metrics.open_exposure(docs.ekko, docs.rbkp),
    )


def _with_sla_flag(lines: DataFrame, sla_days: int) -> DataFrame:
    return lines.withColumn("is_sla_met", is_sla_met("lead_time_days", sla_days))


def kpi_labels(summary: DataFrame) -> DataFrame:
    """Format the output of :func:`kpi_summary` as display text, one row per KPI."""
    label_exprs = {
        "n_pos": col("n_pos").cast("string"),
        "n_items": col("n_items").cast("string"),
        "gr_completion_rate": labels.format_metric("gr_completion_rate", "%"),
        "avg_lead_time": labels.format_metric("avg_lead_time", " days"),
        "on_time_rate": labels.format_metric("on_time_rate", "%"),
        "total_po_value": labels.format_crore("total_po_value"),
        "invoiced_amount": labels.format_crore("invoiced_amount"),
        "open_exposure": labels.format_crore("open_exposure"),
    }
    return summary.withColumns(label_exprs).unpivot(
        [], list(label_exprs), "kpi", "label"
    )


def material_spend_report(ekpo: DataFrame) -> DataFrame:
    """Return spend per material with display labels and its rank by ascending spend."""
    ranked = scan_table(
        metrics.spend_by_material(ekpo), ["spend", "matnr"], position=position()
    )
    return metrics.sort_by_spend(ranked).select(
        "matnr",
        labels.material_label("matnr").alias("material_label"),
        "spend",
        labels.format_millions("spend").alias("spend_label"),
        "position",
    )


def lead_time_distribution(
    lines: DataFrame,
    sla_days: int = SLA_DAYS,
    warn_days: int = WARN_DAYS,
    lo: int = FIRST_BIN,
    hi: int = LAST_BIN,
) -> DataFrame:
    """Count lines per day of lead time, with the SLA zone and the overall mean and on-time rate."""
    return (
        metrics.lead_time_bins(_with_sla_flag(lines, sla_days), lo, hi)
        .withColumn("sla_zone", sla_zone("lead_days", sla_days, warn_days))
        .select("lead_days", "line_count", "sla_zone", "avg_lead_time", "on_time_rate")
        .orderBy("lead_days")
    )


def monthly_trend(ekko: DataFrame, periods: int = ROLLING_PERIODS) -> DataFrame:
    """Return order value and count per month, with a rolling mean of the value."""
    return (
        metrics.rolling_spend(metrics.monthly_totals(ekko), periods=periods)
        .withColumn("month_label", month_label("month"))
        .select("month", "month_label", "po_value", "po_count", "rolling_avg")
        .orderBy("month")
    )


def vendor_scorecard(ekko: DataFrame, mseg: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return each vendor's short name, spend and percentage of orders received."""
    return (
        metrics.attach_vendor_name(metrics.vendor_metrics(ekko, mseg), vendors)
        .withColumn("vendor_short_name", labels.vendor_short_name("vendor_name"))
        .select("lifnr", "vendor_short_name", "spend", "gr_rate")
        .orderBy("lifnr")
    )


def three_way_match(ekko: DataFrame, mseg: DataFrame, rbkp: DataFrame) -> DataFrame:
    """Count orders by whether they have a receipt and an invoice, with each status's share."""
    counts = metrics.match_status_counts(flow.order_status_flags(ekko, mseg, rbkp))
    return metrics.sort_by_status(metrics.status_share(counts))
