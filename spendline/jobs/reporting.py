"""Jobs that write the standard reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from spendline.analytics import reports
from spendline.concurrency import run_in_parallel
from spendline.functions.money import as_total
from spendline.functions.status import SLA_DAYS, WARN_DAYS
from spendline.operators.flow import procurement_lines
from spendline.operators.frames import union_by_name
from spendline.sources.readers import Documents, load_documents, load_vendors
from spendline.sources.scratch import resolve_target_dir
from spendline.sources.store import write_table, write_tables


def _control_total_columns() -> dict[str, Column]:
    """Return the column to sum for each report to reconcile it with the source documents."""
    return {
        "procurement_lines": col("is_gr_posted").cast("int"),
        "kpi_summary": col("open_exposure"),
        "material_spend_report": col("spend"),
        "lead_time_distribution": col("line_count"),
        "monthly_trend": col("po_value"),
        "vendor_scorecard": col("spend"),
        "three_way_match": col("po_count"),
    }


def _control_totals(stored: Mapping[str, DataFrame]) -> DataFrame:
    control_columns = _control_total_columns()
    return union_by_name(
        *(
            df.agg(
                lit(name).alias("report"),
                count("*").alias("row_count"),
                as_total(F.sum(control_columns[name])).alias("control_total"),
            )
            for name, df in stored.items()
        )
    )


def _write_line_reports(
    docs: Documents, target: str, sla_days: int, warn_days: int
) -> dict[str, DataFrame]:
    """Write the lines, then two reports that read them back to avoid recomputing the joins."""
    lines = write_table(
        procurement_lines(docs, sla_days, warn_days), f"{target}/procurement_lines"
    )
    summaries = {
        "kpi_summary": reports.kpi_summary(docs, sla_days, lines),
        "lead_time_distribution": reports.lead_time_distribution(
            lines, sla_days, warn_days
        ),
    }
    return {"procurement_lines": lines} | write_tables(summaries, target)


def _write_order_reports(
    docs: Documents, vendors: DataFrame, target: str
) -> dict[str, DataFrame]:
    tables = {
        "material_spend_report": reports.material_spend_report(docs.ekpo),
        "monthly_trend": reports.monthly_trend(docs.ekko),
        "vendor_scorecard": reports.vendor_scorecard(docs.ekko, docs.mseg, vendors),
        "three_way_match": reports.three_way_match(docs.ekko, docs.mseg, docs.rbkp),
    }
    return write_tables(tables, target)


def procurement_report_run(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    sla_days: int = SLA_DAYS,
    warn_days: int = WARN_DAYS,
) -> DataFrame:
    """Write all seven standard reports, overwriting the previous run; return their control totals.

    All input tables are validated for required columns before anything is written.
    """
    docs = load_documents(spark, folder)
    vendors = load_vendors(spark, folder)
    target = resolve_target_dir(spark, target)
    line_reports, order_reports = run_in_parallel(
        spark,
        [
            lambda: _write_line_reports(docs, target, sla_days, warn_days),
            lambda: _write_order_reports(docs, vendors, target),
        ],
    )
    return _control_totals(line_reports | order_reports)


def order_report_run(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write only the four reports that don't need lines, as a cheap refresh between full runs."""
    docs = load_documents(spark, folder)
    vendors = load_vendors(spark, folder)
    return _control_totals(
        _write_order_reports(docs, vendors, resolve_target_dir(spark, target))
    )
