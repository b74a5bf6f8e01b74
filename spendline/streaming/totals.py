"""Running totals over the order and invoice streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, window

from spendline.functions.columns import all_not_null, percent
from spendline.functions.dates import days_after_month_end, order_month
from spendline.functions.money import total
from spendline.functions.status import is_blocked
from spendline.sources.schemas import INVOICE_KEY
from spendline.streaming.repeats import deduplicate_by_aggregation
from spendline.streaming.runner import (
    Pace,
    StreamJob,
    merge_batch_sums,
    foreach_update_batch,
)

WINDOW_DAYS = 7


def stream_monthly_totals(
    spark: SparkSession, folder: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each plant's order value and count in ``monthly_totals``, including late orders."""
    job = StreamJob(spark, folder, target, pace)
    table = job.table("monthly_totals", ["werks", "month"])
    totals = (
        job.read("ekko")
        .filter(all_not_null("werks", "bedat"))
        .groupBy("werks", order_month("bedat").alias("month"))
        .agg(
            total("netwr").alias("po_value"),
            count("*").alias("po_count"),
            count_if(days_after_month_end("entered_at", "bedat") > 0).alias(
                "late_count"
            ),
        )
    )
    job.run(monthly_totals=foreach_update_batch(totals, table.upsert))
    return table.read()


def stream_blocked_invoice_windows(
    spark: SparkSession, folder: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain invoice volume and blocked share per 7-day sliding window in ``invoice_windows``."""
    job = StreamJob(spark, folder, target, pace)
    table = job.table("invoice_windows", ["window_start"])
    blocked = is_blocked("bstat")
    invoices = job.read("rbkp").select(*INVOICE_KEY, "entered_at", "netwr", "bstat")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        window_totals = (
            batch.withColumn(
                "window", window("entered_at", f"{WINDOW_DAYS} days", "1 day")
            )
            .groupBy(col("window.start").cast("date").alias("window_start"))
            .agg(
                count("*").alias("n_invoices"),
                total("netwr").alias("invoiced_amount"),
                count_if(blocked).alias("n_blocked"),
                total("netwr", blocked).alias("blocked_amount"),
            )
        )
        merge_batch_sums(table, window_totals, batch_id)

    writer = deduplicate_by_aggregation(invoices).writeStream.outputMode("update")
    job.run(invoice_windows=writer.foreachBatch(merge_batch))
    return table.read().withColumn("blocked_pct", percent("n_blocked", "n_invoices"))
