"""Streaming jobs for goods receipt lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from spendline.functions.columns import all_not_null, ratio, sum_counts
from spendline.functions.dates import lead_time_days
from spendline.functions.status import sla_zone
from spendline.operators.frames import union_by_name
from spendline.operators.lookups import key_range_filter
from spendline.sources.readers import read_table
from spendline.sources.schemas import RECEIPT_KEY
from spendline.sources.scratch import materialize, materialized
from spendline.streaming.repeats import deduplicate_by_aggregation
from spendline.streaming.runner import (
    Pace,
    StreamJob,
    merge_batch_sums,
    foreach_update_batch,
)

ACCEPTED = "accepted"

_ZONE_COUNT_COLUMNS = {
    zone: f"{zone}_lines" for zone in ("on_time", "at_risk", "breach")
}


def stream_receipt_ingest(
    spark: SparkSession, folder: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Write deduplicated lines to ``receipts``, or to ``receipt_quarantine`` with a reason."""
    job = StreamJob(spark, folder, target, pace)
    mseg = job.read("mseg")
    status = (
        when(isnull("ebeln") | isnull("ebelp"), "no_order_item")
        .when(isnull("budat"), "undated")
        .otherwise(ACCEPTED)
    )
    value_columns = [name for name in mseg.columns if name not in RECEIPT_KEY]
    validated = deduplicate_by_aggregation(mseg).select(
        *RECEIPT_KEY, *value_columns, status.alias("verdict")
    )
    receipts, quarantine = (
        job.table(n, RECEIPT_KEY) for n in ("receipts", "receipt_quarantine")
    )

    def write_batch(batch: DataFrame) -> None:
        with materialized(batch, spark) as lines:
            receipts.upsert(lines.filter(col("verdict") == ACCEPTED))
            quarantine.upsert(lines.filter(col("verdict") != ACCEPTED))

    job.run(receipt_ingest=foreach_update_batch(validated, write_batch))
    return union_by_name(receipts.read(), quarantine.read())


def stream_receipt_sla(
    spark: SparkSession, folder: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Classify receipt lead times by SLA zone and maintain per-vendor counts in ``vendor_sla``.

    The order lookup table is sorted by key once, so each batch reads only the key ranges it needs.
    """
    job = StreamJob(spark, folder, target, pace)
    ekko = read_table(spark, folder, "ekko").filter(all_not_null("lifnr", "bedat"))
    orders = materialize(ekko.select("ebeln", "lifnr", "bedat").orderBy("ebeln"))
    table = job.table("vendor_sla", ["lifnr"])
    receipts = job.read("mseg").filter(all_not_null("ebeln", "budat"))
    new_lines = deduplicate_by_aggregation(
        receipts.select(*RECEIPT_KEY, "ebeln", "budat")
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with materialized(
            batch.groupBy("ebeln", "budat").count(), spark
        ) as daily_counts:
            pruned_orders = orders.filter(key_range_filter(daily_counts, "ebeln"))
            merge_batch_sums(
                table, _count_by_sla_zone(daily_counts, pruned_orders), batch_id
            )

    job.run(
        vendor_sla=new_lines.writeStream.outputMode("update").foreachBatch(merge_batch)
    )
    avg_lead_time = ratio(
        "total_days", sum(col(name) for name in _ZONE_COUNT_COLUMNS.values())
    )
    return table.read().withColumn("avg_lead_time", avg_lead_time).drop("total_days")


def _count_by_sla_zone(daily_counts: DataFrame, orders: DataFrame) -> DataFrame:
    days = lead_time_days("budat", "bedat")
    return (
        daily_counts.join(orders, "ebeln")
        .groupBy("lifnr")
        .agg(
            *(
                sum_counts("count", sla_zone(days) == zone).alias(n)
                for zone, n in _ZONE_COUNT_COLUMNS.items()
            ),
            sum_counts(col("count") * days).alias("total_days"),
        )
    )
