"""Streaming change data capture (CDC) job for order items."""

from pyspark.sql import DataFrame, SparkSession

from spendline.functions.columns import all_not_null
from spendline.jobs.item_changes import merge_small_batch, open_item_table
from spendline.sources.readers import read_table
from spendline.sources.schemas import ITEM_KEY
from spendline.streaming.runner import Pace, StreamJob, foreach_update_batch


def stream_item_upsert(
    spark: SparkSession, folder: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert the change stream into the ``items`` table and return the changed items.

    Each stored item records its last change, so the query is stateless. Items are sorted by key,
    so a small batch reads only nearby key ranges. A newer ``ekpo`` snapshot is loaded at the start
    of a run.
    """
    job = StreamJob(spark, folder, target, pace)
    changes = job.read("ekpo_changes")
    ekpo = read_table(spark, folder, "ekpo", all_columns=True)
    items = open_item_table(ekpo, job.target, pace.tidy, sort=True)
    job.run(
        items=foreach_update_batch(
            changes, lambda batch: merge_small_batch(items, batch)
        )
    )
    return (
        items.read()
        .filter(all_not_null("change_id"))
        .select(
            *ITEM_KEY, "change_id", "is_deleted", "matnr", "menge", "netpr", "netwr"
        )
    )
