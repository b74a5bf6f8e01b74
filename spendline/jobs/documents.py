"""Jobs that create and correct documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, year, zeroifnull

from spendline.analytics import AS_OF
from spendline.concurrency import run_in_parallel
from spendline.functions.columns import all_not_null, sum_counts
from spendline.functions.money import total
from spendline.functions.status import match_status
from spendline.operators import metrics, posting, preparation
from spendline.sources.ledgers import open_ledger, append_to_ledger
from spendline.sources.readers import load_documents, read_tables
from spendline.sources.schemas import ITEM_KEY, ITEM_VALUES, required_fields
from spendline.sources.scratch import materialize, resolve_target_dir
from spendline.sources.store import StoredTable, write_table, write_tables


def order_intake_run(
    spark: SparkSession, folder: str, target: str | None = None, first_number: int = 1
) -> DataFrame:
    """Convert drafts into the ``ekko`` and ``ekpo`` tables; return each draft with its new order.

    Order numbers start at ``first_number`` and are assigned by draft date and id, so reruns are
    deterministic.
    """
    drafts, lines = read_tables(spark, folder, "order_drafts", "draft_lines")
    target = resolve_target_dir(spark, target)
    headers = materialize(preparation.number_orders(drafts, ["draft_id"], first_number))
    items = preparation.prepare_order_items(lines, headers, header_columns=["ebeln"])
    items = write_table(
        items.select(*ITEM_KEY, *ITEM_VALUES, "draft_id", "line_id"), f"{target}/ekpo"
    )
    totals = preparation.order_totals(items, "draft_id", col("menge") * col("netpr"))
    orders = headers.join(totals, "draft_id", "left").select(
        *(field.name for field in required_fields("ekko")),
        "draft_id",
        zeroifnull("n_items").alias("n_items"),
    )
    header_columns = [name for name in drafts.columns if name != "draft_id"]
    return write_table(orders, f"{target}/ekko").select(
        "draft_id", "ebeln", *header_columns, "n_items", "netwr"
    )


def backfill_order_value(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write ``ekko`` with each order value set to its item total; return the corrected orders."""
    ekko, ekpo = read_tables(spark, folder, "ekko", "ekpo", all_columns=True)
    revalued = materialize(preparation.backfill_order_value(ekko, ekpo))
    corrections = revalued.filter(~col("netwr").eqNullSafe(col("old_netwr")))
    tables = {
        "ekko": revalued.select(*ekko.columns),
        "value_corrections": corrections.select(
            "ebeln", "old_netwr", "netwr", "n_items"
        ),
    }
    return write_tables(tables, resolve_target_dir(spark, target))["value_corrections"]


def document_posting_run(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    undated_year: int = AS_OF.year,
) -> DataFrame:
    """Recompute order values, post pending deliveries and billings, and return a match summary.

    Each run syncs the target's copies of ``mseg`` and ``rbkp`` with the input, then appends any
    documents not already posted there, flagged with ``is_new``. Invoices without a posting date
    are assigned to fiscal year ``undated_year``.
    """
    docs = load_documents(spark, folder, all_columns=True)
    deliveries, billings = read_tables(spark, folder, "deliveries", "billings")
    target = resolve_target_dir(spark, target)
    revalued = preparation.backfill_order_value(docs.ekko, docs.ekpo).select(
        *docs.ekko.columns
    )
    orders, receipts, invoices = run_in_parallel(
        spark,
        [
            lambda: write_table(revalued, f"{target}/ekko"),
            lambda: open_ledger(docs.mseg, f"{target}/mseg"),
            lambda: open_ledger(docs.rbkp, f"{target}/rbkp"),
        ],
    )
    new_receipts = posting.post_goods_receipts(deliveries, orders, docs.ekpo)
    _post_new_documents(
        receipts, new_receipts.withColumn("zeile", col("ebelp")), ["mblnr", "ebelp"]
    )
    new_invoices = posting.post_invoices(billings, orders, receipts.read())
    fiscal_year = coalesce(year("budat"), lit(undated_year))
    _post_new_documents(
        invoices, new_invoices.withColumn("gjahr", fiscal_year), ["belnr"]
    )
    return _match_summary(
        orders.select("ebeln", "netwr"), receipts.read(), invoices.read()
    )


def _post_new_documents(
    ledger: StoredTable, documents: DataFrame, join_keys: list[str]
) -> None:
    append_to_ledger(
        ledger, documents.join(ledger.read().filter("is_new"), join_keys, "left_anti")
    )


def _match_summary(ekko: DataFrame, mseg: DataFrame, rbkp: DataFrame) -> DataFrame:
    receipts = mseg.groupBy("ebeln").agg(count("*").alias("receipt_rows"))
    invoices = rbkp.groupBy("ebeln").agg(
        count("*").alias("invoice_rows"), F.sum("netwr").alias("invoiced")
    )
    orders = (
        ekko.join(receipts, "ebeln", "left")
        .join(invoices, "ebeln", "left")
        .withColumn(
            "status",
            match_status(all_not_null("receipt_rows"), all_not_null("invoice_rows")),
        )
    )
    summary = metrics.aggregate_by_match_status(
        orders,
        count("ebeln").alias("po_count"),
        total("netwr").alias("po_value"),
        sum_counts("receipt_rows").alias("receipt_rows"),
        sum_counts("invoice_rows").alias("invoice_rows"),
        total("invoiced").alias("invoiced_amount"),
    )
    return metrics.sort_by_status(summary)
