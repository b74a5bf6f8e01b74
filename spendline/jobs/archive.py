"""Job that moves closed orders from the live tables to the archive."""

from collections.abc import Mapping
from contextlib import nullcontext
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, year

from spendline.concurrency import run_in_parallel
from spendline.functions.columns import all_not_null, is_true
from spendline.functions.money import as_total, total
from spendline.jobs import ControlTotalError
from spendline.operators import clearing
from spendline.operators.flow import distinct_invoices
from spendline.operators.frames import union_by_name
from spendline.operators.skew import (
    colocate,
    count_rows,
    hot_keys,
    salted_join,
    sized_shuffles,
)
from spendline.session import using_settings
from spendline.sources.readers import Documents, read_tables
from spendline.sources.schemas import (
    INVOICE_KEY,
    ITEM_KEY,
    ORDER_KEY,
    RECEIPT_KEY,
    TIME,
)
from spendline.sources.scratch import materialize, resolve_target_dir
from spendline.sources.store import StoredTable, partition_value
from spendline.sources.transactions import Transaction, transaction

Tables = Mapping[str, DataFrame]
RowCounts = Mapping[str, int]

ARCHIVE_BEFORE = datetime(2025, 1, 1)
LIVE, ARCHIVE = "live", "archive"

# Tables to archive, each mapped to the column summed for its control total.
CONTROL_COLUMNS = {
    "ekko": "netwr",
    "ekpo": "netwr",
    "mseg": "menge",
    "rbkp": "netwr",
    "payments": "amount",
}

# Key columns that identify a document in each table.
TABLE_KEYS = {
    "ekko": ORDER_KEY,
    "ekpo": ITEM_KEY,
    "mseg": RECEIPT_KEY,
    "rbkp": INVOICE_KEY,
    "payments": ["payment_id"],
}

_ORDER = "_order"
_LOCATION = "_location"
_DOCUMENT = "_document"

# Each task keeps one file open per location partition, which avoids buffering and sorting rows.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class _PartitionStats(NamedTuple):
    """Statistics collected while writing a table partitioned by location."""

    n_rows: int
    n_closed: int
    has_hot_order: bool


def archive_closed_orders(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    cutoff: datetime = ARCHIVE_BEFORE,
) -> DataFrame:
    """Archive orders received, invoiced and paid before ``cutoff``, partitioned by order year.

    Writes each table under ``live`` and ``archive`` in the target and returns counts of the stored
    data. Every run merges the input with documents found only in the target before splitting it,
    so the input may be the full tables, the live tables or just new documents. An order reopened
    by a late-arriving document is restored in full. All ten tables are committed atomically, after
    the archive row counts are validated.
    """
    tables = dict(
        zip(
            CONTROL_COLUMNS,
            read_tables(spark, folder, *CONTROL_COLUMNS, all_columns=True),
        )
    )
    sizes = _count_rows(spark, tables)
    with sized_shuffles(spark, sum(sizes.values())), using_settings(
        spark, _UNSORTED_WRITES
    ):
        return _summarize_by_location(
            *_archive(spark, tables, sizes, resolve_target_dir(spark, target), cutoff)
        )


def _count_rows(spark: SparkSession, tables: Tables) -> RowCounts:
    count_actions = [partial(count_rows, df) for df in tables.values()]
    return dict(zip(tables, run_in_parallel(spark, count_actions)))


def _archive(
    spark: SparkSession, tables: Tables, sizes: RowCounts, target: str, cutoff: datetime
) -> tuple[Tables, Mapping[str, _PartitionStats]]:
    """Split tables into live and archive; return the stored rows with their location, and stats.

    The live copy is partitioned by location, so only the rows of closed orders are read and written
    again, and they can be dropped from the live table without rewriting the rest.
    """
    is_rerun = any(
        StoredTable(spark, f"{target}/{LIVE}/{name}").exists() for name in tables
    )
    if is_rerun:
        merge_actions = [
            partial(_merge_stored_documents, target, *table) for table in tables.items()
        ]
        tables = dict(zip(tables, run_in_parallel(spark, merge_actions)))
        sizes = _count_rows(spark, tables)
    with_orders = _with_order_keys(tables, sizes["payments"])
    closed = materialize(_closed_orders(with_orders, cutoff))

    def write_partitioned(txn: Transaction, name: str) -> _PartitionStats:
        df, observation = with_orders[name], Observation()
        # Recent rows keep their order open, so they can skip the join. Items have no entry time.
        is_recent = lit(False) if name == "ekpo" else is_true(_is_recent(cutoff))
        skewed_keys = hot_keys(df, [_ORDER], nulls=True, n_rows=sizes[name])
        older_rows = salted_join(
            df.filter(~is_recent), closed, [_ORDER], "left", hot_left=skewed_keys
        )
        # Count rows during the write. Only the archive is read back for validation.
        with_location = (
            union_by_name(older_rows, df.filter(is_recent))
            .drop(_ORDER)
            .observe(
                observation, count("*").alias("rows"), count(_LOCATION).alias("closed")
            )
            .withColumn(_LOCATION, coalesce(_LOCATION, lit(LIVE)))
        )
        live = txn.table(f"{LIVE}/{name}")
        live.replace(with_location, partition_by=_LOCATION, rebalance=False)
        if observation.get["rows"] != sizes[name]:
            # A row matching multiple orders fails the job, so keep the unmodified input live.
            live.replace(tables[name])
        return _PartitionStats(
            observation.get["rows"], observation.get["closed"], skewed_keys is not None
        )

    with transaction(spark, target) as txn:
        # The first run commits the live copies early. A rerun can't: it would duplicate archived rows.
        with nullcontext(txn) if is_rerun else transaction(spark, target) as copy_txn:
            write_actions = [
                partial(write_partitioned, copy_txn, name) for name in tables
            ]
            table_stats = dict(zip(tables, run_in_parallel(spark, write_actions)))
        for name, stats in table_stats.items():
            if stats.n_rows != sizes[name]:
                raise ControlTotalError(f"the archive of {name} is incomplete")
        archive_actions = [
            partial(_archive_closed_partitions, txn, name, table_stats[name].n_closed)
            for name in tables
        ]
        stored = dict(zip(tables, run_in_parallel(spark, archive_actions)))
    return stored, table_stats


def _archive_closed_partitions(
    draft: Transaction, name: str, n_closed: int
) -> DataFrame:
    """Move a live table's year partitions to its archive and return the union of both tables."""
    archive = draft.table(f"{ARCHIVE}/{name}")
    live = draft.table(f"{LIVE}/{name}")
    closed_rows = live.read(live.partitions() - {LIVE}).withColumn(
        _LOCATION, partition_value()
    )
    archive.replace(closed_rows, partition_by=_LOCATION, rebalance=False)
    if archive.read().count() != n_closed:
        raise ControlTotalError(f"the archive of {name} is incomplete")
    live.keep_partitions({LIVE})
    return union_by_name(
        live.read().withColumn(_LOCATION, lit(LIVE)),
        archive.read().withColumn(_LOCATION, partition_value()),
    )


def _is_recent(cutoff: datetime) -> Column:
    return col("entered_at") >= lit(cutoff.isoformat()).cast(TIME)


def _merge_stored_documents(target: str, name: str, arrived: DataFrame) -> DataFrame:
    """Merge the input table with the stored documents that are missing from it.

    When a document is on both sides, the input takes precedence so that corrections apply, unless
    the target has more rows for that key.
    """
    stored_tables = (
        StoredTable(arrived.sparkSession, f"{target}/{location}/{name}")
        for location in (LIVE, ARCHIVE)
    )
    stored = union_by_name(
        arrived.limit(0), *(table.read() for table in stored_tables if table.exists())
    )
    key = TABLE_KEYS[name]
    missing_keys = materialize(
        union_by_name(
            stored.select(*key, lit(1).alias("copies")),
            arrived.select(*key, lit(-1).alias("copies")),
        )
        .groupBy(*key)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
        .select(struct(*key).alias(_DOCUMENT))
    )
    if missing_keys.isEmpty():
        return arrived
    # Struct fields compare null-safely, so documents with null key columns are also kept.
    join_condition = struct(*key) == col(_DOCUMENT)
    return materialize(
        union_by_name(
            arrived.join(missing_keys, join_condition, "left_anti"),
            stored.join(missing_keys, join_condition, "left_semi"),
        )
    )


def _with_order_keys(tables: Tables, n_payments: int) -> Tables:
    """Add the order number to each table. Payments take theirs from the matching invoice."""
    with_orders = {
        name: tables[name].withColumn(_ORDER, col("ebeln"))
        for name in Documents._fields
    }
    invoices = distinct_invoices(with_orders["rbkp"], _ORDER)
    payments = tables["payments"].select(struct("*").alias("row"), *INVOICE_KEY)
    enriched_payments = clearing.with_invoice_data(
        payments, invoices, n_payments
    ).select("row.*", _ORDER)
    return with_orders | {"payments": materialize(enriched_payments)}


def _closed_orders(tables: Tables, cutoff: datetime) -> DataFrame:
    invoices = distinct_invoices(tables["rbkp"], _ORDER, "netwr")
    open_invoices = clearing.open_invoices(invoices, tables["payments"])
    is_recent = _is_recent(cutoff).alias("keeps_open")
    is_recent_or_unpriced = (_is_recent(cutoff) | isnull("netwr")).alias("keeps_open")
    order_flags = union_by_name(
        tables["ekko"].select(_ORDER, is_recent, year("bedat").alias("year")),
        tables["mseg"].select(_ORDER, is_recent, lit(True).alias("received")),
        tables["rbkp"].select(
            _ORDER, is_recent_or_unpriced, lit(True).alias("invoiced")
        ),
        tables["payments"].select(_ORDER, is_recent),
        open_invoices.select(_ORDER, lit(True).alias("keeps_open")),
    )
    return (
        order_flags.groupBy(_ORDER)
        .agg(*(F.max(name).alias(name) for name in order_flags.drop(_ORDER).columns))
        .filter("year IS NOT NULL AND received AND invoiced AND NOT keeps_open")
        .select(_ORDER, col("year").cast("string").alias(_LOCATION))
    )


def _summarize_by_location(
    tables: Tables, table_stats: Mapping[str, _PartitionStats]
) -> DataFrame:
    payments = tables["payments"].select(
        *INVOICE_KEY, CONTROL_COLUMNS["payments"], _LOCATION
    )
    with_orders = _with_order_keys(
        {**tables, "payments": payments}, table_stats["payments"].n_rows
    )
    entries = union_by_name(
        *(
            df.select(
                lit(name).alias("doc_table"),
                col(_LOCATION).alias("location"),
                col(_ORDER).alias("ebeln"),
                as_total(CONTROL_COLUMNS[name]).alias("control"),
            )
            for name, df in with_orders.items()
        )
    )
    n_rows = sum(stats.n_rows for stats in table_stats.values())
    # A hot key in the union must be hot in at least one table, so only sample the skewed tables.
    is_skewed_table = col("doc_table").isin(
        [name for name in table_stats if table_stats[name].has_hot_order]
    )
    skewed_keys = hot_keys(
        entries.filter(is_skewed_table), ORDER_KEY, nulls=True, n_rows=n_rows
    )
    return (
        colocate(entries, ORDER_KEY, skewed_keys, n_rows)
        .groupBy("doc_table", "location", "ebeln")
        .agg(count("*").alias("rows"), F.sum("control").alias("control"))
        .join(
            tables["ekko"].select("ebeln", lit(True).alias("on_file")), "ebeln", "left"
        )
        .groupBy("doc_table", "location")
        .agg(
            F.sum("rows").alias("row_count"),
            count("on_file").alias("n_orders"),
            total("control").alias("control_total"),
        )
    )
