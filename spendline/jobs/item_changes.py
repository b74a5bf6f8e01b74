"""Jobs that apply the item change feed to stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, zeroifnull

from spendline.functions.columns import checksum
from spendline.functions.money import as_total
from spendline.operators import changes
from spendline.operators.lookups import key_range_filter
from spendline.sources.arrivals import find_arrivals, get_watermarks
from spendline.sources.readers import read_table, read_tables
from spendline.sources.schemas import ITEM_KEY, ITEM_VALUES
from spendline.sources.scratch import materialize, materialized, resolve_target_dir
from spendline.sources.store import KeyedTable, StoredTable, write_table


def open_item_table(
    ekpo: DataFrame, target: str, tidy: bool = False, sort: bool = False
) -> KeyedTable:
    """Open the target's ``items`` table, which holds ``ekpo`` plus the changes merged so far.

    If the ``ekpo`` files have changed since the table was built, it is rebuilt and previously
    merged changes are reapplied. This picks up inserts, deletes and updates in ``ekpo`` without
    losing earlier changes. If ``sort`` is set, items are written in key order.
    """
    items = KeyedTable(ekpo.sparkSession, f"{target}/items", ITEM_KEY, tidy=tidy)
    watermarks = get_watermarks(find_arrivals({"ekpo": ekpo}, {}))
    if items.version().progress.get("files") != watermarks:
        df = changes.init_change_columns(ekpo)
        if items.exists():
            df = changes.reapply_changes(df, items.read())
        items.replace(df.orderBy(*ITEM_KEY) if sort else df, files=watermarks)
    return items


def merge_changes(items: KeyedTable, feed: DataFrame) -> None:
    """Upsert a batch of changes into the items. Idempotent and independent of batch order."""
    items.upsert(changes.build_item_upserts(items.read(), changes.latest_changes(feed)))


def merge_small_batch(items: KeyedTable, feed: DataFrame) -> None:
    """Like :func:`merge_changes`, but prune the read of sorted items by the batch's key ranges."""
    with materialized(changes.latest_changes(feed), items.stored.spark) as latest:
        items.upsert(
            changes.build_item_upserts(
                items.read(key_range_filter(latest, "ebeln")), latest
            )
        )


def merge_item_changes(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Apply the feed's inserts, updates and deletes to the stored items; return non-deleted items.

    Items without changes reflect the current ``ekpo``, including on subsequent runs.
    """
    ekpo, feed = read_tables(spark, folder, "ekpo", "ekpo_changes", all_columns=True)
    items = open_item_table(ekpo, resolve_target_dir(spark, target))
    merge_changes(items, feed)
    return (
        items.read()
        .filter(~col("is_deleted"))
        .select(*ITEM_KEY, *ITEM_VALUES, "change_id")
    )


def item_version_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write and return every version of the changed items with its validity period (SCD Type 2)."""
    versions = changes.item_versions(read_table(spark, folder, "ekpo_changes"))
    return write_table(versions, f"{resolve_target_dir(spark, target)}/item_history")


def refresh_material_spend(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Refresh ``material_spend`` from the change feed; return the totals before and after.

    Baseline totals for ``ekpo`` are stored with its checksum and recomputed only when the checksum
    changes. Otherwise only changed items are aggregated. Only materials whose totals changed are
    written.
    """
    ekpo, feed = read_tables(spark, folder, "ekpo", "ekpo_changes")
    target = resolve_target_dir(spark, target)
    baseline = StoredTable(spark, f"{target}/material_spend_opening")
    totals = KeyedTable(spark, f"{target}/material_spend", ["matnr"])
    ekpo_checksum = str(ekpo.agg(F.sum(checksum("matnr", "netwr"))).first()[0])
    if baseline.version().progress.get("checksum") != ekpo_checksum:
        baseline.replace(changes.material_totals(ekpo), checksum=ekpo_checksum)
    if not totals.exists():
        totals.replace(baseline.read())

    before = baseline.read()
    after = changes.update_material_totals(before, ekpo, changes.latest_changes(feed))
    metrics = struct("n_items", "spend")
    stored = totals.read().select("matnr", metrics.alias("stored"))
    changed = materialize(
        after.join(stored, "matnr", "full")
        .filter(~metrics.eqNullSafe(col("stored")))
        .drop("stored")
    )
    if not changed.isEmpty():
        totals.upsert(changed.dropna(), delete=changed.filter(isnull("n_items")))

    return (
        before.toDF("matnr", "items_before", "spend_before")
        .join(
            totals.read().toDF("matnr", "items_after", "spend_after"), "matnr", "full"
        )
        .select(
            "matnr",
            *(zeroifnull(name).alias(name) for name in ("items_before", "items_after")),
            *(as_total(name).alias(name) for name in ("spend_before", "spend_after")),
        )
    )
