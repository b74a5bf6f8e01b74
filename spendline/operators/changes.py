"""Change data capture (CDC) operators for order items.

An item's changes are ordered by change time, then change ID, regardless of arrival order. The op
``D`` deletes the item; any other op upserts all of its values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from spendline.functions.columns import all_not_null, sum_counts
from spendline.functions.money import total
from spendline.operators.ordered import following, running_sum, scan_groups
from spendline.operators.skew import colocate, hot_keys
from spendline.sources.schemas import ITEM_KEY, ITEM_VALUES, LONG, TIME

DELETE_OP = "D"

_CHANGE_ORDER_COLUMNS = ["changed_at", "change_id"]


def _is_delete() -> Column:
    return col("op").eqNullSafe(DELETE_OP)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per item, with ``is_deleted``. Deleted items have null values."""
    values = [when(~_is_delete(), col(name)).alias(name) for name in ITEM_VALUES]
    change = struct(*_CHANGE_ORDER_COLUMNS, _is_delete().alias("is_deleted"), *values)
    return (
        changes.groupBy(*ITEM_KEY)
        .agg(F.max(change).alias("last"))
        .select(*ITEM_KEY, "last.*")
    )


def init_change_columns(ekpo: DataFrame) -> DataFrame:
    """Add the change-tracking columns, initialised for items that have no changes yet."""
    return ekpo.withColumns(
        {
            "changed_at": lit(None).cast(TIME),
            "change_id": lit(None).cast(LONG),
            "is_deleted": lit(False),
        }
    )


def build_item_upserts(items: DataFrame, updates: DataFrame) -> DataFrame:
    """Build upsert rows for the ``updates`` that are newer than their item's last applied change.

    Deleted items are kept as tombstones, so a late-arriving older change can't reinsert them.
    Columns missing from the change feed keep their current values.
    """
    preserved_columns = [name for name in items.columns if name not in updates.columns]
    # The semi join lets Spark broadcast a small batch instead of shuffling all items.
    current = items.join(updates, ITEM_KEY, "left_semi").select(
        *ITEM_KEY, *preserved_columns, struct(*_CHANGE_ORDER_COLUMNS).alias("applied")
    )
    return (
        updates.join(current, ITEM_KEY, "left")
        .filter(
            col("applied.change_id").isNull()
            | (struct(*_CHANGE_ORDER_COLUMNS) > col("applied"))
        )
        .select(*items.columns)
    )


def reapply_changes(items: DataFrame, previous_snapshot: DataFrame) -> DataFrame:
    """Return all ``items`` after reapplying the changes recorded in ``previous_snapshot``."""
    applied = previous_snapshot.filter(all_not_null("change_id")).select(
        *ITEM_KEY, *_CHANGE_ORDER_COLUMNS, "is_deleted", *ITEM_VALUES
    )
    return build_item_upserts(items, applied).unionByName(
        items.join(applied, ITEM_KEY, "left_anti")
    )


def item_versions(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: a row per upsert, valid until the item's next upsert or delete."""
    value_columns = ["matnr", "menge", "netpr", "netwr"]
    hot = hot_keys(changes, ITEM_KEY)
    versions = scan_groups(
        colocate(changes, ITEM_KEY, hot)
        .select(*ITEM_KEY, *_CHANGE_ORDER_COLUMNS, "op", *value_columns)
        .distinct(),
        ITEM_KEY,
        _CHANGE_ORDER_COLUMNS,
        hot,
        version=running_sum((~_is_delete()).cast("int")),
        valid_to=following("changed_at"),
    )
    return versions.filter(~_is_delete()).select(
        *ITEM_KEY,
        col("version").cast("int"),
        "change_id",
        col("changed_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        *value_columns,
    )


def _signed_totals(items: DataFrame, sign: int) -> DataFrame:
    return items.filter(all_not_null("matnr")).select(
        "matnr", lit(sign).alias("n_items"), (col("netwr") * sign).alias("spend")
    )


def _sum_by_material(totals: DataFrame) -> DataFrame:
    return totals.groupBy("matnr").agg(
        sum_counts("n_items").alias("n_items"), total("spend").alias("spend")
    )


def material_totals(ekpo: DataFrame) -> DataFrame:
    """Return the item count and total spend per material."""
    return _sum_by_material(_signed_totals(ekpo, 1))


def update_material_totals(
    totals: DataFrame, ekpo: DataFrame, updates: DataFrame
) -> DataFrame:
    """Incrementally update the :func:`material_totals` of ``ekpo`` using only the changed items."""
    retractions = _signed_totals(ekpo.join(updates, ITEM_KEY, "left_semi"), -1)
    additions = _signed_totals(updates.filter(~col("is_deleted")), 1)
    return _sum_by_material(
        totals.unionByName(retractions).unionByName(additions)
    ).filter("n_items > 0")
