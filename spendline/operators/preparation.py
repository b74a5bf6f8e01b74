"""Convert drafts into numbered orders with enriched items, and backfill order values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, zeroifnull

from spendline.functions import codes
from spendline.functions.columns import ColumnOrName, all_not_null, nulls_last
from spendline.functions.money import scaled_amount, total
from spendline.operators.ordered import position, scan_groups, scan_table
from spendline.operators.skew import colocate, hot_keys
from spendline.sources.schemas import ITEM_VALUES


def sort_orders(ekko: DataFrame) -> DataFrame:
    """Sort orders by date with nulls last, breaking ties by order number."""
    return ekko.orderBy(asc_nulls_last("bedat"), "ebeln")


def number_orders(
    headers: DataFrame, tiebreakers: Sequence[str], first_number: int = 1
) -> DataFrame:
    """Set ``ebeln`` to consecutive order numbers, assigned by date with nulls last.

    ``tiebreakers`` must uniquely identify orders that have the same date.
    """
    numbered = scan_table(
        headers, [*nulls_last("bedat"), *tiebreakers], ebeln=position()
    )
    order_number = col("ebeln") + (first_number - 1)
    return numbered.withColumn(
        "ebeln", codes.document_id(codes.ORDER_PREFIX, order_number)
    )


def number_items(
    items: DataFrame, order_by: Sequence[str], key: str = "ebeln"
) -> DataFrame:
    """Set ``ebelp`` to 00010, 00020 and so on within each order, ascending by ``order_by``."""
    return _number_items(items, order_by, key, hot_keys(items, [key], nulls=True))


def _number_items(
    items: DataFrame, order_by: Sequence[str], key: str, hot_keys_df: DataFrame | None
) -> DataFrame:
    numbered = scan_groups(items, [key], order_by, hot_keys_df, ebelp=position())
    return numbered.withColumn("ebelp", codes.item_id("ebelp"))


def inherit_plant(
    items: DataFrame,
    headers: DataFrame,
    key: str = "ebeln",
    header_columns: Sequence[str] = (),
) -> DataFrame:
    """Join the header's plant and ``header_columns`` to each item, dropping unmatched items."""
    return items.drop("werks").join(headers.select(key, "werks", *header_columns), key)


def prepare_order_items(
    draft_lines: DataFrame, drafts: DataFrame, header_columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate lines of known drafts; add item number, material group, unit, value and plant."""
    hot_keys_df = hot_keys(draft_lines, ["draft_id"])
    lines = colocate(
        draft_lines.filter(all_not_null("draft_id")), ["draft_id"], hot_keys_df
    ).distinct()
    lines = _number_items(lines, ["line_id"], "draft_id", hot_keys_df)
    derived_columns = {
        "matkl": codes.material_group("matnr"),
        "meins": codes.unit_of_measure("matnr"),
        "netwr": scaled_amount("netpr", "menge"),
    }
    return (
        inherit_plant(lines, drafts, "draft_id", header_columns)
        .withColumns(derived_columns)
        .select("line_id", "draft_id", "ebelp", *ITEM_VALUES, *header_columns)
    )


def order_totals(
    items: DataFrame, key: str = "ebeln", value: ColumnOrName = "netwr"
) -> DataFrame:
    """Return each order's total item value as ``netwr`` and its item count as ``n_items``."""
    return (
        items.filter(all_not_null(key))
        .groupBy(key)
        .agg(total(value).alias("netwr"), count("*").alias("n_items"))
    )


def backfill_order_value(ekko: DataFrame, ekpo: DataFrame) -> DataFrame:
    """Set each order's ``netwr`` to the sum of its items, or null if it has none.

    Also adds the previous value as ``old_netwr`` and the item count as ``n_items``.
    """
    return (
        ekko.withColumnRenamed("netwr", "old_netwr")
        .join(order_totals(ekpo), "ebeln", "left")
        .select(*ekko.columns, "old_netwr", zeroifnull("n_items").alias("n_items"))
    )
