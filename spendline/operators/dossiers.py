"""Denormalisation of each order's documents into one nested record."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, collect_list, sort_array, struct

from spendline.functions.columns import all_not_null
from spendline.operators.skew import colocate, count_rows, hot_keys
from spendline.sources.readers import Documents
from spendline.sources.schemas import ITEM_KEY, ORDER_KEY


def _nest_children(
    parents: DataFrame,
    name: str,
    children: DataFrame,
    keys: list[str],
    order: Sequence[str],
    hot: DataFrame | None,
    n_rows: int,
    repeats: bool = True,
) -> DataFrame:
    """Add each parent's distinct children as a sorted array, which is empty if there are none."""
    children = colocate(children.filter(all_not_null(*keys)), keys, hot, n_rows)
    if repeats:
        children = children.distinct()
    if hot is not None:
        # A hot key may have no parent, so drop orphan rows before collecting them into an array.
        children = children.join(parents.select(*keys), keys, "left_semi")
    other_columns = sorted(set(children.columns) - set(order))
    records = sort_array(collect_list(struct(*order, *other_columns)))
    child_arrays = children.groupBy(*keys).agg(records.alias(name))
    return parents.join(child_arrays, keys, "left").withColumn(
        name, coalesce(name, array())
    )


def order_dossiers(docs: Documents) -> DataFrame:
    """Return each order header with nested ``items`` (and their ``receipts``) and ``invoices``.

    Each order becomes a single row, so the largest order must fit in a task's memory.
    """
    ekko, ekpo, mseg, rbkp = docs
    nest = partial(_nest_children, n_rows=count_rows(*docs))
    items = nest(
        ekpo, "receipts", mseg, ITEM_KEY, ["mblnr", "zeile"], hot_keys(mseg, ITEM_KEY)
    )
    orders = nest(
        ekko,
        "items",
        items,
        ORDER_KEY,
        ["ebelp"],
        hot_keys(ekpo, ORDER_KEY),
        repeats=False,
    )
    return nest(
        orders,
        "invoices",
        rbkp,
        ORDER_KEY,
        ["gjahr", "belnr"],
        hot_keys(rbkp, ORDER_KEY),
    )
