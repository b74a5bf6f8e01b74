"""Ordered window calculations (prefix scans) over groups of any size.

A regular window sends each group to one task, which fails when one vendor has a third of the
orders or the group is the whole table. This module range-partitions such groups into consecutive
slices. The window is evaluated per slice, and the partial result is merged with an aggregate of
the preceding or following slices.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    first,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from spendline.functions.columns import ColumnOrName, as_column
from spendline.operators.skew import SALT_COUNT_COLUMN, with_salt_count
from spendline.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
_SPLIT_COLUMN = "_split"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


class Scan(NamedTuple):
    """An ordered window calculation whose partial results can be merged across slices."""

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    frame: tuple[int, int]
    backwards: bool = False


def running_sum(value: ColumnOrName) -> Scan:
    """Build a scan for the sum of ``value`` through the current row, treating nulls as 0."""
    return Scan(
        zeroifnull(value),
        fold=F.sum,
        summarize=lambda value, _sort_key: F.sum(value),
        merge=lambda partial, carryover: partial + zeroifnull(carryover),
        frame=_CUMULATIVE_FRAME,
    )


def position() -> Scan:
    """Build a scan for the consecutive, 1-based row number within each group."""
    return running_sum(lit(1))


def _nearest_non_null(value: ColumnOrName, backwards: bool) -> Scan:
    last_by = min_by if backwards else max_by
    return Scan(
        as_column(value),
        fold=lambda value: last(value, ignorenulls=True),
        summarize=lambda value, sort_key: last_by(
            value, when(value.isNotNull(), sort_key)
        ),
        merge=coalesce,
        frame=_PRECEDING_FRAME,
        backwards=backwards,
    )


def previous(value: ColumnOrName) -> Scan:
    """Build a scan for the nearest non-null ``value`` in the preceding rows."""
    return _nearest_non_null(value, backwards=False)


def following(value: ColumnOrName) -> Scan:
    """Build a scan for the nearest non-null ``value`` in the following rows."""
    return _nearest_non_null(value, backwards=True)


def earliest(value: ColumnOrName) -> Scan:
    """Build a scan for the first non-null ``value`` in the preceding rows."""
    return Scan(
        as_column(value),
        fold=lambda value: first(value, ignorenulls=True),
        summarize=lambda value, sort_key: min_by(
            value, when(value.isNotNull(), sort_key)
        ),
        merge=lambda partial, carryover: coalesce(carryover, partial),
        frame=_PRECEDING_FRAME,
    )


def scan_table(
    df: DataFrame, order: Sequence[ColumnOrName], **scans: Scan
) -> DataFrame:
    """Add one column per scan, computed over the whole table in ascending ``order``.

    ``order`` must not have ties.
    """
    return _scan_slices(df.withColumn(_SPLIT_COLUMN, lit(True)), [], order, scans)


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    hot_keys_df: DataFrame | None,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, computed within each group of ``keys`` in ascending ``order``.

    ``order`` must not have ties within a group. ``hot_keys_df`` lists the groups to split into
    slices and does not affect the result, so ``hot_keys`` may compute it from a cheaper table
    than ``df`` and from a subset of the keys.
    """
    if hot_keys_df is None:
        return df.withColumns(
            {name: _scan_over_window(scan, keys, order) for name, scan in scans.items()}
        )
    flagged = (
        with_salt_count(df, hot_keys_df)
        .withColumn(_SPLIT_COLUMN, col(SALT_COUNT_COLUMN) > 1)
        .drop(SALT_COUNT_COLUMN)
    )
    return _scan_slices(flagged, keys, order, scans)


def _window(
    keys: Sequence[str], order: Sequence[ColumnOrName], backwards: bool
) -> WindowSpec:
    direction = desc if backwards else asc
    return Window.partitionBy(*keys).orderBy(*map(direction, order))


def _scan_over_window(
    scan: Scan, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> Column:
    return scan.fold(scan.value).over(
        _window(keys, order, scan.backwards).rowsBetween(*scan.frame)
    )


def _scan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    scans: Mapping[str, Scan],
) -> DataFrame:
    range_cols = [
        *keys,
        *(when(col(_SPLIT_COLUMN), as_column(column)) for column in order),
    ]
    # The range bounds are sampled, so materialize the slices to give both reads the same bounds.
    range_partitioned = df.repartitionByRange(*range_cols)
    sliced = materialize(
        range_partitioned.withColumn(_SLICE_COLUMN, spark_partition_id())
    )
    partitioned_by_slice = sliced.repartitionById(
        max(len(sliced.inputFiles()), 1), _SLICE_COLUMN
    )
    slice_keys = [_SLICE_COLUMN, *keys]
    partial_results = partitioned_by_slice.withColumns(
        {
            f"_own_{name}": _scan_over_window(scan, slice_keys, order)
            for name, scan in scans.items()
        }
    )
    # Safe to broadcast: at most one row per shuffle partition plus one per hot key.
    carryover = broadcast(
        _slice_carryover(sliced.filter(_SPLIT_COLUMN), keys, order, scans)
    )
    join_condition = [
        col(name).eqNullSafe(col(f"_carried_{name}")) for name in slice_keys
    ]
    return partial_results.join(carryover, join_condition, "left").select(
        *(name for name in df.columns if name != _SPLIT_COLUMN and name not in scans),
        *(
            scan.merge(col(f"_own_{name}"), col(f"_carried_{name}")).alias(name)
            for name, scan in scans.items()
        ),
    )


def _slice_carryover(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    scans: Mapping[str, Scan],
) -> DataFrame:
    """For each slice and scan, aggregate the group's slices that precede it in scan direction."""
    sort_key = struct(*order)
    summaries = sliced.groupBy(_SLICE_COLUMN, *keys).agg(
        *(
            scan.summarize(scan.value, sort_key).alias(name)
            for name, scan in scans.items()
        )
    )
    columns = {name: col(name) for name in (_SLICE_COLUMN, *keys)}
    for name, scan in scans.items():
        slice_window = _window(keys, [_SLICE_COLUMN], scan.backwards).rowsBetween(
            *_PRECEDING_FRAME
        )
        columns[name] = scan.fold(col(name)).over(slice_window)
    return summaries.select(
        *(expr.alias(f"_carried_{name}") for name, expr in columns.items())
    )
