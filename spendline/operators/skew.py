"""Hot key detection and salted joins that avoid straggler tasks on skewed data.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle, and never on the right side of a left join. :func:`salted_join` covers the other cases,
and :class:`Bundles` lets it do so without blocking predicate pushdown.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from spendline.functions.columns import all_not_null
from spendline.session import using_settings

SALT_COUNT_COLUMN = "_shares"
# This many document rows use a few hundred MB in a task's sort buffers and hash tables.
ROWS_PER_TASK = 500_000

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SAMPLES_PER_PARTITION = 32
_SAMPLES_PER_SHARE = 4
_MAX_SAMPLES = 400_000
_BUNDLES_PER_SHARE = 8
_MAX_BUNDLE_ROWS = 100_000
_MATCHED_COLUMN = "_matched"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def count_rows(*tables: DataFrame) -> int:
    """Return the total row count of all tables. For Parquet tables, no columns are read."""
    return reduce(DataFrame.union, (table.select() for table in tables)).count()


def shuffle_by(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys`` so that each task gets about ``ROWS_PER_TASK`` rows or fewer.

    ``n_rows`` is the total number of rows the tasks will process, including joined or exploded rows.
    """
    min_partitions = math.ceil(n_rows / ROWS_PER_TASK)
    if min_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(min_partitions, shuffle_partitions(df.sparkSession)), *keys
    )


def sized_shuffles(spark: SparkSession, n_rows: int) -> AbstractContextManager:
    """Return a context manager that sizes shuffle partitions for ``n_rows`` to avoid spills."""
    min_partitions = math.ceil(n_rows / ROWS_PER_TASK)
    if min_partitions <= shuffle_partitions(spark):
        return nullcontext()
    return using_settings(spark, {_INITIAL_PARTITIONS: str(min_partitions)})


class KeySample:
    """A sample of a table's key columns, collected once to detect hot keys.

    The sample only affects partitioning, never results. Its size scales with the number of shuffle
    partitions, up to about 400,000 rows, regardless of table size. Each salt bucket of a hot key
    has about ``share_rows`` rows. Pass ``n_rows``, if known, to avoid counting the table.
    """

    def __init__(self, keys: DataFrame, n_rows: int | None = None):
        sample_size = min(
            _SAMPLES_PER_PARTITION * shuffle_partitions(keys.sparkSession), _MAX_SAMPLES
        )
        fraction = sample_size / max(
            keys.count() if n_rows is None else n_rows, sample_size
        )
        self.share_rows = math.ceil(_SAMPLES_PER_SHARE / fraction)
        self._keys = keys
        self._rows = keys.sample(fraction=fraction, seed=0).toArrow()

    def hot(self, keys: Sequence[str], nulls: bool = False) -> DataFrame | None:
        """Return the keys estimated to fill at least half a shuffle partition, or None if none do.

        Each key is returned with its salt count. Keys containing a null are included only if
        ``nulls`` is set; use it for windows and the left side of left joins, which retain such
        rows. There are at most about two hot keys per partition, so they are safe to broadcast.
        """
        sample = self._rows.select(list(keys))
        sample = sample if nulls else sample.drop_null()
        indices_by_key = defaultdict(list)
        for index, key in enumerate(sample.to_pylist()):
            indices_by_key[repr(key)].append(index)
        hot_groups = [
            group
            for group in indices_by_key.values()
            if len(group) >= _SAMPLES_PER_PARTITION // 2
        ]
        if not hot_groups:
            return None
        salt_counts = [
            math.ceil(len(group) / _SAMPLES_PER_SHARE) for group in hot_groups
        ]
        hot_key_table = sample.take([group[0] for group in hot_groups]).append_column(
            SALT_COUNT_COLUMN, [salt_counts]
        )
        schema = self._keys.select(
            *keys, lit(1).cast("long").alias(SALT_COUNT_COLUMN)
        ).schema
        return self._keys.sparkSession.createDataFrame(hot_key_table, schema)


def hot_keys(
    df: DataFrame, keys: Sequence[str], nulls: bool = False, n_rows: int | None = None
) -> DataFrame | None:
    """Detect hot keys for a single set of key columns. See :meth:`KeySample.hot`."""
    return KeySample(df.select(*keys), n_rows).hot(keys, nulls)


def colocate(
    df: DataFrame,
    keys: Sequence[str],
    hot_keys_df: DataFrame | None,
    n_rows: int | None = None,
) -> DataFrame:
    """Repartition by ``keys`` if no key is hot, so downstream per-key steps need no shuffle.

    Partitions are sized as in :func:`shuffle_by`, by default for ``df`` alone. With hot keys,
    ``df`` is returned unchanged and each downstream step aggregates before it shuffles.
    """
    if hot_keys_df is not None:
        return df
    return shuffle_by(df, keys, df.count() if n_rows is None else n_rows)


def with_salt_count(df: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    """Add ``SALT_COUNT_COLUMN``: the number of salt buckets for a hot key, or 1 for other keys."""
    key_aliases = {
        key: f"_hot_{key}" for key in hot_keys_df.columns if key != SALT_COUNT_COLUMN
    }
    join_condition = [
        col(key).eqNullSafe(col(name)) for key, name in key_aliases.items()
    ]
    return (
        df.join(
            broadcast(hot_keys_df.withColumnsRenamed(key_aliases)),
            join_condition,
            "left",
        )
        .drop(*key_aliases.values())
        .fillna({SALT_COUNT_COLUMN: 1})
    )


class Bundles(NamedTuple):
    """A table whose duplicate hot-key rows are collapsed into bundles, with counts in ``copies``.

    A hot key's bundles have distinct ``identity`` values, however many duplicates it has. A join
    can therefore salt them by content alone, and shuffles counts instead of duplicate rows.
    """

    rows: DataFrame
    identity: tuple[str, ...] = ()
    copies: str | None = None

    def unpack(self, joined: DataFrame) -> DataFrame:
        """Explode each joined bundle to its original row count. Unbundled rows pass through."""
        if self.copies is None:
            return joined
        repeats = array_repeat(lit(True), coalesce(self.copies, lit(1)))
        return joined.withColumn(self.copies, explode(repeats)).drop(
            self.copies, *self.identity
        )


def bundle(
    df: DataFrame, hot_keys_df: DataFrame | None, rows_per_salt: int, name: str
) -> Bundles:
    """Collapse duplicate hot-key rows into bundles much smaller than a salt bucket.

    Other rows stay unbundled. ``name`` prefixes the added columns so they don't collide with
    those of another table in the same join.
    """
    if hot_keys_df is None:
        return Bundles(df)
    id_col = f"_{name}_bundle"
    count_col = f"_{name}_copies"
    bundle_size = min(math.ceil(rows_per_salt / _BUNDLES_PER_SHARE), _MAX_BUNDLE_ROWS)
    keys = broadcast(hot_keys_df.drop(SALT_COUNT_COLUMN))
    bundles = (
        df.join(keys, keys.columns, "left_semi")
        .groupBy(*df.columns)
        .agg(count("*").alias(count_col))
        .withColumn(
            id_col, explode(sequence(lit(0), col(count_col) - 1, lit(bundle_size)))
        )
        .select(
            *df.columns,
            xxhash64(*df.columns, id_col).alias(id_col),
            least(col(count_col) - col(id_col), lit(bundle_size))
            .cast("int")
            .alias(count_col),
        )
    )
    unbundled = df.join(keys, keys.columns, "left_anti")
    return Bundles(
        bundles.unionByName(unbundled, allowMissingColumns=True), (id_col,), count_col
    )


def _add_salt(
    df: DataFrame, hot_keys_df: DataFrame, salt: str, identity: Sequence[str]
) -> DataFrame:
    # Unlike a random salt, a hash of the row and partition ID is stable across task retries.
    # The partition ID spreads exact duplicates, which would otherwise all get the same salt.
    row_hash = xxhash64(*identity or [*df.columns, spark_partition_id()])
    salt_value = when(
        col(SALT_COUNT_COLUMN) > 1, pmod(row_hash, col(SALT_COUNT_COLUMN))
    ).otherwise(0)
    return (
        with_salt_count(df, hot_keys_df)
        .withColumn(salt, salt_value)
        .drop(SALT_COUNT_COLUMN)
    )


def _replicate_per_salt(df: DataFrame, hot_keys_df: DataFrame, salt: str) -> DataFrame:
    salt_values = explode(sequence(lit(0), col(SALT_COUNT_COLUMN) - 1))
    return with_salt_count(df, hot_keys_df).withColumn(salt, salt_values)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    hot_left: DataFrame | None = None,
    hot_right: DataFrame | None = None,
    left_identity: Sequence[str] = (),
    right_identity: Sequence[str] = (),
) -> DataFrame:
    """Perform an inner or left equi-join, salting hot keys to spread them across tasks.

    A hot key's rows are hashed into salt buckets, and matching rows on the other side are
    replicated to every bucket. Without hot keys this is a plain join. ``hot_left`` and ``hot_right``
    come from :func:`hot_keys`; for a left join every key in ``hot_right`` must occur in ``right``.

    If a few columns distinguish a key's rows, or :func:`bundle` has added one, pass them as that
    side's identity. Otherwise the salt depends on all columns and the partition ID, which blocks
    predicate pushdown.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    salt_cols = []
    if hot_left is not None:
        salt_cols.append("_left_share")
        left = _add_salt(left, hot_left, salt_cols[-1], left_identity)
        right = _replicate_per_salt(
            right.filter(all_not_null(*keys)), hot_left, salt_cols[-1]
        ).drop(SALT_COUNT_COLUMN)
    if hot_right is None:
        return left.join(right, [*keys, *salt_cols], how).drop(*salt_cols)

    salt_cols.append("_right_share")
    left = _replicate_per_salt(left, hot_right.dropna(), salt_cols[-1])
    right = _add_salt(
        right.filter(all_not_null(*keys)), hot_right, salt_cols[-1], right_identity
    )
    return (
        left.join(
            right.withColumn(_MATCHED_COLUMN, lit(True)), [*keys, *salt_cols], how
        )
        # Hot keys always have a match, so drop unmatched replicas: their salt bucket was empty.
        .filter(col(_MATCHED_COLUMN).isNotNull() | (col(SALT_COUNT_COLUMN) == 1)).drop(
            *salt_cols, SALT_COUNT_COLUMN, _MATCHED_COLUMN
        )
    )
