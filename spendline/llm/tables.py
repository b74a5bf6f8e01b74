"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, closing, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    length,
    lower,
    octet_length,
    regexp_replace,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from spendline.operators.skew import SALT_COUNT_COLUMN, salted_join, shuffle_partitions
from spendline.sources.files import TemporaryFolder
from spendline.sources.scratch import materialize, materialized, get_checkpoint_dir

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_PARQUET_CODEC = "spark.sql.parquet.compression.codec"
_VECTORED_READS = "parquet.hadoop.vectored.io.enabled"
_BROADCAST_ROWS = 1_000_000
_MAX_BUCKETS = 100_000
_SAMPLES_PER_PARTITION = 32
_SAMPLES_PER_SHARE = 4


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def disable_vectored_reads(spark: SparkSession) -> None:
    """Disable Parquet vectored reads for the rest of the session, unless explicitly configured.

    On mounted disks, each reader thread retains an off-heap copy of an entire column chunk.
    The setting is not restored because the caller's own actions also read the texts.
    """
    configured = (
        spark.conf.get(prefix + _VECTORED_READS, None)
        for prefix in ("", "spark.hadoop.")
    )
    if not any(configured):
        spark.conf.set(_VECTORED_READS, "false")


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    # Modules that use this are shipped with tasks, so it can't depend on code outside this package.
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Within this context, delete each action's shuffle files when it completes."""
    return _temporary_conf(spark, _SHUFFLE_CLEANUP, "true")


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Within this context, limit Arrow batches sent to Python to about 4 MB.

    Each batch has several off-heap copies, and a batch of 10,000 texts can be arbitrarily large.
    """
    return _temporary_conf(spark, _ARROW_BATCH_BYTES, str(4 << 20))


def without_compression(spark: SparkSession) -> AbstractContextManager:
    """Within this context, write uncompressed Parquet, for already packed multi-megabyte rows.

    A codec would retain row-sized off-heap buffers for the lifetime of the executor.
    """
    return _temporary_conf(spark, _PARQUET_CODEC, "uncompressed")


def stored(rows: DataFrame) -> DataFrame:
    """Materialize the rows in the shared checkpoint directory and delete their shuffle files."""
    with shuffle_cleanup(rows.sparkSession), small_arrow_batches(rows.sparkSession):
        return materialize(rows)


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large table like :func:`stored`, deleting its files on context exit."""
    with ExitStack() as stack:
        with shuffle_cleanup(rows.sparkSession), small_arrow_batches(rows.sparkSession):
            table = stack.enter_context(materialized(rows, rows.sparkSession))
        yield table


@contextmanager
def bucketed_table(
    spark: SparkSession, keys: Sequence[str], n_buckets: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Provide a temporary bucketed table that can be grouped by ``keys`` without a shuffle.

    Yields a function that appends rows and returns the full table. The table is stored in the
    shared checkpoint directory; its files and catalog entry are removed on context exit.
    """
    with closing(TemporaryFolder(spark, get_checkpoint_dir(spark))) as folder:
        name = folder.name.replace("-", "_")

        def append_rows(rows: DataFrame) -> DataFrame:
            writer = rows.write.bucketBy(min(n_buckets, _MAX_BUCKETS), *keys)
            with small_arrow_batches(spark):
                writer.saveAsTable(
                    name, "parquet", "append", path=f"{folder.path}/rows"
                )
            return spark.table(name)

        try:
            yield append_rows
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {name}")


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup table with one row per key, salting hot keys that would fill half a partition.

    Hot keys are detected by sampling ``rows``, or ``sampled``, a cheaper table with the same keys.
    There are at most about two hot keys per partition, and no rows leave the JVM.
    """
    left_keys = (rows if sampled is None else sampled).select(*keys)
    sample_size = _SAMPLES_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    hot_keys = stored(
        left_keys.sample(
            fraction=sample_size / max(left_keys.count(), sample_size), seed=0
        )
        .groupBy(*keys)
        .count()
        .filter(col("count") >= _SAMPLES_PER_PARTITION // 2)
        .select(*keys, ceil(col("count") / _SAMPLES_PER_SHARE).alias(SALT_COUNT_COLUMN))
    )
    return salted_join(
        rows, lookup, keys, how, hot_left=None if hot_keys.isEmpty() else hot_keys
    )


def with_join_hint(narrow_rows: DataFrame) -> DataFrame:
    """Materialize rows for a join, adding a broadcast hint if there are at most a million."""
    rows = stored(narrow_rows)
    return broadcast(rows) if rows.count() <= _BROADCAST_ROWS else rows


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a document key that also handles null or duplicate ids."""
    return xxhash64("doc_id", "text", col("text").isNull())


def exclude_rows(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``row_key`` values in ``exclusions``, keeping all columns."""
    keys = with_join_hint(exclusions.select("row_key").distinct())
    return docs.join(keys, row_key() == keys["row_key"], "left_anti")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, uppercase, uppercase.lower())
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))
