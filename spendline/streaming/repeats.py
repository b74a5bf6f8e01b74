"""Streaming deduplication."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_by_aggregation(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    Partial aggregation merges duplicates before the shuffle, which avoids skew. In a streaming
    query, ``current_timestamp`` is the batch timestamp and stays the same when a batch is replayed.
    """
    return (
        stream.withColumn("_batch", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_first"))
        .filter("_is_first")
        .drop("_is_first")
    )


def deduplicate_by_key(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key without using the query's single allowed aggregation.

    Use this instead of :func:`deduplicate_by_aggregation` when the query already aggregates.
    Streaming ``dropDuplicates`` shuffles every row, so a producer that keeps resending one document
    would cause skew. Each Arrow batch is therefore deduplicated before the shuffle.
    """

    # Nested functions are pickled by value, so executors don't need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )
