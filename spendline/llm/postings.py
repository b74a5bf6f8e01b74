"""Shuffle postings (one small entry per word of a corpus) in a compact format.

Storing each (hash, document) pair as its own row would take several times the size of the word.
Instead, each batch of texts emits one row per hash bucket, with the entries packed into arrays and
their documents run-length encoded.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from spendline.llm.arrays import list_column, list_values, run_offsets
from spendline.operators.skew import shuffle_partitions

_TEXT_BYTES_PER_BUCKET = 10 << 20


def bucket_count(docs: DataFrame) -> int:
    """Choose the number of buckets so that each fits in one task, regardless of corpus size."""
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    min_buckets = min(
        shuffle_partitions(docs.sparkSession), math.ceil(n_bytes / (1 << 20))
    )
    return max(math.ceil(n_bytes / _TEXT_BYTES_PER_BUCKET), min_buckets, 1)


def partition_entries(
    buckets: np.ndarray,
    owners: np.ndarray,
    owner_columns: Mapping[str, np.ndarray],
    entry_columns: Mapping[str, np.ndarray],
) -> pa.RecordBatch:
    """Pack entries into one row per bucket, given each entry's bucket and owner index.

    The output columns are ``bucket``, ``runs`` (lengths of the runs of entries with the same
    owner), ``owner_columns`` with one value per run, and ``entry_columns``.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets, owners = buckets[order], owners[order]
    bucket_offsets = run_offsets(buckets)
    owner_offsets = run_offsets(buckets, owners)
    bucket_run_offsets = np.searchsorted(owner_offsets, bucket_offsets)
    run_owners = owners[owner_offsets[:-1]]
    return pa.record_batch(
        {
            "bucket": buckets[bucket_offsets[:-1]].astype(np.int32),
            "runs": list_column(
                np.diff(owner_offsets).astype(np.int32), bucket_run_offsets
            ),
            **{
                name: list_column(values[run_owners], bucket_run_offsets)
                for name, values in owner_columns.items()
            },
            **{
                name: list_column(values[order], bucket_offsets)
                for name, values in entry_columns.items()
            },
        }
    )


def group_by_bucket(postings: DataFrame, n_buckets: int) -> GroupedData:
    """Repartition into one partition per bucket and group by ``bucket``."""
    return postings.repartitionById(n_buckets, "bucket").groupBy("bucket")


def unpack(bucket: pa.Table, *names: str) -> list[np.ndarray]:
    """Flatten each of the named array columns across a bucket's rows."""
    return [list_values(bucket[name]) for name in names]
