"""Vector similarity join using spherical-cap filters as blocking keys.

A vector matches on the order of a hundred filters, so one row per match would be much larger than
the vector itself. Matches are shuffled as packed postings instead (:mod:`spendline.llm.postings`).
Each filter matched by multiple vectors is represented by the smallest of their ids, its *anchor*.
Similar vectors match mostly the same filters, so they end up with only a few distinct anchors.

A filter matched by a large fraction of the vectors would skew its bucket. These *hot* filters are
detected by sampling, and their anchors are broadcast to avoid a shuffle. Sampling only determines
which code path handles a filter: on either path, all matching vectors get the same anchor.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, log2, pmod, xxhash64

from spendline.llm import arrays
from spendline.llm.cap_filters import FILTERS_PER_CODE, ProductCode, design_codes
from spendline.llm.postings import group_by_bucket, partition_entries, unpack
from spendline.llm.tables import stored, stored_briefly
from spendline.operators.skew import shuffle_partitions

# Product codes keyed by vector width.
Codes = Mapping[int, list[ProductCode]]

_DECODE_BATCH_SIZE = 1024
_POSTINGS_PER_BUCKET = 2_000_000
_MIN_POSTINGS_PER_BUCKET = 100_000
_SAMPLED_VECTORS = 4096
_HOT_FILTER_THRESHOLD = 8

_ANCHORS_SCHEMA = "high long, anchor long"
_POSTINGS_SCHEMA = (
    "bucket int, runs array<int>, holders array<long>, filters array<int>"
)


def filter_anchors(nodes: DataFrame, cosine: float, recall: float) -> DataFrame:
    """Return distinct rows of ``node``, ``size`` (vector dimension) and ``anchor``.

    ``nodes`` has columns ``node``, ``family`` and ``content`` (a non-zero vector). Two vectors in
    the same family with cosine similarity ``cosine`` share an anchor with probability ``recall``.
    Vectors in different families never share an anchor.
    """
    spark = nodes.sparkSession
    # Round dimensions up to a power of two, so there are at most 32 sets of codes.
    width = F.pow(2, ceil(log2(F.size("content") - 0.25))).cast("int")
    vectors = nodes.select("node.high", "family", "content", width.alias("width"))
    width_stats = (
        vectors.groupBy("family", "width")
        .count()
        .groupBy("width")
        .agg(F.max("count").alias("largest_family"), F.sum("count").alias("n_vectors"))
        .collect()
    )
    codes = {
        w.width: design_codes(w.width, w.largest_family, cosine, recall)
        for w in width_stats
    }
    n_postings = sum(
        FILTERS_PER_CODE * len(codes[w.width]) * w.n_vectors for w in width_stats
    )
    min_buckets = min(shuffle_partitions(spark), n_postings // _MIN_POSTINGS_PER_BUCKET)
    n_buckets = max(math.ceil(n_postings / _POSTINGS_PER_BUCKET), min_buckets, 1)

    hot = _hot_filters(vectors, codes, sum(w.n_vectors for w in width_stats))
    decode = partial(
        _bucket_filters, codes, spark.sparkContext.broadcast(hot), n_buckets
    )
    schema = f"known struct<{_ANCHORS_SCHEMA}>, postings struct<{_POSTINGS_SCHEMA}>"
    with stored_briefly(vectors.mapInArrow(decode, schema)) as decoded:
        hot_anchors = decoded.filter("known IS NOT NULL").select("known.*")
        postings = decoded.filter("postings IS NOT NULL").select("postings.*")
        shared_anchors = group_by_bucket(postings, n_buckets).applyInArrow(
            _shared_filter_anchors, _ANCHORS_SCHEMA
        )
        return stored(
            nodes.select("node", "node.high", "family", F.size("content").alias("size"))
            .join(hot_anchors.union(shared_anchors), "high")
            .distinct()
            .select("node", "size", xxhash64("family", "anchor").alias("anchor"))
        )


def _hot_filters(vectors: DataFrame, codes: Codes, n_vectors: int) -> pa.Table:
    """Detect hot filters in a sample and return each ``filter`` with its ``anchor``.

    The row count is at most about 512 times the number of filters that one vector matches.
    """
    return (
        vectors.filter(pmod("high", lit(n_vectors // _SAMPLED_VECTORS + 1)) == 0)
        .mapInArrow(partial(_explode_filters, codes), "filter long, high long")
        .groupBy("filter")
        .agg(count("*").alias("n"), F.min("high").alias("anchor"))
        .filter(col("n") >= _HOT_FILTER_THRESHOLD)
        .drop("n")
        .toArrow()
    )


def _matching_filters(
    codes: Codes, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and filter id of every match, sorted by row index."""
    matches = []
    sizes = arrays.list_lengths(batch["content"])
    for size in np.unique(sizes):
        same_size_rows = np.flatnonzero(sizes == size)
        for chunk in np.array_split(
            same_size_rows, math.ceil(len(same_size_rows) / _DECODE_BATCH_SIZE)
        ):
            matrix = arrays.scaled_matrix(batch["content"].take(chunk))
            decoded = (
                code.decode(matrix) for code in codes[batch["width"][chunk[0]].as_py()]
            )
            matches += [(chunk[rows], filter_ids) for rows, filter_ids in decoded]
    rows, filter_ids = map(np.concatenate, zip(*matches))
    order = np.argsort(rows, kind="stable")
    return rows[order], (filter_ids ^ batch["family"].to_numpy()[rows])[order]


def _explode_filters(
    codes: Codes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        rows, filters = _matching_filters(codes, batch)
        yield pa.record_batch({"filter": filters, "high": batch["high"].take(rows)})


def _bucket_filters(
    codes: Codes, hot: Broadcast, n_buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Look up anchors for hot filters and partition the other filters into bucketed postings.

    Postings store only the low 32 bits of each filter id. A collision within a bucket just adds a
    few candidate pairs.
    """
    hot_filters, hot_anchors = (column.to_numpy() for column in hot.value.columns)
    for batch in filter(len, batches):
        (rows, filters), vector_ids = (
            _matching_filters(codes, batch),
            batch["high"].to_numpy(),
        )
        hot_indices = arrays.index_in(filters, hot_filters)
        is_hot = hot_indices >= 0
        resolved = _distinct_anchors(
            vector_ids[rows[is_hot]], hot_anchors[hot_indices[is_hot]]
        )
        rows, filters = rows[~is_hot], filters[~is_hot]
        truncated_ids = {"filters": filters.astype(np.int32)}
        postings = partition_entries(
            (filters >> 32) % n_buckets, rows, {"holders": vector_ids}, truncated_ids
        )
        resolved = resolved.to_struct_array()
        postings = postings.to_struct_array()
        yield pa.record_batch(
            {"known": resolved, "postings": pa.nulls(len(resolved), postings.type)}
        )
        yield pa.record_batch(
            {"known": pa.nulls(len(postings), resolved.type), "postings": postings}
        )


def _shared_filter_anchors(bucket: pa.Table) -> pa.Table:
    vector_ids, run_lengths, filters = unpack(bucket, "holders", "runs", "filters")
    vector_ids, (distinct_filters, filter_indices) = np.repeat(
        vector_ids, run_lengths
    ), arrays.factorize(filters)
    min_ids = np.full(len(distinct_filters), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, filter_indices, vector_ids)
    is_shared = np.bincount(filter_indices)[filter_indices] > 1
    return pa.table(
        _distinct_anchors(vector_ids[is_shared], min_ids[filter_indices[is_shared]])
    )


def _distinct_anchors(vector_ids: np.ndarray, anchors: np.ndarray) -> pa.RecordBatch:
    order = np.lexsort([anchors, vector_ids])
    distinct_rows = order[arrays.run_offsets(vector_ids[order], anchors[order])[:-1]]
    return pa.record_batch(
        {"high": vector_ids[distinct_rows], "anchor": anchors[distinct_rows]}
    )
