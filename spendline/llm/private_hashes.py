"""Count each text's private hashes: those that occur in no other text.

Each batch of texts partitions its hashes into buckets, and each bucket responds with those it
received only once. Requests and responses identify a text by its position in the batch
(``places``), which takes two bytes regardless of the number of buckets. The batch's row keys are
sent only once, in the ``roster`` column.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendline.llm import arrays
from spendline.llm.postings import group_by_bucket, partition_entries, unpack

# Takes texts; returns each text's distinct 64-bit hashes, concatenated, and the count per text.
HashSets = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_BATCH_BYTES = 4 << 20
_MAX_TEXTS_PER_BATCH = np.iinfo(np.int16).max
# Sentinel position for a hash shared by several texts in the batch.
_MULTIPLE_OWNERS = -1
_RESPONSE_SCHEMA = "places array<short>, batch long, roster array<long>"


def count_private_hashes(
    texts: DataFrame, hash_sets: HashSets, n_buckets: int
) -> DataFrame:
    """Return, per ``row_key``, a lower bound (``private``) on the hashes unique to its ``text``.

    Texts with no private hashes, such as duplicate rows, are omitted. The result undercounts when
    two hashes collide on both bucket and low 32 bits, or when a retried task produces different
    batch boundaries, leaving some responses without their row keys. It never overcounts.
    """
    requests = texts.select("row_key", "text").mapInArrow(
        partial(_emit_hash_requests, hash_sets, n_buckets),
        f"bucket int, hashes array<int>, {_RESPONSE_SCHEMA}",
    )
    return (
        group_by_bucket(requests, n_buckets)
        .applyInArrow(_find_private_hashes, _RESPONSE_SCHEMA)
        .groupBy("batch")
        .applyInArrow(_aggregate_responses, "row_key long, private long")
        .groupBy("row_key")
        .agg(F.sum("private").alias("private"))
    )


def _emit_hash_requests(
    hash_sets: HashSets, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in arrays.slice_text_batches(batches, _BATCH_BYTES):
        for start in range(0, len(texts), _MAX_TEXTS_PER_BATCH):
            batch = texts.slice(start, _MAX_TEXTS_PER_BATCH)
            chunks = arrays.slice_text_batches([batch], arrays.SMALL_SLICE_BYTES)
            hashes, sizes = map(
                np.concatenate, zip(*(hash_sets(chunk["text"]) for chunk in chunks))
            )
            if len(hashes):
                yield _build_request_batch(
                    batch["row_key"].to_numpy(), hashes, sizes, n_buckets
                )


def _build_request_batch(
    roster: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Build one row per bucket of deduplicated hashes. Only one row includes the row keys."""
    is_unique = arrays.occurs_once(hashes)
    # Put shared hashes last so the positions form long runs, which compress well.
    hashes = np.concatenate(
        [hashes[is_unique], arrays.sorted_distinct(hashes[~is_unique])]
    )
    positions = np.full(len(hashes), _MULTIPLE_OWNERS, np.int16)
    positions[: is_unique.sum()] = arrays.lengths_to_run_ids(sizes)[is_unique]
    entries = {"hashes": hashes.astype(np.int32), "places": positions}
    rows = partition_entries(
        (hashes >> 32) % n_buckets, np.zeros(len(hashes), np.int8), {}, entries
    )

    batch_id = arrays.mix64(
        roster.view(np.uint64) ^ arrays.mix64(np.arange(len(roster), dtype=np.uint64))
    )
    batch_id = batch_id.sum().view(np.int64)
    key_counts = len(roster) * (np.arange(len(rows)) == batch_id % len(rows))
    return (
        rows.drop_columns("runs")
        .append_column("batch", pa.array(np.full(len(rows), batch_id)))
        .append_column(
            "roster", arrays.list_column(roster, arrays.lengths_to_offsets(key_counts))
        )
    )


def _find_private_hashes(bucket: pa.Table) -> pa.Table:
    positions, hashes = unpack(bucket, "places", "hashes")
    is_private = arrays.occurs_once(hashes) & (positions != _MULTIPLE_OWNERS)
    request_offsets = arrays.lengths_to_offsets(arrays.list_lengths(bucket["places"]))
    private_positions = arrays.list_column(
        positions[is_private], np.flatnonzero(is_private).searchsorted(request_offsets)
    )
    return pa.table(
        {
            "places": private_positions,
            "batch": bucket["batch"],
            "roster": bucket["roster"],
        }
    )


def _aggregate_responses(answers: pa.Table) -> pa.Table:
    row_keys = answers["roster"][arrays.list_lengths(answers["roster"]).argmax()].values
    counts = np.bincount(arrays.list_values(answers["places"]), minlength=len(row_keys))
    positions = np.flatnonzero(counts[: len(row_keys)])
    return pa.table({"row_key": row_keys.take(positions), "private": counts[positions]})
