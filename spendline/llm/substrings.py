"""Deduplicate substrings across the corpus, keeping the first occurrence.

Each sliding window of words gets a Rabin-Karp hash. Spark groups equal hashes, every occurrence
after the first is marked, and each document's marked windows are merged into maximal intervals.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit

from spendline.llm import arrays
from spendline.llm.postings import (
    bucket_count,
    group_by_bucket,
    partition_entries,
    unpack,
)
from spendline.llm.tables import stored
from spendline.llm.words import (
    SPLIT_ON_WHITESPACE,
    span_hashes,
    split_words,
    word_hashes,
)

_REPEAT_MARKERS_SCHEMA = (
    "bucket int, runs array<int>, turn array<long>, tie array<int>, starts array<int>"
)
_REMOVED_FIELD = "removed array<struct<start: int, end: int>>"
_RESULT_SCHEMA = (
    f"doc_id long, {_REMOVED_FIELD}, n_words long, n_removed long, kept_text string"
)


def remove_duplicate_substrings(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a window that duplicates an earlier window.

    Words are split on ASCII whitespace. Earlier means a smaller ``doc_id``, or an earlier start in
    the same document; windows are compared on the original input. For each row, returns ``doc_id``,
    ``removed`` (maximal word intervals, end exclusive), ``n_words``, ``n_removed`` and
    ``kept_text``, which preserves the original spacing of the remaining words.

    Null text is treated as empty, and text shorter than the window is unchanged. Rows with the same
    id and text count as one document and get the same result. Different texts with the same id are
    ordered by hash, and null ids sort last. Windows match if both a 64-bit hash and the bucket of a
    second hash agree, so the false positive rate is about 1 in 10 ** 13 windows at any corpus size.
    Each text is read in full, so it must fit in a task's memory. Other columns are ignored, and
    empty input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    keyed_docs = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        "text",
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("turn"),
        F.hash("text").alias("tie"),
    )
    intervals = stored(_removal_intervals(keyed_docs.drop("doc_id"), window))
    marked = keyed_docs.join(intervals, ["turn", "tie"], "left").select(
        "doc_id", "text", "removed"
    )
    return marked.withColumn("removed", coalesce("removed", array())).mapInArrow(
        _remove_intervals, _RESULT_SCHEMA
    )


def _removal_intervals(docs: DataFrame, window: int) -> DataFrame:
    n_buckets = bucket_count(docs)
    windows = docs.mapInArrow(
        partial(_partition_window_hashes, window, n_buckets),
        f"{_REPEAT_MARKERS_SCHEMA}, hashes array<long>",
    )
    duplicates = group_by_bucket(windows, n_buckets).applyInArrow(
        lambda bucket: _mark_repeats(bucket, n_buckets), _REPEAT_MARKERS_SCHEMA
    )
    return group_by_bucket(duplicates, n_buckets).applyInArrow(
        lambda bucket: _merge_windows(bucket, window),
        f"turn long, tie int, {_REMOVED_FIELD}",
    )


def _document_ranks(sort_keys: np.ndarray, tiebreakers: np.ndarray) -> np.ndarray:
    order = np.lexsort([tiebreakers, sort_keys])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = arrays.lengths_to_run_ids(
        np.diff(arrays.run_offsets(sort_keys[order], tiebreakers[order]))
    )
    return ranks


def _is_repeat(hashes: np.ndarray, ranks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    positions = ranks << 32 | starts
    distinct, codes = arrays.factorize(hashes)
    first_positions = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(first_positions, codes, positions)
    return positions > first_positions[codes]


def _partition_window_hashes(
    window: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each hash once per batch. In-batch duplicates omit it and are bucketed by document."""
    for batch in arrays.slice_text_batches(batches, 4 << 20):
        ranks = _document_ranks(batch["turn"].to_numpy(), batch["tie"].to_numpy())
        documents = batch.take(np.unique(ranks, return_index=True)[1])
        doc_keys = {name: documents[name].to_numpy() for name in ("turn", "tie")}
        words = split_words(documents["text"], SPLIT_ON_WHITESPACE)
        n_windows = np.maximum(words.counts - window + 1, 0)
        doc_indices = arrays.lengths_to_run_ids(n_windows)
        starts = arrays.concat_ranges(0, n_windows).astype(np.int32)
        tokens = word_hashes(words)
        positions = words.offsets[doc_indices] + starts
        hashes = span_hashes(tokens, positions, positions + window).view(np.int64)
        is_duplicate = _is_repeat(hashes, doc_indices, starts)

        is_first = ~is_duplicate
        bucket_hashes = arrays.mix64(
            span_hashes(
                arrays.mix64(tokens), positions[is_first], positions[is_first] + window
            )
        )
        entries = {"starts": starts[is_first], "hashes": hashes[is_first]}
        yield partition_entries(
            bucket_hashes % n_buckets, doc_indices[is_first], doc_keys, entries
        )

        duplicates = _partition_by_document(
            doc_keys, doc_indices[is_duplicate], starts[is_duplicate], n_buckets
        )
        yield duplicates.append_column(
            "hashes", pa.nulls(len(duplicates), pa.list_(pa.int64()))
        )


def _partition_by_document(
    doc_keys: dict[str, np.ndarray],
    doc_indices: np.ndarray,
    starts: np.ndarray,
    n_buckets: int,
) -> pa.RecordBatch:
    """Partition duplicate window starts so that each document's entries share one bucket."""
    doc_buckets = (doc_keys["turn"] ^ doc_keys["tie"]) % n_buckets
    return partition_entries(
        doc_buckets[doc_indices], doc_indices, doc_keys, {"starts": starts}
    )


def _mark_repeats(bucket: pa.Table, n_buckets: int) -> pa.Table:
    sort_keys, tiebreakers, run_lengths, starts, hashes = unpack(
        bucket, "turn", "tie", "runs", "starts", "hashes"
    )
    is_duplicate = np.repeat(
        bucket["hashes"].is_null().to_numpy(), arrays.list_lengths(bucket["starts"])
    )
    has_hash = ~is_duplicate
    ranks = np.repeat(_document_ranks(sort_keys, tiebreakers), run_lengths)[has_hash]
    is_duplicate[has_hash] = _is_repeat(hashes, ranks, starts[has_hash])
    doc_indices = arrays.lengths_to_run_ids(run_lengths)[is_duplicate]
    return pa.table(
        _partition_by_document(
            {"turn": sort_keys, "tie": tiebreakers},
            doc_indices,
            starts[is_duplicate],
            n_buckets,
        )
    )


def _merge_windows(bucket: pa.Table, window: int) -> pa.Table:
    sort_keys, tiebreakers, run_lengths, starts = unpack(
        bucket, "turn", "tie", "runs", "starts"
    )
    ranks = _document_ranks(sort_keys, tiebreakers)
    positions = np.sort(np.repeat(ranks, run_lengths) << 32 | starts)
    is_gap = np.diff(positions) > window
    first = positions[np.append(True, is_gap)]
    last = positions[np.append(is_gap, True)]
    bounds = [first.astype(np.int32), (last + window).astype(np.int32)]
    intervals = pa.StructArray.from_arrays(bounds, ["start", "end"])
    removed = arrays.list_column(intervals, arrays.run_offsets(first >> 32))
    doc_indices = np.unique(ranks, return_index=True)[1]
    return pa.table(
        {
            "turn": sort_keys[doc_indices],
            "tie": tiebreakers[doc_indices],
            "removed": removed,
        }
    )


def _remove_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches):
        words = split_words(batch["text"], SPLIT_ON_WHITESPACE)
        intervals, n_intervals = pc.list_flatten(batch["removed"]), arrays.list_lengths(
            batch["removed"]
        )
        doc_indices, interval_offsets = arrays.lengths_to_run_ids(
            n_intervals
        ), arrays.lengths_to_offsets(n_intervals)
        start_words, end_words = (
            intervals.field(field).to_numpy() + words.offsets[doc_indices]
            for field in ("start", "end")
        )
        # Each interval also removes trailing whitespace, up to the next word or end of the text.
        byte_starts = words.starts[start_words].tolist()
        byte_ends = np.append(words.starts, len(words.data))[end_words].tolist()
        kept_texts = []
        for doc_index, (low, high) in enumerate(
            zip(interval_offsets, interval_offsets[1:])
        ):
            starts = [words.text_starts[doc_index], *byte_ends[low:high]]
            ends = [*byte_starts[low:high], words.text_starts[doc_index + 1] - 1]
            kept_texts.append(
                b"".join(words.data[start:end] for start, end in zip(starts, ends))
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "removed": batch["removed"],
                "n_words": words.counts,
                "n_removed": arrays.run_sums(end_words - start_words, interval_offsets),
                "kept_text": pa.array(kept_texts, pa.binary()).view(pa.string()),
            }
        )
