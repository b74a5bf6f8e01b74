"""An interpolated modified Kneser-Ney trigram model with counts stored in a Spark table.

A token's probability depends on the counts of the three n-grams ending at it and on their context
totals (Chen and Goodman, "An empirical study of smoothing techniques for language modeling",
1998). Tokens and n-grams are 64-bit hashes, so the vocabulary is unbounded. Each n-gram has three
statistics: its count and, as a context, the total count and discount mass of its continuations.

Counts are sharded by :mod:`spendline.llm.gram_shards`, and documents are packed into blocks. Both
are bucketed tables, so only the requests and replies between them are shuffled.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, zeroifnull
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from spendline.llm import arrays, gram_shards
from spendline.llm.gram_shards import (
    MERGED_SCHEMA,
    MESSAGE_SCHEMA,
    SHARD_KEY,
    pack_numbers,
    unpack_numbers,
)
from spendline.llm.tables import (
    bucketed_table,
    stored,
    stored_briefly,
    without_compression,
)

# Pads the context at the start of a document. This token is never predicted.
START_TOKEN = 0

_ORDERS = (1, 2, 3)
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# Score in chunks to bound memory, since each token needs about a dozen intermediate values.
_TOKENS_AT_ONCE = 1 << 16


class Smoothing(NamedTuple):
    """Per-order discounts, plus the empty context's total count and discount mass (``freed``)."""

    discounts: dict[int, np.ndarray]
    total: float
    freed: float


class Model(NamedTuple):
    """A fitted model, backed by a counts table with one row per n-gram order and shard."""

    shards: DataFrame
    n_shards: int
    smoothing: Smoothing


def block_schema(document_fields: str) -> str:
    """Return the DDL schema of :func:`pack_block` output for the given document fields."""
    return (
        f"documents array<struct<{document_fields}>>, lengths array<int>, "
        "tokens binary, prices binary, codes binary"
    )


def pack_block(
    documents: pa.StructArray,
    lengths: np.ndarray,
    tokens: np.ndarray,
    prices: np.ndarray,
) -> pa.RecordBatch:
    """Pack one or more documents and their dictionary-encoded tokens into a single row.

    ``prices`` is each token's surprisal in nats under the base distribution unigrams back off to.
    """
    list_offsets = [0, len(documents)]
    distinct_tokens, codes = arrays.factorize(tokens.astype("<u8", copy=False))
    base_surprisals = np.empty(len(distinct_tokens), "<f4")
    base_surprisals[codes] = prices
    # Give frequent tokens the smallest codes to improve compression.
    sort_order = np.argsort(-np.bincount(codes), kind="stable")
    return pa.record_batch(
        {
            "documents": arrays.list_column(documents, list_offsets),
            "lengths": arrays.list_column(lengths.astype(np.int32), list_offsets),
            "tokens": [distinct_tokens[sort_order].tobytes()],
            "prices": [pack_numbers(base_surprisals[sort_order])],
            "codes": [pack_numbers(np.argsort(sort_order).astype("<i4")[codes])],
        }
    )


def discounts(n_with_count: Mapping[int, int]) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+, or use defaults if data is too sparse."""
    n = [n_with_count.get(count, 0) for count in range(5)]
    if all(n[1:]):
        scale = n[1] / (n[1] + 2 * n[2])
        estimates = [
            count - (count + 1) * scale * n[count + 1] / n[count] for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0, *estimates])
    return np.array([0, 0.5, 1, 1.5])


@contextmanager
def fitted(blocks: DataFrame, n_shards: int) -> Iterator[Model]:
    """Fit and yield a model of all trigrams in ``blocks``, dropping its table on exit.

    With an empty corpus, every token gets its base surprisal. ``n_shards`` only affects task size.

    Orders are counted from highest to lowest. A shard sends each n-gram's count to one block that
    contains it. That block has the tokens, so it can propagate the count to the prefix and suffix.
    """
    spark = blocks.sparkSession
    tokens = blocks.select("lengths", "tokens", "codes")
    with bucketed_table(spark, SHARD_KEY, n_shards) as append_shards:
        with _bucketed_blocks(tokens, n_shards) as texts, without_compression(spark):
            messages, discounts_by_order = (
                texts.mapInArrow(partial(_count_trigrams, n_shards), MESSAGE_SCHEMA),
                {},
            )
            for order in reversed(_ORDERS):
                by_shard = messages.repartitionById(n_shards, "shard").groupBy("shard")
                with stored_briefly(
                    by_shard.applyInArrow(gram_shards.merge, MERGED_SCHEMA)
                ) as merged:
                    shards = append_shards(merged.where("block IS NULL").drop("block"))
                    n_with_count, total = _counts_of_counts(merged)
                    discounts_by_order[order] = discounts(n_with_count)
                    if order > 1:
                        replies = stored(merged.where("block IS NOT NULL"))
                        messages = _lower_order_counts(
                            texts, replies, order, discounts_by_order[order], n_shards
                        )
        discount_mass = sum(
            discounts_by_order[1][min(count, 3)] * n
            for count, n in n_with_count.items()
        )
        yield Model(
            shards, n_shards, Smoothing(discounts_by_order, total, discount_mass)
        )


def score(blocks: DataFrame, model: Model) -> DataFrame:
    """Return each document's fields with its ``n_tokens`` and ``surprisal`` in nats.

    The result is materialised, and all intermediate tables and shuffle data are cleaned up.
    """
    document_schema = blocks.schema["documents"].dataType.elementType
    smoothing = model.smoothing
    with _bucketed_blocks(blocks, model.n_shards) as texts:
        replies = (
            texts.select("block", "lengths", "tokens", "codes")
            .mapInArrow(partial(_emit_lookup_requests, model.n_shards), MESSAGE_SCHEMA)
            .groupBy(*SHARD_KEY)
            .cogroup(
                model.shards.select(*SHARD_KEY, "keys", "figures").groupBy(*SHARD_KEY)
            )
            .applyInArrow(gram_shards.answer, MESSAGE_SCHEMA)
        )
        return stored(
            _cogroup_replies(texts, replies).applyInArrow(
                lambda block, block_replies: _score_block(
                    block, block_replies, smoothing
                ),
                f"{document_schema.toDDL()}, n_tokens long, surprisal double",
            )
        )


@contextmanager
def _bucketed_blocks(blocks: DataFrame, n_shards: int) -> Iterator[DataFrame]:
    with bucketed_table(blocks.sparkSession, ["block"], n_shards) as append_blocks:
        with without_compression(blocks.sparkSession):
            blocks_with_ids = append_blocks(
                blocks.withColumn("block", monotonically_increasing_id())
            )
        yield blocks_with_ids


def _cogroup_replies(texts: DataFrame, replies: DataFrame) -> PandasCogroupedOps:
    keyed_replies = replies.select(
        F.col("block").alias("addressee"), *SHARD_KEY, "figures"
    )
    return texts.groupBy("block").cogroup(keyed_replies.groupBy("addressee"))


def _counts_of_counts(merged: DataFrame) -> tuple[dict[int, int], float]:
    """Return a histogram of n-gram counts and their sum. The last bin includes larger counts."""
    counts = range(gram_shards.MAX_TRACKED_COUNT + 1)
    stat_cols = [F.col("total"), *(F.col("n_with_count")[count] for count in counts)]
    total, *n_with_count = merged.agg(
        *(zeroifnull(F.sum(col)) for col in stat_cols)
    ).first()
    return dict(zip(counts, n_with_count)), total


class _Block:
    """An unpacked block. ``codes`` has two start tokens per text; ``places`` indexes the rest."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.number = row["block"][0].as_py()
        self.lengths = arrays.list_values(row["lengths"]).astype(np.int64)
        offsets = arrays.lengths_to_offsets(self.lengths + 2)
        positions = arrays.concat_ranges(offsets[:-1] + 2, self.lengths)
        self.places = positions.astype(arrays.index_dtype(offsets[-1]))
        tokens = np.append(
            np.frombuffer(row["tokens"][0].as_py(), "<u8"), np.uint64(START_TOKEN)
        )
        self._unigrams = arrays.mix64(tokens + _HASH_BASE)
        self.codes = np.full(offsets[-1], len(tokens) - 1, np.int32)
        self.codes[self.places] = unpack_numbers(row["codes"][0].as_py())

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys and the index of the n-gram ending at each position."""
        keys, ngram_ids, _ = arrays.factorize_hashes(self.keys(order))
        return keys, ngram_ids if order > 1 else ngram_ids[self.codes]

    def keys(self, order: int) -> np.ndarray:
        """Return a hash per distinct token for unigrams, or per n-gram end position otherwise."""
        if order == 1:
            return self._unigrams
        keys = tokens = self._unigrams[self.codes]
        for _ in range(1, order):
            keys = np.roll(keys, 1)
            keys *= _HASH_BASE
            keys += tokens
        return keys


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    return (
        _Block(batch.slice(row, 1)) for batch in batches for row in range(len(batch))
    )


def _count_trigrams(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def count_block(block: _Block) -> pa.RecordBatch:
        keys, ngram_ids = block.grams(3)
        stats = np.zeros((len(keys), gram_shards.N_STATS), np.float32)
        stats[:, 0] = np.bincount(ngram_ids[block.places], minlength=len(keys))
        return gram_shards.build_shard_messages(block.number, 3, n_shards, keys, stats)

    return map(count_block, _iter_blocks(batches))


def _lower_order_counts(
    texts: DataFrame,
    count_replies: DataFrame,
    order: int,
    discount_table: np.ndarray,
    n_shards: int,
) -> DataFrame:
    """Emit one continuation for each n-gram's suffix and context statistics for its prefix."""

    def propagate_counts(row: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(row)
        keys, stats = _lower_order_ngrams(block, replies, order, discount_table)
        return pa.table(
            gram_shards.build_shard_messages(
                block.number, order - 1, n_shards, keys, stats
            )
        )

    return _cogroup_replies(texts, count_replies).applyInArrow(
        propagate_counts, MESSAGE_SCHEMA
    )


def _lower_order_ngrams(
    block: _Block, replies: pa.Table, order: int, discount_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's (n-1)-gram keys and partial statistics from the counts in ``replies``."""
    positions = arrays.factorize_hashes(block.keys(order))[2]
    counts = gram_shards.stats_from_replies(replies, order)[:, 0]
    positions = positions[counts > 0]
    counts = counts[counts > 0]
    keys, ngram_ids = block.grams(order - 1)
    stats = np.empty((len(keys), gram_shards.N_STATS), np.float32)
    stats[:, 0] = np.bincount(ngram_ids[positions], minlength=len(keys))
    context_ids = ngram_ids[positions - 1]
    stats[:, 1] = np.bincount(context_ids, counts, len(keys))
    stats[:, 2] = np.bincount(
        context_ids, _lookup_discounts(counts, discount_table), len(keys)
    )
    return keys, stats


def _lookup_discounts(counts: np.ndarray, discount_table: np.ndarray) -> np.ndarray:
    return discount_table[np.minimum(counts, 3).astype(np.int8)]


def _emit_lookup_requests(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        for order in _ORDERS:
            distinct_keys = arrays.sorted_distinct(block.keys(order))
            yield gram_shards.build_shard_messages(
                block.number, order, n_shards, distinct_keys
            )


def _interpolate(
    discounted_counts: np.ndarray,
    total: np.ndarray | float,
    discount_mass: np.ndarray | float,
    lower: np.ndarray,
) -> np.ndarray:
    """Interpolate discounted counts with ``lower``, in log space so long words don't underflow."""
    with np.errstate(divide="ignore", invalid="ignore"):
        seen = discounted_counts > 0
        log_ratio = np.log(
            np.where(
                seen, discounted_counts + discount_mass * np.exp(lower), discount_mass
            )
            / total
        )
        return np.where(total > 0, np.where(seen, log_ratio, log_ratio + lower), lower)


def _score_block(row: pa.Table, replies: pa.Table, smoothing: Smoothing) -> pa.Table:
    block = _Block(row)
    base_surprisals = unpack_numbers(row["prices"][0].as_py(), "<f4").astype(float)
    ngram_ids = {order: block.grams(order)[1] for order in reversed(_ORDERS)}
    stats = {
        order: gram_shards.stats_from_replies(replies, order)
        for order in reversed(_ORDERS)
    }

    def compute_log_probs(positions: np.ndarray) -> np.ndarray:
        log_probs = -base_surprisals[block.codes[positions]]
        total = smoothing.total
        discount_mass = smoothing.freed
        for order in _ORDERS:
            counts = stats[order][ngram_ids[order][positions], 0]
            discounted_counts = counts - _lookup_discounts(
                counts, smoothing.discounts[order]
            )
            log_probs = _interpolate(discounted_counts, total, discount_mass, log_probs)
            if order < _ORDERS[-1]:
                _, total, discount_mass = (
                    stats[order].take(ngram_ids[order][positions - 1], axis=0).T
                )
        return log_probs

    surprisals = np.zeros(len(block.lengths))
    doc_ends = np.cumsum(block.lengths + 2)
    for start in range(0, len(block.places), _TOKENS_AT_ONCE):
        positions = block.places[start : start + _TOKENS_AT_ONCE].astype(np.int64)
        np.subtract.at(
            surprisals,
            doc_ends.searchsorted(positions, "right"),
            compute_log_probs(positions),
        )
    documents = pa.Table.from_struct_array(row["documents"][0].values)
    return documents.append_column("n_tokens", [block.lengths]).append_column(
        "surprisal", [surprisals]
    )
