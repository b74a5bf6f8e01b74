"""Sharded n-gram counts and the compact message format used between text blocks and shards.

Each n-gram is a 64-bit key. The keys of each n-gram order are range-partitioned into shards, so
common words do not cause skew. A block sends each shard a single row with its distinct keys, sorted
and delta-encoded. The reply lists statistics in the same order, so it can omit the keys.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from spendline.llm import arrays

SHARD_KEY = ["order", "shard"]
MESSAGE_SCHEMA = "block long, order int, shard int, keys binary, figures binary"
# A shard's aggregate row has a null block and a histogram of its keys by their first statistic.
MERGED_SCHEMA = f"{MESSAGE_SCHEMA}, n_with_count array<long>, total double"

N_STATS = 3
MAX_TRACKED_COUNT = 5

_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "order": pa.int32(),
        "shard": pa.int32(),
        "keys": pa.binary(),
        "figures": pa.binary(),
    }
)
_MERGED_ARROW_SCHEMA = pa.schema(
    [
        *_MESSAGE_ARROW_SCHEMA,
        ("n_with_count", pa.list_(pa.int64())),
        ("total", pa.float64()),
    ]
)
# The low five bytes of a key are effectively random, so they are stored uncompressed.
_RAW_BYTES = 5


def pack_numbers(values: np.ndarray) -> bytes:
    """Byte-shuffle four-byte values (group their bytes by position) and compress with zstd."""
    planes = np.concatenate(values.view(np.uint8).reshape(-1, 4).T)
    return len(values).to_bytes(4) + pa.compress(planes, "zstd", asbytes=True)


def unpack_numbers(data: bytes, dtype: str = "<i4") -> np.ndarray:
    """Decode an array serialized by :func:`pack_numbers`."""
    n_values = int.from_bytes(data[:4])
    planes = np.frombuffer(pa.decompress(data[4:], 4 * n_values, "zstd"), np.uint8)
    return np.stack(planes.reshape(4, n_values), axis=1).ravel().view(dtype)


def _pack_keys(keys: np.ndarray) -> bytes:
    raw_bytes = keys.astype("<u4").tobytes() + (keys >> 32).astype(np.uint8).tobytes()
    deltas = np.diff((keys >> 8 * _RAW_BYTES).astype("<i4"), prepend=np.int32(0))
    return pack_numbers(deltas) + raw_bytes


def _unpack_keys(data: bytes) -> np.ndarray:
    n_keys = int.from_bytes(data[:4])
    raw_offset = len(data) - _RAW_BYTES * n_keys
    high_bits = np.cumsum(unpack_numbers(data[:raw_offset], "<u4"), dtype="<u4") << 8
    high_bits |= np.frombuffer(data, np.uint8, n_keys, raw_offset + 4 * n_keys)
    return (
        np.stack([np.frombuffer(data, "<u4", n_keys, raw_offset), high_bits], axis=1)
        .ravel()
        .view("<u8")
    )


def _pack_stats(stats: np.ndarray) -> bytes:
    """Dictionary-encode rows of statistics, since most n-grams share theirs with many others."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(stats, "<f4").ravel())]
    encoded = pa.Array.from_buffers(
        pa.binary(4 * N_STATS), len(stats), buffers
    ).dictionary_encode()
    dictionary = np.frombuffer(b"".join(encoded.dictionary.to_pylist()), "<f4")
    return _pack_dictionary_encoded(dictionary, encoded.indices.to_numpy())


def _pack_dictionary_encoded(dictionary: np.ndarray, codes: np.ndarray) -> bytes:
    return dictionary.nbytes.to_bytes(4) + dictionary.tobytes() + pack_numbers(codes)


def _unpack_dictionary_encoded(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    end = 4 + int.from_bytes(data[:4])
    return np.frombuffer(data[4:end], "<f4").reshape(-1, N_STATS), unpack_numbers(
        data[end:]
    )


def _unpack_stats(data: bytes) -> np.ndarray:
    return np.take(*_unpack_dictionary_encoded(data), axis=0)


def build_shard_messages(
    block: int,
    order: int,
    n_shards: int,
    keys: np.ndarray,
    stats: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Partition sorted, distinct keys into one message per target shard.

    Messages carry ``stats`` to aggregate, or act as lookup requests if ``stats`` is None.
    """
    shards = ((keys >> 32) * n_shards >> 32).astype(np.int32)
    offsets = arrays.run_offsets(shards)

    def iter_messages() -> Iterator[dict]:
        for shard_slice in map(slice, offsets, offsets[1:]):
            packed = None if stats is None else _pack_stats(stats[shard_slice])
            values = (
                block,
                order,
                shards[shard_slice.start],
                _pack_keys(keys[shard_slice]),
                packed,
            )
            yield dict(zip(_MESSAGE_ARROW_SCHEMA.names, values))

    return pa.RecordBatch.from_pylist(list(iter_messages()), _MESSAGE_ARROW_SCHEMA)


def merge(sent: pa.Table) -> pa.Table:
    """Sum a shard's messages by key and return its aggregate row plus one reply per block.

    Each key's summed first statistic is returned to exactly one of the blocks that sent the key;
    the others get zero. Unpacked statistics take many times more memory, so they are accumulated
    one message at a time.
    """
    replies = sent.drop_columns(["keys", "figures"]).to_pylist()
    keys, indices_by_message = _distinct_keys(sent["keys"])

    def sum_stat(stat_index: int) -> np.ndarray:
        sums = np.zeros(len(keys))
        for key_indices, data in zip(indices_by_message, sent["figures"]):
            dictionary, codes = _unpack_dictionary_encoded(data.as_py())
            sums[key_indices] += dictionary[:, stat_index][codes]
        return sums

    sums = np.empty((len(keys), N_STATS), np.float32)
    for stat_index in range(1, N_STATS):
        sums[:, stat_index] = sum_stat(stat_index)
    sums[:, 0] = pending_counts = sum_stat(0)
    n_at_least = [
        np.count_nonzero(pending_counts >= count)
        for count in range(MAX_TRACKED_COUNT + 1)
    ]
    shard_row = replies[0] | {
        "block": None,
        "n_with_count": -np.diff([*n_at_least, 0]),
        "total": pending_counts.sum(),
    }
    for reply, key_indices in zip(replies, indices_by_message):
        reply_stats = np.zeros((len(key_indices), N_STATS), np.float32)
        reply_stats[:, 0], pending_counts[key_indices] = pending_counts[key_indices], 0
        reply["figures"] = _pack_stats(reply_stats)
    del pending_counts
    indices_by_message.clear()
    is_nonzero = sums.any(axis=1)
    keys = keys[is_nonzero]
    sums = sums[is_nonzero]
    shard_row |= {"keys": _pack_keys(keys), "figures": _pack_stats(sums)}
    return pa.Table.from_pylist([shard_row, *replies], _MERGED_ARROW_SCHEMA)


def _distinct_keys(packed: pa.ChunkedArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct keys of all messages and each message's indices into them."""

    def iter_key_arrays() -> Iterator[np.ndarray]:
        return (_unpack_keys(data.as_py()) for data in packed)

    keys = arrays.sorted_distinct(np.concatenate(list(iter_key_arrays())))
    return keys, [
        keys.searchsorted(chunk).astype(arrays.index_dtype(len(keys)))
        for chunk in iter_key_arrays()
    ]


def answer(asked: pa.Table, shard: pa.Table) -> pa.Table:
    """Reply to lookup requests from the shard's aggregate row, if any. Missing keys get zeros."""
    keys, codes, dictionary = (
        np.zeros(1, np.uint64),
        np.full(1, -1),
        np.zeros((1, N_STATS), "<f4"),
    )
    if len(shard) and len(asked):
        shard_dictionary, shard_codes = _unpack_dictionary_encoded(
            shard["figures"][0].as_py()
        )
        keys = np.append(_unpack_keys(shard["keys"][0].as_py()), keys)
        codes, dictionary = np.append(shard_codes, np.int32(-1)), np.vstack(
            [shard_dictionary, dictionary]
        )

    def build_reply(request: dict) -> dict:
        lookup_keys = _unpack_keys(request["keys"])
        indices = np.searchsorted(keys[:-1], lookup_keys)
        used_codes, reply_codes = arrays.factorize(
            np.where(keys[indices] == lookup_keys, codes[indices], -1)
        )
        return request | {
            "keys": None,
            "figures": _pack_dictionary_encoded(dictionary[used_codes], reply_codes),
        }

    return pa.Table.from_pylist(
        [build_reply(request) for request in asked.to_pylist()], _MESSAGE_ARROW_SCHEMA
    )


def stats_from_replies(replies: pa.Table, order: int) -> np.ndarray:
    """Combine all shard replies into statistics for a block's sorted keys of one n-gram order."""
    order_replies = replies.filter(replies["order"].to_numpy() == order).sort_by(
        "shard"
    )
    return np.concatenate(
        [_unpack_stats(data) for data in order_replies["figures"].to_pylist()]
    )
