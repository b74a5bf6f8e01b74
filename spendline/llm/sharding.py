"""Assign documents to shards with Maglev consistent hashing.

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim
their next free slot in round-robin order. Slot counts differ by at most one, and adding or removing
a shard reassigns few documents among the other shards (Eisenbud et al., "Maglev: a fast and
reliable software network load balancer", 2016).
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, when, xxhash64

TABLE_SIZE = 65_537
_MAX_TABLE_SIZE = 5_000_000


def shard_names(count: int) -> list[str]:
    """Return ``count`` shard names. Existing names are stable when shards are added."""
    return [f"shard-{index:05d}" for index in range(count)]


def build_lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[str]:
    """Build the slot-to-shard lookup table. The order of ``shards`` does not affect the result.

    A ``size`` of 100 times the number of shards keeps the load imbalance within 1%.
    """
    if not (
        2 <= size <= _MAX_TABLE_SIZE
        and all(size % n for n in range(2, math.isqrt(size) + 1))
    ):
        raise ValueError(f"size must be a prime of at most {_MAX_TABLE_SIZE}")
    if not 0 < len(shards) <= size or len(set(shards)) < len(shards):
        raise ValueError("there must be between 1 and size shards, with distinct names")
    table: dict[int, str] = {}
    round_robin = cycle(
        [(shard, _slot_permutation(shard, size)) for shard in sorted(shards)]
    )
    for shard, preferences in islice(round_robin, size):
        table[next(slot for slot in preferences if slot not in table)] = shard
    return [table[slot] for slot in range(size)]


def _slot_permutation(shard: str, size: int) -> Iterator[int]:
    """Generate a shard's slot permutation. Any step covers all slots because ``size`` is prime."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    step = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return ((offset + i * step) % size for i in range(size))


def assign_shards(
    docs: DataFrame, shards: Sequence[str], size: int = TABLE_SIZE
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing any existing columns with those names.

    The slot is a hash of ``doc_id``, so editing a document's text does not change its shard, and
    rows with the same id are co-located. Rows with a null id are hashed by text instead. The lookup
    table is bounded in size and is broadcast to avoid a shuffle. Empty input returns no rows.
    """
    table = build_lookup_table(shards, size)
    slots = pa.table({"slot": pa.array(range(size), pa.int32()), "shard": table})
    doc_id = col("doc_id").cast("long")
    key = when(doc_id.isNull(), xxhash64("text")).otherwise(xxhash64(doc_id))
    return (
        docs.drop("slot", "shard")
        .withColumn("slot", pmod(key, lit(size)).cast("int"))
        .join(broadcast(docs.sparkSession.createDataFrame(slots)), "slot", "left")
    )


def write_shards(
    docs: DataFrame, path: str, shards: Sequence[str], size: int = TABLE_SIZE
) -> None:
    """Write the documents as Parquet to the new directory ``path``, partitioned by shard.

    Large shards are written by multiple tasks.
    """
    sharded = assign_shards(docs, shards, size).hint("rebalance", "shard")
    sharded.write.partitionBy("shard").parquet(path)
