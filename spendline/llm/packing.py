"""Bin-pack document pieces into as few fixed-length sequences as possible.

Pieces longer than a third of the capacity fit at most two per sequence and are paired greedily.
The smaller ones are then packed best-fit decreasing. Pieces of equal length are interchangeable,
so the plan for the whole corpus is computed from the length histogram, and Spark assigns each
piece a position based on its rank among pieces of the same length.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from spendline.llm.tables import with_join_hint, stored
from spendline.operators.skew import shuffle_partitions


class PackingRun(NamedTuple):
    """Placement of the pieces of one ``length`` with ranks in ``[first_rank, end_rank)``.

    They are assigned to consecutive sequences, ``each`` per sequence, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    each: int
    first_offset: int


class _PackingPlan:
    """Mutable packing state. Consecutive sequences with equal free space are tracked as a range."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.histogram = histogram
        self.capacity = capacity
        self.waiting = dict(histogram)
        self.runs: list[PackingRun] = []
        self.gaps: list[tuple[int, int, int]] = []
        self.n_sequences = 0

    def match_large(self) -> None:
        """Greedily pair the longest unplaced piece with the longest large piece that still fits."""
        large_lengths = sorted(
            length for length in self.waiting if 3 * length > self.capacity
        )
        while large_lengths:
            longest = large_lengths[-1]
            candidates = (
                large_lengths if self.waiting[longest] > 1 else large_lengths[:-1]
            )
            n_fitting = bisect_right(candidates, self.capacity - longest)
            pair = [longest, candidates[n_fitting - 1]] if n_fitting else [longest]
            count = min(self.waiting[length] // pair.count(length) for length in pair)
            first_seq, gap = self._open(count), self.capacity
            for length in pair:
                gap = self._place(length, 1, gap, first_seq, count)
            self._offer(gap, first_seq, count)
            large_lengths = [length for length in large_lengths if self.waiting[length]]

    def fit_small(self) -> None:
        """Pack the remaining pieces best-fit decreasing, opening new sequences as needed."""
        for length in sorted(self.waiting, reverse=True):
            while remaining := self.waiting[length]:
                best_fit = bisect_left(self.gaps, (length,))
                if best_fit < len(self.gaps):
                    gap, first_seq, count = self.gaps.pop(best_fit)
                else:
                    count = -(-remaining // (self.capacity // length))
                    gap, first_seq = self.capacity, self._open(count)
                per_seq = min(gap // length, remaining)
                n_used = min(count, remaining // per_seq)
                self._offer(
                    self._place(length, per_seq, gap, first_seq, n_used),
                    first_seq,
                    n_used,
                )
                self._offer(gap, first_seq + n_used, count - n_used)

    def _open(self, count: int) -> int:
        self.n_sequences += count
        return self.n_sequences - count

    def _place(
        self, length: int, per_seq: int, gap: int, first_seq: int, count: int
    ) -> int:
        rank = self.histogram[length] - self.waiting[length]
        self.runs.append(
            PackingRun(
                length,
                rank,
                rank + per_seq * count,
                first_seq,
                per_seq,
                self.capacity - gap,
            )
        )
        self.waiting[length] -= per_seq * count
        return gap - per_seq * length

    def _offer(self, gap: int, first_seq: int, count: int) -> None:
        if gap and count:
            insort(self.gaps, (gap, first_seq, count))


def plan_runs(histogram: Mapping[int, int], capacity: int) -> list[PackingRun]:
    """Build a packing plan from a histogram of piece lengths; the capacity bounds the plan size."""
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must lie in 1..{capacity}")
    plan = _PackingPlan(histogram, capacity)
    plan.match_large()
    plan.fit_small()
    return plan.runs


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row, replacing existing columns of those names.

    Each row's ``length`` must be between 1 and ``capacity``. Sequences are numbered consecutively
    from 0 and filled contiguously from offset 0. Duplicate rows are packed separately, and pieces
    of equal length are placed based on input order. Empty input gives an empty result.
    """
    spark = pieces.sparkSession
    numbered = stored(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            col("length").cast("long").alias("length"),
            monotonically_increasing_id().alias("number"),
        )
    )
    histogram = dict(numbered.groupBy("length").count().collect())
    schema = pa.schema([(name, pa.int64()) for name in PackingRun._fields])
    runs = pa.Table.from_pylist(
        [run._asdict() for run in plan_runs(histogram, capacity)], schema
    )
    return (
        _rank_by_length(numbered, histogram)
        .join(broadcast(spark.createDataFrame(runs)), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated ``ids``, piece ``doc_ids`` and ``offsets`` per ``sequence_id``."""
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _rank_by_length(numbered: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting frequent lengths to avoid skew."""
    spark = numbered.sparkSession
    rows_per_salt = sum(histogram.values()) // (4 * shuffle_partitions(spark)) + 1
    salt_counts = [
        histogram.get(n, 0) // rows_per_salt + 1
        for n in range(max(histogram, default=0) + 1)
    ]
    n_salts = get(
        from_json(lit(str(salt_counts)), "array<int>"), col("length").cast("int")
    )
    salted = numbered.withColumn("share", pmod(xxhash64("number"), n_salts))
    salt_window = Window.partitionBy("length").orderBy("share")
    rank_offset = (F.sum("count").over(salt_window) - col("count")).alias("rank")
    salt_offsets = (
        salted.groupBy("length", "share").count().select("length", "share", rank_offset)
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "share").orderBy("number")
    )
    return salted.join(with_join_hint(salt_offsets), ["length", "share"]).withColumn(
        "rank", col("rank") + local_rank - 1
    )
