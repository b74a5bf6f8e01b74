"""An exact similarity self-join for strings within an edit distance of two.

When a string is split into cells, two edits affect at most two of them. Everything outside those
cells also appears in the other string, shifted by at most two positions. Each string therefore gets
one signature per pair of wildcard cells and possible shift, and the signature is used as a blocking
key: only strings in the same block are compared. For oversized blocks, such as names with a long
common substring, the two wildcard cells are subdivided until the blocks are small enough. The first
pass generates 60 signatures per string, however long it is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from spendline.operators.frames import union_by_name
from spendline.operators.skew import shuffle_partitions
from spendline.sources.scratch import materialize

MAX_DISTANCE = 2

_SPLIT_FACTOR = 4
# Possible length changes relative to the shorter string: (after the first edit, after both edits).
_SHIFTS = ((0, 0), (1, 0), (-1, 0), (0, 1), (1, 1), (1, 2))


def close_pairs(texts: DataFrame, max_block_size: int = 64) -> DataFrame:
    """Return each distinct pair ``text_a``, ``text_b`` with an edit ``distance`` of one or two.

    ``texts`` must have a unique ``text`` and a short unique ``key``, and is read several times.
    ``max_block_size`` is how many rows may share a signature before it is refined; it does not
    affect the result.
    """
    shifts = [struct(lit(a).alias("shift"), lit(b).alias("growth")) for a, b in _SHIFTS]
    # The rows are exploded below, so input size in bytes is a poor guide to the partition count.
    n_partitions = shuffle_partitions(texts.sparkSession)
    patterns = texts.repartition(n_partitions, "key").select(
        "key",
        "text",
        inline(array(*shifts)),
        lit(0).alias("first"),
        lit(0).alias("second"),
    )
    is_shorter_side = (col("shift") == 0) & (col("growth") == 0)
    candidates, n_cells = [], 1
    while True:
        n_cells *= _SPLIT_FACTOR
        signatures = _with_signatures(_refine_wildcard_cells(patterns), n_cells)
        oversized_blocks = materialize(
            signatures.filter("can_cut")
            .groupBy("signature")
            .agg(count("*").alias("size"), bool_or(is_shorter_side).alias("refine"))
            .filter(col("size") > max_block_size)
            .drop("size")
        )
        if oversized_blocks.isEmpty():
            candidates.append(_candidate_pairs(signatures, is_shorter_side))
            break
        signatures = materialize(signatures.join(oversized_blocks, "signature", "left"))
        final_signatures = signatures.filter(col("refine").isNull())
        candidates.append(_candidate_pairs(final_signatures, is_shorter_side))
        patterns = (
            signatures.filter("refine")
            .repartition(n_partitions, "key")
            .join(texts, "key")
        )

    distance = levenshtein("text_a", "text_b", MAX_DISTANCE)
    return (
        union_by_name(*candidates)
        .distinct()
        .join(texts.select("key", "text").toDF("key_a", "text_a"), "key_a")
        .join(texts.select("key", "text").toDF("key_b", "text_b"), "key_b")
        .select("text_a", "text_b", distance.alias("distance"))
        .filter(col("distance") >= 0)
    )


def _refine_wildcard_cells(patterns: DataFrame) -> DataFrame:
    for cell in ("first", "second"):
        start = col(cell).cast("long") * _SPLIT_FACTOR
        patterns = patterns.withColumn(
            cell, explode(sequence(start, start + (_SPLIT_FACTOR - 1)))
        )
    return patterns.filter(col("first") <= col("second"))


def _with_signatures(patterns: DataFrame, n_cells: int) -> DataFrame:
    """Hash the substrings outside the two wildcard cells, using the shorter string's boundaries."""
    length = col("length")
    first = col("first")
    second = col("second")

    def cell_start(cell: Column) -> Column:
        return floor(cell * length / n_cells).cast("int")

    def slice_text(start: Column, end: Column, shift: Column) -> Column:
        return substring("text", start + shift + 1, end - start)

    signature = xxhash64(
        length,
        first,
        second,
        slice_text(lit(0), cell_start(first), lit(0)),
        slice_text(cell_start(first + 1), cell_start(second), col("shift")),
        slice_text(cell_start(second + 1), length, col("growth")),
    )
    return (
        patterns.withColumn("length", F.length("text") - col("growth"))
        .filter(
            (cell_start(first) < cell_start(first + 1))
            & (cell_start(second) < cell_start(second + 1))
        )
        .select(
            "key",
            "shift",
            "growth",
            "first",
            "second",
            signature.alias("signature"),
            (length > n_cells).alias("can_cut"),
        )
    )


def _candidate_pairs(signatures: DataFrame, is_shorter_side: Column) -> DataFrame:
    shorter_side = signatures.filter(is_shorter_side).select(
        "signature", col("key").alias("other")
    )
    return (
        signatures.join(shorter_side, "signature")
        .filter(col("key") != col("other"))
        .select(
            least("key", "other").alias("key_a"),
            greatest("key", "other").alias("key_b"),
        )
    )
