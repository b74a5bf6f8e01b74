"""Exact co-occurrence counts for item pairs that share several baskets.

Generating every pair in a very large basket is prohibitively expensive, and unnecessary. A pair
that shares ``n`` baskets also shares one that is not among the ``n - 1`` largest of either item. So
each item is excluded from its largest baskets, candidate pairs are generated from the rest, and
only those candidates are looked up in the excluded baskets (the prefix filter of Chaudhuri, Ganti
and Kaushik, 2006).

All items use the same basket ranking, so a pair is undercounted by at most the smaller of its two
items' exclusion counts. Most candidates miss the threshold even at that upper bound, and are pruned
before they are materialized or looked up.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from spendline.functions.columns import all_not_null, sum_counts
from spendline.operators.skew import (
    KeySample,
    colocate,
    hot_keys,
    salted_join,
    shuffle_by,
    sized_shuffles,
)
from spendline.sources.scratch import materialize_counted

_PAIR_KEY = ["item_a", "item_b"]
_MEMBER_KEY = ["basket", "item"]


def frequent_pairs(
    members: DataFrame, min_baskets: int, large: int = 128, n_members: int | None = None
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` whose support ``n_baskets`` is at least ``min_baskets``.

    ``members`` must hold distinct ``basket`` and ``item`` rows, and is read several times. The
    prefix filter only applies to baskets with more than ``large`` items; this threshold does not
    affect the result. Pass ``n_members``, if known, to avoid counting the input.
    """
    n_members = members.count() if n_members is None else n_members
    sample = KeySample(members.select(*_MEMBER_KEY), n_members)
    hot_baskets = sample.hot(["basket"])
    is_large = col("size") > large
    # Count items, not rows, so both sides of the join read the same columns and share one shuffle.
    members = colocate(members, ["basket"], hot_baskets, 2 * n_members)
    basket_sizes = (
        members.groupBy("basket").agg(count("item").alias("size")).filter("size > 1")
    )
    with_sizes, n_small_comparisons = materialize_counted(
        salted_join(members, basket_sizes, ["basket"], hot_left=hot_baskets),
        sum_counts("size", ~is_large),
    )
    in_large, n_large_comparisons = materialize_counted(
        _flag_excluded_members(with_sizes.filter(is_large), min_baskets - 1),
        sum_counts("size", ~col("sat_out")),
    )
    included_members = salted_join(
        with_sizes.filter(~is_large).unionByName(
            in_large.filter(~col("sat_out")).drop("sat_out")
        ),
        in_large.filter("sat_out").groupBy("item").agg(count("*").alias("n_sat_out")),
        ["item"],
        "left",
        hot_left=sample.hot(["item"]),
        left_identity=["basket"],
    )
    n_comparisons = n_small_comparisons + n_large_comparisons
    needs_lookup = col("most_missed") > 0
    with sized_shuffles(members.sparkSession, n_comparisons):
        candidates, n_lookups = materialize_counted(
            _tiled_self_join(included_members, large, n_comparisons)
            .groupBy(
                *_PAIR_KEY, least("n_sat_out_a", "n_sat_out_b").alias("most_missed")
            )
            .count()
            .filter(col("count") + col("most_missed") >= min_baskets),
            count_if(needs_lookup),
        )
    missed_counts = (
        _missed_meetings(candidates.filter(needs_lookup), in_large, n_lookups)
        .groupBy(*_PAIR_KEY)
        .agg(count("*").alias("missed"))
    )
    return (
        candidates.join(missed_counts, _PAIR_KEY, "left")
        .select(*_PAIR_KEY, (col("count") + zeroifnull("missed")).alias("n_baskets"))
        .filter(col("n_baskets") >= min_baskets)
    )


def _flag_excluded_members(members: DataFrame, max_per_item: int) -> DataFrame:
    # The ranking reuses the shuffle that the join needs anyway, avoiding a second scan.
    members = members.filter(all_not_null(*_MEMBER_KEY)).repartition(*_MEMBER_KEY)
    # Spark also applies the rank limit before the shuffle, so a hot item shuffles few rows.
    rank = row_number().over(Window.partitionBy("item").orderBy(desc("size"), "basket"))
    largest_baskets = (
        members.withColumn("rank", rank)
        .filter(col("rank") <= max_per_item)
        .drop("size")
    )
    return members.join(largest_baskets, _MEMBER_KEY, "left").select(
        *_MEMBER_KEY, "size", all_not_null("rank").alias("sat_out")
    )


def _tiled_self_join(
    members: DataFrame, tile_size: int, n_comparisons: int
) -> DataFrame:
    """Self-join each basket's members in tiles, with at most two tiles per join key on each side.

    A pair of tiles maps to the same cell in either order, so both sides reuse one shuffle.
    ``n_comparisons`` is the approximate number of member pairs that the join has to compare.
    """
    n_tiles = ceil(col("size") / tile_size)
    own_tile = col("own_tile")
    other_tile = col("other_tile")
    tiled = members.select(
        "*",
        pmod(xxhash64("item"), n_tiles).alias("own_tile"),
        explode(sequence(lit(0), n_tiles - 1)).alias("other_tile"),
    ).select(
        *_MEMBER_KEY,
        (least(own_tile, other_tile) * n_tiles + greatest(own_tile, other_tile)).alias(
            "cell"
        ),
        (other_tile - own_tile).alias("step"),
        zeroifnull("n_sat_out").alias("n_sat_out"),
    )
    tiled = shuffle_by(tiled, ["basket", "cell"], n_comparisons)
    left = tiled.toDF("basket", "item_a", "cell", "step_a", "n_sat_out_a")
    right = tiled.toDF("basket", "item_b", "cell", "step_b", "n_sat_out_b")
    return left.join(right, ["basket", "cell"]).filter(
        "step_a + step_b = 0 AND item_a < item_b"
    )


def _missed_meetings(pairs: DataFrame, in_large: DataFrame, n_pairs: int) -> DataFrame:
    """Return one row per pair and shared basket from which at least one item was excluded."""
    is_item_a = col("item") == col("item_a")
    partners = in_large.select(
        "basket", col("item").alias("partner"), col("sat_out").alias("partner_sat_out")
    )
    pair_items = pairs.select(*_PAIR_KEY, explode(array(*_PAIR_KEY)).alias("item"))
    hot = hot_keys(pair_items, ["item"], n_rows=2 * n_pairs)
    return (
        salted_join(
            pair_items,
            in_large.filter("sat_out"),
            ["item"],
            hot_left=hot,
            left_identity=_PAIR_KEY,
        )
        .withColumn("partner", when(is_item_a, col("item_b")).otherwise(col("item_a")))
        .join(partners, ["basket", "partner"])
        .filter(is_item_a | ~col("partner_sat_out"))
    )
