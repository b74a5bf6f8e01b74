"""Test graph, edit distance and co-occurrence operators against brute force on synthetic data."""

from collections import Counter
from itertools import combinations
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, collect_list, floor

from spendline.analytics.spend import materials_ordered_together
from spendline.operators import cooccurrence
from spendline.operators.cooccurrence import frequent_pairs
from spendline.operators.edit_distance import close_pairs
from spendline.operators.graph import connected_components, roll_up
from tests.support import assert_same_rows, frame, collect_rows


def path_to_root(node, parents):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] != path[-1]:
        if parents[path[-1]] in path:
            return None
        path.append(parents[path[-1]])
    return path


@pytest.mark.parametrize("depth", [0, 7, 8])
def test_roll_up_matches_parent_traversal(spark, depth):
    parents = {node: node - 1 for node in range(depth + 1)}
    parents |= {100: 101, 101: 102, 102: 100, 103: 100, 104: 104, 105: None}
    paths = {node: path_to_root(node, parents) for node in parents}
    subtotals = Counter()
    for node, path in paths.items():
        subtotals.update(dict.fromkeys(path or [], node))
    rows = [(node, parent, node) for node, parent in parents.items()]
    nodes = frame(spark, "node int, parent int, amount long", rows)
    expected = [
        (
            node,
            node,
            *([path[-1], len(path) - 1, subtotals[node]] if path else [None] * 3),
        )
        for node, path in paths.items()
    ]
    assert_same_rows(collect_rows(roll_up(nodes)), expected)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = [(node, node + 1) for node in range(150)]
    star = [(1000, 1000 + node) for node in range(1, 100)]
    edges = frame(
        spark, "a int, b int", [*chain, *star, (2000, 2001), (2001, 2000), (3000, 3000)]
    )
    components_df = (
        connected_components(edges).groupBy("component").agg(collect_list("node"))
    )
    components = sorted(sorted(nodes) for _, nodes in components_df.collect())
    assert components == [
        list(range(151)),
        list(range(1000, 1100)),
        [2000, 2001],
        [3000],
    ]


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("crowd", [1, 64])
def test_close_pairs_matches_brute_force(spark, crowd):
    rng = Random(3)
    texts = set()
    for base_text in [
        "abababab",
        "aaaaaaaaaaaaaaaa",
        "elm😀officegoodsltd",
        "oakandash" * 8,
    ]:
        for _ in range(45):
            text = base_text
            for _ in range(rng.randint(0, 3)):
                pos = rng.choice([0, len(text), rng.randint(0, len(text))])
                text = (
                    text[:pos]
                    + rng.choice(["", "a", "É"])
                    + text[pos + rng.randint(0, 1) :]
                )
            texts.add(text)
    pairs = combinations(sorted(texts), 2)
    candidate_pairs = [(a, b) for a, b in pairs if abs(len(a) - len(b)) < 3]
    distances = [(a, b, edit_distance(a, b)) for a, b in candidate_pairs]
    result = close_pairs(
        frame(spark, "key int, text string", enumerate(sorted(texts))), crowd
    )
    assert_same_rows(
        [(*sorted([a, b]), distance) for a, b, distance in result.collect()],
        [pair for pair in distances if pair[2] <= 2],
    )


@pytest.mark.parametrize(("min_baskets", "large"), [(1, 4), (3, 4), (3, 128)])
def test_frequent_pairs_matches_brute_force(spark, min_baskets, large):
    rng = Random(4)
    baskets = [
        rng.sample(range(40), rng.choice([1, 2, 3, 5, 12, 12, 30])) for _ in range(25)
    ]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result = frequent_pairs(
        frame(spark, "basket int, item int", rows), min_baskets, large
    )
    assert_same_rows(
        collect_rows(result),
        [(*pair, n) for pair, n in counts.items() if n >= min_baskets],
    )


def test_large_baskets_are_counted_without_pair_explosion(spark):
    # Generating all item pairs for these two baskets would produce ten billion rows.
    large_df = spark.range(200_000).select(col("id") % 2, floor(col("id") / 2))
    small_df = frame(spark, "basket long, item long", [(2, 5), (2, 9), (3, 5), (3, -1)])
    assert collect_rows(frequent_pairs(small_df.union(large_df), min_baskets=3)) == [
        (5, 9, 3)
    ]


def test_pairs_that_cannot_reach_min_support_are_pruned(spark):
    baskets = ["abcd", "abef", "ab", "ac", "ax", "xy", "xy", "xy"]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    original_lookup = cooccurrence._missed_meetings
    with patch.object(cooccurrence, "_missed_meetings", wraps=original_lookup) as spy:
        result = frequent_pairs(
            frame(spark, "basket int, item string", rows), 3, large=3
        )
    assert_same_rows(collect_rows(result), [("a", "b", 3), ("x", "y", 3)])
    assert collect_rows(spy.call_args.args[0].select("item_a", "item_b")) == [
        ("a", "b")
    ]


@pytest.mark.parametrize("min_baskets", [2, 4])
def test_frequent_pairs_are_exact_with_skewed_keys_and_nulls(spark, min_baskets):
    rng = Random(7)
    baskets = [
        [0, *rng.sample(range(1, 60), rng.choice([1, 1, 2, 7]))] for _ in range(80)
    ]
    baskets.append(range(120))
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    rows += [(None, 0), (None, 1), *((basket_id, None) for basket_id in range(60, 81))]
    result = frequent_pairs(
        frame(spark, "basket int, item int", rows), min_baskets, large=3
    )
    assert_same_rows(
        collect_rows(result),
        [(*pair, n) for pair, n in counts.items() if n >= min_baskets],
    )


def test_material_pairing_deduplicates_materials_and_excludes_nulls(spark):
    items = [
        (order, material)
        for order in ("1", "2", "3", None)
        for material in ("a", "a", "")
    ]
    items += [("1", None), ("2", None), ("3", None), ("4", None), ("5", "c")]
    result = materials_ordered_together(
        frame(spark, "ebeln string, matnr string", items)
    )
    assert collect_rows(result) == [("", "a", 3, 4, 4, 0.75)]
