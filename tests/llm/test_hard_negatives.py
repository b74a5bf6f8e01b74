import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spendline.llm import anchor_tree, hard_negatives
from spendline.llm.anchor_tree import (
    TopKSearch,
    Vectors,
    ScoreWindows,
    build_spanning_forest,
)
from spendline.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.support import assert_same_rows, frame, collect_rows


def vectors(spark, rows):
    df = frame(spark, "vec_id long, label string, embedding array<double>", rows)
    extra_cols = {
        name: lit("own") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.repartition(3).withColumns(extra_cols)


def expected_hard_negatives(anchors, candidates, config):
    def quantize_valid_rows(rows):
        return {
            (vec_id, label, tuple(math.floor(config.scale * x) for x in vector))
            for vec_id, label, vector in rows
            if None not in (vec_id, label, vector)
            and all(x is not None and abs(config.scale * x) < 2**31 for x in vector)
        }

    valid_candidates = quantize_valid_rows(candidates)
    for anchor_id, anchor_label, anchor_vector in quantize_valid_rows(anchors):
        scored = {
            (
                -sum(x * y for x, y in zip(anchor_vector, point)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, label, point in valid_candidates
            if vec_id != anchor_id
        }
        ranked = [
            (vec_id, -negated_score, same_label)
            for negated_score, vec_id, same_label in sorted(scored)
        ]
        for positive_id, positive_score, _ in [row for row in ranked if row[2]][
            : config.n_positives
        ]:
            low, high = (
                config.low_percent * positive_score,
                config.high_percent * positive_score,
            )
            negatives = [
                row for row in ranked if not row[2] and low <= 100 * row[1] <= high
            ]
            for rank, (vec_id, score, _) in enumerate(
                negatives[: config.n_negatives], 1
            ):
                yield anchor_id, positive_id, rank, vec_id, positive_score, score


def make_clustered_vectors(n_rows, n_clusters, cluster_std, seed=0):
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(99).normal(size=(n_clusters, 12))
    return centroids[rng.integers(n_clusters, size=n_rows)] + cluster_std * rng.normal(
        size=(n_rows, 12)
    )


@pytest.mark.parametrize(
    "recipe",
    [MiningConfig(), MiningConfig(2, 3, 50, 120, scale=1), MiningConfig(scale=2**26)],
    ids=["usual", "many ties", "beyond doubles"],
)
def test_batched_mining_matches_brute_force(spark, monkeypatch, recipe):
    monkeypatch.setattr(hard_negatives, "_WAVE_ANCHORS", 40)
    monkeypatch.setattr(hard_negatives, "_BLOCK_ROWS", 64)
    monkeypatch.setattr(anchor_tree, "_TREE_ANCHORS", 16)
    rows = [
        (n, f"class {n % 4}", point)
        for n, point in enumerate(make_clustered_vectors(500, 6, 0.4).tolist())
    ]
    rows += [(1000 + n, f"class {n % 3}", rows[0][2]) for n in range(250)]
    mined_df = mine_hard_negatives(
        vectors(spark, rows[::11]), vectors(spark, rows), recipe
    )
    expected = list(expected_hard_negatives(rows[::11], rows, recipe))
    assert len(expected) > 300
    assert_same_rows(collect_rows(mined_df), expected)


def test_handles_edge_case_rows(spark):
    rows = [(n, "ab"[n % 2], [1.0, n / 50]) for n in range(12)] * 2
    rows += [
        (None, "a", [1.0, 1.0]),
        (20, None, [1.0, 1.0]),
        (21, "b", None),
        (22, "alone", [1.0]),
    ]
    rows += [
        (23, "a", [None, 1.0]),
        (24, "b", [math.nan]),
        (25, "b", [1.0, 0.0, math.inf]),
    ]
    rows += [
        (26, "b", [1e300]),
        (27, "a", []),
        (28, "b", [0.0, 0.0]),
        (29, "a", [-1.0, -1.0]),
    ]
    rows += [(3, "a", [0.9, 0.1]), (30, "b", [0.95, 0.0, *[0.5] * 5000])]
    for anchors in (rows[:-1], []):
        mined_df = mine_hard_negatives(vectors(spark, anchors), vectors(spark, rows))
        assert_same_rows(
            collect_rows(mined_df),
            expected_hard_negatives(anchors, rows, MiningConfig()),
        )
    assert mine_hard_negatives(vectors(spark, rows), vectors(spark, [])).isEmpty()


def test_score_window_bounds_are_inclusive(spark):
    rows = [
        (0, "a", [1.0]),
        (1, "a", [100.0]),
        *((n, "b", [float(n)]) for n in (79, 80, 100, 101)),
    ]
    mined_df = mine_hard_negatives(
        vectors(spark, rows[:1]), vectors(spark, rows), MiningConfig(scale=1)
    )
    assert sorted(collect_rows(mined_df)) == [
        (0, 1, 1, 100, 100, 100),
        (0, 1, 2, 80, 100, 80),
    ]


def test_builds_minimum_spanning_tree():
    points = make_clustered_vectors(40, 4, 0.3)
    (tree,) = build_spanning_forest(points)
    components, mst_weight = [{n} for n in range(40)], 0
    edges = [
        (math.dist(points[a], points[b]), a, b) for a in range(40) for b in range(a)
    ]
    for distance, a, b in sorted(edges):
        if components[a] != components[b]:
            mst_weight, merged = mst_weight + distance, components[a] | components[b]
            components = [
                merged if component <= merged else component for component in components
            ]
    assert sum(edge.distance for edge in tree[1:]) == pytest.approx(mst_weight)


def test_search_prunes_most_pairs_for_clustered_anchors():
    def quantize(points, label):
        ids = np.arange(len(points)) + 10_000 * label
        return Vectors(ids, np.full(len(points), label), np.floor(256 * points))

    anchors = quantize(make_clustered_vectors(600, 8, 0.02), 0)
    candidates = quantize(make_clustered_vectors(3000, 8, 1, 1), 1)
    scores = anchors.points @ candidates.points.T
    upper_bounds = np.quantile(scores, 0.99, axis=1).astype(np.int64)
    windows = ScoreWindows(np.arange(600), upper_bounds * 9 // 10, upper_bounds)
    search = TopKSearch(
        anchors, build_spanning_forest(anchors.points), windows, False, 3
    )
    search.add(candidates)
    top_scores = -np.sort(np.where(scores <= upper_bounds[:, None], -scores, 0))[:, :3]
    assert search.found()[2].tolist() == top_scores.ravel().tolist()
    assert 0 < search.n_scored < 0.15 * scores.size
