import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spendline.llm import cap_filters
from spendline.llm.embeddings import cluster_embeddings
from tests.llm.corpus import summarize_components
from tests.support import assert_same_rows, frame, collect_rows


def run_embedding_classes(spark, rows, element_type="float", **options):
    df = frame(
        spark, f"vec_id long, embedding array<{element_type}>, label int", rows
    ).repartition(3)
    conflicting_cols = dict.fromkeys(
        ["id", "node", "content", "kept", "n_links"], lit("own")
    )
    return collect_rows(cluster_embeddings(df.withColumns(conflicting_cols), **options))


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_matches_brute_force_on_clusters_near_threshold(spark):
    rng = np.random.default_rng(0)
    cluster_ids = np.minimum(rng.integers(60, size=500), 40)
    vectors = rng.normal(size=(41, 64))[cluster_ids] + rng.normal(0, 0.26, (500, 64))
    vectors = np.concatenate([vectors, vectors[:40]]).astype(np.float32).astype(float)
    labels = rng.integers(2, size=540)
    ids = rng.permutation(540).tolist()
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    summary = summarize_components(ids, zip(*np.nonzero(np.triu(adjacency, 1))))
    rows = zip(ids, vectors.tolist(), labels.tolist())
    assert_same_rows(
        run_embedding_classes(spark, rows, recall=0.999999, tile_nodes=30),
        [
            (vec_id, degree, root, vec_id == root)
            for vec_id, (degree, root) in zip(ids, summary)
        ],
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    singletons += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    singletons += [(23, [1.0, 0.0, 0.0], 1), (24, [-1.0, 0.0], 1)]
    linked = [(31, [1.0, 0.0], 1)] * 2 + [
        (30, [1e300, 1e299], 1),
        (None, [1e-300, 0.0], 1),
    ]
    expected = [(row[0], 0, row[0], True) for row in singletons]
    expected += [(row[0], 3, 30, row[0] == 30) for row in linked]
    assert_same_rows(
        run_embedding_classes(spark, singletons + linked, "double"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert run_embedding_classes(spark, []) == []


def test_cosine_threshold_is_inclusive(spark):
    # The second vector's L2 norm is exactly 100, and the third's is slightly larger.
    vectors = [[1.0, 0, 0, 0, 0], [93.0, 35, 10, 5, 1], [93.0, -35, -10, -5, -1.01]]
    actual = run_embedding_classes(
        spark, [(n, vector, 1) for n, vector in enumerate(vectors)], recall=0.999999
    )
    assert sorted(actual) == [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)]


def test_list_decoding_returns_all_filters_meeting_threshold():
    rng = np.random.default_rng(1)
    code = cap_filters.random_code(64, 2000, rng)
    vectors = rng.normal(size=(20, 64))
    n_blocks, block_size, _ = code.codewords.shape
    rows, filter_ids = code.decode(vectors)
    assert n_blocks == 3 and len(set(zip(rows, filter_ids))) == len(rows) > 0
    for row, blocks in enumerate(
        l2_normalize(vectors @ code.rotation).reshape(-1, n_blocks, block_size)
    ):
        scores = sum(
            np.ix_(
                *(block @ codebook for block, codebook in zip(blocks, code.codewords))
            )
        )
        assert (scores >= code.threshold).sum() == (rows == row).sum()


@pytest.mark.parametrize("dimension", [3, 64, 384])
@pytest.mark.parametrize("n_vectors", [100, 10_000_000])
def test_recall_at_threshold_holds_across_sizes(dimension, n_vectors):
    first, other = l2_normalize(
        np.random.default_rng(5).normal(size=(2, 300, dimension))
    )
    orthogonal = l2_normalize(
        other - first * (first * other).sum(axis=1, keepdims=True)
    )
    second = 0.93 * first + math.sqrt(1 - 0.93**2) * orthogonal
    matched_pairs = {
        pair
        for code in cap_filters.design_codes(dimension, n_vectors, 0.93, 0.999)
        for pair, _ in set(zip(*code.decode(first))) & set(zip(*code.decode(second)))
    }
    assert len(matched_pairs) >= 0.98 * 300
