from collections import Counter

import numpy as np
import pytest

from spendline.llm import links
from spendline.llm.embeddings import cluster_embeddings
from spendline.llm.jaccard import cluster_by_jaccard
from tests.llm.corpus import (
    documents,
    edited,
    summarize_components,
    make_text_rows,
    generate_words,
)
from tests.llm.test_embeddings import l2_normalize
from tests.llm.test_jaccard import expected_jaccard_clusters
from tests.support import assert_same_rows, frame, collect_rows


@pytest.fixture
def shipped(monkeypatch):
    """Count the rows sent to tile pairs, grouped by content length."""
    counts = Counter()
    original_tile_pairs = links._tile_pairs

    def tile_pairs_spy(nodes, assignments):
        df = original_tile_pairs(nodes, assignments)
        counts.update(
            dict(collect_rows(df.selectExpr("size(content) AS n").groupBy("n").count()))
        )
        return df

    monkeypatch.setattr(links, "_tile_pairs", tile_pairs_spy)
    return counts


def test_links_dense_near_duplicate_cluster_without_tile_comparisons(spark, shipped):
    original = generate_words(1, 400)
    rows = make_text_rows(" ".join(edited(original, 1 + n % 3, n)) for n in range(1000))
    clusters = cluster_by_jaccard(documents(spark, rows + rows[:50]), tile_nodes=25)
    assert collect_rows(clusters.groupBy("component_id", "n_links").count()) == [
        (0, 1049, 1050)
    ]
    assert shipped.total() == 0


def test_two_clusters_with_varying_edit_distances_match_brute_force(spark, shipped):
    base_words = generate_words(2, 300)
    originals = [base_words, edited(base_words, 5, 999)]
    texts = [edited(originals[n % 5 == 0], n % 9, n) for n in range(350)]
    texts += [base_words[: -3 * n] for n in range(1, 40)]
    rows = make_text_rows(" ".join(words) for words in texts + texts[::7])
    clusters = cluster_by_jaccard(documents(spark, rows), tile_nodes=25)
    assert_same_rows(
        collect_rows(clusters.drop("row_key")), expected_jaccard_clusters(rows, 5, 80)
    )
    assert shipped.total() > 0


def test_shuffle_volume_scales_linearly_with_cluster_size_without_losing_links(
    spark, shipped
):
    rng = np.random.default_rng(0)
    rows = []
    expected = []
    for dimension, n_vectors in ((63, 250), (64, 1000)):
        # The first five vectors are outliers near the similarity threshold.
        noise = np.where(np.arange(n_vectors) < 5, 0.38, 0.1)[:, None]
        directions = l2_normalize(rng.normal(size=(n_vectors + 1, dimension)))
        vectors = l2_normalize(directions[0] + noise * directions[1:])
        ids = list(range(len(rows), len(rows) + n_vectors))
        components = summarize_components(
            ids, zip(*np.nonzero(np.triu(vectors @ vectors.T >= 0.93, 1)))
        )
        rows += [(vec_id, vector, 0) for vec_id, vector in zip(ids, vectors.tolist())]
        expected += [
            (vec_id, n_links, root, vec_id == root)
            for vec_id, (n_links, root) in zip(ids, components)
        ]
    df = frame(spark, "vec_id long, embedding array<double>, label int", rows)
    assert_same_rows(
        collect_rows(cluster_embeddings(df, recall=0.999999, tile_nodes=25)), expected
    )
    assert 0 < shipped[64] <= 6 * shipped[63]
