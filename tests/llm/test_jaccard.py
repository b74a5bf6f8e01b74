import random
from itertools import combinations

import numpy as np
import pytest

from spendline.llm import count_tree, jaccard, postings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    fold,
    summarize_components,
    make_text_rows,
    generate_words,
    split_on_whitespace,
)
from tests.support import assert_same_rows, frame, get_physical_plan, collect_rows


def expected_jaccard_clusters(rows, width, percent):
    shingle_sets = []
    for _, text in rows:
        words = split_on_whitespace(fold(text))
        n_shingles = max(len(words) - width + 1, 1) if words else 0
        shingle_sets.append(
            {tuple(words[start : start + width]) for start in range(n_shingles)}
        )
    pairs = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    summary = summarize_components([doc_id for doc_id, _ in rows], pairs)
    return [
        (r[0], len(s), root, degree)
        for r, s, (degree, root) in zip(rows, shingle_sets, summary)
    ]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_clusters_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(postings, "_TEXT_BYTES_PER_BUCKET", 100_000)
    rng = random.Random(width)
    base_words = generate_words(1, 200)
    long_doc_words = generate_words(2, 400)
    distinct_words = [f"w{n}" for n in range(99 + width)]
    texts = [
        *(edited(base_words, n % 5, n) for n in range(90)),
        *(long_doc_words[start : start + 150] for start in range(0, 200, 5)),
        *(base_words + generate_words(n, 4 * n) for n in range(3, 20)),
        *(distinct_words[offset:] for offset in (0, 100 - percent, 101 - percent)),
        *(rng.choices("abAB", k=rng.randrange(12)) for _ in range(60)),
    ]
    rows = make_text_rows(
        [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2, first=-20
    )
    rows += [
        rows[3],
        (None, rows[4][1]),
        (None, "all alone"),
        (rows[5][0], "another text"),
    ]
    clusters_df = jaccard.cluster_by_jaccard(
        documents(spark, rows), width, percent, tile_nodes=25
    )
    assert_same_rows(
        collect_rows(clusters_df.drop("row_key")),
        expected_jaccard_clusters(rows, width, percent),
    )


def test_count_tree_filter_matches_brute_force():
    rng = np.random.default_rng(0)
    points = rng.poisson(4, (12, 16))[rng.integers(12, size=300)] + rng.poisson(
        0.4, (300, 16)
    )
    queries = points[:80]
    candidate_mask = rng.random((80, 300)) < 0.9
    overlap = np.minimum(queries[:, None], points).sum(axis=2)
    expected = candidate_mask & (
        100 * overlap >= 88 * np.maximum(queries[:, None], points).sum(axis=2)
    )
    assert 0 < expected.mean() < 0.1
    assert (
        count_tree.filter_candidate_pairs(queries, points, candidate_mask, 88)
        == expected
    ).all()


def test_deduplication_keeps_one_row_per_cluster(spark):
    a, b, c = (generate_words(seed, 200) for seed in range(3))
    expected = [
        (1, " ".join(a)),
        (4, " ".join(b)),
        (None, " ".join(c)),
        (8, None),
        (9, None),
        (6, "x"),
    ]
    duplicates = [
        (2, " ".join(a).upper()),
        (3, " ".join(edited(a, 2, 0))),
        (None, " ".join(a)),
    ]
    deduped_df = jaccard.drop_near_duplicates(
        documents(spark, expected + duplicates + expected[1:3] * 2)
    )
    assert_same_rows(collect_rows(deduped_df), collect_rows(documents(spark, expected)))


def test_hot_shingle_is_salted_and_counted_once_per_set(spark):
    sets_df = frame(spark, "n long", zip(range(300))).selectExpr(
        "struct(n AS high, n AS low) AS node", "array(-1L, n DIV 2) AS content"
    )
    anchors_df = jaccard._anchors(sets_df, 80)
    assert "_left_share" in get_physical_plan(anchors_df)
    expected = [(n, n - n % 2) for n in range(300)]
    assert_same_rows(collect_rows(anchors_df.select("node.high", "anchor")), expected)
