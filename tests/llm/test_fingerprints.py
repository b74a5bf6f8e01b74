import random
import re
from itertools import combinations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from spendline.llm import fingerprints, spot_matching
from spendline.llm.fingerprints import SpotSignatureConfig, fingerprint_documents
from spendline.llm.spot_matching import cluster_fingerprints
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    summarize_components,
    make_text_rows,
    generate_words,
)
from tests.support import assert_same_rows, frame, get_physical_plan, collect_rows


def hash_words(*words):
    """Reproduce Spark's ``xxhash64``, in which each value's hash seeds the next."""
    seed = 42
    for word in words:
        seed = xxh64_intdigest(word.encode(), seed)
    return seed - (seed >> 63 << 64)


def expected_signatures(text, config=SpotSignatureConfig()):
    words = re.findall(r"[一-鿿]|[^\W_一-鿿]+", (text or "").lower())
    stop_words = {*config.anchors, *config.stop_words}
    content_words = [word for word in words if word not in stop_words]
    signatures = set()
    fallback_signatures = set()
    offset = 0
    for word in words:
        offset += word not in stop_words
        window = content_words[offset : offset + config.distance * config.chain_length]
        chain = window[config.distance - 1 :: config.distance]
        if word in config.anchors and chain:
            signatures.add(hash_words(word, *chain))
        elif word not in stop_words:
            fallback_signatures.add(hash_words(word, *chain))
    n_required = max(
        config.min_signatures, len(content_words) // config.sparsest, len(signatures)
    )
    signatures |= set(sorted(fallback_signatures)[: n_required - len(signatures)])
    return signatures or ({hash_words(text)} if (text or "").strip() else set())


def jaccard(first, second):
    return len(first & second) / len(first | second) if first | second else 1.0


@pytest.mark.parametrize(
    "spots",
    [SpotSignatureConfig(), SpotSignatureConfig(["of", "the"], ["and"], 2, 3, 1, 9)],
)
def test_signature_overlap_matches_reference_implementation(spark, spots):
    texts = [" ".join(edited(generate_words(n % 4, 120), n, n)) for n in range(16)]
    texts += [
        *EDGE_CASE_TEXTS,
        "the of THE",
        "x the",
        "The x, y!",
        "the X of y",
        "a | b | c | d",
        "$$$",
    ]
    fingerprints_df = fingerprint_documents(
        documents(spark, make_text_rows(texts)), spots
    ).orderBy("doc_id")
    actual = [row.signatures for row in fingerprints_df.collect()]
    assert all(signatures == sorted(set(signatures)) for signatures in actual)
    expected = [expected_signatures(text, spots) for text in texts]
    assert [[len(set(a) & set(b)) for a in actual] for b in actual] == [
        [len(a & b) for a in expected] for b in expected
    ]


def test_fingerprint_ignores_page_boilerplate(spark):
    article = " ".join(generate_words(1, 300)) + " closing words"
    pages = [
        f"Home | News | Login\n{article}\nImprint",
        f"{article.upper()} Shop Cart Help 2024",
    ]
    first, second = fingerprint_documents(
        documents(spark, make_text_rows(pages))
    ).collect()
    assert first.signatures == second.signatures != []


def test_jaccard_similarity_and_encoding_round_trip(spark):
    boundary_values = [-(2**63), -1, 0, 2**63 - 1]
    rows = [
        ([], [], 1.0),
        ([], [1], 0.0),
        (boundary_values, [0, 5], 0.2),
        (boundary_values, boundary_values, 1.0),
    ]
    a, b = col("a"), col("b")
    pairs_df = frame(spark, "a array<long>, b array<long>", rows)
    decoded = fingerprints.decode_signatures(fingerprints.encode_signatures(a))
    assert (
        collect_rows(pairs_df.select(decoded, b, fingerprints.jaccard_similarity(a, b)))
        == rows
    )


def expected_clusters(ids, sets, percent):
    pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    return [
        (doc_id, root)
        for doc_id, (_, root) in zip(ids, summarize_components(ids, pairs))
    ]


@pytest.mark.parametrize("percent", [60, 80])
def test_clusters_match_brute_force(spark, monkeypatch, percent):
    monkeypatch.setattr(spot_matching, "_TILE_SETS", 8)
    rng, sets = random.Random(percent), []
    for pool_id in range(30):
        # Sets sampled from one small pool overlap heavily in many different ways, so comparing
        # with a pivot resolves few of them.
        pool = range(100 * pool_id, 100 * pool_id + 6 + pool_id)
        sizes = (
            rng.randint(len(pool) * percent // 200, len(pool) * percent // 95)
            for _ in pool
        )
        sets += [set(rng.sample(pool, size)) for size in sizes]
    sets += [set(range(5000 + n, 5009 + n)) for n in range(25)]
    sets += [set(range(6000, 6040)) - {6000 + n % 40} | {7000 + n} for n in range(200)]
    sets += [set(range(8000, 8000 + n)) for n in (3, 4, 5, 16, 20, 25, 32, 54)]
    ids = rng.sample(range(len(sets)), len(sets))
    fingerprints_df = frame(
        spark, "doc_id long, signatures array<long>", zip(ids, map(sorted, sets))
    )
    clusters_df = cluster_fingerprints(fingerprints_df, percent).select(
        "doc_id", "component_id"
    )
    assert_same_rows(collect_rows(clusters_df), expected_clusters(ids, sets, percent))


def test_clusters_edge_case_documents_without_python_on_executors(spark, monkeypatch):
    plans = []
    original_init = DataFrameWriter.__init__

    def init_spy(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_spy)
    long_doc_words = generate_words(1, 60_000)
    short_text = " ".join(generate_words(2, 80))
    rows = make_text_rows(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            " ".join(long_doc_words),
            " ".join(edited(long_doc_words, 300, 1)),
        ],
        10,
    )
    rows += [
        (None, short_text),
        (7, short_text),
        (7, short_text),
        (7, "another text"),
        (None, "all alone"),
    ]
    signatures = fingerprints.spot_signatures(col("text"))
    fingerprints_df = documents(spark, rows).withColumn("signatures", signatures)
    clusters_df = cluster_fingerprints(fingerprints_df)
    assert clusters_df.dtypes[:-1] == fingerprints_df.dtypes
    ids = [row[0] for row in rows]
    sets = [expected_signatures(row[1]) for row in rows]
    expected = expected_clusters(ids, sets, 80)
    assert_same_rows(
        collect_rows(clusters_df.select("doc_id", "component_id")), expected
    )
    assert not re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", "".join(plans))
    assert cluster_fingerprints(fingerprints_df.limit(0)).isEmpty()
