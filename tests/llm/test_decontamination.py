import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spendline.llm import coverage, decontamination, latent
from spendline.llm.decontamination import MatchCriteria, IndexConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    make_text_rows,
    generate_words,
)
from tests.support import assert_same_rows, frame, collect_rows

SHORT_LISTS = st.lists(st.integers(0, 4), max_size=25)


def embed_in_filler_text(seed, words):
    return " ".join(
        [
            *generate_words(seed, 7 * seed % 300),
            *words,
            *generate_words(seed + 5000, seed % 40),
        ]
    )


def make_benchmark_df(spark, items):
    return frame(spark, "item_id long, text string", enumerate(map(" ".join, items)))


@given(SHORT_LISTS, SHORT_LISTS)
def test_bit_parallel_lcs_matches_dynamic_programming(first, second):
    row = [0] * (len(second) + 1)
    for a in first:
        prev_row = row[:]
        for j, b in enumerate(second, 1):
            row[j] = prev_row[j - 1] + 1 if a == b else max(prev_row[j], row[j - 1])
    assert decontamination.lcs_length(first, second) == row[-1]


def test_randomised_svd_approximates_exact_svd(spark):
    texts = [" ".join(edited(generate_words(n % 6, 40), 4, n)) for n in range(120)]
    texts_df = frame(
        spark, "text string, weight double", [(text, 1.0) for text in texts]
    ).repartition(3)
    passages = latent.split_passages(pa.array(texts))
    weights = latent.corpus_weights(texts_df, np.unique(passages.hashes))
    terms = weights.terms_of(passages.hashes)
    identity = latent.LatentSpace(weights, np.eye(len(weights.terms), dtype=np.float32))
    matrix = identity.project(passages.columns(terms))[0]
    doc_freqs = [
        sum(word in text.split() for text in texts) for word in texts[0].split()
    ]
    assert weights.n_passages == 120
    assert weights.values[terms[:40]] == pytest.approx(
        np.log(122 / (np.array(doc_freqs) + 1))
    )
    captured_energy = (
        (matrix @ latent.fit_space(texts_df, weights, 6).basis) ** 2
    ).sum()
    assert captured_energy == pytest.approx(
        (np.linalg.svd(matrix)[1][:6] ** 2).sum(), rel=0.02
    )


@pytest.mark.parametrize(
    "sizes",
    [IndexConfig(), IndexConfig(group_bytes=60_000)],
    ids=["whole", "in groups"],
)
def test_detects_quotations_and_paraphrases_without_false_positives(spark, sizes):
    items = [generate_words(10_000 + n, 12 + n % 70) for n in range(400)]
    quoted = [
        embed_in_filler_text(n, [word.upper() + "," for word in items[n]])
        for n in range(100)
    ]
    paraphrased = [
        embed_in_filler_text(n, edited(items[n], len(items[n]) // 6, n))
        for n in range(100, 300)
    ]
    clean = [
        embed_in_filler_text(n, items[n][:4] + sorted(items[n + 1])[::3])
        for n in range(300, 399)
    ]
    docs_df = documents(
        spark, make_text_rows(quoted + paraphrased + clean + EDGE_CASE_TEXTS)
    )
    matches_df = decontamination.benchmark_matches(
        docs_df, make_benchmark_df(spark, items), sizes=sizes
    )
    actual = set(collect_rows(matches_df.select("doc_id", "item_id")))
    assert {(n, n) for n in range(100)} <= actual <= {(n, n) for n in range(300)}
    assert len(actual) >= 296


def test_loose_paraphrase_is_dropped_only_when_answer_is_present(spark):
    question = [f"word{n}" for n in range(30)]
    rotated = question[12:] + question[:12]
    rotated[9] = "other"
    benchmark_df = frame(
        spark,
        "item_id long, text string, answer string",
        [(1, " ".join(question), "forty two")],
    )
    docs_df = documents(
        spark,
        [
            (1, embed_in_filler_text(9, [*rotated, "forty", "two"])),
            (2, embed_in_filler_text(9, rotated)),
        ],
    )
    assert collect_rows(
        decontamination.drop_contaminated(docs_df, benchmark_df).select("doc_id")
    ) == [(2,)]


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    item = generate_words(1, 30)
    long_item = generate_words(2, 900)
    items = [(1, " ".join(item))] * 2 + [
        (None, " ".join(long_item)),
        *make_text_rows(EDGE_CASE_TEXTS[:5], 5),
    ]
    contaminated = [
        (None, " ".join(item)),
        *[(1, " ".join(generate_words(3, 60_000) + item))] * 2,
    ]
    items += [(None, " ".join(generate_words(4, 20)))]
    contaminated += [
        (2, embed_in_filler_text(8, long_item[400:460])),
        (3, embed_in_filler_text(9, long_item[:30] + generate_words(4, 20))),
    ]
    clean = [(1, "same id"), *make_text_rows(EDGE_CASE_TEXTS, 10)]
    flags_df = decontamination.flag_contaminated(
        documents(spark, contaminated + clean),
        frame(spark, "item_id long, text string", items),
    )
    expected = [(doc_id, True, 1 + (doc_id == 3), 0) for doc_id, _ in contaminated]
    expected += [
        (doc_id, False, 0, int(text in EDGE_CASE_TEXTS[3:5])) for doc_id, text in clean
    ]
    assert_same_rows(collect_rows(flags_df.drop("lcs_share")), expected)


def test_matches_sixteen_word_excerpts_but_not_fifteen(spark):
    items = [generate_words(20_000 + n, 50 + n) for n in range(60)]
    excerpts = [
        embed_in_filler_text(n, item[n // 2 :][:16]) for n, item in enumerate(items)
    ]
    short_excerpts = [
        embed_in_filler_text(n, ["before", *item[n // 2 :][:15], "after"])
        for n, item in enumerate(items)
    ]
    halves = [" ".join(items[0][:8]), " ".join(items[0][8:16])]
    docs_df = documents(
        spark, make_text_rows(excerpts + short_excerpts + halves), partitions=1
    )
    matches_df = decontamination.benchmark_matches(
        docs_df, make_benchmark_df(spark, items)
    )
    assert sorted(collect_rows(matches_df.select("doc_id", "item_id"))) == [
        (n, n) for n in range(60)
    ]


def test_detects_items_padded_with_repeated_word(spark):
    items = [[f"word{n}x{i}" for i in range(5 + n)] for n in range(24)]

    # Synthetic text: an item padded on both sides with a single repeated word.
    def pad_with(word, n, words):
        return " ".join([word] * (100 + n) + words + [word] * 100)

    contaminated = [(n, pad_with(f"spam{n}", n, item)) for n, item in enumerate(items)]
    contaminated += [
        (100 + n, pad_with(item[2], n, item)) for n, item in enumerate(items)
    ]
    for n in range(5, 15):
        near_duplicate = edited(items[n], 1, n)
        contaminated += [(200 + n, pad_with(f"spam{n}", n, near_duplicate))]
        contaminated += [(300 + n, pad_with(items[n][2], n, near_duplicate))]
    clean = make_text_rows([pad_with(item[2], 0, []) for item in items], 400)
    clean += make_text_rows([" ".join(generate_words(n, 300)) for n in range(50)], 500)
    docs_df = documents(spark, contaminated + clean)
    matches_df = decontamination.benchmark_matches(
        docs_df, make_benchmark_df(spark, items)
    )
    expected = [(doc_id, doc_id % 100) for doc_id, _ in contaminated]
    assert_same_rows(collect_rows(matches_df.select("doc_id", "item_id")), expected)


def test_detects_short_items_by_exact_match(spark):
    # The questions and answers are synthetic.
    answer = "A small grey bird that nests under bridges"
    chinese = "这座小城里最古老的桥叫什么名字"
    mixed = "甲有 3 个苹果乙有 4 个苹果一共几个"
    items = [
        (1, "Define zorple.", answer),
        (2, chinese, None),
        (3, mixed, "7"),
        (4, "Why?", "No"),
    ]
    benchmark_df = frame(spark, "item_id long, text string, answer string", items)
    contaminated = [
        (1, embed_in_filler_text(3, ["DEFINE zorple!\nAnswer:", answer])),
        (2, f"请问{chinese}呢"),
    ]
    contaminated += [(3, f"题目是{mixed}呢"), (13, embed_in_filler_text(4, [mixed]))]
    clean = [
        "Define zorple.",
        answer,
        f"redefine zorple {answer}",
        chinese[:-1],
        "Why? No",
        None,
    ]
    clean += [f"Define zorple {'and so on ' * 9} {answer}"]
    docs_df = documents(spark, contaminated + make_text_rows(clean, 20))
    matches_df = decontamination.benchmark_matches(
        docs_df, benchmark_df, sizes=IndexConfig(group_terms=12)
    )
    strong_df = matches_df.filter("NOT weak").select("doc_id", "item_id")
    weak_df = matches_df.filter("weak").select("doc_id", "item_id", "answer_share")
    assert sorted(collect_rows(strong_df)) == [(1, 1), (2, 2), (3, 3), (13, 3)]
    assert sorted(collect_rows(weak_df)) == [(20, 1, 0.0), (24, 4, 1.0), (26, 1, 1.0)]
    strict_df = decontamination.drop_contaminated(
        docs_df, benchmark_df, MatchCriteria(min_bytes=0)
    )
    assert sorted(row.doc_id for row in strict_df.collect()) == [21, 22, 23, 25]


def weighted_containment(item_words, text_words, weight_fn):
    return sum(weight_fn(word) for word in item_words if word in text_words) / sum(
        map(weight_fn, item_words)
    )


def test_coverage_bound_keeps_all_windows_meeting_threshold(monkeypatch):
    monkeypatch.setattr(coverage, "_HITS_AT_ONCE", 500)
    rng = random.Random(1)
    weights = np.append(np.linspace(1, 9, 60), 0)
    items = [rng.choices(range(60), k=rng.randint(1, 12)) for _ in range(40)]
    texts = [rng.choices(range(-1, 60), k=rng.randrange(150)) for _ in range(25)]
    passages = latent.split_passages(pa.array(["w " * len(text) for text in texts]))
    bound = coverage.build_coverage_bound(
        [(np.array(i), len(i) * 3 // 2) for i in items], weights, 0.6
    )
    candidate_pairs = set(zip(*bound.reachable(passages, np.array(sum(texts, [])))))
    required_pairs = {
        (passage, item_id)
        for item_id, item in enumerate(items)
        for text, offset in zip(texts, passages.offsets)
        for start in range(len(text))
        if weighted_containment(
            item, text[start : start + len(item) * 3 // 2], weights.item
        )
        >= 0.6
        for passage in np.flatnonzero((passages.grid == offset + start).any(axis=1))
    }
    assert len(required_pairs) > 100 and required_pairs <= candidate_pairs
    assert len(candidate_pairs) < 0.7 * len(items) * len(passages.grid)


def expected_contamination(texts, items):
    """Find matches by brute force, comparing every window of every text with every item."""
    passages = [
        set(t[i : i + 48]) for t in texts for i in range(0, max(len(t) - 24, 1), 24)
    ]
    doc_freqs = Counter(word for passage in passages for word in passage)

    def idf(word):
        return math.log((len(passages) + 2) / (doc_freqs[word] + 1))

    def is_match(suffix, item):
        window_size = len(item) * 3 // 2
        answer = item[3 * len(item) // 4 :]
        if weighted_containment(item, set(suffix[:window_size]), idf) < 0.6:
            return False
        lcs_ratio = decontamination.lcs_length(item, suffix[:window_size]) / len(item)
        has_answer = (
            weighted_containment(answer, suffix[: window_size + len(answer)], idf)
            >= 0.5
        )
        return lcs_ratio >= (0.45 if has_answer else 0.8)

    return {
        (doc_id, item_id)
        for doc_id, (text, word_set) in enumerate(zip(texts, map(set, texts)))
        for item_id, item in enumerate(items)
        if weighted_containment(item, word_set, idf) >= 0.6
        and any(is_match(text[start:], item) for start in range(len(text)))
    }


def test_paraphrase_recall_on_large_benchmark(spark):
    items = [generate_words(30_000 + n, 10 + n % 60) for n in range(3000)]
    paraphrased = [
        edited(item, len(item) * (20 + n % 20) // 100, n)
        for n, item in enumerate(items)
    ]
    texts = [
        embed_in_filler_text(n, words) for n, words in enumerate(paraphrased[:150])
    ]
    docs_df = documents(spark, make_text_rows(texts))
    matches_df = decontamination.benchmark_matches(
        docs_df, make_benchmark_df(spark, items)
    )
    cosine_matches = set(
        collect_rows(
            matches_df.filter("cosine IS NOT NULL").select("doc_id", "item_id")
        )
    )
    expected = expected_contamination([text.split() for text in texts], items)
    assert len(expected) > 120 and cosine_matches <= expected
    assert len(cosine_matches) >= 0.95 * len(expected)


def test_latent_space_is_fitted_on_all_texts_of_large_corpus(spark, fitted_texts):
    item = generate_words(1, 30)
    texts = [" ".join(generate_words(n, 100) * 60) for n in range(100, 200)] + [
        embed_in_filler_text(2, item)
    ]
    docs_df = documents(spark, make_text_rows(texts))
    matches_df = decontamination.benchmark_matches(
        docs_df, make_benchmark_df(spark, [item])
    )
    assert fitted_texts == [len(texts) + 1]
    assert collect_rows(matches_df.filter("cosine IS NOT NULL").select("doc_id")) == [
        (100,)
    ]
