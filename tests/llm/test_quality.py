import math
import random
import re
import string
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from spendline.llm import kneser_ney, quality
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_text_rows, generate_words
from tests.support import frame, collect_rows


def trigrams(tokens):
    padded = [0, 0, *tokens]
    return list(zip(padded, padded[1:], padded[2:]))


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, fallback):
        self.fallback = fallback
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for tokens in texts for ngram in trigrams(tokens))
        for order in (3, 2, 1):
            self.discounts[order] = kneser_ney.discounts(Counter(counts.values()))
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def chance(self, ngram):
        backoff_prob = (
            self.chance(ngram[1:]) if len(ngram) > 1 else self.fallback(ngram[0])
        )
        next_counts = self.followers[ngram[:-1]]
        if not next_counts:
            return backoff_prob
        discount = self.discounts[len(ngram)]
        ngram_count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(count, 3)] for count in next_counts.values())
        return (
            ngram_count - discount[min(ngram_count, 3)] + backoff_mass * backoff_prob
        ) / sum(next_counts.values())


def test_computes_discounts_from_counts_of_counts():
    assert kneser_ney.discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        [0, 0.5, 1.4, 2]
    )
    assert kneser_ney.discounts({1: 9}) == pytest.approx([0, 0.5, 1, 1.5])


def test_sharded_model_matches_reference(spark):
    rng = random.Random(0)
    weights = [1 / rank for rank in range(1, 60)]
    texts = [
        rng.choices(range(1, 60), weights, k=rng.randrange(90)) for _ in range(100)
    ]
    texts += [[]] * 20 + [[1, 2, last] for last in range(1, 64)] + [[1, 2]]

    def make_blocks(n_texts):
        batches = [
            kneser_ney.pack_block(
                pa.array([{"n": n} for n in indices]),
                np.array([len(texts[n]) for n in indices]),
                np.array(sum((texts[n] for n in indices), []), int),
                np.full(sum(len(texts[n]) for n in indices), math.log(63)),
            )
            for indices in (
                range(n_texts)[start : start + 20] for start in range(0, n_texts, 20)
            )
        ]
        schema = kneser_ney.block_schema("n: long")
        return spark.createDataFrame(pa.Table.from_batches(batches), schema)

    with kneser_ney.fitted(make_blocks(70), n_shards=5) as model:
        scores = sorted(collect_rows(kneser_ney.score(make_blocks(len(texts)), model)))
        files = [Path(urlparse(path).path) for path in model.shards.inputFiles()]
    assert files and not any(path.exists() for path in files)
    assert not spark.catalog.listTables(pattern="spendline_*")
    reference = ReferenceKneserNeyModel(texts[:70], lambda token: 1 / 63)
    expected = [
        -sum(math.log(reference.chance(ngram)) for ngram in trigrams(text))
        for text in texts
    ]
    surprisals = [surprisal for *_, surprisal in scores]
    assert surprisals == pytest.approx(expected, rel=1e-6)
    assert sum(
        math.exp(surprisals[-1] - surprisal) for surprisal in surprisals[120:-1]
    ) == pytest.approx(1)


def reference_spelling_model(words):
    """Return a token probability function.

    It is an equal mixture of a Witten-Bell byte trigram model and a uniform 64-bit hash prior.
    """

    def byte_trigrams(word):
        return [(b"  " + word + b" ")[i : i + 3] for i in range(len(word) + 1)]

    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for word in words for ngram in byte_trigrams(word)):
        for start in range(3):
            counts_by_context[ngram[start:2]][ngram[2]] += 1

    def compute_probability(word):
        word_prob = 1
        for ngram in byte_trigrams(word):
            byte_prob = 1 / 256
            for counts in filter(
                None, (counts_by_context[ngram[start:2]] for start in (2, 1, 0))
            ):
                byte_prob = (counts[ngram[2]] + len(counts) * byte_prob) / (
                    counts.total() + len(counts)
                )
            word_prob *= byte_prob
        return (word_prob + 2**-64) / 2

    return compute_probability


def test_multi_pass_perplexities_and_thresholds_match_reference(spark, monkeypatch):
    monkeypatch.setattr(quality, "_TEXT_BYTES_PER_WAVE", 1000)
    monkeypatch.setattr(quality, "_TEXT_BYTES_PER_SHARD", 10_000)
    texts = [" ".join(generate_words(n, 5 + 3 * n)) + ", é." for n in range(60)]
    texts += [texts[7], "go on " * 30, "$$ ## " + texts[3].upper()]
    languages = [("aa", None)[n % 2] for n in range(len(texts))]
    train_texts = [
        text for text in texts[:30] if xxh64_intdigest(text.encode(), 42) % 8
    ]

    def split_words(text):
        return re.findall(rb"[A-Za-z0-9\x80-\xff]+|\S", text.encode())

    def tokenize(text):
        words = split_words(text)
        return [
            "loop" if i > 7 and w == words[i - 4] == words[i - 8] else w
            for i, w in enumerate(words)
        ]

    spelling_prob = reference_spelling_model(
        {word for text in train_texts for word in split_words(text)}
    )
    model = ReferenceKneserNeyModel(
        map(tokenize, train_texts),
        lambda w: 1 / 256 if w == "loop" else spelling_prob(w),
    )

    def log_perplexity(text):
        probs = [model.chance(ngram) for ngram in trigrams(tokenize(text))]
        probs += [
            spelling_prob(w)
            for w, token in zip(split_words(text), tokenize(text))
            if token == "loop"
        ]
        return -sum(map(math.log, probs)) / len(split_words(text))

    scores_by_lang = defaultdict(list)
    for text, lang in zip(texts, languages):
        scores_by_lang[lang] += (
            [] if text in train_texts else [round(log_perplexity(text), 3)]
        )
    docs = documents(spark, zip(range(len(texts)), texts, languages))
    scored = quality.score_quality(
        docs, frame(spark, "doc_id long", zip(range(30))), max_waves=2
    )
    for row, text in zip(scored.orderBy("doc_id").collect(), texts, strict=True):
        q1, median = np.quantile(scores_by_lang[row.lang], [0.25, 0.5])
        log_threshold = median + max(4 * (median - q1), math.log(1.75)) * (
            1 + 48 / len(split_words(text))
        )
        assert (row.perplexity, row.threshold) == pytest.approx(
            np.exp([log_perplexity(text), log_threshold]), 1e-4
        )
        assert row.kept == (log_perplexity(text) <= log_threshold)


def test_rejects_low_quality_text_and_classifies_edge_case_rows(spark):
    clean = [
        (n, " ".join(generate_words(n, 3 + 2 * n)), ("aa", None)[n % 2])
        for n in range(200)
    ]
    words = generate_words(999, 150)
    low_quality = [
        " | ".join(words),
        "### ".join(words),
        " ".join(words).upper(),
        "the " * 300,
    ]
    edge_cases = [
        (None, clean[50][1], "aa"),
        clean[60],
        (900, " ".join(generate_words(1000, 50_000)), "zz"),
    ]
    rows = (
        clean
        + edge_cases
        + [
            (500 + n, text, "aa")
            for n, text in enumerate(low_quality + EDGE_CASE_TEXTS)
        ]
    )
    trusted = frame(
        spark, "doc_id long", [(n % 150,) for n in range(50, 200)] + [(None,)]
    )
    scored = quality.score_quality(documents(spark, rows), trusted).collect()
    assert len(scored) == len(rows)
    rejected_ids = {row.doc_id for row in scored if not row.kept}
    assert set(range(500, 507)) <= rejected_ids <= set(range(500, 513))
    assert {row.doc_id for row in scored if row.perplexity is None} == {504, 505, 506}


def test_rejects_gibberish_but_keeps_valid_out_of_vocabulary_words(spark):
    rng = random.Random(3)

    # Synthetic gibberish: replace longer words with random letters, preserving length.
    def corrupt_word(word):
        return (
            "".join(rng.choices(string.ascii_lowercase, k=len(word)))
            if len(word) > 4
            else word
        )

    clean = [" ".join(generate_words(n, 200)) for n in range(150)]
    gibberish = [
        " ".join(map(corrupt_word, generate_words(n, 200))) for n in range(500, 510)
    ]
    rows = make_text_rows(clean + clean[:100] * 3) + make_text_rows(gibberish, 500)
    trusted = frame(spark, "doc_id long", zip(range(100)))
    scored = quality.score_quality(documents(spark, rows), trusted).collect()
    assert {row.doc_id for row in scored if not row.kept} == set(range(500, 510))


def test_large_vocabulary_is_not_truncated(spark):
    words = [
        f"w{n}" for n in random.Random(4).sample(range(100_000, 1_000_000), 81_000)
    ]
    trusted_texts = [
        " ".join(words[start : start + 1000]) for start in range(0, 80_000, 1000)
    ]
    rows = make_text_rows(
        [*trusted_texts, " ".join(words[:80_000:80]), " ".join(words[80_000:])]
    )
    trusted = frame(spark, "doc_id long", zip(range(80)))
    scored = quality.score_quality(documents(spark, rows), trusted)
    perplexity = dict(collect_rows(scored.select("doc_id", "perplexity")))
    assert perplexity[81] > 3 * perplexity[80]


def test_keeps_non_blank_documents_without_trusted_text(spark):
    docs = documents(spark, [(1, "some words", "aa"), (2, "$$$ ###", "aa")])
    assert quality.drop_low_quality(docs, frame(spark, "doc_id long", [])).count() == 2


def test_conflicting_or_missing_labels_are_not_trusted(spark):
    rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, None, 0),
        (5, 1, 0),
        (5, 0, 0),
    ]
    labels = frame(spark, "doc_id long, quality int, toxic int", rows)
    assert sorted(collect_rows(quality.trusted_ids(labels))) == [(1,), (2,)]


def test_predicts_held_out_labels(spark, sample_folder):
    labels = spark.read.parquet(f"{sample_folder}/labels.parquet")
    docs = spark.read.parquet(f"{sample_folder}/documents.parquet")
    scored = quality.score_quality(
        docs, quality.trusted_ids(labels.filter("doc_id % 2 = 0"))
    )
    held_out = scored.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        collect_rows(
            held_out.selectExpr("quality", "int(kept) AS k").groupBy("quality").avg("k")
        )
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.15
