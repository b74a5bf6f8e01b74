import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from spendline.llm import byte_network, language, queries
from tests.llm.corpus import documents, make_text_rows, generate_words
from tests.support import assert_same_rows, collect_rows

ACCENT_TRANSLATION = str.maketrans("aeiou", "äéyöü")


def make_plain_text(seed, n_words=60):
    return " ".join(generate_words(seed, n_words))


def make_accented_text(seed, n_words=60):
    return make_plain_text(seed, n_words).translate(ACCENT_TRANSLATION)


def random_network(rng):
    return byte_network.Network(
        *(rng.normal(0, 0.3, shape) for shape in [(4, 256, 5), 5, (5, 3), 3])
    )


def convolve(network, windows):
    one_hot = np.lib.stride_tricks.sliding_window_view(np.eye(256)[windows], 4, axis=1)
    return network.classify(
        np.einsum("wpbt,tbf->wpf", one_hot, network.kernels).max(axis=1)
    )[1]


def test_predictor_matches_reference_convolution():
    rng = np.random.default_rng(0)
    network = random_network(rng)
    windows = rng.integers(256, size=(9, byte_network.WINDOW_BYTES))
    actual = byte_network.Predictor(network)(windows.astype(np.uint8))
    assert actual == pytest.approx(convolve(network, windows), abs=1e-5)


def test_prediction_matches_weighted_average_of_windows(spark):
    network = random_network(np.random.default_rng(2))
    languages = ["aa", "bb", "cc"]
    window_size = byte_network.WINDOW_BYTES
    stride = byte_network.POSITIONS
    texts = [
        make_accented_text(n, 1 + 9 * n).title() + " 123" * n for n in range(12)
    ] + ["x" * stride]
    docs = documents(spark, make_text_rows(texts))
    predictions = language.identify_languages(
        docs, language.LanguageModel(languages, network)
    )
    for row, text in zip(predictions.orderBy("doc_id").collect(), texts, strict=True):
        data = [byte_network.PAD_BYTE, *text.encode().lower()]
        padded = data + [byte_network.PAD_BYTE] * window_size
        windows = np.array(
            [
                padded[start : start + window_size]
                for start in range(0, len(data), stride)
            ]
        )
        letter_counts = [
            sum(byte > 127 or chr(byte).isalpha() for byte in w[:stride])
            for w in windows
        ]
        probs = np.average(convolve(network, windows), axis=0, weights=letter_counts)
        assert row.lang_pred == languages[probs.argmax()]
        assert row.score == pytest.approx(probs.max(), 1e-4)


def test_ties_resolve_to_first_language(spark):
    zero_network = byte_network.Network(
        *(0 * param for param in random_network(np.random.default_rng(0)))
    )
    model = language.LanguageModel(["aa", "bb", "cc"], zero_network)
    predictions = language.identify_languages(
        documents(spark, [(1, "some words")]), model
    )
    assert collect_rows(predictions) == [(1, "aa", pytest.approx(1 / 3))]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = random_network(rng)
    direction = random_network(rng)
    windows = rng.integers(256, size=(6, byte_network.WINDOW_BYTES))
    labels = np.arange(6) % 3

    def loss(step):
        perturbed = byte_network.Network(
            *(param + step * delta for param, delta in zip(network, direction))
        )
        return -np.log(convolve(perturbed, windows)[np.arange(6), labels]).mean()

    gradients = byte_network.compute_gradients(network, windows, labels)
    directional_derivative = sum(
        (gradient * delta).sum() for gradient, delta in zip(gradients, direction)
    )
    assert directional_derivative == pytest.approx(
        (loss(1e-7) - loss(-1e-7)) / 2e-7, rel=1e-4
    )


def test_classifies_full_text_and_returns_undetermined_without_letters(spark):
    labelled = [(n, make_plain_text(n), "pl") for n in range(30)] + [
        (n, make_accented_text(n), "ac") for n in range(5)
    ]
    labelled += [(1, None, "xx"), (2, "123", "yy"), (3, make_accented_text(9), None)]
    model = language.fit_language_model(
        documents(spark, labelled), max_windows=80, steps=150
    )
    assert model.languages == ["ac", "pl"]
    texts = [
        make_plain_text(50).upper(),
        make_accented_text(51, 6),
        f"{make_plain_text(52, 2000)} {make_accented_text(53, 20_000)}",
    ]
    rows = make_text_rows([*texts, None, "", " 12 😀  …"]) + [
        (None, texts[0]),
        (0, texts[0]),
    ]
    actual = collect_rows(language.identify_languages(documents(spark, rows), model))
    expected = ["pl", "ac", "ac", "und", "und", "und", "pl", "pl"]
    assert_same_rows(
        [row[:2] for row in actual], zip((row[0] for row in rows), expected)
    )
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1 for _, lang, score in actual
    )


def test_returns_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "some words", None)])
    predictions = language.identify_languages(docs, language.fit_language_model(docs))
    assert collect_rows(predictions) == [(1, "und", 0.0)]


def test_predicts_held_out_documents_without_label_leakage(
    spark, sample_folder, tmp_path
):
    docs = spark.read.parquet(f"{sample_folder}/documents.parquet")
    true_labels = dict(collect_rows(docs.select("doc_id", "lang")))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_lang = when(col("doc_id").isin(held_out_ids), "leak").otherwise(col("lang"))
    docs.withColumn("lang", masked_lang).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = [
        row
        for row in queries.language_id(spark, str(tmp_path)).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in predictions} == held_out_ids
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in predictions
    ) >= 0.98 * len(predictions)
