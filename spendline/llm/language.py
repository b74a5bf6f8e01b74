"""Language identification with the byte network of :mod:`spendline.llm.byte_network`."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, octet_length, when

from spendline.llm import arrays, byte_network
from spendline.llm.byte_network import PAD_BYTE, POSITIONS, WINDOW_BYTES
from spendline.llm.tables import with_join_hint

UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    """A trained network and its class labels. ``network`` is None if ``languages`` is empty."""

    languages: list[str]
    network: byte_network.Network | None


def fit_language_model(
    labelled_docs: DataFrame,
    max_windows: int = 50_000,
    filters_per_width: int = 16,
    steps: int = 800,
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, sampling at most ``max_windows`` windows.

    Windows are sampled by hash from all parts of all texts and roughly balanced across languages,
    so the model is independent of row order. Rows with a null ``lang`` or no letters are ignored,
    and windows are deduplicated.
    """
    texts = labelled_docs.select("lang", "text").filter(
        col("lang").isNotNull() & _has_letter()
    )
    n_windows = F.sum(ceil((octet_length("text") + 1) / POSITIONS)).alias("n_windows")
    window_counts = with_join_hint(texts.groupBy("lang").agg(n_windows))
    sample_rate = max_windows / max(window_counts.count(), 1) / col("n_windows")
    sample = (
        texts.join(window_counts, "lang")
        .select("lang", "text", sample_rate.alias("rate"))
        .mapInArrow(_sample_windows, "lang string, window binary, lot double")
        .distinct()
        .orderBy("lot", "lang", "window")
        .limit(max_windows)
        .toArrow()
    )
    if not len(sample):
        return LanguageModel([], None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows = np.frombuffer(b"".join(sample["window"].to_pylist()), np.uint8)
    network = byte_network.train(
        windows.reshape(len(labels), -1), labels, filters_per_width, steps
    )
    return LanguageModel(languages.tolist(), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred`` and ``score``.

    Class probabilities are averaged over all windows, weighted by letter byte count, and the score
    is the highest average. Ties go to the language that sorts first. Null texts and texts with no
    letters get ``und`` with score 0, as do all texts if the model has no languages. Rows with null
    or duplicate ids are processed normally. Texts are never truncated, so each must fit in a
    task's memory. Other columns are ignored, and empty input returns no rows.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    if not model.languages:
        default_cols = {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        return docs.select(doc_id).withColumns(default_cols)
    return docs.select(
        doc_id, when(_has_letter(), col("text")).alias("text")
    ).mapInArrow(
        partial(_predict, model), "doc_id long, lang_pred string, score double"
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _extract_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return byte windows covering the texts, with each one's text index and letter byte count."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    byte_lengths = np.array([len(text) for text in encoded], np.int64)
    padded = bytes([PAD_BYTE] * WINDOW_BYTES).join([b"", *encoded, b""]).lower()
    window_counts = np.where(byte_lengths > 0, byte_lengths // POSITIONS + 1, 0)
    text_indices = arrays.lengths_to_run_ids(window_counts)
    # Start each text with one padding byte so that its first word looks like any other.
    text_starts = (
        arrays.lengths_to_offsets(byte_lengths + WINDOW_BYTES) + WINDOW_BYTES - 1
    )
    views = np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(padded, np.uint8), WINDOW_BYTES
    )
    windows = views[
        text_starts[text_indices] + POSITIONS * arrays.concat_ranges(0, window_counts)
    ]
    prefix = windows[:, :POSITIONS]
    return (
        windows,
        text_indices,
        (((prefix >= ord("a")) & (prefix <= ord("z"))) | (prefix >= 128)).sum(axis=1),
    )


def _sample_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hash_multipliers = (
        arrays.mix64(np.arange(1, POSITIONS // 8 + 1, dtype=np.uint64)) | 1
    )
    for batch in arrays.slice_text_batches(batches):
        windows, text_indices, letter_counts = _extract_windows(batch["text"])
        hashes = arrays.mix64(
            windows[:, :POSITIONS].copy().view(np.uint64) @ hash_multipliers
        )
        sample_keys = hashes / 2.0**64 / batch["rate"].to_numpy()[text_indices]
        sampled = np.flatnonzero((sample_keys < 1) & (letter_counts > 0))
        yield pa.record_batch(
            {
                "lang": batch["lang"].take(text_indices[sampled]),
                "window": pa.array(
                    [window.tobytes() for window in windows[sampled]], pa.binary()
                ),
                "lot": sample_keys[sampled],
            }
        )


def _predict(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    predictor = byte_network.Predictor(model.network)
    labels = pa.array([*model.languages, UNDETERMINED])
    for batch in arrays.slice_text_batches(batches):
        windows, text_indices, letter_counts = _extract_windows(batch["text"])
        class_scores = np.zeros((len(batch), len(model.languages)))
        np.add.at(
            class_scores, text_indices, predictor(windows) * letter_counts[:, None]
        )
        totals = class_scores.sum(axis=1)
        predictions = np.where(
            totals > 0, class_scores.argmax(axis=1), len(model.languages)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(predictions),
                "score": class_scores.max(axis=1) / np.where(totals > 0, totals, 1),
            }
        )
