"""Latent semantic analysis of TF-IDF passages using a distributed randomised SVD.

Each task multiplies its passages by a thin matrix and Spark sums the products, so the full passage
matrix is never collected (Halko, Martinsson and Tropp, "Finding structure with randomness", 2011).
The matrix has one column per vocabulary term, and out-of-vocabulary words are ignored. Term
frequency is binary within a passage, so a repeated word cannot dominate.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendline.llm import arrays
from spendline.llm.tables import shuffle_cleanup, small_arrow_batches
from spendline.llm.words import DROP_PUNCTUATION, split_words, word_hashes

STRIDE = 24
PASSAGE_WORDS = 2 * STRIDE

_OVERSAMPLING = 16
_COMMON_TERMS = 96
_ROW_BATCH_SIZE = 1024
_BAND_SIZE = 4096


class Passages(NamedTuple):
    """Sliding windows of ``PASSAGE_WORDS`` words with 50% overlap, covering all texts in a batch.

    ``grid`` has one row per passage with the indices of its words in ``hashes``, padded with -1.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray
    grid: np.ndarray

    def columns(
        self, term_ids: np.ndarray, selection: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return one row of distinct term ids per selected passage, padded with -1."""
        columns = np.sort(
            np.append(term_ids, np.int32(-1))[self.grid[selection]], axis=1
        )
        columns[:, 1:][columns[:, 1:] == columns[:, :-1]] = -1
        return columns


def split_passages(texts: pa.Array) -> Passages:
    """Split texts into passages, ignoring punctuation and ASCII case."""
    words = split_words(texts, DROP_PUNCTUATION, lower=True)
    passage_counts = np.where(
        words.counts > 0, np.maximum((words.counts - 1) // STRIDE, 1), 0
    )
    text_indices = arrays.lengths_to_run_ids(passage_counts)
    starts = words.offsets[text_indices] + STRIDE * arrays.concat_ranges(
        0, passage_counts
    )
    word_indices = starts[:, None] + np.arange(PASSAGE_WORDS)
    word_indices[word_indices >= words.offsets[text_indices + 1, None]] = -1
    return Passages(word_hashes(words), words.offsets, text_indices, word_indices)


class TermWeights(NamedTuple):
    """Term hashes and their passage-level IDF weights, with a trailing zero for unknown words."""

    terms: np.ndarray
    values: np.ndarray
    n_passages: int

    def terms_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to term ids. Unknown words get -1, which indexes the zero weight."""
        return arrays.index_in(hashes, self.terms)


def corpus_weights(texts: DataFrame, terms: np.ndarray) -> TermWeights:
    """Compute IDF weights from each term's exact passage frequency over the whole corpus."""

    def count_frequencies(batch: pa.RecordBatch) -> np.ndarray:
        passages = split_passages(batch["text"])
        columns = passages.columns(arrays.index_in(passages.hashes, terms))
        return np.append(
            np.bincount(columns[columns >= 0], minlength=len(terms)), len(columns)
        )

    counts = _sum_over_texts(texts.select("text"), count_frequencies, len(terms) + 1)
    n_passages = int(counts[-1])
    idf = np.append(np.log((n_passages + 2) / (counts[:-1] + 1)), 0)
    return TermWeights(terms, idf.astype(np.float32), n_passages)


class LatentSpace(NamedTuple):
    """The leading right singular vectors, with a row for each term."""

    weights: TermWeights
    basis: np.ndarray

    def project(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Project :meth:`Passages.columns` into latent space, returning unit vectors and norms."""
        idf = self.weights.values[columns]
        embeddings = np.empty((len(columns), 1, self.basis.shape[1]), np.float32)
        for start in range(0, len(columns), 16):
            rows = slice(start, start + 16)
            np.matmul(
                idf[rows, None],
                self.basis.take(columns[rows], axis=0),
                out=embeddings[rows],
            )
        return _normalize_rows(embeddings[:, 0])


def _normalize_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.maximum(np.linalg.norm(rows, axis=1), 1e-9)
    return rows / norms[:, None], norms


def fit_space(texts: DataFrame, weights: TermWeights, rank: int) -> LatentSpace:
    """Fit an SVD to the L2-normalised TF-IDF passages of ``text``, scaled by row ``weight``."""
    n_terms = len(weights.terms)
    sketch_width = min(rank + _OVERSAMPLING, n_terms)

    def multiply_by_gram(matrix: np.ndarray) -> np.ndarray:
        batch_fn = partial(
            _gram_product, LatentSpace(weights, matrix.astype(np.float32))
        )
        return _sum_over_texts(texts, batch_fn, matrix.size).reshape(matrix.shape)

    sketch = multiply_by_gram(
        np.random.default_rng(0).normal(size=(n_terms, sketch_width))
    )
    range_basis = np.linalg.qr(sketch)[0]
    _, eigenvectors = np.linalg.eigh(range_basis.T @ multiply_by_gram(range_basis))
    return LatentSpace(
        weights, (range_basis @ eigenvectors[:, ::-1][:, :rank]).astype(np.float32)
    )


def _gram_product(space: LatentSpace, batch: pa.RecordBatch) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where ``A`` is the batch's weighted passage matrix."""
    passages = split_passages(batch["text"])
    columns = passages.columns(space.weights.terms_of(passages.hashes))
    idf = space.weights.values
    norms = np.maximum(np.linalg.norm(idf[columns], axis=1), 1e-9)
    row_scales = (batch["weight"].to_numpy()[passages.owners] / norms).astype(
        np.float32
    )
    # With IDF and row scales factored out, A is binary and is dense only for common terms.
    basis = space.basis * idf[:-1, None]
    in_vocab = columns >= 0
    passage_ids = arrays.lengths_to_run_ids(in_vocab.sum(axis=1))
    term_ids = columns[in_vocab]
    common_terms = np.argsort(
        -np.bincount(term_ids, minlength=len(basis)), kind="stable"
    )[:_COMMON_TERMS]
    dense_cols = np.full(len(basis), -1)
    dense_cols[common_terms] = np.arange(len(common_terms))
    dense_cols = dense_cols[term_ids]
    dense = np.zeros((len(columns), len(common_terms) + 1), np.float32)
    dense[passage_ids, dense_cols] = 1
    dense = dense[:, :-1]
    passage_ids = passage_ids[dense_cols < 0]
    term_ids = term_ids[dense_cols < 0]

    embeddings = _sum_by_group(passage_ids, len(columns), basis, term_ids)
    embeddings += dense @ basis[common_terms]
    embeddings *= row_scales[:, None] ** 2
    product = _sum_by_group(term_ids, len(basis), embeddings, passage_ids)
    product[common_terms] = dense.T @ embeddings
    return (product * idf[:-1, None]).ravel()


def _sum_by_group(
    group_ids: np.ndarray, n_groups: int, matrix: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Sum the selected matrix rows by group, batching groups of equal size."""
    row_indices = row_indices[
        np.argsort(group_ids.astype(np.min_scalar_type(n_groups)), kind="stable")
    ]
    sizes = np.bincount(group_ids, minlength=n_groups)
    starts = arrays.lengths_to_offsets(sizes)
    sums = np.zeros((n_groups, matrix.shape[1]), np.float32)
    for size in np.unique(sizes[sizes > 0]):
        groups, ones = np.flatnonzero(sizes == size), np.ones(size, np.float32)
        group_rows, step = (
            row_indices[starts[groups, None] + np.arange(size)],
            _ROW_BATCH_SIZE // size + 1,
        )
        for chunk in (
            slice(start, start + step) for start in range(0, len(groups), step)
        ):
            sums[groups[chunk]] = ones @ matrix.take(group_rows[chunk], axis=0)
    return sums


def _sum_over_texts(
    texts: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], length: int
) -> np.ndarray:
    """Sum a fixed-length vector over all batches: within partitions, then across them by band."""

    def bands_to_batches(bands: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for start, values in bands.items():
            yield pa.record_batch({"start": [start], "values": [values]})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length)
        for batch in arrays.slice_text_batches(batches):
            total += batch_fn(batch)
        bands = {
            start: total[start : start + _BAND_SIZE]
            for start in range(0, length, _BAND_SIZE)
        }
        return bands_to_batches(
            {start: values for start, values in bands.items() if values.any()}
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bands: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["values"]):
                bands[start] = bands.get(start, 0) + values.values.to_numpy()
        return bands_to_batches(bands)

    schema = "start long, values array<double>"
    partial_sums = texts.mapInArrow(sum_partition, schema).repartition("start")
    with shuffle_cleanup(texts.sparkSession), small_arrow_batches(texts.sparkSession):
        band_sums = partial_sums.mapInArrow(merge_partial_sums, schema).toArrow()
    total = np.zeros(length)
    indices = arrays.concat_ranges(
        band_sums["start"].to_numpy(), arrays.list_lengths(band_sums["values"])
    )
    total[indices] = arrays.list_values(band_sums["values"])
    return total
