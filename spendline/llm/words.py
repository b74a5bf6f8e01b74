"""Vectorized word splitting and hashing for text batches, without a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spendline.llm.arrays import mix64, lengths_to_offsets, concat_ranges, run_sums

# Byte classes: word separator, part of a word, or standalone word.
_GAP, _PART, _ALONE = 0, 1, 2


def _byte_roles(punctuation: int) -> bytes:
    def classify(byte: bytes) -> int:
        if byte.isspace():
            return _GAP
        return _PART if byte.isalnum() or not byte.isascii() else punctuation

    return bytes(classify(bytes([code])) for code in range(256))


SPLIT_ON_WHITESPACE = _byte_roles(punctuation=_PART)
DROP_PUNCTUATION = _byte_roles(punctuation=_GAP)
ISOLATE_PUNCTUATION = _byte_roles(punctuation=_ALONE)

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words of a batch, as byte ranges of ``data``. Text i starts at word ``offsets[i]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def split_words(texts: pa.Array, class_table: bytes, lower: bool = False) -> Words:
    """Split each text into words; null text has none. ``lower`` lowercases ASCII letters."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    # The padding lets any word be read eight bytes at a time.
    data = b" ".join([b"", *encoded, b" " * 8])
    text_starts = (
        lengths_to_offsets(np.array([len(text) + 1 for text in encoded], np.int64)) + 1
    )
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    in_word = byte_classes != _GAP
    is_boundary = (byte_classes[1:] != _PART) | (byte_classes[:-1] != _PART)
    starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
    ends = np.flatnonzero(is_boundary & in_word[:-1]) + 1
    offsets = np.searchsorted(starts, text_starts)
    return Words(data.lower() if lower else data, starts, ends, offsets, text_starts)


def word_hashes(words: Words) -> np.ndarray:
    """Compute an unsigned 64-bit hash over all bytes of each word."""
    uint64_view = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=(1,))

    def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(ends - starts, 8)]
        )

    lengths = words.ends - words.starts
    hashes = hash_chunks(words.starts, words.ends) + lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_tail_chunks)
    chunk_indices = concat_ranges(1, n_tail_chunks)
    tail_hashes = mix64(
        hash_chunks(
            words.starts[word_indices] + 8 * chunk_indices, words.ends[word_indices]
        )
        + chunk_indices.view(np.uint64)
    )
    hashes[long_words] += run_sums(tail_hashes, lengths_to_offsets(n_tail_chunks))
    return mix64(hashes)


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute each span's Rabin-Karp hash: a polynomial in its word hashes, modulo 2 ** 64.

    The rolling hash uses prefix sums, so each span takes constant time regardless of length.
    """
    powers = np.cumprod(np.full(len(hashes) + 1, _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(hashes * inverse_powers)]
    )
    return (prefix_sums[ends] - prefix_sums[starts]) * powers[ends]
