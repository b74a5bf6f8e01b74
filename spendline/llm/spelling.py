"""Word surprisal under a byte trigram model trained on the trusted corpus's distinct words.

N-gram orders are interpolated with Witten-Bell smoothing down to a uniform byte distribution, so
every word has a finite surprisal. Model size is bounded by the 256 byte values, regardless of
vocabulary size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendline.llm import arrays
from spendline.llm.tables import shuffle_cleanup, small_arrow_batches
from spendline.llm.words import ISOLATE_PUNCTUATION, Words, split_words, word_hashes

# Words never contain a space, so it serves as both start padding and end-of-word marker.
_WORD_BOUNDARY = ord(" ")


class SpellingModel(NamedTuple):
    """Byte trigrams and their counts over the trusted corpus's distinct words."""

    trigrams: np.ndarray
    counts: np.ndarray

    def surprisals(self, word_bytes: np.ndarray) -> np.ndarray:
        """Return the surprisal in nats of each word from :func:`concat_distinct_words`, including
        its end-of-word marker."""
        query_trigrams, codes = arrays.factorize(_trigrams(word_bytes))
        probs = np.full(len(query_trigrams), 1 / 256)
        for mask in (0xFF, 0xFFFF, 0xFFFFFF):
            ngrams, ngram_codes = arrays.factorize(self.trigrams & mask)
            counts = np.bincount(ngram_codes, self.counts, len(ngrams) + 1)
            contexts, context_codes = arrays.factorize(ngrams >> 8)
            context_indices = arrays.index_in((query_trigrams & mask) >> 8, contexts)
            totals = np.bincount(context_codes, counts[:-1], len(contexts) + 1)[
                context_indices
            ]
            n_types = np.append(np.bincount(context_codes), 1)[context_indices]
            query_counts = counts[arrays.index_in(query_trigrams & mask, ngrams)]
            probs = (query_counts + n_types * probs) / (totals + n_types)
        return arrays.run_sums(-np.log(probs)[codes], _word_offsets(word_bytes))


def concat_distinct_words(words: Words, codes: np.ndarray) -> np.ndarray:
    """Concatenate the bytes of the distinct words in code order, each followed by a space."""
    word_indices = np.empty(codes.max(initial=-1) + 1, np.int64)
    word_indices[codes] = np.arange(len(codes))
    starts = words.starts[word_indices]
    lengths = words.ends[word_indices] - starts + 1
    word_bytes = np.frombuffer(words.data, np.uint8)[
        arrays.concat_ranges(starts, lengths)
    ]
    word_bytes[np.cumsum(lengths) - 1] = _WORD_BOUNDARY
    return word_bytes


def fit_spelling(texts: DataFrame) -> SpellingModel:
    """Fit the model on the distinct words in ``text``, since unseen words resemble rare ones."""
    trigram_counts = (
        texts.select("text")
        .mapInArrow(_distinct_words, "word binary")
        .distinct()
        .mapInArrow(_count_trigrams, "trigram int, count long")
        .groupBy("trigram")
        .agg(F.sum("count").alias("count"))
    )
    with shuffle_cleanup(texts.sparkSession), small_arrow_batches(texts.sparkSession):
        trigram_counts = trigram_counts.toArrow()
    return SpellingModel(
        trigram_counts["trigram"].to_numpy(), trigram_counts["count"].to_numpy()
    )


def _word_offsets(word_bytes: np.ndarray) -> np.ndarray:
    return np.append(0, np.flatnonzero(word_bytes == _WORD_BOUNDARY) + 1)


def _trigrams(word_bytes: np.ndarray) -> np.ndarray:
    last = word_bytes.astype(np.int32)
    middle = np.roll(last, 1)
    first = np.where(middle == _WORD_BOUNDARY, _WORD_BOUNDARY, np.roll(last, 2))
    return first << 16 | middle << 8 | last


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches):
        words = split_words(batch["text"], ISOLATE_PUNCTUATION)
        word_bytes = concat_distinct_words(
            words, arrays.factorize(word_hashes(words))[1]
        )
        yield pa.record_batch(
            {"word": pa.array(word_bytes.tobytes().split(), pa.binary())}
        )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_bytes = np.frombuffer(
            b" ".join([*batch["word"].to_pylist(), b""]), np.uint8
        )
        trigrams, counts = np.unique(_trigrams(word_bytes), return_counts=True)
        yield pa.record_batch({"trigram": trigrams, "count": counts})
