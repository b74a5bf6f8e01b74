"""Score document quality by perplexity under a language model trained on trusted text.

The model is implemented in :mod:`spendline.llm.kneser_ney`. All words and punctuation are tokens.
Out-of-vocabulary words are scored by :mod:`spendline.llm.spelling`, so rare topics get a small
penalty and gibberish a large one.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    lit,
    octet_length,
    percentile,
    pmod,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from spendline.llm import arrays, kneser_ney
from spendline.llm.kneser_ney import block_schema, pack_block
from spendline.llm.spelling import SpellingModel, fit_spelling, concat_distinct_words
from spendline.llm.tables import with_join_hint, row_key, exclude_rows
from spendline.llm.words import ISOLATE_PUNCTUATION, split_words, word_hashes

# A token is a word hash, the start token or the loop token, which costs the same as one byte.
_LOOP_TOKEN = 1
_LOOP_TOKEN_COST = math.log(256)
_HASH_COST = math.log(2**64)

_TOKENS_PER_BLOCK = 1_000_000
_TEXT_BYTES_PER_SHARD = 10 << 20
_TEXT_BYTES_PER_WAVE = 64 << 20
_HOLDOUT_MODULUS = 8
_DOCUMENT_SCHEMA = "doc_id: long, lang: string, row_key: long, text_key: long, trained: boolean, loop_cost: double"


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of documents labelled as good and never labelled as bad or toxic."""
    return (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
        .filter("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
    )


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    outlier_factor: float = 4.0,
    min_ratio: float = 1.75,
    prior_tokens: int = 48,
    max_waves: int = 8,
) -> DataFrame:
    """Score every document with a model trained on those whose ``doc_id`` is in ``trusted``.

    Returns, for each row, ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, the applicable
    ``threshold``, ``kept`` (perplexity at or below the threshold) and ``row_key``.

    Each language's threshold is derived from the log perplexity quantiles of its documents whose
    text is not in the training set, including a holdout of one eighth of the trusted documents. It
    is the median plus ``outlier_factor`` times the distance from the lower quartile to the median,
    and at least ``min_ratio`` times the median perplexity, so nothing is dropped from a clean
    corpus. Short documents provide less evidence, so each document is evaluated as if
    ``prior_tokens`` tokens of median perplexity were appended to it.

    Null or blank text has no perplexity and is not kept. A null ``lang`` is treated as a separate
    language. A language with no documents to calibrate on has no threshold and keeps everything, as
    does a corpus without trusted text. Duplicate rows are counted separately, and null ids are
    never trusted. Texts are never split, so each must fit in a task's memory. Other columns are
    ignored, and empty input gives an empty result.

    The model lookup requests are larger than the text itself, so the corpus is scored in up to
    ``max_waves`` scans, with only one scan's requests on disk at a time. This does not affect the
    result.
    """
    scores = _compute_surprisals(docs, trusted, max_waves)
    log_perplexity = try_divide(col("surprisal") + col("loop_cost"), "n_tokens")
    # The model memorizes its training texts, so they and their duplicates would bias the quantiles.
    training_keys = with_join_hint(
        scores.filter("trained").select("text_key").distinct()
    )
    # Round so that the exact quantiles are computed over a histogram of bounded size.
    quantiles = (
        scores.filter("n_tokens > 0")
        .join(training_keys, "text_key", "left_anti")
        .groupBy(
            col("lang").alias("language"), F.round(log_perplexity, 3).alias("level")
        )
        .count()
        .groupBy("language")
        .agg(
            percentile("level", 0.25, col("count")).alias("quartile"),
            percentile("level", 0.5, col("count")).alias("median"),
        )
    )
    margin = greatest(
        outlier_factor * (col("median") - col("quartile")), lit(math.log(min_ratio))
    )
    log_threshold = col("median") + margin * (
        1 + try_divide(lit(prior_tokens), col("n_tokens"))
    )
    same_language = col("lang").eqNullSafe(col("language"))
    return scores.join(with_join_hint(quantiles), same_language, "left").select(
        "doc_id",
        "lang",
        "n_tokens",
        exp(log_perplexity).alias("perplexity"),
        exp(log_threshold).alias("threshold"),
        coalesce(log_perplexity <= log_threshold, col("n_tokens") > 0).alias("kept"),
        "row_key",
    )


def drop_low_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return the documents that :func:`score_quality` keeps, with all their columns."""
    return exclude_rows(docs, score_quality(docs, trusted).filter("NOT kept"))


def encode_tokens(
    texts: pa.Array, spelling: SpellingModel | None
) -> tuple[np.ndarray, ...]:
    """Return the concatenated tokens, their costs, and each text's length and loop cost.

    A short-context model gives repetitive text low perplexity. To penalize it, a token that also
    occurs four and eight positions back is replaced by the loop token, which is rare in prose, and
    its spelling cost is added to the text's loop cost. Text used only for training needs no costs,
    so ``spelling`` may be None.
    """
    words = split_words(texts, ISOLATE_PUNCTUATION)
    tokens = word_hashes(words)
    costs = np.zeros(len(tokens))
    if spelling:
        codes = arrays.factorize(tokens)[1]
        # Mix equally with a uniform hash model so one random key cannot dominate a document's score.
        spelling_costs = spelling.surprisals(concat_distinct_words(words, codes))
        costs = (math.log(2) - np.logaddexp(-spelling_costs, -_HASH_COST))[codes]
    is_loop = (tokens == np.roll(tokens, 4)) & (tokens == np.roll(tokens, 8))
    is_loop &= arrays.concat_ranges(0, words.counts) >= 8
    loop_costs = arrays.run_sums(costs * is_loop, words.offsets)
    tokens[is_loop], costs[is_loop] = _LOOP_TOKEN, _LOOP_TOKEN_COST
    return tokens, costs, words.counts, loop_costs


def _compute_surprisals(
    docs: DataFrame, trusted: DataFrame, max_waves: int
) -> DataFrame:
    trusted_flags = with_join_hint(
        trusted.select("doc_id", lit(True).alias("trusted")).distinct()
    )
    held_out = pmod(xxhash64("text"), lit(_HOLDOUT_MODULUS)) == 0
    texts = (
        docs.select("doc_id", "lang", "text")
        .join(trusted_flags, "doc_id", "left")
        .select(
            col("doc_id").cast("long").alias("doc_id"),
            col("lang").cast("string").alias("lang"),
            row_key().alias("row_key"),
            xxhash64("text").alias("text_key"),
            (col("trusted").isNotNull() & ~held_out).alias("trained"),
            "text",
        )
    )
    size = octet_length("text")
    training_texts = texts.filter("trained")
    size_aggs = (
        zeroifnull(F.sum(column)) for column in (size, when(col("trained"), size))
    )
    n_bytes, n_training_bytes = texts.agg(*size_aggs).first()
    n_waves = max(min(math.ceil(n_bytes / _TEXT_BYTES_PER_WAVE), max_waves), 1)
    # Each task holds one shard's counts plus one wave's lookup requests for that shard.
    n_shards = max(n_training_bytes, n_bytes // n_waves) // _TEXT_BYTES_PER_SHARD + 1

    def encode_blocks(df: DataFrame, spelling: SpellingModel | None) -> DataFrame:
        return df.mapInArrow(
            partial(_encode_token_blocks, spelling), block_schema(_DOCUMENT_SCHEMA)
        )

    spelling = fit_spelling(training_texts)
    wave_id = pmod("row_key", lit(n_waves))
    with kneser_ney.fitted(encode_blocks(training_texts, None), n_shards) as model:
        waves = (
            encode_blocks(texts.filter(wave_id == i), spelling) for i in range(n_waves)
        )
        return reduce(
            DataFrame.union, (kneser_ney.score(wave, model) for wave in waves)
        )


def _encode_token_blocks(
    spelling: SpellingModel | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_block(chunks: list[tuple]) -> pa.RecordBatch:
        fields, *columns = zip(*chunks)
        tokens, costs, lengths = map(np.concatenate, columns)
        return pack_block(pa.concat_arrays(fields), lengths, tokens, costs)

    chunks, n_tokens = [], 0
    for batch in arrays.slice_text_batches(batches):
        tokens, costs, lengths, loop_costs = encode_tokens(batch["text"], spelling)
        fields = batch.drop_columns("text").append_column(
            "loop_cost", pa.array(loop_costs)
        )
        chunks.append(
            (fields.to_struct_array(), tokens, costs.astype(np.float32), lengths)
        )
        n_tokens += len(tokens) + len(batch)
        if n_tokens >= _TOKENS_PER_BLOCK:
            yield build_block(chunks)
            chunks, n_tokens = [], 0
    if chunks:
        yield build_block(chunks)
