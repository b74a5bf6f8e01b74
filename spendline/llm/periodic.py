"""Detect and collapse periodic runs: repeated word sequences, as in spam or looping model output.

Each text is scanned once, word by word, using sparse dynamic programming over the diagonals of its
self-comparison matrix. Each diagonal is a *lag* and counts the consecutive words that equal the
word that many positions back. A word that matches at an active lag increments it, its other
previous occurrences may activate new lags, and a lag that ends with a long enough match is
immediately emitted as a run.

Two exact pruning rules limit the active lags and keep the cost near ``n log n``, even when all
words are identical:

- A lag is activated only after matching a full period, and not inside a run of a shorter period.
- A run stays eligible long enough that large lags need not be checked at every word. A word's
  lookback distance scales with the largest power of two that divides its position.
"""

import re
from array import array
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator
from functools import partial
from itertools import compress, count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spendline.llm import arrays

_WORD_AFTER_SPACE = re.compile(rb"\s*\S+")
_RUNS = "array<struct<start: long, length: long, period: long>>"


class PeriodicRun(NamedTuple):
    """A run of ``length`` words starting at word index ``start``, with minimal ``period``."""

    start: int
    length: int
    period: int


def collapse_runs(
    docs: DataFrame, min_length: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Collapse every run of at least ``min_length`` words and at least ``min_repeats`` periods.

    Words are split on ASCII whitespace and compared exactly. Runs are maximal: neither adjacent
    word continues the period. Runs may overlap or be nested. Returns, for each row, ``doc_id``,
    ``n_words``, ``runs`` sorted by start and period, and ``kept_text``: the text with every word
    after a run's first period removed, along with its leading whitespace.

    Null text has no words and stays null; text without runs is unchanged. Null or duplicate ids get
    no special handling, other columns are ignored, and empty input gives an empty result. No
    shuffle is needed. Texts are never split, so each must fit in a task's memory.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be at least 3")
    texts = docs.select("doc_id", col("text").cast("binary").alias("text"))
    id_type = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(
        partial(_collapse_batches, min_length, min_repeats),
        f"doc_id {id_type}, n_words long, runs {_RUNS}, kept_text binary",
    ).withColumn("kept_text", col("kept_text").cast("string"))


def find_runs(
    words: Iterable[Hashable], min_length: int, min_repeats: int
) -> Iterator[PeriodicRun]:
    """Yield the periodic runs in a stream of words, each as soon as it ends."""
    word_ids = defaultdict(count().__next__)
    occurrences = defaultdict(list)
    history, active_lags = array("I"), {}

    def emit_runs(lags: Iterable[int], end: int) -> Iterator[PeriodicRun]:
        for lag in lags:
            length = active_lags[lag] + lag
            if length >= max(min_length, min_repeats * lag):
                yield PeriodicRun(end - length, length, lag)

    for position, word_id in enumerate(map(word_ids.__getitem__, words)):
        if active_lags:
            extended_lags = {
                lag: n + 1 for lag, n in active_lags.items() if history[-lag] == word_id
            }
            if len(extended_lags) < len(active_lags):
                yield from emit_runs(active_lags.keys() - extended_lags, position)
            active_lags = extended_lags
        history.append(word_id)
        prev_positions = occurrences[word_id]
        if prev_positions:
            # A run's lag can be activated at (min_repeats - 2) * lag + 1 consecutive positions.
            max_lag = 2 * ((position & -position) - 1) // (min_repeats - 2)
            if position - prev_positions[-1] <= max_lag:
                _activate_lags(history, prev_positions, max_lag, active_lags)
        prev_positions.append(position)
    yield from emit_runs(active_lags, len(history))


def _activate_lags(
    history: array, prev_positions: list[int], max_lag: int, active_lags: dict[int, int]
) -> None:
    """Activate lags to the last word's previous occurrences that match a full, minimal period."""
    end, longest_match = len(history), 0
    max_lag = min(max_lag, end // 2)
    with memoryview(history) as words:
        for position in reversed(prev_positions):
            lag = end - 1 - position
            if lag > max_lag:
                return
            if (
                lag not in active_lags
                # If a shorter lag has matched this far, this one could only repeat that period.
                and lag > longest_match
                and words[end - lag] == words[end - 2 * lag]
                and words[end - lag :] == words[end - 2 * lag : end - lag]
            ):
                start = end - lag
                while start > lag and words[start - 1] == words[start - 1 - lag]:
                    start -= 1
                active_lags[lag] = end - start
            longest_match = max(longest_match, active_lags.get(lag, 0))


def _remove_repetitions(text: bytes, runs: list[PeriodicRun]) -> bytes:
    stripped = text.rstrip()
    words = _WORD_AFTER_SPACE.findall(stripped)
    keep_mask = bytearray([True]) * len(words)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = bytes(length - period)
    return b"".join(compress(words, keep_mask)) + text[len(stripped) :]


def _collapse_batches(
    min_length: int, min_repeats: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def collapse_text(
        text: bytes | None,
    ) -> tuple[int, list[PeriodicRun], bytes | None]:
        words = (text or b"").split()
        unsorted_runs = find_runs(words, min_length, min_repeats)
        runs = sorted(unsorted_runs, key=lambda run: (run.start, run.period))
        return len(words), runs, _remove_repetitions(text, runs) if runs else text

    run_type = pa.struct(dict.fromkeys(PeriodicRun._fields, pa.int64()))
    for batch in arrays.slice_text_batches(batches):
        n_words, runs, kept_texts = zip(*map(collapse_text, batch["text"].to_pylist()))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": pa.array(n_words, pa.int64()),
                "runs": pa.array(runs, pa.list_(run_type)),
                "kept_text": pa.array(kept_texts, batch["text"].type),
            }
        )
