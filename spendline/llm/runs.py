"""Multi-pattern n-gram matching over a batch of texts, using 64-bit Rabin-Karp hashes."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from spendline.llm import arrays
from spendline.llm.words import span_hashes


class RunIndex(NamedTuple):
    """An n-gram index: the n-gram ``lengths``, the hashes of their prefixes of the shortest length
    (``heads``), and a map from n-gram hash to its first offset in each source (``sources``).
    """

    lengths: list[int]
    heads: np.ndarray
    sources: dict[int, dict[int, int]]

    def first_places(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple, tuple]:
        """Map each matching (text, source) pair to its first match's start offset in both."""
        if not self.lengths:
            return {}
        starts = np.arange(len(symbols) - self.lengths[0] + 1)
        prefix_hashes = span_hashes(symbols, starts, starts + self.lengths[0])
        starts = starts[arrays.index_in(prefix_hashes, self.heads) >= 0]
        ends = (starts[:, None] + self.lengths).ravel()
        starts = np.repeat(starts, len(self.lengths))
        text_ids = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = ends <= offsets[text_ids + 1]
        starts = starts[in_bounds]
        ends = ends[in_bounds]
        text_ids = text_ids[in_bounds]
        hashes = span_hashes(symbols, starts, ends)
        positions = starts - offsets[text_ids]
        matches = {}
        for text_id, position, ngram_hash in zip(
            text_ids.tolist(), positions.tolist(), hashes.tolist()
        ):
            for source_id, offset in self.sources.get(ngram_hash, {}).items():
                matches.setdefault((text_id, source_id), (position, offset))
        return matches


def index_runs(patterns: Iterable[tuple[np.ndarray, int]]) -> RunIndex:
    """Index all n-grams of each ``(symbols, n-gram length)`` source. Source ids start at 0."""
    patterns = list(patterns)
    lengths = sorted({length for _, length in patterns})
    prefix_hashes = [np.empty(0, np.uint64)]
    sources = {}
    for source_id, (symbols, length) in enumerate(patterns):
        starts = np.arange(len(symbols) - length + 1)
        prefix_hashes.append(span_hashes(symbols, starts, starts + lengths[0]))
        for offset, ngram_hash in enumerate(
            span_hashes(symbols, starts, starts + length).tolist()
        ):
            sources.setdefault(ngram_hash, {}).setdefault(source_id, offset)
    return RunIndex(lengths, np.unique(np.concatenate(prefix_hashes)), sources)
