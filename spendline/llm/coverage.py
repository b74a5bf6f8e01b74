"""An exact upper bound on the weighted coverage of a benchmark item by any span of text.

An item's most frequent words are assumed to always be present. The rest are stored in an inverted
index, and their weight within a span is computed from prefix sums. The cost therefore scales with
the number of rare words shared by the text and the benchmark, not with the number of items.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from spendline.llm import arrays
from spendline.llm.latent import PASSAGE_WORDS, Passages

_HITS_AT_ONCE = 1 << 20
_ROUNDING_TOLERANCE = 1e-5


class CoverageBound(NamedTuple):
    """An index of (item, rare term, the term's fraction of the item's weight) entries.

    For each item, ``spans`` holds the span length and ``needed`` the minimum weight fraction that
    a span must cover with rare terms.
    """

    items: np.ndarray
    terms: np.ndarray
    shares: np.ndarray
    spans: np.ndarray
    needed: np.ndarray

    def reachable(
        self, passages: Passages, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (passage, item) pairs where an overlapping span may meet the coverage threshold.

        ``terms`` holds the term id of each word in the passages' texts, or -1 if it is out of
        vocabulary.
        """
        in_vocab = np.flatnonzero(terms >= 0)
        positions = (
            np.sort(terms[in_vocab].astype(np.int64) << 32 | in_vocab) & 0xFFFFFFFF
        )
        term_freqs = np.bincount(terms[in_vocab], minlength=self.terms.max() + 1)
        offsets = arrays.lengths_to_offsets(term_freqs)[self.terms]
        counts = term_freqs[self.terms]
        # Process items in chunks with roughly equal hit counts to bound memory use.
        starts = arrays.run_offsets(self.items)
        splits = starts[
            arrays.run_offsets(
                arrays.lengths_to_offsets(counts)[starts[:-1]] // _HITS_AT_ONCE
            )
        ]
        pairs = []
        for chunk in map(slice, splits, splits[1:]):
            entries = chunk.start + arrays.lengths_to_run_ids(counts[chunk])
            hits = (
                self.items[entries] << 32
                | positions[arrays.concat_ranges(offsets[chunk], counts[chunk])]
            )
            order = np.argsort(hits, kind="stable")
            candidates = self._rich_starts(hits[order], self.shares[entries[order]])
            pairs.append(
                self._passages_near(
                    candidates >> 32, candidates & 0xFFFFFFFF, passages.grid[:, 0]
                )
            )
        return tuple(map(np.concatenate, zip(*pairs)))

    def _rich_starts(self, hits: np.ndarray, hit_weights: np.ndarray) -> np.ndarray:
        """Filter hits, sorted by item and position, to those starting a span with enough weight."""
        items = hits >> 32
        prefix_sums = np.append(0, np.cumsum(hit_weights))
        coverage = (
            prefix_sums[np.searchsorted(hits, hits + self.spans[items])]
            - prefix_sums[:-1]
        )
        return hits[coverage >= self.needed[items] - _ROUNDING_TOLERANCE]

    def _passages_near(
        self, items: np.ndarray, places: np.ndarray, passage_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        start = np.searchsorted(
            passage_starts, places - self.spans[items] - PASSAGE_WORDS, "right"
        )
        end = np.searchsorted(passage_starts, places + self.spans[items])
        # Clip each range at the start of the same item's next range to avoid duplicate pairs.
        end[:-1] = np.where(
            items[1:] == items[:-1], np.minimum(end[:-1], start[1:]), end[:-1]
        )
        return arrays.concat_ranges(start, end - start), np.repeat(items, end - start)


def build_coverage_bound(
    items: Sequence[tuple[np.ndarray, int]], weights: np.ndarray, coverage: float
) -> CoverageBound:
    """Build the bound for a ``coverage`` threshold from each item's (terms, span length)."""
    entries, thresholds = [], []
    for item_idx, (words, _) in enumerate(items):
        terms, counts = np.unique(words, return_counts=True)
        weight_order = np.argsort(weights[terms], kind="stable")
        terms = terms[weight_order]
        counts = counts[weight_order]
        fractions = counts * weights[terms] / (counts @ weights[terms])
        is_rare = np.cumsum(fractions) > coverage / 2
        entries.append(
            (np.full(is_rare.sum(), item_idx), terms[is_rare], fractions[is_rare])
        )
        thresholds.append(coverage - fractions[~is_rare].sum())
    span_lengths = np.array([span_len for _, span_len in items])
    return CoverageBound(
        *map(np.concatenate, zip(*entries)), span_lengths, np.array(thresholds)
    )
