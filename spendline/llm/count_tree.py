"""Exact Jaccard similarity join of two tiles of sets, using an R-tree over their count vectors.

Tokens are hashed into groups, and each set is represented by its vector of token counts per group.
The intersection size of two sets is at most the sum of their element-wise minima (Zhang et al., "A
transformation-based framework for KNN set similarity search", 2020).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spendline.llm import arrays

_LEAF_POINTS = 16
_FAN_OUT = 4
_TOKENS_PER_GROUP = 4
_MIN_GROUPS, _MAX_GROUPS = 16, 1024


class Box(NamedTuple):
    """An R-tree node: the bounding box of its points and the child nodes that partition them."""

    low: np.ndarray
    high: np.ndarray
    members: np.ndarray
    children: list


def build_tree(points: np.ndarray, members: np.ndarray) -> Box:
    """Bulk-load an R-tree over ``members`` top-down, splitting each box along its longest axis."""
    low = points[members].min(axis=0)
    high = points[members].max(axis=0)
    if len(members) <= _LEAF_POINTS:
        return Box(low, high, members, [])
    sorted_members = members[np.argsort(points[members, np.argmax(high - low)])]
    parts = np.array_split(
        sorted_members, min(_FAN_OUT, -(-len(members) // _LEAF_POINTS))
    )
    return Box(low, high, members, [build_tree(points, part) for part in parts])


def _may_reach_threshold(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray, percent: int
) -> np.ndarray:
    max_overlap = np.minimum(queries, high).sum(axis=-1)
    min_union = np.maximum(queries, low).sum(axis=-1)
    return 100 * max_overlap >= percent * min_union


def filter_candidate_pairs(
    queries: np.ndarray, points: np.ndarray, wanted: np.ndarray, percent: int
) -> np.ndarray:
    """Return a mask of the ``wanted`` pairs whose Jaccard upper bound is at least ``percent``."""
    candidates = np.zeros_like(wanted)
    root = build_tree(points, np.flatnonzero(wanted.any(axis=0)))
    stack = [(root, np.flatnonzero(wanted.any(axis=1)))]
    while stack:
        box, query_ids = stack.pop()
        query_ids = query_ids[
            _may_reach_threshold(queries[query_ids], box.low, box.high, percent)
        ]
        if len(query_ids) and box.children:
            stack.extend((child, query_ids) for child in box.children)
        elif len(query_ids):
            rows, columns = np.nonzero(wanted[np.ix_(query_ids, box.members)])
            rows = query_ids[rows]
            columns = box.members[columns]
            counts = points[columns]
            candidates[rows, columns] = _may_reach_threshold(
                queries[rows], counts, counts, percent
            )
    return candidates


def count_vectors(tokens: np.ndarray, sizes: np.ndarray, n_groups: int) -> np.ndarray:
    """Count the tokens per hash group for each consecutive set of hashed tokens."""
    flat_indices = arrays.lengths_to_run_ids(sizes) * n_groups + tokens % n_groups
    counts = np.bincount(flat_indices, minlength=len(sizes) * n_groups)
    return counts.astype(np.int32).reshape(-1, n_groups)


def similar_pairs(
    percent: int, left: pa.ChunkedArray, right: pa.ChunkedArray, wanted: np.ndarray
) -> np.ndarray:
    """Return a mask of the ``wanted`` pairs whose Jaccard similarity is at least ``percent``."""
    left_tokens = arrays.list_values(left)
    right_tokens = arrays.list_values(right)
    left_sizes = arrays.list_lengths(left)
    right_sizes = arrays.list_lengths(right)
    n_groups = int(
        np.clip(np.median(right_sizes) / _TOKENS_PER_GROUP, _MIN_GROUPS, _MAX_GROUPS)
    )
    pairs = filter_candidate_pairs(
        count_vectors(left_tokens, left_sizes, n_groups),
        count_vectors(right_tokens, right_sizes, n_groups),
        wanted,
        percent,
    )
    vocabulary, codes = arrays.factorize(np.concatenate([left_tokens, right_tokens]))
    left_offsets = arrays.lengths_to_offsets(left_sizes)
    right_offsets = arrays.lengths_to_offsets(right_sizes) + len(left_tokens)
    in_left_set = np.zeros(len(vocabulary), bool)
    for row in np.flatnonzero(pairs.any(axis=1)):
        left_set = codes[left_offsets[row] : left_offsets[row + 1]]
        columns = np.flatnonzero(pairs[row])
        sizes = right_sizes[columns]
        in_left_set[left_set] = True
        hits = in_left_set.take(
            codes.take(arrays.concat_ranges(right_offsets[columns], sizes))
        )
        in_left_set[left_set] = False
        overlap = np.add.reduceat(
            hits, arrays.lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        pairs[row, columns] = 100 * overlap >= percent * (
            len(left_set) + sizes - overlap
        )
    return pairs
