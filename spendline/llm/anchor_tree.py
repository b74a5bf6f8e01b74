"""Exact inner-product search for a batch of anchors, pruned using spanning trees of the anchors.

By the Cauchy-Schwarz inequality, the scores of a candidate ``c`` at two anchors differ by at most
the distance between the anchors times ``|c|``. When traversing a minimum spanning tree, each anchor
therefore derives score bounds for every candidate from its parent. Only candidates whose bounds
overlap one of the anchor's windows are scored, which tightens their bounds to the exact score.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from spendline.llm import arrays

_TREE_ANCHORS = 256
# Edges are padded by this fraction of the largest anchor norm to absorb rounding error.
_ROUNDING_TOLERANCE = 1e-9


class Vectors(NamedTuple):
    """Labelled vectors with integer components, stored as doubles."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray


class ScoreWindows(NamedTuple):
    """Inclusive score ranges. ``anchors`` holds each window's anchor index, in ascending order."""

    anchors: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class Edge(NamedTuple):
    """An edge from an anchor to its parent. Roots attach to the origin, where all scores are 0."""

    anchor: int
    parent: int | None
    distance: float


def build_spanning_forest(points: np.ndarray) -> list[list[Edge]]:
    """Build minimum spanning trees covering all points, with parents ordered before children."""
    return [
        _spanning_tree(points, group)
        for group in _partition_points(points, np.arange(len(points)))
    ]


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - point, axis=1)


def _partition_points(points: np.ndarray, indices: np.ndarray) -> Iterator[np.ndarray]:
    """Yield clusters of bounded size by recursively bisecting between two distant pivots."""
    if len(indices) > _TREE_ANCHORS:
        subset = points[indices]
        pivot_a = subset[np.argmax(_distances(subset, subset[0]))]
        pivot_b = subset[np.argmax(_distances(subset, pivot_a))]
        for half in np.array_split(
            indices[np.argsort(subset @ (pivot_b - pivot_a))], 2
        ):
            yield from _partition_points(points, half)
    elif len(indices):
        yield indices


def _spanning_tree(points: np.ndarray, indices: np.ndarray) -> list[Edge]:
    """Build a minimum spanning tree over the points at ``indices`` using Prim's algorithm."""
    subset = points[indices]
    anchors = indices.tolist()
    norms = np.linalg.norm(subset, axis=1)
    padding = _ROUNDING_TOLERANCE * norms.max()
    edges = [Edge(anchors[0], None, norms[0] + padding)]
    unvisited = np.arange(1, len(subset))
    min_distances = _distances(subset, subset[0])
    nearest = np.zeros(len(subset), int)
    while len(unvisited):
        node = unvisited[np.argmin(min_distances[unvisited])]
        edges.append(
            Edge(anchors[node], anchors[nearest[node]], min_distances[node] + padding)
        )
        unvisited = unvisited[unvisited != node]
        new_distances = _distances(subset, subset[node])
        nearest[new_distances < min_distances] = node
        min_distances = np.minimum(min_distances, new_distances)
    return edges


class TopKSearch:
    """Track the top ``n_best`` candidates per window across any number of candidate blocks.

    A candidate is eligible for an anchor if their ids differ and their labels match or differ as
    specified by ``same_label``. Candidates are ranked by descending score, then ascending id. Once
    a window is full, its lower bound is raised to its lowest retained score, so later blocks are
    pruned more aggressively.
    """

    def __init__(
        self,
        anchors: Vectors,
        trees: list[list[Edge]],
        windows: ScoreWindows,
        same_label: bool,
        n_best: int,
    ):
        self.n_scored = 0
        self._anchors, self._trees = anchors, trees
        self._same_label = same_label
        self._n_best = n_best
        self._longest = np.linalg.norm(anchors.points, axis=1).max(initial=0)
        self._offsets = np.searchsorted(
            windows.anchors, np.arange(len(anchors.ids) + 1)
        )
        self._lows = windows.lows.copy()
        self._highs = windows.highs
        self._n_found = np.zeros(len(windows.lows), np.int64)
        self._scores, self._ids = np.zeros((2, len(windows.lows), n_best), np.int64)

    def add(self, block: Vectors) -> None:
        """Search a block of candidates along every tree and update the top-k results."""
        norms = np.linalg.norm(block.points, axis=1)
        dtype = _exact_dtype(self._longest * norms.max(initial=0))
        block = block._replace(points=block.points.astype(dtype))
        for tree in self._trees:
            bounds = {None: (0.0, 0.0)}
            for anchor, parent, distance in tree:
                slack = distance * norms
                bounds[anchor] = bounds[parent][0] - slack, bounds[parent][1] + slack
                self._rescore(anchor, block, *bounds[anchor])

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window indices, ids and scores of the current top-k candidates."""
        is_filled = np.arange(self._n_best) < self._n_found[:, None]
        return (
            arrays.lengths_to_run_ids(self._n_found),
            self._ids[is_filled],
            self._scores[is_filled],
        )

    def _rescore(
        self, anchor: int, block: Vectors, lower: np.ndarray, upper: np.ndarray
    ) -> None:
        windows = np.arange(self._offsets[anchor], self._offsets[anchor + 1])
        lows = self._lows[windows, None]
        highs = self._highs[windows, None]
        overlaps = ((upper >= lows) & (lower <= highs)).any(axis=0)
        overlaps &= (block.labels == self._anchors.labels[anchor]) == self._same_label
        candidates = np.flatnonzero(overlaps & (block.ids != self._anchors.ids[anchor]))
        point = self._anchors.points[anchor].astype(block.points.dtype)
        scores = (block.points.take(candidates, axis=0) @ point).astype(np.int64)
        lower[candidates] = upper[candidates] = scores
        self.n_scored += len(candidates)
        for window, in_window in zip(windows, (scores >= lows) & (scores <= highs)):
            if in_window.any():
                self._keep_best(
                    window, block.ids[candidates[in_window]], scores[in_window]
                )

    def _keep_best(self, window: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids = np.append(ids, self._ids[window, : self._n_found[window]])
        scores = np.append(scores, self._scores[window, : self._n_found[window]])
        order = np.lexsort((ids, -scores))
        best = order[arrays.run_offsets(ids[order], scores[order])[:-1]][: self._n_best]
        self._n_found[window] = len(best)
        self._ids[window, : len(best)], self._scores[window, : len(best)] = (
            ids[best],
            scores[best],
        )
        if len(best) == self._n_best:
            self._lows[window] = scores[best[-1]]


def _exact_dtype(max_score: float) -> type:
    """Return the fastest dtype that represents all sums up to ``max_score`` exactly."""
    if max_score < 2**23:
        return np.float32
    return np.float64 if max_score < 2**52 else np.int64
