"""Spherical-cap filters from random product codes.

A filter is a direction, and a unit vector passes it if their inner product meets a threshold.
A code's directions are all concatenations of one short codeword per block of coordinates, so the
few filters that a vector passes can be enumerated without scanning the rest (Becker, Ducas, Gama
and Laarhoven, "New directions in nearest neighbor searching with applications to lattice sieving",
2016).
"""

import math
from typing import NamedTuple

import numpy as np

from spendline.llm.arrays import mix64

# Expected number of filters that a vector passes per code.
FILTERS_PER_CODE = 2

_MIN_DIMENSION, _MAX_DIMENSION = 48, 192
_MAX_CODEWORDS = 512
_COLLISIONS_PER_FILTER = 0.01
_TRIAL_PAIRS = 1000


class ProductCode(NamedTuple):
    """A random rotation into blocks, and a codebook per block with one codeword per column."""

    rotation: np.ndarray
    codewords: np.ndarray
    threshold: float
    salt: int

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the vector's row index and a 64-bit filter id for every filter a vector passes.

        Vectors shorter than the code's input dimension are treated as zero-padded.
        """
        n_blocks, block_size, n_codewords = self.codewords.shape
        rotation = self.rotation[: unit_vectors.shape[1]]
        rotated = _normalize(unit_vectors.astype(np.float32) @ rotation).reshape(
            -1, n_blocks, block_size
        )
        scores = np.ascontiguousarray(rotated.transpose(1, 0, 2)) @ self.codewords
        max_scores = scores.max(axis=2)
        # Prune a codeword prefix once the best scores of the remaining blocks can no longer
        # bring it up to the threshold.
        slack = max_scores.sum(axis=0) - self.threshold
        rows = np.flatnonzero(slack >= 0)
        slack = slack[rows]
        filter_ids = np.zeros(len(rows), np.int64)
        for score_gaps in max_scores[:, :, None] - scores:
            prefix, codeword = np.nonzero(score_gaps[rows] <= slack[:, None])
            rows = rows[prefix]
            filter_ids = filter_ids[prefix] * n_codewords + codeword
            slack = slack[prefix] - score_gaps[rows, codeword]
        return rows, mix64(filter_ids.view(np.uint64) + np.uint64(self.salt)).view(
            np.int64
        )


def _normalize(vectors: np.ndarray, axis: int = -1) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=axis, keepdims=True)


def _cap_threshold(dimension: int, cap_fraction: float) -> float:
    """Return the inner-product threshold of a cap covering ``cap_fraction`` of the sphere."""
    heights = np.linspace(1, -1, 20_001)
    area = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(heights[np.searchsorted(area, cap_fraction * area[-1])])


def random_code(
    dimension: int, n_vectors: int, rng: np.random.Generator
) -> ProductCode:
    """Generate a code sized so that few of ``n_vectors`` unrelated vectors collide on a filter."""
    cap_fraction = _COLLISIONS_PER_FILTER / n_vectors
    n_filters = FILTERS_PER_CODE / cap_fraction
    n_blocks = max(2, math.ceil(math.log(n_filters, _MAX_CODEWORDS)))
    block_size = math.ceil(
        np.clip(dimension, _MIN_DIMENSION, _MAX_DIMENSION) / n_blocks
    )
    code_dimension = n_blocks * block_size
    # Embed low-dimensional vectors in a larger space, and project high-dimensional ones down.
    basis = np.linalg.qr(
        rng.normal(size=(max(dimension, code_dimension), code_dimension))
    )[0]
    shape = (n_blocks, block_size, math.ceil(n_filters ** (1 / n_blocks)))
    codewords = _normalize(rng.normal(size=shape), axis=1) / math.sqrt(n_blocks)
    return ProductCode(
        basis[:dimension].astype(np.float32),
        codewords.astype(np.float32),
        _cap_threshold(code_dimension, cap_fraction),
        int(rng.integers(1 << 63)),
    )


def design_codes(
    dimension: int, n_vectors: int, cosine: float, recall: float
) -> list[ProductCode]:
    """Generate enough codes for a pair at exactly ``cosine`` to collide with probability ``recall``.

    The random rotations make the collision probability the same for any such pair, so it is
    estimated from random pairs.
    """
    rng = np.random.default_rng(dimension)
    trial_dimension = max(dimension, _MIN_DIMENSION)
    left, noise = _normalize(rng.normal(size=(2, _TRIAL_PAIRS, trial_dimension)))
    orthogonal = _normalize(noise - left * (left * noise).sum(axis=1, keepdims=True))
    right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
    trial_code = random_code(trial_dimension, n_vectors, rng)
    collisions = set(zip(*trial_code.decode(left))) & set(
        zip(*trial_code.decode(right))
    )
    collision_prob = (len({pair for pair, _ in collisions}) + 1) / (_TRIAL_PAIRS + 2)
    n_codes = math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
    return [random_code(dimension, n_vectors, rng) for _ in range(n_codes)]
