"""Near-duplicate detection for embeddings.

Each vector is list-decoded to its spherical-cap filters. The filter ids serve as join keys for
generating candidate pairs, which are then verified by cosine similarity.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from spendline.llm import arrays, links
from spendline.llm.balls import Metric
from spendline.llm.filter_join import filter_anchors
from spendline.llm.tables import stored

# Exceeds the rounding error of a double-precision cosine similarity.
_ROUNDING_TOLERANCE = 1e-12


def cluster_embeddings(
    embeddings: DataFrame,
    cosine: float = 0.93,
    recall: float = 0.999,
    tile_nodes: int = 768,
) -> DataFrame:
    """Cluster vectors by linking same-``label`` pairs whose similarity is at least ``cosine``.

    Cosine similarity is computed in double precision, and pairs below the threshold are never
    linked. A pair at exactly ``cosine`` is found with probability ``recall``, and closer pairs with
    higher probability. For each input row, returns ``vec_id``, ``n_links`` (the number of other
    rows linked directly), ``component_id`` (the smallest id in its connected component) and
    ``kept``.

    A row has no links if its label is null, or its ``embedding`` is null, empty, all zeros or
    contains a null or non-finite value. Vectors of different dimensions are never linked. Duplicate
    rows are treated like any other duplicate vectors. A row with a null id is linked as usual, but
    never provides the ``component_id`` and is not kept. ``tile_nodes`` only affects task size.
    Other columns are ignored, and empty input gives an empty result.
    """
    if not (0 < cosine <= 1 and 0 < recall < 1):
        raise ValueError("cosine must lie in (0, 1] and recall in (0, 1)")
    vectors = embeddings.select(
        col("vec_id").cast("long").alias("id"),
        _node_key(col("label"), col("embedding")).alias("node"),
        xxhash64("label", size("embedding")).alias("family"),
        col("embedding").alias("content"),
    )
    rows = stored(vectors.select("id", "node"))
    copy_counts = stored(links.count_copies(rows))
    nodes = stored(
        vectors.filter(col("node").isNotNull())
        .groupBy("node", "family", "content")
        .agg(count("*").alias("copies"))
    )
    anchors = filter_anchors(nodes, cosine, recall)
    compare = partial(_similar_pair_mask, cosine)
    metric = Metric(
        math.acos(min(cosine + _ROUNDING_TOLERANCE, 1)),
        "double",
        _robust_centre,
        _angles,
    )
    node_links = links.find_links(nodes, anchors, compare, metric, tile_nodes)
    return links.label_rows(rows, copy_counts, node_links).select(
        col("id").alias("vec_id"),
        "n_links",
        "component_id",
        coalesce(col("id") == col("component_id"), lit(False)).alias("kept"),
    )


def _node_key(label: Column, vector: Column) -> Column:
    is_valid = (
        label.isNotNull()
        & forall(vector, lambda value: F.abs(value) < float("inf"))
        & exists(vector, lambda value: value != 0)
    )
    hashes = [
        xxhash64(lit(field), label, vector).alias(field) for field in ("high", "low")
    ]
    return when(is_valid, struct(*hashes))


def _unit_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    matrix = arrays.scaled_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _robust_centre(vectors: pa.ChunkedArray) -> np.ndarray:
    """Return the normalized coordinate-wise median direction, which is robust to outliers."""
    directions = _unit_vectors(vectors)
    median = np.median(directions, axis=0)
    norm = np.linalg.norm(median)
    return median / norm if norm > _ROUNDING_TOLERANCE else directions[0]


def _angles(vectors: pa.ChunkedArray, direction: np.ndarray) -> np.ndarray:
    # Use the chord length because, unlike the cosine, it is numerically stable at small angles.
    chords = np.linalg.norm(_unit_vectors(vectors) - direction, axis=1)
    return 2 * np.arcsin(np.minimum(chords / 2, 1))


def _similar_pair_mask(
    cosine: float, left: pa.ChunkedArray, right: pa.ChunkedArray, wanted: np.ndarray
) -> np.ndarray:
    a = arrays.scaled_matrix(left)
    b = arrays.scaled_matrix(right)
    norm_products = np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
    return wanted & (a @ b.T / norm_products >= cosine)
