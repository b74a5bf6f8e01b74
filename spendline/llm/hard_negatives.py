"""Hard negative mining: find vectors with a different label that score close to a positive.

:mod:`spendline.llm.anchor_tree` runs an exact search of all candidates for every anchor. Anchors
are broadcast in bounded batches to avoid shuffling the candidates. Each task returns only its top k
for each score window, and Spark merges the partial results.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, desc, size, xxhash64

from spendline.functions.columns import all_not_null
from spendline.llm import arrays
from spendline.llm.anchor_tree import (
    TopKSearch,
    Vectors,
    ScoreWindows,
    build_spanning_forest,
)
from spendline.llm.tables import stored
from spendline.operators.ordered import position, scan_table

# Maximum anchors and vector components per batch, which limit each broadcast to about 40 MB.
_WAVE_ANCHORS = 1 << 16
_ANCHOR_BATCH_VALUES = 1 << 22
_BLOCK_ROWS = 1 << 12
_BLOCK_VALUES = 1 << 20
# Exclusive upper bound on squared norms, and therefore on scores.
_SCORE_LIMIT = 1 << 62


class MiningConfig(NamedTuple):
    """Mining settings, including the number of positives per anchor and negatives per positive.

    A negative must score between ``low_percent`` and ``high_percent`` of its positive's score.
    Scores are inner products of the integers ``floor(scale * component)``, so they are exact.
    """

    n_positives: int = 5
    n_negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100
    scale: float = 256


def mine_hard_negatives(
    anchors: DataFrame, candidates: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Build (anchor, positive, negative) training triplets.

    Both inputs have columns ``vec_id``, ``label`` and ``embedding``. An anchor's positives are its
    top candidates with the same label. Each positive's negatives are the top candidates with a
    different label within its score window. If too few qualify, all are used. Candidates are ranked
    by score descending, then id ascending. Returns ``anchor_id``, ``positive_id``, ``rank``
    (1-based), ``negative_id``, ``positive_score`` and ``negative_score``.

    A row is dropped if its id, label or vector is null, a component is null or not finite, or its
    scaled norm is at least 2 ** 31, beyond which scores would overflow. Candidates with the
    anchor's own id are excluded, and duplicate rows count once. Shorter vectors, including empty
    ones, are zero-padded. A positive that scores below zero has an empty window. Other columns are
    ignored, and no rows are returned if either input is empty.
    """
    if min(config.n_positives, config.n_negatives) < 1:
        raise ValueError("n_positives and n_negatives must be at least 1")
    if not 0 <= config.low_percent < config.high_percent <= 200:
        raise ValueError("the percents must rise and lie in 0..200")
    anchors = stored(_labelled_vectors(anchors).distinct())
    n_anchors, width = anchors.agg(count("*"), F.max(size("embedding"))).first()
    width = width or 1
    batch_size = int(np.clip(_ANCHOR_BATCH_VALUES // width, 1, _WAVE_ANCHORS))
    anchor_batches = [anchors]
    if n_anchors > batch_size:
        numbered = stored(
            scan_table(anchors, ["label", "id", "embedding"], place=position())
        )
        batch_starts = range(1, n_anchors + 1, batch_size)
        anchor_batches = [
            numbered.filter(col("place").between(n, n + batch_size - 1))
            for n in batch_starts
        ]
    triplet_dfs = (
        _mine_anchor_batch(
            quantise(batch.toArrow(), config.scale, width), candidates, config
        )
        for batch in anchor_batches
    )
    return reduce(DataFrame.union, triplet_dfs)


def quantise(rows: pa.Table | pa.RecordBatch, scale: float, width: int) -> Vectors:
    """Return the valid vectors, quantised to integers and truncated or zero-padded to ``width``."""
    lengths = arrays.list_lengths(rows["embedding"])
    row_indices = arrays.lengths_to_run_ids(lengths)
    col_indices = arrays.concat_ranges(0, lengths)
    with np.errstate(over="ignore", invalid="ignore"):
        values = np.floor(arrays.list_values(rows["embedding"]) * scale)
        is_valid = np.bincount(row_indices, values**2, len(lengths)) < _SCORE_LIMIT
    points = np.zeros((len(lengths), width))
    in_bounds = col_indices < width
    points[row_indices[in_bounds], col_indices[in_bounds]] = values[in_bounds]
    ids, labels = (rows[name].to_numpy()[is_valid] for name in ("id", "label"))
    return Vectors(ids, labels, points[is_valid])


def _labelled_vectors(df: DataFrame) -> DataFrame:
    return df.filter(all_not_null("vec_id", "label", "embedding")).select(
        col("vec_id").cast("long").alias("id"),
        xxhash64(col("label").cast("string")).alias("label"),
        col("embedding").cast("array<double>").alias("embedding"),
    )


def _mine_anchor_batch(
    anchors: Vectors, candidates: DataFrame, config: MiningConfig
) -> DataFrame:
    trees = build_spanning_forest(anchors.points)
    n_anchors = len(anchors.ids)
    find_top_k = partial(
        _top_k_per_window, _labelled_vectors(candidates), config.scale, anchors, trees
    )
    limits = np.full(n_anchors, _SCORE_LIMIT)
    unbounded_windows = ScoreWindows(np.arange(n_anchors), -limits, limits)
    positives = (
        find_top_k(unbounded_windows, True, config.n_positives)
        .toArrow()
        .sort_by("window")
    )

    anchor_indices = positives["window"].to_numpy()
    scores = positives["score"].to_pylist()
    lower_bounds = np.array(
        [-(-config.low_percent * score // 100) for score in scores], np.int64
    )
    upper_bounds = np.array(
        [config.high_percent * score // 100 for score in scores], np.int64
    )
    negatives = find_top_k(
        ScoreWindows(anchor_indices, lower_bounds, upper_bounds),
        False,
        config.n_negatives,
    )
    pairs = pa.table(
        {
            "window": np.arange(len(anchor_indices)),
            "anchor_id": anchors.ids[anchor_indices],
            "positive_id": positives["id"],
            "positive_score": positives["score"],
        }
    )
    return negatives.join(
        candidates.sparkSession.createDataFrame(pairs), "window"
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _top_k_per_window(
    candidates: DataFrame,
    scale: float,
    anchors: Vectors,
    trees: list,
    windows: ScoreWindows,
    same_label: bool,
    n_best: int,
) -> DataFrame:
    """Return ``window``, ``id``, ``score`` and ``rank`` for the top candidates per score window."""
    wave = candidates.sparkSession.sparkContext.broadcast((anchors, trees, windows))
    search = partial(_search_partition, wave, same_label, n_best, scale)
    rank_spec = Window.partitionBy("window").orderBy(desc("score"), "id")
    top_k = stored(
        candidates.mapInArrow(search, "window long, id long, score long")
        .withColumn("rank", dense_rank().over(rank_spec))
        .filter(col("rank") <= n_best)
        .distinct()
    )
    wave.destroy()
    return top_k


def _search_partition(
    wave: Broadcast,
    same_label: bool,
    n_best: int,
    scale: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    anchors, trees, windows = wave.value
    search = TopKSearch(anchors, trees, windows, same_label, n_best)
    width = anchors.points.shape[1]
    block_size = int(np.clip(_BLOCK_VALUES // width, 1, _BLOCK_ROWS))
    for batch in batches:
        for start in range(0, len(batch), block_size):
            search.add(quantise(batch.slice(start, block_size), scale, width))
    yield pa.record_batch(list(search.found()), ["window", "id", "score"])
