"""Link large groups of near-duplicates by distance to a centre, avoiding pairwise comparison.

The nodes around a centre form a *ball*. Its radius is the link distance threshold, divided into
``N_RINGS`` equal-width rings numbered from 1. By the triangle inequality, two nodes in a ball are
linked if their ring numbers sum to at most ``N_RINGS``, so those links can be counted from the ring
sizes. The choice of centre only affects how many pairs are resolved this way, never which pairs
are linked.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from spendline.llm import arrays
from spendline.llm.tables import skew_join, stored

N_RINGS = 32

_NODES_PER_CENTRE = 64
# Added to every distance so that rounding error never moves a node to an inner ring.
_DISTANCE_TOLERANCE = 1e-9


class Metric(NamedTuple):
    """A distance metric on ``content`` values that satisfies the triangle inequality.

    Values at most ``reach`` apart are linked. ``centre`` computes the centre of a sample as an
    array with the Spark element type ``element``, and ``distances`` computes the distance from
    each value to such a centre.
    """

    reach: float
    element: str
    centre: Callable[[pa.ChunkedArray], np.ndarray]
    distances: Callable[[pa.ChunkedArray, np.ndarray], np.ndarray]


def assign_rings(nodes: DataFrame, buckets: DataFrame, metric: Metric) -> DataFrame:
    """Return ``node``, ``copies``, ``ball`` and ``ring`` for nodes near their bucket's centre.

    ``nodes`` has ``node``, ``copies`` and ``content``. ``buckets`` has one row per ``node`` in each
    bucket, with the bucket's ``anchor``, ``n_nodes`` and ``n_tiles``. Each node is only tested
    against its largest bucket, so it belongs to at most one ball.
    """
    assignments = stored(
        buckets.groupBy("node")
        .agg(
            F.max(struct("n_nodes", col("anchor").alias("ball"), "n_tiles")).alias(
                "home"
            )
        )
        .select("node", "home.*")
    )
    stride = greatest("n_tiles", ceil(col("n_nodes") / _NODES_PER_CENTRE))
    centres = stored(
        nodes.join(assignments.filter(pmod("node.low", stride) == 0), "node")
        .select("ball", "n_tiles", "content")
        .groupBy("ball")
        .applyInArrow(
            lambda sample: _compute_centre(sample, metric),
            f"ball long, n_tiles long, centre array<{metric.element}>",
        )
    )
    members = nodes.join(assignments, "node").select(
        "ball", pmod("node.low", "n_tiles").alias("tile"), "node", "copies", "content"
    )
    tile_ids = explode(sequence(lit(0), col("n_tiles") - 1)).alias("tile")
    node_type = nodes.schema["node"].dataType.simpleString()
    return stored(
        members.groupBy("ball", "tile")
        .cogroup(centres.select("ball", tile_ids, "centre").groupBy("ball", "tile"))
        .applyInArrow(
            lambda tile, centre: _assign_tile_rings(tile, centre, metric),
            f"node {node_type}, copies long, ball long, ring int",
        )
    )


def ring_links(ring_assignments: DataFrame) -> DataFrame:
    """Return a ``root`` and the number of ``links`` implied by the ring of each ``node``.

    ``links`` only counts rows of other nodes. The root is in the ball's innermost ring, so it is
    within the link distance of every returned node in that ball.
    """
    balls = stored(
        ring_assignments.groupBy("ball", "ring")
        .agg(F.sum("copies").alias("copies"), F.min("node").alias("node"))
        .groupBy("ball")
        .agg(sort_array(collect_list(struct("ring", "copies", "node"))).alias("rings"))
    )
    ring = col("ring")
    n_linked = aggregate(
        F.filter("rings", lambda x: x["ring"] + ring <= N_RINGS),
        lit(0).cast("long"),
        lambda acc, x: acc + x["copies"],
    )
    n_self = when(2 * ring <= N_RINGS, col("copies")).otherwise(0)
    return (
        skew_join(ring_assignments, balls, ["ball"])
        .select(
            "node",
            col("rings")[0]["node"].alias("root"),
            (n_linked - n_self).alias("links"),
        )
        .filter("links > 0")
    )


def ring_linked_pairs(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Return a mask of the pairs that :func:`ring_links` counts, based on ``ball`` and ``ring``."""
    same_ball = np.equal.outer(left["ball"].to_numpy(), right["ball"].to_numpy())
    return same_ball & (
        np.add.outer(left["ring"].to_numpy(), right["ring"].to_numpy()) <= N_RINGS
    )


def _compute_centre(sample: pa.Table, metric: Metric) -> pa.Table:
    centre = metric.centre(sample["content"])
    ball = sample.select(["ball", "n_tiles"]).slice(0, 1)
    return ball.append_column("centre", arrays.list_column(centre, [0, len(centre)]))


def _assign_tile_rings(tile: pa.Table, centre: pa.Table, metric: Metric) -> pa.Table:
    distances = np.full(len(tile), np.inf)
    if len(tile) and len(centre):
        distances = metric.distances(
            tile["content"], arrays.list_values(centre["centre"])
        )
    rings = np.searchsorted(
        np.linspace(0, metric.reach, N_RINGS + 1), distances + _DISTANCE_TOLERANCE
    )
    members = tile.select(["node", "copies", "ball"])
    return members.append_column("ring", pa.array(rings, pa.int32())).filter(
        rings < N_RINGS
    )
