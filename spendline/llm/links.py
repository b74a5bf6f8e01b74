"""Compute link counts and connected components by blocking, without materializing similar pairs.

Rows with identical content form one *node*. An operator assigns each node a few blocking keys
(*anchors*), such that nodes that should link share at least one. The nodes of an anchor form a
cell, and large cells are partitioned into tiles so that no task holds more than two tiles. A pair
is compared only in the cell of its smallest shared anchor. Tasks return a link count and one
spanning forest edge per node.

A hot cell (one with many tiles) usually consists of near-duplicates. Its nodes are assigned to
tiles in order of distance from a centre (:mod:`spendline.llm.balls`). A tile pair is pruned when
those distances already resolve all of its node pairs.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from spendline.llm import arrays, balls
from spendline.llm.balls import N_RINGS, Metric
from spendline.llm.tables import skew_join, stored
from spendline.operators.graph import connected_components

# Takes the contents of two tiles and a mask of candidate pairs; returns the mask of linked pairs.
Compare = Callable[[pa.ChunkedArray, pa.ChunkedArray, np.ndarray], np.ndarray]

# A node is identified by a 128-bit hash of its content.
NODE_TYPE = "struct<high: long, low: long>"

_TILE_VALUES = 400_000
# At this many tiles, computing distances is cheaper than replicating a cell's nodes to every tile.
_HOT_CELL_TILES = 3
# Defaults for nodes outside any ball: a sentinel ring that never resolves a pair.
_NO_BALL_DEFAULTS = {"ball": 0, "ring": N_RINGS}


def count_copies(rows: DataFrame, smallest: Sequence[str] = ()) -> DataFrame:
    """Return the row count (``copies``) and minimum ``id`` (``first_id``) of each ``node``.

    Also returns the minimum of each column named in ``smallest``.
    """
    extra_aggs = [F.min(name).alias(name) for name in smallest]
    return (
        rows.filter(col("node").isNotNull())
        .groupBy("node")
        .agg(count("*").alias("copies"), F.min("id").alias("first_id"), *extra_aggs)
    )


def find_links(
    nodes: DataFrame,
    anchors: DataFrame,
    compare: Compare,
    metric: Metric,
    tile_nodes: int,
) -> DataFrame:
    """Find links among nodes that share an anchor; ``compare`` and ``metric`` must be consistent.

    ``nodes`` has ``node``, ``copies`` and the array ``content``. ``anchors`` has distinct rows of
    ``node``, ``anchor`` and the content ``size``. Returns rows of ``node``, a count of ``links``
    to rows of other nodes, and a ``root`` in the same component.
    """
    weight = greatest(col("size").cast("long"), lit(_TILE_VALUES // tile_nodes))
    anchors = stored(anchors.select("node", "anchor", weight.alias("room")))
    hot_cells = stored(
        anchors.groupBy("anchor")
        .agg(count("*").alias("n_nodes"), _tile_count(F.sum("room")).alias("n_tiles"))
        .filter(least("n_nodes", "n_tiles") >= _HOT_CELL_TILES)
    )
    if hot_cells.isEmpty():
        default_members = anchors.withColumns(
            {name: lit(value) for name, value in _NO_BALL_DEFAULTS.items()}
        )
        return _compare_tiles(nodes, _assign_tiles(default_members), compare)
    node_rings = balls.assign_rings(
        nodes, skew_join(anchors, hot_cells, ["anchor"]), metric
    )
    members = stored(
        anchors.join(node_rings.drop("copies"), "node", "left").fillna(
            _NO_BALL_DEFAULTS
        )
    )
    return _compare_tiles(nodes, _assign_tiles(members), compare).union(
        stored(balls.ring_links(node_rings))
    )


def label_rows(rows: DataFrame, copies: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links``, ``component`` and ``component_id`` (the component's minimum id) to each row.

    ``rows`` must have ``id`` and ``node``. Exact duplicates link to each other; rows with a null
    node have no links.
    """
    forest_edges = links.filter("node != root").selectExpr("node AS a", "root AS b")
    linked_nodes = stored(
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(forest_edges), "node")
        .join(copies.drop("copies"), "node")
    )
    min_ids = stored(
        linked_nodes.groupBy("component").agg(F.min("first_id").alias("smallest"))
    )
    labelled_nodes = skew_join(linked_nodes.drop("first_id"), min_ids, ["component"])
    nodes = stored(
        copies.join(labelled_nodes, "node", "left").select(
            "node",
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            coalesce("component", "node").alias("component"),
            coalesce("smallest", "first_id").alias("component_id"),
        )
    )
    return skew_join(rows, nodes, ["node"], "left").withColumns(
        {
            "n_links": zeroifnull("n_links"),
            "component_id": coalesce("component_id", "id"),
        }
    )


def _tile_count(total_weight: Column) -> Column:
    return ceil(total_weight / _TILE_VALUES)


def _cell_layouts(members: DataFrame) -> DataFrame:
    """Partition each multi-node cell's total weight (``room``) into tiles of size ``capacity``.

    ``shelves`` holds one segment per ring of the cell's largest ball (``main_ball``), innermost
    first, plus a final segment for all other nodes, so there are at most ``N_RINGS`` segments.
    """
    is_in_ball = col("rings")[0]["ring"] < N_RINGS
    cells = (
        members.groupBy("anchor", "ball", "ring")
        .agg(count("*").alias("n"), F.sum("room").alias("room"))
        .groupBy("anchor", "ball")
        .agg(
            F.sum("n").alias("n"),
            F.sum("room").alias("room"),
            sort_array(collect_list(struct("ring", "room"))).alias("rings"),
        )
        .groupBy("anchor")
        .agg(
            F.sum("n").alias("n"),
            F.sum("room").alias("room"),
            F.max(when(is_in_ball, struct("room", "ball", "rings"))).alias("main"),
        )
        .filter("n > 1")
    )
    total_weight = col("room")
    main_ball_weight = zeroifnull("main.room")

    def make_segment(ring: Column, start: Column, length: Column) -> Column:
        return struct(ring.alias("ring"), start.alias("start"), length.alias("length"))

    def ring_offset(ring: Column) -> Column:
        inner_rings = F.filter("main.rings", lambda other: other["ring"] < ring)
        return aggregate(
            inner_rings, lit(0).cast("long"), lambda acc, x: acc + x["room"]
        )

    inner_segments = transform(
        "main.rings",
        lambda x: make_segment(x["ring"], ring_offset(x["ring"]), x["room"]),
    )
    outer_segment = array(
        make_segment(lit(N_RINGS), main_ball_weight, total_weight - main_ball_weight)
    )
    segments = coalesce(concat(inner_segments, outer_segment), outer_segment)
    return cells.select(
        "anchor",
        "room",
        ceil(total_weight / _tile_count(total_weight)).alias("capacity"),
        col("main.ball").alias("main_ball"),
        F.filter(segments, lambda segment: segment["length"] > 0).alias("shelves"),
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Return ``node``, ``ball``, ``ring`` and ``cells`` for nodes that have pairs left to compare.

    In each cell a node is assigned a ``tile``, to be compared with tiles ``first`` through
    ``last``, or with none if ``first`` is null. A tile pair is pruned only when the outermost
    rings of the two tiles already resolve it.
    """

    def filter_segments(predicate: Callable[[Column], Column]) -> Column:
        return F.filter("shelves", predicate)

    ring = when(col("ball") == col("main_ball"), col("ring")).otherwise(N_RINGS)
    tile_end = (col("tile") + 1) * col("capacity")
    started_segments = filter_segments(lambda segment: segment["start"] < tile_end)
    unresolved_segments = filter_segments(
        lambda segment: segment["ring"] + col("outermost") > N_RINGS
    )
    assignment = struct(
        "anchor",
        "tile",
        expr("unsettled_from DIV capacity").alias("first"),
        expr("(room - 1) DIV capacity").alias("last"),
    )
    return (
        skew_join(members.drop("room"), stored(_cell_layouts(members)), ["anchor"])
        .withColumn(
            "shelf", filter_segments(lambda segment: segment["ring"] == ring)[0]
        )
        .withColumn(
            "tile", expr("(shelf.start + pmod(node.low, shelf.length)) DIV capacity")
        )
        .withColumn("outermost", array_max(started_segments["ring"]))
        .withColumn("unsettled_from", array_min(unresolved_segments["start"]))
        .groupBy("node", "ball", "ring")
        .agg(sort_array(collect_list(assignment)).alias("cells"))
        .filter(exists("cells", lambda cell: cell["first"].isNotNull()))
    )


def _compare_tiles(nodes: DataFrame, seats: DataFrame, compare: Compare) -> DataFrame:
    return stored(
        _tile_pairs(nodes, seats)
        .groupBy("anchor", "lower", "upper")
        .applyInArrow(
            lambda tiles: _link_tiles(tiles, compare),
            f"node {NODE_TYPE}, root {NODE_TYPE}, links long",
        )
    )


def _tile_pairs(nodes: DataFrame, seats: DataFrame) -> DataFrame:
    """Replicate each node once per (``lower``, ``upper``) tile pair that it belongs to."""
    return (
        nodes.join(seats, "node")
        .select("*", posexplode("cells").alias("place", "cell"))
        .select(
            "node",
            "copies",
            "content",
            "ball",
            "ring",
            "cell.anchor",
            "cell.tile",
            F.slice(col("cells.anchor"), lit(1), col("place")).alias("earlier"),
            explode(sequence("cell.first", "cell.last")).alias("other"),
        )
        .withColumns(
            {"lower": least("tile", "other"), "upper": greatest("tile", "other")}
        )
    )


def _link_tiles(tiles: pa.Table, compare: Compare) -> pa.Table:
    tile_ids = tiles["tile"].to_numpy()
    lower = tiles["lower"][0].as_py()
    upper = tiles["upper"][0].as_py()
    left = np.flatnonzero(tile_ids == lower)
    right = np.flatnonzero(tile_ids == upper)
    pair_mask = _first_shared_anchor_mask(
        tiles["earlier"].take(left), tiles["earlier"].take(right)
    )
    if tiles["ring"].to_numpy().min() < N_RINGS:
        node_rings = tiles.select(["ball", "ring"])
        pair_mask &= ~balls.ring_linked_pairs(
            node_rings.take(left), node_rings.take(right)
        )
    if lower == upper:
        pair_mask = np.triu(pair_mask, 1)
    if pair_mask.any():
        pair_mask = compare(
            tiles["content"].take(left), tiles["content"].take(right), pair_mask
        )
    copies = tiles["copies"].to_numpy()
    link_counts = np.zeros(len(tiles), np.int64)
    link_counts[left] += pair_mask @ copies[right]
    link_counts[right] += copies[left] @ pair_mask
    left_matches, right_matches = np.nonzero(pair_mask)
    roots = _component_roots(len(tiles), left[left_matches], right[right_matches])
    linked = np.flatnonzero(link_counts)
    nodes = tiles["node"]
    return pa.table(
        {
            "node": nodes.take(linked),
            "root": nodes.take(roots[linked]),
            "links": link_counts[linked],
        }
    )


def _first_shared_anchor_mask(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    """Return a boolean matrix marking the pairs whose lists of earlier anchors are disjoint."""
    pair_mask = np.ones((len(left), len(right)), bool)
    left_anchors = arrays.list_values(left)
    right_anchors = arrays.list_values(right)
    rows, columns = (
        arrays.lengths_to_run_ids(arrays.list_lengths(side)) for side in (left, right)
    )
    for anchor in np.intersect1d(left_anchors, right_anchors):
        pair_mask[
            np.ix_(rows[left_anchors == anchor], columns[right_anchors == anchor])
        ] = False
    return pair_mask


def _component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges ``(a, b)``."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[a] != roots[b]
        a, b = roots[a[unmerged]], roots[b[unmerged]]
    return roots
