"""Hierarchy roll-ups and connected components in a logarithmic number of iterations.

Each iteration is materialized before the next one reads it. This truncates the lineage, lets a job
recover from executor loss, and leaves plain shuffles that adaptive query execution (AQE) can split
when a high-degree node causes skew.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from spendline.sources.scratch import materialize


def roll_up(nodes: DataFrame) -> DataFrame:
    """Resolve a hierarchy of ``node``, ``parent`` and ``amount`` by pointer doubling.

    A node whose parent is null, itself or unknown is a root. Returns ``node`` and ``amount``
    with the node's ``root``, its ``depth`` and the ``subtotal`` of the node and its descendants.
    These three are null for a node that is part of a cycle or descends from one.
    """
    known_parents = nodes.select(
        col("node").alias("parent"), lit(True).alias("parent_known")
    )
    is_root = col("parent_known").isNull() | (col("parent") == col("node"))
    # Replace a null parent with the node itself to avoid skew on the null join key.
    filled_nodes = nodes.withColumn("parent", coalesce("parent", "node"))
    state = materialize(
        filled_nodes.join(known_parents, "parent", "left").select(
            "node",
            "amount",
            col("amount").alias("subtotal"),
            when(is_root, col("node")).otherwise(col("parent")).alias("ancestor"),
            (~is_root).cast("long").alias("depth"),
            is_root.alias("rooted"),
        )
    )
    # All nodes with depth < ``depth_bound`` are resolved. Depths are contiguous, so if there is no
    # node at ``depth_bound - 1``, no deeper one exists and all unresolved nodes lead to a cycle.
    depth_bound = 1
    while not state.filter(col("rooted") & (col("depth") == depth_bound - 1)).isEmpty():
        state = materialize(_double_pointers(state))
        depth_bound *= 2
    is_rooted = col("rooted")
    return state.select(
        "node",
        "amount",
        when(is_rooted, col("ancestor")).alias("root"),
        when(is_rooted, col("depth")).cast("int").alias("depth"),
        when(is_rooted, col("subtotal")).alias("subtotal"),
    )


def _double_pointers(state: DataFrame) -> DataFrame:
    """Add each unresolved node's subtotal to its ancestor, then jump to the ancestor's ancestor."""
    unresolved = state.filter(~col("rooted"))
    pointers = state.select(
        col("node").alias("ancestor"),
        struct("ancestor", "depth", "rooted").alias("above"),
    )
    advanced = unresolved.join(pointers, "ancestor").select(
        "node",
        "amount",
        "subtotal",
        "above.ancestor",
        (col("depth") + col("above.depth")).alias("depth"),
        "above.rooted",
    )
    descendant_totals = unresolved.groupBy(col("ancestor").alias("node")).agg(
        F.sum("subtotal").alias("from_below")
    )
    subtotal = col("subtotal") + zeroifnull("from_below")
    return (
        state.filter("rooted")
        .unionByName(advanced)
        .join(descendant_totals, "node", "left")
        .withColumn("subtotal", subtotal.cast(state.schema["subtotal"].dataType))
        .drop("from_below")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the undirected edges ``a``, ``b`` with a ``component``.

    The label is one of the component's nodes. Each iteration merges every node into its lowest-hash
    neighbour, which shrinks any graph by a constant factor on average (randomised contraction:
    Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(edges.select("a", "b"))
    mappings = []
    for seed in count():
        mappings.append(materialize(_lowest_neighbours(edges, seed)))
        edges = materialize(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break
    labels = mappings.pop()
    for mapping in reversed(mappings):
        next_labels = labels.toDF("component", "merged_into")
        labels = mapping.join(next_labels, "component", "left").select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(
            xxhash64(lit(seed), endpoint).alias("rank"),
            col(endpoint).alias("component"),
        )
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(*hashed_endpoints).alias("lowest"),
        )
        .groupBy("node")
        .agg(F.min("lowest")["component"].alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
