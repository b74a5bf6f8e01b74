"""Cluster documents by fingerprint similarity, using only DataFrame functions.

Matching is exact and follows SpotSigs. Identical sets are deduplicated into one *node*. Sets are
partitioned by length, so similar sets fall in the same or adjacent partitions. Within a partition,
each posting list, or *block*, holds the sets with a given signature in their prefix (their rarest
signatures). A pair is pruned when its remaining signatures can't reach the Jaccard threshold.

A block of near-duplicates would still generate all pairs. To avoid this, each set is first compared
only with its block's most central set (the pivot), then only with sets it is not yet connected to.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from spendline.llm.tables import skew_join, stored
from spendline.operators.graph import connected_components

_CELL = ["signature", "partition"]
_TILE_SETS = 512


def cluster_fingerprints(fingerprints: DataFrame, percent: int = 80) -> DataFrame:
    """Add ``component_id`` to rows that have a ``doc_id`` and distinct, sorted ``signatures``.

    Two rows match if their sets have a Jaccard similarity of at least ``percent``. ``component_id``
    is the smallest id in the row's connected component, including its own. Empty and null sets
    match nothing. Repeated rows are treated as ordinary duplicates. Rows with a null id match as
    usual but never supply a component id. Other columns are preserved; empty input returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie in 1..100")
    size = F.size("signatures")
    digest = array(xxhash64("signatures"), xxhash64(size, "signatures")).alias("digest")
    sets = stored(
        fingerprints.filter(size > 0)
        .groupBy("signatures")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        .select("*", digest, monotonically_increasing_id().alias("node"))
    )
    component_ids = _component_ids(sets.drop("signatures"), _components(sets, percent))
    keyed_rows = fingerprints.drop("component_id").select(
        struct("*").alias("row"), digest
    )
    return skew_join(keyed_rows, component_ids, ["digest"], "left").select(
        "row.*", coalesce("component_id", "row.doc_id").alias("component_id")
    )


def length_partition(size: Column, percent: int) -> Column:
    """Return a set's length partition. Potential matches are at most one partition apart."""
    return floor(log(100.5 / percent, size)).cast("int")


def _components(sets: DataFrame, percent: int) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one match."""
    postings = stored(_with_pivots(stored(_build_prefix_index(sets, percent)), percent))
    entry, pivot = col("own"), col("pivot")
    pivot_pairs = postings.filter(
        (entry["node"] != pivot["node"])
        & _passes_positional_filter(entry, pivot, percent)
    )
    components = stored(
        connected_components(_verify_pairs(pivot_pairs, "pivot", sets, percent))
    )
    extra_edges = stored(
        _verify_pairs(
            _candidate_pairs(postings, components, percent), "other", sets, percent
        )
    )
    if extra_edges.isEmpty():
        return components
    return connected_components(components.toDF("a", "b").union(extra_edges))


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Build each set's postings, with ``node``, ``size`` and the ``remaining`` count in ``own``.

    Signatures are ordered rarest first. A similar pair is found at its first shared signature, in
    the larger set's partition, so a set that ``may_be_smaller`` is also indexed in the next one.
    """
    exploded = sets.select(
        "node",
        F.size("signatures").cast("long").alias("size"),
        explode("signatures").alias("signature"),
    )
    shared_signatures = stored(
        exploded.groupBy("signature").count().filter("count > 1")
    )
    by_frequency_desc = Window.partitionBy("node").orderBy(
        desc("count"), desc("signature")
    )
    entry = col("own")
    partition = length_partition(entry["size"], percent)
    may_be_smaller = _passes_positional_filter(entry, entry, percent)
    partitions = when(may_be_smaller, array(partition, partition + 1)).otherwise(
        array(partition)
    )
    return (
        skew_join(exploded, shared_signatures, ["signature"])
        .withColumn("remaining", row_number().over(by_frequency_desc).cast("long"))
        .filter(100 * col("remaining") >= percent * col("size"))
        .select("signature", struct("node", "size", "remaining").alias("own"))
        .withColumn("may_be_smaller", may_be_smaller)
        .withColumn("partition", explode(partitions))
    )


def _passes_positional_filter(first: Column, second: Column, percent: int) -> Column:
    """Check whether two sets could still reach the threshold given their remaining signatures."""
    max_overlap = least(first["remaining"], second["remaining"])
    return _meets_jaccard_threshold(
        max_overlap, first["size"] + second["size"], percent
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, percent: int
) -> Column:
    return (100 + percent) * overlap >= percent * total_size


def _with_pivots(postings: DataFrame, percent: int) -> DataFrame:
    """Keep postings that may have a match and add their block's most central set as ``pivot``."""
    entry = col("own")
    centrality = struct(entry["remaining"] / entry["size"], entry["node"])
    blocks = (
        postings.groupBy(*_CELL)
        .agg(
            max_by(entry, centrality).alias("pivot"),
            F.min(when(col("may_be_smaller"), entry["size"])).alias("smallest"),
            F.max(entry["size"]).alias("largest"),
            count("*").alias("n_seats"),
        )
        .filter("n_seats > 1")
        .filter(length_partition(col("largest"), percent) == col("partition"))
    )
    return (
        skew_join(postings, blocks, _CELL)
        .filter(
            _meets_jaccard_threshold(
                entry["remaining"], entry["size"] + col("smallest"), percent
            )
        )
        .select(*_CELL, "own", "pivot")
    )


def _candidate_pairs(
    postings: DataFrame, components: DataFrame, percent: int
) -> DataFrame:
    """Generate each block's candidate pairs (``own``, ``other``) that are not yet connected.

    At least one set in each pair is outside the pivot's component. Both join sides are tiled.
    """
    entry = col("own")
    grouped = stored(
        postings.join(components, entry["node"] == components["node"], "left").select(
            *_CELL,
            entry.withField("group", coalesce("component", entry["node"])).alias("own"),
            (entry["node"] == col("pivot.node")).alias("is_pivot"),
        )
    )
    n_postings = col("n_seats")
    blocks = (
        grouped.groupBy(*_CELL, "own.group")
        .agg(count("*").alias("n_seats"), bool_or("is_pivot").alias("is_main"))
        .groupBy(*_CELL)
        .agg(
            F.max(when(col("is_main"), col("group"))).alias("main"),
            ceil(F.sum(when(~col("is_main"), n_postings)) / _TILE_SETS).alias("n_rows"),
            ceil(F.sum(n_postings) / _TILE_SETS).alias("n_columns"),
        )
        .filter("n_rows > 0")
    )
    members = stored(skew_join(grouped, blocks, _CELL))

    def assign_tiles(
        df: DataFrame, alias: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return df.select(
            *_CELL,
            entry.alias(alias),
            pmod(xxhash64(entry["node"]), col(f"n_{hashed_axis}s")).alias(hashed_axis),
            explode(sequence(lit(0), col(f"n_{replicated_axis}s") - 1)).alias(
                replicated_axis
            ),
        )

    outside_pivot_group = members.filter(~entry["group"].eqNullSafe(col("main")))
    other = col("other")
    return (
        assign_tiles(outside_pivot_group, "own", "row", "column")
        .hint("shuffle_hash")
        .join(
            assign_tiles(members, "other", "column", "row"), [*_CELL, "row", "column"]
        )
        .filter(
            (entry["group"] != other["group"])
            & _passes_positional_filter(entry, other, percent)
        )
    )


def _verify_pairs(
    pairs: DataFrame, other_column: str, sets: DataFrame, percent: int
) -> DataFrame:
    """Return edges ``a``, ``b`` for the ``own``, ``other_column`` pairs that meet the threshold."""
    node_pairs = stored(
        pairs.selectExpr("own.node AS a", f"{other_column}.node AS b").distinct()
    )
    joined = node_pairs
    for side in ("a", "b"):
        signatures = sets.select(
            col("node").alias(side), col("signatures").alias(f"of_{side}")
        )
        candidate_signatures = signatures.join(
            node_pairs.select(side).distinct(), side, "left_semi"
        )
        joined = skew_join(joined, candidate_signatures, [side], sampled=node_pairs)
    overlap = F.size(array_intersect("of_a", "of_b")).cast("long")
    total_size = F.size("of_a").cast("long") + F.size("of_b")
    return joined.filter(_meets_jaccard_threshold(overlap, total_size, percent)).select(
        "a", "b"
    )


def _component_ids(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``digest`` and ``component_id`` for each set that has duplicates or matches."""
    members = stored(
        sets.join(components, "node", "left")
        .filter("component IS NOT NULL OR copies > 1")
        .select("digest", "first_id", coalesce("component", "node").alias("component"))
    )
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return stored(
        skew_join(members, min_ids, ["component"]).select("digest", "component_id")
    )
