"""Vendor entity resolution by ownership, shared identifiers and name similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    length,
    lit,
    posexplode,
)

from spendline.functions.money import as_total, total
from spendline.functions.text import identifier_key, plain_name
from spendline.operators.edit_distance import close_pairs
from spendline.operators.graph import connected_components, roll_up
from spendline.operators.metrics import vendor_spend
from spendline.operators.skew import hot_keys, salted_join
from spendline.sources.scratch import materialize

MIN_NAME_LENGTH = 8


def vendor_group_spend(lfa1: DataFrame, ekko: DataFrame) -> DataFrame:
    """Return each vendor's ultimate parent, own spend and total spend including subsidiaries."""
    nodes = lfa1.join(vendor_spend(ekko), "lifnr", "left").select(
        col("lifnr").alias("node"),
        col("parent_lifnr").alias("parent"),
        as_total("spend").alias("amount"),
    )
    return roll_up(nodes).select(
        col("node").alias("lifnr"),
        col("root").alias("root_lifnr"),
        "depth",
        col("amount").alias("own_spend"),
        col("subtotal").alias("total_spend"),
    )


def _identifier_links(lfa1: DataFrame) -> DataFrame:
    """Link vendors sharing an identifier to the lowest ``lifnr`` (a star graph, not all pairs)."""
    join_key = ["kind", "value"]
    values = array(identifier_key("tax_no"), identifier_key("bank_acct"))
    identifiers = lfa1.select(
        col("lifnr").alias("a"), posexplode(values).alias(*join_key)
    ).filter(col("value") != "")
    shared_ids = (
        identifiers.groupBy(*join_key)
        .agg(F.min("a").alias("b"), count("*").alias("n_holders"))
        .filter("n_holders > 1")
    )
    edges = salted_join(
        identifiers, shared_ids, join_key, hot_left=hot_keys(identifiers, join_key)
    )
    return edges.filter("a != b").select("a", "b")


def with_firm_components(lfa1: DataFrame) -> DataFrame:
    """Assign each ``lifnr`` a connected ``component`` ID that identifies its firm."""
    components = connected_components(_identifier_links(lfa1)).withColumnRenamed(
        "node", "lifnr"
    )
    return (
        lfa1.select("lifnr")
        .join(components, "lifnr", "left")
        .withColumn("component", coalesce("component", "lifnr"))
    )


def duplicate_vendor_clusters(lfa1: DataFrame, ekko: DataFrame) -> DataFrame:
    """Cluster vendor codes that are transitively linked by shared tax numbers or bank accounts."""
    members = materialize(
        with_firm_components(lfa1).join(vendor_spend(ekko), "lifnr", "left")
    )
    clusters = members.groupBy("component").agg(
        F.min("lifnr").alias("cluster_lifnr"),
        count("*").alias("cluster_size"),
        total("spend").alias("cluster_spend"),
    )
    skewed_keys = hot_keys(members, ["component"])
    clustered = salted_join(
        members.drop("spend"), clusters, ["component"], hot_left=skewed_keys
    )
    return clustered.drop("component")


def similar_vendor_names(
    vendors: DataFrame, min_length: int = MIN_NAME_LENGTH
) -> DataFrame:
    """Return vendor pairs with names within edit distance 2, ignoring case and punctuation.

    Names are deduplicated first, so each is searched once regardless of how many vendors share it.
    """
    normalized = vendors.select("lifnr", plain_name("name").alias("text")).filter(
        length("text") >= min_length
    )
    distinct_names = materialize(
        normalized.groupBy("text").agg(
            F.min("lifnr").alias("key"), count("*").alias("n_vendors")
        )
    )
    exact_matches = distinct_names.filter("n_vendors > 1").select(
        col("text").alias("text_a"),
        col("text").alias("text_b"),
        lit(0).alias("distance"),
    )
    pairs = close_pairs(distinct_names).unionByName(exact_matches)
    skewed_keys = hot_keys(normalized, ["text"])
    for side in ("a", "b"):
        vendor_lookup = normalized.withColumnRenamed("lifnr", side)
        pairs = pairs.withColumnRenamed(f"text_{side}", "text")
        pairs = salted_join(pairs, vendor_lookup, ["text"], hot_right=skewed_keys).drop(
            "text"
        )
    return pairs.filter("distance > 0 OR a < b").select(
        least("a", "b").alias("lifnr_a"),
        greatest("a", "b").alias("lifnr_b"),
        "distance",
    )
