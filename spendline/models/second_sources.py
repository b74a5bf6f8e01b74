"""Second-source vendor recommendations per material.

The model is a three-step random walk on the material-vendor graph built from all order items:
material -> vendor -> material -> vendor (Cooper et al., "Random walks in recommender systems",
2014). Each material or vendor propagates only its *profile*, the top vendors that the walk reaches
from it. The cost is therefore linear in the number of edges, and no pairwise join of vendors or
materials is needed.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    bool_and,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    row_number,
    sequence,
    struct,
)

from spendline.concurrency import run_in_parallel
from spendline.functions.columns import all_not_null, is_true
from spendline.models import TRAINING_CUTOFF
from spendline.operators.frames import union_by_name
from spendline.operators.ordered import position, scan_table
from spendline.operators.skew import (
    KeySample,
    count_rows,
    hot_keys,
    salted_join,
    shuffle_by,
    sized_shuffles,
)
from spendline.sources.scratch import materialize

_PAIR_KEY = ["matnr", "lifnr"]
# Store probabilities as integer millionths so that sums don't depend on summation order.
_PROBABILITY_SCALE = 1_000_000


def second_source_suggestions(
    ekko: DataFrame,
    ekpo: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
    n_suggestions: int = 5,
    profile_size: int = 24,
) -> DataFrame:
    """Recommend the most likely new vendors for each material ordered before ``cutoff``.

    Training data and candidate vendors come only from orders before the cutoff. If the walk reaches
    too few new vendors, the list is padded with those supplying the most materials. ``position`` is
    1-based, and ``is_hit`` is true if the vendor supplied the material on or after the cutoff.
    """
    is_training = col("bedat") < lit(cutoff)
    orders = ekko.filter(all_not_null("lifnr", "bedat")).select(
        "ebeln", "lifnr", "bedat"
    )

    def select_top_vendors(candidates: DataFrame) -> DataFrame:
        return _top_n_per_group(candidates, "matnr", "lifnr", n_suggestions)

    with sized_shuffles(ekko.sparkSession, count_rows(ekko, ekpo)):
        pairs = materialize(
            ekpo.filter(all_not_null("matnr"))
            .join(orders, "ebeln")
            .groupBy(*_PAIR_KEY)
            .agg(
                count_if(is_training).alias("n_items"),
                bool_or(~is_training).alias("is_hit"),
            )
        )
        edges = pairs.filter("n_items > 0").drop("is_hit")
        walk_suggestions, ranked_vendors = run_in_parallel(
            ekko.sparkSession,
            [
                lambda: materialize(
                    select_top_vendors(_random_walk_scores(edges, profile_size))
                ),
                lambda: materialize(_rank_vendors_by_material_count(edges)),
            ],
        )
    complete_materials = walk_suggestions.filter(col("position") == n_suggestions)
    fallback_materials = (
        edges.groupBy("matnr").count().join(complete_materials, "matnr", "left_anti")
    )
    candidates = (
        union_by_name(
            walk_suggestions,
            _fallback_suggestions(fallback_materials, ranked_vendors, n_suggestions),
        )
        .groupBy(*_PAIR_KEY)
        .agg(F.max("score").alias("score"))
    )
    return (
        select_top_vendors(candidates.join(edges, _PAIR_KEY, "left_anti"))
        .join(pairs.filter("is_hit"), _PAIR_KEY, "left")
        .select("matnr", "position", "lifnr", is_true("is_hit").alias("is_hit"))
    )


def _top_n_per_group(
    scores: DataFrame, group_col: str, vendor_col: str, n: int
) -> DataFrame:
    """Return each group's top ``n`` rows and their ``position``. Tasks prune before the shuffle."""
    rank_window = Window.partitionBy(group_col).orderBy(desc("score"), vendor_col)
    ranked_df = scores.withColumn("position", row_number().over(rank_window))
    return ranked_df.filter(col("position") <= n)


def _random_walk_scores(edges: DataFrame, profile_size: int) -> DataFrame:
    """Return the new vendors reached from each material, with a non-negative ``score``."""
    sample = KeySample(edges.select(*_PAIR_KEY))
    n_scores = edges.count() * profile_size

    def propagate_scores(scores: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        probability = floor(col("score") / col("of_owner")).cast("int").alias("chance")
        profiles = materialize(
            _top_n_per_group(scores, src_col, "target", profile_size)
            .join(
                edges.groupBy(src_col).agg(F.sum("n_items").alias("of_owner")), src_col
            )
            .groupBy(src_col)
            .agg(collect_list(struct("target", probability)).alias("profile"))
            .select(src_col, "profile.target", "profile.chance")
        )
        salting_options = {
            "hot_left": sample.hot([src_col]),
            "left_identity": [dst_col],
        }
        edge_profiles = salted_join(edges, profiles, [src_col], **salting_options)
        skewed_keys = sample.hot([dst_col])
        # Shuffle each profile as a single row, and explode it per vendor only afterwards.
        if skewed_keys is None:
            return _sum_scores(shuffle_by(edge_profiles, [dst_col], n_scores), dst_col)
        # Aggregate skewed destination keys map-side so that only partial sums are shuffled.
        regular_df, skewed_df = (
            edge_profiles.join(broadcast(skewed_keys), dst_col, how)
            for how in ("anti", "semi")
        )
        regular_df = shuffle_by(regular_df, [dst_col], n_scores)
        return union_by_name(
            _sum_scores(regular_df, dst_col), _sum_scores(skewed_df, dst_col)
        )

    initial_scores = edges.select(
        "matnr",
        col("lifnr").alias("target"),
        (col("n_items") * _PROBABILITY_SCALE).alias("score"),
    )
    similar_vendors = propagate_scores(initial_scores, "matnr", "lifnr")
    return propagate_scores(similar_vendors, "lifnr", "matnr").withColumnRenamed(
        "target", "lifnr"
    )


def _sum_scores(edge_profiles: DataFrame, dst_col: str) -> DataFrame:
    """Sum the ``score`` per destination and ``target``, excluding a material's existing vendors."""
    if dst_col == "matnr":
        # Append the source vendor; its probability is null after zipping, so it is filtered below.
        edge_profiles = edge_profiles.withColumn(
            "target", array_append("target", col("lifnr"))
        )
    return (
        edge_profiles.select(dst_col, "n_items", inline(arrays_zip("target", "chance")))
        .groupBy(dst_col, "target")
        .agg(
            F.sum(col("n_items") * col("chance")).alias("score"),
            bool_and(all_not_null("chance")).alias("is_new"),
        )
        .filter("is_new")
        .drop("is_new")
    )


def _rank_vendors_by_material_count(edges: DataFrame) -> DataFrame:
    negated_counts = edges.groupBy("lifnr").agg((-count("*")).alias("fewer_materials"))
    ranked_df = scan_table(
        negated_counts, ["fewer_materials", "lifnr"], place=position()
    )
    return ranked_df.select("lifnr", "place")


def _fallback_suggestions(
    materials: DataFrame, ranked_vendors: DataFrame, n_suggestions: int
) -> DataFrame:
    """Return the top ``count + n_suggestions`` ranked vendors for each material.

    This leaves enough candidates once the material's ``count`` existing vendors are excluded.
    Scores are negative, so fallbacks rank below every vendor reached by the walk.
    """
    ranks = explode(sequence(lit(1), col("count") + n_suggestions)).alias("place")
    material_ranks = materialize(materials.select("matnr", ranks))
    skewed_keys = hot_keys(material_ranks, ["place"])
    return salted_join(
        material_ranks,
        ranked_vendors,
        ["place"],
        hot_left=skewed_keys,
        left_identity=["matnr"],
    ).select(*_PAIR_KEY, (-col("place")).alias("score"))
