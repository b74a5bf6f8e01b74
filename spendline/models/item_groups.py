"""Material group classification from order item text."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    log,
    md5,
    size,
    struct,
)

from spendline.functions.columns import all_not_null, is_true
from spendline.functions.text import words
from spendline.models import TRAINING_CUTOFF
from spendline.operators.skew import hot_keys, salted_join
from spendline.sources.schemas import ITEM_KEY
from spendline.sources.scratch import materialize

_SMOOTHING = 0.01


def item_group_classifier(
    ekko: DataFrame, ekpo: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each item's material group using naive Bayes on the words of its full text.

    Trains on labelled items ordered before ``cutoff`` and returns all other items that have text.
    Counts per word and group stay in a DataFrame, so neither the vocabulary nor the number of
    groups is limited. Each text gets the most likely group it shares a word with, falling back to
    the largest group.
    """
    is_training = is_true(col("bedat") < cutoff) & all_not_null("matkl")
    # Deduplicate words within each text so that a few very long texts don't dominate the counts.
    distinct_words = array_sort(array_distinct(words("txz01")))
    items = materialize(
        ekpo.filter(col("txz01") != "")
        .join(ekko.select("ebeln", "bedat"), "ebeln", "left")
        .select(
            *ITEM_KEY,
            "matkl",
            distinct_words.alias("words"),
            is_training.alias("is_training")
        )
        .withColumn("wording", md5(array_join("words", " ")))
    )
    training_df = items.filter("is_training")
    inference_df = items.filter("NOT is_training")
    group_stats = materialize(
        training_df.groupBy("matkl").agg(
            count("*").alias("n_items"), F.sum(size("words")).alias("n_words")
        )
    )
    largest_group = group_stats.agg(F.max(struct("n_items", "matkl"))["matkl"]).scalar()
    predictions = _predict_groups(
        inference_df.select("wording", "words").distinct(), training_df, group_stats
    )
    return inference_df.join(materialize(predictions), "wording", "left").select(
        *ITEM_KEY,
        "matkl",
        coalesce("likeliest", largest_group).alias("predicted_matkl")
    )


def _exact_log(value: Column) -> Column:
    """Return the natural log as a decimal, so that sums don't depend on summation order."""
    return log(value).cast("decimal(12,8)")


def _predict_groups(
    texts: DataFrame, training_df: DataFrame, group_stats: DataFrame
) -> DataFrame:
    word = explode("words").alias("word")
    word_counts = materialize(
        training_df.select("matkl", word).groupBy("word", "matkl").count()
    )
    vocab_size = word_counts.agg(count_distinct("word")).scalar()
    known_words = materialize(
        texts.select("wording", word).join(word_counts, "word", "left_semi")
    )
    # Score every in-vocabulary word as unseen in the group, then correct for those seen in it.
    unseen_log_prob = _exact_log(
        _SMOOTHING / (col("n_words") + _SMOOTHING * vocab_size)
    )
    score = (
        _exact_log(col("n_items")) + col("n_known") * unseen_log_prob + col("earned")
    )
    return (
        salted_join(
            known_words, word_counts, ["word"], hot_left=hot_keys(known_words, ["word"])
        )
        .groupBy("wording", "matkl")
        .agg(F.sum(_exact_log(1 + col("count") / _SMOOTHING)).alias("earned"))
        .join(group_stats, "matkl")
        .join(
            known_words.groupBy("wording").agg(count("*").alias("n_known")), "wording"
        )
        .groupBy("wording")
        .agg(F.max(struct(score, "matkl"))["matkl"].alias("likeliest"))
    )
