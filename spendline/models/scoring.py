"""Linear model with shared features and a per-vendor effect, plus probability calibration.

Only rows with a non-null label are used for training; every row is scored.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, struct, zeroifnull

from spendline.functions.columns import all_not_null
from spendline.models import SCORE_DECIMALS
from spendline.operators.skew import hot_keys, salted_join
from spendline.sources.scratch import materialize

_NUM_HASH_FEATURES = 1024


def score_with_vendor_effect(
    df: DataFrame, label_col: str, feature_cols: Sequence[str], prior_rows: float
) -> DataFrame:
    """Add ``expected``, the label predicted from ``feature_cols``, and ``vendor_effect``.

    The vendor effect is the leave-one-out mean residual of the vendor's labelled rows, shrunk
    towards zero by ``prior_rows`` pseudo-observations. It is zero for unseen vendors.
    Bin numeric features first, because the cost grows with the number of distinct combinations.
    """
    df = materialize(df.withColumn("kind", struct(*feature_cols)).drop(*feature_cols))
    scored_df = df.join(
        _predict_per_feature_combination(df, label_col, feature_cols), "kind"
    ).drop("kind")
    residual = col(label_col) - col("expected")
    vendor_stats = scored_df.groupBy("lifnr").agg(
        F.sum(residual).alias("excess"), count(label_col).alias("seen")
    )
    n_other_rows = col("seen") - col(label_col).isNotNull().cast("int")
    effect = (col("excess") - zeroifnull(residual)) / (n_other_rows + prior_rows)
    skewed_keys = hot_keys(df, ["lifnr"], nulls=True)
    return (
        salted_join(scored_df, vendor_stats, ["lifnr"], "left", hot_left=skewed_keys)
        .withColumn("vendor_effect", zeroifnull(effect))
        .drop("excess", "seen")
    )


def _predict_per_feature_combination(
    df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Fit and apply the regression on one weighted row per feature combination."""
    combinations = materialize(
        df.groupBy("kind").agg(
            avg(label_col).alias("label"), count(label_col).alias("weight")
        )
    )
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    hashed_df = hasher.transform(combinations.select("*", "kind.*"))
    training_df = hashed_df.filter("weight > 0")
    if training_df.isEmpty():
        return combinations.select("kind", lit(0.0).alias("expected"))
    regression = LinearRegression(
        weightCol="weight", predictionCol="expected", regParam=0.005, solver="normal"
    )
    return materialize(
        regression.fit(training_df).transform(hashed_df).select("kind", "expected")
    )


def with_risk(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Add ``risk``, the probability that the binary label is 1 given the row's two scores."""
    scored_df = materialize(scored_df)
    labelled_df = scored_df.filter(all_not_null(label_col))
    if labelled_df.isEmpty():
        return scored_df.withColumn("risk", lit(0.5))
    # Fitting takes many passes, so train on counts per grid point instead of on all rows.
    score_cols = ["expected", "vendor_effect"]
    grid = labelled_df.groupBy(
        label_col, *(F.round(name, 2).alias(name) for name in score_cols)
    ).count()
    assembler = VectorAssembler(inputCols=score_cols, outputCol="features")
    regression = LogisticRegression(
        labelCol=label_col, weightCol="count", regParam=1e-4, tol=1e-4
    )
    model = regression.fit(assembler.transform(materialize(grid)))
    log_odds = model.intercept + sum(
        col(name) * weight
        for name, weight in zip(score_cols, model.coefficients.toArray().tolist())
    )
    return scored_df.withColumn(
        "risk", F.round(1 / (1 + exp(-log_odds)), SCORE_DECIMALS)
    )
