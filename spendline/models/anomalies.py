"""Anomaly scores that flag purchase orders for audit.

Each order gets several features, where larger values are more anomalous. A feature's surprisal is
-log10 of the fraction of orders with a value at least as large: 3 means one in a thousand.
Surprisals share a scale and assume no distribution, so they can be summed (following Li et al.,
"ECOD: unsupervised outlier detection using empirical cumulative distribution functions", 2022).
Orders are compared within their size class, because an order with a thousand items will always
contain an outlier.
"""

import json
import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asinh,
    col,
    datediff,
    floor,
    from_json,
    greatest,
    lit,
    log,
    signum,
    struct,
    when,
    zeroifnull,
)

from spendline.functions.columns import ratio
from spendline.models import SCORE_DECIMALS
from spendline.operators.flow import distinct_invoices, order_lead_times
from spendline.operators.skew import hot_keys, salted_join
from spendline.sources.readers import Documents
from spendline.sources.scratch import materialize

# Feature columns, grouped by the aspect of the order they describe.
FEATURE_GROUPS = {
    "price": ["price_unlike_material", "value_not_price_times_quantity"],
    "quantity": ["quantity_unlike_material"],
    "timing": ["slow_receipt", "receipt_before_order", "entered_late"],
    "invoice": ["invoiced_unlike_ordered", "many_invoices", "invoice_before_receipt"],
}

_STEPS_PER_UNIT = 10
# Item counts at which the next size class starts.
_SIZE_LIMITS = (4, 16, 64)


def unusual_orders(docs: Documents) -> DataFrame:
    """Compute each order's anomaly ``score``, the sum of the maximum surprisal per feature group.

    ``main_reason`` is the feature with the highest surprisal, or null if all surprisals are zero.
    """
    features = [name for names in FEATURE_GROUPS.values() for name in names]
    binned_df = materialize(
        _order_features(docs).withColumns({n: _step(n) for n in features})
    )
    surprisals = _surprisal_columns(binned_df, features)
    feature_structs = [
        struct(col(name).alias("size"), lit(name).alias("name")) for name in features
    ]
    top_feature = greatest(*feature_structs)
    group_scores = {
        f"{group}_score": array_max(array(*names))
        for group, names in FEATURE_GROUPS.items()
    }
    return binned_df.withColumns(surprisals).select(
        "ebeln",
        "lifnr",
        "netwr",
        F.round(sum(group_scores.values()), SCORE_DECIMALS).alias("score"),
        when(top_feature["size"] > 0, top_feature["name"]).alias("main_reason"),
        *(score.alias(name) for name, score in group_scores.items()),
    )


def _safe_log(value: Column) -> Column:
    """Apply a signed log transform (asinh) that maps zero and negatives far from typical values."""
    # Spark's ``asinh`` returns -inf for large negative values due to floating-point cancellation.
    return signum(value) * asinh(F.abs(value.cast("double")))


def _item_features(ekpo: DataFrame) -> DataFrame:
    """Compute each order's largest item deviations from other items of the same material."""
    items = ekpo.select(
        "ebeln",
        "matnr",
        "netwr",
        _safe_log(col("netpr")).alias("price"),
        _safe_log(col("menge")).alias("quantity"),
        (_safe_log(col("netwr")) - _safe_log(col("menge") * col("netpr"))).alias(
            "misvalued"
        ),
    )
    features = ("price", "quantity")
    material_stats = items.groupBy("matnr").agg(
        *(F.sum(name).alias(f"{name}_sum") for name in features),
        *(F.count(name).alias(f"{name}_count") for name in features),
    )

    def leave_one_out_deviation(name: str) -> Column:
        value = col(name)
        return F.abs(
            value - ratio(col(f"{name}_sum") - value, col(f"{name}_count") - 1)
        )

    skewed_keys = hot_keys(ekpo, ["matnr"], nulls=True)
    return (
        salted_join(items, material_stats, ["matnr"], "left", hot_left=skewed_keys)
        .groupBy("ebeln")
        .agg(
            *(
                F.max(leave_one_out_deviation(name)).alias(f"{name}_unlike_material")
                for name in features
            ),
            F.max(F.abs("misvalued")).alias("value_not_price_times_quantity"),
            F.sum("netwr").alias("ordered"),
            sum((F.count("*") >= limit).cast("int") for limit in _SIZE_LIMITS).alias(
                "size_class"
            ),
        )
    )


def _order_features(docs: Documents) -> DataFrame:
    invoices = (
        distinct_invoices(docs.rbkp, "ebeln", "netwr", "bldat")
        .groupBy("ebeln")
        .agg(
            F.count("*").alias("n_invoices"),
            F.sum("netwr").alias("invoiced"),
            F.min("bldat").alias("billed_on"),
        )
    )
    return (
        order_lead_times(docs.ekko, docs.mseg)
        .join(_item_features(docs.ekpo), "ebeln", "left")
        .join(invoices, "ebeln", "left")
        .select(
            "ebeln",
            "lifnr",
            "netwr",
            *FEATURE_GROUPS["price"],
            *FEATURE_GROUPS["quantity"],
            zeroifnull("size_class").alias("size_class"),
            _safe_log(col("lead_days")).alias("slow_receipt"),
            _safe_log(-col("lead_days")).alias("receipt_before_order"),
            _safe_log(datediff(col("entered_at").cast("date"), "bedat")).alias(
                "entered_late"
            ),
            F.abs(_safe_log(col("invoiced")) - _safe_log(col("ordered"))).alias(
                "invoiced_unlike_ordered"
            ),
            log("n_invoices").alias("many_invoices"),
            _safe_log(datediff("first_gr_date", "billed_on")).alias(
                "invoice_before_receipt"
            ),
        )
    )


def _step(feature: str) -> Column:
    """Discretize a feature into integer bins. Null and negative values get 0 (not anomalous)."""
    return greatest(floor(col(feature) * _STEPS_PER_UNIT), lit(0)).cast("int")


def _surprisal_columns(binned_df: DataFrame, features: list[str]) -> dict[str, Column]:
    """Build an expression per feature that looks up the surprisal of a row's bin."""
    bins = binned_df.unpivot("size_class", features, "measure", "step")
    # Safe to collect: features are log-scaled, so each has under 2,000 bins per size class.
    counts = {row[:3]: row[3] for row in bins.groupBy(*bins.columns).count().collect()}
    max_bin = max((bin_index for *_, bin_index in counts), default=0)

    def compute_bin_surprisals(size_class: int, feature: str) -> list[float]:
        reversed_counts = (
            counts.get((size_class, feature, n), 0) for n in range(max_bin, -1, -1)
        )
        tail_counts = [count for count in accumulate(reversed_counts) if count][::-1]
        return [
            round(math.log10(tail_counts[0] / count), SCORE_DECIMALS)
            for count in tail_counts
        ]

    def build_lookup(feature: str) -> Column:
        table = [
            compute_bin_surprisals(size_class, feature)
            for size_class in range(len(_SIZE_LIMITS) + 1)
        ]
        table_literal = from_json(lit(json.dumps(table)), "array<array<double>>")
        return table_literal[col("size_class")][col(feature)]

    return {feature: build_lookup(feature) for feature in features}
