"""Approximate metrics that use sketches and sampling to trade a small, known error for speed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    sqrt,
    when,
    xxhash64,
)

from spendline.functions.columns import all_not_null, ratio
from spendline.functions.dates import month_number, order_month
from spendline.functions.money import MONEY_TYPE
from spendline.operators import metrics
from spendline.operators.flow import order_status_flags
from spendline.operators.sampling import sample_orders

# Sketch sizes. They give a standard error of 0.6% on distinct counts, a rank error below 0.03%
# on quantiles, and an error on frequencies below 0.05% of all items.
_HLL_BITS = 15
_KLL_SIZE = 16_384
_MAX_TRACKED_ITEMS = 6_000


def approx_active_vendors_materials(ekko: DataFrame, ekpo: DataFrame) -> DataFrame:
    """Estimate distinct vendors and materials per month and over the trailing twelve months.

    The data is scanned once: the twelve-month estimates merge the monthly HLL sketches.
    """
    trailing_12m_window = Window.orderBy(month_number("month")).rangeBetween(-11, 0)
    metric_cols = {"n_vendors": "lifnr", "n_materials": "matnr"}

    def build_sketch(col_name: str) -> Column:
        # Hash first so empty strings are counted; the sketch would otherwise skip them.
        return hll_sketch_agg(
            when(col(col_name).isNotNull(), xxhash64(col_name)), _HLL_BITS
        )

    return (
        ekpo.join(
            ekko.filter(all_not_null("bedat")).select("ebeln", "lifnr", "bedat"),
            "ebeln",
        )
        .groupBy(order_month("bedat").alias("month"))
        .agg(
            count("*").alias("n_items"),
            *(build_sketch(c).alias(n) for n, c in metric_cols.items()),
        )
        .select(
            "month",
            "n_items",
            *(hll_sketch_estimate(name).alias(name) for name in metric_cols),
            *(
                hll_sketch_estimate(
                    hll_union_agg(name).over(trailing_12m_window)
                ).alias(f"{name}_12m")
                for name in metric_cols
            ),
        )
    )


def approx_item_value_quantiles(
    ekpo: DataFrame, pcts: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate item value percentiles per material group; each result is an observed value."""
    cents = (col("netwr") * 100).cast("long")
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([pct / 100 for pct in pcts])
    )
    return (
        ekpo.filter(all_not_null("matkl", "netwr"))
        .groupBy("matkl")
        .agg(
            count("*").alias("n_items"),
            kll_sketch_agg_bigint(cents, _KLL_SIZE).alias("sketch"),
        )
        .select("matkl", "n_items", posexplode(quantiles).alias("index", "cents"))
        .select(
            "matkl",
            lit(list(pcts))[col("index")].alias("pct"),
            "n_items",
            (col("cents").cast("decimal(18,0)") / 100)
            .cast(MONEY_TYPE)
            .alias("item_value"),
        )
    )


def approx_frequent_materials(ekpo: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return materials on at least ``min_share`` of a plant's items, with estimated counts.

    The threshold is relaxed to 90% of ``min_share`` so that estimation error can't cause false
    negatives. Materials slightly below ``min_share`` are therefore included too.
    """
    relaxed_share = min_share * 0.9
    top_k = int(1 / relaxed_share) + 1
    max_tracked = max(_MAX_TRACKED_ITEMS, 50 * top_k)
    top_materials = call_function(
        "approx_top_k", col("matnr"), lit(top_k), lit(max_tracked)
    )
    return (
        ekpo.filter(all_not_null("werks", "matnr"))
        .groupBy("werks")
        .agg(count("*").alias("plant_items"), top_materials.alias("frequent"))
        .select("werks", inline("frequent").alias("matnr", "n_items"), "plant_items")
        .filter(col("n_items") >= col("plant_items") * relaxed_share)
    )


def sampled_match_shares(
    ekko: DataFrame,
    mseg: DataFrame,
    rbkp: DataFrame,
    rate: float = 0.1,
    salt: str = "match",
) -> DataFrame:
    """Estimate three-way match shares and their standard errors from a sample of orders.

    All three tables are sampled by order number before any shuffle.
    """
    flags = order_status_flags(
        *(sample_orders(df, rate, salt) for df in (ekko, mseg, rbkp))
    )
    sample_size = F.sum("po_count").over(Window.partitionBy())
    share = ratio("po_count", sample_size)
    shares = metrics.match_status_counts(flags).select(
        "status",
        col("po_count").alias("sample_orders"),
        (share * 100).alias("share_pct"),
        (sqrt(ratio(share * (1 - share), sample_size)) * 100).alias("std_error_pct"),
    )
    return metrics.sort_by_status(shares)
