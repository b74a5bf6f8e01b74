"""Purchase price analysis against agreed ranges, trailing prices and the prior year."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    log,
    median,
    struct,
    try_divide,
    unix_date,
    when,
    year,
    zeroifnull,
)

from spendline.functions.columns import (
    all_not_null,
    is_true,
    percent,
    ratio,
    sum_counts,
)
from spendline.functions.money import MONEY_TYPE, TOTAL_TYPE, as_total, total
from spendline.operators.skew import hot_keys, salted_join
from spendline.sources.schemas import ITEM_KEY
from spendline.sources.scratch import materialize

HISTORY_DAYS = 90


def price_range_exceptions(ekpo: DataFrame, mara: DataFrame) -> DataFrame:
    """Return items priced outside their material's agreed range, with the excess value."""
    price = col("netpr")
    low = col("price_lo")
    high = col("price_hi")
    price_ranges = mara.filter(~is_true(low > high)).select("matnr", low, high)
    violated_bound = when(price < low, low).otherwise(high)
    return (
        ekpo.join(price_ranges, "matnr")
        .filter((price < low) | (price > high))
        .select(
            *ITEM_KEY,
            "matnr",
            "netpr",
            when(price < low, "below").otherwise("above").alias("side"),
            violated_bound.alias("broken_bound"),
            ((price - violated_bound) * col("menge"))
            .try_cast(TOTAL_TYPE)
            .alias("excess_value"),
        )
    )


def trailing_price_variance(
    ekko: DataFrame, ekpo: DataFrame, lookback_days: int = HISTORY_DAYS
) -> DataFrame:
    """Compare each item's price with its material's prices over the preceding ``lookback_days``.

    Items are pre-aggregated per material and day, so the date range bounds the window size.
    """
    items = materialize(
        ekpo.filter(all_not_null("matnr"))
        .filter("netpr > 0")
        .select(*ITEM_KEY, "matnr", "netpr")
        .join(ekko.filter(all_not_null("bedat")).select("ebeln", "bedat"), "ebeln")
    )
    window = (
        Window.partitionBy("matnr")
        .orderBy(unix_date("bedat"))
        .rangeBetween(-lookback_days, -1)
    )
    price_history = (
        items.groupBy("matnr", "bedat")
        .agg(
            count("*").alias("n"),
            F.sum("netpr").alias("paid"),
            F.min("netpr").alias("lowest"),
        )
        .select(
            "matnr",
            "bedat",
            zeroifnull(F.sum("n").over(window)).alias("n_prior"),
            ratio(F.sum("paid").over(window), F.sum("n").over(window)).alias(
                "avg_price"
            ),
            F.min("lowest").over(window).alias("best_price"),
        )
    )
    return items.join(price_history, ["matnr", "bedat"]).select(
        *ITEM_KEY,
        "matnr",
        "netpr",
        "n_prior",
        "avg_price",
        "best_price",
        ratio("netpr", "avg_price").alias("price_ratio"),
    )


def _dated_purchase_items(
    ekko: DataFrame, ekpo: DataFrame, *required_cols: str
) -> DataFrame:
    """Select dated items with non-null ``required_cols`` and add ``order_year``; exclude returns."""
    orders = ekko.filter(all_not_null("bedat")).select("ebeln", "lifnr", "bedat")
    return (
        ekpo.filter("menge > 0 AND netwr > 0")
        .join(orders, "ebeln")
        .filter(all_not_null(*required_cols))
        .select(*required_cols, year("bedat").alias("order_year"), "menge", "netwr")
    )


def group_price_index(ekko: DataFrame, ekpo: DataFrame) -> DataFrame:
    """Compute year-over-year Laspeyres price and Paasche volume indices per material group."""
    year_window = Window.partitionBy("matkl", "matnr").orderBy("order_year")
    repriced_spend = F.sum(ratio("bought", "quantity") * col("prior.quantity"))
    return (
        _dated_purchase_items(ekko, ekpo, "matkl", "matnr")
        .groupBy("matkl", "matnr", "order_year")
        .agg(F.sum("menge").alias("quantity"), F.sum("netwr").alias("bought"))
        .withColumn(
            "prior", lag(struct("order_year", "quantity", "bought")).over(year_window)
        )
        .filter(col("prior.order_year") == col("order_year") - 1)
        .groupBy("matkl", "order_year")
        .agg(
            count("*").alias("n_materials"),
            total("prior.bought").alias("prior_spend"),
            total("bought").alias("spend"),
            percent(repriced_spend, F.sum("prior.bought")).alias("price_index"),
            percent(F.sum("bought"), repriced_spend).alias("volume_index"),
        )
    )


def sourcing_savings(
    ekko: DataFrame, ekpo: DataFrame, min_items: int = 3, outlier_factor: float = 5.0
) -> DataFrame:
    """Estimate the savings per material and year from buying only from the cheapest vendor.

    An item priced more than ``outlier_factor`` times above or below its material's median is
    treated as a data entry error. It counts toward ``spend`` and ``suspect_spend``, but not prices
    or savings. A vendor needs at least ``min_items`` non-outlier items that year to set the
    benchmark price, so a one-off low price can't set it. Rows with neither savings nor suspect
    spend are omitted.
    """
    items = materialize(_dated_purchase_items(ekko, ekpo, "matnr", "lifnr"))
    log_price = log(ratio("netwr", "menge"))
    # Rounding to 1% buckets keeps price cardinality low, even for frequently purchased materials.
    medians = items.groupBy("matnr").agg(median(F.round(log_price, 2)).alias("usual"))
    is_inlier = F.abs(log_price - col("usual")) <= math.log(outlier_factor)
    offer = struct(
        try_divide("bought", "quantity").try_cast(MONEY_TYPE).alias("price"), "lifnr"
    )
    best_offer = F.min(when(col("n_items") >= min_items, offer))
    savings = greatest(
        F.sum("bought") - best_offer["price"] * F.sum("quantity"), lit(0)
    )
    return (
        salted_join(items, medians, ["matnr"], hot_left=hot_keys(items, ["matnr"]))
        .groupBy("order_year", "lifnr", "matnr")
        .agg(
            count_if(is_inlier).alias("n_items"),
            sum_counts("menge", is_inlier).alias("quantity"),
            total("netwr", is_inlier).alias("bought"),
            total("netwr", ~is_inlier).alias("suspect"),
        )
        .groupBy("matnr", "order_year")
        .agg(
            count("*").alias("n_vendors"),
            total(col("bought") + col("suspect")).alias("spend"),
            total("suspect").alias("suspect_spend"),
            ratio(F.sum("bought"), F.sum("quantity")).alias("avg_price"),
            best_offer["lifnr"].alias("best_lifnr"),
            best_offer["price"].alias("best_price"),
            as_total(savings).alias("savings"),
        )
        .filter("savings > 0 OR suspect_spend > 0")
    )
