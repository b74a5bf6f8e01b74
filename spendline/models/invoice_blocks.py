"""Invoice block risk prediction."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    greatest,
    last,
    lit,
    log2,
    nullifzero,
    when,
    zeroifnull,
)

from spendline.analytics.payables import LOWER_TOLERANCE, UPPER_TOLERANCE
from spendline.functions.columns import all_not_null, ratio
from spendline.functions.money import total
from spendline.functions.status import BLOCKED
from spendline.models import TRAINING_CUTOFF
from spendline.models.scoring import score_with_vendor_effect, with_risk
from spendline.operators.flow import distinct_invoices, item_movements
from spendline.operators.frames import union_by_name
from spendline.operators.preparation import order_totals
from spendline.operators.skew import hot_keys, salted_join
from spendline.sources.readers import Documents
from spendline.sources.schemas import INVOICE_KEY, ITEM_KEY

_ORDER_DAY_KEY = ["ebeln", "budat"]


def _daily_order_balances(docs: Documents, invoices: DataFrame) -> DataFrame:
    """Return vendor, value and running received and billed totals per order and posting date."""
    receipts = (
        item_movements(docs.mseg)
        .join(docs.ekpo.select(*ITEM_KEY, "netpr"), ITEM_KEY)
        .select(*_ORDER_DAY_KEY, (col("quantity") * col("netpr")).alias("received"))
    )
    running_window = Window.partitionBy("ebeln").orderBy("budat")
    return (
        union_by_name(
            receipts, invoices.select(*_ORDER_DAY_KEY, col("netwr").alias("billed"))
        )
        .filter(all_not_null(*_ORDER_DAY_KEY))
        .groupBy(*_ORDER_DAY_KEY)
        .agg(total("received").alias("received"), total("billed").alias("billed"))
        .select(
            *_ORDER_DAY_KEY,
            last(nullifzero("received"), ignorenulls=True)
            .over(running_window)
            .alias("last_delivery"),
            *(
                F.sum(name).over(running_window).alias(name)
                for name in ("received", "billed")
            ),
        )
        .join(
            docs.ekko.select("ebeln", "lifnr", col("netwr").alias("header_value")),
            "ebeln",
        )
        .join(
            order_totals(docs.ekpo).withColumnRenamed("netwr", "ordered"),
            "ebeln",
            "left",
        )
    )


def _amount_check() -> Column:
    """Classify the invoice amount against the order value and the goods received to date."""

    def within_tolerance(amount: str, expected: str) -> Column:
        return ratio(amount, expected).between(LOWER_TOLERANCE, UPPER_TOLERANCE)

    invoice_ratio = ratio("netwr", "ordered")
    matches_order = within_tolerance("netwr", "ordered") | within_tolerance(
        "netwr", "header_value"
    )
    matches_receipts = within_tolerance("netwr", "last_delivery") | within_tolerance(
        "billed", "received"
    )
    return (
        when(col("netwr") < 0, "credit note")
        .when(matches_order | matches_receipts, "in tolerance")
        .when(invoice_ratio.isNull(), "nothing to compare")
        .when(invoice_ratio > 1, "above the order")
        .otherwise(concat(lit("quarter "), greatest(floor(invoice_ratio * 4), lit(0))))
    )


def invoice_block_risk(docs: Documents, cutoff: date = TRAINING_CUTOFF) -> DataFrame:
    """Return the block probability and actual status of invoices posted on or after ``cutoff``.

    Features use the order's documents only up to the invoice's own posting date.
    """
    invoices = distinct_invoices(
        docs.rbkp.filter(all_not_null("budat")), *_ORDER_DAY_KEY, "netwr", "bstat"
    )
    balances = _daily_order_balances(docs, invoices)
    is_blocked = col("bstat") == BLOCKED
    features = {
        "amount_check": _amount_check(),
        "nothing_received": zeroifnull("received") == 0,
        "magnitude": F.round(log2(F.abs(zeroifnull("netwr")) + 1)),
    }
    skewed_keys = hot_keys(docs.rbkp, _ORDER_DAY_KEY, nulls=True)
    features_df = salted_join(
        invoices, balances, _ORDER_DAY_KEY, "left", hot_left=skewed_keys
    ).select(
        *INVOICE_KEY,
        "lifnr",
        "budat",
        is_blocked.alias("is_blocked"),
        when(col("budat") < cutoff, is_blocked.cast("int")).alias("was_blocked"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    scored_df = score_with_vendor_effect(
        features_df, "was_blocked", list(features), prior_rows=20
    )
    return (
        with_risk(scored_df, "was_blocked")
        .filter(col("budat") >= cutoff)
        .select(*INVOICE_KEY, "risk", "is_blocked")
    )
