"""Release decisions for blocked invoices, based on the value of goods received."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, floor, isnull, lit, struct, when

from spendline.analytics.payables import UPPER_TOLERANCE, received_values
from spendline.functions.columns import all_not_null, is_true
from spendline.functions.money import TOTAL_TYPE, as_total, total
from spendline.functions.status import is_blocked
from spendline.operators.budgets import granted_claims
from spendline.operators.clearing import with_invoice_data
from spendline.operators.flow import distinct_invoices
from spendline.operators.ordered import running_sum, scan_groups
from spendline.operators.skew import hot_keys, salted_join
from spendline.sources.readers import Documents
from spendline.sources.schemas import INVOICE_KEY, ORDER_KEY
from spendline.sources.scratch import materialize

RELEASED = "released"


def release_verdicts(
    docs: Documents, tolerance: Decimal = UPPER_TOLERANCE
) -> DataFrame:
    """Return one row per blocked invoice, with its order's totals and its ``verdict``.

    An order's budget is ``tolerance`` times its ``received_value``, and unblocked invoices count
    against it first. Blocked invoices are then evaluated in sequence: credit notes, then the rest,
    oldest first. An invoice is ``released`` if its amount is non-positive or within the remaining
    budget. Otherwise it is ``held``, and a later, smaller invoice can still be released. Invoices
    that can't be evaluated get ``no_order`` or ``no_amount``. ``accepted_after`` is the order's
    cumulative accepted amount after the invoice is evaluated.
    """
    blocked = docs.rbkp.filter(is_blocked("bstat"))
    skewed_keys = hot_keys(blocked, ORDER_KEY, nulls=True)
    sort_key = struct(
        (~is_true(col("netwr") < 0)).alias("is_bill"),
        isnull("bldat").alias("is_undated"),
        "bldat",
        "gjahr",
        "belnr",
    )
    pending = distinct_invoices(
        blocked.withColumn("turn", sort_key), "ebeln", "netwr", "turn"
    )
    pending = materialize(
        salted_join(
            pending,
            _blocked_order_balances(docs),
            ORDER_KEY,
            "left",
            hot_left=skewed_keys,
        )
    )

    # Amounts are whole cents, so rounding the limit down to a cent doesn't affect comparisons.
    budget = (
        floor(col("received_value") * lit(tolerance), 2)
        - col("opening")
        - col("credits")
    )
    claims = pending.filter(all_not_null("opening") & (col("netwr") > 0)).select(
        "ebeln", "turn", col("netwr").alias("amount"), as_total(budget).alias("room")
    )
    granted = granted_claims(claims, ORDER_KEY).select(
        "turn.belnr", "turn.gjahr", lit(True).alias("fits")
    )
    verdict = (
        when(isnull("opening"), "no_order")
        .when(isnull("netwr"), "no_amount")
        .when((col("netwr") <= 0) | col("fits"), RELEASED)
        .otherwise("held")
    )
    evaluated = pending.join(granted, INVOICE_KEY, "left").withColumn(
        "verdict", verdict
    )
    released_total = running_sum(when(col("verdict") == RELEASED, col("netwr")))
    return scan_groups(
        evaluated, ORDER_KEY, ["turn"], skewed_keys, released=released_total
    ).select(
        *INVOICE_KEY,
        "ebeln",
        "netwr",
        "received_value",
        (col("opening") + col("released")).cast(TOTAL_TYPE).alias("accepted_after"),
        "verdict",
    )


def _blocked_order_balances(docs: Documents) -> DataFrame:
    """Return the opening balances of each order in ``ekko`` that has a blocked invoice."""
    blocked = is_blocked("bstat")
    return (
        distinct_invoices(docs.rbkp, "ebeln", "netwr", "bstat")
        .groupBy("ebeln")
        .agg(
            total("netwr", ~blocked).alias("opening"),
            total("netwr", blocked & (col("netwr") < 0)).alias("credits"),
            bool_or(blocked).alias("has_blocked"),
        )
        .filter("has_blocked")
        .join(docs.ekko, "ebeln", "left_semi")
        .join(received_values(docs.ekpo, docs.mseg), "ebeln", "left")
        .select(
            "ebeln",
            "opening",
            "credits",
            as_total("received_value").alias("received_value"),
        )
    )


def apply_release_decisions(
    rbkp: DataFrame, verdicts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return all invoice rows with released invoices unblocked, and the invoices still blocked.

    The first DataFrame preserves all columns and duplicate rows. The second is deduplicated and
    includes each invoice's ``verdict``. Only blocked rows are joined.
    """
    blocked = is_blocked("bstat")
    is_released = col("_verdict") == RELEASED
    evaluated = with_invoice_data(
        rbkp.filter(blocked),
        verdicts.select(*INVOICE_KEY, col("verdict").alias("_verdict")),
    )
    updated = evaluated.withColumn(
        "bstat", when(is_released, "").otherwise(col("bstat"))
    )
    still_blocked = evaluated.filter(~is_released).withColumn(
        "verdict", col("_verdict")
    )
    return (
        rbkp.filter(~blocked).unionByName(updated.drop("_verdict")),
        still_blocked.drop("_verdict").distinct(),
    )
