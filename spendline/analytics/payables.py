"""Reconcile invoices with orders and receipts: open amounts, blocks, duplicates and variances."""

import math
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnull,
    lit,
    regexp_substr,
    struct,
    when,
)

from spendline.analytics import AS_OF, NONE
from spendline.functions.columns import all_not_null, nulls_last, percent, ratio
from spendline.functions.dates import days_after_month_end, order_month
from spendline.functions.labels import format_compact
from spendline.functions.money import as_total, total
from spendline.functions.status import GOODS_RECEIPT, is_blocked
from spendline.functions.text import bill_number_key
from spendline.operators.flow import distinct_invoices, hot_orders, item_movements
from spendline.operators.frames import union_by_name
from spendline.operators.ordered import (
    earliest,
    following,
    previous,
    running_sum,
    scan_groups,
)
from spendline.operators.preparation import order_totals
from spendline.operators.skew import colocate, count_rows, hot_keys
from spendline.sources.readers import Documents
from spendline.sources.schemas import INVOICE_KEY, ITEM_KEY, ORDER_KEY

# Tolerance bounds for the invoiced amount, as multiples of the ordered value.
LOWER_TOLERANCE = Decimal("0.97")
UPPER_TOLERANCE = Decimal("1.02")


def _invoiced_per_order(rbkp: DataFrame) -> DataFrame:
    """Sum deduplicated invoice amounts per order, excluding invoices with a null order or amount."""
    invoices = distinct_invoices(
        rbkp.filter(all_not_null("ebeln", "netwr")), "ebeln", "netwr"
    )
    return invoices.groupBy("ebeln").agg(total("netwr").alias("invoiced_amount"))


def received_values(ekpo: DataFrame, mseg: DataFrame) -> DataFrame:
    """Compute ``received_value`` per received order: receipts net of reversals, at order prices."""
    return (
        item_movements(mseg)
        .join(ekpo.select(*ITEM_KEY, "netpr"), ITEM_KEY)
        .groupBy("ebeln")
        .agg(total(col("quantity") * col("netpr")).alias("received_value"))
    )


def receipt_invoice_balance(docs: Documents) -> DataFrame:
    """Return GR/IR accruals: orders whose receipts, at order prices, differ from their invoices."""
    received_per_order = received_values(docs.ekpo, docs.mseg)
    balance = col("balance")
    side = when(balance > 0, "received_not_invoiced").otherwise("invoiced_not_received")
    return (
        docs.ekko.select("ebeln")
        .join(received_per_order, "ebeln", "left")
        .join(_invoiced_per_order(docs.rbkp), "ebeln", "left")
        .withColumns(
            {name: as_total(name) for name in ("received_value", "invoiced_amount")}
        )
        .withColumn("balance", as_total(col("received_value") - col("invoiced_amount")))
        .filter(balance != 0)
        .withColumn("side", side)
    )


def vendor_open_exposure(ekko: DataFrame, rbkp: DataFrame) -> DataFrame:
    """Break down the open exposure KPI by vendor, grouping amounts with no vendor under ``(none)``."""
    invoice_totals = rbkp.groupBy("ebeln").agg(F.sum("netwr").alias("invoiced"))
    return (
        ekko.join(invoice_totals, "ebeln", "full")
        .groupBy(coalesce("lifnr", lit(NONE)).alias("lifnr"))
        .agg(
            total("netwr").alias("po_value"), total("invoiced").alias("invoiced_amount")
        )
        .withColumn("open_exposure", as_total(col("po_value") - col("invoiced_amount")))
        .withColumn("exposure_label", format_compact("open_exposure"))
    )


def blocked_invoice_aging(
    ekko: DataFrame, rbkp: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Summarize the count, amount and age of blocked invoices for each vendor that has any."""
    blocked = is_blocked("bstat")
    age = when(blocked, datediff(lit(as_of), "bldat"))
    order_stats = (
        distinct_invoices(rbkp, "ebeln", "bldat", "netwr", "bstat")
        .groupBy("ebeln")
        .agg(
            count("*").alias("invoices"),
            count_if(blocked).alias("blocked"),
            total("netwr", blocked).alias("amount"),
            count(age).alias("aged"),
            F.sum(age).alias("total_age"),
            F.max(age).alias("max_age"),
        )
    )
    return (
        order_stats.join(ekko.filter(all_not_null("lifnr")), "ebeln")
        .groupBy("lifnr")
        .agg(
            F.sum("invoices").alias("n_invoices"),
            F.sum("blocked").alias("n_blocked"),
            percent(F.sum("blocked"), F.sum("invoices")).alias("blocked_pct"),
            total("amount").alias("blocked_amount"),
            ratio(F.sum("total_age"), F.sum("aged")).alias("avg_age_days"),
            F.max("max_age").alias("max_age_days"),
        )
        .filter("n_blocked > 0")
    )


def invoice_variance(
    ekko: DataFrame,
    ekpo: DataFrame,
    rbkp: DataFrame,
    lower: Decimal = LOWER_TOLERANCE,
    upper: Decimal = UPPER_TOLERANCE,
) -> DataFrame:
    """Return orders invoiced below ``lower`` or above ``upper`` times their total item value."""
    item_value = col("item_value")
    invoiced_amount = col("invoiced_amount")
    side = when(invoiced_amount < item_value * lower, "under").when(
        invoiced_amount > item_value * upper, "over"
    )
    return (
        ekko.select("ebeln", "lifnr")
        .join(
            order_totals(ekpo).select("ebeln", col("netwr").alias("item_value")),
            "ebeln",
        )
        .join(_invoiced_per_order(rbkp), "ebeln")
        .filter((item_value > 0) & side.isNotNull())
        .withColumn("variance", as_total(invoiced_amount - item_value))
        .withColumns({"variance_pct": percent("variance", item_value), "side": side})
    )


def duplicate_invoices(ekko: DataFrame, rbkp: DataFrame) -> DataFrame:
    """Return duplicate invoices (same vendor, bill number and amount) with the first-entered original."""
    with_ref_key = rbkp.withColumn("ref_key", bill_number_key("xblnr"))
    candidates = with_ref_key.filter(
        col("xblnr").rlike("[A-Za-z0-9]") & all_not_null("netwr")
    )
    invoices = distinct_invoices(
        candidates, "ebeln", "ref_key", "netwr", "entered_at"
    ).join(ekko.filter(all_not_null("lifnr")).select("ebeln", "lifnr"), "ebeln")
    duplicate_key = ["lifnr", "ref_key", "netwr"]
    with_original = scan_groups(
        invoices.drop("ebeln"),
        duplicate_key,
        ["entered_at", "gjahr", "belnr"],
        hot_keys(with_ref_key, ["ref_key", "netwr"]),
        original=earliest(struct(*INVOICE_KEY)),
    )
    return with_original.filter(all_not_null("original")).select(
        *INVOICE_KEY,
        *duplicate_key,
        col("original.belnr").alias("original_belnr"),
        col("original.gjahr").alias("original_gjahr"),
    )


def invoice_receipt_allocation(
    ekpo: DataFrame, mseg: DataFrame, rbkp: DataFrame
) -> DataFrame:
    """Allocate each order's invoices to its receipt documents in FIFO order.

    The running totals of receipts and invoices are merged into one sorted list of boundaries. Each
    interval between them maps to at most one receipt and one invoice, avoiding a many-to-many join.
    """
    hot_order_keys = hot_orders(mseg, rbkp)
    n_rows = count_rows(ekpo, mseg, rbkp)

    def colocate_by_order(df: DataFrame) -> DataFrame:
        return colocate(df, ORDER_KEY, hot_order_keys, n_rows)

    movements = item_movements(mseg, [GOODS_RECEIPT], n_rows)
    receipts = (
        colocate_by_order(movements.join(ekpo.select(*ITEM_KEY, "netpr"), ITEM_KEY))
        .groupBy("ebeln", "mblnr")
        .agg(
            total(col("quantity") * col("netpr")).alias("received"),
            F.min("budat").alias("day"),
        )
        .filter("received > 0")
    )
    invoices = (
        distinct_invoices(
            colocate_by_order(rbkp.filter(all_not_null("ebeln"))),
            "ebeln",
            "bldat",
            "netwr",
        )
        .withColumnsRenamed({"bldat": "day", "netwr": "billed"})
        .filter("billed > 0")
    )
    is_receipt = all_not_null("mblnr")
    boundaries = scan_groups(
        colocate_by_order(union_by_name(receipts, invoices)),
        ORDER_KEY,
        [*nulls_last("day"), "mblnr", "gjahr", "belnr"],
        hot_order_keys,
        received_so_far=running_sum("received"),
        billed_so_far=running_sum("billed"),
    ).select(
        "ebeln",
        "mblnr",
        when(~is_receipt, struct(*INVOICE_KEY)).alias("invoice"),
        when(is_receipt, col("received_so_far"))
        .otherwise(col("billed_so_far"))
        .alias("end"),
    )
    intervals = scan_groups(
        boundaries,
        ORDER_KEY,
        ["end", "mblnr"],
        hot_order_keys,
        start=previous("end"),
        next_receipt=following("mblnr"),
        next_invoice=following("invoice"),
    )
    invoice = coalesce("invoice", "next_invoice")
    return (
        intervals.select(
            "ebeln",
            coalesce("mblnr", "next_receipt").alias("mblnr"),
            *(invoice[name].alias(name) for name in INVOICE_KEY),
            as_total(as_total("end") - as_total("start")).alias("amount"),
        )
        .dropna()
        .filter("amount > 0")
    )


def invoice_latest_receipt(mseg: DataFrame, rbkp: DataFrame) -> DataFrame:
    """As-of join each invoice to its order's latest receipt on or before the invoice date.

    Receipts and invoices are unioned and sorted per order, avoiding a many-to-many join.
    """
    hot_order_keys = hot_orders(mseg, rbkp)
    receipts = mseg.filter(col("bwart") == GOODS_RECEIPT).select(
        "ebeln", col("budat").alias("day"), col("mblnr").alias("receipt")
    )
    invoices = rbkp.select(*INVOICE_KEY, "ebeln", col("bldat").alias("day"))
    events = union_by_name(receipts.filter(all_not_null("day")), invoices).filter(
        all_not_null("ebeln")
    )
    receipt_date = when(all_not_null("receipt"), col("day"))
    timeline = scan_groups(
        colocate(events, ORDER_KEY, hot_order_keys).distinct(),
        ORDER_KEY,
        # Receipts have a null invoice key, so they sort before invoices on the same day.
        ["day", *INVOICE_KEY, "receipt"],
        hot_order_keys,
        mblnr=previous("receipt"),
        gr_date=previous(receipt_date),
        next_gr_date=following(receipt_date),
    )
    status = (
        when(isnull("day"), "undated")
        .when(all_not_null("gr_date"), "matched")
        .when(all_not_null("next_gr_date"), "before_receipt")
        .otherwise("no_receipt")
    )
    invoices_without_order = invoices.filter(isnull("ebeln")).distinct()
    return union_by_name(
        timeline.filter(isnull("receipt")), invoices_without_order
    ).select(
        *INVOICE_KEY,
        "ebeln",
        "mblnr",
        "gr_date",
        datediff("day", "gr_date").alias("lag_days"),
        status.alias("status"),
    )


def late_invoice_restatement(rbkp: DataFrame) -> DataFrame:
    """Split each posting month's total into the amount known at close and the late-arriving amount."""
    days_late = days_after_month_end("entered_at", "budat")
    is_late = days_late > 0
    return (
        distinct_invoices(
            rbkp.filter(all_not_null("budat")), "budat", "netwr", "entered_at"
        )
        .groupBy(order_month("budat").alias("month"))
        .agg(
            count("*").alias("n_invoices"),
            count_if(is_late).alias("n_late"),
            total("netwr", ~is_late).alias("amount_at_close"),
            total("netwr", is_late).alias("late_amount"),
            F.max(when(is_late, days_late)).alias("max_days_late"),
        )
    )


def invoice_digit_audit(
    ekko: DataFrame, rbkp: DataFrame, min_invoices: int = 100
) -> DataFrame:
    """Test the leading digits of each vendor's invoice amounts against Benford's law.

    Amounts that are fabricated, or kept just below an approval limit, skew the digit distribution.
    The test uses the first non-zero digit of every non-zero amount, including credit notes. For
    vendors with ``enough_invoices``, a ``chi_square`` above 20.1 is significant at the 1% level.
    """
    leading_digit = regexp_substr(col("netwr").cast("string"), lit("[1-9]")).alias(
        "digit"
    )
    invoices = distinct_invoices(rbkp.filter(all_not_null("netwr")), "ebeln", "netwr")
    n = count("digit")
    expected = {digit: n * math.log10(1 + 1 / digit) for digit in range(1, 10)}
    residuals = {
        digit: count_if(col("digit") == str(digit)) - e for digit, e in expected.items()
    }
    residual_structs = [
        struct(value, lit(digit).alias("digit")) for digit, value in residuals.items()
    ]
    return (
        invoices.select("ebeln", leading_digit)
        .join(ekko.filter(all_not_null("lifnr")), "ebeln")
        .groupBy("lifnr")
        .agg(
            n.alias("n_invoices"),
            sum(ratio(residuals[digit] ** 2, e) for digit, e in expected.items()).alias(
                "chi_square"
            ),
            when(n > 0, greatest(*residual_structs)["digit"]).alias("favoured_digit"),
            (n >= min_invoices).alias("enough_invoices"),
        )
    )
