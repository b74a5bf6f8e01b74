"""Reconcile payments with invoices: payment proposals, days payable outstanding and open balances."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    encode,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lag,
    last_day,
    lead,
    lit,
    sequence,
    struct,
    substring,
    transform,
    trim,
    when,
    zeroifnull,
)

from spendline.analytics import NONE
from spendline.functions.columns import all_not_null, is_true, ratio, sum_counts
from spendline.functions.dates import offset_date, order_month
from spendline.functions.money import MONEY_TYPE, as_total, total
from spendline.functions.status import is_blocked
from spendline.functions.text import bill_number_key
from spendline.operators import clearing
from spendline.operators.calendar import fill_periods
from spendline.operators.frames import union_by_name
from spendline.sources.schemas import INVOICE_KEY
from spendline.sources.scratch import materialize

PAY = "pay"
LONG_OVERDUE_DAYS = 90
MIN_REFERENCE_LENGTH = 6
FLOWS = ["invoiced", "paid", "discount"]


def days_payable_outstanding(
    ekko: DataFrame, rbkp: DataFrame, payments: DataFrame, terms: DataFrame
) -> DataFrame:
    """Compute days from invoice to last payment, and discounts taken and missed, per vendor.

    Day and discount metrics only include invoices fully settled by payments that have a date.
    """
    payment_totals = (
        clearing.distinct_payments(
            payments.filter(all_not_null(*INVOICE_KEY, "paid_on")), "paid_on"
        )
        .groupBy(*INVOICE_KEY)
        .agg(
            total(clearing.cleared()).alias("cleared"),
            total("discount").alias("taken"),
            F.max("paid_on").alias("paid_on"),
        )
    )
    invoices = (
        clearing.vendor_invoices(
            ekko, rbkp.filter("netwr > 0 AND bldat IS NOT NULL"), "bldat"
        )
        .filter(all_not_null("lifnr"))
        .join(payment_totals, INVOICE_KEY, "left")
    )
    is_settled = col("cleared") >= col("netwr")
    days_to_pay = when(is_settled, datediff("paid_on", "bldat"))
    missed_discount = greatest(
        as_total(clearing.discount_offer()) - col("taken"), lit(0)
    )
    return (
        clearing.with_vendor_data(invoices, terms)
        .groupBy("lifnr")
        .agg(
            count("*").alias("n_invoices"),
            count(days_to_pay).alias("n_settled"),
            avg(days_to_pay).alias("avg_days"),
            ratio(F.sum(days_to_pay * col("netwr")), total("netwr", is_settled)).alias(
                "weighted_days"
            ),
            count_if(days_to_pay > zeroifnull("net_days")).alias("n_late"),
            total("taken", is_settled).alias("discount_taken"),
            total(missed_discount, is_settled).alias("discount_missed"),
        )
    )


def match_unapplied_payments(
    ekko: DataFrame, rbkp: DataFrame, payments: DataFrame
) -> DataFrame:
    """Match payments that reference no known invoice to candidates among the vendor's open invoices.

    Matches on a reference in the payment note take priority over matches on the open balance. Both
    are equi-joins on pre-aggregated invoices, with each note exploded into all substrings of the
    vendor's reference lengths. This avoids a many-to-many join between payments and invoices.
    """
    unapplied = materialize(
        clearing.distinct_payments(payments, "lifnr", "note")
        .join(rbkp.select(*INVOICE_KEY).distinct(), INVOICE_KEY, "left_anti")
        .select(
            "payment_id",
            "lifnr",
            bill_number_key("note").alias("note"),
            as_total(clearing.cleared()).alias("balance"),
        )
    )
    open_invoices = materialize(
        clearing.open_invoices(clearing.vendor_invoices(ekko, rbkp, "xblnr"), payments)
        .filter(all_not_null("lifnr"))
        .withColumn("reference", bill_number_key("xblnr"))
    )
    invoices_with_ref = open_invoices.filter(
        F.length("reference") >= MIN_REFERENCE_LENGTH
    )

    def find_candidates(
        keyed_payments: DataFrame, invoices: DataFrame, join_key: str, basis: str
    ) -> DataFrame:
        invoice_counts = invoices.groupBy("lifnr", join_key).agg(
            count("*").alias("n"), F.min(struct(*INVOICE_KEY)).alias("invoice")
        )
        match_aggs = [F.sum("n").alias("n"), F.min("invoice").alias("invoice")]
        return (
            keyed_payments.join(materialize(invoice_counts), ["lifnr", join_key])
            .groupBy("payment_id")
            .agg(struct(lit(basis).alias("basis"), *match_aggs).alias(basis))
        )

    def extract_substrings(length: Column) -> Column:
        starts = sequence(lit(1), F.length("note") - length + 1)
        return transform(
            starts, lambda start: substring("note", start, length).cast("string")
        )

    ref_lengths = invoices_with_ref.groupBy("lifnr").agg(
        collect_set(F.length("reference")).alias("lengths")
    )
    substrings = (
        clearing.with_vendor_data(
            unapplied.withColumn("note", encode("note", "UTF-8")), ref_lengths
        )
        .withColumn("length", explode("lengths"))
        .filter(col("length") <= F.length("note"))
        .withColumn(
            "reference", explode(array_distinct(extract_substrings(col("length"))))
        )
    )
    best_match = coalesce("reference", "amount")
    return (
        unapplied.join(
            find_candidates(substrings, invoices_with_ref, "reference", "reference"),
            "payment_id",
            "left",
        )
        .join(
            find_candidates(unapplied, open_invoices, "balance", "amount"),
            "payment_id",
            "left",
        )
        .select(
            "payment_id",
            coalesce(best_match["basis"], lit("none")).alias("basis"),
            zeroifnull(best_match["n"]).alias("n_candidates"),
            *(
                when(best_match["n"] == 1, best_match["invoice"][name]).alias(name)
                for name in INVOICE_KEY
            ),
        )
    )


def payment_proposal(
    ekko: DataFrame,
    rbkp: DataFrame,
    payments: DataFrame,
    terms: DataFrame,
    lfa1: DataFrame,
    run_date: date,
) -> DataFrame:
    """Return each open invoice with its ``balance``, cash ``discount`` and ``verdict`` on ``run_date``.

    Invoices are held as ``blocked``, ``incomplete`` (no date or bank account) or ``not_due`` (except
    credits and those that earn a discount). The rest are summed per vendor: if the total is positive
    they all get ``pay`` and that total as ``transfer_amount``, otherwise ``netted_out``.
    """
    invoices = clearing.vendor_invoices(ekko, rbkp, "bldat", "bstat")
    vendors = terms.join(lfa1.select("lifnr", "bank_acct"), "lifnr", "full")
    balance = col("balance")
    age = datediff(lit(run_date), "bldat")
    is_discount_eligible = expr("netwr > 0 AND discount_pct > 0 AND balance = netwr")
    discount = when(
        is_discount_eligible & (age <= col("discount_days")), clearing.discount_offer()
    )
    is_not_due = (balance > 0) & (col("discount") == 0) & (age < zeroifnull("net_days"))
    hold_reason = (
        when(is_blocked("bstat"), "blocked")
        .when(isnull("bldat") | ~is_true(trim("bank_acct") != ""), "incomplete")
        .when(is_not_due, "not_due")
    )
    classified = materialize(
        clearing.with_vendor_data(clearing.open_invoices(invoices, payments), vendors)
        .withColumn("discount", zeroifnull(discount).cast(MONEY_TYPE))
        .withColumn("verdict", hold_reason)
        .select(*INVOICE_KEY, "lifnr", "balance", "discount", "verdict", "bank_acct")
    )
    payable = classified.filter(isnull("verdict"))
    vendor_totals = payable.groupBy("lifnr").agg(
        total(balance - col("discount")).alias("transfer_amount")
    )
    with_transfers = clearing.with_vendor_data(
        payable, vendor_totals.filter("transfer_amount > 0")
    ).withColumn(
        "verdict", when(all_not_null("transfer_amount"), PAY).otherwise("netted_out")
    )
    return union_by_name(classified.filter(all_not_null("verdict")), with_transfers)


def with_booking_status(rbkp: DataFrame, payments: DataFrame) -> DataFrame:
    """Deduplicate payments and add the ``booked_on`` date, or the ``reason`` they can't be booked.

    The booking date is the later of the payment date and the invoice's posting date.
    """
    invoices = rbkp.select(*INVOICE_KEY, struct("budat").alias("invoice")).distinct()
    reason = (
        when(~all_not_null(*INVOICE_KEY), "no_invoice_named")
        .when(isnull("invoice"), "unknown_invoice")
        .when(isnull("invoice.budat"), "invoice_not_booked")
        .when(isnull("paid_on"), "undated")
    )
    booked_on = when(reason.isNull(), greatest("paid_on", "invoice.budat"))
    return (
        clearing.with_invoice_data(payments, invoices)
        .select(*payments.columns, reason.alias("reason"), booked_on.alias("booked_on"))
        .distinct()
    )


def monthly_invoice_balances(
    ekko: DataFrame,
    rbkp: DataFrame,
    booked_payments: DataFrame,
    terms: DataFrame,
    end_month: date,
) -> DataFrame:
    """Return a row per invoice and month in which it is booked, paid or enters a new aging bucket.

    Rows run through ``end_month`` and hold the month's ``FLOWS``, the closing (``now``) and opening
    (``before``) state, and ``is_last``. ``booked_payments`` comes from :func:`with_booking_status`.
    """
    invoices = clearing.vendor_invoices(
        ekko, rbkp.filter(all_not_null("budat")), "bldat", "budat"
    )

    def build_event(
        event_date: Column, invoiced_amount: Column, aging_bucket: int
    ) -> Column:
        month = when(
            event_date.isNotNull(), order_month(greatest(event_date, col("budat")))
        )
        fields = {
            "month": month,
            "invoiced": as_total(invoiced_amount),
            "lateness": lit(aging_bucket),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    overdue_from = offset_date("bldat", zeroifnull("net_days") + 1)
    invoice_events = array(
        build_event(col("budat"), col("netwr"), 0),
        build_event(overdue_from, lit(0), 1),
        build_event(overdue_from + LONG_OVERDUE_DAYS, lit(0), 2),
    )
    events = union_by_name(
        clearing.with_vendor_data(invoices, terms).select(
            *INVOICE_KEY,
            coalesce("lifnr", lit(NONE)).alias("lifnr"),
            inline(invoice_events),
        ),
        booked_payments.withColumns(
            {"month": order_month("booked_on"), "paid": col("amount")}
        ).select(*INVOICE_KEY, "month", "paid", "discount"),
    )
    # The window runs after aggregation, so it sees one row per month regardless of the payment count.
    running_window = Window.partitionBy(*INVOICE_KEY).orderBy("month")
    balance = col("balance")
    aging_bucket = F.max("lateness").over(running_window)
    closing_state = struct(
        balance.alias("closing_balance"),
        (balance != 0).cast("long").alias("n_open"),
        as_total(when((balance > 0) & (aging_bucket >= 1), balance)).alias("overdue"),
        as_total(when((balance > 0) & (aging_bucket >= 2), balance)).alias(
            "overdue_90"
        ),
    )
    return (
        events.filter(col("month") <= end_month)
        .groupBy(*INVOICE_KEY, "month")
        .agg(
            *(F.max(name).alias(name) for name in ("lifnr", "lateness")),
            *(total(name).alias(name) for name in FLOWS),
        )
        .withColumn(
            "balance",
            as_total(F.sum(expr("invoiced - paid - discount")).over(running_window)),
        )
        .withColumns(
            {"lifnr": F.max("lifnr").over(running_window), "now": closing_state}
        )
        .withColumn("before", lag("now").over(running_window))
        .withColumn("is_last", lead("month").over(running_window).isNull())
        .drop("lateness")
    )


def monthly_balances(invoice_balances: DataFrame, end_month: date) -> DataFrame:
    """Roll up :func:`monthly_invoice_balances` into each vendor's flows and balances for every month."""
    state_schema = invoice_balances.schema["now"].dataType
    running_window = Window.partitionBy("lifnr").orderBy("month")

    def sum_deltas(name: str) -> Column:
        return sum_counts(col(f"now.{name}") - zeroifnull(f"before.{name}")).alias(name)

    sparse_balances = (
        invoice_balances.groupBy("lifnr", "month")
        .agg(
            *(total(name).alias(name) for name in FLOWS),
            *map(sum_deltas, state_schema.names),
        )
        .withColumns(
            {
                f.name: F.sum(f.name).over(running_window).cast(f.dataType)
                for f in state_schema
            }
        )
    )
    return fill_periods(
        sparse_balances, "month", "month", lit(end_month), FLOWS, by=["lifnr"]
    ).select("lifnr", last_day("month").alias("month_end"), *FLOWS, *state_schema.names)
