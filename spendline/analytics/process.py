"""Order process analytics: cycle times, match status, process variants and split orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    floor,
    greatest,
    lag,
    last_day,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from spendline.functions.columns import (
    all_not_null,
    is_true,
    percent,
    ratio,
    sum_counts,
)
from spendline.functions.dates import order_month, seconds_between, working_days
from spendline.functions.money import as_total, total
from spendline.functions.status import REVERSAL
from spendline.operators.calendar import fill_periods
from spendline.operators.flow import hot_orders, order_lead_times
from spendline.operators.frames import union_by_name
from spendline.operators.ordered import previous, scan_groups
from spendline.operators.skew import colocate
from spendline.sources.schemas import ORDER_KEY, TIME

# Step codes for order, receipt, reversal and invoice. Their sequence breaks timestamp ties.
STEP_LETTERS = "ORXI"

BURST_GAP_MINUTES = 30


def order_cycle_times(ekko: DataFrame, mseg: DataFrame, rbkp: DataFrame) -> DataFrame:
    """Compute the days from each order to its first receipt, last receipt and first invoice."""
    receipts = mseg.groupBy("ebeln").agg(
        F.min("budat").alias("first"), F.max("budat").alias("last")
    )
    invoices = rbkp.groupBy("ebeln").agg(F.min("bldat").alias("billed"))
    return (
        ekko.join(receipts, "ebeln", "left")
        .join(invoices, "ebeln", "left")
        .select(
            "ebeln",
            datediff("first", "bedat").alias("to_first_receipt"),
            datediff("last", "bedat").alias("to_last_receipt"),
            datediff("billed", "bedat").alias("to_first_invoice"),
            datediff("billed", "first").alias("receipt_to_invoice"),
            working_days("bedat", "first").alias("working_days"),
        )
    )


def _latest_month(*date_cols: str) -> Column:
    """Return the month of the latest date in ``date_cols``, or null if any of them is null."""
    return when(all_not_null(*date_cols), order_month(greatest(*date_cols)))


def month_end_match_status(
    ekko: DataFrame, mseg: DataFrame, rbkp: DataFrame
) -> DataFrame:
    """Return month-end snapshots of three-way match status and open exposure.

    Status changes are counted per month and accumulated with running sums, which avoids
    exploding each order into one row per month.
    """
    orders = ekko.filter(all_not_null("bedat")).select("ebeln", "bedat", "netwr")
    monthly_invoices = (
        rbkp.filter(all_not_null("bldat"))
        .groupBy("ebeln", order_month("bldat").alias("billed_in"))
        .agg(F.sum("netwr").alias("invoiced"))
    )
    first_invoice_dates = rbkp.groupBy("ebeln").agg(F.min("bldat").alias("billed_on"))
    stage_months = array(
        order_month("bedat"),
        _latest_month("bedat", "first_gr_date"),
        _latest_month("bedat", "first_gr_date", "billed_on"),
    )
    order_events = (
        order_lead_times(orders, mseg)
        .join(first_invoice_dates, "ebeln", "left")
        .select("netwr", posexplode(stage_months).alias("stage", "month"))
    )
    invoice_events = monthly_invoices.join(orders, "ebeln").select(
        _latest_month("bedat", "billed_in").alias("month"), "invoiced"
    )
    stage = col("stage")
    monthly_deltas = (
        union_by_name(order_events, invoice_events)
        .filter(all_not_null("month"))
        .groupBy("month")
        .agg(
            count_if(stage == 0).alias("placed"),
            count_if(stage == 1).alias("received"),
            count_if(stage == 2).alias("completed"),
            (total("netwr", stage == 0) - total("invoiced")).alias("exposure"),
        )
    )
    placed, received, completed, exposure = (
        F.sum(name).over(Window.orderBy("month"))
        for name in ("placed", "received", "completed", "exposure")
    )
    snapshots = monthly_deltas.select(
        "month",
        F.max(when(col("placed") > 0, col("month")))
        .over(Window.partitionBy())
        .alias("last"),
        completed.alias("fully_processed"),
        (received - completed).alias("gr_no_invoice"),
        (placed - received).alias("open_po"),
        as_total(exposure).alias("open_exposure"),
    )
    return fill_periods(snapshots, "month", "month", col("last"), zero=[]).select(
        last_day("month").alias("month_end"),
        "fully_processed",
        "gr_no_invoice",
        "open_po",
        "open_exposure",
    )


def document_flow_variants(
    ekko: DataFrame, mseg: DataFrame, rbkp: DataFrame
) -> DataFrame:
    """Return process variants (document sequences like ``O>R>I``) with frequency and duration.

    Only step transitions are collected, regardless of how many documents an order has.
    """
    order, receipt, reversal, invoice = (lit(step) for step in range(len(STEP_LETTERS)))

    def to_events(df: DataFrame, step: Column) -> DataFrame:
        return df.filter(all_not_null("ebeln")).select(
            "ebeln", "entered_at", step.alias("step")
        )

    skewed_keys = hot_orders(mseg, rbkp)
    all_events = union_by_name(
        to_events(ekko, order),
        to_events(mseg, when(col("bwart") == REVERSAL, reversal).otherwise(receipt)),
        to_events(rbkp, invoice),
    )
    timeline = scan_groups(
        colocate(all_events, ORDER_KEY, skewed_keys).distinct(),
        ORDER_KEY,
        ["entered_at", "step"],
        skewed_keys,
        step_before=previous("step"),
    )
    transition = when(
        ~col("step").eqNullSafe(col("step_before")), struct("entered_at", "step")
    )
    step_codes = transform(
        sort_array(collect_list(transition)),
        lambda event: lit(list(STEP_LETTERS))[event["step"]],
    )
    total_orders = ekko.agg(count("*")).scalar()
    return (
        timeline.groupBy("ebeln")
        .agg(
            array_join(step_codes, ">").alias("variant"),
            seconds_between(F.min("entered_at"), F.max("entered_at")).alias("seconds"),
            bool_or(col("step") == order).alias("has_header"),
        )
        .filter("has_header")
        .groupBy("variant")
        .agg(count("*").alias("n_orders"), F.sum("seconds").alias("seconds"))
        .select(
            "variant",
            "n_orders",
            percent("n_orders", total_orders).alias("share_pct"),
            (ratio("seconds", "n_orders") / 3600).alias("avg_hours"),
        )
    )


def split_order_bursts(
    ekko: DataFrame, gap_minutes: int = BURST_GAP_MINUTES, min_orders: int = 2
) -> DataFrame:
    """Sessionize orders per vendor and plant into bursts with gaps of at most ``gap_minutes``.

    Orders in the same ``gap_minutes``-wide time bucket always belong to the same burst, so they
    are pre-aggregated. The date range then bounds the window size, even for the busiest vendor.
    """
    gap_seconds = gap_minutes * 60
    bucket = floor(
        seconds_between(lit("1970-01-01").cast(TIME), "entered_at") / gap_seconds
    )
    time_window = Window.partitionBy("lifnr", "werks").orderBy("slot")
    idle_seconds = seconds_between(
        lag("ended_at").over(time_window), "first.entered_at"
    )
    return (
        ekko.filter(all_not_null("lifnr", "werks"))
        .groupBy("lifnr", "werks", bucket.alias("slot"))
        .agg(
            F.min(struct("entered_at", "ebeln")).alias("first"),
            F.max("entered_at").alias("ended_at"),
            count("*").alias("n_orders"),
            F.sum("netwr").alias("total_value"),
            F.max("netwr").alias("max_value"),
        )
        .withColumn("starts_burst", ~is_true(idle_seconds <= gap_seconds))
        .withColumn("burst", count_if("starts_burst").over(time_window))
        .groupBy("lifnr", "werks", "burst")
        .agg(
            F.min("first").alias("first"),
            F.max("ended_at").alias("ended_at"),
            sum_counts("n_orders").alias("n_orders"),
            total("total_value").alias("total_value"),
            F.max("max_value").alias("max_value"),
        )
        .filter(col("n_orders") >= min_orders)
        .select(
            col("first.ebeln").alias("first_ebeln"),
            "lifnr",
            "werks",
            col("first.entered_at").alias("started_at"),
            "ended_at",
            "n_orders",
            "total_value",
            "max_value",
        )
    )
