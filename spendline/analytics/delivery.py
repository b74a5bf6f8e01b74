"""Delivery analytics: goods receipts, open order backlog and SLA performance."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    lit,
    product,
    sequence,
    struct,
    when,
)

from spendline.analytics import AS_OF
from spendline.functions.columns import (
    all_not_null,
    is_true,
    percent,
    ratio,
    sum_counts,
)
from spendline.functions.dates import order_month
from spendline.functions.money import as_total, total
from spendline.functions.status import sla_zone
from spendline.operators.calendar import fill_periods
from spendline.operators.flow import (
    LINE_COUNT,
    counted_lines,
    delivered_lines,
    distinct_orders,
    item_movements,
    order_lead_times,
)
from spendline.operators.metrics import FIRST_BIN, LAST_BIN
from spendline.operators.ordered import position, scan_groups
from spendline.operators.skew import count_rows, hot_keys
from spendline.sources.readers import Documents
from spendline.sources.schemas import ITEM_KEY


def open_order_aging(
    ekko: DataFrame, mseg: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Return orders without a receipt, with their age, SLA zone and per-vendor rank (oldest first)."""
    open_orders = (
        ekko.filter(col("bedat") <= as_of)
        .select("ebeln", "lifnr", "bedat", "netwr")
        .join(distinct_orders(mseg), "ebeln", "left_anti")
    )
    hot_vendor_keys = hot_keys(ekko, ["lifnr"], nulls=True)
    ranked = scan_groups(
        open_orders, ["lifnr"], ["bedat", "ebeln"], hot_vendor_keys, place=position()
    )
    age = datediff(lit(as_of), "bedat")
    return ranked.select(
        "ebeln",
        "lifnr",
        "netwr",
        age.alias("age_days"),
        sla_zone(age).alias("sla_zone"),
        when(all_not_null("lifnr"), col("place")).alias("vendor_position"),
    )


def receipt_quantity_match(ekpo: DataFrame, mseg: DataFrame) -> DataFrame:
    """Compare each item's ordered and net received quantity, and find when it was first complete."""
    movements = item_movements(mseg, n_rows=count_rows(ekpo, mseg))
    # Pre-aggregate so each item's window partition has at most one row per day.
    daily_net = movements.groupBy(*ITEM_KEY, "budat").agg(
        F.sum("quantity").alias("net")
    )
    running_window = Window.partitionBy(*ITEM_KEY).orderBy(asc_nulls_last("budat"))
    ordered_qty = col("ordered_qty")
    received_qty = col("received_qty")
    is_fully_received = (ordered_qty > 0) & (col("net_so_far") >= ordered_qty)
    status = (
        when(~is_true(ordered_qty > 0), "no_quantity")
        .when(received_qty <= 0, "open")
        .when(received_qty < ordered_qty, "short")
        .when(received_qty == ordered_qty, "complete")
        .otherwise("over")
    )
    return (
        ekpo.select(*ITEM_KEY, col("menge").alias("ordered_qty"))
        .join(daily_net, ITEM_KEY, "left")
        .withColumn("net_so_far", F.sum("net").over(running_window))
        .groupBy(*ITEM_KEY, "ordered_qty")
        .agg(
            sum_counts("net").alias("received_qty"),
            F.min(when(is_fully_received, col("budat"))).alias("completed_on"),
        )
        .select(
            *ITEM_KEY, ordered_qty, received_qty, status.alias("status"), "completed_on"
        )
    )


def _placed_orders(ekko: DataFrame, mseg: DataFrame, as_of: date) -> DataFrame:
    """Return orders placed for a plant by ``as_of``, with ``closed_on`` set if received by then."""
    orders = ekko.filter(all_not_null("werks")).filter(col("bedat") <= as_of)
    closed_on = when(col("first_gr_date") <= as_of, greatest("first_gr_date", "bedat"))
    return order_lead_times(orders, mseg).withColumn("closed_on", closed_on)


def daily_open_backlog(
    ekko: DataFrame, mseg: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Compute the count and value of orders awaiting their first receipt, per plant and day.

    Each order emits a +1 event when it opens and a -1 event when it closes. The backlog is their
    running sum, which avoids exploding an order into one row for every day it is open.
    """
    events = [
        struct(col(date_col).alias("day"), lit(sign).alias("sign"))
        for date_col, sign in (("bedat", 1), ("closed_on", -1))
    ]
    sign = col("sign")
    running_window = Window.partitionBy("werks").orderBy("day")
    sparse_backlog = (
        _placed_orders(ekko, mseg, as_of)
        .select("werks", "netwr", inline(array(*events)))
        .filter(all_not_null("day"))
        .groupBy("werks", "day")
        .agg(
            count_if(sign > 0).alias("opened"),
            count_if(sign < 0).alias("closed"),
            total(col("netwr") * sign).alias("value_change"),
        )
        .select(
            "werks",
            "day",
            "opened",
            "closed",
            F.sum(col("opened") - col("closed"))
            .over(running_window)
            .alias("open_orders"),
            as_total(F.sum("value_change").over(running_window)).alias("open_value"),
        )
    )
    return fill_periods(
        sparse_backlog, "day", "day", lit(as_of), ["opened", "closed"], by=["werks"]
    )


def receipt_survival_curve(
    ekko: DataFrame, mseg: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Compute the Kaplan-Meier probability that an order is undelivered after N days, per plant."""
    duration = datediff(coalesce("closed_on", lit(as_of)), "bedat")
    plant_window = Window.partitionBy("werks")
    conditional_survival = 1 - ratio("n_received", "n_waiting")
    return (
        _placed_orders(ekko, mseg, as_of)
        .groupBy("werks", duration.alias("lead_days"))
        .agg(count("*").alias("n_orders"), count("closed_on").alias("n_received"))
        .withColumn(
            "n_waiting", F.sum("n_orders").over(plant_window.orderBy(desc("lead_days")))
        )
        .filter("n_received > 0")
        .select(
            "werks",
            "lead_days",
            "n_waiting",
            "n_received",
            product(conditional_survival)
            .over(plant_window.orderBy("lead_days"))
            .alias("still_open"),
        )
    )


def sla_zones_by_plant_month(docs: Documents) -> DataFrame:
    """Count lines per plant and order month, pivoted by SLA zone."""
    zone_counts = [
        sum_counts(LINE_COUNT, col("sla_zone") == zone).alias(f"{zone}_lines")
        for zone in ("open", "on_time", "at_risk", "breach")
    ]
    n_delivered = col("on_time_lines") + col("at_risk_lines") + col("breach_lines")
    return (
        counted_lines(docs)
        .filter(all_not_null("werks", "bedat"))
        .groupBy("werks", order_month("bedat").alias("month"))
        .agg(*zone_counts)
        .withColumn("open_pct", percent("open_lines", n_delivered + col("open_lines")))
        .withColumn("on_time_pct", percent("on_time_lines", n_delivered))
    )


def sla_threshold_sweep(
    docs: Documents, lo: int = FIRST_BIN, hi: int = LAST_BIN
) -> DataFrame:
    """Compute each material group's on-time rate for every SLA threshold from ``lo`` to ``hi`` days."""
    return (
        delivered_lines(counted_lines(docs, ["matkl"]))
        .filter(all_not_null("matkl"))
        .groupBy("matkl", "lead_time_days")
        .agg(sum_counts(LINE_COUNT).alias(LINE_COUNT))
        .withColumn("sla_days", explode(sequence(lit(lo), lit(hi))))
        .groupBy("matkl", "sla_days")
        .agg(
            sum_counts(LINE_COUNT).alias("delivered_lines"),
            sum_counts(LINE_COUNT, col("lead_time_days") <= col("sla_days")).alias(
                "on_time_lines"
            ),
        )
        .withColumn("on_time_rate", percent("on_time_lines", "delivered_lines"))
    )
