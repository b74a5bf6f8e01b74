"""Vendor performance metrics and spend trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    col,
    count_if,
    datediff,
    lag,
    lead,
    lit,
    percentile,
    posexplode,
    sqrt,
    struct,
    trunc,
    when,
)

from spendline.functions.columns import all_not_null, percent, ratio, sum_counts
from spendline.functions.dates import month_number
from spendline.functions.status import SLA_DAYS
from spendline.operators.calendar import fill_periods
from spendline.operators.flow import item_movements, order_lead_times
from spendline.operators.metrics import monthly_totals, rolling_spend
from spendline.operators.ordered import running_sum, scan_groups
from spendline.operators.skew import colocate, count_rows, hot_keys
from spendline.sources.schemas import ITEM_KEY, ORDER_KEY
from spendline.sources.scratch import materialize

_MAX_BROADCAST_PLANTS = 100_000


def _orders_with_lead_time(ekko: DataFrame, mseg: DataFrame) -> DataFrame:
    """Return orders with a non-null vendor and lead time to first receipt."""
    return order_lead_times(ekko.filter(all_not_null("lifnr")), mseg).filter(
        all_not_null("lead_days")
    )


def vendor_lead_time_percentiles(ekko: DataFrame, mseg: DataFrame) -> DataFrame:
    """Compute the exact median, p90, maximum and standard deviation of lead time per vendor.

    The statistics come from a histogram of lead days, which stays small for any vendor.
    """
    days = col("lead_days").cast("decimal(10,0)")
    frequency = col("count")
    n = F.sum(frequency)
    days_sum = F.sum(days * frequency)
    squares_sum = F.sum(days * days * frequency)
    percentiles = percentile("lead_days", [0.5, 0.9], frequency)
    return (
        _orders_with_lead_time(ekko, mseg)
        .groupBy("lifnr", "lead_days")
        .count()
        .groupBy("lifnr")
        .agg(
            n.alias("n_orders"),
            percentiles[0].alias("p50_days"),
            percentiles[1].alias("p90_days"),
            F.max("lead_days").alias("max_days"),
            sqrt(
                ratio(squares_sum * n - days_sum * days_sum, n.cast("double") * (n - 1))
            ).alias("stddev_days"),
        )
    )


def vendor_late_streaks(
    ekko: DataFrame, mseg: DataFrame, sla_days: int = SLA_DAYS, min_orders: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_orders`` consecutive orders where a vendor missed the SLA."""
    on_time = col("lead_days") <= sla_days
    # Gaps and islands: late orders in one streak share the same running count of on-time orders.
    with_streak_ids = scan_groups(
        _orders_with_lead_time(ekko, mseg).select(
            "lifnr", "bedat", "ebeln", "lead_days"
        ),
        ["lifnr"],
        ["bedat", "ebeln"],
        hot_keys(ekko, ["lifnr"]),
        run=running_sum(on_time.cast("int")),
    )
    first, last = (agg_func(struct("bedat", "ebeln")) for agg_func in (F.min, F.max))
    return (
        with_streak_ids.filter(~on_time)
        .groupBy("lifnr", "run")
        .agg(
            first["ebeln"].alias("first_ebeln"),
            last["ebeln"].alias("last_ebeln"),
            first["bedat"].alias("first_date"),
            last["bedat"].alias("last_date"),
            F.count("*").alias("n_orders"),
            F.max("lead_days").alias("max_lead_days"),
        )
        .filter(col("n_orders") >= min_orders)
        .drop("run")
    )


def vendor_on_time_in_full(
    ekko: DataFrame, ekpo: DataFrame, mseg: DataFrame, sla_days: int = SLA_DAYS
) -> DataFrame:
    """Compute each vendor's OTIF rate: the percentage of items received in full within the SLA."""
    n_rows = count_rows(ekko, ekpo, mseg)
    ordered_items = ekpo.filter("menge > 0").select(*ITEM_KEY, "menge")
    headers = ekko.filter(all_not_null("lifnr", "bedat")).select(
        "ebeln", "lifnr", "bedat"
    )
    items = colocate(ordered_items, ORDER_KEY, hot_keys(ekpo, ORDER_KEY), n_rows).join(
        headers, "ebeln"
    )
    movements = item_movements(mseg, n_rows=n_rows)
    daily_receipts = movements.groupBy(*ITEM_KEY, "budat").agg(
        F.sum("quantity").alias("net")
    )
    on_time = datediff("budat", "bedat") <= sla_days
    return (
        items.join(daily_receipts, ITEM_KEY, "left")
        .groupBy(*ITEM_KEY, "lifnr", "menge")
        .agg(
            (sum_counts("net") >= col("menge")).alias("in_full"),
            (sum_counts("net", on_time) >= col("menge")).alias("full_in_time"),
        )
        .groupBy("lifnr")
        .agg(
            F.count("*").alias("n_items"),
            count_if("in_full").alias("n_in_full"),
            count_if(col("in_full") & col("full_in_time")).alias("n_on_time_in_full"),
        )
        .withColumn("otif_rate", percent("n_on_time_in_full", "n_items"))
    )


def plant_adjusted_lead_time(
    ekko: DataFrame, mseg: DataFrame, n_iterations: int = 10
) -> DataFrame:
    """Compute each vendor's mean lead time, both raw and adjusted for plant effects.

    Vendor and plant effects are fitted by alternating least squares for ``n_iterations``, on data
    aggregated to one row per vendor and plant.
    """
    vendor_plant_totals = materialize(
        _orders_with_lead_time(ekko.filter(all_not_null("werks")), mseg)
        .groupBy("lifnr", "werks")
        .agg(F.count("*").alias("n"), F.sum("lead_days").alias("days"))
    )
    can_broadcast = (
        vendor_plant_totals.select("werks").distinct().count() <= _MAX_BROADCAST_PLANTS
    )
    # When the plant effects are broadcast, every iteration reuses this shuffle.
    by_vendor = vendor_plant_totals.filter(all_not_null("werks")).repartition("lifnr")
    vendor_window = Window.partitionBy("lifnr")
    n = col("n")
    days = col("days")
    adjusted_sum = F.sum(days - n * col("effect"))
    fitted = by_vendor.withColumn("effect", lit(0.0))
    for _ in range(n_iterations - 1):
        effects = (
            fitted.withColumn(
                "level", adjusted_sum.over(vendor_window) / F.sum(n).over(vendor_window)
            )
            .groupBy("werks")
            .agg((F.sum(days - n * col("level")) / F.sum(n)).alias("effect"))
        )
        fitted = by_vendor.join(
            broadcast(effects) if can_broadcast else effects, "werks"
        )
    return fitted.groupBy("lifnr").agg(
        F.sum(n).alias("n_orders"),
        ratio(F.sum(days), F.sum(n)).alias("raw_days"),
        ratio(adjusted_sum, F.sum(n)).alias("adjusted_days"),
    )


def vendor_monthly_trend(ekko: DataFrame) -> DataFrame:
    """Compute monthly spend per vendor with its rolling mean, prior-year value and monthly rank."""
    monthly = materialize(monthly_totals(ekko, "lifnr"))
    # Rank distinct values rather than vendors so that many tied rows don't land in a single task.
    ranks = scan_groups(
        monthly.groupBy("month", "po_value").agg(F.count("*").alias("tied")),
        ["month"],
        [-col("po_value")],
        hot_keys(monthly, ["month"]),
        at_or_above=running_sum("tied"),
    ).select(
        "month", "po_value", (col("at_or_above") - col("tied") + 1).alias("spend_rank")
    )
    prior_year_window = (
        Window.partitionBy("lifnr")
        .orderBy(month_number("month"))
        .rangeBetween(-12, -12)
    )
    return (
        rolling_spend(monthly, "lifnr")
        .withColumn("prior_year_value", F.max("po_value").over(prior_year_window))
        .join(ranks, ["month", "po_value"])
        .select(
            "lifnr",
            "month",
            "po_value",
            "po_count",
            "rolling_avg",
            "prior_year_value",
            "spend_rank",
        )
    )


def vendor_base_changes(ekko: DataFrame) -> DataFrame:
    """Count new, retained, returning and lapsed vendors per quarter."""
    quarter = col("quarter_start")
    change = col("change")
    vendor_window = Window.partitionBy("lifnr").orderBy(quarter)
    prev_active = lag(quarter).over(vendor_window)
    next_active = lead(quarter).over(vendor_window)
    active_status = (
        when(prev_active.isNull(), "new")
        .when(prev_active == add_months(quarter, -3), "retained")
        .otherwise("returned")
    )
    lapsed_status = when(~next_active.eqNullSafe(add_months(quarter, 3)), "lapsed")
    counts = {"n_active": count_if(change != "lapsed")} | {
        f"n_{kind}": count_if(change == kind)
        for kind in ("new", "retained", "returned", "lapsed")
    }
    quarterly = (
        ekko.filter(all_not_null("lifnr", "bedat"))
        .select("lifnr", trunc("bedat", "quarter").alias("quarter_start"))
        .distinct()
        .select(quarter, array(active_status, lapsed_status).alias("changes"))
        .select(quarter, posexplode("changes").alias("quarters_later", "change"))
        .groupBy(add_months(quarter, col("quarters_later") * 3).alias("quarter_start"))
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    last_active = F.max(when(col("n_active") > 0, quarter)).over(Window.partitionBy())
    return fill_periods(
        quarterly, "quarter_start", "quarter", last_active, zero=list(counts)
    )
