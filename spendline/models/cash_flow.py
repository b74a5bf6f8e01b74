"""Weekly cash outflow forecast for orders already placed.

A *position* is an amount owed: an invoice, reduced by payments, or an order, reduced by invoices.
Its state captures the outstanding fraction and the time until it is due. The model uses historical
snapshots to estimate, per state, the fraction of value paid in each subsequent week, and applies
these payout rates to current positions. A state with no history backs off to the closest coarser
state that has been observed.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    log2,
    min_by,
    nullifzero,
    posexplode,
    sequence,
    signum,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from spendline.functions.columns import all_not_null, is_true, ratio, sum_counts
from spendline.functions.dates import offset_date
from spendline.functions.money import TOTAL_TYPE, as_total, total
from spendline.functions.status import is_blocked
from spendline.operators import clearing
from spendline.operators.flow import distinct_invoices
from spendline.operators.frames import union_by_name
from spendline.sources.schemas import INVOICE_KEY, ORDER_KEY
from spendline.sources.scratch import materialize

FORECAST_START = date(2025, 7, 1)
HORIZON_WEEKS = 13

# Week offsets from the cutoff whose horizon is fully observed: every second week over one year.
_LOOKBACK_WEEKS = range(-HORIZON_WEEKS, -HORIZON_WEEKS - 53, -2)
# State columns, from most to least informative. A coarser state uses a prefix of this list.
_STATE_COLUMNS = ["is_open", "kind", "quarters_left", "due_in", "has_discount"]


def cash_outflow_forecast(
    ekko: DataFrame,
    rbkp: DataFrame,
    payments: DataFrame,
    terms: DataFrame,
    cutoff: date = FORECAST_START,
) -> DataFrame:
    """Return forecast and actual payments per purchasing organisation and week from ``cutoff``.

    Both cover orders entered before the cutoff. The forecast uses no data entered later.
    """

    def week_offset(name: str) -> Column:
        return floor(datediff(col(name).cast("date"), lit(cutoff)) / 7).cast("int")

    ekko, rbkp, payments = (
        df.withColumn("entered", week_offset("entered_at"))
        for df in (ekko, rbkp, payments)
    )
    orders = ekko.filter("entered < 0 AND ekorg IS NOT NULL")
    invoices = materialize(
        distinct_invoices(rbkp, "ebeln", "netwr", "bldat", "bstat", "entered").join(
            orders.select("ebeln", "ekorg", "lifnr"), "ebeln"
        )
    )
    weekly_payments = materialize(
        clearing.distinct_payments(payments, "paid_on", "entered")
        .groupBy(*INVOICE_KEY, "entered", week_offset("paid_on").alias("week"))
        .agg(
            count("*").alias("n_payments"),
            total("amount").alias("cash"),
            total(clearing.cleared()).alias("reduces"),
        )
        .join(
            invoices.selectExpr(*INVOICE_KEY, "ebeln", "ekorg", "entered AS billed"),
            INVOICE_KEY,
        )
    )
    positions = _positions(
        orders,
        invoices.filter("entered < 0"),
        weekly_payments.filter("entered < 0 AND billed < 0"),
    )
    has_discount = is_true(col("discount_pct") > 0)
    term_days = when(has_discount, least("discount_days", "net_days")).otherwise(
        col("net_days")
    )
    positions = materialize(
        clearing.with_vendor_data(positions, terms)
        .withColumn("due", offset_date("dated", zeroifnull(term_days)))
        .withColumns(
            {
                "due": coalesce(week_offset("due"), "entered"),
                "has_discount": has_discount,
            }
        )
    )

    forecast_weeks = explode(sequence(lit(0), lit(HORIZON_WEEKS - 1))).alias("week")
    week_starts = lit([cutoff + timedelta(weeks=n) for n in range(HORIZON_WEEKS)])
    return (
        union_by_name(
            orders.select("ekorg").distinct().select("*", forecast_weeks),
            _expected_outflows(positions),
            weekly_payments,
        )
        .filter(col("week").between(0, HORIZON_WEEKS - 1))
        .groupBy("ekorg", get(week_starts, "week").alias("week_start"))
        .agg(
            total("expected").cast("double").alias("forecast_amount"),
            sum_counts("n_payments").alias("n_payments"),
            total("cash").alias("actual_amount"),
        )
    )


def _positions(
    orders: DataFrame, invoices: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return positions with their transactions (``moves``), summed per entry and payment week."""

    def with_transactions(
        positions: DataFrame, join_keys: list[str], transactions: DataFrame
    ) -> DataFrame:
        transaction = struct("entered", "week", "reduces", "cash")
        transactions_by_key = (
            transactions.groupBy(*join_keys, "entered", "week")
            .agg(total("reduces").alias("reduces"), total("cash").alias("cash"))
            .groupBy(*join_keys)
            .agg(collect_list(transaction).alias("moves"))
        )
        return positions.join(transactions_by_key, join_keys, "left").select(
            "kind", "ekorg", "lifnr", "netwr", "dated", "entered", "moves"
        )

    # Payments are attributed to the order if their invoice was not yet entered at snapshot time.
    billing = union_by_name(
        invoices.selectExpr("ebeln", "entered", "netwr AS reduces"),
        payments.selectExpr("ebeln", "billed AS entered", "week", "cash"),
    )
    kind = when(is_blocked("bstat"), "blocked invoice").otherwise("invoice")
    orders = orders.withColumns({"kind": lit("order"), "dated": col("bedat")})
    invoices = invoices.withColumns({"kind": kind, "dated": col("bldat")})
    return union_by_name(
        with_transactions(orders, ORDER_KEY, billing),
        with_transactions(invoices, INVOICE_KEY, payments),
    )


def _position_snapshots(positions: DataFrame, weeks: list[int]) -> DataFrame:
    """Build point-in-time snapshots of the positions at the start of each week (``origin``)."""
    prior_transactions = F.filter("moves", lambda txn: txn["entered"] < col("origin"))
    settled_amount = aggregate(
        prior_transactions["reduces"],
        as_total(lit(0)),
        lambda acc, x: as_total(acc + x),
    )
    open_fraction = 1 - ratio(as_total(settled_amount), "netwr")
    return (
        positions.withColumn("origin", explode(lit(weeks)))
        .filter("entered < origin")
        .withColumns(
            {
                # Zero or null values get a separate state, whose payout rates are absolute amounts.
                "value": coalesce(nullifzero("netwr").cast("double"), lit(1.0)),
                "is_open": open_fraction > 1 / 8,
                "quarters_left": _linear_log_bucket(4 * open_fraction, 4),
                "due_in": _linear_log_bucket(col("due") - col("origin"), HORIZON_WEEKS),
            }
        )
    )


def _linear_log_bucket(value: Column, limit: int) -> Column:
    """Bucket a value linearly within +/- ``limit`` and on a log2 scale beyond it."""
    log_bucket = signum(value) * (limit + floor(log2(F.abs(value) / limit)))
    return when(F.abs(value) > limit, log_bucket).otherwise(F.round(value)).cast("int")


def _exact_sum(value: Column) -> Column:
    return F.sum(value.cast("decimal(28,4)")).cast("double")


def _expected_outflows(positions: DataFrame) -> DataFrame:
    """Compute the ``expected`` outflow per ``ekorg``, ``week`` and position state."""
    state = struct(*_STATE_COLUMNS).alias("state")
    value = col("value")
    # Square-root weighting favours large positions without letting one dominate a payout rate.
    weight = sqrt(F.abs(value))
    snapshots = _position_snapshots(positions, list(_LOOKBACK_WEEKS)).select(
        state, value, "origin", "moves"
    )
    outcomes = (
        snapshots.select("state", value, "origin", inline("moves"))
        .filter("entered >= origin")
        .groupBy("state", (col("week") - col("origin")).alias("week"))
        .agg(_exact_sum(col("cash") / value * weight).alias("cost"))
        .filter(col("week").between(0, HORIZON_WEEKS - 1))
    )
    history = materialize(
        union_by_name(
            outcomes, snapshots.groupBy("state").agg(_exact_sum(weight).alias("seen"))
        )
    ).select("*", _explode_backoff_states())
    state_weights = history.groupBy("coarser").agg(
        _exact_sum(col("seen")).alias("seen")
    )
    grouped_costs = history.filter(all_not_null("week")).groupBy("coarser", "week")
    return (
        _position_snapshots(positions, [0])
        .groupBy("ekorg", state)
        .agg(_exact_sum(value).alias("value"))
        .select("*", _explode_backoff_states())
        .join(state_weights, "coarser")
        .groupBy("ekorg", "state", "value")
        .agg(min_by(struct("coarser", "seen"), "level").alias("closest"))
        .select("ekorg", "value", "closest.*")
        .join(grouped_costs.agg(_exact_sum(col("cost")).alias("cost")), "coarser")
        .select(
            "ekorg",
            "week",
            (value * ratio("cost", "seen")).try_cast(TOTAL_TYPE).alias("expected"),
        )
    )


def _explode_backoff_states() -> Column:
    """Explode ``state`` into a ``coarser`` state per ``level``, nulling that many trailing fields."""

    def mask_state(retained_cols: list[str]) -> Column:
        return struct(
            *(
                when(lit(n in retained_cols), col("state")[n]).alias(n)
                for n in _STATE_COLUMNS
            )
        )

    prefix_sizes = range(len(_STATE_COLUMNS), 0, -1)
    levels = (
        mask_state(_STATE_COLUMNS[:size]).withField("n_parts", lit(size))
        for size in prefix_sizes
    )
    return posexplode(array(*levels)).alias("level", "coarser")
