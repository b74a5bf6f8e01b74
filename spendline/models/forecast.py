"""Monthly order count and spend forecast per plant."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, greatest, lit, posexplode, zeroifnull

from spendline.functions.columns import sum_counts
from spendline.functions.dates import month_number
from spendline.functions.money import as_total
from spendline.models import SCORE_DECIMALS
from spendline.operators.metrics import monthly_totals
from spendline.sources.scratch import materialize

FORECAST_FROM = date(2025, 7, 1)

_RECENT_MONTHS = 6
_SEASON_YEARS = 3
# Prior weight, in orders, for shrinking a plant's mean order value towards the company mean.
_PRIOR_ORDERS = 1000


def plant_spend_forecast(
    ekko: DataFrame, first_month: date = FORECAST_FROM, months: int = 6
) -> DataFrame:
    """Forecast order count and value per plant and month, alongside the actuals.

    Plant-level data is too noisy to estimate seasonality, so the company-wide order count is
    forecast and then allocated by each plant's share of the last twelve months. Only orders before
    the first forecast month are used for training.
    """
    if not 1 <= months <= 12:
        raise ValueError(f"months must lie between 1 and 12, not {months}")
    start = lit(first_month.replace(day=1))
    offset = col("offset")
    months_ahead = month_number("month") - month_number(start)
    monthly = materialize(
        monthly_totals(ekko, "werks").withColumn("offset", months_ahead)
    )
    history = monthly.filter(offset < 0)
    in_lookback = offset >= -12 * _SEASON_YEARS - _RECENT_MONTHS
    company_totals = (
        history.filter(in_lookback)
        .groupBy(offset)
        .sum("po_count", "po_value")
        .collect()
    )
    counts = {month: count for month, count, _ in company_totals}
    mean_value = float(sum(value for _, _, value in company_totals)) / max(
        sum(counts.values()), 1
    )
    last_year_count = max(sum(counts.get(month, 0) for month in range(-12, 0)), 1)
    forecast_ratios = [
        _forecast_company_order_count(counts, month) / last_year_count
        for month in range(months)
    ]

    smoothed_order_value = (
        F.sum("po_value").cast("double") + mean_value * _PRIOR_ORDERS
    ) / (F.sum("po_count") + _PRIOR_ORDERS)
    count = col("last_year") * col("outlook")
    return (
        history.groupBy("werks")
        .agg(
            sum_counts("po_count", offset >= -12).alias("last_year"),
            greatest(smoothed_order_value, lit(0.0)).alias("order_value"),
        )
        .select("*", posexplode(lit(forecast_ratios)).alias("offset", "outlook"))
        .join(monthly, ["werks", "offset"], "left")
        .select(
            "werks",
            add_months(start, offset).alias("month"),
            F.round(count, SCORE_DECIMALS).alias("forecast_count"),
            F.round(count * col("order_value"), 2).alias("forecast_value"),
            zeroifnull("po_count").alias("actual_count"),
            as_total("po_value").alias("actual_value"),
        )
    )


def _forecast_company_order_count(counts: dict[int, int], month: int) -> float:
    """Scale the recent order count by the target month's seasonal ratio from previous years."""
    recent_offsets = range(-_RECENT_MONTHS, 0)
    lags = [12 * years for years in range(1, _SEASON_YEARS + 1)]
    complete_lags = [
        lag for lag in lags if all(offset - lag in counts for offset in recent_offsets)
    ]
    recent_count = sum(counts.get(offset, 0) for offset in recent_offsets)
    if not complete_lags:
        return recent_count / _RECENT_MONTHS
    baseline_count = sum(
        counts[offset - lag] for lag in complete_lags for offset in recent_offsets
    )
    return (
        recent_count
        * sum(counts.get(month - lag, 0) for lag in complete_lags)
        / baseline_count
    )
