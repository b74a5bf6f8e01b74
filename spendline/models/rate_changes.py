"""Driver analysis for the year-over-year change in the on-time rate.

A *segment* is defined by a subset of vendor, plant, order type and material group. Its contribution
is its impact on the overall rate in percentage points, split into the change in its own rate
(``rate_effect``) and the change in its share of lines (``mix_effect``). Its ``strength`` is that
contribution in standard errors, an absolute z-score.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, struct, when, zeroifnull

from spendline.analytics import ALL, NONE
from spendline.functions.columns import percent, ratio, sum_counts
from spendline.functions.status import SLA_DAYS
from spendline.models import SCORE_DECIMALS
from spendline.operators.flow import LINE_COUNT, counted_deliveries, delivered_lines
from spendline.operators.frames import union_by_name, with_subtotals
from spendline.operators.ordered import position, scan_table
from spendline.sources.scratch import materialize

DIMENSIONS = ["lifnr", "werks", "bsart", "matkl"]
OTHER = "(other)"

_PERIODS = ("before", "after")
_AGGREGATE_COLUMNS = [
    f"{name}_{period}" for period in _PERIODS for name in ("lines", "on_time", "noise")
]


def on_time_change_drivers(
    ekko: DataFrame,
    ekpo: DataFrame,
    mseg: DataFrame,
    year: int | None = None,
    sla_days: int = SLA_DAYS,
    significance_level: float = 0.05,
) -> DataFrame:
    """Rank the segments driving the change from the prior year to ``year`` (default: the latest).

    Segments overlap, so each line is attributed only to the strongest segment containing it. A
    vendor whose rate dropped at one plant therefore appears once, not again at vendor and plant
    level. A segment is reported if it is significant at ``significance_level`` after Bonferroni
    correction. All remaining lines go into a final ``(other)`` row, so the contributions sum to
    ``overall_change``.
    """
    if year is None:
        year = ekko.agg(F.max(F.year("bedat"))).first()[0] or 0
    cells = materialize(_aggregate_by_dimensions(ekko, ekpo, mseg, year, sla_days))
    sum_exprs = [sum_counts(name).alias(name) for name in _AGGREGATE_COLUMNS]
    totals = cells.agg(*sum_exprs).first().asDict()
    effects = _effects(totals)
    z_score = effects["strength"]

    # A vendor has at most one cell per plant, type and group, so its segments fit in one task.
    non_vendor_dims = DIMENSIONS[1:]
    all_vendors = cells.groupBy(lit(ALL).alias("lifnr"), *non_vendor_dims).agg(
        *sum_exprs
    )
    rollup_level = sum((col(name) == ALL).cast("int") for name in DIMENSIONS)
    attribution_key = struct(z_score.alias("strength"), rollup_level, *DIMENSIONS)
    segments = materialize(
        with_subtotals(
            union_by_name(cells, all_vendors).repartition("lifnr"), non_vendor_dims, ALL
        )
        .groupBy(*DIMENSIONS)
        .agg(*sum_exprs)
        .select(*DIMENSIONS, attribution_key.alias("claim"))
    )
    z_threshold = -NormalDist().inv_cdf(
        significance_level / 2 / max(segments.count(), 1)
    )
    attributed_df = (
        with_subtotals(cells.withColumn("cell", struct(*DIMENSIONS)), DIMENSIONS, ALL)
        .join(segments.filter(col("claim.strength") >= z_threshold), DIMENSIONS, "left")
        .groupBy("cell", *_AGGREGATE_COLUMNS)
        .agg(F.max("claim").alias("claim"))
        .groupBy("claim")
        .agg(*sum_exprs)
    )
    significant_segment = when(z_score >= z_threshold, col("claim"))
    rate_before, rate_after = (
        percent(lit(totals[f"on_time_{p}"]), lit(totals[f"lines_{p}"]))
        for p in _PERIODS
    )
    drivers = (
        attributed_df.groupBy(
            *(coalesce(significant_segment[n], lit(OTHER)).alias(n) for n in DIMENSIONS)
        )
        .agg(*sum_exprs)
        .select(
            lit(year).alias("order_year"),
            *DIMENSIONS,
            *(f"lines_{period}" for period in _PERIODS),
            *(
                percent(f"on_time_{p}", f"lines_{p}").alias(f"rate_{p}")
                for p in _PERIODS
            ),
            *(effect.alias(name) for name, effect in effects.items()),
            (rate_after - rate_before).alias("overall_change"),
        )
    )
    sort_keys = [col("lifnr") == OTHER, -col("strength"), *DIMENSIONS]
    return scan_table(drivers, sort_keys, rank=position()).orderBy("rank")


def _aggregate_by_dimensions(
    ekko: DataFrame, ekpo: DataFrame, mseg: DataFrame, year: int, sla_days: int
) -> DataFrame:
    """Count delivered and on-time lines in both years for each combination of all dimensions."""
    orders = ekko.filter(F.year("bedat").between(year - 1, year))
    deliveries = counted_deliveries(
        orders, ekpo, mseg, ["matkl"], sla_days, warn_days=sla_days
    )
    line_counts = (
        delivered_lines(deliveries)
        .fillna(NONE, DIMENSIONS)
        .groupBy("ebeln", *DIMENSIONS, (F.year("bedat") == year).alias("is_after"))
        .agg(
            sum_counts(LINE_COUNT).alias("lines"),
            sum_counts(LINE_COUNT, "is_sla_met").alias("on_time"),
        )
    )
    # Delays within an order are correlated, so the variance treats it as one weighted observation.
    # Each window partition holds one row per material group.
    order_lines = F.sum("lines").over(Window.partitionBy("ebeln")).cast("double")
    weighted_df = line_counts.withColumn("noise", col("lines") * order_lines)
    return weighted_df.groupBy(*DIMENSIONS).agg(
        *(
            sum_counts(name, col("is_after") == (period == "after")).alias(
                f"{name}_{period}"
            )
            for period in _PERIODS
            for name in ("lines", "on_time", "noise")
        )
    )


def _effects(totals: dict[str, int]) -> dict[str, Column]:
    """Compute a segment's effects on the overall rate in percentage points, and its z-score."""

    def divide_by_total_lines(name: str, period: str, power: int = 1) -> Column:
        return ratio(f"{name}_{period}", lit(float(totals[f"lines_{period}"]) ** power))

    baseline_rate = ratio(lit(totals["on_time_before"]), lit(totals["lines_before"]))
    excess_before, excess_after = (
        divide_by_total_lines("on_time", period)
        - baseline_rate * divide_by_total_lines("lines", period)
        for period in _PERIODS
    )
    rate_change = ratio("on_time_after", "lines_after") - ratio(
        "on_time_before", "lines_before"
    )
    rate_effect = zeroifnull(rate_change) * divide_by_total_lines("lines", "after")
    # The variance of a Bernoulli variable is at most 1/4.
    std_error = sqrt(
        sum(divide_by_total_lines("noise", period, power=2) for period in _PERIODS) / 4
    )
    return {
        "contribution": (excess_after - excess_before) * 100,
        "rate_effect": rate_effect * 100,
        "mix_effect": (excess_after - excess_before - rate_effect) * 100,
        "strength": F.round(
            F.abs(ratio(excess_after - excess_before, std_error)), SCORE_DECIMALS
        ),
    }
