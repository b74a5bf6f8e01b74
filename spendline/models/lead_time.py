"""Lead time and late delivery risk prediction for new orders."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    greatest,
    lit,
    log2,
    month,
    sinh,
    struct,
    when,
    zeroifnull,
)

from spendline.functions.columns import all_not_null
from spendline.functions.status import SLA_DAYS
from spendline.functions.text import ascii_upper
from spendline.models import SCORE_DECIMALS, TRAINING_CUTOFF
from spendline.models.scoring import score_with_vendor_effect, with_risk
from spendline.operators.flow import order_lead_times


def _scored_orders(
    ekko: DataFrame, ekpo: DataFrame, mseg: DataFrame, cutoff: date
) -> DataFrame:
    """Score orders on ``log_days``, labelling only those placed and received before the cutoff.

    The ``asinh`` scale supports negative days and limits a mistyped date's impact on its vendor.
    """
    item_stats = (
        ekpo.groupBy("ebeln", "matkl")
        .count()
        .groupBy("ebeln")
        .agg(
            F.sum("count").alias("n_items"),
            F.max(struct("count", "matkl"))["matkl"].alias("main_group"),
        )
    )
    is_training = (col("bedat") < cutoff) & (col("first_gr_date") < cutoff)
    features = {
        "werks": col("werks"),
        "order_type": ascii_upper("bsart"),
        "season": month("bedat").cast("string"),
        "main_group": col("main_group"),
        "size": F.round(log2(zeroifnull("n_items") + 1)),
    }
    orders = (
        order_lead_times(ekko.filter(all_not_null("bedat")), mseg)
        .join(item_stats, "ebeln", "left")
        .select(
            "ebeln",
            "lifnr",
            "bedat",
            "lead_days",
            when(is_training, asinh("lead_days")).alias("log_days"),
            *(feature.alias(name) for name, feature in features.items()),
        )
    )
    return score_with_vendor_effect(orders, "log_days", list(features), prior_rows=2)


def lead_time_prediction(
    ekko: DataFrame, ekpo: DataFrame, mseg: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return predicted and actual days to first receipt for orders on or after ``cutoff``."""
    predicted_days = greatest(sinh(col("expected") + col("vendor_effect")), lit(0.0))
    return (
        _scored_orders(ekko, ekpo, mseg, cutoff)
        .filter(col("bedat") >= cutoff)
        .select(
            "ebeln",
            F.round(predicted_days, SCORE_DECIMALS).alias("predicted_days"),
            col("lead_days").alias("actual_days"),
        )
    )


def late_delivery_risk(
    ekko: DataFrame,
    ekpo: DataFrame,
    mseg: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
    sla_days: int = SLA_DAYS,
) -> DataFrame:
    """Return the SLA breach probability and actual outcome for orders on or after ``cutoff``."""
    orders = (
        _scored_orders(ekko, ekpo, mseg, cutoff)
        .withColumn("is_late", col("lead_days") > sla_days)
        .withColumn(
            "was_late", when(all_not_null("log_days"), col("is_late").cast("int"))
        )
    )
    new_orders = with_risk(orders, "was_late").filter(col("bedat") >= cutoff)
    return new_orders.select("ebeln", "risk", "is_late")
