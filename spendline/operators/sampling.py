"""Deterministic hash-based sampling that keeps an order's documents together."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, conv, floor, lit, md5, substring

_STEPS_PER_PERCENT = 10_000


def sample_orders(documents: DataFrame, rate: float, salt: str) -> DataFrame:
    """Sample whole orders with probability ``rate``, dropping rows with a null order number.

    Selection depends only on the salt and the order number, so the same arguments select the same
    orders from every table, without a join and regardless of file layout.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"rate must lie between 0 and 1, not {rate}")
    digest = md5(concat(lit(f"{salt}:"), "ebeln"))
    hash_value = conv(substring(digest, 1, 8), 16, 10).cast("long")
    # The last two decimal digits select the percent bucket; the four before them subdivide it.
    whole_pct, extra_steps = divmod(
        round(rate * 100 * _STEPS_PER_PERCENT), _STEPS_PER_PERCENT
    )
    is_sampled = hash_value % 100 < whole_pct
    if extra_steps:
        is_sampled |= (hash_value % 100 == whole_pct) & (
            floor(hash_value / 100) % _STEPS_PER_PERCENT < extra_steps
        )
    return documents.filter(is_sampled)
