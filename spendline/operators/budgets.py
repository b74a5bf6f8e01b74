"""Greedy allocation of a budget to ordered claims, for groups of any size.

A claim is granted if it fits within its group's remaining budget. A claim that doesn't fit is
skipped without blocking later ones, so a running sum is not enough. Small groups are processed in a
single array aggregation. Large groups are never collected into one task: range-partitioned passes
each resolve a prefix of the claims. Every pass at least halves the remaining budget, so the number
of passes is logarithmic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    inline,
    isnull,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from spendline.functions.money import as_total
from spendline.operators.frames import union_by_name
from spendline.operators.ordered import running_sum, scan_groups
from spendline.operators.skew import hot_keys, salted_join
from spendline.sources.scratch import materialize


def granted_claims(
    claims: DataFrame, keys: Sequence[str], max_fold_rows: int = 512
) -> DataFrame:
    """Return the ``keys`` and ``turn`` of each granted claim.

    Each claim must have non-null ``keys``, a ``turn`` that orders its group without ties, a
    positive ``amount``, and its group's initial budget in ``room``. ``max_fold_rows`` is the largest
    group size processed in a single array aggregation; it does not affect the result.
    """
    keys, granted_dfs = list(keys), []
    while True:
        claims = claims.filter("amount <= room").select(*keys, "turn", "amount", "room")
        large_groups = (
            claims.groupBy(*keys).count().filter(col("count") > max_fold_rows)
        )
        if large_groups.isEmpty():
            return union_by_name(*granted_dfs, _grant_sequentially(claims, keys))
        hot = hot_keys(claims, keys)
        with_counts = materialize(
            salted_join(claims, large_groups, keys, "left", hot_left=hot)
        )
        granted_dfs.append(
            _grant_sequentially(with_counts.filter("count IS NULL"), keys)
        )
        newly_granted, claims = _halve_room(
            with_counts.filter("count IS NOT NULL").drop("count"), keys, hot
        )
        granted_dfs.append(newly_granted)


def _grant_sequentially(claims: DataFrame, keys: list[str]) -> DataFrame:
    def build_state(budget: Column, decisions: Column) -> Column:
        return struct(as_total(budget).alias("room"), decisions.alias("verdicts"))

    def apply_claim(acc: Column, claim: Column) -> Column:
        fits = claim["amount"] <= acc["room"]
        spent = zeroifnull(when(fits, claim["amount"]))
        return build_state(acc["room"] - spent, concat(acc["verdicts"], array(fits)))

    initial_state = build_state(col("room"), array().cast("array<boolean>"))
    return (
        claims.groupBy(*keys, "room")
        .agg(sort_array(collect_list(struct("turn", "amount"))).alias("claim"))
        .withColumn("fits", aggregate("claim", initial_state, apply_claim)["verdicts"])
        .select(*keys, inline(arrays_zip("claim", "fits")))
        .filter("fits")
        .select(*keys, "claim.turn")
    )


def _halve_room(
    claims: DataFrame, keys: list[str], hot: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the claims granted in one pass, and the unresolved claims with their updated budget.

    Claims of up to half the budget are predicted to fit, and larger ones not to. While that holds,
    a running sum of the small claims gives the remaining budget, so each group is resolved through
    its first misprediction. At that point (a large claim that fits, or a small one that doesn't),
    less than half the budget remains.
    """
    amount, fits = col("amount"), col("fits")
    is_small = 2 * amount <= col("room")
    small_amount = zeroifnull(when(is_small, amount))
    budget_before = as_total(col("room") - as_total("spent") + small_amount)
    scanned = materialize(
        scan_groups(
            claims, keys, ["turn"], hot, spent=running_sum(small_amount)
        ).withColumn("fits", amount <= budget_before)
    )
    budget_after = as_total(when(fits, budget_before - amount).otherwise(budget_before))
    cutoffs = (
        scanned.filter(fits != is_small)
        .groupBy(*keys)
        .agg(F.min(struct("turn", budget_after.alias("room"))).alias("surprise"))
    )
    with_cutoffs = materialize(
        salted_join(scanned, cutoffs, keys, "left", hot_left=hot)
    )
    is_resolved = isnull("surprise") | (col("turn") <= col("surprise.turn"))
    return (
        with_cutoffs.filter(is_resolved & fits).select(*keys, "turn"),
        with_cutoffs.filter(~is_resolved).withColumn("room", col("surprise.room")),
    )
