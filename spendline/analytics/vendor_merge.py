"""Deduplicate vendors by merging each firm's vendor codes into its most-used code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    min_by,
    struct,
    trim,
    when,
    zeroifnull,
)

from spendline.analytics.vendor_master import with_firm_components
from spendline.operators.skew import hot_keys, salted_join
from spendline.sources.scratch import materialize

# Columns filled from another member of the firm when the survivor's value is blank.
_COALESCED_COLUMNS = ("name", "tax_no", "bank_acct")


def rank_firm_members(lfa1: DataFrame, ekko: DataFrame) -> DataFrame:
    """Return each vendor's ``lifnr``, its ``rank`` within its firm and the firm's ``survivor``.

    Vendors that share a tax number or bank account belong to one firm. The member with the most
    orders ranks first and is the survivor; ties go to the lowest code. ``rank`` is a sort key.
    """
    order_counts = ekko.groupBy("lifnr").count()
    rank = struct((-zeroifnull("count")).alias("fewer_orders"), "lifnr")
    ranked = materialize(
        with_firm_components(lfa1)
        .join(order_counts, "lifnr", "left")
        .select("lifnr", "component", rank.alias("rank"))
    )
    survivors = ranked.groupBy("component").agg(
        F.min("rank")["lifnr"].alias("survivor")
    )
    skewed_keys = hot_keys(ranked, ["component"])
    return salted_join(ranked, survivors, ["component"], hot_left=skewed_keys).drop(
        "component"
    )


def merged_master(lfa1: DataFrame, members: DataFrame) -> DataFrame:
    """Build one golden record per firm from the survivor's record, adding ``n_members``.

    Name, tax number and bank account take the first non-blank value in rank order. The parent is
    the first one in rank order that belongs to another firm, mapped to that firm's survivor.
    """
    records = lfa1.select("lifnr", "parent_lifnr", struct("*").alias("record"))
    parents = members.selectExpr("lifnr AS parent_lifnr", "survivor AS parent")
    skewed_keys = hot_keys(lfa1, ["parent_lifnr"], nulls=True)
    records = salted_join(
        records, parents, ["parent_lifnr"], "left", hot_left=skewed_keys
    )

    def first_by_rank(value: Column, is_valid: Column) -> Column:
        return min_by(value, when(is_valid, col("rank")))

    record, parent = col("record"), col("parent")
    fields = {
        name: first_by_rank(record[name], trim(record[name]) != "")
        for name in _COALESCED_COLUMNS
    }
    fields["parent_lifnr"] = first_by_rank(parent, parent != col("survivor"))
    fields["n_members"] = count("*")
    firms = (
        records.join(members, "lifnr")
        .groupBy("survivor")
        .agg(
            min_by(record, "rank").alias("record"),
            *(value.alias(name) for name, value in fields.items()),
        )
    )
    for name in fields:
        record = record.withField(name, col(name))
    return firms.select(record.alias("record")).select("record.*")


def merged_terms(terms: DataFrame, members: DataFrame) -> DataFrame:
    """Keep each firm's top-ranked terms row under its survivor. Unmatched codes pass through."""
    return (
        terms.select("lifnr", struct("*").alias("record"))
        .join(members, "lifnr")
        .groupBy("survivor")
        .agg(
            min_by("record", "rank").withField("lifnr", col("survivor")).alias("record")
        )
        .select("record.*")
        .unionByName(terms.join(members, "lifnr", "left_anti"))
    )


def recode(rows: DataFrame, members: DataFrame, column: str = "lifnr") -> DataFrame:
    """Replace each member's code in ``column`` with its survivor's, preserving rows and schema."""
    retired_codes = members.filter("lifnr != survivor").select(
        col("lifnr").alias(column), col("survivor").alias("_survivor")
    )
    skewed_keys = hot_keys(rows, [column], nulls=True)
    packed_rows = rows.select(column, struct("*").alias("_row"))
    recoded = col("_row").withField(column, coalesce("_survivor", column))
    joined = salted_join(
        packed_rows, retired_codes, [column], "left", hot_left=skewed_keys
    )
    return joined.select(recoded.alias("_row")).select("_row.*")


def extend_code_map(code_map: DataFrame, previous_map: DataFrame) -> DataFrame:
    """Extend the ``lifnr`` to ``survivor`` mapping with codes found only in the previous map.

    Those codes are remapped if their survivor has since been merged into another vendor.
    """
    missing_codes = previous_map.join(code_map, "lifnr", "left_anti")
    return code_map.unionByName(recode(missing_codes, code_map, "survivor"))
