"""Spend analysis by organisation, plant, material and vendor."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    isnull,
    lit,
    row_number,
    struct,
    when,
    year,
)

from spendline.analytics import ALL, NONE
from spendline.functions.columns import all_not_null, percent, ratio, sum_counts
from spendline.functions.money import as_total, total
from spendline.operators.cooccurrence import frequent_pairs
from spendline.operators.frames import union_by_name, with_subtotals
from spendline.operators.metrics import attach_vendor_name, spend_by_material
from spendline.operators.ordered import position, running_sum, scan_table
from spendline.operators.skew import count_rows, shuffle_by, sized_shuffles
from spendline.sources.scratch import materialize, materialize_counted

# Cumulative spend share cutoffs for classes A and B.
CLASS_A_SHARE = Decimal("0.80")
CLASS_B_SHARE = Decimal("0.95")


def spend_cube(ekko: DataFrame, ekpo: DataFrame) -> DataFrame:
    """Build a cube of spend, items, orders and vendors by organisation, plant, group and year.

    An order has one organisation, plant, year and vendor, so order counts are additive once
    computed per material group and overall. Only vendors need a distinct count in every subtotal.
    """
    header_dims = ["ekorg", "werks", "order_year"]
    dim_bits = {"ekorg": 8, "werks": 4, "matkl": 2, "order_year": 1}
    orders = ekko.withColumn("order_year", year("bedat").cast("string")).fillna(
        NONE, header_dims
    )
    # From here on, a null marks a rolled-up dimension.
    per_order = (
        ekpo.fillna(NONE, "matkl")
        .groupingSets([["ebeln", "matkl"], ["ebeln"]], "ebeln", "matkl")
        .agg(F.sum("netwr").alias("spend"), count("*").alias("n_items"))
        .join(
            orders.select("ebeln", "lifnr", *header_dims, lit(1).alias("n_orders")),
            "ebeln",
        )
        .drop("ebeln")
    )
    with sized_shuffles(ekko.sparkSession, count_rows(ekko, ekpo)):
        per_order = materialize(per_order)
        vendor_rows = per_order.filter(all_not_null("lifnr")).select("lifnr", *dim_bits)
        vendor_cells = materialize(vendor_rows.distinct())
    measures = [
        total("spend").alias("spend"),
        *(sum_counts(n).alias(n) for n in ("n_items", "n_orders")),
    ]
    totals = with_subtotals(per_order.groupBy(*dim_bits).agg(*measures), header_dims)
    # A vendor has at most one row per cell of the cube, so its subtotals fit in one task.
    by_vendor = shuffle_by(
        vendor_cells, ["lifnr"], vendor_cells.count() * 2 ** len(header_dims)
    )
    vendors = with_subtotals(by_vendor, header_dims).distinct()
    grouping_id = sum(isnull(name).cast("int") * bit for name, bit in dim_bits.items())
    return (
        union_by_name(totals, vendors.groupBy(*dim_bits).count())
        .groupBy(grouping_id.alias("level"), *dim_bits)
        .agg(*measures, sum_counts("count").alias("n_vendors"))
        .fillna(ALL, list(dim_bits))
    )


def material_abc_classes(
    ekpo: DataFrame, a_share: Decimal = CLASS_A_SHARE, b_share: Decimal = CLASS_B_SHARE
) -> DataFrame:
    """Classify materials with positive spend as A, B or C by the spend share ranked above them."""
    ranked = scan_table(
        spend_by_material(ekpo).filter("spend > 0"),
        [-col("spend"), "matnr"],
        position=position(),
        so_far=running_sum("spend"),
    )
    spend_above = as_total("so_far") - col("spend")
    total_spend = col("overall")
    abc_class = (
        when(spend_above < total_spend * a_share, "A")
        .when(spend_above < total_spend * b_share, "B")
        .otherwise("C")
    )
    return ranked.withColumn("overall", ranked.agg(total("spend")).scalar()).select(
        "matnr",
        "spend",
        "position",
        percent("so_far", total_spend).alias("cumulative_pct"),
        abc_class.alias("abc_class"),
    )


def top_vendors_per_group(
    ekko: DataFrame, ekpo: DataFrame, vendors: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` vendors by spend for each material group and year."""
    orders = ekko.filter(all_not_null("lifnr", "bedat")).select(
        "ebeln", "lifnr", year("bedat").alias("order_year")
    )
    # Spark also applies the rank limit before the shuffle, so window partitions stay small.
    spend_window = Window.partitionBy("matkl", "order_year").orderBy(
        desc("spend"), "lifnr"
    )
    top_vendors = (
        ekpo.filter(all_not_null("matkl"))
        .join(orders, "ebeln")
        .groupBy("matkl", "order_year", "lifnr")
        .agg(total("netwr").alias("spend"))
        .withColumn("position", row_number().over(spend_window))
        .filter(col("position") <= top_n)
    )
    return attach_vendor_name(top_vendors, vendors).select(
        "matkl", "order_year", "position", "lifnr", "vendor_name", "spend"
    )


def material_vendor_concentration(ekko: DataFrame, ekpo: DataFrame) -> DataFrame:
    """Return each material's top vendor and the Herfindahl index of its vendors' spend shares."""
    vendor_spend = col("bought")
    return (
        ekpo.filter(all_not_null("matnr"))
        .filter("netwr > 0")
        .join(ekko.filter(all_not_null("lifnr")).select("ebeln", "lifnr"), "ebeln")
        .groupBy("matnr", "lifnr")
        .agg(F.sum("netwr").alias("bought"))
        .groupBy("matnr")
        .agg(
            total(vendor_spend).alias("spend"),
            count("*").alias("n_vendors"),
            F.min(struct(-vendor_spend, "lifnr"))["lifnr"].alias("top_lifnr"),
            percent(F.max(vendor_spend), F.sum(vendor_spend)).alias("top_share_pct"),
            ratio(F.sum(vendor_spend**2), F.sum(vendor_spend) ** 2).alias(
                "concentration"
            ),
        )
    )


def materials_ordered_together(ekpo: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return material pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    order_materials = ekpo.filter(all_not_null("matnr")).select("ebeln", "matnr")
    basket_items = materialize(order_materials.distinct().toDF("basket", "item"))
    frequent_items = materialize(
        basket_items.groupBy("item").count().filter(col("count") >= min_orders)
    )
    # Apriori pruning: a material below the minimum support can't be part of a frequent pair.
    candidates, n_candidates = materialize_counted(
        basket_items.join(frequent_items, "item", "left_semi"), count("*")
    )
    total_orders = basket_items.agg(count_distinct("basket")).scalar()
    expected_orders = col("orders_a") * ratio("orders_b", total_orders)
    return (
        frequent_pairs(candidates, min_orders, n_members=n_candidates)
        .toDF("matnr_a", "matnr_b", "n_orders")
        .join(frequent_items.toDF("matnr_a", "orders_a"), "matnr_a")
        .join(frequent_items.toDF("matnr_b", "orders_b"), "matnr_b")
        .select("matnr_a", "matnr_b", "n_orders", "orders_a", "orders_b")
        .withColumn("lift", ratio("n_orders", expected_orders))
    )
