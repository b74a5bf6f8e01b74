"""Test that skew handling redistributes hot keys without changing results."""

import re
from datetime import date
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, when

from spendline.analytics import quality
from spendline.catalog import get_reference_sql
from spendline.operators import ordered
from spendline.operators.skew import bundle, hot_keys, salted_join
from spendline.plans.delivery import open_order_aging
from spendline.plans.documents import attach_receipts, post_goods_receipts
from spendline.plans.quality import document_quality_audit
from spendline.plans.reports import procurement_lines
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    frame,
    largest_partition_share,
    get_physical_plan,
    collect_rows,
    settings,
    write_folder,
)

WIDE_SHUFFLE_CONF = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def test_hot_keys_detects_only_frequent_keys(spark):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    df = spark.range(30_000).select(key.alias("key"), "id")
    assert [row.key for row in hot_keys(df, ["key"]).collect()] == [0]
    assert {row.key for row in hot_keys(df, ["key"], nulls=True).collect()} == {0, None}
    assert hot_keys(df, ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_keys = (
        ["both"] * 20
        + ["left"] * 30
        + ["lonely"] * 20
        + [None] * 20
        + ["right", "a", "b"]
    )
    right_keys = ["both"] * 17 + ["right"] * 40 + [None] * 20 + ["left", "a", "a", "c"]
    left = frame(
        spark, "key string, x int", [(key, n % 7) for n, key in enumerate(left_keys)]
    )
    # Exact duplicates map to only a few salt buckets, leaving the key's other buckets empty.
    right = frame(spark, "key string, y int", [(key, 1) for key in right_keys])
    hot_left, hot_right = (
        hot_keys(side, ["key"], nulls=True) for side in (left, right)
    )
    salted = salted_join(
        left, right, ["key"], how, hot_left=hot_left, hot_right=hot_right
    )
    assert_same_rows(collect_rows(salted), collect_rows(left.join(right, "key", how)))


def test_salting_balances_skewed_right_side_of_left_join(spark):
    left = spark.range(9000).withColumnRenamed("id", "key")
    key = when(col("id") % 3 > 0, col("id")).otherwise(0)
    right = spark.range(9000).withColumn("key", key)
    with settings(spark, WIDE_SHUFFLE_CONF):
        salted = salted_join(
            left, right, ["key"], "left", hot_right=hot_keys(right, ["key"])
        )
        assert largest_partition_share(left.join(right, "key", "left")) > 0.25
        assert largest_partition_share(salted) < 0.12


def expected_prefix_scan(rows):
    for key in {key for key, _, _ in rows}:
        group = sorted((row for row in rows if row[0] == key), key=lambda row: row[1])
        for index, row in enumerate(group):
            before = [value for _, _, value in group[:index] if value is not None] or [
                None
            ]
            after = [
                value for _, _, value in group[index + 1 :] if value is not None
            ] or [None]
            running_sum = sum(value or 0 for _, _, value in group[: index + 1])
            yield (*row, index + 1, running_sum, before[-1], after[0], before[0])


@pytest.mark.parametrize("cut", ["nothing", "hot groups", "whole table"])
def test_prefix_scans_match_sequential_reference(spark, cut):
    rng = Random(1)
    keys = ["big"] if cut == "whole table" else ["big"] * 12 + [None] * 8 + list("abcd")
    # Values are sparse, so some slices are all null and must propagate values from adjacent ones.
    rows = [
        (
            rng.choice(keys),
            sort_key,
            rng.randint(-5, 5) if rng.random() < 0.02 else None,
        )
        for sort_key in rng.sample(range(400), 400)
    ]
    df = frame(spark, "key string, place int, value int", rows)
    scans = {
        "position": ordered.position(),
        "so_far": ordered.running_sum("value"),
        "previous": ordered.previous("value"),
        "following": ordered.following("value"),
        "earliest": ordered.earliest("value"),
    }
    with settings(spark, WIDE_SHUFFLE_CONF):
        if cut == "whole table":
            result = ordered.scan_table(df, ["place"], **scans)
        else:
            hot_keys_df = (
                hot_keys(df, ["key"], nulls=True) if cut == "hot groups" else None
            )
            result = ordered.scan_groups(df, ["key"], ["place"], hot_keys_df, **scans)
        assert_same_rows(collect_rows(result), expected_prefix_scan(rows))
        assert (largest_partition_share(result) < 0.2) == (cut != "nothing")


def test_queries_balance_partitions_for_hot_vendor_or_order(spark, tmp_path):
    def get_skewed_key(number):
        return "0" if number % 3 == 0 else str(number)

    numbers, day = range(6000), date(2025, 1, 1)
    tables = {
        "ekko": [
            {"ebeln": str(n), "lifnr": get_skewed_key(n), "bedat": day} for n in numbers
        ],
        "ekpo": [{"ebeln": get_skewed_key(n), "ebelp": str(n)} for n in numbers],
    }
    folder = write_folder(tmp_path, tables)
    with settings(spark, WIDE_SHUFFLE_CONF):
        assert largest_partition_share(open_order_aging(spark, folder)) < 0.15
        assert largest_partition_share(procurement_lines(spark, folder)) < 0.15


def test_hot_order_preserves_pruning_and_pushdown(spark, tmp_path):
    items = [{"ebeln": str(n % 3 and n), "ebelp": str(n)} for n in range(3000)]
    folder = write_folder(tmp_path, {"ekko": [{"ebeln": "0"}], "ekpo": items})
    with settings(
        spark, WIDE_SHUFFLE_CONF | {"spark.sql.maxMetadataStringLength": 999}
    ):
        lines = procurement_lines(spark, folder)
        plan = get_physical_plan(
            lines.filter("matnr = 'X'").select("ebeln", "sla_zone")
        )
    (scan,) = [line for line in plan.splitlines() if "ekpo.parquet" in line]
    assert "_left_share" in plan and "EqualTo(matnr,X)" in scan
    assert scan.endswith("ReadSchema: struct<ebeln:string,ebelp:string,matnr:string>")


@pytest.mark.parametrize("share_rows", [1, 50, 10_000])
def test_bundles_are_distinct_and_unpack_to_original_rows(spark, share_rows):
    rows = [("hot", n % 3 or None) for n in range(200)] + [
        ("a", 1),
        ("a", 1),
        (None, 2),
    ]
    df = frame(spark, "key string, value int", rows)
    bundles = bundle(df, hot_keys(df, ["key"]), share_rows, "own")
    bundle_ids = collect_rows(
        bundles.rows.filter("key = 'hot'").select(*bundles.identity)
    )
    assert (
        len(set(bundle_ids))
        == len(bundle_ids)
        == {1: 200, 50: 30, 10_000: 3}[share_rows]
    )
    assert_same_rows(collect_rows(bundles.unpack(bundles.rows)), rows)


@pytest.fixture(params=["mseg", "rbkp"], ids=["hot item", "much-invoiced order"])
def lopsided(request, tmp_path):
    """Write tables where a third of the receipts or invoices are duplicates for one order item."""
    day, numbers = date(2025, 1, 1), range(3000)

    def get_order_key(table, number):
        return str(number % 3 and number if table == request.param else number)

    tables = {
        "ekko": [{"ebeln": str(n), "lifnr": "V", "bedat": day} for n in numbers],
        "ekpo": [{"ebeln": str(n), "ebelp": "1", "matnr": "X"} for n in numbers],
        "mseg": [
            {"ebeln": get_order_key("mseg", n), "ebelp": "1", "budat": day}
            for n in numbers
        ],
        "rbkp": [
            {"ebeln": get_order_key("rbkp", n), "bldat": day, "bstat": "A"}
            for n in numbers
        ],
    }
    return write_folder(tmp_path, tables)


def get_table_scans(plan, table):
    """Return the pushed filters and the columns read for each scan of a table."""
    matches = re.findall(
        rf"/{table}\.parquet.*PushedFilters: (.*), ReadSchema: struct<(.*)>", plan
    )
    assert matches
    return [
        (filters, set(re.findall(r"(\w+):", columns))) for filters, columns in matches
    ]


def test_skewed_receipts_or_invoices_preserve_pruning_and_pushdown(spark, lopsided):
    with settings(
        spark, WIDE_SHUFFLE_CONF | {"spark.sql.maxMetadataStringLength": 999}
    ):
        lines = procurement_lines(spark, lopsided)
        pruned_plan = get_physical_plan(
            lines.filter("matnr = 'X' AND lifnr = 'V'").select("ebeln", "sla_zone")
        )
        filtered_plan = get_physical_plan(
            lines.filter("move_type = '101' AND inv_status = 'A'")
        )
    assert "_right_share" in pruned_plan and "SPARK_PARTITION_ID" not in pruned_plan
    ((filters, columns),) = get_table_scans(pruned_plan, "ekpo")
    assert "EqualTo(matnr,X)" in filters and columns == {"ebeln", "ebelp", "matnr"}
    ((filters, columns),) = get_table_scans(pruned_plan, "ekko")
    assert "EqualTo(lifnr,V)" in filters and columns == {"ebeln", "lifnr", "bedat"}
    assert all(
        "EqualTo(bwart,101)" in filters
        for filters, _ in get_table_scans(filtered_plan, "mseg")
    )
    assert all(
        "EqualTo(bstat,A)" in filters
        for filters, _ in get_table_scans(filtered_plan, "rbkp")
    )


def test_duplicate_delivery_notices_do_not_fan_out_items(spark, tmp_path):
    tables = {
        "ekko": [{"ebeln": "1"}],
        "ekpo": [{"ebeln": "1", "ebelp": str(n)} for n in range(900)],
        "deliveries": [{"doc_seq": 1, "ebeln": "1"}] * 3000,
    }
    receipts = post_goods_receipts(spark, write_folder(tmp_path, tables))
    assert "_left_share" not in get_physical_plan(receipts) and receipts.count() == 900


def test_hot_order_audit_avoids_hash_aggregate_by_document(spark, tmp_path):
    orders = ["hot"] * 200 + [str(number) for number in range(400)]
    receipts = [
        {"mblnr": str(n), "zeile": "1", "ebeln": order}
        for n, order in enumerate(orders)
    ]
    folder = write_folder(tmp_path, {"mseg": receipts})
    with settings(spark, WIDE_SHUFFLE_CONF):
        result = document_quality_audit(spark, folder)
        plan = get_physical_plan(result)
        assert_matches_sql(result, folder, get_reference_sql(document_quality_audit))
    assert re.search(r"hashpartitioning\([^)]*number#", plan)
    assert not re.search(r"Aggregate\(keys?=\[[^]]*number#", plan)


@pytest.mark.parametrize("hot_orders", [[], ["a"], [None], ["a", "b", "c", None]])
def test_audit_counts_nulls_and_duplicates_regardless_of_hot_keys(
    spark, tmp_path, hot_orders
):
    early = {
        "mblnr": "1",
        "zeile": "1",
        "ebeln": "a",
        "ebelp": "1",
        "budat": date(2024, 1, 1),
    }
    orphan = {"mblnr": "2", "zeile": "1"}
    invoice = {"belnr": "1", "gjahr": 2024, "ebeln": "b"}
    tables = {
        "lfa1": [{"lifnr": "v"}],
        "ekko": [
            {"ebeln": "a", "lifnr": "v", "werks": "x", "bedat": date(2024, 2, 1)},
            {"ebeln": "b"},
        ],
        "ekpo": [
            {"ebeln": "a", "ebelp": "1", "werks": "y"},
            {"ebeln": "c", "ebelp": "1"},
        ],
        "mseg": [
            early,
            early,
            early,
            orphan,
            orphan,
            {"mblnr": "3", "zeile": "1", "ebeln": "a"},
        ],
        "rbkp": [invoice, invoice, {"belnr": "1", "gjahr": 2025}],
    }
    hot_keys_df = (
        frame(spark, "ebeln string", [(order,) for order in hot_orders])
        if hot_orders
        else None
    )
    with patch.object(quality, "hot_keys", return_value=hot_keys_df):
        result = document_quality_audit(spark, write_folder(tmp_path, tables))
    assert collect_rows(result) == [
        ("order_undated", 2, 1),
        ("order_without_items", 2, 1),
        ("order_unknown_vendor", 2, 1),
        ("item_without_order", 2, 1),
        ("item_value_mismatch", 2, 0),
        ("item_plant_mismatch", 2, 1),
        ("receipt_repeated", 6, 3),
        ("receipt_without_item", 6, 3),
        ("receipt_before_order", 6, 3),
        ("invoice_repeated", 3, 1),
        ("invoice_without_order", 3, 1),
        ("invoice_without_receipt", 3, 2),
    ]
