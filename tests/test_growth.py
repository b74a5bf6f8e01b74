"""Test that partition counts scale with input size and wide rows are shuffled sparingly."""

import gzip
import re
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from spendline.catalog import get_reference_sql
from spendline.jobs import archive, exchange, incremental
from spendline.operators import skew
from spendline.plans import delivery, payables, predictions, quality, spend, vendors
from tests.support import assert_matches_sql, get_physical_plan, settings


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def fewest_tasks(spark, sample_folder, monkeypatch):
    """Return a helper that gets the minimum shuffle partitions for a key at 2,000 rows per task."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2000)

    def get_min_partitions(query, key):
        result = query(spark, sample_folder)
        counts = re.findall(
            rf"Exchange hashpartitioning\({key}#[^)]*, (\d+)\)",
            get_physical_plan(result),
        )
        assert_matches_sql(result, sample_folder, get_reference_sql(query))
        return min(map(int, counts))

    return get_min_partitions


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


def test_receipt_quantity_match_scales_shuffle_partitions(fewest_tasks):
    assert fewest_tasks(delivery.receipt_quantity_match, "ebeln") > 15


def test_vendor_on_time_in_full_scales_shuffle_partitions(fewest_tasks):
    assert fewest_tasks(vendors.vendor_on_time_in_full, "ebeln") > 15


def test_dossier_export_is_compressed(stored, run):
    run(exchange.order_dossier_export)
    parts = [
        part.read_bytes() for part in Path(*stored("dossiers").folders()).glob("part-*")
    ]
    assert 5 * sum(map(len, parts)) < sum(len(gzip.decompress(part)) for part in parts)


def test_load_shuffles_each_table_once_without_reshuffling_lines(
    spark, sample_folder, written_plans
):
    job = incremental.refresh_line_months
    assert_matches_sql(job(spark, sample_folder), sample_folder, get_reference_sql(job))
    load_plans = [plan for plan in written_plans if "gr_date" in plan]
    shuffle_keys = [
        re.findall(r"Exchange hashpartitioning\((\w+)#", plan) for plan in load_plans
    ]
    assert shuffle_keys[0] == ["ebeln"] * 4 and set(shuffle_keys[1]) == {"ebeln"}


def test_archiving_shuffles_only_old_rows_without_rebalancing(run, written_plans):
    with patch.object(archive, "salted_join", wraps=archive.salted_join) as spy:
        run(archive.archive_closed_orders)
    dfs = [
        call.args[0]
        for call in spy.call_args_list
        if "entered_at" in call.args[0].columns
    ]
    assert [df.filter("year(entered_at) >= 2025").count() for df in dfs] == [0] * 4
    assert not any("REBALANCE" in plan for plan in written_plans)


def test_archiving_writes_retained_rows_once(run, written_plans, stored):
    run(archive.archive_closed_orders)
    assert sum("txz01#" in plan for plan in written_plans) == 2
    for name in archive.CONTROL_COLUMNS:
        live_table = stored(f"live/{name}")
        obsolete_df = live_table.spark.read.parquet(*live_table.obsolete_folders())
        assert obsolete_df.count() == stored(f"archive/{name}").read().count()


def test_material_pairing_triggers_no_count_action(spark, sample_folder):
    query = spend.materials_ordered_together
    with patch.object(type(spark.range(0)), "count", side_effect=AssertionError):
        assert_matches_sql(
            query(spark, sample_folder), sample_folder, get_reference_sql(query)
        )


def test_basket_self_joins_reuse_one_scan(spark, sample_folder, written_plans):
    # Disable AQE so that reused exchanges appear in the plan before execution.
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        spend.materials_ordered_together(spark, sample_folder)
    *_, size_plan, rank_plan, pair_plan = written_plans
    assert [plan.count("FileScan") for plan in (size_plan, rank_plan, pair_plan)] == [
        1,
        1,
        3,
    ]


def test_graph_walk_shuffles_profiles_not_individual_scores(
    spark, sample_folder, written_plans
):
    with patch.object(skew.KeySample, "hot", return_value=None):
        predictions.second_source_suggestions(spark, sample_folder)
    plans = [plan for plan in written_plans if "target#" in plan]
    assert plans and not any(
        re.search(r"hashpartitioning\([^)]*target#", plan) for plan in plans
    )


def test_quality_audit_scales_shuffle_partitions(fewest_tasks):
    assert fewest_tasks(quality.document_quality_audit, "ebeln") > 15


def test_quality_audit_sorts_without_window_helper_columns(spark, sample_folder):
    plan = get_physical_plan(quality.document_quality_audit(spark, sample_folder))
    _, sort_subplan = plan.split("Sort [ebeln#")
    assert " AS _w" not in sort_subplan


def test_spend_cube_vendor_count_scales_shuffle_partitions(fewest_tasks):
    assert fewest_tasks(spend.spend_cube, "lifnr") > 15


def test_invoice_receipt_allocation_scales_shuffle_partitions(fewest_tasks):
    assert fewest_tasks(payables.invoice_receipt_allocation, "ebeln") > 15
