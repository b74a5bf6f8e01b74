"""Test column pruning, predicate pushdown and shuffle counts in the core reports' plans."""

import re

import pytest

from spendline import load_documents
from spendline.analytics.reports import kpi_summary, three_way_match
from spendline.catalog import get_reference_sql
from spendline.operators.bucketing import bucket_documents
from spendline.operators.dossiers import order_dossiers
from spendline.plans import measures, quality, reports, spend
from tests.support import assert_matches_sql, get_physical_plan, settings


@pytest.fixture
def plan(spark, sample_folder):
    """Yield a function returning a query's physical plan for tables too large to broadcast."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 999,
    }
    with settings(spark, conf):
        yield lambda query: get_physical_plan(query(spark, sample_folder))


def columns_read(plan):
    scans = re.findall(r"FileScan parquet \[(.*?)\].*?/(\w+)\.parquet", plan)
    return {table: set(re.findall(r"(\w+)#", columns)) for columns, table in scans}


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (reports.procurement_lines, 5),
        (measures.on_time_rate, 3),
        (reports.order_status_flags, 3),
    ],
)
def test_shuffle_count_on_order_key(plan, query, shuffles):
    assert plan(query).count("Exchange hashpartitioning(ebeln") == shuffles


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [
        (quality.document_quality_audit, 5, 3),
        (spend.trailing_price_variance, 2, 4),
        (lambda spark, folder: order_dossiers(load_documents(spark, folder)), 4, 5),
    ],
)
def test_no_redundant_scans_or_shuffles(plan, query, scans, shuffles):
    plan_text = plan(query)
    assert (
        plan_text.count("FileScan"),
        plan_text.count("Exchange hashpartitioning"),
    ) == (scans, shuffles)


def test_lead_time_distribution_reads_only_keys_and_dates(plan):
    assert columns_read(plan(reports.lead_time_distribution)) == {
        "ekko": {"ebeln", "bedat"},
        "ekpo": {"ebeln", "ebelp"},
        "mseg": {"ebeln", "ebelp", "budat"},
        "rbkp": {"ebeln"},
    }


def test_three_way_match_reads_only_order_numbers(plan):
    assert columns_read(plan(reports.three_way_match)) == {
        table: {"ebeln"} for table in ("ekko", "mseg", "rbkp")
    }


def test_filters_are_pushed_down(plan):
    assert "PushedFilters: [IsNotNull(bedat)]" in plan(reports.monthly_trend)


def test_master_data_broadcast_is_not_forced(plan):
    assert "Broadcast" not in plan(reports.vendor_scorecard) + plan(
        spend.price_range_exceptions
    )


def test_top_vendors_applies_window_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* Partial", plan(spend.top_vendors_per_group))


def test_bucketed_documents_are_joined_without_a_shuffle(
    spark, plan, sample_folder, tmp_path
):
    docs = bucket_documents(load_documents(spark, sample_folder), str(tmp_path), "even")
    match_df = three_way_match(docs.ekko, docs.mseg, docs.rbkp)
    summary_df = kpi_summary(docs)
    assert get_physical_plan(match_df).count("Exchange hashpartitioning(ebeln") == 0
    # Counting lines requests one explicit repartition, which Spark does not optimize away.
    assert get_physical_plan(summary_df).count("Exchange hashpartitioning(ebeln") == 1
    assert_matches_sql(
        match_df, sample_folder, get_reference_sql(reports.three_way_match)
    )
    assert_matches_sql(
        summary_df, sample_folder, get_reference_sql(reports.kpi_summary)
    )


def test_skewed_tables_are_not_bucketed(spark, awkward_folder, tmp_path):
    docs = bucket_documents(
        load_documents(spark, awkward_folder), str(tmp_path), "skewed"
    )
    columns = {
        name: spark.catalog.listColumns(f"skewed_{name}") for name in docs._fields
    }
    assert [name for name in columns if any(c.isBucket for c in columns[name])] == [
        "ekko"
    ]
