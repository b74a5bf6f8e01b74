"""Test the standard reports on six synthetic orders whose metrics can be verified by hand."""

from datetime import date
from decimal import Decimal

import pytest
from pytest import approx

from spendline import load_documents
from spendline.analytics import reports
from spendline.operators import flow
from spendline.plans import documents, measures
from spendline.plans import reports as plans
from tests.support import collect_rows, write_folder

ORDERS = [
    ("1", "V001", date(2024, 1, 5), 1210),
    ("2", "V001", date(2024, 1, 31), 4500),
    ("3", "V002", date(2024, 2, 20), 40000),
    ("4", "V002", date(2024, 4, 1), 2400),
    ("5", "V999", date(2024, 5, 10), 3000),
    ("6", "V002", date(2024, 5, 31), None),
]
ITEMS = [
    ("1", "00010", "RM-STEEL", 800, date(2024, 1, 12)),
    ("1", "00020", "MRO-LUBRIC", 410, date(2024, 1, 12)),
    ("2", "00010", "RM-COPPER", 4500, date(2024, 2, 8)),
    ("3", "00010", "ELE-MOTOR", 40000, date(2024, 3, 5)),
    ("4", "00010", "PKG-CARTON", 1500, date(2024, 4, 16)),
    ("4", "00020", "RM-STEEL", 900, None),
    ("5", "00010", "MRO-SPARE", 3000, None),
]
INVOICES = [
    ("1", date(2024, 1, 15), 1200, ""),
    ("3", date(2024, 3, 8), 40800, "A"),
    ("5", date(2024, 5, 12), 3000, ""),
]


def write_orders(path, extra_receipts=(), extra_invoices=()):
    def to_dicts(columns, rows):
        return [dict(zip(columns.split(), row)) for row in rows]

    receipts = [(ebeln, ebelp, budat) for ebeln, ebelp, _, _, budat in ITEMS if budat]
    tables = {
        "ekko": to_dicts("ebeln lifnr bedat netwr", ORDERS),
        "ekpo": to_dicts("ebeln ebelp matnr netwr", ITEMS),
        "mseg": to_dicts("ebeln ebelp budat", [*receipts, *extra_receipts]),
        "rbkp": to_dicts("ebeln bldat netwr bstat", [*INVOICES, *extra_invoices]),
        "lfa1": to_dicts(
            "lifnr name", [("V001", "Alder Metals Ltd."), ("V002", "Birch Traders")]
        ),
    }
    return write_folder(path, tables)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_orders(tmp_path_factory.mktemp("six_orders"))


def test_sla_zones_at_boundary_values(spark, folder):
    lines = plans.procurement_lines(spark, folder).orderBy("ebeln", "ebelp")
    assert collect_rows(
        lines.select("lead_time_days", "sla_zone", "is_sla_met", "is_invoiced")
    ) == [
        (7, "on_time", True, True),
        (7, "on_time", True, True),
        (8, "at_risk", False, False),
        (14, "at_risk", False, True),
        (15, "breach", False, False),
        (None, "open", False, False),
        (None, "open", False, True),
    ]


def test_kpi_summary_values_and_labels(spark, folder):
    summary = plans.kpi_summary(spark, folder)
    assert collect_rows(summary) == [
        (6, 7, approx(500 / 7), 10.2, 40.0, 51110, 45000, 6110)
    ]
    labels = [label for _, label in collect_rows(reports.kpi_labels(summary))]
    assert labels == [
        "6",
        "7",
        "71.4%",
        "10.2 days",
        "40.0%",
        "₹0.01 Cr",
        "₹0.00 Cr",
        "₹0.00 Cr",
    ]


def test_custom_sla_changes_on_time_rate_and_zones(spark, folder):
    docs = load_documents(spark, folder)
    assert reports.kpi_summary(docs, sla_days=15).first().on_time_rate == 100
    bins = reports.lead_time_distribution(flow.counted_lines(docs), 8, 9, lo=8, hi=10)
    assert collect_rows(bins) == [
        (8, 1, "on_time", 10.2, 60.0),
        (9, 0, "at_risk", 10.2, 60.0),
        (10, 0, "breach", 10.2, 60.0),
    ]


def test_materials_are_sorted_by_ascending_spend(spark, folder):
    report = plans.material_spend_report(spark, folder)
    assert collect_rows(report.select("position", "material_label", "spend")) == [
        (1, "LUBRIC", 410),
        (2, "CARTON", 1500),
        (3, "STEEL", 1700),
        (4, "SPARE", 3000),
        (5, "COPPER", 4500),
        (6, "MOTOR", 40000),
    ]
    by_spend = measures.sort_by_spend(spark, folder)
    assert collect_rows(by_spend) == collect_rows(report.select("matnr", "spend"))


def test_rolling_mean_skips_months_without_orders(spark, folder):
    assert collect_rows(plans.monthly_trend(spark, folder).drop("month")) == [
        ("2024-01", 5710, 2, 5710),
        ("2024-02", 40000, 1, 22855),
        ("2024-04", 2400, 1, approx(48110 / 3)),
        ("2024-05", 3000, 2, approx(45400 / 3)),
    ]


def test_scorecard_counts_orders_and_falls_back_to_code_for_unknown_vendor(
    spark, folder
):
    assert collect_rows(plans.vendor_scorecard(spark, folder)) == [
        ("V001", "Alder", 5710, 100),
        ("V002", "Birch", 42400, approx(200 / 3)),
        ("V999", "V999", 3000, 0),
    ]


def test_invoiced_order_without_receipt_is_open(spark, folder):
    assert collect_rows(plans.three_way_match(spark, folder)) == [
        (status, 2, approx(100 / 3))
        for status in ("fully_processed", "gr_no_invoice", "open_po")
    ]


def test_receipt_and_invoice_fan_out_does_not_double_count_amounts(spark, tmp_path):
    folder = write_orders(
        tmp_path,
        [("1", "00010", date(2024, 2, 4))],
        [("1", date(2024, 2, 6), Decimal(10), "")],
    )
    docs = load_documents(spark, folder)
    lines = flow.procurement_lines(docs)
    expected = [
        (6, 7, approx(900 / 11), approx(125 / 9), approx(400 / 9), 51110, 45010, 6100)
    ]
    assert lines.count() == 11
    assert collect_rows(reports.kpi_summary(docs)) == expected
    assert collect_rows(reports.kpi_summary(docs, lines=lines)) == expected


def test_orders_are_sorted_by_date_with_nulls_last(spark, awkward_folder):
    orders = documents.sort_orders(spark, awkward_folder).collect()
    assert orders == sorted(
        orders, key=lambda order: (order.bedat or date.max, order.ebeln)
    )
