"""Edge case tests for column expressions."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendline.functions import codes, dates, labels, money, status, text
from tests.support import frame

AMOUNT_TYPE = "decimal(28,2)"

CASES = {
    "is_sla_met": (status.is_sla_met, "int", {None: False, 7: True, 8: False}),
    "sla_zone": (
        status.sla_zone,
        "int",
        {
            None: "open",
            -1: "on_time",
            7: "on_time",
            8: "at_risk",
            14: "at_risk",
            15: "breach",
        },
    ),
    "is_blocked": (
        status.is_blocked,
        "string",
        {None: False, "": False, "a": False, "A": True},
    ),
    "document_id": (
        partial(codes.document_id, codes.ORDER_PREFIX),
        "long",
        {None: None, 1: "4500000001", 123456789: "45123456789"},
    ),
    "item_id": (codes.item_id, "int", {None: None, 1: "00010", 12345: "123450"}),
    "material_group": (
        codes.material_group,
        "string",
        {None: None, "MRO-SPARE-1": "MRO", "ABC": "ABC", "-A": ""},
    ),
    "unit_of_measure": (
        codes.unit_of_measure,
        "string",
        {None: None, "RM-STEEL": "KG", "RMX": "KG", "rm-steel": "EA", "": "EA"},
    ),
    "material_label": (
        labels.material_label,
        "string",
        {
            None: None,
            "RM-STEEL": "STEEL",
            "FORM-A": "FOA",
            "XYZ-A": "XYZ-A",
            "MRRM-O-X": "X",
        },
    ),
    "vendor_short_name": (
        labels.vendor_short_name,
        "string",
        {None: None, " \t": "", " Alder　Metals": "Alder", "Birch\nTraders": "Birch"},
    ),
    "format_crore": (
        labels.format_crore,
        AMOUNT_TYPE,
        {None: None, Decimal(42600000): "₹4.26 Cr", Decimal(-3100000): "₹-0.31 Cr"},
    ),
    "format_compact": (
        labels.format_compact,
        AMOUNT_TYPE,
        {
            None: None,
            Decimal(400): "₹0K",
            Decimal(-400): "₹-0K",
            Decimal(999999): "₹1000K",
            Decimal(9999999): "₹10M",
            Decimal(-1500000): "₹-2M",
            Decimal(25000000): "₹2Cr",
        },
    ),
    "format_millions": (
        labels.format_millions,
        AMOUNT_TYPE,
        {Decimal(1250000): "₹1.2M", Decimal(1234500000): "₹1234.5M"},
    ),
    "month_label": (
        dates.month_label,
        "date",
        {None: None, date(2024, 2, 29): "2024-02"},
    ),
    "plain_name": (text.plain_name, "string", {"Oak & Ash, É.": "oakashÉ"}),
    "bill_number_key": (text.bill_number_key, "string", {"ab/1-ß": "AB1"}),
    "identifier_key": (text.identifier_key, "string", {" tx 1\tß": "TX1\tß"}),
}


def evaluate(spark, function, schema, rows):
    df = frame(spark, schema, rows)
    return [row[0] for row in df.select(function(*df.columns)).collect()]


@pytest.mark.parametrize("name", CASES)
def test_known_values(spark, name):
    function, data_type, expected = CASES[name]
    results = evaluate(spark, function, f"value {data_type}", zip(expected))
    assert dict(zip(expected, results)) == expected


def test_sla_zone_rejects_sla_days_above_warn_days(spark):
    with pytest.raises(ValueError, match="must not exceed"):
        status.sla_zone("days", sla_days=15, warn_days=14)


def test_scaled_amount_rounds_half_up_and_returns_null_on_overflow(spark):
    rows = [("0.05", "0.5"), ("-0.05", "0.5"), ("9999999999999999.99", "1.1")]
    schema = "amount decimal(18,2), factor decimal(6,4)"
    results = evaluate(
        spark, money.scaled_amount, schema, [map(Decimal, row) for row in rows]
    )
    assert results == [Decimal("0.03"), Decimal("-0.03"), None]


def test_working_days_matches_brute_force(spark):
    starts = [date(1969, 12, 27) + timedelta(n) for n in range(14)]
    date_ranges = [
        (start, start + timedelta(n)) for start in starts for n in range(-3, 17)
    ]
    expected = [
        sum((start + timedelta(n + 1)).weekday() < 5 for n in range((end - start).days))
        for start, end in date_ranges
    ]
    assert (
        evaluate(spark, dates.working_days, "start date, end date", date_ranges)
        == expected
    )


def test_seconds_between_ignores_dst_transitions(spark):
    rows = [(datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 10, 3, 30, 0, 1))]
    schema = "start timestamp_ntz, end timestamp_ntz"
    assert evaluate(spark, dates.seconds_between, schema, rows) == [
        Decimal("7200.000001")
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.integers(-(10**9), 10**9), min_size=50, max_size=200))
def test_format_metric_matches_python_formatting(spark, numerators):
    values = [numerator / 20 for numerator in numerators]
    format_days = partial(labels.format_metric, suffix=" days")
    results = evaluate(spark, format_days, "value double", zip(values))
    assert results == [f"{value:.1f} days" for value in values]
