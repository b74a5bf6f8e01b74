"""Boundary tests for business rules, using synthetic documents and hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from spendline.catalog import all_queries
from spendline.jobs import ControlTotalError
from spendline.jobs.payments import check_roll_forward
from tests.support import assert_same_rows, frame, collect_rows, write_folder

TOTAL_TYPE = "decimal(28,2)"
START_DATE = date(2025, 1, 1)


def day(number):
    return START_DATE + timedelta(number)


def table(columns, *rows, **constants):
    """Build row dicts from tuples and constant columns, converting floats in the tuples to Decimal."""
    converted_rows = (
        [Decimal(str(v)) if isinstance(v, float) else v for v in row] for row in rows
    )
    return [
        dict(zip(columns.split(), row, strict=True)) | constants
        for row in converted_rows
    ]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query and checks the types and values of the schema's columns."""

    def run_and_compare(query_name, tables, schema, *expected):
        expected_dtypes = [tuple(column.split()) for column in schema.split(", ")]
        columns = [column for column, _ in expected_dtypes]
        result_df = all_queries()[query_name](
            spark, write_folder(tmp_path, tables)
        ).select(*columns)
        assert result_df.dtypes == expected_dtypes
        expected_rows = [
            tuple(row.values()) for row in table(" ".join(columns), *expected)
        ]
        assert_same_rows(collect_rows(result_df), expected_rows)

    return run_and_compare


def test_invoices_of_exactly_97_and_102_percent_pass(check):
    billed = {"a": 96.99, "b": 97, "c": 102, "d": 102.01}
    tables = {
        "ekko": table("ebeln", *billed),
        "ekpo": table("ebeln", *billed, ebelp="10", netwr=100),
        "rbkp": table(
            "belnr ebeln netwr", *zip(billed, billed, billed.values()), gjahr=1
        )
        * 2,
    }
    schema = f"ebeln string, variance {TOTAL_TYPE}, side string"
    check(
        "invoice_variance", tables, schema, ("a", -3.01, "under"), ("d", 2.01, "over")
    )


def test_gap_of_exactly_30_minutes_continues_burst_across_midnight(check):
    offsets = [
        timedelta(0),
        timedelta(minutes=30),
        timedelta(minutes=60, microseconds=1),
    ]
    times = [datetime(2025, 1, 1, 23, 45) + offset for offset in offsets]
    orders = table(
        "ebeln entered_at netwr", *zip("abc", times, [5, None, 9]), lifnr="V", werks="W"
    )
    schema = f"first_ebeln string, ended_at timestamp_ntz, n_orders bigint, total_value {TOTAL_TYPE}"
    check("split_order_bursts", {"ekko": orders}, schema, ("a", times[1], 2, 5))


def test_trailing_price_window_includes_day_90_and_excludes_day_91_and_same_day(check):
    tables = {
        "ekko": table(
            "ebeln bedat", ("a", day(0)), ("b", day(90)), ("c", day(91)), ("d", day(91))
        ),
        "ekpo": table("ebeln netpr", *zip("abcd", [1, 8, 4, 6]), ebelp="10", matnr="M"),
    }
    schema = "ebeln string, n_prior bigint, best_price decimal(18,2)"
    expected = [("a", 0, None), ("b", 1, 1), ("c", 1, 8), ("d", 1, 8)]
    check("trailing_price_variance", tables, schema, *expected)


def test_abc_class_changes_when_prior_cumulative_spend_reaches_80_or_95_percent(check):
    items = table(
        "matnr netwr", *zip("bacdef", [40, 40, 14.99, 2.51, 2.5, 0]), ebeln="1"
    )
    items += table("matnr netwr", ("c", 0.01), ("d", -0.01), ebeln="2")
    schema = "matnr string, position bigint, abc_class string"
    check(
        "material_abc_classes",
        {"ekpo": items},
        schema,
        *zip("abcde", range(1, 6), "AABCC"),
    )


def test_allocation_breaks_ties_by_document_key_and_skips_zero_overlaps(check):
    item = {"ebeln": "1", "ebelp": "10"}
    receipts = [("r2", 5, day(1)), ("r1", 3, day(1)), ("r0", 4, None)]
    invoices = [("i2", 2024, 30), ("i1", 2025, 60)]
    tables = {
        "ekpo": [item | {"netpr": 10}],
        "mseg": table("mblnr menge budat", *receipts, **item, zeile="1", bwart="101"),
        "rbkp": table("belnr gjahr netwr", *invoices, ebeln="1", bldat=day(2)),
    }
    schema = f"mblnr string, belnr string, amount {TOTAL_TYPE}"
    expected = [("r1", "i2", 30), ("r2", "i1", 50), ("r0", "i1", 10)]
    check("invoice_receipt_allocation", tables, schema, *expected)


def test_only_same_day_reversal_clears_completion_date(check):
    movements = [
        ("1", "later", "101", 5, day(1)),
        ("2", "later", "102", 2, day(2)),
        ("3", "same", "101", 5, day(1)),
        ("4", "same", "102", 5, day(1)),
        ("5", "undated", "101", 6, None),
    ]
    tables = {
        "ekpo": table("ebelp", ["later"], ["same"], ["undated"], ebeln="1", menge=5),
        "mseg": table("zeile ebelp bwart menge budat", *movements, ebeln="1", mblnr="r")
        * 2,
    }
    schema = "ebelp string, received_qty bigint, status string, completed_on date"
    expected = [("later", 3, "short", day(1)), ("same", 0, "open", None)]
    check(
        "receipt_quantity_match",
        tables,
        schema,
        *expected,
        ("undated", 6, "over", None),
    )


def test_posted_invoice_rounds_half_away_from_zero_and_is_dated_from_first_receipt(
    check,
):
    tables = {
        "ekko": table("ebeln netwr", ("1", 0.05), ("open", 100)),
        "mseg": table("budat", [day(9)], [day(3)], [None], ebeln="1"),
        "billings": table(
            "doc_seq ebeln factor",
            (7, "1", 0.5),
            (8, "1", -0.5),
            (9, "open", 1),
            lag_days=2,
        ),
    }
    expected = [("5100000007", day(5), 0.03), ("5100000008", day(5), -0.03)]
    check(
        "post_invoices",
        tables,
        "belnr string, budat date, netwr decimal(18,2)",
        *expected,
    )


def test_price_range_bounds_are_inclusive(check):
    tables = {
        "mara": table("matnr price_lo price_hi", ("M", 10, 20)),
        "ekpo": table(
            "ebelp netpr", *zip("abcd", [9.99, 10, 20, 20.01]), matnr="M", menge=3
        ),
    }
    schema = f"ebelp string, side string, excess_value {TOTAL_TYPE}"
    check(
        "price_range_exceptions",
        tables,
        schema,
        ("a", "below", -0.03),
        ("d", "above", 0.03),
    )


def test_digit_audit_includes_small_vendors_credit_notes_and_cent_amounts(
    spark, tmp_path
):
    invoices = [
        ("1", "a", 0.07),
        ("2", "a", -712),
        ("3", "a", 0),
        ("4", "b", 0),
        ("5", "c", None),
    ]
    tables = {
        "ekko": table("ebeln lifnr", "aA", "bB", "cC"),
        "rbkp": table("belnr ebeln netwr", *invoices, gjahr=1) * 2,
    }
    audit_df = all_queries()["invoice_digit_audit"](
        spark, write_folder(tmp_path, tables)
    )
    # Both nonzero amounts have leading digit 7, whose frequency under Benford's law is 5.7992%.
    expected = [
        ("A", 2, approx(2 / 0.057992 - 2, rel=1e-4), 7, False),
        ("B", 0, None, None, False),
    ]
    assert sorted(collect_rows(audit_df)) == expected


@pytest.mark.parametrize(("vendor", "mistyped"), [("cheap", 9), ("dear", 1000)])
def test_tenfold_price_outlier_does_not_affect_savings(check, vendor, mistyped):
    purchases = [("cheap", 90), ("dear", 100)] * 3 + [(vendor, mistyped), ("lucky", 50)]
    tables = {
        "ekko": table(
            "ebeln lifnr",
            *((n, n) for n in ("cheap", "dear", "lucky")),
            bedat=START_DATE,
        ),
        "ekpo": table("ebeln netwr", *purchases, matnr="M", menge=10)
        + table("ebeln netwr", ("dear", 1000), matnr="M", menge=100),
    }
    schema = f"best_lifnr string, best_price decimal(18,2), savings {TOTAL_TYPE}, suspect_spend {TOTAL_TYPE}"
    check("sourcing_savings", tables, schema, ("cheap", 9, 1620 - 170 * 9, mistyped))


def payables(invoices, payments=()):
    """Build payables tables for vendors V and W, on net 30 terms with a 2.5% discount within 10 days."""
    terms = {"net_days": 30, "discount_days": 10, "discount_pct": Decimal("2.5")}
    payments_with_ids = [(number, *payment) for number, payment in enumerate(payments)]
    payment_rows = table(
        "payment_id belnr paid_on amount discount",
        *payments_with_ids,
        gjahr=1,
        lifnr="V",
    )
    invoice_rows = table("belnr ebeln bldat netwr", *invoices, gjahr=1)
    return {
        "ekko": table("ebeln lifnr", "VV", "WW"),
        # The bank account is a dummy value.
        "lfa1": table("lifnr", "V", "W", bank_acct="XX00 0000"),
        "payment_terms": table("lifnr", "V", "W", **terms),
        "rbkp": [invoice | {"budat": invoice["bldat"]} for invoice in invoice_rows] * 2,
        "payments": payment_rows * 2,
    }


def test_payment_run_pays_on_last_discount_day_and_due_date(check):
    aged_invoices = [
        ("a", "V", 10, 100.2),
        ("b", "V", 11, 7),
        ("c", "V", 29, 7),
        ("d", "V", 30, 7),
    ]
    aged_invoices += [("e", "V", 0, -4), ("f", "W", 30, 5), ("g", "W", 0, -5)]
    invoices = [
        (belnr, ebeln, day(364 - age), netwr)
        for belnr, ebeln, age, netwr in aged_invoices
    ]
    expected = [
        ("a", 2.51, "pay", 100.69),
        ("d", 0, "pay", 100.69),
        ("e", 0, "pay", 100.69),
    ]
    expected += [("b", 0, "not_due", None), ("c", 0, "not_due", None)]
    expected += [("f", 0, "netted_out", None), ("g", 0, "netted_out", None)]
    schema = f"belnr string, discount decimal(18,2), verdict string, transfer_amount {TOTAL_TYPE}"
    check("payment_run", payables(invoices), schema, *expected)


def test_payment_on_due_date_is_not_late_and_one_cent_underpayment_is_not_settled(
    check,
):
    payments = [
        ("a", day(30), 99, 1),
        ("b", day(31), 100, None),
        ("c", day(99), 99.99, 0),
    ]
    tables = payables([(belnr, "V", START_DATE, 100) for belnr in "abc"], payments)
    schema = f"n_invoices bigint, n_settled bigint, n_late bigint, discount_missed {TOTAL_TYPE}"
    check("days_payable_outstanding", tables, schema, (3, 2, 1, 4))


def test_balance_is_overdue_from_day_after_due_date(check):
    invoices = [("a", "V", date(2025, 9, 1), 100), ("b", "V", date(2025, 10, 1), 10)]
    payments = [("a", date(2025, 8, 1), 20, 5), ("b", date(2026, 1, 1), 10, 0)]
    schema = f"month_end date, paid {TOTAL_TYPE}, n_open bigint, overdue {TOTAL_TYPE}, overdue_90 {TOTAL_TYPE}"
    expected = [(date(2025, 9, 30), 20, 1, 0, 0), (date(2025, 10, 31), 0, 2, 75, 0)]
    expected += [(date(2025, 11, 30), 0, 2, 85, 0), (date(2025, 12, 31), 0, 2, 85, 75)]
    check("payables_close_run", payables(invoices, payments), schema, *expected)


def test_roll_forward_check_rejects_inconsistent_balances(spark):
    columns = ["lifnr", "month_end", "invoiced", "paid", "discount", "closing_balance"]
    schema = ", ".join(f"{name} int" for name in columns)
    with pytest.raises(ControlTotalError):
        check_roll_forward(
            frame(spark, schema, [(1, 1, 9, 2, 1, 6), (1, 2, 0, 1, 0, 6)])
        )


def test_six_character_reference_match_takes_precedence_over_amount_match(check):
    invoices = [
        ("a", "V", START_DATE, 10),
        ("b", "V", START_DATE, 20),
        ("c", "V", START_DATE, 20),
    ]
    tables = payables(
        invoices, [(None, START_DATE, amount, 1) for amount in (19, 9, 19, 5)]
    )
    for invoice, reference in zip(tables["rbkp"], ["re-1234", "RE123"]):
        invoice["xblnr"] = reference
    for payment, note in zip(tables["payments"], ["your R.E. 12345, re1234", "RE123"]):
        payment["note"] = note
    schema = "payment_id bigint, basis string, n_candidates bigint, belnr string"
    expected = [(0, "reference", 1, "a"), (1, "amount", 1, "a"), (2, "amount", 2, None)]
    check("match_unapplied_payments", tables, schema, *expected, (3, "none", 0, None))


def make_orders_with_lead_times(*lead_days):
    """Build one vendor's orders, a day apart and numbered from 0; a None lead time means no receipt."""
    orders = [(str(n), day(n)) for n in range(len(lead_days))]
    receipts = [
        (str(n), day(n + lead)) for n, lead in enumerate(lead_days) if lead is not None
    ]
    return {
        "ekko": table("ebeln bedat", *orders, lifnr="V"),
        "mseg": table("ebeln budat", *receipts),
    }


def test_open_orders_change_sla_zone_after_days_7_and_14(check):
    ages = {"a": 7, "b": 8, "c": 14, "d": 15, "e": 15, "future": -1, "reversed": 99}
    tables = {
        "ekko": table(
            "ebeln bedat", *((n, day(364 - age)) for n, age in ages.items()), lifnr="V"
        ),
        "mseg": table("ebeln bwart", ("reversed", "102")),
    }
    zones = ["on_time", "at_risk", "at_risk", "breach", "breach"]
    schema = "ebeln string, age_days int, sla_zone string, vendor_position bigint"
    check(
        "open_order_aging",
        tables,
        schema,
        *zip(ages, ages.values(), zones, [5, 4, 3, 1, 2]),
    )


def test_receipt_predating_order_closes_it_on_order_date(check):
    orders = [("a", day(361), 10), ("b", day(361), 5), ("c", day(363), None)]
    tables = {
        "ekko": table("ebeln bedat netwr", *orders, werks="W"),
        "mseg": table("ebeln budat", ("a", day(363)), ("b", day(300)), ("c", None)),
    }
    schema = f"day date, opened bigint, closed bigint, open_value {TOTAL_TYPE}"
    expected = [
        (day(361), 2, 1, 10),
        (day(362), 0, 0, 10),
        (day(363), 1, 1, 0),
        (day(364), 0, 0, 0),
    ]
    check("daily_open_backlog", tables, schema, *expected)


def test_blocked_status_is_case_sensitive_and_ages_may_be_negative(check):
    blocked = [
        ("1", "A", day(354), 10),
        ("2", "A", day(366), -4),
        ("3", "A", None, None),
    ]
    unblocked = [("4", None, day(0), 7), ("5", "a", day(0), 7), ("6", "", day(0), 7)]
    tables = {
        "ekko": table("ebeln lifnr", "aV"),
        "rbkp": table(
            "belnr bstat bldat netwr", *blocked * 2, *unblocked, ebeln="a", gjahr=1
        ),
    }
    schema = f"blocked_pct double, blocked_amount {TOTAL_TYPE}, avg_age_days double, max_age_days int"
    check("blocked_invoice_aging", tables, schema, (50, 6, 4, 10))


def test_duplicate_invoices_require_same_vendor_amount_and_nonempty_reference(check):
    duplicates = [("9", 2024, "a", "in-7", 5), ("1", 2025, "b", "IN 7", 5)]
    near_matches = [("2", 2025, "a", "IN7", 5.01), ("3", 2025, "c", "IN7", 5)]
    empty_ref_keys = [("4", 2025, "a", "-", 5), ("5", 2025, "a", "é", 5)]
    invoices = [*duplicates * 2, *near_matches, *empty_ref_keys]
    tables = {
        "ekko": table("ebeln lifnr", "aV", "bV", "cW"),
        "rbkp": table(
            "belnr gjahr ebeln xblnr netwr", *invoices, entered_at=datetime(2025, 1, 1)
        ),
    }
    schema = "belnr string, ref_key string, original_belnr string, original_gjahr int"
    check("duplicate_invoices", tables, schema, ("1", "IN7", "9", 2024))


def test_latest_receipt_includes_same_day_and_excludes_reversals(check):
    receipts = [("1", day(5), "101"), ("2", day(5), "101"), ("3", day(6), "102")]
    invoices = zip("pqrst", "aaaab", [day(4), day(5), day(7), None, day(9)])
    tables = {
        "mseg": table("mblnr budat bwart", *receipts, ebeln="a"),
        "rbkp": table("belnr ebeln bldat", *invoices, gjahr=1),
    }
    check(
        "invoice_latest_receipt",
        tables,
        "belnr string, mblnr string, lag_days int, status string",
        ("p", None, None, "before_receipt"),
        ("q", "2", 0, "matched"),
        ("r", "2", 2, "matched"),
        ("s", None, None, "undated"),
        ("t", None, None, "no_receipt"),
    )


def test_gap_detection_ignores_malformed_order_numbers(check):
    def make_order_numbers(*suffixes):
        return [(f"45{suffix:08d}",) for suffix in suffixes]

    tables = {
        "ekko": table("ebeln", *make_order_numbers(1, 2, 5, 7), ("450000009",)),
        "ekpo": table("ebeln", *make_order_numbers(3, 4, 5, 8), ebelp="10"),
    }
    schema = "first_missing string, n_missing bigint, orphan_items bigint"
    check(
        "order_number_gaps", tables, schema, ("4500000003", 2, 2), ("4500000006", 1, 0)
    )


def test_late_streak_is_ended_by_7_day_lead_time_but_not_by_open_order(check):
    tables = make_orders_with_lead_times(8, 8, 7, 8, None, 9, 8)
    schema = "first_ebeln string, last_ebeln string, n_orders bigint, max_lead_days int"
    check("vendor_late_streaks", tables, schema, ("3", "6", 3, 9))


def test_percentiles_interpolate_over_ties_and_negative_lead_times(check):
    tables = make_orders_with_lead_times(-2, 2, 2, 10, None)
    schema = "n_orders bigint, p50_days double, p90_days double, stddev_days double"
    expected = (4, 2, approx(7.6), approx((76 / 3) ** 0.5))
    check("vendor_lead_time_percentiles", tables, schema, expected)


def test_top_vendors_break_fifth_place_tie_by_lowest_vendor_code(check):
    tables = {
        "ekko": table("ebeln lifnr", *zip("abcdef", "FEDCBA"), bedat=day(0)),
        "ekpo": table("ebeln netwr", *zip("abcdef", [9, 5, 5, 5, 5, 5]), matkl="G"),
        "lfa1": table("lifnr name", ("F", "Foundry"), ("A", None)),
    }
    schema = "position int, vendor_name string"
    check("top_vendors_per_group", tables, schema, *enumerate(["Foundry", *"ABCD"], 1))


def test_concentration_excludes_credits_and_breaks_ties_by_vendor_code(check):
    tables = {
        "ekko": table("ebeln lifnr", "aW", "bV", "cX"),
        "ekpo": table(
            "ebeln ebelp netwr", *zip("abcc", "1112", [4, 4, 2, -9]), matnr="M"
        ),
    }
    schema = f"spend {TOTAL_TYPE}, top_lifnr string, top_share_pct double, concentration double"
    check(
        "material_vendor_concentration",
        tables,
        schema,
        (10, "V", approx(40), approx(0.36)),
    )


def test_receipt_posting_deduplicates_notices_and_does_not_truncate_document_numbers(
    check,
):
    notices = [(1, "a", -1), (1, "a", -1), (123456789, "a", None), (3, "b", 1)]
    tables = {
        "deliveries": table("doc_seq ebeln lead_days", *notices),
        "ekko": table("ebeln", "a", bedat=day(0)),
        "ekpo": table("ebeln", "a", "b", ebelp="10", menge=-3),
    }
    expected = [("5000000001", -3, day(-1)), ("50123456789", -3, None)]
    check(
        "post_goods_receipts",
        tables,
        "mblnr string, menge bigint, budat date",
        *expected,
    )


def test_vendor_lapses_in_quarter_without_orders_and_returns_in_next(check):
    orders = table(
        "ebeln lifnr bedat", *zip("abcd", "VWVV", map(day, [89, 0, 90, 273]))
    )
    schema = "quarter_start date, n_new bigint, n_retained bigint, n_returned bigint, n_lapsed bigint"
    counts = {0: (2, 0, 0, 0), 90: (0, 1, 0, 1), 181: (0, 0, 0, 1), 273: (0, 0, 1, 0)}
    expected = [(day(start_day), *row) for start_day, row in counts.items()]
    check("vendor_base_changes", {"ekko": orders}, schema, *expected)


def test_exposure_counts_duplicate_invoices_and_rounds_label_half_to_even(check):
    tables = {
        "ekko": table("ebeln lifnr netwr", ("a", "V", 25_000_002), ("b", "W", 999_999)),
        "rbkp": table("ebeln netwr", ("a", 1), ("a", 1), ("unknown", 400)),
    }
    schema = f"lifnr string, open_exposure {TOTAL_TYPE}, exposure_label string"
    expected = [
        ("V", 25_000_000, "₹2Cr"),
        ("W", 999_999, "₹1000K"),
        ("(none)", -400, "₹-0K"),
    ]
    check("vendor_open_exposure", tables, schema, *expected)


def test_survival_curve_censors_orders_received_after_as_of_date(check):
    tables = {
        "ekko": table("ebeln bedat", *zip("abcd", map(day, [0, 0, 362, 0])), werks="W"),
        "mseg": table("ebeln budat", *zip("abcd", map(day, [-3, 2, 365, 5]))),
    }
    schema = "lead_days int, n_waiting bigint, still_open double"
    expected = [(0, 4, approx(0.75)), (2, 3, approx(0.5)), (5, 1, 0)]
    check("receipt_survival_curve", tables, schema, *expected)


def test_invoice_join_fanout_doubles_line_counts_at_sla_boundaries(check):
    tables = {
        "ekko": table("ebeln", "a", werks="W", bedat=day(0)),
        "ekpo": table("ebelp netwr", ("10", 3), ("20", 5), ebeln="a", matkl="G"),
        "mseg": table("budat", *zip(map(day, [7, 8, 14, 15])), ebeln="a", ebelp="10"),
        "rbkp": table("ebeln", "a", "a"),
    }
    schema = "open_lines bigint, on_time_lines bigint, at_risk_lines bigint, on_time_pct double"
    check("sla_zones_by_plant_month", tables, schema, (2, 2, 4, 25))
    expected_rates = enumerate([0] * 6 + [25] + [50] * 6 + [75] + [100] * 12, 1)
    check(
        "sla_threshold_sweep",
        tables,
        "sla_days int, on_time_rate double",
        *expected_rates,
    )
    check(
        "line_fanout_audit",
        tables,
        f"n_lines bigint, overstated_value {TOTAL_TYPE}",
        (10, 26),
    )


def test_friday_to_monday_is_one_working_day(check):
    tables = {
        "ekko": table("ebeln", "a", "b", bedat=day(2)),
        "mseg": table("ebeln budat", ("a", day(5)), ("a", day(9))),
        "rbkp": table("ebeln bldat", ("a", day(4))),
    }
    schema = (
        "ebeln string, to_last_receipt int, receipt_to_invoice int, working_days int"
    )
    check("order_cycle_times", tables, schema, ("a", 7, -1, 1), ("b", None, None, None))


def test_month_end_cutoff_includes_last_day_and_excludes_next_day(check):
    tables = {
        "ekko": table("ebeln bedat netwr", ("a", day(0), 10), ("b", day(59), 5)),
        "mseg": table("ebeln budat", ("a", day(30))),
        "rbkp": table(
            "ebeln bldat netwr", ("a", day(31), 4), ("a", day(31), 4), ("b", day(59), 1)
        ),
    }
    schema = f"month_end date, fully_processed bigint, open_po bigint, open_exposure {TOTAL_TYPE}"
    expected = [(day(30), 0, 0, 10), (day(58), 1, 0, 2), (day(89), 1, 1, 6)]
    check("month_end_match_status", tables, schema, *expected)


def test_document_flow_breaks_timestamp_ties_by_document_type(check):
    noon = datetime(2025, 1, 1, 12)
    tables = {
        "ekko": table("ebeln", "a", "b", entered_at=noon),
        "mseg": table("bwart", ("102",), (None,), ("101",), ebeln="a", entered_at=noon),
        "rbkp": table(
            "ebeln entered_at", ("a", noon), ("b", noon - timedelta(minutes=90))
        ),
    }
    schema = "variant string, share_pct double, avg_hours double"
    check(
        "document_flow_variants", tables, schema, ("O>R>X>I", 50, 0), ("I>O", 50, 1.5)
    )


def test_invoicing_one_cent_over_net_receipts_reports_open_balance(check):
    movements = zip("1234", "aaab", ["101", "102", "501", "101"], [5, 1, 9, 1])
    tables = {
        "ekko": table("ebeln", "a", "b"),
        "ekpo": table("ebeln", "a", "b", ebelp="10", netpr=2),
        "mseg": table("mblnr ebeln bwart menge", *movements, ebelp="10", zeile="1") * 2,
        "rbkp": table("belnr ebeln netwr", ("1", "a", 8.01), ("2", "b", 2), gjahr=1)
        * 2,
    }
    schema = f"ebeln string, balance {TOTAL_TYPE}, side string"
    check(
        "receipt_invoice_balance", tables, schema, ("a", -0.01, "invoiced_not_received")
    )


def test_invoice_entry_is_late_from_midnight_after_posting_month(check):
    midnight = datetime(2025, 2, 1)
    entries = [("1", midnight - timedelta(microseconds=1), 3), ("2", midnight, 4)]
    invoices = table("belnr entered_at netwr", *entries * 2, budat=day(0), gjahr=1)
    schema = f"n_late bigint, amount_at_close {TOTAL_TYPE}, late_amount {TOTAL_TYPE}, max_days_late int"
    check("late_invoice_restatement", {"rbkp": invoices}, schema, (1, 3, 4, 1))


def test_price_index_uses_only_materials_ordered_in_both_years(check):
    items = [("a", "M", 10, 20), ("b", "M", 20, 60), ("b", "N", 1, 99)]
    tables = {
        "ekko": table("ebeln bedat", ("a", day(-1)), ("b", day(0))),
        "ekpo": table("ebeln matnr menge netwr", *items, matkl="G"),
    }
    schema = (
        "order_year int, n_materials bigint, price_index double, volume_index double"
    )
    check("group_price_index", tables, schema, (2025, 1, approx(150), approx(200)))


def test_adjusted_lead_times_converge_for_vendors_tied_at_shared_plant(check):
    tables = {
        "ekko": table("ebeln lifnr werks", "aVP", "bVQ", "cWQ", bedat=day(0)),
        "mseg": table("ebeln budat", *zip("abc", map(day, [2, 6, 6]))),
    }
    # The vendor estimates start two days apart; each of nine more iterations divides the gap by four.
    gap = 2 / 4**9
    adjusted_days = [
        approx(14 / 3 + share * gap, rel=1e-9) for share in (-1 / 3, 2 / 3)
    ]
    schema = "lifnr string, raw_days double, adjusted_days double"
    check("plant_adjusted_lead_time", tables, schema, *zip("VW", [4, 6], adjusted_days))


def test_rolling_average_skips_empty_months_and_prior_year_uses_calendar_months(check):
    months = [day(n) for n in (-366, -31, 0, 31, 0, 0)]
    orders = table("lifnr bedat netwr", *zip("VVVVWX", months, [3, 6, 9, None, 9, 1]))
    schema = f"lifnr string, month date, rolling_avg double, prior_year_value {TOTAL_TYPE}, spend_rank bigint"
    rolling_avgs = [3, 4.5, 6, 5, 9, 1]
    prior_year_values = [None, None, 3, None, None, None]
    expected = zip(
        "VVVVWX", months, rolling_avgs, prior_year_values, [1, 1, 1, 1, 1, 3]
    )
    check("vendor_monthly_trend", {"ekko": orders}, schema, *expected)


def test_prepare_order_items_is_case_sensitive_and_returns_null_on_overflow(check):
    lines = [
        (7, 1, "RMX-1", -2),
        (3, 1, "rm-2", None),
        (9, 1, None, 10**17),
        (8, 2, "M", 1),
    ]
    tables = {
        "order_drafts": table("draft_id werks", (1, "W")),
        "draft_lines": table("line_id draft_id matnr menge", *lines * 2, netpr=2),
    }
    check(
        "prepare_order_items",
        tables,
        "line_id bigint, ebelp string, matkl string, meins string, netwr decimal(18,2)",
        (3, "00010", "rm", "EA", None),
        (7, "00020", "RMX", "KG", -4),
        (9, "00030", None, None, None),
    )


def test_order_in_two_material_groups_counts_once_in_cube_subtotal(check):
    tables = {
        "ekko": table("ebeln", "a"),
        "ekpo": table("ebelp matkl netwr", ("10", "G", 1), ("20", None, 2), ebeln="a"),
    }
    expected = [
        (level, group, spend, 1, 0)
        for level in range(16)
        for group, spend in ([("(all)", 3)] if level & 2 else [("G", 1), ("(none)", 2)])
    ]
    schema = f"level int, matkl string, spend {TOTAL_TYPE}, n_orders bigint, n_vendors bigint"
    check("spend_cube", tables, schema, *expected)
