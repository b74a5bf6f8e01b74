"""Tests for releasing blocked invoices and posting the journal."""

from datetime import date
from decimal import Decimal
from random import Random
from unittest.mock import patch

import pytest

from spendline import read_table
from spendline.analytics import accounting
from spendline.jobs import ControlTotalError
from spendline.jobs.accounting import invoice_release_run, ledger_posting_run
from spendline.operators import budgets
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    frame,
    collect_rows,
    stop_before_publishing,
    write_folder,
)

CLAIMS_SCHEMA = "key string, turn int, amount decimal(18,2), room decimal(28,2)"


def expected_granted_claims(claims):
    remaining_budget = {key: budget for key, _, _, budget in claims}
    for key, seq, amount, _ in sorted(claims):
        if amount <= remaining_budget[key]:
            remaining_budget[key] -= amount
            yield key, seq


@pytest.mark.parametrize("fold_rows", [10, 1000], ids=["in passes", "folded"])
def test_granted_claims_match_sequential_allocation(spark, fold_rows):
    rng = Random(5)
    groups = {
        "mixed": ([rng.choice([1, 2, 30, 70, 400]) for _ in range(300)], 500),
        # Each small claim is followed by one that just exceeds the remaining budget.
        "teasing": ([amount for n in range(100) for amount in (1, 300 - n)], 300),
        "ample": ([3] * 40, 120),
        "small": ([5, 9, 4, 1], 10),
        "overdrawn": ([1] * 20, -5),
    }
    claims = [
        (key, seq, Decimal(amount), Decimal(budget))
        for key, (amounts, budget) in groups.items()
        for seq, amount in enumerate(amounts)
    ]
    with patch.object(budgets, "_halve_room", wraps=budgets._halve_room) as halve_spy:
        granted_df = budgets.granted_claims(
            frame(spark, CLAIMS_SCHEMA, claims), ["key"], fold_rows
        )
    assert_same_rows(collect_rows(granted_df), expected_granted_claims(claims))
    assert (halve_spy.call_count > 0) == (fold_rows == 10) and halve_spy.call_count <= 9


@pytest.fixture
def one_order(tmp_path):
    """Write input tables for one order with 100.49 of goods received and an unblocked invoice for 40."""
    item = {"ebeln": "1", "ebelp": "1"}

    def make_invoice(belnr, netwr, day, bstat="A", ebeln="1"):
        invoice_date = day and date(2025, 1, day)
        fields = {
            "netwr": netwr and Decimal(netwr),
            "bldat": invoice_date,
            "budat": invoice_date,
        }
        return {"belnr": belnr, "gjahr": 2025, "ebeln": ebeln, "bstat": bstat} | fields

    def make_receipt(zeile, menge, bwart):
        movement = {"menge": menge, "bwart": bwart, "budat": date(2024, 12, 31)}
        return item | {"mblnr": "1", "zeile": zeile} | movement

    payment = {
        "payment_id": 1,
        "belnr": "open",
        "gjahr": 2025,
        "paid_on": date(2025, 2, 1),
    }
    tables = {
        "ekko": [{"ebeln": "1", "werks": "W"}],
        "ekpo": [item | {"netpr": Decimal("100.49")}],
        "mseg": [make_receipt("1", 3, "101")] * 2
        + [make_receipt("2", 2, "102"), make_receipt("3", 9, "501")],
        "rbkp": [
            make_invoice("open", "40", 1, bstat=None),
            make_invoice("large", "72.50", 2),
            *[make_invoice("fits", "72.49", 3)] * 2,
            make_invoice("undated", "0.01", None),
            make_invoice("credit", "-10", 9),
            make_invoice("blank", None, 4),
            make_invoice("stray", "1", 1, ebeln="2"),
        ],
        "payments": [payment | {"amount": Decimal(39), "discount": Decimal(1)}] * 2,
    }
    return write_folder(tmp_path / "input", tables)


def test_invoices_are_released_up_to_the_exact_limit(spark, one_order):
    def get_verdicts(**kwargs):
        result = invoice_release_run(spark, one_order, **kwargs).collect()
        return {row.belnr: (row.verdict, str(row.accepted_after)) for row in result}

    assert get_verdicts() == {
        "credit": ("released", "30.00"),
        "large": ("held", "30.00"),
        "fits": ("released", "102.49"),
        "blank": ("no_amount", "102.49"),
        "undated": ("held", "102.49"),
        "stray": ("no_order", "None"),
    }
    strict_verdicts = get_verdicts(limit=1.0)
    assert (strict_verdicts["fits"], strict_verdicts["undated"]) == (
        ("held", "30.00"),
        ("released", "30.01"),
    )


def test_release_updates_only_status_and_is_idempotent(
    spark, awkward_folder, empty_folder, target, stored, run
):
    run(invoice_release_run, empty_folder)
    with stop_before_publishing("blocked_invoices"):
        run(invoice_release_run)
    assert (
        stored("rbkp").read().isEmpty() and stored("release_verdicts").read().isEmpty()
    )

    run(invoice_release_run)
    verdicts = collect_rows(
        stored("release_verdicts").read().select("belnr", "gjahr", "verdict")
    )
    unreleased = [row for row in verdicts if row[2] != "released"]
    expected = [
        row.asDict()
        | ({"bstat": ""} if (row.belnr, row.gjahr, "released") in verdicts else {})
        for row in read_table(spark, awkward_folder, "rbkp").collect()
    ]
    assert 0 < len(unreleased) < len(verdicts)
    for _ in range(2):
        assert_same_rows(
            collect_rows(stored("rbkp").read()), [tuple(r.values()) for r in expected]
        )
        blocked_df = (
            stored("blocked_invoices").read().select("belnr", "gjahr", "verdict")
        )
        assert_same_rows(collect_rows(blocked_df), unreleased)
        rerun_df = invoice_release_run(
            spark, awkward_folder, target, invoice_folder=target
        )
        assert rerun_df.filter("verdict = 'released'").isEmpty()


def test_trial_balance_for_single_order(spark, one_order):
    rows = collect_rows(ledger_posting_run(spark, one_order))
    assert {(*row[:2], row[2].month, row[3], *map(float, row[4:])) for row in rows} == {
        ("W", "stock", 12, 2, 301.47, 200.98, 100.49),
        ("W", "clearing", 12, 2, 200.98, 301.47, -100.49),
        ("W", "clearing", 1, 4, 184.99, 10, 74.5),
        ("W", "payables", 1, 4, 10, 184.99, -174.99),
        ("W", "payables", 2, 1, 40, 0, -134.99),
        ("W", "bank", 2, 1, 0, 39, -39),
        ("W", "discounts", 2, 1, 0, 1, -1),
        ("(none)", "clearing", 1, 1, 1, 0, 1),
        ("(none)", "payables", 1, 1, 0, 1, -1),
    }


def test_posting_newer_input_after_crash_matches_fresh_run(
    awkward, awkward_folder, tmp_path, stored, run
):
    earlier_tables = {
        name: awkward[name][::2]
        for name in ("ekko", "ekpo", "mseg", "rbkp", "payments")
    }
    run(ledger_posting_run, write_folder(tmp_path / "earlier", earlier_tables))
    journal_folders = stored("journal").folders()
    with stop_before_publishing("trial_balance"):
        run(ledger_posting_run)
    assert stored("journal").folders() == journal_folders

    run(ledger_posting_run)
    quarantine_queries = {
        "rbkp": "SELECT DISTINCT *, 'undated' AS reason FROM rbkp WHERE budat IS NULL",
        "payments": "SELECT DISTINCT *, 'undated' AS reason FROM payments WHERE paid_on IS NULL",
        "mseg": """
            SELECT DISTINCT mblnr, zeile, mseg.* EXCLUDE (mblnr, zeile), CASE
                WHEN budat IS NULL THEN 'undated'
                WHEN ekpo.ebelp IS NULL THEN 'unknown_item'
                WHEN coalesce(bwart, '') NOT IN ('101', '102') THEN 'unknown_movement'
            END AS reason
            FROM mseg LEFT JOIN ekpo USING (ebeln, ebelp) WHERE reason IS NOT NULL""",
    }
    for name, sql in quarantine_queries.items():
        assert_matches_sql(stored(f"quarantine/{name}").read(), awkward_folder, sql)


def test_unbalanced_journal_is_not_published(spark, one_order, target, stored):
    original_journal = accounting.journal

    def build_journal_without_discounts(*tables):
        return original_journal(*tables).filter("account != 'discounts'")

    with patch.object(accounting, "journal", build_journal_without_discounts):
        with pytest.raises(ControlTotalError, match="'payment_id': 1"):
            ledger_posting_run(spark, one_order, target)
    assert not stored("journal").exists() and not stored("quarantine/mseg").exists()
