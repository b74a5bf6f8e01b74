"""Tests for vendor merging and second-source suggestions. Vendors and accounts are synthetic."""

from collections import defaultdict
from datetime import date
from unittest.mock import patch

import pytest

from spendline import read_table
from spendline.analytics import vendor_merge
from spendline.jobs import ControlTotalError
from spendline.jobs.vendor_master import AMOUNT_COLUMNS, vendor_merge_run
from spendline.models import second_sources
from spendline.plans.predictions import second_source_suggestions
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    stop_before_publishing,
    write_folder,
)

SUPPLIES_SQL = """
    SELECT matnr, lifnr, bool_or(bedat < '2025-01-01'), bool_or(bedat >= '2025-01-01')
    FROM ekpo JOIN ekko USING (ebeln)
    WHERE matnr IS NOT NULL AND lifnr IS NOT NULL AND bedat IS NOT NULL
    GROUP BY matnr, lifnr"""


@pytest.fixture
def two_firms(tmp_path):
    """Write input where A, B and C match transitively as one vendor and B has the most orders."""
    tables = {
        "lfa1": [
            {"lifnr": "A", "name": "Alder", "tax_no": "tx 1", "parent_lifnr": "D"},
            {
                "lifnr": "B",
                "name": " ",
                "tax_no": "TX1",
                "bank_acct": "7",
                "parent_lifnr": "A",
            },
            {"lifnr": "C", "name": "\t", "bank_acct": " 7", "parent_lifnr": "unknown"},
            {"lifnr": "D", "name": "", "tax_no": " "},
        ],
        "ekko": [
            {"ebeln": str(n), "lifnr": code} for n, code in enumerate([*"BBCX", None])
        ],
        "payments": [{"payment_id": 1, "lifnr": "A"}] * 2,
        "payment_terms": [
            {"lifnr": "A", "net_days": 30},
            {"lifnr": "C"},
            {"lifnr": "X"},
        ],
    }
    return write_folder(tmp_path / "input", tables)


def test_merge_keeps_most_used_code_and_fills_blanks_by_rank(
    spark, two_firms, target, stored
):
    assert sorted(collect_rows(vendor_merge_run(spark, two_firms, target))) == [
        ("B", 3, "\t", "TX1", "7", "D", None, 3, 0, 2),
        ("D", 1, None, None, None, None, None, 0, 0, 0),
    ]
    assert sorted(collect_rows(stored("payment_terms").read().select("lifnr"))) == [
        ("B",),
        ("X",),
    ]


def test_subsequent_merge_remaps_old_codes_to_new_survivor(
    spark, two_firms, tmp_path, target, stored
):
    vendor_merge_run(spark, two_firms, target)
    next_tables = {
        "lfa1": [{"lifnr": code, "tax_no": "TX1"} for code in "BD"],
        "ekko": [{"ebeln": "1", "lifnr": "D"}],
    }
    vendor_merge_run(spark, write_folder(tmp_path / "later", next_tables), target)
    assert sorted(collect_rows(stored("vendor_map").read())) == [
        (code, "D") for code in "ABCD"
    ]


def test_merge_changes_only_vendor_codes_and_is_restartable_and_idempotent(
    spark, awkward_folder, target, stored, run
):
    with stop_before_publishing("payments"):
        run(vendor_merge_run)
    assert not any(
        stored(name).exists() for name in ("lfa1", "vendor_map", *AMOUNT_COLUMNS)
    )
    run(vendor_merge_run)
    vendor_map = dict(collect_rows(stored("vendor_map").read()))
    merged_df = vendor_merge_run(spark, target, target)
    assert (
        {row.lifnr for row in merged_df.collect()}
        == set(vendor_map.values())
        != set(vendor_map)
    )
    assert_same_rows(collect_rows(stored("vendor_map").read()), vendor_map.items())
    for name in AMOUNT_COLUMNS:
        expected = [
            tuple(
                (
                    row.asDict() | {"lifnr": vendor_map.get(row.lifnr, row.lifnr)}
                ).values()
            )
            for row in read_table(spark, awkward_folder, name).collect()
        ]
        assert_same_rows(collect_rows(stored(name).read()), expected)


def test_merge_is_not_published_on_control_total_mismatch(
    spark, two_firms, target, stored
):
    with patch.object(vendor_merge, "recode", lambda df, members: df.distinct()):
        with pytest.raises(ControlTotalError, match="payments"):
            vendor_merge_run(spark, two_firms, target)
    assert not stored("lfa1").exists()


def validate_and_score_suggestions(spark, input_dir):
    """Validate the suggestions and return their hit count and the baseline hit count.

    The baseline picks the five candidate vendors that supplied the most materials before 2025.
    """
    suppliers = defaultdict(set)
    material_counts = defaultdict(int)
    holdout_pairs = set()
    for matnr, lifnr, in_training, in_holdout in run_sql(input_dir, SUPPLIES_SQL)[1]:
        if in_training:
            suppliers[matnr].add(lifnr)
            material_counts[lifnr] += 1
        if in_holdout:
            holdout_pairs.add((matnr, lifnr))
    ranked_vendors = sorted(
        material_counts, key=lambda lifnr: (-material_counts[lifnr], lifnr)
    )
    suggestions = defaultdict(list)
    for matnr, position, lifnr, is_hit in sorted(
        collect_rows(second_source_suggestions(spark, input_dir))
    ):
        suggestions[matnr].append(lifnr)
        assert position == len(suggestions[matnr]) and is_hit is (
            (matnr, lifnr) in holdout_pairs
        )
    assert set(suggestions) <= set(suppliers)
    hits = baseline_hits = 0
    for matnr, existing_vendors in suppliers.items():
        candidates = [
            lifnr for lifnr in ranked_vendors if lifnr not in existing_vendors
        ]
        valid_suggestions = set(suggestions[matnr]) & set(candidates)
        assert len(valid_suggestions) == len(suggestions[matnr]) == len(candidates[:5])
        hits += sum((matnr, lifnr) in holdout_pairs for lifnr in valid_suggestions)
        baseline_hits += sum(
            (matnr, lifnr) in holdout_pairs for lifnr in candidates[:5]
        )
    return hits, baseline_hits


def test_suggestions_outperform_popularity_baseline(spark, sample_folder):
    hits, baseline_hits = validate_and_score_suggestions(spark, sample_folder)
    assert hits >= 1.5 * baseline_hits > 0


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_suggests_up_to_five_new_vendors_per_material(spark, request, tables):
    validate_and_score_suggestions(spark, request.getfixturevalue(f"{tables}_folder"))


def test_supplier_competitors_rank_above_popular_vendors(spark, tmp_path):
    suppliers = {"bolt": "A", "nut": "ABBC", "ink": "WX", "pen": "XY", "tape": "XYZ"}
    tables = {
        "ekko": [
            {"ebeln": code, "lifnr": code, "bedat": date(2024, 1, 1)}
            for code in "ABCWXYZ"
        ],
        "ekpo": [
            {"ebeln": code, "matnr": name}
            for name in suppliers
            for code in suppliers[name]
        ],
    }
    df = second_source_suggestions(spark, write_folder(tmp_path, tables)).filter(
        "matnr = 'bolt'"
    )
    assert "".join(row.lifnr for row in df.orderBy("position").collect()) == "BCXYW"


def test_suggestions_are_independent_of_holdout_orders_and_partitioning(
    spark, awkward_folder
):
    ekko, ekpo = (read_table(spark, awkward_folder, name) for name in ("ekko", "ekpo"))
    inputs = [(ekko, ekpo), (ekko.filter("bedat < '2025-01-01'"), ekpo.repartition(7))]
    results = [second_sources.second_source_suggestions(*tables) for tables in inputs]
    assert_same_rows(*(collect_rows(result.drop("is_hit")) for result in results))
