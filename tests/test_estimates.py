"""Test that approximate results are within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pytest import approx

from spendline.catalog import get_reference_sql
from spendline.plans import estimates, reports
from tests.support import run_sql


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, data_dir):
    if request.param == "large":
        return str(data_dir / "sf0.1")
    return request.getfixturevalue(f"{request.param}_folder")


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    _, exact = run_sql(
        folder,
        """
        WITH items AS (
            SELECT date_trunc('month', bedat)::DATE AS month, lifnr, matnr
            FROM ekpo JOIN ekko USING (ebeln)
        )
        SELECT
            m.month, count(*) FILTER (i.month = m.month),
            count(DISTINCT lifnr) FILTER (i.month = m.month),
            count(DISTINCT matnr) FILTER (i.month = m.month),
            count(DISTINCT lifnr), count(DISTINCT matnr)
        FROM (SELECT DISTINCT month FROM items) m
        JOIN items i ON i.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
        GROUP BY m.month ORDER BY m.month
        """,
    )
    rows = sorted(estimates.approx_active_vendors_materials(spark, folder).collect())
    assert [row[:2] for row in rows] == [row[:2] for row in exact]
    assert [row[2:] for row in rows] == [
        approx(row[2:], rel=0.03, abs=1) for row in exact
    ]


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    _, groups = run_sql(
        folder,
        """SELECT matkl, list(netwr ORDER BY netwr) FROM ekpo
        WHERE matkl IS NOT NULL AND netwr IS NOT NULL GROUP BY matkl""",
    )
    groups = dict(groups)
    rows = sorted(estimates.approx_item_value_quantiles(spark, folder).collect())
    assert [row[:2] for row in rows] == [
        (g, pct) for g in sorted(groups) for pct in (50, 90, 99)
    ]
    for matkl, pct, n_items, value in rows:
        values = groups[matkl]
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        tolerance = 1 + n_items / 1000
        assert n_items == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= n_items * pct / 100 <= max_rank + tolerance


def test_approx_frequent_materials_has_no_false_negatives(spark, folder):
    _, rows = run_sql(
        folder,
        """SELECT werks, matnr, count(*), sum(count(*)) OVER (PARTITION BY werks) FROM ekpo
        WHERE werks IS NOT NULL AND matnr IS NOT NULL GROUP BY werks, matnr""",
    )
    exact = {row[:2]: row[2:] for row in rows}
    frequent_df = estimates.approx_frequent_materials(spark, folder)
    actual = {row[:2]: row[2:] for row in frequent_df.collect()}
    assert {key for key, (n, total) in exact.items() if n >= 0.01 * total} <= set(
        actual
    )
    for key, (estimate, plant_items) in actual.items():
        n, total = exact[key]
        assert (
            plant_items == total
            and n >= 0.008 * total
            and abs(estimate - n) <= 0.002 * total
        )


def test_sampled_match_shares_are_within_sampling_error(spark, folder):
    _, exact = run_sql(folder, get_reference_sql(reports.three_way_match))
    rows = estimates.sampled_match_shares(spark, folder).collect()
    n_orders = sum(row[1] for row in exact)
    n_sampled = sum(row.sample_orders for row in rows)
    assert [row.status for row in rows] == [row[0] for row in exact]
    assert abs(n_sampled - n_orders / 10) <= 1.5 * math.sqrt(n_orders)
    for row, (_, _, exact_share) in zip(rows, exact):
        if not n_sampled:
            assert row.share_pct is None and row.std_error_pct is None
            continue
        share = row.sample_orders / n_sampled
        assert row.share_pct == approx(100 * share)
        assert row.share_pct == approx(exact_share, abs=250 / math.sqrt(n_sampled))
        assert row.std_error_pct == approx(
            100 * math.sqrt(share * (1 - share) / n_sampled)
        )
