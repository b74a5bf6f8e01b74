"""Test model accuracy on held-out documents, data leakage and handling of edge-case input."""

import math
from datetime import date, datetime, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import add_months, col, date_sub, lit, translate, when
from pytest import approx

from spendline import Documents, load_documents
from spendline.concurrency import run_in_parallel
from spendline.models import TRAINING_CUTOFF
from spendline.models.anomalies import unusual_orders
from spendline.models.cash_flow import cash_outflow_forecast
from spendline.models.forecast import FORECAST_FROM, plant_spend_forecast
from spendline.models.invoice_blocks import invoice_block_risk
from spendline.models.item_groups import item_group_classifier
from spendline.models.lead_time import late_delivery_risk, lead_time_prediction
from spendline.models.rate_changes import DIMENSIONS, on_time_change_drivers
from spendline.models.segments import vendor_segments
from spendline.plans import predictions
from spendline.sources.readers import read_tables
from tests.support import assert_same_rows, frame, run_sql, write_folder

NEW_ORDERS = """
    FROM ekko LEFT JOIN (SELECT ebeln, min(budat) AS budat FROM mseg GROUP BY ebeln) USING (ebeln)
    WHERE bedat >= '2025-01-01'"""

# Per query: upper bounds for its prediction columns, and reference SQL for its observed columns.
EXPECTATIONS = {
    predictions.late_delivery_risk: (
        {"risk": 1},
        f"SELECT ebeln, budat - bedat > 7 AS is_late {NEW_ORDERS}",
    ),
    predictions.lead_time_prediction: (
        {"predicted_days": 365},
        f"SELECT ebeln, budat - bedat AS actual_days {NEW_ORDERS}",
    ),
    predictions.invoice_block_risk: (
        {"risk": 1},
        """SELECT DISTINCT belnr, gjahr, bstat = 'A' AS is_blocked
        FROM rbkp WHERE budat >= '2025-01-01'""",
    ),
    predictions.item_group_classifier: (
        {},
        """SELECT ebeln, ebelp, matkl FROM ekpo LEFT JOIN ekko USING (ebeln)
        WHERE txz01 <> '' AND (matkl IS NOT NULL AND bedat < '2025-01-01') IS NOT TRUE""",
    ),
    predictions.vendor_segments: (
        {"segment": 3},
        """SELECT lifnr, count(*) AS n_orders, count(m.ebeln) / count(*) * 100 AS gr_rate,
            avg(budat - bedat) AS avg_lead_time
        FROM ekko LEFT JOIN (SELECT ebeln, min(budat) AS budat FROM mseg GROUP BY 1) m USING (ebeln)
        WHERE lifnr IS NOT NULL GROUP BY 1 HAVING n_orders >= 10 AND avg_lead_time IS NOT NULL""",
    ),
    predictions.plant_spend_forecast: (
        {"forecast_count": 1e30, "forecast_value": 1e30},
        """SELECT p.werks, month, count(ebeln) AS actual_count,
            coalesce(sum(netwr), 0) AS actual_value
        FROM (
            SELECT DISTINCT werks, make_date(2025, unnest(range(7, 13)), 1) AS month
            FROM ekko WHERE werks IS NOT NULL AND bedat < '2025-07-01'
        ) p LEFT JOIN ekko k ON k.werks = p.werks AND date_trunc('month', bedat) = month
        GROUP BY ALL""",
    ),
    predictions.cash_outflow_forecast: (
        {},
        """WITH placed AS (FROM ekko WHERE entered_at < '2025-07-01' AND ekorg IS NOT NULL)
        SELECT w.ekorg, week_start, count(payment_id) AS n_payments,
            coalesce(sum(amount), 0) AS actual_amount
        FROM (
            SELECT DISTINCT ekorg, DATE '2025-07-01' + 7 * unnest(range(13))::INT AS week_start
            FROM placed
        ) w LEFT JOIN (
            SELECT DISTINCT payment_id, paid_on, amount, ekorg
            FROM payments JOIN rbkp USING (belnr, gjahr) JOIN placed USING (ebeln)
        ) p ON p.ekorg = w.ekorg AND paid_on BETWEEN week_start AND week_start + 6
        GROUP BY ALL""",
    ),
    predictions.unusual_orders: (
        {"score": 100},
        "SELECT ebeln, lifnr, netwr FROM ekko",
    ),
}


@pytest.fixture(scope="module")
def docs(spark, sample_folder):
    return load_documents(spark, sample_folder)


def run_model_variants(model, *variants):
    """Run the model on each set of documents and return the sorted results."""

    def run_model(docs):
        result = model(docs)
        return pd.DataFrame(
            sorted(result.collect(), key=lambda r: r[:2]), columns=result.columns
        )

    return run_in_parallel(
        variants[0].ekko.sparkSession, [partial(run_model, docs) for docs in variants]
    )


def replace_and_repartition(docs, **replacements):
    """Replace the given tables, then repartition every table."""
    return Documents(*(df.repartition(3) for df in docs._replace(**replacements)))


def update_column_where(df, column, condition, value):
    return df.withColumn(column, when(condition, value).otherwise(col(column)))


def roc_auc(rows, label_col):
    labeled = rows.dropna(subset=label_col)
    positive = labeled[label_col].astype(bool)
    ranks = labeled.risk.rank()[positive]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (~positive).sum()


@pytest.mark.parametrize("tables", ["awkward_folder", "empty_folder"])
def test_predictions_are_in_range_and_actuals_match_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)

    def check(query, upper_bounds, sql):
        rows = query(spark, folder).collect()
        columns, expected = run_sql(folder, sql)
        assert_same_rows(
            [tuple(row[name] for name in columns) for row in rows], expected
        )
        assert all(
            0 <= row[name] <= bound
            for row in rows
            for name, bound in upper_bounds.items()
        )

    run_in_parallel(
        spark, [partial(check, query, *spec) for query, spec in EXPECTATIONS.items()]
    )
    for segment in predictions.on_time_change_drivers(spark, folder).collect():
        assert math.isfinite(segment.contribution)


def test_late_delivery_risk_meets_auc_threshold_without_leakage(docs):
    past_only = replace_and_repartition(
        docs, mseg=docs.mseg.where(col("budat") < TRAINING_CUTOFF)
    )
    rows, cutoff_rows = run_model_variants(
        lambda d: late_delivery_risk(*d[:3]), docs, past_only
    )
    assert roc_auc(rows, "is_late") >= 0.78
    assert rows.risk.tolist() == cutoff_rows.risk.tolist()


def test_lead_time_prediction_beats_median_baseline_without_leakage(docs):
    past_only = replace_and_repartition(
        docs, mseg=docs.mseg.where(col("budat") < TRAINING_CUTOFF)
    )
    rows, cutoff_rows = run_model_variants(
        lambda d: lead_time_prediction(*d[:3]), docs, past_only
    )
    mae = (rows.predicted_days - rows.actual_days).abs().mean()
    assert mae <= 0.88 * (rows.actual_days - rows.actual_days.median()).abs().mean()
    assert rows.predicted_days.tolist() == cutoff_rows.predicted_days.tolist()


def test_invoice_block_risk_meets_auc_threshold_without_leakage(docs):
    before_july = col("budat") < date(2025, 7, 1)
    unblocked = update_column_where(
        docs.rbkp, "bstat", col("budat") >= TRAINING_CUTOFF, ""
    )
    past_only = replace_and_repartition(
        docs, rbkp=unblocked.where(before_july), mseg=docs.mseg.where(before_july)
    )
    rows, cutoff_rows = run_model_variants(invoice_block_risk, docs, past_only)
    assert roc_auc(rows, "is_blocked") >= 0.7
    joined = cutoff_rows.merge(rows, on=["belnr", "gjahr"])
    assert len(joined) > 500 and joined.risk_x.tolist() == joined.risk_y.tolist()


def test_block_risk_is_zero_without_historical_blocks(spark, awkward_folder):
    docs = load_documents(spark, awkward_folder)
    never_blocked = docs._replace(rbkp=docs.rbkp.withColumn("bstat", lit("")))
    assert {
        invoice.risk for invoice in invoice_block_risk(never_blocked).collect()
    } == {0}


def test_item_group_classifier_uses_only_text_and_is_case_insensitive(docs):
    mixed_case_df = docs.ekpo.withColumns(
        {"txz01": translate("txz01", "aeiou", "AEIOU"), "matnr": lit("X")}
    )
    variant = replace_and_repartition(docs, ekpo=mixed_case_df)
    rows, variant_rows = run_model_variants(
        lambda d: item_group_classifier(d.ekko, d.ekpo), docs, variant
    )
    labeled = rows.dropna(subset="matkl")
    assert (labeled.matkl == labeled.predicted_matkl).mean() >= 0.82
    assert rows.predicted_matkl.notna().all()
    assert rows.predicted_matkl.tolist() == variant_rows.predicted_matkl.tolist()


def test_vendor_segments_are_compact_and_independent_of_partitioning(docs):
    rows, variant_rows = run_model_variants(
        lambda d: vendor_segments(d.ekko, d.mseg), docs, replace_and_repartition(docs)
    )
    features = rows[["gr_rate", "avg_lead_time"]]
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(rows.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.avg_lead_time.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == rows.segment).mean() >= 0.99
    assert (
        distances[np.arange(len(rows)), rows.segment].sum()
        <= 0.4 * (scaled**2).to_numpy().sum()
    )
    assert rows.segment.tolist() == variant_rows.segment.tolist()


def test_extreme_outlier_still_yields_four_segments(spark):
    lead_times = [1_000_000, *range(1, 121)]
    orders = [(str(n), str(n), date(2024, 1, 1)) for n in lead_times]
    receipts = [(str(n), date(2024, 1, 1) + timedelta(n)) for n in lead_times]
    ekko = frame(spark, "ebeln string, lifnr string, bedat date", orders)
    mseg = frame(spark, "ebeln string, budat date", receipts)
    vendors = vendor_segments(ekko, mseg, min_orders=1)
    sizes = [size for _, size in sorted(vendors.groupBy("segment").count().collect())]
    assert sizes == approx([40, 40, 40, 1], abs=2)


def test_spend_forecast_beats_prior_year_baseline_without_leakage(docs):
    past_only = replace_and_repartition(
        docs, ekko=docs.ekko.where(col("bedat") < FORECAST_FROM)
    )
    shifted_one_year = docs._replace(
        ekko=docs.ekko.withColumn("bedat", add_months("bedat", 12))
    )
    rows, cutoff_rows, prior_year_rows = run_model_variants(
        lambda d: plant_spend_forecast(d.ekko), docs, past_only, shifted_one_year
    )
    for metric in ("count", "value"):
        forecast = rows[f"forecast_{metric}"]
        actual = rows[f"actual_{metric}"].astype(float)
        baseline = prior_year_rows[f"actual_{metric}"].astype(float)
        assert (forecast - actual).abs().sum() <= 0.9 * (baseline - actual).abs().sum()
        assert forecast.tolist() == cutoff_rows[f"forecast_{metric}"].tolist()


def test_tampered_orders_rank_among_top_anomalies(docs):
    # Simulate fraud: multiply the prices and quantities of ten invoiced orders by 30.
    invoiced = docs.ekko.join(docs.rbkp, "ebeln", "left_semi").join(
        docs.ekpo, "ebeln", "left_semi"
    )
    tampered = [row.ebeln for row in invoiced.orderBy("ebeln").take(10)]
    ekpo = docs.ekpo
    for column in ("netpr", "menge"):
        ekpo = update_column_where(
            ekpo, column, col("ebeln").isin(tampered), col(column) * 30
        )
    ekpo = update_column_where(
        ekpo, "netwr", col("ebeln").isin(tampered), col("netwr") * 900
    )
    before, after = run_model_variants(unusual_orders, docs, docs._replace(ekpo=ekpo))
    assert before.nlargest(30, "score").ebeln.isin(tampered).sum() <= 1
    assert after.nlargest(30, "score").ebeln.isin(tampered).sum() >= 9


def test_injected_delay_is_detected_once_at_correct_granularity(docs):
    # Simulate a delay: backdate one plant's standard orders in the latest year by ten days.
    is_delayed = (
        (col("werks") == "W130")
        & (col("bsart") == "NB")
        & (col("bedat") > "2025-01-10")
    )
    ekko = update_column_where(docs.ekko, "bedat", is_delayed, date_sub("bedat", 10))
    top, *others = on_time_change_drivers(ekko, docs.ekpo, docs.mseg).collect()
    assert [top[name] for name in DIMENSIONS] == ["(all)", "W130", "NB", "(all)"]
    assert top.order_year == 2025 and top.rate_after < top.rate_before - 40
    assert top.contribution == approx(top.rate_effect + top.mix_effect)
    assert top.rate_effect < -2 and others[-1].werks == "(other)"
    assert sum(segment.contribution for segment in [top, *others]) == approx(
        top.overall_change
    )
    assert all(
        other.strength < top.strength / 1.5 for other in others if other.werks == "W130"
    )


def test_contributions_sum_to_overall_rate_change(docs, sample_folder):
    _, [(before,), (after,)] = run_sql(
        sample_folder,
        """SELECT 100 * avg((budat - bedat <= 7)::INTEGER)
        FROM ekko JOIN ekpo USING (ebeln) JOIN mseg USING (ebeln, ebelp)
        WHERE year(bedat) IN (2023, 2024) GROUP BY year(bedat) ORDER BY year(bedat)""",
    )
    segments = on_time_change_drivers(*docs[:3], year=2024).collect()
    assert sum(segment.contribution for segment in segments) == approx(after - before)
    assert segments[0].overall_change == approx(after - before)
    assert [segment["rank"] for segment in segments] == list(
        range(1, len(segments) + 1)
    )


def test_item_group_classifier_handles_five_thousand_classes(spark):
    ekko = frame(spark, "ebeln string, bedat date", [("0", date(2024, 1, 1))])
    ekpo = spark.range(10_000).selectExpr(
        "string(id DIV 5000) AS ebeln",
        "string(id) AS ebelp",
        "string(id % 5000) AS matkl",
        "concat('kind', id % 100, ' size', id % 5000 DIV 100) AS txz01",
    )
    assert (
        item_group_classifier(ekko, ekpo).where("matkl = predicted_matkl").count()
        == 5000
    )


def test_cash_forecast_beats_mean_baseline_without_leakage(spark, data_dir):
    names = ("ekko", "rbkp", "payments", "payment_terms")
    *documents, terms = read_tables(spark, str(data_dir / "sf0.1"), *names)
    past_only = [
        df.where("entered_at < '2025-07-01'").repartition(3) for df in documents
    ]

    def run_forecast(tables):
        return (
            cash_outflow_forecast(*tables, terms)
            .orderBy("ekorg", "week_start")
            .toPandas()
        )

    rows, cutoff_rows = run_in_parallel(
        spark, [partial(run_forecast, documents), partial(run_forecast, past_only)]
    )
    actual = rows.actual_amount.astype(float)
    baseline = actual.groupby(rows.ekorg).transform("mean")
    assert (rows.forecast_amount - actual).abs().sum() <= 0.6 * (
        baseline - actual
    ).abs().sum()
    assert rows.forecast_amount.tolist() == cutoff_rows.forecast_amount.tolist()


def test_unseen_invoice_state_falls_back_to_coarser_state(spark, tmp_path):
    def make_invoice(number, entered_at):
        dates = {"bldat": entered_at.date(), "entered_at": entered_at}
        return {"belnr": number, "gjahr": 2025, "ebeln": number, "netwr": 100} | dates

    order = {"ekorg": "1", "netwr": 100, "entered_at": datetime(2023, 1, 1)}
    payment = {
        "paid_on": date(2025, 4, 2),
        "entered_at": datetime(2025, 4, 2),
        "amount": 100,
    }
    tables = {
        "ekko": [order | {"ebeln": code, "lifnr": code} for code in ("old", "new")],
        "rbkp": [
            make_invoice("old", datetime(2025, 3, 31)),
            make_invoice("new", datetime(2025, 6, 30)),
        ],
        "payments": [payment | {"payment_id": 1, "belnr": "old", "gjahr": 2025}],
        # No historical invoice has a discount, so this state is unseen in training.
        "payment_terms": [{"lifnr": "new", "discount_pct": 2}],
    }
    forecast_df = predictions.cash_outflow_forecast(
        spark, write_folder(tmp_path, tables)
    )
    assert forecast_df.orderBy("week_start").first().forecast_amount == approx(
        100, abs=1
    )
