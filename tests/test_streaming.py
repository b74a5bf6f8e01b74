"""Streams end with the same rows however their input is divided, delayed or interrupted."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from spendline import KeyedTable
from spendline.catalog import get_reference_sql
from spendline.streaming import items, orders, receipts, totals
from spendline.streaming.runner import Pace
from tests.support import (
    assert_matches_sql,
    collect_rows,
    stop_before_publishing,
    write_rows,
)

# Each job with the tables it reads as streams, and the stored table whose write is interrupted.
JOBS = [
    (receipts.stream_receipt_sla, ["mseg"], "vendor_sla"),
    (totals.stream_monthly_totals, ["ekko"], "monthly_totals"),
    (totals.stream_blocked_invoice_windows, ["rbkp"], "invoice_windows"),
    (orders.stream_match_status, ["ekko", "mseg", "rbkp"], "match_status"),
    (orders.stream_overdue_orders, ["ekko", "mseg"], "awaiting_receipt"),
    (items.stream_item_upsert, ["ekpo_changes"], "items"),
    (receipts.stream_receipt_ingest, ["mseg"], None),
]
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def uncommit_last_batch(target):
    """Put the checkpoints back to the moment after the last batch was stored, but not yet noted."""
    for commits in target.glob("_checkpoints/*/commits"):
        last = max(int(path.name) for path in commits.iterdir() if path.name.isdigit())
        (commits / str(last)).unlink()
        (commits / f".{last}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "streams", "table"), JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_batches_stops_and_replays_do_not_change_the_result(
    spark, awkward, tmp_path, job, streams, table
):
    folder = tmp_path / "input"
    target = tmp_path / "target"

    def deliver(part):
        for name, rows in awkward.items():
            if name in streams or part == 0:
                arriving = rows[part::3] if name in streams else rows
                write_rows(
                    folder / f"{name}.parquet" / f"{part}.parquet", name, arriving
                )

    def run():
        return job(spark, str(folder), str(target), ONE_FILE_PER_BATCH)

    deliver(0)
    deliver(1)
    if table:
        with stop_before_publishing(table, after=1):
            run()
    run()
    uncommit_last_batch(target)
    deliver(2)
    assert_matches_sql(run(), str(folder), get_reference_sql(job))
    assert len(list(target.glob("_checkpoints/*/sources/*"))) == len(streams)


def test_an_alert_is_raised_once_later_receipts_show_that_the_deadline_has_passed(
    spark, tmp_path
):
    def arrive(table, file, **entered_on):
        rows = [
            {"ebeln": n, "entered_at": datetime(2025, 1, day)}
            for n, day in entered_on.items()
        ]
        write_rows(tmp_path / f"{table}.parquet" / f"{file}.parquet", table, rows)

    def alerts():
        folder = str(tmp_path)
        target = f"{tmp_path}/target"
        stored = orders.stream_overdue_orders(spark, folder, target, ended_at=None)
        return collect_rows(stored.select("ebeln", "deadline"))

    arrive("ekko", 1, punctual=1, late=2, recent=9)
    arrive("mseg", 1, punctual=8)
    assert alerts() == []
    mistyped = {"ebeln": "other", "entered_at": datetime(2925, 1, 9)}
    write_rows(tmp_path / "mseg.parquet" / "mistyped.parquet", "mseg", [mistyped])
    arrive("mseg", 2, late=10)
    assert alerts() == [("late", datetime(2025, 1, 9))]


def test_a_running_stream_takes_in_new_files_until_it_is_stopped(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/target/monthly_totals", ["werks", "month"])

    def arrive(number):
        order = {"ebeln": str(number), "werks": "W1", "bedat": date(2025, 1, 1)}
        write_rows(tmp_path / "ekko.parquet" / "_arriving", "ekko", [order])
        (tmp_path / "ekko.parquet" / "_arriving").rename(
            tmp_path / "ekko.parquet" / str(number)
        )

    def wait_for_batches(count):
        deadline = time.monotonic() + 60
        while table.version().number < count:
            assert time.monotonic() < deadline and not job.done()
            time.sleep(0.2)

    arrive(1)
    with ThreadPoolExecutor(1) as pool:
        arguments = (str(tmp_path), f"{tmp_path}/target", Pace(interval="1 second"))
        job = pool.submit(totals.stream_monthly_totals, spark, *arguments)
        try:
            wait_for_batches(1)
            arrive(2)
            wait_for_batches(2)
            state = spark.streams.active[0].lastProgress.stateOperators[0]
        finally:
            for query in spark.streams.active:
                query.stop()
    assert job.result().first().po_count == 2
    assert "rocksdbPutCount" in state.customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
