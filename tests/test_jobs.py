"""What the batch jobs store, and how they behave when stopped and run again."""

import gzip
import json
import os
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from hashlib import md5
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from spendline import KeyedTable, StoredTable, load_documents, read_table
from spendline.catalog import get_reference_sql
from spendline.concurrency import run_in_parallel
from spendline.jobs import (
    ControlTotalError,
    archive,
    documents,
    exchange,
    incremental,
    item_changes,
    payments,
    reporting,
)
from spendline.plans import documents as document_plans
from spendline.sources.readers import MissingColumnsError
from spendline.streaming.items import stream_item_upsert
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
    stop_before_publishing,
    write_folder,
    write_rows,
)


def test_report_run_writes_nothing_if_a_column_is_missing(spark, tmp_path, target):
    folder = write_folder(tmp_path / "input", {})
    vendors = f"{folder}/lfa1.parquet"
    pq.write_table(pq.read_table(vendors).drop_columns("name"), vendors)
    with pytest.raises(MissingColumnsError, match="name"):
        reporting.procurement_report_run(spark, folder, target)
    assert not Path(target).exists()


def test_posting_after_a_stop_and_once_more_posts_nothing_twice(
    awkward_folder, stored, run
):
    with stop_before_publishing("rbkp", after=1):
        run(documents.document_posting_run)
    run(documents.document_posting_run)
    run(documents.document_posting_run)
    columns, expected = run_sql(
        awkward_folder, get_reference_sql(document_plans.post_goods_receipts)
    )
    assert_same_rows(
        collect_rows(stored("mseg").read().filter("is_new").select(*columns)), expected
    )


def test_intake_stores_items_under_their_new_orders(awkward_folder, stored, run):
    run(documents.order_intake_run)
    run(documents.order_intake_run)
    items = (
        stored("ekpo")
        .read()
        .join(stored("ekko").read(), ["ebeln", "draft_id"], "left_semi")
    )
    columns, expected = run_sql(
        awkward_folder, get_reference_sql(document_plans.prepare_order_items)
    )
    assert_same_rows(collect_rows(items.select(*columns)), expected)


def test_intake_can_continue_a_number_range(spark, awkward_folder):
    orders = documents.order_intake_run(
        spark, awkward_folder, first_number=501
    ).collect()
    assert sorted(order.ebeln for order in orders) == [
        f"45{n:08d}" for n in range(501, 591)
    ]


def test_backfilled_orders_need_no_further_correction(
    spark, awkward, awkward_folder, target, stored, run
):
    run(documents.backfill_order_value)
    orders = [row.asDict() for row in stored("ekko").read().collect()]
    assert {o["ebeln"]: o | {"netwr": None} for o in orders} == {
        o["ebeln"]: o | {"netwr": None} for o in awkward["ekko"]
    }
    assert max(order["netwr"] or 0 for order in orders) >= 10**16
    stored("ekpo").replace(read_table(spark, awkward_folder, "ekpo"))
    assert documents.backfill_order_value(spark, target).isEmpty()


def test_loading_extracts_twice_keeps_bad_lines_untouched_and_once(
    spark, awkward, target, stored, run
):
    run(exchange.load_document_extracts)
    run(exchange.load_document_extracts)
    payloads = {line["record_id"]: line["payload"] for line in awkward["extract_lines"]}
    quarantined = stored("quarantine").read().collect()
    verdicts = {line.verdict for line in quarantined}
    assert verdicts == {"unknown_table", "field_count", "missing_key", "bad_value"}
    assert all(line.payload == payloads[line.record_id] for line in quarantined)
    items = stored("ekpo").read()
    assert all(
        item.ebelp == payloads[item.record_id].split("|")[1] for item in items.collect()
    )
    assert_same_rows(
        collect_rows(load_documents(spark, target).ekpo),
        collect_rows(items.drop("record_id")),
    )


def test_export_is_sorted_within_and_across_files(awkward_folder, stored, run):
    run(exchange.sorted_order_export)
    parts = sorted(Path(*stored("order_register").folders()).glob("*.parquet"))
    exported = [
        (order["ebeln"],) for part in parts for order in pq.read_table(part).to_pylist()
    ]
    _, expected = run_sql(
        awkward_folder, "SELECT ebeln FROM ekko ORDER BY bedat NULLS LAST, ebeln"
    )
    assert len(parts) > 1 and exported == expected


def test_dossiers_are_json_lines_with_all_columns(awkward, stored, run):
    run(exchange.order_dossier_export)
    parts = Path(*stored("dossiers").folders()).glob("*.json.gz")
    contents = (gzip.decompress(part.read_bytes()) for part in parts)
    dossiers = [
        json.loads(line) for content in contents for line in content.splitlines()
    ]
    assert len(dossiers) == len(awkward["ekko"])
    full = next(
        d
        for d in dossiers
        if d["invoices"] and d["items"] and d["items"][0]["receipts"]
    )
    assert set(full) == {*awkward["ekko"][0], "items", "invoices"}
    assert set(full["items"][0]) == {*awkward["ekpo"][0], "receipts"}
    assert set(full["items"][0]["receipts"][0]) == set(awkward["mseg"][0])
    assert set(full["invoices"][0]) == set(awkward["rbkp"][0])


@pytest.mark.parametrize("rate", [0.125, 1.0])
def test_a_sample_keeps_whole_orders_and_the_schemas(
    spark, awkward_folder, target, stored, rate
):
    def is_kept(ebeln):
        number = int(md5(f"audit:{ebeln}".encode()).hexdigest()[:8], 16)
        return (
            ebeln is not None
            and number % 100 + number // 100 % 10_000 / 10_000 < rate * 100
        )

    exchange.sample_orders(spark, awkward_folder, target, rate=rate, salt="audit")
    for name, table in load_documents(spark, awkward_folder)._asdict().items():
        assert stored(name).read().dtypes == table.dtypes
        expected = [tuple(row) for row in table.collect() if is_kept(row.ebeln)]
        assert_same_rows(collect_rows(stored(name).read()), expected)


def test_orphans_are_quarantined_in_full(spark, awkward_folder, stored, run):
    run(exchange.orphan_documents)
    for name, table in load_documents(spark, awkward_folder)._asdict().items():
        orphans = set(collect_rows(stored(f"orphans/{name}").read().drop("reason")))
        assert orphans and orphans <= set(collect_rows(table))


@pytest.mark.parametrize(
    "job", [item_changes.merge_item_changes, item_changes.refresh_material_spend]
)
def test_a_feed_applied_in_part_then_whole_then_again_counts_once(
    awkward, tmp_path, run, job
):
    part = awkward | {"ekpo_changes": awkward["ekpo_changes"][::5]}
    run(job, write_folder(tmp_path / "part", part))
    run(job)
    run(job)


def test_a_stopped_merge_leaves_the_old_items_and_a_merge_keeps_their_texts(
    spark, awkward_folder, target, run
):
    ekpo = read_table(spark, awkward_folder, "ekpo")
    items = KeyedTable(spark, f"{target}/items", ["ebeln", "ebelp"])
    with stop_before_publishing("items", after=1):
        run(item_changes.merge_item_changes)
    assert_same_rows(
        collect_rows(items.read().select(*ekpo.columns)), collect_rows(ekpo)
    )
    run(item_changes.merge_item_changes)
    texts = ["ebeln", "ebelp", "txz01"]
    assert set(collect_rows(ekpo.select(*texts))) <= set(
        collect_rows(items.read().select(*texts))
    )


def test_yearly_backfill_resumes_without_redoing_finished_years(stored, run):
    with stop_before_publishing("yearly_kpis", after=2):
        run(incremental.yearly_kpi_backfill)
    table = stored("yearly_kpis")
    finished = table.folders()
    assert table.version().progress == {"finished_years": [2022, 2023]}
    run(incremental.yearly_kpi_backfill)
    assert table.folders()[:2] == finished


@pytest.fixture
def snapshots(awkward, awkward_folder, tmp_path):
    """Three growing inputs, in which tables lag behind each other and old orders gain items."""
    steps = [{"ekko": 2, "ekpo": 4, "mseg": 4, "rbkp": 2}, {"ekpo": 2, "mseg": 2}]
    partial_inputs = [
        {name: awkward[name][::n] for name, n in step.items()} for step in steps
    ]
    folders = [
        write_folder(tmp_path / str(n), awkward | t)
        for n, t in enumerate(partial_inputs)
    ]
    return [*folders, awkward_folder]


def test_a_refresh_without_new_input_reads_no_column(spark, awkward_folder, target):
    first = collect_rows(incremental.refresh_line_months(spark, awkward_folder, target))
    frames, plans = type(spark.range(0)), []
    collect = frames.collect

    def record_and_collect(rows):
        plans.append(get_physical_plan(rows))
        return collect(rows)

    with patch.object(frames, "collect", record_and_collect), patch.object(
        frames, "write", None
    ):
        again = collect_rows(
            incremental.refresh_line_months(spark, awkward_folder, target)
        )
    assert again == [
        (month, n, n, done, done, False) for month, _, n, _, done, _ in first
    ]
    assert len(plans) == 2 and "ebeln" not in "".join(plans)


@pytest.mark.parametrize("job", [item_changes.merge_item_changes, stream_item_upsert])
def test_stored_items_follow_an_item_table_that_grows_changes_and_shrinks(
    spark, awkward, tmp_path, target, job
):
    corrected = [
        item | {"menge": 77, "txz01": "corrected"} for item in awkward["ekpo"][::3]
    ]
    for ekpo in (awkward["ekpo"][::2], awkward["ekpo"], corrected):
        if Path(target).exists():
            write_rows(tmp_path / "input/ekpo.parquet", "ekpo", ekpo)
        else:
            folder = write_folder(tmp_path / "input", awkward | {"ekpo": ekpo})
        job(spark, folder, target)
        items = KeyedTable(spark, f"{target}/items", ["ebeln", "ebelp"]).read()
        columns, expected = run_sql(
            folder, get_reference_sql(item_changes.merge_item_changes)
        )
        assert_same_rows(
            collect_rows(items.filter("NOT is_deleted").select(*columns)), expected
        )
    assert items.filter("txz01 = 'corrected'").count() == len(corrected)


def test_ledgers_hold_every_input_row_and_each_posting_once(
    spark, snapshots, target, stored
):
    for folder in snapshots:
        documents.document_posting_run(spark, folder, target)
    postings = {
        "mseg": (document_plans.post_goods_receipts, ["mblnr", "ebelp"]),
        "rbkp": (document_plans.post_invoices, ["belnr"]),
    }
    for name, (query, key) in postings.items():
        ledger = stored(name).read()
        copied = ledger.filter("NOT is_new").drop("is_new")
        assert_same_rows(
            collect_rows(copied), collect_rows(read_table(spark, snapshots[-1], name))
        )
        posted = collect_rows(ledger.filter("is_new").select(*key))
        assert len(posted) == len(set(posted))
        assert set(posted) >= set(
            collect_rows(query(spark, snapshots[-1]).select(*key))
        )


def test_material_spend_follows_a_newer_item_table(spark, tmp_path, target):
    def refresh(day, values, changed_item, new_value):
        item = {"ebeln": "1", "matnr": "M"}
        change = {"change_id": day, "changed_at": datetime(2025, 1, day), "op": "U"}
        tables = {
            "ekpo": [
                item | {"ebelp": ebelp, "netwr": value}
                for ebelp, value in values.items()
            ],
            "ekpo_changes": [
                item | change | {"ebelp": changed_item, "netwr": new_value}
            ],
        }
        folder = write_folder(tmp_path / str(day), tables)
        return collect_rows(item_changes.refresh_material_spend(spark, folder, target))

    assert refresh(1, {"a": 100, "b": 10}, "a", 500) == [("M", 2, 2, 110, 510)]
    assert refresh(2, {"a": 500, "b": 10}, "b", 20) == [("M", 2, 2, 510, 520)]
    files = sorted(Path(target).rglob("*"))
    assert refresh(2, {"a": 500, "b": 10}, "b", 20) == [("M", 2, 2, 510, 520)]
    assert sorted(Path(target).rglob("*")) == files


def test_jobs_that_copy_tables_keep_undeclared_columns(spark, awkward, tmp_path):
    folder = write_folder(tmp_path / "input", awkward)
    for path in Path(folder).iterdir():
        table = pq.read_table(path)
        pq.write_table(
            table.append_column(f"Z {path.stem}", [["own"] * len(table)]), path
        )

    def check(job, name, source):
        job(spark, folder, f"{tmp_path}/{job.__name__}")
        table = StoredTable(spark, f"{tmp_path}/{job.__name__}/{name}")
        rows = spark.read.load(
            table.folders(), "json" if name == "dossiers" else "parquet"
        )
        assert collect_rows(rows.select(f"Z {source}").distinct()) == [("own",)]

    copies = [
        (documents.backfill_order_value, "ekko", "ekko"),
        (exchange.sample_orders, "mseg", "mseg"),
        (exchange.orphan_documents, "orphans/rbkp", "rbkp"),
        (exchange.sorted_order_export, "order_register", "ekko"),
        (exchange.order_dossier_export, "dossiers", "ekko"),
        (archive.archive_closed_orders, "archive/payments", "payments"),
    ]
    run_in_parallel(spark, [partial(check, *copy) for copy in copies])


@pytest.mark.parametrize(("table", "writes"), [("transfers", 0), ("payments", 1)])
def test_a_stopped_and_repeated_payment_run_pays_once(
    spark, awkward_folder, target, stored, run, table, writes
):
    with stop_before_publishing(table, after=writes):
        run(payments.payment_run)
    run(payments.payment_run)
    assert (
        payments.payment_run(spark, awkward_folder, target)
        .filter("verdict = 'pay'")
        .isEmpty()
    )
    paid = f"FROM ({get_reference_sql(payments.payment_run)}) WHERE verdict = 'pay'"
    assert_matches_sql(
        stored("transfers").read().select("lifnr", "amount"),
        awkward_folder,
        f"SELECT DISTINCT lifnr, transfer_amount AS amount {paid}",
    )
    posted = stored("payments").read().filter("is_new")
    _, invoices = run_sql(awkward_folder, f"SELECT belnr, gjahr {paid}")
    assert_same_rows(collect_rows(posted.select("belnr", "gjahr")), invoices)
    ids = [row.payment_id for row in posted.collect()]
    assert len(set(ids)) == len(ids) > 0 > max(ids)


def test_closing_again_on_newer_input_equals_a_fresh_close(snapshots, stored, run):
    run(payments.payables_close_run, snapshots[0])
    run(payments.payables_close_run)
    last = (
        stored("monthly_balances").read().filter("month_end = '2025-12-31'").collect()
    )
    still_open = stored("open_invoices").read().collect()
    assert len(still_open) == sum(vendor.n_open for vendor in last)
    assert sum(row.balance for row in still_open) == sum(
        row.closing_balance for row in last
    )
    assert (
        len(
            {payment.reason for payment in stored("unbooked_payments").read().collect()}
        )
        == 4
    )


def test_a_stopped_archive_run_loses_no_row_and_a_restart_doubles_none(
    spark, awkward_folder, stored, run
):
    with stop_before_publishing("archive/mseg"):
        run(archive.archive_closed_orders)
    assert (
        stored("live/ekko").read().count()
        == read_table(spark, awkward_folder, "ekko").count()
    )
    run(archive.archive_closed_orders)
    for name in archive.CONTROL_COLUMNS:
        live, archived = (
            collect_rows(stored(f"{part}/{name}").read())
            for part in ("live", "archive")
        )
        assert archived
        assert_same_rows(
            live + archived, collect_rows(read_table(spark, awkward_folder, name))
        )


def test_archiving_its_own_live_tables_keeps_the_archive(
    spark, awkward_folder, target, run
):
    run(archive.archive_closed_orders)
    again = archive.archive_closed_orders(spark, f"{target}/live", target)
    assert_matches_sql(
        again, awkward_folder, get_reference_sql(archive.archive_closed_orders)
    )


def test_a_late_document_alone_brings_its_archived_order_back_whole(
    spark, awkward, tmp_path, target, stored, run
):
    def rows_of_order(part):
        tables = (stored(f"{part}/{name}").read() for name in ("ekko", "mseg", "rbkp"))
        return [table.filter(table.ebeln == order).count() for table in tables]

    run(archive.archive_closed_orders)
    order = stored("archive/ekko").read().first().ebeln
    archived = rows_of_order("archive")
    late = {
        "mblnr": "late",
        "zeile": "1",
        "ebeln": order,
        "entered_at": datetime(2025, 6, 1),
    }
    only_late = write_folder(tmp_path / "late", {"mseg": [late]})
    with stop_before_publishing("live/mseg"):
        archive.archive_closed_orders(spark, only_late, target)
    assert (rows_of_order("archive"), rows_of_order("live")) == (archived, [0, 0, 0])

    everything = write_folder(
        tmp_path / "all", awkward | {"mseg": [*awkward["mseg"], late]}
    )
    for _ in range(2):
        result = archive.archive_closed_orders(spark, only_late, target)
        assert_matches_sql(
            result, everything, get_reference_sql(archive.archive_closed_orders)
        )
    assert rows_of_order("archive") == [0, 0, 0]


def make_settled_order():
    """The documents of an order that was closed in 2023, made up for the tests."""
    order = {"ebeln": "1", "netwr": Decimal(5)}
    invoice = {"belnr": "9", "gjahr": 2023}
    old = {"entered_at": datetime(2023, 5, 1)}
    return {
        "ekko": [order | old | {"bedat": date(2023, 5, 1)}],
        "ekpo": [order | {"ebelp": "1"}],
        "mseg": [old | {"ebeln": "1", "mblnr": "5", "zeile": "1", "menge": 2}],
        "rbkp": [order | old | invoice],
        "payments": [old | invoice | {"payment_id": 1, "amount": Decimal(5)}],
    }


def test_archiving_keeps_repeated_rows_and_those_without_order_or_time(
    spark, tmp_path, target
):
    tables = make_settled_order()
    receipt = tables["mseg"][0]
    payment = tables["payments"][0]
    tables["mseg"] += [
        receipt,
        receipt | {"zeile": "2", "entered_at": None},
        receipt | {"zeile": "3", "ebeln": None},
    ]
    tables["payments"] += [payment, payment | {"payment_id": 2, "belnr": None}]
    folder = write_folder(tmp_path / "input", tables)
    expected = [
        *((name, "2023", 1, 1, 5) for name in ("ekko", "ekpo", "rbkp")),
        ("mseg", "2023", 3, 1, 6),
        ("mseg", "live", 1, 0, 2),
        ("payments", "2023", 2, 1, 10),
        ("payments", "live", 1, 0, 5),
    ]
    for _ in range(2):
        assert_same_rows(
            collect_rows(archive.archive_closed_orders(spark, folder, target)), expected
        )


def test_rows_stay_live_if_their_archive_is_incomplete(spark, tmp_path, target, stored):
    folder = write_folder(tmp_path / "input", make_settled_order())
    replace = StoredTable.replace

    def lose_items(table, rows, **options):
        replace(
            table,
            rows.limit(0) if table.path.endswith("archive/ekpo") else rows,
            **options,
        )

    with patch.object(StoredTable, "replace", lose_items):
        with pytest.raises(ControlTotalError, match="ekpo"):
            archive.archive_closed_orders(spark, folder, target)
    for name in archive.CONTROL_COLUMNS:
        assert (
            stored(f"live/{name}").read().count() == 1
            and not stored(f"archive/{name}").exists()
        )


def test_a_payment_that_fits_two_orders_is_never_stored_twice(
    spark, tmp_path, target, stored
):
    tables = make_settled_order()
    tables["rbkp"].append(tables["rbkp"][0] | {"ebeln": "2"})
    with pytest.raises(ControlTotalError, match="payments"):
        archive.archive_closed_orders(
            spark, write_folder(tmp_path / "input", tables), target
        )
    for name, rows in tables.items():
        assert stored(f"live/{name}").read().count() == len(rows)
        assert not stored(f"archive/{name}").exists()
