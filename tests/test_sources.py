"""Test reading input tables and storing results."""

import os
import shutil
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql.functions import col, format_string

from spendline import KeyedTable, StoredTable, read_table
from spendline.jobs.exchange import vendor_master_exchange
from spendline.operators.lookups import key_range_filter
from spendline.sources import files
from spendline.sources.arrivals import find_arrivals, get_watermarks
from spendline.sources.ledgers import open_ledger
from spendline.sources.readers import MissingColumnsError, conform_to_schema
from spendline.sources.scratch import materialize, materialized, get_checkpoint_dir
from spendline.sources.transactions import transaction
from spendline.sources.vendor_csv import VENDOR_COLUMNS, read_vendor_csv
from tests.support import (
    assert_same_rows,
    frame,
    collect_rows,
    stop_before_publishing,
    write_folder,
    write_rows,
)

KEY_VALUE_SCHEMA = "key string, value int"


def test_conform_to_schema_normalizes_columns_and_rejects_missing_required(spark):
    schema = (
        "BSTAT string, BELNR string, EBELN string, BLDAT timestamp_ntz, BUDAT date, "
        "NETWR double, WAERS string, NOTE string"
    )
    df = frame(
        spark, schema, [("", "051", "045", datetime(2024, 1, 2), None, 0.1, "INR", "x")]
    )
    assert conform_to_schema(df, "rbkp").first().asDict() == {
        "belnr": "051",
        "ebeln": "045",
        "bldat": date(2024, 1, 2),
        "budat": None,
        "netwr": Decimal("0.10"),
        "waers": "INR",
        "bstat": "",
    }
    with pytest.raises(MissingColumnsError, match="rbkp lacks .*: bldat, netwr"):
        conform_to_schema(df.drop("bldat", "netwr"), "rbkp")


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="ekko.parquet"):
        read_table(spark, str(tmp_path), "ekko")


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(checkpoint_dir in path for path in paths)


def test_materialized_deletes_files_on_exit(spark):
    with materialized(spark.range(3), spark) as df:
        paths = [Path(path.removeprefix("file://")) for path in df.inputFiles()]
        assert all(path.exists() for path in paths)
    assert paths and not any(path.exists() for path in paths)


def test_cluster_without_checkpoint_dir_raises():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_interrupted_write_preserves_existing_rows(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/pairs")
    table.replace(frame(spark, KEY_VALUE_SCHEMA, [("a", 1)]), step=1)
    with stop_before_publishing("pairs"):
        table.replace(frame(spark, KEY_VALUE_SCHEMA, [("b", 2)]), step=2)
    assert (collect_rows(table.read()), table.version().progress) == (
        [("a", 1)],
        {"step": 1},
    )
    table.append(frame(spark, KEY_VALUE_SCHEMA, [("c", 3)]))
    assert_same_rows(collect_rows(table.read()), [("a", 1), ("c", 3)])
    assert collect_rows(spark.read.parquet(*table.obsolete_folders())) == [("b", 2)]


def test_multi_table_transaction_is_atomic(spark, tmp_path):
    folder = f"{tmp_path}/tables"
    names = ("first", "deeper/second")

    def write_tables(value):
        with transaction(spark, folder) as txn:
            staged = txn.write(
                {name: frame(spark, KEY_VALUE_SCHEMA, [("a", value)]) for name in names}
            )
            assert collect_rows(staged["first"]) == [("a", value)]
            assert value not in read_committed_values(folder)

    def read_committed_values(root):
        tables = (StoredTable(spark, f"{root}/{name}") for name in names)
        return [table.read().first().value for table in tables if table.exists()]

    with stop_before_publishing("_commits"):
        write_tables(1)
    assert read_committed_values(folder) == []
    write_tables(2)
    for failure_point in ("second", "_commits"):
        with stop_before_publishing(failure_point):
            write_tables(3)
        assert read_committed_values(folder) == [2, 2]
    first_table = StoredTable(spark, f"{folder}/first")
    first_table.append(frame(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
    assert_same_rows(collect_rows(first_table.read()), [("a", 2), ("b", 2)])
    with stop_before_publishing("first", after=1):
        write_tables(4)
    assert read_committed_values(shutil.copytree(folder, tmp_path / "copy")) == [4, 4]
    write_tables(5)
    assert read_committed_values(
        shutil.copytree(f"{folder}/first", tmp_path / "alone/first").parent
    ) == [5]


def add_file(folder, name, vendors, mtime):
    path = folder / "lfa1.parquet" / f"{name}.parquet"
    write_rows(path, "lfa1", [{"lifnr": lifnr} for lifnr in vendors])
    os.utime(path, (mtime, mtime))


def test_find_arrivals_distinguishes_appends_from_other_changes(spark, tmp_path):
    def detect_changes(watermarks):
        vendors = read_table(spark, str(tmp_path), "lfa1")
        return vendors, find_arrivals({"lfa1": vendors}, watermarks)

    add_file(tmp_path, "a", "12", 100)
    watermarks = get_watermarks(detect_changes({})[1])
    assert detect_changes(watermarks)[1]["lfa1"].unchanged

    add_file(tmp_path, "b", "3", 200)
    vendors, arrivals = detect_changes(watermarks)
    assert arrivals["lfa1"].only_grew and not arrivals["lfa1"].unchanged
    new_df = vendors.filter(arrivals["lfa1"].is_new()).select("lifnr")
    assert collect_rows(new_df) == [("3",)]
    scan = new_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1

    for name, vendors, mtime in [
        ("backdated", "4", 150),
        ("a", "125", 300),
        ("b", "", 200),
    ]:
        watermarks = get_watermarks(detect_changes({})[1])
        add_file(tmp_path, name, vendors, mtime)
        assert not detect_changes(watermarks)[1]["lfa1"].only_grew


def test_ledger_ingests_new_and_rewritten_files_exactly_once(spark, tmp_path):
    def load_ledger_state():
        ledger = open_ledger(
            read_table(spark, str(tmp_path), "lfa1"), f"{tmp_path}/ledger"
        )
        return (
            "".join(sorted(row.lifnr for row in ledger.read().collect())),
            ledger.version(),
        )

    add_file(tmp_path, "a", "12", 100)
    assert load_ledger_state() == load_ledger_state()
    add_file(tmp_path, "b", "23", 200)
    assert load_ledger_state()[0] == "1223"
    add_file(tmp_path, "a", "124", 300)
    assert load_ledger_state()[0] == "12234"


def test_current_version_lookup_is_logarithmic(spark, tmp_path):
    for version in range(1, 1501):
        (tmp_path / f"_version-{version:010d}.json").write_text(
            f'{{"number": {version}}}'
        )
        if version in (1, 2, 3, 4, 7, 8, 9, 1500):
            with patch.object(files, "exists", wraps=files.exists) as exists_spy:
                assert StoredTable(spark, str(tmp_path)).version().number == version
            assert exists_spy.call_count <= 2 * version.bit_length()


def test_cleanup_removes_only_superseded_data_from_same_writer(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(
        frame(spark, KEY_VALUE_SCHEMA, [("earlier run", 0)])
    )
    table = StoredTable(spark, str(tmp_path), tidy=True)
    for value in range(4):
        table.replace(frame(spark, KEY_VALUE_SCHEMA, [("own", value)]))
    remaining_rows = collect_rows(spark.read.parquet(f"{tmp_path}/data-*"))
    assert sorted(remaining_rows) == [("earlier run", 0), ("own", 2), ("own", 3)]


def test_key_range_filter_prunes_sorted_table_scan(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(0, 20_000, numPartitions=20))
    batch = spark.range(100, 300).union(spark.range(19_990, 19_994))
    filtered_df = table.read(key_range_filter(batch, "id"))
    assert set(filtered_df.collect()) >= set(batch.collect())
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2000


def test_key_range_filter_splits_string_keys_at_largest_gaps(spark):
    key = format_string("45%08d", "id").alias("ebeln")
    # Sixty key clusters of widely varying sizes, most spanning a change in the leading digits.
    ids = [
        (1000 * n - 3 + offset,)
        for n in range(1, 61)
        for offset in range(1 + n % 7 * 9)
    ]
    batch = frame(spark, "id long", ids).select(key)
    assert spark.range(70_000).select(key).filter(
        key_range_filter(batch, "ebeln")
    ).count() == len(ids)


def test_replace_partitions_does_not_rewrite_other_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace_partitions(
        frame(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2)]), col("key")
    )
    original_files = table.read(["a"]).inputFiles()
    table.replace_partitions(
        frame(spark, KEY_VALUE_SCHEMA, [("b", 3), ("c", 4)]), col("key")
    )
    assert_same_rows(collect_rows(table.read()), [("a", 1), ("b", 3), ("c", 4)])
    assert table.read(["a"]).inputFiles() == original_files


def test_dropped_partitions_are_left_for_retention_job(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace_partitions(
        frame(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2)]), col("key"), step=1
    )
    assert (table.partitions(), table.obsolete_folders()) == ({"a", "b"}, [])
    original_files = table.read(["a"]).inputFiles()
    table.keep_partitions({"a", "c"})
    assert (table.read().inputFiles(), table.version().progress) == (
        original_files,
        {"step": 1},
    )
    assert collect_rows(spark.read.parquet(*table.obsolete_folders())) == [("b", 2)]


@pytest.mark.parametrize(("other_rows", "is_rewritten"), [(0, True), (100, False)])
def test_upserts_and_deletes_match_dict_semantics(
    spark, tmp_path, other_rows, is_rewritten
):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_upserts=4)
    expected = {"x": 0} | {str(number): number for number in range(other_rows)}
    table.replace(frame(spark, KEY_VALUE_SCHEMA, expected.items()))
    base_folder = table.version().folders[0]
    batches = [
        ({"a": 1, "b": 2}, ["x"]),
        ({"a": None}, ["b"]),
        ({"b": 3, "c": 4}, []),
        ({}, ["a"]),
        ({"a": 5}, ["c"]),
    ]
    for upserts, deletes in batches:
        table.upsert(
            frame(spark, KEY_VALUE_SCHEMA, upserts.items()),
            frame(spark, "key string", deletes),
        )
        expected = {
            key: n for key, n in (expected | upserts).items() if key not in deletes
        }
        assert_same_rows(collect_rows(table.read()), expected.items())
    folders = table.version().folders
    assert (base_folder in folders, len(folders)) == (
        (False, 2) if is_rewritten else (True, 3)
    )


def test_vendor_csv_round_trips_special_characters(spark, tmp_path):
    # Synthetic values: every sequence of up to three characters that CSV treats specially.
    special_chars = ["", ",", '"', "\\", "\n", "\r", " ", "\t", "#", "\0", "﻿", "é"]
    values = [None, "null", "\\N", "name", "x" * 100_000]
    values += sorted({"".join(chars) for chars in product(special_chars, repeat=3)})
    vendors = [dict.fromkeys(VENDOR_COLUMNS, value) for value in values]
    vendors[0]["lifnr"] = "007"
    vendors.append(dict(zip(VENDOR_COLUMNS, VENDOR_COLUMNS)))
    loaded_df = vendor_master_exchange(spark, write_folder(tmp_path, {"lfa1": vendors}))
    expected = [tuple(vendor.values()) for vendor in vendors]
    assert_same_rows(collect_rows(loaded_df.drop("vendor_short_name")), expected)


def test_vendor_csv_is_read_by_column_name_and_requires_all_columns(spark, tmp_path):
    complete_csv = Path(tmp_path, "complete.csv")
    partial_csv = Path(tmp_path, "partial.csv")
    complete_csv.write_text(
        'name,lifnr,bank_acct,tax_no,parent_lifnr\nAlder,007,"",,001\n'
    )
    partial_csv.write_text("lifnr,name,tax_no,bank_acct\n007,Alder,,\n")
    assert collect_rows(read_vendor_csv(spark, str(complete_csv))) == [
        ("007", "Alder", "001", None, "")
    ]
    with pytest.raises(MissingColumnsError, match="parent_lifnr"):
        read_vendor_csv(spark, str(partial_csv))
