"""Job that deduplicates the vendor master to one vendor code per firm."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from spendline.analytics import vendor_merge
from spendline.concurrency import run_in_parallel
from spendline.functions.money import total
from spendline.jobs import ControlTotalError
from spendline.operators.frames import union_by_name
from spendline.sources.readers import read_tables
from spendline.sources.scratch import materialized, resolve_target_dir
from spendline.sources.store import StoredTable
from spendline.sources.transactions import transaction

CODE_MAP_TABLE = "vendor_map"

# Tables that reference a vendor, mapped to the amount columns whose totals a merge must preserve.
AMOUNT_COLUMNS = {
    "ekko": ["netwr"],
    "order_drafts": [],
    "payments": ["amount", "discount"],
}

_COUNT_SOURCE_TABLES = {
    "n_orders": "ekko",
    "n_drafts": "order_drafts",
    "n_payments": "payments",
}


def vendor_merge_run(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge each firm's vendor codes into one and remap its documents; return one row per firm.

    Writes the merged ``lfa1`` and ``payment_terms``, copies of ``ekko``, ``order_drafts`` and
    ``payments`` with the new codes, and ``vendor_map``, which maps every old ``lifnr`` to its
    ``survivor``. The tables are committed atomically, and only if the copies preserve row counts
    and amount totals. The map retains codes from previous runs, so the target can be used as the
    next run's input.
    """
    lfa1, terms, *documents = read_tables(
        spark, folder, "lfa1", "payment_terms", *AMOUNT_COLUMNS, all_columns=True
    )
    documents = dict(zip(AMOUNT_COLUMNS, documents))
    target = resolve_target_dir(spark, target)
    with (
        materialized(
            vendor_merge.rank_firm_members(lfa1, documents["ekko"]), spark
        ) as members,
        transaction(spark, target) as txn,
    ):
        steps = {
            "lfa1": partial(vendor_merge.merged_master, lfa1, members),
            "payment_terms": partial(vendor_merge.merged_terms, terms, members),
            CODE_MAP_TABLE: partial(_build_code_map, members, folder, target),
        } | {
            name: partial(vendor_merge.recode, df, members)
            for name, df in documents.items()
        }
        stored = txn.write(dict(zip(steps, run_in_parallel(spark, steps.values()))))
        checks = [
            partial(_check_control_totals, name, documents[name], stored[name])
            for name in documents
        ]
        run_in_parallel(spark, checks)
    return _summarize_firms(stored)


def _build_code_map(members: DataFrame, *folders: str) -> DataFrame:
    code_map = members.select("lifnr", "survivor")
    for folder in dict.fromkeys(folders):
        previous_map = StoredTable(members.sparkSession, f"{folder}/{CODE_MAP_TABLE}")
        if previous_map.exists():
            code_map = vendor_merge.extend_code_map(code_map, previous_map.read())
    return code_map


def _check_control_totals(name: str, original: DataFrame, copy: DataFrame) -> None:
    aggregates = [count("*"), *map(total, AMOUNT_COLUMNS[name])]
    before, after = (tuple(df.agg(*aggregates).first()) for df in (original, copy))
    if before != after:
        raise ControlTotalError(
            f"the rows and amounts of {name} went from {before} to {after}"
        )


def _summarize_firms(stored: Mapping[str, DataFrame]) -> DataFrame:
    document_counts = (
        union_by_name(
            *(
                stored[name].select("lifnr", lit(name).alias("table"))
                for name in AMOUNT_COLUMNS
            )
        )
        .groupBy("lifnr")
        .agg(
            *(
                count_if(col("table") == name).alias(column)
                for column, name in _COUNT_SOURCE_TABLES.items()
            )
        )
    )
    return (
        stored["lfa1"]
        .select("lifnr", "n_members", "name", "tax_no", "bank_acct", "parent_lifnr")
        .join(stored["payment_terms"].select("lifnr", "net_days"), "lifnr", "left")
        .join(document_counts, "lifnr", "left")
        .fillna(0, list(_COUNT_SOURCE_TABLES))
    )
