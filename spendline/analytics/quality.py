"""Data quality audits for the assumptions the reports depend on."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lit,
    rank,
    regexp_replace,
    right,
    row_number,
    struct,
    when,
    zeroifnull,
)

from spendline.concurrency import run_in_parallel
from spendline.functions.codes import ORDER_PREFIX, document_id
from spendline.functions.columns import all_not_null, sum_counts
from spendline.functions.money import as_total, total
from spendline.functions.text import identifier_key
from spendline.operators.frames import union_by_name
from spendline.operators.ordered import previous, scan_table
from spendline.operators.skew import count_rows, hot_keys, salted_join, shuffle_by
from spendline.sources.readers import Documents
from spendline.sources.schemas import ITEM_KEY, ORDER_KEY
from spendline.sources.scratch import materialize

# Audit rules by source table. Each SQL expression counts an audit entry's violating rows.
RULES = {
    "ekko": {
        "order_undated": "if(day IS NULL, n_rows, 0)",
        "order_without_items": "if(NOT in_ekpo, n_rows, 0)",
        "order_unknown_vendor": "if(flawed, n_rows, 0)",
    },
    "ekpo": {
        "item_without_order": "if(NOT in_ekko, n_rows, 0)",
        "item_value_mismatch": "if(flawed, n_rows, 0)",
        "item_plant_mismatch": "if(werks != order_plant, n_rows, 0)",
    },
    "mseg": {
        "receipt_repeated": "n_repeats",
        "receipt_without_item": "if(NOT has_item, n_rows, 0)",
        "receipt_before_order": "if(day < order_day, n_rows, 0)",
    },
    "rbkp": {
        "invoice_repeated": "n_repeats",
        "invoice_without_order": "if(NOT in_ekko, n_rows, 0)",
        "invoice_without_receipt": "if(in_ekko AND NOT in_mseg, n_rows, 0)",
    },
}

# One bit per table, so a single bitmask records which tables contain an order.
_SOURCE_BITS = {table: 1 << index for index, table in enumerate(RULES)}


def _with_flag(keys: DataFrame, flag_col: str) -> DataFrame:
    return keys.withColumn(flag_col, lit(True))


def _is_from_table(table: str) -> Column:
    return col("source") == _SOURCE_BITS[table]


def _audit_entries(docs: Documents, vendors: DataFrame) -> DataFrame:
    """Union the four tables into a narrow common schema. ``flawed`` flags row-level failures."""
    headers = docs.ekko.join(
        _with_flag(vendors.select("lifnr"), "vendor"), "lifnr", "left"
    )
    tables = {
        "ekko": headers.selectExpr(
            "ebeln", "werks", "bedat AS day", "vendor IS NULL AS flawed"
        ),
        "ekpo": docs.ekpo.selectExpr(
            *ITEM_KEY, "werks", "netwr != menge * netpr AS flawed"
        ),
        "mseg": docs.mseg.selectExpr(
            *ITEM_KEY, "budat AS day", "mblnr AS number", "zeile AS part"
        ),
        "rbkp": docs.rbkp.selectExpr(
            "ebeln", "belnr AS number", "string(gjahr) AS part"
        ),
    }
    return union_by_name(
        *(
            df.withColumn("source", lit(_SOURCE_BITS[name]))
            for name, df in tables.items()
        )
    )


def _with_item_and_order_stats(
    entries: DataFrame, skewed_keys: DataFrame | None, n_entries: int
) -> DataFrame:
    """Add ``n_rows``, ``n_repeats`` and item- and order-level attributes to the entries.

    Only entries of skewed orders are aggregated. Other entries rarely share a grouping key, so
    aggregating them would just fill the map-side hash tables.
    """
    document_key = ["source", "number", "part"]
    if skewed_keys is None:
        return _with_order_stats(
            _with_stats_by_window(entries, document_key, n_entries)
        )
    hot_orders = broadcast(skewed_keys.select(col("ebeln").alias("hot_order")))
    is_hot = col("ebeln").eqNullSafe(col("hot_order"))
    non_skewed, skewed = (
        entries.join(hot_orders, is_hot, how) for how in ("left_anti", "left_semi")
    )
    # The aggregation also groups by day, so add it to the key to treat all orders consistently.
    document_key.append("day")
    return union_by_name(
        _with_order_stats(_with_stats_by_window(non_skewed, document_key, n_entries)),
        _with_order_stats(_with_stats_by_aggregation(skewed, document_key, n_entries)),
    )


def _with_stats_by_window(
    entries: DataFrame, document_key: list[str], n_entries: int
) -> DataFrame:
    """Add counts and ``item_sources`` in one shuffle and sort, reused by order-level windows."""
    # Use plain columns in the windows: an expression would be added to every row before the sort.
    item_window = Window.partitionBy(*ITEM_KEY).orderBy(*document_key)
    is_duplicate = row_number().over(item_window) > rank().over(item_window)
    # An item sorts before its receipts.
    source_mask = bit_or("source").over(
        item_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return shuffle_by(entries, ORDER_KEY, n_entries).withColumns(
        {
            "n_rows": lit(1),
            "n_repeats": is_duplicate.cast("int"),
            "item_sources": source_mask,
        }
    )


def _with_stats_by_aggregation(
    entries: DataFrame, document_key: list[str], n_entries: int
) -> DataFrame:
    """Add counts and ``item_sources`` for skewed orders, aggregating their rows by day and plant."""
    count_cols = ["n_rows", "n_repeats"]
    dedup_key = [*ITEM_KEY, *document_key]

    def aggregate_without(df: DataFrame, *drop_cols: str) -> DataFrame:
        group_cols = df.drop(*drop_cols, *count_cols).columns
        return df.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )

    is_duplicate = (
        row_number().over(Window.partitionBy(*dedup_key).orderBy("source")) > 1
    )
    with_counts = shuffle_by(entries, dedup_key, n_entries).withColumns(
        {"n_rows": lit(1), "n_repeats": is_duplicate.cast("int")}
    )
    source_mask = bit_or("source").over(Window.partitionBy(*ITEM_KEY))
    return aggregate_without(
        aggregate_without(with_counts, "number", "part").withColumn(
            "item_sources", source_mask
        ),
        "ebelp",
    )


def _with_order_stats(entries: DataFrame) -> DataFrame:
    order_window = Window.partitionBy("ebeln")

    def get_header_value(column: str) -> Column:
        return F.max(when(_is_from_table("ekko"), col(column))).over(order_window)

    header_cols = {
        "order_day": get_header_value("day"),
        "order_plant": get_header_value("werks"),
    }
    return entries.withColumns(
        header_cols | {"sources": bit_or("source").over(order_window)}
    ).selectExpr(
        "*",
        f"(item_sources & {_SOURCE_BITS['ekpo']}) > 0 AS has_item",
        *(f"(sources & {bit}) > 0 AS in_{name}" for name, bit in _SOURCE_BITS.items()),
    )


def document_quality_audit(docs: Documents, vendors: DataFrame) -> DataFrame:
    """Return one row per rule in ``RULES`` with its checked and violating row counts."""
    orders = union_by_name(*(table.select("ebeln") for table in docs))
    n_entries = count_rows(*docs)
    skewed_keys = hot_keys(orders, ORDER_KEY, nulls=True, n_rows=n_entries)
    entries = _with_item_and_order_stats(
        _audit_entries(docs, vendors), skewed_keys, n_entries
    )

    def build_sum_expr(count_expr: str, table: str) -> str:
        return f"zeroifnull(sum({count_expr}) FILTER (WHERE source = {_SOURCE_BITS[table]}))"

    stack_args = ", ".join(
        f"'{rule}', {build_sum_expr('n_rows', table)}, {build_sum_expr(violation_expr, table)}"
        for table, rules in RULES.items()
        for rule, violation_expr in rules.items()
    )
    n_rules = sum(map(len, RULES.values()))
    return entries.selectExpr(
        f"stack({n_rules}, {stack_args}) AS (rule, checked_rows, bad_rows)"
    )


def orphan_documents(docs: Documents) -> Documents:
    """Return each table's distinct rows that join to no order line, with an added ``reason``.

    Orphans are identified from distinct keys only. There are usually few of them, which lets
    Spark broadcast their keys instead of shuffling the full rows.
    """
    headers = _with_flag(docs.ekko.select("ebeln"), "header")
    items = _with_flag(docs.ekpo.select(*ITEM_KEY), "item")

    def classify_orphan(no_item_reason: str) -> Column:
        return (
            when(isnull("ebeln"), "no_order_number")
            .when(isnull("header"), "unknown_order")
            .when(isnull("item"), no_item_reason)
            .alias("reason")
        )

    def find_orphan_keys(
        keys: DataFrame, key_cols: list[str], no_item_reason: str
    ) -> DataFrame:
        classified = keys.select(
            struct(*key_cols).alias("key"), classify_orphan(no_item_reason)
        )
        return materialize(classified.filter(all_not_null("reason")))

    def get_orphan_rows(
        df: DataFrame, key_cols: list[str], orphan_keys: DataFrame
    ) -> DataFrame:
        # A struct join key is null-safe, so rows with null keys also get a reason.
        keyed = df.withColumn("key", struct(*key_cols))
        # Duplicate rows compress so well that adaptive query execution doesn't detect the skew.
        orphan_rows = salted_join(
            keyed, orphan_keys, ["key"], hot_left=hot_keys(keyed, ["key"])
        )
        return orphan_rows.drop("key").distinct()

    order_keys = (
        union_by_name(headers, items, docs.rbkp.select("ebeln"))
        .groupBy("ebeln")
        .agg(F.max("header").alias("header"), F.max("item").alias("item"))
    )
    receipt_keys = (
        docs.mseg.select(*ITEM_KEY)
        .distinct()
        .join(items, ITEM_KEY, "left")
        .join(headers, "ebeln", "left")
    )
    orphan_order_keys = find_orphan_keys(order_keys, ORDER_KEY, "no_items")
    orphan_receipt_keys = find_orphan_keys(receipt_keys, ITEM_KEY, "unknown_item")
    tasks = [
        partial(get_orphan_rows, docs.ekko, ORDER_KEY, orphan_order_keys),
        partial(get_orphan_rows, docs.ekpo, ORDER_KEY, orphan_order_keys),
        partial(get_orphan_rows, docs.mseg, ITEM_KEY, orphan_receipt_keys),
        partial(get_orphan_rows, docs.rbkp, ORDER_KEY, orphan_order_keys),
    ]
    return Documents(*run_in_parallel(orphan_order_keys.sparkSession, tasks))


def line_fanout_audit(docs: Documents) -> DataFrame:
    """Return orders whose lines fan out in receipt or invoice joins, with the overstated value."""
    receipts = docs.mseg.groupBy(*ITEM_KEY).agg(count("*").alias("n_receipts"))
    invoices = docs.rbkp.groupBy("ebeln").agg(count("*").alias("n_invoices"))
    receipt_fanout, invoice_fanout = (
        coalesce(n, lit(1)) for n in ("n_receipts", "n_invoices")
    )
    overstated_value = col("line_value") * invoice_fanout - col("item_value")
    per_order = (
        docs.ekpo.join(receipts, ITEM_KEY, "left")
        .groupBy("ebeln")
        .agg(
            count("*").alias("n_items"),
            sum_counts("n_receipts").alias("n_receipts"),
            sum_counts(receipt_fanout).alias("n_lines"),
            total("netwr").alias("item_value"),
            total(col("netwr") * receipt_fanout).alias("line_value"),
        )
    )
    return (
        per_order.join(docs.ekko, "ebeln", "left_semi")
        .join(invoices, "ebeln", "left")
        .select(
            "ebeln",
            "n_items",
            "n_receipts",
            zeroifnull("n_invoices").alias("n_invoices"),
            (col("n_lines") * invoice_fanout).alias("n_lines"),
            as_total(overstated_value).alias("overstated_value"),
        )
        .filter("n_lines > n_items")
    )


def order_number_gaps(ekko: DataFrame, ekpo: DataFrame) -> DataFrame:
    """Find gaps in the order number sequence and count the orphan items in each gap."""

    def extract_numbers(df: DataFrame, is_order: bool) -> DataFrame:
        well_formed = df.filter(col("ebeln").rlike(rf"\A{ORDER_PREFIX}[0-9]{{8}}\z"))
        number = right("ebeln", lit(8)).try_cast("long")
        return well_formed.select(
            number.alias("number"), lit(is_order).alias("is_order")
        )

    used_numbers = (
        union_by_name(extract_numbers(ekko, True), extract_numbers(ekpo, False))
        .groupBy("number")
        .agg(bool_or("is_order").alias("is_order"), count("*").alias("count"))
    )
    order_number = when(col("is_order"), col("number"))
    # Each group contains a gap's orphan item numbers and the first order after the gap.
    gaps = (
        scan_table(used_numbers, ["number"], before=previous(order_number))
        .filter(all_not_null("before"))
        .filter(~order_number.eqNullSafe(col("before") + 1))
        .groupBy("before")
        .agg(
            F.max(order_number).alias("after"),
            sum_counts("count", ~col("is_order")).alias("orphan_items"),
        )
        .filter(all_not_null("after"))
    )
    return gaps.select(
        document_id(ORDER_PREFIX, col("before") + 1).alias("first_missing"),
        document_id(ORDER_PREFIX, col("after") - 1).alias("last_missing"),
        (col("after") - col("before") - 1).alias("n_missing"),
        "orphan_items",
    )


def master_code_repairs(
    ekko: DataFrame, ekpo: DataFrame, vendors: DataFrame, mara: DataFrame
) -> DataFrame:
    """Return vendor and material codes missing from master data, with their row count and value.

    The reports match codes exactly, so a mistyped code splits a total across several codes.
    ``suggested_code`` is the master data code that differs only in case, spaces or leading zeros,
    if there is exactly one.
    """
    normalized_code = regexp_replace(identifier_key("code"), "^0+", "")

    def find_unmatched(
        kind: str, code_col: str, documents: DataFrame, master: DataFrame
    ) -> DataFrame:
        master_codes = master.select(col(code_col).alias("code"))
        suggestions = master_codes.groupBy(normalized_code.alias("loose")).agg(
            when(count("*") == 1, F.min("code")).alias("suggested_code")
        )
        return (
            documents.filter(all_not_null(code_col))
            .groupBy(col(code_col).alias("code"))
            .agg(count("*").alias("n_rows"), total("netwr").alias("value"))
            .join(master_codes, "code", "left_anti")
            .withColumn("loose", normalized_code)
            .join(suggestions, "loose", "left")
            .select(
                lit(kind).alias("kind"), "code", "suggested_code", "n_rows", "value"
            )
        )

    return union_by_name(
        find_unmatched("vendor", "lifnr", ekko, vendors),
        find_unmatched("material", "matnr", ekpo, mara),
    )
