"""Jobs that incrementally refresh tables partitioned by period."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, lit

from spendline.concurrency import run_in_parallel
from spendline.functions.columns import checksum, all_not_null, is_true, percent
from spendline.functions.dates import month_label
from spendline.functions.money import as_total, total
from spendline.operators.flow import (
    ORDER_COPARTITION_CONF,
    order_lead_times,
    procurement_lines,
)
from spendline.operators.frames import union_by_name
from spendline.operators.skew import count_rows, sized_shuffles
from spendline.session import using_settings
from spendline.sources.arrivals import FileArrivals, find_arrivals, get_watermarks
from spendline.sources.readers import Documents, load_documents, read_tables
from spendline.sources.schemas import ITEM_KEY, TIME
from spendline.sources.scratch import materialize, materialized, resolve_target_dir
from spendline.sources.store import StoredTable
from spendline.sources.transactions import transaction

FIRST_LOAD_BEFORE = datetime(2025, 7, 1)
UNDATED = "undated"


def refresh_line_months(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    first_load_before: datetime = FIRST_LOAD_BEFORE,
) -> DataFrame:
    """Refresh the ``lines`` table, rebuilding only the affected order-month partitions.

    The initial load uses documents entered before ``first_load_before``. The table tracks which
    input files it has processed, and the refresh strategy depends on how they changed:

    - If the files are unchanged, no documents or lines are read.
    - If files were added, their documents determine which months to rebuild.
    - If a file was rewritten or removed, any document may have changed, so the stored lines are
      compared with the input using per-month checksums.

    Returns per-month counts before and after the refresh, taken from the table's metadata.
    """
    docs = load_documents(spark, folder)
    target = resolve_target_dir(spark, target)
    lines = StoredTable(spark, f"{target}/lines")
    arrivals = find_arrivals(docs._asdict(), lines.version().progress.get("files", {}))
    watermarks = get_watermarks(arrivals)
    if not lines.exists():
        cutoff = first_load_before.isoformat()
        initial_docs = Documents(
            *(df.filter(_is_loaded(name, cutoff)) for name, df in _named_tables(docs))
        )
        initial_lines = procurement_lines(initial_docs, by_order=True)
        _overwrite_months(
            target, initial_lines, None, files=watermarks, loaded_before=cutoff
        )
        arrivals = {
            name: FileArrivals(watermark, watermark, True)
            for name, watermark in watermarks.items()
        }

    progress = lines.version().progress
    if "counts" not in progress:
        progress = {"counts": _month_counts(lines.read())}
        lines.note(**progress)
    cutoff, stale_months = progress.get("loaded_before"), []
    if "files" not in progress or not all(
        arrival.only_grew for arrival in arrivals.values()
    ):
        stale_months = _differing_months(lines.read(), procurement_lines(docs))
    elif cutoff or progress["files"] != watermarks:
        with sized_shuffles(spark, count_rows(*docs)):
            stale_months = _months_with_new_documents(docs, arrivals, cutoff)

    if stale_months:
        order_keys = docs.ekko.filter(_order_month().isin(stale_months)).select("ebeln")
        with materialized(order_keys, spark) as orders:
            rebuilt = procurement_lines(docs, orders=orders, by_order=True)
            _overwrite_months(
                target, rebuilt, stale_months, files=watermarks, loaded_before=None
            )
    elif cutoff or progress.get("files") != watermarks:
        lines.note(files=watermarks, loaded_before=None)
    return _month_report(
        spark, progress["counts"], lines.version().progress["counts"], stale_months
    )


def _order_month() -> Column:
    return coalesce(month_label("bedat"), lit(UNDATED))


def _named_tables(docs: Documents) -> Iterable[tuple[str, DataFrame]]:
    return docs._asdict().items()


def _is_loaded(table: str, cutoff: str | None) -> Column:
    """Return whether a load up to ``cutoff`` includes the row. Items have no entry timestamp."""
    if cutoff is None or table == "ekpo":
        return lit(True)
    return col("entered_at") < lit(cutoff).cast(TIME)


def _months_with_new_documents(
    docs: Documents, arrivals: Mapping[str, FileArrivals], cutoff: str | None
) -> list[str]:
    """Return the months whose lines have documents from new files or excluded by ``cutoff``."""
    new_docs = Documents(
        *(
            df.filter(arrivals[name].is_new() | ~is_true(_is_loaded(name, cutoff)))
            for name, df in _named_tables(docs)
        )
    )
    affected_orders = union_by_name(
        new_docs.ekko.select("ebeln"), new_docs.rbkp.select("ebeln")
    ).distinct()
    affected_items = union_by_name(
        new_docs.ekpo.select(*ITEM_KEY),
        docs.ekpo.join(
            new_docs.mseg.select(*ITEM_KEY).distinct(), ITEM_KEY, "left_semi"
        ),
        docs.ekpo.select("ebeln")
        .distinct()
        .join(affected_orders, "ebeln", "left_semi"),
    )
    orders = docs.ekko.join(
        affected_items.select("ebeln").distinct(), "ebeln", "left_semi"
    )
    return [month for (month,) in orders.select(_order_month()).distinct().collect()]


def _differing_months(stored: DataFrame, current: DataFrame) -> list[str]:
    def compute_checksums(lines: DataFrame) -> dict:
        return dict(
            lines.groupBy(_order_month()).agg(F.sum(checksum(*lines.columns))).collect()
        )

    old, new = run_in_parallel(
        stored.sparkSession,
        [partial(compute_checksums, lines) for lines in (stored, current)],
    )
    return [month for month in old | new if old.get(month) != new.get(month)]


def _month_counts(lines: DataFrame) -> dict[str, dict[str, int]]:
    counts = lines.groupBy(_order_month()).agg(F.count("*"), count_if("is_gr_posted"))
    return {
        month: {"lines": n, "delivered": delivered}
        for month, n, delivered in counts.collect()
    }


def _overwrite_months(
    target: str, df: DataFrame, months: list[str] | None, **progress: object
) -> None:
    """Overwrite the given month partitions with ``df``, or create the table, and record counts."""
    with transaction(df.sparkSession, target) as txn:
        lines = txn.table("lines")
        counts = lines.version().progress.get("counts", {})
        unchanged_counts = {
            month: count for month, count in counts.items() if month not in months
        }
        # The lines are larger than all their source documents, so write them without reshuffling.
        with using_settings(df.sparkSession, ORDER_COPARTITION_CONF):
            lines.replace_partitions(
                df, _order_month(), drop=months or (), rebalance=False
            )
        lines.note(
            counts=unchanged_counts | _month_counts(lines.read(months)), **progress
        )


def _month_report(
    spark: SparkSession, before: dict, after: dict, refreshed_months: list[str]
) -> DataFrame:
    months = sorted(before | after)
    metrics = {
        f"{metric}_{suffix}": pa.array(
            [counts.get(m, {}).get(metric, 0) for m in months], pa.int64()
        )
        for metric in ("lines", "delivered")
        for suffix, counts in (("before", before), ("after", after))
    }
    refreshed = pa.array([month in refreshed_months for month in months], pa.bool_())
    return spark.createDataFrame(
        pa.table(
            {
                "month_label": pa.array(months, pa.string()),
                **metrics,
                "refreshed": refreshed,
            }
        )
    )


def yearly_kpi_backfill(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Backfill per-plant KPIs into ``yearly_kpis`` one year at a time, skipping finished years.

    All pending years are computed in a single pass, because receipts and invoices have no order
    year column that a per-year scan could prune on.
    """
    ekko, mseg, rbkp = read_tables(spark, folder, "ekko", "mseg", "rbkp")
    table = StoredTable(spark, f"{resolve_target_dir(spark, target)}/yearly_kpis")
    year = col("order_year")
    finished_years = table.version().progress.get("finished_years", [])
    orders = ekko.filter(all_not_null("bedat", "werks")).withColumn(
        "order_year", F.year("bedat")
    )
    orders = orders.filter(~year.isin(finished_years))
    pending_years = sorted(
        row.order_year for row in orders.select(year).distinct().collect()
    )
    kpis = _yearly_metrics(orders, mseg, rbkp)
    if pending_years:
        kpis = materialize(kpis)
    elif not table.exists():
        table.replace_partitions(kpis, year)
    for next_year in pending_years:
        finished_years = [*finished_years, next_year]
        table.replace_partitions(
            kpis.filter(year == next_year), year, finished_years=finished_years
        )
    return table.read()


def _yearly_metrics(orders: DataFrame, mseg: DataFrame, rbkp: DataFrame) -> DataFrame:
    invoiced = rbkp.groupBy("ebeln").agg(F.sum("netwr").alias("invoiced"))
    return (
        order_lead_times(orders, mseg)
        .join(invoiced, "ebeln", "left")
        .groupBy("order_year", "werks")
        .agg(
            F.count("*").alias("n_pos"),
            total("netwr").alias("po_value"),
            total("invoiced").alias("invoiced_amount"),
            as_total(total("netwr") - total("invoiced")).alias("open_exposure"),
            percent(count_if("has_gr"), F.count("*")).alias("gr_rate"),
            avg("lead_days").alias("avg_lead_time"),
        )
    )
