"""Streaming jobs that track each order across multiple streams.

The streams are unioned and aggregated by order instead of using stream-stream joins. This keeps
the state to one small row per order, regardless of document count or arrival order.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    localtimestamp,
    make_dt_interval,
    when,
)

from spendline.functions.columns import all_not_null, is_true
from spendline.functions.money import total
from spendline.functions.status import FULLY_PROCESSED, SLA_DAYS, match_status
from spendline.operators.frames import union_by_name
from spendline.sources.schemas import INVOICE_KEY, ORDER_KEY, TIME
from spendline.sources.scratch import materialized
from spendline.streaming.repeats import deduplicate_by_key
from spendline.streaming.runner import Pace, StreamJob, foreach_update_batch

STREAM_END_TIME = datetime(2026, 1, 1)


def _select_order_events(
    stream: DataFrame, timestamp_alias: str, *columns: str
) -> DataFrame:
    events = stream.select("ebeln", col("entered_at").alias(timestamp_alias), *columns)
    return events.filter(all_not_null("ebeln"))


def stream_match_status(
    spark: SparkSession, folder: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert each order's three-way match status into ``match_status`` as its documents arrive."""
    job = StreamJob(spark, folder, target, pace)
    table = job.table("match_status", ORDER_KEY)
    events = union_by_name(
        _select_order_events(job.read("ekko"), "ordered_at"),
        _select_order_events(job.read("mseg"), "received_at"),
        deduplicate_by_key(
            _select_order_events(job.read("rbkp"), "billed_at", *INVOICE_KEY, "netwr"),
            INVOICE_KEY,
        ),
    )
    timestamp_columns = ["ordered_at", "received_at", "billed_at"]
    status = match_status(all_not_null("received_at"), all_not_null("billed_at"))
    orders = (
        events.groupBy("ebeln")
        .agg(
            *(F.min(name).alias(name) for name in timestamp_columns),
            count("billed_at").alias("n_invoices"),
            total("netwr").alias("invoiced_amount"),
        )
        .filter(all_not_null("ordered_at"))
        .select(
            "ebeln",
            status.alias("status"),
            "n_invoices",
            "invoiced_amount",
            when(status == FULLY_PROCESSED, greatest(*timestamp_columns)).alias(
                "completed_at"
            ),
        )
    )
    job.run(match_status=foreach_update_batch(orders, table.upsert))
    return table.read()


def stream_overdue_orders(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    pace: Pace = Pace(),
    ended_at: datetime | None = STREAM_END_TIME,
) -> DataFrame:
    """Maintain one alert in ``overdue_alerts`` per order with no receipt entered within seven days.

    Event time advances with receipt entry timestamps. If the streams are known to be complete up
    to ``ended_at``, it advances to exactly that timestamp; pass None for unbounded streams.
    """
    job = StreamJob(spark, folder, target, pace)
    monitor = OverdueOrderMonitor(job, ended_at or datetime.max)
    orders = (
        union_by_name(
            _select_order_events(job.read("ekko"), "ordered_at", "lifnr", "netwr"),
            _select_order_events(job.read("mseg"), "received_at"),
        )
        .groupBy("ebeln")
        .agg(
            F.max("lifnr").alias("lifnr"),
            F.max("netwr").alias("netwr"),
            (F.max("ordered_at") + make_dt_interval(lit(SLA_DAYS))).alias("deadline"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    job.run(overdue_alerts=foreach_update_batch(orders, monitor.update))
    if ended_at is not None:
        monitor.advance_to(ended_at)
    return monitor.alerts.read()


class OverdueOrderMonitor:
    """Tracks pending orders and records alerts for those that miss their receipt deadline.

    Alerts are keyed by order and written before the pending orders and event time are updated, so
    retrying an interrupted step neither loses nor duplicates an alert. Each batch writes only the
    orders added to or removed from either table.
    """

    _COLUMNS = ("ebeln", "lifnr", "netwr", "deadline")

    def __init__(self, job: StreamJob, ends_at: datetime):
        self.spark = job.spark
        self.ends_at = ends_at
        self.waiting = job.table("awaiting_receipt", ORDER_KEY)
        self.alerts = job.table("overdue_alerts", ORDER_KEY)

    def update(self, updates: DataFrame) -> None:
        """Process a micro-batch of orders that have new documents."""
        with materialized(updates, self.spark) as batch:
            self._take_in(batch)

    def _take_in(self, batch: DataFrame) -> None:
        # No time zone is a day ahead, so later timestamps are typos and mustn't advance event time.
        is_valid = col("last_received_at") <= localtimestamp() + make_dt_interval(
            lit(1)
        )
        latest = (
            batch.filter(is_valid).agg(F.max("last_received_at")).first()[0]
            or datetime.min
        )
        as_of = max(min(latest, self.ends_at), self._clock())
        orders = batch.filter(all_not_null("deadline"))
        on_time = is_true(col("first_received_at") <= col("deadline"))
        fulfilled = orders.filter(on_time)
        unfulfilled = orders.filter(~on_time).select(*self._COLUMNS)
        overdue = unfulfilled.filter(_is_due_before(as_of))
        to_delete = fulfilled.limit(0)
        if self.waiting.exists():
            expired = self.waiting.read().filter(_is_due_before(as_of))
            overdue = union_by_name(overdue, expired.join(orders, "ebeln", "left_anti"))
            to_delete = union_by_name(expired, fulfilled.filter(~_is_due_before(as_of)))
        # Retract an alert if a late-arriving receipt was entered by the deadline.
        self.alerts.upsert(
            overdue, delete=fulfilled.filter(_is_due_before(self._clock()))
        )
        self.waiting.upsert(
            unfulfilled.filter(~_is_due_before(as_of)),
            to_delete,
            clock=as_of.isoformat(),
        )

    def advance_to(self, event_time: datetime) -> None:
        """Advance event time without new documents and record alerts for newly overdue orders."""
        if event_time > self._clock():
            expired = self.waiting.read().filter(_is_due_before(event_time))
            self.alerts.upsert(expired)
            self.waiting.upsert(
                expired.limit(0), delete=expired, clock=event_time.isoformat()
            )

    def _clock(self) -> datetime:
        event_time = self.waiting.version().progress.get("clock")
        return datetime.fromisoformat(event_time) if event_time else datetime.min


def _is_due_before(cutoff: datetime) -> Column:
    return col("deadline") < lit(cutoff.isoformat()).cast(TIME)
