"""Utilities for reading tables as streams and running streaming queries."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from spendline.operators.lookups import key_range_filter
from spendline.sources.readers import require_columns
from spendline.sources.schemas import SCHEMAS
from spendline.sources.scratch import materialized, resolve_target_dir
from spendline.sources.store import KeyedTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = Lock()


@dataclass(frozen=True)
class Pace:
    """Micro-batch trigger settings.

    ``files_per_batch`` limits the files read per table in each batch. With an ``interval`` such as
    ``"1 minute"``, the job polls for new files until its queries are stopped. With ``tidy``, it
    deletes folders that were both written and superseded during the same run.
    """

    files_per_batch: int = 1000
    interval: str | None = None
    tidy: bool = False


class StreamJob:
    """Manages a job's streaming queries, with checkpoints under its target folder."""

    def __init__(
        self, spark: SparkSession, folder: str, target: str | None, config: Pace
    ):
        self.spark = spark
        self.folder = folder
        self.target = resolve_target_dir(spark, target)
        self.pace = config

    def read(self, table: str) -> DataFrame:
        """Read an input table as a stream with its declared schema."""
        schema = SCHEMAS[table]
        actual_columns = self.spark.read.parquet(
            f"{self.folder}/{table}.parquet"
        ).columns
        require_columns(table, actual_columns, schema.names)
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", self.pace.files_per_batch
        )
        # By default Spark skips files a week older than the newest, which could drop late arrivals.
        reader = reader.option("maxFileAge", "36500d")
        # A glob can match a single file, whereas a plain path must be a directory.
        return reader.schema(schema).parquet(f"{self.folder}/{table}[.]parquet")

    def table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Open one of the job's output tables."""
        return KeyedTable(
            self.spark, f"{self.target}/{name}", keys, tidy=self.pace.tidy
        )

    def run(self, **writers: DataStreamWriter) -> None:
        """Run the named queries concurrently until all terminate or one fails."""
        interval = self.pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        queries = []
        try:
            with _use_rocksdb_state_store(self.spark):
                for name, writer in writers.items():
                    checkpoint = f"{self.target}/_checkpoints/{name}"
                    queries.append(
                        writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                    )
            running = queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply RocksDB defaults to unset state store configs for queries started in this context."""
    with _settings_lock:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def foreach_update_batch(
    stream: DataFrame, sink: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Pass each micro-batch's updated rows to ``sink``, which must be idempotent."""
    return stream.writeStream.outputMode("update").foreachBatch(
        lambda df, _batch_id: sink(df)
    )


def merge_batch_sums(table: KeyedTable, batch_sums: DataFrame, batch_id: int) -> None:
    """Add a micro-batch's per-key sums to the table's running totals.

    The batch ID is committed with the totals, so replayed batches are skipped.
    """
    with materialized(batch_sums, table.stored.spark) as df:
        if batch_id <= table.version().progress.get("batch_id", -1):
            return
        if table.exists():
            existing_df = table.read(key_range_filter(df, table.keys[0]))
            new_totals = {
                name: (col(name) + zeroifnull(f"stored.{name}")).cast(data_type)
                for name, data_type in df.drop(*table.keys).dtypes
            }
            previous_totals = existing_df.select(
                *table.keys, struct("*").alias("stored")
            )
            df = (
                df.join(previous_totals, table.keys, "left")
                .withColumns(new_totals)
                .drop("stored")
            )
        table.upsert(df, batch_id=batch_id)
