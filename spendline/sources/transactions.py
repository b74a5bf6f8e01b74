"""Atomic transactions across multiple stored tables.

Each table gets a pending version that references a shared commit file. Creating that file commits
all of them at once. Until then they are visible only within the transaction, so a job can validate
its output before publishing it. After the commit, each table drops its reference to the commit
file so that it can be copied or read independently.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spendline.concurrency import run_in_parallel
from spendline.sources import files
from spendline.sources.store import StoredTable


class Transaction:
    """Stages writes to the tables under ``folder`` until :meth:`commit`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._commit_file = f"_commits/{uuid4().hex}"
        self._names: set[str] = set()

    def table(self, name: str) -> StoredTable:
        """Open the table at ``folder/name`` with its writes staged in this transaction."""
        self._names.add(name)
        commit_path = "../" * len(name.split("/")) + self._commit_file
        return StoredTable(self.spark, f"{self.folder}/{name}", awaits=commit_path)

    def write(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite the given tables in parallel and read back the staged data."""

        def overwrite_table(name: str) -> DataFrame:
            table = self.table(name)
            table.replace(tables[name])
            return table.read()

        staged = run_in_parallel(
            self.spark, [partial(overwrite_table, name) for name in tables]
        )
        return dict(zip(tables, staged))

    def commit(self) -> None:
        """Commit all staged writes atomically."""
        files.create_text(self.spark, f"{self.folder}/{self._commit_file}", "")
        for name in self._names:
            table = StoredTable(self.spark, f"{self.folder}/{name}")
            if table.version().awaits:
                table.note()


@contextmanager
def transaction(spark: SparkSession, folder: str) -> Iterator[Transaction]:
    """Commit all writes on exit, or none if the block raises or the job is interrupted."""
    txn = Transaction(spark, folder)
    yield txn
    txn.commit()
