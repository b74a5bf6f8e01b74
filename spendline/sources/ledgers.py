"""Ledgers: stored copies of input tables to which a job appends the documents it posts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, localtimestamp

from spendline.sources.arrivals import find_arrivals, get_watermarks
from spendline.sources.store import StoredTable


def open_ledger(documents: DataFrame, path: str) -> StoredTable:
    """Incrementally load new input rows into the ledger at ``path`` and return the ledger.

    If the input changes are append-only, only the new files are read. Otherwise the input is diffed
    against the ledger row by row. Duplicate rows are preserved. ``is_new`` is false for input rows
    and true for rows that a job posts.
    """
    ledger = StoredTable(documents.sparkSession, path)
    watermarks = ledger.version().progress.get("files", {})
    arrivals = find_arrivals({"input": documents}, watermarks)
    incoming_df = documents.drop("is_new")
    # If the input is itself a ledger, its new files may contain rows that this job posted.
    if watermarks and arrivals["input"].only_grew and "is_new" not in documents.columns:
        incoming_df = documents.filter(arrivals["input"].is_new())
    elif ledger.exists():
        incoming_df = incoming_df.exceptAll(ledger.read().to(incoming_df.schema))
    if watermarks != get_watermarks(arrivals):
        ledger.append(
            incoming_df.withColumn("is_new", lit(False)), files=get_watermarks(arrivals)
        )
    return ledger


def append_to_ledger(
    ledger: StoredTable, documents: DataFrame, **progress: object
) -> None:
    """Append documents as new rows with the current timestamp. Missing columns are set to null."""
    timestamped_df = documents.withColumns(
        {"entered_at": localtimestamp(), "is_new": lit(True)}
    )
    ledger.append(timestamped_df.to(ledger.read().schema), **progress)
