"""Procure-to-pay analytics on PySpark: orders, goods receipts, invoices and vendors."""

from spendline.session import build_session
from spendline.sources.readers import (
    Documents,
    load_documents,
    load_vendors,
    read_table,
)
from spendline.sources.store import KeyedTable, StoredTable

__all__ = [
    "Documents",
    "KeyedTable",
    "StoredTable",
    "build_session",
    "load_documents",
    "load_vendors",
    "read_table",
]
