"""Document number formatting and material code parsing. Null input returns null."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_string, lit, substring_index, when

from spendline.functions.columns import ColumnOrName, as_column

# Number range prefixes for orders, goods receipts and invoices.
ORDER_PREFIX = "45"
RECEIPT_PREFIX = "50"
INVOICE_PREFIX = "51"


def _zero_padded(number: Column, width: int) -> Column:
    # lpad would truncate longer numbers. The guard stops format_string from emitting "null".
    return when(number.isNotNull(), format_string(f"%0{width}d", number))


def document_id(prefix: str, seq: ColumnOrName) -> Column:
    """Build a document number from ``prefix`` and ``seq`` zero-padded to at least eight digits."""
    return concat(lit(prefix), _zero_padded(as_column(seq), 8))


def item_id(position: ColumnOrName) -> Column:
    """Convert a 1-based position to an item number: ``00010``, ``00020`` and so on."""
    return _zero_padded(as_column(position).cast("long") * 10, 5)


def material_group(matnr: ColumnOrName) -> Column:
    """Extract the part of the material code before the first hyphen."""
    return substring_index(matnr, "-", 1)


def unit_of_measure(matnr: ColumnOrName) -> Column:
    """Return ``KG`` for raw materials (codes starting with ``RM``), otherwise ``EA`` (each)."""
    is_raw = as_column(matnr).startswith("RM")
    return when(is_raw, "KG").when(~is_raw, "EA")
