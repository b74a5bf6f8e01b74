"""Document processing flags and statuses. None of these expressions returns null."""

from pyspark.sql import Column
from pyspark.sql.functions import when, zeroifnull

from spendline.functions.columns import ColumnOrName, as_column, is_true

# SLA thresholds: a delivery is on time up to SLA_DAYS and at risk up to WARN_DAYS.
SLA_DAYS = 7
WARN_DAYS = 14

# Movement types for a goods receipt and its reversal, and the status code of a blocked invoice.
GOODS_RECEIPT = "101"
REVERSAL = "102"
BLOCKED = "A"

# Three-way match statuses, in reporting order.
FULLY_PROCESSED = "fully_processed"
GR_NO_INVOICE = "gr_no_invoice"
OPEN_PO = "open_po"
MATCH_STATUSES = (FULLY_PROCESSED, GR_NO_INVOICE, OPEN_PO)


def is_gr_posted(gr_date: ColumnOrName) -> Column:
    """Check whether the line has a goods receipt date."""
    return as_column(gr_date).isNotNull()


def is_invoiced(inv_date: ColumnOrName) -> Column:
    """Check whether the line has an invoice date, even if the invoice is blocked."""
    return as_column(inv_date).isNotNull()


def is_blocked(bstat: ColumnOrName) -> Column:
    """Check whether the invoice is blocked for payment."""
    return as_column(bstat).eqNullSafe(BLOCKED)


def is_sla_met(days: ColumnOrName, sla_days: int = SLA_DAYS) -> Column:
    """Check whether the lead time is within the SLA; false if the lead time is null."""
    return is_true(as_column(days) <= sla_days)


def sla_zone(
    days: ColumnOrName, sla_days: int = SLA_DAYS, warn_days: int = WARN_DAYS
) -> Column:
    """Classify a lead time as ``on_time``, ``at_risk`` or ``breach``, or ``open`` if it is null."""
    if sla_days > warn_days:
        raise ValueError(
            f"sla_days ({sla_days}) must not exceed warn_days ({warn_days})"
        )
    days = as_column(days)
    return (
        when(days.isNull(), "open")
        .when(days <= sla_days, "on_time")
        .when(days <= warn_days, "at_risk")
        .otherwise("breach")
    )


def match_status(has_gr: ColumnOrName, has_inv: ColumnOrName) -> Column:
    """Return the three-way match status. An order without a receipt is open even if invoiced."""
    has_gr = as_column(has_gr)
    return (
        when(has_gr & as_column(has_inv), FULLY_PROCESSED)
        .when(has_gr, GR_NO_INVOICE)
        .otherwise(OPEN_PO)
    )


def signed_quantity(bwart: ColumnOrName, menge: ColumnOrName) -> Column:
    """Return the quantity for receipts, its negation for reversals and 0 for other movements."""
    bwart, menge = as_column(bwart), as_column(menge)
    return zeroifnull(
        when(bwart == GOODS_RECEIPT, menge).when(bwart == REVERSAL, -menge)
    )
