"""Display formatting for amounts, rates, materials and vendors. Null input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_number,
    lit,
    regexp_extract,
    replace,
    when,
)

from spendline.functions.columns import ColumnOrName, as_column

# Currency symbol and display units for amounts.
RUPEE = "₹"
CRORE = 10_000_000
MILLION = 1_000_000
THOUSAND = 1_000

# Group markers stripped from material codes to build labels, in order of removal.
GROUP_MARKERS = ("RM-", "MRO-", "PKG-", "ELE-")


def _format_fixed(value: Column, decimals: int) -> Column:
    # format_number uses half-even rounding, unlike format_string.
    return replace(format_number(value, decimals), lit(","))


def _format_in_units(
    amount: ColumnOrName, unit: int, decimals: int, suffix: str
) -> Column:
    scaled = as_column(amount).cast("double") / unit
    return concat(lit(RUPEE), _format_fixed(scaled, decimals), lit(suffix))


def format_crore(amount: ColumnOrName) -> Column:
    """Format an amount in crore, e.g. ``₹4.26 Cr``."""
    return _format_in_units(amount, CRORE, 2, " Cr")


def format_millions(amount: ColumnOrName) -> Column:
    """Format an amount in millions, e.g. ``₹1.2M``."""
    return _format_in_units(amount, MILLION, 1, "M")


def format_compact(amount: ColumnOrName) -> Column:
    """Format an amount as an integer in the largest unit it reaches: ``₹2Cr``, ``₹3M`` or ``₹40K``."""
    magnitude = F.abs(amount)
    return (
        when(magnitude >= CRORE, _format_in_units(amount, CRORE, 0, "Cr"))
        .when(magnitude >= MILLION, _format_in_units(amount, MILLION, 0, "M"))
        .otherwise(_format_in_units(amount, THOUSAND, 0, "K"))
    )


def format_metric(value: ColumnOrName, suffix: str) -> Column:
    """Format a rate or mean with one decimal place and a unit, e.g. ``71.4%`` or ``10.2 days``."""
    return concat(_format_fixed(as_column(value).cast("double"), 1), lit(suffix))


def material_label(matnr: ColumnOrName) -> Column:
    """Remove group markers from any position in a material code."""
    label = as_column(matnr)
    for marker in GROUP_MARKERS:
        label = replace(label, lit(marker))
    return label


def vendor_short_name(name: ColumnOrName) -> Column:
    """Return a name's first word, delimited by Unicode whitespace, or an empty string if none."""
    return regexp_extract(name, r"\P{IsWhite_Space}+", 0)
