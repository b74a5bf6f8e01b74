"""Normalize manually entered text for matching. Case conversion affects ASCII letters only."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
)

from spendline.functions.columns import ColumnOrName


def ascii_lower(text: ColumnOrName) -> Column:
    """Convert ASCII letters to lowercase."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: ColumnOrName) -> Column:
    """Convert ASCII letters to uppercase."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def bill_number_key(xblnr: ColumnOrName) -> Column:
    """Normalize a vendor's invoice reference to uppercase ASCII letters and digits."""
    return ascii_upper(regexp_replace(xblnr, "[^A-Za-z0-9]+", ""))


def identifier_key(identifier: ColumnOrName) -> Column:
    """Normalize a code, tax number or bank account by uppercasing it and removing spaces."""
    return ascii_upper(replace(identifier, lit(" ")))


def plain_name(name: ColumnOrName) -> Column:
    """Lowercase a name and strip ASCII whitespace and punctuation; non-ASCII text is unchanged."""
    return ascii_lower(regexp_replace(name, r"[\p{ASCII}&&[^A-Za-z0-9]]+", ""))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into an array of lowercase alphanumeric words."""
    return regexp_extract_all(ascii_lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
