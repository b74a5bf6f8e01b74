"""Reports and analyses, implemented as functions that take the document tables as DataFrames."""

from datetime import date

# Default as-of date for aging and backlog metrics.
AS_OF = date(2025, 12, 31)

# Report labels for a missing code and for a rolled-up dimension.
NONE = "(none)"
ALL = "(all)"
