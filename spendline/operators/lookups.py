"""Range predicates for looking up a small batch of keys in a large table without a full scan."""

import heapq
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

_MAX_KEYS = 20_000
_MAX_RANGES = 64


def key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a predicate on ``key`` that matches a superset of the values in the batch.

    The predicate is a limited number of ranges, split at the largest gaps between keys to maximize
    data skipping on a Parquet table sorted by that key. Keys must be numbers or string codes. If
    the batch has too many keys to collect, the predicate is always true.
    """
    key_rows = batch.select(key).dropna().distinct().take(_MAX_KEYS + 1)
    if not key_rows or len(key_rows) > _MAX_KEYS:
        return lit(bool(key_rows))
    values = sorted(row[key] for row in key_rows)
    numeric_keys = _codes_to_integers(values) if isinstance(values[0], str) else values
    split_indices = heapq.nlargest(
        _MAX_RANGES - 1,
        range(1, len(values)),
        key=lambda i: numeric_keys[i] - numeric_keys[i - 1],
    )
    bounds = [0, *sorted(split_indices), len(values)]
    ranges = (
        (values[start], values[end - 1]) for start, end in zip(bounds, bounds[1:])
    )
    return reduce(or_, (col(key).between(low, high) for low, high in ranges))


def _codes_to_integers(codes: list[str]) -> list[int]:
    """Encode codes as order-preserving integers, using their distinct characters as digits."""
    digits = {char: digit for digit, char in enumerate(sorted(set("".join(codes))))}
    base = max(len(digits), 1)
    width = max(map(len, codes))
    return [
        reduce(lambda acc, char: acc * base + digits[char], code, 0)
        * base ** (width - len(code))
        for code in codes
    ]
