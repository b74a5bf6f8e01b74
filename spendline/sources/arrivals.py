"""Detect files added since the last run from file metadata, without reading data columns.

A job saves a *watermark* with its output: the latest modification time of the files it has read,
and a checksum of their paths, sizes and modification times. The watermark's size is independent of
the number of files.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros

from spendline.functions.columns import checksum, sum_counts
from spendline.operators.frames import union_by_name

_EMPTY_WATERMARK = {"newest": -1, "checksum": "0"}


class FileArrivals(NamedTuple):
    """File changes between a table's previous (``earlier``) and current (``mark``) watermarks.

    ``only_grew`` is true if changes are append-only: all previously seen files are present and
    unmodified, and all other files are newer.
    """

    earlier: dict
    mark: dict
    only_grew: bool

    @property
    def unchanged(self) -> bool:
        """Whether the table's files are unchanged since the previous watermark."""
        return self.mark == self.earlier

    def is_new(self) -> Column:
        """Return a predicate for rows in newer files. Filtering on it prunes the other files."""
        return _file_modification_time() > self.earlier["newest"]


def find_arrivals(
    tables: Mapping[str, DataFrame], watermarks: Mapping[str, dict]
) -> dict[str, FileArrivals]:
    """Compare each table's files with its saved watermark.

    Tables must be read directly from files. If a table has no watermark, all its files are new.
    """
    previous = {name: watermarks.get(name, _EMPTY_WATERMARK) for name in tables}
    file_metadata = union_by_name(
        *(
            df.filter("_metadata.row_index = 0").select(
                lit(name).alias("table"),
                _file_modification_time().alias("written_at"),
                (_file_modification_time() <= previous[name]["newest"]).alias("is_old"),
                "_metadata.file_path",
                "_metadata.file_size",
            )
            for name, df in tables.items()
        )
    )
    file_checksum = checksum("file_path", "file_size", "written_at")
    table_stats = file_metadata.groupBy("table").agg(
        F.max("written_at"),
        sum_counts(file_checksum),
        sum_counts(file_checksum, "is_old"),
    )
    arrivals = {
        name: FileArrivals(watermark, _EMPTY_WATERMARK, watermark == _EMPTY_WATERMARK)
        for name, watermark in previous.items()
    }
    for name, max_mtime, total_checksum, old_files_checksum in table_stats.collect():
        watermark = {"newest": max_mtime, "checksum": str(total_checksum)}
        arrivals[name] = FileArrivals(
            previous[name],
            watermark,
            str(old_files_checksum) == previous[name]["checksum"],
        )
    return arrivals


def get_watermarks(arrivals: Mapping[str, FileArrivals]) -> dict[str, dict]:
    """Return the watermarks to save for the next call to :func:`find_arrivals`."""
    return {name: table_arrivals.mark for name, table_arrivals in arrivals.items()}


def _file_modification_time() -> Column:
    return unix_micros("_metadata.file_modification_time")
